"""File utilities for the cluster's shared storage, and intermediate results that survive executor loss."""

import atexit
import re
import shutil
import tempfile
import uuid
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from contextlib import closing, contextmanager
from threading import Lock
from typing import NamedTuple
from urllib.parse import urlparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_set, count, lit, size, spark_partition_id
from pyspark.sql.types import StructType

CHECKPOINT_SETTING = "spark.checkpoint.dir"
SPLIT_SETTING = "spark.sql.files.maxPartitionBytes"

# Wide rows contain highly repetitive text. With this codec, they are up to 20x larger in memory than on disk.
WIDE_CODEC, WIDE_SPLIT_BYTES = "zstd", 16 * 2**20

# Accept one extra output file to avoid shuffling this many rows.
ROWS_PER_EXTRA_FILE = 5_000

_split_lock = Lock()
_split_users = Counter()
_usual_splits = {}


def shared_folder(spark: SparkSession) -> str:
    """This application's folder below `spark.checkpoint.dir`.

    Only a session on a single machine may leave the setting out; it gets a temporary folder, which goes when
    the program ends.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_SETTING, None)
    current_dir = sc.getCheckpointDir()
    if configured_dir and urlparse(configured_dir).path.strip("./") not in (
        current_dir or ""
    ):
        sc.setCheckpointDir(configured_dir)
    elif current_dir is None and re.fullmatch(r"local(\[.*\])?", sc.master):
        temp_dir = tempfile.mkdtemp(prefix="orderloom-")
        atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
        sc.setCheckpointDir(temp_dir)
    elif current_dir is None:
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors can reach"
        )
    return sc.getCheckpointDir()


def checkpoint(df: DataFrame) -> DataFrame:
    """Checkpoint `df` to the shared directory so downstream steps can reuse it without recomputation."""
    shared_folder(df.sparkSession)
    return df.checkpoint()


def new_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory."""
    return f"{shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def claim_folder(spark: SparkSession, path: str) -> Callable[[], object]:
    """Create a directory and return a callback that deletes it. A pre-existing directory is never deleted."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    created = not fs.exists(hadoop_path) and fs.mkdirs(hadoop_path)
    return lambda: created and fs.delete(hadoop_path, True)


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a directory, raising if it remains. The caller must verify that the current run wrote it."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.delete(hadoop_path, True) and fs.exists(hadoop_path):
        raise OSError(f"storage refused to remove {path}")


@contextmanager
def scratch_folder(spark: SparkSession) -> Iterator[str]:
    """Yield a new scratch directory that is deleted on success and retained for recovery on failure."""
    scratch_dir = new_folder(spark, "scratch")
    cleanup = claim_folder(spark, scratch_dir)
    yield scratch_dir
    cleanup()


@contextmanager
def own_checkpoints(spark: SparkSession) -> Iterator[None]:
    """Redirect a job's intermediate results to one scratch directory that is deleted on success."""
    previous_dir = shared_folder(spark)
    with scratch_folder(spark) as scratch_dir:
        spark.sparkContext.setCheckpointDir(scratch_dir)
        try:
            yield
        finally:
            spark.sparkContext.setCheckpointDir(previous_dir)


def store(df: DataFrame, folder: str, by: str | None = None) -> DataFrame:
    """Write `df` to a new Parquet table in `folder`, optionally partitioned on column `by`, and read it back.

    Unlike a checkpoint, this supports column pruning and predicate pushdown and gives Spark accurate size statistics.
    """
    path = f"{folder}/table-{uuid.uuid4().hex}"
    (df.hint("rebalance", by) if by else df).write.parquet(path, partitionBy=by)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def store_wide(df: DataFrame, folder: str, by: str | None = None) -> DataFrame:
    """Like `store`, but for wide rows from a scan. Use stronger compression and shuffle only when necessary."""
    path = f"{folder}/table-{uuid.uuid4().hex}"
    with small_splits(df.sparkSession):
        (prepare_partitioned_write(df, by) if by else df).write.parquet(
            path, partitionBy=by, compression=WIDE_CODEC
        )
    return df.sparkSession.read.schema(df.schema).parquet(path)


def prepare_partitioned_write(df: DataFrame, by: str) -> DataFrame:
    """Rebalance `df` on partition column `by` if writing it directly would produce too many small files.

    The column is scanned once to measure its distribution. Exports and stored months are already clustered by
    month, so each task can usually write its input without a shuffle.
    """
    counts_df = (
        df.select(by, spark_partition_id().alias("task")).groupBy(by, "task").count()
    )
    num_files, num_values, num_rows = counts_df.agg(
        count("*"), size(collect_set(by)), F.sum("count")
    ).first()
    return (
        df
        if num_rows and num_files <= num_values + num_rows // ROWS_PER_EXTRA_FILE
        else df.hint("rebalance", by)
    )


@contextmanager
def small_splits(spark: SparkSession) -> Iterator[None]:
    """Temporarily cap the input split size so each task can sort its wide rows in memory.

    The setting is session-wide, so it is restored only when the last concurrent context exits.
    """
    with _split_lock:
        if not _split_users[spark]:
            _usual_splits[spark] = spark.conf.get(SPLIT_SETTING)
            original_bytes = (
                spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
            )
            spark.conf.set(SPLIT_SETTING, min(original_bytes, WIDE_SPLIT_BYTES))
        _split_users[spark] += 1
    try:
        yield
    finally:
        with _split_lock:
            _split_users[spark] -= 1
            if not _split_users[spark]:
                del _split_users[spark]
                spark.conf.set(SPLIT_SETTING, _usual_splits.pop(spark))


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return a DataFrame that the optimizer recognizes as empty."""
    return (
        spark.range(1)
        .select([lit(None).cast(field.dataType).alias(field.name) for field in schema])
        .limit(0)
    )


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at `path`."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def list_folder(spark: SparkSession, path: str) -> list[str]:
    """Return the sorted entry names of a directory, or an empty list if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def literal_path(path: str) -> str:
    """Escape glob metacharacters in `path`."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def find(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the sorted paths that match a glob `pattern`, relative to `folder`."""
    fs, hadoop_path = _get_fs_and_path(spark, f"{literal_path(folder)}/{pattern}")
    matches = fs.globStatus(hadoop_path)
    jvm = spark._jvm
    if not matches:
        return []
    # Fetch all paths from the JVM as one string, which is much faster than one Py4J call per path.
    paths = jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(matches)
    paths = jvm.scala.collection.mutable.ArraySeq.make(paths).mkString("\0").split("\0")
    return sorted(
        "/".join(path.split("/")[-1 - pattern.count("/") :]) for path in paths
    )


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return `path` as a fully qualified URI, as required by a catalog."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def folder_size(spark: SparkSession, path: str) -> int:
    """Return the total size in bytes of all files under a directory."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def list_data_files(spark: SparkSession, folder: str) -> list[str]:
    """Return the paths of the non-empty Spark part files in `folder`, in partition order."""
    paths = (
        f"{folder}/{name}"
        for name in list_folder(spark, folder)
        if name.startswith("part-")
    )
    return [path for path in paths if file_size(spark, path)]


def file_size(spark: SparkSession, path: str) -> int:
    """Return the size of a file in bytes."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.getFileStatus(hadoop_path).getLen()


def read_text(spark: SparkSession, path: str) -> str | None:
    """Read a small UTF-8 file, or return None if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return None
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode("utf-8")


class FileTail(NamedTuple):
    """A reference to a file's content starting at byte offset `skip`."""

    path: str
    skip: int = 0


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small UTF-8 file atomically."""
    concat_to_file(spark, path, [text])


def concat_to_file(
    spark: SparkSession, path: str, chunks: Iterable[str | FileTail]
) -> None:
    """Concatenate strings and files into `path` via a hidden temp file, so readers never see a partial write."""
    parent_dir, _, name = path.rpartition("/")
    temp_path = f"{parent_dir}/.{name}.{uuid.uuid4().hex}"
    fs, hadoop_path = _get_fs_and_path(spark, temp_path)
    with closing(fs.create(hadoop_path)) as output_stream:
        for chunk in chunks:
            if isinstance(chunk, str):
                output_stream.write(chunk.encode("utf-8"))
            else:
                source_fs, source_path = _get_fs_and_path(spark, chunk.path)
                with closing(source_fs.open(source_path)) as input_stream:
                    input_stream.seek(chunk.skip)
                    input_stream.transferTo(output_stream)
    rename(spark, temp_path, path)


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or directory atomically, overwriting `target` if it exists."""
    hadoop = spark._jvm.org.apache.hadoop.fs
    (fs, source_path), target_path = _get_fs_and_path(spark, source), hadoop.Path(
        target
    )
    if not fs.exists(target_path) and fs.rename(source_path, target_path):
        return
    options = spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
    options[0] = hadoop.Options.Rename.OVERWRITE
    file_context = hadoop.FileContext.getFileContext(fs.getUri(), fs.getConf())
    file_context.rename(source_path, target_path, options)


def _get_fs_and_path(spark: SparkSession, path: str):
    """Return the Hadoop FileSystem and Path for `path`, for any URI scheme."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
