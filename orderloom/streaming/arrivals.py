"""Streaming sources for incoming exports, and a `foreachBatch` runner.

No watermarks are used: a cancellation can arrive months after its order, so late data is never dropped.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from orderloom.schema import RAW_SCHEMA
from orderloom.sources.export_files import as_export_files

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


def _create_stream_reader(spark: SparkSession, files_per_batch: int | None):
    # With the default maxFileAge, the file source ignores files more than a week older than the newest one.
    reader = spark.readStream.option("maxFileAge", "36500d")
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )


def read_row_stream(
    spark: SparkSession, path: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream raw export rows from Parquet files arriving under `path`."""
    return (
        _create_stream_reader(spark, files_per_batch).schema(RAW_SCHEMA).parquet(path)
    )


def read_file_stream(
    spark: SparkSession, path: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream CSV and workbook files arriving under `path`."""
    return as_export_files(
        _create_stream_reader(spark, files_per_batch)
        .schema(_BINARY_FILE_SCHEMA)
        .format("binaryFile")
        .load(path)
    )


def start(
    stream_df: DataFrame,
    batch_fn: Callable[[DataFrame, int], None],
    checkpoint_dir: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a query that calls `batch_fn` on each micro-batch and tracks progress in `checkpoint_dir`.

    With a trigger `interval` such as '10 minutes', the query runs indefinitely. Without one, it processes the
    available data and stops, and the next run resumes from the checkpoint. The last batch may be replayed after
    a crash.
    """
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        stream_df.writeStream.foreachBatch(batch_fn)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(**trigger)
        .start()
    )
