"""Read very large text files as raw bytes in parallel.

Spark's binaryFile source loads a file in one task as a single value, which is limited to 2 GB. The text source can
split any file on any file system, and reads it line by line without validating the encoding. Each task reassembles
its lines into byte ranges, which are numbered in file order without coordination between tasks.
"""

import itertools
import sys
from collections.abc import Iterable, Iterator
from operator import itemgetter
from urllib.parse import unquote

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession

from orderloom.sources.storage import literal_path

# Pickle this module by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def read_lines(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Read each `line` as bytes without its line feed, along with the URL-encoded file `name` and split offset."""
    return spark.read.text(list(map(literal_path, paths)), lineSep="\n").selectExpr(
        "_metadata.file_name AS name",
        "_metadata.file_block_start AS split_start",
        "binary(value) AS line",
    )


def _group_by_split(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[str, int, list[bytes]]]:
    """Slice each batch at input split boundaries, yielding (file name, split offset, lines)."""
    for names, offsets, lines in (batch.columns for batch in batches if len(batch)):
        is_boundary = pc.or_(
            pc.not_equal(names[1:], names[:-1]), pc.not_equal(offsets[1:], offsets[:-1])
        )
        bounds = [0, *(np.flatnonzero(is_boundary) + 1).tolist(), len(lines)]
        for start, end in itertools.pairwise(bounds):
            yield unquote(names[start].as_py()), offsets[start].as_py(), lines[
                start:end
            ].to_pylist()


def split_ranges(
    batches: Iterable[pa.RecordBatch], target_bytes: int
) -> Iterator[tuple[str, int, bytes]]:
    """Group one partition of `read_lines` into (file name, part, about `target_bytes` of complete lines).

    The part number is a lower bound on the range's byte offset, since every split but the first starts its first line
    after its first byte. Part numbers therefore increase through the file, and only the first range has part 0. Every
    line ends with a line feed, even if the file had no trailing one.
    """
    for (file_name, split_start), line_groups in itertools.groupby(
        _group_by_split(batches), itemgetter(0, 1)
    ):
        part = split_start + (split_start > 0)
        buffer = bytearray()
        for line in itertools.chain.from_iterable(map(itemgetter(2), line_groups)):
            buffer += line + b"\n"
            if len(buffer) >= target_bytes:
                yield file_name, part, bytes(buffer)
                part, buffer = part + len(buffer), bytearray()
        if buffer:
            yield file_name, part, bytes(buffer)
