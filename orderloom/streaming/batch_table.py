"""A Parquet table that stores one part per micro-batch and compacts older parts.

Compaction is tiered: every `fan_in` parts are merged into one, every `fan_in` of those are merged again, and so on.
After n batches, each row has been rewritten about log n times and a reader opens about `fan_in` * log n directories.
A compacted part becomes visible only once complete and never changes query results, so it is safe to stop at any point.
"""

import uuid
from collections.abc import Callable
from dataclasses import dataclass, field
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from orderloom.operators.joins import stack
from orderloom.sources import storage

_SINGLE, _FOLDED = "batch=", "_folded"


class BatchRange(NamedTuple):
    """A table part: the directory covering batches `first` through `last`, inclusive."""

    first: int
    last: int
    path: str


@dataclass(frozen=True)
class BatchTable:
    """A table of micro-batches at `path`. Batch ids are consecutive from 0; only the latest may be rewritten."""

    spark: SparkSession
    path: str
    _removers: dict[BatchRange, Callable[[], object]] = field(
        default_factory=dict, init=False, compare=False
    )

    def write(self, batch_id: int, rows: DataFrame) -> DataFrame:
        """Write the part for one batch and read it back."""
        return self._store(self._single(batch_id), rows)

    def of(self, batch_id: int) -> DataFrame:
        """Read a single batch that has not been compacted yet."""
        return self.spark.read.parquet(self._single(batch_id).path)

    def through(self, batch_id: int, like: DataFrame) -> DataFrame:
        """Read all batches up to and including `batch_id`, using the schema of `like`."""
        return self.spark.read.schema(like.schema).parquet(
            *(part.path for part in self.parts(batch_id))
        )

    def finished_parts(self) -> DataFrame:
        """Read all committed batches, adding a `batch` column with the last batch id of each part."""
        return self._numbered(self.parts(self.last_finished()))

    def last_finished(self) -> int:
        """Return the id of the latest committed batch."""
        for part in reversed(self._singles()):
            if storage.exists(self.spark, f"{part.path}/_SUCCESS"):
                return part.last
        raise FileNotFoundError(f"no batch has been written to {self.path} yet")

    def parts(self, last: int, first: int = 0) -> list[BatchRange]:
        """Return the fewest parts that cover batches `first` through `last`, in batch order."""
        widest_by_start = {
            part.first: part for part in self._folds() if part.last <= last
        }
        parts = []
        while first <= last:
            parts.append(widest_by_start.get(first) or self._single(first))
            first = parts[-1].last + 1
        return parts

    def fold(
        self, batch_id: int, fan_in: int, combine_fn: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Run any compaction due at the start of `batch_id`, unless a previous attempt at that batch already did.

        `combine_fn` reduces the rows of consecutive parts, tagged with a `batch` column, to an equivalent set of rows.
        """
        span = 1
        while batch_id and batch_id % (span * fan_in) == 0:
            span *= fan_in
        if span > 1 and len(parts := self.parts(batch_id - 1, batch_id - span)) > 1:
            first, last = parts[0].first, parts[-1].last
            compacted_part = BatchRange(
                first, last, f"{self.path}/{_FOLDED}/{first}-{last}-{uuid.uuid4().hex}"
            )
            self._store(compacted_part, combine_fn(self._numbered(parts)).drop("batch"))

    def drop_own_parts(self, retained: list[BatchRange]) -> None:
        """Delete the parts this instance created, except those in `retained`. Parts from previous runs are kept."""
        for part in self._removers.keys() - retained:
            self._removers.pop(part)()

    def other_folders(self, retained: list[BatchRange]) -> list[str]:
        """Return the paths of parts, committed or not, that are not in `retained` and end before its last batch."""
        all_parts = self._singles() + self._folds(complete=False)
        return [
            part.path
            for part in all_parts
            if part not in retained and part.last < retained[-1].last
        ]

    def _store(self, part: BatchRange, rows: DataFrame) -> DataFrame:
        self._removers.setdefault(part, storage.claim_folder(self.spark, part.path))
        rows.write.parquet(part.path, mode="overwrite")
        return self.spark.read.schema(rows.schema).parquet(part.path)

    def _numbered(self, parts: list[BatchRange]) -> DataFrame:
        reader = self.spark.read.schema(self.spark.read.parquet(parts[-1].path).schema)
        return stack(
            [
                reader.parquet(part.path).withColumn("batch", lit(part.last))
                for part in parts
            ]
        )

    def _single(self, batch_id: int) -> BatchRange:
        return BatchRange(batch_id, batch_id, f"{self.path}/{_SINGLE}{batch_id}")

    def _singles(self) -> list[BatchRange]:
        names = storage.find(self.spark, self.path, f"{_SINGLE}*")
        return sorted(self._single(int(name.removeprefix(_SINGLE))) for name in names)

    def _folds(self, complete: bool = True) -> list[BatchRange]:
        base_dir = f"{self.path}/{_FOLDED}"
        names = [
            path.partition("/")[0]
            for path in storage.find(self.spark, base_dir, "*" + "/_SUCCESS" * complete)
        ]
        return sorted(
            BatchRange(*map(int, name.split("-")[:2]), f"{base_dir}/{name}")
            for name in names
        )
