"""A plain Parquet table partitioned by order_month and updated by partition overwrite. One writer at a time."""

import hashlib
import json
import uuid
from collections import defaultdict
from collections.abc import Collection, Iterable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, collect_set, count, count_distinct
from pyspark.sql.types import StructType

from orderloom.schema import ARCHIVE_SCHEMA, LINE_SCHEMA
from orderloom.sources import storage
from orderloom.sources.layout import TableLayout

PARTITION_PREFIX = "order_month="
REPLACED_PREFIX = "replaced-"


def version_of(files: Iterable[str]) -> str:
    """Hash a partition's month and file names into a version id that is unaffected by moving its folder.

    Spark generates new file names for every write but may reuse them across partitions, so the month is included.
    """
    names = sorted(
        f"{folder[-10:]}/{name}"
        for folder, _, name in (file.rpartition("/") for file in files)
    )
    return hashlib.sha256("/".join(names).encode()).hexdigest()[:32]


@dataclass(frozen=True)
class MonthTable:
    """A month-partitioned table at `path`, with its first column as the lookup key. Readable by any Parquet reader."""

    spark: SparkSession
    path: str
    schema: StructType

    @classmethod
    def of_lines(cls, spark: SparkSession, path: str) -> "MonthTable":
        """Return a table of merged order lines, including each line's source file and row."""
        return cls(spark, path, LINE_SCHEMA)

    @classmethod
    def of_archive(cls, spark: SparkSession, path: str) -> "MonthTable":
        """Return an archive table of completed months."""
        return cls(spark, path, ARCHIVE_SCHEMA)

    @property
    def layout(self) -> TableLayout:
        """The table's file layout, stored as table metadata so that all jobs use the same one."""
        return TableLayout(
            self.schema,
            **json.loads(storage.read_text(self.spark, self._layout_note) or "{}"),
        )

    def use_buckets(self, num_buckets: int) -> None:
        """Set the number of buckets per partition. It can only be changed while the table has no partitions."""
        if num_buckets < 1 or (self.months() and self.layout.buckets != num_buckets):
            raise ValueError(
                f"{self.path} cannot be given {num_buckets} buckets; that takes a new table and at least one"
            )
        storage.write_text(
            self.spark, self._layout_note, json.dumps({"buckets": num_buckets})
        )

    def months(self) -> list[date]:
        """List the months that have a partition, including empty partitions."""
        return [
            date.fromisoformat(name[-10:])
            for name in storage.find(self.spark, self.path, f"{PARTITION_PREFIX}*")
        ]

    def versions(self) -> dict[date, str]:
        """Return each month's current version from a single file listing. Any write to a month changes its version."""
        files_by_month = defaultdict(list)
        for file in storage.find(
            self.spark, self.path, f"{PARTITION_PREFIX}*/*.parquet"
        ):
            files_by_month[date.fromisoformat(file.partition("/")[0][-10:])].append(
                file
            )
        return {month: version_of(files) for month, files in files_by_month.items()}

    def read(self, months: Collection[date] | None = None) -> DataFrame:
        """Read the current table, optionally filtered to `months`. The result is empty before the first write."""
        if not self.months():
            return storage.empty_dataframe(self.spark, self.schema)
        df = self.layout.read(self.spark, self.path)
        return df if months is None else df.filter(col("order_month").isin(*months))

    def holds(self, month: date) -> bool:
        """Return whether the table has any rows for `month`."""
        return month in self.months() and not self.read([month]).isEmpty()

    def size(self, months: Collection[date] | None = None) -> tuple[int, int]:
        """Return the line count and distinct order count, optionally filtered to `months`."""
        return tuple(
            self.read(months).agg(count("*"), count_distinct("order_id")).first()
        )

    def report(self, name: str) -> str:
        """Return the path of a job report stored alongside the partitions but hidden from readers of the table."""
        return f"{self.path}/_reports/{name}"

    def replace(self, df: DataFrame, months: Collection[date] = ()) -> set[date]:
        """Overwrite the partitions present in `df` and return their months. Any others in `months` are truncated."""
        layout, observation = self.layout, Observation()
        if layout.buckets:
            return set(self.rewrite(df, months))
        with storage.small_splits(df.sparkSession):
            writer = layout.writer(
                layout.dealt(df).observe(
                    observation, collect_set("order_month").alias("months")
                )
            )
            writer.option("partitionOverwriteMode", "dynamic").save(
                self.path, mode="overwrite"
            )
        written_months = set(observation.get["months"])
        for month in set(months) - written_months:
            empty_df = storage.empty_dataframe(self.spark, self.schema).drop(
                "order_month"
            )
            empty_df.write.parquet(self._folder(month), mode="overwrite")
        return written_months

    def rewrite(
        self,
        df: DataFrame,
        months: Collection[date],
        delivery: str | None = None,
        swap_folder: str | None = None,
    ) -> dict[date, str]:
        """Overwrite `months` and any other partitions in `df`, and return the new versions.

        `df` may read from the partitions it replaces. New partitions are written once, to `swap_folder` under the
        table, and marked as pending. They are then swapped in by renaming, which `recover` can complete after an
        interruption. The old partitions remain in `swap_folder`. The change is logged in the `versions` report under
        the `delivery` name.
        """
        self.recover()
        swap_folder = swap_folder or new_swap_folder()
        staging_table = MonthTable(
            self.spark, f"{self.path}/{swap_folder}", self.schema
        )
        self.layout.write(df, staging_table.path)
        old_versions = self.versions()
        new_versions = staging_table.versions()
        line_counts = dict(
            staging_table.read().groupBy("order_month").count().collect()
        )
        changes = [
            {
                "order_month": str(month),
                "version": new_versions.get(month),
                "line_count": line_counts.get(month),
                "replaces": old_versions.get(month),
                "delivery": delivery,
                "swap": swap_folder,
            }
            for month in sorted({*months, *new_versions})
        ]
        pending = {
            "swap": swap_folder,
            "emptied": sorted(map(str, set(months) - set(new_versions))),
            "changes": changes,
        }
        storage.write_text(self.spark, self._pending_note, json.dumps(pending))
        self.recover()
        return new_versions

    def recover(self) -> None:
        """Complete a rewrite that was staged but not fully committed. Every step is idempotent."""
        pending = json.loads(storage.read_text(self.spark, self._pending_note) or "{}")
        if not pending:
            return
        staging_table = MonthTable(
            self.spark, f"{self.path}/{pending['swap']}", self.schema
        )
        existing_months = self.months()
        staged_months = staging_table.months()
        for month in (*staged_months, *map(date.fromisoformat, pending["emptied"])):
            if month in existing_months:
                storage.rename(
                    self.spark,
                    self._folder(month),
                    f"{staging_table.path}/{REPLACED_PREFIX}{month}",
                )
            if month in staged_months:
                storage.rename(
                    self.spark, staging_table._folder(month), self._folder(month)
                )
        changelog_path = (
            f"{self.report('versions')}/{pending['swap'].rpartition('/')[2]}.json"
        )
        storage.write_text(
            self.spark,
            changelog_path,
            "\n".join(map(json.dumps, pending.get("changes", []))),
        )
        storage.write_text(self.spark, self._pending_note, "{}")

    def _folder(self, month: date) -> str:
        return f"{self.path}/{PARTITION_PREFIX}{month}"

    @property
    def _pending_note(self) -> str:
        return f"{self.path}/_pending.json"

    @property
    def _layout_note(self) -> str:
        return f"{self.path}/_layout.json"


def new_swap_folder() -> str:
    """Return a unique folder path, relative to the table, for one rewrite's staged and replaced partitions."""
    return f"_swaps/{uuid.uuid4().hex}"
