"""Reclaim the storage used by replaced partitions of a month table.

Late cancellations make rewrites routine, and each leaves the old partition behind, including its personal data. A run
deletes versions it wrote itself as soon as it replaces them, so it leaves at most one old version per month regardless
of the number of batches. Versions written by earlier runs are only reported, for the storage owner to delete.
"""

import json
import logging
from collections.abc import Collection
from dataclasses import dataclass, field
from datetime import date
from threading import Lock

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_contains, col, isnotnull, when
from pyspark.sql.types import StructType

from orderloom.functions.nested import typed_literal
from orderloom.sources import storage
from orderloom.sources.month_table import (
    PARTITION_PREFIX,
    REPLACED_PREFIX,
    MonthTable,
    new_swap_folder,
    version_of,
)

log = logging.getLogger(__name__)

REMOVABLE_REPORT = "removable.json"

_REMOVABLE_SCHEMA = "folder string, order_month date, bytes bigint, problem string"
_CHANGE_SCHEMA = "order_month date, version string, line_count bigint, replaces string, delivery string, swap string"


@dataclass
class RewriteRun:
    """A job run that rewrites partitions. Its writes are tracked only in memory, so later runs cannot delete them.

    `removed` and `kept` count the versions it has replaced. `problems` maps folders to their deletion errors.
    """

    removed: int = 0
    kept: int = 0
    problems: dict[str, str] = field(default_factory=dict)
    _written: set[str] = field(default_factory=set)
    _reported: set[str] = field(default_factory=set)
    _counting: Lock = field(default_factory=Lock)

    def rewrite(
        self,
        table: MonthTable,
        df: DataFrame,
        months: Collection[date],
        delivery: str | None = None,
    ) -> None:
        """Call `MonthTable.rewrite`, then delete replaced versions written by this run and report the rest.

        A failed deletion is not fatal: that version is also reported, along with the error.
        """
        spark = table.spark
        swap_folder = new_swap_folder()
        self._written.update(table.rewrite(df, months, delivery, swap_folder).values())
        replaced_folders = storage.find(
            spark, table.path, f"{swap_folder}/{REPLACED_PREFIX}*"
        )
        num_kept = sum(
            not self._remove_if_own(table, folder) for folder in replaced_folders
        )
        with self._counting:
            self.kept, self.removed = (
                self.kept + num_kept,
                self.removed + len(replaced_folders) - num_kept,
            )
        if not num_kept:
            self._remove(table, swap_folder)
        if num_kept or table.path not in self._reported:
            report_removable(table, self.problems)
            self._reported.add(table.path)
        log.info(
            "Removed %d and kept %d replaced months of %s",
            len(replaced_folders) - num_kept,
            num_kept,
            table.path,
        )

    def _remove_if_own(self, table: MonthTable, folder: str) -> bool:
        """Delete a replaced partition if its folder contains exactly the files that this run wrote."""
        version = version_of(storage.find(table.spark, table.path, f"{folder}/*"))
        return version in self._written and self._remove(table, folder)

    def _remove(self, table: MonthTable, folder: str) -> bool:
        try:
            storage.remove_own_folder(table.spark, f"{table.path}/{folder}")
        except (OSError, Py4JJavaError) as error:
            self.problems[folder] = str(getattr(error, "java_exception", error))
            log.warning(
                "Could not remove %s of %s: %s",
                folder,
                table.path,
                self.problems[folder],
            )
        return folder not in self.problems


def report_removable(table: MonthTable, errors: dict[str, str] | None = None) -> None:
    """List in the table's report `removable.json` every month folder that it holds but does not use.

    They are the replaced months, and any that were staged for a rewrite which never began. The list comes from
    storage, so it shrinks once they have been removed. Folders are relative to the table.
    """
    table.recover()
    spark = table.spark
    path = table.report(REMOVABLE_REPORT)
    previous_entries = map(
        json.loads, (storage.read_text(spark, path) or "").splitlines()
    )
    cached = {entry["folder"]: entry for entry in previous_entries}

    def build_entry(folder: str) -> dict:
        size = storage.folder_size(spark, f"{table.path}/{folder}")
        return {
            "folder": folder,
            "order_month": folder[-10:],
            "bytes": size,
            "problem": (errors or {}).get(folder),
        }

    unused = storage.find(
        spark, table.path, f"_swaps/*/{{{REPLACED_PREFIX},{PARTITION_PREFIX}}}*"
    )
    storage.write_text(
        spark,
        path,
        "\n".join(
            json.dumps(cached.get(folder) or build_entry(folder)) for folder in unused
        ),
    )


def _read_report(table: MonthTable, name: str, schema: str) -> DataFrame:
    if not storage.exists(table.spark, table.report(name)):
        return storage.empty_dataframe(table.spark, StructType.fromDDL(schema))
    return table.spark.read.schema(schema).json(table.report(name))


def removable_months(table: MonthTable) -> DataFrame:
    """Return (folder, order_month, bytes, problem) for each unused partition in the latest report."""
    return _read_report(table, REMOVABLE_REPORT, _REMOVABLE_SCHEMA)


def month_versions(table: MonthTable) -> DataFrame:
    """Return the history of partition versions written by rewrites.

    Each row has the month, the line count, the deliveries that wrote and replaced the version, and its state:
    'current', 'listed' (reported as removable but still in storage) or 'removed'.
    """
    changes = _read_report(table, "versions", _CHANGE_SCHEMA)
    replacements = changes.selectExpr(
        "replaces AS version",
        "delivery AS replaced_by",
        f"concat(swap, '/{REPLACED_PREFIX}', order_month) AS folder",
    )
    versions = changes.filter("version IS NOT NULL").join(
        replacements, "version", "left"
    )
    is_current = array_contains(
        typed_literal(list(table.versions().values()), "array<string>"), col("version")
    )
    return versions.join(
        removable_months(table).select("folder", "bytes"), "folder", "left"
    ).select(
        "order_month",
        col("delivery").alias("written_by"),
        "line_count",
        "replaced_by",
        when(is_current, "current")
        .when(isnotnull("bytes"), "listed")
        .otherwise("removed")
        .alias("state"),
    )
