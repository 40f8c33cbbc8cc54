"""End-to-end pipeline from exports to published reports, scheduled twice a day and as a catch-up after downtime."""

import json
import logging
from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from orderloom.jobs.archive import last_month
from orderloom.jobs.daily import publish_and_archive
from orderloom.jobs.monthly import publish_review
from orderloom.rules import DEFAULT_RULES, Rules
from orderloom.shop import ExportShop, PreparedShop
from orderloom.sources import storage
from orderloom.sources.downloads import (
    count_superseded,
    classify_downloads,
    drop_superseded,
)
from orderloom.sources.export_files import read_exports
from orderloom.sources.month_table import MonthTable
from orderloom.sources.sales_plan import DEFAULT_PLAN, SalesPlan

log = logging.getLogger(__name__)

RUN_LOG_SCHEMA = """
    run_day date, files_dropped bigint, line_count bigint, report_day date, rev bigint, orders bigint,
    achievement_pct double, lines_archived bigint, is_stale boolean
"""


@dataclass(frozen=True)
class RefreshJob:
    """Job that keeps the archive and the reports in `folder` up to date."""

    archive: MonthTable
    folder: str
    plan: SalesPlan = DEFAULT_PLAN
    rules: Rules = DEFAULT_RULES

    @property
    def spark(self) -> SparkSession:
        """The archive's Spark session."""
        return self.archive.spark

    def _log_entry(self, run_time: datetime) -> str:
        return f"{self.folder}/runs/{run_time.date()}.json"

    def _is_due(self, run_time: datetime, catch_up: bool) -> bool:
        if catch_up and storage.exists(self.spark, self._log_entry(run_time)):
            log.info("The run of %s has finished already", run_time.date())
            return False
        return True

    def _archives_today(self, month: date, run_time: datetime) -> bool:
        """Return whether `month` is due for archiving on the run day. A marker file records it for same-day reruns."""
        marker_path = f"{self.folder}/archiving/{run_time.date()}-{month:%Y-%m}"
        if not self.archive.holds(month):
            storage.write_text(self.spark, marker_path, "")
        return storage.exists(self.spark, marker_path)

    def run_on_files(
        self, files: DataFrame, run_time: datetime, catch_up: bool = False
    ) -> bool:
        """Read the export files, record each in the `files` report table, and call `run`.

        Superseded downloads are skipped before decoding.
        """
        if not self._is_due(run_time, catch_up):
            return False
        listing_df = files.select("file_name", "modified_at")
        current_files_df = drop_superseded(
            files, classify_downloads(listing_df, self.rules), "file_name"
        )
        with storage.scratch_folder(self.spark) as scratch_dir:
            exports = read_exports(
                current_files_df, folder=scratch_dir, report=f"{self.folder}/files"
            )
            return self.run(exports.identified_rows(), listing_df, run_time)

    def run(
        self,
        raw_df: DataFrame,
        listing_df: DataFrame,
        run_time: datetime,
        catch_up: bool = False,
    ) -> bool:
        """Refresh the archive and reports from raw rows and their file listing. Return False if the run is skipped.

        A `catch_up` run is skipped if a run has already completed that day. The run log is written last,
        so an interrupted run is simply retried.
        """
        if not self._is_due(run_time, catch_up):
            return False
        classified_df = storage.checkpoint(classify_downloads(listing_df, self.rules))
        shop = ExportShop(drop_superseded(raw_df, classified_df), self.plan, self.rules)
        with storage.scratch_folder(self.spark) as scratch_dir:
            prepared_shop = PreparedShop(shop, scratch_dir)
            month = last_month(prepared_shop)
            archives_today = self._archives_today(month, run_time)
            dashboard = publish_and_archive(
                prepared_shop, self.archive, self.folder, run_time
            )
            if run_time.day == 1:
                publish_review(prepared_shop, self.folder, run_time)

        kpi = dashboard.table("mtd_kpi").first()
        summary = {
            "run_day": run_time.date(),
            "files_dropped": count_superseded(classified_df),
            "line_count": prepared_shop.line_count,
            **{
                name: kpi[name]
                for name in ("report_day", "rev", "orders", "achievement_pct")
            },
            "lines_archived": (
                self.archive.read([month]).count() if archives_today else 0
            ),
            "is_stale": dashboard.about["is_stale"],
        }
        storage.write_text(
            self.spark, self._log_entry(run_time), json.dumps(summary, default=str)
        )
        return True

    def finished_runs(self) -> DataFrame:
        """Return the run log, with one row for the latest completed run of each day."""
        if not storage.exists(self.spark, f"{self.folder}/runs"):
            return storage.empty_dataframe(
                self.spark, StructType.fromDDL(RUN_LOG_SCHEMA)
            )
        return self.spark.read.schema(RUN_LOG_SCHEMA).json(f"{self.folder}/runs")
