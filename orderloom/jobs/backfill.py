"""Backfill the line table by replaying historical exports in batches, in arrival order."""

import logging
from itertools import groupby

from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_set, count, sort_array

from orderloom.jobs.upsert import upsert_lines
from orderloom.operators.joins import broadcast_if_small, skew_join
from orderloom.operators.lines import merge_exports
from orderloom.sources.month_table import MonthTable
from orderloom.sources.retention import REMOVABLE_REPORT, RewriteRun
from orderloom.sources.storage import scratch_folder, store_wide

log = logging.getLogger(__name__)


def backfill(
    raw_df: DataFrame, file_listing: DataFrame, table: MonthTable
) -> dict[int, RewriteRun]:
    """Upsert `raw_df` in quarterly batches based on file modification time, and return each year's run.

    A batch (`delivery`) is identified by its quarter's start date, and a calendar year's batches form one run. The
    table therefore retains year-end snapshots of each month, listed as removable, but no intermediate versions. Rows
    from files missing from `file_listing` are skipped. Rerunning a completed or interrupted backfill writes only
    what is missing.
    """
    file_quarters = file_listing.selectExpr(
        "file_name AS source_file", "trunc(modified_at, 'quarter') AS delivery"
    )
    (quarters, file_count), runs = (
        file_quarters.agg(sort_array(collect_set("delivery")), count("*")).first(),
        {},
    )
    with scratch_folder(table.spark) as staging_dir:
        staged_df = store_wide(
            skew_join(
                raw_df, broadcast_if_small(file_quarters, file_count), "source_file"
            ),
            staging_dir,
            by="delivery",
        )
        for year, year_quarters in groupby(quarters, lambda quarter: quarter.year):
            run = runs[year] = RewriteRun()
            for quarter in year_quarters:
                with scratch_folder(table.spark) as scratch_dir:
                    lines = merge_exports(
                        staged_df.filter(staged_df.delivery == quarter),
                        in_place=True,
                        folder=scratch_dir,
                    )
                    upsert_lines(
                        table, lines, scratch_dir, run=run, delivery=str(quarter)
                    )
            log.info(
                "%d removed %d old months and left %d in %s",
                year,
                run.removed,
                run.kept,
                table.report(REMOVABLE_REPORT),
            )
    return runs
