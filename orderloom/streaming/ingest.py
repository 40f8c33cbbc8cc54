"""Streaming upserts into the line table.

Each query start is one run. A run deletes the month versions that it wrote and later replaced; superseded versions
from previous runs are only listed.
"""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from orderloom.jobs.upsert import upsert_lines
from orderloom.operators.lines import merge_exports
from orderloom.sources.export_files import read_exports
from orderloom.sources.month_table import MonthTable
from orderloom.sources.retention import RewriteRun
from orderloom.sources.storage import scratch_folder, store_wide
from orderloom.streaming import arrivals


def ingest_rows(
    raw_df: DataFrame, table_path: str, checkpoint_dir: str, interval: str | None = None
) -> StreamingQuery:
    """Upsert a stream of raw export rows into the line table. Precedence follows load order, not arrival order."""
    run = RewriteRun()

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        table = MonthTable.of_lines(batch_df.sparkSession, table_path)
        with scratch_folder(table.spark) as scratch_dir:
            # Spark cannot prune the columns of a micro-batch, so scan it once into a staging table.
            lines_df = merge_exports(
                store_wide(batch_df, scratch_dir), in_place=True, folder=scratch_dir
            )
            upsert_lines(
                table, lines_df, scratch_dir, run=run, delivery=f"batch {batch_id}"
            )

    return arrivals.start(raw_df, upsert_batch, checkpoint_dir, interval)


def ingest_files(
    files_df: DataFrame,
    table_path: str,
    checkpoint_dir: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Upsert a stream of export files into the line table, and record every file in its file report.

    There is no fallback for a missing customer id column, since the result would depend on how files are batched.
    """
    run = RewriteRun()

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        table = MonthTable.of_lines(batch_df.sparkSession, table_path)
        with scratch_folder(table.spark) as scratch_dir:
            exports = read_exports(
                batch_df, folder=scratch_dir, report=table.report("files")
            )
            lines_df = merge_exports(exports.rows, in_place=True, folder=scratch_dir)
            upsert_lines(
                table,
                lines_df,
                scratch_dir,
                whole_files=True,
                run=run,
                delivery=f"batch {batch_id}",
            )

    return arrivals.start(files_df, upsert_batch, checkpoint_dir, interval)
