"""Command-line interface with one subcommand per job."""

import argparse
import json
import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit

from orderloom.jobs import archive, compaction, daily, load, monthly, stores, upsert
from orderloom.jobs.refresh import RefreshJob
from orderloom.operators.joins import stack
from orderloom.operators.reconciliation import reconcile_orders
from orderloom.periods import parse_month
from orderloom.plans.catalogue import QUERIES
from orderloom.rules import DEFAULT_RULES, Rules
from orderloom.session import build_session
from orderloom.shop import ExportShop, Shop
from orderloom.sources import retention
from orderloom.sources.export_files import list_export_folder, read_exports
from orderloom.sources.month_table import MonthTable
from orderloom.sources.plan_files import read_plan
from orderloom.sources.sales_plan import DEFAULT_PLAN, SalesPlan
from orderloom.sources.storage import own_checkpoints, shared_folder
from orderloom.streaming import arrivals, ingest, views
from orderloom.summaries import StoredShop, Summaries

log = logging.getLogger(__name__)

VIEWS = {
    "daily-revenue": views.DailyRevenue,
    "unpaid-watch": views.UnpaidOrders,
    "customer-history": views.CustomerHistory,
    "agent-revenue": views.AgentRevenue,
}


def _parse_month(text: str) -> str:
    parse_month(text)
    return text


def _load_rules(path: str) -> Rules:
    with open(path, encoding="utf-8") as file:
        return Rules(**json.load(file))


OPTIONS = {
    "--exports": {"required": True, "help": "folder of CSV and .xlsx exports"},
    "--table": {"required": True, "help": "the line table"},
    "--buckets": {
        "type": int,
        "help": "deal a new table's orders into so many buckets, which spares a shuffle",
    },
    "--orders": {"required": True, "nargs": "+", "help": "order ids"},
    "--file-report": {
        "help": "new folder for the list of files with their rows or problems, as JSON lines"
    },
    "--archive": {"required": True, "help": "the month archive"},
    "--reports": {"required": True, "help": "folder in which reports are published"},
    "--plan": {"help": "the sales plan, a JSON file; default targets without it"},
    "--rules": {
        "type": _load_rules,
        "default": DEFAULT_RULES,
        "help": "local JSON file that overrides fields of Rules",
    },
    "--as-of": {
        "type": date.fromisoformat,
        "help": "report on this day instead of that of the newest line",
    },
    "--run-time": {
        "type": datetime.fromisoformat,
        "help": "the shop's wall-clock time; this machine's by default",
    },
    "--catch-up": {
        "action": "store_true",
        "help": "do nothing if the day already has a finished run",
    },
    "--month": {"type": _parse_month, "help": "YYYY-MM; last month by default"},
    "--months": {
        "type": _parse_month,
        "nargs": "*",
        "default": [],
        "help": "YYYY-MM ...; last month by default",
    },
    "--force": {
        "action": "store_true",
        "help": "replace the month even if it is archived",
    },
    "--progress": {
        "required": True,
        "help": "folder in which the stream records what it has read",
    },
    "--interval": {
        "help": "keep running and look for input this often, such as '10 minutes'"
    },
    "--rows": {
        "required": True,
        "help": "folder in which raw export rows arrive as Parquet files",
    },
    "--folder": {"required": True, "help": "folder in which the view is kept"},
    "--data": {"required": True, "help": "data folder with the input tables"},
    "--output": {
        "help": "write the result here as a new Parquet table instead of showing its first rows"
    },
    "view": {"choices": sorted(VIEWS)},
    "query": {
        "choices": sorted(QUERIES),
        "metavar": "NAME",
        "help": "one of: %(choices)s",
    },
}


def _load_plan(spark: SparkSession, args: argparse.Namespace) -> SalesPlan:
    return read_plan(spark, args.plan) if args.plan else DEFAULT_PLAN


def _load_shop(spark: SparkSession, args: argparse.Namespace) -> Shop:
    return StoredShop(
        MonthTable.of_lines(spark, args.table),
        _load_plan(spark, args),
        args.rules,
        args.as_of,
    )


def _write_or_show(df: DataFrame, args: argparse.Namespace) -> None:
    if args.output:
        df.write.parquet(args.output)
    else:
        df.show(truncate=False)


def _run_load(spark: SparkSession, args: argparse.Namespace) -> None:
    """Build the line table from a folder of exports."""
    table = MonthTable.of_lines(spark, args.table)
    if args.buckets is not None:
        table.use_buckets(args.buckets)
    result = load.load_exports(list_export_folder(spark, args.exports), table)
    if args.file_report:
        result.files.write.json(args.file_report)


def _run_upsert(spark: SparkSession, args: argparse.Namespace) -> None:
    """Upsert a folder of new exports into the line table."""
    table = MonthTable.of_lines(spark, args.table)
    upsert.upsert_exports(
        list_export_folder(spark, args.exports), table, shared_folder(spark)
    )


def _run_watch(spark: SparkSession, args: argparse.Namespace) -> None:
    """Incrementally ingest the exports added to a folder since the last run."""
    files = arrivals.read_file_stream(spark, args.exports)
    ingest.ingest_files(
        files, args.table, args.progress, args.interval
    ).awaitTermination()


def _run_removable(spark: SparkSession, args: argparse.Namespace) -> None:
    """List the superseded, removable month partitions of the line table and its summaries. Nothing is deleted."""
    line_table = MonthTable.of_lines(spark, args.table)
    removable_dfs = []
    for table in (line_table, *Summaries(line_table, args.rules).tables):
        retention.report_removable(table)
        full_path = concat(lit(f"{table.path}/"), "folder")
        removable_dfs.append(
            retention.removable_months(table).withColumn("folder", full_path)
        )
    _write_or_show(stack(removable_dfs), args)


def _run_lookup(spark: SparkSession, args: argparse.Namespace) -> None:
    """Look up all lines for the given order ids in the line table."""
    _write_or_show(
        MonthTable.of_lines(spark, args.table)
        .read()
        .filter(col("order_id").isin(args.orders)),
        args,
    )


def _run_reconcile(spark: SparkSession, args: argparse.Namespace) -> None:
    """List the merged orders that no longer match their latest export."""
    files = list_export_folder(spark, args.exports)
    _write_or_show(reconcile_orders(read_exports(files).rows, files, args.rules), args)


def _run_view(spark: SparkSession, args: argparse.Namespace) -> None:
    """Refresh a streaming view and show its first rows."""
    view = VIEWS[args.view](spark, args.folder, args.rules)
    view.follow(
        arrivals.read_row_stream(spark, args.rows), args.interval
    ).awaitTermination()
    view.read().show(truncate=False)


def _run_archive(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Write a closed month to the archive."""
    table = MonthTable.of_archive(spark, args.archive)
    return (
        archive.archive_month(
            _load_shop(spark, args), table, args.month, args.force
        ).outcome
        == "empty"
    )


def _run_restate(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Rebuild archived months from the line table."""
    results = archive.restate_months(
        _load_shop(spark, args), MonthTable.of_archive(spark, args.archive), args.months
    )
    return any(result.outcome != "stored" for result in results)


def _run_compact(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Compact a month's exports into the archive and rebuild the line table without those files."""
    table = MonthTable.of_lines(spark, args.table)
    exports = read_exports(
        list_export_folder(spark, args.exports), report=table.report("files")
    )
    shop = ExportShop(exports.identified_rows(), rules=args.rules)
    result = compaction.compact_month(
        shop, MonthTable.of_archive(spark, args.archive), table, args.month
    )
    return result.archived.outcome != "stored"


def _run_stores(spark: SparkSession, args: argparse.Namespace) -> None:
    """Publish month-to-date reports for every store with exports in a folder."""
    stores.refresh_stores(
        list_export_folder(spark, args.exports), args.reports, args.rules
    ).table("stores").show()


def _run_review_stores(spark: SparkSession, args: argparse.Namespace) -> None:
    """Publish closed-month reports for every store with exports in a folder."""
    stores.review_stores(
        list_export_folder(spark, args.exports),
        args.reports,
        args.run_time.date(),
        args.rules,
    )


def _run_daily(spark: SparkSession, args: argparse.Namespace) -> None:
    """Publish the dashboard from the line table and archive last month."""
    table = MonthTable.of_archive(spark, args.archive)
    daily.summarise_dashboard(
        daily.run_daily_report(
            _load_shop(spark, args), table, args.reports, args.run_time
        )
    ).show(vertical=True)


def _run_review(spark: SparkSession, args: argparse.Namespace) -> None:
    """Publish the review of the closed months from the line table."""
    monthly.monthly_review(_load_shop(spark, args), args.reports, args.run_time)


def _run_refresh(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run the end-to-end pipeline from a folder of exports to the archive and reports."""
    job = RefreshJob(
        MonthTable.of_archive(spark, args.archive),
        args.reports,
        _load_plan(spark, args),
        args.rules,
    )
    job.run_on_files(
        list_export_folder(spark, args.exports), args.run_time, args.catch_up
    )


def _run_query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a predefined query on a data folder."""
    _write_or_show(QUERIES[args.query](spark, args.data), args)


# Maps each command to its handler and options. A handler returns True if any part of its work failed.
COMMANDS: dict[
    str, tuple[Callable[[SparkSession, argparse.Namespace], bool | None], str]
] = {
    "load": (_run_load, "--exports --table --buckets --file-report"),
    "upsert": (_run_upsert, "--exports --table"),
    "watch": (_run_watch, "--exports --table --progress --interval"),
    "removable": (_run_removable, "--table --rules --output"),
    "look-up": (_run_lookup, "--table --orders --output"),
    "reconcile": (_run_reconcile, "--exports --rules --output"),
    "view": (_run_view, "view --rows --folder --interval --rules"),
    "archive": (_run_archive, "--table --archive --month --force"),
    "restate": (_run_restate, "--table --archive --months"),
    "compact": (_run_compact, "--exports --archive --table --month --rules"),
    "stores": (_run_stores, "--exports --reports --rules"),
    "review-stores": (_run_review_stores, "--exports --reports --rules --run-time"),
    "daily": (
        _run_daily,
        "--table --archive --reports --plan --rules --as-of --run-time",
    ),
    "review": (_run_review, "--table --reports --plan --rules --as-of --run-time"),
    "refresh": (
        _run_refresh,
        "--exports --archive --reports --plan --rules --run-time --catch-up",
    ),
    "query": (_run_query, "query --data --output"),
}


def parse_arguments(argv: Sequence[str] | None) -> argparse.Namespace:
    """Parse the command and its options, exiting on invalid arguments before Spark starts."""
    parser = argparse.ArgumentParser(
        prog="orderloom", description="Order analytics on Spark."
    )
    parser.set_defaults(plan=None, rules=DEFAULT_RULES, as_of=None, run_time=None)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, (handler, options) in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(action=handler)
        for option in options.split():
            subparser.add_argument(option, **OPTIONS[option])
    args = parser.parse_args(argv)
    args.run_time = args.run_time or datetime.now()
    return args


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    args = parse_arguments(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("orderloom").setLevel(logging.INFO)
    spark = build_session()
    try:
        with own_checkpoints(spark):
            return 1 if args.action(spark, args) else 0
    except load.NoUsableDataError as exc:
        log.error("%s", exc)
        return 1
