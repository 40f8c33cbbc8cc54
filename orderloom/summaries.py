"""Order and customer summaries stored alongside an order line table and persisted between runs.

Each summary is a month-partitioned table that records the versions of the source partitions it was built from. A
refresh compares them with the current versions and rebuilds only what changed. Jobs that write order lines do not need
to know about summaries, and an interrupted refresh can safely be rerun.
"""

import hashlib
import json
import logging
from collections.abc import Callable
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, expr, isnotnull, struct

from orderloom.functions.dates import day_of
from orderloom.functions.text import any_of
from orderloom.operators.joins import broadcast_if_small, hint_shuffle_join
from orderloom.operators.lines import (
    customer_lifetimes,
    latest_order_ts,
    order_summaries,
    valid_lines,
    merge_monthly_lifetimes,
)
from orderloom.operators.pruning import OrderLookup
from orderloom.operators.reorders import (
    DEDUCTION_COLUMNS,
    linked_orders,
    reorder_deductions,
    reduce_notes_to_order_ids,
)
from orderloom.periods import Period
from orderloom.rules import DEFAULT_RULES, Rules
from orderloom.schema import HEADER_COLUMNS, LINE_KEY, NOTE_COLUMNS
from orderloom.session import run_concurrently
from orderloom.shop import CORE_COLUMNS, PreparedShop, Shop
from orderloom.sources import storage
from orderloom.sources.month_table import MonthTable
from orderloom.sources.retention import RewriteRun
from orderloom.sources.sales_plan import DEFAULT_PLAN, SalesPlan

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class MonthSummary:
    """A summary `table` whose month partitions are built by applying `summarise` to the same month of `source`."""

    source: MonthTable
    table: MonthTable
    summarise: Callable[[DataFrame], DataFrame]

    @classmethod
    def at(
        cls, path: str, source: MonthTable, summarise: Callable[[DataFrame], DataFrame]
    ) -> "MonthSummary":
        schema = (
            summarise(storage.empty_dataframe(source.spark, source.schema))
            .drop("order_month")
            .schema
        )
        return cls(
            source,
            MonthTable(
                source.spark, path, schema.toNullable().add("order_month", "date")
            ),
            summarise,
        )

    def refresh(self, run: RewriteRun) -> set[date]:
        """Incrementally refresh the summary and return the months that were rebuilt.

        Months are marked "unknown" during the rebuild, so an interrupted run leaves them stale for any source version.
        """
        spark = self.table.spark
        manifest_path = f"{self.table.path}/_sources.json"
        recorded = json.loads(storage.read_text(spark, manifest_path) or "{}")
        current = {
            str(month): version for month, version in self.source.versions().items()
        }
        stale_months = {
            month
            for month in recorded.keys() | current
            if recorded.get(month) != current.get(month)
        }
        if not stale_months:
            return set()
        storage.write_text(
            spark,
            manifest_path,
            json.dumps(recorded | dict.fromkeys(stale_months, "unknown")),
        )
        self.table.recover()
        months = set(map(date.fromisoformat, stale_months))
        with storage.scratch_folder(spark) as folder:
            if stale_months >= current.keys():
                summary_df, months = self.summarise(self.source.read()), months.union(
                    self.table.months()
                )
            else:
                summary_df, months = self._rebuilt(months, folder)
            run.rewrite(self.table, summary_df, months)
        storage.write_text(spark, manifest_path, json.dumps(current))
        return months

    def _rebuilt(
        self, stale_months: set[date], folder: str
    ) -> tuple[DataFrame, set[date]]:
        """Recompute the partitions affected by the source's `stale_months` and return their rows and months."""
        return self.summarise(self.source.read(stale_months)), stale_months


class OrderSummary(MonthSummary):
    """A summary with one row per order, partitioned by the month of the order header.

    An order's lines may span several months, so a stale month can change a row stored in another partition. These few
    cross-month orders are re-aggregated from all their lines, and another partition is rewritten only if one of its
    rows changed. All other orders need only the lines of the stale months.
    """

    def _crossing(self, stale_months: set[date]) -> DataFrame:
        """Return a superset of the ids of orders that have or had a sale in `stale_months` and have one elsewhere.

        The other months are unchanged, so the stored summary rows show which orders have sales in them.
        """
        in_one_month = expr(
            "trunc(date(first_line_ts), 'month') = trunc(date(last_line_ts), 'month')"
        )
        candidates = self.table.read().filter(
            ~(col("order_month").isin(*stale_months) & in_one_month)
        )
        overlaps_stale = any_of(
            expr(
                f"first_line_ts < TIMESTAMP_NTZ '{month.end}' AND last_line_ts >= TIMESTAMP_NTZ '{month.start}'"
            )
            for month in map(Period.months, stale_months)
        )
        new_overlap_ids = OrderLookup(self.source.read(stale_months)).pick(
            candidates.filter(~overlaps_stale).select("order_id")
        )
        return (
            candidates.filter(overlaps_stale).select("order_id").union(new_overlap_ids)
        )

    def _rebuilt(
        self, stale_months: set[date], folder: str
    ) -> tuple[DataFrame, set[date]]:
        cross_month = OrderLookup(storage.store(self._crossing(stale_months), folder))
        summary_df = self.summarise(self.source.read(stale_months))
        if not cross_month.occurrences:
            return summary_df, stale_months
        stored_df = self.table.read()
        is_stale = col("order_month").isin(*stale_months)
        recomputed_df = storage.store(
            self.summarise(cross_month.pick(self.source.read())).select(
                *stored_df.columns
            ),
            folder,
        )
        comparison_df = recomputed_df.filter(~is_stale).unionByName(
            cross_month.pick(stored_df.filter(~is_stale))
        )
        changed_df = (
            comparison_df.groupBy(*stored_df.columns).count().filter("count = 1")
        )
        changed_months = changed_df.agg(collect_set("order_month")).first()[0]
        order_ids = broadcast_if_small(cross_month.ids, cross_month.occurrences)
        months = stale_months.union(changed_months)
        remaining_df = summary_df.unionByName(self.table.read(changed_months)).join(
            order_ids, "order_id", "left_anti"
        )
        return (
            recomputed_df.filter(col("order_month").isin(*months)).unionByName(
                remaining_df
            ),
            months,
        )


def _extract_order_mentions(lines: DataFrame) -> DataFrame:
    """Return the few `lines` whose notes mention an order, with the notes reduced to those order ids."""
    mentions = reduce_notes_to_order_ids(
        lines.filter(any_of(map(isnotnull, NOTE_COLUMNS)))
    ).filter("order_note IS NOT NULL")
    return mentions.select(*LINE_KEY, *NOTE_COLUMNS, "order_month")


class Summaries:
    """The full-history summaries used by reports: `orders`, `mentions`, and monthly customer and product aggregates.

    They depend on which statuses count as a sale, so each status configuration has its own set of summaries.
    """

    def __init__(self, lines: MonthTable, rules: Rules = DEFAULT_RULES):
        statuses = json.dumps(
            [sorted(rules.paid_statuses), sorted(rules.cancelled_statuses)]
        )
        folder = f"{lines.path}/_summaries/{hashlib.sha256(statuses.encode()).hexdigest()[:12]}"
        filter_sales = partial(valid_lines, rules=rules)
        monthly_lifetimes = partial(customer_lifetimes, also_by=["order_month"])

        def summarise_orders(df: DataFrame) -> DataFrame:
            return order_summaries(
                filter_sales(df),
                HEADER_COLUMNS,
                F.min("order_ts").alias("first_line_ts"),
            )

        def get_latest_sales(df: DataFrame) -> DataFrame:
            return (
                filter_sales(df)
                .groupBy("product_name", "order_month")
                .agg(F.max("order_ts").alias("order_ts"))
            )

        self.orders = OrderSummary.at(f"{folder}/orders", lines, summarise_orders)
        self.customer_orders = MonthSummary.at(
            f"{folder}/customer_orders", self.orders.table, monthly_lifetimes
        )
        self.customer_lines = MonthSummary.at(
            f"{folder}/customer_lines",
            lines,
            lambda df: monthly_lifetimes(filter_sales(df)),
        )
        self.products = MonthSummary.at(f"{folder}/products", lines, get_latest_sales)
        self.mentions = MonthSummary.at(
            f"{folder}/mentions", lines, _extract_order_mentions
        )

    @property
    def tables(self) -> list[MonthTable]:
        """The tables that store the summaries."""
        summaries = (
            self.orders,
            self.customer_orders,
            self.customer_lines,
            self.products,
            self.mentions,
        )
        return [summary.table for summary in summaries]

    def refresh(self, run: RewriteRun | None = None) -> set[date]:
        """Refresh all summaries and return the months that were rebuilt in any of them."""
        run = run or RewriteRun()
        spark = self.orders.source.spark
        return set().union(
            *run_concurrently(
                spark,
                partial(self.refresh_sales, run),
                partial(self.mentions.refresh, run),
            )
        )

    def refresh_sales(self, run: RewriteRun) -> set[date]:
        """Refresh all summaries except `mentions`, which none of the others depend on."""
        lines = self.orders.source
        months_per_task = run_concurrently(
            lines.spark,
            lambda: self.orders.refresh(run) | self.customer_orders.refresh(run),
            partial(self.customer_lines.refresh, run),
            partial(self.products.refresh, run),
        )
        months = set().union(*months_per_task)
        log.info("Rebuilt the summaries of %d months of %s", len(months), lines.path)
        return months


class StoredShop(Shop):
    """A shop backed by a month-partitioned `table`. Its reports maintain and read summaries stored alongside it."""

    def __init__(
        self,
        table: MonthTable,
        plan: SalesPlan = DEFAULT_PLAN,
        rules: Rules = DEFAULT_RULES,
        as_of: date | None = None,
    ):
        super().__init__(table.read(), plan, rules, as_of)
        self.table = table

    def prepared(self, folder: str) -> PreparedShop:
        """Prepare the shop for reporting. Summaries cover all lines, so a point-in-time report cannot use them."""
        return super().prepared(folder) if self.as_of else SummarisedShop(self, folder)


class SummarisedShop(PreparedShop):
    """A stored shop prepared from its refreshed summaries. `rebuilt` holds the months that were recomputed."""

    def __init__(self, shop: StoredShop, folder: str):
        self._summaries = Summaries(shop.table, shop.rules)
        self._run = RewriteRun()
        super().__init__(shop, folder)

    @property
    def linked_lines(self) -> DataFrame:
        """The lines of linked orders. Notes come from the summary, so only changed months have theirs scanned."""
        mentions = self._summaries.mentions.table.read()
        join_key = struct(*LINE_KEY).alias("line")
        lines = self._source.lines_of_orders(linked_orders(mentions)).drop(
            *NOTE_COLUMNS
        )
        return lines.select("*", join_key).join(
            hint_shuffle_join(mentions.select(join_key, *NOTE_COLUMNS)), "line", "left"
        )

    def _deduct(self) -> DataFrame:
        self._summaries.mentions.refresh(self._run)
        linked_df = storage.checkpoint(
            self.linked_lines.select(*CORE_COLUMNS, *DEDUCTION_COLUMNS)
        )
        return reorder_deductions(linked_df, self.rules)

    def _sum_up(self) -> None:
        summaries = self._summaries
        self.rebuilt, self.newest_line_ts, self.line_count = run_concurrently(
            self.spark,
            partial(summaries.refresh_sales, self._run),
            lambda: latest_order_ts(_read_latest_month(self._source.table)),
            self.lines.count,
        )
        self.orders = summaries.orders.table.read()
        self.product_sales = summaries.products.table.read()
        self.line_customers = merge_monthly_lifetimes(
            summaries.customer_lines.table.read()
        )
        self.customers, self._last_sale_day = run_concurrently(
            self.spark,
            lambda: storage.store(
                merge_monthly_lifetimes(summaries.customer_orders.table.read()),
                self.folder,
            ),
            lambda: _read_latest_month(summaries.products.table)
            .agg(F.max(day_of()))
            .first()[0],
        )


def _read_latest_month(table: MonthTable) -> DataFrame:
    """Read the latest non-empty month partition."""
    return table.read([next(filter(table.holds, reversed(table.months())), None)])
