"""Incremental views. Each matches its batch equivalent over all rows so far, regardless of batch boundaries."""

from datetime import timedelta
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    collect_set,
    concat,
    count,
    desc,
    expr,
    get,
    min_by,
    sort_array,
    struct,
    when,
)

from orderloom.functions.dates import day_of, end_of_day, hours_between, seconds_between
from orderloom.functions.numeric import truncate_or_zero
from orderloom.functions.status import is_unpaid
from orderloom.operators.channels import with_source
from orderloom.operators.joins import broadcast_if_small, semi_join, combine_summaries
from orderloom.operators.lines import exclude_guests, deduplicate_lines, load_order
from orderloom.operators.pruning import OrderLookup
from orderloom.operators.ranking import first_within, top_within
from orderloom.operators.reorders import (
    DEDUCTION_COLUMNS,
    credit_agents,
    linked_orders,
    extract_order_links,
    reorder_deductions,
    reduce_notes_to_order_ids,
)
from orderloom.sources.storage import checkpoint
from orderloom.streaming.batch_table import BatchTable
from orderloom.streaming.live_view import CombineFn, IncrementalView


class DailyRevenue(IncrementalView):
    """Order count and revenue by day and source."""

    columns = ("order_total", "campaign", "order_source")
    keys = ("order_day", "source_label")
    amounts = ("order_total",)

    def contributions(
        self, affected_versions_df: DataFrame, all_versions_df: DataFrame
    ) -> DataFrame:
        orders_df = with_source(self.orders(affected_versions_df), self.rules)
        return orders_df.select(
            "order_id", day_of().alias("order_day"), "source_label", "order_total"
        )

    def read(self) -> DataFrame:
        return self.totals().select(
            *self.keys, "orders", truncate_or_zero("order_total").alias("rev")
        )


class UnpaidOrders(IncrementalView):
    """All unpaid orders and their wait times as of the end of the report day.

    Settled orders are kept only as counts, grouped by the date of their latest line. This keeps the report day
    accurate even when a correction backdates the latest order.
    """

    columns = ("order_total", "customer_id")
    keys = ("newest_day", "unpaid")

    def contributions(
        self, affected_versions_df: DataFrame, all_versions_df: DataFrame
    ) -> DataFrame:
        details = struct(
            "order_id",
            "order_ts",
            "customer_id",
            truncate_or_zero("order_total").alias("amount"),
        )
        unpaid_sort_key = when(is_unpaid(self.rules), struct(*load_order()))
        return (
            deduplicate_lines(affected_versions_df)
            .groupBy("order_id")
            .agg(
                F.max(day_of()).alias("newest_day"),
                min_by(details, unpaid_sort_key).alias("unpaid"),
            )
        )

    def read(self) -> DataFrame:
        totals_df = self.totals()
        order_ts, eod = col("order_ts"), col("eod")
        follow_up_seconds = timedelta(hours=self.rules.unpaid_hours).total_seconds()
        wait_columns = {
            "hours_waiting": hours_between(order_ts, eod).cast("long"),
            "needs_follow_up": seconds_between(order_ts, eod) <= follow_up_seconds,
        }
        report_end = totals_df.agg(end_of_day(F.max("newest_day"))).scalar()
        unpaid_df = totals_df.filter("unpaid IS NOT NULL").select(
            "unpaid.*", report_end.alias("eod")
        )
        return unpaid_df.withColumns(wait_columns).drop("eod")


def _extract_order_dependencies(lines_df: DataFrame) -> DataFrame:
    return extract_order_links(lines_df).toDF("dependant", "order_id")


class AgentRevenue(IncrementalView):
    """Monthly revenue per agent after reorder deductions.

    Notes are parsed once at ingestion, keeping only the order ids they reference. The few links between orders are
    stored in a separate `links` table, so each batch reads only its own orders and those linked to them.
    """

    columns = ("order_total", *DEDUCTION_COLUMNS)
    keys = ("order_month", "campaign")
    amounts = ("adjusted_orders", "deducted", "rev")

    @cached_property
    def links(self) -> BatchTable:
        """The table pairing each referenced `order_id` with the `dependant` order that references it."""
        return BatchTable(self.spark, f"{self.folder}/links")

    def folded_tables(self) -> dict[BatchTable, CombineFn]:
        return super().folded_tables() | {
            self.links: lambda links_df: links_df.drop("batch").distinct()
        }

    def record(self, lines_df: DataFrame, batch_id: int) -> DataFrame:
        incoming_df = super().record(reduce_notes_to_order_ids(lines_df), batch_id)
        self.links.write(batch_id, _extract_order_dependencies(incoming_df))
        return incoming_df

    def affected(self, incoming_df: DataFrame, batch_id: int) -> OrderLookup:
        """Return a lookup of the incoming orders and every order that references them."""
        links_df = OrderLookup(incoming_df).pick(
            self.links.through(batch_id, like=_extract_order_dependencies(incoming_df))
        )
        return OrderLookup(
            incoming_df.select("order_id").union(
                checkpoint(links_df.select("dependant"))
            )
        )

    def contributions(
        self, affected_versions_df: DataFrame, all_versions_df: DataFrame
    ) -> DataFrame:
        linked_versions_df = OrderLookup(
            checkpoint(linked_orders(affected_versions_df))
        ).pick(all_versions_df)
        deductions_df = reorder_deductions(
            checkpoint(deduplicate_lines(linked_versions_df)), self.rules
        )
        return credit_agents(
            self.orders(affected_versions_df), deductions_df, self.rules
        ).selectExpr(
            "order_id",
            *self.keys,
            "CAST(deduction > 0 AS int) AS adjusted_orders",
            "deduction AS deducted",
            "agent_revenue AS rev",
        )

    def read(self) -> DataFrame:
        return self.totals().withColumns(
            {name: truncate_or_zero(name) for name in self.amounts}
        )


class CustomerHistory(IncrementalView):
    """First, second and last order timestamps and lifetime spend per customer.

    First and last orders cannot be retracted by subtraction, so they are recomputed from the ledger. To keep this
    cheap even for very large accounts, the result is keyed by customer and month. Each part holds only the keys
    its batch updated, and reads use the latest record per key.
    """

    columns = ("order_total", "customer_id")
    cell = ("customer_id", "order_month")
    keys = (*cell, "order_ts")
    amounts = ("order_total",)

    def folded_tables(self) -> dict[BatchTable, CombineFn]:
        return super().folded_tables() | {self.result: self._newest_cells}

    def _newest_cells(self, parts_df: DataFrame) -> DataFrame:
        """Return the latest record per customer and month. Zero-order records remain as tombstones for older parts."""
        return first_within(parts_df, self.cell, [desc("batch")])

    def contributions(
        self, affected_versions_df: DataFrame, all_versions_df: DataFrame
    ) -> DataFrame:
        return exclude_guests(self.orders(affected_versions_df)).select(
            "order_id", *self.keys, *self.amounts
        )

    def apply(self, changes_df: DataFrame, batch_id: int) -> DataFrame:
        months, num_changes = changes_df.agg(
            collect_set("order_month"), count("*")
        ).first()
        ledger_df = self.ledger.through(batch_id, like=changes_df).filter(
            col("order_month").isin(months)
        )
        by_timestamp_df = checkpoint(
            semi_join(
                ledger_df, broadcast_if_small(changes_df, num_changes), "customer_id"
            )
            .groupBy(*self.keys)
            .agg(
                F.sum("weight").alias("orders"),
                expr("sum(order_total * CAST(weight AS int))").alias("spend"),
            )
        )
        last_ts = F.max(when(by_timestamp_df.orders > 0, by_timestamp_df.order_ts))
        totals_df = by_timestamp_df.groupBy(*self.cell).agg(
            last_ts.alias("last_ts"),
            F.sum("orders").alias("orders"),
            F.sum("spend").alias("spend"),
        )
        second_ts = F.min(when(expr("ranking = 2 OR orders > 1"), col("order_ts")))
        earliest_orders_df = (
            top_within(by_timestamp_df.filter("orders > 0"), self.cell, ["order_ts"], 2)
            .groupBy(*self.cell)
            .agg(F.min("order_ts").alias("first_ts"), second_ts.alias("second_ts"))
        )
        return combine_summaries(earliest_orders_df, totals_df, keys=self.cell)

    def read(self) -> DataFrame:
        customer_months_df = self._newest_cells(self.result.finished_parts()).filter(
            "orders > 0"
        )
        earliest_timestamps = sort_array(
            concat(collect_list("first_ts"), collect_list("second_ts"))
        )
        return customer_months_df.groupBy("customer_id").agg(
            F.min("first_ts").alias("first_order_ts"),
            get(earliest_timestamps, 1).alias("second_order_ts"),
            F.max("last_ts").alias("last_order_ts"),
            F.sum("orders").alias("orders"),
            truncate_or_zero(F.sum("spend")).alias("rev"),
        )
