"""Base tables for all metrics, together with the shop's rules, sales plan and report day."""

from collections.abc import Callable
from copy import copy
from datetime import date, datetime
from functools import cached_property, wraps

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from orderloom.functions.dates import day_of
from orderloom.functions.status import is_sale
from orderloom.operators.joins import hint_shuffle_join
from orderloom.operators.lines import (
    LINE_FACTS,
    customer_lifetimes,
    exclude_guests,
    filter_by_periods,
    merge_exports,
    latest_merged_ts,
    latest_order_ts,
    order_headers,
    order_summaries,
    filter_raw_by_periods,
    valid_lines,
)
from orderloom.operators.pruning import OrderLookup
from orderloom.operators.reorders import (
    DEDUCTION_COLUMNS,
    credit_agents,
    linked_orders,
    reorder_deductions,
)
from orderloom.periods import Period, ReportClock
from orderloom.rules import DEFAULT_RULES, Rules
from orderloom.schema import HEADER_COLUMNS, ORIGIN_COLUMNS, STATUS_COLUMNS
from orderloom.session import run_concurrently
from orderloom.sources.sales_plan import DEFAULT_PLAN, SalesPlan
from orderloom.sources.storage import checkpoint, small_splits, store, store_wide

# Columns required to identify sale lines and select each order's header line.
CORE_COLUMNS = ("order_id", "order_ts", "order_month", *STATUS_COLUMNS, *ORIGIN_COLUMNS)
HISTORY_COLUMNS = ("order_id", "order_ts", "order_month", "order_total", "customer_id")
REPORT_COLUMNS = (
    *(name for name in HEADER_COLUMNS if name not in CORE_COLUMNS),
    "product_name",
    "line_price",
    "quantity",
)

# Fallback for the latest order timestamp when a shop has no orders, so its empty results still have a schema.
_NO_ORDER_SENTINEL_TS = datetime(1970, 1, 1)


class Shop:
    """A shop whose `rows` are deduplicated order lines, usually from a table partitioned by month.

    The report day defaults to the date of the latest line. `as_of` overrides it and excludes later lines.
    """

    def __init__(
        self,
        rows: DataFrame,
        plan: SalesPlan = DEFAULT_PLAN,
        rules: Rules = DEFAULT_RULES,
        as_of: date | None = None,
    ):
        self.rows = rows
        self.plan = plan
        self.rules = rules
        self.as_of = as_of

    @property
    def spark(self) -> SparkSession:
        """The Spark session that the tables belong to."""
        return self.rows.sparkSession

    def _lines_of(self, rows: DataFrame) -> DataFrame:
        return (
            rows.filter((col("order_month") <= self.as_of) & (day_of() <= self.as_of))
            if self.as_of
            else rows
        )

    def _dated_in(self, *periods: Period) -> DataFrame:
        return filter_by_periods(self.rows, *periods)

    @cached_property
    def lines(self) -> DataFrame:
        """The latest version of each order line, regardless of status."""
        return self._lines_of(self.rows)

    @cached_property
    def whole_lines(self) -> DataFrame:
        """The same data as `lines`, for queries that read most columns."""
        return self.lines

    @cached_property
    def newest_line_ts(self) -> datetime | None:
        """The latest line timestamp regardless of status, or None if there are no lines."""
        return latest_order_ts(self.lines)

    @property
    def clock(self) -> ReportClock:
        """The report day and its periods, derived from `as_of` or the data, never the wall clock."""
        latest_ts = self.newest_line_ts or _NO_ORDER_SENTINEL_TS
        return ReportClock(self.as_of or latest_ts.date(), latest_ts)

    @cached_property
    def sales(self) -> DataFrame:
        """The lines that count as revenue."""
        return valid_lines(self.lines, self.rules)

    @cached_property
    def orders(self) -> DataFrame:
        """One row per order with sales."""
        return order_headers(self.sales)

    @cached_property
    def customers(self) -> DataFrame:
        """Lifetime aggregates, one row per customer account with orders."""
        return customer_lifetimes(self.orders)

    @cached_property
    def line_customers(self) -> DataFrame:
        """The same aggregates as `customers`, counting each sale line as an order."""
        return customer_lifetimes(self.sales)

    @cached_property
    def product_sales(self) -> DataFrame:
        """Sales as (product_name, order_ts), among which is the last of every product."""
        return self.sales.select("product_name", "order_ts")

    @property
    def linked_lines(self) -> DataFrame:
        """All lines of the orders that reference, or are referenced by, another order."""
        return self.lines_of_orders(linked_orders(self.rows))

    def lines_of_orders(self, orders_df: DataFrame) -> DataFrame:
        """Return all lines whose order_id is in `orders_df`, pruning the table scan where possible."""
        return self._lines_of(
            OrderLookup(checkpoint(orders_df.select("order_id").distinct())).pick(
                self.rows
            )
        )

    @cached_property
    def deductions(self) -> DataFrame:
        """The amounts deducted from service reps' credited revenue for re-entered orders."""
        return reorder_deductions(
            checkpoint(self.linked_lines.select(*CORE_COLUMNS, *DEDUCTION_COLUMNS)),
            self.rules,
        )

    @property
    def agent_orders(self) -> DataFrame:
        """The orders attributed to an agent, with the revenue credited after deductions."""
        return credit_agents(self.orders, self.deductions, self.rules)

    def order_summaries(self, *columns: str) -> DataFrame:
        """Return the given `columns` of `orders`, with each order's line count and latest line timestamp."""
        return order_summaries(self.sales, columns)

    def lines_around(self, *periods: Period) -> DataFrame:
        """Return all lines of the orders that have at least one line in `periods`."""
        return self._lines_of(self._orders_touching(*periods).pick(self.rows))

    def _orders_touching(self, *periods: Period) -> OrderLookup:
        return OrderLookup(self.reuse(self._dated_in(*periods).select("order_id")))

    def whole_lines_around(self, *periods: Period) -> DataFrame:
        """Return the same lines as `lines_around`, with all export columns."""
        return self.lines_around(*periods)

    def sales_in(self, *periods: Period) -> DataFrame:
        """Return the sale lines whose line-level timestamp falls in `periods`."""
        return filter_by_periods(self.sales, *periods)

    def orders_in(self, *periods: Period) -> DataFrame:
        """Return the orders in `periods` without computing headers for the whole table."""
        return filter_by_periods(
            order_headers(valid_lines(self.lines_around(*periods), self.rules)),
            *periods
        )

    def focused_on(self, period: Period) -> "Shop":
        """Return a shop for metrics scoped to `period`. Its `orders` may omit orders from other periods."""
        return self

    def sales_of_orders(self) -> DataFrame:
        """Return a superset of the sale lines of this shop's `orders`, regardless of line timestamp."""
        return self.sales

    def newest_lines(self) -> DataFrame:
        """Return lines that include at least the latest line overall and the latest sale line."""
        return self.lines

    def last_sale_day(self, summaries_df: DataFrame | None = None) -> date | None:
        """Return the latest sale date, which anchors quarterly reviews. Uses order-level `summaries_df` if given."""
        if summaries_df is None:
            return self.sales.agg(F.max(day_of())).first()[0]
        return summaries_df.agg(F.max(day_of("last_line_ts"))).first()[0]

    def first_orders(self, orders_df: DataFrame) -> DataFrame:
        """Return each customer's all-time `first_order_ts`, given a projection of this shop's `orders`."""
        return (
            exclude_guests(orders_df)
            .groupBy("customer_id")
            .agg(F.min("order_ts").alias("first_order_ts"))
        )

    def with_first_orders(self, aggregates_df: DataFrame) -> DataFrame:
        """Replace `first_order_ts` with each customer's all-time first order timestamp.

        `aggregates_df` must cover this shop's orders and is expected to have only a few rows per customer.
        """
        return aggregates_df.withColumn(
            "first_order_ts",
            F.min("first_order_ts").over(Window.partitionBy("customer_id")),
        )

    def reuse(self, df: DataFrame) -> DataFrame:
        """Checkpoint a DataFrame derived from this shop's tables, if needed to avoid recomputation."""
        return checkpoint(df)

    def pinned(self, *columns: str) -> "Shop":
        """Return a shop whose lines are cheap to read repeatedly and include at least `columns`."""
        return self

    def history(self, *columns: str) -> tuple[DataFrame, DataFrame]:
        """Return all orders (with at least `columns`) and all customers, for metrics that need both in one pass."""
        orders_df = checkpoint(self.orders.select(*HISTORY_COLUMNS, *columns))
        return orders_df, customer_lifetimes(orders_df)

    def prepared(self, folder: str) -> "PreparedShop":
        """Return a shop with its base tables precomputed for a report, materialised in `folder` as needed."""
        return PreparedShop(self, folder)


class ExportShop(Shop):
    """A shop whose `rows` are raw export rows, deduplicated only as far as each metric requires."""

    def _lines_of(self, rows: DataFrame) -> DataFrame:
        return super()._lines_of(merge_exports(rows))

    @cached_property
    def whole_lines(self) -> DataFrame:
        return super()._lines_of(merge_exports(self.rows, in_place=True))

    def _dated_in(self, *periods: Period) -> DataFrame:
        return filter_raw_by_periods(self.rows, *periods)

    @cached_property
    def newest_line_ts(self) -> datetime | None:
        return (
            latest_order_ts(self.lines) if self.as_of else latest_merged_ts(self.rows)
        )

    def sales_in(self, *periods: Period) -> DataFrame:
        return filter_by_periods(
            valid_lines(self.lines_around(*periods), self.rules), *periods
        )

    def pinned(self, *columns: str) -> Shop:
        return Shop(
            checkpoint(self.lines.select(*CORE_COLUMNS, *columns)),
            self.plan,
            self.rules,
            self.as_of,
        )


class PreparedShop(Shop):
    """A shop whose base tables are computed once and shared across report sections.

    The tables are materialised in `folder` with only the columns that reports use. Lines and orders are partitioned
    by month, so a section scans only the partitions it needs and looks up earlier history in the customers table.
    """

    def __init__(self, shop: Shop, folder: str):
        flagged_df = shop.whole_lines.select(
            *CORE_COLUMNS, *REPORT_COLUMNS, is_sale(shop.rules).alias("is_sale")
        )
        super().__init__(flagged_df, shop.plan, shop.rules, shop.as_of)
        self.folder, self._source = folder, shop
        with small_splits(shop.spark):
            _, self.deductions = run_concurrently(
                shop.spark, self._sum_up, lambda: store(self._deduct(), folder)
            )

    @cached_property
    def sales(self) -> DataFrame:
        return self.rows.filter("is_sale")

    def _deduct(self) -> DataFrame:
        """Compute the reorder deductions."""
        return self._source.deductions

    def _sum_up(self) -> None:
        """Materialise the orders and customers tables, and compute summary statistics over all lines."""
        if isinstance(self._source, ExportShop):
            self.rows = store_wide(self.rows, self.folder, by="order_month")
        self.orders, (self.newest_line_ts, self._last_sale_day, self.line_count) = (
            run_concurrently(
                self.spark,
                lambda: store(
                    order_summaries(self.sales, HEADER_COLUMNS),
                    self.folder,
                    by="order_month",
                ),
                self.rows.agg(
                    F.max("order_ts"), F.max(when(col("is_sale"), day_of())), count("*")
                ).first,
            )
        )
        self.customers = store(customer_lifetimes(self.orders), self.folder)

    def whole_lines_around(self, *periods: Period) -> DataFrame:
        return self._source._lines_of(
            self._orders_touching(*periods).pick(self._source.rows)
        )

    def focused_on(self, period: Period) -> Shop:
        scoped_shop = copy(self)
        scoped_shop.orders = self.orders_in(period)
        return scoped_shop

    def sales_of_orders(self) -> DataFrame:
        return OrderLookup(self.orders).prune(self.sales)

    def newest_lines(self) -> DataFrame:
        if self._last_sale_day is None:
            return self.lines
        return self.lines.filter(
            col("order_month") >= self._last_sale_day.replace(day=1)
        )

    def last_sale_day(self, summaries_df: DataFrame | None = None) -> date | None:
        return self._last_sale_day

    def first_orders(self, orders_df: DataFrame) -> DataFrame:
        return self.customers.select("customer_id", "first_order_ts")

    def with_first_orders(self, aggregates_df: DataFrame) -> DataFrame:
        return aggregates_df.drop("first_order_ts").join(
            hint_shuffle_join(self.first_orders(self.orders)), "customer_id", "left"
        )

    def order_summaries(self, *columns: str) -> DataFrame:
        return self.orders.select("order_id", *columns, *LINE_FACTS)

    def orders_in(self, *periods: Period) -> DataFrame:
        return filter_by_periods(self.orders, *periods)

    def reuse(self, df: DataFrame) -> DataFrame:
        return df

    def history(self, *columns: str) -> tuple[DataFrame, DataFrame]:
        return self.orders, self.customers


def needs_report_day(metric: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a metric that depends on the report day to return no rows if the shop has no lines and no `as_of`."""

    @wraps(metric)
    def wrapper(shop: Shop, *args, **kwargs) -> DataFrame:
        result_df = metric(shop, *args, **kwargs)
        return result_df if shop.as_of or shop.newest_line_ts else result_df.limit(0)

    return wrapper
