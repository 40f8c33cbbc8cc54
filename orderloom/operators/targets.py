"""Revenue against the sales plan: target achievement, month-end projections and quota attainment."""

import logging
from collections.abc import Sequence
from datetime import date

from pyspark.errors import IllegalArgumentException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    dayofmonth,
    element_at,
    explode_outer,
    expr,
    greatest,
    inline,
    least,
    lit,
    lower,
    sequence,
    struct,
    substring,
    try_element_at,
    when,
    zeroifnull,
)

from orderloom.functions import measures
from orderloom.functions.dates import days_in_month
from orderloom.functions.nested import typed_literal
from orderloom.functions.numeric import (
    pct,
    pct_of_positive,
    pct_or_null,
    ratio,
    truncate_or_zero,
    integer_divide,
)
from orderloom.operators.channels import with_source
from orderloom.operators.customers import (
    customer_mix_since,
    customer_months,
    customer_mix_aggregates,
    repeat_order_value,
    top_member_sales,
)
from orderloom.operators.gaps import fill_missing_slots
from orderloom.operators.joins import combine_summaries
from orderloom.operators.lines import filter_by_periods
from orderloom.operators.quantiles import medians
from orderloom.operators.revenue import daily_revenue
from orderloom.periods import DAY, Period, ReportClock, add_months
from orderloom.shop import Shop, needs_report_day
from orderloom.sources.sales_plan import SalesPlan

log = logging.getLogger(__name__)

# Run-rate lookback in days, and the minimum percentage of the required pace for 'medium' confidence.
PACE_DAYS = 7
MEDIUM_PACE_PCT = 85

# Assumed conversion rate of a recovery campaign: one order per this many top members.
MEMBERS_PER_RECOVERED_ORDER = 10


def _lookup_month_amount(amounts_by_month: Column) -> Column:
    """Look up a row's order_month in a map keyed by YYYY-MM."""
    return try_element_at(
        amounts_by_month, substring(col("order_month").cast("string"), 1, 7)
    )


def with_targets(monthly_revenue: DataFrame, plan: SalesPlan) -> DataFrame:
    """Add `target` and `achievement_pct` to a DataFrame with `order_month` and `rev` columns."""
    month_target = _lookup_month_amount(
        typed_literal(plan.targets_in_force, "map<string, bigint>")
    )
    target = coalesce(month_target, lit(plan.default_in_force))
    return monthly_revenue.withColumn("target", target).withColumn(
        "achievement_pct", pct_or_null("rev", "target")
    )


def monthly_targets(shop: Shop, parsed_plans: DataFrame) -> DataFrame:
    """Compute monthly target achievement for each version of the plan.

    The number of months is bounded, so they are collected into one array and attached by a scalar subquery.
    """
    monthly_revenue = shop.orders.groupBy("order_month").agg(measures.rev())
    all_months = monthly_revenue.agg(
        collect_list(struct("order_month", "rev"))
    ).scalar()
    target = coalesce(_lookup_month_amount(col("targets_in_force")), "default_in_force")
    return (
        parsed_plans.withColumn("months", all_months)
        .select("file_name", "targets_in_force", "default_in_force", inline("months"))
        .select("file_name", "order_month", target.alias("target"), "rev")
        .withColumn("achievement_pct", pct_or_null("rev", "target"))
    )


def _target(shop: Shop) -> Column:
    return lit(shop.plan.target(shop.clock.month)).cast("long")


@needs_report_day
def mtd_kpi(shop: Shop) -> DataFrame:
    """Compute month-to-date KPIs: revenue against target, order values and customer mix."""
    this_month = shop.clock.this_month
    last_year = shop.clock.this_month.year_earlier()
    orders, customers = shop.history()
    metrics = combine_summaries(
        customer_mix_since(customers, this_month.start),
        medians(filter_by_periods(orders, this_month), ["order_month"], "order_total"),
        filter_by_periods(orders, last_year).agg(
            truncate_or_zero(F.sum("order_total")).alias("last_year_rev")
        ),
    )
    return metrics.select(
        lit(shop.clock.day).alias("report_day"),
        _target(shop).alias("target"),
        truncate_or_zero("total").alias("rev"),
        truncate_or_zero("size").alias("orders"),
        integer_divide("total", "size").alias("aov"),
        truncate_or_zero("median").alias("median_order"),
        pct_or_null(truncate_or_zero("total"), _target(shop)).alias("achievement_pct"),
        "new_customers",
        "returning_customers",
        "last_year_rev",
    )


def month_aggregates() -> list[Column]:
    """Return monthly aggregates over `customer_months`: sales, customer mix, and new and returning customer AOV."""

    def aov_where(condition: str) -> Column:
        spend, orders = (
            expr(f"sum({name}) FILTER (WHERE {condition})")
            for name in ("exact_rev", "orders")
        )
        return integer_divide(spend, orders)

    return [
        measures.rev("exact_rev"),
        F.sum("orders").alias("orders"),
        aov_where("true").alias("aov"),
        *customer_mix_aggregates(),
        pct(count_if("is_new"), count("is_new")).alias("new_pct"),
        ratio(F.sum("orders"), count("is_new")).alias("orders_per_customer"),
        aov_where("is_new").alias("new_aov"),
        aov_where("NOT is_new").alias("returning_aov"),
    ]


def month_summary(shop: Shop) -> DataFrame:
    """Compute monthly KPIs, including the average order value of new and returning customers."""
    by_month = customer_months(shop, shop.orders).groupBy("order_month")
    return with_targets(
        by_month.agg(
            days_in_month("order_month").alias("days_in_month"), *month_aggregates()
        ),
        shop.plan,
    )


def _project_revenue(
    mtd_rev: Column, recent_rev: Column, pace_days: Column, days_left: Column
) -> Column:
    """Extrapolate month-to-date revenue over the remaining days at the recent run rate, dividing once to stay exact."""
    return integer_divide(mtd_rev * pace_days + recent_rev * days_left, pace_days)


@needs_report_day
def run_rate_projection(shop: Shop, today: date | None = None) -> DataFrame:
    """Project month-end revenue at the trailing week's run rate and rate the confidence of reaching the target.

    The remaining days start after the report day, or on `today` if it falls in the report month.
    """
    return _run_rate(shop, _orders_since_last_month(shop), [today]).drop("run_day")


@needs_report_day
def open_day_projection(
    shop: Shop, run_days: Sequence[date] | None = None
) -> DataFrame:
    """Simulate a live projection on each of `run_days`, counting the run day as a remaining sales day.

    `run_days` defaults to the report day through the first day of the next month.
    """
    clock = shop.clock
    if run_days is None:
        run_days = [
            clock.day + offset * DAY
            for offset in range(clock.days_in_month - clock.day.day + 2)
        ]
    projections = _run_rate(shop, _orders_since_last_month(shop), sorted(set(run_days)))
    return projections.drop("confidence").withColumn(
        "on_track", expr("projected_rev >= target")
    )


def _orders_since_last_month(shop: Shop) -> DataFrame:
    return shop.orders_in(Period.months(add_months(shop.clock.month, -1), 2))


def _days_left(clock: ReportClock, run_day: date | None) -> int:
    in_report_month = run_day is not None and run_day.replace(day=1) == clock.month
    return clock.days_in_month - (run_day.day - 1 if in_report_month else clock.day.day)


def _run_rate(
    shop: Shop, orders: DataFrame, run_days: Sequence[date | None] = (None,)
) -> DataFrame:
    clock = shop.clock
    target = shop.plan.target(shop.clock.month)
    days_elapsed = clock.day.day
    month_length = clock.days_in_month
    pace_days = min(PACE_DAYS, days_elapsed)
    runs = [
        {"run_day": run_day and str(run_day), "days_left": _days_left(clock, run_day)}
        for run_day in run_days
    ]
    periods = {
        "so_far": clock.this_month,
        "recent": Period.days(clock.day - (pace_days - 1) * DAY, clock.day),
        "last_month": Period.months(add_months(clock.month, -1)),
    }
    amounts = {
        name: when(period.holds(), col("order_total"))
        for name, period in periods.items()
    }
    totals = filter_by_periods(orders, periods["last_month"], periods["so_far"]).agg(
        *[zeroifnull(F.sum(amount)).alias(name) for name, amount in amounts.items()]
    )
    rev = truncate_or_zero("so_far")
    last_month_rev = truncate_or_zero("last_month")
    projected = _project_revenue(
        totals.so_far, totals.recent, lit(pace_days), col("days_left")
    )
    pace_pct = integer_divide(
        rev.cast("decimal(19,0)") * (100 * month_length),
        lit(target).cast("decimal(19,0)") * days_elapsed,
    )
    confidence = (
        when(pace_pct >= 100, "high")
        .when(pace_pct >= MEDIUM_PACE_PCT, "medium")
        .otherwise("low")
    )
    return totals.select(
        "*", inline(typed_literal(runs, "array<struct<run_day: date, days_left: int>>"))
    ).select(
        "run_day",
        lit(clock.day).alias("report_day"),
        rev.alias("rev"),
        _target(shop).alias("target"),
        truncate_or_zero("recent").alias("recent_rev"),
        "days_left",
        projected.alias("projected_rev"),
        pct_or_null(projected, _target(shop)).alias("projected_pct"),
        zeroifnull(pct_of_positive(projected - last_month_rev, last_month_rev)).alias(
            "vs_last_month_pct"
        ),
        confidence.alias("confidence"),
    )


@needs_report_day
def target_gap(shop: Shop) -> DataFrame:
    """Compute the shortfall against this month's target and how much a campaign to top members could recover."""
    clock = shop.clock
    days_left = lit(max(1, clock.days_in_month - clock.day.day))
    orders, customers = shop.history("member_level")
    metrics = combine_summaries(
        _run_rate(shop, orders).select("rev", "target", "projected_rev"),
        top_member_sales(
            filter_by_periods(orders, clock.this_month), shop.rules
        ).select("champion_customers", "champion_rev"),
        repeat_order_value(customers),
    )
    remaining = expr("greatest(target - rev, 0)")
    on_track = expr("projected_rev >= target")
    behind_target = (remaining > 0) & ~on_track
    expected_orders = greatest(
        integer_divide("champion_customers", lit(MEMBERS_PER_RECOVERED_ORDER)), lit(1)
    )
    order_value = when(
        expr("champion_rev > 0 AND champion_customers > 0"),
        integer_divide("champion_rev", "champion_customers"),
    ).otherwise(metrics.repeat_aov)
    return metrics.select(
        "rev",
        "target",
        "projected_rev",
        remaining.alias("remaining"),
        days_left.alias("days_left"),
        integer_divide(remaining, days_left).alias("daily_needed"),
        integer_divide("rev", lit(clock.day.day)).alias("daily_average"),
        on_track.alias("on_track"),
        when(behind_target, expected_orders).alias("recovery_reach"),
        when(behind_target, order_value).alias("recovery_value"),
        when(behind_target, expected_orders * order_value).alias("recovery_potential"),
        when(behind_target, pct(expected_orders * order_value, remaining)).alias(
            "recovery_pct"
        ),
    )


def projection_backtest(shop: Shop) -> DataFrame:
    """Backtest the run-rate projection for every day of the completed months and report its error."""
    month_window = Window.partitionBy("order_month")
    mtd_window = month_window.orderBy("order_day")
    daily = daily_revenue(shop.orders.filter(col("order_month") < shop.clock.month))
    decimal_type = "decimal(28,2)"
    daily = daily.select(
        "order_day",
        F.sum("exact_rev").over(mtd_window).cast(decimal_type).alias("so_far"),
        F.sum("exact_rev")
        .over(mtd_window.rowsBetween(1 - PACE_DAYS, 0))
        .cast(decimal_type)
        .alias("recent"),
        truncate_or_zero(F.sum("exact_rev").over(month_window)).alias("final_rev"),
    )
    day = dayofmonth("order_day")
    projected = _project_revenue(
        daily.so_far,
        daily.recent,
        least(day, lit(PACE_DAYS)),
        days_in_month("order_day") - day,
    )
    return daily.select(
        "order_day",
        truncate_or_zero("so_far").alias("rev_so_far"),
        projected.alias("projected_rev"),
        "final_rev",
        pct_of_positive(projected - daily.final_rev, daily.final_rev).alias(
            "error_pct"
        ),
    )


def _is_valid_pattern(spark: SparkSession, pattern: str) -> bool:
    """Validate the pattern with the Java regex engine that Spark uses, since Python's regex syntax differs."""
    try:
        spark._jvm.java.util.regex.Pattern.compile(pattern)
    except IllegalArgumentException:
        log.warning(
            "The quota keyword %r is not a valid pattern and matches nothing", pattern
        )
        return False
    return True


def _matches_holder_rule(
    spark: SparkSession, match_type: str | None, match_value: str | None
) -> Column:
    """Build a predicate for orders that match a quota holder's attribution rule."""
    if match_type == "source" and match_value:
        return col("source_label") == match_value
    if match_type == "keyword" and match_value:
        pattern = f"(?U){match_value.lower()}"
        if _is_valid_pattern(spark, pattern):
            return col("keywords").rlike(pattern)
    return lit(False)


def quota_attainment(shop: Shop) -> DataFrame:
    """Compute monthly revenue against quota for each holder. An order may be attributed to several holders.

    Holder rules are evaluated as predicates on the orders to avoid a join. Unmatched orders are assigned to
    sentinel holder 0, which preserves months with no matches.
    """
    holders = shop.plan.holders
    matches = [
        when(
            _matches_holder_rule(shop.spark, holder.match_type, holder.match_value),
            holder_index,
        )
        for holder_index, holder in enumerate(holders, 1)
    ]
    totals = (
        with_source(shop.orders, shop.rules)
        .withColumn("keywords", lower("campaign"))
        .withColumn(
            "holder", explode_outer(array_compact(array(*matches).cast("array<int>")))
        )
        .groupBy("order_month", zeroifnull("holder").alias("holder"))
        .agg(measures.rev(), measures.orders(), measures.customers())
    )
    filled_totals = fill_missing_slots(
        totals, ["order_month"], "holder", sequence(lit(0), lit(len(holders)))
    )
    holder_details = typed_literal(
        [
            holder._asdict() | {"quotas": shop.plan.quotas_of(holder.holder_id)}
            for holder in holders
        ],
        "array<struct<holder_id: string, holder_name: string, quotas: map<string, bigint>>>",
    )
    quota = zeroifnull(_lookup_month_amount(col("details.quotas"))).alias("quota")
    return (
        filled_totals.filter("holder > 0")
        .withColumn("details", element_at(holder_details, filled_totals.holder))
        .select(
            "order_month",
            "details.holder_id",
            "details.holder_name",
            quota,
            "rev",
            "orders",
            "customers",
        )
        .withColumn("achievement_pct", pct_of_positive("rev", col("quota")))
    )
