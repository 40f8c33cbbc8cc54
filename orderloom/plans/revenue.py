"""Revenue trend and target attainment queries."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from orderloom.operators import distributions, revenue, targets
from orderloom.sources.plan_files import parse_plans
from orderloom.sources.tables import DataFolder, load_shop, load_shop_with_plan


def mtd_kpi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return month-to-date KPIs against the monthly target."""
    return targets.mtd_kpi(load_shop_with_plan(spark, data_dir))


def backdated_kpi(
    spark: SparkSession, data_dir: str, report_day: date = date(2026, 3, 15)
) -> DataFrame:
    """Return month-to-date KPIs as of an earlier `report_day`, reflecting later cancellations and refunds."""
    return targets.mtd_kpi(
        load_shop_with_plan(spark, data_dir, report_day).pinned(
            "order_total", "customer_id"
        )
    )


def month_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return summary KPIs for each month."""
    return targets.month_summary(load_shop_with_plan(spark, data_dir))


def monthly_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly target attainment for each version of the sales plan."""
    return targets.monthly_targets(
        load_shop(spark, data_dir),
        parse_plans(DataFolder(spark, data_dir).plan_files()),
    )


def run_rate_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project month-end revenue from the trailing week's run rate."""
    return targets.run_rate_projection(load_shop_with_plan(spark, data_dir))


def open_day_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the month-end revenue a live run would project on each day until the month closes."""
    return targets.open_day_projection(load_shop_with_plan(spark, data_dir))


def target_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the shortfall against the report month's target and how much a campaign could recover."""
    return targets.target_gap(load_shop_with_plan(spark, data_dir))


def projection_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the projection error for each past day."""
    return targets.projection_backtest(load_shop(spark, data_dir))


def quota_attainment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly revenue against quota for each quota holder."""
    return targets.quota_attainment(load_shop_with_plan(spark, data_dir))


def week_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare this week with last week and the same dates last year."""
    return revenue.week_comparison(load_shop(spark, data_dir))


def trailing_24h(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the trailing 24 hours with the same window last year."""
    return revenue.trailing_24h(load_shop(spark, data_dir))


def last_7_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare revenue for the last seven days with the daily target."""
    return revenue.last_7_days(load_shop(spark, data_dir))


def monthly_revenue_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly revenue for this year and last year."""
    return revenue.monthly_revenue_series(load_shop(spark, data_dir))


def closed_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the closed months that the monthly review would cover."""
    return revenue.closed_months(load_shop(spark, data_dir))


def month_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return month-on-month and year-on-year growth."""
    return revenue.month_growth(load_shop(spark, data_dir))


def daily_cumulative(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily revenue and its running total within each month."""
    return revenue.daily_cumulative(load_shop(spark, data_dir))


def quarter_to_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare quarter-to-date metrics with last year."""
    return revenue.quarter_to_date(load_shop(spark, data_dir))


def previous_quarter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly and total metrics for the last complete quarter."""
    return revenue.previous_quarter(load_shop(spark, data_dir))


def time_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate orders and revenue by weekday and hour."""
    return distributions.time_distribution(load_shop(spark, data_dir))


def peak_order_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the peak two hours for orders and the suggested posting time."""
    return distributions.peak_order_hours(load_shop(spark, data_dir))


def order_value_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the report month's orders into low, middle and high order value bands."""
    return distributions.order_value_bands(load_shop(spark, data_dir))


def spend_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each month's orders into five spend bands."""
    return distributions.spend_bands(load_shop(spark, data_dir))
