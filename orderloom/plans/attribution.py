"""Queries for order attribution by source and agent, and for sales by geography."""

from pyspark.sql import DataFrame, SparkSession

from orderloom.operators import agents, channels, geography, reorders
from orderloom.sources.tables import load_shop


def order_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order with its source label."""
    orders = channels.with_source(load_shop(spark, data_dir).orders)
    return orders.select("order_id", "order_month", "order_total", "source_label")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute revenue share, order value and new customers by source."""
    return channels.source_mix(load_shop(spark, data_dir))


def referenced_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the order numbers referenced in service reps' notes."""
    return reorders.referenced_orders(load_shop(spark, data_dir).linked_lines).drop(
        "order_ts"
    )


def reorder_deductions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the amount of each re-entered order that is not credited to the rep."""
    return load_shop(spark, data_dir).deductions


def reorder_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each re-entered order back to its original order."""
    return reorders.reorder_chains(load_shop(spark, data_dir).linked_lines)


def agent_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the orders attributed to agents, with the revenue credited for each."""
    orders = load_shop(spark, data_dir).agent_orders
    return orders.select(
        "order_id",
        "campaign",
        "order_ts",
        "customer_id",
        "order_total",
        "deduction",
        "agent_revenue",
    )


def agent_leaderboards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank agents for this month, last week, the last 24 hours and last quarter."""
    return agents.agent_leaderboards(load_shop(spark, data_dir))


def previous_quarter_agents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten agents for the previous quarter, relative to the latest sale."""
    shop = load_shop(spark, data_dir).pinned(
        "order_total", "customer_id", *reorders.DEDUCTION_COLUMNS
    )
    return agents.previous_quarter_agents(shop)


def agent_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a monthly scorecard for each agent."""
    return agents.agent_scorecard(load_shop(spark, data_dir))


def agent_time_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distribution of order times for each month's top agents."""
    return agents.agent_time_profile(load_shop(spark, data_dir))


def order_geography(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the normalised city and the town for each order."""
    return geography.with_city_and_town(load_shop(spark, data_dir).orders).select(
        "order_id", "clean_city", "town"
    )


def region_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate this month's sales by region."""
    return geography.region_sales(load_shop(spark, data_dir))


def top_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return this month's top ten cities."""
    return geography.top_cities(load_shop(spark, data_dir))


def city_town_drilldown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate monthly sales by city and town."""
    return geography.city_town_drilldown(load_shop(spark, data_dir))
