"""Queries for customer lifecycle and segmentation."""

from pyspark.sql import DataFrame, SparkSession

from orderloom.operators import customers, identity, segments
from orderloom.sources.tables import load_shop


def customer_month_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each customer as new or returning by month."""
    return customers.customer_month_status(load_shop(spark, data_dir))


def new_customer_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new and returning customers for the last six months."""
    return customers.new_customer_trend(load_shop(spark, data_dir))


def customer_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare customer activity in the last 30 days with the preceding 90 days."""
    return customers.customer_trend(load_shop(spark, data_dir))


def activity_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group all customers into five activity tiers, from active to lost."""
    return customers.activity_tiers(load_shop(spark, data_dir))


def first_vs_repeat_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the value of first orders and repeat orders."""
    return customers.first_vs_repeat_order(load_shop(spark, data_dir))


def repurchase_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the time between customers' first and second orders."""
    return customers.repurchase_intervals(load_shop(spark, data_dir))


def top_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top fifteen customers per month."""
    return customers.top_customers(load_shop(spark, data_dir))


def revenue_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the revenue share of each month's top customers."""
    return customers.revenue_concentration(load_shop(spark, data_dir))


def customer_flow_90d(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count churned, retained and acquired customers over the last 90 days."""
    return customers.customer_flow(load_shop(spark, data_dir))


def monthly_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly churn: customers who bought in one month but not the next."""
    return customers.monthly_churn(load_shop(spark, data_dir))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retention over time for each monthly acquisition cohort."""
    return customers.cohort_retention(load_shop(spark, data_dir))


def member_level_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate this month's sales by loyalty level."""
    return customers.member_level_sales(load_shop(spark, data_dir))


def customer_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise this month's customer mix and top members."""
    return customers.customer_health(load_shop(spark, data_dir))


def rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score active customers by recency, frequency and monetary value (RFM)."""
    return segments.rfm_scores(load_shop(spark, data_dir))


def rfm_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the nine RFM segments."""
    return segments.rfm_grid(load_shop(spark, data_dir))


def monthly_rfm_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count month-over-month customer transitions between RFM segments."""
    return segments.monthly_rfm_moves(load_shop(spark, data_dir))


def customer_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve customer identities by grouping accounts that share an email address or phone number."""
    return identity.customer_identity_groups(load_shop(spark, data_dir))
