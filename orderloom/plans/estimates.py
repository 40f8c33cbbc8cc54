"""Queries based on sketches and ML models. Results are approximate, within error bounds."""

from pyspark.sql import DataFrame, SparkSession

from orderloom.models import churn, clusters, forecast, recommendations
from orderloom.operators import sketches
from orderloom.sources.tables import load_shop


def approx_customer_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct customers by month and source, with subtotals."""
    return sketches.approx_customer_counts(load_shop(spark, data_dir))


def approx_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate rolling 30- and 90-day active customers per day."""
    return sketches.approx_active_customers(load_shop(spark, data_dir))


def approx_order_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate order value quantiles by month and source."""
    return sketches.approx_order_quantiles(load_shop(spark, data_dir))


def approx_rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign RFM classes using approximate percentile thresholds."""
    return sketches.approx_rfm_scores(load_shop(spark, data_dir))


def revenue_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast daily revenue for last month and for the next 30 days."""
    return forecast.revenue_forecast(load_shop(spark, data_dir))


def churn_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the churn probability of each active customer."""
    return churn.churn_prediction(load_shop(spark, data_dir))


def customer_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customers into nine segments."""
    return clusters.customer_clusters(load_shop(spark, data_dir))


def product_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return five personalised product recommendations per customer."""
    return recommendations.product_recommendations(load_shop(spark, data_dir))
