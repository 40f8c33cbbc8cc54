"""Product and market basket queries."""

from pyspark.sql import DataFrame, SparkSession

from orderloom.operators import baskets, lines, products
from orderloom.schema import LINE_KEY
from orderloom.sources.tables import load_shop


def merchandise_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sale lines, excluding non-merchandise items."""
    merchandise_df = lines.merchandise_lines(load_shop(spark, data_dir).sales)
    return merchandise_df.select(
        *LINE_KEY, "order_ts", "customer_id", "sku", "line_price", "quantity"
    )


def top_products_mtd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 products by month-to-date revenue and by units sold."""
    return products.top_products_mtd(load_shop(spark, data_dir))


def top_products_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 15 products per month by revenue and by units sold."""
    return products.top_products_monthly(load_shop(spark, data_dir))


def spend_band_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top products per month and spend band."""
    return products.spend_band_products(load_shop(spark, data_dir))


def dormant_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 10 products with the longest time since their last sale."""
    return products.dormant_products(load_shop(spark, data_dir))


def product_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five product pairs most often bought together in the report month."""
    return baskets.product_pairs(load_shop(spark, data_dir))


def cross_sell_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five cross-sell recommendations per product."""
    return baskets.cross_sell_rules(load_shop(spark, data_dir))


def frequent_bundles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all frequent itemsets (sets of products often bought together)."""
    return baskets.frequent_bundles(load_shop(spark, data_dir))
