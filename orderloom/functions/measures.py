"""Common order aggregates shared by most reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct

from orderloom.functions.numeric import truncate_or_zero, integer_divide


def exact_rev(amount_col: str = "order_total") -> Column:
    """Sum revenue at full precision, for ranking and further aggregation."""
    return F.sum(amount_col).alias("exact_rev")


def rev(amount_col: str = "order_total") -> Column:
    """Sum revenue and truncate to whole currency units."""
    return truncate_or_zero(F.sum(amount_col)).alias("rev")


def orders(amount_col: str = "order_total") -> Column:
    """Count orders, excluding placeholder rows, which have a null amount."""
    return count(amount_col).alias("orders")


def aov(amount_col: str = "order_total") -> Column:
    """Compute the average order value in whole currency units."""
    return integer_divide(F.sum(amount_col), count(amount_col)).alias("aov")


def customers() -> Column:
    """Compute the exact distinct count of customer accounts; guests have no account and are excluded."""
    return count_distinct("customer_id").alias("customers")
