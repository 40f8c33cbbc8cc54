"""Best-selling and dormant product reports."""

from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, desc, expr, substring, when

from orderloom.functions.dates import days_between, timestamp_ntz_literal
from orderloom.functions.nested import explode_records
from orderloom.functions.numeric import bucket_index, truncate_or_zero, integer_divide
from orderloom.operators.joins import hint_shuffle_join, skew_join
from orderloom.operators.ranking import top_n, top_within
from orderloom.rules import Rules
from orderloom.shop import Shop

# Whether a line's price is the unit price or the line total.
PriceBasis = Literal["unit", "line"]


def product_totals(
    sales: DataFrame, keys: list[str], price_basis: PriceBasis
) -> DataFrame:
    """Aggregate `exact_rev`, `exact_units` and distinct `orders` by `keys` and named product, across variants."""
    price = col("line_price")
    return (
        sales.filter("product_name IS NOT NULL")
        .groupBy(*keys, "product_name")
        .agg(
            F.sum(price * col("quantity") if price_basis == "unit" else price).alias(
                "exact_rev"
            ),
            F.sum("quantity").alias("exact_units"),
            count_distinct("order_id").alias("orders"),
        )
    )


def correct_placeholder_units(totals: DataFrame, rules: Rules) -> DataFrame:
    """Count one unit per order for placeholder products, whose large quantities represent a payment amount."""
    units = col("exact_units")
    return totals.withColumn(
        "exact_units",
        when(units > rules.placeholder_units, totals.orders).otherwise(units),
    )


def _best_sellers(
    totals: DataFrame, keys: list[str], rules: Rules, count: int
) -> DataFrame:
    measures = {"revenue": "exact_rev", "units": "exact_units"}
    measure_rows = explode_records(
        {"ranked_by": name, "measure": col(column)} for name, column in measures.items()
    )
    unpivoted = correct_placeholder_units(totals, rules).select("*", measure_rows)
    return top_within(
        unpivoted, [*keys, "ranked_by"], [desc("measure"), "product_name"], count
    )


def _rev_and_units() -> list[Column]:
    return [
        truncate_or_zero("exact_rev").alias("rev"),
        truncate_or_zero("exact_units").alias("units"),
    ]


def top_products_mtd(
    shop: Shop, count: int = 10, price_basis: PriceBasis = "unit"
) -> DataFrame:
    """Return the month-to-date top products by revenue and by units."""
    totals = product_totals(shop.sales_in(shop.clock.this_month), [], price_basis)
    unit_price = integer_divide(
        "exact_rev", expr("if(exact_units = 0, 1, exact_units)")
    )
    return _best_sellers(totals, [], shop.rules, count).select(
        "ranked_by",
        "ranking",
        "product_name",
        *_rev_and_units(),
        unit_price.alias("unit_price"),
    )


def top_products_monthly(
    shop: Shop, count: int = 15, price_basis: PriceBasis = "line"
) -> DataFrame:
    """Return each month's top products by revenue and by units."""
    totals = product_totals(shop.sales, ["order_month"], price_basis)
    return _best_sellers(totals, ["order_month"], shop.rules, count).select(
        "order_month",
        "ranked_by",
        "ranking",
        substring("product_name", 1, 35).alias("short_name"),
        *_rev_and_units(),
        "orders",
        integer_divide("exact_rev", "exact_units").alias("unit_price"),
    )


def spend_band_products(
    shop: Shop, count: int = 25, price_basis: PriceBasis = "line"
) -> DataFrame:
    """Return the top products by revenue per month and spend band (small, medium and large orders)."""
    shop = shop.pinned("order_total", "product_name", "line_price", "quantity")
    band = bucket_index(col("order_total"), shop.rules.spend_bands)
    orders = hint_shuffle_join(
        shop.orders.select("order_id", "order_month", band.alias("band")).filter(
            "band > 0"
        )
    )
    line_items = shop.sales_of_orders().select(
        "order_id", "product_name", "line_price", "quantity"
    )
    sales = skew_join(line_items, orders, "order_id")
    keys = ["order_month", "band"]
    ranked = top_within(
        product_totals(sales, keys, price_basis),
        keys,
        [desc("exact_rev"), "product_name"],
        count,
    )
    return ranked.select(
        *keys,
        "ranking",
        substring("product_name", 1, 45).alias("short_name"),
        *_rev_and_units(),
        "orders",
    )


def dormant_products(shop: Shop, count: int = 10) -> DataFrame:
    """Return the dormant products with the longest time since their last sale, plus the total dormant count."""
    dormant = (
        shop.product_sales.filter("product_name IS NOT NULL")
        .groupBy("product_name")
        .agg(F.max("order_ts").alias("last_sold_ts"))
        .withColumn(
            "idle_days",
            days_between(col("last_sold_ts"), timestamp_ntz_literal(shop.clock.eod)),
        )
        .filter(col("idle_days") >= shop.rules.dormant_days)
    )
    dormant_count = dormant.agg(F.count("*")).scalar()
    return top_n(dormant, "idle_days", ["product_name"], count).withColumn(
        "dormant_count", dormant_count
    )
