"""Sales by region, city and town."""

from collections import defaultdict

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    desc,
    explode,
    isnotnull,
    lit,
    try_element_at,
    when,
)

from orderloom.functions import measures, places
from orderloom.functions.nested import typed_literal
from orderloom.functions.text import is_blank
from orderloom.operators.gaps import add_placeholder_rows
from orderloom.operators.ranking import rank_within, top_n
from orderloom.rules import DEFAULT_RULES, Rules
from orderloom.shop import Shop


def with_city_and_town(
    orders: DataFrame, rules: Rules = DEFAULT_RULES, address: str = "full_address"
) -> DataFrame:
    """Add `clean_city` from the city text and `town` from the `address` column."""
    normalised_cols = {
        "city_text": places.normalise_place_name("city"),
        "address_text": places.normalise_place_name(address),
    }
    location_cols = {
        "clean_city": places.clean_city(col("city_text"), rules),
        "town": places.town(col("address_text"), rules),
    }
    return (
        orders.withColumns(normalised_cols)
        .withColumns(location_cols)
        .drop(*normalised_cols)
    )


def region_sales(shop: Shop) -> DataFrame:
    """Return the current month's sales by region, excluding orders outside the configured regions."""
    regions_by_city = defaultdict(list)
    for region, cities in shop.rules.regions:
        for city in cities:
            regions_by_city[city].append(region)
    regions = try_element_at(
        typed_literal(regions_by_city, "map<string, array<string>>"), col("clean_city")
    )
    orders = with_city_and_town(shop.orders_in(shop.clock.this_month), shop.rules)
    regional_orders = orders.select(
        explode(regions).alias("sales_region"), "customer_id", "order_total"
    )
    return (
        add_placeholder_rows(regional_orders, "sales_region", dict(shop.rules.regions))
        .groupBy("sales_region")
        .agg(measures.customers(), measures.orders(), measures.rev(), measures.aov())
    )


def top_cities(shop: Shop, count: int = 10) -> DataFrame:
    """Return the current month's top `count` cities by revenue, grouped by normalised city name."""
    city_totals = (
        with_city_and_town(shop.orders_in(shop.clock.this_month), shop.rules)
        .groupBy("clean_city")
        .agg(
            measures.customers(),
            measures.orders(),
            measures.rev(),
            measures.aov(),
            measures.exact_rev(),
        )
    )
    ranked = top_n(city_totals, "exact_rev", ["clean_city"], count)
    return ranked.select("ranking", "clean_city", "customers", "orders", "rev", "aov")


def city_town_drilldown(shop: Shop, address: str = "full_address") -> DataFrame:
    """Return ranked monthly sales by raw city name and by town within each city. City totals have a null `town`."""
    orders = with_city_and_town(
        shop.orders.filter(~is_blank("city")), shop.rules, address
    )
    rollup_keys = array_distinct(array(lit(None), "town"))
    totals = (
        orders.select(
            "order_month",
            "city",
            explode(rollup_keys).alias("town"),
            "customer_id",
            "order_total",
        )
        .groupBy("order_month", "city", "town")
        .agg(
            measures.orders(),
            measures.customers(),
            measures.rev(),
            measures.aov(),
            measures.exact_rev(),
        )
        .withColumn("parent", when(isnotnull("town"), col("city")))
    )
    ranked = rank_within(
        totals, ["order_month", "parent"], [desc("exact_rev"), "city", "town"]
    )
    return ranked.select(
        "order_month", "city", "town", "ranking", "orders", "customers", "rev", "aov"
    )
