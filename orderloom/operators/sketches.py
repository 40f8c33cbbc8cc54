"""Approximate distinct counts and quantiles for when exact ones are too expensive. Sketch size is fixed per group."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    datediff,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    least,
    lit,
    percentile_approx,
    struct,
    when,
    xxhash64,
)

from orderloom.functions.dates import day_of, date_range
from orderloom.functions.numeric import truncate_or_zero
from orderloom.operators.channels import with_source
from orderloom.operators.joins import stack
from orderloom.operators.segments import (
    active_profiles,
    classify_value,
    score,
    customer_value_score,
)
from orderloom.shop import Shop
from orderloom.sources.storage import checkpoint

# 2**14 HLL registers give distinct counts a standard error of 0.8%; quantile rank error is at most 1/2,000.
HLL_PRECISION = 14
QUANTILE_ACCURACY = 2_000


def _customer_sketch() -> Column:
    # Hash the ids because the HLL sketch ignores empty strings.
    customer_hash = when(isnotnull("customer_id"), xxhash64("customer_id"))
    return hll_sketch_agg(customer_hash, HLL_PRECISION).alias("sketch")


def _estimate_distinct_count(sketch: Column | str) -> Column:
    return hll_sketch_estimate(hll_union_agg(sketch))


def approx_customer_counts(shop: Shop) -> DataFrame:
    """Estimate distinct customers by month and source, merging the per-group sketches for all subtotals."""
    keys = ["order_month", "source_label"]
    sketches = (
        with_source(shop.orders, shop.rules)
        .groupBy(*keys)
        .agg(count("*").alias("orders"), _customer_sketch())
    )
    aggregates = truncate_or_zero(F.sum("orders")).alias(
        "orders"
    ), _estimate_distinct_count("sketch").alias("approx_customers")
    # Aggregate the grand total separately because cube() omits it on empty input.
    return stack(
        [
            sketches.groupingSets([keys, keys[:1], keys[1:]], *keys).agg(*aggregates),
            sketches.agg(*aggregates),
        ]
    )


def approx_active_customers(shop: Shop) -> DataFrame:
    """Estimate rolling 30- and 90-day active customers per day, reusing each daily sketch across windows."""
    report_day = lit(shop.clock.day)
    daily_sketches = checkpoint(
        shop.orders.groupBy(day_of().alias("sold_on")).agg(
            count("*").alias("orders"), _customer_sketch()
        )
    )
    last_window_end = least(date_add("sold_on", 89), report_day)
    date_spine = daily_sketches.agg(F.min("sold_on").alias("first")).select(
        explode(date_range(col("first"), report_day)).alias("order_day")
    )

    def value_in_window(window_days: int, column: str) -> Column:
        return when(datediff("order_day", "sold_on") < window_days, col(column))

    return (
        daily_sketches.withColumn(
            "order_day", explode(date_range(col("sold_on"), last_window_end))
        )
        .unionByName(date_spine, allowMissingColumns=True)
        .groupBy("order_day")
        .agg(
            truncate_or_zero(F.sum(value_in_window(30, "orders"))).alias("orders_30d"),
            _estimate_distinct_count(value_in_window(30, "sketch")).alias("active_30d"),
            _estimate_distinct_count(value_in_window(90, "sketch")).alias("active_90d"),
        )
    )


def approx_order_quantiles(shop: Shop) -> DataFrame:
    """Estimate order value percentiles by month and source, with a subtotal per month."""
    percentiles = (25, 50, 75, 95)
    quantiles = percentile_approx(
        "order_total",
        [percentile / 100 for percentile in percentiles],
        QUANTILE_ACCURACY,
    )
    return (
        with_source(shop.orders, shop.rules)
        .groupingSets(
            [["order_month", "source_label"], ["order_month"]],
            "order_month",
            "source_label",
        )
        .agg(
            count("*").alias("orders"),
            *[
                quantiles[index].alias(f"p{percentile}")
                for index, percentile in enumerate(percentiles)
            ],
        )
    )


def approx_rfm_scores(shop: Shop) -> DataFrame:
    """Assign RFM classes at order grain using approximate percentile thresholds."""
    rules = shop.rules
    profiles = checkpoint(
        active_profiles(shop, "order").withColumn(
            "score", score(customer_value_score(rules), rules)
        )
    )
    probabilities = [percentile / 100 for percentile in rules.segment_percentiles]
    stats = struct(
        percentile_approx(
            col("recency_days").cast("double"), probabilities, QUANTILE_ACCURACY
        ).alias("recency"),
        percentile_approx("score", probabilities, QUANTILE_ACCURACY).alias("score"),
        count("*").alias("population"),
    )
    thresholds = {
        f"{axis}_{name}": col(f"all_customers.{axis}")[index]
        for axis in ("recency", "score")
        for index, name in enumerate(("low", "high"))
    }
    population = col("all_customers.population")
    classes = {
        "recency_class": classify_value(
            col("recency_days"),
            thresholds["recency_low"],
            thresholds["recency_high"],
            population,
        ),
        "value_class": classify_value(
            col("score"), thresholds["score_low"], thresholds["score_high"], population
        ),
    }
    profiles_with_stats = profiles.withColumn(
        "all_customers", profiles.agg(stats).scalar()
    )
    return profiles_with_stats.withColumns(thresholds | classes).drop("all_customers")
