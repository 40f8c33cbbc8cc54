"""Customer segmentation by recency, frequency and monetary value (RFM) on a 3x3 grid."""

from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    broadcast,
    col,
    collect_list,
    count,
    explode,
    expr,
    lag,
    last_day,
    lead,
    least,
    lit,
    map_from_entries,
    sequence,
    struct,
    try_element_at,
    when,
)

from orderloom.functions.dates import (
    days_between,
    end_of_day,
    seconds_between,
    timestamp_ntz_literal,
)
from orderloom.functions.nested import explode_records
from orderloom.functions.numeric import truncate_or_zero
from orderloom.operators.lines import exclude_guests
from orderloom.operators.quantiles import order_statistics, percentile_position
from orderloom.periods import DAY
from orderloom.rules import Rules
from orderloom.shop import Shop
from orderloom.sources.storage import checkpoint

Grain = Literal["line", "order"]

INACTIVE = "inactive"
MIN_CUSTOMERS_FOR_CLASSES = 3


def customer_value_score(rules: Rules) -> Column:
    """Combine frequency and spend into one exact amount, weighting each purchase by `spend_per_purchase`."""
    return col("frequency") * rules.spend_per_purchase + col("monetary")


def score(value_score: Column, rules: Rules) -> Column:
    """Rescale a `customer_value_score` for reporting: (frequency + monetary / spend_per_purchase) / 2."""
    return value_score.cast("double") / (2 * rules.spend_per_purchase)


def classify_value(
    value: Column, low: Column, high: Column, population: Column
) -> Column:
    """Return class 0 for values <= `low`, 1 for values <= `high`, else 2; always 0 if the population is too small."""
    return (
        when((population < MIN_CUSTOMERS_FOR_CLASSES) | (value <= low), 0)
        .when(value <= high, 1)
        .otherwise(2)
    )


def active_profiles(shop: Shop, grain: Grain = "line") -> DataFrame:
    """Return recency, lifetime frequency and lifetime spend for recently active customers.

    At line grain, each line counts as a purchase and adds its full order total, which favours large baskets.
    """
    customers = shop.line_customers if grain == "line" else shop.customers
    active_since = shop.clock.look_back(shop.rules.active_days * DAY).start
    return customers.filter(
        customers.last_order_ts >= timestamp_ntz_literal(active_since)
    ).select(
        "customer_id",
        days_between(
            customers.last_order_ts, timestamp_ntz_literal(shop.clock.eod)
        ).alias("recency_days"),
        customers.orders.alias("frequency"),
        customers.spend.alias("monetary"),
    )


def _classify(profiles: DataFrame, rules: Rules) -> DataFrame:
    """Add `recency_class` and `value_class` using exact percentiles within each order_month."""
    profiles = checkpoint(profiles)
    axis_values = {"recency": col("recency_days"), "value": customer_value_score(rules)}
    samples = profiles.select(
        "order_month",
        explode_records(
            {"axis": axis, "sample": value.cast("decimal(28,2)")}
            for axis, value in axis_values.items()
        ),
    )
    low, high = map(percentile_position, rules.segment_percentiles)
    thresholds = struct("low", "high", "size")
    monthly_thresholds = (
        order_statistics(
            samples, ["order_month", "axis"], "sample", {"low": low, "high": high}
        )
        .groupBy("order_month")
        .agg(
            *[
                F.max(when(col("axis") == axis, thresholds)).alias(axis)
                for axis in axis_values
            ]
        )
    )
    classes = {
        f"{axis}_class": classify_value(
            value, col(f"{axis}.low"), col(f"{axis}.high"), col(f"{axis}.size")
        )
        for axis, value in axis_values.items()
    }
    return (
        profiles.join(broadcast(monthly_thresholds), "order_month")
        .withColumns(classes)
        .drop(*axis_values)
    )


def rfm_scores(shop: Shop, grain: Grain = "line") -> DataFrame:
    """Return recently active customers with their score, recency class and value class."""
    profiles = active_profiles(shop, grain).withColumns(
        {
            "score": score(customer_value_score(shop.rules), shop.rules),
            "order_month": lit(shop.clock.month),
        }
    )
    return _classify(profiles, shop.rules).drop("order_month")


def rfm_grid(shop: Shop, grain: Grain = "line") -> DataFrame:
    """Return the nine RFM segments with their customer count, lifetime spend and suggested action."""
    cells = rfm_scores(shop, grain).groupBy(
        struct("recency_class", "value_class").alias("cell")
    )
    metrics = struct(
        count("*").alias("customers"),
        F.sum(truncate_or_zero("monetary")).alias("monetary"),
    )
    grid = cells.agg(metrics.alias("figures")).agg(
        map_from_entries(collect_list(struct("cell", "figures"))).alias("by_cell"),
        truncate_or_zero(F.sum("figures.customers")).alias("population"),
    )
    segments = explode_records(
        {
            "recency_class": recency,
            "value_class": value,
            "segment": name,
            "suggested_action": action,
        }
        for recency, row in enumerate(shop.rules.segments)
        for value, (name, action) in enumerate(row)
    )
    cell_metrics = try_element_at("by_cell", struct("recency_class", "value_class"))
    return grid.select("*", segments).select(
        "recency_class",
        "value_class",
        "segment",
        "suggested_action",
        expr("3 - recency_class").alias("r_score"),
        expr("value_class + 1").alias("fm_score"),
        truncate_or_zero(cell_metrics.customers).alias("customers"),
        truncate_or_zero(cell_metrics.monetary).alias("monetary"),
        "population",
    )


def _month_end_profiles(shop: Shop) -> DataFrame:
    """Return the RFM profile of every customer who was active at the end of each completed month.

    Each purchase month is forward-filled over the next few month ends, until the customer becomes inactive or
    buys in a later month. Cost therefore scales with the customer-months with purchases, not customers x months.
    """
    active_days = shop.rules.active_days
    customer_window = Window.partitionBy("customer_id").orderBy("bought_in")
    snapshots = (
        exclude_guests(shop.sales)
        .groupBy("customer_id", col("order_month").alias("bought_in"))
        .agg(
            F.max("order_ts").alias("last_ts"),
            count("*").alias("lines"),
            F.sum("order_total").alias("spend"),
        )
        .withColumns(
            {
                "frequency": F.sum("lines").over(customer_window),
                "monetary": F.sum("spend").over(customer_window).cast("decimal(28,2)"),
                "valid_until": least(
                    lead("bought_in").over(customer_window), lit(shop.clock.month)
                ),
            }
        )
        .withColumn("months_later", explode(sequence(lit(0), lit(active_days // 28))))
        .withColumn("order_month", add_months("bought_in", "months_later"))
    )
    month_end = end_of_day(last_day("order_month"))
    is_active = (
        seconds_between(snapshots.last_ts, month_end)
        <= (active_days * DAY).total_seconds()
    )
    return snapshots.filter(expr("order_month < valid_until") & is_active).select(
        "order_month",
        "customer_id",
        days_between(snapshots.last_ts, month_end).alias("recency_days"),
        "frequency",
        "monetary",
    )


def monthly_rfm_moves(shop: Shop) -> DataFrame:
    """Count customers per segment transition between consecutive month ends."""
    segment_names = lit([name for row in shop.rules.segments for name, _ in row])
    month = col("order_month")
    segment = col("segment")
    customer_window = Window.partitionBy("customer_id").orderBy("order_month")
    was_active = lag("order_month").over(customer_window) == add_months(month, -1)
    stays_active = (
        lead("order_month").over(customer_window).eqNullSafe(add_months(month, 1))
    )
    states = (
        _classify(_month_end_profiles(shop), shop.rules)
        .select(
            "customer_id",
            "order_month",
            segment_names[expr("3 * recency_class + value_class")].alias("segment"),
        )
        .withColumns(
            {
                "before": when(
                    was_active, lag("segment").over(customer_window)
                ).otherwise(INACTIVE),
                "leaves": ~stays_active,
            }
        )
    )
    transition = {
        "order_month": month,
        "from_segment": states.before,
        "to_segment": segment,
    }
    churn_transition = {
        "order_month": when(states.leaves, add_months(month, 1)),
        "from_segment": segment,
        "to_segment": INACTIVE,
    }
    return (
        states.select(explode_records([transition, churn_transition]))
        .filter(month < shop.clock.month)
        .groupBy(*transition)
        .agg(count("*").alias("customers"))
    )
