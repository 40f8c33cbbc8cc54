"""Order distributions by weekday, hour and order value."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    expr,
    greatest,
    hour,
    lit,
    min_by,
    pmod,
    sequence,
    struct,
    weekday,
    when,
)

from orderloom.functions import measures
from orderloom.functions.nested import explode_records
from orderloom.functions.numeric import bucket_index, pct, truncate_or_zero
from orderloom.operators.gaps import fill_missing_slots, add_placeholder_rows
from orderloom.operators.joins import combine_summaries
from orderloom.operators.quantiles import medians
from orderloom.periods import DAY
from orderloom.shop import Shop

# Number of slots on each axis of a time profile.
HOURS = 24
WEEKDAYS = 7

# Lead time for posting content before the peak, and the minimum order count needed to report a peak.
POSTING_LEAD_HOURS = 5
MIN_ORDERS_FOR_PEAK = 5


def time_profile(df: DataFrame, keys: list[str], *metrics: Column) -> DataFrame:
    """Aggregate `metrics` per group for all 7 `weekday` and 24 `hour` values, unpivoted into `axis` and `slot`."""
    axes = explode_records(
        {"axis": axis, "slot": df[axis]} for axis in ("weekday", "hour")
    )
    totals = df.select("*", axes).groupBy(*keys, "axis", "slot").agg(*metrics)
    last_slot = when(col("axis") == "hour", HOURS - 1).otherwise(WEEKDAYS - 1)
    return fill_missing_slots(
        totals, [*keys, "axis"], "slot", sequence(lit(0), last_slot)
    )


def time_distribution(shop: Shop) -> DataFrame:
    """Return each month's orders and revenue by weekday and by hour of day."""
    orders = shop.orders.withColumns(
        {"weekday": weekday("order_ts"), "hour": hour("order_ts")}
    )
    return time_profile(orders, ["order_month"], measures.orders(), measures.rev())


def peak_order_hours(shop: Shop, window_hours: int = 2) -> DataFrame:
    """Find the busiest `window_hours`-hour window for recent weekdays and weekends, with a suggested posting hour."""
    orders = shop.orders_in(shop.clock.look_back(shop.rules.active_days * DAY)).select(
        when(weekday("order_ts") < 5, "weekday").otherwise("weekend").alias("day_type"),
        hour("order_ts").alias("hour"),
    )
    hourly = add_placeholder_rows(orders, "day_type", ["weekday", "weekend"]).groupBy(
        "day_type", "hour"
    )
    window_totals = (
        hourly.agg(count("hour").alias("orders"))
        .withColumn("hours_in", explode(sequence(lit(0), lit(window_hours - 1))))
        .groupBy("day_type", pmod(expr("hour - hours_in"), HOURS).alias("start"))
        .agg(F.sum("orders").alias("orders"))
    )
    peaks = window_totals.groupBy("day_type").agg(
        expr(f"sum(orders) DIV {window_hours:d}").alias("orders"),
        min_by("start", struct(-col("orders"), "start")).alias("start"),
        F.max("orders").alias("most"),
    )
    peak_cols = {
        "peak_start": peaks.start,
        "peak_end": pmod(peaks.start + window_hours, HOURS),
        "peak_orders": peaks.most,
        "peak_pct": pct("most", "orders"),
        "post_start": pmod(peaks.start - POSTING_LEAD_HOURS, HOURS),
        "post_end": pmod(peaks.start - POSTING_LEAD_HOURS + 1, HOURS),
    }
    has_min_orders = peaks.orders >= MIN_ORDERS_FOR_PEAK
    return peaks.select(
        "day_type",
        "orders",
        *[when(has_min_orders, value).alias(name) for name, value in peak_cols.items()],
    )


def order_value_bands(shop: Shop) -> DataFrame:
    """Count the current month's orders in low, middle and high value bands, with the overall median order value."""
    low, high = shop.rules.middle_order_range
    total = col("order_total")
    bands = {
        "low": total < low,
        "middle": total.between(low, high),
        "high": total > high,
    }
    orders = shop.reuse(
        shop.orders_in(shop.clock.this_month).select("order_month", "order_total")
    )
    summary = combine_summaries(
        orders.agg(
            *[count_if(condition).alias(band) for band, condition in bands.items()]
        ),
        medians(orders, ["order_month"], "order_total"),
    )
    return summary.select(
        "size",
        "median",
        explode_records({"band": band, "orders": summary[band]} for band in bands),
    ).select(
        "band",
        "orders",
        pct("orders", "size").alias("order_pct"),
        truncate_or_zero("median").alias("median_order"),
    )


def spend_bands(shop: Shop) -> DataFrame:
    """Aggregate orders by month and spend band. Negative totals count only in the first band's `histogram_orders`."""
    lower_bounds = shop.rules.spend_bands
    band = bucket_index(col("order_total"), lower_bounds)
    orders = shop.orders.select(
        "order_month",
        greatest(band, lit(1)).alias("band"),
        *[
            when(band > 0, col(name)).alias(name)
            for name in ("order_total", "customer_id")
        ],
    )
    totals = orders.groupBy("order_month", "band").agg(
        count("*").alias("histogram_orders"),
        measures.orders(),
        measures.rev(),
        measures.aov(),
        measures.customers(),
    )
    return fill_missing_slots(
        totals, ["order_month"], "band", sequence(lit(1), lit(len(lower_bounds)))
    )
