"""Exact medians and order statistics for groups of any size.

Spark's `median` and `percentile` collect all distinct values of a group in one task. Here a coarse histogram
first locates the target positions, and only the values in those few narrow buckets are sorted.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, floor, lit, log1p, signum, struct, when

from orderloom.functions.numeric import integer_divide
from orderloom.functions.text import any_of

# Log-scale buckets have a relative width of 0.4%, so a group has at most about 20,000 buckets.
BUCKETS_PER_LOG_UNIT = 256

Position = Callable[[Column], Column]


def percentile_position(percent: int) -> Position:
    """Return a function that maps a group's size to the sorted position at or just below a percentile.

    A value in the group is <= the interpolated percentile if and only if it is <= the value at this position.
    """
    return lambda size: integer_divide((size - 1) * percent, lit(100))


def order_statistics(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    positions: Mapping[str, Position],
    weight_col: str | None = None,
) -> DataFrame:
    """Compute each group's `size`, the `total` of its values, and the value at each named position.

    Positions are zero-based functions of the group size. Rows are weighted by `weight_col`, which may be
    negative to retract another row. Values must not be null.
    """
    counts = df.groupBy(*keys, col(value_col).alias("value")).agg(
        F.sum(weight_col or lit(1)).alias("copies")
    )
    counts = counts.withColumn(
        "bucket", floor(signum("value") * log1p(F.abs("value")) * BUCKETS_PER_LOG_UNIT)
    )

    group_window = Window.partitionBy(*keys)
    buckets = (
        counts.groupBy(*keys, "bucket")
        .agg(
            F.sum("copies").alias("rows"), expr("sum(value * copies)").alias("subtotal")
        )
        .select(
            struct(*keys, "bucket").alias("cell"),
            "rows",
            (F.sum("rows").over(group_window.orderBy("bucket")) - col("rows")).alias(
                "rows_before"
            ),
            F.sum("rows").over(group_window).alias("size"),
            F.sum("subtotal").over(group_window).alias("total"),
        )
    )
    offsets = {
        name: position(col("size")) - col("rows_before")
        for name, position in positions.items()
    }
    target_buckets = buckets.filter(
        any_of((offset >= 0) & (offset < col("rows")) for offset in offsets.values())
    )

    candidates = (
        counts.withColumn("cell", struct(*keys, "bucket"))
        .join(target_buckets, "cell")
        .withColumn(
            "end", F.sum("copies").over(Window.partitionBy("cell").orderBy("value"))
        )
    )
    start = col("end") - col("copies")
    end = col("end")
    position_aggs = [
        F.max(when((offset >= start) & (offset < end), col("value"))).alias(name)
        for name, offset in offsets.items()
    ]
    return candidates.groupBy(*keys).agg(
        F.max("size").alias("size"), F.max("total").alias("total"), *position_aggs
    )


def medians(
    df: DataFrame, keys: Sequence[str], value_col: str, weight_col: str | None = None
) -> DataFrame:
    """Compute each group's `size`, `total` and exact `median`, which averages the two middle values."""
    middle_positions = {
        "below": percentile_position(50),
        "above": lambda size: integer_divide(size, lit(2)),
    }
    return order_statistics(df, keys, value_col, middle_positions, weight_col).select(
        *keys, "size", "total", expr("(below + above) / 2").alias("median")
    )
