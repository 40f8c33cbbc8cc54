"""Shared DataFrame helpers for the corpus operators. All avoid sending a large group to a single task."""

from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count_if,
    lit,
    shiftright,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from orderloom.operators.joins import broadcast_if_small
from orderloom.operators.ranking import first_within

RANGES_PER_TASK = 4


def wrap_row(df: DataFrame, **extra_cols: Column) -> DataFrame:
    """Nest the columns of `df` in a `row` struct, so `extra_cols` can be added without name collisions."""
    return df.select(
        struct("*").alias("row"),
        *[value.alias(name) for name, value in extra_cols.items()],
    )


def unwrap_row(df: DataFrame, *result_cols: str) -> DataFrame:
    """Flatten the struct created by `wrap_row` and add `result_cols`, replacing columns with the same names."""
    row = col("row")
    for name in result_cols:
        row = row.withField(name, col(name))
    return df.select(row.alias("row")).select("row.*")


def deterministic_uniform(*keys: Column | str) -> Column:
    """Return a pseudorandom value in [0, 1) that depends only on `keys`, so it is stable across task retries."""
    return shiftrightunsigned(xxhash64(*keys), 11) / 2.0**53


def bounded_sample(df: DataFrame, key: str, size: int, total_rows: int) -> pa.Table:
    """Collect up to `size` rows with the lowest hashes of `key`, in hash order.

    `total_rows`, the row count of `df`, sets a prefilter that drops most rows. Without it, every task would send
    `size` rows.
    """
    sample_value = deterministic_uniform(lit("sample"), key)
    return (
        df.filter(sample_value < (1.1 * size + 64) / max(total_rows, 1))
        .orderBy(sample_value)
        .limit(size)
        .toArrow()
    )


def hash_sample(df: DataFrame, key: str, size: int) -> DataFrame:
    """Return one row for each of the `size` distinct keys with the lowest hashes. Handles wide rows and duplicates."""
    hashed_df = wrap_row(df, draw=xxhash64(lit("sample"), key))
    sampled_hashes = hashed_df.select("draw").distinct().orderBy("draw").limit(size)
    return unwrap_row(
        first_within(
            hashed_df.join(
                broadcast_if_small(sampled_hashes, size), "draw", "left_semi"
            ),
            ["draw"],
            ["draw"],
        )
    )


def with_running_total(
    df: DataFrame,
    group_col: str,
    order_hash: Column,
    amount: Column,
    ties: Sequence[str] = (),
) -> DataFrame:
    """Add `before`, the running total of `amount` within each group, excluding the current row.

    `group_col` must be non-null and `order_hash` must be a 64-bit hash. Its leading bits split each group into even
    ranges. Each range is summed independently, then offset by the total of the preceding ranges. The result does
    not depend on the number of ranges.
    """
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    hash_range = shiftright(
        order_hash, 64 - (RANGES_PER_TASK * num_partitions - 1).bit_length()
    )
    keys = [group_col, "hash_range"]

    def sum_preceding(partition_cols: list[str], *order_cols: Column | str) -> Column:
        window = (
            Window.partitionBy(*partition_cols)
            .orderBy(*order_cols)
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        return F.sum("amount").over(window) - col("amount")

    bucketed_df = df.withColumns({"hash_range": hash_range, "amount": amount})
    range_totals = bucketed_df.groupBy(*keys).agg(F.sum("amount").alias("amount"))
    range_offsets = range_totals.select(
        *keys, sum_preceding([group_col], "hash_range").alias("range_start")
    )
    running_total = col("range_start") + sum_preceding(keys, order_hash, *ties)
    return bucketed_df.join(range_offsets.hint("shuffle_hash"), keys).select(
        *df.columns, running_total.alias("before")
    )


def compare_in_tiles(
    left: DataFrame,
    right: DataFrame,
    max_groups: int,
    compare: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
    block_rows: int,
) -> DataFrame:
    """Apply `compare` to tiles that cover every left/right row pair within a `group` exactly once.

    Both inputs are read twice and must have a unique `id` within each of at most `max_groups` groups. Each side of a
    group is split into blocks of about `block_rows` rows. One call handles one pair of blocks, which bounds its
    memory use and runtime.
    """
    tagged_df = left.selectExpr("group", "true AS is_left").union(
        right.selectExpr("group", "false")
    )
    block_counts = tagged_df.groupBy("group").agg(
        ceil(count_if("is_left") / block_rows).alias("left_blocks"),
        ceil(count_if(~col("is_left")) / block_rows).alias("right_blocks"),
    )
    block_counts = broadcast_if_small(
        block_counts.filter("left_blocks > 0 AND right_blocks > 0"), max_groups
    )

    def group_by_tile(df: DataFrame, side: str, other_side: str):
        replicated_df = df.join(block_counts, "group").selectExpr(
            *df.columns,
            f"pmod(xxhash64(id), {side}_blocks) AS {side}_block",
            f"explode(sequence(0L, {other_side}_blocks - 1)) AS {other_side}_block",
        )
        return replicated_df.toDF(*replicated_df.columns).groupBy(
            "group", "left_block", "right_block"
        )

    return (
        group_by_tile(left, "left", "right")
        .cogroup(group_by_tile(right, "right", "left"))
        .applyInArrow(compare, schema)
    )
