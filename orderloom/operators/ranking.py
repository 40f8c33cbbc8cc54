"""Ranking and top-N selection without sending a large group to a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    collect_list,
    desc,
    monotonically_increasing_id,
    posexplode,
    row_number,
    sort_array,
    spark_partition_id,
    struct,
)

from orderloom.functions.nested import typed_literal
from orderloom.sources.storage import checkpoint

Ordering = Sequence[Column | str]


def rank_within(df: DataFrame, keys: Sequence[str], order_by: Ordering) -> DataFrame:
    """Add a 1-based `ranking` within each group. Intended for aggregated data, such as city totals per month."""
    return df.withColumn(
        "ranking", row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    )


def top_within(
    df: DataFrame, keys: Sequence[str], order_by: Ordering, count: int
) -> DataFrame:
    """Return the first `count` rows of each group, with their `ranking`.

    Spark turns the filter into a window group limit that also runs before the shuffle. Each task therefore sends
    at most `count` rows per group, however large the group is.
    """
    return rank_within(df, keys, order_by).filter(f"ranking <= {count:d}")


def first_within(df: DataFrame, keys: Sequence[str], order_by: Ordering) -> DataFrame:
    """Return the entire first row of each group. Unused columns are still pruned from the scan."""
    return top_within(df, keys, order_by, 1).drop("ranking")


def top_n(df: DataFrame, measure: str, ties: Sequence[str], count: int) -> DataFrame:
    """Return the global top `count` rows by `measure`, with `ranking` as the first column."""
    sort_entry = struct(-df[measure], *ties, struct("*").alias("row"))
    top_rows = (
        df.orderBy(desc(measure), *ties)
        .limit(count)
        .agg(sort_array(collect_list(sort_entry)).alias("best"))
    )
    return top_rows.select(posexplode("best.row").alias("index", "row")).selectExpr(
        "index + 1 AS ranking", "row.*"
    )


def rank_all(df: DataFrame, order_by: Ordering, ties: Ordering = ()) -> DataFrame:
    """Add a global 1-based `ranking` at any scale. Pass wide columns in `ties`, which range partitioning ignores.

    After a distributed sort, each partition holds one range with consecutive IDs. Adding the sizes of the
    earlier partitions turns those IDs into ranks. The checkpoint keeps the sampled range boundaries stable.
    """
    sorted_df = checkpoint(
        df.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by, *ties)
        .withColumns(
            {"part": spark_partition_id(), "place": monotonically_increasing_id()}
        )
    )
    partition_stats = (
        sorted_df.groupBy("part").agg(F.count("*"), F.max("place")).collect()
    )
    offsets, last_rank = {}, 0
    for partition, row_count, max_row_id in sorted(partition_stats):
        last_rank += row_count
        offsets[partition] = last_rank - max_row_id
    offset_array = typed_literal(
        [offsets.get(partition) for partition in range(max(offsets, default=0) + 1)],
        "array<bigint>",
    )
    return sorted_df.select(
        *df.columns, (sorted_df.place + offset_array[sorted_df.part]).alias("ranking")
    )
