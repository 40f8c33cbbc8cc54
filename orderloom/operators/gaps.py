"""Gap filling for days, hours and bands with no sales, so that chart series are complete."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    lit,
    map_from_entries,
    struct,
    try_element_at,
    zeroifnull,
)


def add_placeholder_rows(
    df: DataFrame, key: str, values: Iterable[object]
) -> DataFrame:
    """Append one row per value, null in every column except `key`, so that grouping by `key` yields every value."""
    placeholders = df.sparkSession.range(1, numPartitions=1).select(
        explode(lit(list(values))).alias(key)
    )
    return df.unionByName(placeholders, allowMissingColumns=True)


def fill_missing_slots(
    totals: DataFrame, keys: Sequence[str], slot_col: str, all_slots: Column
) -> DataFrame:
    """Return one row per group of `totals` and value in `all_slots`, filling missing metrics with zero.

    `totals` must be unique on `keys` and `slot_col`, so the size of a group is bounded by its number of slots.
    """
    metric_cols = [
        name for name in totals.columns if name != slot_col and name not in keys
    ]
    by_slot = map_from_entries(collect_list(struct(slot_col, struct(*metric_cols))))
    slots = (
        totals.groupBy(*keys)
        .agg(by_slot.alias("by_slot"))
        .withColumn(slot_col, explode(all_slots))
    )
    slot_metrics = try_element_at("by_slot", col(slot_col))
    return slots.select(
        *keys,
        slot_col,
        *[zeroifnull(slot_metrics[name]).alias(name) for name in metric_cols]
    )
