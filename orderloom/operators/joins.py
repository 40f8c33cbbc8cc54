"""Join and union helpers that preserve parallelism under key skew."""

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, xxhash64

# Maximum number of keys to broadcast. Spark's auto-broadcast threshold uses compressed file sizes, which can
# greatly underestimate the size of a key table.
BROADCAST_KEYS = 250_000


def hint_shuffle_join(df: DataFrame) -> DataFrame:
    """Add a sort-merge join hint to prevent a broadcast when both sides of a join grow with the data."""
    return df.hint("merge")


def can_broadcast(keys: int) -> bool:
    """Return whether the key count is within the broadcast limit."""
    return keys <= BROADCAST_KEYS


def broadcast_if_small(keys: DataFrame, max_rows: int) -> DataFrame:
    """Broadcast a narrow table if its known upper bound `max_rows` is within the limit; otherwise shuffle it."""
    return broadcast(keys) if can_broadcast(max_rows) else hint_shuffle_join(keys)


def skew_join(
    facts: DataFrame, lookup: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join on a key that may be heavily skewed in `facts`.

    Unless `lookup` is broadcast, adaptive query execution (AQE) splits skewed join partitions. AQE skips this when
    an adjacent aggregation or window reuses the join's shuffle, which is common here because most lookups are
    grouped by the join key. Adding the key's hash as a second join key forces a separate shuffle, so the skew
    optimisation always applies.
    """
    key_hash = xxhash64(key)
    joined = facts.withColumn("key_hash", key_hash).join(
        lookup.withColumn("key_hash", key_hash), ["key_hash", key], how
    )
    return joined.drop("key_hash")


def semi_join(facts: DataFrame, lookup: DataFrame, key: str) -> DataFrame:
    """Return the rows of `facts` whose join key exists in `lookup`."""
    return skew_join(facts, lookup.select(key).distinct(), key, "left_semi")


def stack(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union `dfs` by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def combine_summaries(*summaries: DataFrame, keys: Iterable[str] = ()) -> DataFrame:
    """Merge summaries with disjoint non-key columns and at most one row per key (a single row if there are no keys)."""
    keys = list(keys)
    unioned = stack(summaries)
    return unioned.groupBy(*keys).agg(
        *[F.max(name).alias(name) for name in unioned.columns if name not in keys]
    )
