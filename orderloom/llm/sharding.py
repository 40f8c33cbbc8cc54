"""Shards by jump consistent hashing (Lamping and Veach, 2014).

A row's shard follows from its key and the number of shards alone. Going from n to m shards moves the share
1 - n/m of the rows, all of them into the new shards.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, xxhash64

from orderloom.llm.frames import wrap_row, unwrap_row, with_running_total

# The multiplier of the published algorithm's 64-bit linear congruential generator.
_MULTIPLIER = np.uint64(2862933555777941757)


def jump_hash(keys: np.ndarray, shards: int) -> np.ndarray:
    """The shard of each unsigned 64-bit key: the last of its pseudo-random jumps that stays below `shards`."""
    shard = np.zeros(len(keys), np.int32)
    jumping = np.arange(len(keys))
    while len(jumping):
        keys = keys * _MULTIPLIER + np.uint64(1)
        landing = (shard[jumping] + 1) * (2.0**31 / ((keys >> np.uint64(33)) + 1.0))
        inside = landing < shards
        jumping, keys = jumping[inside], keys[inside]
        shard[jumping] = landing[inside]
    return shard


def shard_of(key: Column | str, shards: int) -> Column:
    """The shard, from 0, of a key of any type. Null is a key like any other."""
    if shards < 1:
        raise ValueError("there must be at least one shard")

    @arrow_udf("int")
    def jump(hashes: pa.Array) -> pa.Array:
        return pa.array(jump_hash(hashes.to_numpy().view(np.uint64), shards))

    # Known not to be null, the call is not copied into the null filters of later joins.
    return coalesce(jump(xxhash64(key)), lit(0))


def assign_shards(rows: DataFrame, shards: int, key: str = "doc_id") -> DataFrame:
    """Add each row's `shard` and its `slot` there, gapless from 0. Columns of those names are replaced.

    Slots follow a hash of the key, so a shard is shuffled, and the rows that stay when shards are added keep their
    order. Nothing but the key matters: null, empty, long and equal texts are placed like any other. Rows with equal
    keys, null included, share a shard and take neighbouring slots, in the order of a hash of their other columns. An
    empty table stays empty.
    """
    placed = wrap_row(
        rows,
        shard=shard_of(key, shards),
        place=xxhash64(lit("slot"), key),
        key=col(key),
    )
    placed = placed.withColumn("digest", xxhash64(col("row").cast("string")))
    numbered = with_running_total(
        placed, "shard", col("place"), lit(1), ties=["key", "digest"]
    )
    return unwrap_row(numbered.withColumnRenamed("before", "slot"), "shard", "slot")


def get_rows_to_move(
    rows: DataFrame, shards: int, grown: int, key: str = "doc_id"
) -> DataFrame:
    """The rows that move when `shards` become `grown`, with their new `shard`. Nothing is shuffled."""
    return rows.withColumn("shard", shard_of(key, grown)).filter(col("shard") >= shards)


def write_shards(assigned: DataFrame, path: str) -> None:
    """Write the result of `assign_shards` as a new Parquet table with a folder per shard.

    Many tasks write each shard. Taken in the order of their names, its files hold its rows in slot order.
    """
    assigned.orderBy("shard", "slot").write.partitionBy("shard").parquet(path)
