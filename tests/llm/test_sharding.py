"""Tests for jump consistent hashing, slot assignment and shard output files."""

from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest

from orderloom.llm.sharding import (
    assign_shards,
    jump_hash,
    get_rows_to_move,
    write_shards,
)
from tests.llm.support import document, documents, with_conflicting_columns
from tests.support import collect_sorted_rows

KEYS = np.random.default_rng(0).integers(0, 2**64, 20_000, np.uint64)


def reference_jump_hash(key: int, num_shards: int) -> int:
    next_shard = 0
    while next_shard < num_shards:
        shard = next_shard
        key = (key * 2862933555777941757 + 1) % 2**64
        next_shard = int((shard + 1) * (2**31 / ((key >> 33) + 1)))
    return shard


@pytest.mark.parametrize("shards", [1, 8, 1000, 2**31 - 1])
def test_vectorised_jump_hash_matches_scalar_reference(shards):
    keys = [0, 2**64 - 1, *KEYS[:300].tolist()]
    assert jump_hash(np.array(keys, np.uint64), shards).tolist() == [
        reference_jump_hash(key, shards) for key in keys
    ]


def test_adding_a_shard_keeps_balance_with_minimal_key_movement():
    before = jump_hash(KEYS, 8)
    after = jump_hash(KEYS, 9)
    assert set(after[before != after]) == {8}
    assert np.bincount(after) / len(KEYS) == pytest.approx([1 / 9] * 9, abs=0.01)


def test_slots_are_contiguous_with_null_and_duplicate_keys(spark):
    rows = [document(n, "same") for n in range(400)] + [
        document(None, None),
        document(7, "x" * 10**6),
    ] * 3
    input_df = with_conflicting_columns(documents(spark, rows))
    sharded_df = assign_shards(input_df, 3)
    actual = collect_sorted_rows(sharded_df, "shard", "slot", "doc_id", "key")
    sizes = Counter(row[0] for row in actual)
    assert [row[:2] for row in actual] == [
        (shard, slot) for shard in range(3) for slot in range(sizes[shard])
    ]
    assert (
        len(actual) == len(rows)
        and len({(shard, doc_id) for shard, _, doc_id, _ in actual}) == 401
    )
    assert sharded_df.columns == input_df.columns and actual[0][3] == "mine"
    assert (
        collect_sorted_rows(
            assign_shards(input_df.repartition(5), 3), "shard", "slot", "doc_id", "key"
        )
        == actual
    )


def test_slots_for_duplicate_keys_are_independent_of_input_order(spark):
    rows = [document(7, str(number)) for number in range(30)]
    forwards, backwards = (
        collect_sorted_rows(assign_shards(documents(spark, input_rows), 3))
        for input_rows in (rows, rows[::-1])
    )
    assert forwards == backwards


def test_resharding_moves_only_reassigned_rows(spark):
    df = spark.range(900).toDF("doc_id")
    before, after = (
        dict(assign_shards(df, num_shards).drop("slot").collect())
        for num_shards in (4, 6)
    )
    assert dict(get_rows_to_move(df, 4, 6).collect()) == dict(
        after.items() - before.items()
    )


def test_shard_is_written_in_slot_order(spark, tmp_path):
    write_shards(
        assign_shards(spark.range(500).toDF("doc_id"), 2), str(tmp_path / "shards")
    )
    files = sorted((tmp_path / "shards" / "shard=1").glob("*.parquet"))
    slots = [slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()]
    assert slots == list(range(len(slots))) and len(slots) > 200


def test_empty_input_returns_no_rows(spark):
    assert collect_sorted_rows(assign_shards(documents(spark, []), 8)) == []
