"""Tests for SimHash fingerprints and the Gray-order index against brute-force references."""

import random
import re
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from orderloom.llm.gray_index import find_hamming_links
from orderloom.llm.simhash import drop_near_duplicates, group_near_copies
from tests.llm.support import (
    document,
    documents,
    find_connected_components,
    prose,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows


def plain_fingerprint(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[start : start + 4])
        for start in range(max(len(words) - 3, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def reference_simhash_groups(
    fingerprints: dict[int, int], max_distance: int = 4
) -> dict[int, int]:
    edges = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= max_distance
    ]
    return find_connected_components(fingerprints, edges)


@pytest.mark.parametrize(("max_distance", "block_rows"), [(4, 9), (4, 2048), (7, 100)])
def test_index_components_match_brute_force(spark, max_distance, block_rows):
    rng = random.Random(max_distance)

    def flip_bits(value: int, num_bits: int) -> int:
        return value ^ sum(1 << bit for bit in rng.sample(range(64), num_bits))

    seeds = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(400))]
    boundary_cases = [
        flip_bits(seed, max_distance + extra_bits)
        for seed in seeds
        for extra_bits in (0, 1)
    ]
    dense_cluster = [flip_bits(seeds[2], rng.randint(1, 6)) for _ in range(600)]
    fingerprints = dict(enumerate({*seeds, *boundary_cases, *dense_cluster}))
    table = pa.table(
        {
            "id": list(fingerprints),
            "fingerprint": np.array(list(fingerprints.values()), np.uint64).view(
                np.int64
            ),
        }
    )
    edges = find_hamming_links(
        spark.createDataFrame(table), max_distance, block_rows
    ).collect()
    assert find_connected_components(fingerprints, edges) == reference_simhash_groups(
        fingerprints, max_distance
    )


def test_groups_match_reference_for_typical_and_edge_case_texts(spark):
    texts = [
        None,
        "",
        " \t\n",
        "One",
        "ONE",
        "É a",
        "é a",
        "a b c\x0bd\x1ce f",
        "x y " * 40_000,
    ]
    texts += [
        prose(600, seed) + suffix
        for seed in range(12)
        for suffix in ("", "", " more", " and still more words")
    ]
    fingerprints = dict(enumerate(map(plain_fingerprint, texts)))
    rows = [
        *map(document, fingerprints, texts),
        document(3, "One"),
        document(None, "One"),
    ]
    actual = collect_sorted_rows(
        group_near_copies(with_conflicting_columns(documents(spark, rows)))
    )
    groups = reference_simhash_groups(fingerprints)
    expected = [
        (None, fingerprints[3], None),
        *((n, fingerprints[n], groups[n]) for n in sorted([*fingerprints, 3])),
    ]
    assert [
        (doc_id, value % 2**64, group) for doc_id, value, group in actual
    ] == expected
    assert len(set(groups.values())) < len(set(fingerprints.values()))


def test_deduplication_keeps_one_row_per_group(spark):
    rows = [
        document(5, prose(900)),
        document(2, prose(900) + " end"),
        *[document(9, prose(50, 1))] * 3,
    ]
    rows += [
        document(n, "Copied word for word", None, None) for n in range(100, 400)
    ] + [document(None, prose(9))]
    input_df = with_conflicting_columns(documents(spark, rows))
    deduplicated_df = drop_near_duplicates(input_df)
    assert deduplicated_df.columns == input_df.columns and collect_sorted_rows(
        deduplicated_df, "doc_id"
    ) == [(None,), (2,), (9,), (100,)]


def test_empty_input_returns_no_rows(spark):
    assert collect_sorted_rows(drop_near_duplicates(documents(spark, []))) == []
