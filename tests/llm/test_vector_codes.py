"""Tests for product quantisation against brute-force distances computed with arbitrary-precision integers."""

import math

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from orderloom.llm.vector_codes import (
    decode_vectors,
    encode_vectors,
    train_codebooks,
    nearest_entries,
    prune_candidates,
    walsh_hadamard,
)
from tests.llm.support import embeddings, with_conflicting_columns
from tests.support import get_executed_plan, collect_sorted_rows


def find_nearest_centroid(
    subvector: list[int], centroids: list[list[int]]
) -> tuple[int, int]:
    return min(
        (sum((x - y) ** 2 for x, y in zip(subvector, centroid)), index)
        for index, centroid in enumerate(centroids)
    )


def reference_vector_codes(
    vectors: list[list[float]], num_subspaces: int, codebook_size: int
) -> list[tuple[bytes, int]]:
    subspace_matches = []
    for columns in np.hsplit(np.array(vectors, np.float32), num_subspaces):
        subvectors = [[math.floor(256 * x) for x in row] for row in columns.tolist()]
        centroids = subvectors[:codebook_size]
        for _ in range(2):
            labels = [
                find_nearest_centroid(subvector, centroids)[1]
                for subvector in subvectors
            ]
            clusters = [
                [
                    subvector
                    for subvector, label in zip(subvectors, labels)
                    if label == index
                ]
                for index in range(len(centroids))
            ]
            centroids = [
                [sum(xs) // len(xs) for xs in zip(*cluster)] or previous
                for cluster, previous in zip(clusters, centroids)
            ]
        subspace_matches.append(
            [find_nearest_centroid(subvector, centroids) for subvector in subvectors]
        )
    return [
        (bytes(index for _, index in matches), sum(error for error, _ in matches))
        for matches in zip(*subspace_matches)
    ]


@pytest.mark.parametrize("size", [1, 2, 8, 32])
def test_basis_is_orthogonal_and_ordered_by_sign_changes(size):
    basis = walsh_hadamard(np.eye(size, dtype=np.int64)).T
    assert basis.dtype == np.int64 and (basis @ basis.T == size * np.eye(size)).all()
    assert (np.diff(basis) != 0).sum(axis=1).tolist() == list(range(size))


@settings(deadline=None)
@given(
    st.integers(1, 9),
    st.integers(1, 20),
    st.sampled_from([1, 3, 1000]),
    st.integers(0, 2**32),
)
def test_pruning_finds_nearest_centroid_and_breaks_ties_by_lowest_index(
    dim, codebook_size, max_abs, seed
):
    subvectors, centroids = np.split(
        np.random.default_rng(seed).integers(
            -max_abs, max_abs + 1, (30 + codebook_size, dim)
        ),
        [30],
    )
    indices, errors = nearest_entries(subvectors, centroids)
    assert list(zip(errors, indices)) == [
        find_nearest_centroid(subvector, centroids.tolist())
        for subvector in subvectors.tolist()
    ]


def test_leading_coefficients_prune_most_candidates_for_smooth_subvectors():
    subvectors, centroids = np.split(
        np.random.default_rng(0).integers(-9, 10, (564, 16)).cumsum(axis=1), [500]
    )
    avg_candidates = [
        len(indices) / 500
        for indices, _, _ in prune_candidates(
            walsh_hadamard(subvectors), walsh_hadamard(centroids)
        )
    ]
    assert avg_candidates[0] < 32 and avg_candidates[3] < 8


@pytest.mark.parametrize("spread", [0.02, 1.5e6], ids=["many ties", "near overflow"])
def test_codes_match_reference_kmeans_after_repartitioning(spark, spread):
    vectors = np.random.default_rng(1).normal(0, spread, (200, 12)).tolist()
    vectors[3::3] = [vectors[0]] * 66
    df = embeddings(spark, list(enumerate(vectors))).repartition(5)
    codebooks = train_codebooks(df, parts=4, size=8)
    actual = collect_sorted_rows(
        encode_vectors(df, codebooks), "vec_id", "code", "error"
    )
    assert [row[1:] for row in actual] == reference_vector_codes(vectors, 4, 8)


def test_round_trip_handles_edge_case_rows(spark):
    invalid_vectors = [None, [None, 1.0], [np.nan, 1.0], [np.inf], [-np.inf]]
    rows = [
        (1, [1, 2, 3, 4]),
        (1, [1, 2, 3, 4]),
        (2, [-0.001, 6]),
        (3, []),
        (None, [7, 8, 9]),
        *enumerate(invalid_vectors, 10),
    ]
    df = with_conflicting_columns(embeddings(spark, rows)).withColumnRenamed(
        "cell", "code"
    )
    codebooks = train_codebooks(df, parts=2)
    decoded_df = decode_vectors(encode_vectors(df, codebooks), codebooks)
    assert collect_sorted_rows(
        decoded_df, "vec_id", "code", "error", "decoded", "row"
    ) == [
        (None, b"\4\4", 0, [7, 8, 9, 0], "mine"),
        *[(1, b"\0\0", 0, [1, 2, 3, 4], "mine")] * 2,
        (2, b"\2\2", 0, [-1 / 256, 0, 6, 0], "mine"),
        (3, b"\3\3", 0, [0, 0, 0, 0], "mine"),
    ]
    assert "Exchange" not in get_executed_plan(decoded_df)


def test_error_is_null_on_long_overflow(spark):
    df = embeddings(spark, [(1, [1e30]), (2, [0.0]), (3, [-1e9])])
    encoded_df = encode_vectors(df, train_codebooks(df, parts=1, size=2))
    assert collect_sorted_rows(encoded_df, "vec_id", "code", "error") == [
        (1, b"\0", 0),
        (2, b"\1", None),
        (3, b"\1", None),
    ]


@pytest.mark.parametrize("rows", [[], [(1, None)]], ids=["empty", "unusable"])
def test_returns_no_rows_without_valid_vectors(spark, rows):
    codebooks = train_codebooks(embeddings(spark, rows))
    assert (
        codebooks.entries.size == 0
        and collect_sorted_rows(encode_vectors(embeddings(spark, rows), codebooks))
        == []
    )
