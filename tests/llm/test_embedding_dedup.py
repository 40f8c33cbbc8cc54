"""Test near-duplicate vector detection against the full cosine similarity matrix."""

import math

import numpy as np
import pytest

from orderloom.llm.embedding_dedup import group_near_duplicates, spherical_k_means
from orderloom.llm.vectors import Vectors, vectors_by_id
from tests.llm.support import (
    embeddings,
    find_connected_components,
    make_invalid_vectors,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows


def unit(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


@pytest.mark.parametrize(("width", "reach"), [(6, math.inf), (64, 4.0)])
def test_finds_pairs_near_threshold_across_cells_and_blocks(spark, width, reach):
    rng = np.random.default_rng(width)
    base_vectors = unit(rng.normal(size=(400, width)))
    neighbours = base_vectors + 0.47 * unit(rng.normal(size=base_vectors.shape))
    dense_cluster = base_vectors[0] + 0.3 * unit(rng.normal(size=(300, width)))
    matrix = rng.permutation(
        np.vstack(
            [base_vectors, 3 * neighbours, dense_cluster, [base_vectors[0]] * 100],
            dtype=np.float32,
        )
    ).astype(float)

    adjacency = (unit(matrix) @ unit(matrix).T >= 0.9) & ~np.eye(
        len(matrix), dtype=bool
    )
    component_ids = find_connected_components(
        range(len(matrix)), np.argwhere(np.triu(adjacency)).tolist()
    )
    df = embeddings(spark, list(enumerate(matrix.tolist())))
    result = group_near_duplicates(df, reach=reach, cells=20, block_rows=150)
    assert collect_sorted_rows(result) == [
        (n, degree, component_ids[n], component_ids[n] == n)
        for n, degree in enumerate(adjacency.sum(axis=1))
    ]


@pytest.mark.parametrize(("count", "width", "rank"), [(1500, 384, 8), (6000, 768, 12)])
def test_finds_all_pairs_in_high_dimensional_low_rank_vectors(
    spark, count, width, rank
):
    rng = np.random.default_rng(rank)
    matrix = (rng.normal(size=(count, rank)) @ rng.normal(size=(rank, width))).astype(
        np.float32
    )
    unit_vectors = unit(matrix.astype(float))
    expected = np.concatenate(
        [
            (chunk @ unit_vectors.T >= 0.9).sum(axis=1) - 1
            for chunk in np.split(unit_vectors, 10)
        ]
    )
    result = group_near_duplicates(embeddings(spark, list(enumerate(matrix))))
    assert (
        collect_sorted_rows(result, "vec_id", "n_links") == list(enumerate(expected))
        and expected.sum() > 400
    )


def test_compares_vectors_of_each_dimension_separately(spark):
    rows = [
        (1, [1, 0, 0]),
        (2, [0, 1, 0]),
        (3, [0, 0, 1]),
        (4, [1, 0]),
        (5, [9, 1]),
        (6, [2]),
        (7, [2]),
    ]
    assert collect_sorted_rows(
        group_near_duplicates(embeddings(spark, rows)),
        "vec_id",
        "n_links",
        "component_id",
    )[2:] == [(3, 0, 3), (4, 1, 4), (5, 1, 4), (6, 1, 6), (7, 1, 6)]


def test_centroids_converge_to_mean_direction_regardless_of_norm(spark):
    vectors = Vectors.by_width(
        vectors_by_id(embeddings(spark, [(1, [100, 0]), (2, [0, 1])]))
    )[2]
    assert spherical_k_means(vectors, cells=1, steps=1) == pytest.approx(
        np.full((1, 2), 0.5**0.5)
    )


def test_invalid_vectors_have_no_matches(spark):
    invalid_rows = list(enumerate(make_invalid_vectors(4) * 2, 10))
    rows = [
        (1, [1] * 4),
        (2, [1e30] * 4),
        (2, [1e30] * 4),
        (3, [1] * 4),
        (4, [-1] * 4),
        (None, [1] * 4),
        *invalid_rows,
    ]
    assert collect_sorted_rows(
        group_near_duplicates(with_conflicting_columns(embeddings(spark, rows)))
    ) == [
        (1, 2, 1, True),
        (2, 2, 1, False),
        (3, 2, 1, False),
        (4, 0, 4, True),
        *((n, 0, n, True) for n, _ in invalid_rows),
    ]


@pytest.mark.parametrize("rows", [[], [(1, None)]], ids=["empty", "unusable"])
def test_handles_input_without_valid_vectors(spark, rows):
    assert collect_sorted_rows(group_near_duplicates(embeddings(spark, rows))) == [
        (1, 0, 1, True)
    ] * len(rows)
