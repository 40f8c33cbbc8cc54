"""Tests for the inverted multi-index against brute-force search."""

from collections import defaultdict

import numpy as np
import pytest

from orderloom.llm import queries
from orderloom.llm.multi_index import Codebooks, MultiIndex, find_neighbours
from orderloom.llm.vectors import Vectors, vectors_by_id
from tests.llm.support import embeddings, make_invalid_vectors, with_conflicting_columns
from tests.support import collect_sorted_rows


def check_and_compute_recall(result_df, matrix: np.ndarray, k: int) -> float:
    """Validate ranks and scores, and return recall@k. Vector IDs must be zero-based row indices into `matrix`."""
    neighbours_by_query, hits = defaultdict(list), 0
    for query, rank, vec_id, score in collect_sorted_rows(result_df):
        neighbours_by_query[query].append((-score, vec_id))
        assert rank == len(neighbours_by_query[query]) and score == pytest.approx(
            matrix[query] @ matrix[vec_id], rel=1e-12
        )
    for query, neighbours in neighbours_by_query.items():
        assert neighbours == sorted(set(neighbours)) and len(neighbours) == k
        exact_ids = [
            other
            for other in np.argsort(
                -(matrix * matrix[query]).sum(axis=1), kind="stable"
            )
            if other != query
        ]
        hits += len(set(exact_ids[:k]) & {vec_id for _, vec_id in neighbours})
    return hits / (k * len(neighbours_by_query))


def test_traverse_visits_all_cells_by_descending_score():
    rng = np.random.default_rng(0)
    codebooks = Codebooks(rng.normal(size=(7, 2)), rng.normal(size=(5, 3)))
    query = rng.normal(size=5)
    products = (codebooks.first @ query[:2])[:, None] + codebooks.second @ query[2:]
    assert list(codebooks.traverse(query)) == np.argsort(-products.ravel()).tolist()


def test_clustered_vectors_need_few_probes_despite_skew(spark):
    rng = np.random.default_rng(1)
    matrix = rng.normal(size=(60, 32))[rng.integers(60, size=3000)] + rng.normal(
        0, 0.1, (3000, 32)
    )
    matrix[::3] = matrix[0]
    matrix = matrix.astype(np.float32).astype(float)
    vectors = Vectors.by_width(
        vectors_by_id(embeddings(spark, list(enumerate(matrix.tolist()))))
    )[32]
    index = MultiIndex.build(vectors, cell_rows=2)
    query_vectors = Vectors.by_width(vectors.rows.filter("id % 10 = 0"))[32]
    depth = index.depth_for(*query_vectors.sample(100), count=5, recall=0.97)
    assert index.sizes.sum() == 3000 and depth < 300
    assert (
        check_and_compute_recall(
            index.search(query_vectors, 5, depth, block_rows=64), matrix, 5
        )
        > 0.93
    )


def test_handles_small_input_with_invalid_and_tied_vectors(spark):
    rows = [
        (1, [1, 0, 0]),
        (2, [3, 0, 1]),
        (3, [3, 1, 0]),
        (3, [3, 1, 0]),
        (4, [-1, 0, 0]),
        (None, [9, 9, 9]),
    ]
    input_df = with_conflicting_columns(
        embeddings(spark, [*rows, *enumerate(make_invalid_vectors(3), 10)])
    )
    result_df = find_neighbours(input_df, input_df.filter("vec_id = 1 OR vec_id >= 10"))
    assert collect_sorted_rows(result_df) == [
        (1, 1, 2, 3.0),
        (1, 2, 3, 3.0),
        (1, 3, 4, -1.0),
    ]


def test_finds_neighbours_among_vectors_of_same_dimension(spark):
    input_df = embeddings(
        spark,
        [
            (1, [1, 0, 0]),
            (2, [2, 0, 0]),
            (3, [0, 1, 0]),
            (4, [1, 2]),
            (5, [3, 4]),
            (6, [7]),
        ],
    )
    assert collect_sorted_rows(
        find_neighbours(input_df, input_df.filter("vec_id > 2"), count=1)
    ) == [(3, 1, 1, 0.0), (4, 1, 5, 11.0), (5, 1, 4, 11.0)]


@pytest.mark.parametrize(
    "rows", [[], [(1, None)], [(1, [2.0])]], ids=["empty", "unusable", "alone"]
)
def test_returns_no_rows_without_candidates(spark, rows):
    result_df = find_neighbours(embeddings(spark, rows), embeddings(spark, rows))
    assert (
        result_df.columns == ["query_id", "rank", "vec_id", "score"]
        and collect_sorted_rows(result_df) == []
    )


def test_recall_on_sample_data_generalises_beyond_trial_queries(spark, sample_data):
    df = queries.read_table(spark, str(sample_data / "sf0.1"), "embeddings")
    matrix = np.array(
        [vector for _, vector in collect_sorted_rows(df, "vec_id", "embedding")]
    )
    assert (
        check_and_compute_recall(
            find_neighbours(df, df.filter("vec_id % 4 = 0"), trial_queries=50),
            matrix,
            20,
        )
        > 0.95
    )
