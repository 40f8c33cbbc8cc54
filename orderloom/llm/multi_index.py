"""Approximate nearest neighbour search by inner product, using an inverted multi-index (Babenko and Lempitsky, 2012).

Each half of a vector is quantised with its own codebook, so K centroids per half give K * K cells. A query probes
cells in order of summed distance, and the candidates in those cells are reranked by exact score. The search depth
(number of candidates to scan) depends on the data, so it is calibrated against a brute-force search.
"""

import heapq
import logging
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_list, desc
from pyspark.sql.types import StructType

from orderloom.llm.batches import to_list_array, to_matrix
from orderloom.llm.frames import compare_in_tiles
from orderloom.llm.vectors import Vectors, vectors_by_id
from orderloom.operators.joins import broadcast_if_small, stack
from orderloom.operators.ranking import top_within
from orderloom.sources.storage import checkpoint, empty_dataframe

log = logging.getLogger(__name__)

LLOYD_STEPS = 12
QUERIES_PER_STEP = 256

# Queries are small but compute-heavy, so their partition count is based on the number of cells they will traverse.
CELLS_PER_TASK = 10_000_000

_CANDIDATES_SCHEMA = "query_id long, vec_id long, score double, cell long"
_NEIGHBOURS_SCHEMA = "query_id long, rank int, vec_id long, score double"


def _nearest_centroids(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return (points @ centroids.T - (centroids**2).sum(axis=1) / 2).argmax(axis=1)


def _k_means(points: np.ndarray, k: int) -> np.ndarray:
    """Fit at most `k` centroids, initialised from the first distinct `points`."""
    centroids = points[np.sort(np.unique(points, axis=0, return_index=True)[1])[:k]]
    for _ in range(LLOYD_STEPS):
        labels = _nearest_centroids(points, centroids)
        for label in np.unique(labels):
            centroids[label] = points[labels == label].mean(axis=0)
    return centroids


@dataclass(frozen=True)
class Codebooks:
    """Centroids for the first and second vector halves. Cell i * len(second) + j pairs centroids i and j."""

    first: np.ndarray
    second: np.ndarray

    def cells(self, vectors: np.ndarray) -> np.ndarray:
        """Return the cell id of each vector."""
        first, second = np.hsplit(vectors, [self.first.shape[1]])
        return _nearest_centroids(first, self.first) * len(
            self.second
        ) + _nearest_centroids(second, self.second)

    def traverse(self, query: np.ndarray) -> Iterator[int]:
        """Yield all cell ids, nearest first. Distance is the negated inner product, so it is additive across halves.

        With both codebooks sorted by distance, the cells form a grid whose distances increase along rows and
        columns. The heap holds the next cell of each row reached so far.
        """
        distances = (
            -self.first @ query[: self.first.shape[1]],
            -self.second @ query[self.first.shape[1] :],
        )
        rows, columns = (np.argsort(half, kind="stable").tolist() for half in distances)
        row_distances, column_distances = (np.sort(half).tolist() for half in distances)
        heap = [(row_distances[0] + column_distances[0], 0, 0)]
        while heap:
            _, row, column = heapq.heappop(heap)
            yield rows[row] * len(columns) + columns[column]
            if column + 1 < len(columns):
                heapq.heappush(
                    heap,
                    (
                        row_distances[row] + column_distances[column + 1],
                        row,
                        column + 1,
                    ),
                )
            if column == 0 and row + 1 < len(rows):
                heapq.heappush(
                    heap, (row_distances[row + 1] + column_distances[0], row + 1, 0)
                )


def _select_probe_cells(
    cells: Iterator[int], sizes: list[int], depth: int
) -> list[int]:
    """Return the first non-empty `cells` that together hold at least `depth` entries."""
    probe_cells = []
    for cell in cells:
        if sizes[cell]:
            probe_cells.append(cell)
            depth -= sizes[cell]
            if depth <= 0:
                break
    return probe_cells


def _min_probe_depths(
    target_cells: list[int], cells: Iterator[int], sizes: list[int]
) -> list[int]:
    """Return the minimum search depth needed to reach each target cell when probing `cells` in order."""
    depths = {}
    remaining = set(target_cells)
    num_scanned = 0
    while remaining:
        cell = next(cells)
        if cell in remaining:
            remaining.remove(cell)
            depths[cell] = num_scanned + 1
        num_scanned += sizes[cell]
    return [depths[cell] for cell in target_cells]


def _rerank(
    query_ids: np.ndarray,
    queries: np.ndarray,
    entries: pa.Table,
    vectors: np.ndarray,
    approx: np.ndarray,
    count: int,
) -> pa.Table:
    """Return the top `count` entries per query, given `approx` scores in which -inf marks unprobed entries.

    Matrix multiplication may round the scores of identical vectors differently. Scores near or above the cutoff are
    therefore recomputed one component at a time, so scores and ties do not depend on how rows are split into blocks.
    """
    ids = entries["id"].to_numpy()
    approx[query_ids[:, None] == ids] = -np.inf
    cutoff = (
        np.partition(approx, -count, axis=1)[:, -count] if len(ids) > count else -np.inf
    )
    tolerance = 1e-12 * np.abs(queries).sum(axis=1) * np.abs(vectors).max(initial=0)
    query_idx, entry_idx = np.nonzero(
        (approx >= (cutoff - tolerance)[:, None]) & (approx > -np.inf)
    )
    scores = np.zeros(len(query_idx))
    for query_component, entry_component in zip(queries.T, vectors.T):
        scores += query_component[query_idx] * entry_component[entry_idx]
    order = np.lexsort((ids[entry_idx], -scores, query_idx))
    top_k = order[
        np.arange(len(order)) - np.searchsorted(query_idx, query_idx[order]) < count
    ]
    columns = {
        "query_id": query_ids[query_idx[top_k]],
        "vec_id": ids[entry_idx[top_k]],
        "score": scores[top_k],
    }
    return pa.table(columns | {"cell": entries["cell"].take(entry_idx[top_k])})


def _search_tile(probes: pa.Table, entries: pa.Table, dim: int, count: int) -> pa.Table:
    """Search one tile, scoring each cell only against the queries that probe it."""
    entries = entries.sort_by("cell")
    vectors = to_matrix(entries["vector"], dim)
    cells, starts = np.unique(entries["cell"].to_numpy(), return_index=True)
    results = []
    for offset in range(0, max(len(probes), 1), QUERIES_PER_STEP):
        chunk = probes[offset : offset + QUERIES_PER_STEP]
        queries = to_matrix(chunk["vector"], dim)
        cell_lists = chunk["cells"].combine_chunks()
        probe_cells = cell_lists.flatten().to_numpy()
        probe_query_idx = cell_lists.value_parent_indices().to_numpy()
        approx = np.full((len(chunk), len(entries)), -np.inf)
        for cell, start, end in zip(cells, starts, [*starts[1:], len(entries)]):
            query_idx = probe_query_idx[probe_cells == cell]
            approx[query_idx, start:end] = queries[query_idx] @ vectors[start:end].T
        results.append(
            _rerank(chunk["id"].to_numpy(), queries, entries, vectors, approx, count)
        )
    return pa.concat_tables(results)


def _top_k_per_query(candidates: DataFrame, count: int) -> DataFrame:
    return top_within(candidates, ["query_id"], [desc("score"), "vec_id"], count)


@dataclass(frozen=True)
class MultiIndex:
    """An inverted multi-index: the `entries` (id, vector, cell), the codebooks and the entry count per cell."""

    entries: DataFrame
    codebooks: Codebooks
    sizes: np.ndarray

    @classmethod
    def build(
        cls,
        vectors: Vectors,
        cell_rows: int = 32,
        max_centroids: int = 512,
        sample_rows: int = 16_384,
    ) -> "MultiIndex":
        """Index `vectors`, targeting `cell_rows` entries per cell with at most `max_centroids` centroids per half.

        The codebooks are fitted on a sample of at most `sample_rows` vectors.
        """
        num_centroids = min(
            math.ceil(math.sqrt(vectors.count / cell_rows)), max_centroids
        )
        dim = vectors.width
        halves = np.hsplit(vectors.sample(sample_rows)[1], [dim // 2])
        codebooks = Codebooks(*(_k_means(half, num_centroids) for half in halves))

        def quantise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield batch.append_column(
                    "cell", pa.array(codebooks.cells(to_matrix(batch["vector"], dim)))
                )

        entries = checkpoint(
            vectors.rows.mapInArrow(quantise, vectors.schema_with("cell long"))
        )
        cell_counts = entries.groupBy("cell").count().toArrow()
        sizes = np.zeros(len(codebooks.first) * len(codebooks.second), np.int64)
        sizes[cell_counts["cell"].to_numpy()] = cell_counts["count"].to_numpy()
        return cls(entries, codebooks, sizes)

    def _dealt(self, queries: DataFrame, count: int, depth: int) -> DataFrame:
        """Repartition `count` queries across all cores, with more partitions if the search `depth` requires it."""
        num_tasks = int(
            count * len(self.sizes) * min(depth / self.sizes.sum(), 1) / CELLS_PER_TASK
        )
        return queries.repartition(
            min(
                max(num_tasks, queries.sparkSession.sparkContext.defaultParallelism),
                count,
            )
        )

    def depth_for(
        self, query_ids: np.ndarray, queries: np.ndarray, count: int, recall: float
    ) -> int:
        """Return the search depth at which a small sample of queries reaches the target `recall`."""

        def search_brute_force(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                vectors = to_matrix(batch["vector"], queries.shape[1])
                yield from _rerank(
                    query_ids, queries, batch, vectors, queries @ vectors.T, count
                ).to_batches()

        codebooks = self.codebooks
        sizes = self.sizes.tolist()
        query_by_id = dict(zip(query_ids.tolist(), queries))

        def compute_depths(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for row in (row for batch in batches for row in batch.to_pylist()):
                cells = codebooks.traverse(query_by_id[row["query_id"]])
                yield pa.record_batch(
                    {"depth": _min_probe_depths(row["cells"], cells, sizes)}
                )

        ground_truth = _top_k_per_query(
            self.entries.mapInArrow(search_brute_force, _CANDIDATES_SCHEMA), count
        )
        target_cells = ground_truth.groupBy("query_id").agg(
            collect_list("cell").alias("cells")
        )
        depths_df = self._dealt(
            target_cells, len(queries), self.sizes.sum()
        ).mapInArrow(compute_depths, "depth long")
        min_depths = depths_df.toArrow()["depth"].to_pylist()
        depth = max(
            int(np.quantile(min_depths or [0], recall, method="higher")), count + 1
        )
        achieved = np.mean(np.array(min_depths or [0]) <= depth)
        log.info(
            "Meeting %d of %d entries gives the trial queries a recall of %.3f",
            depth,
            self.sizes.sum(),
            achieved,
        )
        return depth

    def search(
        self, queries: Vectors, count: int, depth: int, block_rows: int = 8192
    ) -> DataFrame:
        """Return the top `count` neighbours of each query, scanning at least `depth` candidates.

        Adjacent cells are grouped, and each query is replicated once per group in which it probes a cell. Oversized
        cells and heavily probed groups are split into blocks of about `block_rows` rows.
        """
        codebooks = self.codebooks
        sizes = self.sizes.tolist()
        dim = queries.width
        cell_to_group = np.unique(
            (np.cumsum(sizes) - self.sizes) // -(-block_rows // 2), return_inverse=True
        )[1]

        def route_queries(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for chunk in pa.table(batch).to_batches(QUERIES_PER_STEP):
                    traversals = map(
                        codebooks.traverse, to_matrix(chunk["vector"], dim)
                    )
                    cells = [
                        np.sort(_select_probe_cells(traversal, sizes, depth))
                        for traversal in traversals
                    ]
                    groups, lengths = zip(
                        *(
                            np.unique(cell_to_group[ids], return_counts=True)
                            for ids in cells
                        )
                    )
                    routed = chunk.take(
                        np.repeat(np.arange(len(chunk)), [len(ids) for ids in groups])
                    )
                    routed = routed.append_column(
                        "group", pa.array(np.concatenate(groups))
                    )
                    yield routed.append_column(
                        "cells",
                        to_list_array(np.concatenate(cells), np.concatenate(lengths)),
                    )

        queries_df = self._dealt(queries.rows, queries.count, depth)
        probes = checkpoint(
            queries_df.mapInArrow(
                route_queries, queries.schema_with("group long, cells array<long>")
            )
        )
        groups = probes.sparkSession.createDataFrame(
            pa.table({"cell": np.arange(len(sizes)), "group": cell_to_group})
        )
        candidates = compare_in_tiles(
            probes,
            self.entries.join(broadcast_if_small(groups, len(sizes)), "cell"),
            int(cell_to_group[-1]) + 1,
            lambda left, right: _search_tile(left, right, dim, count),
            _CANDIDATES_SCHEMA,
            block_rows,
        )
        return _top_k_per_query(candidates, count).selectExpr(
            "query_id", "ranking AS rank", "vec_id", "score"
        )


def find_neighbours(
    embeddings: DataFrame,
    queries: DataFrame,
    count: int = 20,
    recall: float = 0.97,
    trial_queries: int = 256,
    block_rows: int = 8192,
    **index_options,
) -> DataFrame:
    """Return (query_id, rank, vec_id, score) for the `count` largest inner products found for each query.

    Both tables need vec_id and embedding; other columns are ignored. `index_options` are passed to `MultiIndex.build`.
    The search depth is calibrated so that a sample of `trial_queries` queries reaches `recall` against a brute-force
    search of all rows. A query never matches its own vec_id, and matches all other vectors if there are at most
    `count`. Scores are exact doubles, and ties are broken by the smaller vec_id.

    A separate index is built for each vector dimension, and a query only matches vectors of the same dimension. Rows
    with a null id are dropped, as are vectors that are null or zero, or have a null or non-finite component. Rows are
    deduplicated by id. If either table is empty, the result is empty.
    """
    vectors_by_dim, queries_by_dim = (
        Vectors.by_width(vectors_by_id(df)) for df in (embeddings, queries)
    )
    results = [
        empty_dataframe(embeddings.sparkSession, StructType.fromDDL(_NEIGHBOURS_SCHEMA))
    ]
    for dim in sorted(vectors_by_dim.keys() & queries_by_dim.keys()):
        index = MultiIndex.build(vectors_by_dim[dim], **index_options)
        depth = index.depth_for(
            *queries_by_dim[dim].sample(trial_queries), count, recall
        )
        results.append(index.search(queries_by_dim[dim], count, depth, block_rows))
    return stack(results)
