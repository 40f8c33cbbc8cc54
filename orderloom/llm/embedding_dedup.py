"""Find near-duplicate embeddings by partitioning them into spherical k-means cells and comparing within each cell.

Two similar vectors may fall on opposite sides of a cell boundary. One of them then lies within half their angle of
that boundary, so vectors near a boundary also probe the neighbouring cell. In high dimensions this full margin
covers nearly all cells, so the margin that the data needs is estimated by brute force.
"""

import logging
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, first, lit, struct, xxhash64, zeroifnull

from orderloom.llm.batches import to_list_array, to_matrix
from orderloom.llm.forest import UnionFind
from orderloom.llm.frames import compare_in_tiles
from orderloom.llm.vectors import Vectors, vectors_by_id
from orderloom.operators.graphs import connected_components
from orderloom.operators.joins import hint_shuffle_join, skew_join, stack
from orderloom.sources.storage import checkpoint

log = logging.getLogger(__name__)

# Maximum number of dot products a task holds in memory at once.
PRODUCTS_PER_STEP = 2**20

# Fixed-point resolution for summing unit vectors, so centroids do not depend on summation order.
GRAIN = 2.0**-20


def _l2_normalise(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _iter_centroid_similarities(
    centroids: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[tuple]:
    """Yield chunks of rows with their unit vectors and cosine similarities to all centroids."""
    for batch in batches:
        for chunk in pa.table(batch).to_batches(
            max(PRODUCTS_PER_STEP // len(centroids), 1)
        ):
            unit_vectors = _l2_normalise(to_matrix(chunk["vector"], centroids.shape[1]))
            yield chunk, unit_vectors, unit_vectors @ centroids.T


def _update_centroids(centroids: np.ndarray, vectors_df: DataFrame) -> np.ndarray:
    """Update each centroid to the mean direction of its assigned vectors, dropping empty clusters."""

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(centroids.shape, np.int64)
        for _, unit_vectors, cosines in _iter_centroid_similarities(centroids, batches):
            np.add.at(
                sums,
                cosines.argmax(axis=1),
                np.rint(unit_vectors / GRAIN).astype(np.int64),
            )
        yield pa.record_batch({"place": np.flatnonzero(sums), "part": sums[sums != 0]})

    partials_df = vectors_df.select("vector").mapInArrow(
        compute_partial_sums, "place long, part long"
    )
    totals = partials_df.groupBy("place").agg(F.sum("part").alias("total")).toArrow()
    sums = np.zeros(centroids.shape)
    sums.flat[totals["place"].to_numpy()] = totals["total"].to_numpy()
    return _l2_normalise(sums[sums.any(axis=1)]) if sums.any() else centroids


def spherical_k_means(vectors: Vectors, cells: int, steps: int) -> np.ndarray:
    """Fit at most `cells` unit centroids in `steps` iterations over all vectors, initialised from a hash sample."""
    centroids = _l2_normalise(vectors.sample(cells)[1])
    for _ in range(steps):
        centroids = _update_centroids(centroids, vectors.rows)
    return centroids


def _required_cosine_gaps(
    left_vectors: np.ndarray, right_vectors: np.ndarray, centroids: np.ndarray
) -> np.ndarray:
    """Return, for each pair of unit vectors, the smallest cosine gap at which either probes the other's home cell."""
    chunk_size = max(PRODUCTS_PER_STEP // len(centroids), 1)
    required_gaps = [np.zeros(0)]
    for start in range(0, len(left_vectors), chunk_size):
        left_sims, right_sims = (
            side[start : start + chunk_size] @ centroids.T
            for side in (left_vectors, right_vectors)
        )
        pair_idx = np.arange(len(left_sims))
        gaps = [
            sims.max(axis=1) - sims[pair_idx, other_sims.argmax(axis=1)]
            for sims, other_sims in ((left_sims, right_sims), (right_sims, left_sims))
        ]
        required_gaps.append(np.minimum(*gaps))
    return np.concatenate(required_gaps)


def estimate_max_cosine_gap(
    vectors: Vectors, centroids: np.ndarray, threshold: float, sample_size: int
) -> float:
    """Estimate the cosine gap up to which vectors must probe other cells for all sampled pairs to be compared.

    Real near-duplicates may be too rare to calibrate on, so each sampled vector is compared with all others and paired
    with the one whose similarity is closest to the threshold. Rotating that neighbour to lie exactly at the threshold
    gives the hardest possible match, in a direction in which the data actually varies.
    """
    samples = _l2_normalise(vectors.sample(sample_size)[1])

    def measure_pair_gaps(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        min_deltas = np.full(len(samples), np.inf)
        neighbours = np.zeros_like(samples)
        for _, unit_vectors, cosines in _iter_centroid_similarities(samples, batches):
            deltas = np.where(
                np.abs(cosines) < 1 - 1e-9, np.abs(cosines - threshold), np.inf
            )
            improved = np.flatnonzero(deltas.min(axis=0) < min_deltas)
            min_deltas[improved], neighbours[improved] = (
                deltas[:, improved].min(axis=0),
                unit_vectors[deltas[:, improved].argmin(axis=0)],
            )
        paired = np.flatnonzero(min_deltas < np.inf)
        left, right = samples[paired], neighbours[paired]
        orthogonal = _l2_normalise(
            right - left * (left * right).sum(axis=1, keepdims=True)
        )
        cosine_gaps = _required_cosine_gaps(
            left, threshold * left + math.sqrt(1 - threshold**2) * orthogonal, centroids
        )
        yield pa.record_batch(
            {"trial": paired, "gap": min_deltas[paired], "lead": cosine_gaps}
        )

    pairs_df = vectors.rows.select("vector").mapInArrow(
        measure_pair_gaps, "trial long, gap double, lead double"
    )
    closest_df = pairs_df.groupBy("trial").agg(
        F.min(struct("gap", "lead")).lead.alias("lead")
    )
    return closest_df.agg(zeroifnull(F.max("lead"))).first()[0]


def _assign_cells(
    vectors: Vectors, centroids: np.ndarray, margin: float, max_gap: float
) -> DataFrame:
    """Add each vector's nearest cell as `home`, and the cells to probe (home and any nearby cells) as `visits`.

    The cosine gap between the home cell and another cell is the vector's distance to their boundary times the distance
    between their centroids. Close centroids split one dense cluster whose pairs straddle the boundary, so the full
    margin applies there.
    """

    def assign_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk, _, cosines in _iter_centroid_similarities(centroids, batches):
            home_cells = cosines.argmax(axis=1)
            centroid_distances = np.sqrt(
                np.maximum(2 - 2 * centroids[home_cells] @ centroids.T, 0)
            )
            probe_mask = (
                cosines.max(axis=1, keepdims=True) - cosines
                <= np.minimum(margin * centroid_distances, max_gap) + 1e-7
            )
            probed_cells = to_list_array(
                np.nonzero(probe_mask)[1], probe_mask.sum(axis=1)
            )
            yield chunk.append_column("home", pa.array(home_cells)).append_column(
                "visits", probed_cells
            )

    return vectors.rows.mapInArrow(
        assign_batches, vectors.schema_with("home long, visits array<long>")
    )


def _link_tile(
    queries: pa.Table, members: pa.Table, dim: int, threshold: float
) -> pa.Table:
    """Return the link count (including exact duplicates) and lowest connected id of each linked vector in a tile.

    Two vectors that probe each other's home cell, as members of the same cell do, are compared twice. Only the
    comparison in which the query has the lower id is counted.
    """
    ids, copies = (
        np.append(queries[name].to_numpy(), members[name].to_numpy())
        for name in ("id", "copies")
    )
    query_vectors, member_vectors = (
        _l2_normalise(to_matrix(side["vector"], dim)) for side in (queries, members)
    )
    home_cells, home_idx = np.unique(queries["home"].to_numpy(), return_inverse=True)
    probed_cells = members["visits"].combine_chunks()
    cell_ids = probed_cells.flatten().to_numpy()
    member_idx = probed_cells.value_parent_indices().to_numpy()
    is_query_home = np.isin(cell_ids, home_cells)
    is_mutual = np.zeros((len(home_cells), len(member_vectors)), bool)
    is_mutual[
        np.searchsorted(home_cells, cell_ids[is_query_home]), member_idx[is_query_home]
    ] = True

    union_find = UnionFind(ids)
    link_counts = np.zeros(len(ids))
    chunk_size = max(PRODUCTS_PER_STEP // max(len(member_vectors), 1), 1)
    for start in range(0, len(query_vectors), chunk_size):
        query_idx, member_idx = np.nonzero(
            query_vectors[start : start + chunk_size] @ member_vectors.T >= threshold
        )
        left = start + query_idx
        right = len(query_vectors) + member_idx
        keep_mask = (ids[left] < ids[right]) | ~is_mutual[home_idx[left], member_idx]
        left, right = left[keep_mask], right[keep_mask]
        link_counts += np.bincount(left, copies[right], len(ids)) + np.bincount(
            right, copies[left], len(ids)
        )
        union_find.link(left, right)
    link_counts = np.bincount(union_find.slots, link_counts).astype(np.int64)
    return pa.table(
        {"id": union_find.ids, "links": link_counts, "lowest": union_find.lowest()}
    ).filter(link_counts > 0)


def _find_links(
    vectors: Vectors,
    threshold: float,
    cells: int,
    steps: int,
    reach: float,
    sample_size: int,
    block_rows: int,
) -> DataFrame:
    """Compare distinct `vectors` in tiles and return each tile's link counts and lowest connected ids."""
    dim = vectors.width
    centroids = spherical_k_means(vectors, cells, steps)
    margin = math.sqrt((1 - threshold) / 2)
    max_gap = margin * reach * math.sqrt(2 / dim)
    if max_gap < 2 * margin:
        max_gap = max(
            max_gap, estimate_max_cosine_gap(vectors, centroids, threshold, sample_size)
        )
        log.info(
            "Vectors of length %d visit cells up to a lead of %.3f; %.3f is exact",
            dim,
            max_gap,
            2 * margin,
        )
    assigned_df = checkpoint(_assign_cells(vectors, centroids, margin, max_gap))
    links_df = compare_in_tiles(
        assigned_df.selectExpr(
            "id", "vector", "copies", "home", "explode(visits) AS group"
        ),
        assigned_df.selectExpr("id", "vector", "copies", "visits", "home AS group"),
        cells,
        lambda queries, members: _link_tile(queries, members, dim, threshold),
        "id long, links long, lowest long",
        block_rows,
    )
    return checkpoint(links_df)


def group_near_duplicates(
    embeddings_df: DataFrame,
    threshold: float = 0.9,
    reach: float = 4.0,
    cells: int | None = None,
    max_cells: int = 16_384,
    steps: int = 4,
    sample_size: int = 4096,
    block_rows: int = 4096,
) -> DataFrame:
    """Return (vec_id, n_links, component_id, kept) for each vector in `embeddings_df` (vec_id, embedding).

    Vectors are linked if their double-precision cosine similarity is at least `threshold`. The lowest vec_id in each
    connected component is its component_id and the vector that is kept. By default, `cells` scales with the square
    root of the vector count, up to `max_cells`. Large cells are compared in blocks of about `block_rows` rows, and
    identical vectors are deduplicated before comparison.

    No link is missed between cells with close centroids. For other cells, the probe margin is wide enough for all of
    `sample_size` pairs at the threshold to be compared (see `estimate_max_cosine_gap`), so about one in `sample_size`
    other such pairs is missed. The margin is at least `reach` standard deviations for a randomly oriented pair. With
    `reach=math.inf`, the search is exact.

    Vectors are compared with all others of the same dimension. Null vectors, zero vectors and vectors with a null or
    non-finite component have no links and are kept. Duplicate ids count once, and rows with a null id are dropped.
    Other columns are ignored, and empty input produces empty output.
    """
    if not -1 <= threshold < 1:
        raise ValueError("the threshold must be a cosine below 1")
    digest = struct(xxhash64("vector"), xxhash64(lit(1), "vector"))
    hashed_df = checkpoint(vectors_by_id(embeddings_df).withColumn("digest", digest))
    distinct_df = hashed_df.groupBy("digest").agg(
        F.min("id").alias("id"),
        count("*").alias("copies"),
        first("vector").alias("vector"),
    )
    link_dfs = [hashed_df.selectExpr("id", "0L AS links", "id AS lowest").limit(0)]
    partial_dfs = [hashed_df.selectExpr("id", "digest").limit(0)]
    for vectors in Vectors.by_width(distinct_df).values():
        partial_dfs.append(
            vectors.rows.selectExpr(
                "id", "digest", "copies - 1 AS links", "id AS component"
            )
        )
        if vectors.count > 1:
            num_cells = cells or min(math.ceil(math.sqrt(vectors.count) / 4), max_cells)
            link_dfs.append(
                _find_links(
                    vectors, threshold, num_cells, steps, reach, sample_size, block_rows
                )
            )
    components_df = connected_components(
        stack(link_dfs).selectExpr("id AS node", "lowest AS other")
    )
    partial_dfs += [
        stack(link_dfs).select("id", "links"),
        components_df.withColumnRenamed("node", "id"),
    ]
    summary_df = (
        stack(partial_dfs)
        .groupBy("id")
        .agg(
            F.max("digest").alias("digest"),
            F.sum("links").alias("links"),
            F.min("component").alias("component"),
        )
    )
    return skew_join(
        hashed_df, hint_shuffle_join(summary_df.drop("id")), "digest", "left"
    ).selectExpr(
        "id AS vec_id",
        "coalesce(links, 0) AS n_links",
        "coalesce(component, id) AS component_id",
        "coalesce(component, id) = id AS kept",
    )
