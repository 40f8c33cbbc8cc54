"""Exact Hamming distance self-join using a hierarchical index in Gray order (based on Tang et al., 2015).

When sorted by Gray rank, adjacent fingerprints share most of their leading bits. Each index node covers a contiguous
range and stores two bitmasks: the bits set (`ones`) and the bits unset (`zeros`) in all of its fingerprints. The join
traverses node pairs top-down. Each level reveals more differing bits, and a pair of subtrees is pruned as soon as
there are too many.

A single index prunes late, because all differences may be in the leading bits. The 64 bits are therefore split into
d + 1 bands, and one index is built for each rotation by whole bands. If two fingerprints differ in at most d bits, the
cycle lemma guarantees a rotation in which the first j bands contain fewer than j differences, for every j. Each index
only has to find such pairs, so pruning can start at the root.

The upper levels are DataFrames, traversed with joins. The levels within a block are arrays, traversed inside a task.
"""

from collections.abc import Iterator
from functools import partial, reduce
from operator import and_

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bit_and, bit_count, col, expr

from orderloom.llm.forest import UnionFind
from orderloom.operators.joins import hint_shuffle_join
from orderloom.operators.ranking import rank_all
from orderloom.sources.storage import checkpoint, scratch_folder, store

# Children per node above and within a block, and the maximum number of node pairs a task expands at once.
TABLE_FAN_OUT = 32
ARRAY_FAN_OUT = 4
PAIRS_PER_STEP = 2**14


def _band_edges(max_distance: int) -> list[int]:
    """Return the number of leading bits in the first 0, 1, 2, ... bands. These are lower bounds for any rotation."""
    return [64 * band // (max_distance + 1) for band in range(max_distance + 2)]


def _may_match(diff_bits, max_distance: int, count_bits):
    """Check whether the known differing bits still allow a match. Accepts columns or arrays of signed longs."""
    edges = _band_edges(max_distance)[1:]
    return reduce(
        and_,
        (
            count_bits(diff_bits, -(1 << 64 - edge)) <= max_diffs
            for max_diffs, edge in enumerate(edges)
        ),
    )


def _bit_count_array(bits: np.ndarray, mask: int) -> np.ndarray:
    return np.bitwise_count((bits & mask).view(np.uint64))


def _bit_count_column(bits: Column, mask: int) -> Column:
    return bit_count(bits.bitwiseAND(mask))


def _build_tree_levels(codes: np.ndarray, height: int) -> list[np.ndarray]:
    """Build the masks of shared ones and zeros for each level of a block's tree, starting at the leaves."""
    levels = [np.stack([codes, ~codes])]
    for _ in range(height):
        levels.append(
            np.bitwise_and.reduceat(
                levels[-1], np.arange(0, levels[-1].shape[1], ARRAY_FAN_OUT), axis=1
            )
        )
    return levels


def find_close_pairs(
    left: np.ndarray, right: np.ndarray, max_distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Traverse the trees of two blocks and yield the indices of matching fingerprints in bounded batches."""
    height = 1
    while ARRAY_FAN_OUT**height < max(len(left), len(right)):
        height += 1
    left_levels = _build_tree_levels(left, height)
    right_levels = _build_tree_levels(right, height)
    is_self_join = np.array_equal(left, right)
    left_child, right_child = np.divmod(np.arange(ARRAY_FAN_OUT**2), ARRAY_FAN_OUT)
    pending_pairs = [(height - 1, np.zeros(1, np.intp), np.zeros(1, np.intp))]
    while pending_pairs:
        level, left_idx, right_idx = pending_pairs.pop()
        (left_ones, left_zeros), (right_ones, right_zeros) = (
            left_levels[level],
            right_levels[level],
        )
        left_idx, right_idx = (
            left_idx[:, None] * ARRAY_FAN_OUT + left_child,
            right_idx[:, None] * ARRAY_FAN_OUT + right_child,
        )
        is_valid = (
            (left_idx < len(left_ones))
            & (right_idx < len(right_ones))
            & ((left_idx <= right_idx) | (not is_self_join))
        )
        left_idx, right_idx = left_idx[is_valid], right_idx[is_valid]
        diff_bits = (
            left_ones[left_idx] & right_zeros[right_idx]
            | left_zeros[left_idx] & right_ones[right_idx]
        )
        is_candidate = _may_match(diff_bits, max_distance, _bit_count_array)
        left_idx, right_idx = left_idx[is_candidate], right_idx[is_candidate]
        if level == 0:
            yield left_idx, right_idx
        else:
            batches = (
                slice(start, start + PAIRS_PER_STEP)
                for start in range(0, len(left_idx), PAIRS_PER_STEP)
            )
            pending_pairs += [
                (level - 1, left_idx[batch], right_idx[batch]) for batch in batches
            ]


def _link_blocks(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in zip(*batch.columns):
            left, left_ids, right, right_ids = (
                value.values.to_numpy() for value in row
            )
            union_find = UnionFind(np.append(left_ids, right_ids))
            for left_idx, right_idx in find_close_pairs(left, right, max_distance):
                union_find.link(left_idx, len(left) + right_idx)
            component_ids = union_find.lowest()
            yield pa.record_batch(
                {"node": union_find.ids, "other": component_ids}
            ).filter(union_find.ids != component_ids)


def _blocks(
    fingerprints: DataFrame, row_count: int, max_distance: int, block_rows: int
) -> DataFrame:
    """Sort each rotation of the fingerprints by Gray rank and split it into equal-sized blocks, regardless of skew."""
    rotations = ", ".join(map(str, _band_edges(max_distance)[:-1]))
    codes = fingerprints.selectExpr(
        "*", f"explode(array({rotations})) AS rotation"
    ).selectExpr(
        "id",
        "rotation",
        "shiftleft(fingerprint, rotation) | shiftrightunsigned(fingerprint, 64 - rotation) AS code",
    )
    codes = codes.withColumn("gray_rank", col("code"))
    for shift in (1, 2, 4, 8, 16, 32):
        codes = codes.withColumn(
            "gray_rank", expr(f"gray_rank ^ shiftrightunsigned(gray_rank, {shift})")
        )
    block = expr(f"(ranking - 1) % {row_count:d} DIV {block_rows:d} AS block")
    blocks = (
        rank_all(codes, ["rotation", "gray_rank"])
        .groupBy("rotation", block)
        .agg(
            expr("bit_and(code) AS ones"),
            expr("bit_and(~code) AS zeros"),
            expr("sort_array(collect_list(struct(gray_rank, code, id))) AS members"),
        )
    )
    return blocks.selectExpr(
        "rotation",
        "block",
        "ones",
        "zeros",
        "members.code AS codes",
        "members.id AS ids",
    )


def _find_candidate_blocks(
    blocks: DataFrame, block_count: int, max_distance: int
) -> DataFrame:
    """Traverse the upper index levels to find block pairs (rotation, ours, theirs) that may contain a match."""
    blocks_per_node = 1
    while blocks_per_node < block_count:
        blocks_per_node *= TABLE_FAN_OUT
    pairs = blocks.filter("block = 0").selectExpr(
        "rotation", "block AS ours", "block AS theirs"
    )
    while blocks_per_node := blocks_per_node // TABLE_FAN_OUT:
        nodes = blocks.groupBy(
            "rotation", expr(f"block DIV {blocks_per_node} AS node")
        ).agg(bit_and("ones").alias("ones"), bit_and("zeros").alias("zeros"))
        for join_key, child_alias in (("ours", "our"), ("theirs", "their")):
            parent_expr = f"node DIV {TABLE_FAN_OUT} AS {join_key}"
            children = nodes.selectExpr(
                "rotation", parent_expr, f"struct(node, ones, zeros) AS {child_alias}"
            )
            pairs = pairs.join(children, ["rotation", join_key])
        is_candidate = _may_match(
            expr("our.ones & their.zeros | our.zeros & their.ones"),
            max_distance,
            _bit_count_column,
        )
        pairs = pairs.filter(is_candidate & expr("our.node <= their.node"))
        pairs = pairs.selectExpr("rotation", "our.node AS ours", "their.node AS theirs")
    return pairs


def find_hamming_links(
    fingerprints: DataFrame, max_distance: int, block_rows: int = 2048
) -> DataFrame:
    """Return edges (node, other) connecting exactly the ids whose fingerprints match, directly or transitively.

    `fingerprints` must have distinct `fingerprint` values, each with an `id` (both longs), and is read several times.
    Two fingerprints match if they differ in at most `max_distance` bits. Each task omits edges it finds redundant.
    """
    if not 0 <= max_distance < 64:
        raise ValueError("the distance must be between 0 and 63 bits")
    row_count = max(fingerprints.count(), 1)
    with scratch_folder(fingerprints.sparkSession) as temp_dir:
        blocks = store(
            _blocks(fingerprints, row_count, max_distance, block_rows), temp_dir
        )
        pairs = _find_candidate_blocks(
            blocks, -(-row_count // block_rows), max_distance
        )
        for join_key, block_alias in (("ours", "our"), ("theirs", "their")):
            members = blocks.selectExpr(
                "rotation",
                f"block AS {join_key}",
                f"struct(codes, ids) AS {block_alias}",
            )
            pairs = pairs.join(hint_shuffle_join(members), ["rotation", join_key])
        candidates_df = pairs.selectExpr(
            "our.codes",
            "our.ids",
            "their.codes AS their_codes",
            "their.ids AS their_ids",
        )
        return checkpoint(
            candidates_df.mapInArrow(
                partial(_link_blocks, max_distance=max_distance),
                "node long, other long",
            )
        )
