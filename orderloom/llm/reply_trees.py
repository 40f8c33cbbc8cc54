"""Find the best root-to-leaf paths in reply trees using pointer-doubling self-joins."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last, desc, expr

from orderloom.operators.joins import (
    broadcast_if_small,
    hint_shuffle_join,
    skew_join,
    stack,
)
from orderloom.operators.ranking import first_within, rank_all, top_within
from orderloom.sources.storage import checkpoint, scratch_folder, store

NODE = "named_struct('tree_id', tree_id, 'id', message_id) AS node"

# Rows are deduplicated by tree_id and message_id, keeping the first in this order.
VERSION_ORDER = ["parent_id", "score"]

# Join keys that identify a linear conversation's row without carrying its text.
TURN_SLOT = "struct(conv_id, turn, role)"
TURN_KEY = f"struct({TURN_SLOT} AS slot, xxhash64(text) AS digest) AS content"


def turns_to_reply_trees(turns: DataFrame) -> DataFrame:
    """Convert linear conversations (conv_id, turn, role, text) to trees in which each row replies to the previous one.

    Rows are ordered by turn (nulls last), then role and text. Duplicate rows become separate turns. Each message
    carries the join key `content` instead of its text. Only texts needed as tie-breakers are included in the sort.
    """
    duplicate_keys = checkpoint(
        turns.groupBy(expr(f"{TURN_SLOT} AS slot")).count().filter("count > 1")
    )
    keyed_turns = turns.selectExpr(f"{TURN_SLOT} AS slot", TURN_KEY, "text")
    keyed_turns = skew_join(
        keyed_turns,
        broadcast_if_small(duplicate_keys, duplicate_keys.count()),
        "slot",
        "left",
    )
    sort_input = keyed_turns.selectExpr("content", "if(count > 1, text, NULL) AS text")
    order_by = ["content.slot.conv_id", asc_nulls_last("content.slot.turn")]
    return rank_all(
        sort_input, order_by, ties=["content.slot.role", "text"]
    ).selectExpr(
        "content.slot.conv_id AS tree_id",
        "ranking AS message_id",
        "ranking - 1 AS parent_id",
        "0D AS score",
        "content",
    )


def _build_ancestor_tables(messages: DataFrame, scratch_dir: str) -> list[DataFrame]:
    """Build tables where table k has a node's ancestor 2**k steps `up`, with the `turns` and `total` score in between.

    A node that has passed its root is retained only while other nodes point to it, so shallow trees drop out early. In
    the last table, only nodes in or below a cycle still have an ancestor.
    """
    edges = first_within(
        messages.selectExpr(NODE, *VERSION_ORDER), ["node"], VERSION_ORDER
    ).selectExpr(
        "node",
        "if(parent_id IS NULL, NULL, named_struct('tree_id', node.tree_id, 'id', parent_id)) AS up",
        "1L AS turns",
        "nanvl(coalesce(double(score), 0D), 0D) AS total",
    )
    tables = [store(edges, scratch_dir)]
    prev_active_count = None
    while (active_count := tables[-1].filter("up IS NOT NULL").count()) not in (
        0,
        prev_active_count,
    ):
        active_nodes = tables[-1].filter("up IS NOT NULL")
        finished_nodes = tables[-1].filter("up IS NULL")
        ancestor_lookup = hint_shuffle_join(
            tables[-1].selectExpr("node AS up", "struct(up, turns, total) AS onward")
        )
        doubled = skew_join(active_nodes, ancestor_lookup, "up", "left").selectExpr(
            "node",
            "onward.up",
            *(
                f"{name} + zeroifnull(onward.{name}) AS {name}"
                for name in ("turns", "total")
            ),
        )
        referenced_nodes = finished_nodes.join(
            hint_shuffle_join(active_nodes.selectExpr("up AS node").distinct()),
            "node",
            "left_semi",
        )
        tables.append(store(doubled.union(referenced_nodes), scratch_dir))
        prev_active_count = active_count
    return tables


def _expand_paths(leaves: DataFrame, ancestor_tables: list[DataFrame]) -> DataFrame:
    """Return `leaves` and their ancestors by binary lifting. Each leaf starts with the largest jump its depth allows."""
    path_nodes = leaves.limit(0)
    for level in reversed(range(len(ancestor_tables) - 1)):
        path_nodes = path_nodes.unionByName(
            leaves.filter(f"position BETWEEN {2**level} AND {2 ** (level + 1) - 1}")
        )
        path_nodes = path_nodes.join(
            hint_shuffle_join(
                ancestor_tables[level].filter("up IS NOT NULL").select("node", "up")
            ),
            "node",
            "left",
        )
        node_and_ancestor = f"array(struct(node, position), struct(up AS node, position - {2**level} AS position))"
        path_nodes = path_nodes.selectExpr(
            f"inline({node_and_ancestor})", "ranking", "leaf_id", "score", "turns"
        ).filter("position >= 0")
    return path_nodes.unionByName(leaves.filter("position = 0"))


def select_best_paths(messages: DataFrame, max_paths: int = 1) -> DataFrame:
    """Return (node, position, branch, leaf_id, score, turns) for the messages on each tree's top `max_paths` paths.

    `messages` has tree_id, message_id, parent_id and score. A path's score is the mean score of its messages, with
    null treated as 0. Ties go to the longer path and then to the lower leaf_id. A message whose parent is null or not
    in its tree is a root. Messages in or below a cycle have no root and are excluded.

    All paths are scored, but only the selected ones are expanded, which avoids quadratic cost on deep trees.
    The number of joins a tree takes part in depends only on its own depth.
    """
    with scratch_folder(messages.sparkSession) as scratch_dir:
        ancestor_tables = _build_ancestor_tables(messages, scratch_dir)
        parents = ancestor_tables[0].selectExpr("up AS node").distinct()
        leaves = (
            stack(ancestor_tables)
            .filter("up IS NULL")
            .join(hint_shuffle_join(parents), "node", "left_anti")
        )
        paths = leaves.selectExpr(
            "node",
            "turns - 1 AS position",
            "node.id AS leaf_id",
            "total / turns AS score",
            "turns",
        )
        best_paths = top_within(
            paths,
            ["node.tree_id"],
            [desc("score"), desc("position"), "leaf_id"],
            max_paths,
        )
        return checkpoint(
            _expand_paths(
                store(best_paths, scratch_dir), ancestor_tables
            ).withColumnRenamed("ranking", "branch")
        )
