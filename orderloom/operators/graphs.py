"""Graph algorithms whose iteration count is logarithmic in the length of the longest path.

Each iteration is materialised as a table. A checkpoint would also truncate the lineage, but it preserves Spark's
size estimate, which the self-join squares on every iteration until query planning stalls.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from orderloom.operators.joins import skew_join, stack
from orderloom.sources.storage import checkpoint, scratch_folder, store


def _roots(edges: DataFrame, node_col: str, parent_col: str, folder: str) -> DataFrame:
    """Find roots by pointer jumping: each iteration replaces a node's ancestor with that ancestor's ancestor."""
    pending = store(
        edges.withColumns(
            {"root": col(parent_col), "depth": lit(1), "arrived": lit(False)}
        ),
        folder,
    )
    resolved = []
    while not pending.isEmpty():
        ancestors = stack([pending, *resolved]).selectExpr(
            f"{node_col} AS root", "struct(root, depth, arrived) AS onward"
        )
        updated = skew_join(pending, ancestors, "root", "left").selectExpr(
            *edges.columns,
            "coalesce(onward.root, root) AS root",
            "depth + coalesce(onward.depth, 0) AS depth",
            "coalesce(onward.arrived, true) AS arrived",
        )
        updated = store(updated, folder)
        resolved.append(updated.filter("arrived"))
        pending = updated.filter("NOT arrived")
    return stack(resolved or [pending]).drop("arrived")


def find_roots(edges: DataFrame, node_col: str, parent_col: str) -> DataFrame:
    """Add each node's `root` ancestor and its `depth` below that root. The edges must form a forest."""
    with scratch_folder(edges.sparkSession) as folder:
        return checkpoint(_roots(edges, node_col, parent_col, folder))


def _orient_edges(edges: DataFrame) -> DataFrame:
    return edges.filter("node <> other").selectExpr(
        "greatest(node, other) AS node", "least(node, other) AS other"
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` of the undirected edges (node, other) with its connected `component`.

    A component is identified by its smallest node, which gets no row of its own in the result.
    Each iteration hooks every node to its smallest lower neighbour, contracts the resulting trees into their roots,
    and keeps the edges between different roots. High-degree nodes only pass through aggregations and skew joins.
    """
    with scratch_folder(edges.sparkSession) as folder:
        edges = store(_orient_edges(edges).distinct(), folder)
        labels = edges.limit(0)
        while not edges.isEmpty():
            parents = edges.groupBy("node").agg(F.min("other").alias("parent"))
            roots = _roots(parents, "node", "parent", folder).select("node", "root")
            labels = _replace_with_roots(labels, "other", roots).unionByName(
                roots.withColumnRenamed("root", "other")
            )
            contracted = _replace_with_roots(
                _replace_with_roots(edges, "node", roots), "other", roots
            )
            edges = store(_orient_edges(contracted).distinct(), folder)
        return checkpoint(labels.selectExpr("node", "other AS component"))


def _replace_with_roots(df: DataFrame, column: str, roots: DataFrame) -> DataFrame:
    """Replace each node in `column` with its root, leaving nodes without a match in `roots` unchanged."""
    joined = skew_join(df, roots.withColumnRenamed("node", column), column, "left")
    return joined.withColumn(column, coalesce("root", column)).drop("root")
