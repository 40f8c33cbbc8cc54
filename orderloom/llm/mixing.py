"""Mix sources to target weights using pivotal dependent rounding (Deville and Tillé, 1998).

Every document in a source has the same expected number of copies, usually fractional. Rounding each independently
would miss the source's target by many documents. Instead, fractional mass (in words) is randomly redistributed between
two documents at a time until one has an integer copy count. This preserves each document's expected count and the
source's exact total.
"""

from collections.abc import Mapping, Sequence
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    asc_nulls_last,
    ceil,
    coalesce,
    col,
    collect_list,
    count_if,
    expr,
    greatest,
    least,
    lit,
    pmod,
    regexp_count,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from orderloom.llm.frames import wrap_row, unwrap_row, deterministic_uniform
from orderloom.operators.joins import broadcast_if_small, stack
from orderloom.operators.ranking import rank_all
from orderloom.sources.storage import checkpoint

Weights = Mapping[str | None, float] | Sequence[float]

# Nominal size of an empty document during rounding, so that it can still be sampled.
EMPTY_SIZE = 1e-3

_SOURCE_COLUMNS = ["source", "source_size", "target", "rate"]


def word_count(text: Column) -> Column:
    """Count the words delimited by ASCII whitespace. Returns 0 for null."""
    return coalesce(regexp_count(text, lit(r"[^\x20\x09-\x0D]+")), lit(0)).cast("long")


def _with_weights(sources: DataFrame, weights: Weights) -> DataFrame:
    if isinstance(weights, Mapping):
        weight_exprs = [
            when(col("source").eqNullSafe(source), float(weight))
            for source, weight in weights.items()
        ]
        return checkpoint(
            sources.withColumn("weight", coalesce(*weight_exprs, lit(0.0)))
        )
    ranked_df = rank_all(sources, [asc_nulls_last("source")])
    return ranked_df.withColumn(
        "weight", lit(list(map(float, weights)))[(ranked_df.ranking - 1) % len(weights)]
    )


def _allocate_budget(sources: DataFrame, budget: float, max_copies: int) -> Column:
    """Allocate `budget` by weight, redistributing any excess until no source exceeds its cap."""
    cap = col("source_size") * float(max_copies)
    budget_per_weight = 0.0
    prev_capped_count = -1
    while True:
        is_capped = col("weight") * budget_per_weight > cap
        capped_count, capped_total, uncapped_weight = sources.agg(
            count_if(is_capped),
            F.sum(when(is_capped, cap)),
            F.sum(when(~is_capped, col("weight"))),
        ).first()
        if capped_count <= prev_capped_count or not uncapped_weight:
            return least(cap, col("weight") * budget_per_weight)
        budget_per_weight = (budget - (capped_total or 0)) / uncapped_weight
        prev_capped_count = capped_count


def _pivotal_step(state: Column, challenger: Column) -> Column:
    """Combine the mass of the pivot (`state.holder`) and `challenger`, and randomly assign it to one, up to capacity.

    If the selected document reaches its capacity (`room`), it is rounded up and the other keeps the residual.
    Otherwise, the other document is rounded down.
    """
    pivot = state.holder
    total_mass = pivot.mass + challenger.mass
    max_mass = least(pivot.room, total_mass)
    min_mass = total_mass - least(challenger.room, total_mass)

    def assign_mass(selected: Column, other: Column) -> Column:
        round_up_state = struct(
            other.withField("mass", total_mass - selected.room).alias("holder"),
            array_append(state.raised, selected.seat).alias("raised"),
        )
        round_down_state = state.withField(
            "holder", selected.withField("mass", total_mass)
        )
        return when(total_mass >= selected.room, round_up_state).otherwise(
            round_down_state
        )

    is_pivot_selected = challenger.luck * (max_mass - min_mass) < pivot.mass - min_mass
    return when(is_pivot_selected, assign_mass(pivot, challenger)).otherwise(
        assign_mass(challenger, pivot)
    )


def _round_tree_level(pending_df: DataFrame, random_value: Column) -> DataFrame:
    """Round every document in each `node` except the final pivot (`holder`), which keeps the residual mass.

    Documents are processed largest first, so the residual ends up on a small one and the final rounding error is small.
    """
    entry = struct(
        "room",
        xxhash64("doc_id").alias("draw"),
        "doc_id",
        "size",
        "mass",
        random_value.alias("luck"),
    )
    nodes = pending_df.groupBy(*_SOURCE_COLUMNS, "node").agg(
        sort_array(collect_list(entry), asc=False).alias("entries")
    )
    candidates = transform(
        "entries", lambda doc, i: struct(i.alias("seat"), doc.room, doc.mass, doc.luck)
    )
    initial_state = struct(
        candidates[0].alias("holder"), array().cast("array<int>").alias("raised")
    )
    rounded_df = nodes.withColumn(
        "end",
        aggregate(
            F.slice(candidates, 2, F.size("entries")), initial_state, _pivotal_step
        ),
    )
    result_expr = "transform(entries, (own, seat) -> struct(own.doc_id, own.size, own.room, end.holder.mass, {}, {}))"
    result_expr = result_expr.format(
        "array_contains(end.raised, seat) AS raised", "seat = end.holder.seat AS holder"
    )
    return rounded_df.selectExpr(*_SOURCE_COLUMNS, "node", f"inline({result_expr})")


def _pivotal_rounding(
    pending_df: DataFrame, max_leaves: int, fan_in: int, seed: int
) -> DataFrame:
    """Flag documents to round up (`raised`), merging residuals up a tree of at most `max_leaves` leaves per source."""
    resolved_dfs = []
    for level in count():
        rounded_df = _round_tree_level(
            pending_df, deterministic_uniform(lit(seed), lit(level), "source", "doc_id")
        )
        resolved_dfs.append(rounded_df.filter("NOT holder"))
        pending_df = rounded_df.filter("holder").withColumn(
            "node", expr(f"node DIV {fan_in:d}")
        )
        if fan_in**level >= max_leaves:
            root_threshold = deterministic_uniform(
                lit(seed), lit("root"), "source", "doc_id"
            ) * col("room")
            return stack(
                [
                    *resolved_dfs,
                    pending_df.withColumn("raised", root_threshold < col("mass")),
                ]
            )


def plan_mixture(
    documents: DataFrame,
    weights: Weights,
    volume: float = 1.0,
    max_copies: int = 2,
    size: Column | None = None,
    seed: int = 0,
    fan_in: int = 256,
) -> DataFrame:
    """Compute copy counts for `documents` (doc_id, source, text), returning (source, doc_id, size, source_size,
    target, copies).

    The total budget is `volume` times the sum of `size`, which defaults to the word count. `weights` is either a
    mapping by source, with 0 for unlisted sources, or a sequence cycled over the sources in code point order. Each
    target is capped at `max_copies` times its source's size and is met to within one document. Each tree node processes
    about `fan_in` documents, regardless of source size. The plan depends on `seed` but not on partitioning.

    Null is treated as a separate source and sorts last. Null and empty texts have size 0, and a source of total size 0
    gets no copies. Rows with the same source and doc_id, including nulls, count as one document with their sizes
    summed. Texts are never truncated, so a very long one can make its source miss the target by up to its size. Other
    columns are ignored, and empty input produces an empty plan.
    """
    if fan_in < 2:
        raise ValueError("a node must join at least two documents")
    size = word_count(col("text")) if size is None else zeroifnull(size).cast("long")
    doc_sizes = checkpoint(
        documents.groupBy("source", "doc_id").agg(F.sum(size).alias("size"))
    )
    source_aggs = F.sum("size").alias("source_size"), ceil(F.count("*") / fan_in).alias(
        "leaves"
    )
    sources = _with_weights(doc_sizes.groupBy("source").agg(*source_aggs), weights)
    source_count, total_size, max_leaves = sources.agg(
        F.count("*"), F.sum("source_size"), F.max("leaves")
    ).first()
    targets = sources.select(
        col("source").alias("name"),
        "source_size",
        "leaves",
        _allocate_budget(sources, volume * (total_size or 0), max_copies).alias(
            "target"
        ),
    )
    rate = zeroifnull(try_divide("target", "source_size"))
    capacity = greatest("size", lit(EMPTY_SIZE))
    leaf_id = pmod(xxhash64(lit(seed), "doc_id"), "leaves")
    pending_df = doc_sizes.join(
        broadcast_if_small(targets, source_count), expr("source <=> name")
    ).withColumns(
        {"rate": rate, "room": capacity, "mass": rate % 1 * capacity, "node": leaf_id}
    )
    return _pivotal_rounding(pending_df, max_leaves or 1, fan_in, seed).selectExpr(
        "source",
        "doc_id",
        "size",
        "source_size",
        "target",
        "int(rate) + int(raised) AS copies",
    )


def apply_mixture(documents: DataFrame, plan: DataFrame) -> DataFrame:
    """Replicate each row of `documents` by its copy count in `plan`, preserving all columns including doc_id."""
    join_key = struct("source", "doc_id")
    copy_counts = checkpoint(
        plan.filter("copies > 0").select(join_key.alias("key"), "copies")
    )
    joined_df = wrap_row(documents, key=join_key).join(
        broadcast_if_small(copy_counts, copy_counts.count()), "key"
    )
    return unwrap_row(joined_df.selectExpr("row", "explode(sequence(1, copies))"))
