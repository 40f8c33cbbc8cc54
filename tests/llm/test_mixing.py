"""Tests for source mixing: hand-computed targets and dependent rounding guarantees."""

import random
from collections import Counter

import pytest
from pyspark.sql.functions import array, col, lit, pmod, xxhash64

from orderloom.llm.frames import deterministic_uniform
from orderloom.llm.mixing import apply_mixture, plan_mixture
from tests.llm.support import document, documents, with_conflicting_columns
from tests.support import get_executed_plan, collect_sorted_rows


def test_redistributes_excess_from_capped_sources(spark):
    sizes = {"B": 10, "a": 100, "b": 390, "é": 0, None: 100}
    rows = [
        document(n, "word\t" * size, source=source)
        for n, (source, size) in enumerate(sizes.items())
    ]
    plan = plan_mixture(documents(spark, rows), (5, 2, 1), volume=1.5)
    # Of 900 words, B and é are capped at 20 and 0. Then a and null hit their caps of 200, leaving 480 for b.
    assert collect_sorted_rows(plan, "source", "source_size", "target") == [
        (None, 100, 200),
        ("B", 10, 20),
        ("a", 100, 200),
        ("b", 390, 480),
        ("é", 0, 0),
    ]


def test_deep_tree_meets_source_targets_within_one_document(spark):
    rng = random.Random(0)
    rows = [
        (
            n,
            rng.choice(["hot", "hot", "b", "c", None]),
            int(rng.paretovariate(1.5) * 20),
        )
        for n in range(4000)
    ]
    df = spark.createDataFrame(rows, "doc_id long, source string, words long")
    options = {
        "weights": {"hot": 1, "b": 2, None: 1.5},
        "volume": 0.8,
        "size": col("words"),
        "fan_in": 8,
    }
    plan = plan_mixture(df, **options)
    plan_pdf = plan.toPandas().fillna({"source": "none"})
    assert len(plan_pdf) == 4000 and "Python" not in get_executed_plan(plan)
    for _, group in plan_pdf.groupby("source"):
        assert (
            abs((group["size"] * group.copies).sum() - group.target.iloc[0])
            < group["size"].max()
        )
        assert ((group.copies - group.target / group.source_size).abs() < 1).all()
    assert not plan_pdf[plan_pdf.source == "c"].copies.any()
    assert collect_sorted_rows(
        plan_mixture(df.repartition(3), **options)
    ) == collect_sorted_rows(plan)


def test_tree_rounding_matches_sequential_reference(spark):
    df = spark.range(60).selectExpr(
        "id AS doc_id", "'web' AS source", "1 + id * id % 997 AS words"
    )
    plan = plan_mixture(df, [1], volume=1.37, size=col("words"), fan_in=8)
    draws = array(
        *[
            deterministic_uniform(lit(0), lit(level), "source", "doc_id")
            for level in (0, 1, "root")
        ]
    )
    draws_df = df.select(
        "words",
        xxhash64("doc_id"),
        "doc_id",
        pmod(xxhash64(lit(0), "doc_id"), 8),
        draws,
    )
    size, _, doc_id, leaf, draws = zip(*sorted(draws_df.collect(), reverse=True))
    mass = [1.37 % 1 * words for words in size]

    def round_pairwise(indices: list[int], level: int) -> int:
        carry, *remaining = sorted(indices)
        for other in remaining:
            total = mass[carry] + mass[other]
            upper = min(size[carry], total)
            lower = total - min(size[other], total)
            increase_carry = draws[other][level] < (mass[carry] - lower) / (
                upper - lower
            )
            receiver, donor = (carry, other) if increase_carry else (other, carry)
            mass[receiver] = min(size[receiver], total)
            mass[donor], carry = total - mass[receiver], (
                donor if total >= size[receiver] else receiver
            )
        return carry

    last = round_pairwise(
        [
            round_pairwise([n for n in range(60) if leaf[n] == leaf_id], 0)
            for leaf_id in set(leaf)
        ],
        1,
    )
    mass[last] = size[last] * (draws[last][2] < mass[last] / size[last])
    assert collect_sorted_rows(plan, "doc_id", "copies") == sorted(
        (doc_id[n], 1 + mass[n] / size[n]) for n in range(60)
    )


def test_expected_copies_are_independent_of_document_size(spark):
    df = spark.range(20_000).selectExpr(
        "id AS doc_id",
        "string(id DIV 5) AS source",
        "array(0, 1, 5, 20, 200)[id % 5] AS words",
    )
    plan = plan_mixture(df, [1], volume=1.3, size=col("words"), fan_in=2)
    assert [
        copies for _, copies in collect_sorted_rows(plan.groupBy("size").avg("copies"))
    ] == pytest.approx([1.3] * 5, abs=0.025)


def test_edge_case_rows_are_replicated_as_planned(spark):
    rows = [
        document(1, None),
        document(2, ""),
        document(None, "a b", None, None),
        *[document(3, "w " * 200_000)] * 2,
    ]
    input_df = with_conflicting_columns(documents(spark, rows))
    plan = plan_mixture(input_df, [1], volume=2)
    assert collect_sorted_rows(plan, "doc_id", "size", "copies") == [
        (None, 2, 2),
        (1, 0, 2),
        (2, 0, 2),
        (3, 400_000, 2),
    ]
    assert Counter(apply_mixture(input_df, plan).collect()) == Counter(
        input_df.collect() * 2
    )


def test_empty_input_returns_no_rows(spark):
    empty_df = documents(spark, [])
    assert (
        collect_sorted_rows(apply_mixture(empty_df, plan_mixture(empty_df, (5, 2, 1))))
        == []
    )
