"""Test the shared DataFrame helpers on skewed data, where one group holds most rows."""

from collections import Counter
from itertools import product

import pyarrow as pa
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from orderloom.llm.batches import iter_slices
from orderloom.llm.frames import bounded_sample, compare_in_tiles, with_running_total
from tests.support import collect_sorted_rows


def test_running_totals_match_window_sum_per_group(spark):
    df = spark.range(3000).selectExpr(
        "id",
        "least(id % 9, 2) AS queue",
        "id % 7 AS size",
        "xxhash64(id % 900) AS turn",
    )
    group_window = Window.partitionBy("queue").orderBy("turn", "id")
    expected = df.withColumn("before", F.sum("size").over(group_window) - col("size"))
    assert collect_sorted_rows(
        with_running_total(df, "queue", col("turn"), col("size"), ties=["id"])
    ) == collect_sorted_rows(expected)


def test_tiles_compare_each_pair_once_and_have_bounded_size(spark):
    def cross_join(left, right):
        left_ids, right_ids = zip(
            *product(left["id"].to_pylist(), right["id"].to_pylist())
        )
        return pa.table(
            {
                "ours": left_ids,
                "theirs": right_ids,
                "rows": [max(len(left), len(right))] * len(left_ids),
            }
        )

    df = spark.range(200).selectExpr("id", "least(id % 10, 2) AS group")
    schema = "ours long, theirs long, rows long"
    actual = compare_in_tiles(
        df.filter("group > 0"), df, 3, cross_join, schema, block_rows=20
    ).collect()
    expected_pairs = [
        (i, j)
        for i, j in product(range(200), repeat=2)
        if min(i % 10, 2) == min(j % 10, 2) > 0
    ]
    assert (
        Counter(row[:2] for row in actual) == Counter(expected_pairs)
        and max(row.rows for row in actual) < 40
    )


def test_sample_is_bounded_and_independent_of_partitioning(spark):
    sample_a, sample_b = (
        bounded_sample(spark.range(5000, numPartitions=n), "id", 100, 5000)
        for n in (1, 7)
    )
    assert sample_a == sample_b and len(sample_a) == 100


def test_slices_by_byte_size_without_splitting_values():
    values = pa.array(["skipped", "aaa", None, "b" * 50, "", "cc", "d" * 9, "e"])[1:]
    chunks = [values[row_slice].to_pylist() for row_slice in iter_slices(values, 10)]
    assert chunks == [["aaa", None, "b" * 50], ["", "cc", "d" * 9], ["e"]]
