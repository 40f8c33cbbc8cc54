"""Tests that bucketing avoids shuffles and Bloom filters skip row groups."""

import hashlib
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from orderloom import ExportShop, StoredShop
from orderloom.jobs.upsert import upsert_lines
from orderloom.operators.lines import deduplicate_lines
from orderloom.sources import layout
from orderloom.sources.month_table import MonthTable
from orderloom.sources.storage import new_folder
from tests.support import (
    get_executed_plan,
    line,
    count_scanned_rows,
    make_shop,
    collect_sorted_rows,
)


def make_undated_id(number: int) -> str:
    return hashlib.md5(str(number).encode()).hexdigest()


def test_bucketed_table_builds_orders_without_shuffle_after_upsert(spark, tmp_path):
    rows = [
        line(n % 40, f"2026-0{1 + n % 3}-05", n, f"p{n // 40}") | {"row_id": n}
        for n in range(120)
    ]
    updated_rows = [
        row | {"order_date": "2026-04-01", "source_file": "b.csv"} for row in rows[::3]
    ]
    table = MonthTable.of_lines(spark, str(tmp_path / "the shop's lines"))
    table.use_buckets(4)
    table.replace(make_shop(spark, rows).lines)
    assert table.size() == (120, 40)
    upsert_lines(
        MonthTable.of_lines(spark, table.path),
        make_shop(spark, updated_rows).lines,
        new_folder(spark, "upsert"),
    )

    stored_shop = StoredShop(table)
    merged_shop = make_shop(spark, rows + updated_rows)
    for actual_df, expected_df in (
        (stored_shop.orders, merged_shop.orders),
        (
            stored_shop.order_summaries("order_total"),
            merged_shop.order_summaries("order_total"),
        ),
        (deduplicate_lines(stored_shop.lines), merged_shop.lines),
    ):
        assert collect_sorted_rows(actual_df) == collect_sorted_rows(
            expected_df
        ) and "Exchange" not in get_executed_plan(actual_df)
    assert table.months() == [date(2026, month, 1) for month in (2, 3, 4)]
    assert collect_sorted_rows(spark.read.parquet(table.path)) == collect_sorted_rows(
        merged_shop.lines
    )
    assert not any(
        "staged" in catalog_table.name for catalog_table in spark.catalog.listTables()
    )
    with pytest.raises(ValueError, match="new table"):
        table.use_buckets(8)


@pytest.mark.parametrize(("buckets", "prefix"), [(None, ""), (2, "order-")])
def test_lookup_skips_row_groups_for_undated_ids(
    spark, tmp_path, monkeypatch, buckets, prefix
):
    raw_df = spark.range(48_000).selectExpr(
        "id AS row_id",
        "'a.csv' AS source_file",
        f"concat('{prefix}', md5(string(id DIV 2))) AS order_id",
        "string(id % 2) AS product_name",
        "string(add_months('2024-01-01', int(id DIV 2000))) AS order_date",
    )
    table = MonthTable.of_lines(spark, str(tmp_path / "lines"))
    if buckets:
        table.use_buckets(buckets)
    monkeypatch.setattr(layout, "ROW_GROUP_BYTES", 20_000)
    table.replace(ExportShop(raw_df).lines)
    files = [
        pq.ParquetFile(path)
        for path in Path(table.path).glob("order_month=*/*.parquet")
    ]
    assert all(
        ids == sorted(ids)
        for ids in (file.read(["order_id"])[0].to_pylist() for file in files)
    )
    max_rows_per_group = max(
        file.metadata.row_group(n).num_rows
        for file in files
        for n in range(file.num_row_groups)
    )

    lookup_ids_df = spark.createDataFrame(
        [(prefix + make_undated_id(n),) for n in (7, 20_000, -1)], "order_id string"
    )
    matched_df = StoredShop(table).lines_of_orders(lookup_ids_df).select("row_id")
    assert collect_sorted_rows(matched_df) == [(14,), (15,), (40_000,), (40_001,)]
    assert count_scanned_rows(matched_df) <= 3 * max_rows_per_group < 2000

    no_bloom_df = spark.read.option("parquet.filter.bloom.enabled", False).parquet(
        table.path
    )
    stats_only_df = no_bloom_df.filter(
        col("order_id").isin([row.order_id for row in lookup_ids_df.collect()])
    )
    assert len(collect_sorted_rows(stats_only_df)) == 4 and count_scanned_rows(
        stats_only_df
    ) > 10 * count_scanned_rows(matched_df)
