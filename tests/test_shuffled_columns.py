"""Tests that jobs select rows by key columns and avoid shuffling wide rows. All orders and contacts are synthetic."""

import re
from datetime import date, datetime

import pytest
from pyspark.sql import DataFrameWriter

from orderloom.jobs.backfill import backfill
from orderloom.jobs.compaction import merge_with_archive
from orderloom.jobs.upsert import upsert_lines
from orderloom.models import recommendations, tastes
from orderloom.operators import joins, row_sets
from orderloom.operators.pruning import OrderLookup
from orderloom.plans import exports, runs
from orderloom.sources import storage
from orderloom.sources.downloads import drop_superseded
from orderloom.sources.month_table import MonthTable
from orderloom.streaming import arrivals, ingest
from orderloom.streaming.views import AgentRevenue
from tests import support
from tests.support import (
    line,
    order_id,
    raw_rows,
    settings,
    make_shop,
    collect_sorted_rows,
)

EARLIER_ROWS = [
    line(n, f"2026-0{1 + n % 2}-05", n, email=f"{n}@shop.test") for n in range(1, 5)
]
LATER_ROWS = [
    line(n, "2026-02-06", 10 * n, source_file="b.csv", order_note=order_id(1))
    for n in (4, 5)
]
FILE_LISTING = [
    {"file_name": "a.csv", "modified_at": datetime(2026, 3, 1)},
    {"file_name": "b.csv", "modified_at": datetime(2026, 4, 1)},
]
EXPECTED_TOTALS = [(1,), (2,), (3,), (40,), (50,)]


def get_shuffle_columns(df) -> list[set[str]]:
    """Return the input columns of each shuffle in the physical plan of `df`."""
    plan = df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )
    return [
        set(re.findall(r"(\w+)#", columns))
        for columns in re.findall(r"\) Exchange\nInput (.*)", plan)
    ]


def count_shuffles_with_columns(shuffles: list[set[str]], *columns: str) -> int:
    return sum(shuffle.issuperset(columns) for shuffle in shuffles)


@pytest.fixture
def shuffles(spark, monkeypatch):
    """Record the shuffle columns of every write, with auto-broadcast disabled and `ROWS_PER_EXTRA_FILE` set to 1."""
    recorded_shuffles = []

    def record_shuffles(write_method):
        def wrapper(writer, *args, **kwargs):
            recorded_shuffles.extend(get_shuffle_columns(writer._df))
            return write_method(writer, *args, **kwargs)

        return wrapper

    for name in ("save", "parquet", "saveAsTable"):
        monkeypatch.setattr(
            DataFrameWriter, name, record_shuffles(getattr(DataFrameWriter, name))
        )
    monkeypatch.setattr(storage, "ROWS_PER_EXTRA_FILE", 1)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield recorded_shuffles


@pytest.fixture
def table(spark, tmp_path):
    return MonthTable.of_lines(spark, str(tmp_path / "lines"))


@pytest.mark.parametrize("blocks", [0, 100])
def test_row_set_filters_exactly_with_and_without_broadcast(spark, monkeypatch, blocks):
    monkeypatch.setattr(row_sets, "BROADCAST_BLOCKS", blocks)
    row_ids = (-(2**63), -4097, -1, 0, 63, 64, 4095, 4096, 2**63 - 1)
    positions = [(file, row_id) for file in (None, "", "a") for row_id in row_ids]
    df = spark.createDataFrame(
        [(n, *position) for n, position in enumerate(positions)],
        "n int, file string, number long",
    )
    even_row_set = row_sets.RowSet(df.filter("n % 2 = 0"), "number", ["file"])
    assert (
        collect_sorted_rows(even_row_set.keep(df), "file", "number") == positions[::2]
    )
    assert (
        collect_sorted_rows(even_row_set.drop(df), "file", "number") == positions[1::2]
    )


def test_large_order_lookup_prefilters_without_false_negatives(spark, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_KEYS", 0)
    df = spark.range(3000).selectExpr("id", "md5(string(id)) AS order_id")
    candidate_ids = {
        row.id for row in OrderLookup(df.filter("id < 300")).sift(df).collect()
    }
    assert candidate_ids >= set(range(300)) and len(candidate_ids) < 500


def test_merges_lines_with_duplicate_or_null_row_ids(spark):
    rows = [row | {"row_id": 1} for row in EARLIER_ROWS * 2] + [
        row | {"row_id": None} for row in LATER_ROWS
    ]
    assert (
        collect_sorted_rows(make_shop(spark, rows).whole_lines, "order_total")
        == EXPECTED_TOTALS
    )


def test_repartitions_only_unclustered_months_and_restores_split_size(spark):
    original_split_size = spark.conf.get(storage.SPLIT_SETTING)
    df = spark.range(40, numPartitions=4)
    with storage.small_splits(spark), storage.small_splits(spark):
        assert not get_shuffle_columns(
            storage.prepare_partitioned_write(
                df.selectExpr("id DIV 10 AS month"), "month"
            )
        )
        assert get_shuffle_columns(
            storage.prepare_partitioned_write(df.selectExpr("id % 4 AS month"), "month")
        )
    assert spark.conf.get(storage.SPLIT_SETTING) == original_split_size


def test_upsert_shuffles_only_keys(spark, tmp_path, monkeypatch, table, shuffles):
    monkeypatch.setattr(joins, "BROADCAST_KEYS", 0)
    table.replace(make_shop(spark, EARLIER_ROWS).whole_lines)
    incoming_df = make_shop(
        spark, [*LATER_ROWS, line(1, "2026-01-01", 99, source_file="0.csv")]
    ).whole_lines
    upserted_df = upsert_lines(table, incoming_df, str(tmp_path / "work"))
    assert collect_sorted_rows(upserted_df, "order_id", "outcome") == [
        (order_id(4), "replaced"),
        (order_id(5), "inserted"),
    ]
    assert collect_sorted_rows(table.read(), "order_total") == EXPECTED_TOTALS
    assert count_shuffles_with_columns(
        shuffles, "variant"
    ) and not count_shuffles_with_columns(shuffles, "email")


def test_backfill_shuffles_only_keys(spark, table, shuffles):
    backfill(
        raw_rows(spark, EARLIER_ROWS + LATER_ROWS),
        support.table(spark, "export_files", FILE_LISTING),
        table,
    )
    assert collect_sorted_rows(
        table.read(), "order_total"
    ) == EXPECTED_TOTALS and not count_shuffles_with_columns(shuffles, "email")


def test_streaming_ingest_shuffles_only_keys(spark, tmp_path, table, shuffles):
    support.write_inbox_file(
        tmp_path / "inbox", "first", support.with_row_ids(EARLIER_ROWS + LATER_ROWS)
    )
    stream = arrivals.read_row_stream(spark, str(tmp_path / "inbox"))
    ingest.ingest_rows(
        stream, table.path, str(tmp_path / "progress")
    ).awaitTermination()
    assert collect_sorted_rows(
        table.read(), "order_total"
    ) == EXPECTED_TOTALS and not count_shuffles_with_columns(shuffles, "email")


@pytest.fixture
def data_dir(tmp_path):
    return support.write_data_folder(
        tmp_path,
        export_lines=support.with_row_ids(EARLIER_ROWS + LATER_ROWS),
        export_files=FILE_LISTING,
    )


def test_summary_refresh_does_not_shuffle_wide_rows(spark, data_dir, shuffles):
    monthly_df = runs.refresh_summaries(spark, data_dir)
    assert collect_sorted_rows(monthly_df, "order_month", "rev") == [
        (date(2026, 1, 1), 2),
        (date(2026, 2, 1), 94),
    ]
    assert not count_shuffles_with_columns(shuffles, "email")


def test_archive_merge_matches_exports_using_only_keys(spark, tmp_path, shuffles):
    lines_df = make_shop(
        spark, [line(3, "2026-02-05", 30), line(4, "2026-01-05", 7)]
    ).lines
    archived_df = storage.store(lines_df.drop("source_file", "row_id"), str(tmp_path))
    merged_df = merge_with_archive(
        raw_rows(
            spark,
            EARLIER_ROWS + [row | {"source_file": "b.xlsx"} for row in LATER_ROWS],
        ),
        archived_df,
    )
    assert collect_sorted_rows(merged_df, "order_total", "source_file") == [
        (1, "a.csv"),
        (2, "a.csv"),
        (30, None),
        (40, "b.xlsx"),
        (50, "b.xlsx"),
    ]
    merged_df.collect()
    # Only the two archived lines and the one newer line with a matching key are ranked as wide rows.
    assert (
        max(
            row_count
            for operator, row_count in support.get_operator_row_counts(merged_df)
            if operator == "WindowGroupLimit"
        )
        == 3
    )


def test_mentioned_order_lookup_does_not_shuffle_wide_rows(spark, data_dir, shuffles):
    assert collect_sorted_rows(
        runs.mentioned_order_lines(spark, data_dir), "order_id"
    ) == [(order_id(1),)]
    assert not count_shuffles_with_columns(shuffles, "email")


def test_bucketed_write_shuffles_wide_rows_once(spark, data_dir, shuffles):
    assert (
        collect_sorted_rows(runs.bucketed_order_headers(spark, data_dir), "order_total")
        == EXPECTED_TOTALS
    )
    assert count_shuffles_with_columns(shuffles, "email") == 1


def test_view_looks_up_orders_for_large_batch_without_shuffle_join(
    spark, tmp_path, monkeypatch, shuffles
):
    monkeypatch.setattr(joins, "BROADCAST_KEYS", 0)
    view = AgentRevenue(spark, str(tmp_path))
    for batch_id, rows in enumerate((EARLIER_ROWS, LATER_ROWS)):
        view.absorb(
            raw_rows(spark, [row | {"campaign": "客服小安"} for row in rows]), batch_id
        )
    assert collect_sorted_rows(view.read(), "orders", "rev") == [(1, 2), (4, 94)]
    assert not count_shuffles_with_columns(
        shuffles, "key_hash", "order_total"
    ) and not count_shuffles_with_columns(shuffles, "key_hash", "weight")


def test_recommendations_are_independent_of_purchase_partitioning(
    spark, monkeypatch, shuffles
):
    purchases_df = spark.range(90).selectExpr(
        "string(if(id < 12, 0, id DIV 3)) AS customer_id",
        "string(pmod(hash(id), 15)) AS product_name",
    )
    model = tastes.TasteModel(groups=2, passes=1)
    expected = collect_sorted_rows(recommendations.recommend(purchases_df, 2, model))
    monkeypatch.setattr(joins, "BROADCAST_KEYS", 6)
    monkeypatch.setattr(tastes, "BASKET_PURCHASES", 4)
    monkeypatch.setattr(recommendations, "STRETCH", 4)
    assert (
        collect_sorted_rows(recommendations.recommend(purchases_df, 2, model))
        == expected
        and len(expected) == 2 * 27
    )
    assert not count_shuffles_with_columns(shuffles, "share_0")


def test_report_preparation_materializes_lines_without_shuffling_them(
    spark, tmp_path, shuffles
):
    prepared_shop = make_shop(spark, EARLIER_ROWS + LATER_ROWS).prepared(str(tmp_path))
    assert collect_sorted_rows(prepared_shop.orders, "order_total") == EXPECTED_TOTALS
    assert not count_shuffles_with_columns(shuffles, "product_name", "full_address")


def test_drops_superseded_downloads_without_shuffle(spark, shuffles):
    classified_files_df = spark.createDataFrame(
        [("a.csv", False), ("b.csv", True)], "file_name string, kept boolean"
    )
    current_df = drop_superseded(
        raw_rows(spark, EARLIER_ROWS + LATER_ROWS), classified_files_df
    )
    assert not get_shuffle_columns(current_df) and collect_sorted_rows(
        current_df, "order_total"
    ) == [("40",), ("50",)]


def test_filters_to_linked_orders_before_shuffling_lines(spark, shuffles):
    linked_df = make_shop(spark, EARLIER_ROWS + LATER_ROWS).linked_lines
    assert not count_shuffles_with_columns(
        get_shuffle_columns(linked_df), "key_hash", "email"
    )
    assert collect_sorted_rows(linked_df, "order_total") == [(1,), (40,), (50,)]


def test_merge_exports_returns_all_lines_without_shuffling_wide_rows(spark, data_dir):
    merged_df = exports.merge_exports(spark, data_dir)
    assert not count_shuffles_with_columns(get_shuffle_columns(merged_df), "email")
    assert collect_sorted_rows(merged_df) == collect_sorted_rows(
        make_shop(spark, EARLIER_ROWS + LATER_ROWS).lines
    )
