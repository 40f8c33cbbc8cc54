"""Tests that streams match the batch result after every micro-batch, regardless of restarts, replays or arrival order."""

import os
from datetime import date, datetime

import pyarrow as pa
import pytest
from pyspark.errors import StreamingQueryException
from orderloom.sources.month_table import MonthTable
from orderloom.streaming import arrivals, ingest, views
from tests.support import (
    csv_file,
    write_inbox_file,
    line,
    order_id,
    raw_rows,
    to_export_records,
    collect_sorted_rows,
    workbook_file,
    write_data_folder,
)

VIEWS = {
    "stream_daily_revenue": views.DailyRevenue,
    "stream_unpaid_watch": views.UnpaidOrders,
    "stream_customer_history": views.CustomerHistory,
    "stream_agent_revenue": views.AgentRevenue,
}


def test_replaying_written_but_uncommitted_batch_does_not_double_count(spark, tmp_path):
    processed_batch_ids = []

    class FailOnceView(views.DailyRevenue):
        def absorb(self, raw_df, batch_id):
            super().absorb(raw_df, batch_id)
            processed_batch_ids.append(batch_id)
            if processed_batch_ids == [0, 1]:
                raise InterruptedError

    for order_number in (1, 2):
        write_inbox_file(
            tmp_path / "inbox",
            str(order_number),
            [line(order_number, "2026-05-01", "10.5") | {"row_id": order_number}],
        )
    view = FailOnceView(spark, str(tmp_path / "view"))
    stream = arrivals.read_row_stream(spark, str(tmp_path / "inbox"), 1)
    with pytest.raises(StreamingQueryException):
        view.follow(stream).awaitTermination()
    view.follow(stream).awaitTermination()
    assert processed_batch_ids == [0, 1, 1] and collect_sorted_rows(
        view.read(), "orders", "rev"
    ) == [(2, 21)]


def test_micro_batches_use_aqe_for_skew_handling(spark, tmp_path):
    write_inbox_file(tmp_path / "inbox", "a", [line(1, "2026-05-01") | {"row_id": 1}])
    plan_roots = []

    def record_plan_root(batch_df, _batch_id):
        plan_roots.append(
            batch_df.groupBy("order_id")
            .count()
            ._jdf.queryExecution()
            .executedPlan()
            .nodeName()
        )

    stream = arrivals.read_row_stream(spark, str(tmp_path / "inbox"))
    arrivals.start(
        stream, record_plan_root, str(tmp_path / "progress")
    ).awaitTermination()
    assert plan_roots == ["AdaptiveSparkPlan"]


def test_deduction_updates_when_original_order_is_cancelled_and_restored(
    spark, tmp_path
):
    item_fields = {"sku": "S", "line_price": 600}
    batches = [
        (
            line(
                2,
                "2026-05-02",
                900,
                campaign="客服",
                order_note=order_id(1),
                **item_fields,
            ),
            900,
        ),
        (
            line(
                1, "2026-04-20", order_status="取消", source_file="b.csv", **item_fields
            ),
            300,
        ),
        (line(1, "2026-04-20", source_file="c.csv", **item_fields), 900),
    ]
    view = views.AgentRevenue(spark, str(tmp_path))
    for batch_id, (row, expected_revenue) in enumerate(batches):
        view.absorb(raw_rows(spark, [row]), batch_id)
        assert collect_sorted_rows(view.read(), "rev") == [(expected_revenue,)]


def test_view_discards_note_text_and_superseded_results_and_supports_replay(
    spark, tmp_path
):
    def make_batch(order_number: int):
        item_fields = {"sku": "S", "line_price": 600, "campaign": "客服"}
        note = f"replaces {order_id(order_number + 101)}, call first"
        reentered_line = line(
            order_number, "2026-05-02", 900, admin_note=note, **item_fields
        )
        return raw_rows(
            spark,
            [
                reentered_line,
                line(
                    order_number + 100, "2026-05-01", order_status="取消", **item_fields
                ),
            ],
        )

    view = views.AgentRevenue(spark, str(tmp_path))
    for batch_id in range(10):
        view.absorb(make_batch(batch_id), batch_id)
    views.AgentRevenue(spark, str(tmp_path)).absorb(make_batch(9), 9)
    assert collect_sorted_rows(view.read(), "orders", "adjusted_orders", "rev") == [
        (10, 9, 9000 - 9 * 600)
    ]
    assert {
        partition_dir.name for partition_dir in (tmp_path / "result").iterdir()
    } == {"batch=8", "batch=9"}
    notes = set(
        collect_sorted_rows(
            spark.read.parquet(str(tmp_path / "versions")), "order_note", "admin_note"
        )
    )
    assert notes == {
        (None, None),
        *((order_id(order_number), None) for order_number in range(101, 111)),
    }


def test_replayed_ingest_batch_does_not_rewrite_files(spark, tmp_path):
    table = MonthTable.of_lines(spark, str(tmp_path / "lines"))

    def run_ingest() -> list[str]:
        stream = arrivals.read_row_stream(spark, str(tmp_path / "inbox"))
        ingest.ingest_rows(
            stream, table.path, str(tmp_path / "progress")
        ).awaitTermination()
        return table.read().inputFiles()

    for row_id, day in enumerate(["2026-04-01", "2026-05-01"]):
        write_inbox_file(
            tmp_path / "inbox", str(row_id), [line(1, day) | {"row_id": row_id}]
        )
        written_files = run_ingest()
    for commit_file in (tmp_path / "progress" / "commits").glob("*1*"):
        commit_file.unlink()
    assert run_ingest() == written_files and collect_sorted_rows(
        table.read(), "order_month"
    ) == [(date(2026, 5, 1),)]


def test_removes_customer_when_only_order_is_reassigned(spark, tmp_path):
    view = views.CustomerHistory(spark, str(tmp_path))
    view.absorb(
        raw_rows(
            spark,
            [
                line(1, "2026-05-01", customer_id="a"),
                line(2, "2026-05-01", customer_id="b"),
            ],
        ),
        0,
    )
    view.absorb(
        raw_rows(spark, [line(1, "2026-05-01", customer_id="b", source_file="b.csv")]),
        1,
    )
    assert collect_sorted_rows(view.read()) == [
        ("b", *[datetime(2026, 5, 1)] * 3, 2, 2000)
    ]


def test_ingests_new_files_regardless_of_modification_time(spark, tmp_path):
    inbox = tmp_path / "inbox"
    table = MonthTable.of_lines(spark, str(tmp_path / "lines"))
    inbox.mkdir()

    def run_ingest():
        stream = arrivals.read_file_stream(spark, str(inbox))
        ingest.ingest_files(
            stream, table.path, str(tmp_path / "progress")
        ).awaitTermination()
        return collect_sorted_rows(table.read(), "order_total", "source_file")

    (inbox / "new.xlsx").write_bytes(
        workbook_file(to_export_records([line(1, "2026-05-01", 1)]))
    )
    assert run_ingest() == [(1, "new.xlsx")]
    (inbox / "old.csv").write_bytes(
        csv_file(
            to_export_records([line(1, "2026-04-01", 2), line(2, "2026-04-01", 3)])
        )
    )
    os.utime(inbox / "old.csv", (10**9, 10**9))
    assert run_ingest() == [(1, "new.xlsx"), (3, "old.csv")]
    assert table.read().filter("customer_id IS NOT NULL").isEmpty()
