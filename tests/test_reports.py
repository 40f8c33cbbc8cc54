"""Tests for publishing the daily dashboard and monthly review, and for the refresh job that runs both."""

import json
from datetime import date, datetime
from pathlib import Path

import pytest

from orderloom.jobs import daily, monthly, refresh
from orderloom.jobs.load import NoUsableDataError
from orderloom.operators.revenue import closed_months
from orderloom.plans import runs
from orderloom.plans.definitions import has_definition
from orderloom.sources.documents import Document, ReportDraft
from orderloom.sources.month_table import MonthTable
from orderloom.sources.storage import scratch_folder
from orderloom.sources.tables import load_shop_with_plan
from tests.messy_shop import make_messy_shop
from tests.support import (
    DEFAULT_TIMESTAMP,
    assert_matches_definition,
    run_sql_definition,
    line,
    raw_rows,
    settings,
    make_shop,
    table,
    collect_sorted_rows,
    write_data_folder,
)

REPORT_DAY = date(2025, 3, 19)


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    return write_data_folder(
        tmp_path_factory.mktemp("shop"), **make_messy_shop(REPORT_DAY, seed=3)
    )


def test_dashboard_includes_all_sections_when_archiving_fails(
    spark, data_dir, tmp_path
):
    (tmp_path / "a-file").touch()
    unwritable_archive = MonthTable.of_archive(
        spark, str(tmp_path / "a-file" / "archive")
    )
    daily.run_daily_report(
        load_shop_with_plan(spark, data_dir),
        unwritable_archive,
        str(tmp_path),
        DEFAULT_TIMESTAMP,
    )

    assert (tmp_path / daily.LATEST_DASHBOARD_FILE).read_bytes() == (
        tmp_path / "dashboard_2026-05-10_150000.json"
    ).read_bytes()
    dashboard = Document.load(spark, str(tmp_path / daily.LATEST_DASHBOARD_FILE))
    current_month_filter = "order_month = '2025-03-01'"
    section_filters = {
        "source_mix": current_month_filter,
        "time_distribution": current_month_filter,
        "unpaid_orders": "ranking <= 10",
    }
    assert len(dashboard.schemas) == 32 and dashboard.about["is_stale"]
    for name in dashboard.schemas:
        assert_matches_definition(
            dashboard.table(name).toArrow(),
            data_dir,
            name,
            section_filters.get(name, "true"),
        )

    summary = daily.summarise_dashboard(dashboard).first()
    assert (
        summary.unpaid_count
        == len(run_sql_definition(data_dir, "unpaid_orders"))
        > daily.FOLLOW_UP_ORDERS
    )
    assert summary.rfm_customers == len(run_sql_definition(data_dir, "rfm_scores"))
    assert summary.agents == sum(
        row["period"] == "mtd"
        for row in run_sql_definition(data_dir, "agent_leaderboards")
    )
    assert (
        summary.projected_rev
        == run_sql_definition(data_dir, "run_rate_projection")[0]["projected_rev"]
    )


def test_monthly_review_sections_cover_closed_months(spark, data_dir, tmp_path):
    monthly.monthly_review(
        load_shop_with_plan(spark, data_dir), str(tmp_path), DEFAULT_TIMESTAMP
    )
    review = Document.load(spark, str(tmp_path / monthly.REVIEW_FILE))
    assert (
        review.about["months"] == ["2025-01-01", "2025-02-01"]
        and review.about["plan"][0]["amount"] == 400_000
    )
    for name in filter(has_definition, review.schemas):
        predicate = (
            "order_month IN ('2025-01-01', '2025-02-01')"
            if name in monthly.MONTH_METRICS
            else "true"
        )
        assert_matches_definition(
            review.table(name).toArrow(), data_dir, name, predicate
        )

    scorecards = run_sql_definition(data_dir, "agent_scorecard")
    top_agent_by_month = {
        row["order_month"]: row["campaign"] for row in scorecards if row["ranking"] == 1
    }
    months = [date(2025, 1, 1), date(2025, 2, 1)]
    assert collect_sorted_rows(
        monthly.read_monthly_summaries(spark, str(tmp_path)), "order_month", "top_agent"
    ) == [(m, top_agent_by_month[m]) for m in months]
    top_agent = review.table("previous_quarter_agents").first()
    summary = review.table("quarter_headline").first().summary
    assert summary.startswith(
        f"Top agent {top_agent['campaign']} earned {top_agent['rev']:,}"
    )


@pytest.mark.parametrize(
    ("days", "closed"),
    [
        (["2025-11-30", "2025-12-31", "2026-01-01"], [date(2025, 12, 1)]),
        (
            ["2025-12-31", "2026-01-01", "2026-03-31", "2026-04-01"],
            [date(2026, 1, 1), date(2026, 3, 1)],
        ),
    ],
)
def test_identifies_closed_months(spark, days, closed):
    shop = make_shop(spark, [line(*order) for order in enumerate(days)])
    assert collect_sorted_rows(closed_months(shop)) == [
        (month, 1000, 1) for month in closed
    ]


def test_publishes_nothing_without_closed_months_or_valid_lines(spark, tmp_path):
    output_dir = str(tmp_path / "reports")
    shop = make_shop(spark, [line(1, "2025-12-01"), line(2, "2026-02-01")])
    assert monthly.monthly_review(shop, output_dir, DEFAULT_TIMESTAMP) is None
    assert monthly.read_monthly_summaries(spark, output_dir).isEmpty()
    with pytest.raises(NoUsableDataError):
        archive = MonthTable.of_archive(spark, str(tmp_path / "archive"))
        daily.run_daily_report(
            make_shop(spark, [line(1, "soon")]), archive, output_dir, DEFAULT_TIMESTAMP
        )
    assert not Path(output_dir).exists()


@pytest.mark.parametrize("size", [0, 3, 12_000])
def test_publish_is_deterministic_and_leaves_no_temp_files_for_any_section_size(
    spark, tmp_path, size
):
    rows_computed = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_computed.add(len(batch))
            yield batch

    df = spark.range(size).mapInArrow(count_rows, "id long")
    df = df.selectExpr(
        "-id AS id",
        r"if(id % 2 = 0, '字\n]', NULL) AS note",
        "TIMESTAMP_NTZ '2026-03-08 02:30' AS at",
    )
    path, outputs = tmp_path / "report.json", set()
    for unbounded_sections in (["rows"], ["rows"], []):
        with scratch_folder(spark) as scratch_dir, settings(
            spark, {"spark.sql.adaptive.enabled": "false"}
        ):
            draft = ReportDraft(spark, scratch_dir, {"version": 1}, unbounded_sections)
            draft.add({"rows": lambda: df, "row": lambda: spark.range(1)})
            draft.publish(str(path))
        outputs.add(path.read_text())

    (text,) = outputs
    assert [row["id"] for row in json.loads(text)["sections"]["rows"]] == list(
        range(1 - size, 1)
    )
    assert rows_computed.value == 3 * size and list(tmp_path.glob("[!.]*")) == [path]
    assert collect_sorted_rows(
        Document.load(spark, str(path)).table("rows")
    ) == collect_sorted_rows(df)


def test_run_entry_points_return_published_results(spark, data_dir):
    (kpi,), (dashboard,) = (
        run_sql_definition(data_dir, "mtd_kpi"),
        runs.daily_report(spark, data_dir).collect(),
    )
    assert all(dashboard[name] == kpi[name] for name in dashboard.asDict().keys() & kpi)
    revenue_by_month = {
        row["order_month"]: row["rev"]
        for row in run_sql_definition(data_dir, "closed_months")
    }
    assert (
        dict(
            collect_sorted_rows(
                runs.monthly_review(spark, data_dir), "order_month", "rev"
            )
        )
        == revenue_by_month
    )
    dropped_count = sum(
        not file["kept"]
        for file in run_sql_definition(data_dir, "prune_superseded_exports")
    )
    assert collect_sorted_rows(
        runs.scheduled_refresh(spark, data_dir), "files_dropped"
    ) == [(dropped_count,)]


def test_refresh_logs_only_completed_runs_and_catches_up_after_interruption(
    spark, tmp_path, monkeypatch
):
    older_file, newer_file = (
        f"export_20260401_to_20260501_20260501_{hour}0000.xlsx" for hour in (12, 15)
    )
    rows = [
        line(1, "2026-05-01", 999, source_file=older_file),
        line(2, "2026-04-10", source_file=newer_file),
        line(3, "2026-05-01 09:00", 45000, source_file="unlisted.csv"),
    ]
    files_df = table(
        spark,
        "export_files",
        [
            {"file_name": name, "modified_at": DEFAULT_TIMESTAMP}
            for name in (older_file, newer_file)
        ],
    )
    archive = MonthTable.of_archive(spark, str(tmp_path / "archive"))
    job = refresh.RefreshJob(archive, str(tmp_path))
    raw_df = raw_rows(spark, rows)

    def raise_interrupted(*_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(refresh, "publish_review", raise_interrupted)
        job.run(raw_df, files_df, datetime(2026, 5, 1, 15))
    assert job.finished_runs().isEmpty() and archive.read().count() == 1

    assert job.run(raw_df, files_df, datetime(2026, 5, 1, 16), catch_up=True)
    assert not job.run(raw_df, files_df, datetime(2026, 5, 1, 17), catch_up=True)
    assert collect_sorted_rows(job.finished_runs()) == [
        (date(2026, 5, 1), 1, 2, date(2026, 5, 1), 45000, 1, 1.0, 1, False)
    ]
    assert {path.name for path in tmp_path.glob("[!.]*.json")} == {
        "dashboard_2026-05-01_150000.json",
        "dashboard_2026-05-01_160000.json",
        daily.LATEST_DASHBOARD_FILE,
        monthly.REVIEW_FILE,
    }
    job.run(raw_df, files_df, datetime(2026, 5, 2, 15))
    assert collect_sorted_rows(job.finished_runs(), "run_day", "lines_archived") == [
        (date(2026, 5, 1), 1),
        (date(2026, 5, 2), 0),
    ]
