"""Validate every query's schema and compare exact queries with their SQL definitions, on sample and edge-case data."""

import os
import re
from concurrent.futures import ThreadPoolExecutor
from datetime import date

import pytest

from orderloom.plans.catalogue import QUERIES
from orderloom.plans.definitions import has_definition
from tests.messy_shop import make_skewed_shop, make_messy_shop
from tests.support import (
    assert_expected_columns,
    assert_matches_definition,
    get_executed_plan,
    line,
    with_row_ids,
    write_data_folder,
)

SAMPLE_DATA_DIR = os.environ.get("TEST_DATA_DIR")
DEFINED_QUERIES = [name for name in QUERIES if has_definition(name)]
CALENDAR_QUERIES = [
    "agent_leaderboards",
    "closed_months",
    "last_7_days",
    "monthly_revenue_series",
    "previous_quarter",
    "quarter_to_date",
    "recent_order_feed",
    "run_rate_projection",
    "target_gap",
    "trailing_24h",
    "week_comparison",
]
BASKET_QUERIES = [
    "agent_scorecard",
    "cross_sell_rules",
    "frequent_bundles",
    "product_pairs",
    "recent_order_feed",
    "reorder_chains",
    "reorder_deductions",
    "spend_band_products",
]

# Maps each shop to its input tables (None for the sample data) and the queries to run on it.
SHOPS = {
    "sample": (None, list(QUERIES) if SAMPLE_DATA_DIR else []),
    "messy": (make_messy_shop(date(2025, 3, 19)), DEFINED_QUERIES),
    "leap-day": (make_messy_shop(date(2024, 2, 29), seed=1), CALENDAR_QUERIES),
    "new-year": (make_messy_shop(date(2025, 1, 1), seed=2), CALENDAR_QUERIES),
    "lopsided": (make_skewed_shop(date(2025, 3, 19)), BASKET_QUERIES),
    "no-sales": (
        {"export_lines": with_row_ids([line(1, "2026-05-02", order_status="取消")])},
        DEFINED_QUERIES,
    ),
}


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory):
    """Yield a (rows, physical plan, data directory) future per selected case. Cases run concurrently to save time."""
    data_dirs = {
        shop: (
            write_data_folder(tmp_path_factory.mktemp(shop), **tables)
            if tables
            else f"{SAMPLE_DATA_DIR}/sf0.001"
        )
        for shop, (tables, _) in SHOPS.items()
    }
    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]

    def run_query(shop: str, name: str):
        result_df = QUERIES[name](spark, data_dirs[shop])
        return result_df.toArrow(), get_executed_plan(result_df), data_dirs[shop]

    pool = ThreadPoolExecutor(6)
    yield {
        (case["shop"], case["name"]): pool.submit(run_query, **case) for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(
    ("shop", "name"),
    [(shop, name) for shop, (_, names) in SHOPS.items() for name in names],
)
def test_query_matches_sql_definition(results, shop, name):
    result, plan, data_dir = results[shop, name].result()
    assert_expected_columns(result, name)
    if has_definition(name):
        assert_matches_definition(result, data_dir, name)
    assert (
        shop != "messy" or result.num_rows > 0
    ), "the awkward data should give every query something to do"
    assert not re.search("CartesianProduct|NestedLoopJoin|BatchEvalPython", plan)
