"""Daily dashboard job: compute all metrics for the report day and publish them as one JSON document."""

import logging
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame

from orderloom.jobs.archive import SPARK_EXCEPTIONS, archive_month
from orderloom.jobs.load import NoUsableDataError
from orderloom.operators import (
    agents,
    audit,
    baskets,
    channels,
    customers,
    distributions,
    follow_up,
    geography,
    products,
    revenue,
    segments,
    targets,
)
from orderloom.operators.joins import combine_summaries
from orderloom.session import run_concurrently
from orderloom.shop import PreparedShop, Shop
from orderloom.sources.documents import Document, ReportDraft
from orderloom.sources.month_table import MonthTable
from orderloom.sources.storage import scratch_folder

log = logging.getLogger(__name__)

LATEST_DASHBOARD_FILE = "dashboard_latest.json"
FOLLOW_UP_ORDERS = 10

# Metrics with no upper bound on their row count.
UNBOUNDED_METRICS = ("recent_order_feed", "agent_leaderboards", "member_level_sales")

# Metrics published directly as report sections. The slowest are listed first so that they start early.
METRICS = {
    "rfm_grid": segments.rfm_grid,
    "product_pairs": baskets.product_pairs,
    "target_gap": targets.target_gap,
    "first_vs_repeat_order": customers.first_vs_repeat_order,
    "mtd_kpi": targets.mtd_kpi,
    "recent_order_feed": follow_up.recent_order_feed,
    "agent_leaderboards": agents.agent_leaderboards,
    "customer_health": customers.customer_health,
    "customer_trend": customers.customer_trend,
    "new_customer_trend": customers.new_customer_trend,
    "repurchase_intervals": customers.repurchase_intervals,
    "activity_tiers": customers.activity_tiers,
    "customer_flow_90d": customers.customer_flow,
    "monthly_churn": customers.monthly_churn,
    "member_level_sales": customers.member_level_sales,
    "order_value_bands": distributions.order_value_bands,
    "peak_order_hours": distributions.peak_order_hours,
    "top_products_mtd": products.top_products_mtd,
    "dormant_products": products.dormant_products,
    "top_cities": geography.top_cities,
    "region_sales": geography.region_sales,
    "run_rate_projection": targets.run_rate_projection,
    "week_comparison": revenue.week_comparison,
    "trailing_24h": revenue.trailing_24h,
    "last_7_days": revenue.last_7_days,
    "monthly_revenue_series": revenue.monthly_revenue_series,
    "report_clock": audit.report_clock,
}


def _archive_if_missing(shop: Shop, archive: MonthTable) -> None:
    """Archive last month if it is missing. Spark errors are only logged so that they do not fail the daily report."""
    try:
        archive_month(shop, archive)
    except SPARK_EXCEPTIONS:
        log.exception("Could not archive last month; going on without")


def publish_dashboard(shop: PreparedShop, folder: str, run_time: datetime) -> Document:
    """Compute all sections and publish them to `folder`, both as a timestamped file and as the latest dashboard."""
    if shop.newest_line_ts is None:
        raise NoUsableDataError("no export row has both an order id and a valid date")
    current_month_shop = shop.focused_on(shop.clock.this_month)
    unpaid_df, freshness = run_concurrently(
        shop.spark,
        partial(follow_up.unpaid_orders, shop),
        lambda: audit.data_freshness(shop, run_time).first(),
    )
    if freshness.is_stale:
        log.warning(
            "The newest sale is %.0f hours old; downloads may be failing",
            freshness.stale_hours,
        )
    metadata = {
        "run_time": run_time.isoformat(),
        "stale_hours": freshness.stale_hours,
        "is_stale": freshness.is_stale,
    }
    draft = ReportDraft(shop.spark, shop.folder, metadata, UNBOUNDED_METRICS)
    draft.add(
        {name: partial(metric, shop) for name, metric in METRICS.items()}
        | {
            "source_mix": partial(channels.source_mix, current_month_shop),
            "time_distribution": partial(
                distributions.time_distribution, current_month_shop
            ),
            "unpaid_orders": lambda: unpaid_df.filter(
                unpaid_df.ranking <= FOLLOW_UP_ORDERS
            ),
        }
    )
    table = draft.table
    draft.add(
        {
            "action_focus": lambda: follow_up.action_focus(
                table("rfm_grid"), unpaid_df, table("product_pairs")
            ),
            "strategy_shortlist": lambda: follow_up.strategy_shortlist(
                table("top_products_mtd"),
                table("dormant_products"),
                table("agent_leaderboards"),
            ),
        }
    )
    dashboard = draft.publish(f"{folder}/dashboard_{run_time:%Y-%m-%d_%H%M%S}.json")
    draft.publish(f"{folder}/{LATEST_DASHBOARD_FILE}")
    return dashboard


def publish_and_archive(
    shop: PreparedShop, archive: MonthTable, folder: str, run_time: datetime
) -> Document:
    """Publish the dashboard and concurrently archive last month if it is missing."""
    steps = partial(publish_dashboard, shop, folder, run_time), partial(
        _archive_if_missing, shop, archive
    )
    return run_concurrently(shop.spark, *steps)[0]


def run_daily_report(
    shop: Shop, archive: MonthTable, folder: str, run_time: datetime
) -> Document:
    """Merge the exports once, then publish the dashboard and archive last month if it is missing."""
    with scratch_folder(shop.spark) as scratch_dir:
        return publish_and_archive(
            shop.prepared(scratch_dir), archive, folder, run_time
        )


def summarise_dashboard(dashboard: Document) -> DataFrame:
    """Return a single row of key dashboard metrics for use in notifications."""
    table = dashboard.table
    return combine_summaries(
        table("mtd_kpi").drop("aov", "median_order", "last_year_rev"),
        table("run_rate_projection").select("projected_rev"),
        table("agent_leaderboards").selectExpr("count_if(period = 'mtd') AS agents"),
        table("action_focus")
        .filter("topic = 'unpaid'")
        .selectExpr("item_count AS unpaid_count"),
        table("rfm_grid").selectExpr("max(population) AS rfm_customers"),
    )
