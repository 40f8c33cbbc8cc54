"""Monthly review job: publish full metrics for every closed month, plus the quarterly review and the sales plan."""

import logging
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, concat_ws, expr, format_number, lit, when
from pyspark.sql.types import StructType

from orderloom.operators import (
    agents,
    channels,
    customers,
    distributions,
    geography,
    products,
    revenue,
    targets,
)
from orderloom.operators.joins import combine_summaries
from orderloom.periods import Period, add_months, midnight
from orderloom.shop import PreparedShop, Shop
from orderloom.sources.documents import Document, ReportDraft
from orderloom.sources.storage import exists, empty_dataframe, scratch_folder

log = logging.getLogger(__name__)

REVIEW_FILE = "monthly_review.json"

SUMMARY_SCHEMA = """
    order_month date, rev bigint, orders bigint, aov bigint, customers bigint, new_customers bigint, target bigint,
    achievement_pct double, mom_pct double, yoy_pct double, top10_pct double, top_agent string
"""

# Metrics with no upper bound on their row count.
UNBOUNDED_METRICS = ("agent_scorecard", "city_town_drilldown")

# Metrics computed per month. The slowest are listed first so that they start early.
MONTH_METRICS = {
    "agent_scorecard": agents.agent_scorecard,
    "spend_band_products": products.spend_band_products,
    "quota_attainment": targets.quota_attainment,
    "agent_time_profile": agents.agent_time_profile,
    "month_summary": targets.month_summary,
    "source_mix": channels.source_mix,
    "city_town_drilldown": geography.city_town_drilldown,
    "top_products_monthly": products.top_products_monthly,
    "top_customers": customers.top_customers,
    "revenue_concentration": customers.revenue_concentration,
    "spend_bands": distributions.spend_bands,
    "time_distribution": distributions.time_distribution,
    "daily_cumulative": revenue.daily_cumulative,
    "month_growth": revenue.month_growth,
}

# Months of order history that a metric needs before the month it reports on.
LOOKBACK_MONTHS = {"month_growth": 12}


def quarter_headline(previous_quarter_df: DataFrame) -> DataFrame:
    """Build a one-line summary of the previous quarter: top agent, revenue and share of new customers."""
    top_agent = concat(
        lit("Top agent "),
        "top_agent",
        lit(" earned "),
        format_number("top_agent_rev", 0),
    )
    total_revenue = concat(lit("Revenue "), format_number("rev", 0))
    new_customer_share = when(
        expr("new_customers + returning_customers > 0"),
        concat(format_number("new_pct", 0), lit("% new customers")),
    )
    totals_df = previous_quarter_df.filter("order_month IS NULL")
    return totals_df.select(
        concat_ws(" · ", top_agent, total_revenue, new_customer_share).alias("summary")
    )


def publish_review(
    shop: PreparedShop, folder: str, run_time: datetime
) -> Document | None:
    """Overwrite the review in `folder`. Return None without publishing if no month is closed yet."""
    months = sorted(row.order_month for row in revenue.closed_months(shop).collect())
    if not months:
        log.warning("No month is closed yet; there is no review to publish")
        return None

    def compute_for_closed_months(metric_name: str) -> DataFrame:
        start_month = add_months(months[0], -LOOKBACK_MONTHS.get(metric_name, 0))
        period_shop = shop.focused_on(
            Period(midnight(start_month), midnight(add_months(months[-1], 1)))
        )
        return MONTH_METRICS[metric_name](period_shop).filter(
            col("order_month").between(months[0], months[-1])
        )

    metadata = {
        "run_time": run_time.isoformat(),
        "months": list(map(str, months)),
        "plan": shop.plan.entries(),
    }
    draft = ReportDraft(shop.spark, shop.folder, metadata, UNBOUNDED_METRICS)
    draft.add(
        {
            "previous_quarter": partial(revenue.previous_quarter, shop),
            "previous_quarter_agents": partial(agents.previous_quarter_agents, shop),
            "quarter_to_date": partial(revenue.quarter_to_date, shop),
        }
        | {name: partial(compute_for_closed_months, name) for name in MONTH_METRICS}
    )
    draft.add(
        {"quarter_headline": lambda: quarter_headline(draft.table("previous_quarter"))}
    )
    return draft.publish(f"{folder}/{REVIEW_FILE}")


def monthly_review(shop: Shop, folder: str, run_time: datetime) -> Document | None:
    """Merge the exports once, then publish the monthly review."""
    with scratch_folder(shop.spark) as scratch_dir:
        return publish_review(shop.prepared(scratch_dir), folder, run_time)


def read_monthly_summaries(spark: SparkSession, folder: str) -> DataFrame:
    """Return each month's key metrics and top agent from the review in `folder`, or no rows if there is no review."""
    schema = StructType.fromDDL(SUMMARY_SCHEMA)
    if not exists(spark, f"{folder}/{REVIEW_FILE}"):
        return empty_dataframe(spark, schema)
    table = Document.load(spark, f"{folder}/{REVIEW_FILE}").table
    return combine_summaries(
        table("month_summary"),
        table("month_growth").select("order_month", "mom_pct", "yoy_pct"),
        table("revenue_concentration").select("order_month", "top10_pct"),
        table("agent_scorecard")
        .filter("ranking = 1")
        .selectExpr("order_month", "campaign AS top_agent"),
        keys=["order_month"],
    ).select(*schema.names)
