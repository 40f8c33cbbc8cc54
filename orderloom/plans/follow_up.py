"""Queries for the daily follow-up lists."""

import logging
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from orderloom.operators import agents, baskets, follow_up, products, segments
from orderloom.operators.reorders import DEDUCTION_COLUMNS
from orderloom.session import run_concurrently
from orderloom.shop import Shop
from orderloom.sources.tables import load_shop

log = logging.getLogger(__name__)

_SHARED_COLUMNS = ("order_total", "customer_id", "product_name", "quantity")


def recent_order_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last day's orders."""
    return follow_up.recent_order_feed(load_shop(spark, data_dir))


def unpaid_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders from the last 48 hours that are awaiting payment."""
    return follow_up.unpaid_orders(load_shop(spark, data_dir))


def action_focus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise at-risk customers, unpaid orders to follow up and product pairs to promote."""
    shop = load_shop(spark, data_dir).pinned(*_SHARED_COLUMNS, "customer_name")
    return follow_up.action_focus(
        *_evaluate_metrics(
            shop, segments.rfm_grid, follow_up.unpaid_orders, baskets.product_pairs
        )
    )


def strategy_shortlist(spark: SparkSession, data_dir: str) -> DataFrame:
    """List top products to keep, dormant products to drop and the top agents."""
    shop = load_shop(spark, data_dir).pinned(*_SHARED_COLUMNS, *DEDUCTION_COLUMNS)
    metrics = (
        products.top_products_mtd,
        products.dormant_products,
        agents.agent_leaderboards,
    )
    return follow_up.strategy_shortlist(*_evaluate_metrics(shop, *metrics))


def _evaluate_metrics(
    shop: Shop, *metrics: Callable[[Shop], DataFrame]
) -> list[DataFrame]:
    """Evaluate metrics concurrently. The report day is resolved first so that all metrics reuse it."""
    log.info("Evaluating %d metrics for %s", len(metrics), shop.clock.day)
    return run_concurrently(shop.spark, *(partial(metric, shop) for metric in metrics))
