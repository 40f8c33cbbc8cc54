"""Daily follow-up reports: recent orders, unpaid orders and action items."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    count,
    desc,
    sort_array,
    struct,
    zeroifnull,
)

from orderloom.functions.attribution import agent_label
from orderloom.functions.dates import days_between, hours_between, timestamp_ntz_literal
from orderloom.functions.numeric import truncate_or_zero
from orderloom.functions.status import is_unpaid
from orderloom.functions.text import masked_name
from orderloom.operators.joins import skew_join, stack
from orderloom.operators.lines import (
    filter_by_periods,
    load_order,
    order_headers,
    valid_lines,
)
from orderloom.operators.ranking import rank_all
from orderloom.periods import DAY, Period
from orderloom.schema import ORIGIN_COLUMNS
from orderloom.shop import Shop


def recent_order_feed(shop: Shop) -> DataFrame:
    """Return the last day's orders with their products, masked customer name and agent label."""
    clock = shop.clock
    last_day = Period(
        max(clock.this_month.start, clock.eod - DAY), clock.this_month.end
    )
    feed_cols = (
        "order_id",
        "order_ts",
        "order_month",
        "order_total",
        "customer_name",
        "campaign",
        "product_name",
    )
    sales = shop.reuse(
        valid_lines(shop.lines_around(last_day), shop.rules).select(
            *feed_cols, *ORIGIN_COLUMNS
        )
    )
    headers = filter_by_periods(order_headers(sales), last_day).drop(
        "product_name", *ORIGIN_COLUMNS
    )
    products = sort_array(
        collect_list(struct(*load_order(), "product_name"))
    ).product_name
    orders = (
        skew_join(
            sales.select("order_id", "product_name", *ORIGIN_COLUMNS),
            headers,
            "order_id",
        )
        .groupBy(*headers.columns)
        .agg(array_join(products, " / ").alias("products"))
    )
    return rank_all(orders, ["products", "order_id"]).select(
        "order_id",
        "ranking",
        "order_ts",
        "products",
        truncate_or_zero("order_total").alias("amount"),
        masked_name("customer_name", shop.rules).alias("masked_name"),
        agent_label(shop.rules).alias("agent_label"),
    )


def unpaid_orders(shop: Shop) -> DataFrame:
    """Return recent unpaid orders, ranked by waiting time, longest first."""
    lookback = shop.clock.look_back(timedelta(hours=shop.rules.unpaid_hours))
    order_ts = col("order_ts")
    eod = timestamp_ntz_literal(shop.clock.eod)
    unpaid = filter_by_periods(
        order_headers(shop.lines_around(lookback).filter(is_unpaid(shop.rules))),
        lookback,
    ).select(
        "order_id",
        "order_ts",
        truncate_or_zero("order_total").alias("amount"),
        hours_between(order_ts, eod).alias("hours_waiting"),
        days_between(order_ts, eod).alias("days_waiting"),
        masked_name("customer_name", shop.rules).alias("masked_name"),
    )
    return rank_all(unpaid, [desc("hours_waiting"), "order_id"]).select(
        "order_id", "ranking", *unpaid.columns[1:]
    )


def churn_risk(segment_grid: DataFrame) -> DataFrame:
    """Return a single row with the count and spend of higher-value customers in the longest-inactive recency class."""
    at_risk = segment_grid.filter("recency_class = 2 AND value_class > 0")
    return at_risk.agg(
        truncate_or_zero(F.sum("customers")).alias("item_count"),
        truncate_or_zero(F.sum("monetary")).alias("amount"),
    )


def unpaid_summary(unpaid: DataFrame) -> DataFrame:
    """Return a single row with the unpaid order count, total amount and longest wait in days."""
    return unpaid.agg(
        count("*").alias("item_count"),
        truncate_or_zero(F.sum("amount")).alias("amount"),
        zeroifnull(F.max("days_waiting")).alias("max_days"),
    )


def action_focus(
    segment_grid: DataFrame, unpaid: DataFrame, product_pairs: DataFrame
) -> DataFrame:
    """Combine churn risk, unpaid orders and the top cross-sell product pairs into the daily action items."""
    top_pairs = product_pairs.filter("ranking <= 3")
    return stack(
        [
            churn_risk(segment_grid).selectExpr(
                "'churn_risk' AS topic", "1 AS ranking", "*"
            ),
            unpaid_summary(unpaid).selectExpr("'unpaid' AS topic", "1 AS ranking", "*"),
            top_pairs.selectExpr(
                "'cross_sell' AS topic",
                "ranking",
                "orders AS item_count",
                "product_a",
                "product_b",
            ),
        ]
    )


def strategy_shortlist(
    best_sellers: DataFrame, dormant: DataFrame, leaderboards: DataFrame
) -> DataFrame:
    """Shortlist products to keep, products to discontinue and top agents from their respective rankings."""
    products_to_keep = best_sellers.filter("ranked_by = 'revenue' AND ranking <= 6")
    products_to_drop = dormant.filter("ranking <= 6")
    top_agents = leaderboards.filter(
        "period IN ('mtd', 'last_quarter') AND ranking <= 10"
    )
    agent_shortlist_expr = (
        "if(period = 'mtd', 'agents_month', 'agents_last_quarter') AS shortlist"
    )
    return stack(
        [
            products_to_keep.selectExpr(
                "'keep' AS shortlist", "ranking", "product_name AS entry_name"
            ),
            products_to_drop.selectExpr(
                "'exit' AS shortlist", "ranking", "product_name AS entry_name"
            ),
            top_agents.selectExpr(
                agent_shortlist_expr, "ranking", "campaign AS entry_name"
            ),
        ]
    )
