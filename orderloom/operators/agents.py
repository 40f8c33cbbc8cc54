"""Sales agent metrics based on the revenue attributed to each agent. Agents are identified by the raw campaign text."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bit_count,
    col,
    collect_list,
    count_if,
    desc,
    explode,
    expr,
    hour,
    inline,
    lit,
    row_number,
    struct,
    weekday,
    when,
)

from orderloom.functions import measures
from orderloom.functions.dates import month_start
from orderloom.functions.numeric import pct, ratio, truncate_or_zero, integer_divide
from orderloom.operators.distributions import time_profile
from orderloom.operators.joins import hint_shuffle_join, combine_summaries
from orderloom.operators.quantiles import medians
from orderloom.operators.ranking import Ordering, rank_within, top_within
from orderloom.operators.reorders import credit_agents
from orderloom.periods import DAY, Period
from orderloom.shop import Shop
from orderloom.sources.storage import checkpoint

AGENT_REVENUE_COLUMN = "agent_revenue"
AGENT_MONTH_KEY = ["order_month", "campaign"]


def _revenue_desc_order() -> Ordering:
    return [desc("exact_rev"), "campaign"]


def agent_totals(shop: Shop, periods: Mapping[str, Period]) -> DataFrame:
    """Aggregate metrics per agent and named period. Periods may overlap but must not exceed a year."""
    matching_periods = array_compact(
        array(*[when(period.holds(), name) for name, period in periods.items()])
    )
    month_bitmask = expr("bit_or(shiftleft(1, month(order_month)))")
    return (
        credit_agents(shop.orders_in(*periods.values()), shop.deductions, shop.rules)
        .withColumn("period", explode(matching_periods))
        .groupBy("period", "campaign")
        .agg(
            measures.exact_rev(AGENT_REVENUE_COLUMN),
            measures.rev(AGENT_REVENUE_COLUMN),
            measures.orders(AGENT_REVENUE_COLUMN),
            measures.customers(),
            measures.aov(AGENT_REVENUE_COLUMN),
            bit_count(month_bitmask).alias("active_months"),
        )
    )


def agent_leaderboards(shop: Shop, count: int = 10) -> DataFrame:
    """Rank all agents for this month and last week, and the top `count` for the last 24 hours and last quarter."""
    clock = shop.clock
    all_agent_periods = {
        "mtd": clock.this_month,
        "last_week": Period(clock.week_start - 7 * DAY, clock.week_start),
    }
    top_n_periods = {
        "last_24h": clock.last_24_hours,
        "last_quarter": Period.quarter_before(clock.day),
    }
    agents = checkpoint(agent_totals(shop, all_agent_periods | top_n_periods))
    all_agents = rank_within(
        agents.filter(agents.period.isin(*all_agent_periods)),
        ["period"],
        _revenue_desc_order(),
    )
    top_agents = top_within(
        agents.filter(agents.period.isin(*top_n_periods)),
        ["period"],
        _revenue_desc_order(),
        count,
    )
    output_columns = (
        "period",
        "campaign",
        "ranking",
        "rev",
        "orders",
        "customers",
        "aov",
        "active_months",
    )
    return all_agents.union(top_agents).select(*output_columns)


def previous_quarter_agents(shop: Shop, count: int = 10) -> DataFrame:
    """Return the top agents by revenue for the quarter before the latest sale."""
    quarter = Period.quarter_before(shop.last_sale_day() or shop.clock.day)
    top_agents = top_within(
        agent_totals(shop, {"quarter": quarter}),
        ["period"],
        _revenue_desc_order(),
        count,
    )
    start = lit(quarter.start.date()).alias("quarter_start")
    return top_agents.select(
        start, "ranking", "campaign", "rev", "orders", "active_months"
    )


def agent_scorecard(shop: Shop) -> DataFrame:
    """Compute monthly agent metrics: revenue, new customers, order values, add-on sales and orders per working hour."""
    orders = shop.reuse(
        shop.order_summaries("order_ts", *AGENT_MONTH_KEY, "customer_id", "order_total")
    )
    credited = credit_agents(orders, shop.deductions, shop.rules)
    credited = checkpoint(
        credited.select(
            *AGENT_MONTH_KEY,
            "order_ts",
            "customer_id",
            "product_lines",
            AGENT_REVENUE_COLUMN,
        )
    )

    order_stats = credited.groupBy(*AGENT_MONTH_KEY).agg(
        truncate_or_zero(F.max(AGENT_REVENUE_COLUMN)).alias("max_order"),
        truncate_or_zero(F.min(AGENT_REVENUE_COLUMN)).alias("min_order"),
        count_if(col(AGENT_REVENUE_COLUMN) >= shop.rules.high_order).alias(
            "high_orders"
        ),
        F.sum("product_lines").alias("product_lines"),
        expr("count_if(product_lines = 1)").alias("single_line_orders"),
        expr("count_if(product_lines > 1)").alias("multi_line_orders"),
        expr("max(hour(order_ts)) - min(hour(order_ts)) + 1").alias("working_hours"),
    )
    first_months = shop.first_orders(orders).select(
        "customer_id", month_start("first_order_ts").alias("first_month")
    )
    customer_stats = (
        credited.select(*AGENT_MONTH_KEY, "customer_id")
        .distinct()
        .join(hint_shuffle_join(first_months), "customer_id")
        .groupBy(*AGENT_MONTH_KEY)
        .agg(
            F.count("*").alias("customers"),
            expr("count_if(first_month = order_month)").alias("new_customers"),
        )
    )
    revenue_stats = medians(
        credited, AGENT_MONTH_KEY, AGENT_REVENUE_COLUMN
    ).withColumnsRenamed({"size": "orders", "total": "exact_rev"})
    scorecards = combine_summaries(
        revenue_stats, order_stats, customer_stats, keys=AGENT_MONTH_KEY
    )
    return rank_within(scorecards, ["order_month"], _revenue_desc_order()).select(
        *AGENT_MONTH_KEY,
        "ranking",
        truncate_or_zero("exact_rev").alias("rev"),
        "orders",
        truncate_or_zero("customers").alias("customers"),
        truncate_or_zero("new_customers").alias("new_customers"),
        integer_divide("exact_rev", "orders").alias("aov"),
        "max_order",
        "min_order",
        truncate_or_zero("median").alias("median_order"),
        "high_orders",
        pct("high_orders", "orders").alias("high_pct"),
        ratio("product_lines", "orders").alias("mean_lines"),
        "single_line_orders",
        "multi_line_orders",
        ratio("orders", "working_hours").alias("efficiency"),
    )


def agent_time_profile(shop: Shop, count: int = 12) -> DataFrame:
    """Count orders by weekday and by hour for each month's top agents.

    Each agent-month is pre-aggregated into at most 168 hour-of-week buckets, which are carried through the ranking.
    """
    week_hour = [weekday("order_ts").alias("weekday"), hour("order_ts").alias("hour")]
    agents = (
        shop.agent_orders.groupBy(*AGENT_MONTH_KEY, *week_hour)
        .agg(
            measures.exact_rev(AGENT_REVENUE_COLUMN),
            measures.orders(AGENT_REVENUE_COLUMN),
        )
        .groupBy(*AGENT_MONTH_KEY)
        .agg(
            measures.exact_rev("exact_rev"),
            collect_list(struct("weekday", "hour", "orders")).alias("week"),
        )
    )
    top_agents = top_within(
        agents, ["order_month"], _revenue_desc_order(), count
    ).select(*AGENT_MONTH_KEY, inline("week"))
    peak_window = Window.partitionBy(*AGENT_MONTH_KEY, "axis").orderBy(
        desc("orders"), "slot"
    )
    profile = time_profile(top_agents, AGENT_MONTH_KEY, F.sum("orders").alias("orders"))
    return profile.withColumn("is_peak", row_number().over(peak_window) == 1)
