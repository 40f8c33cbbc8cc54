"""Order attribution to an agent, an advertising channel or a sales channel."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lower, when

from orderloom.functions import measures
from orderloom.functions.attribution import ad_channel, is_agent, sales_channel
from orderloom.functions.numeric import pct, truncate_or_zero, integer_divide
from orderloom.functions.text import is_blank
from orderloom.operators.customers import customer_months, customer_mix_aggregates
from orderloom.operators.ranking import rank_within
from orderloom.rules import DEFAULT_RULES, Rules
from orderloom.shop import Shop


def with_source(orders: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Add `source_label` based on the campaign, falling back to the sales channel when the campaign is blank."""
    lowercase_cols = {
        "campaign_text": lower("campaign"),
        "source_text": lower("order_source"),
    }
    label = (
        when(is_blank("campaign"), sales_channel(col("source_text"), rules))
        .when(is_agent(rules), rules.agent_source)
        .otherwise(ad_channel(col("campaign_text"), rules))
    )
    return (
        orders.withColumns(lowercase_cols)
        .withColumn("source_label", label)
        .drop(*lowercase_cols)
    )


def source_mix(shop: Shop) -> DataFrame:
    """Return monthly revenue share, average order value and new customer counts by source."""
    source_totals = (
        customer_months(
            shop, with_source(shop.orders, shop.rules), also_by=["source_label"]
        )
        .groupBy("order_month", "source_label")
        .agg(
            F.sum("orders").alias("orders"),
            measures.exact_rev("exact_rev"),
            *customer_mix_aggregates()
        )
    )
    month_rev = truncate_or_zero(
        F.sum("exact_rev").over(Window.partitionBy("order_month"))
    )
    return rank_within(
        source_totals, ["order_month"], [desc("exact_rev"), "source_label"]
    ).select(
        "order_month",
        "source_label",
        "ranking",
        "orders",
        "customers",
        truncate_or_zero("exact_rev").alias("rev"),
        pct(truncate_or_zero("exact_rev"), month_rev).alias("rev_pct"),
        integer_divide("exact_rev", "orders").alias("aov"),
        "new_customers",
        pct("new_customers", "customers").alias("new_pct"),
    )
