"""Reorders: orders that replace a cancelled order and reference it in their notes."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    bool_or,
    col,
    count,
    desc,
    explode,
    expr,
    isnotnull,
    lit,
    min_by,
    nullif,
    posexplode,
    struct,
    zeroifnull,
)

from orderloom.functions.attribution import is_agent, is_service_rep, extract_order_ids
from orderloom.functions.dates import days_between
from orderloom.functions.numeric import truncate_or_zero
from orderloom.functions.status import is_cancelled
from orderloom.functions.text import any_of
from orderloom.operators.graphs import find_roots
from orderloom.operators.joins import skew_join
from orderloom.operators.lines import load_order, order_headers
from orderloom.operators.ranking import first_within
from orderloom.rules import DEFAULT_RULES, Rules
from orderloom.schema import MONEY, NOTE_COLUMNS
from orderloom.sources.storage import checkpoint

# Line columns that `reorder_deductions` needs in addition to order, time, status and origin.
DEDUCTION_COLUMNS = ("campaign", "sku", "line_price", *NOTE_COLUMNS)


def _within_reorder_window(
    original_ts: Column, reorder_ts: Column, rules: Rules
) -> Column:
    return (original_ts <= reorder_ts) & (
        days_between(original_ts, reorder_ts) <= rules.reorder_days
    )


def extract_order_links(df: DataFrame) -> DataFrame:
    """Return one (order_id, mentioned) row per order ID in the notes of `df`, which may be raw or merged."""
    with_notes = df.filter(any_of(isnotnull(note_col) for note_col in NOTE_COLUMNS))
    return with_notes.select(
        "order_id", explode(extract_order_ids()).alias("mentioned")
    )


def reduce_notes_to_order_ids(df: DataFrame) -> DataFrame:
    """Replace `order_note` with the order IDs found in the notes (null if none) and clear `admin_note`."""
    referenced_ids = nullif(array_join(extract_order_ids(), " "), lit(""))
    return df.withColumns(
        {"order_note": referenced_ids, "admin_note": lit(None).cast("string")}
    )


def linked_orders(df: DataFrame) -> DataFrame:
    """Return the order IDs at both ends of each link. Mentions, deductions and chains need only this small set."""
    return extract_order_links(df).selectExpr(
        "explode(array(order_id, mentioned)) AS order_id"
    )


def referenced_orders(lines: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return every order ID referenced in the notes of a non-cancelled order entered by a service rep."""
    rep_orders = order_headers(
        lines.filter(is_service_rep(rules) & ~is_cancelled(rules))
    )
    mentions = rep_orders.select(
        "order_id",
        "order_ts",
        posexplode(extract_order_ids()).alias("index", "referenced_id"),
    )
    return mentions.selectExpr(
        "order_id", "index + 1 AS reference_no", "referenced_id", "order_ts"
    )


def reorder_deductions(lines: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Compute each reorder's deduction: the price of the items that were already in the cancelled order.

    The customer chose those items unassisted, so the rep is credited only with the rest. An order mentioned twice is
    deducted twice unless the rules say otherwise. `lines` must include cancelled lines and is read four times.
    """
    mention_count = count("*") if rules.deduct_every_mention else lit(1)
    references = (
        referenced_orders(lines, rules)
        .filter("referenced_id <> order_id")
        .groupBy("order_id", "order_ts", "referenced_id")
        .agg(mention_count.alias("mentions"))
    )
    cancelled = lines.filter(is_cancelled(rules))
    cancelled_orders = order_headers(cancelled).selectExpr(
        "order_id AS referenced_id", "order_ts AS old_ts"
    )
    cancelled_skus = cancelled.selectExpr("order_id AS referenced_id", "sku").distinct()

    references_in_window = skew_join(
        references, cancelled_orders, "referenced_id"
    ).filter(_within_reorder_window(col("old_ts"), col("order_ts"), rules))
    reorder_lines = skew_join(
        lines.select("order_id", "sku", "line_price"), references_in_window, "order_id"
    )
    return (
        reorder_lines.groupBy("order_id", "referenced_id", "mentions", "sku")
        .agg(F.sum("line_price").alias("price"))
        .join(cancelled_skus, ["referenced_id", "sku"], "left_semi")
        .groupBy("order_id", "referenced_id", "mentions")
        .agg(truncate_or_zero(F.sum("price")).alias("amount"))
        .groupBy("order_id")
        .agg(expr("sum(amount * mentions)").alias("deduction"))
        .filter("deduction > 0")
    )


def credit_agents(
    orders: DataFrame, deductions: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the orders attributed to an agent, with their `deduction` and net `agent_revenue`."""
    agent_orders = orders.filter(is_agent(rules)).join(deductions, "order_id", "left")
    deduction = zeroifnull("deduction")
    return agent_orders.withColumns(
        {
            "deduction": deduction,
            "agent_revenue": (col("order_total") - deduction).cast(MONEY),
        }
    )


def reorder_chains(lines: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Trace each reorder back to the original order and its campaign.

    An order's parent is the latest earlier cancelled order that its notes mention, within the reorder window.
    """
    first_line = struct("order_ts", "campaign", "mentions")
    orders = checkpoint(
        lines.withColumn("mentions", array_distinct(extract_order_ids()))
        .groupBy("order_id")
        .agg(
            min_by(first_line, struct(*load_order())).alias("first_line"),
            bool_or(is_cancelled(rules)).alias("cancelled"),
        )
        .select("order_id", "first_line.*", "cancelled")
        .filter("cancelled OR size(mentions) > 0")
    )
    cancelled = orders.filter("cancelled")
    candidates = skew_join(
        orders.select("order_id", "order_ts", explode("mentions").alias("parent_id")),
        cancelled.selectExpr("order_id AS parent_id", "order_ts AS parent_ts"),
        "parent_id",
    ).filter(
        expr("parent_ts < order_ts")
        & _within_reorder_window(col("parent_ts"), col("order_ts"), rules)
    )
    links = first_within(
        candidates, ["order_id"], [desc("parent_ts"), desc("parent_id")]
    )

    chains = find_roots(
        links.select("order_id", "parent_id", "order_ts"), "order_id", "parent_id"
    )
    roots = cancelled.selectExpr(
        "order_id AS root", "order_ts AS root_ts", "campaign AS root_campaign"
    )
    return skew_join(chains, roots, "root").select(
        "order_id",
        "parent_id",
        col("root").alias("root_id"),
        "depth",
        "root_campaign",
        days_between(col("root_ts"), col("order_ts")).alias("days_since_root"),
    )
