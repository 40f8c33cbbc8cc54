"""Reconciliation of each merged order against the most recent export that contains it.

The merge never deletes a line, and orders files by name rather than modification time. An order can therefore retain
a line that the shop has since removed, or a status that a newer file has changed.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, isnotnull, struct, zeroifnull

from orderloom.functions.status import is_sale
from orderloom.operators.joins import skew_join
from orderloom.operators.lines import load_order, validate_rows
from orderloom.rules import DEFAULT_RULES, Rules
from orderloom.schema import LINE_KEY, MONEY


def reconcile_orders(
    raw: DataFrame, file_listing: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return orders that differ from their latest file in sale status or revenue, or have `leftover_lines` it lacks.

    An order's latest file is the most recently modified one in `file_listing` with a valid row for it; ties go to the
    last file name. Rows from unlisted files count in the merge, but an order with no other rows is not checked.

    The merged and latest views come from one scan, aggregated by line, by order and file, and by order. A line is in
    its order's latest file if and only if that is also the line's own latest file.
    """
    files = file_listing.selectExpr(
        "file_name AS source_file", "struct(modified_at, file_name) AS file"
    )
    valid_rows = skew_join(
        validate_rows(raw).filter("verdict = 'ok'"), files, "source_file", "left"
    )
    line = struct(
        *load_order(), "order_month", "order_total", is_sale(rules).alias("is_sale")
    ).alias("line")
    lines = valid_rows.groupBy(*LINE_KEY).agg(
        F.max(line).alias("merged"), F.max(struct("file", line)).alias("latest")
    )
    by_file = lines.groupBy("order_id", "latest.file").agg(
        count("*").alias("lines"),
        F.min("merged").alias("first_line"),
        expr("min(merged) FILTER (WHERE merged.is_sale) AS merged"),
        expr("min(latest.line) FILTER (WHERE latest.line.is_sale) AS header"),
    )
    orders = by_file.groupBy("order_id").agg(
        F.sum("lines").alias("lines"),
        F.min("first_line").alias("first_line"),
        F.min("merged").alias("merged"),
        F.max(struct("file", "lines", "header")).alias("latest"),
    )
    merged_rev = zeroifnull("merged.order_total")
    latest_rev = zeroifnull("latest.header.order_total")
    comparison = orders.filter("latest.file IS NOT NULL").select(
        "order_id",
        "first_line.order_month",
        col("latest.file.file_name").alias("latest_file"),
        expr("lines - latest.lines AS leftover_lines"),
        isnotnull("merged").alias("merged_sale"),
        isnotnull("latest.header").alias("latest_sale"),
        merged_rev.cast(MONEY).alias("merged_rev"),
        latest_rev.cast(MONEY).alias("latest_rev"),
        (merged_rev - latest_rev).cast(MONEY).alias("rev_gap"),
    )
    return comparison.filter(
        "leftover_lines > 0 OR merged_sale <> latest_sale OR rev_gap <> 0"
    )
