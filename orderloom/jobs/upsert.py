"""Upsert order lines into the line table, rewriting only the affected month partitions."""

import logging
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_set, expr, struct

from orderloom.operators.joins import broadcast_if_small, hint_shuffle_join
from orderloom.operators.lines import file_order, merge_exports
from orderloom.operators.pruning import OrderLookup
from orderloom.operators.row_sets import RowSet
from orderloom.schema import LINE_KEY, LINE_SCHEMA, ORIGIN_COLUMNS
from orderloom.sources.export_files import read_exports
from orderloom.sources.month_table import MonthTable
from orderloom.sources.retention import RewriteRun
from orderloom.sources.storage import store, store_wide

log = logging.getLogger(__name__)

# Physical location of a line in a Parquet table. Unlike the origin columns, it is always non-null and unique.
LOCATION_COLUMNS = ("data_file", "data_row")

# Columns needed to resolve a conflict between two versions of a line and locate the one to discard.
LINE_METADATA_COLUMNS = (*LINE_KEY, *ORIGIN_COLUMNS, "order_month", *LOCATION_COLUMNS)


def _with_location(parquet_df: DataFrame) -> DataFrame:
    """Add `LOCATION_COLUMNS` to lines read from a Parquet table."""
    data_file_expr = "substring_index(_metadata.file_path, '/', -2) AS data_file"
    return parquet_df.selectExpr("*", data_file_expr, "_metadata.row_index AS data_row")


def _null_safe_join(
    left_df: DataFrame, right_df: DataFrame, how: str, on: Sequence[str] = LINE_KEY
) -> DataFrame:
    """Join using null-safe equality, prefixing the columns of `right_df` with `other_`."""
    right_df = right_df.selectExpr(
        *[f"{name} AS other_{name}" for name in right_df.columns]
    )
    return left_df.join(
        right_df, expr(" AND ".join(f"{name} <=> other_{name}" for name in on)), how
    )


def _resolve_conflicts(
    table: MonthTable,
    incoming_df: DataFrame,
    order_lookup: OrderLookup,
    whole_files: bool,
) -> DataFrame:
    """For each matched line, return both locations, the stored month, and whether the incoming version `wins`."""
    incoming_rank = file_order("other_source_file")
    stored_rank = file_order()
    if whole_files:
        should_replace = struct(*incoming_rank) >= struct(*stored_rank)
    else:
        should_replace = struct(*incoming_rank, "other_row_id") > struct(
            *stored_rank, "row_id"
        )
    incoming_metadata_df = broadcast_if_small(
        incoming_df.select(*LINE_METADATA_COLUMNS), order_lookup.occurrences
    )
    return _null_safe_join(
        order_lookup.sift(_with_location(table.read()).select(*LINE_METADATA_COLUMNS)),
        incoming_metadata_df,
        "inner",
    ).select(
        struct(*LOCATION_COLUMNS).alias("holder"),
        struct(*[col(f"other_{name}").alias(name) for name in LOCATION_COLUMNS]).alias(
            "challenger"
        ),
        "order_month",
        should_replace.alias("wins"),
        expr("source_file = other_source_file AS resent"),
    )


def _collect_months(df: DataFrame) -> set[date]:
    return set(df.agg(collect_set("order_month")).first()[0])


def upsert_lines(
    table: MonthTable,
    incoming_df: DataFrame,
    scratch_dir: str,
    whole_files: bool = False,
    run: RewriteRun | None = None,
    delivery: str | None = None,
) -> DataFrame:
    """Upsert `incoming_df` into `table`. Return the keys of the inserted and replaced lines with their `outcome`.

    Conflicts are resolved by load order, so the call is idempotent. With `whole_files`, a redelivered file replaces
    its earlier lines regardless of their row positions. Intermediate tables are written to `scratch_dir`. Calls that
    share a `run` clean up each other's replaced partitions. The table records `delivery` as the partitions' writer.

    Versions are compared by key and origin columns. Retained lines are copied directly from old files to new ones.
    """
    run = run or RewriteRun()
    table.recover()
    if not table.months():
        run.rewrite(table, incoming_df, (), delivery)
        return table.read().selectExpr(*LINE_KEY, "'inserted' AS outcome")
    incoming_df = _with_location(store_wide(incoming_df, scratch_dir))
    order_lookup = OrderLookup(incoming_df, scratch_dir)
    conflicts_df = store(
        _resolve_conflicts(table, incoming_df, order_lookup, whole_files), scratch_dir
    )
    replaced_df = conflicts_df.filter("wins")
    ignored_df = conflicts_df.filter("NOT wins")
    if whole_files and (
        redelivered_months := _collect_months(replaced_df.filter("resent"))
    ):
        existing_df = hint_shuffle_join(
            order_lookup.cover(table.read(redelivered_months))
        )
        unchanged_df = _null_safe_join(
            incoming_df, existing_df, "left_semi", on=LINE_SCHEMA.names
        )
        unchanged_df = hint_shuffle_join(
            store(
                unchanged_df.select(struct(*LOCATION_COLUMNS).alias("challenger")),
                scratch_dir,
            )
        )
        ignored_df = ignored_df.unionByName(
            replaced_df.join(unchanged_df, "challenger", "left_semi")
        )
        replaced_df = replaced_df.join(unchanged_df, "challenger", "left_anti")

    def maybe_broadcast(keys_df: DataFrame) -> DataFrame:
        return broadcast_if_small(keys_df, order_lookup.occurrences)

    def drop_by_location(lines_df: DataFrame, locations_df: DataFrame) -> DataFrame:
        return (
            RowSet(locations_df, "data_row", ["data_file"], scratch_dir)
            .drop(lines_df)
            .drop(*LOCATION_COLUMNS)
        )

    new_lines_df = drop_by_location(incoming_df, ignored_df.select("challenger.*"))
    if affected_months := _collect_months(
        new_lines_df.select("order_month").union(replaced_df.select("order_month"))
    ):
        retained_df = drop_by_location(
            _with_location(table.read(affected_months)), replaced_df.select("holder.*")
        )
        run.rewrite(
            table, retained_df.unionByName(new_lines_df), affected_months, delivery
        )
    log.info("Rewrote %d months of %s", len(affected_months), table.path)
    resolutions_df = maybe_broadcast(conflicts_df.select("challenger.*", "wins"))
    upserted_df = _null_safe_join(
        incoming_df, resolutions_df, "left", on=LOCATION_COLUMNS
    ).filter("other_wins IS NOT FALSE")
    return maybe_broadcast(
        upserted_df.selectExpr(
            *LINE_KEY, "if(other_wins, 'replaced', 'inserted') AS outcome"
        )
    )


def upsert_exports(
    files_df: DataFrame, table: MonthTable, scratch_dir: str
) -> DataFrame:
    """Upsert new export files into `table` using `upsert_lines` and append them to its file report."""
    incoming_df = merge_exports(
        read_exports(
            files_df, folder=scratch_dir, report=table.report("files")
        ).identified_rows()
    )
    return upsert_lines(table, incoming_df, scratch_dir, whole_files=True)


def with_upsert_outcomes(lines_df: DataFrame, upserted_df: DataFrame) -> DataFrame:
    """Add each line's `outcome` from the last upsert: inserted, replaced or kept."""
    return _null_safe_join(lines_df, upserted_df, "left").selectExpr(
        *lines_df.columns, "coalesce(other_outcome, 'kept') AS outcome"
    )
