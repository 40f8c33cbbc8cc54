"""Deduplicate downloads that cover the same date range, keeping only the latest."""

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    count_if,
    isnull,
    length,
    lit,
    max_by,
    nullif,
    regexp_extract,
    struct,
    substr,
    when,
)

from orderloom.operators.joins import broadcast_if_small, skew_join
from orderloom.rules import DEFAULT_RULES, Rules

log = logging.getLogger(__name__)


def classify_downloads(
    listing_df: DataFrame, rules: Rules = DEFAULT_RULES, prefix: Column | None = None
) -> DataFrame:
    """Return each listed file with its date range, a `kept` flag and, if not kept, the file it is `superseded_by`.

    The latest file is chosen by modification time, not by the timestamp in its name. Files that do not match the
    download name pattern are always kept. A per-file `prefix` overrides the one in `rules`, in which case downloads
    are deduplicated within each prefix.
    """
    prefix = lit(rules.download_prefix) if prefix is None else prefix
    file_name = col("file_name")
    suffix = when(file_name.startswith(prefix), substr(file_name, length(prefix) + 1))
    pattern = rf"^(?:{rules.download_name})\z"
    start, end = (
        nullif(regexp_extract(suffix, pattern, group), lit("")) for group in (1, 2)
    )
    dedup_keys = {"prefix": prefix, "range_start": start, "range_end": end}
    df = listing_df.select("file_name", "modified_at").withColumns(dedup_keys)
    latest_df = df.groupBy(*dedup_keys).agg(
        max_by("file_name", struct("modified_at", "file_name")).alias("newest")
    )
    return df.join(latest_df, list(dedup_keys), "left").selectExpr(
        "file_name",
        "range_start",
        "range_end",
        "nullif(newest, file_name) IS NULL AS kept",
        "nullif(newest, file_name) AS superseded_by",
    )


def is_misnamed() -> Column:
    """Flag classified workbooks that do not match the download name pattern and so can never be superseded."""
    return col("file_name").endswith(".xlsx") & isnull("range_start")


def count_superseded(classified_df: DataFrame) -> int:
    """Count superseded files. Also warn about misnamed workbooks, which suggest misconfigured rules."""
    num_superseded, num_misnamed = classified_df.agg(
        count_if(~classified_df.kept), count_if(is_misnamed())
    ).first()
    if num_misnamed:
        log.warning(
            "%d workbooks are not named like downloads, and are all kept", num_misnamed
        )
    return num_superseded


def drop_superseded(
    raw_df: DataFrame, classified_df: DataFrame, join_key: str = "source_file"
) -> DataFrame:
    """Drop rows that come from superseded files. Rows from files missing from `classified_df` are kept."""
    superseded_df = classified_df.filter("NOT kept").select(
        col("file_name").alias(join_key)
    )
    return skew_join(
        raw_df,
        broadcast_if_small(superseded_df, superseded_df.count()),
        join_key,
        "left_anti",
    )
