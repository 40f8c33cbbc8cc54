"""Strict parsing of export strings into timestamps and amounts.

Spark's casts accept formats that are invalid in an export (time zones, exponents, partial dates), so values are
validated with a regex first. Values already in the standard format skip normalisation.
"""

from pyspark.sql import Column
from pyspark.sql.functions import lit, regexp_extract, replace, when

from orderloom.schema import MONEY

# Limit years to 1678-2261 for compatibility with tools that use nanosecond timestamps.
_YEAR_PATTERN = (
    "(?:2[01][0-9]{2}|1[7-9][0-9]{2}|16[89][0-9]|167[89]|22[0-5][0-9]|226[01])"
)
_STANDARD_TIMESTAMP_PATTERN = "20[0-9]{2}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}"
_TIMESTAMP_PATTERN = (
    _YEAR_PATTERN
    + "(?:-[0-9]{2}-|/[0-9]{2}/)[0-9]{2}(?: [0-9]{2}:[0-9]{2}(?::[0-9]{2})?)?"
)
_AMOUNT_PATTERN = r"-?[0-9]{1,12}(?:\.[0-9]{1,2})?"


def _extract_full_match(text: Column, pattern: str) -> Column:
    """Return the trimmed text if it fully matches `pattern`, otherwise an empty string."""
    return regexp_extract(text, rf"(?U)^\s*+({pattern})\s*+\z", 1)


def parse_timestamp(text: Column) -> Column:
    """Parse a dash- or slash-separated date with an optional HH:mm[:ss] time; null if invalid."""
    cleaned = replace(_extract_full_match(text, _TIMESTAMP_PATTERN), lit("/"), lit("-"))
    return (
        when(text.rlike(rf"^{_STANDARD_TIMESTAMP_PATTERN}\z"), text)
        .otherwise(cleaned)
        .try_cast("timestamp_ntz")
    )


def parse_amount(text: Column) -> Column:
    """Parse a plain decimal number; null for any other format, such as `1,200`."""
    return (
        when(text.rlike(rf"^{_AMOUNT_PATTERN}\z"), text)
        .otherwise(_extract_full_match(text, _AMOUNT_PATTERN))
        .try_cast(MONEY.simpleString())
    )
