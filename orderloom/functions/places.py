"""Extract cities and towns from free-text Taiwanese addresses, treating 台 and 臺 as equivalent."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, nullif, regexp_extract, replace

from orderloom.functions.text import build_alternation_regex, first_matching_label
from orderloom.rules import Rules

# Match place names by administrative suffix: a city or county, a town following its city, and a standalone town.
CITY_PATTERN = r"[^\s\d]{2,3}[市縣]"
TOWN_AFTER_CITY_PATTERN = r"[^\s\d]{1,4}[區鄉鎮市]"
STANDALONE_TOWN_PATTERN = r"[^\s\d]{2,4}?[區鄉鎮]"


def normalise_place_name(text: Column | str) -> Column:
    """Replace 台 with 臺, the form that `clean_city` and `town` expect."""
    return replace(text, lit("台"), lit("臺"))


def _extract_or_null(text: Column, pattern: str, after: str = "") -> Column:
    return nullif(regexp_extract(text, f"(?U){after}({pattern})", 1), lit(""))


def clean_city(city: Column, rules: Rules) -> Column:
    """Extract a known city, falling back to a `CITY_PATTERN` match, and return it in its common spelling."""
    known_city = first_matching_label(
        city, tuple((name, (name,)) for name in rules.cities)
    )
    name = coalesce(
        known_city, _extract_or_null(city, CITY_PATTERN), lit(rules.unknown_city)
    )
    return replace(name, lit("臺"), lit("台"))


def town(address: Column, rules: Rules) -> Column:
    """Extract the district or township from an address; null if none is found."""
    known_city_pattern = rf"{build_alternation_regex(rules.cities)}\s*"
    return coalesce(
        _extract_or_null(address, TOWN_AFTER_CITY_PATTERN, after=known_city_pattern),
        _extract_or_null(address, STANDALONE_TOWN_PATTERN),
    )
