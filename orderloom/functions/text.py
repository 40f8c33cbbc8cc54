"""String helpers for manually entered data that handle all Unicode whitespace consistently."""

import operator
import re
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import btrim, coalesce, concat, lit, substring, when

from orderloom.rules import DEFAULT_RULES, LabelledKeywords, Rules

# The characters with the Unicode White_Space property; `(?U)\s` matches the same set.
_UNICODE_SPACES = (
    0x1680,
    *range(0x2000, 0x200B),
    0x2028,
    0x2029,
    0x202F,
    0x205F,
    0x3000,
)
WHITESPACE = "\t\n\v\f\r \x85\xa0" + "".join(map(chr, _UNICODE_SPACES))


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine `conditions` with OR; false if there are none."""
    conditions = list(conditions)
    return reduce(operator.or_, conditions) if conditions else lit(False)


def build_alternation_regex(words: Iterable[str]) -> str:
    """Build a regex that matches any of `words` literally, or never matches if `words` is empty."""
    escaped = [re.escape(word) for word in words]
    return f"(?:{'|'.join(escaped)})" if escaped else "(?!)"


def trim_whitespace(text: Column | str) -> Column:
    """Strip leading and trailing whitespace from `text`."""
    return btrim(text, lit(WHITESPACE))


def is_one_of(text: Column | str, values: Iterable[str]) -> Column:
    """Check whether the trimmed text equals one of `values`. Null is treated as an empty string."""
    return coalesce(text, lit("")).rlike(
        rf"(?U)^\s*+{build_alternation_regex(values)}\s*+\z"
    )


def is_blank(text: Column | str) -> Column:
    """Check whether `text` is null, empty or only whitespace."""
    return is_one_of(text, [""])


def contains_any(text: Column, keywords: Iterable[str]) -> Column:
    """Check whether `text` contains any of `keywords`."""
    return any_of(text.contains(keyword) for keyword in keywords)


def first_matching_label(text: Column, labelled_keywords: LabelledKeywords) -> Column:
    """Return the first label with a keyword that occurs in `text`, or null if none matches."""
    matches = [
        when(contains_any(text, keywords), label)
        for label, keywords in labelled_keywords
    ]
    return coalesce(*matches, lit(None))


def masked_name(name: Column | str, rules: Rules = DEFAULT_RULES) -> Column:
    """Mask everything between the first and last characters of a person's name."""
    name = trim_whitespace(name)
    length = F.length(name)
    first_char = substring(name, 1, 1)
    return (
        when(length > 2, concat(first_char, lit("O"), substring(name, -1, 1)))
        .when(length == 2, concat(first_char, lit("O")))
        .when(length == 1, name)
        .otherwise(rules.anonymous_name)
    )
