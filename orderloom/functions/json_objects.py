"""Parse hand-edited JSON as variants. Type mismatches yield null, and duplicate keys resolve to the last value.

Spark's parser rejects duplicate keys and ignores trailing content. To work around this, each key is prefixed with its
position, and the text is wrapped in an array ending in a sentinel that is only reached after one complete value.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    concat,
    exists,
    format_string,
    get,
    lit,
    lpad,
    map_entries,
    map_from_entries,
    regexp_extract_all,
    schema_of_variant,
    sha2,
    size,
    struct,
    substr,
    transform,
    try_parse_json,
    try_variant_get,
    when,
)

_POSITION_DIGITS = 10

# Matches a JSON string (including the colon if it is a key) or the text between strings.
_TOKEN_PATTERN = r'(?s)"(?:[^"\\]++|\\.)*+"(?:\s*+:)?|[^"]++|"'


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply `func` to `value`, evaluating `value` only once however often `func` references it."""
    return transform(array(value), func)[0]


def _variant_if_type(node: Column, pattern: str) -> Column:
    return when(schema_of_variant(node).rlike(f"^(?:{pattern})"), node)


def parse_object(text: Column) -> Column:
    """Parse `text` into a variant for use with `members`; null unless it is exactly one JSON object."""

    def add_position_prefix(token: Column, position: Column) -> Column:
        key = concat(
            lit('"'),
            lpad(position.cast("string"), _POSITION_DIGITS, "0"),
            substr(token, lit(2)),
        )
        return when(token.startswith('"') & token.endswith(":"), key).otherwise(token)

    def extract_single_object(items: Column) -> Column:
        return when(
            (size(items) == 2) & (as_string(get(items, 1)) == sentinel),
            _variant_if_type(get(items, 0), "OBJECT"),
        )

    sentinel = sha2(text, 256)
    prefixed_json = array_join(
        transform(
            regexp_extract_all(text, lit(_TOKEN_PATTERN), 0), add_position_prefix
        ),
        "",
    )
    return let(
        as_array(try_parse_json(format_string('[%s\n,"%s"]', prefixed_json, sentinel))),
        extract_single_object,
    )


def deduplicate_by_name(records: Column) -> Column:
    """Deduplicate `records` by `name`, keeping the record with the highest `position`."""

    def is_last(all_records: Column, record: Column) -> Column:
        return ~exists(
            all_records,
            lambda other: (other["name"] == record["name"])
            & (other.position > record.position),
        )

    return let(
        records,
        lambda all_records: F.filter(
            all_records, lambda record: is_last(all_records, record)
        ),
    )


def members(node: Column) -> Column:
    """Convert an object from `parse_object` to a map of variants; empty for any other type."""

    def to_record(entry: Column) -> Column:
        name = substr(entry.key, lit(_POSITION_DIGITS + 1))
        return struct(
            name.alias("name"), entry.key.alias("position"), entry.value.alias("value")
        )

    entries = coalesce(
        map_entries(try_variant_get(node, "$", "map<string, variant>")), array()
    )
    deduplicated = deduplicate_by_name(transform(entries, to_record))
    return map_from_entries(
        transform(deduplicated, lambda record: struct(record["name"], record.value))
    )


def as_array(node: Column) -> Column:
    """Convert a JSON array to an array of variants; empty for any other type."""
    return coalesce(try_variant_get(node, "$", "array<variant>"), array())


def as_string(node: Column) -> Column:
    """Extract the value of a JSON string; null for any other type."""
    return try_variant_get(_variant_if_type(node, "STRING"), "$", "string")


def as_bigint(node: Column) -> Column:
    """Convert a JSON number to a bigint, truncating toward zero; null for any other type or on overflow."""
    return try_variant_get(
        _variant_if_type(node, "BIGINT|DECIMAL|DOUBLE"), "$", "bigint"
    )
