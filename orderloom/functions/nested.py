"""Helpers for building literal lookup tables and exploding records into rows."""

import json
from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import array, from_json, inline, lit, struct


def typed_literal(value: object, data_type: str) -> Column:
    """Build a literal of `data_type` from a small structure of dicts and lists."""
    return from_json(lit(json.dumps(value)), data_type)


def explode_records(records: Iterable[Mapping[str, object]]) -> Column:
    """Build a generator expression that yields one row per record; values can be literals or input columns."""
    structs = [
        struct(*[lit(value).alias(name) for name, value in record.items()])
        for record in records
    ]
    return inline(array(*structs))
