"""Read the current sales plan and its older copies as a table with one row per file."""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    expr,
    flatten,
    isnull,
    lit,
    map_concat,
    map_contains_key,
    map_entries,
    map_filter,
    struct,
    transform,
    transform_values,
)

from orderloom.functions.json_objects import (
    as_array,
    as_string,
    as_bigint,
    deduplicate_by_name,
    members,
    parse_object,
)
from orderloom.sources.sales_plan import (
    FALLBACK_TARGET,
    HOLDER_KEYS,
    MONTH_KEY,
    DEFAULT_PLAN,
    QuotaHolder,
    SalesPlan,
)
from orderloom.sources.storage import read_text

log = logging.getLogger(__name__)

CURRENT_PLAN_FILE = "plan.json"

ENTRY_FIELDS = (
    "plan_month",
    "holder_id",
    "amount",
    "holder_name",
    "match_type",
    "match_value",
    "note",
)


def _parse_plan_or_default(content: str | None, file_name: str) -> SalesPlan:
    plan = DEFAULT_PLAN if content is None else SalesPlan.parse(content)
    if content is None or plan.is_broken:
        log.warning(
            "The sales plan %s is missing or broken; default targets apply", file_name
        )
    return plan


def read_plan(spark: SparkSession, path: str) -> SalesPlan:
    """Read a plan from a JSON file, using default targets if the file is missing or malformed."""
    try:
        return _parse_plan_or_default(read_text(spark, path), path)
    except UnicodeDecodeError:
        return _parse_plan_or_default(None, path)


def read_current_plan(plan_files: DataFrame) -> SalesPlan:
    """Read the current plan from `plan_files` (file_name, content), using default targets if missing or malformed."""
    row = (
        plan_files.filter(col("file_name") == CURRENT_PLAN_FILE)
        .select("content")
        .first()
    )
    return _parse_plan_or_default(row.content if row else None, CURRENT_PLAN_FILE)


def _build_entry(kind: str, **values: Column) -> Column:
    types = dict.fromkeys(ENTRY_FIELDS, "string") | {"amount": "bigint"}
    fields = [
        lit(values.get(name)).cast(data_type).alias(name)
        for name, data_type in types.items()
    ]
    return struct(lit(kind).alias("kind"), *fields).alias("entry")


def _filter_month_keys(mapping: Column) -> Column:
    return map_filter(mapping, lambda key, _: key.rlike(rf"^{MONTH_KEY.pattern}\z"))


def _parse_amounts(mapping: Column) -> Column:
    amounts = transform_values(mapping, lambda _, node: as_bigint(node))
    return map_filter(amounts, lambda _, amount: amount.isNotNull())


def _holder_entries(node: Column) -> Column:
    """Build entries for quota holders that have an id, keeping the last occurrence of each id."""

    def parse_holder(fields: Column, position: Column) -> Column:
        values = {
            name: as_string(fields[key])
            for name, key in zip(QuotaHolder._fields, HOLDER_KEYS)
        }
        return struct(
            values["holder_id"].alias("name"),
            position.alias("position"),
            _build_entry("holder", **values),
        )

    holders = transform(transform(as_array(node), members), parse_holder)
    return deduplicate_by_name(
        F.filter(holders, lambda holder: holder["name"].isNotNull())
    ).entry


def _quota_entries(node: Column) -> Column:
    def build_month_entries(month: Column) -> Column:
        quotas = map_entries(_parse_amounts(members(month.value)))
        return transform(
            quotas,
            lambda quota: _build_entry(
                "quota", plan_month=month.key, holder_id=quota.key, amount=quota.value
            ),
        )

    return flatten(
        transform(map_entries(_filter_month_keys(members(node))), build_month_entries)
    )


def parse_plans(plan_files: DataFrame) -> DataFrame:
    """Return one row per plan file with an `is_broken` flag, its effective targets and its flattened entries.

    Parsing matches `SalesPlan` but uses Spark's variant type, so no Python runs on the executors.
    """
    root = col("root")
    plans = (
        plan_files.select("file_name", parse_object(col("content")).alias("plan"))
        .select(
            "file_name",
            isnull("plan").alias("is_broken"),
            members(col("plan")).alias("root"),
        )
        .withColumns(
            {
                "is_current": map_contains_key(root, "monthly"),
                "new_default": as_bigint(root["_default_monthly"]),
                "new_targets": _parse_amounts(
                    _filter_month_keys(members(root["monthly"]))
                ),
                "old_default": as_bigint(root["_default"]),
                "old_targets": _parse_amounts(_filter_month_keys(root)),
            }
        )
    )
    default_sql = f"coalesce(new_default, old_default, {FALLBACK_TARGET})"
    legacy_sql = "map_filter(old_targets, (month, _) -> new_default IS NULL AND NOT map_contains_key(new_targets, month))"
    monthly_targets = expr("map_entries(if(is_current, new_targets, old_targets))")
    entries = concat(
        array(
            _build_entry(
                "default",
                amount=expr(
                    f"coalesce(if(is_current, NULL, old_default), {default_sql})"
                ),
            )
        ),
        transform(
            monthly_targets,
            lambda target: _build_entry(
                "target", plan_month=target.key, amount=target.value
            ),
        ),
        _holder_entries(root["quota_holders"]),
        _quota_entries(root["quotas"]),
    )
    return plans.select(
        "file_name",
        "is_broken",
        expr(default_sql).alias("default_in_force"),
        map_concat("new_targets", expr(legacy_sql)).alias("targets_in_force"),
        entries.alias("entries"),
    )
