"""Tests for physical plan properties that affect performance at scale but do not show up in query results."""

import re
from types import SimpleNamespace

import pytest

from orderloom import Shop
from orderloom.operators import channels, customers, joins, products, revenue
from orderloom.operators.pruning import MAX_RANGES, OrderLookup
from orderloom.operators.ranking import first_within
from orderloom.shop import PreparedShop
from orderloom.sources import storage
from orderloom.sources.month_table import MonthTable
from orderloom.sources.tables import load_shop
from tests.support import get_executed_plan, line, raw_rows, settings, make_shop


def get_final_plan(df) -> str:
    df.collect()
    return get_executed_plan(df).split("== Initial Plan ==")[0]


@pytest.fixture
def shop(spark, sample_data):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        yield load_shop(spark, str(sample_data / "sf0.001"))


def test_metric_prunes_columns_and_applies_group_limits_before_shuffles(shop):
    plan = get_final_plan(revenue.month_growth(shop))
    (read_schema,) = re.findall(r"ReadSchema: struct<(.*)>", plan)
    assert set(re.findall(r"(\w+):", read_schema)) == {
        "source_file",
        "row_id",
        "order_id",
        "product_name",
        "variant",
        "order_date",
        "order_status",
        "payment_status",
        "order_total",
    }
    assert len(re.findall(r"WindowGroupLimit .*Partial", plan)) == 2


def test_shared_aggregate_reuses_its_shuffle(shop):
    assert get_final_plan(customers.revenue_concentration(shop)).count("FileScan") == 1


def test_stored_table_scan_prunes_month_partitions(spark, tmp_path):
    table = MonthTable.of_lines(spark, str(tmp_path))
    table.replace(
        make_shop(spark, [line(1, "2026-01-01"), line(2, "2026-05-01")]).lines
    )
    plan = get_final_plan(products.top_products_mtd(Shop(table.read())))
    assert re.search(r"PartitionFilters: \[[^]]*>= 2026-05-01", plan)


def test_report_sections_prune_month_partitions(shop, tmp_path):
    prepared = PreparedShop(shop, str(tmp_path))
    sections = (
        channels.source_mix(prepared.focused_on(prepared.clock.this_month)),
        customers.new_customer_trend(prepared),
        customers.customer_trend(prepared),
        products.top_products_mtd(prepared),
        revenue.week_comparison(prepared),
    )
    for section_df in sections:
        scans = [
            scan
            for scan in re.findall("FileScan .*", get_final_plan(section_df))
            if "order_month" in scan
        ]
        assert scans and not any("PartitionFilters: []" in scan for scan in scans)


@pytest.mark.parametrize(
    "prefixes",
    [["#2026"], ["#2025", "#2026"], list("abcdefg")],
    ids=["one", "two", "scattered"],
)
def test_order_lookup_returns_all_lines_for_any_id_distribution(
    spark, tmp_path, prefixes
):
    ids = [f"{prefix}{number}" for prefix in prefixes for number in range(5)]
    raw_df = storage.store(
        raw_rows(
            spark, [line(None, None) | {"order_id": order_id} for order_id in ids * 2]
        ),
        str(tmp_path),
    )
    lookup_ids = [order_id for order_id in ids if order_id[-1] in "13"]
    lookup = OrderLookup(
        raw_df.filter(raw_df.order_id.isin(lookup_ids) & (raw_df.row_id <= len(ids)))
    )
    assert dict(
        lookup.pick(raw_df).groupBy("order_id").count().collect()
    ) == dict.fromkeys(lookup_ids, 2)
    assert ("GreaterThanOrEqual(order_id" in get_final_plan(lookup.pick(raw_df))) == (
        len(prefixes) <= MAX_RANGES
    )


@pytest.mark.parametrize(
    ("limit", "join"), [(3, "BroadcastHashJoin"), (2, "SortMergeJoin")]
)
def test_order_lookup_broadcasts_only_within_key_count_limit(
    spark, monkeypatch, limit, join
):
    monkeypatch.setattr(joins, "BROADCAST_KEYS", limit)
    raw_df = raw_rows(spark, [line(number, None) for number in range(9)])
    matched_df = OrderLookup(raw_df.filter("row_id IN (2, 4, 6)")).pick(raw_df)
    assert join in get_final_plan(matched_df) and matched_df.count() == 3


def test_skew_join_splits_hot_key_between_operations_on_the_same_key(spark):
    skew_settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        "spark.sql.shuffle.partitions": "32",
    }
    facts_df = spark.range(60_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "md5(string(id)) AS value"
    )
    with settings(spark, skew_settings):
        joined_df = joins.skew_join(facts_df, facts_df.groupBy("key").count(), "key")
        assert "skew=true" in get_final_plan(
            first_within(joined_df, ["key"], ["value"])
        )


@pytest.mark.parametrize(
    ("configured", "chosen"), [("hdfs:///shared", ["hdfs:///shared"]), (None, [])]
)
def test_cluster_never_falls_back_to_a_local_checkpoint_dir(configured, chosen):
    checkpoint_dirs = []
    context = SimpleNamespace(
        master="yarn",
        getCheckpointDir=lambda: None,
        setCheckpointDir=checkpoint_dirs.append,
    )
    cluster_session = SimpleNamespace(
        sparkContext=context, conf={storage.CHECKPOINT_SETTING: configured}
    )
    if configured:
        storage.shared_folder(cluster_session)
    else:
        with pytest.raises(RuntimeError, match=storage.CHECKPOINT_SETTING):
            storage.shared_folder(cluster_session)
    assert checkpoint_dirs == chosen
