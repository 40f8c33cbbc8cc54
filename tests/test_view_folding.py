"""Compacting the parts of streaming views bounds their state size without changing results."""

import json
from concurrent.futures import ThreadPoolExecutor
from datetime import date
from pathlib import Path

import pytest

from orderloom.streaming import views
from orderloom.streaming.batch_table import BatchTable
from tests.messy_shop import make_messy_shop
from tests.support import (
    assert_matches_definition,
    write_inbox_file,
    line,
    raw_rows,
    collect_sorted_rows,
    write_data_folder,
)
from tests.test_streaming import VIEWS


def get_batch_bounds(parts) -> list[tuple[int, int]]:
    return [(part.first, part.last) for part in parts]


def make_updated_order(spark, version: int):
    """Build an export of order 1 with a different total and customer for each version."""
    order = line(
        1,
        "2026-05-01",
        100 + version,
        customer_id=f"c{version}",
        source_file=f"{version}.csv",
    )
    return raw_rows(spark, [order])


def test_compaction_merges_parts_in_tiers(spark, tmp_path):
    table = BatchTable(spark, str(tmp_path))
    for batch_id in range(14):
        table.fold(batch_id, 3, lambda df: df)
        table.write(batch_id, spark.range(batch_id, batch_id + 1, numPartitions=1))
        table.drop_own_parts(table.parts(batch_id))
    assert get_batch_bounds(table.parts(13)) == [(0, 8), (9, 11), (12, 12), (13, 13)]
    assert collect_sorted_rows(table.through(13, like=spark.range(0))) == [
        (batch_id,) for batch_id in range(14)
    ]
    assert len(list(tmp_path.rglob("_SUCCESS"))) == 4


def test_interrupted_compaction_is_ignored_retried_and_listed_for_cleanup(
    spark, tmp_path
):
    interrupted_table = BatchTable(spark, str(tmp_path))
    table = BatchTable(spark, str(tmp_path))
    for batch_id in range(2):
        interrupted_table.write(
            batch_id, spark.range(batch_id, batch_id + 1, numPartitions=1)
        )
    interrupted_table.fold(2, 2, lambda df: df.limit(1))
    (incomplete_part,) = interrupted_table.parts(1)
    Path(incomplete_part.path, "_SUCCESS").unlink()
    assert get_batch_bounds(table.parts(1)) == [(0, 0), (1, 1)]
    table.fold(2, 2, lambda df: df)
    table.write(2, spark.range(0))
    table.drop_own_parts(table.parts(2))
    assert collect_sorted_rows(table.finished_parts()) == [(0, 1), (1, 1)]
    assert table.other_folders(table.parts(2)) == [
        f"{tmp_path}/batch=0",
        f"{tmp_path}/batch=1",
        incomplete_part.path,
    ]


def test_all_views_match_definitions_after_multilevel_compaction(spark, tmp_path):
    rows = make_messy_shop(date(2025, 3, 19), seed=4)["export_lines"]
    for batch_id in range(5):
        write_inbox_file(tmp_path / f"inbox-{batch_id}", "delivery", rows[batch_id::5])

    def compute_view(name: str):
        view = VIEWS[name](spark, str(tmp_path / name), fan_in=2)
        for batch_id in range(5):
            view.absorb(
                spark.read.parquet(str(tmp_path / f"inbox-{batch_id}")), batch_id
            )
        assert (
            get_batch_bounds(view.ledger.parts(4)) == [(0, 3), (4, 4)]
            and view.removable() == []
        )
        return view.read().toArrow()

    full_dataset = write_data_folder(tmp_path, export_lines=rows)
    with ThreadPoolExecutor(len(VIEWS)) as pool:
        for name, result in zip(VIEWS, pool.map(compute_view, VIEWS)):
            assert_matches_definition(result, full_dataset, name)


def test_compaction_drops_superseded_versions_and_deletes_only_current_run_parts(
    spark, tmp_path
):
    views.DailyRevenue(spark, str(tmp_path), fan_in=2).absorb(
        make_updated_order(spark, 0), 0
    )
    view = views.DailyRevenue(spark, str(tmp_path), fan_in=2)
    for batch_id in range(1, 5):
        view.absorb(make_updated_order(spark, batch_id), batch_id)
    assert collect_sorted_rows(view.versions.finished_parts(), "order_total") == [
        (103,),
        (104,),
    ]
    assert sorted(
        collect_sorted_rows(view.ledger.finished_parts(), "order_total", "weight")
    ) == [(103, -1), (103, 1), (104, 1)]

    removable_dirs = [
        json.loads(entry)["folder"]
        for entry in (tmp_path / "removable.json").read_text().splitlines()
    ]
    assert removable_dirs == [
        f"{tmp_path}/{name}/batch=0" for name in ("ledger", "result", "versions")
    ]
    for file in (
        file for folder in removable_dirs for file in Path(folder).glob("*.parquet")
    ):
        # Corrupt the removable files to verify that a replay does not read them.
        file.write_bytes(b"damaged")
    views.DailyRevenue(spark, str(tmp_path), fan_in=2).absorb(
        make_updated_order(spark, 4), 4
    )
    assert (
        collect_sorted_rows(view.read(), "orders", "rev") == [(1, 104)]
        and view.removable() == removable_dirs
    )


def test_retracted_customer_does_not_reappear_after_compaction(spark, tmp_path):
    view = views.CustomerHistory(spark, str(tmp_path), fan_in=3)
    for batch_id in range(7):
        view.absorb(make_updated_order(spark, batch_id), batch_id)
    assert get_batch_bounds(view.result.parts(6)) == [(0, 2), (3, 5), (6, 6)]
    assert collect_sorted_rows(view.read(), "customer_id", "rev") == [("c6", 106)]


def test_rejects_fan_in_of_one(spark, tmp_path):
    with pytest.raises(ValueError):
        views.DailyRevenue(spark, str(tmp_path), fan_in=1)
