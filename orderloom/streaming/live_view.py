"""Incrementally maintained views that retract results superseded by later exports.

Spark's streaming aggregations do not support retractions and cannot be chained after an update, so each micro-batch
is applied through a weighted changelog. Every batch adds one part to each of three tables:

- `versions`: the batch's merged lines, projected to the columns that the view reads;
- `ledger`: the changelog for affected orders, with new contributions (weight 1) and retractions of outdated
  ones (weight -1);
- `result`: the result after applying those changes.

Writes are idempotent: a part depends only on its batch and on earlier parts, so a replay produces the same rows.

Compaction drops superseded line versions and ledger entries that cancel out, so the data read per batch scales with
the number of orders, regardless of how often they were exported. A run deletes the parts it wrote once no replay can
need them. On each compaction, it lists obsolete parts from previous runs in `removable.json`.
"""

import json
from abc import ABC, abstractmethod
from collections.abc import Callable
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from orderloom.operators.lines import (
    deduplicate_lines,
    merge_exports,
    order_headers,
    valid_lines,
)
from orderloom.operators.pruning import OrderLookup
from orderloom.rules import DEFAULT_RULES, Rules
from orderloom.schema import LINE_KEY, ORIGIN_COLUMNS, STATUS_COLUMNS
from orderloom.shop import CORE_COLUMNS
from orderloom.sources import storage
from orderloom.streaming import arrivals
from orderloom.streaming.batch_table import BatchTable, BatchRange

CombineFn = Callable[[DataFrame], DataFrame]


def _with_unit_weight(contributions_df: DataFrame) -> DataFrame:
    return contributions_df.selectExpr("*", "1L AS weight")


def _sort_by_order(df: DataFrame) -> DataFrame:
    """Sort partitions by order id so later batches can skip the Parquet pages of unaffected orders."""
    return df.sortWithinPartitions("order_id")


class IncrementalView(ABC):
    """A materialized view stored in `folder`. By default, it sums `amounts` and counts orders, grouped by `keys`.

    `columns` lists the line columns required in addition to the key, timestamp and status. Every `fan_in` parts are
    compacted into one; this value should not be changed for an existing view.
    """

    columns: ClassVar[tuple[str, ...]]
    keys: ClassVar[tuple[str, ...]]
    amounts: ClassVar[tuple[str, ...]] = ()

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        rules: Rules = DEFAULT_RULES,
        fan_in: int = 16,
    ):
        if fan_in < 2:
            raise ValueError("it takes at least two parts to fold")
        self.spark = spark
        self.folder = folder
        self.rules = rules
        self.fan_in = fan_in
        self.versions = BatchTable(spark, f"{folder}/versions")
        self.ledger = BatchTable(spark, f"{folder}/ledger")
        self.result = BatchTable(spark, f"{folder}/result")

    @abstractmethod
    def contributions(
        self, affected_versions_df: DataFrame, all_versions_df: DataFrame
    ) -> DataFrame:
        """Compute the affected orders' contributions to the result, as rows of order_id, `keys` and `amounts`.

        `affected_versions_df` holds every line version of those orders; `all_versions_df` covers all orders.
        """

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the result as of the last committed batch."""

    @property
    def raw_columns(self) -> tuple[str, ...]:
        """The export columns that the view reads. Spark cannot push column pruning through `foreachBatch`."""
        return (
            *ORIGIN_COLUMNS,
            *LINE_KEY,
            "order_date",
            *STATUS_COLUMNS,
            *self.columns,
        )

    def follow(self, raw_df: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start or resume updating the view from a stream of raw export rows."""
        return arrivals.start(
            raw_df.select(*self.raw_columns),
            self.absorb,
            f"{self.folder}/progress",
            interval,
        )

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        """Process one micro-batch of raw rows. Batch ids must be consecutive from 0."""
        for table, combine_fn in self.folded_tables().items():
            table.fold(batch_id, self.fan_in, combine_fn)
        lines_df = merge_exports(batch_df).selectExpr(
            *CORE_COLUMNS, "product_name", "variant", *self.columns
        )
        incoming_df = self.record(lines_df, batch_id)
        changes_df = self.ledger.write(batch_id, self._entries(incoming_df, batch_id))
        self.result.write(batch_id, self.apply(changes_df, batch_id))
        for table, retained in self._needed_parts(batch_id).items():
            table.drop_own_parts(retained)
        if batch_id and batch_id % self.fan_in == 0:
            report = "\n".join(
                json.dumps({"folder": path}) for path in self.removable()
            )
            storage.write_text(self.spark, f"{self.folder}/removable.json", report)

    def folded_tables(self) -> dict[BatchTable, CombineFn]:
        """Map each table that is read across all its parts to the function that compacts its rows."""
        return {
            self.versions: lambda versions_df: _sort_by_order(
                deduplicate_lines(versions_df)
            ),
            self.ledger: lambda changes_df: _sort_by_order(self._netted(changes_df)),
        }

    def removable(self) -> list[str]:
        """List the directories no longer needed for the result or a replay. Deleting them is up to the caller."""
        retained = self._needed_parts(self.result.last_finished())
        return sorted(
            path
            for table, parts in retained.items()
            for path in table.other_folders(parts)
        )

    def _needed_parts(self, batch_id: int) -> dict[BatchTable, list[BatchRange]]:
        latest_result_parts = {
            self.result: self.result.parts(batch_id, first=max(batch_id - 1, 0))
        }
        return latest_result_parts | {
            table: table.parts(batch_id) for table in self.folded_tables()
        }

    def record(self, lines_df: DataFrame, batch_id: int) -> DataFrame:
        """Write a batch's merged lines and read them back."""
        return self.versions.write(batch_id, lines_df)

    def _entries(self, incoming_df: DataFrame, batch_id: int) -> DataFrame:
        """Compute the delta between the affected orders' current contributions and their existing ledger entries.

        Identical entries cancel out, so unaffected orders net to zero and a superset of the affected orders is safe.
        """
        if batch_id == 0:
            return _with_unit_weight(self.contributions(incoming_df, incoming_df))
        versions_df = self.versions.through(batch_id, like=incoming_df)
        affected_orders = self.affected(incoming_df, batch_id)
        current_df = _with_unit_weight(
            self.contributions(affected_orders.cover(versions_df), versions_df)
        )
        previous_df = affected_orders.cover(
            self.ledger.through(batch_id - 1, like=current_df)
        )
        return self._netted(
            current_df.unionByName(
                previous_df.withColumn("weight", -previous_df.weight)
            )
        )

    def _netted(self, changes_df: DataFrame) -> DataFrame:
        grouped = changes_df.groupBy("order_id", *self.keys, *self.amounts)
        return grouped.agg(F.sum("weight").alias("weight")).filter("weight <> 0")

    def affected(self, incoming_df: DataFrame, batch_id: int) -> OrderLookup:
        """Return a lookup of the orders whose contributions the incoming lines may change."""
        return OrderLookup(incoming_df)

    def orders(self, versions_df: DataFrame) -> DataFrame:
        """Deduplicate line versions and build order headers from the valid sales lines."""
        return order_headers(valid_lines(deduplicate_lines(versions_df), self.rules))

    def apply(self, changes_df: DataFrame, batch_id: int) -> DataFrame:
        """Compute a batch's result part from its ledger entries. Groups with no remaining orders are dropped."""
        weighted_exprs = [
            f"CAST({name} * CAST(weight AS int) AS decimal(38,2)) AS {name}"
            for name in self.amounts
        ]
        df = changes_df.selectExpr(*self.keys, "weight AS orders", *weighted_exprs)
        if batch_id > 0:
            df = df.unionByName(self.result.of(batch_id - 1))
        agg_exprs = [F.sum(name).alias(name) for name in ("orders", *self.amounts)]
        return df.groupBy(*self.keys).agg(*agg_exprs).filter("orders > 0")

    def totals(self) -> DataFrame:
        """Read the latest committed result part."""
        return self.result.of(self.result.last_finished())
