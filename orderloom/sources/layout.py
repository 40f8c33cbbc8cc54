"""File layout for month-partitioned tables, optimized for order lookups and aggregations.

Every file is sorted by the table's key and has Bloom filters on it, so a lookup skips row groups that do not contain
the requested orders, even if order ids are uncorrelated with date. A table may also be bucketed by the key. All lines
of an order then share a bucket number across months, and Spark groups and ranks them by order without a shuffle.
"""

import hashlib
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pmod
from pyspark.sql.types import StructType

from orderloom.sources.storage import (
    WIDE_CODEC,
    prepare_partitioned_write,
    qualify_path,
    small_splits,
)

# Lookups read whole row groups, so use a quarter of Parquet's default row group size.
ROW_GROUP_BYTES = 32 * 2**20

# Each Bloom filter uses the smallest candidate size (halving from 1 MB) that meets this rate for its row group.
BLOOM_FILTER_SIZES = 10
FALSE_POSITIVE_RATE = 0.001

# With at least this many columns, it is worth checking how months are distributed before shuffling.
WIDE_COLUMNS = 24


@dataclass(frozen=True)
class TableLayout:
    """Physical layout of a table keyed by its first column. Each bucket is read by one task, regardless of size."""

    schema: StructType
    buckets: int | None = None

    @property
    def key(self) -> str:
        return self.schema.names[0]

    def dealt(self, rows: DataFrame) -> DataFrame:
        """Rebalance `rows` to produce one file per month and bucket, or several if one would be too large.

        For wide, unbucketed tables, skip the shuffle if the rows are already clustered by month.
        """
        rows = rows.selectExpr(*self.schema.names)
        if not self.buckets and len(self.schema) >= WIDE_COLUMNS:
            return prepare_partitioned_write(rows, "order_month")
        if not self.buckets:
            return rows.hint("rebalance", "order_month")
        bucketed_df = rows.withColumn("bucket", pmod(F.hash(self.key), self.buckets))
        return bucketed_df.hint("rebalance", "order_month", "bucket").drop("bucket")

    def writer(self, partitioned_df: DataFrame) -> DataFrameWriter:
        """Return a writer configured for sorted Parquet files with Bloom filters."""
        key = self.key
        if self.buckets:
            writer = partitioned_df.write.bucketBy(self.buckets, key).sortBy(key)
        else:
            writer = partitioned_df.sortWithinPartitions("order_month", key).write
        options = {
            "compression": WIDE_CODEC,
            "parquet.block.size": ROW_GROUP_BYTES,
            "parquet.bloom.filter.adaptive.enabled": True,
            f"parquet.bloom.filter.enabled#{key}": True,
            f"parquet.bloom.filter.fpp#{key}": FALSE_POSITIVE_RATE,
            f"parquet.bloom.filter.candidates.number#{key}": BLOOM_FILTER_SIZES,
            f"parquet.enable.dictionary#{key}": False,
        }
        return writer.format("parquet").partitionBy("order_month").options(**options)

    def write(self, rows: DataFrame, path: str) -> None:
        """Write `rows` to a new directory. Bucketed writes require a catalog table, which is dropped afterwards."""
        if not self.buckets:
            with small_splits(rows.sparkSession):
                self.writer(self.dealt(rows)).save(path)
            return
        staging_table = f"orderloom_staged_{uuid.uuid4().hex}"
        self.writer(self.dealt(rows)).option(
            "path", qualify_path(rows.sparkSession, path)
        ).saveAsTable(staging_table)
        rows.sparkSession.sql(f"DROP TABLE {staging_table}")

    def read(self, spark: SparkSession, path: str) -> DataFrame:
        """Read the table at `path`. If bucketed, register it as an external table in the session catalog."""
        if not self.buckets:
            return spark.read.schema(self.schema).parquet(path)
        location = qualify_path(spark, path)
        table_name = f"orderloom_{hashlib.sha256(location.encode()).hexdigest()[:24]}_{self.buckets}"
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {table_name} ({self.schema.toDDL()}) USING parquet PARTITIONED BY (order_month)"
            f" CLUSTERED BY ({self.key}) SORTED BY ({self.key}) INTO {self.buckets:d} BUCKETS LOCATION :location",
            {"location": location},
        )
        spark.sql(f"REPAIR TABLE {table_name} SYNC PARTITIONS")
        return spark.table(table_name)
