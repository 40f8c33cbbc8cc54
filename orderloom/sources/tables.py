"""Readers for the shop's five input tables, each stored as `<name>.parquet` in a data directory."""

from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from orderloom.schema import ARCHIVE_SCHEMA, RAW_SCHEMA
from orderloom.shop import ExportShop
from orderloom.sources.plan_files import read_current_plan

_LISTING_SCHEMA = "file_name string, modified_at timestamp_ntz"


@dataclass(frozen=True)
class DataFolder:
    """Reads the input tables using their declared schemas."""

    spark: SparkSession
    path: str

    def _read(self, table_name: str, schema: StructType | str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(
            f"{self.path}/{table_name}.parquet"
        )

    def export_lines(self) -> DataFrame:
        """Read the raw text rows of all exports ingested so far."""
        return self._read("export_lines", RAW_SCHEMA)

    def export_files(self) -> DataFrame:
        """Read the listing of source files for `export_lines`."""
        return self._read("export_files", _LISTING_SCHEMA)

    def last_arrival(self) -> datetime | None:
        """Return the latest export's modification time, which serves as the current time for this dataset."""
        return self.export_files().selectExpr("max(modified_at)").first()[0]

    def inbox_files(self) -> DataFrame:
        """Read the export files awaiting ingestion, including their binary content."""
        return self._read("inbox_files", f"{_LISTING_SCHEMA}, content binary")

    def archived_lines(self) -> DataFrame:
        """Read the monthly archive written by previous runs."""
        return self._read("archived_lines", ARCHIVE_SCHEMA)

    def plan_files(self) -> DataFrame:
        """Read the current and previous sales plan files, including their JSON content."""
        return self._read("plan_files", f"{_LISTING_SCHEMA}, content string")


def load_shop(spark: SparkSession, data_dir: str) -> ExportShop:
    """Load the shop from a data directory, for metrics that do not need targets."""
    return ExportShop(DataFolder(spark, data_dir).export_lines())


def load_shop_with_plan(
    spark: SparkSession, data_dir: str, as_of: date | None = None
) -> ExportShop:
    """Load the shop and its current sales plan from a data directory."""
    data_folder = DataFolder(spark, data_dir)
    return ExportShop(
        data_folder.export_lines(),
        read_current_plan(data_folder.plan_files()),
        as_of=as_of,
    )
