"""Read and write reports as JSON documents with one named section per metric.

Every document has the same structure regardless of size: run metadata in `about`, section schemas in `schemas`, and
rows in `sections`. Each row is written on its own line and tagged with its section name, so sections that scale with
the shop's data can be streamed to the file and read back by Spark without being held in memory.
"""

import json
import uuid
from collections.abc import Callable, Collection, Iterator, Mapping
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import (
    array,
    concat,
    explode,
    expr,
    from_json,
    inline,
    lit,
    struct,
    to_json,
)

from orderloom.functions.nested import typed_literal
from orderloom.session import run_concurrently
from orderloom.sources import storage

# Rows are sorted by these columns first, if present, then by all remaining columns.
LEADING_COLUMNS = (
    "order_month",
    "period",
    "ranked_by",
    "band",
    "topic",
    "shortlist",
    "ranking",
)


def _sort_keys(df: DataFrame) -> list[str]:
    return list(
        dict.fromkeys(
            column for column in (*LEADING_COLUMNS, *df.columns) if column in df.columns
        )
    )


def _to_json_line(section: str) -> Column:
    """Serialize a row as a JSON line with a leading comma, which is later stripped from a section's first row."""
    row = to_json(
        struct(lit(section).alias("section"), "*"), {"ignoreNullFields": "false"}
    )
    return concat(lit(","), row)


def _nulls_first_key(row: Row) -> list[tuple]:
    return [(value is not None, value) for value in row]


def _parse_json_lines(lines_df: DataFrame, section: str, schema: str) -> DataFrame:
    row = expr("trim(LEADING ',' FROM value)")
    section_df = lines_df.filter(
        row.startswith(f'{{"section":{json.dumps(section, ensure_ascii=False)},')
    )
    return section_df.select(inline(array(from_json(row, schema))))


@dataclass(frozen=True)
class Document:
    """A published report, with run metadata in `about` and section schemas in `schemas`."""

    spark: SparkSession
    path: str
    about: dict
    schemas: dict[str, str]

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Document":
        """Load a published document's metadata, reading only its first line."""
        if not storage.exists(spark, path):
            raise FileNotFoundError(f"{path} has not been published")
        header = json.loads(spark.read.text(path).first().value + "}}")
        return cls(spark, path, header["about"], header["schemas"])

    def table(self, name: str) -> DataFrame:
        """Return a section as a DataFrame with its stored schema."""
        return _parse_json_lines(
            self.spark.read.text(self.path), name, self.schemas[name]
        )


@dataclass
class ReportDraft:
    """Builder for a report. Sections depend only on the input data, and each is computed once.

    Sections listed in `growing` are staged as files in the `scratch` folder. All others are collected to the driver,
    so their size must be bounded by definition (e.g. a top ten, or one row per day of a month).
    """

    spark: SparkSession
    scratch: str
    about: dict
    growing: Collection[str] = ()
    schemas: dict[str, str] = field(default_factory=dict, init=False)
    _lines: dict[str, list[str]] = field(default_factory=dict, init=False)
    _folders: dict[str, str] = field(default_factory=dict, init=False)

    def add(self, metrics: Mapping[str, Callable[[], DataFrame]]) -> None:
        """Compute the metrics concurrently and add each as a section."""
        schemas = run_concurrently(
            self.spark, *(partial(self._compute, *entry) for entry in metrics.items())
        )
        self.schemas.update(zip(metrics, schemas))

    def _compute(self, name: str, metric: Callable[[], DataFrame]) -> str:
        df = metric()
        if name in self.growing:
            self._folders[name] = f"{self.scratch}/section-{uuid.uuid4().hex}"
            storage.checkpoint(df).orderBy(*_sort_keys(df)).select(
                _to_json_line(name)
            ).write.text(self._folders[name])
        else:
            keyed_rows = df.select(*_sort_keys(df), _to_json_line(name)).collect()
            self._lines[name] = [
                row[-1] for row in sorted(keyed_rows, key=_nulls_first_key)
            ]
        return ", ".join(map(" ".join, df.dtypes))

    def table(self, name: str) -> DataFrame:
        """Return a previously added section as a DataFrame, for use by dependent sections."""
        if name in self.growing:
            lines_df = self.spark.read.text(self._folders[name])
        else:
            line_col = explode(typed_literal(self._lines[name], "array<string>")).alias(
                "value"
            )
            lines_df = self.spark.range(1, numPartitions=1).select(line_col)
        return _parse_json_lines(lines_df, name, self.schemas[name])

    def publish(self, path: str) -> Document:
        """Write the document, atomically replacing any existing one."""
        storage.concat_to_file(self.spark, path, self._pieces())
        return Document(self.spark, path, self.about, self.schemas)

    def _pieces(self) -> Iterator[str | storage.FileTail]:
        header = {"about": self.about, "schemas": self.schemas, "sections": {}}
        yield json.dumps(header, ensure_ascii=False).removesuffix("}}")
        for index, name in enumerate(self.schemas):
            yield f"{',' if index else ''}\n{json.dumps(name)}: [\n"
            if name in self.growing:
                part_files = storage.list_data_files(self.spark, self._folders[name])
                yield from (
                    storage.FileTail(file, skip=int(file == part_files[0]))
                    for file in part_files
                )
            else:
                yield "".join(f"{line}\n" for line in self._lines[name]).removeprefix(
                    ","
                )
            yield "]"
        yield "\n}}\n"
