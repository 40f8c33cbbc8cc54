"""Find record boundaries in a large CSV file without reading the whole file in a single task.

The file is split into byte ranges after line feeds. Each range starts either at a record boundary or inside a quoted
field, depending on the preceding ranges, so all ranges are scanned in parallel for both cases. A window resolves the
actual quote states from the resulting two flags per range, and the ranges are then realigned to record boundaries.
"""

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    count_if,
    expr,
    isnotnull,
    lag,
    last,
    lit,
    when,
)

from orderloom.operators.joins import broadcast_if_small
from orderloom.sources import decoders
from orderloom.sources.storage import checkpoint

RANGES_PER_TASK = 32

_RANGE_KEY = ["source_file", "part"]
_SCAN_RESULT_TYPE = pa.struct(
    {
        "open_if_outside": pa.bool_(),
        "open_if_inside": pa.bool_(),
        "record_end": pa.int32(),
    }
)


def _quote_states(ranges_df: DataFrame) -> DataFrame:
    """Resolve each range's quote state to find records that span ranges and files with an unclosed quote.

    The first `carried` bytes of a range (all of them if null) continue a record that started in range `carried_to`.
    `left_open` is true if the file ends inside a quoted field. Each range sets, preserves or toggles the quote state,
    so the current state is the last one set, combined with the parity of the toggles since.
    """

    @arrow_udf(
        "struct<open_if_outside boolean, open_if_inside boolean, record_end int>"
    )
    def scan(contents: pa.Array) -> pa.Array:
        return pa.array(
            [decoders.scan_range(content.as_py()) for content in contents],
            _SCAN_RESULT_TYPE,
        )

    ordered_window = Window.partitionBy("source_file").orderBy("part")
    preceding_window = ordered_window.rowsBetween(Window.unboundedPreceding, -1)
    file_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    base_state = expr(
        "if(open_if_outside = open_if_inside, open_if_inside <> flipped, NULL)"
    )
    return (
        ranges_df.select(*_RANGE_KEY, scan("piece").alias("scan"))
        .select(*_RANGE_KEY, "scan.*")
        .withColumn(
            "flipped",
            count_if(expr("open_if_outside AND NOT open_if_inside")).over(
                ordered_window
            )
            % 2
            == 1,
        )
        .withColumn(
            "is_open",
            coalesce(last(base_state, True).over(ordered_window), lit(False))
            != col("flipped"),
        )
        .withColumn(
            "carried",
            when(lag("is_open").over(ordered_window), col("record_end")).otherwise(0),
        )
        .select(
            *_RANGE_KEY,
            "carried",
            F.max(when(isnotnull("carried"), col("part")))
            .over(preceding_window)
            .alias("carried_to"),
            last("is_open").over(file_window).alias("left_open"),
        )
    )


def split_at_record_boundaries(
    ranges_df: DataFrame, num_ranges: int
) -> tuple[DataFrame, DataFrame]:
    """Realign materialised byte ranges, returning chunks of complete records and the files with an unclosed quote.

    Ranges and chunks both have `source_file`, a `part` that increases through the file, and the bytes in `piece`.
    A file with an unclosed quote produces no chunks, so a stray quote never sends the rest of the file to one task.
    """
    num_partitions = max(
        ranges_df.sparkSession.sparkContext.defaultParallelism,
        num_ranges // RANGES_PER_TASK,
    )
    states_df = checkpoint(
        _quote_states(ranges_df.repartition(num_partitions, *_RANGE_KEY))
    )
    fragments_df = ranges_df.join(
        broadcast_if_small(states_df.filter("NOT left_open"), num_ranges), _RANGE_KEY
    ).selectExpr(
        "source_file",
        "part AS place",
        """inline(array(struct(carried_to AS part, coalesce(substr(piece, 1, carried), piece) AS half),
                        struct(part, substr(piece, carried + 1) AS half)))""",
    )
    grouped_fragments = (
        fragments_df.filter("length(half) > 0")
        .repartition(num_partitions, *_RANGE_KEY)
        .groupBy(*_RANGE_KEY)
    )
    return (
        grouped_fragments.agg(
            expr("listagg(half) WITHIN GROUP (ORDER BY place) AS piece")
        ),
        states_df.filter("left_open AND carried_to IS NULL").select("source_file"),
    )
