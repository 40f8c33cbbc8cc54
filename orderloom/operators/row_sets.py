"""Bitmap row filters that select rows by a few narrow columns without shuffling the wide ones.

A shuffled export line is several times its Parquet size, and every sort may spill as much again. A step that only
filters rows therefore evaluates their keys, records the result as one bit per row, and applies it to a second scan.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, get, getbit, shiftright, zeroifnull

from orderloom.sources.storage import checkpoint, store

# Maximum number of blocks to broadcast (about 60 MB for 400 million rows). A block is 64 words of 64 bits.
BROADCAST_BLOCKS = 100_000


class RowSet:
    """A bitmap of `rows`, indexed by `position` within each group of `keys`, such as a row's position in its file.

    The bitmap is materialized eagerly, to `folder` if given or else to a checkpoint. `size` is the input row count.
    """

    def __init__(
        self,
        rows: DataFrame,
        position: Column | str,
        keys: Sequence[str] = (),
        folder: str | None = None,
    ):
        self._number = zeroifnull(position).cast("long")
        self._within = list(keys)
        positions = rows.select(*keys, self._number.alias("number"))
        words = positions.groupBy(*keys, shiftright("number", 6).alias("word")).agg(
            expr("bit_or(shiftleft(1L, int(number & 63))) AS bits"),
            count("*").alias("size"),
        )
        blocks = words.groupBy(*keys, shiftright("word", 6).alias("block")).agg(
            expr("map_from_entries(collect_list(struct(word & 63, bits))) AS words"),
            F.sum("size").alias("size"),
        )
        self._blocks = store(blocks, folder) if folder else checkpoint(blocks)
        block_count, self.size = self._blocks.selectExpr(
            "count(*)", "zeroifnull(sum(size))"
        ).first()
        self.is_compact = block_count <= BROADCAST_BLOCKS

    def keep(self, rows: DataFrame) -> DataFrame:
        """Return the `rows` whose position is in the set. They are shuffled only if it is too large to broadcast."""
        return self._having(rows, 1)

    def drop(self, rows: DataFrame) -> DataFrame:
        """Return the `rows` whose position is not in the set."""
        return self._having(rows, 0) if self.size else rows

    def _having(self, rows: DataFrame, bit: int) -> DataFrame:
        blocks = self._blocks.selectExpr(
            *[f"{name} AS set_{name}" for name in (*self._within, "block")],
            "transform(sequence(0L, 63L), word -> zeroifnull(try_element_at(words, word))) AS set_words",
        )
        join_conditions = [
            col(name).eqNullSafe(col(f"set_{name}")) for name in self._within
        ]
        join_conditions.append(shiftright(self._number, 12) == col("set_block"))
        joined = rows.join(
            blocks.hint("broadcast" if self.is_compact else "shuffle_hash"),
            join_conditions,
            "left",
        )
        word = zeroifnull(
            get("set_words", shiftright(self._number, 6).bitwiseAND(63).cast("int"))
        )
        return joined.filter(
            getbit(word, self._number.bitwiseAND(63).cast("int")) == bit
        ).select(*rows.columns)


def filter_by_position(
    rows: DataFrame, selected: DataFrame, folder: str | None = None
) -> DataFrame:
    """Filter export `rows` to those in `selected`, matching on `source_file` and `row_id`.

    Only those two columns of `selected` are evaluated. Falls back to `selected` itself if they do not uniquely
    identify its rows, or if the bitmap is too large to broadcast.
    """
    bitmap = RowSet(selected, "row_id", ["source_file"], folder)
    filtered = bitmap.keep(rows)
    return (
        filtered
        if bitmap.is_compact and filtered.count() == bitmap.size
        else selected.select(*rows.columns)
    )
