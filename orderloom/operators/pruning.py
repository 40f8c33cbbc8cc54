"""Data skipping for order lookups in large tables.

Any row of an order can change it, whatever that row's date, so a date filter would be incorrect. However, order IDs
are prefixed with their issue date. The orders of a week or of a batch therefore fall into one narrow range per
year, which allows skipping on Parquet min/max statistics. The ranges are computed from the data, so they affect only
performance: every requested order falls in one, regardless of the ID format.

Small ID sets are also pushed down as an IN list. The Bloom filters of a month table then exclude nearly all row
groups, whether or not the IDs contain a date.

ID sets too large to broadcast use a bitmap of their hashes as a pre-filter. It drops most rows of other orders before
the shuffle.
"""

from functools import cached_property

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, pmod, substring, xxhash64

from orderloom.functions.text import any_of
from orderloom.operators.joins import can_broadcast, broadcast_if_small, semi_join
from orderloom.operators.row_sets import RowSet

YEAR_PREFIX_LENGTH = len("#yyyy")

# IDs that need more ranges than this are too scattered to benefit from range pruning; they are joined instead.
MAX_RANGES = 4

# Maximum IDs in a pushed-down IN list. Each has a 0.1% Bloom filter false positive rate, so longer lists skip little.
MAX_IN_LIST_SIZE = 250

# The bitmap's false positive rate is about 1 / SIEVE_BITS_PER_ID, and rises once it reaches its 16 MB limit.
SIEVE_BITS_PER_ID, MAX_SIEVE_BITS = 32, 2**27


class OrderLookup:
    """Filters other tables to the order IDs found in `rows`."""

    def __init__(self, rows: DataFrame, folder: str | None = None):
        self.ids = rows.select("order_id").filter("order_id IS NOT NULL")
        self._folder = folder

    @cached_property
    def _ranges(self) -> list[Row] | None:
        """The min ID, max ID and ID count per issue year, or None if there are more than `MAX_RANGES` ranges."""
        by_issue_year = self.ids.groupBy(substring("order_id", 1, YEAR_PREFIX_LENGTH))
        stats = (
            F.min("order_id").alias("lowest"),
            F.max("order_id").alias("highest"),
            count("*").alias("ids"),
        )
        ranges = by_issue_year.agg(*stats).take(MAX_RANGES + 1)
        return sorted(ranges) if len(ranges) <= MAX_RANGES else None

    @cached_property
    def occurrences(self) -> int:
        """The number of IDs including duplicates, an upper bound on the number of distinct orders."""
        return (
            self.ids.count()
            if self._ranges is None
            else sum(id_range.ids for id_range in self._ranges)
        )

    @cached_property
    def _named(self) -> list[str] | None:
        """The distinct IDs for the IN list, or None if `occurrences` exceeds `MAX_IN_LIST_SIZE`."""
        return (
            sorted({row.order_id for row in self.ids.collect()})
            if self.occurrences <= MAX_IN_LIST_SIZE
            else None
        )

    @cached_property
    def _sieve(self) -> RowSet:
        """The bitmap of ID hashes, stored in the scratch folder if there is one."""
        num_bits = min(SIEVE_BITS_PER_ID * self.occurrences, MAX_SIEVE_BITS)
        return RowSet(
            self.ids, pmod(xxhash64("order_id"), num_bits), folder=self._folder
        )

    def prune(self, rows: DataFrame) -> DataFrame:
        """Filter `rows` with the IN-list and range predicates that can be pushed down to the scan."""
        if self._named is not None:
            rows = rows.filter(col("order_id").isin(self._named))
        if self._ranges is None:
            return rows
        return rows.filter(
            any_of(
                col("order_id").between(id_range.lowest, id_range.highest)
                for id_range in self._ranges
            )
        )

    def sift(self, rows: DataFrame) -> DataFrame:
        """Prune `rows` before a join with these orders, adding the bitmap filter if the join needs a shuffle."""
        return (
            self.prune(rows)
            if can_broadcast(self.occurrences)
            else self._sieve.keep(self.prune(rows))
        )

    def cover(self, rows: DataFrame) -> DataFrame:
        """Filter `rows`, without shuffling them, to a superset of these orders that is the same for every table."""
        return self.pick(rows) if can_broadcast(self.occurrences) else self.sift(rows)

    def pick(self, rows: DataFrame) -> DataFrame:
        """Filter `rows` to exactly these orders, even if an outlier ID has widened a range."""
        return semi_join(
            self.sift(rows), broadcast_if_small(self.ids, self.occurrences), "order_id"
        )
