"""Find the product pairs that co-occur in the most bulk baskets, using one basket bitmap per product.

A pair's co-occurrence count is the size of its bitmap intersection, which cannot exceed either product's basket count.
Once some pairs establish a lower bound, products with fewer baskets are pruned without generating their pairs.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_or, col, desc, expr, pmod

from orderloom.operators.joins import skew_join
from orderloom.operators.pairs import BULK_SHARDS, PAIR_COLUMNS, set_digest
from orderloom.operators.ranking import rank_all, top_n, top_within
from orderloom.sources.storage import checkpoint

# Number of best-selling products whose pairs seed the pruning threshold. Affects performance only, not results.
LEADERS = 32

_SHARED_COUNT_SQL = "word.copies * bit_count(bits_a & bits_b)"


@dataclass(frozen=True)
class Bitmaps:
    """Bitmaps stored as (product_name, word, bits) rows of 64 baskets each, so no task has to hold a whole bitmap.

    Empty words are omitted. All baskets in a word have the same multiplicity, `word.copies`.
    """

    words: DataFrame

    @classmethod
    def of(cls, bulk_items: DataFrame) -> "Bitmaps":
        """Build bitmaps from deduplicated baskets (order_id, copies, product_name)."""
        bit_positions = rank_all(
            bulk_items.select("copies", "order_id").distinct(), ["copies", "order_id"]
        ).selectExpr(
            "order_id",
            "struct(copies, ranking DIV 64 AS number) AS word",
            "shiftleft(1L, int(ranking % 64)) AS bit",
        )
        indexed_items = skew_join(
            bulk_items.select("order_id", "product_name"), bit_positions, "order_id"
        )
        return cls(
            checkpoint(
                indexed_items.groupBy("product_name", "word").agg(
                    bit_or("bit").alias("bits")
                )
            )
        )

    def _side(self, side: str, products: DataFrame | None = None) -> DataFrame:
        words = (
            self.words
            if products is None
            else skew_join(self.words, products, "product_name", "left_semi")
        )
        return words.selectExpr(
            f"product_name AS product_{side}", "word", f"bits AS bits_{side}"
        )

    def added_to(self, pair_counts: DataFrame) -> DataFrame:
        """Add each pair's bulk basket co-occurrences to its `together` count in `pair_counts`."""
        joined = skew_join(pair_counts, self._side("a"), "product_a").join(
            self._side("b"), ["product_b", "word"]
        )
        counts = joined.selectExpr(
            *PAIR_COLUMNS, f"{_SHARED_COUNT_SQL} AS together"
        ).unionByName(pair_counts)
        return counts.groupBy(*PAIR_COLUMNS).agg(F.sum("together").alias("together"))

    def contenders(self, count: int) -> DataFrame:
        """Return candidate products with their `baskets` count.

        Among products with identical bitmaps, only the first `count` + 1 by name can appear in the top pairs.
        """
        basket_count = expr("sum(word.copies * bit_count(bits)) AS baskets")
        products = self.words.groupBy("product_name").agg(
            basket_count, set_digest("word", "bits")
        )
        return top_within(products, ["digest"], ["product_name"], count + 1).select(
            "product_name", "baskets"
        )

    def intersections(self, firsts: DataFrame, seconds: DataFrame) -> DataFrame:
        """Count shared baskets for pairs from `firsts` and `seconds` with product_a < product_b, omitting zeros."""
        left = self._side("a", firsts).withColumn(
            "shard", pmod(F.hash("product_a"), BULK_SHARDS)
        )
        right = self._side("b", seconds).selectExpr(
            "*", f"explode(sequence(0, {BULK_SHARDS - 1})) AS shard"
        )
        joined = left.join(right, ["word", "shard"]).filter(
            "product_a < product_b AND bits_a & bits_b <> 0"
        )
        return joined.groupBy(*PAIR_COLUMNS).agg(
            expr(f"sum({_SHARED_COUNT_SQL}) AS together")
        )

    def best_pairs(self, pair_counts: DataFrame, count: int) -> DataFrame:
        """Return the top `count` pairs overall, given the `pair_counts` from non-bulk baskets.

        Any other pair occurs only in bulk baskets. It must beat the current last-ranked pair, or tie and sort earlier.
        """

        def merge_top_pairs(top_pairs: DataFrame, new_pairs: DataFrame) -> DataFrame:
            combined = (
                top_pairs.drop("ranking")
                .unionByName(new_pairs)
                .groupBy(*PAIR_COLUMNS)
                .agg(F.max("together").alias("together"))
            )
            return top_n(combined, "together", PAIR_COLUMNS, count)

        def get_cutoff(top_pairs: DataFrame) -> Row:
            return top_pairs.filter(top_pairs.ranking == count).first() or Row(
                product_a="", together=0
            )

        top_pairs = checkpoint(
            top_n(self.added_to(pair_counts), "together", PAIR_COLUMNS, count)
        )
        products = checkpoint(
            self.contenders(count).filter(
                col("baskets") >= get_cutoff(top_pairs).together
            )
        )
        if products.isEmpty():
            return top_pairs
        top_products = products.orderBy(desc("baskets"), "product_name").limit(
            max(LEADERS, count + 1)
        )
        top_pairs = checkpoint(
            merge_top_pairs(top_pairs, self.intersections(top_products, top_products))
        )
        cutoff = get_cutoff(top_pairs)
        seconds = products.filter(products.baskets >= cutoff.together)
        firsts = seconds.filter(
            (seconds.baskets > cutoff.together)
            | (seconds.product_name <= cutoff.product_a)
        )
        return merge_top_pairs(top_pairs, self.intersections(firsts, seconds))
