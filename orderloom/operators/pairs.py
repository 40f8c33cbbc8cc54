"""Product co-occurrence in baskets, avoiding the quadratic pair explosion of bulk orders.

Input is one row per `order_id` and `product_name`. An ordinary basket has a bounded number of pairs, which are
enumerated directly. The largest baskets are not exploded: they are only probed for candidate pairs.
Identical baskets of either kind are deduplicated and weighted by `copies`.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    collect_list,
    count,
    desc,
    expr,
    lit,
    posexplode,
    sort_array,
    struct,
    xxhash64,
)

from orderloom.functions.nested import explode_records
from orderloom.operators.joins import skew_join, stack
from orderloom.operators.ranking import top_within
from orderloom.sources.storage import checkpoint

BASKET_COLUMNS = ["order_id", "copies", "is_bulk"]
PAIR_COLUMNS = ["product_a", "product_b"]
PAIR_DIRECTIONS = (PAIR_COLUMNS, PAIR_COLUMNS[::-1])

# Maximum number of products in an ordinary basket. Affects performance only, not results.
BULK_BASKET_THRESHOLD = 100

# Number of shards across which the products of one bulk basket are distributed.
BULK_SHARDS = 32


def set_digest(*columns: str) -> Column:
    """Return an aggregate that fingerprints a set by its size and a 128-bit hash, without collecting it."""
    hashes = [bit_xor(xxhash64(lit(seed), *columns)) for seed in range(2)]
    return struct(count("*").alias("size"), *hashes).alias("digest")


def _collect_product_lists(items: DataFrame, keys: list[str]) -> DataFrame:
    product_lists = items.groupBy(*keys).agg(
        sort_array(collect_list("product_name")).alias("products")
    )
    return product_lists.filter("size(products) > 1")


def _explode_pairs(product_lists: DataFrame, keys: list[str]) -> DataFrame:
    exploded = product_lists.select(
        "*", posexplode("products").alias("index", "product_a")
    )
    return exploded.selectExpr(
        *keys,
        "product_a",
        "explode(slice(products, index + 2, size(products))) AS product_b",
    )


def pairs_within(items: DataFrame, keys: list[str]) -> DataFrame:
    """Return all product pairs per group, each pair in name order. The caller must bound the group size."""
    return _explode_pairs(_collect_product_lists(items, keys), keys)


def sharded_pairs_within(items: DataFrame, keys: list[str]) -> DataFrame:
    """Like `pairs_within`, but use a sharded self-join to support groups of any size."""
    left = items.selectExpr(
        *keys,
        "product_name AS product_a",
        f"pmod(hash(product_name), {BULK_SHARDS}) AS shard",
    )
    right = items.selectExpr(
        *keys,
        "product_name AS product_b",
        f"explode(sequence(0, {BULK_SHARDS - 1})) AS shard",
    )
    return (
        left.join(right, [*keys, "shard"]).filter("product_a < product_b").drop("shard")
    )


@dataclass(frozen=True)
class Baskets:
    """Basket items split by basket size. `bulk` also has each basket's `size` and `copies`, and may be None."""

    ordinary: DataFrame
    bulk: DataFrame | None

    @classmethod
    def split(
        cls, items: DataFrame, bulk_threshold: int = BULK_BASKET_THRESHOLD
    ) -> "Baskets":
        """Split `items` into ordinary and bulk baskets. `items` must be cheap to rescan."""
        digests = items.groupBy("order_id").agg(set_digest("product_name"))
        bulk_orders = checkpoint(
            digests.filter(digests.digest["size"] > bulk_threshold)
        )
        if bulk_orders.isEmpty():
            return cls(items, None)
        deduped = bulk_orders.groupBy("digest").agg(
            F.min("order_id").alias("order_id"), count("*").alias("copies")
        )
        bulk = skew_join(
            items,
            deduped.selectExpr("order_id", "copies", "true AS is_bulk", "digest.size"),
            "order_id",
        )
        return cls(
            skew_join(items, bulk_orders, "order_id", "left_anti"), checkpoint(bulk)
        )

    def ordinary_pairs(self) -> DataFrame:
        """Return one row per distinct ordinary basket and product pair."""
        by_products = _collect_product_lists(self.ordinary, ["order_id"]).groupBy(
            "products"
        )
        deduped = by_products.agg(
            F.min("order_id").alias("order_id"), count("*").alias("copies")
        )
        return _explode_pairs(deduped.withColumn("is_bulk", lit(False)), BASKET_COLUMNS)

    def occurrences(self, min_baskets: int) -> DataFrame:
        """Return one row per basket and product pair. Pairs in fewer than `min_baskets` baskets may be incomplete.

        Uses prefix filtering: a frequent pair occurs in its smallest basket and at least `min_baskets - 1` larger
        ones. Each product can therefore defer that many of its largest baskets, and the pair is still generated
        at least once. The deferred baskets are then probed only for generated pairs.
        """
        if self.bulk is None:
            return self.ordinary_pairs()
        largest_first = [desc("size"), "order_id"]
        running_count = F.sum("copies").over(
            Window.partitionBy("product_name").orderBy(*largest_first)
        )
        largest = top_within(
            self.bulk, ["product_name"], largest_first, min_baskets - 1
        ).withColumn("so_far", running_count)
        deferred = checkpoint(largest.filter(largest.so_far < min_baskets))
        prefix_items = self.bulk.join(
            deferred, ["order_id", "product_name"], "left_anti"
        )
        generated = checkpoint(
            self.ordinary_pairs().unionByName(
                sharded_pairs_within(prefix_items, BASKET_COLUMNS)
            )
        )
        candidates = self._within_reach(count_pairs(generated), min_baskets)

        directed_pairs = explode_records(
            {"product_name": candidates[a], "partner": candidates[b]}
            for a, b in PAIR_DIRECTIONS
        )
        probes = skew_join(
            candidates.select(*PAIR_COLUMNS, directed_pairs), deferred, "product_name"
        )
        partners = self.bulk.selectExpr("order_id", "product_name AS partner")
        matched = probes.join(partners, ["order_id", "partner"], "left_semi")
        bulk_pairs = (
            df.select(*BASKET_COLUMNS, *PAIR_COLUMNS)
            for df in (generated.filter("is_bulk"), matched)
        )
        return generated.filter("NOT is_bulk").unionByName(stack(bulk_pairs).distinct())

    def _within_reach(self, pairs: DataFrame, min_baskets: int) -> DataFrame:
        """Keep the pairs whose count could reach `min_baskets` once bulk baskets are included."""
        bulk_counts = self.bulk.groupBy("product_name").agg(F.sum("copies"))
        for product_col in PAIR_COLUMNS:
            pairs = skew_join(
                pairs,
                bulk_counts.toDF(product_col, f"{product_col}_in_bulk"),
                product_col,
            )
        return pairs.filter(
            expr("together + least(product_a_in_bulk, product_b_in_bulk)")
            >= min_baskets
        )


def find_redundant_products(items: DataFrame, keep: int) -> DataFrame:
    """Return all but the first `keep` products, by name, of each group that occurs in exactly the same baskets.

    `twin` is the group's last retained name. Products in a group have the same co-occurrence count with every other
    product, so only the first names can win a tie. Bulk orders consist mostly of such products.
    """
    products = checkpoint(items.groupBy("product_name").agg(set_digest("order_id")))
    retained = top_within(products, ["digest"], ["product_name"], keep)
    last_retained = retained.filter(retained.ranking == keep).selectExpr(
        "digest", "product_name AS twin"
    )
    return checkpoint(
        skew_join(products, last_retained, "digest")
        .filter("product_name > twin")
        .drop("digest")
    )


def count_pairs(occurrences: DataFrame) -> DataFrame:
    """Count the baskets containing each pair, as `together`."""
    return occurrences.groupBy(*PAIR_COLUMNS).agg(F.sum("copies").alias("together"))
