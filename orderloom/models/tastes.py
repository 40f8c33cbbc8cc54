"""Cluster customers by product preference with a multinomial mixture, fitted by expectation maximisation (EM).

The model is a table with one row per product, so it scales with the catalogue. Each iteration aggregates purchases
by customer and then by product. Purchases are partitioned into per-customer buckets (`basket`) once and popular
products are broadcast, so an iteration shuffles little beyond its per-product sums. Partial aggregation keeps the
purchases of a product, or of a customer with several buckets, from being collected in a single task.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    lit,
)

from orderloom.operators.joins import (
    can_broadcast,
    broadcast_if_small,
    hint_shuffle_join,
    skew_join,
)
from orderloom.sources.storage import checkpoint, scratch_folder, store

# Target number of purchases per customer bucket and per Spark task.
BASKET_PURCHASES = 10_000
TASK_PURCHASES = 2_000_000


def _popularity_threshold(products: DataFrame) -> int:
    """Return the `buyers` count above which `products` are few enough to broadcast."""
    running_total = 0
    for buyers, count in sorted(
        products.groupBy("buyers").count().collect(), reverse=True
    ):
        running_total += count
        if not can_broadcast(running_total):
            return buyers
    return 0


def _partition_by_basket(
    purchases: DataFrame, popular: DataFrame, num_partitions: int
) -> DataFrame:
    """Repartition `purchases` by customer and `basket`, a salt that splits up customers with many purchases.

    `loose` flags rows that cannot be aggregated locally: the customer is split or the product is not broadcast.
    """
    sizes = (
        purchases.groupBy("customer_id").count().filter(col("count") > BASKET_PURCHASES)
    )
    bucket_counts = sizes.selectExpr(
        "customer_id", f"ceil(count / {BASKET_PURCHASES}) AS baskets"
    )
    popular_lookup = broadcast(popular.selectExpr("product_name", "true AS is_popular"))
    flagged = skew_join(purchases, bucket_counts, "customer_id", "left").join(
        popular_lookup, "product_name", "left"
    )
    return flagged.selectExpr(
        "customer_id",
        "product_name",
        "coalesce(baskets, 1) AS baskets",
        "pmod(xxhash64(product_name), coalesce(baskets, 1)) AS basket",
        "baskets IS NOT NULL OR is_popular IS NULL AS loose",
    ).repartition(num_partitions, "customer_id", "basket")


@dataclass(frozen=True)
class TasteModel:
    """Hyperparameters for fitting the mixture model.

    `popular_share` blends overall popularity into each cluster, so that no product has zero probability. A
    customer's weight is capped at `full_weight_purchases` purchases, so that a reseller cannot dominate a cluster.
    """

    groups: int = 12
    passes: int = 8
    seed: int = 1
    popular_share: float = 0.1
    full_weight_purchases: int = 10

    def _each(self, template: str) -> list[str]:
        return [template.format(group=group) for group in range(self.groups)]

    def _fits(
        self,
        partitioned: DataFrame,
        num_partitions: int,
        log_probs: DataFrame,
        popular: DataFrame,
    ) -> DataFrame:
        """Return each bucket's `products`, its customer's `owned` count and their log-likelihood by cluster (`fit`)."""
        log_likelihood = array(*map(expr, self._each("zeroifnull(sum(taste_{group}))")))
        bucket_keys = ["customer_id", "basket"]
        shuffled_sums = (
            skew_join(partitioned.filter("loose"), log_probs, "product_name")
            .groupBy("customer_id", "baskets")
            .agg(F.count("*").alias("loose_owned"), log_likelihood.alias("loose_fit"))
            .selectExpr(
                "customer_id",
                "explode(sequence(0L, baskets - 1)) AS basket",
                "loose_owned",
                "loose_fit",
            )
            .repartition(num_partitions, *bucket_keys)
        )
        popular_lookup = broadcast(popular.withColumnRenamed("product_name", "at_hand"))
        local_sums = (
            partitioned.join(
                popular_lookup, expr("product_name = at_hand AND NOT loose"), "left"
            )
            .groupBy(*bucket_keys)
            .agg(
                collect_list("product_name").alias("products"),
                F.count("at_hand").alias("owned"),
                log_likelihood.alias("fit"),
            )
        )
        return local_sums.join(
            hint_shuffle_join(shuffled_sums), bucket_keys, "left"
        ).selectExpr(
            *bucket_keys,
            "products",
            "owned + zeroifnull(loose_owned) AS owned",
            f"array({', '.join(self._each('fit[{group}] + zeroifnull(loose_fit[{group}])'))}) AS fit",
        )

    def _shares(self, log_likelihoods: DataFrame) -> DataFrame:
        """Compute the weighted cluster responsibilities for each purchase (E-step)."""
        odds = log_likelihoods.selectExpr(
            "*", *self._each("exp(fit[{group}] - array_max(fit)) AS odds_{group}")
        )
        weight = f"least(1, {self.full_weight_purchases} / owned) / ({' + '.join(self._each('odds_{group}'))})"
        weighted = odds.withColumn("weight", expr(weight))
        responsibilities = weighted.selectExpr(
            "products", *self._each("odds_{group} * weight AS share_{group}")
        )
        return responsibilities.withColumn("product_name", explode("products"))

    def _tastes(self, expected_counts: DataFrame) -> DataFrame:
        """Compute each product's log probability per cluster from its expected purchase counts (M-step)."""
        columns = self._each("bought_{group}")
        totals = expected_counts.agg(
            *[coalesce(F.sum(name), lit(1.0)) for name in columns]
        ).first()
        popularity_term = (
            f"({' + '.join(columns)}) * {self.popular_share / sum(totals)!r}D"
        )
        cluster_terms = (
            f"{name} * {(1 - self.popular_share) / total!r}D"
            for name, total in zip(columns, totals)
        )
        log_probs = (
            f"ln({term} + popular) AS taste_{group}"
            for group, term in enumerate(cluster_terms)
        )
        return expected_counts.withColumn("popular", expr(popularity_term)).selectExpr(
            "product_name", "buyers", *log_probs
        )

    def group_customers(self, purchases: DataFrame) -> DataFrame:
        """Fit the model and return each customer's cluster (`taste`) and product count (`owned`).

        `purchases` (customer_id, product_name) should already be materialised.
        """
        spark = purchases.sparkSession
        buyers = F.count("*").alias("buyers")
        random_init = f"(pmod(xxhash64(product_name, {self.seed:d}, {{group}}), 1000000) + 1) / 1e6"
        count_aggs = [
            expr(sql)
            for sql in self._each("sum(share_{group}) + 1e-6 AS bought_{group}")
        ]
        with scratch_folder(spark) as folder:
            products = store(purchases.groupBy("product_name").agg(buyers), folder)
            num_products, num_purchases = products.selectExpr(
                "count(*)", "zeroifnull(sum(buyers))"
            ).first()
            is_popular = col("buyers") > _popularity_threshold(products)
            num_partitions = max(
                spark.sparkContext.defaultParallelism, num_purchases // TASK_PURCHASES
            )
            log_probs = products.selectExpr(
                "*", *self._each(f"3 * ln({random_init}) AS taste_{{group}}")
            )
            partitioned = _partition_by_basket(
                purchases, products.filter(is_popular), num_partitions
            ).persist()

            def compute_log_likelihoods(log_probs: DataFrame) -> DataFrame:
                return self._fits(
                    partitioned,
                    num_partitions,
                    broadcast_if_small(log_probs, num_products),
                    log_probs.filter(is_popular),
                )

            try:
                # Spark only knows the partitioning of a cached DataFrame once it is materialised.
                partitioned.count()
                for _ in range(self.passes):
                    expected_counts = (
                        self._shares(compute_log_likelihoods(log_probs))
                        .groupBy("product_name")
                        .agg(buyers, *count_aggs)
                    )
                    log_probs = self._tastes(store(expected_counts, folder))
                best_cluster = "array_position(fit, array_max(fit)) - 1 AS taste"
                return checkpoint(
                    compute_log_likelihoods(log_probs)
                    .selectExpr("customer_id", "owned", best_cluster)
                    .filter("owned > 0")
                    .distinct()
                )
            finally:
                partitioned.unpersist()
