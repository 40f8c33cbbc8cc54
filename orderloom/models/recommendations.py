"""Personalised cross-sell recommendations: products popular in a customer's cluster that they have not bought yet."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    collect_list,
    count_if,
    desc,
    explode,
    least,
    lit,
    posexplode,
    sequence,
)

from orderloom.models.tastes import TasteModel
from orderloom.operators.joins import (
    broadcast_if_small,
    semi_join,
    hint_shuffle_join,
    skew_join,
)
from orderloom.operators.lines import exclude_guests, merchandise_lines
from orderloom.operators.ranking import rank_all, top_within
from orderloom.shop import Shop
from orderloom.sources.storage import checkpoint

# A customer's candidate positions are distributed across tasks in chunks of this size.
STRETCH = 256


def _rank_products_by_taste(
    purchases: DataFrame, customers: DataFrame, model: TasteModel
) -> DataFrame:
    """Rank all products by descending score within each taste cluster, numbering `place` globally across clusters.

    The score is the fraction of the cluster that bought the product, smoothed towards its overall popularity.
    """
    cluster_counts = [count_if(col("taste") == taste) for taste in range(model.groups)]
    cluster_sizes = [max(1, size) for size in customers.agg(*cluster_counts).first()]
    cluster_weight = 1 - model.popular_share
    popularity_term = model.popular_share * F.count("*") / sum(cluster_sizes)
    scores = array(
        *[
            cluster_weight * buyers / size + popularity_term
            for buyers, size in zip(cluster_counts, cluster_sizes)
        ]
    )
    with_taste = skew_join(purchases, hint_shuffle_join(customers), "customer_id")
    products = with_taste.groupBy("product_name").agg(scores.alias("scores"))
    product_scores = products.select(
        "product_name", posexplode("scores").alias("taste", "score")
    )
    return rank_all(
        product_scores, ["taste", desc("score"), "product_name"]
    ).withColumnRenamed("ranking", "place")


def _candidate_positions(
    customers: DataFrame, num_products: int, count: int
) -> DataFrame:
    """Return one row per customer and ranking position (`place`) that could hold one of their recommendations."""
    max_depth = least(customers.owned + count, lit(num_products))
    offset = customers.taste * num_products
    chunks = customers.select(
        "customer_id",
        explode(sequence(offset + 1, offset + max_depth, lit(STRETCH))).alias("first"),
        (offset + max_depth).alias("last"),
    )
    rebalanced = chunks.hint("rebalance", "customer_id", "first")
    return rebalanced.selectExpr(
        "customer_id",
        f"explode(sequence(first, least(first + {STRETCH - 1}, last))) AS place",
    )


def _recommend_from_top_ranked(
    purchases: DataFrame, customers: DataFrame, rankings: DataFrame, count: int
) -> DataFrame:
    """Return unpurchased candidates for `customers` who only need the top `STRETCH` products, which are broadcast."""
    by_customer = skew_join(
        purchases, hint_shuffle_join(customers), "customer_id"
    ).groupBy("customer_id")
    histories = by_customer.agg(
        F.max("taste").alias("taste"), collect_list("product_name").alias("products")
    )
    positions = histories.selectExpr(
        "*", f"explode(sequence(1L, size(products) + {count:d})) AS depth"
    )
    top_ranked = broadcast(rankings.filter(rankings.depth <= STRETCH))
    return positions.join(top_ranked, ["taste", "depth"]).filter(
        "NOT array_contains(products, product_name)"
    )


def recommend(
    purchases: DataFrame, count: int = 5, model: TasteModel = TasteModel()
) -> DataFrame:
    """Return the `count` highest-scoring products that each customer in `purchases` has not bought.

    For a customer who bought n products, these are within the top n + `count` of their cluster's ranking. The result
    is the same as scoring every product for every customer, but the cost scales only with the number of purchases.
    """
    purchases = checkpoint(purchases.select("customer_id", "product_name").distinct())
    customers = model.group_customers(purchases)
    rankings = _rank_products_by_taste(purchases, customers, model)
    num_products = rankings.count() // model.groups
    is_heavy_buyer = col("owned") + count > STRETCH
    with_depth = rankings.withColumn(
        "depth", rankings.place - rankings.taste * num_products
    )
    regular_candidates = _recommend_from_top_ranked(
        purchases, customers.filter(~is_heavy_buyer), with_depth, count
    )
    heavy_buyers = customers.filter(is_heavy_buyer)
    heavy_purchases = semi_join(
        purchases, broadcast_if_small(heavy_buyers, heavy_buyers.count()), "customer_id"
    )
    candidates = skew_join(
        _candidate_positions(heavy_buyers, num_products, count),
        rankings,
        "place",
        "left",
    )
    heavy_candidates = candidates.join(
        hint_shuffle_join(heavy_purchases), ["customer_id", "product_name"], "left_anti"
    )

    def select_top(unpurchased: DataFrame) -> DataFrame:
        ranked = top_within(unpurchased, ["customer_id"], ["place"], count)
        return ranked.select("customer_id", "ranking", "product_name", "score")

    return select_top(regular_candidates).union(select_top(heavy_candidates))


def product_recommendations(
    shop: Shop, count: int = 5, model: TasteModel = TasteModel()
) -> DataFrame:
    """Recommend products from sales before the report month, holding that month out for evaluation."""
    training_sales = shop.sales.filter(col("order_month") < shop.clock.month)
    return recommend(
        exclude_guests(merchandise_lines(training_sales, shop.rules)), count, model
    )
