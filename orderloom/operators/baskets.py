"""Market basket analysis: the month's top product pairs, association rules and frequent itemsets."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    concat,
    count_distinct,
    desc,
    expr,
    lit,
    try_divide,
)

from orderloom.functions.nested import explode_records
from orderloom.operators.bitmaps import Bitmaps
from orderloom.operators.joins import semi_join, hint_shuffle_join, skew_join, stack
from orderloom.operators.lines import merchandise_lines
from orderloom.operators.pairs import (
    BASKET_COLUMNS,
    PAIR_DIRECTIONS,
    BULK_BASKET_THRESHOLD,
    PAIR_COLUMNS,
    Baskets,
    count_pairs,
    pairs_within,
    sharded_pairs_within,
    find_redundant_products,
)
from orderloom.operators.ranking import top_n, top_within
from orderloom.rules import Rules
from orderloom.shop import Shop
from orderloom.sources.storage import checkpoint


def _basket_items(sales: DataFrame, rules: Rules) -> DataFrame:
    """Return one row per order and merchandise product; variants of a product count once."""
    return merchandise_lines(sales, rules).select("order_id", "product_name").distinct()


def _count_baskets(items: DataFrame) -> DataFrame:
    return items.agg(count_distinct("order_id"))


def _frequent_products(items: DataFrame, min_baskets: int) -> DataFrame:
    """Return the products that appear in at least `min_baskets` baskets, with their basket counts."""
    products = items.groupBy("product_name").agg(F.count("*").alias("baskets"))
    return products.filter(products.baskets >= min_baskets)


def select_candidate_baskets(
    items: DataFrame, count: int, ordinary_size: int
) -> tuple[Baskets, DataFrame | None]:
    """Return the baskets needed to compute the top `count`, and the redundant products pruned from them.

    Products are only pruned when there are bulk baskets; otherwise the second value is None.
    """
    baskets = Baskets.split(items, ordinary_size)
    if baskets.bulk is None:
        return baskets, None
    redundant = find_redundant_products(items, keep=count + 1)
    return (
        Baskets.split(
            checkpoint(skew_join(items, redundant, "product_name", "left_anti")),
            ordinary_size,
        ),
        redundant,
    )


def top_pairs(
    items: DataFrame, count: int, ordinary_size: int = BULK_BASKET_THRESHOLD
) -> DataFrame:
    """Return the `count` product pairs that co-occur in the most baskets, breaking ties by name.

    Pairs are only enumerated for ordinary baskets. Bulk baskets are counted using bitmaps.
    """
    baskets = Baskets.split(items, ordinary_size)
    pair_counts = count_pairs(baskets.ordinary_pairs())
    if baskets.bulk is None:
        return top_n(pair_counts, "together", PAIR_COLUMNS, count)
    return Bitmaps.of(baskets.bulk).best_pairs(pair_counts, count)


def product_pairs(shop: Shop, count: int = 5) -> DataFrame:
    """Return the product pairs most often bought together this month, in orders of more than one unit."""
    sales = shop.reuse(
        shop.sales_in(shop.clock.this_month).select(
            "order_id", "product_name", "quantity"
        )
    )
    multi_unit_orders = (
        sales.groupBy("order_id")
        .agg(F.sum("quantity").alias("units"))
        .filter("units > 1")
    )
    items = checkpoint(
        skew_join(
            _basket_items(sales, shop.rules),
            hint_shuffle_join(multi_unit_orders),
            "order_id",
            "left_semi",
        )
    )
    return top_pairs(items, count).selectExpr(
        "ranking", *PAIR_COLUMNS, "together AS orders"
    )


def association_rules(
    items: DataFrame,
    count: int,
    min_baskets: int,
    ordinary_size: int = BULK_BASKET_THRESHOLD,
) -> DataFrame:
    """Return each product's top `count` add-ons by co-occurrence, with the confidence and lift of each rule."""
    products = checkpoint(_frequent_products(items, min_baskets))
    frequent_items = checkpoint(skew_join(items, products, "product_name", "left_semi"))
    baskets, redundant = select_candidate_baskets(frequent_items, count, ordinary_size)
    pairs = count_pairs(baskets.occurrences(min_baskets))
    directed_pairs = explode_records(
        {"product_name": pairs[lhs], "add_on": pairs[rhs]}
        for lhs, rhs in PAIR_DIRECTIONS
    )
    rules = pairs.filter(pairs.together >= min_baskets).select(
        directed_pairs, "together"
    )
    top_rules = top_within(rules, ["product_name"], [desc("together"), "add_on"], count)
    if redundant is not None:
        # Pruned products can reuse the rules of their last retained equivalent (`twin`). It ranks behind `count`
        # equivalent products, so it never appears as an add-on.
        top_rules = checkpoint(top_rules)
        top_rules = top_rules.unionByName(
            skew_join(
                redundant, top_rules.withColumnRenamed("product_name", "twin"), "twin"
            ).drop("twin")
        )

    add_ons = products.selectExpr("product_name AS add_on", "baskets AS add_on_baskets")
    confidence = expr("together / baskets")
    return skew_join(
        top_rules.join(products, "product_name"), add_ons, "add_on"
    ).select(
        "product_name",
        "ranking",
        "add_on",
        "together",
        confidence.alias("confidence"),
        (confidence / (col("add_on_baskets") / _count_baskets(items).scalar())).alias(
            "lift"
        ),
    )


def cross_sell_rules(shop: Shop, count: int = 5, min_baskets: int = 5) -> DataFrame:
    """Return the top add-ons for each product, based on the full sales history."""
    return association_rules(
        checkpoint(_basket_items(shop.sales, shop.rules)), count, min_baskets
    )


def frequent_itemsets(
    items: DataFrame, min_baskets: int, ordinary_size: int = BULK_BASKET_THRESHOLD
) -> DataFrame:
    """Find all itemsets of two or more products in at least `min_baskets` baskets, as sorted `bundle` arrays.

    Itemsets grow by one product per level, as in Apriori. Within a basket, two frequent itemsets that differ only in
    their last product form a candidate, so the work per basket is bounded by its frequent itemsets, not its size.
    """
    items = checkpoint(
        semi_join(items, _frequent_products(items, min_baskets), "product_name")
    )
    baskets = Baskets.split(items, ordinary_size)
    candidates = baskets.occurrences(min_baskets).select(
        *BASKET_COLUMNS, array(*PAIR_COLUMNS).alias("bundle")
    )
    levels = []
    while True:
        candidates = checkpoint(candidates)
        support_counts = candidates.groupBy("bundle").agg(
            F.sum("copies").alias("baskets")
        )
        levels.append(
            checkpoint(support_counts.filter(support_counts.baskets >= min_baskets))
        )
        size = len(levels) + 1
        # A frequent itemset of size + 1 products requires that many frequent subsets at this level.
        if len(levels[-1].take(size + 1)) <= size:
            return stack(levels)
        frequent = skew_join(candidates, levels[-1], "bundle", "left_semi").selectExpr(
            *BASKET_COLUMNS,
            f"slice(bundle, 1, {size - 1}) AS stem",
            "element_at(bundle, -1) AS product_name",
        )
        pairs = pairs_within(frequent.filter("NOT is_bulk"), [*BASKET_COLUMNS, "stem"])
        if baskets.bulk is not None:
            pairs = pairs.unionByName(
                sharded_pairs_within(
                    frequent.filter("is_bulk"), [*BASKET_COLUMNS, "stem"]
                )
            )
        candidates = pairs.select(
            *BASKET_COLUMNS, concat("stem", array(*PAIR_COLUMNS)).alias("bundle")
        )


def frequent_bundles(
    shop: Shop, min_baskets: int = 5, support_denominator: int = 5_000
) -> DataFrame:
    """Find bundle candidates: itemsets in at least `min_baskets` baskets with support >= 1 / `support_denominator`."""
    items = checkpoint(_basket_items(shop.sales, shop.rules))
    total_baskets = _count_baskets(items).first()[0]
    return frequent_itemsets(
        items, max(min_baskets, -(-total_baskets // support_denominator))
    ).select(
        array_join("bundle", " / ").alias("products"),
        F.size("bundle").alias("bundle_size"),
        "baskets",
        try_divide("baskets", lit(total_baskets)).alias("support"),
    )
