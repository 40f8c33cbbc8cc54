"""Test the distributed algorithms against brute-force reference implementations."""

import random
import statistics
from collections import Counter, defaultdict
from decimal import Decimal
from itertools import combinations

import pyarrow as pa
import pytest
from pyspark.sql.functions import desc

from orderloom.operators import baskets, bitmaps, graphs, quantiles, ranking
from orderloom.operators.pairs import Baskets
from tests.support import get_operator_row_counts, settings, collect_sorted_rows


@pytest.fixture(autouse=True)
def many_partitions(spark):
    """Disable partition coalescing so small inputs span multiple partitions, as large inputs would."""
    conf = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.shuffle.partitions": "4",
    }
    with settings(spark, conf):
        yield


def make_df(spark, rows, *columns):
    return spark.createDataFrame(pa.table(list(zip(*rows)), names=columns))


def test_medians_and_percentile_positions(spark):
    rng = random.Random(0)
    groups = {
        "single": [7],
        "straddles zero": [-1, 0, 0, 1, -(10**14), 10**14],
        "one bucket": [10**9 + rng.randrange(500) for _ in range(400)],
        "mostly one value": [500] * 300 + [rng.randrange(1000) for _ in range(301)],
        None: [
            int(rng.lognormvariate(8, 3)) * rng.choice([1, 1, -1]) for _ in range(1000)
        ],
    }
    groups = {
        name: sorted(Decimal(cents).scaleb(-2) for cents in values)
        for name, values in groups.items()
    }
    amounts_df = make_df(
        spark,
        [(name, value) for name in groups for value in groups[name]],
        "name",
        "amount",
    )
    assert {
        row.name: row[1:]
        for row in quantiles.medians(amounts_df, ["name"], "amount").collect()
    } == {
        name: (len(group), sum(group), statistics.median(group))
        for name, group in groups.items()
    }
    positions = {
        f"p{percent}": quantiles.percentile_position(percent)
        for percent in (0, 33, 100)
    }
    for row in quantiles.order_statistics(
        amounts_df, ["name"], "amount", positions
    ).collect():
        group = groups[row.name]
        assert (row.p0, row.p33, row.p100) == (
            group[0],
            group[33 * (len(group) - 1) // 100],
            group[-1],
        )


def test_ranking_all_rows_across_partitions(spark):
    rng = random.Random(0)
    rows = [
        (rng.choice([5, rng.randrange(9)]), name)
        for name in rng.sample(range(5000), 3000)
    ]
    ranked_df = ranking.rank_all(
        make_df(spark, rows, "score", "name"), [desc("score"), "name"]
    )
    expected = sorted(rows, key=lambda row: (-row[0], row[1]))
    assert collect_sorted_rows(ranked_df, "ranking", "score", "name") == [
        (rank, *row) for rank, row in enumerate(expected, 1)
    ]


def test_find_roots_handles_deep_chain_and_high_fan_out(spark):
    edges = [(node, node - 1) for node in range(1, 40)] + [
        (node, -1) for node in range(100, 200)
    ]
    roots_df = graphs.find_roots(
        make_df(spark, edges, "node", "parent"), "node", "parent"
    )
    assert collect_sorted_rows(roots_df) == [
        (node, parent, *((0, node) if node < 100 else (-1, 1)))
        for node, parent in edges
    ]


def test_connected_components(spark):
    rng = random.Random(0)
    path = rng.sample(range(1000, 3000), 2000)
    edges = [
        *zip(path, path[1:]),
        *((999, leaf) for leaf in range(900, 960)),
        (500, 500),
    ]
    edges += [(rng.randrange(100, 300), rng.randrange(100, 300)) for _ in range(110)]
    components = {node: {node} for edge in edges for node in edge}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components.update(dict.fromkeys(merged, merged))
    expected = sorted(
        (node, min(component))
        for node, component in components.items()
        if node != min(component)
    )
    assert (
        collect_sorted_rows(
            graphs.connected_components(make_df(spark, edges, "node", "other"))
        )
        == expected
    )


def random_baskets(seed: int) -> list[set[str]]:
    rng = random.Random(seed)
    return [
        set(rng.sample("abcdefghijkl", rng.choice([1, 2, 2, 3, 3, 6, 8])))
        for _ in range(40)
    ]


def make_basket_items_df(spark, contents: list[set[str]]):
    return make_df(
        spark,
        [(n, name) for n, basket in enumerate(contents) for name in basket],
        "order_id",
        "product_name",
    )


def count_itemsets(contents: list[set[str]], sizes) -> Counter:
    return Counter(
        itemset
        for basket in contents
        for size in sizes
        for itemset in combinations(sorted(basket), size)
    )


@pytest.mark.parametrize(
    "contents",
    [
        random_baskets(1),
        [set("zyxwvutsrqp"), set("az"), set("yz")],
        [set("abcdefghxy"), set("ijklmnopxy"), set("qr")],
    ],
    ids=["mixed", "ties in one bulk basket", "winner only in bulk baskets"],
)
def test_top_pairs_are_exact_with_bulk_baskets(spark, contents):
    expected = sorted(
        count_itemsets(contents, [2]).items(), key=lambda item: (-item[1], item[0])
    )[:5]
    pairs_df = baskets.top_pairs(
        make_basket_items_df(spark, contents), 5, ordinary_size=3
    )
    assert collect_sorted_rows(
        pairs_df, "ranking", "product_a", "product_b", "together"
    ) == [(rank, *pair, count) for rank, (pair, count) in enumerate(expected, 1)]


def test_top_pairs_prunes_candidates_for_overlapping_bulk_baskets(spark):
    rng = random.Random(0)
    catalogue = [f"p{number:04}" for number in range(900)]
    contents = [set(rng.sample(catalogue, 500)) for _ in range(6)] + [
        {name} for name in catalogue
    ]
    contents += [set(rng.sample(catalogue, 2)) for _ in range(200)]
    pair_counts = count_itemsets(contents, [2])
    expected = sorted(pair_counts.items(), key=lambda item: (-item[1], item[0]))[:5]
    pairs_df = baskets.top_pairs(make_basket_items_df(spark, contents), 5)
    assert collect_sorted_rows(pairs_df) == [
        (rank, *pair, count) for rank, (pair, count) in enumerate(expected, 1)
    ]
    assert (
        max(row_count for _, row_count in get_operator_row_counts(pairs_df)) < 2000
        and len(pair_counts) > 300_000
    )


def test_multiword_bitmaps_find_top_pairs_outside_most_frequent_products(
    spark, monkeypatch
):
    monkeypatch.setattr(bitmaps, "LEADERS", 2)
    rng = random.Random(0)
    filler_items = [f"q{number}" for number in range(60)]
    contents = [
        {"abcdef"[n % 6], *rng.sample(filler_items, 3), *"xyz"[: 3 * (n % 9 == 0)]}
        for n in range(150)
    ]
    contents += contents[:40:3] * 2
    expected = sorted(
        count_itemsets(contents, [2]).items(), key=lambda item: (-item[1], item[0])
    )[:5]
    pairs_df = baskets.top_pairs(
        make_basket_items_df(spark, contents), 5, ordinary_size=3
    )
    assert collect_sorted_rows(pairs_df) == [
        (rank, *pair, count) for rank, (pair, count) in enumerate(expected, 1)
    ]


@pytest.mark.parametrize("ordinary_size", [3, 100])
def test_frequent_itemsets_of_every_size(spark, ordinary_size):
    contents = random_baskets(2)
    expected = {
        itemset: count
        for itemset, count in count_itemsets(contents, range(2, 9)).items()
        if count >= 3
    }
    actual = baskets.frequent_itemsets(
        make_basket_items_df(spark, contents), 3, ordinary_size
    ).collect()
    assert {tuple(itemset): count for itemset, count in actual} == expected and max(
        map(len, expected)
    ) >= 4


def test_association_rules_are_independent_of_bulk_threshold(spark):
    items_df = make_basket_items_df(spark, random_baskets(3))
    assert collect_sorted_rows(
        baskets.association_rules(items_df, 5, 3, ordinary_size=2)
    ) == collect_sorted_rows(baskets.association_rules(items_df, 5, 3))


def test_bulk_baskets_are_not_exploded_into_pairs(spark):
    catalogue = {f"p{number}" for number in range(3000)}
    split_baskets = Baskets.split(
        make_basket_items_df(spark, [catalogue] * 4 + [{"p1", "p2"}])
    )
    assert collect_sorted_rows(split_baskets.occurrences(min_baskets=5)) == [
        (0, 4, True, "p1", "p2"),
        (4, 1, False, "p1", "p2"),
    ]


def test_candidate_pairs_are_pruned_for_identical_bulk_baskets(spark):
    catalogue = [f"p{number:04}" for number in range(3000)]
    items_df = make_basket_items_df(spark, [set(catalogue)] * 6 + [{"p2000", "p2999"}])
    assert (
        baskets.select_candidate_baskets(items_df, 5, ordinary_size=100)[0]
        .occurrences(min_baskets=2)
        .count()
        == 29
    )
    assert collect_sorted_rows(
        baskets.top_pairs(items_df, 5), "ranking", "product_a", "product_b", "together"
    ) == [
        (1, "p2000", "p2999", 7),
        *((rank, "p0000", catalogue[rank - 1], 6) for rank in range(2, 6)),
    ]
    add_ons = defaultdict(list)
    for product, _, add_on in collect_sorted_rows(
        baskets.association_rules(items_df, 5, 5), "product_name", "ranking", "add_on"
    ):
        add_ons[product].append(add_on)
    expected = {
        product: [other for other in catalogue[:6] if other != product][:5]
        for product in catalogue
    }
    assert add_ons == expected | {
        "p2000": ["p2999", *catalogue[:4]],
        "p2999": ["p2000", *catalogue[:4]],
    }


def test_duplicate_baskets_are_exploded_once_and_all_count_towards_support(spark):
    items_df = make_basket_items_df(spark, [set("abcde")] * 500 + [set("ab")])
    assert Baskets.split(items_df).ordinary_pairs().count() == 11
    expected = dict.fromkeys(count_itemsets([set("abcde")], range(2, 6)), 500) | {
        ("a", "b"): 501
    }
    assert {
        tuple(itemset): count
        for itemset, count in baskets.frequent_itemsets(items_df, 5).collect()
    } == expected
