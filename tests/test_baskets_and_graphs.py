"""Test basket and graph algorithms against brute force, with oversized baskets and long chains."""

from collections import Counter, defaultdict
from itertools import combinations, pairwise, permutations
from random import Random

import pytest

from tests.building import to_multiset, make_df
from tillhouse.mining import baskets, centrality
from tillhouse.operators.components import connected_components


@pytest.fixture(scope="module")
def contents() -> list[list[str]]:
    rng = Random(5)
    items = ["", "é", "a,b", *"ABCDEFGHIJK"]
    random_baskets = [
        sorted(rng.sample(items, rng.choice([1, 2, 3, 4, 6, 9]))) for _ in range(30)
    ]
    bundles = [[*"ABCDE", extra] for extra in "FGHI"]
    return [
        *random_baskets,
        *bundles,
        ["alone"],
        ["alone"],
        sorted([*items[:4], *"uvwxyz"]),
    ]


@pytest.fixture
def members(spark, contents):
    rows = [
        (basket_id, item) for basket_id, items in enumerate(contents) for item in items
    ]
    return make_df(spark, "basket int, item string", rows + rows[::7])


@pytest.fixture(params=[100, 4, 0], ids=["all small", "mixed", "all large"])
def max_size(request, monkeypatch):
    monkeypatch.setattr(baskets, "TILE_SIZE", 3)
    return request.param


def test_pair_affinity_matches_brute_force(members, contents, max_size):
    item_counts = Counter(item for items in contents for item in items)
    pair_counts = Counter(pair for items in contents for pair in combinations(items, 2))
    expected = [
        (
            a,
            b,
            n,
            n / item_counts[a],
            n / item_counts[b],
            n * len(contents) / (item_counts[a] * item_counts[b]),
        )
        for (a, b), n in pair_counts.items()
        if n >= 3
    ]
    assert to_multiset(
        baskets.pair_affinity(baskets.build_baskets(members, max_size), 3)
    ) == Counter(expected)


def test_frequent_itemsets_match_brute_force(members, contents, max_size):
    counts = Counter(
        itemset
        for items in contents
        for n in range(2, 11)
        for itemset in combinations(items, n)
    )
    expected = sorted((list(itemset), n) for itemset, n in counts.items() if n >= 4)
    assert max(len(itemset) for itemset, _ in expected) >= 4
    assert (
        sorted(
            map(tuple, baskets.find_frequent_itemsets(members, 4, max_size).collect())
        )
        == expected
    )


def test_page_rank_matches_brute_force(members, contents, max_size, monkeypatch):
    monkeypatch.setattr(centrality, "HUB_DEGREE", max_size)
    weights = defaultdict(Counter)
    for a, b in (pair for items in contents for pair in permutations(items, 2)):
        weights[a][b] += 1
    all_items = Counter({item for items in contents for item in items})
    scores = dict.fromkeys(all_items, 1 / len(all_items))
    for _ in range(3):
        contributions = Counter()
        for item, score in scores.items():
            out_weights = weights[item] or all_items
            for target, weight in out_weights.items():
                contributions[target] += score * weight / out_weights.total()
        scores = {
            item: 0.15 / len(all_items) + 0.85 * contributions[item]
            for item in all_items
        }

    rows = centrality.page_rank(
        baskets.build_baskets(members, max_size), iterations=3
    ).collect()
    assert {row.item: row.score for row in rows} == pytest.approx(scores, rel=1e-12)
    assert all(row.n_neighbours == len(weights[row.item]) for row in rows)


def test_oversized_baskets_are_not_exploded_into_pairs(spark):
    # Exploding these baskets would produce ten billion pairs.
    oversized_df = spark.range(200_000).selectExpr(
        "id % 2 AS basket", "id div 2 AS item"
    )
    small_df = make_df(spark, "basket long, item long", [(2, 5), (2, 6)])
    all_baskets = baskets.build_baskets(oversized_df.union(small_df))
    assert to_multiset(baskets.find_frequent_pairs(all_baskets, 3)) == {(5, 6, 3): 1}
    assert to_multiset(
        centrality.page_rank(all_baskets, iterations=1), "n_neighbours"
    ) == {99_999: 100_000}


def test_connected_components_of_long_chain_star_and_pairs(spark):
    chain = [f"chain {n:04}" for n in range(1500)]
    spokes = [f"spoke {n}" for n in range(500)]
    edges = [*pairwise(chain), *((spoke, "") for spoke in spokes)]
    edges += [("x", "y"), ("y", "x"), ("z", "z")]
    components = defaultdict(list)
    for row in connected_components(
        make_df(spark, "a string, b string", edges)
    ).collect():
        components[row.component].append(row.node)
    assert sorted(map(sorted, components.values())) == [
        sorted(["", *spokes]),
        chain,
        ["x", "y"],
        ["z"],
    ]
