"""Tests that compare the graph operators with brute-force results on small graphs."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from itertools import combinations, pairwise

import pytest

from tests.support import assert_same_rows, index_by_key, sql_rows
from tillhouse.analytics.queries import product_communities
from tillhouse.definitions import load_sql_definitions
from tillhouse.errors import ConvergenceError
from tillhouse.operators import cooccurrence as baskets
from tillhouse.operators import pagerank
from tillhouse.operators.communities import detect_communities
from tillhouse.operators.components import connected_components


def group_by_label(labels: dict) -> set[frozenset]:
    members = defaultdict(set)
    for node, label in labels.items():
        members[label].add(node)
    return set(map(frozenset, members.values()))


def modularity(edges: list[tuple], labels: dict) -> float:
    volumes = Counter()
    total_weight = sum(weight for *_, weight in edges)
    for a, b, weight in edges:
        volumes[labels[a]] += weight
        volumes[labels[b]] += weight
    internal_weight = sum(weight for a, b, weight in edges if labels[a] == labels[b])
    return internal_weight / total_weight - sum(
        (volume / (2 * total_weight)) ** 2 for volume in volumes.values()
    )


def test_connected_components_of_long_chain_star_and_self_loop(cluster_like):
    chain = random.Random(2).sample(range(300), 300)
    star = range(1000, 1500)
    edges = [
        *pairwise(chain),
        *((star[0], leaf) for leaf in star[1:]),
        (-1, -1),
        (-2, -3),
    ]
    components = connected_components(cluster_like.createDataFrame(edges))
    expected = {frozenset(nodes) for nodes in (chain, star, [-1], [-2, -3])}
    assert group_by_label(index_by_key(components, "node", "component")) == expected


@pytest.mark.parametrize(
    "sizes", [(3, 2, 4, 1) * 20, (60, 60, 45, 30, 9, *(2, 3, 5) * 9), (90,)]
)
def test_cooccurrence_counts_baskets_of_every_size(cluster_like, monkeypatch, sizes):
    monkeypatch.setattr(baskets, "SMALL_BASKET_LINES", 8)
    monkeypatch.setattr(baskets, "TILE_ITEMS", 4)
    rng = random.Random(3)
    basket_items = [rng.choices(range(50), k=size) for size in sizes]
    rows = [
        (basket, item) for basket, items in enumerate(basket_items) for item in items
    ]
    numbered_rows = [(row_id, *row) for row_id, row in enumerate(rows)]
    df = cluster_like.createDataFrame(numbered_rows, "no int, visit int, good int")
    result = baskets.count_cooccurrences(df, ["visit"], "good", "no")

    pair_counts = Counter(
        pair for items in basket_items for pair in combinations(sorted(set(items)), 2)
    )
    item_names = index_by_key(result.items, "item", "name")
    assert_same_rows(
        [
            (item_names[a], item_names[b], count)
            for a, b, count in result.pairs.collect()
        ],
        [(*pair, count) for pair, count in pair_counts.items() if count > 1],
    )
    assert index_by_key(result.items, "name", "baskets") == Counter(
        item for _, item in set(rows)
    )
    assert result.baskets == len(sizes)


@pytest.mark.parametrize("iterations", [0, 3, 4])
def test_pagerank_matches_synchronous_power_iteration(
    cluster_like, monkeypatch, iterations
):
    monkeypatch.setattr(pagerank, "EDGES_PER_SHARD", 3)
    choice = random.Random(4).choice
    # IDs overlap between the two sides of the bipartite graph but must remain distinct nodes.
    edges = [
        (choice([0, 0, 0, *range(12)]), choice([0, 0, 0, *range(20)]))
        for _ in range(90)
    ]
    adjacency = defaultdict(set)
    for product, buyer in edges:
        adjacency["good", product].add(("buyer", buyer))
        adjacency["buyer", buyer].add(("good", product))
    scores = dict.fromkeys(adjacency, 1.0)
    for _ in range(iterations):
        scores = {
            node: 0.2
            + 0.8
            * sum(
                scores[neighbour] / len(adjacency[neighbour])
                for neighbour in neighbours
            )
            for node, neighbours in adjacency.items()
        }

    df = cluster_like.createDataFrame(edges, "good int, buyer int")
    assert_same_rows(
        pagerank.bipartite_pagerank(
            df, "good", "buyer", iterations, damping=0.8
        ).collect(),
        [
            (node[1], len(adjacency[node]), scores[node])
            for node in scores
            if node[0] == "good"
        ],
    )


def test_community_detection_recovers_cliques_joined_by_weak_edges(cluster_like):
    cliques = [range(start, start + 6) for start in range(0, 48, 6)]
    edges = [(a, b, 5) for clique in cliques for a, b in combinations(clique, 2)]
    edges += [(first[0], second[1], 2) for first, second in pairwise(cliques)]
    communities = detect_communities(
        cluster_like.createDataFrame([*edges, (100, 101, 1)])
    )
    expected = {*map(frozenset, cliques), frozenset([100, 101])}
    assert group_by_label(index_by_key(communities, "node", "community")) == expected


def test_community_detection_iterates_until_modularity_converges(spark):
    rng = random.Random(5)
    groups = [range(start, start + 25) for start in (0, 25, 50)]
    edges = [
        (a, b, 1)
        for a, b in combinations(range(75), 2)
        if rng.random() < (0.4 if a // 25 == b // 25 else 0.01)
    ]
    graph = spark.createDataFrame(edges).coalesce(1)
    with pytest.raises(ConvergenceError):
        detect_communities(graph, max_sweeps=4)
    assert group_by_label(
        index_by_key(detect_communities(graph), "node", "community")
    ) == set(map(frozenset, groups))


@pytest.mark.parametrize(
    ("tables", "least_score"), [("sample_dir", 0.65), ("awkward_dir", 0)]
)
def test_product_communities_cover_sold_products_and_beat_baseline_modularity(
    spark, request, tables, least_score
):
    folder = request.getfixturevalue(tables)
    rows = product_communities(spark, folder).collect()
    labels = {row.product_key: row.community_key for row in rows}
    sold_products = sql_rows(folder, "SELECT DISTINCT product_key FROM fact_sales")
    assert_same_rows([(row.product_key,) for row in rows], sold_products)
    assert all(labels[min(group)] == min(group) for group in group_by_label(labels))
    assert {row.community_key: row.community_size for row in rows} == Counter(
        labels.values()
    )

    edges = [
        row[:3]
        for row in sql_rows(folder, load_sql_definitions()["products_bought_together"])
    ]
    category_modularity = modularity(
        edges, {row.product_key: row.product_category for row in rows}
    )
    assert modularity(edges, labels) > max(least_score, category_modularity)
