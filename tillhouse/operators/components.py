"""Connected components by randomised contraction (Bögeholz, Brand and Todor, 2020).

Each pass relabels every node with the lowest-hashing id among itself and its neighbours. Each new
hash seed shrinks the graph by a constant factor, so even a long chain needs only a logarithmic
number of passes, and completed components drop out of later passes. Each seed is used for two
passes: the first gives a hub the minimum label in its neighbourhood, and the second propagates it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.hot_keys import salted_join
from tillhouse.sources.scratch import release, stage, stage_with_count


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, component)`` per node of a two-column table of distinct undirected edges."""
    edges, num_edges = edges.toDF("a", "b"), None
    label_maps = []
    while num_edges != 0:
        label_maps.append(stage(_find_min_neighbour(edges, seed=len(label_maps) // 2)))
        contracted, num_edges = stage_with_count(_contract_graph(edges, label_maps[-1]))
        release(edges)
        edges = contracted

    # Compose the mappings in reverse so each is joined only with the smaller ones that follow it.
    components = label_maps.pop()
    for earlier_map in reversed(label_maps):
        later_map = components
        relabelled = salted_join(
            earlier_map, later_map.toDF("name", "final"), spread_by="node"
        )
        components = stage(
            relabelled.select("node", F.coalesce("final", "name").alias("name"))
        )
        release(earlier_map, later_map)
    return components.toDF("node", "component")


def _find_min_neighbour(edges: DataFrame, seed: int) -> DataFrame:
    sort_keys = {
        col: F.struct(F.xxhash64(F.lit(seed), col), F.col(col).alias("name"))
        for col in "ab"
    }
    endpoints = edges.select(
        F.least(*sort_keys.values()).alias("first"),
        F.explode(F.array("a", "b")).alias("node"),
    )
    return endpoints.groupBy("node").agg(F.min("first")["name"].alias("name"))


def _contract_graph(edges: DataFrame, label_map: DataFrame) -> DataFrame:
    new_labels = (label_map.toDF(col, f"new_{col}") for col in "ab")
    return (
        salted_join(
            edges.withColumn("edge", F.xxhash64("a", "b")),
            *new_labels,
            spread_by="edge",
        )
        .filter(F.col("new_a") != F.col("new_b"))
        .select(
            F.least("new_a", "new_b").alias("a"),
            F.greatest("new_a", "new_b").alias("b"),
        )
        .distinct()
    )
