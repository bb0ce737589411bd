"""Connected components of a graph with integer node ids, by partitioned graph contraction.

Edges are hashed into partitions of bounded size. Within a partition, each node is labelled with
the node that has the smallest hash in its component. Contracting by label shrinks the graph by at
least a constant factor, and this repeats with a new hash seed until no edges remain.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.tasks import prepare_workers
from tillhouse.operators.hot_keys import salted_join
from tillhouse.sources.scratch import stage, stage_with_count

EDGES_PER_PARTITION = 1_000_000


def connected_components(
    edges: DataFrame, edges_per_part: int = EDGES_PER_PARTITION
) -> DataFrame:
    """Return ``(node, component)`` for a two-column edge list, which is scanned multiple times."""
    edges, num_edges = edges.toDF("a", "b"), edges.count()
    label_dfs = []
    while num_edges > edges_per_part:
        num_partitions = math.ceil(num_edges / edges_per_part)
        local_df = _find_local_components(edges, num_partitions, seed=len(label_dfs))
        label_dfs.append(
            stage(local_df.groupBy("node").agg(F.min_by("name", "place").alias("name")))
        )
        edges, num_edges = stage_with_count(_contract_edges(edges, label_dfs[-1]))

    components_df = stage(
        _find_local_components(edges, parts=1, seed=0).select("node", "name")
    )
    for labels_df in reversed(label_dfs):
        joined_df = salted_join(
            labels_df, components_df.toDF("name", "final"), spread_by="node"
        )
        components_df = stage(
            joined_df.select("node", F.coalesce("final", "name").alias("name"))
        )
    return components_df.toDF("node", "component")


def find_component_roots(a: np.ndarray, b: np.ndarray, num_nodes: int) -> np.ndarray:
    """Map each node in ``range(num_nodes)`` to the smallest node reachable via edges ``(a, b)``."""
    roots = np.arange(num_nodes)
    while len(a):
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        roots_differ = roots[a] != roots[b]
        a = roots[a[roots_differ]]
        b = roots[b[roots_differ]]
    return roots


def _find_local_components(edges: DataFrame, parts: int, seed: int) -> DataFrame:
    prepare_workers(edges.sparkSession)
    hash_cols = {
        f"{endpoint}_place": F.xxhash64(F.lit(seed), endpoint) for endpoint in "ab"
    }
    return (
        edges.withColumns({**hash_cols, "part": F.pmod(F.xxhash64("a", "b"), parts)})
        .groupBy("part")
        .applyInArrow(_label_nodes, "node long, name long, place long")
    )


def _label_nodes(edges: pa.Table) -> pa.Table:
    nodes = np.concatenate([edges["a"], edges["b"]])
    hashes = np.concatenate([edges["a_place"], edges["b_place"]])
    # The hash of a single 64-bit integer is collision-free, so hashes uniquely identify nodes.
    hashes, first_idx, dense_ids = np.unique(
        hashes, return_index=True, return_inverse=True
    )
    roots = find_component_roots(*dense_ids.reshape(2, -1), len(hashes))
    return pa.table(
        {
            "node": nodes[first_idx],
            "name": nodes[first_idx][roots],
            "place": hashes[roots],
        }
    )


def _contract_edges(edges: DataFrame, labels_df: DataFrame) -> DataFrame:
    lookup_dfs = (labels_df.toDF(endpoint, f"new_{endpoint}") for endpoint in "ab")
    return (
        salted_join(
            edges.withColumn("edge", F.xxhash64("a", "b")),
            *lookup_dfs,
            spread_by="edge",
        )
        .filter(F.col("new_a") != F.col("new_b"))
        .select(
            F.least("new_a", "new_b").alias("a"),
            F.greatest("new_a", "new_b").alias("b"),
        )
        .distinct()
    )
