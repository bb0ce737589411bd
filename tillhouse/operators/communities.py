"""Community detection in a weighted graph using the Louvain method (Blondel et al., 2008).

Each node starts in its own community and moves to the neighbouring one with the highest modularity
gain. When a sweep no longer improves modularity, each community is contracted into one node of a
much smaller graph. This repeats until an entire level yields no improvement.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.errors import ConvergenceError
from tillhouse.operators.groups import with_group_aggregates
from tillhouse.operators.hot_keys import salted_join
from tillhouse.operators.joins import union_all
from tillhouse.sources.scratch import release, stage, stage_with_metric

# Modularity gains below this may be floating-point rounding error.
ROUNDING_TOLERANCE = 1e-12
# Simultaneous moves could make neighbours oscillate forever, so one node in five skips each sweep.
SKIP_MOVE_ONE_IN = 5


def detect_communities(
    edges: DataFrame, resolution: float = 1.0, max_sweeps: int = 1000
) -> DataFrame:
    """Return ``(node, community)`` for every node in ``edges``.

    ``edges`` must list each edge once, as two endpoints and a weight. A higher ``resolution`` gives
    smaller communities. ``max_sweeps`` is only a safeguard: a level that has not converged after
    that many sweeps raises ``ConvergenceError``.
    """
    both_directions = "stack(2, a, b, b, a) AS (node, neighbour)"
    adjacency, total_degree = stage_with_metric(
        edges.toDF("a", "b", "weight").selectExpr(both_directions, "weight"),
        F.sum("weight"),
    )
    settings = (
        resolution / (total_degree or 1),
        ROUNDING_TOLERANCE * (total_degree or 1),
        max_sweeps,
    )

    level_assignments, improved = _run_local_moves(adjacency, *settings)
    assignments = level_assignments
    while improved:
        previous_tables = adjacency, level_assignments, assignments
        adjacency = stage(_contract_graph(adjacency, level_assignments))
        level_assignments, improved = _run_local_moves(adjacency, *settings)
        merged = salted_join(
            assignments, level_assignments.toDF("community", "merged"), spread_by="node"
        )
        assignments = stage(merged.select("node", F.col("merged").alias("community")))
        release(*previous_tables)
    release(adjacency)
    return assignments


def _run_local_moves(
    adjacency: DataFrame, null_model_scale: float, tolerance: float, max_sweeps: int
) -> tuple[DataFrame, bool]:
    """Move nodes until modularity converges; return the assignments and whether it improved."""
    degrees = stage(adjacency.groupBy("node").agg(F.sum("weight").alias("degree")))
    out_edges = stage(
        salted_join(
            adjacency.filter("node != neighbour"), degrees, spread_by="neighbour"
        )
    )
    nodes = degrees.withColumns({"community": F.col("node"), "volume": F.col("degree")})
    metrics = F.array(
        F.zeroifnull(F.sum("current_gain")),
        F.count_if(_should_move()),
        F.count_if(F.col("community") != F.col("current")),
    )
    # Each sweep scores the current assignments (modularity up to a constant) and proposes moves.
    best = degrees.limit(0)
    scores = [-math.inf]
    prev_num_moved = 0
    for sweep in range(max_sweeps):
        candidates = _find_best_communities(out_edges, nodes, null_model_scale)
        proposed, (score, num_movable, num_moved) = stage_with_metric(
            candidates.withColumn("community", _next_community(sweep)), metrics
        )
        if prev_num_moved and score <= scores[-1] + tolerance:
            release(proposed)
            break
        release(best, nodes)
        best = proposed
        scores = [*scores, score]
        prev_num_moved = num_moved
        if not num_movable:
            break
        updated = proposed.select("node", "degree", "community")
        nodes = stage(
            with_group_aggregates(
                updated, ["community"], "node", volume=(F.sum, "degree")
            )
        )
    else:
        raise ConvergenceError(f"modularity still rises after {max_sweeps} sweeps")
    assignments = stage(best.select("node", F.col("current").alias("community")))
    release(best, nodes, degrees, out_edges)
    return assignments, scores[-1] > scores[1] + tolerance


def _should_move() -> Column:
    """Return whether the node should move to a better community.

    A node whose degree exceeds that community's volume stays, so that the smaller side moves.
    """
    node_is_larger = F.struct("degree", "node") > F.struct(
        "best.volume", "best.community"
    )
    return (F.col("best.community") != F.col("current")) & ~node_is_larger


def _next_community(sweep: int) -> Column:
    skip_move = F.xxhash64(F.lit(sweep), "node") % SKIP_MOVE_ONE_IN == 0
    return F.when(_should_move() & ~skip_move, F.col("best.community")).otherwise(
        F.col("current")
    )


def _contract_graph(adjacency: DataFrame, assignments: DataFrame) -> DataFrame:
    """Contract each community to a node; internal edges form a self-loop that adds to its degree."""
    endpoints = assignments.toDF("node", "from"), assignments.toDF("neighbour", "to")
    keyed = adjacency.withColumn("link", F.xxhash64("node", "neighbour"))
    contracted = (
        salted_join(keyed, *endpoints, spread_by="link")
        .groupBy("from", "to")
        .sum("weight")
    )
    return contracted.toDF("node", "neighbour", "weight")


def _find_best_communities(
    adjacency: DataFrame, nodes: DataFrame, null_model_scale: float
) -> DataFrame:
    """Return each node's ``current`` community and its ``best`` candidate by modularity gain."""
    neighbours = nodes.select(F.col("node").alias("neighbour"), "community", "volume")
    neighbour_communities = salted_join(
        adjacency, neighbours, spread_by="node", how="inner"
    )
    candidates = (
        union_all([neighbour_communities, nodes.withColumn("stays", F.lit(True))])
        .groupBy("node", "degree", "community", "volume")
        .agg(
            F.zeroifnull(F.sum("weight")).alias("weight"),
            (F.count("stays") > 0).alias("stays"),
        )
    )
    volume_without_node = F.col("volume") - F.when(
        F.col("stays"), F.col("degree")
    ).otherwise(0)
    gain = (
        F.col("weight")
        - F.lit(null_model_scale) * F.col("degree") * volume_without_node
    )
    return candidates.groupBy("node", "degree").agg(
        F.max_by("community", "stays").alias("current"),
        F.max_by(gain, "stays").alias("current_gain"),
        F.max(F.struct(gain, "stays", "volume", "community")).alias("best"),
    )
