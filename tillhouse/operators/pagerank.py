"""PageRank on an undirected bipartite graph."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.hot_keys import salted_join
from tillhouse.session import run_concurrently
from tillhouse.sources.scratch import stage

EDGES_PER_SHARD = 100_000


def bipartite_pagerank(
    links: DataFrame, scored: str, other: str, iterations: int, damping: float
) -> DataFrame:
    """Return ``(<scored>, degree, score)`` after the given number of synchronous iterations.

    Scores start at 1 and are updated to ``1 - damping + damping * sum(neighbour contributions)``.
    Each side depends only on the other side's previous scores, so an iteration computes just the
    side that the result needs. Nodes are shuffled as numeric IDs, and the edges of a high-degree
    node are split into shards that each receive a copy of its score.
    """
    pairs = stage(links.select(scored, other).distinct())
    nodes = run_concurrently(
        links.sparkSession, lambda side: _assign_node_ids(pairs, side), (scored, other)
    )
    edges = _index_edges(pairs, nodes)

    src, dst = (other, scored) if iterations % 2 else (scored, other)
    scores = nodes[src].select("node", "degree", F.lit(1.0).alias("score"))
    for _ in range(iterations):
        contributions = scores.select(
            F.col("node").alias(src),
            F.explode(F.sequence(F.lit(0), _shard_count("degree") - 1)).alias(
                f"{src}_shard"
            ),
            (F.col("score") / F.col("degree")).alias("share"),
        )
        scores = (
            edges.join(contributions, [src, f"{src}_shard"])
            .groupBy(F.col(dst).alias("node"))
            .agg(
                F.count(F.lit(1)).alias("degree"),
                (1 - damping + damping * F.sum("share")).alias("score"),
            )
        )
        src, dst = dst, src
    return (
        nodes[scored]
        .join(scores.drop("degree"), "node")
        .select(scored, "degree", "score")
    )


def _assign_node_ids(pairs: DataFrame, side: str) -> DataFrame:
    degrees = pairs.groupBy(side).agg(F.count(F.lit(1)).alias("degree"))
    return stage(degrees.withColumn("node", F.monotonically_increasing_id()))


def _index_edges(pairs: DataFrame, nodes: dict[str, DataFrame]) -> DataFrame:
    lookups, endpoint_cols = [], []
    for side, opposite in zip(nodes, reversed(nodes)):
        lookups.append(nodes[side].toDF(side, f"{side}_degree", f"{side}_node"))
        shard = F.pmod(F.xxhash64(f"{opposite}_node"), _shard_count(f"{side}_degree"))
        endpoint_cols += [
            F.col(f"{side}_node").alias(side),
            shard.alias(f"{side}_shard"),
        ]
    edges = pairs.withColumn("edge", F.xxhash64(*nodes))
    return stage(salted_join(edges, *lookups, spread_by="edge").select(*endpoint_cols))


def _shard_count(degree: str) -> Column:
    return F.ceil(F.col(degree) / EDGES_PER_SHARD)
