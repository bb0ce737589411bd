"""Approximate maximum inner product search, using one robust-pruned graph per shard.

The index is a plain table that can be stored as Parquet and reused. Graph construction needs a
distance metric, so vectors are divided by their squared norms (Zhou et al., 2019). This leaves unit
vectors unchanged and moves high-norm vectors, which rank first most often, to the graph's centre.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.arrays import lengths_to_offsets, to_list_array, concat_ranges
from tillhouse.llm.pruned_graph import (
    BATCH_ROWS,
    NO_NODE,
    GraphSettings,
    beam_search,
    build_graph,
)
from tillhouse.llm.tasks import prepare_workers
from tillhouse.llm.vectors import (
    Matches,
    partition_by_id,
    to_embedding_matrix,
    search_shards,
    prepare_vectors,
)
from tillhouse.sources.scratch import stage

# Keeps the inverse of a near-zero vector within float32 range.
MIN_SQUARED_NORM = 1e-12


def build_graph_index(
    corpus_df: DataFrame,
    settings: GraphSettings = GraphSettings(),
    shard_rows: int = 10_000,
) -> DataFrame:
    """Index ``(vec_id, embedding)`` rows in shards of about ``shard_rows``, with one row per node.

    Identical vectors in a shard share a node, which lists their ``vec_ids``. Rows with a null id, a
    null or zero vector, or a null or non-finite component are dropped. Ids are deduplicated by
    keeping the greatest vector. Vectors of different dimensions get separate graphs. Other
    columns are ignored, and empty input produces an empty index.
    """

    def build_shard_index(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("vec_id")
        unique_vectors, node_ids = np.unique(
            to_embedding_matrix(shard), axis=0, return_inverse=True
        )
        points = _invert_points(_max_abs_scale(unique_vectors))
        # Insert the point nearest the centroid first, then the rest in random order.
        order = np.random.default_rng(0).permutation(len(points))
        order = np.roll(
            order, -np.square(points - points.mean(axis=0)).sum(axis=1)[order].argmin()
        )
        graph = build_graph(points[order], settings)

        node_ids = np.argsort(order)[node_ids.ravel()]
        rows_by_node = np.argsort(node_ids, kind="stable")
        offsets = lengths_to_offsets(np.bincount(node_ids))
        is_edge = graph != NO_NODE
        return (
            shard.select(["shard", "dimension", "embedding"])
            .take(rows_by_node[offsets[:-1]])
            .append_column("node", pa.array(np.arange(len(graph)), pa.int32()))
            .append_column(
                "vec_ids",
                to_list_array(shard["vec_id"].to_numpy()[rows_by_node], offsets),
            )
            .append_column(
                "neighbours",
                to_list_array(graph[is_edge], lengths_to_offsets(is_edge.sum(axis=1))),
            )
        )

    prepare_workers(corpus_df.sparkSession)
    vectors = prepare_vectors(_drop_zero_vectors(corpus_df))
    num_shards = vectors.parts(shard_rows)
    schema = (
        f"shard int, dimension int, embedding {dict(vectors.table.dtypes)['embedding']},"
        " node int, vec_ids array<long>, neighbours array<int>"
    )
    sharded_df = partition_by_id(vectors, "shard", num_shards).repartitionById(
        num_shards, "shard"
    )
    return stage(
        sharded_df.groupBy("shard", "dimension").applyInArrow(build_shard_index, schema)
    )


def search_graph_index(
    index_df: DataFrame,
    queries_df: DataFrame,
    k: int,
    beam_width: int = 128,
    block_rows: int = 2**16,
) -> DataFrame:
    """Return ``(query_id, rank, vec_id, score)`` for each query's approximate top ``k`` matches.

    A larger ``beam_width`` improves recall. Scores are double-precision inner products of the
    original vectors, and ties go to the smaller id. A query never matches its own id, and returns
    all candidates if there are fewer than ``k``. Queries are filtered like the indexed rows.
    """

    def search_shard(
        block: np.ndarray, shard: pa.Table, top_k: int
    ) -> Iterator[Matches]:
        shard = shard.sort_by("node")
        vectors = to_embedding_matrix(shard).astype(float)
        points = _max_abs_scale(vectors)
        graph = _to_neighbour_matrix(shard["neighbours"].combine_chunks())
        id_lists = shard["vec_ids"].combine_chunks()
        ids = id_lists.flatten().to_numpy()
        id_counts = id_lists.value_lengths().to_numpy()
        id_offsets = lengths_to_offsets(id_counts)
        zero_penalties = np.zeros(len(points), np.float32)
        for start in range(0, len(block), BATCH_ROWS):
            query_batch = block[start : start + BATCH_ROWS]
            candidates = beam_search(
                graph,
                points,
                zero_penalties,
                _max_abs_scale(query_batch, 1),
                max(beam_width, top_k),
            )
            query_idx = np.nonzero(candidates != NO_NODE)[0]
            nodes = candidates[candidates != NO_NODE]
            scores = (vectors[nodes] * query_batch[query_idx]).sum(axis=1)
            match_counts = np.minimum(id_counts[nodes], top_k)
            matched_ids = ids[concat_ranges(id_offsets[nodes], match_counts)]
            yield Matches(
                np.repeat(start + query_idx, match_counts),
                matched_ids,
                np.repeat(scores, match_counts),
            )

    num_shards = 1 + (index_df.agg(F.max("shard")).first()[0] or 0)
    return search_shards(
        _drop_zero_vectors(queries_df),
        index_df,
        num_shards,
        search_shard,
        k,
        pa.float64(),
        block_rows,
    )


def recall(approx_df: DataFrame, exact_df: DataFrame) -> float:
    """Return the fraction of exact ``(query_id, vec_id)`` matches retrieved, or 1 if none exist."""
    hits_df = approx_df.select("query_id", "vec_id", F.lit(1).alias("hit"))
    recall_df = exact_df.join(hits_df, ["query_id", "vec_id"], "left").agg(
        F.avg(F.zeroifnull("hit"))
    )
    return recall_df.fillna(1.0).first()[0]


def _drop_zero_vectors(df: DataFrame) -> DataFrame:
    return df.filter(F.exists("embedding", lambda value: value != 0))


def _max_abs_scale(vectors: np.ndarray, axis: int | None = None) -> np.ndarray:
    """Scale to a maximum absolute value of 1, globally or along ``axis``, and cast to float32."""
    return (vectors / np.abs(vectors).max(axis=axis, keepdims=True)).astype(np.float32)


def _invert_points(points: np.ndarray) -> np.ndarray:
    return points / np.maximum(
        np.square(points).sum(axis=1, keepdims=True), MIN_SQUARED_NORM
    )


def _to_neighbour_matrix(neighbours: pa.ListArray) -> np.ndarray:
    degrees = neighbours.value_lengths().to_numpy()
    graph = np.full((len(degrees), degrees.max()), NO_NODE, np.int32)
    graph[np.arange(graph.shape[1]) < degrees[:, None]] = neighbours.flatten()
    return graph
