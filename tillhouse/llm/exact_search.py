"""Exact top-k inner product search, using tiled matrix products and per-tile partial selection."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from tillhouse.llm.vectors import (
    Matches,
    partition_by_id,
    to_embedding_matrix,
    search_shards,
    prepare_vectors,
)

TILE_QUERIES = 256
TILE_ROWS = 4096


def exact_top_k(
    queries_df: DataFrame,
    corpus_df: DataFrame,
    k: int,
    shard_rows: int = 2**16,
    block_rows: int = 2**16,
) -> DataFrame:
    """Return ``(query_id, rank, vec_id, score)`` for each query's ``k`` largest inner products.

    Both inputs need ``(vec_id, embedding)``; other columns are ignored. Ties go to the smaller id,
    and a query never matches its own id. If both inputs have integer components, scores are exact
    longs, clipped to that type's range; otherwise they are doubles.

    Rows with a null id, a null vector, or a null or non-finite component are dropped. Ids are
    deduplicated by keeping the greatest vector. Vectors of different dimensions are not compared.
    A query with fewer than ``k`` candidates returns all of them.
    """
    element_types = (
        df.schema["embedding"].dataType.elementType for df in (queries_df, corpus_df)
    )
    is_integral = all(
        isinstance(element_type, IntegralType) for element_type in element_types
    )
    vectors = prepare_vectors(corpus_df)
    parallelism = corpus_df.sparkSession.sparkContext.defaultParallelism
    num_shards = max(
        vectors.parts(shard_rows), min(parallelism, vectors.parts(TILE_ROWS))
    )
    sharded_df = partition_by_id(vectors, "shard", num_shards)
    score_type = pa.int64() if is_integral else pa.float64()
    return search_shards(
        queries_df, sharded_df, num_shards, _search_tiles, k, score_type, block_rows
    )


def quantize(vector: Column | str, scale: int) -> Column:
    """Quantize each component to ``floor(scale * x)``, or null if it is not finite."""

    def quantize_component(value: Column) -> Column:
        as_double = value.cast("double")
        return F.when(F.abs(as_double) < math.inf, F.floor(as_double * scale))

    return F.transform(vector, quantize_component)


def _search_tiles(block: np.ndarray, shard: pa.Table, k: int) -> Iterator[Matches]:
    shard = shard.sort_by("vec_id")
    vectors = to_embedding_matrix(shard)
    ids = shard["vec_id"].to_numpy()
    matmul = _select_matmul(block, vectors)
    for query_offset in range(0, len(block), TILE_QUERIES):
        queries = block[query_offset : query_offset + TILE_QUERIES]
        top_scores, top_ids = [], []
        for row_offset in range(0, len(vectors), TILE_ROWS):
            scores = matmul(queries, vectors[row_offset : row_offset + TILE_ROWS].T)
            top_indices = _top_k_indices(scores, k)
            top_scores.append(np.take_along_axis(scores, top_indices, axis=1))
            top_ids.append(ids[row_offset + top_indices])
        scores = np.hstack(top_scores)
        query_idx = np.repeat(query_offset + np.arange(len(queries)), scores.shape[1])
        yield Matches(query_idx, np.hstack(top_ids).ravel(), scores.ravel())


def _select_matmul(
    *matrices: np.ndarray,
) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    """Select the fastest matrix multiplication that is exact for integers of this magnitude."""
    if any(matrix.dtype.kind != "i" for matrix in matrices):
        return lambda a, b: a.astype(float) @ b.astype(float)
    max_abs = (
        max(int(matrix.max(initial=0)), -int(matrix.min(initial=0)))
        for matrix in matrices
    )
    if math.prod(max_abs) * matrices[0].shape[1] < 2**53:
        return lambda a, b: (a.astype(float) @ b.astype(float)).astype(np.int64)
    return (
        lambda a, b: (a.astype(object) @ b).clip(-(2**63), 2**63 - 1).astype(np.int64)
    )


def _top_k_indices(scores: np.ndarray, k: int) -> np.ndarray:
    """Return each row's top ``k`` column indices without sorting; ties go to the lower index."""
    k = min(k, scores.shape[1])
    kth_score = np.partition(scores, -k)[:, [-k]]
    selected = scores >= kth_score
    excess = np.count_nonzero(selected, axis=1) - k
    tied_rows = np.flatnonzero(excess)
    is_tied = scores[tied_rows] == kth_score[tied_rows]
    reverse_tie_rank = np.cumsum(is_tied[:, ::-1], axis=1)[:, ::-1]
    selected[tied_rows] &= ~is_tied | (reverse_tie_rank > excess[tied_rows, None])
    return (np.flatnonzero(selected) % scores.shape[1]).reshape(-1, k)
