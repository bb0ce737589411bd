"""Shared vector search helpers: search every shard with every query block and merge the results.

Either side can be arbitrarily large, so neither is broadcast. Each task processes one block and one
shard and emits a top-k list per query. A tree aggregation with bounded fan-in merges the lists.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.arrays import lengths_to_offsets, to_list_array
from tillhouse.llm.tasks import prepare_workers
from tillhouse.sources.scratch import stage_with_metric

# Approximate limit on vector components per query block or shard: 32 MB as doubles.
VALUES_PER_PARTITION = 2**22
MERGE_FAN_IN = 16


class Matches(NamedTuple):
    """Candidate matches as parallel arrays: query index within the block, vector id and score."""

    query: np.ndarray
    vec_id: np.ndarray
    score: np.ndarray


class Vectors(NamedTuple):
    """A staged ``(vec_id, embedding, dimension)`` table with its row and component counts."""

    table: DataFrame
    rows: int
    values: int

    def parts(self, max_rows: int) -> int:
        return max(
            math.ceil(self.rows / max_rows),
            math.ceil(self.values / VALUES_PER_PARTITION),
            1,
        )


# Takes a query block, a shard and a match count; returns at least that many matches per query.
ShardSearch = Callable[[np.ndarray, pa.Table, int], Iterable[Matches]]


def prepare_vectors(df: DataFrame) -> Vectors:
    """Stage rows with an id and a finite vector, deduplicated to the greatest vector per id."""
    is_finite = F.forall(
        "embedding", lambda value: F.abs(value.cast("double")) < math.inf
    )
    table, (num_rows, num_values) = stage_with_metric(
        df.filter(F.col("vec_id").isNotNull() & is_finite)
        .groupBy(F.col("vec_id").cast("long").alias("vec_id"))
        .agg(F.max("embedding").alias("embedding"))
        .withColumn("dimension", F.size("embedding")),
        F.array(F.count("*"), F.sum("dimension")),
    )
    return Vectors(table, num_rows, num_values or 0)


def partition_by_id(
    vectors: Vectors, output_col: str, num_partitions: int
) -> DataFrame:
    """Assign partitions by hash of id, so that duplicate vectors do not cause skew."""
    return vectors.table.withColumn(
        output_col, F.pmod(F.xxhash64("vec_id"), num_partitions).cast("int")
    )


def to_embedding_matrix(table: pa.Table) -> np.ndarray:
    """Convert the ``embedding`` column to a matrix. All vectors must have the same dimension."""
    values = table["embedding"].combine_chunks().flatten().to_numpy()
    return values.reshape(len(table), len(values) // len(table))


def search_shards(
    queries: DataFrame,
    shards: DataFrame,
    num_shards: int,
    search_fn: ShardSearch,
    k: int,
    score_type: pa.DataType,
    block_rows: int,
) -> DataFrame:
    """Return each query's top ``k`` non-self matches as ``(query_id, rank, vec_id, score)``."""
    spark_type = "long" if score_type == pa.int64() else "double"
    # Ids are bitwise inverted so that a descending sort breaks ties by the smaller id.
    entry_type = pa.struct({"score": score_type, "flipped_id": pa.int64()})
    schema = pa.schema(
        {"query_id": pa.int64(), "branch": pa.int32(), "top": pa.list_(entry_type)}
    )

    def search_block(block: pa.Table, shard: pa.Table) -> pa.Table:
        results = [schema.empty_table()]
        if len(block) and len(shard):
            query_ids = block["vec_id"].to_numpy()
            branch = shard["shard"][0].as_py()
            for matches in search_fn(to_embedding_matrix(block), shard, k + 1):
                query_idx, vec_id, score = _top_k_excluding_self(matches, query_ids, k)
                matched_idx, lengths = np.unique(query_idx, return_counts=True)
                entries = pa.StructArray.from_arrays(
                    [score, ~vec_id], fields=list(entry_type)
                )
                top_k = to_list_array(entries, lengths_to_offsets(lengths))
                results.append(
                    pa.table(
                        [query_ids[matched_idx], [branch] * len(top_k), top_k], schema
                    )
                )
        return pa.concat_tables(results).combine_chunks()

    prepare_workers(queries.sparkSession)
    query_vectors = prepare_vectors(queries)
    num_blocks = query_vectors.parts(block_rows)
    group_keys = ("block", "shard", "dimension")
    shard_ids, block_ids = (
        F.sequence(F.lit(0), F.lit(n - 1)) for n in (num_shards, num_blocks)
    )
    partial_top_k = (
        partition_by_id(query_vectors, "block", num_blocks)
        .withColumn("shard", F.explode(shard_ids))
        .groupBy(*group_keys)
        .cogroup(shards.withColumn("block", F.explode(block_ids)).groupBy(*group_keys))
        .applyInArrow(
            search_block,
            f"query_id long, branch int, top array<struct<score: {spark_type}, flipped_id: long>>",
        )
    )
    ranked = _merge_top_k(partial_top_k, num_shards, k).select(
        "query_id", F.posexplode("top")
    )
    vec_id = F.bitwise_not("col.flipped_id").alias("vec_id")
    return ranked.select(
        "query_id", (F.col("pos") + 1).alias("rank"), vec_id, "col.score"
    )


def _top_k_excluding_self(matches: Matches, query_ids: np.ndarray, k: int) -> Matches:
    order = np.lexsort((~matches.vec_id, matches.score, -matches.query))[::-1]
    order = order[matches.vec_id[order] != query_ids[matches.query[order]]]
    query_idx = matches.query[order]
    order = order[np.arange(len(query_idx)) - np.searchsorted(query_idx, query_idx) < k]
    return Matches(*(column[order] for column in matches))


def _merge_top_k(top_k: DataFrame, num_branches: int, k: int) -> DataFrame:
    merged = F.slice(F.sort_array(F.flatten(F.collect_list("top")), asc=False), 1, k)
    while num_branches > 1:
        parent = F.floor(F.col("branch") / MERGE_FAN_IN).alias("branch")
        top_k = top_k.groupBy("query_id", parent).agg(merged.alias("top"))
        num_branches = math.ceil(num_branches / MERGE_FAN_IN)
    return top_k
