"""Exact, tiled similarity verification for the members of candidate bundle pairs.

A bundle too large for one task is split into cells, and a tile is a pair of cells. Each shingle set
is sent to a tile once, and the task computes all pairwise intersections with a matrix product. This
keeps a large cluster of near-duplicates from skewing one task or exploding into one row per pair.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from tillhouse.llm.components import find_component_roots
from tillhouse.llm.shingles import Similarity, intersection_sizes, shingle_sets
from tillhouse.llm.tasks import Batches, map_chunks
from tillhouse.sources.scratch import stage, stage_with_count, stage_with_metric

# Broadcast up to this many join keys to avoid shuffling the texts; above that, use a regular join.
MAX_BROADCAST_KEYS = 1_000_000
CELLS_PER_BUNDLE = 2**30
TILES_PER_TASK = 2
MAX_SPLIT_FACTOR = 8


class _TileMatches(NamedTuple):
    """A tile's members, with the indices, intersection size and union size of each matching pair."""

    members: list[dict]
    first: np.ndarray
    second: np.ndarray
    intersection: np.ndarray
    union: np.ndarray

    def column(self, name: str) -> pa.Array:
        return pa.array(map(itemgetter(name), self.members), pa.int64())


def estimate_bundle_loads(sets: DataFrame, similarity: Similarity) -> DataFrame:
    """Return ``(bundle, load)``, where ``load`` is the number of cells the bundle's sets would fill."""
    min_shingles = F.lit(similarity.cell_shingles / similarity.cell_sets)
    load = F.sum(F.greatest("n_shingles", min_shingles)) / similarity.cell_shingles
    return sets.groupBy("bundle").agg(load.alias("load"))


def assign_sets_to_tiles(
    sets: DataFrame,
    bundle_pairs: DataFrame,
    similarity: Similarity,
    scouting: bool = False,
) -> DataFrame:
    """Return one row per set and assigned tile. The tiles cover each member pair exactly once.

    With ``scouting``, generate only a linear number of tiles: adjacent cells within a bundle, and
    the first cells of each pair of distinct bundles.
    """
    splits_df = _plan_bundle_splits(sets, similarity)
    num_cells = F.coalesce("cells", F.lit(1))
    tiles = bundle_pairs
    left = F.col("left")
    right = F.col("right")
    if scouting:
        tiles = tiles.join(splits_df.toDF("left", "cells"), "left", "left")
        same_bundle = (left == right).cast("long")
        tiles = tiles.withColumn(
            "step", F.explode(F.sequence(F.lit(0), same_bundle * (num_cells - 2)))
        )
        cell_indices = {"left": F.col("step"), "right": F.col("step") + same_bundle}
        tiles = tiles.withColumns(
            {side: _cell_id(side, index) for side, index in cell_indices.items()}
        )
    else:
        for side in ("left", "right"):
            all_cells = F.explode(
                F.sequence(_cell_id(side, 0), _cell_id(side, num_cells - 1))
            )
            tiles = tiles.join(splits_df.toDF(side, "cells"), side, "left")
            tiles = tiles.withColumn(side, all_cells).drop("cells")

    assigned_cell = _cell_id("bundle", F.pmod(F.xxhash64("digest"), num_cells))
    return (
        tiles.filter(left <= right)
        .select(
            left, right, F.explode(F.array_distinct(F.array(left, right))).alias("cell")
        )
        .join(
            sets.join(splits_df, "bundle", "left").withColumn("cell", assigned_cell),
            "cell",
        )
        .select(left, right, "cell", "node", "digest", "copies", "first_row.*")
    )


def fill_tiles(seats: DataFrame, texts: DataFrame, width: int) -> DataFrame:
    """Join shingles to the tile assignments in ``seats`` and partition by tile.

    Only the assigned sets are shuffled or staged in full.
    """

    def compute_shingles(chunks: Batches) -> Batches:
        for chunk in chunks:
            sets = [
                shingles.tobytes() for shingles in shingle_sets(chunk["text"], width)
            ]
            yield pa.record_batch(
                {"digest": list(map(xxh3_128_digest, sets)), "shingles": sets}
            )

    seats, row_count = stage_with_count(seats)
    row_hash = F.xxhash64("doc_id", "text_hash")
    keys_df = broadcast_if_small(
        seats.select(row_hash.alias("wanted")).distinct(), row_count
    )
    matched_df = texts.join(keys_df, row_hash == F.col("wanted"), "left_semi").select(
        "text"
    )
    sets = stage(
        map_chunks(
            matched_df, compute_shingles, "digest binary, shingles binary"
        ).distinct()
    )
    return (
        seats.join(sets, "digest")
        .select("left", "right", "cell", "node", "copies", "shingles", "doc_id")
        .repartition("left", "right")
        .sortWithinPartitions("left", "right", "node")
    )


def find_similar_pairs(tiles: DataFrame, threshold: Fraction) -> DataFrame:
    """Return ``(a, b, intersection, union)`` per matching pair, using each set's lowest document id."""

    def emit_pairs(chunks: Batches) -> Batches:
        for matches in _verify_candidate_pairs(chunks, threshold):
            doc_ids = matches.column("doc_id")
            pair_ids = {
                "a": doc_ids.take(matches.first),
                "b": doc_ids.take(matches.second),
            }
            yield pa.record_batch(
                pair_ids
                | {"intersection": matches.intersection, "union": matches.union}
            )

    return map_chunks(
        tiles, emit_pairs, "a long, b long, intersection long, union long"
    )


def find_tile_components(tiles: DataFrame, threshold: Fraction) -> DataFrame:
    """Return each matched ``node`` with its connected component ``root`` and ``links`` count, per tile."""

    def compute_components(chunks: Batches) -> Batches:
        for matches in _verify_candidate_pairs(chunks, threshold):
            nodes = matches.column("node").to_numpy()
            copies = matches.column("copies").to_numpy()
            degrees = np.zeros_like(copies)
            np.add.at(degrees, matches.first, copies[matches.second])
            np.add.at(degrees, matches.second, copies[matches.first])
            roots = nodes[
                find_component_roots(matches.first, matches.second, len(nodes))
            ]
            yield pa.record_batch(
                {"node": nodes, "root": roots, "links": degrees}
            ).filter(degrees > 0)

    return stage(
        map_chunks(tiles, compute_components, "node long, root long, links long")
    )


def broadcast_if_small(keys: DataFrame, rows: int) -> DataFrame:
    return F.broadcast(keys) if rows <= MAX_BROADCAST_KEYS else keys


def _cell_id(bundle: str, cell_index: Column | int) -> Column:
    return F.col(bundle).cast("long") * CELLS_PER_BUNDLE + cell_index


def _plan_bundle_splits(sets: DataFrame, similarity: Similarity) -> DataFrame:
    """Return ``(bundle, cells)`` for the bundles that may be split into multiple cells.

    If a few large bundles would occupy only a few tasks, they are split further than memory limits
    require to improve parallelism. This adds at most a few tiles per task.
    """
    load = F.col("load")
    large_bundles_df, estimated_tiles = stage_with_metric(
        estimate_bundle_loads(sets, similarity).filter(load > 1 / MAX_SPLIT_FACTOR),
        F.sum(load * load / 2),
    )
    num_tasks = int(sets.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    split_factor = np.clip(
        np.sqrt(TILES_PER_TASK * num_tasks / (estimated_tiles or 1)),
        1,
        MAX_SPLIT_FACTOR,
    )
    return large_bundles_df.select(
        "bundle", F.ceil(load * float(split_factor)).alias("cells")
    )


def _verify_candidate_pairs(
    chunks: Batches, threshold: Fraction
) -> Iterator[_TileMatches]:
    rows = (row for chunk in chunks for row in chunk.to_pylist())
    for (left, right), tile_rows in groupby(rows, itemgetter("left", "right")):
        members = list(tile_rows)
        sets = [np.frombuffer(member["shingles"], np.int64) for member in members]
        sizes = np.array(list(map(len, sets)))
        cells = np.array([member["cell"] for member in members])
        left_idx = np.flatnonzero(cells == left)
        right_idx = np.flatnonzero(cells == right)
        intersection = intersection_sizes(sets, left_idx, right_idx)
        union = sizes[left_idx, None] + sizes[right_idx] - intersection
        is_match = intersection * threshold.denominator >= union * threshold.numerator
        pairs = np.nonzero(np.triu(is_match, 1) if left == right else is_match)
        if len(pairs[0]):
            yield _TileMatches(
                members,
                left_idx[pairs[0]],
                right_idx[pairs[1]],
                intersection[pairs],
                union[pairs],
            )
