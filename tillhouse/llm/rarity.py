"""Corpus-wide shingle frequencies, which define the global order used for prefix filtering.

Any order finds every similar pair, but the more accurately it ranks rare shingles, the fewer false
positives pass the filter. A hashed counter table estimates frequencies without shuffling shingles.
If the corpus overloads the table, shingles are counted exactly and the counts joined to the texts.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.arrays import lengths_to_offsets
from tillhouse.llm.shingles import shingle_sets
from tillhouse.llm.tasks import Batches, count_indexes, map_chunks
from tillhouse.operators.hot_keys import salted_join
from tillhouse.sources.scratch import release, stage

# At this mean load, collision noise is about 64, enough to mask a passage shared by 64 texts.
MAX_SHINGLES_PER_COUNTER = 4096


class ShingleFrequencies(NamedTuple):
    """The texts, and a function mapping a chunk and its shingle sets to per-set frequencies."""

    texts: DataFrame
    frequencies: Callable[[pa.RecordBatch, list[np.ndarray]], Iterator[np.ndarray]]


def count_shingles(texts: DataFrame, width: int, counters: int) -> ShingleFrequencies:
    """Compute one global frequency per shingle over all ``(doc_id, text_hash, text)`` rows."""

    def get_counter_indices(chunk: pa.RecordBatch) -> np.ndarray:
        return np.concatenate(shingle_sets(chunk["text"], width)) % counters

    counts = count_indexes(texts.select("text"), get_counter_indices, counters)
    if counts.mean() > MAX_SHINGLES_PER_COUNTER:
        return ShingleFrequencies(
            _with_repeated_shingles(texts, width), _exact_frequencies
        )
    # Only the order matters, and ranks in a narrow dtype are faster to broadcast, look up and sort.
    distinct_counts = np.unique(counts)
    ranks = np.searchsorted(distinct_counts, counts).astype(
        np.min_scalar_type(len(distinct_counts))
    )
    ranks_bc = texts.sparkSession.sparkContext.broadcast(ranks)
    return ShingleFrequencies(
        texts,
        lambda _, sets: (ranks_bc.value[shingles % counters] for shingles in sets),
    )


def _with_repeated_shingles(texts: DataFrame, width: int) -> DataFrame:
    """Add ``repeated``: the shingles shared with other texts, each with its document frequency."""

    def explode_shingles(chunks: Batches) -> Batches:
        for chunk in chunks:
            sets = shingle_sets(chunk["text"], width)
            text_hashes = np.repeat(chunk["text_hash"].to_numpy(), list(map(len, sets)))
            yield pa.record_batch(
                {"text_hash": text_hashes, "shingle": np.concatenate(sets)}
            )

    distinct_texts = texts.select("text_hash", "text").distinct()
    text_shingles = stage(
        map_chunks(distinct_texts, explode_shingles, "text_hash long, shingle long")
    )
    repeated = stage(
        text_shingles.groupBy("shingle").count().filter(F.col("count") > 1)
    )
    repeated_by_text = stage(
        salted_join(text_shingles, repeated, spread_by="text_hash", how="inner")
        .groupBy("text_hash")
        .agg(F.collect_set(F.struct("shingle", "count")).alias("repeated"))
    )
    release(text_shingles, repeated)
    return salted_join(texts, repeated_by_text, spread_by="doc_id")


def _exact_frequencies(
    chunk: pa.RecordBatch, sets: list[np.ndarray]
) -> Iterator[np.ndarray]:
    repeated, counts = (
        field.to_numpy() for field in chunk["repeated"].flatten().flatten()
    )
    offsets = lengths_to_offsets(
        chunk["repeated"].value_lengths().fill_null(0).to_numpy()
    )
    for shingles, start, stop in zip(sets, offsets, offsets[1:]):
        _, shingle_idx, repeated_idx = np.intersect1d(
            shingles, repeated[start:stop], assume_unique=True, return_indices=True
        )
        frequencies = np.ones(len(shingles), np.int64)
        frequencies[shingle_idx] = counts[start + repeated_idx]
        yield frequencies
