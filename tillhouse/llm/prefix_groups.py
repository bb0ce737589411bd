"""Candidate filter for the grouped prefix join (Bouros, Ge and Mamoulis, 2012); no false negatives.

With shingles in a global order, rarest first, two similar sets must share a shingle among their
first few, their prefixes. Sets with the same prefix and size form a group and are filtered once.

Near-duplicates of a text produce many groups, every pair of which would pass the filter. Each group
is therefore assigned to a bundle, keyed by a min-hash of the shingles after its prefix, which
near-duplicates usually share. Most bundles contain one group. The groups of a larger bundle are
filtered together using their loosest bounds.
"""

from __future__ import annotations

from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from tillhouse.llm.arrays import from_binary_array, offsets_to_parent_indices
from tillhouse.llm.rarity import count_shingles
from tillhouse.llm.shingles import shingle_sets
from tillhouse.llm.tasks import Batches, map_chunks
from tillhouse.operators.hot_keys import salted_join
from tillhouse.sources.scratch import stage, stage_with_count

SIGNATURE_SCHEMA = "doc_id long, text_hash long, n_shingles long, digest binary, prefix binary, bundle int"
POSTING_SCHEMA = (
    "shingle long, bundle int, smallest long, largest long, reach long, sets long"
)
# Aggregations that merge postings with the same shingle and bundle.
POSTING_AGGREGATIONS = {
    "smallest": "min",
    "largest": "max",
    "reach": "max",
    "sets": "sum",
}


def compute_signatures(
    texts: DataFrame, width: int, threshold: Fraction, counters: int
) -> DataFrame:
    """Compute the set size, 128-bit digest, prefix and bundle per ``(doc_id, text_hash, text)``."""
    texts, get_frequencies = count_shingles(texts, width, counters)

    def get_prefix_and_bundle(
        shingles: np.ndarray, frequencies: np.ndarray
    ) -> tuple[bytes, int]:
        prefix_len = (
            len(shingles)
            + (-len(shingles) * threshold.numerator // threshold.denominator)
            + 1
        )
        order = np.argsort(frequencies, kind="stable")
        rarest = shingles[order[: 2 * prefix_len]]
        return rarest[:prefix_len].tobytes(), rarest[prefix_len - 1 :].min(
            initial=2**63 - 1
        )

    def build_signature_batches(chunks: Batches) -> Batches:
        for chunk in chunks:
            sets = shingle_sets(chunk["text"], width)
            prefixes, bundles = zip(
                *map(get_prefix_and_bundle, sets, get_frequencies(chunk, sets))
            )
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"],
                    "text_hash": chunk["text_hash"],
                    "n_shingles": list(map(len, sets)),
                    "digest": list(map(xxh3_128_digest, sets)),
                    "prefix": prefixes,
                    "bundle": np.array(bundles).astype(np.int32),
                }
            )

    return map_chunks(texts, build_signature_batches, SIGNATURE_SCHEMA)


def find_candidate_bundles(
    signatures: DataFrame, threshold: Fraction, cell_size: int
) -> DataFrame:
    """Return bundle pairs ``(left, right)``, with ``left <= right``, that may hold similar sets."""
    fingerprint = F.xxhash64("digest")
    groups = (
        signatures.filter(F.col("n_shingles") > 0)
        .groupBy("prefix", "n_shingles", "bundle")
        .agg((F.min(fingerprint) != F.max(fingerprint)).alias("has_several_sets"))
    )
    postings = map_chunks(
        groups, lambda chunks: _build_postings(chunks, threshold), POSTING_SCHEMA
    )
    sorted_postings = postings.repartition("shingle").sortWithinPartitions("shingle")
    shared_postings = stage(
        sorted_postings.mapInArrow(_drop_singleton_postings, POSTING_SCHEMA)
        .groupBy("shingle", "bundle")
        .agg(
            *(
                F.expr(f"{function}({name})").alias(name)
                for name, function in POSTING_AGGREGATIONS.items()
            )
        )
    )

    numer = threshold.numerator
    denom = threshold.denominator
    a, b = (
        {name: F.col(f"{side}.{name}") for name in shared_postings.columns}
        for side in "ab"
    )
    length_filter = (a["smallest"] * numer <= b["largest"] * denom) & (
        b["smallest"] * numer <= a["largest"] * denom
    )
    positional_filter = (a["smallest"] <= b["reach"]) & (b["smallest"] <= a["reach"])
    # For the set whose prefix ends first, the suffix has fewer than threshold * size shingles.
    scaled_max_overlap = (
        F.count("*") * denom + F.max(F.greatest(a["largest"], b["largest"])) * numer
    )
    min_size_sum = F.min(a["smallest"] + b["smallest"])
    overlap_filter = scaled_max_overlap * (numer + denom) > min_size_sum * numer * denom
    cross_bundle_pairs = (
        self_join_on_shingle(shared_postings, cell_size)
        .filter((a["bundle"] < b["bundle"]) & length_filter)
        .groupBy(a["bundle"].alias("left"), b["bundle"].alias("right"))
        .agg((F.bool_or(positional_filter) & overlap_filter).alias("passes"))
        .filter("passes")
        .select("left", "right")
    )
    multi_set_bundles = (
        shared_postings.filter(F.col("sets") > 1).select("bundle").distinct()
    )
    return cross_bundle_pairs.union(multi_set_bundles.select("bundle", "bundle"))


def self_join_on_shingle(postings: DataFrame, cell_size: int) -> DataFrame:
    """Self-join ``(shingle, bundle)`` rows on the shingle, aliasing the sides as ``a`` and ``b``.

    To limit skew, posting lists longer than ``cell_size`` are salted into cells of about that size.
    Each pair of cells is a separate join key, so no task receives all of a hot shingle's postings.
    """
    required_cells = F.ceil(F.count("*") / cell_size).alias("cells")
    hot_keys, n_hot_keys = stage_with_count(
        postings.groupBy("shingle").agg(required_cells).filter("cells > 1")
    )
    if not n_hot_keys:
        return postings.alias("a").join(postings.alias("b"), "shingle")
    n_cells = F.coalesce("cells", F.lit(1))
    salted = (
        salted_join(postings, hot_keys, spread_by="bundle")
        .withColumn("own", F.pmod(F.xxhash64("bundle"), n_cells))
        .withColumn("other", F.explode(F.sequence(F.lit(0), n_cells - 1)))
    )
    swapped = salted.withColumns({"own": F.col("other"), "other": F.col("own")})
    return salted.alias("a").join(swapped.alias("b"), ["shingle", "own", "other"])


def _build_postings(chunks: Batches, threshold: Fraction) -> Batches:
    """Build one posting per prefix shingle and bundle for each chunk of groups.

    ``reach`` is the maximum size of a similar set, assuming this is the first shingle the two sets
    share. ``sets`` is greater than 1 if the posting represents multiple distinct sets.
    """
    numer = threshold.numerator
    denom = threshold.denominator
    for chunk in chunks:
        shingles, offsets = from_binary_array(chunk["prefix"], np.int64)
        group_idx = offsets_to_parent_indices(offsets)
        sizes = chunk["n_shingles"].to_numpy()[group_idx]
        suffix_lengths = sizes - (np.arange(len(shingles)) - offsets[group_idx])
        postings = {
            "shingle": shingles,
            "bundle": chunk["bundle"].take(group_idx),
            "smallest": sizes,
            "largest": sizes,
            "reach": suffix_lengths * (numer + denom) // numer - sizes,
            "sets": pc.if_else(chunk["has_several_sets"], 2, 1).take(group_idx),
        }
        grouped = pa.table(postings).group_by(["shingle", "bundle"], use_threads=False)
        aggregated = grouped.aggregate(list(POSTING_AGGREGATIONS.items()))
        yield from aggregated.rename_columns(list(postings)).to_batches()


def _drop_singleton_postings(batches: Batches) -> Batches:
    """Drop most postings whose shingle is in only one set's prefix. Input must be sorted."""
    for batch in batches:
        # Keep the first and last rows, since their shingles may continue in an adjacent batch.
        same_shingle = np.concatenate(
            [[True], np.diff(batch["shingle"].to_numpy()) == 0, [True]]
        )
        yield batch.filter(
            same_shingle[:-1] | same_shingle[1:] | (batch["sets"].to_numpy() > 1)
        )
