"""A toxicity classifier trained with weak supervision.

1. Noisy labelling functions (``voters``) are applied to every document.
2. A generative ``label_model`` learns their accuracies and correlations from all the votes.
3. A linear classifier is trained on the label model's posteriors. It uses every word in a text, so
   it also learns words that are in no lexicon but co-occur with lexicon terms.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm.arrays import to_binary_array, from_binary_array, sorted_distinct
from tillhouse.llm.examples import sample_labelled_documents
from tillhouse.llm.label_model import LabelModel, fit_label_model
from tillhouse.llm.logistic import fit_logistic, sigmoid
from tillhouse.llm.tasks import (
    Batches,
    chunked_arrow_udf,
    count_indexes,
    map_chunks,
    sanitize_text,
)
from tillhouse.llm.voters import (
    LEXICONS,
    TOXIC_VOTERS,
    VOTERS,
    Evidence,
    Voters,
    induce_voters,
)
from tillhouse.llm.words import hash_words
from tillhouse.sources.scratch import releasing_scratch, stage

WORD_BUCKET = np.dtype("<u2")
WORD_BUCKETS = 2**15
# Intercept, text length, hit count, hit rate, per-lexicon hit rates, and votes.
SUMMARY_FEATURES = 4 + len(LEXICONS) + len(VOTERS)
SUMMARY_PENALTY = 0.1
WORD_PENALTY = 1.0
VOTE_BITS = 1 << np.arange(len(VOTERS))


class Features(NamedTuple):
    """Dense summary features and an L2-normalized, hashed binary bag of words for each text."""

    summary: np.ndarray
    buckets: np.ndarray
    bounds: np.ndarray

    def margins(self, weights: np.ndarray) -> np.ndarray:
        word_weights = np.append(weights[SUMMARY_FEATURES:].take(self.buckets), 0)
        sums = np.add.reduceat(word_weights, self.bounds[:-1])
        return self.summary @ weights[:SUMMARY_FEATURES] + sums * self._scales()

    def gradient(self, residuals: np.ndarray) -> np.ndarray:
        scaled_residuals = np.repeat(residuals * self._scales(), np.diff(self.bounds))
        word_gradient = np.bincount(self.buckets, scaled_residuals, WORD_BUCKETS)
        return np.concatenate([residuals @ self.summary, word_gradient])

    def _scales(self) -> np.ndarray:
        sizes = np.diff(self.bounds)
        return (sizes > 0) / np.sqrt(np.maximum(sizes, 1))


@dataclass(frozen=True)
class ToxicityModel:
    """The voters, the fitted label model and the linear classifier's weights."""

    voters: Voters
    label_model: LabelModel
    weights: np.ndarray

    def score(self, text: Column | str) -> Column:
        """Return the probability that the whole text is toxic, or 0 if it is null or has no words."""
        broadcast_model = SparkSession.active().sparkContext.broadcast(self)
        score_udf = chunked_arrow_udf(
            lambda texts: pa.array(broadcast_model.value.classify(texts)), "double"
        )
        return score_udf(sanitize_text(text))

    def classify(self, texts: pa.Array) -> np.ndarray:
        features = _build_features(self.voters.examine(texts))
        return (
            sigmoid(features.margins(self.weights)) * (np.diff(features.bounds) > 0)
        ).round(9)


@releasing_scratch()
def fit_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    label: str = "toxic",
    max_examples: int = 10_000,
    max_terms: int = 5_000,
) -> ToxicityModel:
    """Train on ``(doc_id, text)`` rows, with ``labels`` marking a subset as toxic (1) or clean (0).

    Up to ``max_examples`` labelled documents, selected by ``sample_labelled_documents``, are used
    to build lexicons of up to ``max_terms`` terms and to anchor the label model. Without labels,
    only the fixed voters are used. The label model is fitted to the votes on all documents. The
    classifier is fitted to its posteriors on a separate sample of up to ``max_examples`` distinct
    texts, labelled or not. Null text is treated as empty, and other columns are ignored.
    """
    examples_df = stage(
        sample_labelled_documents(documents, labels, label, max_examples)
    )
    voters = induce_voters(examples_df, max_terms)
    texts_df = documents.select(sanitize_text("text").alias("text"))

    def pack_votes(chunk: pa.RecordBatch) -> np.ndarray:
        return voters.examine(chunk["text"]).spoke @ VOTE_BITS

    def add_vote_patterns(chunks: Batches) -> Batches:
        for chunk in chunks:
            yield chunk.drop_columns("text").append_column(
                "pattern", pa.array(pack_votes(chunk))
            )

    pattern_counts = count_indexes(texts_df, pack_votes, 2 ** len(VOTERS))
    labelled_votes = map_chunks(
        examples_df, add_vote_patterns, "key long, label double, pattern long"
    )
    labelled_votes = labelled_votes.toArrow().sort_by("key")
    label_model = fit_label_model(
        _unpack_votes(np.flatnonzero(pattern_counts)),
        pattern_counts[pattern_counts > 0],
        np.isin(VOTERS, TOXIC_VOTERS),
        _unpack_votes(labelled_votes["pattern"].to_numpy()),
        labelled_votes["label"].to_numpy(),
    )

    features = _sample_features(
        texts_df, voters, max_examples, int(pattern_counts.sum())
    )
    posteriors = label_model.posterior(features.summary[:, -len(VOTERS) :])
    penalties = np.repeat(
        [SUMMARY_PENALTY, WORD_PENALTY], [SUMMARY_FEATURES, WORD_BUCKETS]
    )
    weights = fit_logistic(features.margins, features.gradient, posteriors, penalties)
    return ToxicityModel(voters, label_model, weights)


def _unpack_votes(patterns: np.ndarray) -> np.ndarray:
    return patterns[:, None] & VOTE_BITS > 0


def _build_features(evidence: Evidence) -> Features:
    words = evidence.words
    word_counts = np.diff(words.bounds)
    hits = np.column_stack([evidence.hits, evidence.lexicon_hits])
    hit_rates = 100 * hits / np.maximum(word_counts, 1)[:, None]
    numeric_features = np.column_stack([word_counts / 100, evidence.hits, hit_rates])
    summary = np.column_stack(
        [np.ones(len(word_counts)), np.log1p(numeric_features), evidence.spoke]
    )

    buckets = (hash_words(words.distinct) % WORD_BUCKETS).astype(int)
    flat_idx = sorted_distinct(words.owners * WORD_BUCKETS + buckets[words.codes])
    offsets = np.searchsorted(flat_idx, np.arange(len(word_counts) + 1) * WORD_BUCKETS)
    return Features(summary, flat_idx % WORD_BUCKETS, offsets)


def _sample_features(
    texts: DataFrame, voters: Voters, limit: int, total_rows: int
) -> Features:
    """Return features for up to ``limit`` distinct texts, sampled by lowest hash."""

    def extract_features(chunks: Batches) -> Batches:
        for chunk in chunks:
            summary, buckets, offsets = _build_features(voters.examine(chunk["text"]))
            yield pa.record_batch(
                {
                    "key": chunk["key"],
                    "summary": [row.tobytes() for row in summary],
                    "buckets": to_binary_array(buckets.astype(WORD_BUCKET), offsets),
                }
            )

    hashed_df = texts.withColumn("key", F.shiftrightunsigned(F.xxhash64("text"), 1))
    sampled_df = hashed_df.filter(F.col("key") <= 2.0**63 * limit / max(total_rows, 1))
    features_df = map_chunks(
        sampled_df, extract_features, "key long, summary binary, buckets binary"
    )
    table = features_df.distinct().orderBy("key").limit(limit).toArrow()
    summary, _ = from_binary_array(table["summary"].combine_chunks(), np.float64)
    buckets, offsets = from_binary_array(table["buckets"].combine_chunks(), WORD_BUCKET)
    return Features(summary.reshape(-1, SUMMARY_FEATURES), buckets.astype(int), offsets)
