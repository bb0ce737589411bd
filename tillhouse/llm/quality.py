"""A k-nearest-neighbours text quality classifier.

Texts are compared in a latent semantic space (Deerwester et al., 1990): TF-IDF vectors of hashed
terms, projected onto their top singular vectors. Terms cover words, word shapes, word lengths and
consecutive word repeats, so they capture style as well as topic. The vectors of a bounded sample
of labelled documents are broadcast, and texts are compared against all of them in blocks.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession

from tillhouse.llm.arrays import to_binary_array, lengths_to_offsets, flatten_bytes
from tillhouse.llm.examples import sample_labelled_documents
from tillhouse.llm.tasks import (
    Batches,
    chunked_arrow_udf,
    count_indexes,
    map_chunks,
    sanitize_text,
)
from tillhouse.llm.words import hash_words, split_words

# Term vector layout, in order: words, shapes, lengths and a single repeated-word term.
WORD_TERMS = 1522
SHAPE_TERMS = 509
LENGTH_TERMS = 16
TERMS = WORD_TERMS + SHAPE_TERMS + LENGTH_TERMS + 1
TERM_COUNT = np.dtype([("term", "<u2"), ("count", "<u4")])

TEXTS_PER_BLOCK = 128
POWER_ITERATIONS = 3
# Treat cosines within this tolerance as equal; rounding in a matrix product depends on other rows.
TOLERANCE = 1e-9


@dataclass(frozen=True)
class QualityModel:
    """Term weights, the latent basis, and the unit vectors and labels of the examples."""

    term_weights: np.ndarray
    basis: np.ndarray
    examples: np.ndarray
    labels: np.ndarray
    neighbours: int

    def score(self, text: Column | str) -> Column:
        """Return the cosine-weighted mean label of the nearest examples, from 0 to 1.

        The score uses the full text and no other column. Examples tied with the k-th neighbour are
        included, and those with a non-positive cosine are excluded. A text with no neighbours, such
        as a null or empty one, gets the mean of all labels, or 1 if there are no examples.
        """
        model_bc = SparkSession.active().sparkContext.broadcast(self)
        score_udf = chunked_arrow_udf(
            lambda texts: pa.array(model_bc.value.vote(texts)), "double"
        )
        return score_udf(sanitize_text(text))

    def embed(self, texts: pa.Array) -> np.ndarray:
        """Return each text's unit vector in the latent space, or zeros if it has no words."""
        return _l2_normalize(
            np.sqrt(count_terms(texts)) @ (self.term_weights[:, None] * self.basis)
        )

    def vote(self, texts: pa.Array) -> np.ndarray:
        if not len(self.labels):
            return np.ones(len(texts))
        vectors = self.embed(texts)
        scores = np.full(len(texts), self.labels.mean())
        kth = -min(self.neighbours, len(self.labels))
        for start in range(0, len(texts), TEXTS_PER_BLOCK):
            cosines = vectors[start : start + TEXTS_PER_BLOCK] @ self.examples.T
            cutoffs = np.maximum(
                np.partition(cosines, kth)[:, kth] - TOLERANCE, TOLERANCE
            )
            text_idx, example_idx = np.divmod(
                np.flatnonzero(cosines >= cutoffs[:, None]), len(self.labels)
            )
            weights = cosines[text_idx, example_idx]
            total_weight = np.bincount(text_idx, weights, len(cosines))
            positive_weight = np.bincount(
                text_idx, weights * self.labels[example_idx], len(cosines)
            )
            np.divide(
                positive_weight,
                total_weight,
                out=scores[start : start + len(total_weight)],
                where=total_weight > 0,
            )
        return scores.round(9)


def fit_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    max_examples: int = 10_000,
    dimensions: int = 48,
    neighbours: int = 9,
) -> QualityModel:
    """Fit a model on the ``(doc_id, text)`` rows that ``labels`` marks 1 (good) or 0 (bad).

    Document frequencies are computed over all documents. The basis and the examples come from at
    most ``max_examples`` labelled documents, chosen by ``sample_labelled_documents``, which bounds
    the data collected and broadcast. ``neighbours`` is capped at the cube root of the sample size,
    so that a rare type of low-quality text is not outvoted. Other columns are ignored.
    """
    texts = documents.select(sanitize_text("text").alias("text"))
    *doc_frequencies, n_docs = count_indexes(texts, _get_distinct_terms, TERMS + 1)
    term_weights = 1 + np.log((1 + n_docs) / (1 + np.array(doc_frequencies)))

    sample = sample_labelled_documents(documents, labels, label_col, max_examples)
    term_counts = map_chunks(
        sample, _sparse_counts, "key long, label double, terms binary"
    )
    table = term_counts.toArrow().sort_by("key")
    tfidf = np.zeros((len(table), TERMS), np.float32)
    for row, packed in zip(tfidf, table["terms"]):
        entries = np.frombuffer(packed.as_py(), TERM_COUNT)
        row[entries["term"]] = np.sqrt(entries["count"]) * term_weights[entries["term"]]

    basis = _top_singular_vectors(_l2_normalize(tfidf), dimensions)
    examples = _l2_normalize((tfidf @ basis).astype(float))
    neighbours = max(min(neighbours, int(np.cbrt(len(table)))), 1)
    return QualityModel(
        term_weights, basis, examples, table["label"].to_numpy(), neighbours
    )


def count_terms(texts: pa.Array) -> np.ndarray:
    """Return the document-term count matrix of the texts."""
    words = split_words(texts)
    data, offsets = flatten_bytes(words.distinct)
    lengths = np.diff(offsets)
    # A word's shape is the character class of its first byte and its last two bytes. Each
    # character other than a letter or digit is its own class.
    classes = np.append(_BYTE_CLASSES[data], 0)
    suffix_shapes = (
        classes[offsets[1:] - 1]
        + 256 * classes[np.maximum(offsets[1:] - 2, offsets[:-1])]
    )
    terms_by_word = (
        (hash_words(words.distinct) % WORD_TERMS).astype(int),
        WORD_TERMS + (suffix_shapes * 256 + classes[offsets[:-1]]) % SHAPE_TERMS,
        WORD_TERMS + SHAPE_TERMS + np.minimum(lengths // 2, LENGTH_TERMS - 1),
    )
    row_offsets = words.owners * TERMS
    n_cells = len(texts) * TERMS
    is_repeat = (np.diff(words.codes) == 0) & (np.diff(row_offsets) == 0)
    counts = np.bincount(row_offsets[1:][is_repeat] + TERMS - 1, minlength=n_cells)
    for terms in terms_by_word:
        np.add.at(counts, row_offsets + terms[words.codes], 1)
    return counts.reshape(len(texts), TERMS)


def _get_distinct_terms(chunk: pa.RecordBatch) -> np.ndarray:
    """Return each text's distinct terms, plus the sentinel index ``TERMS`` to count documents."""
    term_idx = np.flatnonzero(count_terms(chunk["text"]) > 0) % TERMS
    return np.concatenate([term_idx, np.full(len(chunk), TERMS)])


def _sparse_counts(chunks: Batches) -> Batches:
    for chunk in chunks:
        counts = count_terms(chunk["text"])
        rows, terms = counts.nonzero()
        entries = np.rec.fromarrays([terms, counts[rows, terms]], dtype=TERM_COUNT)
        packed = to_binary_array(
            entries, lengths_to_offsets(np.count_nonzero(counts, axis=1))
        )
        yield chunk.select(["key", "label"]).append_column("terms", packed)


def _top_singular_vectors(matrix: np.ndarray, dimensions: int) -> np.ndarray:
    """Compute the top right singular vectors by subspace iteration (Halko et al., 2011)."""
    basis = np.random.default_rng(0).standard_normal(
        (TERMS, dimensions + 16), np.float32
    )
    for _ in range(POWER_ITERATIONS):
        basis = np.linalg.qr(matrix.T @ (matrix @ basis)).Q
    return basis @ np.linalg.svd(matrix @ basis, full_matrices=False).Vh[:dimensions].T


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    """Scale the rows to unit length, in place."""
    norms = np.sqrt(np.einsum("ij,ij->i", vectors, vectors))[:, None]
    return np.divide(vectors, norms, out=vectors, where=norms > 0)


def _classify_byte(byte: int) -> int:
    character = chr(byte)
    if byte > 0x7F or character.islower():
        return ord("a")
    return ord(
        "A" if character.isupper() else "0" if character.isdigit() else character
    )


_BYTE_CLASSES = np.array([_classify_byte(byte) for byte in range(256)])
