"""Tests for the quality classifier against brute-force k-NN voting and holdout labels."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    create_labels_df,
    generate_text,
    with_flipped_holdout_labels,
)
from tests.support import assert_same_rows, index_by_key
from tillhouse.llm import queries
from tillhouse.llm.examples import sample_labelled_documents
from tillhouse.llm.quality import QualityModel, fit_quality_model


def generate_low_quality_text(seed: int) -> str:
    """Generate synthetic low-quality text with uppercase words and excessive punctuation."""
    return "".join(f"{word.upper()}?! " for word in generate_text(seed, 40).split())


@pytest.fixture(scope="module")
def model(spark) -> QualityModel:
    rows = [
        (100 + n, generate_text(n, 50) if n % 4 else generate_low_quality_text(n))
        for n in range(80)
    ]
    labels = create_labels_df(
        spark, "quality", [(100 + n, int(n % 4 > 0)) for n in range(80)]
    )
    return fit_quality_model(documents(spark, rows + EDGE_CASE_ROWS), labels)


def test_scores_match_brute_force_weighted_knn(model):
    texts = pa.array(
        [
            generate_text(n, n % 60) + generate_low_quality_text(n)[:n]
            for n in range(1, 300)
        ]
    )
    expected = []
    for vector in model.embed(texts):
        similarities = model.examples @ vector
        nearest = np.argsort(-similarities)[: model.neighbours]
        expected.append(
            np.average(model.labels[nearest], weights=similarities[nearest])
        )
    assert any(0 < score < 1 for score in expected)
    assert model.vote(texts) == pytest.approx(expected, abs=1e-8)


def test_vote_includes_ties_with_kth_neighbour(model):
    text = pa.array([generate_text(1, 30)])
    embeddings = np.repeat(model.embed(text), 4, axis=0)
    tied_model = QualityModel(
        model.term_weights,
        model.basis,
        embeddings,
        np.array([0, 1, 1, 1]),
        neighbours=1,
    )
    assert tied_model.vote(text) == [0.75]


def test_edge_case_rows_are_scored_on_full_text(spark, model):
    rows = [
        *EDGE_CASE_ROWS,
        (20, generate_text(5, 2000) + generate_low_quality_text(5) * 3000),
    ]
    scored = (
        documents(spark, rows).select("doc_id", "text", model.score("text")).collect()
    )
    assert_same_rows([row[:2] for row in scored], rows)
    scores = {doc_id: score for doc_id, _, score in scored}
    assert all(0 <= score <= 1 for *_, score in scored)
    assert [scores[doc_id] for doc_id in (3, 4, 5, 7, 20)] == [0.75, 0.75, 0.75, 1, 0]


@pytest.mark.parametrize(
    "rows", [[], EDGE_CASE_ROWS[:4]], ids=["no documents", "no labels"]
)
def test_accepts_all_documents_without_training_examples(spark, rows):
    corpus = documents(spark, rows)
    score = fit_quality_model(
        corpus, create_labels_df(spark, "quality", [(99, 0)])
    ).score("text")
    assert corpus.select(score).collect() == [(1.0,)] * len(rows)


def test_sampling_respects_limit_and_resolves_conflicting_labels(spark):
    labels = [
        (7, 1),
        (7, 0),
        (7, None),
        (3, 0),
        (4, 1),
        (None, 1),
        (9, 1),
        (5, None),
        (77, 1),
    ]
    corpus = documents(spark, EDGE_CASE_ROWS)
    labels = create_labels_df(spark, "good", labels)
    sample = index_by_key(
        sample_labelled_documents(corpus, labels, "good", 10), "text", "label"
    )
    assert sample == {EDGE_CASE_ROWS[0][1]: 0.5, "": 0.5, "one id, another text": 1}
    assert sample_labelled_documents(corpus, labels, "good", 1).count() == 1


def test_predicts_holdout_labels_without_leakage(spark, sample_dir):
    labels = queries.read_corpus_table(spark, sample_dir, "labels")
    scored = (
        queries.score_quality(spark, sample_dir)
        .join(labels, "doc_id", "left")
        .toPandas()
    )
    holdout_rows = scored[scored["held_out"]].dropna()
    for _, rows in holdout_rows.groupby("quality"):
        assert (rows["predicted"] == rows["quality"]).mean() >= 0.94

    holdout = queries.QUALITY_HOLDOUT
    corpus, labels = with_flipped_holdout_labels(spark, sample_dir, "quality", holdout)
    score = queries.quality_score(corpus, labels)
    rescored = index_by_key(corpus.withColumn("score", score), "doc_id", "score")
    assert rescored == dict(zip(scored["doc_id"], scored["score"]))
