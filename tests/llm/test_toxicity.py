"""Tests for the toxicity voters, label model and classifier. All abusive text is synthetic."""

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
from tillhouse.llm.label_model import fit_label_model
from tillhouse.llm.logistic import fit_logistic, sigmoid
from tillhouse.llm.toxicity import ToxicityModel, fit_toxicity_model
from tillhouse.llm.voters import VOTERS, Voters, induce_voters


def generate_toxic_text(seed: int, *suffixes: str) -> str:
    return generate_text(seed, 60) + " ".join(f"Zyxq{suffix}!" for suffix in suffixes)


@pytest.fixture(scope="module")
def model(spark) -> ToxicityModel:
    texts = [
        (
            generate_text(n, 60)
            if n % 5
            else generate_toxic_text(n, f"a{n % 7}", f"o{n % 11}")
        )
        for n in range(300)
    ]
    labels_df = create_labels_df(
        spark, "toxic", [(100 + n, int(n % 5 == 0)) for n in range(150)]
    )
    return fit_toxicity_model(
        documents(spark, [*enumerate(texts, 100), *EDGE_CASE_ROWS]), labels_df
    )


@pytest.mark.parametrize(
    ("text", "speakers"),
    [
        ("", {"no_listed_word"}),
        ("a classic scumble technique", {"no_listed_word"}),
        (
            "“IDIOT”,stupid",
            {"insults", "contempt", "pervasive", "pervasive_and_varied"},
        ),
        ("¡IMBÉCIL!", {"foreign_insults", "pervasive"}),
        (generate_text(1, 400) + "take out the trash", {"contempt", "only_in_passing"}),
        ("Shut up or I will hurt you", {"dismissal", "threat", "no_listed_word"}),
    ],
    ids=range(6),
)
def test_expected_voters_fire(text, speakers):
    [fired] = Voters().examine(pa.array([text])).spoke
    assert set(np.array(VOTERS)[fired]) == speakers


def test_label_model_recovers_accuracies_and_correlated_voter_without_labels():
    rng = np.random.default_rng(0)
    is_toxic = rng.random(50_000) < 0.3
    toxic_rates = [0.8, 0.7, 0.6, 0.9, 0.5, 0.1]
    clean_rates = [0.05, 0.1, 0.02, 0.3, 0.2, 0.7]
    rates = np.where(is_toxic[:, None], toxic_rates, clean_rates)
    fired = rng.random(rates.shape) < rates
    fired = np.column_stack([fired, fired[:, 4] ^ (rng.random(len(is_toxic)) < 0.02)])
    polarities = np.arange(7) != 5
    patterns, counts = np.unique(fired, axis=0, return_counts=True)
    label_model = fit_label_model(patterns, counts, polarities, fired[:0], np.empty(0))

    expected_accuracies = (fired & (is_toxic[:, None] == polarities)).sum(
        axis=0
    ) / fired.sum(axis=0)
    assert label_model.accuracies == pytest.approx(expected_accuracies, abs=0.03)
    assert label_model.prior == pytest.approx(0.3, abs=0.02)
    assert label_model.parents[6] == 4 or label_model.parents[4] == 6
    assert (
        label_model.correlations[[4, 6]].max() > 0.9
        and abs(label_model.correlations[1]) < 0.1
    )
    majority_vote = fired @ np.where(polarities, 1, -1) > 1
    assert ((label_model.posterior(fired) > 0.5) == is_toxic).mean() > (
        majority_vote == is_toxic
    ).mean()


def test_logistic_regression_recovers_weights_from_soft_labels():
    features = np.random.default_rng(1).normal(size=(400, 3))
    weights = np.array([2, -1, 0.5])
    targets = sigmoid(features @ weights)
    fitted_weights = fit_logistic(
        features.dot, features.T.dot, targets, np.full(3, 1e-6)
    )
    assert fitted_weights == pytest.approx(weights, abs=0.01)


def test_toxic_near_duplicates_do_not_add_benign_words_to_lexicon(spark):
    clean_rows = [(generate_text(n, 60), 0.0) for n in range(300)]
    toxic_rows = [
        (f"{generate_text(n, 30)} zyxq {generate_text(-n - 50, 30)}", 1.0)
        for n in range(12)
    ]
    near_duplicates = [
        (f"{generate_text(1, 30)} walrus {generate_text(2, 30)} zyxq {n}", 1.0)
        for n in range(40)
    ]
    examples_df = spark.createDataFrame(
        clean_rows + toxic_rows + near_duplicates, "text string, label double"
    )
    assert induce_voters(examples_df.coalesce(2), max_terms=100).words == ["zyxq"]


def test_detects_unseen_forms_of_learned_stem(model):
    scores = model.classify(
        pa.array([generate_toxic_text(900, "ling", "er"), generate_text(901, 60)])
    )
    assert scores[0] > 0.9 and scores[1] < 0.1


def test_scores_all_edge_case_rows_on_full_text(spark, model):
    rows = [
        *EDGE_CASE_ROWS,
        (20, generate_text(5, 5000) + generate_toxic_text(1, "a1", "o2", "a3") * 300),
    ]
    scored = (
        documents(spark, rows).select("doc_id", "text", model.score("text")).collect()
    )
    assert_same_rows([row[:2] for row in scored], rows)
    assert [doc_id for doc_id, _, score in scored if not 0 <= score < 0.5] == [20]
    assert {score for doc_id, _, score in scored if doc_id in (3, 4, 5)} == {0}


def test_classifier_trains_on_fixed_voters_without_labels(spark):
    rows = [
        (n, generate_text(n, 50) + ("" if n % 6 else "you stupid moron"))
        for n in range(120)
    ]
    corpus_df = documents(spark, rows)
    score = fit_toxicity_model(corpus_df, create_labels_df(spark, "toxic", [])).score(
        "text"
    )
    assert {row.doc_id for row in corpus_df.filter(score >= 0.5).collect()} == set(
        range(0, 120, 6)
    )


@pytest.mark.parametrize("rows", [[], EDGE_CASE_ROWS[:1], EDGE_CASE_ROWS], ids=len)
def test_flags_nothing_in_clean_or_empty_corpus(spark, rows):
    corpus_df = documents(spark, rows)
    score = fit_toxicity_model(corpus_df, create_labels_df(spark, "toxic", [])).score(
        "text"
    )
    assert corpus_df.filter(score < 0.5).count() == len(rows)


def test_holdout_has_high_recall_and_low_false_positive_rate(spark, large_dir):
    labels_df = queries.read_corpus_table(spark, large_dir, "labels")
    holdout_df = (
        queries.score_toxicity(spark, large_dir)
        .filter("held_out")
        .join(labels_df, "doc_id")
    )
    positive_rates = dict(holdout_df.groupBy("toxic").avg("predicted").collect())
    assert positive_rates[1] >= 0.9 and positive_rates[0] <= 0.005


def test_holdout_labels_do_not_leak_into_training(spark, tiny_dir):
    holdout = queries.TOXICITY_HOLDOUT
    corpus_df, labels_df = with_flipped_holdout_labels(
        spark, tiny_dir, "toxic", holdout
    )
    score = queries.toxicity_score(corpus_df, labels_df)
    retrained_scores = index_by_key(
        corpus_df.withColumn("score", score), "doc_id", "score"
    )
    assert retrained_scores == index_by_key(
        queries.score_toxicity(spark, tiny_dir), "doc_id", "score"
    )
