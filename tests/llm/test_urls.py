"""Test URL rules on handwritten cases and n-gram models against a reference. URLs are synthetic."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict

import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.llm.support import SYLLABLES, with_clashing_columns
from tests.support import assert_same_rows, largest_partition_share
from tillhouse.llm import queries, url_ratios
from tillhouse.llm.url_model import fit_url_model
from tillhouse.llm.urls import ALLOW, BLOCK, UrlRule, classify_urls

HOT_URL = "https://bet.test/"


def generate_labelled_urls(seed: int, count: int) -> list[tuple[str, bool]]:
    """Generate URLs with gambling hosts labelled as rejected and 10% label noise."""
    rng, rows = random.Random(seed), []
    for _ in range(count):
        is_gambling = rng.random() < 0.4
        parts = rng.choices(
            ["win", "bet", "777", "-"] if is_gambling else SYLLABLES, k=4
        )
        url = f"https://{''.join(parts)}.test/{rng.randrange(999)}"
        rows.append((url, is_gambling ^ (rng.random() < 0.1)))
    return rows


def examples(spark, rows):
    return spark.createDataFrame(rows, "url string, rejected boolean").coalesce(2)


def pages(spark, urls):
    return with_clashing_columns(
        spark.createDataFrame([(url,) for url in urls], "url string")
    )


def reference_log_likelihood(
    training_urls: list[str], url: str, order=3, smoothing=16
) -> float:
    def iter_ngrams(text: str):
        padded = "^" * order + text + "$"
        for pos in range(order, len(padded)):
            yield [padded[pos - length : pos] for length in range(order + 1)], padded[
                pos
            ]

    counts_by_context = defaultdict(Counter)
    total = 0.0
    for contexts, symbol in (
        ngram for text in training_urls for ngram in iter_ngrams(text)
    ):
        for context in contexts:
            counts_by_context[context][symbol] += 1
    for contexts, symbol in iter_ngrams(url):
        probability = 1 / url_ratios.SYMBOLS
        for counts in filter(None, map(counts_by_context.get, contexts)):
            backoff_weight = smoothing * len(counts)
            probability = (counts[symbol] + backoff_weight * probability) / (
                counts.total() + backoff_weight
            )
        total += math.log(probability)
    return total / (len(url) + 1)


@pytest.fixture(params=["broadcast", "joined"])
def either_way(request, monkeypatch) -> None:
    if request.param == "joined":
        monkeypatch.setattr(url_ratios, "MAX_BROADCAST_GRAMS", -1)


def test_log_likelihood_ratios_match_reference(spark, either_way):
    rows = generate_labelled_urls(1, 200)
    urls = [
        None,
        "",
        "",
        "http://unseen",
        "x" * 20_000,
        *dict(generate_labelled_urls(2, 5)),
    ]
    accepted, rejected = (
        [url for url, label in rows if label == is_rejected]
        for is_rejected in (False, True)
    )
    model = fit_url_model(examples(spark, [*rows, ("unlabelled", None)]), order=3)
    scored = url_ratios.with_log_likelihood_ratios(
        pages(spark, urls), "score", model.grams, order=3
    ).collect()
    assert Counter(row.url for row in scored) == Counter(urls)
    for row in scored:
        likelihoods = [
            reference_log_likelihood(class_urls, row.url or "")
            for class_urls in (accepted, rejected)
        ]
        assert row.score == pytest.approx(likelihoods[1] - likelihoods[0])


def test_empty_training_set_gives_neutral_probability(spark, either_way):
    model = fit_url_model(examples(spark, []))
    assert (
        model.with_rejection_chances(pages(spark, ["a"])).first().rejection_chance
        == 0.5
    )


def test_rare_url_ngrams_are_retained_in_skewed_training_set(spark):
    small_df = examples(spark, [("http://a.test/", False), ("http://qzj.test/", False)])
    skewed_df = small_df.union(
        spark.range(100_000).select(F.lit("http://a.test/"), F.lit(False))
    )
    assert (
        fit_url_model(skewed_df).grams.count() == fit_url_model(small_df).grams.count()
    )


def test_shuffle_join_with_hot_url_matches_broadcast(cluster_like, monkeypatch):
    model = fit_url_model(
        examples(cluster_like, generate_labelled_urls(1, 300)),
        order=url_ratios.MAX_ORDER,
    )
    other_urls = [
        None,
        "http://É.test",
        *(url for url, _ in generate_labelled_urls(2, 10_000)),
    ]
    pages_df = pages(
        cluster_like,
        [url for other_url in other_urls for url in (other_url, HOT_URL, HOT_URL)],
    )
    broadcast_pdf = classify_urls(pages_df, [], model).orderBy("url").toPandas()
    monkeypatch.setattr(url_ratios, "MAX_BROADCAST_GRAMS", 0)
    joined_df = classify_urls(pages_df, [], model)
    assert largest_partition_share(joined_df) < 0.5
    pd.testing.assert_frame_equal(
        joined_df.orderBy("url").toPandas(), broadcast_pdf, rtol=1e-9
    )


def test_predictions_on_unseen_urls_are_accurate_and_calibrated(spark):
    model = fit_url_model(examples(spark, generate_labelled_urls(1, 4000)))
    classified_pdf = classify_urls(
        examples(spark, generate_labelled_urls(2, 2000)), [], model
    ).toPandas()
    assert (
        (classified_pdf["verdict"] == BLOCK) == classified_pdf["rejected"]
    ).mean() > 0.87
    for _, group in classified_pdf.groupby("verdict"):
        assert group["rejection_chance"].mean() == pytest.approx(
            group["rejected"].mean(), abs=0.05
        )


def test_longest_matching_rule_takes_precedence(spark):
    cases = [
        (
            "http://A.Example.NET/en/x?q=/de/#f",
            "a.example.net",
            "/en/x",
            "example.net/en/",
            ALLOW,
        ),
        ("http://example.net/EN/", "example.net", "/EN/", "net/", BLOCK),
        ("http://myexample.net/en/", "myexample.net", "/en/", "net/", BLOCK),
        ("x://net/a://org/fr/", "net", "/a://org/fr/", "net/", BLOCK),
        (
            "://É.org/fr/\n" + "a" * 50_000,
            "É.org",
            "/fr/\n" + "a" * 50_000,
            "org/fr/",
            ALLOW,
        ),
        *[("https://example.com/de/", "example.com", "/de/", "example.com/de/", BLOCK)]
        * 2,
        ("http://example.net?/en/", "example.net", "", None, None),
        ("http://example.net:80/en/", "example.net:80", "/en/", None, None),
        ("http://internet/", "internet", "/", None, None),
        *((url, "", "", None, None) for url in ("example.net/en/", "", None)),
    ]
    classified = classify_urls(
        pages(spark, [case[0] for case in cases]), queries.URL_RULES
    ).collect()
    assert_same_rows(
        [(r.url, r.host, r.path, r.rule, r.rule and r.verdict) for r in classified],
        cases,
    )
    assert all(
        r.verdict in (ALLOW, BLOCK) and 0 <= r.rejection_chance <= 1 for r in classified
    )


def test_first_rule_wins_ties_and_default_is_allow(spark):
    page_df = pages(spark, ["http://a.test/"])
    assert (
        classify_urls(page_df, [UrlRule(BLOCK, "test"), UrlRule(ALLOW, "test")])
        .first()
        .verdict
        == BLOCK
    )
    assert classify_urls(page_df, []).select("verdict", "rejection_chance").first() == (
        ALLOW,
        0.5,
    )
    assert classify_urls(pages(spark, []), queries.URL_RULES).collect() == []


def test_all_corpus_pages_are_classified_and_model_agrees_with_rules(spark, large_dir):
    classified_df = queries.filter_page_urls(spark, large_dir)
    assert (
        classified_df.count()
        == queries.read_corpus_table(spark, large_dir, "pages").count()
    )
    agrees = (F.col("rejection_chance") > 0.5) == (F.col("verdict") == BLOCK)
    assert (
        classified_df.where("rule IS NOT NULL")
        .agg(F.avg(agrees.cast("int")))
        .first()[0]
        > 0.98
    )
