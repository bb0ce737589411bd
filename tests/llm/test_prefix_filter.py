"""Tests for prefix filter correctness and selectivity with counter overflow and long posting lists."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import functions as F

from tests.llm.support import EDGE_CASE_ROWS, documents, generate_text
from tests.support import assert_same_rows, largest_partition_share
from tillhouse.llm import rarity
from tillhouse.llm.jaccard import JaccardJoin
from tillhouse.llm.prefix_groups import self_join_on_shingle, compute_signatures
from tillhouse.llm.shingles import Similarity


def test_exact_and_hashed_counts_produce_same_classes(cluster_like):
    suffix_variants = [
        (100 + i, generate_text(i % 5, 60) + generate_text(50 + i, i // 2))
        for i in range(40)
    ]
    docs = documents(cluster_like, [*EDGE_CASE_ROWS, *suffix_variants])
    hashed, exact = (
        JaccardJoin(docs, Similarity(counters=counters))
        .classes(count_links=True)
        .collect()
        for counters in (2**16, 1)
    )
    assert len({row.n_links for row in hashed}) > 3
    assert_same_rows(exact, hashed)


def test_exact_counts_exclude_shared_passage_from_prefixes(spark, monkeypatch):
    rows = [
        (i, generate_text(0, 100) + " ".join(f"{i}-{j}" for j in range(100)))
        for i in range(50)
    ]
    texts = documents(spark, rows).select(
        "doc_id", F.xxhash64("text").alias("text_hash"), "text"
    )

    def count_duplicate_prefix_shingles() -> int:
        signatures = compute_signatures(texts, 5, Fraction(4, 5), counters=1).collect()
        shingles = memoryview(b"".join(row.prefix for row in signatures)).cast("q")
        return len(shingles) - len(set(shingles))

    assert count_duplicate_prefix_shingles() == 0
    monkeypatch.setattr(rarity, "MAX_SHINGLES_PER_COUNTER", 10**9)
    assert count_duplicate_prefix_shingles() > 500


def test_long_posting_list_self_join_has_no_duplicates_or_skew(cluster_like):
    postings = cluster_like.range(303).selectExpr(
        "id DIV 300 AS shingle", "id AS bundle"
    )
    pairs = self_join_on_shingle(postings, cell_size=20).selectExpr(
        "a.bundle AS x", "b.bundle AS y"
    )
    assert pairs.count() == pairs.distinct().count() == 300**2 + 3**2
    assert largest_partition_share(pairs) < 0.3
