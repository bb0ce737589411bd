"""Tests for per-section token counts against a brute-force comparison of tokens and sections."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from tests.llm.support import (
    BYTE_VOCABULARY,
    EDGE_CASE_ROWS,
    WORD_VOCABULARY,
    documents,
    library,
    reference_token_ids,
    generate_text,
)
from tests.support import assert_same_rows, index_by_key
from tillhouse.llm import queries, token_counts
from tillhouse.llm.token_counts import (
    count_field_tokens,
    count_section_tokens,
    split_paragraphs,
)


def brute_force_token_counts(vocabulary, doc_id, text, sections, rule) -> list[tuple]:
    spans = library(vocabulary).encode(text or "", add_special_tokens=False).offsets
    n_tokens = [0] * len(sections)
    n_crossing = [0] * len(sections)
    n_unassigned = 0
    for token_start, token_stop in spans:
        overlaps = {
            i: min(token_stop, stop) - max(token_start, start)
            for i, (_, start, stop) in enumerate(sections)
            if start < stop and start < token_stop and token_start < stop
        }
        if not overlaps:
            n_unassigned += 1
            continue
        largest = max(overlaps, key=overlaps.get)
        index = {
            "first": min(overlaps),
            "last": max(overlaps),
            "largest_overlap": largest,
        }[rule]
        n_tokens[index] += 1
        n_crossing[index] += overlaps[index] < token_stop - token_start
    rows = [
        (i, *section, n_tokens[i], n_crossing[i]) for i, section in enumerate(sections)
    ]
    unassigned_rows = (
        [(None, None, None, None, n_unassigned, 0)]
        if n_unassigned or not sections
        else []
    )
    return [(doc_id, *row, len(spans)) for row in rows + unassigned_rows]


def collect_token_counts(
    spark, rows, vocabulary=BYTE_VOCABULARY, rule="largest_overlap"
):
    df = spark.createDataFrame(
        rows, f"doc_id long, text string, parts {token_counts.SECTIONS_TYPE}"
    )
    return count_section_tokens(
        df.coalesce(2), F.col("parts"), vocabulary, rule
    ).collect()


@pytest.mark.parametrize("rule", token_counts.ASSIGNMENT_RULES)
@pytest.mark.parametrize(
    "vocabulary", [WORD_VOCABULARY, BYTE_VOCABULARY], ids=["words", "bytes"]
)
def test_sections_with_gaps_and_mid_token_boundaries(spark, vocabulary, rule):
    rng, rows = random.Random(1), []
    regular_rows = [(100 + n, "unbelievable " + generate_text(n, n)) for n in range(30)]
    for doc_id, text in EDGE_CASE_ROWS[:-2] + regular_rows:
        bounds = sorted(rng.choices(range(len(text or "") + 1), k=12))
        sections = [
            (f"s{a}", a, b) for a, b in zip(bounds, bounds[1:]) if rng.random() < 0.8
        ]
        rows.append((doc_id, text, sections))
    expected = [
        count_row
        for row in rows
        for count_row in brute_force_token_counts(vocabulary, *row, rule)
    ]
    assert any(count_row[6] for count_row in expected)
    assert_same_rows(collect_token_counts(spark, rows, vocabulary, rule), expected)


def test_unordered_overlapping_and_unbounded_sections(spark):
    sections = [("b", 2, 99), None, ("open", 1, None), (None, -5, 3)]
    assert_same_rows(
        collect_token_counts(spark, [(1, "one two six", sections), (2, "one", None)]),
        [
            (1, 0, None, 0, 3, 1, 0, 3),
            (1, 1, "b", 3, 11, 2, 0, 3),
            (2, *[None] * 4, 1, 0, 1),
        ],
    )


def test_overlap_tie_assigns_token_to_first_field(spark):
    fields = [("head", "wo"), ("none", None), None, ("tail", "rd")]
    df = spark.createDataFrame(
        [(1, fields), (2, None)], f"doc_id long, f {token_counts.FIELDS_TYPE}"
    )
    counts = count_field_tokens(df, F.col("f"), BYTE_VOCABULARY)
    assert_same_rows(
        counts.select("doc_id", "section", "n_tokens", "n_crossing").collect(),
        [
            (1, "head", 1, 1),
            (1, "none", 0, 0),
            (1, None, 0, 0),
            (1, "tail", 0, 0),
            (2, None, 0, 0),
        ],
    )


def test_edge_case_paragraph_counts_sum_to_document_totals(spark):
    counts = count_field_tokens(
        documents(spark, EDGE_CASE_ROWS), split_paragraphs("text"), BYTE_VOCABULARY
    )
    expected = dict.fromkeys(dict(EDGE_CASE_ROWS), 0)
    for doc_id, text in EDGE_CASE_ROWS:
        expected[doc_id] += len(reference_token_ids(BYTE_VOCABULARY, text))
    assert dict(counts.groupBy("doc_id").sum("n_tokens").collect()) == expected


def test_empty_input_and_unknown_rule(spark):
    empty_df = documents(spark, [])
    assert (
        count_field_tokens(
            empty_df, split_paragraphs("text"), BYTE_VOCABULARY
        ).collect()
        == []
    )
    with pytest.raises(ValueError, match="rule"):
        count_field_tokens(
            empty_df, split_paragraphs("text"), BYTE_VOCABULARY, "middle"
        )


def test_full_corpus_paragraph_counts_match_brute_force(spark, tiny_dir):
    expected = []
    texts = index_by_key(
        queries.read_corpus_table(spark, tiny_dir, "documents"), "doc_id", "text"
    )
    for doc_id, text in texts.items():
        ends = sorted(
            {i + 1 for i, char in enumerate(text) if char == "\n"} | {len(text)}
        )
        sections = [
            ("body" if a else "lead", a, b) for a, b in zip([0, *ends], ends) if b
        ]
        expected += brute_force_token_counts(
            BYTE_VOCABULARY, doc_id, text, sections, "largest_overlap"
        )
    assert_same_rows(
        queries.count_paragraph_tokens(spark, tiny_dir).collect(), expected
    )
