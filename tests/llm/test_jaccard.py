"""Tests for the grouped prefix join against a brute-force all-pairs comparison."""

from __future__ import annotations

import random
from collections import Counter
from fractions import Fraction
from itertools import combinations, pairwise

import numpy as np
import pytest

from tests.llm.support import (
    EDGE_CASE_ROWS,
    assert_matches_sql,
    documents,
    generate_text,
)
from tests.support import assert_same_rows, index_by_key
from tillhouse.llm import queries, shingles, tiles
from tillhouse.llm.components import connected_components
from tillhouse.llm.definitions import SIMILAR_DOCUMENTS_SQL
from tillhouse.llm.jaccard import JaccardJoin
from tillhouse.llm.shingles import Similarity


def brute_force_jaccard(rows, similarity: Similarity) -> tuple[list[tuple], set[tuple]]:
    """Compute the expected output of ``classes`` and ``pairs``."""
    width, shingle_sets = similarity.width, []
    for _, text in rows:
        words = (text or "").encode().lower().split()
        starts = range(max(len(words) - width + 1, bool(words)))
        shingle_sets.append({tuple(words[start : start + width]) for start in starts})

    def min_doc_id(indices):
        return min(
            (rows[i][0] for i in indices if rows[i][0] is not None), default=None
        )

    set_ids = [
        min_doc_id(
            j
            for j in range(len(rows))
            if j == i or shingle_set and shingle_sets[j] == shingle_set
        )
        for i, shingle_set in enumerate(shingle_sets)
    ]
    components = [{i} for i in range(len(rows))]
    link_counts = Counter()
    pairs = set()
    for a, b in combinations(range(len(rows)), 2):
        intersection = len(shingle_sets[a] & shingle_sets[b])
        union = len(shingle_sets[a]) + len(shingle_sets[b]) - intersection
        if intersection and Fraction(intersection, union) >= similarity.fraction:
            link_counts.update([a, b])
            if intersection < union:
                pairs.add((*sorted([set_ids[a], set_ids[b]]), intersection, union))
            for i in (merged := components[a] | components[b]):
                components[i] = merged
    classes = [
        (
            doc_id,
            len(shingle_sets[i]),
            min_doc_id(components[i]),
            set_ids[i],
            link_counts[i],
        )
        for i, (doc_id, _) in enumerate(rows)
    ]
    return classes, pairs


def generate_near_duplicates(seed: int) -> list[tuple[int, str]]:
    """Apply successive random edits to a few base texts so many pairs fall near any threshold."""
    rng, texts = random.Random(seed), []
    for base_seed, num_words in enumerate([1, 2, 4, 9, 20, 40, 70, 150]):
        versions = [generate_text(base_seed, num_words).split()]
        for _ in range(25):
            version, position = list(rng.choice(versions)), rng.randrange(num_words + 1)
            inserted = generate_text(rng.randrange(50), rng.randrange(3)).split()
            version[position : position + rng.randrange(3)] = inserted
            versions.append(version)
        texts += [rng.choice([" ", "\t\n"]).join(version) for version in versions]
    return list(
        zip(rng.sample(range(100, 900), len(texts) + 1), [*texts, texts[-1].upper()])
    )


@pytest.mark.parametrize(
    "similarity",
    [
        Similarity(3, 0.9, counters=2**16),
        Similarity(5, 0.8, counters=7, cell_sets=3),
        Similarity(1, 0.5, counters=2**16, cell_sets=8, cell_shingles=200),
        Similarity(2, 1.0, counters=2**16),
    ],
    ids=lambda similarity: str(similarity.threshold),
)
def test_classes_and_pairs_match_brute_force(spark, similarity):
    rows = [*generate_near_duplicates(similarity.width), *EDGE_CASE_ROWS]
    expected_classes, expected_pairs = brute_force_jaccard(rows, similarity)
    join = JaccardJoin(documents(spark, rows), similarity)
    assert_same_rows(join.classes(count_links=True).collect(), expected_classes)
    assert_same_rows(join.classes().collect(), [row[:-1] for row in expected_classes])
    assert_same_rows(join.pairs().collect(), expected_pairs)


def test_dense_cluster_and_pair_at_threshold_without_broadcast(
    cluster_like, monkeypatch
):
    monkeypatch.setattr(tiles, "MAX_BROADCAST_KEYS", 0)
    rows = [(n, f"{generate_text(1, 40)} own{n}") for n in range(150)] + [
        (500, generate_text(1, 40))
    ] * 100
    rows += [
        (600, "a b c d e f g h i j"),
        (601, "a b c d e f g h i"),
        (602, "a b c d e f g h"),
    ]
    similarity = Similarity(1, 0.9, counters=2**16, cell_sets=40)
    classes = (
        JaccardJoin(documents(cluster_like, rows), similarity).classes(True).collect()
    )
    assert_same_rows(classes, brute_force_jaccard(rows, similarity)[0])
    assert {row.component_id for row in classes} == {0, 600, 602}


def test_dense_cluster_scales_linearly_and_includes_single_link_members(
    spark, monkeypatch
):
    assignment_counts = []
    original_fill_tiles = tiles.fill_tiles

    def spy_fill_tiles(assignments, *args):
        assignment_counts.append(assignments.count())
        return original_fill_tiles(assignments, *args)

    monkeypatch.setattr(tiles, "fill_tiles", spy_fill_tiles)
    common_text = " ".join(f"w{i}" for i in range(40))
    rows = [(n, f"{common_text} own{n}") for n in range(2000)]
    # Document -1 matches only document 77, and document -2 has no matches.
    rows += [(-1, f"{common_text} own77 a b c d"), (-2, f"{common_text} e f g h")]
    similarity = Similarity(1, 0.9, counters=2**16, cell_sets=20)
    classes = JaccardJoin(documents(spark, rows), similarity).classes()
    assert dict(classes.groupBy("component_id").count().collect()) == {-1: 2001, -2: 1}
    assert sum(assignment_counts) < 6 * len(rows)


def test_deduplication_keeps_one_row_per_component_and_preserves_schema(spark):
    long_text = EDGE_CASE_ROWS[-2][1]
    duplicates = [
        (None, EDGE_CASE_ROWS[0][1]),
        (8, EDGE_CASE_ROWS[0][1] + " more"),
        (2**62 + 2, "a " + long_text),
    ]
    corpus = documents(spark, [*EDGE_CASE_ROWS, *duplicates, (4, "")])
    deduped_df = JaccardJoin(corpus).one_of_each()
    assert deduped_df.schema == corpus.schema
    assert_same_rows(
        deduped_df.select("doc_id", "text").collect(),
        [*dict.fromkeys(EDGE_CASE_ROWS), (4, "")],
    )


def test_empty_input_and_invalid_threshold(spark):
    join = JaccardJoin(documents(spark, []))
    assert join.classes().collect() == join.pairs().collect() == []
    with pytest.raises(ValueError, match="threshold"):
        Similarity(threshold=0)


def test_intersection_sizes_accumulate_across_matrix_products(monkeypatch):
    monkeypatch.setattr(shingles, "CELLS_PER_PRODUCT", 12)
    shingle_sets = [np.arange(start, start + 30) for start in (0, 10, 25, 100)]
    sizes = shingles.intersection_sizes(
        shingle_sets, np.array([0, 3]), np.array([1, 2])
    )
    assert sizes.tolist() == [[20, 5], [0, 0]]


def test_connected_components_with_multiple_contraction_rounds(spark):
    chain = random.Random(2).sample(range(300), 300)
    star = range(1000, 1200)
    edges = [
        *pairwise(chain),
        *((star[0], leaf) for leaf in star[1:]),
        (-2, -3),
        (-3, -2),
    ]
    components_df = connected_components(
        spark.createDataFrame(edges), edges_per_part=60
    )
    labels = index_by_key(components_df, "node", "component")
    assert len(labels) == 502 and len(set(labels.values())) == 3
    assert all(labels[a] == labels[b] for a, b in edges)


def test_link_similar_documents_matches_reference_sql(spark, sample_dir):
    result = queries.link_similar_documents(spark, sample_dir)
    assert_matches_sql(result, sample_dir, "documents", SIMILAR_DOCUMENTS_SQL)
