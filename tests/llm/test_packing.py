"""Tests that packing places each token once, respects all three limits and needs little padding."""

from __future__ import annotations

import random
import zlib
from collections import Counter, defaultdict
from itertools import accumulate

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.support import (
    BYTE_VOCABULARY,
    EDGE_CASE_ROWS,
    documents,
    reference_token_ids,
    generate_text,
    unpack_token_ids,
)
from tests.support import index_by_key
from tillhouse.llm import queries
from tillhouse.llm.packing import SequenceLimits, Piece, pack_examples, pack_pools


def validate_sequences(pieces, limits: SequenceLimits) -> list[list]:
    sequences = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        sequences[piece.sequence_id].append(piece)
    for sequence in sequences.values():
        *offsets, total_tokens = accumulate(
            (piece.length for piece in sequence), initial=0
        )
        assert [piece.offset for piece in sequence] == offsets
        assert total_tokens <= limits.tokens and len(sequence) <= limits.segments
    return list(sequences.values())


def example(doc_id: int, prompt_tokens: int, loss_tokens: int) -> Piece:
    total_tokens = prompt_tokens + loss_tokens
    return Piece(doc_id, np.zeros(total_tokens), prompt_tokens, 0, total_tokens)


def test_complementary_examples_are_packed_together():
    pool = [example(0, 0, 5), example(1, 0, 5), example(2, 4, 1), example(3, 4, 1)]
    packed = [
        seq
        for batch in pack_pools([pool], SequenceLimits(10, 4, 6), False)
        for seq in batch
    ]
    assert [[piece.doc_id for piece in sequence] for sequence in packed] == [
        [0, 2],
        [1, 3],
    ]


def test_only_last_sequence_is_underfilled_across_pools():
    rng = random.Random(2)
    pools = [
        [example(doc_id, 0, rng.randint(1, 64)) for doc_id in range(30)]
        for _ in range(8)
    ]
    packed = [
        seq
        for batch in pack_pools(pools, SequenceLimits(64, 64, 64), True)
        for seq in batch
    ]
    lengths = [sum(piece.demand.tokens for piece in sequence) for sequence in packed]
    assert set(lengths[:-1]) == {64}
    assert sum(lengths) == sum(piece.stop for pool in pools for piece in pool)


@pytest.mark.parametrize("fill_gaps", [False, True])
def test_instruction_packing_respects_all_limits(spark, fill_gaps):
    # The questions and answers are synthetic.
    rng = random.Random(3)
    limits = SequenceLimits(tokens=128, segments=4, loss_tokens=70)
    rows = [
        (n, generate_text(n, rng.randint(0, 25)), generate_text(-n, rng.randint(0, 20)))
        for n in range(200)
    ]
    rows += [(200, None, None), (201, generate_text(1, 300), generate_text(2, 300))]
    df = spark.createDataFrame(
        rows, "doc_id long, question string, text string"
    ).coalesce(2)
    pieces = pack_examples(
        df, BYTE_VOCABULARY, 0, limits, "question", fill_gaps
    ).collect()

    sequences = validate_sequences(pieces, limits)
    assert (
        max(sum(piece.loss_tokens for piece in seq) for seq in sequences)
        <= limits.loss_tokens
    )
    for doc_id, question, answer in rows:
        question_ids, answer_ids = (
            reference_token_ids(BYTE_VOCABULARY, text) for text in (question, answer)
        )
        doc_pieces = sorted(piece for piece in pieces if piece.doc_id == doc_id)
        assert unpack_token_ids(b"".join(piece.token_ids for piece in doc_pieces)) == [
            *question_ids,
            *answer_ids,
            0,
        ]
        assert sum(piece.loss_tokens for piece in doc_pieces) == len(answer_ids) + 1
        assert len(doc_pieces) == 1 or fill_gaps or doc_id == 201
    lower_bounds = (
        np.sum([(piece.length, 1, piece.loss_tokens) for piece in pieces], axis=0)
        / limits
    )
    assert len(sequences) <= 1.15 * lower_bounds.max()


def test_edge_case_tokens_are_packed_exactly_once(spark):
    pieces = queries.pack_for_pretraining(documents(spark, EDGE_CASE_ROWS)).collect()
    validate_sequences(pieces, SequenceLimits())
    assert Counter(
        (piece.doc_id, *indexed_token)
        for piece in pieces
        for indexed_token in enumerate(unpack_token_ids(piece.token_ids), piece.start)
    ) == Counter(
        (doc_id, *indexed_token)
        for doc_id, text in EDGE_CASE_ROWS
        for indexed_token in enumerate([*reference_token_ids(BYTE_VOCABULARY, text), 0])
    )


def test_packing_is_independent_of_row_order(spark):
    docs = documents(spark, [(n % 20, generate_text(n, 90)) for n in range(60)])
    shuffled = (docs.orderBy(F.rand(seed)).coalesce(1) for seed in (1, 2))
    first, second = (queries.pack_for_pretraining(df).collect() for df in shuffled)
    assert first == second


def test_empty_input_and_invalid_limits(spark):
    assert queries.pack_for_pretraining(documents(spark, [])).collect() == []
    with pytest.raises(ValueError, match="limit"):
        pack_examples(
            documents(spark, []), BYTE_VOCABULARY, 0, SequenceLimits(segments=0)
        )


def test_full_corpus_is_packed_with_little_padding(spark, tiny_dir):
    texts = index_by_key(
        queries.read_corpus_table(spark, tiny_dir, "documents"), "doc_id", "text"
    )
    token_ids = {
        doc_id: np.array([*reference_token_ids(BYTE_VOCABULARY, text), 0], "<u4")
        for doc_id, text in texts.items()
    }
    pieces = queries.pack_sequences(spark, tiny_dir).collect()
    packed_counts = dict.fromkeys(token_ids, 0)
    for doc_id, start, length, checksum, doc_tokens, *_ in sorted(pieces):
        assert (start, doc_tokens) == (packed_counts[doc_id], len(token_ids[doc_id]))
        assert checksum == zlib.crc32(token_ids[doc_id][start : start + length])
        packed_counts[doc_id] += length
    assert packed_counts == {doc_id: len(ids) for doc_id, ids in token_ids.items()}
    assert sum(packed_counts.values()) > 0.99 * 1024 * len(
        validate_sequences(pieces, SequenceLimits())
    )


def test_sequence_ids_do_not_collide_after_coalesce(spark):
    docs = documents(
        spark, [(doc_id, generate_text(doc_id, 200)) for doc_id in range(30)]
    )
    pieces = pack_examples(docs, BYTE_VOCABULARY, end_id=0)
    assert sorted(pieces.coalesce(1).collect()) == sorted(pieces.collect())
