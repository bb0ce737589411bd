"""Fragment-cached encoding and our BPE implementation match the library's full-text encoding."""

from __future__ import annotations

import hashlib
import json

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.support import (
    BYTE_VOCABULARY,
    EDGE_CASE_ROWS,
    WORD_VOCABULARY,
    documents,
    library,
    reference_token_ids,
    generate_text,
    unpack_token_ids,
)
from tests.support import assert_same_rows, index_by_key
from tillhouse.llm import bpe, queries, tasks, tokenizing

VOCABULARIES = pytest.mark.parametrize(
    "vocabulary", [WORD_VOCABULARY, BYTE_VOCABULARY], ids=["words", "bytes"]
)
EDGE_CASE_FRAGMENTS = [
    *"aZ9 \n\t\r.,'<|>\u00a0\u2003\u3000\x85\x1c\u0301\u0338Σàßİ漢🐾",
    *("'s", "'ll", "  ", "word", "<|endoftext|>", "<|startoftext|>", "<|ENDOFTEXT|>"),
]
TEXTS = st.lists(
    st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS)).map("".join) | st.text(), min_size=1
)


def to_id_lists(tokens: tokenizing.Tokens) -> list[list[int]]:
    return [ids.tolist() for ids in np.split(tokens.ids, tokens.bounds[1:-1])]


@VOCABULARIES
def test_ids_spans_and_decoded_text_match_library(vocabulary):
    tokenizer = library(vocabulary)
    fragment_encoder = tokenizing.library_encoder(tokenizer.to_str(), with_spans=True)
    codec = bpe.Codec(tokenizer.to_str())

    @settings(max_examples=400, deadline=None, database=None, derandomize=True)
    @given(TEXTS)
    def check(texts):
        encodings = [tokenizer.encode(text, add_special_tokens=False) for text in texts]
        expected = [encoding.ids for encoding in encodings]
        tokens = fragment_encoder.encode(pa.array(texts))
        assert (
            to_id_lists(tokens)
            == to_id_lists(codec.encoder.encode(pa.array(texts)))
            == expected
        )
        assert list(map(tuple, tokens.spans)) == [
            span for encoding in encodings for span in encoding.offsets
        ]
        packed = pa.array([np.array(ids, "<u4").tobytes() for ids in expected])
        decoded = [tokenizer.decode(ids, skip_special_tokens=False) for ids in expected]
        assert codec.decode(packed).to_pylist() == decoded

    check()


def test_cross_word_normalizer_falls_back_to_full_text_encoding():
    config = json.loads(library(BYTE_VOCABULARY).to_str())
    config["normalizer"] = {
        "type": "Replace",
        "pattern": {"String": "a b"},
        "content": "c",
    }
    tokens = tokenizing.library_encoder(json.dumps(config)).encode(
        pa.array(["a bat", ""])
    )
    assert to_id_lists(tokens) == [reference_token_ids(BYTE_VOCABULARY, "cat"), []]


def test_cache_eviction_does_not_change_token_ids(monkeypatch):
    monkeypatch.setattr(tokenizing, "MEMO_BYTES", 3000)
    encoder = tokenizing.library_encoder(library(WORD_VOCABULARY).to_str())
    for text in (generate_text(seed, 80) for seed in range(6)):
        assert to_id_lists(encoder.encode(pa.array([text]))) == [
            reference_token_ids(WORD_VOCABULARY, text)
        ]


def test_rechunking_preserves_rows_and_limits_chunk_size():
    texts = ["a" * (5 * tasks.CHUNK_BYTES), None, *["b" * 5000] * 2000, *[""] * 5000]
    chunks = list(tasks.rechunk_batches([pa.record_batch({"text": texts})]))
    assert [text for chunk in chunks for text in chunk["text"].to_pylist()] == texts
    assert max(map(len, chunks)) <= tasks.CHUNK_ROWS
    assert max(chunk.nbytes for chunk in chunks[1:]) < 1.1 * tasks.CHUNK_BYTES


def test_merges_apply_by_rank_then_left_to_right_and_skip_stale_pairs():
    merges = {(2, 3): (0, 23), (1, 2): (1, 12), (1, 1): (2, 11), (11, 23): (3, 99)}
    assert bpe.merge_symbols([1, 2, 3], merges) == [1, 23]
    assert bpe.merge_symbols([1, 1, 1], merges) == [11, 1]
    assert bpe.merge_symbols([1, 1, 2, 3, 1, 2], merges) == [99, 12]
    assert bpe.merge_symbols([], merges) == []


@VOCABULARIES
def test_encodes_and_decodes_all_edge_case_rows(spark, vocabulary):
    decoded_df = bpe.decode_ids(
        bpe.encode_texts(documents(spark, EDGE_CASE_ROWS), vocabulary), vocabulary
    )
    rows = decoded_df.collect()
    assert_same_rows([(row.doc_id, row.text) for row in rows], EDGE_CASE_ROWS)
    for row in rows:
        ids = reference_token_ids(vocabulary, row.text)
        assert unpack_token_ids(row.token_ids) == ids
        assert row.decoded == library(vocabulary).decode(ids, skip_special_tokens=False)


def test_handles_empty_input_invalid_utf8_and_unknown_ids(spark):
    assert bpe.encode_texts(documents(spark, []), BYTE_VOCABULARY).collect() == []
    invalid_utf8_df = spark.range(1).select(
        F.lit(b"caf\xe9").cast("string").alias("text")
    )
    encoded = (
        bpe.encode_texts(invalid_utf8_df, BYTE_VOCABULARY)
        .select("token_ids")
        .first()[0]
    )
    assert unpack_token_ids(encoded) == reference_token_ids(
        BYTE_VOCABULARY, "caf\ufffd"
    )
    ids_df = spark.createDataFrame(
        [(None,), (b"\xff" * 4 + encoded,)], "token_ids binary"
    )
    decoded = bpe.decode_ids(ids_df, BYTE_VOCABULARY).collect()
    assert [row.decoded for row in decoded] == ["", "caf\ufffd"]


def test_rejects_unsupported_tokenizer(spark, tmp_path):
    config = json.loads(library(BYTE_VOCABULARY).to_str())
    config["model"]["dropout"] = 0.1
    (tmp_path / "random.json").write_text(json.dumps(config))
    with pytest.raises(ValueError, match="dropout"):
        bpe.encode_texts(documents(spark, []), str(tmp_path / "random.json"))


def test_corpus_digests_match_reference(spark, tiny_dir):
    expected = []
    texts = index_by_key(
        queries.read_corpus_table(spark, tiny_dir, "documents"), "doc_id", "text"
    )
    for doc_id, text in texts.items():
        ids = reference_token_ids(WORD_VOCABULARY, text)
        decoded = library(WORD_VOCABULARY).decode(ids, skip_special_tokens=False)
        contents = np.array(ids, "<u4"), decoded.encode()
        expected.append(
            (doc_id, len(ids), *(hashlib.sha256(c).hexdigest() for c in contents))
        )
    assert_same_rows(queries.encode_and_decode(spark, tiny_dir).collect(), expected)
