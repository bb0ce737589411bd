"""Blocks and token stores round-trip losslessly or report corruption."""

from __future__ import annotations

import zlib
from itertools import accumulate

import numpy as np
import pytest
from pyspark.errors import AnalysisException

from tests.llm.support import (
    EDGE_CASE_ROWS,
    WORD_VOCABULARY,
    documents,
    reference_token_ids,
    unpack_token_ids,
)
from tests.support import assert_same_rows
from tillhouse.llm import queries
from tillhouse.llm.rans import BlockCodec, CorruptBlockError, scale_counts
from tillhouse.llm.token_store import (
    read_token_range,
    read_token_store,
    write_token_store,
)


def skewed_ids(length: int) -> np.ndarray:
    return (np.random.default_rng(length).zipf(1.3, length) % 70_000).astype("<u4")


def build_codec(ids: np.ndarray) -> BlockCodec:
    return BlockCodec(scale_counts(np.bincount(ids, minlength=2)))


@pytest.mark.parametrize("length", [0, 1, 511, 1025, 300_001])
def test_block_round_trip(length):
    for ids in (skewed_ids(length), np.ones(length, "<u4")):
        codec = build_codec(ids)
        assert np.array_equal(codec.decode(codec.encode(ids)), ids)


def test_block_size_is_close_to_entropy_bound():
    ids = skewed_ids(500_000)
    counts = np.unique(ids, return_counts=True)[1]
    assert (
        len(build_codec(ids).encode(ids))
        < 1.05 * (counts @ np.log2(len(ids) / counts)) / 8
    )


@pytest.mark.parametrize(
    ("start", "stop"), [(0, 1), (62, 64), (63, 700), (4990, 9000), (70, 70)]
)
def test_decodes_range_from_checkpoint(start, stop):
    ids = skewed_ids(5000)
    codec = build_codec(ids)
    block = codec.encode(ids, steps_per_segment=7)
    assert np.array_equal(codec.decode(block, start, stop), ids[start:stop])


def test_detects_corruption_and_mismatched_frequency_table():
    ids = skewed_ids(5000)
    codec = build_codec(ids)
    block = codec.encode(ids)
    # Deliberately corrupt blocks: empty, truncated and bit-flipped.
    for corrupt_block in (
        b"",
        block[:-9],
        block[:200] + bytes([block[200] ^ 1]) + block[201:],
    ):
        with pytest.raises(CorruptBlockError):
            codec.decode(corrupt_block)
    with pytest.raises(CorruptBlockError):
        build_codec(skewed_ids(4000)).decode(block)
    with pytest.raises(ValueError, match="no frequency"):
        build_codec(np.ones(3, int)).encode(np.zeros(1, int))


def test_edge_case_rows_round_trip_in_doc_id_order(cluster_like, tmp_path):
    path = str(tmp_path / "store [1]")
    write_token_store(
        documents(cluster_like, EDGE_CASE_ROWS),
        path,
        WORD_VOCABULARY,
        1,
        block_tokens=20,
    )
    rows = read_token_store(cluster_like, path).orderBy("start").collect()
    assert_same_rows(
        [(row.doc_id, unpack_token_ids(row.token_ids)) for row in rows],
        [
            (doc_id, [*reference_token_ids(WORD_VOCABULARY, text), 1])
            for doc_id, text in EDGE_CASE_ROWS
        ],
    )
    assert [row.doc_id for row in rows] == [
        None,
        None,
        *sorted(row.doc_id for row in rows[2:]),
    ]
    assert [row.start for row in rows[1:]] == list(
        accumulate(row.n_tokens for row in rows[:-1])
    )

    all_ids = unpack_token_ids(b"".join(row.token_ids for row in rows))
    range_rows = (
        read_token_range(cluster_like, path, 5, 20_000).orderBy("start").collect()
    )
    assert (
        unpack_token_ids(b"".join(row.token_ids for row in range_rows))
        == all_ids[5:20_000]
    )


def test_duplicate_rows_are_distributed_across_shards(cluster_like, tmp_path):
    duplicates_df = documents(cluster_like, [(1, "the same")] * 600)
    write_token_store(duplicates_df, str(tmp_path), WORD_VOCABULARY, 1)
    assert len(list((tmp_path / "blocks").glob("*.parquet"))) > 1
    starts = [
        row.start for row in read_token_store(cluster_like, str(tmp_path)).collect()
    ]
    assert sorted(starts) == list(range(0, 1800, 3))


def test_empty_store_is_readable_and_cannot_be_overwritten(spark, tmp_path):
    write_token_store(documents(spark, []), str(tmp_path), WORD_VOCABULARY, 1)
    assert read_token_store(spark, str(tmp_path)).collect() == []
    with pytest.raises(AnalysisException, match="already exists"):
        write_token_store(documents(spark, []), str(tmp_path), WORD_VOCABULARY, 1)


def test_corpus_checksums_match_reference(cluster_like, tiny_dir):
    corpus_df = queries.read_corpus_table(cluster_like, tiny_dir, "documents")
    expected, start = [], 0
    for doc_id, text in sorted(corpus_df.select("doc_id", "text").collect()):
        ids = np.array([*reference_token_ids(WORD_VOCABULARY, text), 1], "<u4")
        expected.append((doc_id, start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert_same_rows(
        queries.store_token_ids(cluster_like, tiny_dir).collect(), expected
    )
