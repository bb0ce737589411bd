"""Byte-pair encoding and decoding with the vocabulary of a ``tokenizers`` file.

Each word starts as a doubly linked list of characters. A min-heap orders adjacent pairs by merge
rank; the lowest-ranked pair is merged and the two resulting pairs are pushed. Stale heap entries
are skipped when popped, so a word of n characters takes O(n log n) steps.
Only normalisation and pre-tokenization, which need Unicode tables, are delegated to the library.
"""

from __future__ import annotations

import functools
import json
import re
from collections.abc import Callable
from heapq import heapify, heappop, heappush
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tillhouse.llm.arrays import (
    TOKEN_ID,
    to_binary_array,
    lengths_to_offsets,
    from_binary_array,
    to_list_array,
)
from tillhouse.llm.tasks import chunked_arrow_udf, sanitize_text
from tillhouse.llm.tokenizing import TextEncoder, broadcast_tokenizer

Merges = dict[tuple[int, int], tuple[int, int]]

TOMBSTONE = -1
UNSUPPORTED_OPTIONS = (
    "dropout",
    "unk_token",
    "continuing_subword_prefix",
    "byte_fallback",
    "ignore_merges",
)
UNSUPPORTED_TOKEN_OPTIONS = ("single_word", "lstrip", "rstrip", "normalized")


def encode_texts(
    df: DataFrame, tokenizer_path: str, text_col: str = "text"
) -> DataFrame:
    """Add a ``token_ids`` column with the full text's ids, packed as little-endian uint32.

    Null or empty text produces no ids. Special tokens are not added, but are recognised if they
    appear in the text. All rows are kept, including duplicates; an existing column is overwritten.
    """
    encode_udf = _make_codec_udf(
        df.sparkSession, tokenizer_path, Codec.encode, "binary"
    )
    return df.withColumn("token_ids", encode_udf(sanitize_text(text_col)))


def decode_ids(
    df: DataFrame, tokenizer_path: str, token_ids_col: str = "token_ids"
) -> DataFrame:
    """Add a ``decoded`` column with the concatenated tokens, including special tokens.

    A byte-level vocabulary restores the original bytes; without a decoder, tokens are joined with
    spaces. Null or empty input decodes to an empty string, and out-of-vocabulary ids are skipped.
    All rows are kept, and an existing column is overwritten.
    """
    decode_udf = _make_codec_udf(
        df.sparkSession, tokenizer_path, Codec.decode, "string"
    )
    return df.withColumn("decoded", decode_udf(F.coalesce(token_ids_col, F.lit(b""))))


def round_trip(df: DataFrame, tokenizer_path: str, text_col: str = "text") -> DataFrame:
    """Combine ``encode_texts`` and ``decode_ids``, using one Python worker per task, not two."""
    return_type = "struct<token_ids: binary, decoded: string>"
    round_trip_udf = _make_codec_udf(
        df.sparkSession, tokenizer_path, Codec.round_trip, return_type
    )
    result = round_trip_udf(sanitize_text(text_col))
    return df.withColumns(
        {"token_ids": result["token_ids"], "decoded": result["decoded"]}
    )


def merge_symbols(symbols: list[int], merges: Merges) -> list[int]:
    """Apply ``merges``, a map of pair to (rank, merged id), lowest rank first, then leftmost."""
    # The trailing sentinel never merges. At index -1 it is also the first symbol's predecessor.
    symbols = [*symbols, TOMBSTONE]
    next_index = list(range(1, len(symbols) + 1))
    prev_index = list(range(-1, len(symbols) - 1))
    pairs = enumerate(map(merges.get, zip(symbols, symbols[1:])))
    heap = [(merge[0], left, merge) for left, merge in pairs if merge]
    heapify(heap)
    while heap:
        _, left, merge = heappop(heap)
        right = next_index[left]
        if merges.get((symbols[left], symbols[right])) is not merge:
            continue
        symbols[left], symbols[right] = merge[1], TOMBSTONE
        next_index[left] = next_index[right]
        prev_index[next_index[right]] = left
        if merge := merges.get((symbols[prev_index[left]], symbols[left])):
            heappush(heap, (merge[0], prev_index[left], merge))
        if merge := merges.get((symbols[left], symbols[next_index[left]])):
            heappush(heap, (merge[0], left, merge))
    return [symbol for symbol in symbols if symbol != TOMBSTONE]


class Codec:
    """Worker-side BPE encoder and decoder for a single vocabulary."""

    def __init__(self, definition: str) -> None:
        config = json.loads(definition)
        model = config["model"]
        self._ids = ids = model["vocab"]
        self._word_end = model.get("end_of_word_suffix") or ""
        pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        )
        self._merges = {
            (ids[a], ids[b]): (rank, ids[a + b]) for rank, (a, b) in enumerate(pairs)
        }

        self._added = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        longest_first = map(re.escape, sorted(self._added, key=len, reverse=True))
        self._added_pattern = re.compile(f"({'|'.join(longest_first) or '(?!)'})")
        empty_model = {
            "added_tokens": [],
            "model": {"type": "BPE", "vocab": {}, "merges": []},
        }
        tokenizer = Tokenizer.from_str(json.dumps(config | empty_model))
        self._normalize = (
            tokenizer.normalizer.normalize_str if config["normalizer"] else str
        )
        self._split = tokenizer.pre_tokenizer.pre_tokenize_str
        self.encoder = TextEncoder(self._encode_fragments, config)

        self._byte_level = config["decoder"] is not None
        to_bytes = _token_to_bytes if self._byte_level else str.encode
        id_to_bytes = {index: to_bytes(token) for token, index in ids.items()}
        id_to_bytes |= {index: token.encode() for token, index in self._added.items()}
        self._strings = pa.array(
            [id_to_bytes.get(index, b"") for index in range(max(id_to_bytes) + 1)]
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        tokens = self.encoder.encode(texts)
        return to_binary_array(tokens.ids, tokens.bounds)

    def round_trip(self, texts: pa.Array) -> pa.Array:
        ids = self.encode(texts)
        return pa.StructArray.from_arrays(
            [ids, self.decode(ids)], ["token_ids", "decoded"]
        )

    def decode(self, token_ids: pa.Array) -> pa.Array:
        ids, offsets = from_binary_array(token_ids, TOKEN_ID)
        in_vocab = ids < len(self._strings)
        tokens = to_list_array(
            self._strings.take(ids[in_vocab]), lengths_to_offsets(in_vocab)[offsets]
        )
        joined = pc.binary_join(tokens, b"" if self._byte_level else b" ")
        return pa.array(
            [text.decode(errors="replace") for text in joined.to_pylist()], pa.string()
        )

    def _encode_fragments(self, fragments: list[str]) -> tuple[np.ndarray, np.ndarray]:
        encoded = [self._encode(fragment) for fragment in fragments]
        ids = np.fromiter(chain.from_iterable(encoded), TOKEN_ID)
        return np.fromiter(map(len, encoded), int), ids[:, None]

    def _encode(self, text: str) -> list[int]:
        ids = []
        for segment in self._added_pattern.split(text):
            if segment in self._added:
                ids.append(self._added[segment])
                continue
            for word, _ in self._split(self._normalize(segment)):
                symbols = map(self._ids.get, [*word[:-1], word[-1] + self._word_end])
                known_symbols = [symbol for symbol in symbols if symbol is not None]
                ids += merge_symbols(known_symbols, self._merges)
        return ids


def _make_codec_udf(
    spark: SparkSession,
    path: str,
    method: Callable[[Codec, pa.Array], pa.Array],
    return_type: str,
) -> Callable[..., Column]:
    definition = broadcast_tokenizer(spark, path)
    _check_supported(json.loads(definition.value))
    return chunked_arrow_udf(
        lambda values: method(_get_codec(definition.value), values), return_type
    )


@functools.lru_cache(maxsize=1)
def _get_codec(definition: str) -> Codec:
    return Codec(definition)


def _token_to_bytes(token: str) -> bytes:
    return token.translate(_unicode_to_byte_map()).encode("latin-1")


@functools.cache
def _unicode_to_byte_map() -> dict[int, int]:
    """Invert the byte-level mapping of space and non-printable bytes to U+0100 and above."""
    escaped_bytes = (
        byte for byte in range(256) if byte == 0x20 or not chr(byte).isprintable()
    )
    return dict(enumerate(escaped_bytes, 0x100))


def _check_supported(config: dict) -> None:
    model = config["model"]
    decoder = config["decoder"]
    unsupported = [option for option in UNSUPPORTED_OPTIONS if model.get(option)]
    for token in config["added_tokens"]:
        unsupported += [option for option in UNSUPPORTED_TOKEN_OPTIONS if token[option]]
    if model["type"] != "BPE":
        unsupported.append(f"the model {model['type']}")
    if decoder and decoder["type"] != "ByteLevel":
        unsupported.append(f"the decoder {decoder['type']}")
    if not config["pre_tokenizer"]:
        unsupported.append("no pre-tokenizer")
    if unsupported:
        raise ValueError(f"tokenizers with {', '.join(unsupported)} are not supported")
