"""Encode texts with a ``tokenizers`` vocabulary, caching results to avoid re-encoding words.

Common BPE tokenizers never merge a word with the whitespace or punctuation after it. Splitting at
those boundaries gives the same ids and spans as encoding the whole text, and nearly all fragments
are cache hits. Texts are left unsplit for tokenizers not known to have this property.
"""

from __future__ import annotations

import functools
import json
import os
import string
from collections.abc import Callable, Container
from itertools import chain
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from tillhouse.llm.arrays import (
    TOKEN_ID,
    to_binary_array,
    lengths_to_offsets,
    flatten_bytes,
    concat_ranges,
)

# A worker clears its cache when the cached fragments and their tokens exceed this size.
MEMO_BYTES = 96 * 2**20
BYTES_PER_CALL = 2**16

# Tokenizer pipeline steps that never look past the end of a word.
LOCAL_NORMALIZERS = (
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)
WORD_PRE_TOKENIZERS = (
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": True,
    },
    {
        "type": "Split",
        "pattern": {
            "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
        },
        "behavior": "Removed",
        "invert": True,
    },
)
# The last two UTF-8 bytes of each non-ASCII whitespace character.
UNICODE_SPACE_SUFFIXES = [
    int.from_bytes(character.encode()[-2:], "big")
    for character in map(chr, range(0x80, 0x3001))
    if character.isspace()
]

# Maps fragments to their token counts and one row per token, with the token id in the first column.
FragmentEncoder = Callable[[list[str]], tuple[np.ndarray, np.ndarray]]


class Tokens(NamedTuple):
    """Tokens for a batch of texts. ``spans`` holds each token's ``[start, stop)`` character offsets."""

    ids: np.ndarray
    bounds: np.ndarray
    spans: np.ndarray | None = None

    def ended_with(self, end_id: int) -> Tokens:
        ids = np.insert(self.ids, self.bounds[1:], end_id)
        return Tokens(ids, self.bounds + np.arange(len(self.bounds)))


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def broadcast_tokenizer(spark: SparkSession, path: str) -> Broadcast[str]:
    """Broadcast a tokenizer definition so executors do not need access to the file."""
    return spark.sparkContext.broadcast(Path(path).read_text(encoding="utf-8"))


@functools.lru_cache(maxsize=2)
def library_encoder(definition: str, with_spans: bool = False) -> TextEncoder:
    """Return an encoder backed by the ``tokenizers`` library, cached per worker."""
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode_fragments(fragments: list[str]) -> tuple[np.ndarray, np.ndarray]:
        encoding = tokenizer.encode(
            fragments, is_pretokenized=True, add_special_tokens=False
        )
        token_rows = np.array(encoding.ids, TOKEN_ID)[:, None]
        if with_spans:
            spans = np.fromiter(chain.from_iterable(encoding.offsets), TOKEN_ID)
            token_rows = np.hstack([token_rows, spans.reshape(-1, 2)])
        return (
            np.bincount(np.array(encoding.word_ids, int), minlength=len(fragments)),
            token_rows,
        )

    return TextEncoder(encode_fragments, json.loads(definition), with_spans)


def encodes_words_independently(settings: dict) -> bool:
    """Return whether each word, with its leading whitespace, is guaranteed to encode independently."""

    def get_steps(stage: dict | None, key: str) -> list[dict]:
        return stage.get(key, [stage]) if stage else []

    pre_tokenizers = get_steps(settings["pre_tokenizer"], "pretokenizers")
    return (
        all(
            step in LOCAL_NORMALIZERS
            for step in get_steps(settings["normalizer"], "normalizers")
        )
        and any(step in WORD_PRE_TOKENIZERS for step in pre_tokenizers[:1])
        and all(step["type"] == "ByteLevel" for step in pre_tokenizers[1:])
        and not any(
            any(token[option] for option in ("rstrip", "single_word", "normalized"))
            or any(map(str.isspace, token["content"]))
            for token in settings["added_tokens"]
        )
    )


class TextEncoder:
    """Encodes batches of texts, caching the tokens of previously seen fragments."""

    def __init__(
        self,
        encode_fragments: FragmentEncoder,
        settings: dict,
        with_spans: bool = False,
    ) -> None:
        self._encode_fragments = encode_fragments
        self._by_word = encodes_words_independently(settings)
        added_token_chars = "".join(
            token["content"] for token in settings["added_tokens"]
        )
        self._marks = _build_byte_mask_table(
            set(string.punctuation) - set(added_token_chars)
        )
        self._with_spans = with_spans
        self._forget()

    def encode(self, texts: pa.Array) -> Tokens:
        data, text_offsets = flatten_bytes(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[text_offsets] = True
        if self._by_word:
            is_boundary[_find_word_ends(data, self._marks)] = True
        byte_offsets = np.flatnonzero(is_boundary)
        first_fragment_idx = np.searchsorted(byte_offsets, text_offsets)

        fragments = to_binary_array(data, byte_offsets).dictionary_encode()
        cache_idx = self._slots(fragments.dictionary)[fragments.indices.to_numpy()]
        starts = self._bounds[cache_idx]
        lengths = self._bounds[cache_idx + 1] - starts
        token_rows = self._rows.take(concat_ranges(starts, lengths), axis=0)
        tokens = Tokens(
            token_rows[:, 0], lengths_to_offsets(lengths)[first_fragment_idx]
        )
        if not self._with_spans:
            return tokens
        char_offsets = byte_offsets - np.searchsorted(
            np.flatnonzero(data & 0xC0 == 0x80), byte_offsets
        )
        text_starts = np.repeat(
            char_offsets[first_fragment_idx[:-1]], np.diff(first_fragment_idx)
        )
        span_shifts = np.repeat(char_offsets[:-1] - text_starts, lengths)
        return tokens._replace(spans=token_rows[:, 1:] + span_shifts[:, None])

    def _slots(self, fragments: pa.Array) -> np.ndarray:
        """Return the cache indices of distinct ``fragments``, encoding and caching any misses."""
        if self._known.nbytes + self._bounds.nbytes + self._rows.nbytes > MEMO_BYTES:
            self._forget()
        match_idx = (
            pc.index_in(self._known, value_set=fragments).fill_null(-1).to_numpy()
        )
        cache_idx = np.full(len(fragments), -1)
        cache_idx[match_idx[match_idx >= 0]] = np.flatnonzero(match_idx >= 0)
        if len(misses := np.flatnonzero(cache_idx < 0)):
            cache_idx[misses] = len(self._known) + np.arange(len(misses))
            self._learn(fragments.take(misses))
        return cache_idx

    def _learn(self, fragments: pa.Array) -> None:
        texts = fragments.cast(pa.string()).to_numpy(zero_copy_only=False)
        batch_ids = flatten_bytes(fragments)[1][:-1] // BYTES_PER_CALL
        batches = np.split(texts, np.flatnonzero(np.diff(batch_ids)) + 1)
        lengths, token_rows = zip(
            *(self._encode_fragments(batch.tolist()) for batch in batches)
        )
        end_offsets = len(self._rows) + np.cumsum(np.concatenate(lengths))
        self._known = pa.concat_arrays([self._known, fragments])
        self._bounds = np.concatenate([self._bounds, end_offsets])
        self._rows = np.concatenate([self._rows, *token_rows])

    def _forget(self) -> None:
        self._known = pa.array([], pa.binary())
        self._bounds = np.zeros(1, np.int64)
        self._rows = np.empty((0, 3 if self._with_spans else 1), TOKEN_ID)


def _find_word_ends(data: np.ndarray, punctuation_table: bytes) -> np.ndarray:
    """Return the byte offsets where words end.

    A word ends where ASCII whitespace follows non-whitespace, or where a character in
    ``punctuation_table`` follows a letter or digit.
    """
    tables = punctuation_table, *map(
        _build_byte_mask_table,
        (string.whitespace, string.ascii_letters + string.digits),
    )
    is_punct, is_space, is_alnum = (
        np.frombuffer(bytes(data).translate(t), bool) for t in tables
    )
    ends = (
        np.flatnonzero(is_space[1:] & (data[:-1] > 0x20) | is_punct[1:] & is_alnum[:-1])
        + 1
    )
    non_ascii_idx = np.flatnonzero(data[ends - 1] > 0x7F)
    suffixes = (
        data[ends[non_ascii_idx] - 2].astype(np.uint16) << 8
        | data[ends[non_ascii_idx] - 1]
    )
    return np.delete(ends, non_ascii_idx[np.isin(suffixes, UNICODE_SPACE_SUFFIXES)])


def _build_byte_mask_table(characters: Container[str]) -> bytes:
    """Build a ``bytes.translate`` table mapping the given ASCII characters to 1 and the rest to 0."""
    return bytes(chr(byte) in characters for byte in range(256))
