"""Tokenize and dictionary-encode text chunks so each distinct word is stored and processed once."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from tillhouse.llm.arrays import offsets_to_parent_indices


class Words(NamedTuple):
    """Dictionary-encoded words: ``codes`` indexes ``distinct``; ``bounds`` holds text offsets."""

    distinct: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    @property
    def owners(self) -> np.ndarray:
        """The index of the text containing each word."""
        return offsets_to_parent_indices(self.bounds)


def split_words(texts: pa.Array) -> Words:
    """Split texts on ASCII whitespace. ``distinct`` may contain an unused ``""``."""
    tokens = pc.ascii_split_whitespace(texts)
    encoded = tokens.flatten().dictionary_encode()
    codes = encoded.indices.to_numpy()
    offsets = tokens.offsets.to_numpy()
    empty_idx = np.flatnonzero(codes == encoded.dictionary.index("").as_py())
    offsets = offsets - np.searchsorted(empty_idx, offsets)
    return Words(encoded.dictionary, np.delete(codes, empty_idx), offsets)


def hash_words(words: pa.Array) -> np.ndarray:
    """Return 64-bit hashes that are deterministic across processes."""
    values = words.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxh3_64_intdigest, values), np.uint64, len(values))
