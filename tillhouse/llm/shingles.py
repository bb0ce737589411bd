"""Build word shingle sets as sorted 64-bit hashes and compute their intersection sizes."""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillhouse.llm.arrays import sorted_distinct
from tillhouse.llm.words import hash_words, split_words

# 2**64 divided by the golden ratio: an odd multiplier that mixes well.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
CELLS_PER_PRODUCT = 2**22


@dataclass(frozen=True)
class Similarity:
    """Texts match if their ``width``-word shingle sets have Jaccard similarity >= ``threshold``.

    The other settings only affect performance. ``counters`` is the size of the shingle frequency
    table, ideally at least 1/30 of the total shingle count. ``cell_sets`` and ``cell_shingles`` set
    the number of sets or shingles per cell.
    """

    width: int = 5
    threshold: float = 0.8
    counters: int = 2**22
    cell_sets: int = 512
    cell_shingles: int = 2**19

    def __post_init__(self) -> None:
        if self.width < 1 or not 0 < self.fraction <= 1:
            raise ValueError(
                "the width must be at least 1, and the threshold over 0 and up to 1"
            )

    @property
    def fraction(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator(10_000)


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return each text's distinct ``width``-word shingle hashes, after ASCII lowercasing.

    A text shorter than ``width`` words yields a single shingle; a text with no words yields none.
    """
    words = split_words(pc.ascii_lower(texts))
    word_hashes = hash_words(words.distinct)[words.codes]
    padded = np.insert(word_hashes, np.repeat(words.bounds[1:], width - 1), 0)
    window_hashes = padded[: len(padded) - width + 1].copy()
    for shift in range(1, width):
        window_hashes ^= window_hashes >> 29
        window_hashes *= HASH_MULTIPLIER
        window_hashes += padded[shift : shift + len(window_hashes)]

    lengths = np.diff(words.bounds)
    starts = words.bounds[:-1] + np.arange(len(texts)) * (width - 1)
    stops = starts + np.maximum(lengths - width + 1, lengths > 0)
    shingles = window_hashes.view(np.int64)
    return [sorted_distinct(shingles[start:stop]) for start, stop in zip(starts, stops)]


def intersection_sizes(
    sets: list[np.ndarray], rows: np.ndarray, columns: np.ndarray
) -> np.ndarray:
    """Return pairwise intersection sizes between the sets indexed by ``rows`` and ``columns``.

    Computed as a product of membership matrices over only the shingles that occur more than once,
    so the result is not valid for a set paired with itself.
    """
    shingles = np.concatenate(sets)
    order = np.argsort(shingles)
    is_repeat = np.concatenate([[False], np.diff(shingles[order]) == 0])
    is_shared = is_repeat | np.roll(is_repeat, -1)
    set_idx = np.repeat(np.arange(len(sets)), list(map(len, sets)))[order[is_shared]]
    shingle_idx = np.cumsum(~is_repeat[is_shared]) - 1

    sizes = np.zeros((len(rows), len(columns)), np.int64)
    n_shared = shingle_idx.max(initial=-1) + 1
    block_size = CELLS_PER_PRODUCT // len(sets)
    for start in range(0, n_shared, block_size):
        block = slice(*np.searchsorted(shingle_idx, [start, start + block_size]))
        membership = np.zeros(
            (len(sets), min(block_size, n_shared - start)), np.float32
        )
        membership[set_idx[block], shingle_idx[block] - start] = 1
        sizes += (membership[rows] @ membership[columns].T).astype(np.int64)
    return sizes
