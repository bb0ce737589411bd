"""Static range asymmetric numeral systems (Duda, 2013) with interleaved lanes (Giesen, 2014).

Token ``i`` of a block belongs to lane ``i % lanes``. Each lane has a 64-bit state; all lanes
advance in lockstep and share one stream of 32-bit words. A block is split into segments, each with
a checkpoint so that it can be decoded independently. All numbers are little-endian:

    header       "RANS", lanes (u32), tokens per segment (u32), tokens (u64)
    checkpoints  per segment: word offset (u64), CRC-32 of its ids (u32), a state per lane (u64)
    words        u32 each
    trailer      CRC-32 of all the above (u32)
"""

from __future__ import annotations

import functools
import struct
import zlib

import numpy as np

from tillhouse.llm.arrays import TOKEN_ID

MAGIC = b"RANS"
HEADER = struct.Struct("<4sIIQ")
TRAILER = struct.Struct("<I")
WORD = np.dtype("<u4")
WORD_BITS = 32
STATE_LOWER_BOUND = 2**31
SCALE_BITS = 20
MAX_LANES = 512
STEPS_PER_SEGMENT = 512


class CorruptBlockError(ValueError):
    """A block doesn't match its checksums, or was written with a different frequency table."""


def scale_counts(counts: np.ndarray) -> np.ndarray:
    """Scale counts to frequencies summing to ``2**SCALE_BITS``, at least 1 per observed id."""
    is_observed = counts > 0
    free_slots = 2**SCALE_BITS - is_observed.sum()
    if free_slots < 0:
        raise ValueError(f"more than {2**SCALE_BITS} different ids")
    frequencies = is_observed + (counts / max(counts.sum(), 1) * free_slots).astype(
        np.int64
    )
    frequencies[counts.argmax()] += 2**SCALE_BITS - frequencies.sum()
    return frequencies


class BlockCodec:
    """Encodes and decodes independent blocks with one shared table from ``scale_counts``."""

    def __init__(self, frequencies: np.ndarray) -> None:
        self._frequencies = np.asarray(frequencies, np.uint64)
        self._first_slots = np.cumsum(self._frequencies) - self._frequencies

    def encode(
        self, ids: np.ndarray, steps_per_segment: int = STEPS_PER_SEGMENT
    ) -> bytes:
        frequencies = self._frequencies.take(ids)
        first_slots = self._first_slots.take(ids)
        if not frequencies.all():
            raise ValueError(
                "an id has no frequency; the input changed after it was counted"
            )
        upper_bounds = frequencies * ((STATE_LOWER_BOUND >> SCALE_BITS) << WORD_BITS)
        n_lanes = min(max(len(ids) // STEPS_PER_SEGMENT, 1), MAX_LANES)
        segment_tokens = n_lanes * steps_per_segment
        states = np.full(n_lanes, STATE_LOWER_BOUND, np.uint64)
        words = []
        words_written = 0
        checkpoint_records = []

        # rANS is last-in, first-out: encode in reverse so that ids decode in their original order.
        for offset in reversed(range(0, len(ids), n_lanes)):
            step = slice(offset, offset + n_lanes)
            state = states[: len(ids) - offset]
            renorm_lanes = (state >= upper_bounds[step]).nonzero()[0]
            overflow_states = state[renorm_lanes]
            words.append(overflow_states.astype(WORD))
            words_written += len(renorm_lanes)
            state[renorm_lanes] = overflow_states >> WORD_BITS
            quotient, remainder = np.divmod(state, frequencies[step])
            np.add(quotient << SCALE_BITS, remainder + first_slots[step], out=state)
            if offset % segment_tokens == 0:
                checksum = zlib.crc32(
                    ids[offset : offset + segment_tokens].astype(TOKEN_ID)
                )
                checkpoint_records.append((words_written, checksum, states.copy()))

        checkpoints = np.array(checkpoint_records[::-1], _checkpoint_dtype(n_lanes))
        checkpoints["word"] = words_written - checkpoints["word"]
        header = HEADER.pack(MAGIC, n_lanes, segment_tokens, len(ids))
        body = b"".join([header, checkpoints.tobytes(), *reversed(words)])
        return body + TRAILER.pack(zlib.crc32(body))

    def decode(
        self, block: bytes, start: int = 0, stop: int | None = None
    ) -> np.ndarray:
        """Return ids ``start:stop`` of a block, decoding only the segments that contain them."""
        body = block[: -TRAILER.size]
        if not body.startswith(MAGIC) or block[len(body) :] != TRAILER.pack(
            zlib.crc32(body)
        ):
            raise CorruptBlockError("the block's bytes don't match its checksum")
        _, n_lanes, segment_tokens, n_tokens = HEADER.unpack_from(body)
        n_segments = -(-n_tokens // segment_tokens)
        checkpoints = np.frombuffer(
            body, _checkpoint_dtype(n_lanes), n_segments, HEADER.size
        )
        words = np.frombuffer(body, WORD, offset=HEADER.size + checkpoints.nbytes)

        stop = n_tokens if stop is None else min(stop, n_tokens)
        parts = [np.empty(0, TOKEN_ID)]
        for offset in range(start - start % segment_tokens, stop, segment_tokens):
            checkpoint = checkpoints[offset // segment_tokens]
            ids = self._decode_segment(
                checkpoint, words, min(segment_tokens, n_tokens - offset)
            )
            parts.append(ids[max(start - offset, 0) : stop - offset])
        return np.concatenate(parts)

    def _decode_segment(
        self, checkpoint: np.void, words: np.ndarray, n_tokens: int
    ) -> np.ndarray:
        ids = np.empty(n_tokens, TOKEN_ID)
        state = checkpoint["states"]
        position = int(checkpoint["word"])
        for offset in range(0, n_tokens, len(state)):
            state = state[: n_tokens - offset]
            slots = state & (2**SCALE_BITS - 1)
            ids[offset : offset + len(state)] = symbols = self._slot_ids.take(
                slots.view(np.int64)
            )
            state = self._frequencies.take(symbols) * (state >> SCALE_BITS)
            state += slots - self._first_slots.take(symbols)
            renorm_lanes = (state < STATE_LOWER_BOUND).nonzero()[0]
            if position + len(renorm_lanes) > len(words):
                raise CorruptBlockError("the block ends before its ids do")
            state[renorm_lanes] = (
                state[renorm_lanes] << WORD_BITS
                | words[position : position + len(renorm_lanes)]
            )
            position += len(renorm_lanes)
        if zlib.crc32(ids) != checkpoint["checksum"]:
            raise CorruptBlockError("the decoded ids don't match their checksum")
        return ids

    @functools.cached_property
    def _slot_ids(self) -> np.ndarray:
        ids = np.arange(
            len(self._frequencies), dtype=np.min_scalar_type(len(self._frequencies))
        )
        return np.repeat(ids, self._frequencies.astype(np.int64))


def _checkpoint_dtype(n_lanes: int) -> np.dtype:
    return np.dtype(
        [("word", "<u8"), ("checksum", "<u4"), ("states", "<u8", (n_lanes,))]
    )
