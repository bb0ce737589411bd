"""Pack examples into training sequences using vector bin packing (Panigrahy et al., 2011).

A sequence has three capacity dimensions: tokens, segments and loss tokens. It is filled greedily
with the pending piece that fits and whose demand has the largest dot product with the remaining
capacity. Each task packs its own partition from a bounded pool, so there is no shuffle, and a task
leaves at most one sequence underfilled because it ran out of pieces.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import chain, count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.arrays import to_binary_array, lengths_to_offsets
from tillhouse.llm.tasks import Batches, map_chunks, sanitize_text
from tillhouse.llm.tokenizing import TextEncoder, library_encoder, broadcast_tokenizer

PIECE_SCHEMA = (
    "doc_id long, start long, length long, doc_tokens long,"
    " sequence_id long, offset long, loss_tokens long, token_ids binary"
)
SEQUENCES_PER_PARTITION = 2**32


class SequenceLimits(NamedTuple):
    """Maximum capacity of a single sequence."""

    tokens: int = 1024
    segments: int = 128
    loss_tokens: int = 1024


class Piece(NamedTuple):
    """Slice ``start:stop`` of an example whose first ``prompt_tokens`` ids are loss-masked."""

    doc_id: int | None
    example: np.ndarray
    prompt_tokens: int
    start: int
    stop: int

    @property
    def demand(self) -> SequenceLimits:
        loss_tokens = max(self.stop - max(self.start, self.prompt_tokens), 0)
        return SequenceLimits(self.stop - self.start, 1, loss_tokens)

    def cut(self, max_tokens: int, max_loss_tokens: int) -> tuple[Piece, Piece]:
        """Split into the longest prefix within both limits and the remainder."""
        loss_start = max(self.start, self.prompt_tokens)
        split_at = min(self.stop, self.start + max_tokens, loss_start + max_loss_tokens)
        return self._replace(stop=split_at), self._replace(start=split_at)


def pack_examples(
    examples: DataFrame,
    tokenizer_path: str,
    end_id: int,
    limits: SequenceLimits = SequenceLimits(),
    prompt_col: str | None = None,
    fill_gaps: bool = False,
) -> DataFrame:
    """Pack ``(doc_id, text)`` rows into sequences within ``limits``, returning one row per piece.

    An example consists of the token ids of ``prompt_col``, if given, followed by those of the text
    and ``end_id``. Prompt tokens are excluded from the loss. An example that fits in a sequence
    stays in one piece; a longer one is split into full pieces and a remainder. With ``fill_gaps``,
    as used for pre-training, pieces are also split to fill capacity that no whole piece fits. A
    piece holds ``length`` ids from ``start``, of which the last ``loss_tokens`` contribute to the
    loss, and is located at ``offset`` in its sequence. Sequence ids are unique but not consecutive.

    Null text is treated as empty and yields only the end id. Rows with a null or duplicate id are
    packed like any other. Ties between pieces are broken by document id. Other columns are ignored.
    """
    if min(limits) < 1:
        raise ValueError("every limit must be at least 1")
    tokenizer_bc = broadcast_tokenizer(examples.sparkSession, tokenizer_path)

    def pack_partition(chunks: Batches) -> Batches:
        if (first_chunk := next(chunks, None)) is None:
            return
        sequence_ids = count(first_chunk["origin"][0].as_py() * SEQUENCES_PER_PARTITION)
        pools = (
            list(
                _split_examples(
                    chunk, library_encoder(tokenizer_bc.value), end_id, limits
                )
            )
            for chunk in chain([first_chunk], chunks)
        )
        for sequences in pack_pools(pools, limits, fill_gaps):
            yield _to_record_batch(sequences, sequence_ids)

    text_cols = (
        {"prompt": prompt_col, "text": "text"} if prompt_col else {"text": "text"}
    )
    rows = examples.select(
        F.col("doc_id").cast("long"),
        # Use the partition id, not the task's: after ``coalesce``, a task packs several partitions.
        F.spark_partition_id().alias("origin"),
        *(sanitize_text(column).alias(name) for name, column in text_cols.items()),
    )
    # Sort deterministically so that a retried task builds the same sequences.
    return map_chunks(
        rows.sortWithinPartitions("doc_id", *text_cols), pack_partition, PIECE_SCHEMA
    )


def pack_pools(
    pools: Iterable[list[Piece]], limits: SequenceLimits, fill_gaps: bool
) -> Iterator[list[list[Piece]]]:
    """Yield each pool's sequences, carrying the pieces of the last one over to the next pool."""
    pending: list[Piece] = []
    for pool in pools:
        *completed, pending = _fill_sequences(pending + pool, limits, fill_gaps)
        if completed:
            yield completed
    if pending:
        yield [pending]


def _fill_sequences(
    pool: list[Piece], limits: SequenceLimits, fill_gaps: bool
) -> Iterator[list[Piece]]:
    yield from ([piece] for piece in pool if piece.stop - piece.start == limits.tokens)
    pool = [piece for piece in pool if piece.stop - piece.start < limits.tokens]
    if not pool:
        return
    capacity = np.array(limits, float)
    demands = np.array([piece.demand for piece in pool], float).T.copy()
    # Normalize both sides of the dot product by capacity, and weight each dimension by mean demand.
    weights = demands.mean(axis=1) / capacity**3
    unplaced = np.ones(len(pool), bool)
    while unplaced.any():
        sequence, remaining = [], capacity.copy()
        while remaining[0] and remaining[1] and unplaced.any():
            scores = (weights * remaining) @ demands
            fits = unplaced & (demands <= remaining[:, None]).all(axis=0)
            if fits[best := (scores * fits).argmax()]:
                piece, unplaced[best] = pool[best], False
            elif fill_gaps and remaining[2]:
                best = (scores * unplaced).argmax()
                piece, pool[best] = pool[best].cut(int(remaining[0]), int(remaining[2]))
                demands[:, best] = pool[best].demand
            else:
                break
            sequence.append(piece)
            remaining -= piece.demand
        yield sequence


def _split_examples(
    chunk: pa.RecordBatch, encoder: TextEncoder, end_id: int, limits: SequenceLimits
) -> Iterator[Piece]:
    texts = encoder.encode(chunk["text"]).ended_with(end_id)
    prompts = (
        encoder.encode(chunk["prompt"]) if "prompt" in chunk.column_names else None
    )
    for row, doc_id in enumerate(chunk["doc_id"].to_pylist()):
        ids = completion_ids = texts.ids[texts.bounds[row] : texts.bounds[row + 1]]
        if prompts:
            ids = np.concatenate(
                [prompts.ids[prompts.bounds[row] : prompts.bounds[row + 1]], ids]
            )
        remainder = Piece(doc_id, ids, len(ids) - len(completion_ids), 0, len(ids))
        while remainder.start < remainder.stop:
            piece, remainder = remainder.cut(limits.tokens, limits.loss_tokens)
            yield piece


def _to_record_batch(
    sequences: list[list[Piece]], sequence_ids: Iterator[int]
) -> pa.RecordBatch:
    pieces = [piece for sequence in sequences for piece in sequence]
    segment_counts = list(map(len, sequences))
    lengths, _, loss_tokens = np.array([piece.demand for piece in pieces]).T
    offsets = lengths_to_offsets(lengths)
    ids = np.concatenate([piece.example[piece.start : piece.stop] for piece in pieces])
    return pa.record_batch(
        {
            "doc_id": pa.array([piece.doc_id for piece in pieces], pa.int64()),
            "start": [piece.start for piece in pieces],
            "length": lengths,
            "doc_tokens": [len(piece.example) for piece in pieces],
            "sequence_id": np.repeat(
                [next(sequence_ids) for _ in sequences], segment_counts
            ),
            "offset": offsets[:-1]
            - np.repeat(
                offsets[lengths_to_offsets(segment_counts)[:-1]], segment_counts
            ),
            "loss_tokens": loss_tokens,
            "token_ids": to_binary_array(ids, offsets),
        }
    )
