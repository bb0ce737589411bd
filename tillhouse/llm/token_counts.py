"""Per-field and per-section token counts that sum to the document total.

Tokenizing sections separately produces different boundary tokens than a model would see. Instead,
each document is encoded once and its token spans are joined to its section spans by character
offset. Both are in the same row, so the interval join is a binary search and needs no shuffle.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.arrays import (
    lengths_to_offsets,
    to_list_array,
    offsets_to_parent_indices,
    concat_ranges,
)
from tillhouse.llm.tasks import Batches, rechunk_batches, map_chunks, sanitize_text
from tillhouse.llm.tokenizing import Tokens, library_encoder, broadcast_tokenizer

SECTIONS_TYPE = "array<struct<name: string, start: long, stop: long>>"
FIELDS_TYPE = "array<struct<name: string, text: string>>"
COUNT_SCHEMA = (
    "doc_id long, section_no long, section string, start long, stop long,"
    " n_tokens long, n_crossing long, doc_tokens long"
)
ASSIGNMENT_RULES = ("largest_overlap", "first", "last")


def count_section_tokens(
    documents: DataFrame,
    sections: Column,
    tokenizer_path: str,
    rule: str = "largest_overlap",
) -> DataFrame:
    """Return one row per section of each ``(doc_id, text)``, with its token count in ``n_tokens``.

    ``sections`` is an array of ``(name, start, stop)`` with zero-based character offsets. ``rule``
    assigns each token to one section it overlaps: the first, the last, or the one with the largest
    overlap (ties go to the first). ``n_crossing`` counts assigned tokens that cross the section's
    boundaries. Tokens that overlap no section are counted in an extra row with null section
    columns, so a document's counts always sum to its ``doc_tokens``.

    Null text is treated as empty. A document without sections gets only the extra row. Sections are
    numbered by position and clipped to the text. Overlapping characters go to the earlier section,
    and sections with a null bound are dropped. Duplicate rows are counted separately, and other
    columns are ignored.
    """
    df = documents.select(
        F.col("doc_id").cast("long"),
        sanitize_text("text").alias("text"),
        sections.cast(SECTIONS_TYPE).alias("sections"),
    )
    return _count_tokens(df, lambda batch: batch, tokenizer_path, rule)


def count_field_tokens(
    documents: DataFrame,
    fields: Column,
    tokenizer_path: str,
    rule: str = "largest_overlap",
) -> DataFrame:
    """Count tokens like ``count_section_tokens``, concatenating ``fields`` to form each document.

    ``fields`` is an array of ``(name, text)``, such as chat turns. Null text is treated as empty.
    """
    sanitized_fields = F.transform(
        F.coalesce(fields.cast(FIELDS_TYPE), F.array()),
        lambda field: F.struct(
            field["name"].alias("name"), sanitize_text(field["text"]).alias("text")
        ),
    )
    df = documents.select(
        F.col("doc_id").cast("long"), sanitized_fields.alias("fields")
    )
    return _count_tokens(df, _concat_fields, tokenizer_path, rule)


def split_paragraphs(text: Column | str) -> Column:
    """Return one field per line, keeping line breaks. The first is named ``lead``, the rest ``body``."""
    lines = F.regexp_extract_all(sanitize_text(text), F.lit("[^\n]++\n?|\n"), 0)
    return F.transform(
        lines,
        lambda line, index: F.struct(
            F.when(index == 0, "lead").otherwise("body"), line
        ),
    )


def _count_tokens(
    df: DataFrame,
    with_sections: Callable[[pa.RecordBatch], pa.RecordBatch],
    tokenizer_path: str,
    rule: str,
) -> DataFrame:
    if rule not in ASSIGNMENT_RULES:
        raise ValueError(f"the rule must be one of {', '.join(ASSIGNMENT_RULES)}")
    definition = broadcast_tokenizer(df.sparkSession, tokenizer_path)

    def count_partition(batches: Batches) -> Batches:
        for chunk in rechunk_batches(map(with_sections, batches)):
            encoder = library_encoder(definition.value, with_spans=True)
            yield from _count_chunk_tokens(chunk, encoder.encode(chunk["text"]), rule)

    return map_chunks(df, count_partition, COUNT_SCHEMA)


def _concat_fields(batch: pa.RecordBatch) -> pa.RecordBatch:
    names, texts = batch["fields"].flatten().flatten()
    list_offsets = lengths_to_offsets(pc.list_value_length(batch["fields"]).to_numpy())
    char_offsets = lengths_to_offsets(pc.utf8_length(texts).to_numpy())
    doc_starts = char_offsets[list_offsets[:-1]][
        offsets_to_parent_indices(list_offsets)
    ]
    sections = pa.StructArray.from_arrays(
        [names, char_offsets[:-1] - doc_starts, char_offsets[1:] - doc_starts],
        ["name", "start", "stop"],
    )
    doc_texts = pc.binary_join(to_list_array(texts.cast(pa.string()), list_offsets), "")
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"],
            "text": doc_texts,
            "sections": to_list_array(sections, list_offsets),
        }
    )


def _count_chunk_tokens(chunk: pa.RecordBatch, tokens: Tokens, rule: str) -> Batches:
    # Use chunk-wide offsets with a one-character gap between texts, so one join covers the chunk.
    text_lengths = pc.utf8_length(chunk["text"]).to_numpy()
    doc_starts = lengths_to_offsets(text_lengths + 1)[:-1]
    doc_tokens = np.diff(tokens.bounds)
    spans = tokens.spans + np.repeat(doc_starts, doc_tokens)[:, None]

    names, *bounds = chunk["sections"].flatten().flatten()
    doc_idx = offsets_to_parent_indices(
        lengths_to_offsets(
            pc.list_value_length(chunk["sections"]).fill_null(0).to_numpy()
        )
    )
    valid_idx = np.flatnonzero(pc.and_(*(bound.is_valid() for bound in bounds)))
    starts, stops = (
        doc_starts[doc_idx]
        + np.clip(bound.fill_null(0).to_numpy(), 0, text_lengths[doc_idx])
        for bound in bounds
    )
    order = valid_idx[np.lexsort((stops[valid_idx], starts[valid_idx]))]
    doc_idx = doc_idx[order]
    stops = np.maximum.accumulate(np.maximum(starts, stops)[order])
    starts = np.maximum(starts[order], np.concatenate([[0], stops])[:-1])

    token_idx, section_idx = _assign_tokens_to_sections(spans, starts, stops, rule)
    is_crossing = (spans[token_idx, 0] < starts[section_idx]) | (
        spans[token_idx, 1] > stops[section_idx]
    )
    counts = {
        "doc_id": chunk["doc_id"].take(doc_idx),
        "section_no": np.arange(len(doc_idx)) - np.searchsorted(doc_idx, doc_idx),
        "section": names.take(order),
        "start": starts - doc_starts[doc_idx],
        "stop": stops - doc_starts[doc_idx],
        "n_tokens": np.bincount(section_idx, minlength=len(doc_idx)),
        "n_crossing": np.bincount(section_idx[is_crossing], minlength=len(doc_idx)),
        "doc_tokens": doc_tokens[doc_idx],
    }
    yield (section_batch := pa.record_batch(counts))

    unassigned_counts = doc_tokens - np.bincount(
        doc_idx[section_idx], minlength=len(chunk)
    )
    remainder_idx = np.flatnonzero(
        (unassigned_counts > 0) | (np.bincount(doc_idx, minlength=len(chunk)) == 0)
    )
    remainder_columns = dict.fromkeys(counts, [None] * len(remainder_idx)) | {
        "doc_id": chunk["doc_id"].take(remainder_idx),
        "n_tokens": unassigned_counts[remainder_idx],
        "n_crossing": np.zeros_like(remainder_idx),
        "doc_tokens": doc_tokens[remainder_idx],
    }
    yield pa.record_batch(remainder_columns, schema=section_batch.schema)


def _assign_tokens_to_sections(
    spans: np.ndarray, starts: np.ndarray, stops: np.ndarray, rule: str
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of tokens that overlap a section, and the section assigned to each.

    Sections must be sorted and disjoint.
    """
    nonempty_idx = np.flatnonzero(stops > starts)
    starts = starts[nonempty_idx]
    stops = stops[nonempty_idx]
    section_idx = np.searchsorted(stops, spans[:, 0], side="right")
    overlap_counts = np.searchsorted(starts, spans[:, 1]) - section_idx
    if rule == "last":
        section_idx += overlap_counts - 1
    elif rule == "largest_overlap":
        ambiguous_idx = np.flatnonzero(overlap_counts > 1)
        token_idx = np.repeat(ambiguous_idx, overlap_counts[ambiguous_idx])
        candidates = concat_ranges(
            section_idx[ambiguous_idx], overlap_counts[ambiguous_idx]
        )
        overlap_lengths = np.minimum(spans[token_idx, 1], stops[candidates])
        overlap_lengths -= np.maximum(spans[token_idx, 0], starts[candidates])
        ranked_candidates = candidates[np.lexsort((-overlap_lengths, token_idx))]
        section_idx[ambiguous_idx] = ranked_candidates[
            lengths_to_offsets(overlap_counts[ambiguous_idx])[:-1]
        ]
    assigned_idx = np.flatnonzero(overlap_counts > 0)
    return assigned_idx, nonempty_idx[section_idx[assigned_idx]]
