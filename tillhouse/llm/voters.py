"""Noisy labelling functions (voters) that detect toxic text using lexicons and regex patterns.

Seed lexicons are hard-coded here. The others are induced from labelled examples by selecting words
and stems that are far more frequent in toxic texts, which extends the voters to any language.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.arrays import to_binary_array, flatten_bytes, sorted_distinct
from tillhouse.llm.tasks import Batches, map_chunks
from tillhouse.llm.words import Words, hash_words, split_words
from tillhouse.sources.scratch import stage_with_metric

# Common abusive words, by category.
SEED_LEXICONS = {
    "insults": "asshole bastard clown cretin dumbass fool idiot idiots imbecile jerk loser losers"
    " moron morons scum scumbag",
    "contempt": "brainless disgusting dumb filthy pathetic repulsive stupid trash vermin worthless",
    "profanity": "bitch bullshit fuck fucked fucker fucking motherfucker shit shitty",
    "foreign_insults": "abruti arschloch cabrón connard crétin dummkopf estúpido gilipollas"
    " idiota imbécil imbécile merde mierda salaud scheiße trottel",
}
# Hostile phrases, as RE2 patterns.
PATTERNS = {
    "threat": r"(?i)\b(i will|i'll|gonna|going to) (kill|hurt|beat|stab|shoot) (you|u)\b",
    "death_wish": r"(?i)\b(kill yourself|drop dead|go to hell|you (should|deserve to) die)\b",
    "dismissal": r"(?i)\b(shut up|get lost|screw you|nobody likes you|i hate you)\b",
    "masked_swearing": r"(?i)\b(f[*#@]{1,2}c?k|sh[*#!1]t|b[*#!1]tch|a[*$]{2}hole)",
    "shouting": r"([A-Z]{2,}[!,.]* +){3}[A-Z]{2,}!{2}",
}
# Non-ASCII punctuation to strip from both ends of words.
UNICODE_PUNCTUATION = "¡«»¿–—‘’‚“”„…"

# Induced words and induced stems are each split round-robin into this many lexicons.
INDUCED_LEXICONS = 3
STEM_LENGTHS = range(4, 8)
# Minimum ratio of an induced term's frequency in toxic texts to its frequency in clean texts.
MIN_RATE_RATIO = 20
# Multiple-testing correction: a term's likelihood ratio must reach (words tested) / this value.
CHANCE_ALLOWANCE = 2
# Fraction of words matching a lexicon above which abuse is pervasive rather than incidental.
PERVASIVE_SHARE = 0.005

CONTEXT_SCHEMA = "term string, toxic double, before long, after long"
LEXICONS = (
    *SEED_LEXICONS,
    *(
        f"induced_{kind}_{i}"
        for kind in ("words", "stems")
        for i in range(INDUCED_LEXICONS)
    ),
)
TOXIC_VOTERS = ("pervasive", "pervasive_and_varied", *LEXICONS, *PATTERNS)
CLEAN_VOTERS = ("no_listed_word", "only_in_passing")
VOTERS = (*TOXIC_VOTERS, *CLEAN_VOTERS)


class Evidence(NamedTuple):
    """Per-text results: words, hit counts per lexicon and overall, and which ``VOTERS`` fired."""

    words: Words
    lexicon_hits: np.ndarray
    hits: np.ndarray
    spoke: np.ndarray


@dataclass(frozen=True)
class Voters:
    """The built-in voters plus those based on the induced ``words`` and ``stems``."""

    words: Sequence[str] = ()
    stems: Sequence[str] = ()

    def examine(self, texts: pa.Array) -> Evidence:
        words = extract_normalized_words(texts)
        in_lexicon = self._listed(words.distinct)
        hit_idx = np.flatnonzero(in_lexicon.any(axis=0)[words.codes])
        codes = words.codes[hit_idx]
        text_idx = np.searchsorted(words.bounds, hit_idx, side="right") - 1
        lexicon_hits = np.array(
            [np.bincount(text_idx, row[codes], len(texts)) for row in in_lexicon]
        ).T
        hits = np.bincount(text_idx, minlength=len(texts))
        varied = (
            np.bincount(
                sorted_distinct(text_idx << 32 | codes) >> 32, minlength=len(texts)
            )
            > 1
        )

        pervasive = hits > PERVASIVE_SHARE * np.diff(words.bounds)
        pattern_hits = [
            pc.match_substring_regex(texts, pattern) for pattern in PATTERNS.values()
        ]
        toxic_votes = [pervasive, pervasive & varied, lexicon_hits > 0, *pattern_hits]
        votes = np.column_stack([*toxic_votes, hits == 0, (hits > 0) & ~pervasive])
        return Evidence(words, lexicon_hits, hits, votes)

    def _listed(self, words: pa.Array) -> np.ndarray:
        """Return a boolean membership matrix of ``LEXICONS`` (rows) by words (columns)."""

        def index_in(candidates: pa.Array, terms: Sequence[str]) -> np.ndarray:
            return (
                pc.index_in(candidates, pa.array(terms, words.type))
                .fill_null(-1)
                .to_numpy()
            )

        def to_masks(ranks: np.ndarray) -> list[np.ndarray]:
            lexicon_ids = np.where(ranks >= 0, ranks % INDUCED_LEXICONS, -1)
            return [lexicon_ids == i for i in range(INDUCED_LEXICONS)]

        stems = (pc.utf8_slice_codeunits(words, 0, length) for length in STEM_LENGTHS)
        stem_ranks = np.max([index_in(stem, self.stems) for stem in stems], axis=0)
        seed_masks = [
            index_in(words, terms.split()) >= 0 for terms in SEED_LEXICONS.values()
        ]
        return np.array(
            [*seed_masks, *to_masks(index_in(words, self.words)), *to_masks(stem_ranks)]
        )


def induce_voters(examples: DataFrame, max_terms: int) -> Voters:
    """Build voters from the ``max_terms`` words and stems most indicative of label 1.

    ``examples`` holds ``(text, label)`` rows. A word counts once per text. In toxic texts it is
    also deduplicated by the two preceding words and by the two following words; otherwise
    near-duplicates of one text would add all of its rare words to the lexicons.
    Terms are ranked by the likelihood ratio test of Dunning, 1993.
    """
    toxic_counts = (
        map_chunks(examples.filter("label > 0"), _extract_word_contexts, CONTEXT_SCHEMA)
        .groupBy("term", "before")
        .agg(F.max("toxic").alias("toxic"), F.min("after").alias("after"))
        .groupBy("term", "after")
        .agg(F.max("toxic").alias("toxic"), F.lit(0.0).alias("clean"))
    )
    clean_counts = map_chunks(
        examples.filter("label < 1"),
        _count_non_toxic_words,
        "term string, clean double",
    )
    counts = toxic_counts.drop("after").unionByName(
        clean_counts.withColumn("toxic", F.lit(0.0))
    )
    sum_exprs = [F.sum(name).alias(name) for name in ("toxic", "clean")]
    metrics = F.array(*sum_exprs, F.count("term"))
    words, totals = stage_with_metric(counts.groupBy("term").agg(*sum_exprs), metrics)
    total_toxic, total_clean, vocab_size = totals
    if not total_toxic or not total_clean:
        return Voters()

    toxic = F.col("toxic")
    clean = F.col("clean")
    length = F.col("length")
    stems = (
        words.withColumn("length", F.explode(F.lit(list(STEM_LENGTHS))))
        .filter(F.length("term") >= length)
        .groupBy(F.left("term", length).alias("term"))
        .agg(*sum_exprs, F.count_if(toxic > 0).alias("toxic_forms"))
        .filter(F.col("toxic_forms") > 1)
    )
    toxic_rate = total_toxic / (total_toxic + total_clean)
    log_likelihood_ratio = sum(
        F.when(
            count > 0, count * F.log(count / ((toxic + clean) * expected_rate))
        ).otherwise(0)
        for count, expected_rate in ((toxic, toxic_rate), (clean, 1 - toxic_rate))
    )
    top_terms = (
        words.unionByName(stems, allowMissingColumns=True)
        .filter(toxic / total_toxic >= MIN_RATE_RATIO * clean / total_clean)
        .filter(log_likelihood_ratio >= math.log(vocab_size / CHANCE_ALLOWANCE))
        .orderBy(F.round(log_likelihood_ratio, 6).desc(), "term", "toxic_forms")
        .limit(max_terms)
        .collect()
    )
    return Voters(
        [row.term for row in top_terms if row.toxic_forms is None],
        [row.term for row in top_terms if row.toxic_forms is not None],
    )


def extract_normalized_words(texts: pa.Array) -> Words:
    """Tokenize texts into lowercase words with punctuation removed."""
    data, offsets = flatten_bytes(texts)
    normalized = np.frombuffer(data.tobytes().translate(_NORMALIZATION_TABLE), np.uint8)
    words = split_words(to_binary_array(normalized, offsets).view(pa.string()))
    encoded = pc.utf8_trim(
        pc.utf8_lower(words.distinct), UNICODE_PUNCTUATION
    ).dictionary_encode()
    return Words(
        encoded.dictionary, encoded.indices.to_numpy()[words.codes], words.bounds
    )


def _count_non_toxic_words(chunks: Batches) -> Batches:
    for chunk in chunks:
        words = extract_normalized_words(chunk["text"])
        weights = 1 - chunk["label"].to_numpy()
        text_idx, codes = np.divmod(
            sorted_distinct(words.owners << 32 | words.codes), 2**32
        )
        counts = np.bincount(codes, weights[text_idx], len(words.distinct))
        yield pa.record_batch({"term": words.distinct, "clean": counts.astype(float)})


def _extract_word_contexts(chunks: Batches) -> Batches:
    """Yield each text's distinct words with hashes of the context around their first occurrence."""
    for chunk in chunks:
        words = extract_normalized_words(chunk["text"])
        text_idx = words.owners
        first_idx = np.unique(text_idx << 32 | words.codes, return_index=True)[1]
        hashes = hash_words(words.distinct).view(np.int64)[words.codes]
        padded = np.insert(hashes, np.repeat(words.bounds, 2), 0)
        bigram_hashes = padded[:-1] ^ padded[1:] << 1
        positions = first_idx + 2 * text_idx[first_idx]
        yield pa.record_batch(
            {
                "term": words.distinct.take(words.codes[first_idx]),
                "toxic": chunk["label"].take(text_idx[first_idx]),
                "before": bigram_hashes[positions],
                "after": bigram_hashes[positions + 3],
            }
        )


_NORMALIZATION_TABLE = bytes(
    byte if byte > 0x7F or chr(byte).isalnum() else ord(" ") for byte in range(256)
).lower()
