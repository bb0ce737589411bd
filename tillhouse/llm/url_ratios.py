"""Compute log-likelihood ratios of URLs under two character-level models of any size.

Both models are stored in one ``(gram, accepted, rejected)`` table, which holds each n-gram's
discounted probability given its context, per class. A context's remaining probability mass is the
backoff weight for the next shorter context. The table is broadcast if its row count is small and
joined otherwise; both strategies give the same results.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.arrays import flatten_bytes, offsets_to_parent_indices, concat_ranges
from tillhouse.llm.tasks import Batches, chunked_arrow_udf, map_chunks, sanitize_text
from tillhouse.operators.hot_keys import salted_join
from tillhouse.sources.scratch import release, stage

# An n-gram is packed into an integer, nine bits per symbol, with its last symbol in the lowest
# bits. The symbols are the byte values plus 1, and a URL boundary marker.
SYMBOL_BITS = 9
BOUNDARY_SYMBOL = SYMBOLS = 257
MAX_ORDER = 6
CLASSES = ("accepted", "rejected")
# Limits the broadcast to 48 MB per worker.
MAX_BROADCAST_GRAMS = 1_000_000


def with_log_likelihood_ratios(
    rows: DataFrame, name: str, grams: DataFrame, order: int
) -> DataFrame:
    """Add column ``name``: each full ``url``'s log-likelihood ratio of rejected to accepted.

    The ratio is in nats per symbol, and null URLs are treated as empty. All rows are preserved,
    and an existing column with the same name is replaced.
    """
    rows = rows.drop(name)
    if grams.count() <= MAX_BROADCAST_GRAMS:
        return rows.withColumn(
            name, _score_with_broadcast(sanitize_text("url"), grams, order)
        )
    keyed = rows.select(
        F.struct("*").alias("row"),
        sanitize_text("url").alias("url"),
        F.spark_partition_id().alias("origin"),
    )
    ratios = _score_with_join(keyed.select("url").distinct(), grams, order)
    joined = salted_join(keyed, ratios, spread_by="origin")
    return joined.select("row.*", F.col("ratio").alias(name))


def extract_windows(urls: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each symbol's window (the longest n-gram ending at it) and the URL offsets."""
    data, offsets = flatten_bytes(pc.ascii_lower(urls))
    symbols = np.insert(data.astype(np.int64) + 1, offsets[1:], BOUNDARY_SYMBOL)
    offsets = offsets + np.arange(len(offsets))
    positions = concat_ranges(np.zeros(len(urls), int), np.diff(offsets))
    windows = symbols.copy()
    for lag in range(1, order + 1):
        windows |= (
            np.where(positions >= lag, np.roll(symbols, lag), BOUNDARY_SYMBOL)
            << SYMBOL_BITS * lag
        )
    return windows, offsets


def explode_ngrams(window: str, order: int) -> Column:
    """Explode a window into one row per suffix n-gram."""
    return F.explode(
        F.array(*(F.col(window).bitwiseAND(mask) for mask in _ngram_masks(order)))
    )


def _ngram_masks(order: int) -> list[int]:
    return [2 ** (SYMBOL_BITS * length) - 1 for length in range(1, order + 2)]


def _score_with_broadcast(url: Column, grams: DataFrame, order: int) -> Column:
    table = grams.toArrow().sort_by("gram")
    # No n-gram is 0, so this sentinel keeps every binary search in range, even for an empty table.
    keys = np.append(0, table["gram"].to_numpy())
    gram_probs = np.column_stack(
        [np.append(0.0, table[name].to_numpy()) for name in CLASSES]
    )
    contexts, context_starts = np.unique(keys >> SYMBOL_BITS, return_index=True)
    lookups = (keys, gram_probs), (
        contexts,
        np.add.reduceat(gram_probs, context_starts),
    )
    broadcast_lookups = grams.sparkSession.sparkContext.broadcast(lookups)

    def score_urls(urls: pa.Array) -> pa.Array:
        by_gram, by_context = broadcast_lookups.value
        windows, offsets = extract_windows(urls, order)
        unique_windows, codes = np.unique(windows, return_inverse=True)
        probs = 1 / SYMBOLS
        for gram in (unique_windows & mask for mask in _ngram_masks(order)):
            backoff_weights = 1 - _lookup_sorted(*by_context, gram >> SYMBOL_BITS)
            probs = _lookup_sorted(*by_gram, gram) + backoff_weights * probs
        log_accepted, log_rejected = np.log(probs).T
        totals = np.add.reduceat((log_rejected - log_accepted)[codes], offsets[:-1])
        return pa.array(totals / np.diff(offsets))

    return chunked_arrow_udf(score_urls, "double")(url)


def _lookup_sorted(
    keys: np.ndarray, values: np.ndarray, query_keys: np.ndarray
) -> np.ndarray:
    """Look up ``query_keys`` in sorted ``keys``, returning their value rows or zeros if missing."""
    indices = np.searchsorted(keys, query_keys, side="right") - 1
    return values[indices] * (keys[indices] == query_keys)[:, None]


def _score_with_join(urls: DataFrame, grams: DataFrame, order: int) -> DataFrame:
    """Return ``(url, ratio)`` for distinct URLs, looking up each distinct window only once."""

    def explode_windows(chunks: Batches) -> Batches:
        for chunk in chunks:
            windows, offsets = extract_windows(chunk["url"], order)
            url_ids = chunk["url_no"].take(offsets_to_parent_indices(offsets))
            yield pa.record_batch({"url_no": url_ids, "window": windows})

    indexed_urls = stage(urls.withColumn("url_no", F.monotonically_increasing_id()))
    url_windows = stage(
        map_chunks(indexed_urls, explode_windows, "url_no long, window long")
    )
    window_ratios = _score_windows(
        url_windows.select("window").distinct(), grams, order
    )
    ratios = stage(
        salted_join(url_windows, window_ratios, spread_by="url_no")
        .groupBy("url_no")
        .agg(F.avg("ratio").alias("ratio"))
        .join(indexed_urls, "url_no")
        .select("url", "ratio")
    )
    release(indexed_urls, url_windows, window_ratios)
    return ratios


def _score_windows(windows: DataFrame, grams: DataFrame, order: int) -> DataFrame:
    """Return ``(window, ratio)`` for each window.

    The collected lists are bounded: a context has at most ``SYMBOLS`` n-grams, and a window has
    only a few contexts.
    """

    def log_prob(name: str) -> Column:
        def interpolate(acc: Column, step: Column) -> Column:
            return (
                F.zeroifnull(step["share"][name]) + (1 - F.zeroifnull(step[name])) * acc
            )

        return F.log(F.aggregate("steps", F.lit(1 / SYMBOLS), interpolate))

    context = F.shiftright("gram", SYMBOL_BITS).alias("context")
    gram_probs = F.map_from_entries(
        F.collect_list(F.struct("gram", F.struct(*CLASSES)))
    )
    prob_sums = (F.sum(name).alias(name) for name in CLASSES)
    contexts = stage(grams.groupBy(context).agg(gram_probs.alias("shares"), *prob_sums))
    steps = stage(
        windows.withColumn("gram", explode_ngrams("window", order)).select("*", context)
    )
    step = F.struct("gram", F.try_element_at("shares", "gram").alias("share"), *CLASSES)
    ratios = stage(
        salted_join(steps, contexts, spread_by="window")
        .groupBy("window")
        .agg(F.sort_array(F.collect_list(step)).alias("steps"))
        .select("window", (log_prob("rejected") - log_prob("accepted")).alias("ratio"))
    )
    release(contexts, steps)
    return ratios
