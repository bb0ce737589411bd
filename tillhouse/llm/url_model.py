"""Character-level language models of accepted and rejected URLs, scored by likelihood ratio.

Each is a variable-order Markov model over bytes. A symbol is predicted from the longest context
seen in its class, interpolated with shorter contexts using Witten-Bell smoothing (Witten and Bell,
1991). The per-byte log-likelihood ratio is converted to a probability by Platt scaling, fitted on
held-out URLs (Platt, 1999).
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.llm.arrays import offsets_to_parent_indices
from tillhouse.llm.logistic import fit_logistic
from tillhouse.llm.tasks import Batches, map_chunks, sanitize_text
from tillhouse.llm.url_ratios import (
    CLASSES,
    MAX_ORDER,
    SYMBOL_BITS,
    explode_ngrams,
    extract_windows,
    with_log_likelihood_ratios,
)
from tillhouse.sources.scratch import releasing_scratch, stage

CALIBRATION_FOLDS = 5


@dataclass(frozen=True)
class UrlModel:
    """The n-gram table for both classes, with coefficients mapping the ratio to rejection log-odds.

    ``grams`` is a scratch table. Write it to durable storage to use it in another application.
    """

    grams: DataFrame
    order: int
    slope: float
    intercept: float

    def with_rejection_chances(
        self, df: DataFrame, name: str = "rejection_chance"
    ) -> DataFrame:
        """Add or replace column ``name`` with each ``url``'s calibrated rejection probability."""
        log_odds = F.col(name) * self.slope + self.intercept
        scored = with_log_likelihood_ratios(df, name, self.grams, self.order)
        return scored.withColumn(name, 1 / (1 + F.exp(-log_odds)))


def fit_url_model(
    examples: DataFrame, order: int = 5, smoothing: float = 16
) -> UrlModel:
    """Fit and calibrate a model on ``(url, rejected)`` rows, with up to ``order`` bytes of context.

    Rare n-grams are not pruned, so the model grows with the training data. Each distinct symbol
    following a context adds ``smoothing`` pseudo-counts to its backoff weight. Values well above 1
    prevent overfitting to individual URLs and to label noise.

    Matching is case-insensitive, null URLs are treated as empty, and duplicate rows count each
    time. Rows with a null label and any extra columns are ignored. With no examples, every URL has
    a rejection probability of 0.5.
    """
    if not 0 <= order <= MAX_ORDER or smoothing <= 0:
        raise ValueError(
            f"the order must be from 0 to {MAX_ORDER}, and the smoothing over 0"
        )
    examples = examples.filter(F.col("rejected").isNotNull()).select(
        sanitize_text("url").alias("url"),
        F.col("rejected").cast("int").alias("label"),
        (F.pmod(F.xxhash64("url"), CALIBRATION_FOLDS) == 0).alias("held_back"),
    )
    filters = {name: F.col("label") == label for label, name in enumerate(CLASSES)}
    filters |= {
        f"trial_{name}": cond & ~F.col("held_back") for name, cond in filters.items()
    }
    sum_exprs = (
        F.sum(F.when(cond, F.col("count")).otherwise(0)).alias(name)
        for name, cond in filters.items()
    )
    windows = _count_windows(examples, order)
    counts = (
        windows.withColumn("gram", explode_ngrams("window", order))
        .groupBy("gram")
        .agg(*sum_exprs)
    )

    # Window partitions are bounded: a context has at most one row per symbol.
    context_window = Window.partitionBy(F.shiftright("gram", SYMBOL_BITS))
    probs = {
        name: F.try_divide(
            name, F.sum(F.col(name) + smoothing * F.sign(name)).over(context_window)
        )
        for name in filters
    }
    grams = stage(counts.withColumns(probs).fillna(0.0))

    train_grams = grams.select(
        "gram", *(F.col(f"trial_{name}").alias(name) for name in CLASSES)
    )
    slope, intercept = _calibrate(examples.filter("held_back"), train_grams, order)
    return UrlModel(grams.select("gram", *CLASSES), order, slope, intercept)


def _count_windows(examples: DataFrame, order: int) -> DataFrame:
    """Count window occurrences per chunk. Counts of shorter n-grams are sums of these."""

    def count_batches(chunks: Batches) -> Batches:
        for chunk in chunks:
            windows, offsets = extract_windows(chunk["url"], order)
            labels = pa.table(chunk.drop_columns("url")).take(
                offsets_to_parent_indices(offsets)
            )
            symbols = labels.append_column("window", pa.array(windows))
            grouped = symbols.group_by(symbols.column_names, use_threads=False)
            counts = grouped.aggregate([([], "count_all")])
            yield from counts.rename_columns({"count_all": "count"}).to_batches()

    return map_chunks(
        examples, count_batches, "label int, held_back boolean, window long, count long"
    )


@releasing_scratch()
def _calibrate(examples: DataFrame, grams: DataFrame, order: int) -> list[float]:
    # Smoothing bounds the ratio, so rounding to two decimals bounds the number of rows collected.
    scored = with_log_likelihood_ratios(examples, "ratio", grams, order)
    binned = scored.groupBy(F.round("ratio", 2), "label").count()
    ratios, rejected, counts = (
        np.array(sorted(binned.collect()), float).reshape(-1, 3).T
    )
    num_rejected = counts @ rejected
    num_accepted = counts @ (1 - rejected)
    targets = np.where(rejected, 1 - 1 / (num_rejected + 2), 1 / (num_accepted + 2))
    features = np.column_stack([ratios, np.ones_like(ratios)])
    return fit_logistic(
        features.dot, features.T.dot, targets, np.full(2, 1e-3), counts
    ).tolist()
