"""Incremental updates for aggregate tables. Key matching is null-safe."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.joins import union_all


def upsert_rows(
    target: DataFrame, updates: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Upsert into ``target``, reading ``updates`` only once, as stateful streams require."""
    combined = union_all(
        [target.withColumn("_age", F.lit(1)), updates.withColumn("_age", F.lit(0))]
    )
    latest_values = (
        F.min_by(name, "_age").alias(name)
        for name in target.columns
        if name not in keys
    )
    return combined.groupBy(*keys).agg(*latest_values)


def merge_aggregates(
    target: DataFrame,
    increments: DataFrame,
    keys: Sequence[str],
    maxima: Sequence[str] = (),
) -> DataFrame:
    """Merge ``increments`` into ``target`` by key, using max for ``maxima`` and sum otherwise."""
    agg_exprs = (
        (F.max if name in maxima else F.sum)(name).alias(name)
        for name in target.columns
        if name not in keys
    )
    return union_all([target, increments]).groupBy(*keys).agg(*agg_exprs)
