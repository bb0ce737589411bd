"""Exact order statistics for groups of any size.

Spark's ``percentile`` keeps all distinct values of a group in one task's memory. This module counts
each value first, then uses a distributed running total to find the sorted positions it occupies.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.ordered import with_running_totals


def cumulative_value_counts(
    df: DataFrame, group_cols: Sequence[str], column: str
) -> DataFrame:
    """Return one row per group and distinct ``value`` of ``column``, with cumulative counts.

    ``copies`` is the value's frequency, ``through`` the inclusive cumulative count, and ``size``
    the group total. Nulls are not counted but keep their row, so all-null groups are preserved.
    """
    counts = df.groupBy(*group_cols, F.col(column).alias("value")).agg(
        F.count(column).alias("copies")
    )
    cumulative = with_running_totals(
        counts, ["value"], group_cols, through=F.col("copies")
    )
    return cumulative.withColumnRenamed("through_overall", "size")


def value_at(position: Column) -> Column:
    """Aggregate ``cumulative_value_counts`` to the value at a zero-based ascending position."""
    cum_count = F.col("through")
    return F.max(
        F.when(
            position.between(cum_count - F.col("copies"), cum_count - 1), F.col("value")
        )
    )


def quantile(probability: Decimal) -> Column:
    """Aggregate ``cumulative_value_counts`` to a quantile, using linear interpolation."""
    position = F.lit(probability) * (F.col("size") - 1)
    lower = value_at(F.floor(position))
    upper = value_at(F.ceil(position))
    return (lower + (upper - lower) * F.max(position % 1)).cast("double")
