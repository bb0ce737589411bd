"""Add group-level aggregates to every row without shuffling a whole group into one partition."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.operators.sizes import fits_broadcast
from tillhouse.sources.scratch import stage

SALT_BUCKETS = 256

AggregateSpec = tuple[Callable[[Column | str], Column], Column | str]


def with_group_aggregates(
    df: DataFrame,
    group_cols: Sequence[str],
    spread_by: str,
    *,
    among: DataFrame | None = None,
    **aggregates: AggregateSpec,
) -> DataFrame:
    """Add per-group sums, minima or maxima to each row, specified as ``name=(F.sum, value)``.

    A window or a plain join back would put a whole country or category into one task. To avoid
    that skew, each group is salted by the hash of ``spread_by``: the salt buckets are aggregated,
    their partial results are combined, and each bucket joins its own copy of the aggregate.

    Rows with a null in ``group_cols`` belong to no group and get nulls. Pass ``among`` to aggregate
    over another table, which must contain the ``group_cols`` and ``spread_by`` values of ``df``.
    ``df`` is read twice, so stage it first if it is expensive to compute.
    """
    salt = F.pmod(F.xxhash64(spread_by), F.lit(SALT_BUCKETS)).alias("_salt")
    window = Window.partitionBy(*group_cols)
    salted_aggs = (
        (df if among is None else among)
        .groupBy(*group_cols, salt)
        .agg(
            *(agg_fn(value).alias(name) for name, (agg_fn, value) in aggregates.items())
        )
        .withColumns(
            {
                name: agg_fn(name).over(window)
                for name, (agg_fn, _) in aggregates.items()
            }
        )
    )
    if not fits_broadcast(salted_aggs):
        # Spark overestimates aggregate sizes. Staging lets it broadcast a small result instead of
        # shuffling the input.
        salted_aggs = stage(salted_aggs)
    return (
        df.select("*", salt)
        .join(salted_aggs, [*group_cols, "_salt"], "left")
        .drop("_salt")
    )
