"""Sales measures and aggregation helpers.

Monetary amounts are summed as decimals and cast to double only for reporting. This keeps totals,
and therefore ranking ties, deterministic regardless of task completion order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MEASURES = ("lines", "bills", "quantity", "revenue")


def aggregate_sales(lines: DataFrame, *group_cols: Column | str) -> DataFrame:
    """Aggregate the additive measures per group. Spark prunes any that the caller doesn't use.

    ``lines`` counts all rows and ``bills`` counts those with a non-null amount. ``quantity`` and
    ``revenue`` are exact sums, or null if the group has no non-null values.
    """
    return lines.groupBy(*group_cols).agg(*line_measures())


def line_measures() -> list[Column]:
    return [
        F.count(F.lit(1)).alias("lines"),
        F.count("sale_total_price").alias("bills"),
        F.sum("sale_quantity").alias("quantity"),
        F.sum("sale_total_price").alias("revenue"),
    ]


def sum_measures(*col_names: str) -> list[Column]:
    """Return expressions that sum partial aggregates, preserving their column names."""
    return [F.sum(name).alias(name) for name in col_names]


def coalesce_zero(col: Column | str) -> Column:
    return F.coalesce(col, F.lit(0))


def to_report_amount(amount: Column | str) -> Column:
    """Cast an exact sum to double for reporting, replacing null with 0."""
    return coalesce_zero(amount).cast("double")


def ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide in double precision, returning null if ``denominator`` is null or 0."""
    return F.try_divide(
        _to_column(numerator).cast("double"), _to_column(denominator).cast("double")
    )


def average_bill() -> Column:
    """Return the mean line amount for an ``aggregate_sales`` row, or 0 if all amounts are null."""
    return coalesce_zero(ratio("revenue", "bills"))


def revenue_share(totals_df: DataFrame) -> Column:
    """Return ``revenue`` as a share of its sum over ``totals_df``, which requires an extra scan."""
    return ratio(coalesce_zero("revenue"), totals_df.agg(F.sum("revenue")).scalar())


def has_multiple_values(col: Column | str) -> Column:
    """Check whether a group has multiple distinct values. Variance is too imprecise for this."""
    return F.min(col) < F.max(col)


def correlation(x: str, y: str) -> Column:
    """Return a Pearson correlation aggregate over rows where both columns are non-null.

    The result is null if either column is constant over those rows, a case in which Spark's
    built-in ``corr`` would fail the job.
    """
    both_not_null = F.col(x).isNotNull() & F.col(y).isNotNull()
    xs = F.when(both_not_null, F.col(x))
    ys = F.when(both_not_null, F.col(y))
    stddev_product = F.stddev_pop(xs) * F.stddev_pop(ys)
    return F.when(
        has_multiple_values(xs) & has_multiple_values(ys),
        F.try_divide(F.covar_pop(xs, ys), stddev_product),
    )


def _to_column(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col
