"""Distributed ranks and running totals for tables or groups that are too large for one task.

Rows are range-partitioned by sort order and each range is processed independently. Offsets for the
preceding ranges are then added from a summary with one or two rows per range. Spark samples range
boundaries and may choose different ones on recomputation, so the partitioned rows are staged
between the two steps.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tillhouse.functions.measures import coalesce_zero
from tillhouse.operators.joins import null_safe_join
from tillhouse.operators.sizes import inputs_fit_broadcast, choose_shuffle_partitions
from tillhouse.sources.scratch import stage, stage_with_metric


def dense_rank(
    rows: DataFrame,
    output_col: str,
    order_cols: Sequence[str],
    within: Sequence[str] = (),
) -> DataFrame:
    """Add a dense rank by ``order_cols``, descending with nulls last."""
    order = [F.desc_nulls_last(column) for column in order_cols]
    sort_key = F.struct(*order_cols)
    local_window = Window.partitionBy("_range", *within).orderBy(*order)
    ranked, has_multiple_ranges = _stage_ranges(
        _range_partition(rows, within, order).withColumns(
            {
                output_col: F.dense_rank().over(local_window),
                "_opening": F.when(
                    _is_last(local_window), F.first(sort_key).over(local_window)
                ),
            }
        )
    )
    if has_multiple_ranges:
        group_window = Window.partitionBy(*within).orderBy("_range")
        continues_tie = F.lag(sort_key).over(group_window).eqNullSafe(F.col("_opening"))
        offsets = (
            ranked.filter(F.col("_opening").isNotNull())
            .withColumn(
                "_step",
                F.lag(output_col).over(group_window) - continues_tie.cast("int"),
            )
            .select(
                "_range", *within, F.sum("_step").over(group_window).alias("_offset")
            )
            .filter(F.col("_offset").isNotNull())
        )
        ranked = _join_summary(ranked, offsets, within).withColumn(
            output_col, (F.col(output_col) + coalesce_zero("_offset")).cast("int")
        )
    return ranked.select(*rows.columns, output_col)


def with_running_totals(
    rows: DataFrame,
    order: Sequence[Column | str],
    within: Sequence[str] = (),
    **amounts: Column,
) -> DataFrame:
    """For each ``name=amount``, add a running total ``name`` that includes the current row.

    The group total is also added as ``<name>_overall``. Amounts must not be null. Rows that tie in
    ``order`` are accumulated one at a time, as in a ``ROWS`` window frame.
    """
    local_window = Window.partitionBy("_range", *within).orderBy(*order)
    total_cols = {}
    for name, amount in amounts.items():
        total_cols[name] = F.sum(amount).over(_cumulative_frame(local_window))
        total_cols[f"{name}_overall"] = F.sum(amount).over(
            _unbounded_frame(local_window)
        )
    totals, has_multiple_ranges = _stage_ranges(
        _range_partition(rows, within, order).withColumns(
            {**total_cols, "_closing": _is_last(local_window)}
        )
    )
    if has_multiple_ranges:
        group_window = Window.partitionBy(*within).orderBy("_range")
        offset_cols, adjusted_cols = [], {}
        for name in amounts:
            offset = F.sum(name).over(
                group_window.rowsBetween(Window.unboundedPreceding, -1)
            )
            overall = F.sum(name).over(_unbounded_frame(group_window))
            offset_cols += [
                offset.alias(f"_before_{name}"),
                overall.alias(f"_overall_{name}"),
            ]
            adjusted_cols[name] = F.col(name) + coalesce_zero(f"_before_{name}")
            adjusted_cols[f"{name}_overall"] = F.coalesce(
                f"_overall_{name}", f"{name}_overall"
            )
        num_ranges = F.count(F.lit(1)).over(_unbounded_frame(group_window))
        offsets = (
            totals.filter("_closing")
            .select("_range", *within, *offset_cols, num_ranges.alias("_ranges"))
            .filter(F.col("_ranges") > 1)
        )
        totals = _join_summary(totals, offsets, within).withColumns(adjusted_cols)
    return totals.select(*rows.columns, *total_cols)


def row_number(
    rows: DataFrame,
    output_col: str,
    order: Sequence[Column | str],
    within: Sequence[str] = (),
) -> DataFrame:
    """Add a 1-based row number within each group, sorted by ``order``."""
    return with_running_totals(rows, order, within, **{output_col: F.lit(1)}).drop(
        f"{output_col}_overall"
    )


def filter_top_ranks(
    rows: DataFrame, output_col: str, order_cols: Sequence[str], n: int
) -> DataFrame:
    """Return the rows whose ``dense_rank`` is at most ``n``, without ranking the rest.

    Only the top ``n`` distinct values are sorted and sent to all tasks, however many rows tie.
    """
    rows = stage(rows)
    sort_key = F.struct(*order_cols)
    top_keys = (
        rows.select(sort_key.alias("value"))
        .distinct()
        .orderBy(F.desc("value"))
        .limit(n)
    )
    sorted_keys = top_keys.agg(
        F.sort_array(F.collect_list("value"), asc=False)
    ).scalar()
    rank = F.array_position(sorted_keys, sort_key).cast("int")
    return rows.withColumn(output_col, rank).filter(F.col(output_col) > 0)


def _range_partition(
    rows: DataFrame, within: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    if inputs_fit_broadcast(rows):
        # A single range avoids boundary sampling and a second shuffle for the window.
        return rows.repartition(1).withColumn("_range", F.spark_partition_id())
    # Use the input partition ID as the last sort key so a boundary can split a very large tie.
    # Without repartitionById, a window would hash ``_range`` and give some tasks several ranges.
    return (
        rows.withColumn("_origin", F.spark_partition_id())
        .repartitionByRange(*within, *order, "_origin")
        .drop("_origin")
        .withColumn("_range", F.spark_partition_id())
        .repartitionById(choose_shuffle_partitions(rows), "_range")
    )


def _stage_ranges(partitioned: DataFrame) -> tuple[DataFrame, bool]:
    staged, max_range_id = stage_with_metric(partitioned, F.max("_range"))
    return staged, bool(max_range_id)


def _join_summary(
    partitioned: DataFrame, summary: DataFrame, within: Sequence[str]
) -> DataFrame:
    # The summary only covers groups that span a boundary: at most two rows per shuffle partition.
    return null_safe_join(partitioned, F.broadcast(summary), ["_range", *within])


def _is_last(window: WindowSpec) -> Column:
    return F.lead("_range").over(window).isNull()


def _cumulative_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _unbounded_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
