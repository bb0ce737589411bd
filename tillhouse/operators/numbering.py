"""Consecutive row numbers for very large tables, with one shuffle and no intermediate copy.

Range boundaries are collected as literals before the shuffle, making each row's range a pure
function of the row. Counting rows per range therefore reads only the boundary columns, and a
retried task produces the same numbers.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, LongType

from tillhouse.sources.scratch import stage

ROWS_PER_RANGE = 2_000_000
# Ranges shrink to use all cores, but each becomes a file, so this minimum avoids tiny files.
MIN_ROWS_PER_RANGE = 5_000
# These two limit the size of the sample, boundaries and counts, regardless of the row count.
MAX_RANGES = 100_000
SAMPLES_PER_RANGE = 50
# The lower 33 bits of monotonically_increasing_id() hold the row index within a partition.
IDS_PER_PARTITION = 2**33


def with_global_row_number(
    rows: DataFrame,
    name: str,
    order: Sequence[str],
    tie_breakers: Sequence[str],
    after: int = 0,
    total: int | None = None,
) -> DataFrame:
    """Add a global row number starting at ``after + 1``, in ascending order with nulls first.

    Range boundaries are computed on ``order``, which should be cheap to read; ``tie_breakers`` may
    be expensive and are evaluated once. Only if one ``order`` value fills an entire range are the
    rows staged with unique IDs, so that boundaries can split even exact duplicates. ``rows`` is
    read several times and must not change between reads. Pass its row count as ``total`` to save
    one pass.
    """
    input_cols = rows.columns
    total = rows.count() if total is None else total
    parallelism = min(
        rows.sparkSession.sparkContext.defaultParallelism, total // MIN_ROWS_PER_RANGE
    )
    num_ranges = min(max(math.ceil(total / ROWS_PER_RANGE), parallelism, 2), MAX_RANGES)

    key = order
    boundaries = _compute_range_boundaries(rows.select(*key), total, num_ranges)
    if len(set(boundaries)) < len(boundaries):
        rows = stage(rows.withColumn("_copy", F.monotonically_increasing_id()))
        key = [*order, *tie_breakers, "_copy"]
        boundaries = _compute_range_boundaries(rows.select(*key), total, num_ranges)

    bucketed = _with_range_id(rows, key, boundaries)
    range_counts = dict(bucketed.groupBy("_range").count().collect())
    sizes = [range_counts.get(index, 0) for index in range(len(boundaries) + 1)]
    offsets = _constant_array(
        [str(start) for start in accumulate([after, *sizes])], LongType()
    )
    # Each range is one sorted partition. A window function would also work, but would buffer it.
    row_index = F.monotonically_increasing_id() % IDS_PER_PARTITION
    return (
        bucketed.repartitionById(len(sizes), "_range")
        .sortWithinPartitions(*order, *tie_breakers)
        .select(*input_cols, (F.get(offsets, "_range") + row_index + 1).alias(name))
    )


def _compute_range_boundaries(
    keys_df: DataFrame, total: int, num_ranges: int
) -> list[str]:
    """Return the inclusive upper bound of each range but the last, ascending, as JSON objects."""
    fraction = min(1.0, num_ranges * SAMPLES_PER_RANGE / max(total, 1))
    sample = keys_df.sample(fraction=fraction, seed=0).select(
        F.struct("*").alias("key")
    )
    tiles = (
        sample.withColumn("tile", F.ntile(num_ranges).over(Window.orderBy("key")))
        .filter(F.col("tile") < num_ranges)
        .groupBy("tile")
        .agg(F.to_json(F.max("key")))
    )
    return [boundary for _, boundary in sorted(tiles.collect())]


def _with_range_id(
    rows: DataFrame, key: Sequence[str], boundaries: list[str]
) -> DataFrame:
    """Add ``_range``, the number of boundaries below the row's key, using binary search."""
    bounds = _constant_array(boundaries, rows.select(*key).schema)
    steps = [2**bit for bit in reversed(range(len(boundaries).bit_length()))]

    def binary_search(value: Column) -> Column:
        def advance(low: Column, step: Column) -> Column:
            return F.when(F.get(bounds, low + step - 1) < value, low + step).otherwise(
                low
            )

        return F.aggregate(F.lit(steps or [1]), F.lit(0), advance)

    # Wrap the key in a single-element array so it is built once per row instead of once per step.
    return rows.withColumn(
        "_range", F.transform(F.array(F.struct(*key)), binary_search)[0]
    )


def _constant_array(json_items: list[str], item_type: DataType) -> Column:
    # Use a single literal that Spark constant-folds, instead of one expression per item.
    return F.from_json(F.lit(f"[{','.join(json_items)}]"), ArrayType(item_type))
