"""SQL predicates that split a database table into partitions of roughly equal size.

Spark's JDBC source splits the range between the minimum and maximum key into equal strides, so one
outlier key sends nearly all rows to a single task. These predicates follow the key distribution.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from itertools import pairwise
from typing import NamedTuple

MIN_PARTITION_ROWS = 1000
MAX_SKEW_FACTOR = 1.5

QueryRunner = Callable[[str], list[tuple[int, ...]]]


class _KeyRange(NamedTuple):
    least: int
    greatest: int
    rows: int


def numeric_partition_predicates(
    run_query: QueryRunner, table: str, key: str, num_partitions: int
) -> list[str]:
    """Build partition predicates for an integer key, querying row counts to split skewed ranges."""
    ranges = _count_rows_per_range(run_query, table, key, [])
    target_rows = max(
        sum(key_range.rows for key_range in ranges) / num_partitions, MIN_PARTITION_ROWS
    )

    def is_skewed(key_range: _KeyRange) -> bool:
        return (
            key_range.rows > MAX_SKEW_FACTOR * target_rows
            and key_range.least < key_range.greatest
        )

    while skewed_ranges := list(filter(is_skewed, ranges)):
        boundaries = {key_range.least for key_range in ranges}
        for min_key, max_key, row_count in skewed_ranges:
            num_splits, span = math.ceil(row_count / target_rows), max_key - min_key
            boundaries.update(
                min_key + 1 + span * index // num_splits
                for index in range(1, num_splits)
            )
        ranges = _merge_adjacent_ranges(
            _count_rows_per_range(run_query, table, key, sorted(boundaries)),
            target_rows,
        )
    return _range_predicates(key, [str(key_range.least) for key_range in ranges[1:]])


def hash_partition_predicates(key: str, num_partitions: int) -> list[str]:
    """Build partition predicates for a hex hash key from its uniformly distributed prefix."""
    boundaries = [
        f"'{0x10000 * index // num_partitions:04x}'"
        for index in range(1, num_partitions)
    ]
    return _range_predicates(f"CAST({key} AS VARCHAR(64))", boundaries)


def _count_rows_per_range(
    run_query: QueryRunner, table: str, key: str, boundaries: list[int]
) -> list[_KeyRange]:
    cases = " ".join(
        f"WHEN {key} < {boundary} THEN {index}"
        for index, boundary in enumerate(boundaries)
    )
    bucket_expr = f"CASE {cases} ELSE {len(boundaries)} END" if boundaries else "0"
    subquery = f"SELECT {key} AS k, {bucket_expr} AS piece FROM {table} WHERE {key} IS NOT NULL"
    query = f"SELECT MIN(k) AS lo, MAX(k) AS hi, COUNT(*) AS n FROM ({subquery}) t GROUP BY piece"
    return sorted(_KeyRange(*row) for row in run_query(query))


def _merge_adjacent_ranges(ranges: list[_KeyRange], max_rows: float) -> list[_KeyRange]:
    """Merge adjacent ranges as long as their combined row count does not exceed ``max_rows``."""
    merged: list[_KeyRange] = []
    for key_range in ranges:
        if merged and merged[-1].rows + key_range.rows <= max_rows:
            merged[-1] = _KeyRange(
                merged[-1].least, key_range.greatest, merged[-1].rows + key_range.rows
            )
        else:
            merged.append(key_range)
    return merged


def _range_predicates(key: str, boundaries: list[str]) -> list[str]:
    """Build non-overlapping predicates that cover every row, including those with null keys."""
    if not boundaries:
        return ["1 = 1"]
    inner_predicates = (
        f"{key} >= {low} AND {key} < {high}" for low, high in pairwise(boundaries)
    )
    return [
        f"({key} < {boundaries[0]} OR {key} IS NULL)",
        *inner_predicates,
        f"{key} >= {boundaries[-1]}",
    ]
