"""Skew-aware joins for data in which one key, such as a wholesale customer, has many of the rows.

Only hot keys are salted, so the lookup side grows by a bounded number of rows. Hot keys are
detected from a sample, which affects partitioning but never the join result.
"""

from __future__ import annotations

import math
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.sizes import fits_broadcast

# A key is hot if it has over 1/1000 of the rows. Adaptive query execution handles milder skew.
MAX_HOT_KEYS = 1000
SAMPLE_FRACTION = 0.01
MIN_SAMPLED_ROWS = 20


class HotKeys(NamedTuple):
    """The hashes of a column's hot keys and the number of salt buckets the hottest key needs."""

    hashes: list[int]
    slices: int


def salted_join(
    df: DataFrame, *lookups: DataFrame, spread_by: str, how: str = "left"
) -> DataFrame:
    """Join ``df`` to each lookup table, using that table's first column as the join key.

    Spark broadcasts lookups within its size threshold. For larger ones, rows with a hot key are
    salted by the hash of ``spread_by``, and the matching lookup rows are replicated for each salt.
    ``how`` must be an inner join or any kind of left join. Detecting hot keys takes an extra scan
    of the key columns, so stage ``df`` first if it is expensive to compute.
    """
    joined = df
    for lookup in lookups:
        join_key = lookup.columns[0]
        if (
            fits_broadcast(lookup)
            or not (hot_keys := find_hot_keys(df, join_key)).hashes
        ):
            joined = joined.join(lookup, join_key, how)
            continue
        num_salts = _salt_count(join_key, hot_keys)
        salted = joined.withColumn("_slice", F.pmod(F.hash(spread_by), num_salts))
        replicated = lookup.withColumn(
            "_slice", F.explode(F.sequence(F.lit(0), num_salts - 1))
        )
        joined = salted.join(replicated, [join_key, "_slice"], how).drop("_slice")
    return joined


def find_hot_keys(df: DataFrame, key: str) -> HotKeys:
    """Find the values of ``key``, possibly including null, that are too frequent for one task."""
    sample = df.select(key).sample(fraction=SAMPLE_FRACTION, seed=0)
    counts_df = sample.selectExpr(f"{_hash_sql(key)} AS hash").rollup("hash").count()
    counts = dict(counts_df.orderBy(F.desc("count")).limit(MAX_HOT_KEYS + 1).collect())
    sample_size = counts.pop(None, 0)
    threshold = max(sample_size / MAX_HOT_KEYS, MIN_SAMPLED_ROWS)
    return HotKeys(
        [key_hash for key_hash, count in counts.items() if count > threshold],
        math.ceil(max(counts.values(), default=1) / threshold),
    )


def _salt_count(key: str, hot_keys: HotKeys) -> Column:
    is_hot = F.expr(
        f"{_hash_sql(key)} IN ({', '.join(f'{h}L' for h in hot_keys.hashes)})"
    )
    return F.when(is_hot, hot_keys.slices).otherwise(1)


def _hash_sql(key: str) -> str:
    # Cast to string so the hashes match even if the key is int on one side and bigint on the other.
    return f"xxhash64(CAST(`{key}` AS STRING))"
