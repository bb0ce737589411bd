"""Multi-lookup joins that shuffle 8-byte hashes instead of long string keys.

Each lookup that is too large to broadcast shuffles all rows, including the keys of later joins. A
key is replaced by its hash only after checking for collisions, so the result is identical to
joining on the original keys.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.hot_keys import salted_join
from tillhouse.operators.joins import union_all
from tillhouse.operators.sizes import fits_broadcast, inputs_fit_broadcast


def hashed_key_join(df: DataFrame, *lookups: DataFrame, spread_by: str) -> DataFrame:
    """Run a left ``salted_join`` that shuffles a string key only if the caller selects it."""
    string_lookups = [lookup for lookup in lookups if _has_string_join_key(df, lookup)]
    if len(string_lookups) < 2 or inputs_fit_broadcast(df):
        return salted_join(df, *lookups, spread_by=spread_by)
    keys = {
        lookup.columns[0] for lookup in string_lookups
    } - _find_colliding_key_columns(df, string_lookups)
    hashes = {f"_short_{key}": _hash_key(key) for key in sorted(keys)}

    def hash_lookup_key(lookup: DataFrame) -> DataFrame:
        key, *columns = lookup.columns
        hash_col = f"_short_{key}"
        return (
            lookup.select(hashes[hash_col].alias(hash_col), *columns)
            if key in keys
            else lookup
        )

    # Joined columns pass through every later shuffle, so join wide and broadcast lookups last.
    ordered_lookups = sorted(
        map(hash_lookup_key, lookups),
        key=lambda lookup: (fits_broadcast(lookup), len(lookup.columns)),
    )
    return salted_join(
        df.withColumns(hashes), *ordered_lookups, spread_by=spread_by
    ).drop(*hashes)


def _has_string_join_key(df: DataFrame, lookup: DataFrame) -> bool:
    key, dtype = lookup.dtypes[0]
    return dtype == "string" and (key, dtype) in df.dtypes


def _find_colliding_key_columns(
    df: DataFrame, lookups: Sequence[DataFrame]
) -> set[str]:
    """Return the key columns with a hash collision among the values from both sides of the join."""

    def find_collisions(lookup: DataFrame) -> DataFrame:
        key = lookup.columns[0]
        values = df.select(key).union(lookup.select(key)).distinct()
        collisions = values.groupBy(_hash_key(key)).count().filter(F.col("count") > 1)
        return collisions.select(F.lit(key).alias("key"))

    return {
        row.key for row in union_all(map(find_collisions, lookups)).distinct().collect()
    }


def _hash_key(key: str) -> Column:
    return F.when(F.isnotnull(key), F.xxhash64(key))
