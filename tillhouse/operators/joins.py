"""Join and union helpers shared across jobs."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.operators.sizes import fits_broadcast

MAX_BROADCAST_HASHES = 4_000_000


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), dfs)


def labels(spark: SparkSession, name: str, values: list[str]) -> DataFrame:
    """Return one row per value. Union it with other rows to preserve otherwise empty groups."""
    return spark.range(1, numPartitions=1).select(F.explode(F.lit(values)).alias(name))


def null_safe_join(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str = "left"
) -> DataFrame:
    """Equi-join with null matching null, keeping only the left side's key columns."""
    aliases = {name: f"_right_{name}" for name in on}
    conditions = [
        F.col(name).eqNullSafe(F.col(alias)) for name, alias in aliases.items()
    ]
    return left.join(right.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


def join_dimension(
    rows: DataFrame, dimension: DataFrame, *kept: str, **aliases: str
) -> DataFrame:
    """Left join selected columns of a dimension, using its first column as the join key.

    ``aliases`` maps output names to dimension columns. There is no broadcast hint, as dimensions
    grow with the data. ``rows`` should already be reduced to a few rows per key; otherwise use
    ``hot_keys.salted_join``.
    """
    join_key = dimension.columns[0]
    aliased_cols = [F.col(source).alias(name) for name, source in aliases.items()]
    return rows.join(dimension.select(join_key, *kept, *aliased_cols), join_key, "left")


def prefilter_dimension(
    dimension: DataFrame,
    batch: DataFrame,
    batch_rows: int,
    dimension_rows: float = math.inf,
) -> DataFrame:
    """Filter out most dimension rows whose join key (the first column) is not in ``batch``.

    The left side of a left join can't be broadcast, so even a tiny batch would shuffle all of a
    large dimension. If ``batch_rows``, an upper bound on the batch's row count, is small enough,
    the batch's key hashes are broadcast to filter the scan. Otherwise the dimension is returned
    unchanged. Filtering is also skipped if the dimension can be broadcast or ``dimension_rows`` is
    at most ``batch_rows``, as it isn't worth another pass over the batch.
    """
    is_small = dimension_rows <= batch_rows or fits_broadcast(dimension)
    if is_small or batch_rows > MAX_BROADCAST_HASHES:
        return dimension
    key_hash = F.xxhash64(F.col(dimension.columns[0]).cast("string"))
    batch_hashes = F.broadcast(batch.select(key_hash.alias("_wanted")))
    return dimension.join(batch_hashes, key_hash == F.col("_wanted"), "left_semi")
