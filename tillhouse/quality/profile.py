"""Column-level data profiling with exact statistics."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, LongType, StringType

from tillhouse.functions.measures import coalesce_zero
from tillhouse.operators.joins import union_all


def profile_columns(df: DataFrame) -> DataFrame:
    """Compute row, null and distinct counts for each column.

    String columns also get whitespace and length metrics; other columns get their min and max.
    Columns of the same type are unpivoted and their values counted in one shuffle, because a
    distinct count per column would replicate every full-width row once per column.
    """
    columns_by_type: dict[type, list[str]] = {}
    for field in df.schema:
        data_type = (
            LongType
            if isinstance(field.dataType, IntegralType)
            else type(field.dataType)
        )
        columns_by_type.setdefault(data_type, []).append(field.name)
    profiles = union_all(
        _value_counts(df, column_names)
        .groupBy("column")
        .agg(
            *_common_metrics(),
            *(_text_metrics() if data_type is StringType else _range_metrics()),
        )
        .withColumn("column_name", F.get(F.lit(column_names), "column"))
        for data_type, column_names in columns_by_type.items()
    )
    return profiles.select(
        "column_name",
        "row_count",
        "null_count",
        "distinct_count",
        "blank_count",
        "padded_count",
        "max_length",
        "min_value",
        "max_value",
    )


def _value_counts(df: DataFrame, column_names: list[str]) -> DataFrame:
    unpivoted = df.select(F.posexplode(F.array(*column_names)).alias("column", "value"))
    # Add a placeholder row (null count) per column so an empty table's columns are still profiled.
    placeholders = df.sparkSession.range(len(column_names), numPartitions=1).select(
        F.col("id").cast("int").alias("column")
    )
    return union_all([unpivoted.groupBy("column", "value").count(), placeholders])


def _count_where(condition: Column) -> Column:
    return coalesce_zero(F.sum(F.when(condition, F.col("count"))))


def _common_metrics() -> Iterable[Column]:
    yield coalesce_zero(F.sum("count")).alias("row_count")
    yield _count_where(F.col("value").isNull()).alias("null_count")
    yield F.count("value").alias("distinct_count")


def _text_metrics() -> Iterable[Column]:
    trimmed = F.trim("value")
    yield _count_where(trimmed == "").alias("blank_count")
    yield _count_where((trimmed != "") & (trimmed != F.col("value"))).alias(
        "padded_count"
    )
    yield F.max(F.length("value")).alias("max_length")


def _range_metrics() -> Iterable[Column]:
    yield F.min("value").cast("string").alias("min_value")
    yield F.max("value").cast("string").alias("max_value")
