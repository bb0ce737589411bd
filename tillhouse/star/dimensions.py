"""Builders for the six dimensions. Results are deterministic regardless of input row order."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.dates import date_key
from tillhouse.schemas import INT
from tillhouse.star.entities import Entity, clean_sales


def dimension(raw_sales: DataFrame, entity: Entity) -> DataFrame:
    """Build the entity's dimension, deduplicated to one row per key.

    Non-key attributes, such as price or age, all come from the member's latest sale line. Key
    collisions resolve to the member whose natural key sorts first. A hash aggregate reduces the
    input before any sort, shuffle or key computation.
    """
    latest_first = [
        F.desc(name) for name in ("sale_date", *entity.attributes) if entity.attributes
    ]
    dedup_window = Window.partitionBy(entity.key).orderBy(
        *entity.identity, *latest_first
    )
    alias_exprs = (
        f"{source_col} AS {name}" for name, source_col in entity.wide_columns.items()
    )
    return (
        _select_latest_candidates(clean_sales(raw_sales), entity)
        .withColumn(entity.key, entity.key_column())
        .withColumn("place", F.row_number().over(dedup_window))
        .filter(F.col("place") == 1)
        .selectExpr(entity.key, *alias_exprs)
    )


def get_latest_dimension_records(raw_sales: DataFrame, entity: Entity) -> DataFrame:
    """Return the latest whole record per key, breaking date ties by the highest column values."""
    latest_record = F.max(F.struct("sale_date", *entity.wide_columns.values())).alias(
        "member"
    )
    latest_df = clean_sales(raw_sales).groupBy(entity.key_column()).agg(latest_record)
    alias_exprs = (
        f"member.{source_col} AS {name}"
        for name, source_col in entity.wide_columns.items()
    )
    return latest_df.selectExpr(entity.key, *alias_exprs)


def date_dimension(raw_sales: DataFrame) -> DataFrame:
    """Build the date dimension, with one row per distinct sale date."""
    dates_df = (
        raw_sales.select(F.col("sale_date").alias("date"))
        .filter("date IS NOT NULL")
        .distinct()
    )
    return dates_df.select(
        date_key("date").alias("date_key"),
        "date",
        F.year("date").alias("year"),
        F.quarter("date").alias("quarter"),
        F.month("date").alias("month"),
        F.dayofmonth("date").alias("day"),
        F.dayname("date").alias("weekday"),
    )


def _select_latest_candidates(lines: DataFrame, entity: Entity) -> DataFrame:
    """Pre-aggregate sale lines to a few candidates per member, including its latest record.

    Spark needs a sort aggregate for the max of a struct, but not of a number. So the volatile
    attribute (age or stock) is packed into one number with the date; the rest are grouping keys.
    """
    if not entity.attributes:
        return lines.select(*entity.identity).distinct()
    volatile_col = next(
        name for name in entity.attributes if lines.schema[name].dataType == INT
    )
    stable_cols = (name for name in entity.attributes if name != volatile_col)
    return lines.groupBy(
        *entity.identity, *stable_cols, F.isnull("sale_date"), F.isnull(volatile_col)
    ).agg(
        F.max("sale_date").alias("sale_date"),
        F.max_by(volatile_col, _recency_score(volatile_col)).alias(volatile_col),
    )


def _recency_score(tie_break_col: str) -> Column:
    epoch_day = F.zeroifnull(F.unix_date("sale_date")).cast("long")
    return epoch_day * 2**32 + 2**31 + F.zeroifnull(tie_break_col)
