"""Backfill of missing dimension members that the fact table references."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.dates import parse_date_key
from tillhouse.operators.joins import join_dimension, union_all
from tillhouse.schemas import DIM_DATES, DIMENSION_TABLES, Table
from tillhouse.session import run_concurrently
from tillhouse.sources.scratch import stage
from tillhouse.sources.warehouse import Warehouse
from tillhouse.star.dimensions import date_dimension, dimension
from tillhouse.star.entities import ENTITIES


def backfill_dimension_members(
    fact_sales: DataFrame, raw_sales: DataFrame, warehouse: Warehouse
) -> DataFrame:
    """Append missing members to the dimensions, and list every orphaned key found.

    Content keys are stable across extracts, so members are rebuilt from raw sales rows with a
    matching key. Dates are parsed from their keys. ``restored`` is false if neither is possible.
    No placeholder is written in that case, as it would block a later merge from inserting the
    real row.
    """

    def find_orphan_keys(table: Table) -> DataFrame:
        fact_keys = fact_sales.groupBy(table.key).agg(
            F.count(F.lit(1)).alias("line_count")
        )
        return stage(
            fact_keys.dropna().join(
                _read_existing_keys(table, warehouse), table.key, "left_anti"
            )
        )

    orphan_keys = run_concurrently(warehouse.spark, find_orphan_keys, DIMENSION_TABLES)
    backfill_dfs = {
        entity.table: dimension(raw_sales, entity).join(
            orphan_keys[entity.table], entity.key
        )
        for entity in ENTITIES
    }
    backfill_dfs[DIM_DATES] = _find_missing_dates(
        orphan_keys[DIM_DATES], warehouse.read(DIM_DATES)
    )
    segments = warehouse.write(backfill_dfs)
    if any(segment.rows for segment in segments.values()):
        warehouse.commit(append=segments)
    return union_all(
        _summarize_backfill(table, keys, warehouse)
        for table, keys in orphan_keys.items()
    )


def _read_existing_keys(table: Table, warehouse: Warehouse) -> DataFrame:
    # Force a sort-merge join. Spark underestimates the key column, which makes up most of a
    # dimension's size, and would otherwise broadcast data many times the broadcast threshold.
    return warehouse.read(table).select(table.key).hint("merge")


def _find_missing_dates(orphan_keys: DataFrame, dim_dates: DataFrame) -> DataFrame:
    candidate_dates = date_dimension(
        orphan_keys.select(parse_date_key("date_key").alias("sale_date"))
    )
    return candidate_dates.join(dim_dates, "date", "left_anti")


def _summarize_backfill(
    table: Table, orphan_keys: DataFrame, warehouse: Warehouse
) -> DataFrame:
    existing_keys = _read_existing_keys(table, warehouse).withColumn(
        "stored", F.lit(True)
    )
    return join_dimension(orphan_keys, existing_keys, "stored").select(
        F.lit(table.name).alias("table_name"),
        F.col(table.key).cast("string").alias("member_key"),
        "line_count",
        F.isnotnull("stored").alias("restored"),
    )
