"""Referential integrity and revenue reconciliation checks for a stored star schema."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse import schemas
from tillhouse.functions.measures import (
    to_report_amount,
    coalesce_zero,
    aggregate_sales,
)
from tillhouse.operators.joins import labels, union_all
from tillhouse.sources.store import Source

# The dimension columns that must be non-null for a sale line to appear in each report breakdown.
BREAKDOWNS = {
    schemas.DIM_PRODUCTS: {"category": ("category",)},
    schemas.DIM_DATES: {"month": ("year", "month")},
    schemas.DIM_STORES: {
        "store_city": ("city", "country"),
        "store_country": ("country",),
    },
    schemas.DIM_SUPPLIERS: {"supplier_country": ("country",)},
}


def check_referential_integrity(star: Source) -> DataFrame:
    """Count unused members and fact rows with null or orphaned foreign keys, per dimension.

    Dimension and fact rows are counted per key in one aggregation to avoid a skewed join.
    """
    facts = star.read(schemas.FACT_SALES)
    key_dfs = []
    for table in schemas.DIMENSION_TABLES:
        key_columns = [
            F.lit(table.name).alias("dimension"),
            F.col(table.key).cast("string").alias("key"),
        ]
        key_dfs.append(
            facts.select(*key_columns, F.lit(1).alias("line"), "sale_total_price")
        )
        key_dfs.append(star.read(table).select(*key_columns, F.lit(1).alias("member")))
    key_counts = (
        union_all(key_dfs)
        .groupBy("dimension", "key")
        .agg(
            F.count("member").alias("members"),
            F.count("line").alias("lines"),
            F.sum("sale_total_price").alias("revenue"),
        )
    )
    is_orphan = F.col("key").isNotNull() & (F.col("members") == 0)
    dimension_names = [table.name for table in schemas.DIMENSION_TABLES]
    return (
        union_all([key_counts, labels(star.spark, "dimension", dimension_names)])
        .groupBy("dimension")
        .agg(
            coalesce_zero(F.sum("members")).alias("member_count"),
            _sum_where(F.col("lines") == 0, "members").alias("unused_members"),
            _sum_where(F.col("members") > 0, "lines").alias("matched_lines"),
            _sum_where(F.col("key").isNull(), "lines").alias("null_key_lines"),
            _sum_where(is_orphan, "lines").alias("orphan_lines"),
            F.count_if(is_orphan).alias("orphan_keys"),
            to_report_amount(_sum_where(is_orphan, "revenue")).alias("orphan_revenue"),
        )
    )


def reconcile_totals(star: Source) -> DataFrame:
    """Compute reported revenue and revenue excluded by null grouping keys, per breakdown."""
    facts = star.read(schemas.FACT_SALES)
    return union_all(
        aggregate_sales(facts, table.key)
        .join(star.read(table), table.key, "left")
        .agg(
            F.array(
                *(_reconcile_breakdown(*breakdown) for breakdown in breakdowns.items())
            ).alias("balances")
        )
        .select(F.inline("balances"))
        for table, breakdowns in BREAKDOWNS.items()
    )


def _reconcile_breakdown(breakdown: str, required_columns: tuple[str, ...]) -> Column:
    is_reported = reduce(and_, (F.col(name).isNotNull() for name in required_columns))
    return F.struct(
        F.lit(breakdown).alias("breakdown"),
        to_report_amount(F.sum("revenue")).alias("fact_revenue"),
        to_report_amount(_sum_where(is_reported, "revenue")).alias("shown_revenue"),
        to_report_amount(_sum_where(~is_reported, "revenue")).alias("hidden_revenue"),
        _sum_where(~is_reported, "lines").alias("hidden_lines"),
    )


def _sum_where(condition: Column, column_name: str) -> Column:
    return coalesce_zero(F.sum(F.when(condition, F.col(column_name))))
