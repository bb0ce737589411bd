"""Approximate aggregations with mergeable sketches: one fact scan, with no shuffle of raw rows."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.dates import month_start
from tillhouse.star.entities import STORE
from tillhouse.star.lines import (
    join_date_dimension,
    join_lookups,
    with_product_category,
)

# 2**15 registers give a standard error of 0.6%, so a 5% tolerance is over eight standard errors.
HLL_LOG_REGISTERS = 15
QUANTILE_ACCURACY = 10_000
BILL_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
SPLITS_PER_MERGE = 512


def estimate_distinct_buyers(
    fact_sales: DataFrame, dim_dates: DataFrame, dim_stores: DataFrame
) -> DataFrame:
    """Estimate distinct customers per store country and month using HyperLogLog.

    Each country also gets a total row with a null month, from the union of its monthly sketches.
    """
    monthly_sketches = (
        join_lookups(
            join_date_dimension(fact_sales, dim_dates),
            STORE.lookup(dim_stores, "country"),
        )
        .groupBy("store_country", month_start("date").alias("period_start"))
        .agg(
            F.count(F.lit(1)).alias("lines"),
            # Hash the key first: the sketch ignores empty strings, which are valid keys.
            F.hll_sketch_agg(F.xxhash64("customer_key"), HLL_LOG_REGISTERS).alias(
                "sketch"
            ),
        )
    )
    grouping_sets = [["store_country", "period_start"], ["store_country"]]
    return monthly_sketches.groupingSets(
        grouping_sets, "store_country", "period_start"
    ).agg(
        F.sum("lines").alias("line_count"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("buyers"),
    )


def estimate_bill_quantiles(
    fact_sales: DataFrame, dim_products: DataFrame
) -> DataFrame:
    """Estimate the p50, p90 and p99 sale amounts per category, without interpolation."""
    priced_sales = with_product_category(
        fact_sales.filter(F.col("sale_total_price").isNotNull()), dim_products
    )
    quantiles = F.percentile_approx(
        F.col("sale_total_price").cast("double"),
        list(BILL_QUANTILES.values()),
        QUANTILE_ACCURACY,
    )
    return priced_sales.groupBy("product_category").agg(
        F.count(F.lit(1)).alias("bill_count"),
        *(quantiles[index].alias(name) for index, name in enumerate(BILL_QUANTILES)),
    )


def estimate_frequent_products(
    fact_sales: DataFrame, min_support: float = 0.005
) -> DataFrame:
    """Find products with at least ``min_support`` of all sale lines using a Misra-Gries sketch.

    Regardless of row order, the count error is at most ``min_support / 10`` of all lines. No
    product above the threshold is missed, and none below 80% of it is returned. Sketches are
    merged in two stages so that no single task has to merge one from every partition.
    """
    epsilon = min_support / 10
    max_items_tracked = math.ceil(3.5 / epsilon)
    top_k = math.ceil(1 / (min_support - 2 * epsilon))
    partial_sketches = (
        fact_sales.withColumn(
            "merge_group", F.floor(F.spark_partition_id() / SPLITS_PER_MERGE)
        )
        .groupBy("merge_group")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.expr(f"approx_top_k_accumulate(product_key, {max_items_tracked})").alias(
                "summary"
            ),
        )
    )
    # Group by a constant so empty input yields no rows; a global combine would fail on it.
    merged_sketch = partial_sketches.groupBy(F.lit("all")).agg(
        F.sum("lines").alias("total_lines"),
        F.expr(f"approx_top_k_combine(summary, {max_items_tracked})").alias("summary"),
    )
    return (
        merged_sketch.selectExpr(
            f"inline(approx_top_k_estimate(summary, {top_k}))", "total_lines"
        )
        .toDF("product_key", "estimated_lines", "total_lines")
        .filter(
            F.col("estimated_lines") >= (min_support - epsilon) * F.col("total_lines")
        )
    )
