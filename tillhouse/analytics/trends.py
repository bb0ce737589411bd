"""Sales trends by period and location: sales cube, rolling revenue and seasonality."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.measures import (
    to_report_amount,
    coalesce_zero,
    ratio,
    aggregate_sales,
    sum_measures,
)
from tillhouse.operators.joins import join_dimension
from tillhouse.star.entities import PRODUCT, STORE
from tillhouse.star.lines import join_date_dimension, join_lookups

CUBE_DIMENSIONS = ("year", "product_category", "store_country")


def sales_cube(
    fact_sales: DataFrame,
    dim_dates: DataFrame,
    dim_products: DataFrame,
    dim_stores: DataFrame,
) -> DataFrame:
    """Build a cube of totals and exact distinct customers over year, category and store country.

    ``rolled_up`` is a grouping ID that distinguishes subtotals from actual nulls, with bits 4, 2
    and 1 marking the rolled-up dimensions. Sales are pre-aggregated per cell and customer, then
    partitioned by customer so that the eight grouping sets are expanded and counted locally.
    Spark's built-in ``cube`` would shuffle all the expanded rows.
    """
    enriched_sales = join_lookups(
        fact_sales,
        dim_dates.select("date_key", "year"),
        STORE.lookup(dim_stores, "country"),
        PRODUCT.lookup(dim_products, "category"),
    )
    bitmasks = {dim: 2**bit for bit, dim in enumerate(reversed(CUBE_DIMENSIONS))}
    grouping_cols = {
        dim: F.when(F.col("rolled_up").bitwiseAND(mask) == 0, F.col(dim))
        for dim, mask in bitmasks.items()
    }
    return (
        aggregate_sales(enriched_sales, *CUBE_DIMENSIONS, "customer_key")
        .repartition("customer_key")
        .withColumn(
            "rolled_up", F.explode(F.lit(list(range(2 ** len(CUBE_DIMENSIONS)))))
        )
        .withColumns(grouping_cols)
        .groupBy("rolled_up", *CUBE_DIMENSIONS, "customer_key")
        .agg(*sum_measures("lines", "quantity", "revenue"))
        .groupBy("rolled_up", *CUBE_DIMENSIONS)
        .agg(
            F.sum("lines").alias("orders_count"),
            F.count(F.lit(1)).alias("customer_count"),
            coalesce_zero(F.sum("quantity")).alias("quantity"),
            to_report_amount(F.sum("revenue")).alias("revenue"),
        )
    )


def compute_rolling_revenue(fact_sales: DataFrame, dim_dates: DataFrame) -> DataFrame:
    """Compute each store's daily, trailing 7 and 28 calendar day, and year-to-date revenue.

    Sales are pre-aggregated per store and day, so high-volume stores do not skew the windows.
    """
    store_window = Window.partitionBy("store_key").orderBy("day")
    ytd_window = Window.partitionBy("store_key", F.year("date")).orderBy("day")
    daily_sales = aggregate_sales(
        join_date_dimension(fact_sales, dim_dates), "store_key", "date"
    )
    return daily_sales.withColumn("day", F.unix_date("date")).select(
        "store_key",
        F.col("date").alias("sale_date"),
        to_report_amount("revenue").alias("revenue"),
        to_report_amount(F.sum("revenue").over(store_window.rangeBetween(-6, 0))).alias(
            "revenue_7d"
        ),
        to_report_amount(
            F.sum("revenue").over(store_window.rangeBetween(-27, 0))
        ).alias("revenue_28d"),
        to_report_amount(F.sum("revenue").over(ytd_window)).alias(
            "revenue_year_to_date"
        ),
    )


def compute_seasonality(
    fact_sales: DataFrame, dim_dates: DataFrame, dim_products: DataFrame
) -> DataFrame:
    """Compare each category's revenue per trading day by calendar month with its overall average.

    A trading day is a date with a sale in any category. Normalizing by trading days avoids
    understating months that occur less often in the data or are only partially covered.
    """
    month = F.month("date").alias("month")
    monthly_trading_days = (
        join_date_dimension(fact_sales.select("date_key").distinct(), dim_dates)
        .groupBy(month)
        .agg(F.count(F.lit(1)).alias("trading_days"))
        .withColumn("all_days", F.sum("trading_days").over(Window.partitionBy()))
    )
    product_sales = aggregate_sales(
        join_date_dimension(fact_sales, dim_dates), "product_key", month
    )
    category_revenue = F.sum("revenue").over(Window.partitionBy("product_category"))
    daily_revenue = to_report_amount("revenue") / F.col("trading_days")
    return (
        join_dimension(product_sales, dim_products, product_category="category")
        .groupBy("product_category", "month")
        .agg(*sum_measures("revenue"))
        .join(F.broadcast(monthly_trading_days), "month")
        .select(
            "product_category",
            "month",
            "trading_days",
            to_report_amount("revenue").alias("revenue"),
            daily_revenue.alias("daily_revenue"),
            ratio(daily_revenue, ratio(category_revenue, "all_days")).alias(
                "seasonal_index"
            ),
        )
    )
