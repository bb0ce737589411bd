"""SCD Type 2 history of the price changes that the product dimension does not retain."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.schemas import AMOUNT
from tillhouse.star.entities import PRODUCT


def build_price_history(raw_sales: DataFrame) -> DataFrame:
    """Return one row per product and period of consecutive sale dates with the same price.

    The daily price is the maximum across that day's lines. ``valid_to`` is the first day of the
    next period, or null for the current one. Sales are pre-aggregated per product and day, so
    window partitions are bounded by the number of dates, even for best-selling products.
    """
    daily_prices = (
        raw_sales.filter("sale_date IS NOT NULL AND product_price IS NOT NULL")
        .groupBy(PRODUCT.key_column(), "sale_date")
        .agg(
            F.max("product_price").cast(AMOUNT).alias("price"),
            F.count(F.lit(1)).alias("lines"),
        )
    )
    date_window = Window.partitionBy("product_key").orderBy("sale_date")
    version_window = Window.partitionBy("product_key").orderBy("version")
    return (
        daily_prices.withColumn(
            "changed", ~F.col("price").eqNullSafe(F.lag("price").over(date_window))
        )
        .withColumn("version", F.count_if("changed").over(date_window).cast("int"))
        .groupBy("product_key", "version", "price")
        .agg(F.min("sale_date").alias("valid_from"), F.sum("lines").alias("line_count"))
        .withColumn("valid_to", F.lead("valid_from").over(version_window))
        .select(
            "product_key", "version", "price", "valid_from", "valid_to", "line_count"
        )
    )
