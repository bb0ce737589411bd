"""Sales by seller."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.measures import average_bill, line_measures, to_report_amount
from tillhouse.functions.text import full_name
from tillhouse.operators.joins import join_dimension
from tillhouse.operators.ordered import dense_rank


def seller_report(fact_sales: DataFrame, dim_sellers: DataFrame) -> DataFrame:
    """Report totals, customer count, and overall and country ranks for each seller with sales."""
    totals = (
        fact_sales.groupBy("seller_key")
        .agg(*line_measures(), F.count_distinct("customer_key").alias("customer_count"))
        .drop("quantity")
    )
    sellers = join_dimension(
        totals, dim_sellers, "first_name", "last_name", seller_country="country"
    )
    ranked = dense_rank(sellers, "seller_sales_rank", ["revenue"])
    return dense_rank(
        ranked, "country_rank", ["revenue"], within=["seller_country"]
    ).select(
        "seller_key",
        full_name().alias("seller_full_name"),
        "seller_country",
        to_report_amount("revenue").alias("total_revenue"),
        F.col("lines").alias("orders_count"),
        "customer_count",
        average_bill().alias("average_order_value"),
        "seller_sales_rank",
        "country_rank",
    )
