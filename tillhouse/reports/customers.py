"""Sales by customer and customer distribution by country."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.measures import (
    average_bill,
    to_report_amount,
    coalesce_zero,
    ratio,
    aggregate_sales,
)
from tillhouse.functions.text import full_name
from tillhouse.operators.groups import with_group_aggregates
from tillhouse.operators.joins import join_dimension
from tillhouse.operators.ordered import dense_rank, filter_top_ranks
from tillhouse.schemas import REPORT_CUSTOMER_SALES


def customer_report(fact_sales: DataFrame, dim_customers: DataFrame) -> DataFrame:
    """Report total spend, average order value and rank for each customer with sales.

    ``country_customer_count`` counts the dimension rows in the customer's country, with or without
    sales, and is 0 when the country is null.
    """
    totals = aggregate_sales(fact_sales, "customer_key").drop("quantity")
    ranked = dense_rank(
        _with_customer_attributes(totals, dim_customers),
        "customer_sales_rank",
        ["revenue"],
    )
    with_country_counts = with_group_aggregates(
        ranked,
        ["country"],
        "customer_key",
        among=dim_customers,
        residents=(F.sum, F.lit(1)),
    )
    report_columns = {
        "customer_country": F.col("country"),
        "total_purchase_amount": to_report_amount("revenue"),
        "orders_count": F.col("lines"),
        "average_order_value": average_bill(),
        "country_customer_count": coalesce_zero("residents"),
    }
    return REPORT_CUSTOMER_SALES.shape(with_country_counts.withColumns(report_columns))


def top_customers(
    fact_sales: DataFrame, dim_customers: DataFrame, max_rank: int = 10
) -> DataFrame:
    """Return the top customers by total spend, including ties."""
    totals = aggregate_sales(fact_sales, "customer_key").select(
        "customer_key", "lines", "revenue"
    )
    top_ranked = filter_top_ranks(totals, "customer_sales_rank", ["revenue"], max_rank)
    return _with_customer_attributes(top_ranked, dim_customers).select(
        "customer_key",
        "customer_full_name",
        F.col("country").alias("customer_country"),
        to_report_amount("revenue").alias("total_purchase_amount"),
        F.col("lines").alias("orders_count"),
        "customer_sales_rank",
    )


def customers_by_country(dim_customers: DataFrame) -> DataFrame:
    """Count dimension rows and distinct source ids per country, treating null as its own group."""
    total_customers = dim_customers.agg(F.count(F.lit(1))).scalar()
    return (
        dim_customers.groupBy(F.col("country").alias("customer_country"))
        .agg(
            F.count(F.lit(1)).alias("customer_count"),
            F.count_distinct("source_customer_id").alias("source_id_count"),
        )
        .withColumn("customer_share", ratio("customer_count", total_customers))
    )


def _with_customer_attributes(totals: DataFrame, dim_customers: DataFrame) -> DataFrame:
    return (
        join_dimension(
            totals,
            dim_customers,
            "source_customer_id",
            "first_name",
            "last_name",
            "country",
        )
        .withColumn("customer_full_name", full_name())
        .drop("first_name", "last_name")
    )
