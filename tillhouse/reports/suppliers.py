"""Sales reports by supplier and by supplier country."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.measures import (
    line_measures,
    to_report_amount,
    coalesce_zero,
    ratio,
    revenue_share,
    sum_measures,
)
from tillhouse.operators.groups import with_group_aggregates
from tillhouse.operators.joins import join_dimension
from tillhouse.operators.ordered import dense_rank, filter_top_ranks
from tillhouse.schemas import REPORT_SUPPLIER_SALES
from tillhouse.sources.scratch import stage


def supplier_report(fact_sales: DataFrame, dim_suppliers: DataFrame) -> DataFrame:
    """Return totals, rank and country revenue (0 if none) for each supplier with sales.

    The average price is computed over sale lines, so products are weighted by how often they sell.
    """
    totals = _with_supplier_attributes(_supplier_totals(fact_sales), dim_suppliers)
    ranked = dense_rank(totals, "supplier_sales_rank", ["revenue"])
    with_country_revenue = with_group_aggregates(
        ranked, ["supplier_country"], "supplier_key", country_revenue=(F.sum, "revenue")
    )
    output_columns = {
        "total_revenue": to_report_amount("revenue"),
        "total_quantity_sold": coalesce_zero("quantity"),
        "country_revenue": to_report_amount("country_revenue"),
    }
    return REPORT_SUPPLIER_SALES.shape(with_country_revenue.withColumns(output_columns))


def top_suppliers(
    fact_sales: DataFrame, dim_suppliers: DataFrame, max_rank: int = 5
) -> DataFrame:
    """Return the top suppliers by revenue, including ties."""
    totals = _supplier_totals(fact_sales).drop("average_product_price")
    top_ranked = filter_top_ranks(totals, "supplier_sales_rank", ["revenue"], max_rank)
    return _with_supplier_attributes(top_ranked, dim_suppliers).select(
        "supplier_key",
        "supplier_name",
        "supplier_country",
        to_report_amount("revenue").alias("total_revenue"),
        coalesce_zero("quantity").alias("total_quantity_sold"),
        "supplier_sales_rank",
    )


def sales_by_country(fact_sales: DataFrame, dim_suppliers: DataFrame) -> DataFrame:
    """Return totals and revenue share per supplier country, with null as its own group."""
    country_totals = stage(
        _with_supplier_attributes(_supplier_totals(fact_sales), dim_suppliers)
        .groupBy("supplier_country")
        .agg(
            F.count(F.lit(1)).alias("supplier_count"),
            *sum_measures("quantity", "revenue"),
        )
    )
    return country_totals.select(
        "supplier_country",
        "supplier_count",
        coalesce_zero("quantity").alias("total_quantity_sold"),
        to_report_amount("revenue").alias("total_revenue"),
        revenue_share(country_totals).alias("revenue_share"),
    )


def assortment_prices(fact_sales: DataFrame) -> DataFrame:
    """Return price statistics per supplier, counting each product once regardless of its sales."""
    prices = fact_sales.groupBy("supplier_key", "product_key").agg(
        _mean_price().alias("price")
    )
    return prices.groupBy("supplier_key").agg(
        F.count(F.lit(1)).alias("product_count"),
        F.count("price").alias("priced_products"),
        F.avg("price").alias("average_price"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
    )


def _mean_price() -> Column:
    return ratio(F.sum("product_price"), F.count("product_price"))


def _supplier_totals(fact_sales: DataFrame) -> DataFrame:
    return (
        fact_sales.groupBy("supplier_key")
        .agg(*line_measures(), _mean_price().alias("average_product_price"))
        .drop("lines", "bills")
    )


def _with_supplier_attributes(totals: DataFrame, dim_suppliers: DataFrame) -> DataFrame:
    return join_dimension(
        totals,
        dim_suppliers,
        supplier_name="name",
        supplier_city="city",
        supplier_country="country",
    )
