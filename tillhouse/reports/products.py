"""Sales by product and by category."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.measures import (
    to_report_amount,
    coalesce_zero,
    revenue_share,
    aggregate_sales,
    sum_measures,
)
from tillhouse.operators.groups import with_group_aggregates
from tillhouse.operators.joins import join_dimension
from tillhouse.operators.ordered import dense_rank, filter_top_ranks
from tillhouse.schemas import REPORT_PRODUCT_SALES
from tillhouse.sources.scratch import stage

# Rank products by units sold, with revenue as the tiebreaker.
SALES_RANK_COLUMNS = ("quantity", "revenue")


def product_totals(fact_sales: DataFrame) -> DataFrame:
    return aggregate_sales(fact_sales, "product_key").select(
        "product_key", "quantity", "revenue"
    )


def product_sales_totals(fact_sales: DataFrame, dim_products: DataFrame) -> DataFrame:
    """Return one row per product sold, with exact totals and the attributes used in reports."""
    return join_dimension(
        product_totals(fact_sales),
        dim_products,
        "source_product_id",
        "pet_category",
        "rating",
        product_name="name",
        product_category="category",
        product_brand="brand",
        reviews_count="reviews",
    ).withColumn("reviews_count", F.col("reviews_count").cast("long"))


def product_report(product_sales: DataFrame) -> DataFrame:
    """Report the sales rank and category revenue for each product in ``product_sales_totals``.

    ``avg_rating`` is the rating stored in the dimension. Category revenue is 0 for products with a
    null category.
    """
    ranked = dense_rank(product_sales, "product_sales_rank", SALES_RANK_COLUMNS)
    with_category_revenue = with_group_aggregates(
        ranked, ["product_category"], "product_key", category_revenue=(F.sum, "revenue")
    )
    report_columns = {
        "total_quantity_sold": coalesce_zero("quantity"),
        "total_revenue": to_report_amount("revenue"),
        "avg_rating": F.col("rating"),
        "category_total_revenue": to_report_amount("category_revenue"),
    }
    return REPORT_PRODUCT_SALES.shape(with_category_revenue.withColumns(report_columns))


def top_products(
    fact_sales: DataFrame, dim_products: DataFrame, max_rank: int = 10
) -> DataFrame:
    """Return the best-selling products, including ties."""
    top_ranked = filter_top_ranks(
        product_totals(fact_sales), "product_sales_rank", SALES_RANK_COLUMNS, max_rank
    )
    return join_dimension(
        top_ranked, dim_products, product_name="name", product_category="category"
    ).select(
        "product_key",
        "product_name",
        "product_category",
        coalesce_zero("quantity").alias("total_quantity_sold"),
        to_report_amount("revenue").alias("total_revenue"),
        "product_sales_rank",
    )


def category_revenue(product_sales: DataFrame) -> DataFrame:
    """Compute totals and revenue share per category from ``product_sales_totals``.

    Products with a null category form their own group.
    """
    category_totals = stage(
        product_sales.groupBy("product_category").agg(
            F.count(F.lit(1)).alias("product_count"),
            *sum_measures("quantity", "revenue"),
        )
    )
    return category_totals.select(
        "product_category",
        "product_count",
        coalesce_zero("quantity").alias("total_quantity_sold"),
        to_report_amount("revenue").alias("total_revenue"),
        revenue_share(category_totals).alias("revenue_share"),
    )
