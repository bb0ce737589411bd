"""Product quality: ratings, reviews, returns and their relationship to sales."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.measures import (
    correlation,
    to_report_amount,
    coalesce_zero,
    ratio,
)
from tillhouse.operators.joins import null_safe_join, labels, join_dimension, union_all
from tillhouse.operators.ordered import dense_rank, filter_top_ranks
from tillhouse.schemas import REPORT_PRODUCT_QUALITY
from tillhouse.sources.scratch import stage
from tillhouse.star.entities import PRODUCT


def quality_report(product_sales: DataFrame) -> DataFrame:
    """Rank ``product_sales_totals`` by rating in both directions and by review count, nulls last.

    Every row also includes the correlation between rating and units sold across all products.
    """
    products = product_sales.drop("pet_category", "product_brand")
    ranked = dense_rank(products, "reviews_rank", ["reviews_count"])
    # A decimal(3,2) has at most 1,999 values, few enough to rank in one partition and broadcast.
    rating_ranks = (
        ranked.select("rating")
        .distinct()
        .select(
            "rating",
            _rank_by(F.desc_nulls_last("rating")).alias("highest_rating_rank"),
            _rank_by(F.asc_nulls_last("rating")).alias("lowest_rating_rank"),
        )
    )
    report_columns = {
        "total_quantity_sold": coalesce_zero("quantity"),
        "total_revenue": to_report_amount("revenue"),
        "rating_sales_correlation": ranked.agg(
            correlation("rating", "quantity")
        ).scalar(),
    }
    with_rating_ranks = null_safe_join(ranked, F.broadcast(rating_ranks), ["rating"])
    return REPORT_PRODUCT_QUALITY.shape(with_rating_ranks.withColumns(report_columns))


def rating_extremes(product_sales: DataFrame) -> DataFrame:
    """Return the highest- and lowest-rated products in ``product_sales_totals``, including ties."""
    rated_products = stage(
        product_sales.filter(F.col("rating").isNotNull()).select(
            "product_key",
            "product_name",
            F.col("rating").cast("double"),
            "reviews_count",
            coalesce_zero("quantity").alias("total_quantity_sold"),
        )
    )
    return union_all(
        rated_products.filter(
            F.col("rating") == rated_products.agg(agg_func("rating")).scalar()
        ).select(F.lit(extreme).alias("extreme"), "*")
        for extreme, agg_func in (("highest", F.max), ("lowest", F.min))
    )


def rating_sales_correlation(product_sales: DataFrame) -> DataFrame:
    """Correlate rating with units sold in ``product_sales_totals``, overall and per category."""
    scoped = (
        product_sales.dropna(subset=["rating", "quantity"])
        .withColumn("scope", F.explode(F.lit(["all", "category"])))
        .withColumn(
            "product_category",
            F.when(F.col("scope") != "all", F.col("product_category")),
        )
    )
    return (
        union_all([scoped, labels(product_sales.sparkSession, "scope", ["all"])])
        .groupBy("scope", "product_category")
        .agg(
            F.count("rating").alias("product_count"),
            correlation("rating", "quantity").alias("correlation"),
        )
    )


def top_reviewed(product_sales: DataFrame, max_rank: int = 10) -> DataFrame:
    """Return the most-reviewed products in ``product_sales_totals``, including ties."""
    reviewed_products = product_sales.filter(F.col("reviews_count").isNotNull()).select(
        "product_key",
        "product_name",
        "product_category",
        F.col("rating").cast("double"),
        "reviews_count",
    )
    return filter_top_ranks(
        reviewed_products, "reviews_rank", ["reviews_count"], max_rank
    )


def average_product_ratings(raw_sales: DataFrame) -> DataFrame:
    """Compute each product's mean rating from raw sales, as the dimension keeps only one rating.

    The review count on each row is cumulative, so it is aggregated with max rather than sum.
    """
    return raw_sales.groupBy(PRODUCT.key_column()).agg(
        F.count(F.lit(1)).alias("line_count"),
        F.count("product_rating").alias("rated_lines"),
        ratio(F.sum("product_rating"), F.count("product_rating")).alias("avg_rating"),
        F.min("product_rating").cast("double").alias("min_rating"),
        F.max("product_rating").cast("double").alias("max_rating"),
        F.max("product_reviews").cast("long").alias("reviews_count"),
    )


def return_rates(fact_sales: DataFrame, dim_products: DataFrame) -> DataFrame:
    """Compute return metrics per product. The other reports net returns against sales.

    A return is a sale line with a negative quantity. The rate is null if no units were sold.
    """
    quantity = F.col("sale_quantity")
    totals = fact_sales.groupBy("product_key").agg(
        coalesce_zero(F.sum(F.when(quantity > 0, quantity))).alias("units_sold"),
        coalesce_zero(-F.sum(F.when(quantity < 0, quantity))).alias("units_returned"),
        to_report_amount(-F.sum(F.when(quantity < 0, F.col("sale_total_price")))).alias(
            "refunded"
        ),
    )
    return join_dimension(totals, dim_products, "rating", product_name="name").select(
        "product_key",
        "product_name",
        F.col("rating").cast("double"),
        "units_sold",
        "units_returned",
        ratio("units_returned", "units_sold").alias("return_rate"),
        "refunded",
    )


def _rank_by(sort_order: Column) -> Column:
    return F.dense_rank().over(Window.orderBy(sort_order))
