"""Sales by store, city and country."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.measures import (
    average_bill,
    to_report_amount,
    ratio,
    revenue_share,
    aggregate_sales,
    sum_measures,
)
from tillhouse.operators.groups import with_group_aggregates
from tillhouse.operators.joins import join_dimension
from tillhouse.operators.ordered import dense_rank, filter_top_ranks
from tillhouse.operators.quantiles import quantile, cumulative_value_counts
from tillhouse.schemas import REPORT_STORE_SALES
from tillhouse.sources.scratch import stage


def store_report(fact_sales: DataFrame, dim_stores: DataFrame) -> DataFrame:
    """Report revenue, average order value and rank for each store with sales.

    Each row also includes city and country revenue, with cities grouped by (country, city). Either
    total is 0 when any of its grouping columns is null.
    """
    ranked = dense_rank(
        _store_totals(fact_sales, dim_stores), "store_sales_rank", ["revenue"]
    )
    with_city_revenue = with_group_aggregates(
        ranked,
        ["store_country", "store_city"],
        "store_key",
        city_revenue=(F.sum, "revenue"),
    )
    with_country_revenue = with_group_aggregates(
        with_city_revenue,
        ["store_country"],
        "store_key",
        among=ranked,
        country_revenue=(F.sum, "revenue"),
    )
    report_columns = {
        "total_revenue": to_report_amount("revenue"),
        "orders_count": F.col("lines"),
        "average_order_value": average_bill(),
        "city_revenue": to_report_amount("city_revenue"),
        "country_revenue": to_report_amount("country_revenue"),
    }
    return REPORT_STORE_SALES.shape(with_country_revenue.withColumns(report_columns))


def top_stores(
    fact_sales: DataFrame, dim_stores: DataFrame, max_rank: int = 5
) -> DataFrame:
    """Return the top stores by revenue, including ties."""
    top_ranked = filter_top_ranks(
        _store_totals(fact_sales, dim_stores), "store_sales_rank", ["revenue"], max_rank
    )
    return top_ranked.select(
        "store_key",
        "store_name",
        "store_city",
        "store_country",
        to_report_amount("revenue").alias("total_revenue"),
        F.col("lines").alias("orders_count"),
        "store_sales_rank",
    )


def sales_by_location(fact_sales: DataFrame, dim_stores: DataFrame) -> DataFrame:
    """Roll up sales to city, country and grand totals. Null locations form their own groups."""
    level = (
        F.when(F.grouping("store_country") == 1, "all")
        .when(F.grouping("store_city") == 1, "country")
        .otherwise("city")
    )
    location_totals = stage(
        _store_totals(fact_sales, dim_stores)
        .rollup("store_country", "store_city")
        .agg(
            level.alias("level"),
            F.count(F.lit(1)).alias("stores"),
            *sum_measures("lines", "revenue"),
        )
    )
    return location_totals.select(
        "level",
        "store_country",
        "store_city",
        F.col("stores").alias("store_count"),
        F.col("lines").alias("orders_count"),
        to_report_amount("revenue").alias("revenue"),
        revenue_share(location_totals.filter(F.col("level") == "all")).alias(
            "revenue_share"
        ),
    )


def bill_distribution(fact_sales: DataFrame) -> DataFrame:
    """Compute the mean, exact median and exact 90th percentile of order value per store."""
    return (
        cumulative_value_counts(fact_sales, ["store_key"], "sale_total_price")
        .groupBy("store_key")
        .agg(
            F.sum("copies").alias("bill_count"),
            ratio(F.sum(F.col("value") * F.col("copies")), F.sum("copies")).alias(
                "average_bill"
            ),
            quantile(Decimal("0.5")).alias("median_bill"),
            quantile(Decimal("0.9")).alias("p90_bill"),
        )
    )


def _store_totals(fact_sales: DataFrame, dim_stores: DataFrame) -> DataFrame:
    return join_dimension(
        aggregate_sales(fact_sales, "store_key").drop("quantity"),
        dim_stores,
        store_name="name",
        store_city="city",
        store_state="state",
        store_country="country",
    )
