"""Analytics queries over the tables at a source location."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.analytics import assortment, customers, estimates, trends
from tillhouse.analytics.identities import resolve_identities
from tillhouse.schemas import (
    DIM_CUSTOMERS,
    DIM_DATES,
    DIM_PRODUCTS,
    DIM_STORES,
    FACT_SALES,
)
from tillhouse.sources.addresses import read_table, read_tables


def sales_cube(spark: SparkSession, source: str) -> DataFrame:
    """Aggregate sales by year, product category and store country, with all subtotals."""
    tables = read_tables(spark, source, FACT_SALES, DIM_DATES, DIM_PRODUCTS, DIM_STORES)
    return trends.sales_cube(*tables)


def store_rolling_revenue(spark: SparkSession, source: str) -> DataFrame:
    """Compute daily, rolling 7-day and 28-day, and year-to-date revenue per store."""
    return trends.compute_rolling_revenue(
        *read_tables(spark, source, FACT_SALES, DIM_DATES)
    )


def category_seasonality(spark: SparkSession, source: str) -> DataFrame:
    """Compare each category's revenue per trading day across calendar months."""
    return trends.compute_seasonality(
        *read_tables(spark, source, FACT_SALES, DIM_DATES, DIM_PRODUCTS)
    )


def monthly_category_leaders(spark: SparkSession, source: str) -> DataFrame:
    """Return the products in the top three sales ranks per category and month."""
    tables = read_tables(spark, source, FACT_SALES, DIM_DATES, DIM_PRODUCTS)
    return assortment.rank_category_leaders(*tables)


def product_abc_classes(spark: SparkSession, source: str) -> DataFrame:
    """Classify products as A, B or C by cumulative revenue share."""
    return assortment.assign_abc_classes(read_table(spark, source, FACT_SALES))


def products_bought_together(spark: SparkSession, source: str) -> DataFrame:
    """Find product pairs bought in the same basket, with their lift."""
    return assortment.find_co_purchased_pairs(read_table(spark, source, FACT_SALES))


def product_communities(spark: SparkSession, source: str) -> DataFrame:
    """Detect communities of co-purchased products for assortment and shelf planning."""
    return assortment.detect_product_communities(
        *read_tables(spark, source, FACT_SALES, DIM_PRODUCTS)
    )


def product_graph_importance(spark: SparkSession, source: str) -> DataFrame:
    """Score products by PageRank in the customer-product purchase graph."""
    return assortment.compute_product_pagerank(read_table(spark, source, FACT_SALES))


def customer_rfm_scores(spark: SparkSession, source: str) -> DataFrame:
    """Score customers from 1 to 5 on recency, frequency and monetary value."""
    return customers.compute_rfm_scores(
        *read_tables(spark, source, FACT_SALES, DIM_DATES)
    )


def customer_cohort_retention(spark: SparkSession, source: str) -> DataFrame:
    """Compute customer retention and spend for each first-purchase-month cohort."""
    return customers.compute_cohort_retention(
        *read_tables(spark, source, FACT_SALES, DIM_DATES)
    )


def customer_purchase_gaps(spark: SparkSession, source: str) -> DataFrame:
    """List each customer's visits with time since the previous visit and cumulative spend."""
    return customers.compute_purchase_gaps(
        *read_tables(spark, source, FACT_SALES, DIM_DATES)
    )


def resolve_customer_identities(spark: SparkSession, source: str) -> DataFrame:
    """Resolve each row of the customer dimension to a person."""
    return resolve_identities(read_table(spark, source, DIM_CUSTOMERS))


def approx_distinct_buyers(spark: SparkSession, source: str) -> DataFrame:
    """Estimate distinct buyers per store country, by month and overall."""
    tables = read_tables(spark, source, FACT_SALES, DIM_DATES, DIM_STORES)
    return estimates.estimate_distinct_buyers(*tables)


def approx_bill_quantiles(spark: SparkSession, source: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentile sale amounts per category."""
    return estimates.estimate_bill_quantiles(
        *read_tables(spark, source, FACT_SALES, DIM_PRODUCTS)
    )


def approx_frequent_products(spark: SparkSession, source: str) -> DataFrame:
    """Find products that appear in at least 0.5% of sale lines, with estimated counts."""
    return estimates.estimate_frequent_products(read_table(spark, source, FACT_SALES))
