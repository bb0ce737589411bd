"""Entry points that build reports from the tables at a source address."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.reports import (
    customers,
    periods,
    products,
    ratings,
    sellers,
    stores,
    suppliers,
)
from tillhouse.reports.job import summarize_reports, write_reports
from tillhouse.schemas import (
    DIM_CUSTOMERS,
    DIM_DATES,
    DIM_PRODUCTS,
    DIM_SELLERS,
    DIM_STORES,
    DIM_SUPPLIERS,
    FACT_SALES,
    RAW_SALES,
)
from tillhouse.sources.addresses import open_source, open_store, read_table, read_tables


def build_report_tables(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write the six report tables and return the row count, revenue and maximum rank of each."""
    store = open_store(spark, target)
    write_reports(open_source(spark, source), store)
    return summarize_reports(store)


def report_product_sales(spark: SparkSession, source: str) -> DataFrame:
    """Report units, revenue, rating, sales rank and category revenue for each product sold."""
    return products.product_report(_products_sold(spark, source))


def report_customer_sales(spark: SparkSession, source: str) -> DataFrame:
    """Report total spend, average order value, rank and country customer count per customer."""
    return customers.customer_report(
        *read_tables(spark, source, FACT_SALES, DIM_CUSTOMERS)
    )


def report_time_sales(spark: SparkSession, source: str) -> DataFrame:
    """Report monthly totals, month-over-month change and yearly totals."""
    return periods.time_report(*read_tables(spark, source, FACT_SALES, DIM_DATES))


def report_store_sales(spark: SparkSession, source: str) -> DataFrame:
    """Report revenue, average order value and rank per store, with city and country revenue."""
    return stores.store_report(*read_tables(spark, source, FACT_SALES, DIM_STORES))


def report_supplier_sales(spark: SparkSession, source: str) -> DataFrame:
    """Report revenue, units, average price and rank per supplier, with country revenue."""
    return suppliers.supplier_report(
        *read_tables(spark, source, FACT_SALES, DIM_SUPPLIERS)
    )


def report_product_quality(spark: SparkSession, source: str) -> DataFrame:
    """Report rating and review ranks per product sold, with the correlation of rating and units."""
    return ratings.quality_report(_products_sold(spark, source))


def report_seller_sales(spark: SparkSession, source: str) -> DataFrame:
    """Report revenue, customer count and ranks per seller."""
    return sellers.seller_report(*read_tables(spark, source, FACT_SALES, DIM_SELLERS))


def top_products(spark: SparkSession, source: str) -> DataFrame:
    """Return the products in the top ten sales ranks."""
    top_ranked = products.top_products(
        *read_tables(spark, source, FACT_SALES, DIM_PRODUCTS)
    )
    return top_ranked.orderBy("product_sales_rank", "product_key")


def category_revenue(spark: SparkSession, source: str) -> DataFrame:
    """Compute revenue and revenue share per product category."""
    return products.category_revenue(_products_sold(spark, source))


def product_rating_reviews(spark: SparkSession, source: str) -> DataFrame:
    """Compute each product's mean rating and review count from all its raw sales rows."""
    return ratings.average_product_ratings(read_table(spark, source, RAW_SALES))


def rating_extremes(spark: SparkSession, source: str) -> DataFrame:
    """Return the highest- and lowest-rated products sold."""
    return ratings.rating_extremes(_products_sold(spark, source))


def rating_sales_correlation(spark: SparkSession, source: str) -> DataFrame:
    """Compute the correlation between rating and units sold, overall and per category."""
    return ratings.rating_sales_correlation(_products_sold(spark, source))


def top_reviewed_products(spark: SparkSession, source: str) -> DataFrame:
    """Return the sold products in the top ten ranks by review count."""
    top_ranked = ratings.top_reviewed(_products_sold(spark, source))
    return top_ranked.orderBy("reviews_rank", "product_key")


def product_return_rates(spark: SparkSession, source: str) -> DataFrame:
    """Report units sold, units returned, refunds and rating per product."""
    return ratings.return_rates(*read_tables(spark, source, FACT_SALES, DIM_PRODUCTS))


def top_customers(spark: SparkSession, source: str) -> DataFrame:
    """Return the customers in the top ten ranks by total spend."""
    top_ranked = customers.top_customers(
        *read_tables(spark, source, FACT_SALES, DIM_CUSTOMERS)
    )
    return top_ranked.orderBy("customer_sales_rank", "customer_key")


def customers_by_country(spark: SparkSession, source: str) -> DataFrame:
    """Compute the distribution of customers by country."""
    return customers.customers_by_country(read_table(spark, source, DIM_CUSTOMERS))


def period_revenue_comparison(spark: SparkSession, source: str) -> DataFrame:
    """Compare monthly, quarterly and yearly revenue period over period and year over year."""
    return periods.period_comparison(*read_tables(spark, source, FACT_SALES, DIM_DATES))


def top_stores(spark: SparkSession, source: str) -> DataFrame:
    """Return the stores in the top five ranks by revenue."""
    top_ranked = stores.top_stores(*read_tables(spark, source, FACT_SALES, DIM_STORES))
    return top_ranked.orderBy("store_sales_rank", "store_key")


def sales_by_city_and_country(spark: SparkSession, source: str) -> DataFrame:
    """Aggregate sales by store city and country, with subtotals."""
    return stores.sales_by_location(*read_tables(spark, source, FACT_SALES, DIM_STORES))


def store_bill_distribution(spark: SparkSession, source: str) -> DataFrame:
    """Compute the mean, exact median and exact 90th percentile of order value per store."""
    return stores.bill_distribution(read_table(spark, source, FACT_SALES))


def top_suppliers(spark: SparkSession, source: str) -> DataFrame:
    """Return the suppliers in the top five ranks by revenue."""
    top_ranked = suppliers.top_suppliers(
        *read_tables(spark, source, FACT_SALES, DIM_SUPPLIERS)
    )
    return top_ranked.orderBy("supplier_sales_rank", "supplier_key")


def supplier_assortment_prices(spark: SparkSession, source: str) -> DataFrame:
    """Compute the mean, minimum and maximum product price per supplier."""
    return suppliers.assortment_prices(read_table(spark, source, FACT_SALES))


def sales_by_supplier_country(spark: SparkSession, source: str) -> DataFrame:
    """Compute sales totals and share per supplier country."""
    return suppliers.sales_by_country(
        *read_tables(spark, source, FACT_SALES, DIM_SUPPLIERS)
    )


def _products_sold(spark: SparkSession, source: str) -> DataFrame:
    return products.product_sales_totals(
        *read_tables(spark, source, FACT_SALES, DIM_PRODUCTS)
    )
