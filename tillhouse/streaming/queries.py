"""Entry points that replay source tables through streaming jobs, with one stop and restart."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.functions.measures import to_report_amount
from tillhouse.schemas import DIM_CUSTOMERS
from tillhouse.sources.addresses import open_source
from tillhouse.streaming import records, sales
from tillhouse.streaming.runner import replay


def stream_csv_ingest(spark: SparkSession, source: str) -> DataFrame:
    """Ingest a stream of CSV records and return a summary per file."""
    return records.ingested_files(
        replay(records.csv_ingest(), open_source(spark, source))
    )


def stream_late_sale_routing(spark: SparkSession, source: str) -> DataFrame:
    """Route sales with a 30-day lateness threshold and return daily on-time and late totals."""
    return records.daily_timeliness(
        replay(records.late_sale_routing(), open_source(spark, source))
    )


def stream_star_load(spark: SparkSession, source: str) -> DataFrame:
    """Load a star schema from streaming sales and return sale line counts per dimension member."""
    return sales.member_line_counts(
        replay(sales.star_load(), open_source(spark, source))
    )


def stream_distinct_sales(spark: SparkSession, source: str) -> DataFrame:
    """Deduplicate a stream of sale lines and return the first occurrence of each."""
    warehouse = replay(sales.distinct_sales(), open_source(spark, source))
    return warehouse.read_or_empty(sales.DISTINCT_SALES)


def stream_monthly_sales(spark: SparkSession, source: str) -> DataFrame:
    """Incrementally aggregate streaming sales by month and return the result."""
    warehouse = replay(sales.monthly_sales(), open_source(spark, source))
    return warehouse.read_or_empty(sales.MONTHLY_SALES)


def stream_store_sliding_revenue(spark: SparkSession, source: str) -> DataFrame:
    """Aggregate revenue per store over four-week sliding windows and return the result."""
    warehouse = replay(sales.store_sliding_revenue(), open_source(spark, source))
    return warehouse.read_or_empty(sales.STORE_SLIDING_REVENUE)


def stream_new_customer_sales(spark: SparkSession, source: str) -> DataFrame:
    """Aggregate streaming sales for existing and new customers, by month and country."""
    table_source = open_source(spark, source)
    warehouse = replay(
        sales.new_customer_sales(table_source.read(DIM_CUSTOMERS)), table_source
    )
    return warehouse.read_or_empty(sales.CUSTOMER_MIX).withColumn(
        "revenue", to_report_amount("revenue")
    )
