"""Entry points that run star schema jobs against a source address."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.schemas import RAW_SALES
from tillhouse.sources.addresses import open_source, open_store, read_table
from tillhouse.star import entities, snowflake
from tillhouse.star.dimensions import date_dimension, dimension
from tillhouse.star.facts import facts
from tillhouse.star.job import summarize_star, write_star
from tillhouse.star.lines import flatten


def clean_keyed_sales(spark: SparkSession, source: str) -> DataFrame:
    """Return raw sales with cleaned text, the five hash keys and the date key."""
    return entities.add_dimension_keys(read_table(spark, source, RAW_SALES))


def build_dim_customers(spark: SparkSession, source: str) -> DataFrame:
    """Build the customer dimension from raw sales."""
    return dimension(read_table(spark, source, RAW_SALES), entities.CUSTOMER)


def build_dim_sellers(spark: SparkSession, source: str) -> DataFrame:
    """Build the seller dimension from raw sales."""
    return dimension(read_table(spark, source, RAW_SALES), entities.SELLER)


def build_dim_products(spark: SparkSession, source: str) -> DataFrame:
    """Build the product dimension from raw sales."""
    return dimension(read_table(spark, source, RAW_SALES), entities.PRODUCT)


def build_dim_stores(spark: SparkSession, source: str) -> DataFrame:
    """Build the store dimension from raw sales."""
    return dimension(read_table(spark, source, RAW_SALES), entities.STORE)


def build_dim_suppliers(spark: SparkSession, source: str) -> DataFrame:
    """Build the supplier dimension from raw sales."""
    return dimension(read_table(spark, source, RAW_SALES), entities.SUPPLIER)


def build_dim_dates(spark: SparkSession, source: str) -> DataFrame:
    """Build the date dimension from raw sales."""
    return date_dimension(read_table(spark, source, RAW_SALES))


def build_fact_sales(spark: SparkSession, source: str) -> DataFrame:
    """Build the fact table from raw sales, with sale keys starting at 1."""
    return facts(read_table(spark, source, RAW_SALES))


def build_star_schema(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write the seven star schema tables and return their row counts and key ranges."""
    store = open_store(spark, target)
    write_star(open_source(spark, source), store)
    return summarize_star(store)


def build_snowflake_places(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write the snowflake tables and return the city and country of each store and supplier."""
    store = open_store(spark, target)
    store.replace(snowflake.build_snowflake_tables(open_source(spark, source)))
    return snowflake.resolve_member_locations(store)


def flatten_star(spark: SparkSession, source: str) -> DataFrame:
    """Return every sale line with descriptive attributes from all six dimensions."""
    return flatten(open_source(spark, source))
