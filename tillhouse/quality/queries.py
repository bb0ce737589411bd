"""Entry points that run data quality checks on the tables at a source address."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.quality import keys, lines, star
from tillhouse.quality.gaps import find_sales_gaps
from tillhouse.quality.profile import profile_columns
from tillhouse.schemas import DIM_DATES, FACT_SALES, RAW_SALES
from tillhouse.sources.addresses import open_source, read_table, read_tables


def profile_raw_columns(spark: SparkSession, source: str) -> DataFrame:
    """Profile nulls, whitespace padding, distinct values and range for each raw sales column."""
    return profile_columns(read_table(spark, source, RAW_SALES))


def source_id_conflicts(spark: SparkSession, source: str) -> DataFrame:
    """Find source ids that map to more than one customer, seller or product."""
    return keys.find_source_id_conflicts(read_table(spark, source, RAW_SALES))


def dimension_attribute_conflicts(spark: SparkSession, source: str) -> DataFrame:
    """Find attributes with conflicting values for the same customer or product."""
    return keys.find_attribute_conflicts(read_table(spark, source, RAW_SALES))


def hash_key_collisions(spark: SparkSession, source: str) -> DataFrame:
    """Summarize hash key collisions between distinct members of each dimension."""
    return keys.find_key_collisions(read_table(spark, source, RAW_SALES))


def repeated_raw_rows(spark: SparkSession, source: str) -> DataFrame:
    """Find duplicate sale lines and the excess revenue they add."""
    return lines.find_duplicate_lines(read_table(spark, source, RAW_SALES))


def validate_sale_lines(spark: SparkSession, source: str) -> DataFrame:
    """Count raw sales rows with missing measures, returns, mismatched totals or invalid dates."""
    return lines.count_rule_failures(read_table(spark, source, RAW_SALES))


def check_star_integrity(spark: SparkSession, source: str) -> DataFrame:
    """Count orphaned foreign keys in the fact table and dimension members without sales."""
    return star.check_referential_integrity(open_source(spark, source))


def reconcile_report_totals(spark: SparkSession, source: str) -> DataFrame:
    """Reconcile the reports' group totals against the fact table."""
    return star.reconcile_totals(open_source(spark, source))


def store_sales_gaps(spark: SparkSession, source: str) -> DataFrame:
    """Find unusually long gaps in each store's sales, which suggest missing data loads."""
    return find_sales_gaps(*read_tables(spark, source, FACT_SALES, DIM_DATES))
