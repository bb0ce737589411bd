"""Entry points for publishing the tables at a source address. Each overwrites its prior output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.publish import documents, graphs, wide_columns
from tillhouse.reports.job import build_reports
from tillhouse.sources.addresses import open_source, open_warehouse


def publish_report_documents(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write the six reports as collections of JSON documents, and list the documents."""
    warehouse = open_warehouse(spark, target)
    warehouse.replace(
        documents.collection_tables(build_reports(open_source(spark, source)))
    )
    return documents.list_report_documents(warehouse)


def publish_report_key_values(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write the six reports as a single key-value table with unique keys, and return it."""
    warehouse = open_warehouse(spark, target)
    warehouse.replace(
        documents.key_value_tables(build_reports(open_source(spark, source)))
    )
    return warehouse.read(documents.KEY_VALUES)


def publish_report_wide_columns(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write the six reports as wide-column tables, and list each row's partition and position."""
    warehouse = open_warehouse(spark, target)
    warehouse.replace(
        wide_columns.wide_column_tables(build_reports(open_source(spark, source)))
    )
    return wide_columns.list_row_positions(warehouse)


def publish_report_entities(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write the six reports as nodes linked to categories, countries and years, and list them."""
    warehouse = open_warehouse(spark, target)
    warehouse.replace(
        graphs.report_graph_tables(build_reports(open_source(spark, source)))
    )
    return graphs.list_report_nodes(warehouse)


def publish_sales_graph(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write customers, products, stores and their sales as a graph; return the relationships."""
    warehouse = open_warehouse(spark, target)
    warehouse.replace(graphs.build_sales_graph_tables(open_source(spark, source)))
    return warehouse.read(graphs.RELATIONSHIPS)
