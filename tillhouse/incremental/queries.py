"""Incremental merge jobs over a source with an existing star schema and a new raw sales extract.

The source is read-only. Each job works on a copy in ``target``, created on its first run. Batches
are identified by content fingerprint, so the same extract is never merged twice, regardless of
location, and new data at a reused location is never skipped. Pass an explicit ``batch`` ID to
avoid the fingerprint scan or to merge identical rows again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.incremental import totals
from tillhouse.incremental.batches import compute_fingerprint, get_fingerprint_row_count
from tillhouse.incremental.history import build_price_history
from tillhouse.incremental.repair import backfill_dimension_members
from tillhouse.incremental.star import append_facts, summarize_merge, merge_star
from tillhouse.incremental.upserts import upsert_dimension
from tillhouse.schemas import (
    DIM_DATES,
    DIMENSION_TABLES,
    FACT_SALES,
    RAW_SALES,
    STAR_TABLES,
)
from tillhouse.sources.addresses import open_source, open_warehouse, read_table
from tillhouse.sources.store import Source
from tillhouse.sources.warehouse import Batch
from tillhouse.star.entities import CUSTOMER, PRODUCT, Entity


def merge_star_increment(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    batch: str | None = None,
) -> DataFrame:
    """Merge the extract into the star schema, replay the batch, and report growth per table."""
    reader = open_source(spark, source)
    warehouse = open_warehouse(spark, target)
    extract_batch = _create_batch("star", reader, batch)
    warehouse.copy_from(reader, *STAR_TABLES)
    merge_star(reader.read(RAW_SALES), warehouse, extract_batch)
    warehouse.reload()
    return summarize_merge(
        warehouse, merge_star(reader.read(RAW_SALES), warehouse, extract_batch)
    )


def append_fact_sales(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    batch: str | None = None,
) -> DataFrame:
    """Append the extract to the fact table with new sale keys, and return the full table."""
    reader = open_source(spark, source)
    warehouse = open_warehouse(spark, target)
    warehouse.copy_from(reader, FACT_SALES)
    append_facts(
        reader.read(RAW_SALES), warehouse, _create_batch("facts", reader, batch)
    )
    return warehouse.read(FACT_SALES)


def upsert_dim_customers(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Upsert the extract into the customer dimension, and return it with each row's action."""
    return _upsert(spark, source, target, CUSTOMER)


def upsert_dim_products(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Upsert the extract into the product dimension, and return it with each row's action."""
    return _upsert(spark, source, target, PRODUCT)


def merge_time_report(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    batch: str | None = None,
) -> DataFrame:
    """Merge the extract into the star schema's monthly totals, and return the monthly report."""
    reader = open_source(spark, source)
    warehouse = open_warehouse(spark, target)
    extract_batch = _create_batch("months", reader, batch)
    totals.initialize_month_totals(
        reader.read(FACT_SALES), reader.read(DIM_DATES), warehouse
    )
    totals.merge_month_totals(reader.read(RAW_SALES), warehouse, extract_batch)
    return totals.build_monthly_report(warehouse)


def merge_product_ranking(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    batch: str | None = None,
) -> DataFrame:
    """Merge the extract into the star schema's product totals, and return the rank changes."""
    reader = open_source(spark, source)
    warehouse = open_warehouse(spark, target)
    extract_batch = _create_batch("products", reader, batch)
    totals.initialize_product_totals(reader.read(FACT_SALES), warehouse)
    totals.merge_product_totals(reader.read(RAW_SALES), warehouse, extract_batch)
    return totals.get_rank_changes(warehouse)


def restore_missing_members(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Backfill missing dimension rows from the extract, and list every orphaned key found."""
    reader = open_source(spark, source)
    warehouse = open_warehouse(spark, target)
    warehouse.copy_from(reader, *DIMENSION_TABLES)
    return backfill_dimension_members(
        reader.read(FACT_SALES), reader.read(RAW_SALES), warehouse
    )


def product_price_history(spark: SparkSession, source: str) -> DataFrame:
    """Return the price validity periods for each product in the extract."""
    return build_price_history(read_table(spark, source, RAW_SALES))


def _create_batch(target_name: str, reader: Source, batch_id: str | None) -> Batch:
    if batch_id:
        return Batch(f"{target_name} from {batch_id}")
    fingerprint = compute_fingerprint(reader.read(RAW_SALES))
    return Batch(
        f"{target_name} from {fingerprint}", rows=get_fingerprint_row_count(fingerprint)
    )


def _upsert(
    spark: SparkSession, source: str, target: str | None, entity: Entity
) -> DataFrame:
    reader = open_source(spark, source)
    warehouse = open_warehouse(spark, target)
    warehouse.copy_from(reader, entity.table)
    return upsert_dimension(reader.read(RAW_SALES), warehouse, entity)
