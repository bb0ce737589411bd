"""Merge a batch of raw sales into the star schema. Existing rows are never updated or rewritten."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from tillhouse.functions.dates import date_key
from tillhouse.operators.joins import prefilter_dimension, union_all
from tillhouse.schemas import DIMENSION_TABLES, FACT_SALES, STAR_TABLES, Table
from tillhouse.sources.scratch import releasing_scratch
from tillhouse.sources.warehouse import Batch, Warehouse
from tillhouse.star.entities import ENTITIES
from tillhouse.star.facts import facts
from tillhouse.star.job import build_star_tables


class MergeMetrics(NamedTuple):
    """Merge metrics for one table. ``keys_matched`` counts batch keys that already existed."""

    table_name: str
    rows_before: int
    rows_inserted: int
    keys_matched: int


@releasing_scratch()
def merge_star(
    raw_sales: DataFrame, warehouse: Warehouse, batch: Batch
) -> list[MergeMetrics]:
    """Insert new dimension members and append all fact rows in a single commit.

    Idempotent: replaying a committed batch changes nothing and returns its original metrics.
    """
    if not warehouse.contains(batch):
        line_count = raw_sales.count()
        tables = build_star_tables(raw_sales, _get_max_sale_key(warehouse), line_count)
        observations = {table: Observation() for table in DIMENSION_TABLES}
        new_members = {
            table: _find_new_members(
                tables[table], raw_sales, line_count, warehouse, table, observation
            )
            for table, observation in observations.items()
        }
        segments = warehouse.write({**tables, **new_members})
        metrics = [
            MergeMetrics(
                table.name,
                warehouse.row_count(table),
                segment.rows,
                observations[table].get["keys"] if table in observations else 0,
            )
            for table, segment in segments.items()
        ]
        warehouse.commit(append=segments, batch=batch, outcome=metrics)
    return [MergeMetrics(*values) for values in warehouse.outcome(batch)]


def summarize_merge(warehouse: Warehouse, metrics: list[MergeMetrics]) -> DataFrame:
    """Return the merge metrics, with each table's current row count as ``rows_after``."""
    tables_by_name = {table.name: table for table in STAR_TABLES}
    return union_all(
        warehouse.read(tables_by_name[name]).selectExpr(
            f"'{name}' AS table_name",
            f"{rows_before}L AS rows_before",
            f"{rows_inserted}L AS rows_inserted",
            "count(*) AS rows_after",
            f"{keys_matched}L AS keys_matched",
        )
        for name, rows_before, rows_inserted, keys_matched in metrics
    )


@releasing_scratch()
def append_facts(raw_sales: DataFrame, warehouse: Warehouse, batch: Batch) -> None:
    """Append a batch to the fact table only, skipping it if it is already committed."""
    if not warehouse.contains(batch):
        new_facts = facts(
            raw_sales, after=_get_max_sale_key(warehouse), lines=batch.rows
        )
        warehouse.update(append={FACT_SALES: new_facts}, batch=batch)


def _get_max_sale_key(warehouse: Warehouse) -> int:
    return warehouse.greatest_key(FACT_SALES) or 0


def _find_new_members(
    members: DataFrame,
    raw_sales: DataFrame,
    lines: int,
    warehouse: Warehouse,
    table: Table,
    observation: Observation,
) -> DataFrame:
    existing_keys = warehouse.read_or_empty(table).select(
        table.key, F.lit(True).alias("stored")
    )
    if raw_sales.is_cached:
        # Spark doesn't reuse a shuffle over cached input, so it would compute ``members`` twice.
        candidates = prefilter_dimension(
            existing_keys, _keys(raw_sales, table), lines, warehouse.row_count(table)
        )
    else:
        candidates = prefilter_dimension(existing_keys, members, lines)
    return (
        members.join(candidates, table.key, "left")
        .observe(observation, F.count("stored").alias("keys"))
        .filter(F.col("stored").isNull())
    )


def _keys(raw_sales: DataFrame, table: Table) -> DataFrame:
    entities = {entity.table: entity for entity in ENTITIES}
    key = entities[table].key_column() if table in entities else date_key("sale_date")
    return raw_sales.select(key.alias(table.key)).distinct()
