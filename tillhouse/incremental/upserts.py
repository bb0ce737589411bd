"""SCD Type 1 dimension upserts: the latest values overwrite existing ones."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.joins import join_dimension
from tillhouse.sources.scratch import stage_with_count
from tillhouse.sources.warehouse import Warehouse
from tillhouse.star.dimensions import get_latest_dimension_records
from tillhouse.star.entities import Entity


def upsert_dimension(
    raw_sales: DataFrame, warehouse: Warehouse, entity: Entity
) -> DataFrame:
    """Upsert the members found in ``raw_sales`` and return the merged dimension.

    The ``action`` column marks each row as ``inserted``, ``updated`` or ``unchanged``. The write
    is skipped if no rows changed, for example when a batch is replayed.
    """
    table, key = entity.table, entity.key
    existing = warehouse.read_or_empty(table)
    attributes = F.struct(*table.columns[1:])
    changes, change_count = stage_with_count(
        get_latest_dimension_records(raw_sales, entity)
        .join(existing.select(key, attributes.alias("stored")), key, "left")
        .filter(~attributes.eqNullSafe(F.col("stored")))
        .withColumn(
            "action", F.when(F.col("stored").isNull(), "inserted").otherwise("updated")
        )
        .drop("stored")
    )
    if change_count:
        unchanged = existing.join(changes, key, "left_anti")
        warehouse.replace({table: unchanged.unionByName(changes.drop("action"))})
    merged = join_dimension(warehouse.read_or_empty(table), changes, "action")
    return merged.fillna({"action": "unchanged"})
