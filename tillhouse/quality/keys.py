"""Uniqueness and consistency checks for source ids and dimension hash keys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.measures import coalesce_zero, sum_measures
from tillhouse.operators.joins import labels, union_all
from tillhouse.star.entities import (
    CUSTOMER,
    ENTITIES,
    PRODUCT,
    SELLER,
    Entity,
    clean_sales,
)

ATTRIBUTES = [
    (entity.name, attribute) for entity in ENTITIES for attribute in entity.attributes
]


def find_source_id_conflicts(raw_sales: DataFrame) -> DataFrame:
    """Find source ids that map to multiple hash keys, with the most frequent key for each."""
    lines = clean_sales(raw_sales)
    members = union_all(
        _members(lines.filter(F.col(entity.source_id).isNotNull()), entity).select(
            "entity", F.col(entity.source_id).alias("source_id"), "key", "lines"
        )
        for entity in (CUSTOMER, SELLER, PRODUCT)
    )
    return (
        members.groupBy("entity", "source_id", "key")
        .agg(*sum_measures("lines"))
        .groupBy("entity", "source_id")
        .agg(
            F.count(F.lit(1)).alias("key_count"),
            F.sum("lines").alias("line_count"),
            F.min_by("key", F.struct(-F.col("lines"), "key")).alias("main_key"),
            F.max("lines").alias("main_key_lines"),
        )
        .filter(F.col("key_count") > 1)
    )


def find_key_collisions(raw_sales: DataFrame) -> DataFrame:
    """Summarize hash key collisions per entity, caused by values that contain the separator."""
    lines = clean_sales(raw_sales)
    key_counts = (
        union_all(
            _members(lines, entity).select("entity", "key", "lines")
            for entity in ENTITIES
        )
        .groupBy("entity", "key")
        .agg(F.count(F.lit(1)).alias("members"), *sum_measures("lines"))
    )
    is_collision = F.col("members") > 1
    all_entities = labels(
        raw_sales.sparkSession, "entity", [entity.name for entity in ENTITIES]
    )
    return (
        union_all([key_counts, all_entities])
        .groupBy("entity")
        .agg(
            coalesce_zero(F.sum("members")).alias("member_count"),
            F.count("key").alias("key_count"),
            F.count_if(is_collision).alias("colliding_keys"),
            coalesce_zero(F.sum(F.when(is_collision, F.col("lines")))).alias(
                "affected_lines"
            ),
            F.min(F.when(is_collision, F.col("key"))).alias("first_colliding_key"),
        )
    )


def find_attribute_conflicts(raw_sales: DataFrame) -> DataFrame:
    """Find attributes with conflicting values for a dimension member, counting null as a value.

    Attributes are unpivoted and shuffled by value, which spreads a skewed key across tasks. To
    reduce shuffle size, the key is encoded as a binary digest rather than a hex string, and the
    entity and attribute as their index in ``ATTRIBUTES``. Only the conflicts are decoded.
    """
    lines = clean_sales(raw_sales)
    attribute_values = union_all(
        _unpivot_attributes(lines, entity) for entity in ENTITIES if entity.attributes
    )
    conflicts = (
        attribute_values.groupBy("digest", "place", "value")
        .agg(F.count(F.lit(1)).alias("lines"))
        .groupBy("digest", "place")
        .agg(
            F.count(F.lit(1)).alias("value_count"),
            F.sum("lines").alias("line_count"),
            coalesce_zero(F.sum(F.when(F.col("value").isNull(), F.col("lines")))).alias(
                "null_lines"
            ),
        )
        .filter(F.col("value_count") > 1)
    )
    attribute_index = F.col("place").cast("int")
    return conflicts.select(
        F.lit([entity for entity, _ in ATTRIBUTES])[attribute_index].alias("entity"),
        F.lower(F.hex("digest")).alias("member_key"),
        F.lit([attribute for _, attribute in ATTRIBUTES])[attribute_index].alias(
            "attribute"
        ),
        "value_count",
        "line_count",
        "null_lines",
    )


def _members(lines: DataFrame, entity: Entity) -> DataFrame:
    """Count cleaned lines per natural key, computing the hash key only after aggregation."""
    return (
        lines.groupBy(*entity.identity)
        .agg(F.count(F.lit(1)).alias("lines"))
        .withColumns({"entity": F.lit(entity.name), "key": entity.key_column()})
    )


def _unpivot_attributes(lines: DataFrame, entity: Entity) -> DataFrame:
    names_by_index = {
        str(ATTRIBUTES.index((entity.name, name))): name for name in entity.attributes
    }
    string_columns = (
        F.col(name).cast("string").alias(index)
        for index, name in names_by_index.items()
    )
    keyed = lines.select(F.unhex(entity.key_column()).alias("digest"), *string_columns)
    return keyed.unpivot("digest", list(names_by_index), "place", "value")
