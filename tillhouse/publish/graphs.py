"""Node and relationship tables for exporting reports and sales to a graph store."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.measures import (
    to_report_amount,
    coalesce_zero,
    aggregate_sales,
)
from tillhouse.operators.hot_keys import salted_join
from tillhouse.operators.joins import union_all
from tillhouse.reports.job import REPORTS, Report
from tillhouse.schemas import (
    BIGINT,
    DOUBLE,
    FACT_SALES,
    TEXT,
    Required,
    Table,
    columns,
    joined,
)
from tillhouse.sources.store import Source, Tables
from tillhouse.star.entities import CUSTOMER, PRODUCT, STORE

_NODE_SCHEMA = columns(node_id=Required(TEXT))

REPORT_NODES = {
    report: Table(f"nodes_{report.name}", joined(_NODE_SCHEMA, report.table.schema))
    for report in REPORTS
}
GROUP_NODES = Table(
    "nodes_groups", columns(group_node=Required(TEXT), links=Required(BIGINT))
)
GROUP_LINKS = Table(
    "links_to_groups", joined(_NODE_SCHEMA, columns(group_node=Required(TEXT)))
)

MEMBER_NODES = {
    entity: Table(f"nodes_{entity.name}s", joined(_NODE_SCHEMA, entity.table.schema))
    for entity in (CUSTOMER, PRODUCT, STORE)
}
RELATIONSHIP_ENDPOINTS = {"BOUGHT": (CUSTOMER, PRODUCT), "SOLD_AT": (PRODUCT, STORE)}
RELATIONSHIPS = Table(
    "sales_relationships",
    columns(
        relationship=Required(TEXT),
        source_node=Required(TEXT),
        target_node=Required(TEXT),
        line_count=Required(BIGINT),
        quantity=Required(BIGINT),
        revenue=Required(DOUBLE),
    ),
)


def report_graph_tables(reports: Mapping[Report, DataFrame]) -> Tables:
    """Build nodes for report rows, categories, countries and years, and the links between them."""
    nodes = {
        report: df.withColumn("node_id", _node(report.name, report.row_id()))
        for report, df in reports.items()
    }
    links = union_all(
        df.select("node_id", _group_node(report)) for report, df in nodes.items()
    ).filter(F.col("group_node").isNotNull())
    return {
        **{REPORT_NODES[report]: df for report, df in nodes.items()},
        GROUP_LINKS: links,
        GROUP_NODES: links.groupBy("group_node").agg(F.count(F.lit(1)).alias("links")),
    }


def list_report_nodes(source: Source) -> DataFrame:
    """List every published report node with its revenue, group node and that group's link count."""
    nodes = union_all(
        source.read(table).select(
            "node_id",
            F.lit(report.name).alias("label"),
            _group_node(report),
            F.col(report.revenue).alias("revenue"),
        )
        for report, table in REPORT_NODES.items()
    )
    return salted_join(nodes, source.read(GROUP_NODES), spread_by="node_id").select(
        "node_id",
        "label",
        "group_node",
        coalesce_zero("links").alias("group_links"),
        "revenue",
    )


def build_sales_graph_tables(star: Source) -> Tables:
    """Build customer, product and store nodes, with one relationship per pair sharing a sales line.

    Fact keys missing from a dimension become nodes with null attributes, which prevents dangling
    relationships.
    """
    facts = star.read(FACT_SALES)
    nodes = {
        table: facts.select(entity.key)
        .distinct()
        .join(star.read(entity.table), entity.key, "full")
        .withColumn("node_id", _node(entity.name, entity.key))
        for entity, table in MEMBER_NODES.items()
    }
    relationships = union_all(
        aggregate_sales(facts, source.key, target.key).select(
            F.lit(relationship).alias("relationship"),
            _node(source.name, source.key).alias("source_node"),
            _node(target.name, target.key).alias("target_node"),
            F.col("lines").alias("line_count"),
            coalesce_zero("quantity").alias("quantity"),
            to_report_amount("revenue").alias("revenue"),
        )
        for relationship, (source, target) in RELATIONSHIP_ENDPOINTS.items()
    )
    return {**nodes, RELATIONSHIPS: relationships}


def _node(label: str, key: Column | str) -> Column:
    return F.concat(F.lit(f"{label}:"), key)


def _group_node(report: Report) -> Column:
    return _node(report.group_kind, F.col(report.group).cast("string")).alias(
        "group_node"
    )
