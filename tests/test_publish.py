"""Tests that published tables contain the full report data in each target store's format."""

from __future__ import annotations

import json
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.support import index_by_key
from tillhouse.publish import documents, graphs, wide_columns
from tillhouse.reports.job import build_reports
from tillhouse.sources.extract import Extract
from tillhouse.sources.scratch import stage


@pytest.fixture(scope="module")
def reports(cluster_like, awkward_dir):
    report_dfs = build_reports(Extract(cluster_like, awkward_dir))
    return {report: stage(df) for report, df in report_dfs.items()}


@pytest.fixture(scope="module")
def report_rows(reports):
    """Return a (report, row ID, non-null values) tuple for every report row."""
    return [
        (report, str(row[0]), serialize_non_null(row.asDict()))
        for report, df in reports.items()
        for row in df.collect()
    ]


def serialize_non_null(values: dict) -> dict:
    return {
        name: value.isoformat() if isinstance(value, date) else value
        for name, value in values.items()
        if value is not None
    }


def test_documents_round_trip_to_report_rows(reports, report_rows, warehouse):
    warehouse.replace(documents.collection_tables(reports))
    document_rows = documents.list_report_documents(warehouse).collect()
    assert len(document_rows) == len(report_rows)
    assert {row[:2]: (json.loads(row.document), *row[3:]) for row in document_rows} == {
        (report.name, row_id): (
            {"_id": row_id, **values},
            len(values) + 1,
            values[report.revenue],
        )
        for report, row_id, values in report_rows
    }


def test_key_values_round_trip_to_report_rows(reports, report_rows, warehouse):
    warehouse.replace(documents.key_value_tables(reports))
    stored = index_by_key(
        warehouse.read(documents.KEY_VALUES), *documents.KEY_VALUES.columns
    )
    assert {
        key: (json.loads(value), *rest) for key, (value, *rest) in stored.items()
    } == {
        f"{report.name}:{row_id}": (
            values,
            values.get(report.rank),
            values[report.revenue],
        )
        for report, row_id, values in report_rows
    }


def test_wide_column_files_are_sorted_by_partition_key_and_position(reports, warehouse):
    warehouse.replace(wide_columns.wide_column_tables(reports))
    for report, table in wide_columns.WIDE_TABLES.items():
        files = sorted(Path(*warehouse.folders(table)).glob("*.parquet"))
        stored = [row for file in files for row in pq.read_table(file).to_pylist()]
        sort_keys = [(row["partition_key"], row["position"]) for row in stored]
        assert sort_keys == sorted(sort_keys)
        actual_rows = {
            tuple(row[name] for name in report.table.columns) for row in stored
        }
        assert actual_rows == set(reports[report].collect())


def test_report_nodes_link_to_unique_group_nodes(reports, report_rows, warehouse):
    warehouse.replace(graphs.report_graph_tables(reports))
    links = index_by_key(warehouse.read(graphs.GROUP_LINKS), "node_id", "group_node")
    assert links == {
        f"{report.name}:{row_id}": f"{report.group_kind}:{values[report.group]}"
        for report, row_id, values in report_rows
        if report.group in values
    }
    assert index_by_key(warehouse.read(graphs.GROUP_NODES), "group_node").keys() == set(
        links.values()
    )


def test_sales_graph_has_no_dangling_relationships(spark, awkward_dir, warehouse):
    star = Extract(spark, awkward_dir)
    warehouse.replace(graphs.build_sales_graph_tables(star))
    endpoints = {
        node
        for row in warehouse.read(graphs.RELATIONSHIPS).collect()
        for node in row[1:3]
    }
    for entity, table in graphs.MEMBER_NODES.items():
        members = {
            f"{entity.name}:{row[0]}" for row in star.read(entity.table).collect()
        }
        referenced = {node for node in endpoints if node.startswith(f"{entity.name}:")}
        assert referenced - members
        assert (
            index_by_key(warehouse.read(table), "node_id").keys()
            == members | referenced
        )
