"""Tests that warehouse commits are atomic and tables keep their declared schema and sort order."""

from __future__ import annotations

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException

from tests.support import create_session
from tillhouse.errors import (
    ConcurrentModificationError,
    MissingTableError,
    ConfigurationError,
)
from tillhouse.schemas import BIGINT, TEXT, Required, Table, columns
from tillhouse.sources import scratch
from tillhouse.sources.addresses import open_source, open_store, open_warehouse
from tillhouse.sources.extract import Extract
from tillhouse.sources.warehouse import Batch, Warehouse

TILLS = Table("tills", columns(id=Required(BIGINT), label=TEXT), order=("id",))
SHELVES = Table("shelves", TILLS.schema)


@pytest.fixture
def rows(spark):
    return lambda *ids: spark.createDataFrame(
        [("x", key) for key in ids], "label string, id int"
    )


def ids(warehouse: Warehouse, table: Table) -> list[int]:
    reopened = Warehouse(warehouse.spark, warehouse.root)
    return sorted(row.id for row in reopened.read(table).collect())


def test_replace_and_append(warehouse, rows):
    assert warehouse.replace({TILLS: rows(1, 2), SHELVES: rows()}) == {
        "tills": 2,
        "shelves": 0,
    }
    warehouse.update(replace={TILLS: rows(3)}, append={SHELVES: rows(4)})
    warehouse.append({SHELVES: rows(5, 6)})
    warehouse.append({SHELVES: rows()})
    assert (ids(warehouse, TILLS), ids(warehouse, SHELVES)) == ([3], [4, 5, 6])
    assert warehouse.row_count(SHELVES) == 3
    assert (warehouse.greatest_key(TILLS), warehouse.greatest_key(SHELVES)) == (3, 6)


def test_failed_table_write_leaves_all_tables_unchanged(warehouse, rows):
    warehouse.replace({TILLS: rows(1), SHELVES: rows(2)})
    with pytest.raises(PySparkException, match="id must not be null"):
        warehouse.replace({TILLS: rows(3), SHELVES: rows(None)})
    assert (ids(warehouse, TILLS), ids(warehouse, SHELVES)) == ([1], [2])


def test_reader_keeps_snapshot_and_stale_write_is_rejected(warehouse, rows):
    warehouse.replace({TILLS: rows(1)})
    snapshot = Warehouse(warehouse.spark, warehouse.root)
    warehouse.replace({TILLS: rows(2)})
    assert snapshot.read(TILLS).first().id == 1
    assert warehouse.superseded() == snapshot.folders(TILLS)
    with pytest.raises(ConcurrentModificationError):
        snapshot.replace({TILLS: rows(3)})
    assert ids(warehouse, TILLS) == [2]


def test_missing_table_raises_on_read_but_not_on_read_or_empty(warehouse):
    with pytest.raises(MissingTableError, match="tills"):
        warehouse.read(TILLS)
    assert warehouse.read_or_empty(TILLS).collect() == []


def test_committed_batches_persist_after_reopening(warehouse, rows):
    warehouse.update(append={TILLS: rows(1)}, batch=Batch("feed", 4))
    reopened = Warehouse(warehouse.spark, warehouse.root)
    batches = [Batch("feed", 3), Batch("feed", 4), Batch("feed", 5), Batch("other", 0)]
    assert [reopened.contains(batch) for batch in batches] == [True, True, False, False]


def test_files_match_declared_columns_nullability_and_sort_order(
    cluster_like, tmp_path
):
    warehouse = Warehouse(cluster_like, str(tmp_path / "new" / "place"))
    unsorted_df = cluster_like.range(101).selectExpr(
        "nullif(id, 5) AS label", "id * 37 % 101 AS id"
    )
    warehouse.replace({TILLS: unsorted_df})

    files = sorted(Path(*warehouse.folders(TILLS)).glob("*.parquet"))
    assert len(files) > 1
    assert [key for file in files for key in pq.read_table(file)["id"].to_pylist()] == [
        *range(101)
    ]
    fields = [
        (field.name, str(field.type), field.nullable)
        for field in pq.read_schema(files[0])
    ]
    assert fields == [("id", "int64", False), ("label", "string", True)]
    [table] = Warehouse(cluster_like, warehouse.root).tables()
    assert (table.name, table.schema, table.order) == (
        TILLS.name,
        TILLS.schema,
        TILLS.order,
    )


def test_address_resolves_to_matching_source_type(spark, warehouse, rows):
    assert isinstance(open_source(spark, warehouse.root), Extract)
    warehouse.replace({TILLS: rows(1)})
    assert isinstance(open_source(spark, warehouse.root), Warehouse)
    with pytest.raises(ConfigurationError, match="spark.tillhouse.nowhere.url"):
        open_store(spark, "db:nowhere")
    with pytest.raises(ConfigurationError):
        open_warehouse(spark, "db:nowhere")


def test_stage_writes_to_configured_checkpoint_dir(spark):
    [file] = scratch.stage(spark.range(1, numPartitions=1)).inputFiles()
    assert spark.conf.get("spark.checkpoint.dir") in file


def test_stage_requires_checkpoint_dir_on_cluster(spark, monkeypatch):
    unconfigured_session = create_session(
        spark,
        {
            "spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false",
            "spark.checkpoint.dir": "",
        },
    )
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(ConfigurationError, match="spark.checkpoint.dir"):
        scratch.stage(unconfigured_session.range(1))
