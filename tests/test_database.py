"""Tests for JDBC reads and writes against a Derby database embedded in the Spark process."""

from __future__ import annotations

import re
from dataclasses import replace
from unittest.mock import Mock

import pytest
from pyspark.sql import DataFrameWriter

from tests.support import (
    assert_same_rows,
    make_fact_rows,
    create_df,
    largest_partition_share,
    create_session,
)
from tillhouse.errors import RowCountError
from tillhouse.plans.queries import transfer_database_tables
from tillhouse.schemas import DIM_DATES, DIM_PRODUCTS, FACT_SALES
from tillhouse.sources.addresses import read_table
from tillhouse.sources.database import Database
from tillhouse.sources.database_settings import DatabaseSettings, embedded_url


@pytest.fixture(scope="module")
def embedded(spark) -> DatabaseSettings:
    return DatabaseSettings.named(spark, "embedded", embedded_url(spark))


@pytest.fixture
def database(spark, embedded, request) -> Database:
    return Database(spark, replace(embedded, namespace=request.function.__name__))


@pytest.mark.parametrize(
    "table", [DIM_PRODUCTS, DIM_DATES], ids=lambda table: table.name
)
def test_replace_is_idempotent(spark, database, tiny_dir, table):
    df = read_table(spark, tiny_dir, table)
    for _ in range(2):
        assert database.replace({table: df}) == {table.name: df.count()}
    assert database.read(table).dtypes == df.dtypes
    assert_same_rows(database.read(table).collect(), df.collect())


def test_append_preserves_constraints_and_is_atomic(spark, database):
    def make_batch(*keys: int):
        return {
            FACT_SALES: create_df(
                spark, FACT_SALES, make_fact_rows(*({"sale_key": k} for k in keys))
            )
        }

    database.replace(make_batch(1))
    target_table = f"{database.settings.namespace}.fact_sales"
    database.execute(f'ALTER TABLE {target_table} ADD PRIMARY KEY ("sale_key")')
    assert database.append(make_batch(2, 3)) == {"fact_sales": 2}
    with pytest.raises(Exception, match="duplicate key"):
        database.append(make_batch(4, 5, 6, 1))
    assert sorted(row.sale_key for row in database.read(FACT_SALES).collect()) == [
        1,
        2,
        3,
    ]


def test_scan_balances_partitions_for_skewed_keys(spark, database):
    keys = [-(2**63), *range(8000), 10**12, 2**63 - 1]
    facts = create_df(
        spark, FACT_SALES, make_fact_rows(*({"sale_key": key} for key in keys))
    )
    database.replace({FACT_SALES: facts})
    scanned_df = database.scan(FACT_SALES)
    assert sorted(row.sale_key for row in scanned_df.collect()) == keys
    assert largest_partition_share(scanned_df) < 0.25


def test_row_count_mismatch_aborts_replace_for_all_tables(spark, database, monkeypatch):
    products = create_df(
        spark, DIM_PRODUCTS, [{"product_key": "a"}, {"product_key": "b"}]
    )
    database.replace({DIM_PRODUCTS: products})
    facts = create_df(spark, FACT_SALES, make_fact_rows({}, {}))
    original_write = database._write

    def write_duplicate_facts(name, table, df, mode):
        original_write(name, table, df.union(df) if table == FACT_SALES else df, mode)

    monkeypatch.setattr(database, "_write", write_duplicate_facts)
    with pytest.raises(RowCountError):
        database.replace({DIM_PRODUCTS: products.limit(1), FACT_SALES: facts})

    assert database.read(DIM_PRODUCTS).count() == 2
    list_tables_sql = f"""(
        SELECT tablename FROM sys.systables JOIN sys.sysschemas USING (schemaid)
        WHERE schemaname = '{database.settings.namespace.upper()}'
    ) t"""
    assert spark.read.jdbc(database.settings.url, list_tables_sql).collect() == [
        ("DIM_PRODUCTS",)
    ]


def test_transfer_uses_configured_database_and_table(spark, embedded, tiny_dir):
    settings = {
        "spark.tillhouse.database.url": embedded.url,
        "spark.tillhouse.database.table": "t",
    }
    result = transfer_database_tables(create_session(spark, settings), tiny_dir)
    assert_same_rows(spark.read.jdbc(embedded.url, "t").collect(), result.collect())


CLICKHOUSE = {
    "statements": [
        "CREATE DATABASE IF NOT EXISTS marts",
        "DROP TABLE marts.dim_products",
        "RENAME TABLE marts.dim_products_draft TO marts.dim_products",
    ],
    "create": "ENGINE = MergeTree ORDER BY (product_key) SETTINGS data_type_default_nullable = 1",
    "properties": {"fetchsize": "1000", "isolationLevel": "NONE"},
    "commits": 0,
}
POSTGRESQL = {
    "statements": [
        "CREATE SCHEMA IF NOT EXISTS marts",
        "DROP TABLE marts.dim_products",
        "ALTER TABLE marts.dim_products_draft RENAME TO dim_products",
    ],
    "create": "",
    "properties": {"fetchsize": "1000"},
    "commits": 2,
}


@pytest.mark.parametrize(
    ("url", "expected"),
    [
        # These are dummy URLs; no connection is opened.
        ("jdbc:ch:http://marts.example:8123/reports", CLICKHOUSE),
        ("jdbc:clickhouse://marts.example/reports", CLICKHOUSE),
        ("jdbc:postgresql://shop.example/sales", POSTGRESQL),
    ],
)
def test_replace_uses_dialect_specific_sql_and_options(
    spark, monkeypatch, url, expected
):
    database = Database(
        spark, replace(DatabaseSettings.named(spark, "x", url), namespace="marts")
    )
    connection, options = Mock(), Mock()
    monkeypatch.setattr(database, "_connect", lambda: connection)
    monkeypatch.setattr(database, "_ask", lambda query: [(1,)])
    monkeypatch.setattr(
        DataFrameWriter,
        "options",
        lambda writer, **kwargs: options(**kwargs) if kwargs else writer,
    )
    database.replace(
        {DIM_PRODUCTS: create_df(spark, DIM_PRODUCTS, [{"product_key": "a"}])}
    )

    def get_normalized_calls(method: Mock) -> list[str]:
        return [
            re.sub("[0-9a-f]{12}", "draft", repr(call.args))
            for call in method.call_args_list
        ]

    statements = [repr((statement,)) for statement in expected["statements"]]
    assert get_normalized_calls(connection.createStatement().execute) == statements
    assert connection.commit.call_count == expected["commits"]
    options.assert_called_with(
        batchsize=1000, numPartitions=8, createTableOptions=expected["create"]
    )
    assert get_normalized_calls(options.return_value.jdbc) == [
        repr((url, "marts.dim_products_draft", "overwrite", expected["properties"])),
        repr((url, "marts.dim_products", "ignore", expected["properties"])),
    ]


def test_replace_evaluates_input_once(spark, database):
    processed_rows = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            processed_rows.add(len(batch))
            yield batch

    products = create_df(
        spark, DIM_PRODUCTS, [{"product_key": "a"}, {"product_key": "b"}]
    )
    database.replace({DIM_PRODUCTS: products.mapInArrow(count_rows, products.schema)})
    assert processed_rows.value == 2


def test_settings_prefer_session_conf_and_fall_back_to_env_vars(spark, monkeypatch):
    # The URL and credentials are dummy values; no connection is opened.
    monkeypatch.setenv("TILLHOUSE_MARTS_URL", "jdbc:clickhouse://marts.example/reports")
    monkeypatch.setenv("TILLHOUSE_MARTS_USER", "overruled")
    monkeypatch.setenv("TILLHOUSE_MARTS_PASSWORD", "made-up")
    session = create_session(spark, {"spark.tillhouse.marts.user": "loader"})
    settings = DatabaseSettings.named(session, "marts")
    assert settings.options == {
        "user": "loader",
        "password": "made-up",
        "isolationLevel": "NONE",
    }
    assert "MergeTree" in settings.create_options
    assert "made-up" not in repr(settings)
