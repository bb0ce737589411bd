"""Helpers for building small test tables and comparing results with reference SQL."""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping, Sequence
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path
from typing import Any

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DecimalType

from tillhouse.schemas import CSV_RECORDS, RAW_SALES, STAR_TABLES, Table

Values = Mapping[str, Any]

INPUT_TABLES = (RAW_SALES, CSV_RECORDS, *STAR_TABLES)
HEADER = ",".join(RAW_SALES.columns)
SQL_TYPE_NAMES = {"varchar": "string", "integer": "int"}

# Disable automatic broadcast joins and partition coalescing so small tables behave like large ones.
# The time zone is far from UTC because results must not depend on it.
CLUSTER_LIKE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "5",
    "spark.sql.session.timeZone": "Pacific/Kiritimati",
}


def create_session(spark: SparkSession, conf: Mapping[str, str]) -> SparkSession:
    """Create an isolated session with the given config in the same Spark application."""
    session = spark.newSession()
    for key, value in conf.items():
        session.conf.set(key, value)
    return session


def create_arrow_table(table: Table, rows: Iterable[Values]) -> pa.Table:
    """Build an Arrow table from dicts. Missing columns are null; decimals accept strings or ints."""
    decimal_columns = {
        column.name
        for column in table.schema
        if isinstance(column.dataType, DecimalType)
    }
    typed_rows = [
        {
            name: (
                Decimal(value)
                if name in decimal_columns and value is not None
                else value
            )
            for name, value in row.items()
        }
        for row in rows
    ]
    return pa.Table.from_pylist(typed_rows, schema=to_arrow_schema(table.schema))


def create_df(spark: SparkSession, table: Table, rows: Iterable[Values]) -> DataFrame:
    return spark.createDataFrame(create_arrow_table(table, rows), table.schema)


def write_extract(folder: Path, **rows: Iterable[Values]) -> str:
    """Write all input tables to ``folder`` as Parquet; omitted tables are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for table in INPUT_TABLES:
        arrow_table = create_arrow_table(table, rows.get(table.name, []))
        pq.write_table(arrow_table, folder / f"{table.name}.parquet")
    return str(folder)


def make_fact_rows(*lines: Values) -> list[Values]:
    """Build fact rows with sequential sale keys and defaults for omitted non-date dimension keys."""
    dimensions = ("customer", "seller", "product", "store", "supplier")
    default_keys = {f"{dimension}_key": dimension for dimension in dimensions}
    return [
        {"sale_key": sale_key, **default_keys, **line}
        for sale_key, line in enumerate(lines, 1)
    ]


def day_key(day: date) -> int:
    return day.year * 10_000 + day.month * 100 + day.day


def make_date_rows(days: Iterable[date]) -> list[Values]:
    return [
        {
            "date_key": day_key(day),
            "date": day,
            "year": day.year,
            "quarter": (day.month + 2) // 3,
            "month": day.month,
            "day": day.day,
            "weekday": ("Mon", "Tue", "Wed", "Thu", "Fri", "Sat", "Sun")[day.weekday()],
        }
        for day in sorted(set(days))
    ]


def make_csv_line(**fields: str) -> str:
    """Build a 50-field CSV record. Values are not escaped, and omitted fields are empty."""
    return ",".join(fields.get(name, "") for name in RAW_SALES.columns)


def make_csv_records(
    folder: str,
    file_name: str,
    *records: str,
    arrived_at: datetime = datetime(2025, 8, 1, 23, 30),
) -> list[Values]:
    """Build the ``CSV_RECORDS`` rows for one file; the first record is its header."""
    file_metadata = {"folder": folder, "file_name": file_name, "arrived_at": arrived_at}
    return [
        {**file_metadata, "record_no": i, "record_text": text}
        for i, text in enumerate(records)
    ]


def index_by_key(rows: DataFrame, key: str, *columns: str) -> dict[Any, Any]:
    """Map each key to one column's value or a tuple of several. ``key`` must be unique."""
    collected = rows.select(key, *columns).collect()
    assert len({row[0] for row in collected}) == len(collected)
    return {row[0]: row[1] if len(columns) == 1 else row[1:] for row in collected}


def largest_partition_share(rows: DataFrame) -> float:
    """Return the fraction of rows in the largest partition."""
    sizes = [size for _, size in rows.groupBy(F.spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


def sql_rows(data_dir: str, sql: str) -> list[tuple]:
    return run_sql(data_dir, sql)[1]


def run_sql(data_dir: str, sql: str) -> tuple[list[tuple[str, str]], list[tuple]]:
    """Run ``sql`` in DuckDB and return its Spark-style dtypes and result rows."""
    with duckdb.connect() as connection:
        for table in INPUT_TABLES:
            path = f"{data_dir}/{table.name}.parquet"
            connection.execute(f"CREATE VIEW {table.name} AS SELECT * FROM '{path}'")
        result = connection.sql(sql)
        duckdb_types = (str(dtype).lower() for dtype in result.types)
        spark_types = (SQL_TYPE_NAMES.get(dtype, dtype) for dtype in duckdb_types)
        return list(zip(result.columns, spark_types)), result.fetchall()


def assert_matches_sql(result_df: DataFrame, data_dir: str, sql: str) -> None:
    expected_dtypes, expected_rows = run_sql(data_dir, sql)
    assert result_df.dtypes == expected_dtypes, (result_df.dtypes, expected_dtypes)
    assert_same_rows(result_df.collect(), expected_rows)


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert that the rows are equal as multisets, with a small tolerance for floats."""
    actual = sorted(actual, key=_sort_key)
    expected = sorted(expected, key=_sort_key)
    for got, wanted in zip(actual, expected):
        assert len(got) == len(wanted) and all(map(_values_match, got, wanted)), (
            tuple(got),
            tuple(wanted),
        )
    assert len(actual) == len(expected), (len(actual), len(expected))


def _values_match(got: Any, wanted: Any) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-11, abs_tol=1e-11)
    return got == wanted


def _sort_key(row: Sequence) -> tuple:
    non_float_reprs = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_reprs, [value for value in row if isinstance(value, float)]
