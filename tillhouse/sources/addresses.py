"""Resolve addresses to sources and stores, so that jobs work with any storage backend.

``db:<name>`` refers to the database configured under that name. Any other address is a folder on a
file system that Spark can access: a warehouse if a job has written to it, otherwise an extract.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.errors import ConfigurationError
from tillhouse.operators.sizes import repartition_small_scan
from tillhouse.schemas import CSV_RECORDS, Table
from tillhouse.sources.csv_files import read_csv_records
from tillhouse.sources.database import Database
from tillhouse.sources.database_settings import DatabaseSettings
from tillhouse.sources.extract import Extract
from tillhouse.sources.scratch import new_scratch_path
from tillhouse.sources.store import Source, Store
from tillhouse.sources.warehouse import Warehouse

DATABASE_PREFIX = "db:"


def open_source(spark: SparkSession, address: str) -> Source:
    """Open a database, warehouse or extract for reading."""
    if address.startswith(DATABASE_PREFIX):
        return _open_database(spark, address)
    warehouse = Warehouse(spark, address)
    return warehouse if warehouse.version else Extract(spark, address)


def open_store(spark: SparkSession, address: str | None) -> Store:
    """Open a database or warehouse for writing."""
    if address and address.startswith(DATABASE_PREFIX):
        return _open_database(spark, address)
    return open_warehouse(spark, address)


def open_warehouse(spark: SparkSession, address: str | None) -> Warehouse:
    """Open the warehouse in a folder, defaulting to a temporary one deleted on application exit."""
    if address and address.startswith(DATABASE_PREFIX):
        raise ConfigurationError(
            f"this job writes to a folder, and {address} is a database"
        )
    return Warehouse(spark, address or new_scratch_path(spark, "warehouse"))


def read_table(spark: SparkSession, address: str, table: Table) -> DataFrame:
    return open_source(spark, address).read(table)


def read_tables(spark: SparkSession, address: str, *tables: Table) -> list[DataFrame]:
    """Read several tables in the given order; warehouse tables all come from the same version."""
    source = open_source(spark, address)
    return [source.read(table) for table in tables]


def read_records(spark: SparkSession, folder: str) -> DataFrame:
    """Read a folder's ``csv_records`` table if it exists, falling back to its CSV files."""
    extract = Extract(spark, folder)
    if extract.has(CSV_RECORDS):
        return repartition_small_scan(extract.read(CSV_RECORDS))
    return read_csv_records(spark, folder)


def _open_database(spark: SparkSession, address: str) -> Database:
    return Database(
        spark, DatabaseSettings.named(spark, address.removeprefix(DATABASE_PREFIX))
    )
