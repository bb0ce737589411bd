"""Load jobs that read a folder of CSV files or a Parquet table of raw CSV records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.ingest.audit import audit_files
from tillhouse.ingest.job import (
    LOADED_SALES,
    QUARANTINE,
    load_folders,
    load_valid_records,
)
from tillhouse.ingest.records import parse_records_lenient
from tillhouse.ingest.resends import find_resent_files
from tillhouse.sources.addresses import open_store, read_records


def load_csv_folders(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Load only fully valid folders and return the resulting wide table."""
    store = open_store(spark, target)
    load_folders(read_records(spark, source), store, require_rows=False)
    return store.read(LOADED_SALES).drop("file_name", "record_no")


def audit_csv_files(spark: SparkSession, source: str) -> DataFrame:
    """Return the header check, record counts and folder load status for each file."""
    return audit_files(read_records(spark, source))


def quarantine_csv_records(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Load valid records, quarantine invalid ones and return the quarantine table."""
    store = open_store(spark, target)
    load_valid_records(read_records(spark, source), store)
    return store.read(QUARANTINE)


def load_csv_lenient(spark: SparkSession, source: str) -> DataFrame:
    """Clean and cast the records, setting unparseable numbers and dates to null."""
    return parse_records_lenient(read_records(spark, source))


def resent_csv_files(spark: SparkSession, source: str) -> DataFrame:
    """Find files that mostly duplicate earlier records, each with its main original file."""
    return find_resent_files(read_records(spark, source))
