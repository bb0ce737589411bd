"""A read-only folder that stores each table as ``<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.errors import MissingTableError
from tillhouse.schemas import Table
from tillhouse.sources.files import Folder


class Extract:
    """Tables exported by another system, with one Parquet file or folder per table."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self._folder = Folder(spark, folder)

    def has(self, table: Table) -> bool:
        return self._folder.has(_parquet_name(table))

    def read(self, table: Table) -> DataFrame:
        if not self.has(table):
            raise MissingTableError(f"{self._folder.uri} has no table {table.name}")
        return self.spark.read.schema(table.schema).parquet(
            self._folder.child(_parquet_name(table))
        )


def _parquet_name(table: Table) -> str:
    return f"{table.name}.parquet"
