"""Storage protocols that jobs use to read and write tables."""

from __future__ import annotations

from collections.abc import Mapping
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

from tillhouse.schemas import Table

Tables = Mapping[Table, DataFrame]
RowCounts = dict[str, int]


class Source(Protocol):
    """Reads tables with their declared schemas."""

    spark: SparkSession

    def read(self, table: Table) -> DataFrame: ...


class Store(Source, Protocol):
    """A source that can also overwrite or append to tables, returning the row counts written."""

    def replace(self, tables: Tables) -> RowCounts: ...

    def append(self, tables: Tables) -> RowCounts: ...
