"""Read and write relational database tables over parallel JDBC connections.

Spark tasks commit independently, and a task lost after its commit is retried, so writes go to
staging tables first. These are published only once all their row counts are verified, in a single
transaction if the database supports it. A failed write leaves the target tables unchanged.
"""

from __future__ import annotations

import logging
import uuid
from collections.abc import Callable
from contextlib import suppress
from typing import Any

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import IntegralType, StringType

from tillhouse.errors import RowCountError
from tillhouse.schemas import Table
from tillhouse.sources import key_ranges
from tillhouse.sources.database_settings import DatabaseSettings
from tillhouse.sources.scratch import releasing_scratch, stage, stage_with_count
from tillhouse.sources.store import RowCounts, Tables

log = logging.getLogger(__name__)

BATCH_ROWS = 1000
MAX_WRITE_ATTEMPTS = 3


class Database:
    """JDBC access to the tables of a database, or of one of its namespaces."""

    def __init__(self, spark: SparkSession, settings: DatabaseSettings) -> None:
        self.spark = spark
        self.settings = settings
        self._options = {"fetchsize": str(BATCH_ROWS), **settings.options}

    def read(self, table: Table) -> DataFrame:
        """Return a staged copy of the table, so repeated passes scan the database only once."""
        return stage(self.scan(table))

    def scan(self, table: Table) -> DataFrame:
        """Read the table, partitioned into roughly equal-sized ranges of its first column."""
        name = self._name_of(table)
        num_partitions = self.settings.connections
        key = self._quoted_columns(name)[table.key]
        key_type = table.schema[table.key].dataType
        predicates = None
        if isinstance(key_type, IntegralType):
            predicates = key_ranges.numeric_partition_predicates(
                self._ask, name, key, num_partitions
            )
        elif isinstance(key_type, StringType):
            predicates = key_ranges.hash_partition_predicates(key, num_partitions)
        return table.shape(self._select(name, predicates))

    def replace(self, tables: Tables) -> RowCounts:
        """Create the given tables, replacing any existing ones with the same names."""

        def build_swap_sql(table: Table, staging_table: str) -> list[str]:
            name = self._name_of(table)
            # Not every database supports DROP TABLE IF EXISTS, so ensure the table exists first.
            self._write(name, table, tables[table].limit(0), mode="ignore")
            rename_sql = self.settings.rename_table.format(
                draft=staging_table, name=table.name, full_name=name
            )
            return [f"DROP TABLE {name}", rename_sql]

        if self.settings.namespace and self.settings.create_namespace:
            self.execute(
                self.settings.create_namespace.format(namespace=self.settings.namespace)
            )
        return self._publish(tables, build_swap_sql)

    def append(self, tables: Tables) -> RowCounts:
        """Append rows to existing tables, preserving their types, indexes and constraints."""

        def build_insert_sql(table: Table, staging_table: str) -> list[str]:
            name = self._name_of(table)
            target_cols = self._column_list(name, table)
            source_cols = self._column_list(staging_table, table)
            insert_sql = f"INSERT INTO {name} ({target_cols}) SELECT {source_cols} FROM {staging_table}"
            return [insert_sql, f"DROP TABLE {staging_table}"]

        return self._publish(tables, build_insert_sql)

    def execute(self, *statements: str) -> None:
        """Execute SQL statements, atomically if the database supports transactions."""
        atomic = self._options.get("isolationLevel") != "NONE"
        connection = self._connect()
        try:
            connection.setAutoCommit(not atomic)
            for statement in statements:
                connection.createStatement().execute(statement)
            if atomic:
                connection.commit()
        except Py4JJavaError:
            if atomic:
                connection.rollback()
            raise
        finally:
            connection.close()

    def _publish(
        self, tables: Tables, build_sql: Callable[[Table, str], list[str]]
    ) -> RowCounts:
        staging_tables = []
        statements = []
        row_counts = {}
        try:
            for table, df in tables.items():
                staging_tables.append(f"{self._name_of(table)}_{uuid.uuid4().hex[:12]}")
                row_counts[table.name] = self._fill(staging_tables[-1], table, df)
                statements += build_sql(table, staging_tables[-1])
            self.execute(*statements)
        except Exception:
            for staging_table in staging_tables:
                with suppress(Py4JJavaError):
                    self.execute(f"DROP TABLE {staging_table}")
            raise
        return row_counts

    @releasing_scratch()
    def _fill(self, staging_table: str, table: Table, df: DataFrame) -> int:
        # Materialize first so the plan runs once, on all cores rather than one per connection.
        df, expected_count = stage_with_count(table.shape(df))
        for _ in range(MAX_WRITE_ATTEMPTS):
            self._write(staging_table, table, df, mode="overwrite")
            [(actual_count,)] = self._ask(f"SELECT COUNT(*) AS n FROM {staging_table}")
            if actual_count == expected_count:
                log.info("wrote %d rows for %s", actual_count, self._name_of(table))
                return actual_count
            log.warning(
                "%s holds %d rows instead of %d",
                staging_table,
                actual_count,
                expected_count,
            )
        raise RowCountError(
            f"{staging_table} is still wrong after {MAX_WRITE_ATTEMPTS} attempts"
        )

    def _write(self, name: str, table: Table, df: DataFrame, mode: str) -> None:
        sort_key = ", ".join(table.order or [table.key])
        table.enforce(df).write.options(
            batchsize=BATCH_ROWS,
            numPartitions=self.settings.connections,
            createTableOptions=self.settings.create_options.replace(
                "{order}", sort_key
            ),
        ).jdbc(self.settings.url, name, mode, self._options)

    def _select(self, relation: str, predicates: list[str] | None = None) -> DataFrame:
        url = self.settings.url
        return self.spark.read.jdbc(
            url, relation, predicates=predicates, properties=self._options
        )

    def _ask(self, query: str) -> list[tuple[int, ...]]:
        """Run an aggregate query and collect its small result as tuples of integers."""
        return [tuple(map(int, row)) for row in self._select(f"({query}) q").collect()]

    def _connect(self) -> Any:
        jvm = self.spark._jvm
        if "driver" in self._options:
            # Register the driver so Java's DriverManager can find one loaded through ``--jars``.
            jdbc = jvm.org.apache.spark.sql.execution.datasources.jdbc
            jdbc.DriverRegistry.register(self._options["driver"])
        credentials = jvm.java.util.Properties()
        for option in ("user", "password"):
            if option in self._options:
                credentials.setProperty(option, self._options[option])
        return jvm.java.sql.DriverManager.getConnection(self.settings.url, credentials)

    def _quoted_columns(self, name: str) -> dict[str, str]:
        """Map a database table's lowercased column names to their quoted SQL identifiers."""
        dialect = self.spark._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(
            self.settings.url
        )
        columns = self._select(name).columns
        return {column.lower(): dialect.quoteIdentifier(column) for column in columns}

    def _column_list(self, name: str, table: Table) -> str:
        quoted = self._quoted_columns(name)
        return ", ".join(quoted[column] for column in table.columns)

    def _name_of(self, table: Table) -> str:
        return (
            f"{self.settings.namespace}.{table.name}"
            if self.settings.namespace
            else table.name
        )
