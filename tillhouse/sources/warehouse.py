"""A directory of Parquet tables with atomic multi-table commits.

Spark writes each table to a new, unreferenced directory. A small versioned manifest then lists the
directories that make up each table::

    <root>/<table>/<id>/part-*.parquet
    <root>/_manifests/0000000007.json

A job that fails before writing its manifest leaves existing tables unchanged. The manifest also
records committed batches, which makes merges and streaming writes idempotent. Committed files are
never deleted; ``superseded`` lists the directories that an operator may expire.

Concurrent readers are supported, but only one job should write at a time. A writer that conflicts
with a concurrent commit fails without changing any table.
"""

from __future__ import annotations

import copy
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StructType

from tillhouse.errors import ConcurrentModificationError, MissingTableError
from tillhouse.schemas import Table
from tillhouse.session import session_settings, run_concurrently
from tillhouse.sources.files import Folder
from tillhouse.sources.store import RowCounts, Source, Tables

MANIFEST_DIR = "_manifests"
# Lets a task write both partitions of a draft concurrently, instead of sorting its rows first.
CONCURRENT_WRITERS_CONF = {"spark.sql.maxConcurrentOutputFileWriters": "3"}


@dataclass(frozen=True)
class Batch:
    """Identifies a batch. Batches of one feed share a name and have increasing sequence numbers.

    ``rows`` is the batch's row count, if already known.
    """

    name: str
    sequence: int = 0
    rows: int | None = field(default=None, compare=False)


@dataclass(frozen=True)
class Segment:
    """A data directory written for one table. Its path is relative to the warehouse root."""

    folder: str
    rows: int
    greatest_key: int | None = None


class Warehouse:
    """A snapshot of the tables under ``root`` at open time, plus this instance's own commits."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = root.rstrip("/")
        self._manifests = Folder(spark, f"{self.root}/{MANIFEST_DIR}")
        manifest_names = [name for name in self._manifests.names() if name[0].isdigit()]
        empty_manifest = {"version": 0, "tables": {}, "batches": {}}
        self._manifest = (
            self._manifests.read_json(manifest_names[-1])
            if manifest_names
            else empty_manifest
        )

    def reload(self) -> None:
        """Refresh the snapshot to the latest version, including commits from other jobs."""
        while self._manifests.has(next_name := _manifest_name(self.version + 1)):
            self._manifest = self._manifests.read_json(next_name)

    @property
    def version(self) -> int:
        """The number of commits so far."""
        return self._manifest["version"]

    def tables(self) -> list[Table]:
        """Return all table definitions, as declared by the jobs that created them."""
        return [
            Table(
                name,
                StructType.fromDDL(entry["ddl"]),
                tuple(entry["order"]),
                entry["format"],
            )
            for name, entry in self._manifest["tables"].items()
        ]

    def has(self, table: Table) -> bool:
        return table.name in self._manifest["tables"]

    def row_count(self, table: Table) -> int:
        return self._manifest["tables"][table.name]["rows"] if self.has(table) else 0

    def folders(self, table: Table) -> list[str]:
        """List the table's current data directories, oldest first, for direct file access."""
        if not self.has(table):
            raise MissingTableError(f"{self.root} has no table {table.name}")
        return [
            f"{self.root}/{name}"
            for name in self._manifest["tables"][table.name]["folders"]
        ]

    def read(self, table: Table) -> DataFrame:
        return self.spark.read.load(
            self.folders(table), table.file_format, table.schema
        )

    def greatest_key(self, table: Table) -> int | None:
        """Return the maximum integer key, from the manifest if recorded, or None if empty."""
        if not self.row_count(table):
            return None
        max_key = self._manifest["tables"][table.name].get("greatest_key")
        return (
            self.read(table).agg(F.max(table.key)).first()[0]
            if max_key is None
            else max_key
        )

    def read_or_empty(self, table: Table) -> DataFrame:
        """Read the table, or return an empty DataFrame if it does not exist yet."""
        if self.has(table):
            return self.read(table)
        null_exprs = (f"NULL AS `{name}`" for name in table.columns)
        return table.shape(self.spark.range(1).selectExpr(*null_exprs)).limit(0)

    def contains(self, batch: Batch) -> bool:
        last_committed = self._manifest["batches"].get(batch.name)
        return (
            last_committed is not None and last_committed["sequence"] >= batch.sequence
        )

    def outcome(self, batch: Batch) -> Any:
        """Return the outcome recorded by the latest commit for this batch name."""
        return self._manifest["batches"][batch.name]["outcome"]

    def replace(self, tables: Tables) -> RowCounts:
        return self.update(replace=tables)

    def append(self, tables: Tables) -> RowCounts:
        return self.update(append=tables)

    def copy_from(self, source: Source, *tables: Table) -> RowCounts:
        """Copy the given tables from ``source``, skipping any that already exist."""
        missing = {table: source.read(table) for table in tables if not self.has(table)}
        return self.replace(missing) if missing else {}

    def update(
        self,
        *,
        replace: Tables | None = None,
        append: Tables | None = None,
        batch: Batch | None = None,
    ) -> RowCounts:
        """Replace some tables and append to others in one commit."""
        replace, append = replace or {}, append or {}
        segments = self.write({**replace, **append})
        self.commit(
            replace={table: segments[table] for table in replace},
            append={table: segments[table] for table in append},
            batch=batch,
        )
        return {table.name: segment.rows for table, segment in segments.items()}

    def write(self, tables: Tables) -> dict[Table, Segment]:
        """Write each table to a new segment, which is invisible to readers until ``commit``."""
        return run_concurrently(
            self.spark, lambda table: self._write(table, tables[table]), tables
        )

    @contextmanager
    def draft(
        self, table: Table, df: DataFrame, keep: Column
    ) -> Iterator[tuple[Segment, DataFrame]]:
        """Write ``df`` once for auditing, before optionally committing the rows matching ``keep``.

        Yields the segment of matching rows, which exists on disk only if any match, and a DataFrame
        of all rows with a ``kept`` flag of 1 or 0. An uncommitted draft is deleted on exit.
        """
        relative_path = f"{table.name}/{uuid.uuid4().hex}"
        observation = Observation()
        folder = Folder(self.spark, f"{self.root}/{relative_path}")
        flagged_df = df.select(*table.columns, keep.cast("int").alias("kept"))
        observed_df = flagged_df.observe(
            observation, F.count_if(F.col("kept") == 1).alias("rows")
        )
        with session_settings(self.spark, CONCURRENT_WRITERS_CONF):
            observed_df.write.save(folder.uri, table.file_format, partitionBy="kept")
        segment = Segment(f"{relative_path}/kept=1", observation.get["rows"])
        try:
            yield segment, self.spark.read.load(
                folder.uri, table.file_format, flagged_df.schema
            )
        finally:
            self.reload()
            if not self.has(table) or folder.child("kept=1") not in self.folders(table):
                folder.remove()

    def commit(
        self,
        *,
        replace: Mapping[Table, Segment] | None = None,
        append: Mapping[Table, Segment] | None = None,
        batch: Batch | None = None,
        outcome: Any = None,
    ) -> None:
        """Atomically publish written segments and record ``batch`` as committed."""
        replace, append = replace or {}, append or {}
        manifest = copy.deepcopy(self._manifest)
        manifest["version"] += 1
        manifest["tables"].update(
            {table.name: _empty_entry(table) for table in replace}
        )
        for table, segment in {**replace, **append}.items():
            entry = manifest["tables"].setdefault(table.name, _empty_entry(table))
            if segment.rows or not entry["folders"]:
                entry["folders"].append(segment.folder)
                entry["rows"] += segment.rows
            if "greatest_key" in entry:
                max_keys = {entry["greatest_key"], segment.greatest_key} - {None}
                entry["greatest_key"] = max(max_keys, default=None)
        if batch is not None:
            manifest["batches"][batch.name] = {
                "sequence": batch.sequence,
                "outcome": outcome,
            }
        try:
            self._manifests.create_json(_manifest_name(manifest["version"]), manifest)
        except FileExistsError as error:
            raise ConcurrentModificationError(
                f"{self.root} changed; start the job again"
            ) from error
        self._manifest = manifest

    def superseded(self) -> list[str]:
        """List directories left by overwrites and failed writes. Call only with no active writer."""
        tables = self._manifest["tables"]
        referenced = {
            path.split("/")[1] for entry in tables.values() for path in entry["folders"]
        }
        return [
            f"{self.root}/{name}/{folder}"
            for name in tables
            for folder in Folder(self.spark, f"{self.root}/{name}").names()
            if folder not in referenced
        ]

    def _write(self, table: Table, df: DataFrame) -> Segment:
        df = table.enforce(df)
        if table.order:
            df = df.orderBy(*table.order)
        relative_path = f"{table.name}/{uuid.uuid4().hex}"
        observation = Observation()
        metrics = [F.count(F.lit(1)).alias("rows")]
        if isinstance(table.schema[table.key].dataType, IntegralType):
            metrics.append(F.max(table.key).alias("greatest_key"))
        observed_df = df.observe(observation, *metrics)
        observed_df.write.format(table.file_format).save(f"{self.root}/{relative_path}")
        return Segment(relative_path, **observation.get)


def _manifest_name(version: int) -> str:
    return f"{version:010d}.json"


def _empty_entry(table: Table) -> dict[str, Any]:
    metadata = {"ddl": table.ddl, "order": table.order, "format": table.file_format}
    return {**metadata, "folders": [], "rows": 0, "greatest_key": None}
