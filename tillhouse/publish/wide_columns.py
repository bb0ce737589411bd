"""Wide-column report exports, partitioned by a lookup key and clustered by rank."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.joins import union_all
from tillhouse.operators.ordered import row_number
from tillhouse.reports.job import REPORTS, Report
from tillhouse.schemas import BIGINT, INT, TEXT, Required, Table, columns, joined
from tillhouse.session import run_concurrently
from tillhouse.sources.store import Source, Tables

# Wide-column stores don't allow null partition keys.
NULL_PARTITION_KEY = "(none)"

LAYOUT_SCHEMA = columns(
    partition_key=Required(TEXT),
    clustering_value=Required(INT),
    row_key=Required(TEXT),
    position=Required(BIGINT),
)
WIDE_TABLES = {
    report: Table(
        f"wide_{report.name}",
        joined(LAYOUT_SCHEMA, report.table.schema),
        order=("partition_key", "position"),
    )
    for report in REPORTS
}


def wide_column_tables(reports: Mapping[Report, DataFrame]) -> Tables:
    """Build one table per report, adding the primary key and each row's position in its partition.

    Partitions are stored sequentially, and a large partition may span several files.
    """
    spark = next(iter(reports.values())).sparkSession
    wide_dfs = run_concurrently(
        spark, lambda report: _to_wide_column_layout(report, reports[report]), reports
    )
    return {WIDE_TABLES[report]: df for report, df in wide_dfs.items()}


def list_row_positions(source: Source) -> DataFrame:
    """List every published row's table, primary key and position within its partition."""
    return union_all(
        source.read(table).select(
            F.lit(report.name).alias("table_name"), *LAYOUT_SCHEMA.names
        )
        for report, table in WIDE_TABLES.items()
    )


def _to_wide_column_layout(report: Report, df: DataFrame) -> DataFrame:
    keyed = df.withColumns(
        {
            "partition_key": F.coalesce(
                F.col(report.group).cast("string"), F.lit(NULL_PARTITION_KEY)
            ),
            "clustering_value": F.col(report.rank or "month"),
            "row_key": report.row_id(),
        }
    )
    return row_number(
        keyed, "position", ["clustering_value", "row_key"], ["partition_key"]
    )
