"""JSON report exports: collections for a document store and one keyspace for a key-value store."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.joins import union_all
from tillhouse.reports.job import REPORTS, Report
from tillhouse.schemas import DOUBLE, INT, TEXT, Required, Table, columns
from tillhouse.sources.store import Source, Tables

JSON_OPTIONS = {"dateFormat": "yyyy-MM-dd", "ignoreNullFields": "true"}

COLLECTIONS = {
    report: Table(
        f"documents_{report.name}", columns(document=Required(TEXT)), file_format="text"
    )
    for report in REPORTS
}
KEY_VALUES = Table(
    "report_key_values",
    columns(
        record_key=Required(TEXT),
        record_value=Required(TEXT),
        report_rank=INT,
        revenue=Required(DOUBLE),
    ),
)


def collection_tables(reports: Mapping[Report, DataFrame]) -> Tables:
    """Build one JSON Lines collection per report, with the row key as ``_id``."""
    return {
        COLLECTIONS[report]: df.select(
            _to_json_document(report.row_id().alias("_id"), "*").alias("document")
        )
        for report, df in reports.items()
    }


def list_report_documents(source: Source) -> DataFrame:
    """List every published document with its parsed ID, field count and revenue."""
    return union_all(
        source.read(table)
        .select(
            "document",
            F.json_tuple("document", "_id", report.revenue).alias("id", "amount"),
        )
        .select(
            F.lit(report.name).alias("collection"),
            F.col("id").alias("doc_id"),
            "document",
            F.size(F.json_object_keys("document")).alias("filled_fields"),
            F.col("amount").cast("double").alias("revenue"),
        )
        for report, table in COLLECTIONS.items()
    )


def key_value_tables(reports: Mapping[Report, DataFrame]) -> Tables:
    """Build a key-value table of all report rows, keyed by ``<report>:<row>``.

    Rank and revenue are also stored as separate columns, as scores for the store's sorted indexes.
    """
    records = union_all(
        df.select(
            F.concat(F.lit(f"{report.name}:"), report.row_id()).alias("record_key"),
            _to_json_document("*").alias("record_value"),
            (F.col(report.rank) if report.rank else F.lit(None)).alias("report_rank"),
            F.col(report.revenue).alias("revenue"),
        )
        for report, df in reports.items()
    )
    return {KEY_VALUES: records}


def _to_json_document(*fields: Column | str) -> Column:
    return F.to_json(F.struct(*fields), JSON_OPTIONS)
