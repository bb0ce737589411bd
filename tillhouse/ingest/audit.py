"""File-level and folder-level data quality audits of a delivery."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.ingest.records import in_csv_file, is_data_record, validate_records
from tillhouse.operators.groups import with_group_aggregates
from tillhouse.schemas import RAW_SALES
from tillhouse.sources.scratch import stage

HEADER = ",".join(RAW_SALES.columns)
BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"

NO_FILES = "no_files"
REJECTED = "rejected"
LOADABLE = "loadable"


def audit_files(records: DataFrame) -> DataFrame:
    """Return the header check, record counts and folder load status for each file.

    Metrics are null for non-CSV files. A header mismatch is reported but does not cause a
    rejection, because fields are read by position.
    """
    is_valid_header = (F.col("record_no") == 0) & F.col("record_text").isin(
        HEADER, BYTE_ORDER_MARK + HEADER
    )
    metrics = {
        "header_ok": F.bool_or(is_valid_header),
        "data_records": F.count_if(is_data_record()),
        "invalid_records": F.count_if(_is_invalid()),
        "first_invalid_record": F.min(F.when(_is_invalid(), F.col("record_no"))),
    }
    file_stats = stage(
        validate_records(records)
        .groupBy("folder", "file_name")
        .agg(
            in_csv_file().alias("is_csv"),
            *(
                F.when(in_csv_file(), metric).alias(name)
                for name, metric in metrics.items()
            ),
        )
    )
    with_folder_totals = with_group_aggregates(
        file_stats,
        ["folder"],
        "file_name",
        csv_files=(F.sum, F.col("is_csv").cast("int")),
        all_invalid=(F.sum, "invalid_records"),
    )
    status = _status("csv_files", "all_invalid")
    return with_folder_totals.select(*file_stats.columns, status.alias("folder_status"))


def summarize_folders(validated: DataFrame, is_valid: Column) -> DataFrame:
    """Return each folder's status and its counts of CSV files, data records and invalid records."""
    return (
        validated.groupBy("folder")
        .agg(
            F.count_distinct(F.when(in_csv_file(), F.col("file_name"))).alias(
                "csv_files"
            ),
            F.count_if(is_data_record()).alias("data_records"),
            F.count_if(is_data_record() & ~is_valid).alias("invalid_records"),
        )
        .withColumn("status", _status("csv_files", "invalid_records"))
    )


def _is_invalid() -> Column:
    return is_data_record() & F.col("reason").isNotNull()


def _status(file_count_col: str, invalid_count_col: str) -> Column:
    return (
        F.when(F.col(file_count_col) == 0, NO_FILES)
        .when(F.col(invalid_count_col) > 0, REJECTED)
        .otherwise(LOADABLE)
    )
