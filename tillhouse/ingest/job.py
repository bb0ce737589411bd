"""CSV load jobs: all-or-nothing per folder, or per record with invalid records quarantined."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.errors import InvalidDeliveryError, NoSalesError
from tillhouse.functions.measures import coalesce_zero
from tillhouse.ingest.audit import LOADABLE, summarize_folders
from tillhouse.ingest.records import (
    is_data_record,
    validate_records,
    validate_data_records,
)
from tillhouse.operators.hot_keys import salted_join
from tillhouse.schemas import BIGINT, RAW_SALES, TEXT, Table, columns, joined
from tillhouse.sources.scratch import releasing_scratch, new_scratch_path, stage
from tillhouse.sources.store import RowCounts, Store, Tables
from tillhouse.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

_LINEAGE_SCHEMA = columns(folder=TEXT, file_name=TEXT, record_no=BIGINT)

# The wide table plus lineage columns that identify each row's source record.
LOADED_SALES = Table(RAW_SALES.name, joined(_LINEAGE_SCHEMA, RAW_SALES.schema))
QUARANTINE = Table(
    "csv_quarantine",
    joined(_LINEAGE_SCHEMA, columns(record_text=TEXT, reason=TEXT, column_name=TEXT)),
)
LOAD_LOG = Table(
    "csv_load_log",
    columns(
        folder=TEXT,
        status=TEXT,
        csv_files=BIGINT,
        data_records=BIGINT,
        invalid_records=BIGINT,
    ),
)


@releasing_scratch()
def load_folders(
    records: DataFrame,
    target: Store,
    *,
    require_rows: bool = True,
    strict: bool = False,
) -> RowCounts:
    """Overwrite the wide table with the folders in which every data record is valid.

    Also writes a load log with one row per folder, including failed ones. ``require_rows`` raises
    on an empty load and ``strict`` raises on any failed folder. On error, the existing table is
    left unchanged. If no folder fails, a warehouse target is written only once.
    """
    in_place = isinstance(target, Warehouse)
    staging = (
        target
        if in_place
        else Warehouse(target.spark, new_scratch_path(target.spark, "load"))
    )
    is_valid_sale = is_data_record() & F.col("reason").isNull()
    with staging.draft(LOADED_SALES, validate_records(records), keep=is_valid_sale) as (
        segment,
        validated,
    ):
        folder_stats = stage(summarize_folders(validated, is_valid=F.col("kept") == 1))
        failed_count, file_count, row_count = _check_outcomes(
            folder_stats, require_rows, strict
        )
        if in_place and row_count and not failed_count:
            segments = {
                LOADED_SALES: segment,
                **staging.write({LOAD_LOG: folder_stats}),
            }
            staging.commit(replace=segments)
            rows_written = {table.name: seg.rows for table, seg in segments.items()}
        else:
            failed_folders = folder_stats.filter(F.col("status") != LOADABLE).select(
                "folder"
            )
            valid_records = validated.filter(F.col("kept") == 1)
            sales = salted_join(
                valid_records, failed_folders, spread_by="record_no", how="left_anti"
            )
            rows_written = target.replace({LOADED_SALES: sales, LOAD_LOG: folder_stats})
    log.info("loaded %d rows from %d CSV files", row_count, file_count)
    if failed_count:
        log.warning(
            "%d folders failed to load; see table %s", failed_count, LOAD_LOG.name
        )
    return rows_written


def split_valid_and_quarantined(validated: DataFrame) -> Tables:
    """Route valid records to the wide table and invalid ones, with their reason, to quarantine."""
    is_invalid = F.col("reason").isNotNull()
    return {
        LOADED_SALES: validated.filter(~is_invalid),
        QUARANTINE: validated.filter(is_invalid),
    }


@releasing_scratch()
def load_valid_records(records: DataFrame, target: Store) -> RowCounts:
    """Overwrite the wide table with valid data records and the quarantine with invalid ones."""
    rows_written = target.replace(
        split_valid_and_quarantined(stage(validate_data_records(records)))
    )
    log.info(
        "loaded %d records and set %d aside",
        rows_written[LOADED_SALES.name],
        rows_written[QUARANTINE.name],
    )
    return rows_written


def _check_outcomes(
    folder_stats: DataFrame, require_rows: bool, strict: bool
) -> tuple[int, int, int]:
    """Count failed folders, loadable files and loadable rows, raising if the load must abort."""
    is_loadable = F.col("status") == LOADABLE
    failed_count, file_count, row_count, first_failed = folder_stats.agg(
        F.count_if(~is_loadable),
        coalesce_zero(F.sum(F.when(is_loadable, F.col("csv_files")))),
        coalesce_zero(F.sum(F.when(is_loadable, F.col("data_records")))),
        F.min(F.when(~is_loadable, F.col("folder"))),
    ).first()
    if strict and failed_count:
        raise InvalidDeliveryError(
            f"{failed_count} folders failed, the first being {first_failed}"
        )
    if require_rows and not row_count:
        raise NoSalesError(f"no sale lines to load; {failed_count} folders failed")
    return failed_count, file_count, row_count
