"""Streaming jobs for CSV records: continuous ingestion and routing of late-arriving sales."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, TimestampType

from tillhouse.functions.measures import to_report_amount, coalesce_zero
from tillhouse.ingest.job import LOADED_SALES, QUARANTINE, split_valid_and_quarantined
from tillhouse.ingest.records import validate_data_records
from tillhouse.operators.joins import union_all
from tillhouse.schemas import (
    AMOUNT_SUM,
    BIGINT,
    CSV_RECORDS,
    DATE,
    INT,
    TEXT,
    Table,
    columns,
    joined,
)
from tillhouse.sources.csv_files import read_csv_paths
from tillhouse.sources.scratch import cached
from tillhouse.sources.warehouse import Batch, Warehouse
from tillhouse.streaming.runner import StreamJob
from tillhouse.streaming.tables import merge_aggregates

TIMELY_DAILY_SALES = Table(
    "timely_daily_sales",
    columns(sale_date=DATE, lines=BIGINT, revenue=AMOUNT_SUM, delay_days=INT),
)
LATE_SALE_CORRECTIONS = Table(
    "late_sale_corrections", joined(LOADED_SALES.schema, columns(delay_days=INT))
)
ARRIVING_FILES = Table(
    "arriving_files",
    columns(
        path=TEXT, modificationTime=TimestampType(), length=BIGINT, content=BinaryType()
    ),
    file_format="binaryFile",
)


def with_csv_source(job: StreamJob) -> StreamJob:
    """Adapt a job in this module to read raw CSV files instead of Parquet files of records.

    The stream carries only each micro-batch's file paths, so large files remain splittable.
    """

    def commit_batch(files_df: DataFrame, warehouse: Warehouse, batch: Batch) -> None:
        paths = [row.path for row in files_df.collect()]
        if paths:
            job.commit(read_csv_paths(warehouse.spark, paths), warehouse, batch)

    return StreamJob(
        f"{job.name}_from_files", ARRIVING_FILES, commit_batch, uses=["path"]
    )


def csv_ingest() -> StreamJob:
    """Create a job that appends valid records to the sales table and quarantines invalid ones."""

    def commit_batch(records_df: DataFrame, warehouse: Warehouse, batch: Batch) -> None:
        with cached(validate_data_records(records_df)) as validated_df:
            warehouse.update(
                append=split_valid_and_quarantined(validated_df), batch=batch
            )

    return StreamJob("csv_ingest", CSV_RECORDS, commit_batch)


def ingested_files(warehouse: Warehouse) -> DataFrame:
    """Summarize each file: loaded and rejected counts, and loaded revenue and latest sale date."""
    return (
        union_all(
            warehouse.read_or_empty(table) for table in (LOADED_SALES, QUARANTINE)
        )
        .groupBy("folder", "file_name")
        .agg(
            F.count_if(F.col("reason").isNull()).alias("loaded_rows"),
            F.count("reason").alias("rejected_rows"),
            to_report_amount(F.sum("sale_total_price")).alias("revenue"),
            F.max("sale_date").alias("last_sale_date"),
        )
    )


def late_sale_routing(closing_days: int = 30) -> StreamJob:
    """Create a job that adds on-time sales to daily totals and late ones to a corrections table.

    A sale is late if its file arrived more than ``closing_days`` after the sale date. A watermark
    would make lateness depend on other records in the batch, and one sale dated decades ahead would
    close every daily window.
    """

    def commit_batch(records_df: DataFrame, warehouse: Warehouse, batch: Batch) -> None:
        delay_days = F.datediff(F.col("arrived_at").cast("date"), "sale_date")
        is_late = F.col("delay_days") > closing_days
        with cached(
            validate_data_records(records_df).withColumn("delay_days", delay_days)
        ) as validated_df:
            sales_df = validated_df.filter("reason IS NULL AND sale_date IS NOT NULL")
            on_time_df = sales_df.filter(~is_late).selectExpr(
                "sale_date", "1 AS lines", "sale_total_price AS revenue", "delay_days"
            )
            daily_totals_df = merge_aggregates(
                warehouse.read_or_empty(TIMELY_DAILY_SALES),
                on_time_df,
                ["sale_date"],
                maxima=["delay_days"],
            )
            warehouse.update(
                replace={TIMELY_DAILY_SALES: daily_totals_df},
                append={LATE_SALE_CORRECTIONS: sales_df.filter(is_late)},
                batch=batch,
            )

    return StreamJob("late_sale_routing", CSV_RECORDS, commit_batch)


def daily_timeliness(warehouse: Warehouse) -> DataFrame:
    """Return on-time and late line counts and revenue, and the maximum delay, per sale date."""
    return (
        union_all(
            warehouse.read_or_empty(table)
            for table in (TIMELY_DAILY_SALES, LATE_SALE_CORRECTIONS)
        )
        .groupBy("sale_date")
        .agg(
            coalesce_zero(F.sum("lines")).alias("timely_lines"),
            to_report_amount(F.sum("revenue")).alias("timely_revenue"),
            F.count("record_no").alias("late_lines"),
            to_report_amount(F.sum("sale_total_price")).alias("late_revenue"),
            F.max("delay_days").alias("max_delay_days"),
        )
    )
