"""Tests for job idempotency, resuming after a failure and task retries."""

from __future__ import annotations

from datetime import date

import pytest
from pyspark import TaskContext
from pyspark.sql import DataFrame

from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    index_by_key,
    make_fact_rows,
    create_df,
    write_extract,
)
from tillhouse.catalog import discover_queries
from tillhouse.definitions import load_sql_definitions
from tillhouse.errors import NoSalesError
from tillhouse.incremental.star import append_facts
from tillhouse.plans.queries import resume_warehouse_refresh
from tillhouse.plans.refresh import Refresh, open_journal
from tillhouse.plans.transfer import transfer
from tillhouse.reports.job import REPORTS
from tillhouse.schemas import (
    DIM_SELLERS,
    FACT_SALES,
    RAW_SALES,
    REPORT_CUSTOMER_SALES,
    STAR_TABLES,
)
from tillhouse.session import run_concurrently
from tillhouse.sources.addresses import read_records
from tillhouse.sources.extract import Extract
from tillhouse.sources.warehouse import Batch, Warehouse

MERGES = (
    "merge_star_increment",
    "append_fact_sales",
    "upsert_dim_customers",
    "upsert_dim_products",
    "merge_time_report",
    "merge_product_ranking",
    "restore_missing_members",
)
REBUILDS = (
    "refresh_warehouse",
    "quarantine_csv_records",
    "build_snowflake_places",
    "publish_report_key_values",
    "publish_sales_graph",
)


class DiskFullWarehouse(Warehouse):
    def commit(self, **changes):
        raise OSError("no space left")


class TaskRetryWarehouse(Warehouse):
    """Warehouse where every task feeding a write fails once, after emitting all its rows."""

    def write(self, tables):
        def fail_once(batches):
            yield from batches
            if TaskContext.get().attemptNumber() == 0:
                raise OSError("executor lost")

        def inject_failure(df: DataFrame) -> DataFrame:
            return df.mapInArrow(fail_once, df.schema)

        return super().write(
            {table: inject_failure(df) for table, df in tables.items()}
        )


def collect_warehouse_rows(warehouse: Warehouse) -> list[tuple]:
    warehouse.reload()
    rows = run_concurrently(
        warehouse.spark, lambda t: warehouse.read(t).collect(), warehouse.tables()
    )
    return [(table.name, *row) for table in rows for row in rows[table]]


@pytest.mark.parametrize("name", MERGES + REBUILDS)
def test_rerun_is_idempotent(spark, tiny_dir, warehouse, name):
    job = discover_queries()[name]
    job(spark, tiny_dir, warehouse.root)
    first_run_rows = collect_warehouse_rows(warehouse)
    version = warehouse.version
    job(spark, tiny_dir, warehouse.root)
    assert first_run_rows
    assert_same_rows(collect_warehouse_rows(warehouse), first_run_rows)
    assert (warehouse.version == version) == (name in MERGES)


@pytest.mark.parametrize(
    ("name", "table_name", "quantity"),
    [
        ("merge_star_increment", "fact_sales", "sale_quantity"),
        ("append_fact_sales", "fact_sales", "sale_quantity"),
        ("merge_time_report", "month_totals", "quantity"),
        ("merge_product_ranking", "product_totals", "quantity"),
    ],
)
def test_batches_are_deduplicated_by_content_not_path(
    spark, tmp_path, warehouse, name, table_name, quantity
):
    def merge_and_sum_quantity(folder: str, *quantities: int) -> int:
        rows = [
            {"sale_date": date(2025, 1, 2), "sale_quantity": qty} for qty in quantities
        ]
        source = write_extract(tmp_path / folder, raw_sales=rows)
        discover_queries()[name](spark, source, warehouse.root)
        warehouse.reload()
        [table] = (table for table in warehouse.tables() if table.name == table_name)
        return sum(row[quantity] for row in warehouse.read(table).collect())

    assert merge_and_sum_quantity("inbox", 1, 1, 2) == 4
    assert merge_and_sum_quantity("inbox", 1, 2, 2) == 9
    assert merge_and_sum_quantity("archive", 2, 1, 1) == 9


@pytest.mark.parametrize(
    "batch", [None, "1 rows from Monday"], ids=["unnamed", "named"]
)
@pytest.mark.parametrize(
    "lines",
    [[], [{"id": 7}, {}, {"id": 7, "store_name": " "}, {"id": 7}, {}]],
    ids=["no lines", "null and repeated lines"],
)
def test_append_counts_source_rows_only_once(
    spark, tmp_path, monkeypatch, lines, batch
):
    source = write_extract(tmp_path, raw_sales=lines, fact_sales=make_fact_rows({}, {}))
    original_read = Extract.read
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for record_batch in batches:
            rows_read.add(record_batch.num_rows)
            yield record_batch

    def read_with_counter(extract, table):
        df = original_read(extract, table)
        return df.mapInArrow(count_rows, df.schema) if table == RAW_SALES else df

    monkeypatch.setattr(Extract, "read", read_with_counter)
    appended_df = discover_queries()["append_fact_sales"](spark, source, batch=batch)
    assert_matches_sql(appended_df, source, load_sql_definitions()["append_fact_sales"])
    # Four scans: count or fingerprint the rows, find range bounds, size the ranges, write facts.
    assert rows_read.value == 4 * len(lines)


def test_sale_keys_stay_unique_after_out_of_order_transfer(spark, tmp_path, warehouse):
    for keys in ((3, 4), (1, 2)):
        fact_rows = make_fact_rows(*({"sale_key": key} for key in keys))
        source = Extract(
            spark, write_extract(tmp_path / str(keys[0]), fact_sales=fact_rows)
        )
        transfer(source, warehouse, [FACT_SALES], append=True)
    append_facts(create_df(spark, RAW_SALES, [{}, {}]), warehouse, Batch("two lines"))
    assert sorted(index_by_key(warehouse.read(FACT_SALES), "sale_key")) == [
        1,
        2,
        3,
        4,
        5,
        6,
    ]


def test_refresh_resumes_or_restarts_given_only_source_and_target(
    spark, tiny_dir, warehouse
):
    def run_refresh() -> tuple[list[str], int]:
        summary_df = resume_warehouse_refresh(spark, tiny_dir, warehouse.root)
        warehouse.reload()
        runs = index_by_key(summary_df, "table_name", "written_by_run")
        return warehouse.folders(FACT_SALES), runs[REPORT_CUSTOMER_SALES.name]

    journal = open_journal(spark, warehouse.root, tiny_dir)
    Refresh(Extract(spark, tiny_dir), warehouse, warehouse, journal).run(reports=[])
    partial_run_folders = warehouse.folders(FACT_SALES)
    assert run_refresh() == (partial_run_folders, 2)
    assert run_refresh()[0] != partial_run_folders


def test_incomplete_journal_is_not_resumed_for_different_source(spark, tmp_path):
    sources = ("monday", "monday/", "tuesday", "monday")
    first, *later = (open_journal(spark, str(tmp_path), source) for source in sources)
    assert [journal == first for journal in later] == [True, False, False]
    assert open_journal(spark, str(tmp_path), "monday", afresh=True) != later[-1]


def test_refresh_resumes_from_failed_stage(spark, tiny_dir, tmp_path, warehouse):
    source = Extract(spark, tiny_dir)
    journal = str(tmp_path / "log")
    marts = str(tmp_path / "marts")
    with pytest.raises(OSError, match="no space left"):
        Refresh(source, warehouse, DiskFullWarehouse(spark, marts), journal).run()

    star = Warehouse(spark, warehouse.root)
    resumed_refresh = Refresh(source, star, Warehouse(spark, marts), journal)
    assert set(resumed_refresh.run()) == {report.name for report in REPORTS}
    assert star.version == 1
    assert index_by_key(resumed_refresh.summary(), "table_name", "written_by_run") == {
        **{table.name: 1 for table in STAR_TABLES},
        **{report.name: 2 for report in REPORTS},
    }


def test_failed_stage_blocks_downstream_stages(spark, empty_dir, tmp_path, warehouse):
    refresh = Refresh(warehouse, warehouse, warehouse, str(tmp_path / "log"))
    with pytest.raises(NoSalesError):
        refresh.run(read_records(spark, empty_dir))
    assert warehouse.version == 0


def test_task_retries_do_not_affect_rows_or_counts(spark, tiny_dir, tmp_path):
    flaky_warehouse = TaskRetryWarehouse(spark, str(tmp_path / "warehouse"))
    row_counts = Refresh(
        Extract(spark, tiny_dir),
        flaky_warehouse,
        flaky_warehouse,
        str(tmp_path / "log"),
    ).run()
    assert row_counts == {
        table.name: flaky_warehouse.read(table).count()
        for table in flaky_warehouse.tables()
    }
    for table, name in {
        FACT_SALES: "build_fact_sales",
        DIM_SELLERS: "build_dim_sellers",
    }.items():
        assert_matches_sql(
            flaky_warehouse.read(table), tiny_dir, load_sql_definitions()[name]
        )
    order_counts = [
        row.orders_count
        for row in flaky_warehouse.read(REPORT_CUSTOMER_SALES).collect()
    ]
    assert sum(order_counts) == row_counts[FACT_SALES.name]
