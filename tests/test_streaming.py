"""Tests that streaming jobs process each file exactly once, regardless of crashes or file age."""

from __future__ import annotations

import os
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.awkward_tables import generate_edge_case_tables
from tests.support import (
    HEADER,
    create_arrow_table,
    assert_matches_sql,
    assert_same_rows,
    index_by_key,
    make_csv_line,
    make_date_rows,
    make_fact_rows,
    write_extract,
)
from tillhouse.definitions import load_sql_definitions
from tillhouse.schemas import FACT_SALES, RAW_SALES, STAR_TABLES
from tillhouse.sources.extract import Extract
from tillhouse.sources.warehouse import Warehouse
from tillhouse.streaming import records, runner, sales

JOBS = {
    "stream_csv_ingest": (records.csv_ingest, records.ingested_files),
    "stream_late_sale_routing": (records.late_sale_routing, records.daily_timeliness),
    "stream_star_load": (sales.star_load, sales.member_line_counts),
    "stream_distinct_sales": (
        sales.distinct_sales,
        lambda warehouse: warehouse.read(sales.DISTINCT_SALES),
    ),
    "stream_monthly_sales": (
        sales.monthly_sales,
        lambda warehouse: warehouse.read(sales.MONTHLY_SALES),
    ),
}


class CrashesBeforeCommit(Warehouse):
    def commit(self, **changes):
        raise OSError("power cut")


class CrashesAfterCommit(Warehouse):
    def commit(self, **changes):
        super().commit(**changes)
        raise OSError("power cut")


def split_into_files(source_path: str, output_dir: Path, files: int) -> str:
    table = pq.read_table(source_path)
    output_dir.mkdir(parents=True)
    for index in range(files):
        pq.write_table(table[index::files], output_dir / f"part {index} (new).parquet")
    return str(output_dir)


@pytest.mark.parametrize("name", JOBS)
def test_crashes_before_and_after_commit_cause_no_data_loss_or_duplicates(
    spark, awkward_dir, tmp_path, warehouse, name
):
    make_job, read_result = JOBS[name]
    job = make_job()
    input_dir = split_into_files(
        f"{awkward_dir}/{job.source.name}.parquet", tmp_path / "in", files=2
    )
    for warehouse_cls in (CrashesBeforeCommit, CrashesAfterCommit):
        with pytest.raises(StreamingQueryException, match="power cut"):
            job.start(
                input_dir, warehouse_cls(spark, warehouse.root), files_per_batch=1
            ).awaitTermination()
    job.start(input_dir, warehouse, files_per_batch=1).awaitTermination()

    assert warehouse.version == 2
    assert_matches_sql(
        read_result(warehouse), awkward_dir, load_sql_definitions()[name]
    )
    if warehouse.has(FACT_SALES):
        keys = sorted(row.sale_key for row in warehouse.read(FACT_SALES).collect())
        assert keys == list(range(1, len(keys) + 1))


def test_small_edge_case_batch_matches_members_in_larger_dimensions(
    cluster_like, tmp_path
):
    initial_rows = generate_edge_case_tables()["raw_sales"]
    new_rows = [
        {},
        initial_rows[0],
        initial_rows[0],
        initial_rows[1],
        {"store_name": " new ", "seller_email": ""},
    ]
    input_dir = tmp_path / "in"
    warehouse = Warehouse(cluster_like, str(tmp_path / "star"))
    input_dir.mkdir()
    for name, rows in {"earlier": initial_rows, "later": new_rows}.items():
        pq.write_table(
            create_arrow_table(RAW_SALES, rows), input_dir / f"{name}.parquet"
        )
        sales.star_load().start(str(input_dir), warehouse).awaitTermination()
    combined_dir = write_extract(
        tmp_path / "both", raw_sales=[*initial_rows, *new_rows]
    )
    member_counts_df = sales.member_line_counts(warehouse)
    assert_matches_sql(
        member_counts_df, combined_dir, load_sql_definitions()["stream_star_load"]
    )


def test_member_line_counts_are_per_dimension_for_any_key_value(
    spark, tmp_path, warehouse
):
    assert sales.member_line_counts(warehouse).collect() == []
    row = {
        "customer_key": "a/b",
        "store_key": "20250102",
        "seller_key": "",
        "date_key": 20250102,
    }
    star_dir = write_extract(
        tmp_path / "star",
        fact_sales=make_fact_rows(row, row, {**row, "date_key": None}, {}),
        dim_customers=[{"customer_key": "a/b"}],
        dim_sellers=[{"seller_key": ""}, {"seller_key": "a/b"}],
        dim_stores=[{"store_key": "20250102"}],
        dim_dates=make_date_rows([date(2025, 1, 2)]),
    )
    warehouse.copy_from(Extract(spark, star_dir), *STAR_TABLES)
    expected = [
        ("dim_customers", "a/b", 3),
        ("dim_sellers", "", 3),
        ("dim_sellers", "a/b", 0),
        ("dim_stores", "20250102", 3),
        ("dim_dates", "20250102", 2),
    ]
    assert_same_rows(sales.member_line_counts(warehouse).collect(), expected)


def test_file_with_old_modification_time_updates_monthly_totals(tmp_path, warehouse):
    input_dir = tmp_path / "in"
    job = sales.monthly_sales()
    input_dir.mkdir()
    sale = create_arrow_table(
        RAW_SALES, [{"sale_date": date(2024, 3, 9), "sale_total_price": "2.50"}]
    )
    pq.write_table(sale, input_dir / "new.parquet")
    job.start(str(input_dir), warehouse).awaitTermination()

    pq.write_table(sale, input_dir / "old.parquet")
    os.utime(input_dir / "old.parquet", (10**9, 10**9))
    job.start(str(input_dir), warehouse).awaitTermination()
    monthly_revenue = index_by_key(
        warehouse.read(sales.MONTHLY_SALES), "period_start", "total_revenue"
    )
    assert monthly_revenue == {date(2024, 3, 1): 5.0}


def test_csv_files_are_ingested_once_on_arrival(tmp_path, warehouse):
    input_dir = tmp_path / "in"
    job = records.with_csv_source(records.csv_ingest())
    input_dir.mkdir()
    # Synthetic records; the second is intentionally malformed.
    content = "\n".join(
        [HEADER, make_csv_line(product_name='"two\nlines"'), make_csv_line(id="x")]
    )
    for name, text in {
        "a [1] 5%.csv": content,
        "empty.csv": "",
        "b.csv": content,
    }.items():
        (input_dir / name).write_text(text)
        job.start(str(input_dir), warehouse).awaitTermination()
    counts = index_by_key(
        records.ingested_files(warehouse), "file_name", "loaded_rows", "rejected_rows"
    )
    assert counts == {"a [1] 5%.csv": (1, 1), "b.csv": (1, 1)}


def test_byte_limited_batches_process_all_files(
    spark, awkward_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(runner, "BATCH_BYTES_PER_CORE", 1)
    split_into_files(
        f"{awkward_dir}/raw_sales.parquet", tmp_path / "raw_sales.parquet", files=4
    )
    warehouse = runner.replay(
        sales.monthly_sales(), Extract(spark, str(tmp_path)), batches=2
    )
    assert warehouse.version == 4
    monthly_df = warehouse.read(sales.MONTHLY_SALES)
    assert_matches_sql(
        monthly_df, awkward_dir, load_sql_definitions()["stream_monthly_sales"]
    )


def test_multi_file_table_is_replayed_without_staging(
    spark, awkward_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        runner, "stage", lambda *_, **__: pytest.fail("the table was copied")
    )
    extract_dir = tmp_path / "an extract"
    split_into_files(
        f"{awkward_dir}/raw_sales.parquet", extract_dir / "raw_sales.parquet", files=5
    )
    warehouse = runner.replay(
        sales.monthly_sales(), Extract(spark, str(extract_dir)), batches=3
    )
    assert warehouse.version == 3
    monthly_df = warehouse.read(sales.MONTHLY_SALES)
    assert_matches_sql(
        monthly_df, awkward_dir, load_sql_definitions()["stream_monthly_sales"]
    )
