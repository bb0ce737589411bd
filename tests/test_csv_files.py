"""Tests for loading CSV files from disk. All records, including malformed ones, are synthetic."""

from __future__ import annotations

import random
from datetime import date
from decimal import Decimal
from pathlib import Path

import pytest

from tests.support import (
    HEADER,
    assert_same_rows,
    index_by_key,
    make_csv_line,
    create_session,
)
from tillhouse.errors import InvalidDeliveryError, NoSalesError
from tillhouse.ingest.job import LOAD_LOG, QUARANTINE, load_folders, load_valid_records
from tillhouse.schemas import RAW_SALES
from tillhouse.sources import csv_files
from tillhouse.sources.addresses import read_table
from tillhouse.sources.csv_files import read_csv_records


@pytest.fixture
def small_splits(spark, monkeypatch):
    """Return a session that treats every file as large and reads it in many splits and blocks."""
    monkeypatch.setattr(csv_files, "SMALL_FILE_BYTES", 0)
    monkeypatch.setattr(csv_files, "BLOCK_LINES", 3)
    return create_session(spark, {"spark.sql.files.maxPartitionBytes": "97"})


@pytest.fixture(params=["spark", "small_splits"], ids=["small file", "large file"])
def either_way(request):
    return request.getfixturevalue(request.param)


def write_file(path: Path, *records: str, line_end: str = "\n") -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes("".join(record + line_end for record in records).encode())


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_small_and_large_file_readers_return_same_records(
    either_way, tmp_path, line_end
):
    fields = [
        "",
        "a",
        '""',
        '"x,""y"""',
        '"l1\nl2"',
        '"l1\r\n\n"',
        "é\U0001f43e",
        "back\\",
    ]
    fields += ['12" bowl', '"a"b"', '"\n,"', '"\n""\n"', ' "']
    rng = random.Random(6)
    records = [",".join(rng.choices(fields, k=rng.randint(1, 4))) for _ in range(150)]
    records.insert(70, '"' + "longer than a split\n" * 30 + '"')
    write_file(tmp_path / "a b+c%20.csv", *records, line_end=line_end)
    records_df = read_csv_records(either_way, str(tmp_path))
    assert index_by_key(records_df, "record_no", "file_name", "record_text") == {
        i: ("a b+c%20.csv", text) for i, text in enumerate(records)
    }


def test_unclosed_quote_does_not_consume_rest_of_file(either_way, tmp_path):
    lines = ["header", '"never closed', *(f"line {i}" for i in range(100))]
    write_file(tmp_path / "a.csv", *lines)
    texts = index_by_key(
        read_csv_records(either_way, str(tmp_path)), "record_no", "record_text"
    )
    assert texts == dict(enumerate(lines))


def test_block_reads_match_whole_file_reads_on_random_text(
    spark, tmp_path, monkeypatch
):
    rng = random.Random(7)
    for i in range(40):
        (tmp_path / f"{i}.csv").write_text("".join(rng.choices('a,,""\n\n\n', k=80)))
    whole_file_rows = read_csv_records(spark, str(tmp_path)).collect()
    monkeypatch.setattr(csv_files, "SMALL_FILE_BYTES", 0)
    monkeypatch.setattr(csv_files, "BLOCK_LINES", 3)
    assert_same_rows(read_csv_records(spark, str(tmp_path)).collect(), whole_file_rows)


@pytest.mark.parametrize("small_file_bytes", [0, 10**6])
def test_unescaped_quote_invalidates_only_its_line(
    spark, tmp_path, warehouse, monkeypatch, small_file_bytes
):
    monkeypatch.setattr(csv_files, "SMALL_FILE_BYTES", small_file_bytes)
    monkeypatch.setattr(csv_files, "BLOCK_LINES", 64)
    names = ['12" bowl' if i == 9 else '"a, b"' for i in range(1000)]
    write_file(
        tmp_path / "in" / "a.csv",
        HEADER,
        *(make_csv_line(product_name=name) for name in names),
    )
    row_counts = load_valid_records(
        read_csv_records(spark, str(tmp_path / "in")), warehouse
    )
    assert row_counts == {"raw_sales": 999, "csv_quarantine": 1}


def test_rejects_non_utf8_text(either_way, tmp_path, warehouse):
    lines = f"{HEADER}\n{make_csv_line(product_name='café')}\n"
    (tmp_path / "in").mkdir()
    for encoding in ("utf-8", "latin-1"):
        (tmp_path / "in" / f"{encoding}.csv").write_text(lines, encoding=encoding)
    load_valid_records(read_csv_records(either_way, str(tmp_path / "in")), warehouse)
    assert [sale.product_name for sale in warehouse.read(RAW_SALES).collect()] == [
        "café"
    ]
    assert index_by_key(warehouse.read(QUARANTINE), "file_name", "reason") == {
        "latin-1.csv": "encoding"
    }


def test_hidden_file_invalidates_folder_and_is_quarantined(
    either_way, tmp_path, warehouse
):
    for name in (
        "x y/a.csv",
        "x y/_b.csv",
        "deep/er/.c.csv",
        "z/a.csv",
        "z/_temporary/_d.csv",
    ):
        write_file(tmp_path / "in" / name, "header", make_csv_line(id="1"))
    records_df = read_csv_records(either_way, str(tmp_path / "in"))
    assert load_folders(records_df, warehouse) == {"raw_sales": 1, "csv_load_log": 3}
    load_valid_records(records_df, warehouse)
    assert set(index_by_key(warehouse.read(QUARANTINE), "file_name")) == {
        "_b.csv",
        ".c.csv",
    }


def test_raw_sales_csv_round_trip(spark, tiny_dir, tmp_path, warehouse):
    sales_df = read_table(spark, tiny_dir, RAW_SALES)
    no_trim_options = {
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
    }
    sales_df.write.csv(str(tmp_path / "in"), header=True, escape='"', **no_trim_options)
    load_valid_records(read_csv_records(spark, str(tmp_path / "in")), warehouse)
    assert_same_rows(warehouse.read(RAW_SALES).collect(), sales_df.collect())


def test_handles_many_escaped_quotes_and_unclosed_quote_at_eof(spark, tmp_path):
    records = ['"' + '""\n' * 50_000 + '"', 'last,"cut\n""off']
    (tmp_path / "a.csv").write_text("\n".join(records))
    texts = index_by_key(
        read_csv_records(spark, str(tmp_path)), "record_no", "record_text"
    )
    assert texts == dict(enumerate(records))


def test_load_preserves_strings_and_parses_typed_values(spark, tmp_path, warehouse):
    line = make_csv_line(
        id=" +7 ",
        customer_first_name='""',
        customer_last_name=" NULL ",
        product_description='"say ""hi"",\r\nthen go"',
        product_price="-1.005",
        sale_date="7/4/2025",
    )
    write_file(tmp_path / "in" / "a.csv", "any header at all", line)
    load_folders(read_csv_records(spark, str(tmp_path / "in")), warehouse)
    [sale] = warehouse.read(RAW_SALES).collect()
    assert {
        name: value for name, value in sale.asDict().items() if value is not None
    } == {
        "id": 7,
        "customer_first_name": "",
        "customer_last_name": " NULL ",
        "product_description": 'say "hi",\r\nthen go',
        "product_price": Decimal("-1.01"),
        "sale_date": date(2025, 7, 4),
    }


@pytest.fixture
def deliveries(spark, tmp_path):
    input_dir = tmp_path / "in"
    write_file(
        input_dir / "good" / "a.csv",
        HEADER,
        make_csv_line(id="1"),
        make_csv_line(id="1"),
    )
    write_file(input_dir / "good" / "notes.txt", "not", "sales")
    write_file(input_dir / "damaged" / "a.csv", HEADER, make_csv_line(id="2"))
    write_file(
        input_dir / "damaged" / "b.csv",
        HEADER,
        make_csv_line(id="3"),
        make_csv_line(sale_date="soon"),
    )
    write_file(input_dir / "other" / "A.CSV", HEADER, make_csv_line(id="4"))
    return lambda folder="": read_csv_records(spark, str(input_dir / folder))


def test_folder_load_is_atomic(deliveries, warehouse):
    for _ in range(2):
        load_folders(deliveries(), warehouse)
    assert [sale.id for sale in warehouse.read(RAW_SALES).collect()] == [1, 1]
    log = index_by_key(
        warehouse.read(LOAD_LOG), "folder", "status", "csv_files", "invalid_records"
    )
    assert {Path(folder).name: outcome for folder, outcome in log.items()} == {
        "good": ("loadable", 1, 0),
        "damaged": ("rejected", 2, 1),
        "other": ("no_files", 0, 0),
    }


@pytest.mark.parametrize(("folder", "written_once"), [("good", True), ("", False)])
def test_load_commits_staged_data_if_all_valid_and_leaves_no_orphans(
    deliveries, warehouse, folder, written_once
):
    assert load_folders(deliveries(folder), warehouse)["raw_sales"] == 2
    assert warehouse.folders(RAW_SALES)[0].endswith("kept=1") == written_once
    assert warehouse.superseded() == []
    warehouse.append({RAW_SALES: warehouse.read(RAW_SALES)})
    assert warehouse.read(RAW_SALES).schema == RAW_SALES.schema
    assert [sale.id for sale in warehouse.read(RAW_SALES).collect()] == [1] * 4


def test_empty_load_fails_and_preserves_existing_table(deliveries, warehouse):
    load_folders(deliveries("good"), warehouse)
    with pytest.raises(NoSalesError):
        load_folders(deliveries("damaged"), warehouse)
    assert warehouse.row_count(RAW_SALES) == 2


def test_strict_load_fails_on_rejected_folder_and_commits_nothing(
    deliveries, warehouse
):
    with pytest.raises(InvalidDeliveryError, match="damaged"):
        load_folders(deliveries(), warehouse, strict=True)
    assert warehouse.version == 0


def test_quarantines_only_invalid_records(deliveries, warehouse):
    assert load_valid_records(deliveries(), warehouse) == {
        "raw_sales": 4,
        "csv_quarantine": 1,
    }
    reasons = index_by_key(
        warehouse.read(QUARANTINE), "file_name", "record_no", "reason", "column_name"
    )
    assert reasons == {"b.csv": (2, "value", "sale_date")}


@pytest.mark.parametrize("name", ["", "missing"])
def test_empty_or_missing_folder_raises(spark, tmp_path, name):
    with pytest.raises(FileNotFoundError):
        read_csv_records(spark, str(tmp_path / name))
