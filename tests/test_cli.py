"""End-to-end tests for the CLI. All sales records are synthetic."""

from __future__ import annotations

import json
import re
from datetime import date
from unittest.mock import Mock

import pyarrow.parquet as pq
import pytest

from tests.support import HEADER, create_arrow_table, make_csv_line
from tillhouse import cli
from tillhouse.catalog import discover_queries
from tillhouse.plans import refresh
from tillhouse.schemas import RAW_SALES
from tillhouse.sources.database_settings import embedded_url


@pytest.fixture
def tillhouse(spark, capsys, monkeypatch):
    """Return a CLI runner that passes kwargs as flags, asserts success and parses the JSON output."""
    monkeypatch.setattr(cli, "build_session", lambda: spark)

    def run(*args: str, **options):
        flags = (
            f"--{name.replace('_', '-')}={value}" for name, value in options.items()
        )
        assert cli.main([*args, *flags]) == 0
        return json.loads(capsys.readouterr().out or "null")

    return run


@pytest.fixture
def delivery(tmp_path):
    sales = [
        ("Ball", "1/5/2025", "3.50"),
        ("Ball", "2/5/2025", "4.00"),
        ("Bed", "", "30"),
    ]
    lines = (
        make_csv_line(
            product_name=name, sale_date=day, sale_total_price=total, sale_quantity="1"
        )
        for name, day, total in sales
    )
    folder = tmp_path / "delivery"
    folder.mkdir()
    (folder / "sales.csv").write_text("\n".join([HEADER, *lines]))
    return folder


def test_refresh_query_and_publish_from_csv(tillhouse, delivery, tmp_path):
    warehouse_dir = tmp_path / "warehouse"
    output_dir = tmp_path / "answer"
    row_counts = tillhouse("refresh", source=delivery, target=warehouse_dir)
    assert {
        "raw_sales": 3,
        "dim_products": 2,
        "report_time_sales": 2,
    }.items() <= row_counts.items()

    tillhouse("query", "top_products", source=warehouse_dir, output=output_dir)
    revenue_by_product = {
        row["product_name"]: row["total_revenue"]
        for row in pq.read_table(output_dir).to_pylist()
    }
    assert revenue_by_product == {"Ball": 7.5, "Bed": 30}
    published_counts = tillhouse(
        "publish", "documents", source=warehouse_dir, target=tmp_path / "out"
    )
    assert published_counts["documents_report_product_sales"] == 2
    assert (
        tillhouse("publish", "sales-graph", source=warehouse_dir, target=warehouse_dir)[
            "nodes_products"
        ]
        == 2
    )


def test_all_stages_support_database_source_and_target(
    spark, tillhouse, delivery, tmp_path, monkeypatch
):
    monkeypatch.setenv("TILLHOUSE_SHOP_URL", embedded_url(spark))
    monkeypatch.setenv("TILLHOUSE_SOURCE", "db:shop")
    monkeypatch.setenv("TILLHOUSE_TARGET", "db:shop")
    assert tillhouse("load", source=delivery)["raw_sales"] == 3
    assert tillhouse("star")["fact_sales"] == 3
    assert tillhouse("reports")["report_time_sales"] == 2

    tillhouse("transfer", "report_time_sales", target=tmp_path / "copy")
    listing = tillhouse("tables", source=tmp_path / "copy")
    [folder] = listing["tables"]["report_time_sales"]["folders"]
    assert pq.read_table(folder)["revenue_delta"].to_pylist() == [None, 0.5]


def test_compaction_preserves_streamed_and_merged_rows(tillhouse, tmp_path):
    warehouse_dir = tmp_path / "warehouse"
    extract_dir = tmp_path / "extract"
    input_dir = extract_dir / "raw_sales.parquet"
    input_dir.mkdir(parents=True)
    for day in (1, 2):
        sale = create_arrow_table(RAW_SALES, [{"sale_date": date(2025, 3, day)}])
        pq.write_table(sale, input_dir / f"{day}.parquet")

    assert (
        tillhouse("stream", "star", source=input_dir, target=warehouse_dir)[
            "fact_sales"
        ]
        == 2
    )
    merge_result = tillhouse(
        "merge", source=extract_dir, target=warehouse_dir, batch="march"
    )
    assert tillhouse("compact", target=warehouse_dir, folders=1) == {"fact_sales": 4}
    assert (
        tillhouse("merge", source=extract_dir, target=warehouse_dir, batch="march")
        == merge_result
    )
    assert (
        tillhouse("stream", "star", source=input_dir, target=warehouse_dir)[
            "fact_sales"
        ]
        == 4
    )


def test_new_customers_stream_requires_known_customers(tillhouse, tiny_dir, tmp_path):
    input_dir = tmp_path / "inbox"
    warehouse_dir = tmp_path / "warehouse"
    input_dir.mkdir()
    pq.write_table(
        create_arrow_table(RAW_SALES, [{"sale_customer_id": -1}]),
        input_dir / "1.parquet",
    )
    assert (
        cli.main(
            [
                "stream",
                "new-customers",
                f"--source={input_dir}",
                f"--target={warehouse_dir}",
            ]
        )
        == 1
    )
    row_counts = tillhouse(
        "stream",
        "new-customers",
        source=input_dir,
        target=warehouse_dir,
        known=tiny_dir,
    )
    assert row_counts == {"known_and_new_customer_sales": 1}


def test_keep_in_option_persists_tables_written_by_query(tillhouse, tiny_dir, tmp_path):
    options = {
        "source": tiny_dir,
        "keep_in": tmp_path / "house",
        "output": tmp_path / "answer",
    }
    tillhouse("query", "upsert_dim_products", **options)
    assert list(tillhouse("tables", source=tmp_path / "house")["tables"]) == [
        "dim_products"
    ]


@pytest.mark.parametrize(
    ("job", "reason"), [("load", "no files"), ("star", "no table raw_sales")]
)
def test_job_with_missing_input_fails_with_error_message(
    tillhouse, tmp_path, capsys, job, reason
):
    assert (
        cli.main([job, f"--source={tmp_path}", f"--target={tmp_path / 'warehouse'}"])
        == 1
    )
    assert reason in capsys.readouterr().err


@pytest.mark.parametrize("job", ["load", "refresh"])
def test_strict_job_fails_on_invalid_delivery(
    tillhouse, delivery, tmp_path, capsys, job
):
    (delivery / "late").mkdir()
    (delivery / "late" / "sales.csv").write_text("header\ntoo,few,fields")
    assert (
        cli.main(
            [job, "--strict", f"--source={delivery}", f"--target={tmp_path / 'w'}"]
        )
        == 1
    )
    assert "late" in capsys.readouterr().err


def test_failed_refresh_resumes_automatically_on_rerun(
    tillhouse, delivery, tmp_path, monkeypatch
):
    options = {"source": delivery, "target": tmp_path / "warehouse"}
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(
            refresh, "write_reports", Mock(side_effect=OSError("no space left"))
        )
        tillhouse("refresh", **options)
    assert {name.split("_")[0] for name in tillhouse("refresh", **options)} == {
        "report"
    }


def test_help_lists_all_queries(capsys):
    with pytest.raises(SystemExit):
        cli.main(["query", "--help"])
    assert set(discover_queries()) <= set(capsys.readouterr().out.split())
