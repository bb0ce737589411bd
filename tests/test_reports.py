"""Tests for error-prone report logic, using small datasets."""

from __future__ import annotations

from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import from_arrow_schema

from tests.support import index_by_key, make_date_rows, make_fact_rows, create_df
from tillhouse import schemas
from tillhouse.reports.customers import customer_report
from tillhouse.reports.job import REPORTS, write_reports
from tillhouse.reports.periods import period_comparison, time_report
from tillhouse.reports.products import (
    category_revenue,
    product_report,
    product_sales_totals,
)
from tillhouse.reports.ratings import quality_report
from tillhouse.reports.stores import store_report
from tillhouse.reports.suppliers import assortment_prices, supplier_report
from tillhouse.sources.extract import Extract


@pytest.fixture
def table(spark):
    """Return a factory that builds a table's DataFrame from a subset of columns and row tuples."""

    def build_df(table_def: schemas.Table, column_names: str, *rows: tuple):
        records = [dict(zip(column_names.split(), row, strict=True)) for row in rows]
        is_fact = table_def == schemas.FACT_SALES
        return create_df(
            spark, table_def, make_fact_rows(*records) if is_fact else records
        )

    return build_df


@pytest.fixture
def facts(table):
    return lambda *args: table(schemas.FACT_SALES, *args)


def test_report_files_match_declared_schema_and_sort_order(
    cluster_like, awkward_dir, warehouse
):
    write_reports(Extract(cluster_like, awkward_dir), warehouse)
    for table in (report.table for report in REPORTS):
        stored = pq.read_table(
            sorted(Path(*warehouse.folders(table)).glob("*.parquet"))
        )
        assert from_arrow_schema(stored.schema) == table.schema
        keys = [tuple(row.values()) for row in stored.select(table.order).to_pylist()]
        assert keys and keys == sorted(keys)


def test_products_rank_by_units_then_exact_revenue(facts, table):
    sales_df = facts(
        "product_key sale_quantity sale_total_price",
        ("a", 1, "0.10"),
        ("a", 1, "0.20"),
        ("b", 2, "0.30"),
        ("c", 2, "0.31"),
        ("returned", -1, "-9"),
        ("unknown", None, "99"),
    )
    report_df = product_report(
        product_sales_totals(sales_df, table(schemas.DIM_PRODUCTS, ""))
    )
    ranks = index_by_key(report_df, "product_key", "product_sales_rank")
    assert ranks == {"c": 1, "a": 2, "b": 2, "returned": 3, "unknown": 4}


def test_null_category_is_zero_in_product_report_but_included_in_category_revenue(
    facts, table
):
    sales_df = facts(
        "product_key sale_total_price", ("a", 1), ("b", 2), ("c", 4), ("orphan", 8)
    )
    products = [("a", "Toys"), ("b", "Toys"), ("c", None)]
    totals_df = product_sales_totals(
        sales_df, table(schemas.DIM_PRODUCTS, "product_key category", *products)
    )
    reported = index_by_key(
        product_report(totals_df), "product_key", "category_total_revenue"
    )
    assert reported == {"a": 3, "b": 3, "c": 0, "orphan": 0}
    by_category = index_by_key(
        category_revenue(totals_df),
        "product_category",
        "total_revenue",
        "revenue_share",
    )
    assert by_category == {"Toys": (3, 0.2), None: (12, 0.8)}


def test_null_amounts_count_as_orders_but_are_excluded_from_average(facts, table):
    sales_df = facts(
        "customer_key sale_total_price", ("a", 10), ("a", None), ("b", None)
    )
    customers = [("a", "Ash", "Utopia"), ("b", None, None), ("idle", "Ivy", "Utopia")]
    customers_df = table(
        schemas.DIM_CUSTOMERS, "customer_key last_name country", *customers
    )
    assert {
        row[0]: row[2:] for row in customer_report(sales_df, customers_df).collect()
    } == {
        "a": ("Ash", "Utopia", 10, 2, 10, 1, 2),
        "b": ("", None, 0, 1, 0, 2, 0),
    }


def test_time_report_skips_missing_periods_but_period_comparison_does_not(spark, facts):
    sales_df = facts(
        "date_key sale_total_price", (20231130, 5), (20240101, 8), (None, 100)
    )
    dates_df = create_df(
        spark, schemas.DIM_DATES, make_date_rows([date(2023, 11, 30), date(2024, 1, 1)])
    )
    months = index_by_key(
        time_report(sales_df, dates_df),
        "month",
        "revenue_delta",
        "yearly_total_revenue",
    )
    assert months == {11: (None, 5), 1: (3, 8)}
    latest_df = period_comparison(sales_df, dates_df).where(
        "period_start = '2024-01-01'"
    )
    assert index_by_key(latest_df, "grain", "previous_revenue") == {
        "month": None,
        "quarter": 5,
        "year": 5,
    }


def test_city_revenue_is_grouped_by_country_and_city(facts, table):
    sales_df = facts(
        "store_key sale_total_price", ("a", 1), ("b", 2), ("c", 4), ("d", 8)
    )
    stores = [
        ("a", "Ur", "North"),
        ("b", "Ur", "South"),
        ("c", None, "North"),
        ("d", "Ur", None),
    ]
    report_df = store_report(
        sales_df, table(schemas.DIM_STORES, "store_key city country", *stores)
    )
    totals = index_by_key(report_df, "store_key", "city_revenue", "country_revenue")
    assert totals == {"a": (1, 5), "b": (2, 2), "c": (0, 5), "d": (0, 0)}


def test_average_price_is_per_line_in_supplier_report_and_per_product_in_assortment(
    facts, table
):
    sales_df = facts(
        "product_key product_price sale_quantity",
        ("a", 1, 50),
        ("a", 1, 1),
        ("b", 7, 1),
    )
    report_df = supplier_report(sales_df, table(schemas.DIM_SUPPLIERS, ""))
    assert report_df.first().average_product_price == 3
    assert assortment_prices(sales_df).first().average_price == 4


def test_null_rating_always_ranks_last_and_constant_volume_gives_null_correlation(
    facts, table
):
    sales_df = facts(
        "product_key sale_quantity", ("good", 3), ("bad", 3), ("unrated", 9)
    )
    products_df = table(
        schemas.DIM_PRODUCTS, "product_key rating", ("good", 5), ("bad", 1)
    )
    metrics = ("highest_rating_rank", "lowest_rating_rank", "rating_sales_correlation")
    assert index_by_key(
        quality_report(product_sales_totals(sales_df, products_df)),
        "product_key",
        *metrics,
    ) == {
        "good": (1, 2, None),
        "bad": (2, 1, None),
        "unrated": (3, 3, None),
    }
