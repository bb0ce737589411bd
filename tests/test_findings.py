"""Tests for sales gaps, resent files, return rates, dimension backfills and attribute conflicts.

Inputs are synthetic, and expected results are computed by hand.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta
from hashlib import sha256

from tests.support import (
    assert_same_rows,
    index_by_key,
    make_csv_records,
    make_date_rows,
    day_key,
    make_fact_rows,
    create_df,
)
from tillhouse.incremental.repair import backfill_dimension_members
from tillhouse.ingest.resends import find_resent_files
from tillhouse.quality.gaps import find_sales_gaps
from tillhouse.quality.keys import find_attribute_conflicts
from tillhouse.reports.ratings import return_rates
from tillhouse.schemas import (
    CSV_RECORDS,
    DIM_DATES,
    DIM_PRODUCTS,
    DIM_STORES,
    FACT_SALES,
    RAW_SALES,
)
from tillhouse.star.job import build_star_tables

YEAR_DATES = [date(2023, 1, 1) + timedelta(days) for days in range(365)]


def collect_sales_gaps(spark, **sale_dates_by_store: list[date]) -> list:
    sales = [
        (store, day) for store, days in sale_dates_by_store.items() for day in days
    ]
    rows = make_fact_rows(
        *({"store_key": store, "date_key": day_key(day)} for store, day in sales)
    )
    dim_dates = create_df(spark, DIM_DATES, make_date_rows(day for _, day in sales))
    return find_sales_gaps(create_df(spark, FACT_SALES, rows), dim_dates).collect()


def test_inactive_store_has_open_gap(spark):
    gaps = collect_sales_gaps(
        spark,
        steady=YEAR_DATES,
        silent=YEAR_DATES[:-100],
        late_opener=YEAR_DATES[200:],
        small=YEAR_DATES[::20],
    )
    assert gaps == [("silent", date(2023, 9, 23), date(2023, 12, 31), 100, 1.0, True)]


def test_outlier_dates_do_not_create_gaps(spark):
    old_dates = [date(1970 + years, 5, 5) for years in range(20)]
    assert (
        collect_sales_gaps(
            spark,
            a=[date(1969, 1, 1), *YEAR_DATES],
            b=[*old_dates, *YEAR_DATES, date(2090, 1, 1)],
        )
        == []
    )


def test_gaps_exclude_month_without_sales_in_any_store(spark):
    open_days = [day for day in YEAR_DATES if day.month != 4]
    paused_store_days = [
        day for day in open_days if not date(2023, 3, 27) <= day <= date(2023, 5, 6)
    ]
    gaps = collect_sales_gaps(spark, steady=open_days, paused=paused_store_days)
    assert gaps == [("paused", date(2023, 3, 27), date(2023, 5, 6), 11, 1.0, False)]


def test_file_is_flagged_as_resent_when_half_its_records_arrived_earlier(spark):
    contents = {
        "z.csv": "abc",
        "y.csv": "de",
        "half.csv": "abdfgh",
        "few.csv": "aij",
        "txt": "ab",
    }
    records = [
        record
        for day, (name, lines) in enumerate(contents.items(), 1)
        for record in make_csv_records(
            "in", name, "header", *lines, arrived_at=datetime(2025, 8, day)
        )
    ]
    resent_files = find_resent_files(create_df(spark, CSV_RECORDS, records))
    assert resent_files.collect() == [("in", "half.csv", 6, 3, "in", "z.csv")]


def test_return_rate_is_units_returned_over_units_sold(spark):
    columns = ("product_key", "sale_quantity", "sale_total_price")
    rows = [
        ("bed", 8, 80),
        ("bed", -2, -19),
        ("bed", None, -5),
        ("toy", -1, None),
        ("bowl", 3, 9),
    ]
    facts = create_df(
        spark, FACT_SALES, make_fact_rows(*(dict(zip(columns, row)) for row in rows))
    )
    products = create_df(
        spark, DIM_PRODUCTS, [{"product_key": "bed", "name": "Bed", "rating": "4.5"}]
    )
    assert_same_rows(
        return_rates(facts, products).collect(),
        [
            ("bed", "Bed", 4.5, 8, 2, 0.25, 19.0),
            ("toy", None, None, 0, 1, None, 0.0),
            ("bowl", None, None, 3, 0, 0.0, 0.0),
        ],
    )


def test_backfills_missing_members_from_extract_or_key(spark, warehouse):
    rows = [
        {"store_name": name, "sale_date": date(2024, 2, 29)}
        for name in ("A", "B", "B", "C")
    ]
    star = build_star_tables(create_df(spark, RAW_SALES, rows))
    store_keys = index_by_key(star[DIM_STORES], "name", "store_key")
    partial_stores = star[DIM_STORES].filter("name = 'A'")
    empty_dates = star[DIM_DATES].limit(0)
    warehouse.replace({**star, DIM_STORES: partial_stores, DIM_DATES: empty_dates})

    result = backfill_dimension_members(
        star[FACT_SALES], create_df(spark, RAW_SALES, rows[:2]), warehouse
    )
    assert_same_rows(
        result.collect(),
        [
            ("dim_stores", store_keys["B"], 2, True),
            ("dim_stores", store_keys["C"], 1, False),
            ("dim_dates", "20240229", 4, True),
        ],
    )
    assert set(index_by_key(warehouse.read(DIM_STORES), "name")) == {"A", "B"}
    assert index_by_key(warehouse.read(DIM_DATES), "date_key", "weekday") == {
        20240229: "Thu"
    }


def test_attribute_conflicts_count_nulls_and_duplicates_per_member_key(spark):
    # These two products have colliding keys because their attributes contain the key separator.
    product_a = {"sale_product_id": 1, "product_name": "a||b", "product_category": "c"}
    product_b = {"sale_product_id": 1, "product_name": "a", "product_category": "b||c"}
    rows = [
        *[{**product_a, "product_description": "x", "product_price": "1"}] * 2,
        {
            **product_a,
            "product_description": " x ",
            "product_price": "1.00",
            "customer_age": 0,
        },
        {**product_b, "product_description": "X", "product_price": "1"},
        {**product_b, "product_description": "  ", "product_price": "1"},
        {"product_expiry_date": YEAR_DATES[0], "product_description": ""},
        {},
    ]
    null_customer_key, null_product_key, colliding_key = (
        sha256(text.encode()).hexdigest()
        for text in ("||" * 9, "||" * 7, "1||a||b||c" + "||" * 5)
    )
    expected = [
        ("customer", null_customer_key, "customer_age", 2, 7, 6),
        ("product", colliding_key, "product_description", 3, 5, 1),
        ("product", null_product_key, "product_expiry_date", 2, 2, 1),
    ]
    assert_same_rows(
        find_attribute_conflicts(create_df(spark, RAW_SALES, rows)).collect(), expected
    )
    assert find_attribute_conflicts(create_df(spark, RAW_SALES, [])).collect() == []
