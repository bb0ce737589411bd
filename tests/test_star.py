"""Tests for star schema keys, dimensions and facts, using small, easily verified datasets."""

from __future__ import annotations

import hashlib
from datetime import date
from decimal import Decimal

import pytest

from tests.support import assert_matches_sql, index_by_key, create_df
from tillhouse.definitions import load_sql_definitions
from tillhouse.errors import NoSalesError
from tillhouse.operators import numbering
from tillhouse.quality.star import check_referential_integrity
from tillhouse.schemas import RAW_SALES
from tillhouse.sources.extract import Extract
from tillhouse.star.dimensions import date_dimension, dimension
from tillhouse.star.entities import CUSTOMER, PRODUCT, SELLER, STORE
from tillhouse.star.facts import facts
from tillhouse.star.job import write_star


@pytest.fixture
def sales(spark):
    return lambda *rows: create_df(spark, RAW_SALES, rows)


def test_dimension_key_is_hash_of_normalized_values(sales):
    row = {"sale_seller_id": 12, "seller_first_name": " Zoë ", "seller_country": "a\t"}
    [seller] = dimension(sales(row), SELLER).collect()
    assert (
        seller.seller_key == hashlib.sha256("12||Zoë||||||a\t||".encode()).hexdigest()
    )


def test_null_empty_and_blank_strings_map_to_one_dimension_row(sales):
    sales_df = sales(*({"store_name": name} for name in (None, "", "   ")))
    assert [store.name for store in dimension(sales_df, STORE).collect()] == [None]


def test_key_collision_keeps_first_member_in_sort_order(sales):
    sales_df = sales(
        {"store_name": "a||b", "store_location": "c"},
        {"store_name": "a", "store_location": "b||c"},
    )
    assert index_by_key(dimension(sales_df, STORE), "name", "location") == {"a": "b||c"}


def test_customer_has_one_row_per_pet_category(sales):
    sales_df = sales(
        *({"sale_customer_id": 1, "pet_category": pet} for pet in ("Cats", "Dogs"))
    )
    assert dimension(sales_df, CUSTOMER).count() == 2


def test_all_attributes_come_from_latest_sale(sales):
    sales_df = sales(
        {"sale_date": date(2024, 1, 1), "product_price": 9, "product_rating": 5},
        {"sale_date": date(2024, 2, 1), "product_price": 7},
        {"product_price": 8, "product_rating": 4},
    )
    assert index_by_key(dimension(sales_df, PRODUCT), "price", "rating") == {
        Decimal(7): None
    }


def test_date_dimension_contains_only_dates_with_sales(sales):
    leap_day = date(2024, 2, 29)
    dates_df = date_dimension(
        sales({"sale_date": leap_day}, {"sale_date": leap_day}, {})
    )
    assert dates_df.collect() == [(20240229, leap_day, 2024, 1, 2, 29, "Thu")]


def test_sale_keys_order_nulls_first_and_are_unique_for_duplicate_rows(sales):
    sales_df = sales(
        {"id": 10}, {"id": 9, "sale_quantity": 1}, {"id": 10}, {}, {"id": 9}
    )
    by_sale_key = index_by_key(
        facts(sales_df), "sale_key", "source_row_id", "sale_quantity"
    )
    assert by_sale_key == {
        1: (None, None),
        2: (9, None),
        3: (9, 1),
        4: (10, None),
        5: (10, None),
    }


def test_sale_keys_are_correct_when_duplicates_span_ranges(
    cluster_like, awkward_dir, monkeypatch
):
    monkeypatch.setattr(numbering, "ROWS_PER_RANGE", 20)
    facts_df = facts(Extract(cluster_like, awkward_dir).read(RAW_SALES))
    assert_matches_sql(
        facts_df, awkward_dir, load_sql_definitions()["build_fact_sales"]
    )


def test_write_star_leaves_no_orphan_facts_or_unused_members(
    spark, awkward_dir, warehouse
):
    write_star(Extract(spark, awkward_dir), warehouse)
    violations = index_by_key(
        check_referential_integrity(warehouse),
        "dimension",
        "orphan_lines",
        "unused_members",
    )
    assert set(violations.values()) == {(0, 0)}


def test_empty_source_raises_and_writes_nothing(spark, empty_dir, warehouse, tmp_path):
    with pytest.raises(NoSalesError):
        write_star(Extract(spark, empty_dir), warehouse)
    assert not list(tmp_path.iterdir())
