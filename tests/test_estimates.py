"""Tests that approximate aggregations stay within their documented error bounds."""

from __future__ import annotations

import random
from bisect import bisect_left, bisect_right
from collections import Counter

import pytest

from tests.support import sql_rows
from tillhouse.analytics import queries
from tillhouse.analytics.estimates import estimate_frequent_products

EXACT_BUYERS_SQL = """
    SELECT country, date_trunc('month', date)::DATE AS month, count(*), count(DISTINCT customer_key)
    FROM fact_sales JOIN (SELECT date_key, date FROM dim_dates) USING (date_key)
    LEFT JOIN dim_stores USING (store_key)
    GROUP BY GROUPING SETS ((country, month), (country))
"""
SORTED_BILLS_SQL = """
    SELECT category, list(sale_total_price::DOUBLE ORDER BY sale_total_price)
    FROM fact_sales LEFT JOIN dim_products USING (product_key)
    WHERE sale_total_price IS NOT NULL
    GROUP BY category
"""


@pytest.fixture(params=["large_dir", "awkward_dir"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


def assert_frequent_within_bounds(rows, exact_counts: dict[str, int]) -> None:
    total = sum(exact_counts.values())
    actual_keys = {row.product_key for row in rows}
    assert len(actual_keys) == len(rows)
    assert {
        key for key, count in exact_counts.items() if count >= 0.005 * total
    } <= actual_keys
    for key, estimate, total_lines in rows:
        assert total_lines == total
        assert exact_counts[key] >= 0.004 * total
        assert abs(estimate - exact_counts[key]) <= 0.001 * total


def test_approx_distinct_buyers_within_bounds(cluster_like, folder):
    exact = {row[:2]: row[2:] for row in sql_rows(folder, EXACT_BUYERS_SQL)}
    rows = queries.approx_distinct_buyers(cluster_like, folder).collect()
    assert Counter(row[:2] for row in rows) == Counter(list(exact))
    for row in rows:
        line_count, buyer_count = exact[row[:2]]
        assert row.line_count == line_count
        assert row.buyers >= 1 and abs(row.buyers - buyer_count) <= max(
            0.05 * buyer_count, 2
        )


def test_approx_bill_quantiles_within_bounds(cluster_like, folder):
    exact = dict(sql_rows(folder, SORTED_BILLS_SQL))
    rows = queries.approx_bill_quantiles(cluster_like, folder).collect()
    assert Counter(row.product_category for row in rows) == Counter(list(exact))
    for category, count, *estimates in rows:
        bills = exact[category]
        assert count == len(bills) and estimates == sorted(estimates)
        for prob, estimate in zip((0.5, 0.9, 0.99), estimates):
            lower_rank = bisect_left(bills, estimate)
            upper_rank = bisect_right(bills, estimate)
            assert lower_rank < upper_rank
            assert (
                lower_rank <= (prob + 0.002) * count + 1
                and upper_rank >= (prob - 0.002) * count - 1
            )


def test_approx_frequent_products_within_bounds(cluster_like, folder):
    counts = dict(
        sql_rows(folder, "SELECT product_key, count(*) FROM fact_sales GROUP BY ALL")
    )
    rows = queries.approx_frequent_products(cluster_like, folder).collect()
    assert_frequent_within_bounds(rows, counts)


@pytest.mark.parametrize("arrange", [list.sort, list.reverse, random.Random(5).shuffle])
def test_frequent_products_when_cardinality_exceeds_sketch_capacity(
    cluster_like, arrange
):
    counts = {
        "a": 20_000,
        "b": 300,
        "c": 239,
        **{f"rare {n}": 1 for n in range(39_461)},
    }
    rows = [(key,) for key in Counter(counts).elements()]
    arrange(rows)
    facts = cluster_like.createDataFrame(rows, "product_key string").coalesce(2)
    assert_frequent_within_bounds(estimate_frequent_products(facts).collect(), counts)
