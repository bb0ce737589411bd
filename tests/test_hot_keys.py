"""Tests that salting hot keys and skewed groups changes the partitioning but not the result."""

from __future__ import annotations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.support import (
    CLUSTER_LIKE_CONF,
    assert_same_rows,
    largest_partition_share,
    create_session,
)
from tillhouse.operators.groups import with_group_aggregates
from tillhouse.operators.hot_keys import find_hot_keys, salted_join
from tillhouse.operators.sizes import fits_broadcast


@pytest.fixture(scope="module")
def lines(spark):
    """Return skewed rows: 1/3 share a customer, 1/6 have a null customer, 1/2 share a product."""
    session = create_session(
        spark, {**CLUSTER_LIKE_CONF, "spark.sql.shuffle.partitions": "32"}
    )
    return session.range(60_000, numPartitions=4).selectExpr(
        "id",
        "CASE WHEN id % 3 = 0 THEN 7 WHEN id % 6 != 1 THEN id % 5000 END AS customer",
        "string(if(id % 2 = 0, 0, id % 999)) AS product",
    )


@pytest.fixture(scope="module")
def customers(lines):
    """Return a lookup with missing and duplicate join keys of a narrower type than in `lines`."""
    return lines.sparkSession.range(4010).selectExpr(
        "int(id % 4000) AS customer", "-id AS card"
    )


def test_only_frequent_keys_are_hot(lines):
    assert len(find_hot_keys(lines, "customer").hashes) == 2
    assert find_hot_keys(lines, "id").hashes == []
    assert find_hot_keys(lines.filter("id < 0"), "id").hashes == []


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_join_matches_regular_join(lines, customers, how):
    actual = salted_join(lines, customers, spread_by="id", how=how)
    assert_same_rows(actual.collect(), lines.join(customers, "customer", how).collect())


def test_salted_join_supports_multiple_lookups(lines, customers):
    products = lines.sparkSession.range(900).selectExpr(
        "string(id) AS product", "id AS shelf"
    )
    expected = lines.join(customers, "customer", "left").join(
        products, "product", "left"
    )
    actual = salted_join(lines, customers, products, spread_by="id")
    assert_same_rows(actual.collect(), expected.collect())


def test_salted_join_distributes_hot_key_across_partitions(lines, customers):
    customers = customers.filter("card > -4000")
    assert largest_partition_share(lines.join(customers, "customer", "left")) > 1 / 3
    assert (
        largest_partition_share(salted_join(lines, customers, spread_by="id")) < 1 / 6
    )


def test_fits_broadcast_uses_session_threshold(spark, cluster_like):
    assert fits_broadcast(spark.range(10))
    assert not fits_broadcast(spark.range(10**9))
    assert not fits_broadcast(cluster_like.range(10))


def test_group_aggregates_match_window_and_skip_null_keys(lines):
    window = Window.partitionBy("customer")
    has_customer = F.col("customer").isNotNull()
    expected = lines.select(
        "id",
        F.when(has_customer, F.sum("id").over(window)),
        F.when(has_customer, F.min("id").over(window)),
    )
    actual = with_group_aggregates(
        lines, ["customer"], "id", total=(F.sum, "id"), first=(F.min, "id")
    )
    assert_same_rows(
        actual.select("id", "total", "first").collect(), expected.collect()
    )
    assert largest_partition_share(actual.filter("total >= 0")) < 1 / 6
