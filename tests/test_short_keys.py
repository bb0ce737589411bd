"""Tests that hashing string join keys reduces shuffle size without changing the result."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from tests.support import assert_same_rows
from tillhouse.operators.short_keys import hashed_key_join
from tillhouse.star.queries import flatten_star


def test_flatten_star_does_not_shuffle_content_keys(cluster_like, awkward_dir, capsys):
    flatten_star(cluster_like, awkward_dir).explain("formatted")
    shuffle_inputs = re.findall(
        r"\) Exchange\nInput \[\d+\]: (.*)", capsys.readouterr().out
    )
    assert set(re.findall(r"\b([a-z]+_key)#", " ".join(shuffle_inputs))) == {
        "sale_key",
        "date_key",
    }


@pytest.mark.parametrize(
    "hashed", [F.xxhash64, F.length], ids=["distinct", "colliding"]
)
def test_hashed_key_join_matches_left_joins(cluster_like, monkeypatch, hashed):
    monkeypatch.setattr(F, "xxhash64", hashed)
    rows = [
        (1, "a", "x", "s"),
        (1, "a", "x", "s"),
        (2, "b", "y", "ss"),
        (None, None, None, None),
    ]
    sales_df = cluster_like.createDataFrame(
        rows, "id int, buyer string, item string, shop string"
    )
    lookup_data = {
        "buyer": [("a", 1), ("b", 2), (None, 3)],
        "item": [("x", 4)],
        "shop": [("s", 5), ("s", 6), (None, 7)],
    }
    lookup_dfs = [
        cluster_like.createDataFrame(lookup_rows, f"{key} string, {key}_number int")
        for key, lookup_rows in lookup_data.items()
    ]
    expected_df = sales_df
    for lookup_df in lookup_dfs:
        expected_df = expected_df.join(lookup_df, lookup_df.columns[0], "left")
    actual_df = hashed_key_join(sales_df, *lookup_dfs, spread_by="id")
    assert sorted(actual_df.columns) == sorted(expected_df.columns)
    assert_same_rows(
        actual_df.select(expected_df.columns).collect(), expected_df.collect()
    )
