"""Tests that distributed ranks, running totals and row numbers match a plain sort without skew."""

from __future__ import annotations

import random
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.support import assert_same_rows, index_by_key, largest_partition_share
from tillhouse.operators import numbering
from tillhouse.operators.numbering import with_global_row_number
from tillhouse.operators.ordered import (
    dense_rank,
    with_running_totals,
    filter_top_ranks,
)
from tillhouse.operators.quantiles import quantile, cumulative_value_counts


@pytest.fixture(scope="module")
def scores(cluster_like):
    """Return rows skewed towards one group and one value, with nulls in every column but `id`."""
    choice = random.Random(1).choice
    teams = [None, "a", *["hot"] * 4]
    values = [None, *[7] * 9, *range(9)]
    rows = [
        (row_id, choice(teams), choice(values), choice([None, 1]))
        for row_id in range(600)
    ]
    return cluster_like.createDataFrame(rows, "id long, team string, x int, y int")


@pytest.mark.parametrize("by", [["x"], ["x", "y"]])
@pytest.mark.parametrize("within", [[], ["team"]])
def test_dense_rank_matches_window_function(scores, by, within):
    window = Window.partitionBy(*within).orderBy(*map(F.desc_nulls_last, by))
    expected = scores.withColumn("rank", F.dense_rank().over(window))
    assert_same_rows(
        dense_rank(scores, "rank", by, within).collect(), expected.collect()
    )


def test_dense_rank_gives_same_result_in_fewer_jobs_for_small_table(
    spark, scores, tmp_path
):
    scores.write.parquet(path := str(tmp_path / "scores"))

    def rank_and_count_jobs(session) -> tuple[list, int]:
        df = session.read.parquet(path)
        tracker = session.sparkContext.statusTracker()
        prior_job_ids = set(tracker.getJobIdsForGroup())
        ranked_rows = dense_rank(df, "rank", ["x", "y"], ["team"]).collect()
        return ranked_rows, len(set(tracker.getJobIdsForGroup()) - prior_job_ids)

    (single_range_rows, single_range_jobs), (multi_range_rows, multi_range_jobs) = map(
        rank_and_count_jobs, (spark, scores.sparkSession)
    )
    assert_same_rows(single_range_rows, multi_range_rows)
    assert single_range_jobs <= 3 < multi_range_jobs


def test_dense_rank_handles_single_value_spanning_all_ranges(cluster_like):
    df = cluster_like.range(200, numPartitions=8).withColumn(
        "x", F.lit(None).cast("int")
    )
    assert [row.rank for row in dense_rank(df, "rank", ["x"]).collect()] == [1] * 200


def test_dense_rank_distributes_hot_value_across_partitions(cluster_like):
    df = cluster_like.range(20_000, numPartitions=16).selectExpr(
        "if(id % 2 = 0, 5, id) AS x"
    )
    assert largest_partition_share(dense_rank(df, "rank", ["x"])) < 0.3


@pytest.mark.parametrize("ranks", [1, 3, 100])
def test_filter_top_ranks_keeps_all_ties(scores, ranks):
    window = Window.orderBy(F.desc_nulls_last("x"), F.desc_nulls_last("y"))
    expected = scores.withColumn("rank", F.dense_rank().over(window)).filter(
        f"rank <= {ranks}"
    )
    assert_same_rows(
        filter_top_ranks(scores, "rank", ["x", "y"], ranks).collect(),
        expected.collect(),
    )


@pytest.mark.parametrize("within", [[], ["team"]])
def test_running_totals_match_window_function(scores, within):
    amount = F.col("id") - 300
    window = Window.partitionBy(*within)
    expected = scores.select(
        "*", F.sum(amount).over(window.orderBy("x", "id")), F.sum(amount).over(window)
    )
    actual = with_running_totals(scores, ["x", "id"], within, total=amount)
    assert_same_rows(actual.collect(), expected.collect())


@pytest.mark.parametrize("share", ["0", "0.37", "1"])
def test_quantile_interpolation_matches_numpy(scores, share):
    df = scores.withColumn("value", F.col("x") * F.col("id"))
    actual = cumulative_value_counts(df, ["team"], "value").groupBy("team")
    expected = index_by_key(
        df.groupBy("team").agg(F.collect_list("value").alias("v")), "team", "v"
    )
    assert index_by_key(
        actual.agg(quantile(Decimal(share)).alias("q")), "team", "q"
    ) == pytest.approx(
        {team: np.quantile(values, float(share)) for team, values in expected.items()}
    )


@pytest.mark.parametrize(
    "order", [["y", "id"], ["x"]], ids=["distinct keys", "one hot key"]
)
def test_row_numbers_are_ordered_and_consecutive(scores, order, monkeypatch):
    monkeypatch.setattr(numbering, "ROWS_PER_RANGE", 23)
    tie_breakers = [name for name in scores.columns if name not in order]
    sorted_rows = scores.orderBy(*order, *tie_breakers).collect()
    expected = [
        (*row, row_number) for row_number, row in enumerate(sorted_rows, 2**40 + 1)
    ]
    assert_same_rows(
        with_global_row_number(scores, "n", order, tie_breakers, after=2**40).collect(),
        expected,
    )


def test_row_numbers_are_stable_under_downstream_transformations(scores):
    numbered_df = with_global_row_number(scores, "n", ["x"], ["id"])
    rows = numbered_df.collect()
    for df in (
        numbered_df.coalesce(1),
        numbered_df.orderBy("y"),
        numbered_df.distinct(),
    ):
        assert_same_rows(df.collect(), rows)
    assert_same_rows(
        numbered_df.filter("y = 1").collect(), [row for row in rows if row.y == 1]
    )
    assert_same_rows(numbered_df.union(numbered_df).collect(), rows * 2)


def test_row_numbering_distributes_duplicates_across_partitions(
    cluster_like, monkeypatch
):
    monkeypatch.setattr(numbering, "ROWS_PER_RANGE", 1000)
    df = cluster_like.range(12_000).selectExpr(
        "if(id % 2 = 0, 5, id) AS key", "'same' AS rest"
    )
    numbered_df = with_global_row_number(df, "n", ["key"], ["rest"])
    assert sorted(row.n for row in numbered_df.collect()) == list(range(1, 12_001))
    assert largest_partition_share(numbered_df) < 0.2
