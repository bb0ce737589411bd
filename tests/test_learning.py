"""Tests that the models beat simple baselines on holdout sales without data leakage."""

from __future__ import annotations

import math
from collections import defaultdict
from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.support import (
    assert_same_rows,
    index_by_key,
    make_date_rows,
    day_key,
    make_fact_rows,
    create_df,
    sql_rows,
)
from tillhouse.definitions import load_sql_definitions
from tillhouse.learning import queries
from tillhouse.learning.forecast import (
    build_daily_forecast,
    extrapolate,
    estimate_trading_probabilities,
)
from tillhouse.learning.repeat_purchase import score_repeat_purchases
from tillhouse.schemas import DIM_DATES, DIM_PRODUCTS, FACT_SALES
from tillhouse.sources.addresses import read_tables

DATED_SALES_SQL = "fact_sales JOIN dim_dates USING (date_key)"
EXPECTED_FORECAST_SQL = f"""
    SELECT
        category,
        DATE '2023-12-04' + ahead::INTEGER AS forecast_date,
        count(*) FILTER (date = DATE '2023-12-04' + ahead::INTEGER),
        count(*) FILTER (DATE '2023-12-04' - date BETWEEN 1 AND 364) / 364
    FROM (SELECT *, unnest(range(28)) AS ahead FROM {DATED_SALES_SQL})
    LEFT JOIN dim_products USING (product_key)
    GROUP BY category, ahead
    HAVING min(date) < '2023-12-04'
"""
EXPECTED_OUTCOMES_SQL = f"""
    SELECT
        customer_key,
        max(date) FILTER (date < '2023-10-01'),
        bool_or(date BETWEEN '2023-10-01' AND '2023-12-31')
    FROM {DATED_SALES_SQL}
    GROUP BY customer_key
    HAVING min(date) < '2023-10-01'
"""


def roc_auc(scores: pd.Series, labels: pd.Series) -> float:
    n_pos, n_neg = labels.sum(), (~labels).sum()
    return (scores.rank()[labels].sum() - n_pos * (n_pos + 1) / 2) / (n_pos * n_neg)


def products_by_customer(folder: str, predicate: str) -> dict[str, set[str]]:
    sql = f"SELECT customer_key, list(product_key) FROM {DATED_SALES_SQL} WHERE {predicate} GROUP BY ALL"
    return {customer: set(products) for customer, products in sql_rows(folder, sql)}


def validate_recommendations(rows, history: dict[str, set[str]]) -> dict[str, set[str]]:
    products = set().union(*history.values())
    recs_by_customer = defaultdict(list)
    for row in sorted(rows):
        recs_by_customer[row.customer_key].append(row)
    assert set(recs_by_customer) <= set(history)
    for customer, purchased in history.items():
        recs, candidates = recs_by_customer[customer], products - purchased
        assert [row.position for row in recs] == list(
            range(1, min(10, len(candidates)) + 1)
        )
        assert len({row.product_key for row in recs} & candidates) == len(recs)
        scores = [row.score for row in recs]
        assert scores == sorted(scores, reverse=True) and all(
            map(math.isfinite, scores)
        )
    return {
        customer: {row.product_key for row in recs}
        for customer, recs in recs_by_customer.items()
    }


def test_segments_have_low_within_cluster_variance(spark, large_dir):
    customers = queries.learn_customer_segments(spark, large_dir).toPandas()
    log_rfm = np.log1p(
        customers[["recency_days", "purchase_days", "revenue"]].clip(lower=0)
    )
    features = (log_rfm - log_rfm.mean()) / log_rfm.std(ddof=0)
    segments = customers["segment"].to_numpy()
    assert set(segments) == set(range(5))

    centroids = features.groupby(segments).mean().to_numpy()
    sq_distances = ((features.to_numpy()[:, None] - centroids) ** 2).sum(axis=2)
    assert (sq_distances.argmin(axis=1) == segments).mean() >= 0.95
    assert (
        sq_distances[range(len(segments)), segments].sum()
        <= 0.4 * (features**2).to_numpy().sum()
    )


def test_customers_with_identical_features_share_a_segment(cluster_like, awkward_dir):
    rows = queries.learn_customer_segments(cluster_like, awkward_dir).collect()
    rfm_rows = sql_rows(awkward_dir, load_sql_definitions()["customer_rfm_scores"])
    assert_same_rows([row[:4] for row in rows], [row[:4] for row in rfm_rows])
    assert len({row[1:4] for row in rows}) == len({row[1:] for row in rows})


def test_forecast_beats_trailing_year_mean_baseline(spark, large_dir):
    forecast = queries.forecast_daily_sales(spark, large_dir).toPandas()
    sq_errors = (
        forecast[["forecast_lines", "baseline_lines"]].sub(
            forecast["actual_lines"], axis=0
        )
    ) ** 2
    assert sq_errors["forecast_lines"].sum() <= 0.8 * sq_errors["baseline_lines"].sum()


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
def test_forecast_covers_every_known_category_and_day(cluster_like, request, tables):
    folder = request.getfixturevalue(tables)
    rows = queries.forecast_daily_sales(cluster_like, folder).collect()
    assert_same_rows([row[:4] for row in rows], sql_rows(folder, EXPECTED_FORECAST_SQL))
    assert all(0 <= row.forecast_lines < math.inf for row in rows)


def test_forecast_ignores_sales_on_or_after_cutoff(spark, sample_dir):
    facts, *dimensions = read_tables(
        spark, sample_dir, FACT_SALES, DIM_DATES, DIM_PRODUCTS
    )
    cutoff = date(2023, 6, 5)
    forecasts = [
        build_daily_forecast(df, *dimensions, cutoff, 14).drop("actual_lines").collect()
        for df in (facts, facts.where(F.col("date_key") < day_key(cutoff)))
    ]
    assert_same_rows(*forecasts)


def test_extrapolates_weekly_seasonality_and_trend():
    def simulate_demand(days: np.ndarray) -> np.ndarray:
        return np.where(days % 7 == 5, 900, 300) * np.exp(days / 2000)

    past, future = np.arange(-800, 0), np.arange(14)
    assert extrapolate(past, simulate_demand(past), future) == pytest.approx(
        simulate_demand(future), rel=0.01
    )


def run_forecast(spark, counts_by_lag: dict[int, int]) -> np.ndarray:
    cutoff = date(2023, 12, 4)
    days = [
        cutoff - timedelta(lag)
        for lag, count in counts_by_lag.items()
        for _ in range(count)
    ]
    facts = create_df(
        spark, FACT_SALES, make_fact_rows(*({"date_key": day_key(day)} for day in days))
    )
    dimensions = create_df(spark, DIM_DATES, make_date_rows(days)), create_df(
        spark, DIM_PRODUCTS, []
    )
    rows = (
        build_daily_forecast(facts, *dimensions, cutoff, 7)
        .orderBy("forecast_date")
        .collect()
    )
    return np.array([row.forecast_lines for row in rows])


def test_forecast_fit_includes_old_sales_and_spikes(spark):
    recent_counts = dict.fromkeys(range(1, 1101), 2)
    assert run_forecast(spark, recent_counts) == pytest.approx(2)
    assert (
        run_forecast(spark, recent_counts | dict.fromkeys(range(1101, 2200), 20)) < 1.5
    ).all()
    assert run_forecast(spark, recent_counts | {3: 2000}).mean() > 3


def test_gaps_from_long_outages_and_outlier_dates_are_not_treated_as_zero_demand(spark):
    lags = [*range(1, 100), *range(140, 400), 20_000, 700_000]
    assert run_forecast(spark, dict.fromkeys(lags, 3)) == pytest.approx(3, rel=0.05)


def test_trading_probability_is_zero_on_closed_weekday():
    trading_days = np.array([day for day in range(-70, 0) if day % 7 != 6])
    assert estimate_trading_probabilities(
        trading_days, np.arange(5, 8)
    ) == pytest.approx([1, 0, 1])


def test_repeat_purchase_auc_and_calibration(spark, large_dir):
    customers = queries.predict_repeat_purchase(spark, large_dir).toPandas()
    labels = customers["bought_again"]
    last_purchase_day = customers["last_purchase"].map(date.toordinal)
    recency_auc = roc_auc(last_purchase_day, labels)
    assert roc_auc(customers["probability"], labels) >= recency_auc - 0.03
    assert customers["probability"].mean() == pytest.approx(labels.mean(), abs=0.1)


def test_repeat_purchase_scores_every_known_customer(cluster_like, awkward_dir):
    rows = queries.predict_repeat_purchase(cluster_like, awkward_dir).collect()
    assert_same_rows(
        [row[:3] for row in rows], sql_rows(awkward_dir, EXPECTED_OUTCOMES_SQL)
    )
    assert all(0 <= row.probability <= 1 for row in rows)


def test_repeat_purchase_ignores_sales_on_or_after_cutoff(spark, sample_dir):
    facts, dim_dates = read_tables(spark, sample_dir, FACT_SALES, DIM_DATES)
    cutoff = date(2023, 7, 1)
    with_holdout, without_holdout = (
        index_by_key(
            score_repeat_purchases(df, dim_dates, cutoff, 92),
            "customer_key",
            "probability",
        )
        for df in (facts, facts.where(F.col("date_key") < day_key(cutoff)))
    )
    assert with_holdout == pytest.approx(without_holdout, rel=1e-9)
