"""Forecast daily sale lines per category with Poisson regression on trend, season and weekday.

Spark aggregates the fact table to one count per category and day. Each category's model is then
fitted in a single task on its full history, which is bounded at one row per calendar day. Days are
expressed as offsets from the cutoff.

A day with no sales in any category indicates a chain-wide closure or missing data, not zero demand.
Models are therefore fitted on trading days only, and forecasts are scaled by trading probability.
"""

from __future__ import annotations

from datetime import date, timedelta

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.schemas import BIGINT, DATE, DOUBLE, TEXT, columns
from tillhouse.session import pickle_module_by_value
from tillhouse.sources.scratch import stage_with_metric
from tillhouse.star.lines import join_date_dimension, with_product_category

YEAR_DAYS = 365.25
BASELINE_DAYS = 364
HALF_LIFE_DAYS = 2 * BASELINE_DAYS
SEASONAL_HARMONICS = 2
RIDGE_PENALTY = 10.0
CONVERGENCE_TOLERANCE = 1e-10

FORECAST_SCHEMA = columns(
    product_category=TEXT,
    forecast_date=DATE,
    actual_lines=BIGINT,
    baseline_lines=DOUBLE,
    forecast_lines=DOUBLE,
)


def build_daily_forecast(
    fact_sales: DataFrame,
    dim_dates: DataFrame,
    dim_products: DataFrame,
    cutoff: date,
    horizon_days: int,
) -> DataFrame:
    """Return one forecast row per horizon day for each category with sales before ``cutoff``.

    Each row also includes the actual line count and, as a baseline, the daily mean over the last
    52 weeks. Data on or after the cutoff is excluded from training.
    """
    day = F.col("day")
    daily_counts, trading_days = stage_with_metric(
        with_product_category(join_date_dimension(fact_sales, dim_dates), dim_products)
        .groupBy("product_category", F.datediff("date", F.lit(cutoff)).alias("day"))
        .count()
        .where(day < horizon_days),
        F.collect_set(F.when(day < 0, day)),
    )
    train_days = np.array(sorted(trading_days), dtype=int)
    forecast_days = np.arange(horizon_days)

    def forecast_category(category_pdf: pd.DataFrame) -> pd.DataFrame:
        lines = category_pdf.set_index("day")["count"].sort_index()
        if lines.index[0] >= 0:
            return pd.DataFrame()
        history = lines.reindex(train_days[train_days >= lines.index[0]], fill_value=0)
        demand = extrapolate(
            history.index.to_numpy(), history.to_numpy(), forecast_days
        )
        return pd.DataFrame(
            {
                "product_category": category_pdf["product_category"].iloc[0],
                "forecast_date": [
                    cutoff + timedelta(offset) for offset in range(horizon_days)
                ],
                "actual_lines": lines.reindex(forecast_days, fill_value=0).to_numpy(),
                "baseline_lines": lines.loc[-BASELINE_DAYS:-1].sum() / BASELINE_DAYS,
                "forecast_lines": demand
                * estimate_trading_probabilities(train_days, forecast_days),
            }
        )

    pickle_module_by_value(__name__)
    return daily_counts.groupBy("product_category").applyInPandas(
        forecast_category, FORECAST_SCHEMA
    )


def estimate_trading_probabilities(
    trading_days: np.ndarray, forecast_days: np.ndarray
) -> np.ndarray:
    """Estimate the probability that the chain trades on each forecast day.

    Among weeks with any sales, this is the recency-weighted share with sales on the same weekday.
    """
    days = 7 * np.unique(trading_days // 7)[:, None] + forecast_days % 7
    weights = 0.5 ** ((trading_days[-1] - days) / HALF_LIFE_DAYS) * (
        days >= trading_days[0]
    )
    total_weight = weights.sum(axis=0)
    trading_weight = (weights * np.isin(days, trading_days)).sum(axis=0)
    return np.divide(
        trading_weight,
        total_weight,
        out=np.ones(len(forecast_days)),
        where=total_weight > 0,
    )


def extrapolate(
    days: np.ndarray, lines: np.ndarray, forecast_days: np.ndarray
) -> np.ndarray:
    """Fit a recency-weighted Poisson regression and predict line counts for ``forecast_days``.

    The ridge penalty shrinks predictions for a sparse series towards its mean.
    """
    # Keep weights in log space so very old days don't underflow before the trend term is applied.
    features = _build_features(days)
    log_weights = np.log(2) * (days - days.max()) / HALF_LIFE_DAYS
    weighted_lines = np.exp(log_weights) * lines
    if not weighted_lines.any():
        return np.zeros(len(forecast_days))
    penalty = np.diag([0.0] + [RIDGE_PENALTY] * (features.shape[1] - 1))

    def loss(coefs: np.ndarray) -> float:
        with np.errstate(over="ignore"):
            expected = np.exp(features @ coefs + log_weights).sum()
        return (
            expected - weighted_lines @ features @ coefs + coefs @ penalty @ coefs / 2
        )

    coefs = np.zeros(features.shape[1])
    coefs[0] = np.log(weighted_lines.sum() / np.exp(log_weights).sum())
    while True:
        expected = np.exp(features @ coefs + log_weights)
        gradient = features.T @ (weighted_lines - expected) - penalty @ coefs
        step = np.linalg.lstsq((features.T * expected) @ features + penalty, gradient)[
            0
        ]
        while np.abs(step).max() > CONVERGENCE_TOLERANCE and not loss(
            coefs + step
        ) < loss(coefs):
            step /= 2
        if np.abs(step).max() <= CONVERGENCE_TOLERANCE:
            return np.exp(_build_features(forecast_days) @ coefs)
        coefs += step


def _build_features(days: np.ndarray) -> np.ndarray:
    years = days / YEAR_DAYS
    angles = 2 * np.pi * np.outer(years, np.arange(1, SEASONAL_HARMONICS + 1))
    weekdays = np.eye(7)[days % 7]
    return np.column_stack(
        [np.ones(len(days)), years, np.sin(angles), np.cos(angles), weekdays]
    )
