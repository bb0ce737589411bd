"""Predict repeat purchases with logistic regression on customer visit history."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.analytics.customers import visits
from tillhouse.functions.measures import has_multiple_values
from tillhouse.sources.scratch import stage_with_metric

YEAR_DAYS = 365


def score_repeat_purchases(
    fact_sales: DataFrame, dim_dates: DataFrame, cutoff: date, horizon_days: int
) -> DataFrame:
    """Predict the probability of a visit within the horizon for customers seen before ``cutoff``.

    The model is trained on two snapshots whose labels are known by the cutoff: one horizon earlier,
    for recent behavior, and one year earlier, for seasonality. The returned ``bought_again`` is the
    actual outcome; it is included for evaluation and never used in training.
    """
    training_dates = {
        cutoff - timedelta(days)
        for days in (horizon_days, max(horizon_days, YEAR_DAYS))
    }
    is_training = F.col("as_of") < F.lit(cutoff)
    snapshots, has_both_classes = stage_with_metric(
        _build_snapshots(
            visits(fact_sales, dim_dates),
            [*sorted(training_dates), cutoff],
            horizon_days,
        ),
        has_multiple_values(F.when(is_training, F.col("bought_again"))),
    )
    if has_both_classes:
        probability = _fit_probability_expr(snapshots.filter(is_training))
    else:
        # Training needs both classes, so fall back to exponential decay since the last purchase.
        probability = 0.5 * F.exp(-F.datediff("as_of", "last_purchase") / horizon_days)
    return snapshots.filter(~is_training).select(
        "customer_key",
        "last_purchase",
        "bought_again",
        probability.alias("probability"),
    )


def _build_snapshots(
    customer_visits: DataFrame, as_of_dates: list[date], horizon_days: int
) -> DataFrame:
    """Build point-in-time features and the repeat purchase label per customer and as-of date."""
    age_days = F.datediff("as_of", "date")
    prior_visit_date = F.when(age_days > 0, F.col("date"))
    return (
        customer_visits.withColumn("as_of", F.explode(F.lit(as_of_dates)))
        .groupBy("customer_key", "as_of")
        .agg(
            F.min(prior_visit_date).alias("first_purchase"),
            F.max(prior_visit_date).alias("last_purchase"),
            F.count(prior_visit_date).alias("visits"),
            F.count_if(age_days.between(1, YEAR_DAYS)).alias("visits_in_year"),
            F.count_if(age_days.between(1, horizon_days)).alias("visits_in_horizon"),
            F.bool_or(age_days.between(1 - horizon_days, 0)).alias("bought_again"),
        )
        .filter(F.col("visits") > 0)
    )


def _fit_probability_expr(training_data: DataFrame) -> Column:
    """Fit the model on snapshots and return its predicted probability as a column expression."""
    recency = F.datediff("as_of", "last_purchase")
    active_days = F.datediff("last_purchase", "first_purchase")
    counts = (recency, active_days, "visits", "visits_in_year", "visits_in_horizon")
    features = [F.exp(-recency / YEAR_DAYS), *(F.log1p(count) for count in counts)]
    model = LogisticRegression(regParam=1e-3, tol=1e-4).fit(
        training_data.select(
            array_to_vector(F.array(*features)).alias("features"),
            F.col("bought_again").cast("double").alias("label"),
        )
    )
    terms = (
        feature * float(weight) for feature, weight in zip(features, model.coefficients)
    )
    return 1 / (1 + F.exp(-sum(terms, F.lit(model.intercept))))
