"""Entry points that run the models on the tables at a source address.

The default cutoffs hold out the last weeks of 2023 for evaluating predictions.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillhouse.learning.demand import fit_demand_models
from tillhouse.learning.forecast import build_daily_forecast
from tillhouse.learning.repeat_purchase import score_repeat_purchases
from tillhouse.learning.segments import segment_customers
from tillhouse.schemas import DIM_DATES, DIM_PRODUCTS, FACT_SALES
from tillhouse.sources.addresses import read_tables


def learn_customer_segments(spark: SparkSession, source: str) -> DataFrame:
    """Cluster customers into five segments by recency, frequency and monetary value."""
    return segment_customers(*read_tables(spark, source, FACT_SALES, DIM_DATES))


def forecast_daily_sales(
    spark: SparkSession, source: str, cutoff: date = date(2023, 12, 4)
) -> DataFrame:
    """Return forecast and actual daily sale lines per category for four weeks from ``cutoff``."""
    tables = read_tables(spark, source, FACT_SALES, DIM_DATES, DIM_PRODUCTS)
    return build_daily_forecast(*tables, cutoff=cutoff, horizon_days=28)


def predict_repeat_purchase(
    spark: SparkSession, source: str, cutoff: date = date(2023, 10, 1)
) -> DataFrame:
    """Predict each customer's repeat purchase probability for the quarter from ``cutoff``."""
    tables = read_tables(spark, source, FACT_SALES, DIM_DATES)
    return score_repeat_purchases(*tables, cutoff=cutoff, horizon_days=92)


def fit_rating_demand(spark: SparkSession, source: str) -> DataFrame:
    """Regress product sales volume on rating and price within each category."""
    return fit_demand_models(*read_tables(spark, source, FACT_SALES, DIM_PRODUCTS))
