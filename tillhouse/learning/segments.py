"""K-means customer segmentation on recency, frequency and monetary value (RFM)."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.analytics.customers import compute_rfm_values
from tillhouse.functions.measures import to_report_amount, has_multiple_values

FEATURE_COLUMNS = ("recency_days", "purchase_days", "revenue")


def segment_customers(
    fact_sales: DataFrame, dim_dates: DataFrame, num_segments: int = 5, seed: int = 0
) -> DataFrame:
    """Return each customer's recency, frequency, revenue and assigned segment.

    The features are heavy-tailed, so they are log-transformed and standardized before clustering.
    """
    customers = compute_rfm_values(fact_sales, dim_dates).withColumn(
        "revenue", to_report_amount("revenue")
    )
    log_features = [
        F.log1p(F.greatest(F.col(name), F.lit(0))) for name in FEATURE_COLUMNS
    ]
    stats = customers.agg(
        *(
            F.array(F.avg(col), F.when(has_multiple_values(col), F.stddev_pop(col)))
            for col in log_features
        )
    ).first()
    scaled_features = [
        (col - mean) / std for col, (mean, std) in zip(log_features, stats) if std
    ]
    if not scaled_features:
        return customers.withColumn("segment", F.lit(0))

    training_data = customers.withColumn(
        "features", array_to_vector(F.array(*scaled_features))
    )
    kmeans = KMeans(
        k=num_segments, seed=seed, maxIter=100, tol=0.01, predictionCol="segment"
    )
    return kmeans.fit(training_data).transform(training_data).drop("features")
