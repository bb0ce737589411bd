"""Customer analytics: purchase gaps, cohort retention and RFM scoring.

Sales are aggregated to one row per customer and day or month before any window function, so even
the largest customer's window partition is bounded by the number of days or months.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.dates import month_number, month_start
from tillhouse.functions.measures import (
    to_report_amount,
    coalesce_zero,
    ratio,
    aggregate_sales,
)
from tillhouse.operators.quantiles import value_at, cumulative_value_counts
from tillhouse.sources.scratch import stage
from tillhouse.star.lines import join_date_dimension

SCORE_LEVELS = 5


def visits(fact_sales: DataFrame, dim_dates: DataFrame) -> DataFrame:
    """Aggregate sales by customer and ``date``."""
    return aggregate_sales(
        join_date_dimension(fact_sales, dim_dates), "customer_key", "date"
    )


def compute_purchase_gaps(fact_sales: DataFrame, dim_dates: DataFrame) -> DataFrame:
    """Return each visit's sequence number, days since the previous visit and cumulative revenue."""
    customer_window = Window.partitionBy("customer_key").orderBy("date")
    return visits(fact_sales, dim_dates).select(
        "customer_key",
        F.col("date").alias("visit_date"),
        F.row_number().over(customer_window).alias("visit_no"),
        F.datediff("date", F.lag("date").over(customer_window)).alias("gap_days"),
        F.col("lines").alias("line_count"),
        to_report_amount("revenue").alias("revenue"),
        to_report_amount(F.sum("revenue").over(customer_window)).alias(
            "revenue_to_date"
        ),
    )


def compute_cohort_retention(fact_sales: DataFrame, dim_dates: DataFrame) -> DataFrame:
    """Compute monthly retention for customer cohorts defined by first purchase month."""
    monthly_activity_df = aggregate_sales(
        join_date_dimension(fact_sales, dim_dates),
        "customer_key",
        month_start("date").alias("month"),
    ).withColumn(
        "cohort_month", F.min("month").over(Window.partitionBy("customer_key"))
    )
    months_since = month_number("month") - month_number("cohort_month")
    # Every customer is active in their first month, so the maximum count is the cohort size.
    cohort_size = F.max("active_customers").over(Window.partitionBy("cohort_month"))
    return (
        monthly_activity_df.groupBy("cohort_month", months_since.alias("months_since"))
        .agg(
            F.count(F.lit(1)).alias("active_customers"),
            to_report_amount(F.sum("revenue")).alias("revenue"),
        )
        .select(
            "cohort_month",
            "months_since",
            cohort_size.alias("cohort_size"),
            "active_customers",
            ratio("active_customers", cohort_size).alias("retention"),
            "revenue",
        )
    )


def compute_rfm_values(fact_sales: DataFrame, dim_dates: DataFrame) -> DataFrame:
    """Compute recency, visit count and exact revenue per customer.

    Recency is the number of days from the customer's last visit to the latest visit in the data.
    """
    customers_df = stage(
        visits(fact_sales, dim_dates)
        .groupBy("customer_key")
        .agg(
            F.max("date").alias("last_visit"),
            F.count(F.lit(1)).alias("purchase_days"),
            coalesce_zero(F.sum("revenue")).alias("revenue"),
        )
    )
    recency = F.datediff(customers_df.agg(F.max("last_visit")).scalar(), "last_visit")
    return customers_df.select(
        "customer_key", recency.alias("recency_days"), "purchase_days", "revenue"
    )


def compute_rfm_scores(fact_sales: DataFrame, dim_dates: DataFrame) -> DataFrame:
    """Score each ``compute_rfm_values`` metric 1 to 5 by the share of customers strictly worse.

    A customer ranks above ``k`` quintiles if and only if they exceed the ``k``-th quintile's upper
    bound. Four exact thresholds per metric therefore determine the score, avoiding a join to ranks.
    """
    rfm_df = compute_rfm_values(fact_sales, dim_dates)
    metrics = {
        "recency_score": -F.col("recency_days"),
        "frequency_score": F.col("purchase_days"),
        "revenue_score": F.col("revenue"),
    }
    unpivoted_df = rfm_df.withColumns(metrics).unpivot(
        [], list(metrics), "score", "merit"
    )
    thresholds = F.array(
        *(value_at(_quintile_boundary_index(k)) for k in range(1, SCORE_LEVELS))
    )
    thresholds_by_score = dict(
        cumulative_value_counts(unpivoted_df, ["score"], "merit")
        .groupBy("score")
        .agg(thresholds)
        .collect()
    )
    scores = {
        score: sum(
            (
                (metric > threshold).cast("int")
                for threshold in thresholds_by_score.get(score, [])
            ),
            F.lit(1),
        )
        for score, metric in metrics.items()
    }
    return rfm_df.withColumns({"revenue": to_report_amount("revenue"), **scores})


def _quintile_boundary_index(quintile: int) -> Column:
    return F.expr(f"({quintile} * size - 1) DIV {SCORE_LEVELS}")
