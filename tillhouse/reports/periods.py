"""Sales over time.

The fact table is first aggregated to daily grain, so all later steps, including the window
functions, scale with the number of dates rather than with sales volume.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.dates import month_number, month_start
from tillhouse.functions.measures import (
    MEASURES,
    average_bill,
    to_report_amount,
    coalesce_zero,
    ratio,
    aggregate_sales,
    sum_measures,
)
from tillhouse.schemas import REPORT_TIME_SALES
from tillhouse.star.lines import join_date_dimension

MONTHS_PER_GRAIN = {"month": 1, "quarter": 3, "year": 12}


def daily_totals(fact_sales: DataFrame, dim_dates: DataFrame) -> DataFrame:
    return join_date_dimension(aggregate_sales(fact_sales, "date_key"), dim_dates)


def monthly_totals(fact_sales: DataFrame, dim_dates: DataFrame) -> DataFrame:
    """Sum the additive measures by month, excluding sales without a date."""
    daily_sales = daily_totals(fact_sales, dim_dates)
    return daily_sales.groupBy(month_start("date").alias("period_start")).agg(
        *sum_measures(*MEASURES)
    )


def with_monthly_metrics(monthly_sales: DataFrame) -> DataFrame:
    """Add the time report columns to the output of ``monthly_totals``.

    The previous month is the most recent earlier month with sales, so gaps are skipped.
    """
    year = F.year("period_start")
    previous_revenue = F.lag("revenue").over(Window.orderBy("period_start"))
    return monthly_sales.withColumns(
        {
            "year": year,
            "month": F.month("period_start"),
            "total_revenue": to_report_amount("revenue"),
            "total_quantity_sold": coalesce_zero("quantity"),
            "orders_count": F.col("lines"),
            "average_order_value": average_bill(),
            "previous_month_revenue": previous_revenue.cast("double"),
            "revenue_delta": (F.col("revenue") - previous_revenue).cast("double"),
            "yearly_total_revenue": to_report_amount(
                F.sum("revenue").over(Window.partitionBy(year))
            ),
        }
    )


def time_report(fact_sales: DataFrame, dim_dates: DataFrame) -> DataFrame:
    """Report totals, month-over-month change and yearly revenue for each month with sales."""
    return REPORT_TIME_SALES.shape(
        with_monthly_metrics(monthly_totals(fact_sales, dim_dates))
    )


def period_comparison(fact_sales: DataFrame, dim_dates: DataFrame) -> DataFrame:
    """Compare monthly, quarterly and yearly revenue period over period and year over year.

    Unlike the time report, this does not skip gaps: a comparison period without sales yields null.
    """
    grains = [
        F.struct(
            F.lit(grain).alias("grain"),
            F.lit(months).alias("months"),
            F.trunc("date", grain).alias("period_start"),
        )
        for grain, months in MONTHS_PER_GRAIN.items()
    ]
    period_totals = (
        daily_totals(fact_sales, dim_dates)
        .select(F.inline(F.array(*grains)), "lines", "revenue")
        .groupBy("grain", "months", "period_start")
        .agg(
            F.sum("lines").alias("orders_count"),
            to_report_amount(F.sum("revenue")).alias("revenue"),
        )
        .withColumn("start", month_number("period_start"))
    )
    grain_window = Window.partitionBy("grain").orderBy("start")
    is_consecutive = F.lag("start").over(grain_window) == F.col("start") - F.col(
        "months"
    )
    return period_totals.select(
        "grain",
        "period_start",
        "orders_count",
        "revenue",
        F.when(is_consecutive, F.lag("revenue").over(grain_window)).alias(
            "previous_revenue"
        ),
        F.max("revenue")
        .over(grain_window.rangeBetween(-12, -12))
        .alias("year_ago_revenue"),
    ).withColumns(
        {
            "previous_ratio": ratio("revenue", "previous_revenue"),
            "year_ago_ratio": ratio("revenue", "year_ago_revenue"),
        }
    )
