"""Detection of gaps in a store's sales, which often indicate a missing data delivery."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.sources.scratch import stage, stage_with_count
from tillhouse.star.lines import join_date_dimension

# A date is treated as erroneous if activity in the surrounding weeks is below this ratio of normal.
TRADING_WINDOW_DAYS = 15
MIN_ACTIVITY_RATIO = 0.1


def find_sales_gaps(
    fact_sales: DataFrame,
    dim_dates: DataFrame,
    min_days: int = 7,
    min_interval_ratio: int = 10,
) -> DataFrame:
    """Find gaps of at least ``min_days`` without sales that are also unusually long for the store.

    Only the chain's trading days count, so chain-wide closures and outlier dates don't create gaps.
    ``usual_step_days`` is the median interval between a store's sales days; comparing against it
    avoids flagging a low-volume store for every quiet week. A gap ``is_open`` if the store has had
    no sales since. The window functions process one row per store and day.
    """
    store_days = stage(
        join_date_dimension(
            fact_sales.select("store_key", "date_key").distinct(), dim_dates
        )
    )
    # Small enough to broadcast: at most one row per calendar day.
    calendar, last_day_no = stage_with_count(_find_trading_days(store_days))
    calendar = F.broadcast(calendar)

    store_window = Window.partitionBy("store_key")
    day_no = F.col("day_no")
    next_day_no = F.col("next_no")
    interval = F.coalesce(next_day_no, F.lit(last_day_no + 1)) - day_no
    return (
        store_days.join(calendar, "date")
        .withColumn("next_no", F.lead(day_no).over(store_window.orderBy(day_no)))
        .withColumn(
            "usual_step_days", F.median(next_day_no - day_no).over(store_window)
        )
        .filter(
            (interval > min_days)
            & (interval >= min_interval_ratio * F.col("usual_step_days"))
        )
        .join(calendar.toDF("first_day", "first_no"), F.col("first_no") == day_no + 1)
        .join(
            calendar.toDF("last_day", "last_no"),
            F.col("last_no") == day_no + interval - 1,
        )
        .select(
            "store_key",
            "first_day",
            "last_day",
            (interval - 1).alias("gap_days"),
            "usual_step_days",
            next_day_no.isNull().alias("is_open"),
        )
    )


def _find_trading_days(store_days: DataFrame) -> DataFrame:
    """Return ``(date, day_no)`` for sales dates within periods of normal chain-wide activity."""
    rolling_window = Window.orderBy(F.unix_date("date")).rangeBetween(
        -TRADING_WINDOW_DAYS, TRADING_WINDOW_DAYS
    )
    store_count = F.col("count")
    activity = F.col("trade")
    global_window = Window.partitionBy()
    return (
        store_days.groupBy("date")
        .count()
        .withColumn("trade", F.sum(store_count).over(rolling_window))
        .withColumn(
            "usual",
            F.sum(store_count * activity).over(global_window)
            / F.sum(store_count).over(global_window),
        )
        .filter(activity >= MIN_ACTIVITY_RATIO * F.col("usual"))
        .select("date", F.row_number().over(Window.orderBy("date")).alias("day_no"))
    )
