"""Date expressions. They use no timestamps, so they are independent of time zone and locale."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def date_key(date_col: Column | str) -> Column:
    """Encode a date as a yyyyMMdd integer key, which sorts chronologically."""
    return (
        F.year(date_col).cast("long") * 10_000
        + F.month(date_col) * 100
        + F.dayofmonth(date_col)
    )


def parse_date_key(key_col: str) -> Column:
    """Parse a ``date_key`` into a date, or null if invalid or outside the years 1 to 9999."""
    year = f"{key_col} DIV 10000"
    month = f"{key_col} DIV 100 % 100"
    day = f"{key_col} % 100"
    date_expr = f"concat_ws('-', lpad({year}, 4, '0'), {month}, {day})"
    return F.when(
        F.col(key_col).between(1_01_01, 9999_12_31), F.expr(date_expr)
    ).try_cast("date")


def month_start(date_col: Column | str) -> Column:
    return F.trunc(date_col, "month")


def month_number(date_col: Column | str) -> Column:
    """Return a month index counted from year 0, for computing differences in calendar months."""
    return F.year(date_col) * 12 + F.month(date_col)
