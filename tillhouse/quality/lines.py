"""Validation and duplicate checks for raw sales rows that would distort the reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.measures import to_report_amount
from tillhouse.functions.text import clean_text, row_digest

# Failure condition per rule. A row counts as unchecked if a missing value makes the condition null.
RULES = {
    "missing_date": "sale_date IS NULL",
    "missing_amount": "sale_total_price IS NULL",
    "missing_quantity": "sale_quantity IS NULL",
    "quantity_not_positive": "sale_quantity <= 0",
    "total_mismatch": "sale_total_price != sale_quantity * product_price",
    "before_release": "sale_date < product_release_date",
    "after_expiry": "sale_date > product_expiry_date",
}

DUPLICATE_REPORT_COLUMNS = (
    "id",
    "sale_date",
    "sale_customer_id",
    "sale_product_id",
    "store_name",
    "sale_total_price",
)


def count_rule_failures(raw_sales: DataFrame) -> DataFrame:
    """Compute checked rows, failed rows and failed revenue for each rule in a single pass."""
    rule_metrics = [
        F.struct(
            F.lit(rule).alias("rule"),
            F.count(F.expr(condition)).alias("checked_rows"),
            F.count_if(F.expr(condition)).alias("failed_rows"),
            to_report_amount(
                F.sum(F.when(F.expr(condition), F.col("sale_total_price")))
            ).alias("failed_revenue"),
        )
        for rule, condition in RULES.items()
    ]
    return raw_sales.agg(F.array(*rule_metrics).alias("outcomes")).select(
        F.inline("outcomes")
    )


def find_duplicate_lines(raw_sales: DataFrame) -> DataFrame:
    """Find duplicate sale lines and the excess revenue they add.

    Duplicates match on all columns after cleaning. Grouping by a digest avoids shuffling full rows.
    """
    excess_revenue = F.col("sale_total_price") * (F.col("copies") - 1)
    return (
        clean_text(raw_sales)
        .groupBy(
            row_digest(raw_sales.columns).alias("digest"), *DUPLICATE_REPORT_COLUMNS
        )
        .agg(F.count(F.lit(1)).alias("copies"))
        .filter(F.col("copies") > 1)
        .select(
            *DUPLICATE_REPORT_COLUMNS,
            "copies",
            excess_revenue.cast("double").alias("excess_revenue"),
        )
    )
