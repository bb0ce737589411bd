"""Incremental reports backed by exact stored totals that are updated with each batch.

The fact table is scanned once, to initialize the totals. Results match a full rebuild.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.dates import month_start
from tillhouse.functions.measures import (
    MEASURES,
    to_report_amount,
    coalesce_zero,
    aggregate_sales,
    sum_measures,
)
from tillhouse.operators.joins import union_all
from tillhouse.operators.ordered import dense_rank
from tillhouse.reports.periods import monthly_totals, with_monthly_metrics
from tillhouse.reports.products import SALES_RANK_COLUMNS, product_totals
from tillhouse.schemas import (
    AMOUNT_SUM,
    BIGINT,
    DATE,
    INT,
    TEXT,
    Required,
    Table,
    columns,
)
from tillhouse.sources.warehouse import Batch, Warehouse
from tillhouse.star.entities import PRODUCT

# In both tables ``added_lines`` and ``previous_rank`` describe the latest merge.
MONTH_TOTALS = Table(
    "month_totals",
    columns(
        period_start=Required(DATE),
        lines=Required(BIGINT),
        bills=Required(BIGINT),
        quantity=BIGINT,
        revenue=AMOUNT_SUM,
        added_lines=Required(BIGINT),
    ),
)
PRODUCT_TOTALS = Table(
    "product_totals",
    columns(
        product_key=Required(TEXT),
        quantity=BIGINT,
        revenue=AMOUNT_SUM,
        added_lines=Required(BIGINT),
        product_sales_rank=Required(INT),
        previous_rank=INT,
    ),
)


def initialize_month_totals(
    fact_sales: DataFrame, dim_dates: DataFrame, warehouse: Warehouse
) -> None:
    """Create the monthly totals table from the star schema if it does not exist."""
    if not warehouse.has(MONTH_TOTALS):
        totals = monthly_totals(fact_sales, dim_dates).withColumn(
            "added_lines", F.lit(0)
        )
        warehouse.replace({MONTH_TOTALS: totals})


def aggregate_by_month(raw_sales: DataFrame) -> DataFrame:
    """Aggregate the additive measures by month, excluding rows with a null sale date."""
    dated_sales = raw_sales.filter(F.col("sale_date").isNotNull())
    return aggregate_sales(dated_sales, month_start("sale_date").alias("period_start"))


def merge_month_totals(
    raw_sales: DataFrame, warehouse: Warehouse, batch: Batch
) -> None:
    """Merge a batch into the monthly totals. Late-arriving rows update the month of the sale."""
    if warehouse.contains(batch):
        return
    existing_totals = warehouse.read_or_empty(MONTH_TOTALS).withColumn(
        "added_lines", F.lit(0)
    )
    batch_totals = aggregate_by_month(raw_sales).withColumn(
        "added_lines", F.col("lines")
    )
    combined = union_all([existing_totals, batch_totals])
    merged = combined.groupBy("period_start").agg(
        *sum_measures(*MEASURES, "added_lines")
    )
    warehouse.update(replace={MONTH_TOTALS: merged}, batch=batch)


def build_monthly_report(warehouse: Warehouse) -> DataFrame:
    """Build the monthly report from stored totals, with each month's action in the latest merge."""
    action = (
        F.when(F.col("added_lines") == 0, "kept")
        .when(F.col("added_lines") == F.col("lines"), "inserted")
        .otherwise("updated")
    )
    return with_monthly_metrics(warehouse.read(MONTH_TOTALS)).select(
        "period_start",
        "orders_count",
        "added_lines",
        "total_revenue",
        "average_order_value",
        "previous_month_revenue",
        "yearly_total_revenue",
        action.alias("action"),
    )


def initialize_product_totals(fact_sales: DataFrame, warehouse: Warehouse) -> None:
    """Create the ranked product totals table from the fact table if it does not exist."""
    if not warehouse.has(PRODUCT_TOTALS):
        ranked = dense_rank(
            product_totals(fact_sales), "product_sales_rank", SALES_RANK_COLUMNS
        )
        initial_values = {
            "added_lines": F.lit(0),
            "previous_rank": F.col("product_sales_rank"),
        }
        warehouse.replace({PRODUCT_TOTALS: ranked.withColumns(initial_values)})


def merge_product_totals(
    raw_sales: DataFrame, warehouse: Warehouse, batch: Batch
) -> None:
    """Merge a batch into the product totals and recompute the ranks."""
    if warehouse.contains(batch):
        return
    batch_totals = aggregate_sales(raw_sales, PRODUCT.key_column())
    merged = (
        union_all([warehouse.read_or_empty(PRODUCT_TOTALS), batch_totals])
        .groupBy("product_key")
        .agg(
            *sum_measures("quantity", "revenue"),
            coalesce_zero(F.sum("lines")).alias("added_lines"),
            F.max("product_sales_rank").alias("previous_rank"),
        )
    )
    ranked = dense_rank(merged, "product_sales_rank", SALES_RANK_COLUMNS)
    warehouse.update(replace={PRODUCT_TOTALS: ranked}, batch=batch)


def get_rank_changes(warehouse: Warehouse) -> DataFrame:
    """Return each product's totals, rank and rank change in the latest merge."""
    return warehouse.read(PRODUCT_TOTALS).select(
        "product_key",
        "added_lines",
        coalesce_zero("quantity").alias("total_quantity_sold"),
        to_report_amount("revenue").alias("total_revenue"),
        "product_sales_rank",
        "previous_rank",
        (F.col("previous_rank") - F.col("product_sales_rank")).alias("places_gained"),
    )
