"""The fact table: one row per sale line."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.dates import date_key
from tillhouse.operators.numbering import with_global_row_number
from tillhouse.schemas import FACT_SALES
from tillhouse.star.entities import ENTITIES

# Sale key sort order. With the tie-breakers it covers every column, so reruns are deterministic.
SALE_SORT_COLUMNS = (
    "source_row_id",
    "date_key",
    "sale_customer_id",
    "sale_seller_id",
    "sale_product_id",
    "sale_quantity",
    "sale_total_price",
)
TIE_BREAK_COLUMNS = (*(entity.key for entity in ENTITIES), "product_price")


def facts(raw_sales: DataFrame, after: int = 0, lines: int | None = None) -> DataFrame:
    """Build fact rows with dimension keys and consecutive sale keys starting at ``after + 1``."""
    key_cols = {entity.key: entity.key_column() for entity in ENTITIES}
    keyed_df = raw_sales.withColumns(
        {"source_row_id": F.col("id"), "date_key": date_key("sale_date"), **key_cols}
    ).select(*SALE_SORT_COLUMNS, *TIE_BREAK_COLUMNS)
    numbered_df = with_global_row_number(
        keyed_df, "sale_key", SALE_SORT_COLUMNS, TIE_BREAK_COLUMNS, after, total=lines
    )
    return FACT_SALES.shape(numbered_df)
