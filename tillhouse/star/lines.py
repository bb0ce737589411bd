"""Joins that enrich fact rows with dimension attributes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.short_keys import hashed_key_join
from tillhouse.schemas import DIM_DATES, FACT_SALES
from tillhouse.sources.store import Source
from tillhouse.star.entities import CUSTOMER, PRODUCT, SELLER, STORE, SUPPLIER

DESCRIPTIVE_COLUMNS = {
    CUSTOMER: ("email", "country"),
    SELLER: ("email",),
    PRODUCT: ("name", "category", "brand"),
    STORE: ("name", "city", "country"),
    SUPPLIER: ("name", "country"),
}


def join_date_dimension(df: DataFrame, dim_dates: DataFrame) -> DataFrame:
    """Inner join the date dimension on ``date_key`` to add the ``date`` column."""
    # Safe to broadcast: the dimension has at most one row per day, regardless of sales volume.
    return df.join(F.broadcast(dim_dates.select("date_key", "date")), "date_key")


def join_lookups(lines: DataFrame, *lookup_dfs: DataFrame) -> DataFrame:
    """Left join fact rows to each lookup table, leaving nulls for unmatched keys."""
    return hashed_key_join(lines, *lookup_dfs, spread_by="sale_key")


def with_product_category(lines: DataFrame, dim_products: DataFrame) -> DataFrame:
    """Add ``product_category`` to the fact rows; it is null for unmatched products."""
    return join_lookups(lines, PRODUCT.lookup(dim_products, "category"))


def flatten(source: Source) -> DataFrame:
    """Denormalize to one row per sale line, replacing the six dimension keys with attributes."""
    lookup_dfs = [
        source.read(DIM_DATES).select(
            "date_key", F.col("date").alias("sale_date"), "weekday"
        ),
        *(
            entity.lookup(source.read(entity.table), *columns)
            for entity, columns in DESCRIPTIVE_COLUMNS.items()
        ),
    ]
    attribute_cols = [
        name for lookup_df in lookup_dfs for name in lookup_df.columns[1:]
    ]
    joined_df = join_lookups(source.read(FACT_SALES), *lookup_dfs)
    return joined_df.select(
        "sale_key", *attribute_cols, "sale_quantity", "sale_total_price"
    )
