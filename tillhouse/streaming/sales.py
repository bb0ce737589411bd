"""Streaming jobs over denormalized sales: star schema load, deduplication and running aggregates.

A sale may arrive more than a year late and must still count, so no watermark drops rows or state.
Aggregation state grows with the number of time periods, not with the volume of sales.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import replace

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.dates import month_start
from tillhouse.functions.measures import (
    average_bill,
    to_report_amount,
    coalesce_zero,
    aggregate_sales,
)
from tillhouse.functions.text import clean_text, row_digest
from tillhouse.incremental.star import merge_star
from tillhouse.incremental.totals import aggregate_by_month
from tillhouse.operators.joins import join_dimension, prefilter_dimension, union_all
from tillhouse.schemas import (
    AMOUNT_SUM,
    BIGINT,
    BOOLEAN,
    DATE,
    DIMENSION_TABLES,
    DOUBLE,
    FACT_SALES,
    RAW_SALES,
    TEXT,
    Table,
    columns,
)
from tillhouse.sources.scratch import cached
from tillhouse.sources.warehouse import Batch, Warehouse
from tillhouse.star.entities import CUSTOMER, STORE
from tillhouse.streaming.runner import STATE_PARTITIONS_KEY, StreamJob
from tillhouse.streaming.tables import upsert_rows, merge_aggregates

WINDOW_WEEKS = 4
ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

DISTINCT_SALES = Table("distinct_sales", RAW_SALES.schema)
MONTHLY_SALES = Table(
    "monthly_sales",
    columns(
        period_start=DATE,
        orders_count=BIGINT,
        total_revenue=DOUBLE,
        total_quantity_sold=BIGINT,
        average_order_value=DOUBLE,
    ),
)
STORE_SLIDING_REVENUE = Table(
    "store_sliding_revenue",
    columns(
        store_key=TEXT,
        window_start=DATE,
        window_end=DATE,
        orders_count=BIGINT,
        revenue=DOUBLE,
    ),
)
CUSTOMER_MIX = Table(
    "known_and_new_customer_sales",
    columns(
        period_start=DATE,
        customer_country=TEXT,
        is_known=BOOLEAN,
        orders_count=BIGINT,
        revenue=AMOUNT_SUM,
    ),
)


def star_load() -> StreamJob:
    """Insert each batch's new dimension members and append its sales lines to the fact table."""

    def commit(raw_sales: DataFrame, warehouse: Warehouse, batch: Batch) -> None:
        # The merge starts by counting the rows, which materializes the cache.
        with cached(raw_sales, fill=False) as sales:
            merge_star(sales, warehouse, batch)

    return StreamJob("star_load", RAW_SALES, commit)


def member_line_counts(warehouse: Warehouse) -> DataFrame:
    """Return every member of every dimension with the number of fact rows that reference it.

    The fact table is scanned once for all dimensions. Keys can collide across dimensions, so each
    key is prefixed with its table name until the counts are joined.
    """

    def qualified_key(table: Table) -> Column:
        return F.concat(F.lit(f"{table.name}/"), F.col(table.key).cast("string"))

    members = union_all(
        warehouse.read_or_empty(table).select(qualified_key(table).alias("member"))
        for table in DIMENSION_TABLES
    )
    foreign_keys = [
        qualified_key(table).alias(table.name) for table in DIMENSION_TABLES
    ]
    facts = warehouse.read_or_empty(FACT_SALES)
    references = facts.unpivot(
        ["sale_quantity", "sale_total_price"], foreign_keys, "table", "member"
    )
    key_parts = F.split("member", "/", 2)
    return join_dimension(
        members, aggregate_sales(references, "member"), "lines"
    ).select(
        key_parts[0].alias("table_name"),
        key_parts[1].alias("member_key"),
        coalesce_zero("lines").alias("line_count"),
    )


def distinct_sales() -> StreamJob:
    """Clean, deduplicate and append sales lines, no matter how late a duplicate arrives.

    The state store holds row digests on disk. Streaming deduplication has no map-side combine, so
    each task deduplicates its Arrow batches before the shuffle. This keeps a heavily duplicated
    line from overloading the single task that owns its digest.
    """

    def deduplicate_locally(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for record_batch in record_batches:
            digests = record_batch.column("digest")
            yield record_batch.take(pc.index_in(digests.unique(), digests))

    def prepare(raw_sales: DataFrame) -> DataFrame:
        hashed = clean_text(raw_sales).withColumn(
            "digest", row_digest(RAW_SALES.columns)
        )
        locally_deduplicated = hashed.mapInArrow(deduplicate_locally, hashed.schema)
        return locally_deduplicated.dropDuplicates(["digest"]).drop("digest")

    def commit(new_sales: DataFrame, warehouse: Warehouse, batch: Batch) -> None:
        warehouse.update(append={DISTINCT_SALES: new_sales}, batch=batch)

    return StreamJob(
        "distinct_sales", RAW_SALES, commit, prepare, settings=ROCKSDB_STATE_CONF
    )


def monthly_sales() -> StreamJob:
    """Maintain monthly sales aggregates; a late-arriving sale updates the month it occurred in."""

    def prepare(raw_sales: DataFrame) -> DataFrame:
        return aggregate_by_month(raw_sales).select(
            "period_start",
            F.col("lines").alias("orders_count"),
            to_report_amount("revenue").alias("total_revenue"),
            coalesce_zero("quantity").alias("total_quantity_sold"),
            average_bill().alias("average_order_value"),
        )

    input_cols = ["sale_date", "sale_quantity", "sale_total_price"]
    job = _build_aggregation_job(MONTHLY_SALES, ["period_start"], prepare, input_cols)
    # The state is one row per month, so a few state partitions are enough for any sales volume.
    return replace(job, settings={STATE_PARTITIONS_KEY: "4"})


def store_sliding_revenue() -> StreamJob:
    """Maintain each store's revenue over four-week sliding windows that start every Monday."""

    def prepare(raw_sales: DataFrame) -> DataFrame:
        week_start = F.date_sub("sale_date", F.weekday("sale_date"))
        window_starts = F.array(
            *(F.date_sub(week_start, 7 * i) for i in range(WINDOW_WEEKS))
        )
        windowed_sales = (
            raw_sales.filter(F.col("sale_date").isNotNull())
            .select(STORE.key_column(), "sale_date", "sale_total_price")
            .withColumn("window_start", F.explode(window_starts))
        )
        return windowed_sales.groupBy("store_key", "window_start").agg(
            F.date_add("window_start", 7 * WINDOW_WEEKS).alias("window_end"),
            F.count(F.lit(1)).alias("orders_count"),
            to_report_amount(F.sum("sale_total_price")).alias("revenue"),
        )

    input_cols = [*STORE.identity, "sale_date", "sale_total_price"]
    return _build_aggregation_job(
        STORE_SLIDING_REVENUE, ["store_key", "window_start"], prepare, input_cols
    )


def new_customer_sales(dim_customers: DataFrame) -> StreamJob:
    """Maintain sales by month, country and whether the customer exists in ``dim_customers``.

    Each batch is pre-aggregated to one row per customer and month, so hot keys don't skew the join.
    """
    known_keys = dim_customers.select("customer_key", F.lit(True).alias("known"))
    group_keys = ["period_start", "customer_country", "is_known"]

    def prepare(raw_sales: DataFrame) -> DataFrame:
        month = month_start("sale_date").alias("period_start")
        return clean_text(raw_sales).select(
            CUSTOMER.key_column(), month, "customer_country", "sale_total_price"
        )

    def commit(sales: DataFrame, warehouse: Warehouse, batch: Batch) -> None:
        customer_totals = sales.groupBy(
            "customer_key", "period_start", "customer_country"
        ).agg(
            F.count(F.lit(1)).alias("orders_count"),
            F.sum("sale_total_price").alias("revenue"),
        )
        with cached(customer_totals) as customers:
            joined = join_dimension(
                customers,
                prefilter_dimension(known_keys, customers, customers.count()),
                "known",
            )
            increments = joined.withColumn("is_known", F.isnotnull("known"))
            totals = merge_aggregates(
                warehouse.read_or_empty(CUSTOMER_MIX), increments, group_keys
            )
            warehouse.update(replace={CUSTOMER_MIX: totals}, batch=batch)

    input_cols = [*CUSTOMER.identity, "sale_date", "sale_total_price"]
    return StreamJob("new_customer_sales", RAW_SALES, commit, prepare, input_cols)


def _build_aggregation_job(
    table: Table,
    keys: Sequence[str],
    aggregate: Callable[[DataFrame], DataFrame],
    input_cols: Sequence[str],
) -> StreamJob:
    """Build a job that upserts each batch's updated aggregates into ``table``."""

    def commit(updates: DataFrame, warehouse: Warehouse, batch: Batch) -> None:
        merged = upsert_rows(warehouse.read_or_empty(table), updates, keys)
        warehouse.update(replace={table: merged}, batch=batch)

    return StreamJob(
        table.name, RAW_SALES, commit, aggregate, input_cols, output_mode="update"
    )
