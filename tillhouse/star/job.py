"""The batch job that builds and writes the seven star schema tables from raw sales."""

from __future__ import annotations

import logging
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.errors import NoSalesError
from tillhouse.operators.joins import union_all
from tillhouse.schemas import DIM_DATES, FACT_SALES, RAW_SALES, STAR_TABLES
from tillhouse.session import run_concurrently
from tillhouse.sources.scratch import releasing_scratch
from tillhouse.sources.store import RowCounts, Source, Store, Tables
from tillhouse.star.dimensions import date_dimension, dimension
from tillhouse.star.entities import ENTITIES
from tillhouse.star.facts import facts

log = logging.getLogger(__name__)


def build_star_tables(
    raw_sales: DataFrame, after: int = 0, lines: int | None = None
) -> Tables:
    """Build the six dimensions and the fact table, with sale keys starting at ``after + 1``.

    ``lines`` is the row count of ``raw_sales``, if already known.
    """
    builders = {
        **{entity.table: partial(dimension, entity=entity) for entity in ENTITIES},
        DIM_DATES: date_dimension,
        FACT_SALES: partial(facts, after=after, lines=lines),
    }
    return run_concurrently(
        raw_sales.sparkSession, lambda table: builders[table](raw_sales), builders
    )


@releasing_scratch()
def write_star(source: Source, target: Store) -> RowCounts:
    """Overwrite the star schema in ``target`` with one built from the raw sales in ``source``."""
    raw_sales = source.read(RAW_SALES)
    if not (row_count := raw_sales.count()):
        raise NoSalesError(f"{RAW_SALES.name} has no rows")
    written_counts = target.replace(build_star_tables(raw_sales, lines=row_count))
    log.info("read %d sale lines and wrote %s", row_count, written_counts)
    return written_counts


def summarize_star(source: Source) -> DataFrame:
    """Return the row count and the minimum and maximum key of each star schema table."""
    return union_all(
        source.read(table).agg(
            F.lit(table.name).alias("table_name"),
            F.count(F.lit(1)).alias("row_count"),
            F.min(table.key).cast("string").alias("min_key"),
            F.max(table.key).cast("string").alias("max_key"),
        )
        for table in STAR_TABLES
    )
