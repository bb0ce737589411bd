"""Entry points for multi-stage jobs over the tables at a source address."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from tillhouse.plans.refresh import Refresh, open_journal
from tillhouse.reports.job import STORE_SALES, TIME_SALES
from tillhouse.schemas import FACT_SALES
from tillhouse.sources.addresses import (
    open_source,
    open_warehouse,
    read_records,
    read_table,
)
from tillhouse.sources.database import Database
from tillhouse.sources.database_settings import (
    DatabaseSettings,
    get_database_setting,
    embedded_url,
)


def refresh_warehouse(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Run the pipeline from CSV records to reports, and summarize the fourteen tables written."""
    warehouse = open_warehouse(spark, target)
    refresh = Refresh(
        warehouse, warehouse, warehouse, open_journal(spark, warehouse.root, source)
    )
    refresh.run(read_records(spark, source))
    return refresh.summary().drop("written_by_run")


def resume_warehouse_refresh(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Refresh from the wide table in two runs, and list which run wrote each table.

    The first run stops after two reports. The second is given only the source and target, and
    resumes from the journal in the target. If an earlier process left a refresh unfinished, that
    counts as the first run.
    """
    wide_source = open_source(spark, source)
    root = open_warehouse(spark, target).root

    def create_run() -> Refresh:
        warehouse = open_warehouse(spark, root)
        return Refresh(
            wide_source, warehouse, warehouse, open_journal(spark, root, source)
        )

    refresh = create_run()
    if refresh.number == 1:
        refresh.run(reports=[TIME_SALES, STORE_SALES])
        refresh = create_run()
    refresh.run()
    return refresh.summary().drop("stage")


def transfer_database_tables(spark: SparkSession, source: str) -> DataFrame:
    """Write the fact table to a database, overwriting any existing copy, and read it back.

    The ``spark.tillhouse.database.*`` settings provide the URL, credentials and ``table``. If no
    URL is set, a local session uses an embedded database.
    """
    url = get_database_setting(spark, "database", "url") or embedded_url(spark)
    database = Database(spark, DatabaseSettings.named(spark, "database", url))
    table = replace(
        FACT_SALES,
        name=get_database_setting(spark, "database", "table", FACT_SALES.name),
    )
    database.replace({table: read_table(spark, source, FACT_SALES)})
    return database.scan(table)
