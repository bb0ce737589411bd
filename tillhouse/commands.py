"""CLI subcommand handlers. Any result that a handler returns is printed as JSON."""

from __future__ import annotations

import inspect
from argparse import Namespace
from functools import partial
from typing import Any

from pyspark.sql import SparkSession

from tillhouse.catalog import discover_queries
from tillhouse.errors import ConfigurationError
from tillhouse.incremental.batches import compute_fingerprint
from tillhouse.incremental.star import merge_star
from tillhouse.ingest.job import load_folders, load_valid_records
from tillhouse.plans.refresh import STAGE_TABLES, Refresh, open_journal
from tillhouse.plans.transfer import transfer as transfer_tables
from tillhouse.publish import documents, graphs, wide_columns
from tillhouse.reports.job import REPORTS, write_reports
from tillhouse.schemas import DIM_CUSTOMERS, RAW_SALES
from tillhouse.sources.addresses import (
    DATABASE_PREFIX,
    open_source,
    open_store,
    open_warehouse,
    read_records,
    read_table,
)
from tillhouse.sources.scratch import get_shared_dir
from tillhouse.sources.store import RowCounts
from tillhouse.sources.warehouse import Batch
from tillhouse.star.job import write_star
from tillhouse.streaming import records, sales

TABLES = {table.name: table for tables in STAGE_TABLES.values() for table in tables}
REPORT_DATA_MODELS = {
    "documents": documents.collection_tables,
    "key-values": documents.key_value_tables,
    "wide-columns": wide_columns.wide_column_tables,
    "entities": graphs.report_graph_tables,
}
SALES_GRAPH = "sales-graph"
STREAMS = {
    "csv-ingest": records.with_csv_source(records.csv_ingest()),
    "csv-late-sales": records.with_csv_source(records.late_sale_routing()),
    "star": sales.star_load(),
    "distinct": sales.distinct_sales(),
    "monthly": sales.monthly_sales(),
    "store-windows": sales.store_sliding_revenue(),
}
NEW_CUSTOMERS = "new-customers"


def load(spark: SparkSession, args: Namespace) -> RowCounts:
    """Load directories of CSV files into the raw sales table."""
    job = (
        load_valid_records
        if args.quarantine
        else partial(load_folders, strict=args.strict)
    )
    return job(read_records(spark, args.source), open_store(spark, args.target))


def star(spark: SparkSession, args: Namespace) -> RowCounts:
    """Build the six dimensions and the fact table from the raw sales table."""
    return write_star(open_source(spark, args.source), open_store(spark, args.target))


def reports(spark: SparkSession, args: Namespace) -> RowCounts:
    """Build the six reports from the star schema."""
    return write_reports(
        open_source(spark, args.source), open_store(spark, args.target)
    )


def refresh(spark: SparkSession, args: Namespace) -> RowCounts:
    """Run the load, star schema and report stages in order, resuming any incomplete run."""
    star_target = args.star_target or args.target
    locations = (args.target, star_target, args.report_target or star_target)
    stores = {location: open_store(spark, location) for location in locations}
    target_dirs = (
        location for location in locations if not location.startswith(DATABASE_PREFIX)
    )
    database = args.target.removeprefix(DATABASE_PREFIX)
    journal_dir = (
        args.journal
        or next(target_dirs, None)
        or f"{get_shared_dir(spark)}/tillhouse-{database}"
    )
    journal = open_journal(spark, journal_dir, args.source, afresh=args.afresh)
    pipeline = Refresh(*map(stores.get, locations), journal)
    return pipeline.run(read_records(spark, args.source), strict=args.strict)


def merge(spark: SparkSession, args: Namespace) -> list[dict[str, Any]]:
    """Merge raw sales into a warehouse's star schema, exactly once per batch."""
    raw_sales = read_table(spark, args.source, RAW_SALES)
    batch = Batch(f"star from {args.batch or compute_fingerprint(raw_sales)}")
    merge_stats = merge_star(raw_sales, open_warehouse(spark, args.target), batch)
    return [table_stats._asdict() for table_stats in merge_stats]


def publish(spark: SparkSession, args: Namespace) -> RowCounts:
    """Convert stored reports or star schema sales to a NoSQL or graph data model."""
    source = open_source(spark, args.source)
    if args.shape == SALES_GRAPH:
        output_tables = graphs.build_sales_graph_tables(source)
    else:
        report_dfs = {report: source.read(report.table) for report in REPORTS}
        output_tables = REPORT_DATA_MODELS[args.shape](report_dfs)
    return open_warehouse(spark, args.target).replace(output_tables)


def transfer(spark: SparkSession, args: Namespace) -> RowCounts:
    """Copy tables between extracts, warehouses and databases."""
    source = open_source(spark, args.source)
    target = open_store(spark, args.target)
    return transfer_tables(
        source, target, map(TABLES.get, args.tables), append=args.append
    )


def stream(spark: SparkSession, args: Namespace) -> RowCounts:
    """Stream incoming files into tables: CSV for the csv jobs, otherwise raw sales in Parquet."""
    if args.job != NEW_CUSTOMERS:
        job = STREAMS[args.job]
    elif args.known:
        job = sales.new_customer_sales(read_table(spark, args.known, DIM_CUSTOMERS))
    else:
        raise ConfigurationError(f"{NEW_CUSTOMERS} needs --known")
    warehouse = open_warehouse(spark, args.target)
    trigger_options = {"every": args.every, "files_per_batch": args.files_per_batch}
    job.start(args.source, warehouse, **trigger_options).awaitTermination()
    return {table.name: warehouse.row_count(table) for table in warehouse.tables()}


def compact(spark: SparkSession, args: Namespace) -> RowCounts:
    """Compact tables that appends have fragmented across too many directories."""
    warehouse = open_warehouse(spark, args.target)
    fragmented = [
        table
        for table in warehouse.tables()
        if len(warehouse.folders(table)) > args.folders
    ]
    return transfer_tables(warehouse, warehouse, fragmented) if fragmented else {}


def tables(spark: SparkSession, args: Namespace) -> dict[str, Any]:
    """List a warehouse's tables, their directories, and any superseded directories."""
    warehouse = open_warehouse(spark, args.source)
    table_info = {
        table.name: {
            "rows": warehouse.row_count(table),
            "folders": warehouse.folders(table),
        }
        for table in warehouse.tables()
    }
    return {
        "version": warehouse.version,
        "tables": table_info,
        "superseded": warehouse.superseded(),
    }


def query(spark: SparkSession, args: Namespace) -> None:
    """Run a named query and show its first rows, or write the result to a new Parquet directory."""
    query_fn = discover_queries()[args.name]
    if args.keep_in:
        if "target" not in inspect.signature(query_fn).parameters:
            raise ConfigurationError(f"{args.name} has no tables to keep")
        query_fn = partial(query_fn, target=args.keep_in)
    result = query_fn(spark, args.source)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(args.rows, truncate=40)


def format_query_list() -> str:
    """Format one line per query with its name and docstring summary."""
    return "\n".join(
        f"  {name:<30} {inspect.getdoc(query_fn).splitlines()[0]}"
        for name, query_fn in discover_queries().items()
    )
