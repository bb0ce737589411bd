"""Job that builds the six report tables from the star schema and writes them."""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse import schemas
from tillhouse.functions.measures import to_report_amount
from tillhouse.operators.joins import union_all
from tillhouse.reports.customers import customer_report
from tillhouse.reports.periods import time_report
from tillhouse.reports.products import product_report, product_sales_totals
from tillhouse.reports.ratings import quality_report
from tillhouse.reports.stores import store_report
from tillhouse.reports.suppliers import supplier_report
from tillhouse.session import run_once, run_concurrently
from tillhouse.sources.scratch import releasing_scratch, stage
from tillhouse.sources.store import RowCounts, Source, Store

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Report:
    """A report table and the names of its rank, grouping and revenue columns."""

    table: schemas.Table
    rank: str | None
    group: str
    revenue: str = "total_revenue"

    @property
    def name(self) -> str:
        return self.table.name

    @property
    def group_kind(self) -> str:
        """The grouping type: ``category``, ``country`` or ``year``."""
        return self.group.split("_")[-1]

    def row_id(self) -> Column:
        """Return the row's dimension key or month start date, cast to string."""
        return F.col(self.table.key).cast("string")


PRODUCT_SALES = Report(
    schemas.REPORT_PRODUCT_SALES, "product_sales_rank", "product_category"
)
CUSTOMER_SALES = Report(
    schemas.REPORT_CUSTOMER_SALES,
    "customer_sales_rank",
    "customer_country",
    revenue="total_purchase_amount",
)
TIME_SALES = Report(schemas.REPORT_TIME_SALES, None, "year")
STORE_SALES = Report(schemas.REPORT_STORE_SALES, "store_sales_rank", "store_country")
SUPPLIER_SALES = Report(
    schemas.REPORT_SUPPLIER_SALES, "supplier_sales_rank", "supplier_country"
)
PRODUCT_QUALITY = Report(
    schemas.REPORT_PRODUCT_QUALITY, "highest_rating_rank", "product_category"
)
REPORTS = (
    PRODUCT_SALES,
    CUSTOMER_SALES,
    TIME_SALES,
    STORE_SALES,
    SUPPLIER_SALES,
    PRODUCT_QUALITY,
)


def build_reports(
    star: Source, reports: Iterable[Report] = REPORTS
) -> dict[Report, DataFrame]:
    """Build the reports concurrently. The two product reports share one fact table scan."""
    facts = star.read(schemas.FACT_SALES)
    get_product_sales = run_once(
        lambda: stage(product_sales_totals(facts, star.read(schemas.DIM_PRODUCTS)))
    )
    builders: dict[Report, Callable[[], DataFrame]] = {
        PRODUCT_SALES: lambda: product_report(get_product_sales()),
        CUSTOMER_SALES: lambda: customer_report(
            facts, star.read(schemas.DIM_CUSTOMERS)
        ),
        TIME_SALES: lambda: time_report(facts, star.read(schemas.DIM_DATES)),
        STORE_SALES: lambda: store_report(facts, star.read(schemas.DIM_STORES)),
        SUPPLIER_SALES: lambda: supplier_report(
            facts, star.read(schemas.DIM_SUPPLIERS)
        ),
        PRODUCT_QUALITY: lambda: quality_report(get_product_sales()),
    }
    return run_concurrently(star.spark, lambda report: builders[report](), reports)


@releasing_scratch()
def write_reports(
    star: Source, target: Store, reports: Iterable[Report] = REPORTS
) -> RowCounts:
    """Overwrite the report tables in ``target``."""
    report_dfs = build_reports(star, reports)
    row_counts = target.replace({report.table: df for report, df in report_dfs.items()})
    log.info("wrote %s", row_counts)
    return row_counts


def total_amount(column: str) -> Column:
    """Sum a monetary column using exact decimal arithmetic, even if it is stored as a double."""
    return to_report_amount(F.sum(F.col(column).cast(schemas.AMOUNT_SUM)))


def summarize_reports(reports: Source) -> DataFrame:
    """Return the row count, total revenue and maximum rank of each stored report."""
    return union_all(
        reports.read(report.table).agg(
            F.lit(report.name).alias("table_name"),
            F.count(F.lit(1)).alias("row_count"),
            total_amount(report.revenue).alias("revenue"),
            (F.max(report.rank) if report.rank else F.lit(None))
            .cast("int")
            .alias("last_rank"),
        )
        for report in REPORTS
    )
