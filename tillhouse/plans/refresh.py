"""Resumable full refresh that runs the load, star schema and report stages in order."""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.ingest.job import load_folders
from tillhouse.operators.joins import union_all
from tillhouse.reports.job import REPORTS, Report, total_amount, write_reports
from tillhouse.schemas import FACT_SALES, RAW_SALES, STAR_TABLES, Table
from tillhouse.sources.files import Folder
from tillhouse.sources.store import RowCounts, Source, Store
from tillhouse.star.job import write_star

log = logging.getLogger(__name__)

JOURNALS_DIR = "_refreshes"
SOURCE_ENTRY = "source.json"
STAGE_TABLES = {
    "load": (RAW_SALES,),
    "star": STAR_TABLES,
    "reports": tuple(report.table for report in REPORTS),
}
AMOUNT_COLUMNS = {
    RAW_SALES: "sale_total_price",
    FACT_SALES: "sale_total_price",
    **{report.table: report.revenue for report in REPORTS},
}


def open_journal(
    spark: SparkSession, place: str, source: str, *, afresh: bool = False
) -> str:
    """Return the URI of the journal under the directory ``place`` for a refresh from ``source``.

    Reuse the latest journal if it is unfinished and has the same source, unless ``afresh`` is set.
    Otherwise create a new one.
    """
    journals = Folder(spark, f"{place.rstrip('/')}/{JOURNALS_DIR}")
    source_uri = source.rstrip("/")
    names = journals.names()
    if names and not afresh:
        latest = Folder(spark, journals.child(names[-1]))
        is_unfinished = latest.has(SOURCE_ENTRY) and not latest.has("reports.json")
        if is_unfinished and latest.read_json(SOURCE_ENTRY) == source_uri:
            return latest.uri
    journal = Folder(
        spark, journals.child(f"{1 + max(map(int, names), default=0):010d}")
    )
    journal.create_json(SOURCE_ENTRY, source_uri)
    return journal.uri


class Refresh:
    """A single run of a refresh. Each stage reads the previous stage's output.

    The ``journal`` directory identifies the refresh and records its runs and completed stages. If
    it already has entries, the run resumes: it skips completed stages and reruns the first
    incomplete one in full. To rebuild everything, use a new journal.
    """

    def __init__(
        self, wide: Source | Store, star: Store, reports: Store, journal: str
    ) -> None:
        self._stores = {"load": wide, "star": star, "reports": reports}
        self._journal = Folder(star.spark, journal)
        self.number = 1 + sum(name.startswith("run-") for name in self._journal.names())
        application_id = star.spark.sparkContext.applicationId
        self._journal.create_json(
            f"run-{self.number}.json", {"application": application_id}
        )

    def run(
        self,
        records: DataFrame | None = None,
        reports: Iterable[Report] = REPORTS,
        *,
        strict: bool = False,
    ) -> RowCounts:
        """Run the pending stages from CSV ``records``, or from the existing wide table if omitted.

        Running a subset of ``reports`` leaves that stage pending for the next run. Returns the row
        counts of the tables written by this run. ``strict`` is passed to ``load_folders``.
        """
        wide, star, target = self._stores.values()
        reports, row_counts = tuple(reports), {}
        if records is not None:
            row_counts |= self._stage(
                "load", lambda: load_folders(records, wide, strict=strict)
            )
        row_counts |= self._stage("star", lambda: write_star(wide, star))
        is_full_run = set(reports) == set(REPORTS)
        return row_counts | self._stage(
            "reports", lambda: write_reports(star, target, reports), is_full_run
        )

    def summary(self) -> DataFrame:
        """List each completed stage's tables with row count, revenue and the run that wrote it."""
        completed = {
            stage: run for stage in STAGE_TABLES if (run := self._finished_by(stage))
        }
        return union_all(
            self._table_summary(stage, table, run)
            for stage, run in completed.items()
            for table in STAGE_TABLES[stage]
        )

    def _stage(
        self, stage: str, job: Callable[[], RowCounts], mark_complete: bool = True
    ) -> RowCounts:
        if previous_run := self._finished_by(stage):
            log.info("stage %s was finished by run %d", stage, previous_run)
            return {}
        row_counts = job()
        if mark_complete:
            self._journal.create_json(
                f"{stage}.json", {"run": self.number, "rows": row_counts}
            )
        return row_counts

    def _finished_by(self, stage: str) -> int | None:
        entry = f"{stage}.json"
        return (
            self._journal.read_json(entry)["run"] if self._journal.has(entry) else None
        )

    def _table_summary(self, stage: str, table: Table, run: int) -> DataFrame:
        amount_col = AMOUNT_COLUMNS.get(table)
        return (
            self._stores[stage]
            .read(table)
            .agg(
                F.lit(stage).alias("stage"),
                F.lit(table.name).alias("table_name"),
                F.count(F.lit(1)).alias("row_count"),
                F.lit(run).alias("written_by_run"),
                (
                    total_amount(amount_col)
                    if amount_col
                    else F.lit(None).cast("double")
                ).alias("revenue"),
            )
        )
