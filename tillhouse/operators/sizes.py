"""Broadcast and partitioning decisions based on Spark's plan statistics, without running a job."""

from __future__ import annotations

from typing import Any

from pyspark.sql import DataFrame

SCANNED_BYTES_PER_TASK = 16 * 1024 * 1024


def fits_broadcast(df: DataFrame) -> bool:
    """Whether Spark expects the rows to be within ``spark.sql.autoBroadcastJoinThreshold``."""
    return (
        _optimized_plan(df).stats().sizeInBytes()
        <= _sql_conf(df).autoBroadcastJoinThreshold()
    )


def inputs_fit_broadcast(df: DataFrame) -> bool:
    """Check if the combined size of the input tables is within the broadcast threshold."""
    return estimate_scan_bytes(df) <= _sql_conf(df).autoBroadcastJoinThreshold()


def choose_shuffle_partitions(df: DataFrame) -> int:
    """``spark.sql.shuffle.partitions``, or fewer if the rows come from small tables.

    This is for shuffles whose partitions adaptive execution can't merge.
    """
    return min(
        _sql_conf(df).numShufflePartitions(),
        max(_default_parallelism(df), _estimate_scan_tasks(df)),
    )


def repartition_small_scan(df: DataFrame) -> DataFrame:
    """Repartition a scan across all cores if it is too small to have one split per core.

    Only worthwhile before work that costs much more per row than the shuffle does.
    """
    return (
        df.repartition(_default_parallelism(df))
        if _estimate_scan_tasks(df) < _default_parallelism(df)
        else df
    )


def estimate_scan_bytes(df: DataFrame) -> int:
    """Estimate the total size in bytes of the tables that ``df`` reads."""
    scans = _optimized_plan(df).collectLeaves()
    return sum(
        scans.apply(index).stats().sizeInBytes() for index in range(scans.size())
    )


def _estimate_scan_tasks(df: DataFrame) -> int:
    return estimate_scan_bytes(df) // SCANNED_BYTES_PER_TASK


def _default_parallelism(df: DataFrame) -> int:
    return df.sparkSession.sparkContext.defaultParallelism


def _optimized_plan(df: DataFrame) -> Any:
    return df._jdf.queryExecution().optimizedPlan()


def _sql_conf(df: DataFrame) -> Any:
    return df.sparkSession._jsparkSession.sessionState().conf()
