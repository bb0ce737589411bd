"""Intermediate tables, kept in the shared folder that ``spark.checkpoint.dir`` names."""

from __future__ import annotations

import tempfile
import threading
import uuid
import weakref
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from pathlib import Path
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tillhouse.errors import ConfigurationError
from tillhouse.sources.files import Folder

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_scratch_dirs: dict[tuple[str, str], str] = {}
_scratch_dirs_lock = threading.Lock()
_staged_paths: weakref.WeakKeyDictionary[DataFrame, str] = weakref.WeakKeyDictionary()
_staged_in_block: ContextVar[list[DataFrame]] = ContextVar("staged_in_block")


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors. It may only be left unset in local mode."""
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not spark.sparkContext.master.startswith("local"):
        raise ConfigurationError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    return Path(tempfile.gettempdir()).as_uri()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the application's scratch directory, which is deleted on exit."""
    shared_dir = get_shared_dir(spark)
    cache_key = (spark.sparkContext.applicationId, shared_dir)
    with _scratch_dirs_lock:
        if cache_key not in _scratch_dirs:
            _scratch_dirs[cache_key] = Folder(spark, shared_dir).create_temporary(
                "tillhouse"
            )
    return f"{_scratch_dirs[cache_key]}/{prefix}-{uuid.uuid4().hex}"


def stage(rows: DataFrame, **write_options: Any) -> DataFrame:
    """Materialize ``rows`` as a scratch table and return a DataFrame that reads it.

    This truncates the lineage, and the result survives executor loss. It also has accurate size
    statistics, so Spark broadcasts it only if it is small and can otherwise optimize skewed joins.
    """
    spark = rows.sparkSession
    path = new_scratch_path(spark, "stage")
    rows.write.options(**write_options).parquet(path)
    staged_df = spark.read.schema(rows.schema).parquet(path)
    _staged_paths[staged_df] = path
    _staged_in_block.get([]).append(staged_df)
    return staged_df


def release(*dfs: DataFrame) -> None:
    """Delete the files of scratch tables that are no longer needed.

    Only DataFrames returned directly by ``stage`` are affected. Any others are ignored.
    """
    for df in dfs:
        if path := _staged_paths.pop(df, None):
            Folder(df.sparkSession, path).remove()


@contextmanager
def releasing_scratch() -> Iterator[None]:
    """On exit, ``release`` all tables staged in a block or job. It must write its results first."""
    staged_dfs: list[DataFrame] = []
    token = _staged_in_block.set(staged_dfs)
    try:
        yield
    finally:
        _staged_in_block.reset(token)
        release(*staged_dfs)


def stage_with_metric(rows: DataFrame, metric: Column) -> tuple[DataFrame, Any]:
    """Stage ``rows`` and return the result with an aggregate metric observed during the write."""
    observation = Observation()
    staged_df = stage(rows.observe(observation, metric.alias("measure")))
    return staged_df, observation.get["measure"]


def stage_with_count(rows: DataFrame) -> tuple[DataFrame, int]:
    """Stage ``rows`` and return the result with its row count."""
    return stage_with_metric(rows, F.count(F.lit(1)))


@contextmanager
def cached(rows: DataFrame, *, fill: bool = True) -> Iterator[DataFrame]:
    """Persist ``rows`` for reuse within a block, and unpersist on exit.

    Unlike ``stage``, this leaves no files, which suits streaming. Lost partitions are recomputed.
    Pass ``fill=False`` if the block starts by counting the rows, as that also populates the cache.
    """
    rows = rows.persist()
    try:
        if fill:
            # Cache eagerly, or concurrent jobs would hold cores waiting for the same partitions.
            rows.count()
        yield rows
    finally:
        rows.unpersist()
