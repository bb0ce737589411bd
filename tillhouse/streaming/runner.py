"""Run a streaming job from an input directory into a warehouse.

Spark's checkpoint determines which files make up each micro-batch, and the warehouse commits a
batch's table updates together with its batch ID. A batch that Spark replays after a crash is
detected and skipped, so every file takes effect exactly once.
"""

from __future__ import annotations

import math
import posixpath
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field, replace
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillhouse.operators.sizes import estimate_scan_bytes, choose_shuffle_partitions
from tillhouse.schemas import Table
from tillhouse.session import session_settings
from tillhouse.sources.addresses import open_warehouse
from tillhouse.sources.files import escape_glob
from tillhouse.sources.scratch import stage
from tillhouse.sources.store import Source
from tillhouse.sources.warehouse import Batch, Warehouse

# By default Spark silently ignores files more than a week older than the latest one it has seen.
MAX_FILE_AGE = "36500d"
# A stream keeps one state store per shuffle partition and commits each of them on every batch.
STATE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
# Jobs hold each batch in memory, so its size is capped. A file over the cap gets its own batch.
BATCH_BYTES_PER_CORE = 32 * 1024 * 1024


@dataclass(frozen=True)
class StreamJob:
    """A streaming job that reads the ``source`` columns listed in ``uses`` (all by default).

    ``prepare`` transforms the stream, and ``commit`` writes each micro-batch of the result.
    """

    name: str
    source: Table
    commit: Callable[[DataFrame, Warehouse, Batch], object]
    prepare: Callable[[DataFrame], DataFrame] = lambda stream: stream
    uses: Sequence[str] = ("*",)
    output_mode: str = "append"
    settings: Mapping[str, str] = field(default_factory=dict)

    def start(
        self,
        input_dir: str,
        warehouse: Warehouse,
        *,
        every: str | None = None,
        files_per_batch: int | None = None,
        file_pattern: str = "*",
    ) -> StreamingQuery:
        """Start processing the files under ``input_dir``, resuming from the last checkpoint.

        With a trigger interval such as ``every="1 minute"``, the job keeps polling for new files.
        Otherwise it stops after processing all available files. Files whose names don't match
        ``file_pattern`` are left for a later run. Batches are limited by size in bytes, unless
        ``files_per_batch`` is given.
        """
        options = {"recursiveFileLookup": True, "pathGlobFilter": file_pattern}
        if files_per_batch:
            options["maxFilesPerTrigger"] = files_per_batch
        else:
            options["maxBytesPerTrigger"] = _max_batch_bytes(warehouse.spark)
        reader = warehouse.spark.readStream.options(maxFileAge=MAX_FILE_AGE, **options)
        stream = reader.load(
            input_dir, self.source.file_format, self.source.schema
        ).select(*self.uses)

        def commit_once(rows: DataFrame, batch_id: int) -> None:
            batch = Batch(self.name, batch_id)
            warehouse.reload()
            if warehouse.contains(batch):
                # Spark commits a batch's state only if the batch is fully consumed.
                rows.write.format("noop").mode("overwrite").save()
            else:
                self.commit(rows, warehouse, batch)

        # A query copies the session config on start, so the config can be restored immediately.
        with session_settings(warehouse.spark, self.settings):
            return (
                self.prepare(stream)
                .writeStream.outputMode(self.output_mode)
                .foreachBatch(commit_once)
                .option("checkpointLocation", f"{warehouse.root}/_streams/{self.name}")
                .trigger(
                    **({"processingTime": every} if every else {"availableNow": True})
                )
                .start()
            )


def replay(job: StreamJob, source: Source, batches: int = 3) -> Warehouse:
    """Replay a stored table through the job and return a new warehouse containing the output.

    The job stops after the first file, resumes from its checkpoint and processes the other files
    in the remaining batches. More batches are used if those would be too large.
    """
    warehouse = open_warehouse(source.spark, None)
    rows = source.read(job.source).select(*job.uses)
    job = replace(
        job,
        settings={
            STATE_PARTITIONS_KEY: str(choose_shuffle_partitions(rows)),
            **job.settings,
        },
    )
    first_file, *remaining_files = _get_or_write_files(rows, at_least=batches)
    input_dir, file_name = posixpath.split(first_file)
    job.start(
        input_dir, warehouse, file_pattern=escape_glob(file_name)
    ).awaitTermination()
    fits_in_batch = estimate_scan_bytes(rows) <= _max_batch_bytes(source.spark)
    files_per_batch = (
        math.ceil(len(remaining_files) / max(batches - 1, 1)) if fits_in_batch else None
    )
    job.start(input_dir, warehouse, files_per_batch=files_per_batch).awaitTermination()
    return warehouse


def _max_batch_bytes(spark: SparkSession) -> int:
    return BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism


def _get_or_write_files(rows: DataFrame, at_least: int) -> list[str]:
    """Return the input files, staging a copy if they are too few or span multiple directories."""
    files = rows.inputFiles()
    if len(files) < at_least or len({posixpath.dirname(path) for path in files}) > 1:
        num_files = at_least * rows.sparkSession.sparkContext.defaultParallelism
        files = stage(
            rows, maxRecordsPerFile=math.ceil(rows.count() / num_files)
        ).inputFiles()
    return sorted(unquote(path) for path in files)
