"""Helpers for running NumPy and Arrow code in Spark tasks on size-bounded chunks."""

from __future__ import annotations

import io
import math
import threading
import zipfile
from collections.abc import Callable, Iterable, Iterator
from importlib import resources

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.sources.files import Folder
from tillhouse.sources.scratch import new_scratch_path

Batches = Iterator[pa.RecordBatch]

# Processing a chunk uses tens of bytes of memory per input byte. An oversized row gets its own chunk.
CHUNK_BYTES = 3 * 2**20
CHUNK_ROWS = 2048
BATCH_BYTES = 8 * 2**20
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
COUNTERS_PER_SEGMENT = 2**15
MAX_COLLECTED_ROWS = 128

_applications_with_library: set[str] = set()
_ship_library_lock = threading.Lock()


def sanitize_text(column: Column | str) -> Column:
    """Replace null text with an empty string and invalid UTF-8 with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(column, F.lit("")))


def map_chunks(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Run ``mapInArrow`` on size-bounded chunks, regardless of Spark's batch size."""
    prepare_workers(df.sparkSession)
    return df.mapInArrow(lambda batches: func(rechunk_batches(batches)), schema)


def chunked_arrow_udf(
    func: Callable[[pa.Array], pa.Array], return_type: str
) -> Callable[..., Column]:
    """Create an Arrow UDF that applies ``func`` to a string or binary column chunk by chunk."""
    prepare_workers(SparkSession.active())

    def apply_in_chunks(values: pa.Array) -> pa.Array:
        batch = pa.record_batch({"value": values})
        return pa.concat_arrays(
            [func(chunk["value"]) for chunk in rechunk_batches([batch])]
        )

    return F.arrow_udf(apply_in_chunks, return_type)


def rechunk_batches(batches: Iterable[pa.RecordBatch]) -> Batches:
    """Split batches into chunks based on the byte size of their string and binary columns."""
    for batch in batches:
        row_sizes = np.full(batch.num_rows, CHUNK_BYTES // CHUNK_ROWS, np.int64)
        for column in batch.columns:
            if column.type in (
                pa.string(),
                pa.large_string(),
                pa.binary(),
                pa.large_binary(),
            ):
                row_sizes = np.maximum(
                    row_sizes, pc.binary_length(column).fill_null(0).to_numpy()
                )
        starts = np.flatnonzero(
            np.diff(np.cumsum(row_sizes) // CHUNK_BYTES, prepend=-1)
        )
        for start, stop in zip(starts, [*starts[1:], batch.num_rows]):
            yield batch.slice(start, stop - start)
        pa.default_memory_pool().release_unused()


def count_indexes(
    df: DataFrame, get_indexes: Callable[[pa.RecordBatch], np.ndarray], num_bins: int
) -> np.ndarray:
    """Count how often ``get_indexes`` returns each index in ``[0, num_bins)`` across all rows.

    Each task builds a partial histogram. A second stage sums the histograms by segment, salting
    each segment across several reducers when there are few segments. The driver collects at most
    one row per segment or ``MAX_COLLECTED_ROWS`` rows, whichever is greater.
    """

    def serialize_segments(segments: dict[int, np.ndarray]) -> Batches:
        if segments:
            compressed = [
                zstandard.compress(counts.tobytes(), 1) for counts in segments.values()
            ]
            yield pa.record_batch({"first": list(segments), "counts": compressed})

    def deserialize_counts(counts: bytes) -> np.ndarray:
        return np.frombuffer(zstandard.decompress(counts), np.int64)

    def count_partition(batches: Batches) -> Batches:
        counts = np.zeros(num_bins, np.int64)
        for batch in batches:
            np.add.at(counts, get_indexes(batch), 1)
        offsets = range(0, num_bins, COUNTERS_PER_SEGMENT)
        segments = zip(offsets, np.split(counts, offsets[1:]))
        yield from serialize_segments(
            {offset: segment for offset, segment in segments if segment.any()}
        )

    def merge_counts(batches: Batches) -> Batches:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for row in batch.to_pylist():
                sums[row["first"]] = sums.get(row["first"], 0) + deserialize_counts(
                    row["counts"]
                )
        yield from serialize_segments(sums)

    parallelism = df.sparkSession.sparkContext.defaultParallelism
    num_segments = math.ceil(num_bins / COUNTERS_PER_SEGMENT)
    num_salts = min(max(MAX_COLLECTED_ROWS // num_segments, 1), parallelism)
    segment = (F.col("first") / COUNTERS_PER_SEGMENT).cast("int")
    reducer_id = segment * num_salts + F.pmod(F.hash("counts"), num_salts)
    schema = "first long, counts binary"
    partial_counts_df = map_chunks(df, count_partition, schema)
    shuffled_df = partial_counts_df.repartitionById(
        min(num_segments * num_salts, parallelism), reducer_id
    )
    totals = np.zeros(num_bins, np.int64)
    for offset, counts in map_chunks(shuffled_df, merge_counts, schema).collect():
        totals[offset : offset + COUNTERS_PER_SEGMENT] += deserialize_counts(counts)
    return totals


def prepare_workers(spark: SparkSession) -> None:
    """Ship this library to executors so Python workers can cache tokenizers across tasks.

    Also lower the Arrow batch size from Spark's 64 MB default, unless the session already sets it,
    because an executor holds several copies of each batch.
    """
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, f"{BATCH_BYTES}b")
    with _ship_library_lock:
        app_id = spark.sparkContext.applicationId
        if app_id in _applications_with_library:
            return
        zip_buffer = io.BytesIO()
        with zipfile.ZipFile(zip_buffer, "w", zipfile.ZIP_DEFLATED) as archive:
            entries = [("tillhouse", resources.files("tillhouse"))]
            for name, entry in entries:
                if entry.is_dir():
                    entries += [
                        (f"{name}/{child.name}", child) for child in entry.iterdir()
                    ]
                elif name.endswith(".py"):
                    archive.writestr(name, entry.read_bytes())
        folder = Folder(spark, new_scratch_path(spark, "library"))
        folder.create_file("tillhouse-tasks.zip", zip_buffer.getvalue())
        spark.sparkContext.addPyFile(folder.child("tillhouse-tasks.zip"))
        _applications_with_library.add(app_id)
