"""Detect fully or partly resent files. Loads don't deduplicate, so resends are double-counted."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.ingest.records import is_data_record
from tillhouse.operators.hot_keys import salted_join
from tillhouse.sources.scratch import stage


def find_resent_files(
    records: DataFrame, min_duplicate_ratio: float = 0.5
) -> DataFrame:
    """Find CSV files where at least ``min_duplicate_ratio`` of data records occur in earlier files.

    Each is listed with the original file that contributed the most duplicates. Records are shuffled
    as hashes, and each is joined only to its first occurrence rather than to every other copy.
    """
    file_key = F.struct("folder", "file_name")
    digest_counts = stage(
        records.filter(is_data_record())
        .groupBy(
            F.unhex(F.sha2("record_text", 256)).alias("digest"), file_key.alias("file")
        )
        .agg(
            F.count(F.lit(1)).alias("records"), F.min("arrived_at").alias("arrived_at")
        )
    )
    first_file = F.min_by("file", F.struct("arrived_at", "file")).alias("original")
    originals = stage(digest_counts.groupBy("digest").agg(first_file))

    duplicate_count = F.when(F.col("original") != F.col("file"), F.col("records"))
    sort_key = F.when(
        duplicate_count.isNotNull(), F.struct(-duplicate_count, "original")
    )
    return (
        salted_join(digest_counts, originals, spread_by="file")
        .groupBy("file", "original")
        .agg(F.sum("records").alias("records"))
        .groupBy("file")
        .agg(
            F.sum("records").alias("data_records"),
            F.sum(duplicate_count).alias("repeated_records"),
            F.min_by("original", sort_key).alias("original"),
        )
        .filter(
            F.col("repeated_records") >= min_duplicate_ratio * F.col("data_records")
        )
        .select(
            "file.*",
            "data_records",
            "repeated_records",
            F.col("original.folder").alias("original_folder"),
            F.col("original.file_name").alias("original_file_name"),
        )
    )
