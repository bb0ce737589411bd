"""Size-limited samples of labelled text for training classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.tasks import sanitize_text


def in_fold(num_folds: int, fold: int) -> Column:
    """Test fold membership by the CRC-32 of ``doc_id`` as a string. Null ids are in no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def sample_labelled_documents(
    documents_df: DataFrame, labels_df: DataFrame, label_col: str, limit: int
) -> DataFrame:
    """Return ``(key, text, label)`` for up to ``limit`` labelled documents, deduplicated by text.

    Documents are sampled by a hash of ``doc_id``, so the sample doesn't depend on partitioning.
    Null labels and labels with no matching document are dropped. Conflicting labels for a document
    or text are averaged. If an id has several texts, the lexicographically smallest is used.
    """
    sampled_labels_df = (
        labels_df.filter(F.col(label_col).isNotNull())
        .groupBy("doc_id")
        .agg(F.avg((F.col(label_col).cast("double") > 0).cast("double")).alias("label"))
        .join(documents_df.select("doc_id").distinct(), "doc_id")
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(limit)
    )
    return (
        documents_df.select("doc_id", "text")
        .join(F.broadcast(sampled_labels_df), "doc_id")
        .groupBy("doc_id", "label")
        .agg(F.min(sanitize_text("text")).alias("text"))
        .groupBy("text")
        .agg(F.avg("label").alias("label"))
        .select(F.xxhash64("text").alias("key"), "text", "label")
    )
