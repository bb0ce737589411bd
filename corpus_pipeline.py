"""Four-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a session, the output of the previous stage, and the table directory from which
the classifiers read their labels. All stages but the last only filter rows and preserve every
input column. An empty input produces an empty result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.llm import queries
from tillhouse.llm.jaccard import JaccardJoin
from tillhouse.llm.shingles import Similarity
from tillhouse.sources.scratch import release, stage


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents by their k-NN quality score. Null or empty text scores the mean label."""
    labels = queries.read_corpus_table(spark, sf_dir, "labels")
    return docs.filter(queries.quality_score(docs, labels) >= queries.QUALITY_THRESHOLD)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged by the weakly supervised classifier. Null or empty text is kept."""
    labels = queries.read_corpus_table(spark, sf_dir, "labels")
    return docs.filter(
        queries.toxicity_score(docs, labels) < queries.TOXICITY_THRESHOLD
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest-id row of each near-duplicate cluster. Texts with no words never match."""
    return JaccardJoin(docs, Similarity(width=5, threshold=0.8)).one_of_each()


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each piece's token ids and sequence position. Null text yields only the EOS token."""
    return queries.pack_for_pretraining(docs)


STAGES = [
    ("quality", drop_low_quality),
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet for the next stage."""
    docs = queries.read_corpus_table(spark, sf_dir, "documents")
    for _, apply_stage in STAGES:
        docs, previous_docs = stage(apply_stage(spark, docs, sf_dir)), docs
        release(previous_docs)
    return docs
