"""Queries that apply the text and vector operators to whole tables with production settings.

Each query takes a session and a folder containing ``documents``, ``labels``, ``pages`` and
``embeddings`` as ``<name>.parquet``. Token ids are reported as checksums.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm import bpe, packing, token_counts, token_store
from tillhouse.llm.arrays import TOKEN_ID
from tillhouse.llm.exact_search import exact_top_k, quantize
from tillhouse.llm.examples import in_fold
from tillhouse.llm.graph_search import build_graph_index, search_graph_index
from tillhouse.llm.jaccard import JaccardJoin
from tillhouse.llm.quality import fit_quality_model
from tillhouse.llm.shingles import Similarity
from tillhouse.llm.tokenizing import resolve_tokenizer_path
from tillhouse.llm.toxicity import fit_toxicity_model
from tillhouse.llm.urls import ALLOW, BLOCK, UrlRule, classify_urls
from tillhouse.sources.scratch import new_scratch_path

WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_TOKENIZER = "byte_bpe_50k.json"
# The number of folds, and the fold held out to evaluate the classifier.
QUALITY_HOLDOUT = (4, 2)
TOXICITY_HOLDOUT = (5, 0)
QUALITY_THRESHOLD = 0.7
TOXICITY_THRESHOLD = 0.5
URL_RULES = (
    UrlRule(BLOCK, "net"),
    UrlRule(ALLOW, "example.net", "/en/"),
    UrlRule(BLOCK, "example.com", "/de/"),
    UrlRule(ALLOW, "org", "/fr/"),
)


def score_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's quality from its nearest labelled neighbours."""
    documents = read_corpus_table(spark, folder, "documents")
    score = quality_score(documents, read_corpus_table(spark, folder, "labels"))
    return _predict_labels(documents, score, QUALITY_HOLDOUT, QUALITY_THRESHOLD)


def store_token_ids(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Write all documents to an entropy-coded token store, then read it back with checksums."""
    target = target or new_scratch_path(spark, "token-store")
    documents = read_corpus_table(spark, folder, "documents")
    token_store.write_token_store(
        documents, target, resolve_tokenizer_path(WORD_TOKENIZER), end_id=1
    )
    stored = token_store.read_token_store(spark, target)
    return stored.select(
        "doc_id", "start", "n_tokens", F.crc32("token_ids").alias("ids_crc32")
    )


def score_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's toxicity with a classifier trained on weak labels."""
    documents = read_corpus_table(spark, folder, "documents")
    score = toxicity_score(documents, read_corpus_table(spark, folder, "labels"))
    return _predict_labels(documents, score, TOXICITY_HOLDOUT, TOXICITY_THRESHOLD)


def count_paragraph_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's tokens and attribute them to its paragraphs."""
    documents = read_corpus_table(spark, folder, "documents")
    fields = token_counts.split_paragraphs("text")
    return token_counts.count_field_tokens(
        documents, fields, resolve_tokenizer_path(BYTE_TOKENIZER)
    )


def encode_and_decode(spark: SparkSession, folder: str) -> DataFrame:
    """Return digests of each document's byte-pair encoding and of the decoded text."""
    documents = read_corpus_table(spark, folder, "documents")
    return bpe.round_trip(documents, resolve_tokenizer_path(WORD_TOKENIZER)).select(
        "doc_id",
        (F.length("token_ids") / TOKEN_ID.itemsize).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def filter_page_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Classify each page by a matching URL rule, falling back to a language model."""
    classified = classify_urls(read_corpus_table(spark, folder, "pages"), URL_RULES)
    return classified.select(
        "page_id", "host", "path", "rule", "verdict", "rejection_chance"
    )


def pack_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents into 1,024-token sequences and return each piece with its position."""
    pieces = pack_for_pretraining(read_corpus_table(spark, folder, "documents"))
    checksum = F.crc32("token_ids").alias("ids_crc32")
    return pieces.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def link_similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Group documents into connected components by word-trigram Jaccard similarity >= 0.9."""
    documents = read_corpus_table(spark, folder, "documents")
    return JaccardJoin(documents, Similarity(width=3, threshold=0.9)).classes()


def search_exactly(spark: SparkSession, folder: str) -> DataFrame:
    """Find the exact top 5 neighbours of every 50th vector by integer inner product."""
    vectors = read_corpus_table(spark, folder, "embeddings")
    vectors = vectors.select("vec_id", quantize("embedding", 256).alias("embedding"))
    return exact_top_k(vectors.filter(F.col("vec_id") % 50 == 0), vectors, k=5)


def search_graphs(spark: SparkSession, folder: str) -> DataFrame:
    """Find the 20 nearest neighbours of every 20th vector using a graph index of all vectors."""
    vectors = read_corpus_table(spark, folder, "embeddings")
    queries = vectors.filter(F.col("vec_id") % 20 == 0)
    return search_graph_index(build_graph_index(vectors), queries, k=20)


def quality_score(documents: DataFrame, labels: DataFrame) -> Column:
    """Fit a quality model on the training folds and return its score column for ``text``."""
    return fit_quality_model(
        documents, labels.filter(~in_fold(*QUALITY_HOLDOUT))
    ).score("text")


def toxicity_score(documents: DataFrame, labels: DataFrame) -> Column:
    """Fit a toxicity model without the held-out labels and return its score column for ``text``."""
    return fit_toxicity_model(
        documents, labels.filter(~in_fold(*TOXICITY_HOLDOUT))
    ).score("text")


def pack_for_pretraining(documents: DataFrame) -> DataFrame:
    """Pack documents for pre-training, with no loss masking and pieces split to fill gaps."""
    tokenizer_path = resolve_tokenizer_path(BYTE_TOKENIZER)
    return packing.pack_examples(documents, tokenizer_path, end_id=0, fill_gaps=True)


def read_corpus_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def _predict_labels(
    documents: DataFrame, score: Column, holdout: tuple[int, int], threshold: float
) -> DataFrame:
    scored = documents.select(
        "doc_id", in_fold(*holdout).alias("held_out"), score.alias("score")
    )
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
