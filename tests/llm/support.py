"""Test helpers and small corpora. All texts are synthetic, and the edge cases are deliberate."""

from __future__ import annotations

import functools
import random
from collections.abc import Iterable

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tests.support import SQL_TYPE_NAMES, assert_same_rows
from tillhouse.llm.examples import in_fold
from tillhouse.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER, read_corpus_table
from tillhouse.llm.tokenizing import resolve_tokenizer_path

Row = tuple[int | None, str | None]

WORD_VOCABULARY = resolve_tokenizer_path(WORD_TOKENIZER)
BYTE_VOCABULARY = resolve_tokenizer_path(BYTE_TOKENIZER)
SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo".split()
# Names that the operators use for output and internal columns.
CLASHING_NAMES = (
    "score label key count start length offset host path rule verdict token_ids decoded sections"
    " fields prompt digest bundle node leader text_hash n_shingles component_id shard block rank"
    " dimension tie origin rejected held_back held_out leads _slice"
).split()


def generate_text(seed: int, num_words: int) -> str:
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 3))) for _ in range(num_words)
    )
    return "".join(
        word + rng.choice([" "] * 12 + [", ", ". ", ".\n"]) for word in words
    )


EDGE_CASE_ROWS: list[Row] = [
    (7, generate_text(7, 60)),
    (3, None),
    (4, ""),
    (5, " \t\r\n "),
    (None, "No id, but it's a text."),
    (None, None),
    (-2, "Grüße\u00a0 ΟΔΟΣ İ e\u0301 漢字 🐾 <|endoftext|>\x00 12,5\n\n\nend  "),
    (9, "twice the same row"),
    (9, "twice the same row"),
    (9, "one id, another text"),
    (2**62 + 1, generate_text(1, 30_000)),
    (11, "x" * 20_000),
]


def documents(spark: SparkSession, rows: Iterable[Row]) -> DataFrame:
    """Create a three-partition DataFrame with extra columns that test for name collisions."""
    schema = pa.schema({"doc_id": pa.int64(), "text": pa.string()})
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    return with_clashing_columns(spark.createDataFrame(table).repartition(3))


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(dict.fromkeys(CLASHING_NAMES, F.lit("extra")))


def create_labels_df(
    spark: SparkSession, label_col: str, rows: Iterable[tuple]
) -> DataFrame:
    return with_clashing_columns(
        spark.createDataFrame(list(rows), f"doc_id long, {label_col} int")
    )


def with_flipped_holdout_labels(
    spark: SparkSession, sf_dir: str, label_col: str, holdout: tuple[int, int]
) -> tuple[DataFrame, DataFrame]:
    """Return the repartitioned documents and their labels, with the holdout labels flipped."""
    corpus, labels = (
        read_corpus_table(spark, sf_dir, name) for name in ("documents", "labels")
    )
    flipped = F.when(in_fold(*holdout), 1 - F.col(label_col)).otherwise(
        F.col(label_col)
    )
    return corpus.repartition(5), labels.withColumn(label_col, flipped)


@functools.cache
def library(vocabulary: str) -> Tokenizer:
    return Tokenizer.from_file(vocabulary)


def reference_token_ids(vocabulary: str, text: str | None) -> list[int]:
    return library(vocabulary).encode(text or "", add_special_tokens=False).ids


def unpack_token_ids(token_ids: bytes) -> list[int]:
    return np.frombuffer(token_ids, "<u4").tolist()


def assert_matches_sql(result: DataFrame, sf_dir: str, table: str, sql: str) -> None:
    with duckdb.connect() as connection:
        connection.execute(f"CREATE VIEW {table} AS FROM '{sf_dir}/{table}.parquet'")
        expected = connection.sql(sql)
        duckdb_types = (str(dtype).lower() for dtype in expected.types)
        spark_types = (SQL_TYPE_NAMES.get(dtype, dtype) for dtype in duckdb_types)
        assert result.dtypes == list(zip(expected.columns, spark_types))
        assert_same_rows(result.collect(), expected.fetchall())
