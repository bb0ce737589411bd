"""Store a corpus as a single entropy-coded stream of token ids, ordered by document id.

A store is a directory. ``blocks`` holds one Parquet file (shard) per range of documents; each row
is a ``rans``-encoded block with its document ids and lengths. ``manifest.json`` holds the shared
frequency table and each shard's offset in the stream. It is written last, so a store without it is
incomplete. Spark commits the files, so failed tasks are safe to retry.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tillhouse.llm.arrays import to_binary_array, lengths_to_offsets, from_binary_array
from tillhouse.llm.rans import BlockCodec, scale_counts
from tillhouse.llm.tasks import Batches, count_indexes, map_chunks, sanitize_text
from tillhouse.llm.tokenizing import Tokens, library_encoder, broadcast_tokenizer
from tillhouse.sources.files import Folder, escape_glob
from tillhouse.sources.scratch import release, stage

MANIFEST = "manifest.json"
BLOCKS = "blocks"
BLOCK_SCHEMA = (
    "shard long, start_in_shard long, n_tokens long,"
    " doc_ids array<long>, doc_tokens array<long>, payload binary"
)
# Rows are large, so use small row groups to let many tasks read one shard in parallel.
PARQUET_OPTIONS = {
    "parquet.enable.dictionary": "false",
    "parquet.block.size": str(8 * 2**20),
    "parquet.page.size.row.check.min": "1",
}


def write_token_store(
    documents: DataFrame,
    path: str,
    tokenizer_path: str,
    end_id: int,
    block_tokens: int = 2**20,
) -> None:
    """Tokenize each ``text``, append ``end_id`` and write a new store in ascending ``doc_id`` order.

    Documents are sorted and tokenized once into raw blocks. Token frequencies are counted across
    all blocks, then each block is encoded independently. A block takes whole documents until it
    reaches ``block_tokens`` tokens, so a very long document just produces a larger block. Null or
    empty text is stored as ``end_id`` alone. Null document ids sort first, ties are broken by text
    hash, and duplicate rows are kept. Other columns are ignored.
    """
    spark = documents.sparkSession
    definition = broadcast_tokenizer(spark, tokenizer_path)
    max_token_id = max(
        end_id, *Tokenizer.from_str(definition.value).get_vocab().values()
    )
    id_dtype = np.min_scalar_type(max_token_id)

    def tokenize_shard(chunks: Batches) -> Batches:
        encoder = library_encoder(definition.value)
        start = 0
        tokenized = (
            (chunk["doc_id"], encoder.encode(chunk["text"])) for chunk in chunks
        )
        for doc_ids, id_lists in _pack_blocks(tokenized, end_id, block_tokens):
            ids = np.concatenate(id_lists)
            yield pa.record_batch(
                {
                    "shard": [TaskContext.get().partitionId()],
                    "start_in_shard": [start],
                    "n_tokens": [len(ids)],
                    "doc_ids": pa.array([doc_ids], pa.list_(pa.int64())),
                    "doc_tokens": [list(map(len, id_lists))],
                    "payload": [ids.astype(id_dtype).tobytes()],
                }
            )
            start += len(ids)

    def extract_token_ids(chunk: pa.RecordBatch) -> np.ndarray:
        return from_binary_array(chunk["payload"], id_dtype)[0]

    tokenized = map_chunks(_sort_documents(documents), tokenize_shard, BLOCK_SCHEMA)
    raw_blocks_df = stage(tokenized, compression="zstd", **PARQUET_OPTIONS)
    counts = count_indexes(
        raw_blocks_df.select("payload"), extract_token_ids, max_token_id + 1
    )
    frequencies = spark.sparkContext.broadcast(scale_counts(counts))

    def encode_blocks(chunks: Batches) -> Batches:
        codec = BlockCodec(frequencies.value)
        for chunk in chunks:
            id_lists = (
                np.frombuffer(ids, id_dtype) for ids in chunk["payload"].to_pylist()
            )
            encoded = pa.array(map(codec.encode, id_lists), pa.binary())
            yield chunk.drop_columns("payload").append_column("payload", encoded)

    store = Folder(spark, path)
    blocks_df = map_chunks(raw_blocks_df, encode_blocks, BLOCK_SCHEMA)
    blocks_df.write.options(**PARQUET_OPTIONS).parquet(
        store.child(BLOCKS), compression="none"
    )
    release(raw_blocks_df)

    # Collects only one row per shuffle partition.
    shard_sizes = dict(_read_blocks(store).groupBy("shard").sum("n_tokens").collect())
    ordered_sizes = (
        shard_sizes.get(shard, 0) for shard in range(max(shard_sizes, default=0) + 1)
    )
    manifest = {
        "end_id": end_id,
        "shard_starts": list(accumulate(ordered_sizes, initial=0)),
        "frequencies": frequencies.value.tolist(),
    }
    store.create_json(MANIFEST, manifest)


def read_token_store(spark: SparkSession, path: str) -> DataFrame:
    """Read ``(doc_id, start, n_tokens, token_ids)`` for every document, verifying checksums.

    ``start`` is the document's token offset in the stream. An empty store returns no rows.
    """
    blocks_df, frequencies = _open_token_store(spark, path)

    def decode_blocks(chunks: Batches) -> Batches:
        codec = BlockCodec(frequencies.value)
        for block in (row for chunk in chunks for row in chunk.to_pylist()):
            offsets = lengths_to_offsets(block["doc_tokens"])
            yield pa.record_batch(
                {
                    "doc_id": pa.array(block["doc_ids"], pa.int64()),
                    "start": block["start"] + offsets[:-1],
                    "n_tokens": block["doc_tokens"],
                    "token_ids": to_binary_array(
                        codec.decode(block["payload"]), offsets
                    ),
                }
            )

    projected_df = blocks_df.select("start", "doc_ids", "doc_tokens", "payload")
    return map_chunks(
        projected_df,
        decode_blocks,
        "doc_id long, start long, n_tokens long, token_ids binary",
    )


def read_token_range(
    spark: SparkSession, path: str, start: int, stop: int
) -> DataFrame:
    """Read the stream range ``[start, stop)`` as one ``(start, token_ids)`` row per block.

    Decoding starts at the nearest checkpoint, which lets a training run resume mid-stream.
    """
    blocks_df, frequencies = _open_token_store(spark, path)

    def decode_range(chunks: Batches) -> Batches:
        codec = BlockCodec(frequencies.value)
        for block in (row for chunk in chunks for row in chunk.to_pylist()):
            slice_start = max(start, block["start"])
            ids = codec.decode(
                block["payload"], slice_start - block["start"], stop - block["start"]
            )
            yield pa.record_batch(
                {"start": [slice_start], "token_ids": [ids.tobytes()]}
            )

    overlapping_df = blocks_df.filter(
        (F.col("start") < stop) & (F.col("start") + F.col("n_tokens") > start)
    )
    return map_chunks(
        overlapping_df.select("start", "payload"),
        decode_range,
        "start long, token_ids binary",
    )


def _sort_documents(documents: DataFrame) -> DataFrame:
    # The input partition id is the last range key, so duplicates of one row can span shards.
    return (
        documents.select(
            F.col("doc_id").cast("long"), sanitize_text("text").alias("text")
        )
        .withColumns({"tie": F.xxhash64("text"), "origin": F.spark_partition_id()})
        .repartitionByRange("doc_id", "tie", "origin")
        .sortWithinPartitions("doc_id", "tie")
        .select("doc_id", "text")
    )


def _pack_blocks(
    tokenized: Iterator[tuple[pa.Array, Tokens]], end_id: int, block_tokens: int
) -> Iterator[tuple[list[int | None], list[np.ndarray]]]:
    doc_ids, id_lists, token_count = [], [], 0
    for chunk_doc_ids, raw_tokens in tokenized:
        tokens = raw_tokens.ended_with(end_id)
        for doc_id, ids in zip(
            chunk_doc_ids.to_pylist(), np.split(tokens.ids, tokens.bounds[1:-1])
        ):
            doc_ids.append(doc_id)
            id_lists.append(ids)
            token_count += len(ids)
            if token_count >= block_tokens:
                yield doc_ids, id_lists
                doc_ids, id_lists, token_count = [], [], 0
    if doc_ids:
        yield doc_ids, id_lists


def _open_token_store(
    spark: SparkSession, path: str
) -> tuple[DataFrame, Broadcast[list[int]]]:
    """Return the blocks with their global ``start`` offsets, and the broadcast frequency table."""
    store = Folder(spark, path)
    manifest = store.read_json(MANIFEST)
    shard_starts = F.from_json(F.lit(str(manifest["shard_starts"])), "array<long>")
    start = F.get(shard_starts, F.col("shard").cast("int")) + F.col("start_in_shard")
    frequencies = spark.sparkContext.broadcast(manifest["frequencies"])
    return _read_blocks(store).withColumn("start", start), frequencies


def _read_blocks(store: Folder) -> DataFrame:
    return store.spark.read.schema(BLOCK_SCHEMA).parquet(
        escape_glob(store.child(BLOCKS))
    )
