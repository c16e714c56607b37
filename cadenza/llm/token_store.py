"""Token ids of whole documents in Parquet files that can be read selectively.

The store keeps one row per document, in ascending document order over all
files.  Token ids are a list column with a dictionary (a vocabulary has few
distinct ids, so each takes its bit width); ids, offsets and lengths, which rise
slowly, are delta-encoded.  Row groups and pages are kept small, and their
column indexes let a reader fetch the metadata alone, or the tokens of a few
documents, without touching the rest.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cadenza.llm.common import documents_of
from cadenza.llm.encoding import slices, tokenizer_json, with_end, worker_encoder
from cadenza.session import run_folder

# Bytes of a row group and of a page, and rows of a page at most.
ROW_GROUP_BYTES, PAGE_BYTES, PAGE_ROWS = 32 << 20, 256 << 10, 1000

STORE_SCHEMA = "doc_id long, shard int, shard_start long, n_tokens long, tokens array<int>"


def write_token_store(documents: DataFrame, path: str, tokenizer: str | None = None) -> None:
    """Encode every whole text, close it with the end id and write the store at ``path``.

    Documents are ordered by id; rows without an id come first, and rows that
    share an id are ordered by a hash of their text.  A null text is empty: its
    only token is the end id.  Columns other than ``doc_id`` and ``text`` are not
    stored.  An empty table gives a store without rows.
    """
    vocabulary = tokenizer_json(tokenizer)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, shard, before = worker_encoder(vocabulary), TaskContext.get().partitionId(), 0
        for batch in slices(batches, "text"):
            ids, bounds = with_end(*encoder.encode(batch["text"]))
            yield pa.RecordBatch.from_pydict(
                {
                    "doc_id": batch["doc_id"],
                    "shard": pa.array(np.full(len(batch), shard, np.int32)),
                    "shard_start": pa.array(bounds[:-1] + before),
                    "n_tokens": pa.array(np.diff(bounds)),
                    "tokens": pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(ids.astype(np.int32))),
                }
            )
            before += int(bounds[-1])

    order = ["doc_id", "tie"]
    ordered = (
        documents.select(F.col("doc_id").cast("long"), "text", F.xxhash64("text").alias("tie"))
        .repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .select("doc_id", "text")
    )
    (
        ordered.mapInArrow(encode, STORE_SCHEMA)
        .write.option("parquet.writer.version", "v2")
        .option("parquet.enable.dictionary", "false")
        .option("parquet.enable.dictionary#tokens.list.element", "true")
        .option("parquet.block.size", ROW_GROUP_BYTES)
        .option("parquet.page.size", PAGE_BYTES)
        .option("parquet.page.row.count.limit", PAGE_ROWS)
        .option("compression", "zstd")
        .parquet(path)
    )


def read_token_store(spark: SparkSession, path: str) -> DataFrame:
    """Documents of a store: doc_id, start (tokens of all documents before it), n_tokens, tokens.

    Only the columns that are used are read from the files.  The start adds up
    one row per shard, which is all that is broadcast.
    """
    store = spark.read.schema(STORE_SCHEMA).parquet(path)
    earlier = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    shards = (
        store.groupBy("shard")
        .agg(F.sum("n_tokens").alias("total"))
        .select("shard", F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("shard_offset"))
    )
    return store.join(F.broadcast(shards), "shard").select(
        "doc_id", (F.col("shard_offset") + F.col("shard_start")).alias("start"), "n_tokens", "tokens"
    )


def checksums(documents: DataFrame) -> DataFrame:
    """Replace the tokens of each row by the CRC-32 of its ids as little-endian unsigned 32-bit integers."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tokens = batch["tokens"]
            ids = tokens.values.to_numpy(zero_copy_only=False).astype("<u4", copy=False)
            bounds = tokens.offsets.to_numpy()
            crcs = [zlib.crc32(ids[a:b]) for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
            columns = {name: batch[name] for name in ("doc_id", "start", "n_tokens")}
            yield pa.RecordBatch.from_pydict(columns | {"ids_crc32": pa.array(crcs, pa.int64())})

    return documents.select("doc_id", "start", "n_tokens", "tokens").mapInArrow(
        digest, "doc_id long, start long, n_tokens long, ids_crc32 long"
    )


def stored_token_checksums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode all documents into a token store and return each one's place, length and checksum as read back."""
    path = run_folder(spark, "token-store")
    write_token_store(documents_of(spark, data_dir), path)
    return checksums(read_token_store(spark, path))
