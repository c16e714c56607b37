"""Packing documents into training sequences of equal length and about equal cost.

A sequence costs a linear part (the token-wise layers) and a quadratic part
(attention within each piece).  Long documents first fill whole sequences.  What
remains of each document is then placed in descending length, always in the
sequence with the lowest cost so far that still has room; when no sequence has
room for all of it, it is cut to fill the gaps.  A block of documents therefore
leaves less than one sequence of padding.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadenza.llm.common import documents_of
from cadenza.llm.encoding import slices, tokenizer_json, with_end, worker_encoder

MAX_TOKENS = 1024
# Attention of one token over another, against its linear work in a model of width 1024: 1 / (6 x width).
ATTENTION_COST = 1 / 6144

PIECE_SCHEMA = (
    "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, "
    "sequence_id long, offset long, tokens array<int>"
)


def cost(length: float, attention: float = ATTENTION_COST) -> float:
    """Cost of a piece of ``length`` tokens: linear plus quadratic."""
    return length + attention * length * length


def assign(
    lengths: np.ndarray, capacity: int = MAX_TOKENS, attention: float = ATTENTION_COST
) -> list[tuple[int, int, int, int, int]]:
    """Place texts shorter than a sequence: (text, start in it, length, sequence, offset in the sequence).

    Uses as few sequences as hold all tokens.
    """
    n = -(-int(lengths.sum()) // capacity)
    room, load = np.full(n, capacity), np.zeros(n)
    placed = []
    for text in np.argsort(-lengths, kind="stable"):
        start, left = 0, int(lengths[text])
        while left:
            fits = room >= left
            at = int(np.argmin(np.where(fits, load, np.inf))) if fits.any() else int(np.argmax(room))
            take = min(left, int(room[at]))
            placed.append((int(text), start, take, at, capacity - int(room[at])))
            room[at] -= take
            load[at] += cost(take, attention)
            start, left = start + take, left - take
    return placed


def pieces_of(lengths: np.ndarray, capacity: int = MAX_TOKENS, attention: float = ATTENTION_COST) -> np.ndarray:
    """All pieces of documents with these lengths, by document and start.

    Columns: document, start, length, sequence, offset.
    """
    full = lengths // capacity
    owner = np.repeat(np.arange(len(lengths)), full)
    nth = np.arange(len(owner)) - np.repeat(np.cumsum(full) - full, full)
    whole = np.column_stack(
        [owner, nth * capacity, np.full(len(owner), capacity), np.arange(len(owner)), np.zeros(len(owner), int)]
    )
    rest = np.array(assign(lengths % capacity, capacity, attention), np.int64).reshape(-1, 5)
    rest[:, 1] += (full * capacity)[rest[:, 0]]
    rest[:, 3] += len(owner)
    pieces = np.concatenate([whole, rest])
    return pieces[np.lexsort((pieces[:, 1], pieces[:, 0]))]


def pack_documents(
    documents: DataFrame,
    tokenizer: str | None = None,
    max_tokens: int = MAX_TOKENS,
    attention: float = ATTENTION_COST,
) -> DataFrame:
    """Encode whole texts and pack them: one row per piece, with its tokens and its place in a sequence.

    Each partition packs its own documents in blocks of bounded size, without a
    shuffle; sequence ids carry the partition, so they never clash.  Every token
    lies in exactly one piece.  A null or empty text is one end id.  Rows that
    repeat an id are packed on their own, and rows without an id keep a null id.
    An empty table gives no pieces.
    """
    vocabulary = tokenizer_json(tokenizer)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, sequence = worker_encoder(vocabulary), TaskContext.get().partitionId() << 40
        for batch in slices(batches, "text"):
            ids, bounds = with_end(*encoder.encode(batch["text"]))
            lengths = np.diff(bounds)
            owner, start, length, at, offset = pieces_of(lengths, max_tokens, attention).T
            # By document and start, the pieces lie end to end: their bounds cut the ids as they are.
            cuts = np.concatenate([[0], np.cumsum(length)])
            crcs = [zlib.crc32(ids[a:b]) for a, b in zip(cuts[:-1], cuts[1:], strict=True)]
            yield pa.RecordBatch.from_pydict(
                {
                    "doc_id": batch["doc_id"].take(pa.array(owner)),
                    "start": pa.array(start),
                    "length": pa.array(length),
                    "ids_crc32": pa.array(crcs, pa.int64()),
                    "doc_tokens": pa.array(lengths[owner]),
                    "sequence_id": pa.array(at + sequence),
                    "offset": pa.array(offset),
                    "tokens": pa.ListArray.from_arrays(pa.array(cuts.astype(np.int32)), pa.array(ids.astype(np.int32))),
                }
            )
            sequence += int(at.max()) + 1

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(pack, PIECE_SCHEMA)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of every document lies in sequences of at most 1,024 tokens, with a checksum of its ids."""
    return pack_documents(documents_of(spark, data_dir)).drop("tokens")
