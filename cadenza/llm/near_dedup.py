"""Near-duplicate documents by SimHash, found with an inverted index of fingerprint bytes.

A fingerprint has eight bytes.  Two fingerprints that differ in at most ``d``
bits share at least ``8 - d`` bytes at the same positions.  The index therefore
lists each distinct fingerprint under every choice of ``8 - d`` of its positional
bytes: a pair meets in a list exactly if it reaches the guaranteed number of
shared bytes, so pairs with fewer are never made.  What a list leaves open is
``d`` bytes, so no list can hold more than ``256 ** d`` fingerprints, however
many documents share them.  Pairs that meet are verified by their bit distance.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadenza.llm.common import ID_KEY, TEXT_KEY, documents_of, keep_one_each, landed
from cadenza.llm.components import connected_components

SHINGLE_WORDS, MAX_BITS, SEED = 3, 2, 42
# Which of the bits of each byte value are set, highest bit first.
BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(np.int64)


def simhash(text: str, shingle_words: int = SHINGLE_WORDS) -> int:
    """64-bit SimHash of a text over its word shingles, repeats included, as a signed number.

    A text of fewer words is one shingle; a text without words has fingerprint 0.
    """
    words = text.encode().lower().split()  # bytes: only A-Z and ASCII white space count
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    first = np.concatenate([[0], ends[:-1] + 1])
    last = min(shingle_words, len(words)) - 1
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter(
        (digest(joined[a:b], SEED) for a, b in zip(first.tolist(), ends[last:].tolist(), strict=False)),
        np.uint64,
        len(words) - last,
    )
    columns = hashes.astype(">u8").view(np.uint8).reshape(-1, 8)
    counts = np.concatenate([np.bincount(columns[:, i], minlength=256) @ BITS for i in range(8)])
    return int(np.packbits(2 * counts > len(hashes)).view(">i8")[0])


def fingerprints(documents: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Every row's id, the keys that name the row, and the fingerprint of its whole text (null: empty)."""

    @F.pandas_udf("long")
    def fingerprint(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([simhash(t, shingle_words) for t in texts], dtype="int64")

    text = F.coalesce(F.col("text"), F.lit(""))
    return documents.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.coalesce(F.col("doc_id").cast("string"), F.lit("null")).alias(ID_KEY),
        F.xxhash64(text).alias(TEXT_KEY),
        fingerprint(text).alias("print"),
    )


def byte_masks(max_bits: int) -> list[int]:
    """Signed masks of every choice of bytes that two fingerprints within ``max_bits`` must share."""
    choices = combinations(range(8), 8 - max_bits)
    masks = (sum(0xFF << 8 * byte for byte in choice) for choice in choices)
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def near_pairs(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Pairs a < b of distinct fingerprints (column ``print``) that differ in at most ``max_bits`` bits."""
    index = prints.select(
        "print",
        F.posexplode(F.array(*[F.col("print").bitwiseAND(F.lit(m)) for m in byte_masks(max_bits)])).alias(
            "choice", "shared"
        ),
    )
    lists = index.groupBy("choice", "shared").agg(F.collect_list("print").alias("prints")).where(F.size("prints") > 1)

    def verify(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Look up every fingerprint of a list with up to ``max_bits`` of its open bits flipped."""
        flips: dict[int, np.ndarray] = {}
        masks = byte_masks(max_bits)
        for batch in batches:
            found = [np.zeros((0, 2), np.int64)]
            for choice, members in zip(batch["choice"], batch["prints"], strict=True):
                if choice not in flips:
                    open_bits = [1 << bit for bit in range(64) if not masks[choice] >> bit & 1]
                    some = [sum(c) for n in range(1, max_bits + 1) for c in combinations(open_bits, n)]
                    flips[choice] = np.array(some, np.uint64).view(np.int64)
                own = np.sort(np.asarray(members, np.int64))
                if len(own) <= len(flips[choice]):
                    a, b = np.triu_indices(len(own), 1)
                    near = np.bitwise_count((own[a] ^ own[b]).view(np.uint64)) <= max_bits
                    found.append(np.column_stack([own[a[near]], own[b[near]]]))
                    continue
                for flip in flips[choice]:
                    other = own ^ flip
                    at = np.minimum(np.searchsorted(own, other), len(own) - 1)
                    hit = (own[at] == other) & (own < other)
                    found.append(np.column_stack([own[hit], other[hit]]))
            pairs = np.unique(np.concatenate(found), axis=0)
            yield pd.DataFrame({"a": pairs[:, 0], "b": pairs[:, 1]})

    return lists.mapInPandas(verify, "a long, b long").distinct()


def find_near_copies(
    documents: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS
) -> DataFrame:
    """Every row with its fingerprint and the smallest id reachable over links of at most ``max_bits`` bits.

    Columns: doc_id, print, component_id, kept, and the keys that name the row.
    Copies share a fingerprint and are never paired with each other.  Texts
    without words share fingerprint 0 and are linked like any other.  One row of
    each component is kept: the one with the smallest id, rows without an id
    last.  An empty table gives no rows.
    """
    rows = landed(fingerprints(documents, shingle_words), "fingerprints")
    name = F.struct(F.isnull("doc_id").alias("no_id"), "doc_id", ID_KEY, TEXT_KEY)
    prints = landed(rows.groupBy("print").agg(F.min(name).alias("first")), "distinct-fingerprints")
    roots = connected_components(near_pairs(prints.select("print"), max_bits))
    rooted = prints.join(roots, F.col("node") == F.col("print"), "left").select(
        "print", F.coalesce("root", "print").alias("root"), "first"
    )
    firsts = rooted.groupBy("root").agg(F.min("first").alias("component"))
    components = landed(rooted.join(firsts, "root").select("print", "component"), "fingerprint-components")
    return rows.join(components, "print").select(
        "doc_id",
        "print",
        F.col("component.doc_id").alias("component_id"),
        ((F.col(f"component.{ID_KEY}") == F.col(ID_KEY)) & (F.col(f"component.{TEXT_KEY}") == F.col(TEXT_KEY))).alias("kept"),
        ID_KEY,
        TEXT_KEY,
    )


def drop_near_copies(
    documents: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS
) -> DataFrame:
    """``documents`` with one row of each group of near copies, all columns kept."""
    return keep_one_each(documents, find_near_copies(documents, shingle_words, max_bits).where("kept"))


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-copy group of every document."""
    found = find_near_copies(documents_of(spark, data_dir))
    return found.select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")
