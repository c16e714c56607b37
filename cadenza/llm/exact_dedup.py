"""Exact de-duplication by merging sorted runs of text digests up a tree.

Every input partition becomes one run: its documents' digests with their ids,
sorted.  In each round, groups of neighbouring runs merge into one, keeping for
each digest the smallest id and the number of rows.  A text that fills a third
of the corpus thus shrinks to one entry per run before anything is exchanged,
and never gathers in one task.  Runs stay spread over the cluster by digest, so
even the last merge has no single reader.

Equal digests are verified at every level: an entry also carries the length and
an independent hash of the text, and entries merge only if all three agree.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadenza.llm.common import ID_KEY, TEXT_KEY, documents_of, keep_one_each, landed

# Runs that merge into one in each round.
FAN_IN = 8
# What must agree for two texts to count as equal.
SAME_TEXT = ["digest", "length", "check"]
WHITE_SPACE = r"[\x20\x09-\x0D]+"


def digest_runs(documents: DataFrame) -> DataFrame:
    """One entry per row with the digest of its text, each partition sorted by digest.

    Runs of white space count as one space, and null as an empty text.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    return (
        documents.select(
            F.col("doc_id").cast("long").alias("doc_id"),
            F.coalesce(F.col("doc_id").cast("string"), F.lit("null")).alias(ID_KEY),
            F.xxhash64(text).alias(TEXT_KEY),
            F.regexp_replace(text, WHITE_SPACE, " ").alias("normal"),
        )
        .select(
            "doc_id",
            ID_KEY,
            TEXT_KEY,
            F.unhex(F.sha2(F.col("normal").cast("binary"), 256)).alias("digest"),
            F.length("normal").alias("length"),
            F.xxhash64("normal").alias("check"),
            F.spark_partition_id().alias("run"),
            F.monotonically_increasing_id().alias("position"),
        )
        .sortWithinPartitions("digest")
    )


def merge_runs(runs: DataFrame, fan_in: int = FAN_IN) -> DataFrame:
    """Merge all runs in rounds: for each distinct text its first row and its number of rows.

    The first row has the smallest id; rows without an id come last, and rows
    that repeat an id are ordered by their position in the input.
    """
    last = runs.agg(F.max("run")).first()[0] or 0
    merged = runs.select(
        *SAME_TEXT,
        "run",
        F.struct(F.isnull("doc_id").alias("no_id"), "doc_id", "position").alias("first"),
        F.lit(1).cast("long").alias("group_size"),
    )
    while True:
        merged = merged.groupBy(*SAME_TEXT, F.floor(F.col("run") / fan_in).alias("run")).agg(
            F.min("first").alias("first"), F.sum("group_size").alias("group_size")
        )
        last //= fan_in
        if not last:
            return merged.drop("run")


def find_copies(documents: DataFrame, fan_in: int = FAN_IN) -> DataFrame:
    """Every row of ``documents`` with the id of the row that stays in its place.

    Columns: doc_id, keep_id, group_size, kept, text_sha256, and the keys that
    name the row.  Of equal texts exactly one row is kept, also among rows that
    repeat an id or have none.  An empty table gives no rows.
    """
    runs = landed(digest_runs(documents), "digest-runs")
    # Only texts with copies travel back to the rows; adaptive execution splits the partition of a common one.
    copied = landed(merge_runs(runs, fan_in).where("group_size > 1"), "copied-texts")
    return runs.join(copied, SAME_TEXT, "left").select(
        "doc_id",
        F.when(F.col("first").isNull(), F.col("doc_id")).otherwise(F.col("first.doc_id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1).cast("long")).alias("group_size"),
        F.coalesce(F.col("first.position") == F.col("position"), F.lit(True)).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
        ID_KEY,
        TEXT_KEY,
    )


def drop_copies(documents: DataFrame) -> DataFrame:
    """``documents`` without exact copies, all columns kept; of equal texts the smallest id stays."""
    return keep_one_each(documents, find_copies(documents).where("kept"))


def document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, which document stays in its place, and how many rows share its text."""
    return find_copies(documents_of(spark, data_dir)).drop(ID_KEY, TEXT_KEY)
