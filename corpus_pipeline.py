"""From raw documents to packed training sequences, stage by stage.

Every stage works on all documents that the one before it kept; its result is
written as Parquet in the shared run folder and read again by the next, so a
lost executor never costs more than the stage at work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cadenza.llm.common import documents_of, landed
from cadenza.llm.decontaminate import drop_contaminated
from cadenza.llm.exact_dedup import drop_copies
from cadenza.llm.near_dedup import drop_near_copies
from cadenza.llm.packing import pack_documents
from cadenza.llm.quality import drop_poor, learn_quality


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    return drop_poor(docs, learn_quality(docs, spark.read.parquet(f"{sf_dir.rstrip('/')}/labels.parquet")))


def keep_distinct(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of equal texts."""
    return drop_copies(docs)


def keep_dissimilar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return drop_near_copies(docs)


def keep_unseen(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages of the benchmark."""
    return drop_contaminated(docs, spark.read.parquet(f"{sf_dir.rstrip('/')}/benchmark.parquet"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The pieces of all documents in training sequences, with their tokens."""
    return pack_documents(docs)


STAGES = [
    ("quality", keep_good),
    ("exact copies", keep_distinct),
    ("near copies", keep_dissimilar),
    ("benchmark passages", keep_unseen),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder and return the packed pieces."""
    docs = documents_of(spark, sf_dir)
    for name, stage in STAGES:
        docs = landed(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
