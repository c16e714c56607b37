"""Sizes of stored datasets: files, bytes on storage and rows.

File counts and byte sizes come from the file listing (the ``binaryFile``
source with only ``path`` and ``length`` selected, so no file content is
read).  Row counts come from the table readers; for Parquet they are answered
from footers.  Hidden and bookkeeping files (names starting ``.`` or ``_``)
are skipped by Spark's listing.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _file_stats(spark: SparkSession, name: str, path: str) -> DataFrame:
    listing = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .load(path)
        .select("path", "length")
    )
    return listing.agg(
        F.lit(name).alias("dataset"),
        F.count(F.lit(1)).alias("files"),
        F.coalesce(F.sum("length"), F.lit(0)).cast("long").alias("bytes"),
        F.lit(None).cast("long").alias("rows"),
    )


def _row_stats(spark: SparkSession, name: str, path: str, fmt: str) -> DataFrame:
    table = spark.read.format(fmt).load(path)
    return table.agg(
        F.lit(name).alias("dataset"),
        F.lit(None).cast("long").alias("files"),
        F.lit(None).cast("long").alias("bytes"),
        F.count(F.lit(1)).alias("rows"),
    )


def dataset_inventory(spark: SparkSession, paths: Mapping[str, str], fmt: str = "parquet") -> DataFrame:
    """One row per dataset: ``dataset, files, bytes, rows``."""
    parts = []
    for name, path in paths.items():
        parts.append(_file_stats(spark, name, path))
        parts.append(_row_stats(spark, name, path, fmt))
    combined = parts[0]
    for part in parts[1:]:
        combined = combined.unionByName(part)
    return combined.groupBy("dataset").agg(
        F.max("files").alias("files"), F.max("bytes").alias("bytes"), F.max("rows").alias("rows")
    )


def file_row_counts(spark: SparkSession, paths: Mapping[str, str], fmt: str = "parquet") -> DataFrame:
    """One row per stored data file: ``dataset, file, rows``.

    Rows are counted per file from the file-metadata column, so a table split
    into many parts can be checked part by part against its table-level count.
    """
    parts = [
        spark.read.format(fmt)
        .load(path)
        .select(F.lit(name).alias("dataset"), F.col("_metadata.file_name").alias("file"))
        .groupBy("dataset", "file")
        .agg(F.count(F.lit(1)).alias("rows"))
        for name, path in paths.items()
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def key_coverage(datasets: Mapping[str, tuple[str, DataFrame]], catalogues: Mapping[str, DataFrame]) -> DataFrame:
    """Rows and distinct keys of each dataset, and how many of them its catalogue holds.

    ``datasets`` maps a name to the kind of its key and a one-column table of keys;
    ``catalogues`` maps each kind to the table of known keys.  Columns: dataset, rows,
    keys, known (keys in the catalogue), unknown_rows (rows whose key is not); every
    dataset has a row, also an empty one.  Rows are counted by key before they meet the
    catalogue, so a very common key crosses the network once per task.
    """

    def together(parts: list[DataFrame]) -> DataFrame:
        return reduce(DataFrame.unionByName, parts)

    keys = together(
        [keys.toDF("key").select(F.lit(name).alias("dataset"), F.lit(kind).alias("kind"), "key") for name, (kind, keys) in datasets.items()]
    )
    known = together([keys.toDF("key").select(F.lit(kind).alias("kind"), "key") for kind, keys in catalogues.items()])
    counted = keys.groupBy("dataset", "kind", "key").agg(F.count(F.lit(1)).alias("rows"))
    found = counted.join(known.distinct().withColumn("found", F.lit(True)), ["kind", "key"], "left")
    totals = found.groupBy("dataset").agg(
        F.sum("rows").alias("rows"),
        F.count("key").alias("keys"),
        F.count("found").alias("known"),
        F.sum(F.when(F.col("found").isNull(), F.col("rows")).otherwise(0)).alias("unknown_rows"),
    )
    names = keys.sparkSession.createDataFrame([(name,) for name in datasets], "dataset string")
    return names.join(F.broadcast(totals), "dataset", "left").na.fill(0)
