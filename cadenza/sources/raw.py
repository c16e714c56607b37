"""Readers for the raw delimited formats the music data arrives in.

Listening data is a folder of headerless tab-separated parts, genre labels a
headerless TSV and song metadata a quoted CSV with a header.  All are read
with fixed schemas (no inference).  Labels are read without trimming so that
class names with trailing spaces survive; metadata fields use doubled quotes
as the escape, so ``"x ""q"", y"`` reads as ``x "q", y``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cadenza.sources.schemas import GENRE_LABELS, LISTENS, SONG_METADATA


def read_interactions(spark: SparkSession, path: str) -> DataFrame:
    """Play-count triplets from headerless TSV parts (gzip or plain)."""
    return spark.read.csv(path, schema=LISTENS, sep="\t", header=False, mode="FAILFAST")


def read_labels(spark: SparkSession, path: str) -> DataFrame:
    """Track-to-genre labels from a headerless TSV, white space kept."""
    return spark.read.csv(
        path,
        schema=GENRE_LABELS,
        sep="\t",
        header=False,
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
        mode="FAILFAST",
    )


def read_metadata_csv(spark: SparkSession, path: str) -> DataFrame:
    """Song metadata from a quoted CSV with a header and all 20 columns."""
    return spark.read.csv(
        path,
        schema=SONG_METADATA,
        header=True,
        quote='"',
        escape='"',
        multiLine=False,
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
        mode="FAILFAST",
    )
