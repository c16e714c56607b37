"""Loading the music tables from a data folder, shared by all jobs.

A data folder holds one Parquet table per dataset, named ``<table>.parquet``.
Loaders apply the fixed schemas, so a table with a missing or retyped column
fails instead of being silently coerced.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadenza.operators.cleaning import clean_genre_labels, clean_listens, unresolved_mismatches
from cadenza.session import read_table, table_path
from cadenza.sources.logs import parse_accepted_log, parse_mismatch_log
from cadenza.sources.schemas import (
    ATTRIBUTE_LINES,
    GENRE_CODES,
    GENRE_LABELS,
    LISTENS,
    LOG_LINES,
    check_schema,
)

log = logging.getLogger("cadenza")

# The eight tables of the music data, in the order reports list them.
MUSIC_TABLES = (
    "listens",
    "song_meta",
    "track_features",
    "track_genres",
    "song_mismatches",
    "accepted_matches",
    "feature_attributes",
    "genre_codes",
)


def load_listens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Play-count triplets read with the fixed three-column schema."""
    return spark.read.schema(LISTENS).parquet(table_path(data_dir, "listens"))


def load_checked(spark: SparkSession, data_dir: str, name: str, schema) -> DataFrame:
    df = read_table(spark, data_dir, name)
    check_schema(df, schema, name, exact_order=False)
    return df.select(*[f.name for f in schema.fields])


def load_genre_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_checked(spark, data_dir, "track_genres", GENRE_LABELS)


def load_genre_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_checked(spark, data_dir, "genre_codes", GENRE_CODES)


def load_attribute_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_checked(spark, data_dir, "feature_attributes", ATTRIBUTE_LINES)


def load_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed entries of the mismatch log."""
    return parse_mismatch_log(load_checked(spark, data_dir, "song_mismatches", LOG_LINES))


def load_accepted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed acceptances of the accepted-pairings listing."""
    return parse_accepted_log(load_checked(spark, data_dir, "accepted_matches", LOG_LINES))


def load_unresolved(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mismatch entries not cleared by an acceptance."""
    return unresolved_mismatches(load_mismatches(spark, data_dir), load_accepted(spark, data_dir))


def load_clean_listens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listening rows without plays of songs in unresolved mismatches (not landed)."""
    return clean_listens(load_listens(spark, data_dir), load_unresolved(spark, data_dir))


def load_clean_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Genre labels without tracks in unresolved mismatches."""
    return clean_genre_labels(load_genre_labels(spark, data_dir), load_unresolved(spark, data_dir))
