"""Landing jobs: raw delimited text becomes typed tables.

Each job reads the raw lines of a delivery, or text files given as ``source``
(gzip or plain), and overwrites its typed table.  A field whose text is not of
its column's type becomes null and its row stays, so one bad value never costs a
row or the run.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, StringType, StructField, StructType

from cadenza.plans.common import load_attribute_lines
from cadenza.session import read_table, run_folder
from cadenza.sources.attributes import attribute_catalog
from cadenza.sources.schemas import SONG_METADATA
from cadenza.sources.sinks import write_parquet

WHOLE_NUMBER = r"^[+-]?[0-9]+$"
NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$|^NaN$|^[+-]?Infinity$"

# --- reference SQL -----------------------------------------------------------

LAND_PLAY_COUNTS_SQL = r"""
SELECT nullif(string_split(line, chr(9))[1], '') AS user_id, nullif(string_split(line, chr(9))[2], '') AS song_id,
       CASE WHEN regexp_full_match(string_split(line, chr(9))[3], '[+-]?[0-9]+')
            THEN TRY_CAST(string_split(line, chr(9))[3] AS INTEGER) END AS plays
FROM play_lines WHERE regexp_matches(line, '\S')
"""

LAND_GENRE_LABELS_SQL = r"""
SELECT nullif(string_split(line, chr(9))[1], '') AS track_id, nullif(string_split(line, chr(9))[2], '') AS genre
FROM genre_lines WHERE regexp_matches(line, '\S')
"""


def raw_lines(spark: SparkSession, data_dir: str, table: str, source: str | None) -> DataFrame:
    """Column ``line`` of a table of raw lines, or of the text files at ``source``, without blank lines."""
    lines = spark.read.text(source).toDF("line") if source else read_table(spark, data_dir, table)
    return lines.where(F.col("line").rlike(r"\S"))


def typed(text: Column, kind) -> Column:
    """Text as a column type; empty text, and text that is no such number, is null."""
    if isinstance(kind, IntegerType):
        return F.when(text.rlike(WHOLE_NUMBER), text.try_cast("int"))
    if isinstance(kind, DoubleType):
        return F.when(text.rlike(NUMBER), text.try_cast("double"))
    return F.nullif(text, F.lit(""))


def land_play_counts(
    spark: SparkSession, data_dir: str, source: str | None = None, output: str | None = None
) -> DataFrame:
    """Land tab-separated play counts (user, song, plays) as the typed listening table."""
    fields = F.split("line", "\t", -1)
    rows = raw_lines(spark, data_dir, "play_lines", source).select(
        typed(F.get(fields, F.lit(0)), StringType()).alias("user_id"),
        typed(F.get(fields, F.lit(1)), StringType()).alias("song_id"),
        typed(F.get(fields, F.lit(2)), IntegerType()).alias("plays"),
    )
    return write_parquet(rows, output or f"{run_folder(spark, 'land_play_counts')}/listens")


def land_genre_labels(
    spark: SparkSession, data_dir: str, source: str | None = None, output: str | None = None
) -> DataFrame:
    """Land tab-separated genre labels (track, genre) as the typed label table; text is kept as it is."""
    fields = F.split("line", "\t", -1)
    rows = raw_lines(spark, data_dir, "genre_lines", source).select(
        typed(F.get(fields, F.lit(0)), StringType()).alias("track_id"),
        typed(F.get(fields, F.lit(1)), StringType()).alias("genre"),
    )
    return write_parquet(rows, output or f"{run_folder(spark, 'land_genre_labels')}/track_genres")


def land_song_metadata(
    spark: SparkSession, data_dir: str, source: str | None = None, output: str | None = None
) -> DataFrame:
    """Land quoted CSV song metadata as the typed 20-column table; header lines are dropped wherever they stand."""
    texts = StructType([StructField(f.name, StringType()) for f in SONG_METADATA.fields])
    options = {
        "quote": '"',
        "escape": '"',
        "mode": "PERMISSIVE",
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
        "maxCharsPerColumn": "-1",
    }
    lines = raw_lines(spark, data_dir, "metadata_lines", source).where(F.col("line") != ",".join(texts.names))
    parsed = lines.select(F.from_csv("line", texts.simpleString()[len("struct<") : -1].replace(":", " "), options).alias("f"))
    rows = parsed.select(*[typed(F.col(f"f.{f.name}"), f.dataType).alias(f.name) for f in SONG_METADATA.fields])
    return write_parquet(rows, output or f"{run_folder(spark, 'land_song_metadata')}/song_meta")


def land_feature_families(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Land the raw lines of all feature families, each read as its own attribute lines declare.

    One row per line: family, track_id and the numeric values in column order.
    A family without attribute lines fails the job.
    """
    lines = raw_lines(spark, data_dir, "feature_lines", None).select("family", F.split("line", ",", -1).alias("values"))
    position = F.col("position") - 1
    declared = (
        attribute_catalog(load_attribute_lines(spark, data_dir))
        .groupBy("family")
        .agg(
            F.array_sort(F.collect_set(F.when(F.col("spark_type") == "double", position))).alias("numbers"),
            F.max(F.when(F.col("spark_type") == "string", position)).alias("track"),
        )
    )
    unknown = lines.select("family").distinct().join(declared, "family", "left_anti").limit(1).collect()
    if unknown:
        raise ValueError(f"feature family {unknown[0].family!r} has no attribute lines")
    rows = lines.join(declared, "family").select(
        "family",
        F.regexp_extract(F.get("values", F.col("track")), "'(.*)'", 1).alias("track_id"),
        F.transform("numbers", lambda at: typed(F.get("values", at), DoubleType())).alias("features"),
    )
    return write_parquet(rows, output or f"{run_folder(spark, 'land_feature_families')}/features")
