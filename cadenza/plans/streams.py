"""Jobs that run the incremental ingest over a data folder.

Each run processes whatever input is available and stops.  Progress is recorded
beside the ``output``, so a later run with the same output resumes where the last
one stopped; without an output a fresh one is made below the checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cadenza.plans.common import load_unresolved
from cadenza.session import run_folder, table_path
from cadenza.sources.schemas import LISTENS
from cadenza.streaming.listens import (
    clean_listens_stream,
    latest_song_popularity,
    run_to_completion,
    song_popularity_stream,
)


def listens_source(data_dir: str) -> str:
    """Glob matching the stored listening table, whether one file or a folder."""
    return f"{table_path(data_dir, 'listens')}*"


def stream_clean_listens(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    checkpoint: str | None = None,
    source: str | None = None,
) -> DataFrame:
    """Clean play counts incrementally; returns the clean table as committed so far."""
    output = output or f"{run_folder(spark, 'stream_clean_listens')}/clean"
    checkpoint = checkpoint or f"{output}-checkpoint"
    excluded = load_unresolved(spark, data_dir).select("song_id")
    query = clean_listens_stream(spark, source or listens_source(data_dir), excluded, output, checkpoint)
    run_to_completion(query)
    return spark.read.schema(LISTENS).parquet(output)


def stream_song_popularity(
    spark: SparkSession,
    data_dir: str,
    clean_output: str | None = None,
    output: str | None = None,
    checkpoint: str | None = None,
) -> DataFrame:
    """Running per-song counts over the incrementally cleaned listens."""
    output = output or f"{run_folder(spark, 'stream_song_popularity')}/popularity"
    clean_output = clean_output or f"{output}-clean"
    stream_clean_listens(spark, data_dir, clean_output)
    checkpoint = checkpoint or f"{output}-checkpoint"
    run_to_completion(song_popularity_stream(spark, clean_output, output, checkpoint))
    return latest_song_popularity(spark, output)
