"""Incremental cleaning of play counts and running song popularity.

``clean_listens_stream`` reads play-count files as they arrive, removes plays
of songs with unresolved mismatches (a static, size-checked key set joined to
each micro-batch) and appends the rest to the clean table through Spark's
file sink.  The sink and the checkpoint together give exactly-once output: a
stopped job resumes from the recorded progress, and files already processed
are neither lost nor written twice.

``song_popularity_stream`` keeps per-song row and play counts in the state
store of a streaming aggregation over the clean table.  Each micro-batch
writes only the songs whose counts changed, with their new totals, into its
own batch folder (rewritten if the batch is retried), and
``latest_song_popularity`` reads the newest version of every song.  Writing
per batch keeps each batch's output proportional to what changed instead of
to the whole catalogue, and restarting from the checkpoint resumes the counts
without double counting.  Every so many batches the counts of all songs are written
together, and readers start from there, so that they never read the whole history.

Both run until the available input is processed (``availableNow``), which
suits scheduled incremental runs; pass ``continuous=True`` to keep them
running.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cadenza.operators.joins import bounded
from cadenza.sources.schemas import LISTENS

CLEAN_COLUMNS = [f.name for f in LISTENS.fields]
# Batches after which the counts of all songs are written together.
FULL_EVERY = 50


def clean_listens_stream(
    spark: SparkSession,
    source: str,
    excluded_songs: DataFrame,
    output: str,
    checkpoint: str,
    files_per_batch: int | None = 1000,
    continuous: bool = False,
) -> StreamingQuery:
    """Start appending cleaned rows of new files under ``source`` to ``output``.

    ``source`` is a folder or glob of Parquet files with the listening schema;
    ``excluded_songs`` holds the ``song_id`` values to drop.
    """
    reader = spark.readStream.schema(LISTENS)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    rows = reader.parquet(source)
    keys = bounded(excluded_songs.select("song_id").distinct())
    cleaned = rows.join(keys, "song_id", "left_anti").select(*CLEAN_COLUMNS)
    writer = (
        cleaned.writeStream.format("parquet")
        .outputMode("append")
        .option("path", output)
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(processingTime="10 seconds") if continuous else writer.trigger(availableNow=True)
    return writer.start()


def song_popularity_stream(
    spark: SparkSession,
    clean_source: str,
    output: str,
    checkpoint: str,
    files_per_batch: int | None = None,
    continuous: bool = False,
    full_every: int = FULL_EVERY,
) -> StreamingQuery:
    """Start maintaining ``song_id, user_count, play_count`` over the clean table.

    Every micro-batch writes the songs it changed, with their running totals,
    to ``output/since=<s>/batch_id=<n>``; a retried batch overwrites its own folders,
    so it cannot double count.  After ``full_every`` batches a new ``since`` folder
    starts with the counts of all songs.  Read the current table with
    ``latest_song_popularity``; older ``since`` folders are no longer needed then.
    """
    reader = spark.readStream.schema(LISTENS)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    counts = reader.parquet(clean_source).groupBy("song_id").agg(
        F.count(F.lit(1)).alias("user_count"), F.sum("plays").cast("long").alias("play_count")
    )

    def publish(batch: DataFrame, epoch: int) -> None:
        since, following = epoch - epoch % full_every, epoch + 1
        batch.write.mode("overwrite").parquet(f"{output}/since={since}/batch_id={epoch}")
        if following % full_every == 0:
            every_song = newest_counts(batch.sparkSession.read.parquet(f"{output}/since={since}"))
            every_song.write.mode("overwrite").parquet(f"{output}/since={following}/batch_id={epoch}")

    writer = (
        counts.writeStream.outputMode("update")
        .foreachBatch(publish)
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(processingTime="10 seconds") if continuous else writer.trigger(availableNow=True)
    return writer.start()


def newest_counts(versions: DataFrame) -> DataFrame:
    """The counts of every song in the last batch that changed them."""
    newest = F.max_by(F.struct("user_count", "play_count"), "batch_id")
    return versions.groupBy("song_id").agg(newest.alias("_v")).select(
        "song_id", F.col("_v.user_count").alias("user_count"), F.col("_v.play_count").alias("play_count")
    )


def latest_song_popularity(spark: SparkSession, output: str) -> DataFrame:
    """The newest counts of every song written by ``song_popularity_stream``."""
    versions = spark.read.parquet(output)
    since = versions.agg(F.max("since")).first()[0]
    return newest_counts(versions.where(F.col("since") == F.lit(since)))


def run_to_completion(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query to finish, raising its error if it failed."""
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise error
