"""Ingest and profiling jobs over the listening data.

Every job takes a ``SparkSession`` and the folder holding the tables and
returns a ``DataFrame``.  Jobs that land a table write it below the session's
checkpoint folder (or a given ``output``) and return what they wrote, read
back from storage.

The ``*_SQL`` constants state each job's result in plain SQL over the raw
tables (DuckDB dialect); the tests compare the jobs with them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from cadenza.operators.activity import (
    cardinalities as cardinalities_of,
    combine_single_rows,
    filter_users,
    song_popularity as song_popularity_of,
    top_rows,
    top_songs,
    top_user_coverage as top_user_coverage_of,
    top_users as top_users_of,
    user_activity as user_activity_of,
)
from cadenza.operators.cleaning import clean_listens as exclude_unresolved_songs
from cadenza.operators.cleaning import review_list
from cadenza.operators.cleaning import unresolved_mismatches as unresolved_of
from cadenza.operators.columns import append_rows
from cadenza.operators.joins import keep_keys
from cadenza.plans.common import (
    load_accepted,
    load_clean_listens,
    load_listens,
    load_mismatches,
    load_unresolved,
)
from cadenza.session import cut_lineage, read_table, run_folder
from cadenza.sources.logs import parse_mismatch_log as parse_mismatch_log_lines
from cadenza.sources.sinks import write_csv, write_parquet

# --- reference SQL -----------------------------------------------------------

# Parsed log entries; ``{table}``, ``{prefix}`` and ``{start}`` (the prefix
# length) are filled in per log.
_PARSE_SQL = """
WITH cut AS (
  SELECT line_no, substr(line, {start} + 2, 18) AS song_id, substr(line, {start} + 21, 18) AS track_id,
         string_split(substr(line, {start} + 41), '  !=  ') AS halves
  FROM {table} WHERE starts_with(line, '{prefix}')
), sides AS (
  SELECT *, string_split(halves[1], '  -  ') AS s, string_split(halves[2], '  -  ') AS t FROM cut
), checked AS (
  SELECT *, coalesce(len(halves) = 2 AND len(s) = 2 AND len(t) = 2, false) AS ok FROM sides
)
SELECT line_no, song_id, track_id,
       CASE WHEN ok THEN s[1] END AS song_artist, CASE WHEN ok THEN s[2] END AS song_title,
       CASE WHEN ok THEN t[1] END AS track_artist, CASE WHEN ok THEN t[2] END AS track_title
FROM checked
"""

PARSED_MISMATCHES_SQL = _PARSE_SQL.format(table="song_mismatches", start=7, prefix="ERROR: ")
PARSED_ACCEPTANCES_SQL = _PARSE_SQL.format(table="accepted_matches", start=9, prefix="< ERROR: ")

UNRESOLVED_MISMATCHES_SQL = f"""
SELECT * FROM ({PARSED_MISMATCHES_SQL}) m
WHERE m.song_id NOT IN (SELECT song_id FROM ({PARSED_ACCEPTANCES_SQL}) a)
"""

CLEAN_LISTENS_SQL = f"""
SELECT user_id, song_id, plays FROM listens
WHERE song_id NOT IN (SELECT song_id FROM ({UNRESOLVED_MISMATCHES_SQL}) u)
"""

SONG_POPULARITY_SQL = """
SELECT song_id, count(*) AS user_count, CAST(sum(plays) AS BIGINT) AS play_count
FROM listens GROUP BY song_id
"""

USER_ACTIVITY_SQL = """
SELECT user_id, count(*) AS song_count, CAST(sum(plays) AS BIGINT) AS play_count
FROM listens GROUP BY user_id
"""

# The review list without its two text distances.
REVIEW_COSTS_SQL = f"""
WITH u AS (
  SELECT * FROM ({UNRESOLVED_MISMATCHES_SQL}) x WHERE line_no IN (SELECT min(line_no) FROM song_mismatches GROUP BY line)
), c AS (SELECT song_id, count(DISTINCT user_id) AS listeners, sum(plays) AS plays FROM listens GROUP BY song_id)
SELECT CAST(row_number() OVER (ORDER BY coalesce(plays, 0) DESC, line_no) AS INTEGER) AS position, u.*,
       coalesce(listeners, 0) AS listeners, CAST(coalesce(plays, 0) AS BIGINT) AS plays
FROM u LEFT JOIN c USING (song_id)
"""

CLEAN_SONG_POPULARITY_SQL = f"""
SELECT song_id, count(*) AS user_count, CAST(sum(plays) AS BIGINT) AS play_count
FROM ({CLEAN_LISTENS_SQL}) c GROUP BY song_id
"""

TOP_SONGS_AFTER_CLEANING_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY play_count DESC NULLS LAST, song_id) AS INTEGER) AS position,
       song_id, user_count, play_count
FROM ({CLEAN_SONG_POPULARITY_SQL}) p
ORDER BY play_count DESC NULLS LAST, song_id LIMIT 10
"""

CARDINALITIES_SQL = f"""
SELECT 'raw' AS stage, count(*) AS rows, count(DISTINCT user_id) AS users, count(DISTINCT song_id) AS songs
FROM listens
UNION ALL
SELECT 'clean', count(*), count(DISTINCT user_id), count(DISTINCT song_id) FROM ({CLEAN_LISTENS_SQL}) c
"""

TOP_USERS_SQL = f"""
WITH a AS ({USER_ACTIVITY_SQL})
SELECT * FROM (
  SELECT 'songs' AS by, CAST(row_number() OVER (ORDER BY song_count DESC NULLS LAST, user_id) AS INTEGER)
         AS position, user_id, song_count, play_count FROM a
  UNION ALL
  SELECT 'plays', CAST(row_number() OVER (ORDER BY play_count DESC NULLS LAST, user_id) AS INTEGER),
         user_id, song_count, play_count FROM a
) WHERE position <= 10
"""

TOP_USER_COVERAGE_SQL = """
WITH per_user AS (
  SELECT user_id, count(DISTINCT song_id) AS distinct_songs FROM listens GROUP BY user_id
), leader AS (
  SELECT * FROM per_user ORDER BY distinct_songs DESC, user_id LIMIT 1
), cat AS (SELECT count(DISTINCT song_id) AS catalogue_songs FROM listens)
SELECT user_id, distinct_songs, catalogue_songs, distinct_songs / catalogue_songs AS share
FROM leader, cat
"""

MISMATCH_EXCLUSION_REPORT_SQL = f"""
SELECT (SELECT count(*) FROM ({PARSED_MISMATCHES_SQL}) m) AS logged,
       (SELECT count(*) FROM ({PARSED_ACCEPTANCES_SQL}) a) AS accepted,
       (SELECT count(*) FROM ({UNRESOLVED_MISMATCHES_SQL}) u) AS unresolved,
       (SELECT count(DISTINCT song_id) FROM ({UNRESOLVED_MISMATCHES_SQL}) u) AS excluded_songs,
       (SELECT count(*) FROM listens) AS rows_before,
       (SELECT count(*) FROM ({CLEAN_LISTENS_SQL}) c) AS rows_after,
       (SELECT count(DISTINCT song_id) FROM listens) AS songs_before,
       (SELECT count(DISTINCT song_id) FROM ({CLEAN_LISTENS_SQL}) c) AS songs_after
"""

TOP_SONGS_BY_LISTENERS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY user_count DESC, song_id) AS INTEGER) AS position, song_id, user_count
FROM (SELECT song_id, count(*) AS user_count FROM ({CLEAN_LISTENS_SQL}) c GROUP BY song_id) s
ORDER BY user_count DESC, song_id LIMIT 10
"""

LISTENING_ACTIVITY_SUMMARY_SQL = f"""
WITH c AS ({CLEAN_LISTENS_SQL}),
u AS (SELECT count(*) AS n, sum(plays) AS p FROM c GROUP BY user_id),
s AS (SELECT count(*) AS n, sum(plays) AS p FROM c GROUP BY song_id),
m AS (SELECT 'songs_per_user' AS measure, n AS x FROM u UNION ALL SELECT 'plays_per_user', p FROM u
      UNION ALL SELECT 'users_per_song', n FROM s UNION ALL SELECT 'plays_per_song', p FROM s)
SELECT measure, count(x) AS count, avg(x) AS mean, stddev_samp(x) AS stddev,
       CAST(min(x) AS BIGINT) AS min, CAST(max(x) AS BIGINT) AS max FROM m GROUP BY measure
"""

ARTIST_POPULARITY_SQL = f"""
WITH o AS (SELECT DISTINCT song_id, artist_id FROM song_meta),
n AS (SELECT artist_id, min(artist_name) AS artist_name FROM song_meta GROUP BY artist_id),
j AS (SELECT c.*, o.artist_id FROM ({CLEAN_LISTENS_SQL}) c LEFT JOIN o ON c.song_id = o.song_id),
g AS (SELECT artist_id, count(DISTINCT song_id) AS songs, count(DISTINCT user_id) AS listeners,
             count(*) AS listens, CAST(sum(plays) AS BIGINT) AS plays FROM j GROUP BY artist_id)
SELECT g.artist_id, n.artist_name, songs, listeners, listens, plays FROM g LEFT JOIN n ON g.artist_id = n.artist_id
"""

# --- jobs --------------------------------------------------------------------


def parse_mismatch_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Song id, track id and both sides' artist and title of each logged mismatch."""
    return load_mismatches(spark, data_dir)


def parse_accepted_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted pairings parsed out of the diff-style listing; other lines skipped."""
    return load_accepted(spark, data_dir)


def unresolved_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mismatches whose song was never accepted: the songs to exclude."""
    return load_unresolved(spark, data_dir)


def mismatch_review_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unresolved mismatches to review by hand, those that cost most plays first; repeated log lines count once."""
    lines = read_table(spark, data_dir, "song_mismatches")
    first = lines.groupBy("line").agg(F.min("line_no").alias("line_no"))
    unresolved = unresolved_of(parse_mismatch_log_lines(first), load_accepted(spark, data_dir))
    return review_list(cut_lineage(unresolved), load_listens(spark, data_dir))


def clean_listens(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Whole ingest job: drop plays of songs with unresolved mismatches and land the result.

    Reads the listening table with its fixed schema, parses both logs, removes
    rows of excluded songs and overwrites the clean table at ``output``.  Row
    counts before and after, gathered during the write, are reported in a small
    table beside it (``<output>-report``).  Returns the landed table.
    """
    target = output or f"{run_folder(spark, 'clean_listens')}/listens"
    before, after = Observation("rows_before"), Observation("rows_after")
    raw = load_listens(spark, data_dir).observe(before, F.count(F.lit(1)).alias("rows"))
    clean = exclude_unresolved_songs(raw, load_unresolved(spark, data_dir))
    landed = write_parquet(clean.observe(after, F.count(F.lit(1)).alias("rows")), target)
    counts = [("before", before.get["rows"]), ("after", after.get["rows"])]
    write_parquet(spark.createDataFrame(counts, "stage string, rows long"), f"{target}-report")
    return landed


def cardinalities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, distinct users and distinct songs before ('raw') and after ('clean') cleaning."""
    return cardinalities_of(
        [("raw", load_listens(spark, data_dir)), ("clean", load_clean_listens(spark, data_dir))]
    )


def user_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Song rows and plays per listener."""
    return user_activity_of(load_listens(spark, data_dir))


def song_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listener rows and plays per song."""
    return song_popularity_of(load_listens(spark, data_dir))


def top_songs_after_cleaning(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The ``n`` most played songs once plays of excluded songs are removed."""
    return top_songs(song_popularity_of(load_clean_listens(spark, data_dir)), "play_count", n)


def top_songs_by_listeners(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The ``n`` songs with most listener rows once plays of excluded songs are removed."""
    leaders = top_songs(song_popularity_of(load_clean_listens(spark, data_dir)), "user_count", n)
    return leaders.select("position", "song_id", "user_count")


def listening_activity_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, deviation, minimum and maximum of songs and plays per user, and of users and plays per song."""
    clean = load_clean_listens(spark, data_dir)
    users, songs = user_activity_of(clean), song_popularity_of(clean)
    measures = (
        ("songs_per_user", users, "song_count"),
        ("plays_per_user", users, "play_count"),
        ("users_per_song", songs, "user_count"),
        ("plays_per_song", songs, "play_count"),
    )
    parts = [
        counts.agg(
            F.lit(name).alias("measure"),
            F.count(column).alias("count"),
            F.avg(column).alias("mean"),
            F.stddev_samp(column).alias("stddev"),
            F.min(column).alias("min"),
            F.max(column).alias("max"),
        )
        for name, counts, column in measures
    ]
    return append_rows(*parts)


def artist_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Songs, listeners, rows and plays of each artist; songs without metadata share the null artist."""
    metadata = read_table(spark, data_dir, "song_meta")
    owners = metadata.select("song_id", "artist_id").distinct()
    names = metadata.groupBy("artist_id").agg(F.min("artist_name").alias("artist_name"))
    counted = (
        load_clean_listens(spark, data_dir)
        .join(owners, "song_id", "left")
        .groupBy("artist_id")
        .agg(
            F.countDistinct("song_id").alias("songs"),
            F.countDistinct("user_id").alias("listeners"),
            F.count(F.lit(1)).alias("listens"),
            F.sum("plays").alias("plays"),
        )
    )
    return counted.join(names, "artist_id", "left").select(
        "artist_id", "artist_name", "songs", "listeners", "listens", "plays"
    )


def top_users(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The ``n`` listeners with most song rows and the ``n`` with most plays."""
    return top_users_of(user_activity_of(load_listens(spark, data_dir)), n)


def top_user_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of the catalogue heard by the listener with the most distinct songs."""
    return top_user_coverage_of(load_listens(spark, data_dir))


def user_listening_history(
    spark: SparkSession, data_dir: str, users: Sequence[str] | None = None, most_active: int = 3
) -> DataFrame:
    """All clean rows of the chosen listeners.

    ``users`` lists ids compared exactly.  Without it the ``most_active``
    listeners by clean song rows are chosen (ties by id), as when inspecting
    the heaviest accounts.
    """
    clean = load_clean_listens(spark, data_dir)
    if users is not None:
        return filter_users(clean, users)
    activity = user_activity_of(clean)
    order = [F.col("song_count").desc(), F.col("user_id").asc()]
    chosen = top_rows(activity, order, most_active).select("user_id")
    return keep_keys(clean, chosen, "user_id")


def export_song_popularity_csv(
    spark: SparkSession, data_dir: str, output: str | None = None, single_file: bool = False
) -> DataFrame:
    """Per-song listener and play counts of clean listens, written as CSV with a header."""
    target = output or f"{run_folder(spark, 'song_popularity_csv')}/song_popularity"
    report = song_popularity_of(load_clean_listens(spark, data_dir))
    return write_csv(report, target, single_file=single_file)


def mismatch_exclusion_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mismatches logged, accepted and unresolved, and the listening data they remove."""
    mismatches = load_mismatches(spark, data_dir)
    accepted = load_accepted(spark, data_dir)
    unresolved = load_unresolved(spark, data_dir)
    raw = load_listens(spark, data_dir)
    clean = load_clean_listens(spark, data_dir)
    return combine_single_rows(
        mismatches.agg(F.count(F.lit(1)).alias("logged")),
        accepted.agg(F.count(F.lit(1)).alias("accepted")),
        unresolved.agg(
            F.count(F.lit(1)).alias("unresolved"), F.countDistinct("song_id").alias("excluded_songs")
        ),
        raw.agg(F.count(F.lit(1)).alias("rows_before"), F.countDistinct("song_id").alias("songs_before")),
        clean.agg(F.count(F.lit(1)).alias("rows_after"), F.countDistinct("song_id").alias("songs_after")),
    ).select(
        "logged", "accepted", "unresolved", "excluded_songs",
        "rows_before", "rows_after", "songs_before", "songs_after",
    )
