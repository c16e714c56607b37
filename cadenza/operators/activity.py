"""Listening-activity statistics: per-user and per-song counts and leaders.

All counts are grouped aggregations, which Spark combines map-side before the
shuffle, so a very active user or a hit song reduces to one partial row per
task instead of sending all its rows to one reducer.  Leader tables use a
global top-k (``orderBy`` + ``limit``), which keeps only k rows per task
before merging.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cadenza.operators.joins import keep_keys


def user_activity(listens: DataFrame) -> DataFrame:
    """Per user: ``song_count`` (rows, repeats counted) and ``play_count`` (sum of plays)."""
    return listens.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("song_count"),
        F.sum("plays").cast("long").alias("play_count"),
    )


def song_popularity(listens: DataFrame) -> DataFrame:
    """Per song: ``user_count`` (rows, repeats counted) and ``play_count`` (sum of plays)."""
    return listens.groupBy("song_id").agg(
        F.count(F.lit(1)).alias("user_count"),
        F.sum("plays").cast("long").alias("play_count"),
    )


def top_rows(df: DataFrame, order: Sequence[Column], n: int, position: str = "position") -> DataFrame:
    """The first ``n`` rows in ``order`` with a 1-based ``position`` column.

    ``order`` must break every tie so that the result is deterministic.
    """
    head = df.orderBy(*order).limit(n)
    return head.withColumn(position, F.row_number().over(Window.orderBy(*order)))


def top_songs(popularity: DataFrame, by: str = "play_count", n: int = 10) -> DataFrame:
    """Leading songs by ``play_count`` or ``user_count``; nulls last, ties by id."""
    order = [F.col(by).desc_nulls_last(), F.col("song_id").asc()]
    return top_rows(popularity, order, n).select("position", "song_id", "user_count", "play_count")


def top_users(activity: DataFrame, n: int = 10) -> DataFrame:
    """Leading users by song rows and by plays, labelled ``by = 'songs' | 'plays'``."""
    parts = []
    for label, column in (("songs", "song_count"), ("plays", "play_count")):
        order = [F.col(column).desc_nulls_last(), F.col("user_id").asc()]
        parts.append(
            top_rows(activity, order, n).select(
                F.lit(label).alias("by"), "position", "user_id", "song_count", "play_count"
            )
        )
    return parts[0].unionByName(parts[1])


def combine_single_rows(*frames: DataFrame) -> DataFrame:
    """Merge one-row frames with disjoint columns into one row.

    Each frame is padded with typed nulls for the other frames' columns and
    the union is reduced with ``first(ignorenulls)``, which avoids a join.
    """
    fields = [(f.name, f.dataType) for fr in frames for f in fr.schema.fields]
    padded = []
    for fr in frames:
        own = set(fr.columns)
        padded.append(
            fr.select(
                *[
                    F.col(name) if name in own else F.lit(None).cast(dtype).alias(name)
                    for name, dtype in fields
                ]
            )
        )
    union = padded[0]
    for fr in padded[1:]:
        union = union.unionByName(fr)
    return union.agg(*[F.first(name, ignorenulls=True).alias(name) for name, _ in fields])


def top_user_coverage(listens: DataFrame) -> DataFrame:
    """Share of all distinct songs heard by the user with the most distinct songs.

    Ties between users go to the smallest ``user_id``.
    """
    pairs = listens.select("user_id", "song_id").where(F.col("song_id").isNotNull()).distinct()
    per_user = pairs.groupBy("user_id").agg(F.count(F.lit(1)).alias("distinct_songs"))
    leader = per_user.orderBy(F.col("distinct_songs").desc(), F.col("user_id").asc()).limit(1)
    catalogue = listens.agg(F.countDistinct("song_id").alias("catalogue_songs"))
    row = combine_single_rows(leader, catalogue)
    return row.select(
        "user_id",
        "distinct_songs",
        "catalogue_songs",
        F.try_divide(F.col("distinct_songs"), F.col("catalogue_songs")).cast("double").alias("share"),
    )


def cardinalities(stages: Iterable[tuple[str, DataFrame]]) -> DataFrame:
    """Per named stage: rows (repeats included) and exact distinct users and songs."""
    parts = [
        df.agg(
            F.lit(stage).alias("stage"),
            F.count(F.lit(1)).alias("rows"),
            F.countDistinct("user_id").alias("users"),
            F.countDistinct("song_id").alias("songs"),
        )
        for stage, df in stages
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


# Longest id list applied as an IN predicate; longer lists become a joined table.
MAX_LITERAL_IDS = 1_000


def filter_users(listens: DataFrame, user_ids: Sequence[str]) -> DataFrame:
    """Rows of the given users, compared exactly; an empty list gives no rows.

    Short lists are an IN predicate, which the Parquet scan can use to skip
    row groups; long lists are turned into a table and semi-joined.
    """
    ids = list(user_ids)
    if not ids:
        return listens.where(F.lit(False))
    if len(ids) <= MAX_LITERAL_IDS:
        return listens.where(F.col("user_id").isin(ids))
    chosen = listens.sparkSession.createDataFrame([(str(u),) for u in ids], "user_id string")
    return keep_keys(listens, chosen, "user_id")
