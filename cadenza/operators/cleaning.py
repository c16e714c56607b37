"""Removing data of mismatched songs and tracks.

The mismatch log lists song/track pairings whose metadata disagree.  Entries
whose song was accepted by hand are cleared (matching on the song id alone, so
one acceptance clears every mismatch of that song); what remains marks songs
whose plays and tracks whose labels are excluded from modelling.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cadenza.operators.joins import exclude_keys, keep_keys
from cadenza.operators.ordering import global_positions


def unresolved_mismatches(mismatches: DataFrame, accepted: DataFrame) -> DataFrame:
    """Parsed mismatch rows whose song id occurs among no accepted rows."""
    return exclude_keys(mismatches, accepted, "song_id").select(*mismatches.columns)


def clean_listens(listens: DataFrame, unresolved: DataFrame) -> DataFrame:
    """Listening rows minus those of songs with unresolved mismatches.

    Values are unchanged and no row is added, so cleaning twice is a no-op.
    """
    return exclude_keys(listens, unresolved, "song_id").select(*listens.columns)


def clean_genre_labels(labels: DataFrame, unresolved: DataFrame) -> DataFrame:
    """Genre labels minus those of tracks in unresolved mismatches; text kept verbatim."""
    return exclude_keys(labels, unresolved, "track_id").select(*labels.columns)


def review_list(unresolved: DataFrame, listens: DataFrame) -> DataFrame:
    """Unresolved mismatches as a work list: those that cost most plays come first.

    Adds to each entry ``position`` (from 1; ties by line_no), the ``listeners`` and
    ``plays`` of its song, and how many characters have to change between the artists
    and between the titles, whatever their case.  Distances are null where a text is null.
    """
    costs = (
        keep_keys(listens, unresolved, "song_id")
        .groupBy("song_id")
        .agg(F.count_distinct("user_id").alias("listeners"), F.coalesce(F.sum("plays"), F.lit(0)).alias("plays"))
    )

    def distance(of: str) -> Column:
        return F.levenshtein(F.lower(f"song_{of}"), F.lower(f"track_{of}")).alias(f"{of}_distance")

    entries = unresolved.join(costs, "song_id", "left").na.fill(0, ["listeners", "plays"])
    listed = entries.select(*unresolved.columns, "listeners", "plays", distance("artist"), distance("title"))
    placed = global_positions(listed, [F.desc("plays"), F.asc("line_no")])
    return placed.select((F.col("position") + 1).cast("int").alias("position"), *listed.columns)
