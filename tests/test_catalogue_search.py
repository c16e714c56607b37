"""Unheard songs of the whole catalogue, similar tracks and the review list, against brute force."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest
from sql_comparison import assert_same_rows
from cadenza.operators.cleaning import review_list
from cadenza.plans import recommender


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_comparison_by_popularity_matches_sql(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    rows = recommender.compare_recommenders(spark, data_dir).persist()
    assert_same_rows(rows.where("model = 'popularity'"), data_dir, recommender.POPULARITY_COMPARISON_SQL)
    precision = {(r.model, r.k): r.precision for r in rows.collect()}
    assert precision["factors", 5] > 0.05 and 2 * precision["factors", 10] >= precision["factors", 5]


def brute_force_tracks(rows, n):
    """The n nearest other tracks of each track by smallest distance, ties by id."""
    ids = np.array([track for track, _ in rows])
    values = np.array([features for _, features in rows])
    spread = values.std(axis=0, ddof=1)
    values = np.where(spread > 0, values / np.where(spread > 0, spread, 1), 0)
    out = {}
    for track in set(ids):
        far = np.sqrt(((values[:, None] - values[ids == track]) ** 2).sum(axis=2)).min(axis=1)
        best = {}
        for other, distance in zip(ids.tolist(), far.tolist()):
            best[other] = min(distance, best.get(other, np.inf))
        best.pop(track)
        out[track] = sorted((round(d, 9), other) for other, d in best.items())[:n]
    return out


def features_table(spark, rows):
    return spark.createDataFrame(rows, "track_id string, features array<double>")


def test_review_list_orders_by_plays_and_measures_texts(spark):
    entries = [
        (7, "S1", "T1", "Ärzte", "One", "ärzt", "oNe!"),
        (3, "S2", "T2", "", "x", "abc", "x"),
        (5, "S2", "T3", None, None, None, None),
        (9, "S3", "T4", "a b", "t", "ab", "u"),
    ]
    names = "line_no long, song_id string, track_id string, song_artist string, song_title string, track_artist string, track_title string"
    listens = spark.createDataFrame(
        [("u1", "S1", 4), ("u1", "S1", 4), ("u2", "S1", None), ("u1", "S2", 9), ("u1", "S9", 99)], "user_id string, song_id string, plays int"
    )
    rows = review_list(spark.createDataFrame(entries, names), listens).orderBy("position").collect()
    assert [(r.position, r.line_no, r.listeners, r.plays, r.artist_distance, r.title_distance) for r in rows] == [
        (1, 3, 1, 9, 3, 0),
        (2, 5, 1, 9, None, None),
        (3, 7, 2, 8, 1, 1),
        (4, 9, 0, 0, 1, 1),
    ]
