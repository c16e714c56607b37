"""Similar songs against a count of all pairs, and genres for tracks without a label."""

from __future__ import annotations

import random
import re
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from cadenza.operators.similar import by_listener, similar_songs
from cadenza.plans import classify
from cadenza.plans.common import load_clean_labels, load_genre_codes


def brute_force(rows, n, min_shared):
    listeners = {}
    for user, song, _ in rows:
        listeners.setdefault(song, set()).add(user)
    lists = {song: [] for song in listeners}
    for a, b in combinations(listeners, 2):
        shared = len(listeners[a] & listeners[b])
        if shared >= min_shared:
            similarity = shared / len(listeners[a] | listeners[b])
            lists[a].append((-similarity, b, shared))
            lists[b].append((-similarity, a, shared))
    return {
        (song, i, other, shared, -minus)
        for song, found in lists.items()
        for i, (minus, other, shared) in enumerate(sorted(found)[:n], 1)
    }


@pytest.mark.parametrize("largest", [1, 3, 4])
def test_similar_songs_with_large_accounts(spark, largest):
    draw = random.Random(largest)
    songs = [f"s{i:02}" for i in range(40)]
    heard = {f"big{i}": draw.sample(songs, 25 + 3 * i) for i in range(4)} | {f"u{i}": draw.sample(songs, 3) for i in range(15)}
    rows = [(user, song, 1) for user, own in heard.items() for song in own]
    listens = spark.createDataFrame(rows + rows[:20], "user_id string, song_id string, plays int")
    for n, min_shared in ((3, 2), (10, 1)):
        found = similar_songs(listens, n, min_shared, largest).collect()
        assert {tuple(r) for r in found} == brute_force(rows, n, min_shared) and len(found) == len(set(found))


def test_pairs_of_songs_are_not_exchanged(spark):
    rows = [(f"u{i % 30}", f"s{i % 7}", 1) for i in range(300)]
    found = similar_songs(spark.createDataFrame(rows, "user_id string, song_id string, plays int"))
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "explode" in plan and not re.search(r"hashpartitioning\(a#\w+, b#", plan)


def test_similar_songs_are_ranked_by_their_places_alone(spark):
    rows = [(f"u{i % 30}", f"s{i % 7}", 1) for i in range(300)]
    found = similar_songs(spark.createDataFrame(rows, "user_id string, song_id string, plays int"))
    plan = found._jdf.queryExecution().executedPlan().toString()
    # If a part of the order has to be worked out first, Spark sends it along as one more column, _w0.
    assert re.search(r"windowspecdefinition\(place#\w+, similarity#\w+ DESC NULLS LAST, other#", plan) and "_w0" not in plan


def test_listens_are_exchanged_once_to_lie_by_listener(spark):
    rows = [("all", f"s{i}") for i in range(9)] + [("u1", "s1"), ("u1", "s2"), (None, "s1"), ("u2", None)]
    heard = by_listener(spark.createDataFrame(rows * 2, "user_id string, song_id string"), 1)
    plan = heard._jdf.queryExecution().executedPlan().toString()
    # The column "apart" deals the songs of the largest listener over all tasks.
    exchanges = re.findall(r"Exchange hashpartitioning\((.*?), \d+\)", re.sub(r"#\w+", "", plan))
    assert exchanges == ["user_id, apart"]
    assert sorted(heard.collect(), key=str) == sorted(((u, s, int(u == "all")) for u, s in rows), key=str)


def test_similar_songs_with_missing_ids(spark):
    rows = [("u1", "a"), ("u1", "b"), ("u2", "a"), ("u2", "b"), (None, "a"), (None, "b"), ("u1", None), ("u3", "b")] * 2
    found = similar_songs(spark.createDataFrame(rows, "user_id string, song_id string"), 3, 2, 1)
    # Listeners without an id count once among a song's listeners, and never as shared ones.
    assert {tuple(r) for r in found.collect()} == {("a", 1, "b", 2, 2 / 5), ("b", 1, "a", 2, 2 / 5)}


def test_no_listens_no_similar_songs(spark):
    assert similar_songs(spark.createDataFrame([], "user_id string, song_id string, plays int")).count() == 0


def test_missing_genres(spark, mid_dir, scratch_dir):
    predicted = classify.predict_missing_genres(spark, mid_dir, f"{scratch_dir}/predicted")
    assert predicted.count() > 0 and predicted.select("genre").distinct().count() > 1
    assert predicted.join(load_clean_labels(spark, mid_dir), "track_id", "left_semi").count() == 0
    assert predicted.join(load_genre_codes(spark, mid_dir), "genre", "left_anti").count() == 0
    assert predicted.where(~F.col("probability").between(1 / 21, 1)).count() == 0
