"""Incremental ingest: stops and restarts neither lose nor repeat rows."""

from __future__ import annotations

import os
from collections import Counter

from cadenza.operators.activity import song_popularity
from cadenza.streaming.listens import (
    clean_listens_stream,
    latest_song_popularity,
    run_to_completion,
    song_popularity_stream,
)


def test_restarts_give_exactly_the_clean_rows(spark, scratch_dir):
    rows = [(f"u{i % 7}", f"S{i % 11}", i % 4 or None) for i in range(300)] + [("u1", "S1", 2)] * 3
    listens = spark.createDataFrame(rows, "user_id string, song_id string, plays int")
    excluded = spark.createDataFrame([("S3",), ("S5",)], "song_id string")
    arrivals = os.path.join(scratch_dir, "arrivals")
    clean, ck = os.path.join(scratch_dir, "clean"), os.path.join(scratch_dir, "clean-ck")
    pop, pop_ck = os.path.join(scratch_dir, "pop"), os.path.join(scratch_dir, "pop-ck")

    parts = listens.randomSplit([1.0, 1.0, 1.0], seed=4)
    for i, part in enumerate(parts):
        part.write.parquet(os.path.join(arrivals, f"batch={i}"))
        # Each run processes what has arrived and stops; the next resumes.
        run_to_completion(clean_listens_stream(spark, f"{arrivals}/*", excluded, clean, ck))
        if i == 1:
            run_to_completion(clean_listens_stream(spark, f"{arrivals}/*", excluded, clean, ck))
        run_to_completion(song_popularity_stream(spark, clean, pop, pop_ck, full_every=2))

    # The second batch was followed by the counts of all songs, from which readers start.
    assert sorted(name for name in os.listdir(pop) if name.startswith("since=")) == ["since=0", "since=2"]
    got = Counter(map(tuple, spark.read.parquet(clean).select("user_id", "song_id", "plays").collect()))
    want = Counter(r for r in rows if r[1] not in ("S3", "S5"))
    assert got == want

    counts = {r.song_id: (r.user_count, r.play_count) for r in latest_song_popularity(spark, pop).collect()}
    expected = song_popularity(listens.where("song_id NOT IN ('S3', 'S5')")).collect()
    assert counts == {r.song_id: (r.user_count, r.play_count) for r in expected}


def test_rerunning_the_ingest_job_adds_nothing(spark, data_root, scratch_dir):
    from cadenza.plans import streams

    data_dir = os.path.join(data_root, "sf0.001")
    out, ck = os.path.join(scratch_dir, "clean"), os.path.join(scratch_dir, "ck")
    first = Counter(map(tuple, streams.stream_clean_listens(spark, data_dir, out, ck).collect()))
    again = Counter(map(tuple, streams.stream_clean_listens(spark, data_dir, out, ck).collect()))
    assert first == again and sum(first.values()) > 0
