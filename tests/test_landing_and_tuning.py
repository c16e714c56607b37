"""Landing of raw text, tuning on a small grid, recommendations for chosen listeners, and restarts."""

from __future__ import annotations

import gzip
import os
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from cadenza.operators import core
from cadenza.operators.core import activity_core
from cadenza.operators.limits import index_ids
from cadenza.operators.models import boosted_trees, cross_validate, logistic, track_folds
from cadenza.plans import classify, genres, landing, listening, streams
from cadenza.session import read_table
from cadenza.sources.schemas import SONG_METADATA
from cadenza.sources.sinks import write_csv


def test_play_counts_from_gzip_files(spark, scratch_dir):
    # Lines made up for the test, some of them broken.
    lines = ["u1\ts1\t3", "", "  \t ", "u2\t s2 \tNA", "u3\ts3\t2.0\tx", "u4\ts4", "u5\t\t99999999999", "u1\ts1\t3"]
    os.makedirs(f"{scratch_dir}/raw")
    with gzip.open(f"{scratch_dir}/raw/part-0.gz", "wt") as file:
        file.write("\n".join(lines))
    for _ in range(2):
        landed = landing.land_play_counts(spark, scratch_dir, f"{scratch_dir}/raw", f"{scratch_dir}/typed")
    want = [("u1", "s1", 3)] * 2 + [("u2", " s2 ", None), ("u3", "s3", None), ("u4", "s4", None), ("u5", None, None)]
    assert Counter(map(tuple, landed.collect())) == Counter(want)


def test_metadata_keeps_rows_with_broken_fields(spark, scratch_dir):
    names = SONG_METADATA.names
    good = {"artist_familiarity": "0.5", "artist_name": '"A ""q"", b"', "title": " x ", "song_id": "S1", "analyzer_version": "7"}
    line = lambda values: ",".join(values.get(n, "") for n in names)
    short = line(good | {"artist_familiarity": "word", "song_id": "S2"}).rsplit(",", 2)[0]
    rows = [(1, ",".join(names)), (2, line(good)), (3, " "), (4, short), (5, ",".join(names))]
    spark.createDataFrame(rows, "line_no long, line string").write.parquet(f"{scratch_dir}/metadata_lines.parquet")
    landed = {r.song_id: r for r in landing.land_song_metadata(spark, scratch_dir).collect()}
    assert set(landed) == {"S1", "S2"} and len(landed["S1"]) == 20
    first, second = landed["S1"], landed["S2"]
    assert (first.analyzer_version, first.artist_familiarity, first.artist_name, first.title) == (7, 0.5, 'A "q", b', " x ")
    assert first.genre is None and second.artist_familiarity is None and second.title is None and second.artist_name == 'A "q", b'


def test_feature_families(spark, small_dir, scratch_dir):
    landed = landing.land_feature_families(spark, small_dir)
    lines = read_table(spark, small_dir, "feature_lines")
    assert landed.count() == lines.count()
    assert landed.where(~F.col("track_id").rlike("^TR[A-Z0-9]{16}$")).count() == 0
    widths = {r.family: r.n for r in lines.select("family", (F.size(F.split("line", ",")) - 1).alias("n")).distinct().collect()}
    assert {(r.family, r.n) for r in landed.select("family", F.size("features").alias("n")).distinct().collect()} == set(widths.items())
    for table in ("feature_lines", "feature_attributes"):
        kept = read_table(spark, small_dir, table)
        kept = kept.where(F.col("family") != min(widths)) if table == "feature_attributes" else kept
        kept.write.parquet(f"{scratch_dir}/{table}.parquet")
    with pytest.raises(ValueError, match=min(widths)):
        landing.land_feature_families(spark, scratch_dir)


def test_csv_keeps_outer_spaces(spark, scratch_dir):
    rows = spark.createDataFrame([(" a ", 1), ("b", 2)], "s string, n int")
    assert sorted(map(tuple, write_csv(rows, f"{scratch_dir}/csv").collect())) == [(" a ", 1), ("b", 2)]


def test_clean_listens_reports_row_counts(spark, small_dir, scratch_dir):
    clean = listening.clean_listens(spark, small_dir, f"{scratch_dir}/clean")
    report = {r.stage: r.rows for r in spark.read.parquet(f"{scratch_dir}/clean-report").collect()}
    assert report == {"before": read_table(spark, small_dir, "listens").count(), "after": clean.count()}


def test_core_of_a_long_chain(spark):
    # Each pass removes one more link of the chain; only the square at its end stays.
    chain = [(f"u{i}", f"s{j}") for i in range(12) for j in (i, i + 1)]
    square = [(u, s) for u in ("a", "b") for s in ("x", "y")]
    rows = spark.createDataFrame([(*r, 1) for r in chain + square], "user_id string, song_id string, plays int")
    core = activity_core(rows, users_more_than=1, songs_more_than=1).collect()
    assert {(r.user_id, r.song_id) for r in core} == set(square) and core[0].rounds > 5


@pytest.fixture(scope="module")
def vectors(spark):
    draw = random.Random(4)
    rows = [(f"T{i % 90}", "g", [draw.gauss(i % 90 % 3 == 0, 1.0), draw.gauss(0, 1)], int(i % 90 % 3 == 0)) for i in range(180)]
    return spark.createDataFrame(rows, "track_id string, genre string, features array<double>, label int")


def test_first_of_equal_settings_wins(vectors):
    estimator = logistic()
    grid = [{estimator.regParam: 1e6, estimator.elasticNetParam: 1.0}, {estimator.regParam: 0.1}, {estimator.regParam: 0.1}]
    metrics, best = cross_validate(estimator, grid, vectors, folds=3)
    assert metrics[0] == 0.5 and metrics[1] == metrics[2] > 0.6
    assert best.getRegParam() == 0.1 and any(best.coefficients)
    assert track_folds(vectors, 3).groupBy("track_id").agg(F.countDistinct("fold").alias("n")).where("n > 1").count() == 0


def test_tuning_needs_both_classes(spark, small_dir, monkeypatch, vectors):
    one = vectors.where("label = 0")
    monkeypatch.setattr(classify, "_train_test", lambda *_: (one, one))
    with pytest.raises(ValueError, match="no positive track"):
        classify.tune_logistic(spark, small_dir)


def test_tuning_reports_one_winner(spark, small_dir, monkeypatch, vectors):
    monkeypatch.setattr(classify, "_train_test", lambda *_: (vectors, vectors))
    monkeypatch.setattr(classify, "LOGISTIC_GRID", classify.LOGISTIC_GRID[:2])
    monkeypatch.setattr(classify, "FOREST_GRID", [{"num_trees": 3, "max_depth": 2}])
    monkeypatch.setattr(classify, "BOOSTED_GRID", [{"max_iter": 2, "max_depth": 2}])
    report = {r.model: r for r in classify.best_model_report(spark, small_dir).collect()}
    assert set(report) == {"logistic", "forest", "boosted_trees"}
    assert all(r.mean_auroc > 0.5 and r.test_auroc > 0.5 for r in report.values())
    assert len(report["logistic"].coefficients) == 2


def test_vectors_of_one_track_draw_apart(vectors):
    keys = genres.numbered(vectors).select(*genres.DRAW_KEY)
    assert keys.distinct().count() == vectors.count()


def test_reruns_with_only_an_output(spark, small_dir, scratch_dir):
    listens = read_table(spark, small_dir, "listens")
    halves = listens.randomSplit([0.5, 0.5], 3)
    for table in ("song_mismatches", "accepted_matches"):
        read_table(spark, small_dir, table).write.parquet(f"{scratch_dir}/{table}.parquet")
    for half in (halves[0], None, halves[1]):
        if half is not None:
            half.repartition(3).write.mode("append").parquet(f"{scratch_dir}/listens.parquet")
        clean = streams.stream_clean_listens(spark, scratch_dir, f"{scratch_dir}/out")
        counts = streams.stream_song_popularity(spark, scratch_dir, output=f"{scratch_dir}/counts")
    want = listening.clean_listens(spark, scratch_dir)
    assert Counter(map(tuple, clean.collect())) == Counter(map(tuple, want.collect()))
    popular = want.groupBy("song_id").agg(F.count("*").alias("n"), F.sum("plays").alias("p"))
    assert {tuple(r) for r in counts.collect()} == {tuple(r) for r in popular.collect()}


@pytest.mark.parametrize("make, limits, fits", [(boosted_trees, (1, 3, 5), 2), (logistic, (1, 50, 100), 4)])
def test_settings_that_differ_in_iterations_share_fits(vectors, monkeypatch, make, limits, fits):
    """The shared fits score as separate ones do; the regression converges after more than 1 and fewer than 50 iterations."""
    estimator = make()
    grid = [{estimator.maxIter: limit} for limit in limits]
    alone = [cross_validate(estimator, [point], vectors, folds=2)[0][0] for point in grid]
    count, fit = [], type(estimator)._fit
    monkeypatch.setattr(type(estimator), "_fit", lambda self, rows: count.append(1) or fit(self, rows))
    assert cross_validate(estimator, grid, vectors, folds=2)[0] == pytest.approx(alone, abs=1e-12)
    assert len(count) == fits + 1  # the last one is the refit on all rows


def test_mixes_of_no_penalty_share_their_fits(vectors, monkeypatch):
    estimator = logistic()
    grid = [{estimator.regParam: reg, estimator.elasticNetParam: mix} for reg in (0.0, 0.1) for mix in (0.0, 0.2)]
    alone = [cross_validate(estimator, [point], vectors, folds=2)[0][0] for point in grid]
    count, fit = [], type(estimator)._fit
    monkeypatch.setattr(type(estimator), "_fit", lambda self, rows: count.append(1) or fit(self, rows))
    assert cross_validate(estimator, grid, vectors, folds=2)[0] == pytest.approx(alone, abs=1e-12)
    assert len(count) == 3 * 2 + 1


def test_large_entries_of_the_activity_core_are_not_broadcast(spark, scratch_dir, capsys):
    rows = spark.createDataFrame([("u", "s")], "user_id string, song_id string")
    side = core.Side(rows, scratch_dir, "user_id", "song_id", 1, 1)
    for size, hinted in ((10, True), (150_000, False)):
        side.post(spark.range(size).select(F.col("id").cast("string").alias("user_id"), F.lit(1).alias("rows"))).explain(True)
        assert ("ResolvedHint" in capsys.readouterr().out) == hinted
