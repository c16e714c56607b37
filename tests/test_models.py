"""Learned jobs: planted signal, agreement with NumPy, and the stated laws."""

from __future__ import annotations

import math
import os
import random

import numpy as np
import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from cadenza.operators.limits import index_ids
from cadenza.operators.metrics import auroc
from cadenza.operators.models import (
    apply_projection,
    apply_standardizer,
    fit,
    forest,
    logistic,
    pca_projection,
    scaled_pca,
    score,
    standardizer,
)
from cadenza.plans import classify, genres, recommender


def vectors(spark, n=300, seed=1):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        label = 1 if i % 5 == 0 else 0
        x = [rnd.gauss(label * 2.0, 1.0), rnd.gauss(0, 1) * 1e6, rnd.gauss(0, 3), rnd.gauss(label, 1)]
        rows.append((f"T{i}", "Rap" if label else "Rock", x, label))
    return spark.createDataFrame(rows, "track_id string, genre string, features array<double>, label int")


def test_standardize_matches_numpy(spark):
    df = vectors(spark)
    out = apply_standardizer(standardizer(df), df).orderBy("track_id").collect()
    raw = np.array([r.features for r in df.orderBy("track_id").collect()])
    want = (raw - raw.mean(axis=0)) / raw.std(axis=0, ddof=1)
    assert np.allclose(np.array([r.scaled for r in out]), want, atol=1e-9)


def test_pca_matches_numpy_up_to_sign(spark):
    df = vectors(spark)
    got = np.array([r.pc for r in apply_projection(pca_projection(df, 2), df).orderBy("track_id").collect()])
    raw = np.array([r.features for r in df.orderBy("track_id").collect()])
    values, vecs = np.linalg.eigh(np.cov(raw, rowvar=False))
    top = vecs[:, np.argsort(values)[::-1][:2]]
    want = raw @ top
    for j in range(2):
        scale = np.max(np.abs(want[:, j]))
        closest = min(np.max(np.abs(got[:, j] - want[:, j])), np.max(np.abs(got[:, j] + want[:, j])))
        assert closest <= 1e-5 * scale


def test_scaled_pca_ignores_column_units(spark):
    df = vectors(spark)
    rescaled = df.withColumn("features", F.transform("features", lambda x, i: F.when(i == 0, x * 1e6).otherwise(x)))
    a = np.array([r.pc for r in apply_projection(scaled_pca(df, 2), df).orderBy("track_id").collect()])
    b = np.array([r.pc for r in apply_projection(scaled_pca(rescaled, 2), rescaled).orderBy("track_id").collect()])
    for j in range(2):
        closest = min(np.max(np.abs(a[:, j] - b[:, j])), np.max(np.abs(a[:, j] + b[:, j])))
        assert closest <= 1e-5 * np.max(np.abs(a[:, j]))


def block_listens(spark):
    rows = []
    for block in range(3):
        for u in range(12):
            for s in range(10):
                if (u + s) % 4:
                    rows.append((f"u{block}_{u:02d}", f"s{block}_{s:02d}", 1 + (u * s) % 5))
    return spark.createDataFrame(rows, "user_id string, song_id string, plays int")


@pytest.fixture(scope="module")
def mid(data_root):
    return os.path.join(data_root, "sf0.01")


def test_classifier_laws(spark, mid):
    none = classify.logistic_genre_classifier(spark, mid, "none")
    weighted = classify.weighted_logistic_classifier(spark, mid)
    for scored in (none, weighted, classify.forest_genre_classifier(spark, mid),
                   classify.boosted_genre_classifier(spark, mid),
                   classify.logistic_genre_classifier(spark, mid, "downsample")):
        assert auroc(scored, "label", "probability").first().auroc > 0.6
    recall = lambda d: d.where("label = 1 AND prediction = 1").count() / d.where("label = 1").count()
    assert recall(weighted) >= recall(none)
    test_rows = {r.track_id for r in classify._train_test(spark, mid, 42)[1].collect()}
    assert {r.track_id for r in none.collect()} <= test_rows


def test_imbalance_comparison_laws(spark, mid):
    rows = {(r.strategy, r.model): r for r in classify.compare_imbalance_strategies(spark, mid).collect()}
    assert len(rows) == 6
    test_rows = classify._train_test(spark, mid, 42)[1].count()
    for r in rows.values():
        assert r.tp + r.fp + r.fn + r.tn == test_rows and r.auroc > 0.6
    for strategy in ("downsample", "upsample", "weights"):
        assert rows[(strategy, "logistic")].recall > rows[("none", "logistic")].recall


def test_multiclass_forest_law(spark, mid):
    row = classify.multiclass_genre_forest(spark, mid).first()
    assert all(0.0 <= v <= 1.0 for v in (row.f1, row.weighted_precision, row.weighted_recall))
    assert row.weighted_recall > 1 / 21


def test_recommender_beats_popularity(spark, mid):
    scored = recommender.score_test_pairs(spark, mid)
    assert scored.where(F.isnan("prediction") | F.col("prediction").isNull()).count() == 0
    ours = {r.k: r.precision for r in recommender.implicit_recommender_evaluation(spark, mid).collect()}
    base = {r.k: r.precision for r in recommender.precision_at_k(spark, mid).collect()}
    assert set(ours) == {5, 10} and all(ours[k] > base[k] for k in ours)


def test_activity_quantiles_within_rank_error(spark, mid):
    import duckdb

    con = duckdb.connect()
    path = os.path.join(mid, "listens.parquet")
    values = {
        "songs_per_user": sorted(v for (v,) in con.execute(f"SELECT count(*) FROM '{path}' GROUP BY user_id").fetchall()),
        "users_per_song": sorted(v for (v,) in con.execute(f"SELECT count(*) FROM '{path}' GROUP BY song_id").fetchall()),
    }
    for row in recommender.activity_quantiles(spark, mid).collect():
        ordered = values[row.measure]
        n = len(ordered)
        lo = ordered.index(row.value) + 1
        hi = n - ordered[::-1].index(row.value)
        target = max(math.ceil(row.p * n), 1)
        assert lo - 0.05 * n <= target <= hi + 0.05 * n


def test_unseen_recommendations_skip_training_songs(spark, mid):
    recs = recommender.recommend_unseen_for_users(spark, mid).collect()
    split_df = recommender.repaired_holdout(spark, mid)
    seen = {(r.user_id, r.song_id) for r in split_df.where("split = 'train'").collect()}
    assert recs and not any((r.user_id, r.song_id) in seen for r in recs)
    per_user = {}
    for r in recs:
        per_user.setdefault(r.user_id, []).append((r.position, r.score))
    for positions in per_user.values():
        assert [p for p, _ in sorted(positions)] == list(range(1, len(positions) + 1))
        scores = [s for _, s in sorted(positions)]
        assert scores == sorted(scores, reverse=True)


def test_auroc_matches_mllib_without_binning(spark):
    from pyspark.ml.evaluation import BinaryClassificationEvaluator

    rnd = random.Random(11)
    rows = [(float(rnd.random() < 0.3), float(round(rnd.random(), 2))) for _ in range(500)]
    df = spark.createDataFrame(rows, "label double, score double")
    ref = BinaryClassificationEvaluator(rawPredictionCol="score", labelCol="label", numBins=0).evaluate(df)
    assert auroc(df, "label", "score").first().auroc == pytest.approx(ref, abs=1e-12)


def test_index_ids_match_string_indexer(spark):
    from pyspark.ml.feature import StringIndexer

    rnd = random.Random(13)
    rows = [(f"{rnd.randint(0, 40)}",) for _ in range(400)]
    df = spark.createDataFrame(rows, "user_id string")
    ours = {r.id: r.code for r in index_ids(df, "user_id", "user").collect()}
    model = StringIndexer(inputCol="user_id", outputCol="code", stringOrderType="frequencyDesc").fit(df)
    assert ours == {label: i for i, label in enumerate(model.labels)}


def test_resampling_touches_training_rows_only(spark, mid):
    from cadenza.plans import genres

    train = {(r.track_id, r.genre) for r in genres.training_rows(spark, mid).collect()}
    for job in (genres.downsample_majority, genres.upsample_minority):
        assert {(r.track_id, r.genre) for r in job(spark, mid).collect()} <= train


def test_scoring_works_after_an_observation(spark):
    """A session that has collected an observation cannot be serialised; models must not carry it to the tasks."""
    df = vectors(spark)
    seen = Observation()
    df.observe(seen, F.count(F.lit(1)).alias("rows")).collect()
    for estimator in (logistic(), forest(num_trees=3)):
        assert score(fit(estimator, df), df).where("probability between 0 and 1").count() == seen.get["rows"]


def test_track_with_two_genres_gives_one_row_for_each(spark, monkeypatch):
    vectors = spark.createDataFrame(
        [("T1", "Rap", [1.0], 1), ("T1", "Rock", [1.0], 0), ("T2", "Rock", [2.0], 0), ("T3", "Uncoded", [3.0], 0)],
        "track_id string, genre string, features array<double>, label int",
    )
    codes = spark.createDataFrame([("Rap", 14), ("Rock", 18)], "genre string, code int")
    monkeypatch.setattr(genres, "prepare_labelled_vectors", lambda *_: vectors)
    monkeypatch.setattr(genres, "load_genre_codes", lambda *_: codes)
    rows = genres.coded_vectors(spark, "").select("track_id", "genre", "code").collect()
    assert sorted(map(tuple, rows)) == [("T1", "Rap", 14), ("T1", "Rock", 18), ("T2", "Rock", 18)]
