"""Whole jobs whose results no SQL states, compared with NumPy or plain Python over the same rows."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from statistics import median

import numpy as np
import pytest

from cadenza.plans import classify, genres, listening, recommender


def by_row(rows, column):
    """Vectors of ``column`` in an order that both sides of a comparison share, and the rows' names."""
    ordered = sorted(rows, key=lambda r: (r.track_id, r.genre))
    return np.array([r[column] for r in ordered]), [(r.track_id, r.genre, r.label) for r in ordered]


def single(rows):
    """Rows of tracks that have one vector for each genre."""
    count = Counter((r.track_id, r.genre) for r in rows)
    return [r for r in rows if count[r.track_id, r.genre] == 1]


def scaled_like(vectors, sample):
    spread = sample.std(axis=0, ddof=1)
    return np.where(spread > 0, (vectors - sample.mean(axis=0)) / np.where(spread > 0, spread, 1), 0)


def leading_components(sample, k=2):
    values, components = np.linalg.eigh(np.cov(sample, rowvar=False))
    return components[:, np.argsort(values)[::-1][:k]]


def assert_same_up_to_sign(got, want):
    for j in range(want.shape[1]):
        sign = np.sign(got[:, j] @ want[:, j])
        assert np.allclose(sign * got[:, j], want[:, j], atol=1e-5 * np.abs(want[:, j]).max())


@pytest.fixture(scope="module")
def labelled(spark, mid_dir):
    return genres.labelled_track_vectors(spark, mid_dir).collect()


@pytest.fixture(scope="module")
def clean(spark, small_dir):
    return [tuple(r) for r in listening.clean_listens(spark, small_dir).collect()]


def test_features_are_scaled_over_all_rows(spark, mid_dir, labelled):
    rows = classify.standardize_features(spark, mid_dir).collect()
    every = np.array([r.features for r in labelled])
    got, names = by_row(single(rows), "scaled")
    vectors, wanted_names = by_row(single(labelled), "features")
    assert len(rows) == len(labelled) and names == wanted_names
    assert np.allclose(got, scaled_like(vectors, every), atol=1e-8)


def test_vectors_are_projected_uncentred(spark, mid_dir, labelled):
    rows = classify.project_pca(spark, mid_dir).collect()
    every = np.array([r.features for r in labelled])
    got, names = by_row(single(rows), "pc")
    vectors, wanted_names = by_row(single(labelled), "features")
    assert len(rows) == len(labelled) and names == wanted_names
    assert_same_up_to_sign(got, vectors @ leading_components(every))


def test_held_out_vectors_are_scaled_and_projected_as_in_training(spark, mid_dir):
    split = genres.split_vectors(spark, mid_dir).collect()
    train = np.array([r.features for r in split if r.split == "train"])
    test = [r for r in split if r.split == "test"]
    rows = classify.standardized_pca(spark, mid_dir).collect()
    got, names = by_row(single(rows), "pc")
    vectors, wanted_names = by_row(single(test), "features")
    assert len(rows) == len(test) and names == wanted_names
    assert_same_up_to_sign(got, scaled_like(vectors, train) @ leading_components(scaled_like(train, train)))


def test_history_of_chosen_listeners(spark, small_dir, clean):
    sizes = Counter(user for user, _, _ in clean)
    most = sorted(sizes, key=lambda user: (-sizes[user], user))
    for users, wanted in ((None, most[:3]), ([most[5], most[9], "nobody", most[5].upper() + " "], [most[5], most[9]]), ([], [])):
        got = Counter(map(tuple, listening.user_listening_history(spark, small_dir, users).collect()))
        assert got == Counter(row for row in clean if row[0] in wanted)


def test_play_count_quantiles_are_near_their_ranks(spark, small_dir, clean):
    totals = {"plays_per_user": defaultdict(int), "plays_per_song": defaultdict(int)}
    for user, song, plays in clean:
        if plays is not None:
            totals["plays_per_user"][user] += plays
            totals["plays_per_song"][song] += plays
    rows = recommender.play_count_quantiles(spark, small_dir).collect()
    assert sorted((r.measure, r.p) for r in rows) == sorted((m, p) for m in totals for p in (0, 0.25, 0.5, 0.75, 1))
    for row in rows:
        values = sorted(totals[row.measure].values())
        first = values.index(row.value) + 1
        last, rank = first + values.count(row.value) - 1, max(1, math.ceil(row.p * len(values)))
        slack = 0 if row.p in (0, 1) else 0.05 * len(values)
        assert first - slack <= rank <= last + slack


def test_genre_classes_keep_their_shares_and_are_rebalanced(spark, mid_dir):
    samples = defaultdict(dict)
    for row in classify.multiclass_class_balance(spark, mid_dir).collect():
        samples[row.sample][row.code] = row["count"]
        assert row.ratio == pytest.approx(row["count"] / row.total)
    for code, n in samples["all"].items():
        trained = max(0, math.ceil(0.8 * n) - 1)
        assert (samples["train"].get(code, 0), samples["test"].get(code, 0)) == (trained, n - trained)
    target = median(samples["train"].values())
    for code in samples["train"]:
        assert abs(samples["rebalanced"].get(code, 0) - target) <= 5 * math.sqrt(target) + 1


def test_rebalanced_rows_come_from_training(spark, mid_dir):
    sizes = Counter(row.code for row in genres.rebalance_classes(spark, mid_dir).collect())
    middle = median(sizes.values())
    assert len(sizes) > 2 and all(abs(n - middle) <= 10 * math.sqrt(middle) + 2 for n in sizes.values())


def test_hits_are_the_recommendations_played_later(spark, mid_dir):
    rows = recommender.recommendation_hits(spark, mid_dir).collect()
    repaired = recommender.repair_cold_users(spark, mid_dir)
    played = {(r.user_id, r.song_id) for r in repaired.where("split = 'test'").collect()}
    assert rows and all(r.hit == ((r.user_id, r.song_id) in played) for r in rows)
    assert len({(r.user_id, r.position) for r in rows}) == len(rows)
