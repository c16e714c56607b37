"""Edge semantics of the operators on small inputs built by each test."""

from __future__ import annotations

import math
import random
from collections import Counter

import pytest
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.sql import Window
from pyspark.sql import functions as F

from cadenza.functions.draws import keyed_draw, row_key
from cadenza.operators.activity import top_songs, top_user_coverage, user_activity
from cadenza.operators.cleaning import clean_listens, unresolved_mismatches
from cadenza.operators.labels import encode_labels, weight_classes, weights_by_class
from cadenza.operators.core import activity_core
from cadenza.operators.limits import index_ids, limit_listens
from cadenza.operators.metrics import (
    auroc,
    binary_metrics,
    drop_unscored,
    group_mean_rmse,
    multiclass_metrics,
    threshold_metrics,
)
from cadenza.operators.ordering import global_positions, random_positions, running_totals
from cadenza.operators.resample import downsample_majority, rebalance_classes, upsample_minority
from cadenza.operators.splits import random_split, repair_cold_users, stratified_split
from cadenza.operators.stats import (
    correlated_pairs,
    correlation_matrix,
    histogram,
    prune_correlated,
    quantiles,
)


# --- statistics ----------------------------------------------------------------


def test_exact_quantiles(spark):
    df = spark.createDataFrame([(i,) for i in range(1, 11)], "v int")
    got = {r.p: r.value for r in quantiles(df, "v", rel_error=0.0).collect()}
    assert got == {0.0: 1, 0.25: 3, 0.5: 5, 0.75: 8, 1.0: 10}


def test_approximate_quantiles_within_rank_bound(spark):
    values = [random.Random(7).randint(1, 500) for _ in range(2000)]
    df = spark.createDataFrame([(v,) for v in values], "v int")
    ordered = sorted(values)
    n = len(values)
    for row in quantiles(df, "v", rel_error=0.01).collect():
        target = math.ceil(row.p * n)
        lo = ordered.index(row.value) + 1
        hi = n - ordered[::-1].index(row.value)
        assert lo - 0.05 * n <= max(target, 1) <= hi + 0.05 * n
    extremes = {r.p: r.value for r in quantiles(df, "v").collect() if r.p in (0.0, 1.0)}
    assert extremes == {0.0: min(values), 1.0: max(values)}


def test_histogram_bins_and_constant_column(spark):
    df = spark.createDataFrame([(i,) for i in range(0, 11)], "v int")
    rows = histogram(df, "v", 5).orderBy("bin").collect()
    assert [r["count"] for r in rows] == [2, 2, 2, 2, 3]
    assert rows[0].lower == 0.0 and rows[-1].upper == 10.0
    const = spark.createDataFrame([(4,), (4,)], "v int")
    only = histogram(const, "v", 10).collect()
    assert [(r.bin, r.lower, r.upper, r["count"]) for r in only] == [(0, 4.0, 4.0, 2)]
    gaps = spark.createDataFrame([(0,), (10,)], "v int")
    assert [r["count"] for r in histogram(gaps, "v", 5).orderBy("bin").collect()] == [1, 0, 0, 0, 1]


def test_correlated_pairs_are_signed_and_skip_constant(spark):
    rows = [(float(x), 2.0 * x, -float(x), 1.0, float(x * x % 7)) for x in range(20)]
    df = spark.createDataFrame(rows, "x double, twice double, neg double, const double, other double")
    cols = ["x", "twice", "neg", "const", "other"]
    corr = correlation_matrix(df, cols)
    r = {(a.feature_a, a.feature_b): a.r for a in corr.collect()}
    assert len(r) == 25 and math.isnan(r[("const", "const")]) and r[("x", "x")] == 1.0
    assert r[("x", "neg")] == pytest.approx(-1.0)
    pairs = [(p.feature_a, p.feature_b) for p in correlated_pairs(corr, cols).collect()]
    assert pairs == [("x", "twice")]
    columns = spark.createDataFrame([(i + 1, c) for i, c in enumerate(cols)], "position int, feature string")
    kept = [p.feature for p in prune_correlated(columns, correlated_pairs(corr, cols)).orderBy("position").collect()]
    assert kept == ["twice", "neg", "const", "other"]


# --- ordering building blocks ------------------------------------------------------


def test_random_positions_match_one_sort_per_group(spark):
    rows = [("hot" if i % 3 else f"g{i % 7}", f"k{i}") for i in range(3000)]
    df = spark.createDataFrame(rows, "grp string, key string").withColumn(
        "draw", keyed_draw(F.col("key"), 1, "test")
    )
    split_up = random_positions(df, ["grp"], "draw", ["key"], rows_per_bucket=100)
    plain = df.withColumn(
        "_pos", F.row_number().over(Window.partitionBy("grp").orderBy("draw", "key"))
    ).withColumn("_group_rows", F.count(F.lit(1)).over(Window.partitionBy("grp")))
    as_set = lambda d: Counter((r.key, r._pos, r._group_rows) for r in d.collect())
    assert as_set(split_up) == as_set(plain)


def test_global_positions_and_running_totals(spark):
    df = spark.createDataFrame([(i % 13, f"id{i}") for i in range(500)], "v int, id string").repartition(5)
    coded = global_positions(df, [F.col("v").desc(), F.col("id").asc()], "code")
    expected = sorted(((r.v, r.id) for r in df.collect()), key=lambda t: (-t[0], t[1]))
    got = {(r.v, r.id): r.code for r in coded.collect()}
    assert [got[t] for t in expected] == list(range(500))
    totals = running_totals(df, [F.col("id").asc()], ["v"]).collect()
    ordered = sorted(((r.id, r.v) for r in df.collect()))
    prefix, acc = {}, 0
    for key, v in ordered:
        prefix[key] = acc
        acc += v
    assert all(r.before_v == prefix[r.id] for r in totals)


# --- splits ----------------------------------------------------------------------


def labelled(spark, sizes):
    rows = [(f"T{c}_{i}", f"g{c}", c) for c, n in sizes.items() for i in range(n)]
    return spark.createDataFrame(rows, "track_id string, genre string, label int")


def test_stratified_split_sizes(spark):
    df = labelled(spark, {0: 198, 1: 1, 2: 5, 3: 10})
    out = stratified_split(df, "label", ["track_id", "genre"], 0.8, 7)
    train = Counter(r.label for r in out.where("split = 'train'").collect())
    assert dict(train) == {0: 158, 2: 3, 3: 7}
    assert out.count() == 214


def test_splits_do_not_depend_on_partitioning(spark):
    df = labelled(spark, {0: 300, 1: 40})
    one = stratified_split(df.coalesce(1), "label", ["track_id", "genre"], 0.8, 3)
    many = stratified_split(df.repartition(7), "label", ["track_id", "genre"], 0.8, 3)
    assert Counter(map(tuple, one.collect())) == Counter(map(tuple, many.collect()))
    listens = spark.createDataFrame(
        [(f"u{i % 17}", f"s{i % 29}", i % 5) for i in range(2000)], "user_id string, song_id string, plays int"
    )
    a = random_split(listens.coalesce(1), 0.7, 5)
    b = random_split(listens.repartition(9), 0.7, 5)
    assert Counter(map(tuple, a.collect())) == Counter(map(tuple, b.collect()))
    n = listens.count()
    trained = a.where("split = 'train'").count()
    assert abs(trained - 0.7 * n) <= 5 * math.sqrt(0.21 * n) + 1
    assert a.count() == n


def test_repair_moves_ceil_share_minus_one(spark):
    rows = []
    for user, v in (("a", 1), ("b", 2), ("c", 3), ("d", 10)):
        rows += [(user, f"s{i}", 1, "test") for i in range(v)]
    rows += [("e", "s1", 1, "train"), ("e", "s2", 1, "test")]
    rows += [("d", "s0", 1, "test")]  # an exact repeat of one of d's rows
    df = spark.createDataFrame(rows, "user_id string, song_id string, plays int, split string")
    out = repair_cold_users(df, 0.7, 11)
    moved = Counter(r.user_id for r in out.where("split = 'train'").collect())
    assert moved == Counter({"b": 1, "c": 2, "d": 7, "e": 1})
    assert out.count() == len(rows)
    assert out.where("user_id = 'e' AND song_id = 's2'").first().split == "test"


# --- resampling --------------------------------------------------------------------


def test_downsample_keeps_positives_and_bounds_negatives(spark):
    df = labelled(spark, {0: 5000, 1: 200})
    out = downsample_majority(df, ["track_id", "genre"], "label", 2.0, 9)
    counts = Counter(r.label for r in out.collect())
    q = 400 / 5000
    assert counts[1] == 200
    assert abs(counts[0] - 5000 * q) <= 5 * math.sqrt(5000 * q * (1 - q)) + 1


def test_upsample_mean_is_ratio(spark):
    df = labelled(spark, {0: 50, 1: 2000, 7: 5})
    out = upsample_minority(df, ["track_id", "genre"], "label", 4.0, 20, 13)
    counts = Counter(r.label for r in out.collect())
    assert counts[0] == 50 and 7 not in counts
    assert abs(counts[1] - 4 * 2000) <= 5 * math.sqrt(2000 * 20 * 0.2 * 0.8) + 1
    copies = out.where("label = 1").groupBy("track_id").agg(F.max("copy").alias("m"), F.count("*").alias("n"))
    assert copies.where("m != n").count() == 0


def test_rebalance_rates(spark):
    df = labelled(spark, {1: 4000, 2: 300, 3: 100})
    out = rebalance_classes(df, ["track_id", "genre"], "label", rates={1: 0.5, 2: 1.0, 3: 12.0}, seed=2020)
    counts = Counter(r.label for r in out.collect())
    assert abs(counts[1] - 2000) <= 5 * math.sqrt(1000) + 1
    assert counts[2] == 300
    assert abs(counts[3] - 1200) <= 5 * math.sqrt(1200) + 1
    per_row = out.where("label = 1").groupBy("track_id").count().agg(F.max("count")).first()[0]
    assert per_row == 1


# --- labels and metrics ------------------------------------------------------------


def test_encode_labels_exact_match(spark):
    labels = spark.createDataFrame([("T1", "Stage "), ("T2", "Stage"), ("T3", "Stage ")], "track_id string, genre string")
    codes = spark.createDataFrame([("Stage ", 7)], "genre string, code int")
    assert sorted(r.track_id for r in encode_labels(labels, codes).collect()) == ["T1", "T3"]


def test_weights(spark):
    df = spark.createDataFrame([("a", 0), ("b", 1), ("c", 2)], "track_id string, label int")
    w = {r.label: r.weight for r in weight_classes(df).collect()}
    assert w == {0: 1.0, 1: 10.0, 2: 1.0}
    assert {r.label: r.weights for r in weights_by_class(weight_classes(df)).collect()} == {
        0: [1.0], 1: [10.0], 2: [1.0]
    }


def confusion_rows(spark, tp, fp, fn, tn):
    rows = [(1, 1)] * tp + [(0, 1)] * fp + [(1, 0)] * fn + [(0, 0)] * tn
    return spark.createDataFrame(rows, "label int, prediction int")


def test_binary_metrics_counts(spark):
    row = binary_metrics(confusion_rows(spark, 30, 10, 20, 140)).first()
    assert (row.tp, row.fp, row.fn, row.tn, row.total) == (30, 10, 20, 140, 200)
    assert row.precision == pytest.approx(0.75)
    assert row.recall == pytest.approx(0.6)


def test_threshold_is_strict(spark):
    df = spark.createDataFrame([(1, 0.7), (0, 0.7)], "label int, probability double")
    row = threshold_metrics(df, [0.7]).first()
    assert row.pred_pos == 0 and row.precision is None and row.recall == 0.0


def test_auroc_counts_ties_half(spark):
    df = spark.createDataFrame([(1, 0.9), (1, 0.5), (0, 0.5), (0, 0.1)], "label int, score double")
    assert auroc(df).first().auroc == pytest.approx(0.875)
    assert auroc(df.where("label = 1")).first().auroc is None


def test_multiclass_matches_mllib(spark):
    rnd = random.Random(3)
    rows = [(float(rnd.randint(0, 4)), float(rnd.randint(0, 5))) for _ in range(400)]
    df = spark.createDataFrame(rows, "label double, prediction double")
    ours = multiclass_metrics(df).first()
    for metric, value in (("f1", ours.f1), ("weightedPrecision", ours.weighted_precision),
                          ("weightedRecall", ours.weighted_recall)):
        ref = MulticlassClassificationEvaluator(metricName=metric).evaluate(df)
        assert value == pytest.approx(ref, abs=1e-9)


def test_drop_unscored_and_group_rmse(spark):
    df = spark.createDataFrame([(1.0,), (float("nan"),), (None,)], "prediction double")
    assert [r.prediction for r in drop_unscored(df).collect()] == [1.0]
    plays = spark.createDataFrame([("a", 1), ("a", 3), ("b", 5), ("b", None)], "song_id string, plays int")
    row = group_mean_rmse(plays, "song_id", "plays").first()
    assert row.rows == 3 and row.rmse == pytest.approx(math.sqrt(2 / 3))


# --- ranking lists -----------------------------------------------------------------


# --- listening data ----------------------------------------------------------------


def test_acceptance_clears_every_mismatch_of_the_song(spark):
    schema = "line_no bigint, song_id string, track_id string, song_artist string, song_title string, track_artist string, track_title string"
    mismatches = spark.createDataFrame([(1, "S1", "T1", "a", "b", "c", "d"), (2, "S1", "T2", None, None, None, None),
                                        (3, "S2", "T3", "a", "b", "c", "d")], schema)
    accepted = spark.createDataFrame([(9, "S1", "T1", "a", "b", "c", "d")], schema)
    left = unresolved_mismatches(mismatches, accepted)
    assert [r.line_no for r in left.collect()] == [3]
    listens = spark.createDataFrame([("u", "S1", 1), ("u", "S2", None), ("u", "S2", None), ("v", "S3", 0)],
                                    "user_id string, song_id string, plays int")
    clean = clean_listens(listens, left)
    assert sorted(map(tuple, clean.collect()), key=str) == [("u", "S1", 1), ("v", "S3", 0)]
    assert clean_listens(clean, left).count() == 2


def test_top_songs_null_last_and_coverage_ties(spark):
    listens = spark.createDataFrame([("u1", "S1", None), ("u1", "S2", 3), ("u2", "S3", 3), ("u2", "S1", None)],
                                    "user_id string, song_id string, plays int")
    from cadenza.operators.activity import song_popularity

    top = top_songs(song_popularity(listens)).collect()
    assert [r.song_id for r in top] == ["S2", "S3", "S1"] and top[-1].play_count is None
    cov = top_user_coverage(listens).first()
    assert cov.user_id == "u1" and cov.distinct_songs == 2 and cov.catalogue_songs == 3
    assert user_activity(listens).where("user_id = 'u1'").first().play_count == 3


def test_limits_are_strict_and_single_pass(spark):
    rows = [("u20", f"s{i}", 1) for i in range(20)] + [("u21", f"s{i}", 1) for i in range(21)]
    df = spark.createDataFrame(rows, "user_id string, song_id string, plays int")
    assert {r.user_id for r in limit_listens(df, 20, 0).collect()} == {"u21"}


def brute_force_core(rows, users_more_than, songs_more_than):
    current = list(rows)
    rounds = 0
    while True:
        rounds += 1
        users = Counter(r[0] for r in current)
        step = [r for r in current if users[r[0]] > users_more_than]
        songs = Counter(r[1] for r in step)
        nxt = [r for r in step if songs[r[1]] > songs_more_than]
        if len(nxt) == len(current):
            return Counter(nxt), rounds
        current = nxt


def test_activity_core_matches_brute_force(spark):
    rnd = random.Random(5)
    rows = [(f"u{rnd.randint(0, 30)}", f"s{int(rnd.paretovariate(1.2)) % 60}", 1) for _ in range(1500)]
    df = spark.createDataFrame(rows, "user_id string, song_id string, plays int")
    want, rounds = brute_force_core(rows, 20, 5)
    got = activity_core(df, 20, 5).collect()
    assert Counter((r.user_id, r.song_id, r.plays) for r in got) == want
    assert {r.rounds for r in got} <= {rounds}


def test_index_ids_order(spark):
    df = spark.createDataFrame([("9",), ("10",), ("2",), ("2",)], "user_id string")
    codes = {r.id: r.code for r in index_ids(df, "user_id", "user").collect()}
    assert codes == {"2": 0, "10": 1, "9": 2}


def test_row_key_separates_nulls(spark):
    df = spark.createDataFrame([("a", None), (None, "a"), ("a", "")], "x string, y string")
    keys = [r.k for r in df.select(row_key("x", "y").alias("k")).collect()]
    assert len(set(keys)) == 3


# --- large copy counts -----------------------------------------------------------------


def test_expand_copies_spreads_large_counts(spark):
    from cadenza.functions.draws import expand_copies

    df = spark.createDataFrame([("a", 25), ("b", 3), ("c", 10)], "k string, n long")
    out = expand_copies(df, "n", "copy", chunk=10).collect()
    got = Counter((r.k, r.copy) for r in out)
    want = Counter([("a", i) for i in range(1, 26)] + [("b", i) for i in range(1, 4)] + [("c", i) for i in range(1, 11)])
    assert got == want


def test_number_copies_of_a_heavily_repeated_row(spark):
    from cadenza.functions.draws import number_copies

    rows = [("u", "s", 1)] * 2500 + [("v", "t", None)] * 2
    df = spark.createDataFrame(rows, "user_id string, song_id string, plays int")
    out = number_copies(df, df.columns, "copy").collect()
    assert sorted(r.copy for r in out if r.user_id == "u") == list(range(1, 2501))
    assert sorted(r.copy for r in out if r.user_id == "v") == [1, 2]


def test_poisson_pieces_keep_mean_and_variance(spark):
    from cadenza.functions.draws import poisson_copies

    df = spark.range(3000).select(F.col("id").cast("string").alias("k"))
    rate = 1000.0
    values = [r.c for r in df.select(poisson_copies(F.col("k"), rate, 3, "test").alias("c")).collect()]
    mean = sum(values) / len(values)
    var = sum((v - mean) ** 2 for v in values) / (len(values) - 1)
    assert abs(mean - rate) < 5 * math.sqrt(rate / len(values))
    assert 0.85 * rate < var < 1.15 * rate


def test_rebalance_one_row_class_with_large_rate(spark):
    df = labelled(spark, {1: 1, 2: 50})
    out = rebalance_classes(df, ["track_id", "genre"], "label", rates={1: 5000.0, 2: 1.0}, seed=1)
    counts = Counter(r.label for r in out.collect())
    assert abs(counts[1] - 5000) <= 5 * math.sqrt(5000) + 1 and counts[2] == 50


# --- columns and rows ------------------------------------------------------------------


def test_column_helpers(spark):
    from cadenza.operators.columns import append_rows, rename_features, select_features, sort_rows

    df = spark.createDataFrame(
        [(1.0, 2.0, 3.0, "T1")], "moments_sd_1 double, moments_mean_1 double, other double, track_id string"
    )
    assert select_features(df, prefix="moments_").columns == ["track_id", "moments_sd_1", "moments_mean_1"]
    assert select_features(df, drop=["other"]).columns == ["track_id", "moments_sd_1", "moments_mean_1"]
    assert select_features(df, keep=["other"]).columns == ["track_id", "other"]
    raw = spark.createDataFrame([(1.0, 2.0, "'TR1'")], "a double, b double, c string")
    assert rename_features(raw).columns == ["feature_0000", "feature_0001", "track_id"]
    both = append_rows(df, df.select(*reversed(df.columns)))
    assert both.count() == 2 and both.columns == df.columns
    rows = spark.createDataFrame([("u", 1, 0.5), ("u", 2, 0.9), ("a", 2, None)], "user_id string, song int, score double")
    ordered = [tuple(r) for r in sort_rows(rows, [("user_id", True), ("score", False)]).collect()]
    assert ordered == [("a", 2, None), ("u", 2, 0.9), ("u", 1, 0.5)]


def test_shuffle_within_group_numbers_each_group(spark):
    from cadenza.operators.labels import class_distribution
    from cadenza.operators.splits import shuffle_within_group

    df = labelled(spark, {0: 30, 1: 7})
    one = shuffle_within_group(df.coalesce(1), ["label"], ["track_id"], seed=4)
    many = shuffle_within_group(df.repartition(5), ["label"], ["track_id"], seed=4)
    rows = {(r.track_id, r.row) for r in one.collect()}
    assert rows == {(r.track_id, r.row) for r in many.collect()}
    by_class = {}
    for r in one.collect():
        by_class.setdefault(r.label, []).append(r.row)
    assert sorted(by_class[0]) == list(range(1, 31)) and sorted(by_class[1]) == list(range(1, 8))
    assert [tuple(r) for r in class_distribution(df, "label").collect()] == [(0, 30), (1, 7)]


def test_filter_users_short_and_long_lists(spark):
    from cadenza.operators.activity import MAX_LITERAL_IDS, filter_users

    df = spark.createDataFrame([("a", "s", 1), ("b", "s", 2), ("A", "s", 3)], "user_id string, song_id string, plays int")
    assert sorted(r.user_id for r in filter_users(df, ["a", "zz"]).collect()) == ["a"]
    assert filter_users(df, []).count() == 0
    many = ["b"] + [f"x{i}" for i in range(MAX_LITERAL_IDS + 5)]
    assert [r.user_id for r in filter_users(df, many).collect()] == ["b"]


def test_activity_core_on_real_tables_is_a_fixpoint(spark, mid_dir):
    from cadenza.plans import recommender

    core = recommender.activity_core(spark, mid_dir)
    users = core.groupBy("user_id").count().agg(F.min("count")).first()[0]
    songs = core.groupBy("song_id").count().agg(F.min("count")).first()[0]
    assert users > 20 and songs > 5
    assert core.select("rounds").distinct().count() == 1
