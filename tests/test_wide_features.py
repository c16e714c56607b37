"""Correlations of wide vectors against NumPy, and the pruning job on rows built here."""

from __future__ import annotations

import os

import numpy as np

from cadenza.operators.wide import complete_vectors, vector_correlations
from cadenza.plans import catalog

WIDTH = 300


def made_up(rows=500, seed=3):
    """Uniform values; position 7 nearly repeats 250, 8 runs against 9, and 20 and 21 never vary."""
    values = np.random.default_rng(seed).random((rows, WIDTH)) * np.logspace(-6, 6, WIDTH)
    values[:, 7] = values[:, 250] * 3 + 1e-3 * values[:, 250].mean() * np.sin(np.arange(rows))
    values[:, 8] = 5 - values[:, 9]
    values[:, 20], values[:, 21] = 0.1, 0.0
    return values


def table(spark, values):
    return spark.createDataFrame([(f"T{i}", row.tolist()) for i, row in enumerate(values)], "track_id string, features array<double>")


def test_correlations_match_numpy(spark):
    values = made_up()
    got = {(r.a, r.b): r.r for r in vector_correlations(table(spark, values).repartition(5), WIDTH).collect()}
    varying = [i for i in range(WIDTH) if i not in (20, 21)]
    want = np.corrcoef(values[:, varying], rowvar=False)
    assert len(got) == len(varying) * (len(varying) - 1) // 2
    worst = max(abs(got[a, b] - want[i, j]) for i, a in enumerate(varying) for j, b in enumerate(varying) if i < j)
    assert worst < 1e-9


def test_incomplete_vectors_are_left_out(spark):
    rows = [("a", [1.0, 2.0]), ("b", [1.0]), ("c", [1.0, None]), ("d", [float("nan"), 1.0]), ("e", [1.0, float("inf")]), ("f", None)]
    df = spark.createDataFrame(rows, "track_id string, features array<double>")
    assert [r.track_id for r in complete_vectors(df, 2).collect()] == ["a"]
    assert vector_correlations(complete_vectors(df, 2), 2).count() == 0
    assert vector_correlations(complete_vectors(df, 3), 3).count() == 0


def test_pruning_keeps_the_later_position_and_writes_reduced_vectors(spark, scratch_dir):
    values = made_up()
    table(spark, values).write.parquet(os.path.join(scratch_dir, "wide_features.parquet"))
    output = os.path.join(scratch_dir, "reduced")
    report = {r.position: r for r in catalog.prune_wide_features(spark, scratch_dir, width=WIDTH, output=output).collect()}
    assert sorted(report) == list(range(1, WIDTH + 1))
    assert [p for p, r in report.items() if not r.kept] == [8]
    assert report[8].max_r > 0.99 and report[21].max_r is None and report[WIDTH].max_r is None
    written = spark.read.parquet(output).where("track_id = 'T4'").first()
    assert written.features == np.delete(values[4], 7).tolist()


def test_pruning_without_complete_vectors(spark, scratch_dir):
    table(spark, made_up(3)).write.parquet(os.path.join(scratch_dir, "wide_features.parquet"))
    report = catalog.prune_wide_features(spark, scratch_dir, width=WIDTH + 1)
    assert report.where("kept and max_r is null").count() == WIDTH + 1
