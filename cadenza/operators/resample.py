"""Resampling of training rows against class imbalance.

All samplers are per-row native expressions over the keyed draw, so they run
in one pass with no shuffle, and the same seed and input give the same rows
however the data is partitioned.  Class counts, the only values brought to the
driver, are bounded by the number of classes.  Test rows are never passed in.
"""

from __future__ import annotations

import statistics
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadenza.functions.draws import (
    binomial_cdf,
    copies_from_cdf,
    expand_copies,
    keyed_draw,
    poisson_copies,
    row_key,
)


def _class_counts(df: DataFrame, label: str) -> dict:
    return {r[label]: r["n"] for r in df.groupBy(label).agg(F.count(F.lit(1)).alias("n")).collect()}


def downsample_majority(
    df: DataFrame, key: Sequence[str], label: str = "label", ratio: float = 2.0, seed: int = 42
) -> DataFrame:
    """Keep every positive and each negative with probability ``min(1, ratio * P / N)``.

    Rows with labels other than 0 and 1 are dropped; no row is copied.
    """
    counts = _class_counts(df, label)
    positives, negatives = counts.get(1, 0), counts.get(0, 0)
    keep_share = min(1.0, ratio * positives / negatives) if negatives else 1.0
    draw = keyed_draw(row_key(*key), seed, "downsample_majority")
    keep = (F.col(label) == 1) | ((F.col(label) == 0) & (draw < F.lit(keep_share)))
    return df.where(keep)


def upsample_minority(
    df: DataFrame,
    key: Sequence[str],
    label: str = "label",
    ratio: float = 10.0,
    trials: int = 20,
    seed: int = 42,
) -> DataFrame:
    """Negatives once; each positive ``c ~ Binomial(trials, ratio / trials)`` times.

    Adds ``copy`` (1..c).  Zero copies are possible; other labels are dropped.
    """
    cdf = F.array(*[F.lit(v) for v in binomial_cdf(trials, ratio / trials)])
    draw = keyed_draw(row_key(*key), seed, "upsample_minority")
    copies = F.when(F.col(label) == 0, F.lit(1)).when(F.col(label) == 1, copies_from_cdf(draw, cdf))
    counted = df.withColumn("_copies", copies).where(F.col("_copies") > 0)
    return expand_copies(counted, "_copies", "copy").drop("_copies")


def rebalance_rates(counts: Mapping[object, int], target: float | None = None) -> dict:
    """Per-class rate ``target / n``; the target defaults to the median class size."""
    goal = float(statistics.median(counts.values())) if target is None else float(target)
    return {c: goal / n for c, n in counts.items() if n}


def rebalance_classes(
    df: DataFrame,
    key: Sequence[str],
    label: str = "code",
    rates: Mapping[object, float] | None = None,
    target: float | None = None,
    seed: int = 2020,
) -> DataFrame:
    """Resample each class at its own rate toward a common size.

    A class with rate above 1 gives each row ``Poisson(rate)`` copies, below
    1 keeps each row with probability ``rate``, and at exactly 1 keeps every
    row once.  Rates default to ``target / class size`` with the median class
    size as target.  Adds ``copy`` numbering each row's copies.
    """
    if rates is None:
        rates = rebalance_rates(_class_counts(df, label), target)
    key_col = row_key(*key)
    draw = keyed_draw(key_col, seed, "rebalance_classes")
    copies = F.lit(0).cast("long")
    for cls, rate in rates.items():
        if rate > 1.0:
            n = poisson_copies(key_col, rate, seed, "rebalance_classes").cast("long")
        elif rate < 1.0:
            n = F.when(draw < F.lit(rate), F.lit(1)).otherwise(F.lit(0)).cast("long")
        else:
            n = F.lit(1).cast("long")
        copies = F.when(F.col(label) == F.lit(cls), n).otherwise(copies)
    counted = df.withColumn("_copies", copies).where(F.col("_copies") > 0)
    return expand_copies(counted, "_copies", "copy").drop("_copies")
