"""Train/test splits and the checks that go with them.

Random choices use the keyed draw (``cadenza.functions.draws``), so every
split is fixed by its seed and the data, however the input is partitioned.
Exact per-group splits rely on ``random_positions``, which never sorts a
whole large group in one task.
"""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cadenza.functions.draws import keyed_draw, number_copies, row_key
from cadenza.operators.joins import bounded, exclude_keys
from cadenza.operators.ordering import random_positions


def shuffle_within_group(
    df: DataFrame, group: Sequence[str], key: Sequence[str], seed: int = 42, name: str = "row"
) -> DataFrame:
    """Number each group's rows 1..n in a seeded random order (ties broken by ``key``).

    The order is fixed by the seed and the rows' ``key`` values, so it is the
    same however the data is partitioned; large groups are numbered in draw
    ranges rather than in one task.
    """
    keyed = df.withColumn("_key", row_key(*key))
    keyed = keyed.withColumn("_draw", keyed_draw(F.col("_key"), seed, "shuffle_within_group"))
    placed = random_positions(keyed, list(group), "_draw", ["_key"], position=name)
    return placed.drop("_key", "_draw", "_group_rows")


def exact_share_minus_one(rows: Column, share: float) -> Column:
    """``ceil(share * rows) - 1`` in exact integer arithmetic."""
    frac = Fraction(share).limit_denominator(1_000_000)
    num, den = frac.numerator, frac.denominator
    return F.floor((rows * F.lit(num) + F.lit(den - 1)) / F.lit(den)).cast("long") - F.lit(1)


def stratified_split(
    df: DataFrame,
    label: str,
    key: Sequence[str],
    train: float = 0.8,
    seed: int = 42,
    tiebreak: Sequence[str] = (),
) -> DataFrame:
    """Add ``split``: each class of n rows sends exactly ``ceil(train * n) - 1`` rows to 'train'.

    Which rows go is a uniform random choice within the class fixed by
    ``seed`` and the row ``key``.  Rows equal in ``key`` are ordered by
    ``tiebreak``, so ``key`` plus ``tiebreak`` must identify rows.  A one-row
    class goes wholly to 'test'.
    """
    keyed = df.withColumn("_key", row_key(*key))
    keyed = keyed.withColumn("_draw", keyed_draw(F.col("_key"), seed, "stratified_split"))
    keyed = keyed.withColumn("_tie", row_key(*tiebreak) if tiebreak else F.lit(""))
    placed = random_positions(keyed, [label], "_draw", ["_key", "_tie"])
    in_train = F.col("_pos") <= exact_share_minus_one(F.col("_group_rows"), train)
    return placed.withColumn("split", F.when(in_train, "train").otherwise("test")).drop(
        "_key", "_draw", "_tie", "_pos", "_group_rows"
    )


def random_split(
    df: DataFrame, train: float = 0.7, seed: int = 42, row_id: Sequence[str] | None = None
) -> DataFrame:
    """Add ``split``: each row is 'train' independently with probability ``train``.

    With ``row_id`` (columns that identify each row, such as its stored file
    and position) every row draws on its id and nothing is shuffled.
    Without it, exact repeats are numbered by a grouped count over all
    columns so that each copy still draws on its own.
    """
    if row_id:
        draw = keyed_draw(row_key(*row_id), seed, "random_split")
        return df.withColumn("split", F.when(draw < F.lit(train), "train").otherwise("test"))
    cols = df.columns
    copies = number_copies(df, cols, "_copy")
    draw = keyed_draw(row_key(*cols, "_copy"), seed, "random_split")
    return copies.withColumn("split", F.when(draw < F.lit(train), "train").otherwise("test")).drop("_copy")


def holdout_split(df: DataFrame) -> DataFrame:
    """Deterministic split: 'test' for users whose id starts with '0' and songs ending 0-4.

    Holding out whole users gives a fixed population of cold users to test
    the repair and cold-start handling against.
    """
    test = F.col("user_id").startswith("0") | F.substring(F.col("song_id"), -1, 1).isin(
        "0", "1", "2", "3", "4"
    )
    return df.withColumn("split", F.when(test, "test").otherwise("train"))


def cold_user_rows(split_df: DataFrame) -> DataFrame:
    """Test rows whose user has no training row."""
    test = split_df.where(F.col("split") == "test").drop("split")
    train_users = split_df.where(F.col("split") == "train").select("user_id")
    return exclude_keys(test, train_users, "user_id")


def _user_has_train(split_df: DataFrame) -> DataFrame:
    """One row per user: 1 when the user has a training row, else 0 (size-checked for broadcast)."""
    return bounded(
        split_df.groupBy("user_id").agg(F.max((F.col("split") == "train").cast("int")).alias("_has_train"))
    )


def repair_cold_users(split_df: DataFrame, share: float = 0.7, seed: int = 42) -> DataFrame:
    """Move ``ceil(share * v) - 1`` random rows of each test-only user to 'train'.

    A test-only user with v rows keeps the rest in test, so a one-row user
    stays cold.  No other row changes split.  Exact repeated rows are numbered
    so each copy is chosen on its own.
    """
    cols = [c for c in split_df.columns if c != "split"]
    flagged = split_df.join(_user_has_train(split_df), "user_id", "inner")
    cold = flagged.where(F.col("_has_train") == 0).drop("_has_train")
    warm = flagged.where(F.col("_has_train") == 1).drop("_has_train")

    numbered = number_copies(cold, [*cols, "split"], "_copy")
    keyed = numbered.withColumn("_key", row_key(*cols, "_copy"))
    keyed = keyed.withColumn("_draw", keyed_draw(F.col("_key"), seed, "repair_cold_users"))
    placed = random_positions(keyed, ["user_id"], "_draw", ["_key"])
    moved = F.col("_pos") <= exact_share_minus_one(F.col("_group_rows"), share)
    repaired = placed.withColumn("split", F.when(moved, "train").otherwise(F.col("split"))).select(
        *cols, "split"
    )
    return warm.select(*cols, "split").unionByName(repaired)


def split_report(split_df: DataFrame) -> DataFrame:
    """Per split: rows, plays, rows of users without a train row, and share of all plays."""
    flagged = split_df.join(_user_has_train(split_df), "user_id", "inner")
    per_split = flagged.groupBy("split").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum("plays").cast("long").alias("plays"),
        F.count_if(F.col("_has_train") == 0).cast("long").alias("cold_rows"),
    )
    everything = Window.partitionBy(F.lit(0))
    return per_split.select(
        "split",
        "rows",
        "plays",
        "cold_rows",
        F.try_divide(F.col("plays"), F.sum("plays").over(everything)).cast("double").alias("play_share"),
    )


def class_balance(split_df: DataFrame, label: str = "label", by: str = "split") -> DataFrame:
    """Per split and class: rows, split total and the class's share of the split."""
    counts = split_df.groupBy(by, label).agg(F.count(F.lit(1)).alias("count"))
    total = F.sum("count").over(Window.partitionBy(by))
    return counts.select(
        by, label, "count", total.alias("total"), (F.col("count") / total).cast("double").alias("ratio")
    )
