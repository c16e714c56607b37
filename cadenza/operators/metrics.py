"""Classification and regression metrics computed as aggregations.

Each metric is a single conditional aggregation (or, for AUROC, a distributed
running sum over distinct scores), so a report never rescans the data per
number and nothing but the result reaches the driver.  Ratios whose
denominator is zero are null rather than an error.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadenza.operators.ordering import running_totals


def binary_metrics(df: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """Total, class and prediction counts, confusion counts, precision and recall."""
    y, p = F.col(label), F.col(prediction)
    counts = df.agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(y == 1).alias("actual_pos"),
        F.count_if(y == 0).alias("actual_neg"),
        F.count_if(p == 1).alias("pred_pos"),
        F.count_if(p == 0).alias("pred_neg"),
        F.count_if((y == 1) & (p == 1)).alias("tp"),
        F.count_if((y == 0) & (p == 1)).alias("fp"),
        F.count_if((y == 1) & (p == 0)).alias("fn"),
        F.count_if((y == 0) & (p == 0)).alias("tn"),
    )
    return counts.select(
        *[F.col(c).cast("long").alias(c) for c in counts.columns],
        F.try_divide(F.col("tp"), F.col("pred_pos")).cast("double").alias("precision"),
        F.try_divide(F.col("tp"), F.col("actual_pos")).cast("double").alias("recall"),
    )


def auroc(df: DataFrame, label: str = "label", score: str = "score") -> DataFrame:
    """Exact area under the ROC curve (the rank statistic, ties counted as one half).

    Scores are grouped into distinct values with positive and negative counts;
    a distributed running sum gives the negatives below each value.  One row
    ``auroc``; null when either class is empty.  Rows with a null score are
    ignored.
    """
    per_score = (
        df.where(F.col(score).isNotNull())
        .groupBy(F.col(score).alias("_s"))
        .agg(
            F.count_if(F.col(label) == 1).cast("long").alias("_pos"),
            F.count_if(F.col(label) == 0).cast("long").alias("_neg"),
        )
    )
    ranked = running_totals(per_score, [F.col("_s").asc()], ["_neg"])
    sums = ranked.agg(
        F.sum(F.col("_pos") * (F.col("before__neg") + F.col("_neg") * 0.5)).alias("_wins"),
        F.sum("_pos").alias("_p"),
        F.sum("_neg").alias("_n"),
    )
    return sums.select(
        F.when((F.col("_p") > 0) & (F.col("_n") > 0), F.col("_wins") / (F.col("_p") * F.col("_n")))
        .cast("double")
        .alias("auroc")
    )


def apply_threshold(probability, threshold: float = 0.5):
    """1 when the probability is strictly above the threshold, else 0."""
    return (probability > F.lit(threshold)).cast("int")


def threshold_metrics(
    df: DataFrame,
    thresholds: Sequence[float] = (0.1, 0.2, 0.3, 0.5, 0.7),
    label: str = "label",
    probability: str = "probability",
) -> DataFrame:
    """Per threshold: predicted positives, true positives, precision and recall."""
    grid = F.array(*[F.lit(float(t)) for t in thresholds])
    exploded = df.select(F.col(label).alias("_y"), F.col(probability).alias("_p"), F.explode(grid).alias("threshold"))
    predicted = F.col("_p") > F.col("threshold")
    counts = exploded.groupBy("threshold").agg(
        F.count_if(predicted).cast("long").alias("pred_pos"),
        F.count_if(predicted & (F.col("_y") == 1)).cast("long").alias("tp"),
        F.count_if(F.col("_y") == 1).cast("long").alias("_actual"),
    )
    return counts.select(
        "threshold",
        "pred_pos",
        "tp",
        F.try_divide(F.col("tp"), F.col("pred_pos")).cast("double").alias("precision"),
        F.try_divide(F.col("tp"), F.col("_actual")).cast("double").alias("recall"),
    )


def multiclass_metrics(df: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """Class-size-weighted F1, precision and recall of a multiclass prediction.

    A class never predicted has precision 0; F1 is 0 when precision and recall
    are both 0.
    """
    pairs = df.groupBy(F.col(label).alias("_y"), F.col(prediction).alias("_p")).agg(
        F.count(F.lit(1)).alias("_n")
    )
    truth = pairs.groupBy("_y").agg(
        F.sum("_n").alias("_size"), F.sum(F.when(F.col("_y") == F.col("_p"), F.col("_n")).otherwise(0)).alias("_hit")
    )
    predicted = pairs.groupBy(F.col("_p").alias("_y")).agg(F.sum("_n").alias("_called"))
    per_class = truth.join(predicted, "_y", "left")
    precision = F.coalesce(F.try_divide(F.col("_hit"), F.col("_called")), F.lit(0.0))
    recall = F.col("_hit") / F.col("_size")
    f1 = F.when((precision + recall) > 0, 2 * precision * recall / (precision + recall)).otherwise(0.0)
    scored = per_class.select("_size", precision.alias("_pr"), recall.alias("_rc"), f1.alias("_f1"))
    total = F.sum("_size")
    return scored.agg(
        (F.sum(F.col("_f1") * F.col("_size")) / total).cast("double").alias("f1"),
        (F.sum(F.col("_pr") * F.col("_size")) / total).cast("double").alias("weighted_precision"),
        (F.sum(F.col("_rc") * F.col("_size")) / total).cast("double").alias("weighted_recall"),
    )


def drop_unscored(df: DataFrame, prediction: str = "prediction") -> DataFrame:
    """Rows whose prediction is neither null nor NaN."""
    p = F.col(prediction)
    return df.where(p.isNotNull() & ~F.isnan(p))


def rmse(df: DataFrame, label: str = "plays", prediction: str = "prediction") -> DataFrame:
    """``rows`` scored and root mean squared error, after dropping unscored rows."""
    scored = drop_unscored(df, prediction).where(F.col(label).isNotNull())
    diff = F.col(label).cast("double") - F.col(prediction).cast("double")
    return scored.agg(
        F.count(F.lit(1)).alias("rows"), F.sqrt(F.avg(diff * diff)).alias("rmse")
    )


def group_mean_rmse(df: DataFrame, group: str, value: str) -> DataFrame:
    """RMSE of ``value`` against the mean of its group, without joining means back.

    The squared error around a group mean is the group's population variance
    times its size, so one grouped aggregation (stable variance, combined
    map-side) gives the answer even when a few groups hold most rows.
    """
    rows = df.where(F.col(value).isNotNull())
    per_group = rows.groupBy(group).agg(
        F.count(F.lit(1)).alias("_n"), F.var_pop(F.col(value).cast("double")).alias("_var")
    )
    return per_group.agg(
        F.sum("_n").cast("long").alias("rows"),
        F.sqrt(F.sum(F.col("_var") * F.col("_n")) / F.sum("_n")).alias("rmse"),
    )

