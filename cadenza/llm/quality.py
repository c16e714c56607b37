"""Text quality by pairwise ranking.

From labelled documents come preference pairs, each of a better and a worse
text.  In the Bradley-Terry model the chance that one text beats another is the
logistic function of the difference of their scores, so a logistic regression
without intercept on feature differences learns the weights of a linear score.
Documents are then accepted above a quantile of the scores of all labelled
documents; only the weights are learned from a sample.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadenza.llm.common import documents_of, in_fold, labelled_sample, landed, learning_labels
from cadenza.operators.ordering import global_positions

# Documents with crc32(doc_id) mod FOLDS equal to HELD_OUT are never learned from.
FOLDS, HELD_OUT = 4, 2
# Labelled documents, and pairs of them, that the weights are learned from at most.
MAX_SAMPLE, MAX_PAIRS = 12_000, 30_000
# A text is accepted at or above this score.
ACCEPT = 0.7

SYMBOL = re.compile(r"[^\w\s.,;:!?'\"()\[\]/%&+@-]|([^\w\s])\1")


def quality_features(text: str) -> list[float]:
    """Shares, as square roots so that small ones count, of what marks poor text.

    Words with symbols, words in capitals, repeated word pairs, words equal to
    the one before, repeated lines, and the most frequent word.
    """
    words = text.split()
    n = len(words)
    if not n:
        return [0.0] * 6
    lines = [line for line in text.split("\n") if line.strip()]
    shares = (
        sum(1 for w in words if not w.isalnum() and SYMBOL.search(w)) / n,
        sum(1 for w in words if len(w) > 1 and w.isupper()) / n,
        1 - len(set(zip(words, words[1:], strict=False))) / max(n - 1, 1) if n > 1 else 0.0,
        sum(map(str.__eq__, words, words[1:])) / n,
        1 - len(set(lines)) / len(lines),
        (Counter(words).most_common(1)[0][1] - 1) / n,
    )
    return [math.sqrt(max(share, 0.0)) for share in shares]


@dataclass(frozen=True)
class QualityModel:
    """Weights of the linear score, and the score from which a text is accepted."""

    weights: tuple[float, ...]
    threshold: float

    def scores(self, features: np.ndarray) -> np.ndarray:
        """Scores between 0 and 1; the threshold lies at ``ACCEPT``."""
        raw = features @ np.array(self.weights) - self.threshold + math.log(ACCEPT / (1 - ACCEPT))
        return 1 / (1 + np.exp(-np.clip(raw, -500, 500)))


def text_scores(judge: Callable[[np.ndarray], np.ndarray]):
    """Column function that applies ``judge`` to the features of whole texts; null counts as empty."""

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            features = [quality_features(t or "") for t in texts]
            yield pd.Series(judge(np.array(features).reshape(-1, 6)))

    return score


def acceptance_threshold(
    documents: DataFrame, labels: DataFrame, weights: np.ndarray, folds: int = FOLDS, held_out: int = HELD_OUT
) -> float:
    """Score that splits all labelled documents outside the held-out fold at their share of poor texts.

    With n poor texts it lies midway between the n-th and the next smallest
    score, found by a distributed sort.
    """
    learned = documents.where(~in_fold("doc_id", folds, held_out))
    # Scored before the join, so that texts are not exchanged.
    scores = learned.select("doc_id", text_scores(lambda features: features @ weights)("text").alias("score"))
    judged = landed(scores.join(learning_labels(labels, "quality", folds, held_out), "doc_id"), "labelled-scores")
    poor = judged.where("label != 1").count()
    placed = global_positions(judged.select("score", "doc_id"), [F.col("score"), F.col("doc_id")])
    return placed.where(F.col("position").isin(poor - 1, poor)).agg(F.avg("score")).first()[0]


def learn_quality(
    documents: DataFrame,
    labels: DataFrame,
    folds: int = FOLDS,
    held_out: int = HELD_OUT,
    max_sample: int = MAX_SAMPLE,
    max_pairs: int = MAX_PAIRS,
) -> QualityModel:
    """Learn weights from at most ``max_sample`` labelled documents (``quality`` 1 beats 0).

    The threshold comes from all of them.  Without labels, or with only good ones, everything is accepted; with
    only poor ones, nothing is.
    """
    features = F.udf(quality_features, "array<double>")
    sample = (
        labelled_sample(documents, labels, "quality", folds, held_out, max_sample)
        .select("doc_id", "label", features("text").alias("features"))
        .toPandas()
        .sort_values("doc_id")
    )
    good = np.array(sample.loc[sample.label == 1, "features"].tolist())
    poor = np.array(sample.loc[sample.label != 1, "features"].tolist())
    if not len(poor) or not len(good):
        return QualityModel((0.0,) * 6, math.inf if len(poor) else -math.inf)
    draw = np.random.default_rng(7)
    n = min(max_pairs, len(good) * len(poor))
    better = good[draw.integers(len(good), size=n)] - poor[draw.integers(len(poor), size=n)]
    sign = np.where(np.arange(n) % 2, 1.0, -1.0)  # every other pair is told the other way round
    pairs = documents.sparkSession.createDataFrame(
        [(float(s > 0), Vectors.dense(row)) for s, row in zip(sign, better * sign[:, None], strict=True)],
        ["label", "features"],
    )
    fitted = LogisticRegression(fitIntercept=False, standardization=False, regParam=1e-4, maxIter=100).fit(pairs)
    weights = fitted.coefficients.toArray()
    return QualityModel(tuple(weights.tolist()), acceptance_threshold(documents, labels, weights, folds, held_out))


def quality_score(model: QualityModel):
    """Column function that scores whole texts between 0 and 1."""
    return text_scores(model.scores)


def drop_poor(documents: DataFrame, model: QualityModel) -> DataFrame:
    """``documents`` whose text scores at least ``ACCEPT``, all columns kept."""
    return documents.where(quality_score(model)("text") >= ACCEPT)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, learned from the labelled rows outside the held-out fold."""
    documents = documents_of(spark, data_dir)
    model = learn_quality(documents, spark.read.parquet(f"{data_dir}/labels.parquet"))
    return documents.select(
        "doc_id",
        in_fold("doc_id", FOLDS, HELD_OUT).alias("held_out"),
        quality_score(model)("text").alias("score"),
    ).withColumn("predicted", (F.col("score") >= ACCEPT).cast("int"))
