"""Genre classifiers, preprocessing and tuning on MLlib.

Feature vectors travel as ``array<double>`` between jobs and become MLlib
vectors only at the model boundary.  Every estimator gets an explicit seed.
Training data are persisted around iterative fits and released afterwards.
Tuning is cross-validated with folds assigned by track, so copies
of an upsampled row always share a fold and never leak between training and
validation.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from statistics import fmean

from pyspark import StorageLevel
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier, LogisticRegression, RandomForestClassifier
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import PCA, StandardScaler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.wrapper import JavaWrapper
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadenza.functions.draws import keyed_draw
from cadenza.session import run_folder

VECTOR = "_vec"
# Training rows that one task reads in cross-validation, about.
TASK_ROWS = 100_000


def with_vector(df: DataFrame, features: str = "features") -> DataFrame:
    """Add the MLlib vector form of an ``array<double>`` feature column."""
    return df.withColumn(VECTOR, array_to_vector(F.col(features)))


def logistic(max_iter: int = 100, reg: float = 0.0, elastic: float = 0.0, weight: str | None = None):
    """Binary logistic regression (defaults: 100 iterations, no penalty)."""
    model = LogisticRegression(
        featuresCol=VECTOR, labelCol="label", maxIter=max_iter, regParam=reg, elasticNetParam=elastic
    )
    if weight:
        model.setWeightCol(weight)
    return model


def forest(num_trees: int = 20, max_depth: int = 5, seed: int = 42, label: str = "label"):
    """Random forest classifier (defaults: 20 trees of depth 5)."""
    return RandomForestClassifier(
        featuresCol=VECTOR, labelCol=label, numTrees=num_trees, maxDepth=max_depth, seed=seed
    )


def boosted_trees(max_iter: int = 20, max_depth: int = 5, step: float = 0.1, seed: int = 42):
    """Gradient-boosted trees (defaults: 20 rounds of depth 5 at step 0.1)."""
    return GBTClassifier(
        featuresCol=VECTOR, labelCol="label", maxIter=max_iter, maxDepth=max_depth, stepSize=step, seed=seed
    )


def without_summary(model):
    """The model as read back from storage, where its training summary is not kept.

    Tasks that score rows receive the whole model.  The summary of a binary
    classifier refers to the Spark session, and a session that has ever collected
    an ``Observation`` cannot be sent to a task, so scoring would fail.
    """
    if not getattr(model, "hasSummary", False):
        return model
    path = run_folder(SparkSession.active(), "fitted_model")
    model.save(path)
    return type(model).load(path)


def fit(estimator, train: DataFrame):
    """Fit on persisted training rows and release them afterwards."""
    data = with_vector(train).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return without_summary(estimator.fit(data))
    finally:
        data.unpersist()


def score(model, test: DataFrame, threshold: float = 0.5) -> DataFrame:
    """``track_id, genre, label, probability, prediction`` for each test row.

    ``probability`` is P(label 1); ``prediction`` is 1 when it exceeds the
    threshold.
    """
    scored = model.transform(with_vector(test))
    p1 = vector_to_array(F.col("probability"))[1]
    return scored.select(
        "track_id",
        "genre",
        "label",
        p1.alias("probability"),
        (p1 > F.lit(threshold)).cast("double").alias("prediction"),
    )


def standardizer(train: DataFrame, features: str = "features") -> PipelineModel:
    """Centre and scale to unit sample variance using statistics of ``train``."""
    scaler = StandardScaler(inputCol=VECTOR, outputCol="_scaled", withMean=True, withStd=True)
    return Pipeline(stages=[scaler]).fit(with_vector(train, features))


def apply_standardizer(model: PipelineModel, df: DataFrame, features: str = "features", output: str = "scaled"):
    out = model.transform(with_vector(df, features))
    return out.withColumn(output, vector_to_array(F.col("_scaled"))).drop(VECTOR, "_scaled")


def pca_projection(train: DataFrame, k: int = 2, features: str = "features") -> PipelineModel:
    """Leading ``k`` principal components of the sample covariance of ``train``."""
    return Pipeline(stages=[PCA(k=k, inputCol=VECTOR, outputCol="_pc")]).fit(with_vector(train, features))


def scaled_pca(train: DataFrame, k: int = 2, features: str = "features") -> PipelineModel:
    """Scaling followed by a ``k``-component projection, fitted as one reusable unit."""
    stages = [
        StandardScaler(inputCol=VECTOR, outputCol="_scaled", withMean=True, withStd=True),
        PCA(k=k, inputCol="_scaled", outputCol="_pc"),
    ]
    return Pipeline(stages=stages).fit(with_vector(train, features))


def apply_projection(model: PipelineModel, df: DataFrame, features: str = "features") -> DataFrame:
    out = model.transform(with_vector(df, features))
    return out.withColumn("pc", vector_to_array(F.col("_pc"))).drop(VECTOR, "_pc", "_scaled")


def track_folds(df: DataFrame, folds: int = 5, seed: int = 42) -> DataFrame:
    """Add ``fold`` in [0, folds) fixed by the track id, so copies share a fold."""
    draw = keyed_draw(F.col("track_id"), seed, "cross_validation_fold")
    return df.withColumn("fold", F.least(F.floor(draw * folds), F.lit(folds - 1)).cast("int"))


def first_rounds(model: GBTClassificationModel, rounds: int) -> GBTClassificationModel:
    """The boosted model as it was after its first ``rounds`` trees."""
    java, ml = model._java_obj, SparkSession.active()._jvm.org.apache.spark.ml
    trees = JavaWrapper._new_java_array(list(java.trees())[:rounds], ml.regression.DecisionTreeRegressionModel)
    weights = JavaWrapper._new_java_array(model.treeWeights[:rounds], SparkSession.active()._jvm.double)
    shorter = ml.classification.GBTClassificationModel(f"{model.uid}_{rounds}", trees, weights)
    return GBTClassificationModel(shorter).setFeaturesCol(model.getFeaturesCol())


def fits_by_iterations(estimator, train: DataFrame, limits: Sequence[int]) -> Iterator[tuple[int, object]]:
    """``limit, model`` for each limit on iterations, largest first; the model is None if it equals the one before.

    A longer run passes through the states of a shorter one.  Boosted trees are thus
    fitted once, and a regression again only if it had not converged within the smaller limit.
    """
    model, needed = None, None
    for limit in sorted(set(limits), reverse=True):
        if isinstance(model, GBTClassificationModel):
            yield limit, first_rounds(model, limit)
        elif needed is not None and needed < limit:
            yield limit, None
        else:
            model = estimator.fit(train, {estimator.maxIter: limit})
            needed = model.summary.totalIterations if getattr(model, "hasSummary", False) else None
            yield limit, without_summary(model)


def cross_validate(
    estimator,
    grid: Sequence[Mapping],
    train: DataFrame,
    folds: int = 5,
    seed: int = 42,
    parallelism: int | None = None,
):
    """Mean fold AUROC per grid point and the model refit on all training rows.

    Grid points should be listed so that, among equal scores, the preferred
    one comes first: the first maximum wins.  Points that differ only in their number
    of iterations, or in how a penalty of zero is mixed, share their fits.  Up to
    ``parallelism`` fits run at once, by default as many as there are cores, up to 16.
    Returns ``(metrics, model)``.
    """
    spark, path = train.sparkSession, f"{run_folder(train.sparkSession, 'cross_validation')}/rows"
    track_folds(train, folds, seed).write.parquet(path)
    # Each iteration is a job of its own, so few rows are best read by few tasks.
    tasks = 1 + spark.read.parquet(path).count() // TASK_ROWS

    limit_of, mix = getattr(estimator, "maxIter", None), getattr(estimator, "elasticNetParam", None)
    families: list[tuple[dict, list[int]]] = []  # settings without the iterations, and the grid points that share them
    for place, point in enumerate(grid):
        settings = {param: value for param, value in point.items() if param != limit_of}
        if mix in settings and settings.get(estimator.regParam, estimator.getRegParam()) == 0:
            del settings[mix]  # there is no penalty to mix
        known = next((places for others, places in families if others == settings), None)
        if known is None:
            families.append((settings, [place]))
        else:
            known.append(place)

    def fold_aurocs(task: tuple[tuple[dict, list[int]], int]) -> dict[int, float]:
        (settings, places), held_out = task
        data = with_vector(spark.read.parquet(path).coalesce(tasks))
        own, learned = estimator.copy(settings), data.where(F.col("fold") != held_out)
        limits = {place: grid[place].get(limit_of, own.getMaxIter()) if limit_of else 0 for place in places}
        models = fits_by_iterations(own, learned, list(limits.values())) if limit_of else [(0, own.fit(learned))]
        evaluator = BinaryClassificationEvaluator(
            rawPredictionCol="rawPrediction", labelCol="label", metricName="areaUnderROC", numBins=0
        )
        scores, last = {}, None
        for limit, model in models:
            last = last if model is None else evaluator.evaluate(model.transform(data.where(F.col("fold") == held_out)))
            scores[limit] = last
        return {place: scores[limit] for place, limit in limits.items()}

    # Plain threads have Spark properties of their own, and each task a query plan and an evaluator of its own.
    # The last settings of a grid take longest, so they start first.
    work = [(family, k) for family in reversed(families) for k in range(folds)]
    with ThreadPoolExecutor(max_workers=parallelism or min(16, spark.sparkContext.defaultParallelism)) as pool:
        found = list(pool.map(fold_aurocs, work))
    metrics = [fmean(scores[place] for scores in found if place in scores) for place in range(len(grid))]
    best = estimator.copy(dict(grid[metrics.index(max(metrics))]))
    if mix is not None:  # a regression reads its rows many times, and does not depend on how they are divided
        train = spark.read.parquet(path).drop("fold").coalesce(tasks)
    return metrics, fit(best, train)
