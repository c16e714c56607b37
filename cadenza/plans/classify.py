"""Genre classification jobs: imbalance strategies, models, tuning and reports.

All binary jobs share one exact stratified 80/20 split of the labelled
vectors (landed, so every model sees the same rows).  Resampling and weights
touch training rows only; every model is scored on the same untouched test
rows.  The positive class is the 'Rap' genre.
"""

from __future__ import annotations

import json
import logging
from concurrent.futures import ThreadPoolExecutor

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cadenza.operators.activity import combine_single_rows
from cadenza.operators.joins import bounded, exclude_keys
from cadenza.operators.labels import complete_rows, weight_classes
from cadenza.operators.metrics import apply_threshold, auroc, binary_metrics, multiclass_metrics
from cadenza.operators.models import (
    apply_projection,
    apply_standardizer,
    boosted_trees,
    cross_validate,
    fit,
    forest,
    logistic,
    pca_projection,
    scaled_pca,
    score,
    standardizer,
    with_vector,
)
from cadenza.operators.resample import downsample_majority, rebalance_classes, upsample_minority
from cadenza.plans.catalog import load_feature_family
from cadenza.plans.common import load_clean_labels, load_genre_codes
from cadenza.plans.genres import (
    DRAW_KEY,
    VECTOR_KEY,
    coded_vectors,
    landed_labelled_vectors,
    multiclass_split,
    numbered,
    split_vectors,
)
from cadenza.session import run_folder
from cadenza.sources.features import feature_columns
from cadenza.sources.sinks import write_parquet

SAMPLINGS = ("none", "downsample", "upsample")

log = logging.getLogger("cadenza")


def _class_counts(train: DataFrame) -> dict:
    return {r["label"]: r["n"] for r in train.groupBy("label").agg(F.count(F.lit(1)).alias("n")).collect()}


def _fit_and_score(estimator, train: DataFrame, test: DataFrame) -> DataFrame:
    """Fit on training rows and score the test rows.

    A classifier needs both classes; when training rows hold only one (or
    none), no model can be learned and every test row is scored with the
    training share of positives instead (0 when there are none).
    """
    counts = _class_counts(train)
    if counts.get(0, 0) and counts.get(1, 0):
        return score(fit(estimator, train), test)
    total = sum(counts.values())
    prior = counts.get(1, 0) / total if total else 0.0
    log.warning("training rows hold classes %s only; scoring with the prior %.4f", sorted(counts), prior)
    return test.select(
        "track_id",
        "genre",
        "label",
        F.lit(float(prior)).alias("probability"),
        F.lit(1.0 if prior > 0.5 else 0.0).alias("prediction"),
    )


def _train_test(spark: SparkSession, data_dir: str, seed: int) -> tuple[DataFrame, DataFrame]:
    split = split_vectors(spark, data_dir, seed)
    train = split.where(F.col("split") == "train").drop("split")
    test = split.where(F.col("split") == "test").drop("split")
    return train, test


def _resampled(train: DataFrame, sampling: str, seed: int) -> DataFrame:
    if sampling == "none":
        return train
    if sampling == "downsample":
        return downsample_majority(numbered(train), DRAW_KEY, "label", 2.0, seed).drop("nth")
    if sampling == "upsample":
        return upsample_minority(numbered(train), DRAW_KEY, "label", 10.0, 20, seed).drop("copy", "nth")
    raise ValueError(f"unknown sampling {sampling!r}; use one of {SAMPLINGS}")


def _evaluate(scored: DataFrame, strategy: str, model: str) -> DataFrame:
    """One metrics row of a scored test set: confusion, precision, recall, AUROC, and at 0.7."""
    at_half = binary_metrics(scored, "label", "prediction").select(
        "tp", "fp", "fn", "tn", "precision", "recall"
    )
    area = auroc(scored, "label", "probability")
    at_07 = binary_metrics(
        scored.withColumn("_p07", apply_threshold(F.col("probability"), 0.7)), "label", "_p07"
    ).select(F.col("precision").alias("precision_at_07"), F.col("recall").alias("recall_at_07"))
    row = combine_single_rows(at_half, area, at_07)
    return row.select(F.lit(strategy).alias("strategy"), F.lit(model).alias("model"), *row.columns)


# --- single models ---------------------------------------------------------------


def logistic_genre_classifier(
    spark: SparkSession, data_dir: str, sampling: str = "none", seed: int = 42
) -> DataFrame:
    """Logistic regression (100 iterations, no penalty) on optionally resampled training rows."""
    train, test = _train_test(spark, data_dir, seed)
    return _fit_and_score(logistic(), _resampled(train, sampling, seed), test)


def weighted_logistic_classifier(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Logistic regression with row weights 1 for negatives and 10 for positives."""
    train, test = _train_test(spark, data_dir, seed)
    return _fit_and_score(logistic(weight="weight"), weight_classes(train), test)


def forest_genre_classifier(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Random forest (20 trees, depth 5) on downsampled training rows."""
    train, test = _train_test(spark, data_dir, seed)
    return _fit_and_score(forest(seed=seed), _resampled(train, "downsample", seed), test)


def boosted_genre_classifier(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Gradient-boosted trees (20 rounds, depth 5, step 0.1) on downsampled training rows."""
    train, test = _train_test(spark, data_dir, seed)
    return _fit_and_score(boosted_trees(seed=seed), _resampled(train, "downsample", seed), test)


def compare_imbalance_strategies(
    spark: SparkSession, data_dir: str, seed: int = 42, parallelism: int = 3
) -> DataFrame:
    """One metrics row per imbalance strategy and model, all on the same test rows.

    Logistic regression under no resampling, downsampling (2:1), upsampling
    (about 10x) and class weights (1:10); random forest and boosted trees on
    the downsampled rows.  The six fits are independent, so up to
    ``parallelism`` of them are submitted to Spark at once.
    """
    train, test = _train_test(spark, data_dir, seed)
    base = run_folder(spark, "compare_imbalance_strategies")
    downsampled = write_parquet(_resampled(train, "downsample", seed), f"{base}/downsampled")
    runs = [
        ("none", "logistic", logistic(), _resampled(train, "none", seed)),
        ("downsample", "logistic", logistic(), downsampled),
        ("upsample", "logistic", logistic(), _resampled(train, "upsample", seed)),
        ("weights", "logistic", logistic(weight="weight"), weight_classes(train)),
        ("downsample", "forest", forest(seed=seed), downsampled),
        ("downsample", "boosted_trees", boosted_trees(seed=seed), downsampled),
    ]

    def run(item) -> DataFrame:
        strategy, name, estimator, rows_in = item
        scored = write_parquet(_fit_and_score(estimator, rows_in, test), f"{base}/{strategy}-{name}")
        return _evaluate(scored, strategy, name)

    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        rows = list(pool.map(run, runs))
    out = rows[0]
    for row in rows[1:]:
        out = out.unionByName(row)
    return out


# --- preprocessing -----------------------------------------------------------------


def standardize_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled vectors centred and scaled to unit sample variance (statistics over all rows)."""
    vectors = landed_labelled_vectors(spark, data_dir)
    model = standardizer(vectors)
    return apply_standardizer(model, vectors).select("track_id", "genre", "label", "scaled")


def project_pca(spark: SparkSession, data_dir: str, k: int = 2) -> DataFrame:
    """Labelled vectors projected on their ``k`` leading principal components."""
    vectors = landed_labelled_vectors(spark, data_dir)
    return apply_projection(pca_projection(vectors, k), vectors).select("track_id", "genre", "label", "pc")


def standardized_pca(spark: SparkSession, data_dir: str, k: int = 2, seed: int = 42) -> DataFrame:
    """Scaling + projection fitted on training rows as one unit and applied to test rows."""
    train, test = _train_test(spark, data_dir, seed)
    return apply_projection(scaled_pca(train, k), test).select("track_id", "genre", "label", "pc")


# --- tuning ---------------------------------------------------------------------------

LOGISTIC_GRID = [
    {"max_iter": it, "reg_param": reg, "elastic_net": mix}
    for it in (20, 50, 100)
    for reg in (0.0, 0.1, 0.2)
    for mix in (0.0, 0.1, 0.2)
]
FOREST_GRID = [{"num_trees": t, "max_depth": d} for t in (10, 20, 30) for d in (3, 5, 10)]
BOOSTED_GRID = [{"max_iter": r, "max_depth": d} for r in (10, 20, 50) for d in (3, 5, 10)]


def _tune(spark, data_dir, kind: str, seed: int, parallelism: int | None = None):
    train, test = _train_test(spark, data_dir, seed)
    rows = _resampled(train, "downsample", seed)
    if kind == "logistic":
        est = logistic()
        grid = [
            {est.maxIter: p["max_iter"], est.regParam: p["reg_param"], est.elasticNetParam: p["elastic_net"]}
            for p in LOGISTIC_GRID
        ]
        points = LOGISTIC_GRID
    elif kind == "forest":
        est = forest(seed=seed)
        grid = [{est.numTrees: p["num_trees"], est.maxDepth: p["max_depth"]} for p in FOREST_GRID]
        points = FOREST_GRID
    else:
        est = boosted_trees(seed=seed)
        grid = [{est.maxIter: p["max_iter"], est.maxDepth: p["max_depth"]} for p in BOOSTED_GRID]
        points = BOOSTED_GRID
    counts = _class_counts(rows)
    if not (counts.get(0, 0) and counts.get(1, 0)):
        missing = "positive" if not counts.get(1, 0) else "negative"
        raise ValueError(f"tuning needs both classes; the training rows hold no {missing} track")
    metrics, best = cross_validate(est, grid, rows, 5, seed, parallelism)
    chosen = max(range(len(metrics)), key=lambda i: (metrics[i], -i))
    table = [{**p, "mean_auroc": float(m), "chosen": i == chosen} for i, (p, m) in enumerate(zip(points, metrics))]
    # The chosen setting is refit on all training rows; its test scores are landed next to the run so the choice can be audited.
    scored = write_parquet(score(best, test), f"{run_folder(spark, 'tune_' + kind)}/test_scores")
    test_auroc = auroc(scored, "label", "probability").first()["auroc"]
    log.info("tuned %s: chosen %s, test AUROC %s", kind, points[chosen], test_auroc)
    return table, best, scored


def _grid_frame(spark: SparkSession, table, schema: str) -> DataFrame:
    cols = [c.split()[0] for c in schema.split(",")]
    return spark.createDataFrame([tuple(r[c] for c in cols) for r in table], schema)


def tune_logistic(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Mean 5-fold AUROC of each logistic setting; the best is refit on all training rows."""
    table, _, _ = _tune(spark, data_dir, "logistic", seed)
    return _grid_frame(
        spark, table, "max_iter int, reg_param double, elastic_net double, mean_auroc double, chosen boolean"
    )


def tune_forest(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Mean 5-fold AUROC of each forest size and depth; the best is refit on all training rows."""
    table, _, _ = _tune(spark, data_dir, "forest", seed)
    return _grid_frame(spark, table, "num_trees int, max_depth int, mean_auroc double, chosen boolean")


def tune_boosted_trees(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Mean 5-fold AUROC of each boosting size and depth; the best is refit on all training rows."""
    table, _, _ = _tune(spark, data_dir, "boosted_trees", seed)
    return _grid_frame(spark, table, "max_iter int, max_depth int, mean_auroc double, chosen boolean")


def best_model_report(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Winning settings, cross-validated and test scores, and logistic coefficients per tuned model."""
    kinds = ("logistic", "forest", "boosted_trees")
    tuned = [_tune(spark, data_dir, kind, seed) for kind in kinds]
    rows = []
    for kind, (table, best, scored_test) in zip(kinds, tuned):
        winner = next(r for r in table if r["chosen"])
        settings = {k: v for k, v in winner.items() if k not in ("mean_auroc", "chosen")}
        metrics = _evaluate(scored_test, "downsample", kind).select("precision", "recall", "auroc")
        coefficients = list(map(float, best.coefficients.toArray())) if kind == "logistic" else None
        info = spark.createDataFrame(
            [(kind, json.dumps(settings, sort_keys=True), winner["mean_auroc"], coefficients)],
            "model string, settings string, mean_auroc double, coefficients array<double>",
        )
        rows.append(combine_single_rows(info, metrics))
    out = rows[0]
    for row in rows[1:]:
        out = out.unionByName(row)
    return out.select(
        "model", "settings", "mean_auroc",
        F.col("precision").alias("test_precision"), F.col("recall").alias("test_recall"),
        F.col("auroc").alias("test_auroc"), "coefficients",
    )


# --- multiclass -------------------------------------------------------------------------


def multiclass_genre_forest(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Whole multiclass job: codes, per-class split, rebalancing, forest, weighted metrics."""
    split = multiclass_split(spark, coded_vectors(spark, data_dir), seed)
    train = split.where(F.col("split") == "train").drop("split")
    test = split.where(F.col("split") == "test").drop("split")
    base = run_folder(spark, "multiclass_genre_forest")
    rebalanced = write_parquet(rebalance_classes(train, VECTOR_KEY, "code", seed=2020), f"{base}/train")
    model = fit(forest(seed=seed, label="code"), rebalanced)
    predicted = model.transform(with_vector(test)).select("code", "prediction")
    quality = multiclass_metrics(predicted, "code", "prediction")
    sizes = combine_single_rows(
        train.agg(F.count(F.lit(1)).alias("train_rows")),
        test.agg(F.count(F.lit(1)).alias("test_rows")),
        rebalanced.agg(F.count(F.lit(1)).alias("rebalanced_rows")),
        quality,
    )
    return sizes.select("train_rows", "test_rows", "rebalanced_rows", "f1", "weighted_precision", "weighted_recall")


def multiclass_class_balance(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Rows and share of every genre code before the split, in training, in test and after rebalancing."""
    split = multiclass_split(spark, coded_vectors(spark, data_dir), seed)
    train = split.where(F.col("split") == "train").drop("split")
    path = f"{run_folder(spark, 'multiclass_class_balance')}/rebalanced"
    rebalanced = write_parquet(rebalance_classes(train, VECTOR_KEY, "code", seed=2020), path)
    codes = split.select(F.explode(F.array(F.lit("all"), "split")).alias("sample"), "code").unionByName(
        rebalanced.select(F.lit("rebalanced").alias("sample"), "code")
    )
    total = F.sum("count").over(Window.partitionBy("sample"))
    counts = codes.groupBy("sample", "code").agg(F.count(F.lit(1)).alias("count"))
    return counts.withColumn("total", total).withColumn("ratio", F.col("count") / F.col("total"))


def predict_missing_genres(spark: SparkSession, data_dir: str, output: str | None = None, seed: int = 42) -> DataFrame:
    """Whole job: a genre, with its probability, for every track that has features but no clean label.

    The forest learns from all labelled tracks, rebalanced by class.  Tracks with a
    null feature are left out.  The predicted labels are written to ``output`` and
    returned as read back.
    """
    base = run_folder(spark, "predict_missing_genres")
    labelled = write_parquet(coded_vectors(spark, data_dir), f"{base}/labelled")
    rebalanced = write_parquet(rebalance_classes(labelled, VECTOR_KEY, "code", seed=2020), f"{base}/train")
    model = fit(forest(seed=seed, label="code"), rebalanced)

    family = load_feature_family(spark, data_dir)
    columns = feature_columns(family)
    complete = complete_rows(family, columns).distinct()
    unlabelled = exclude_keys(complete, load_clean_labels(spark, data_dir), "track_id")
    vectors = unlabelled.select("track_id", F.array(*[F.col(c).cast("double") for c in columns]).alias("features"))
    guessed = model.transform(with_vector(vectors)).select(
        "track_id",
        F.col("prediction").cast("int").alias("code"),
        F.array_max(vector_to_array("probability")).alias("probability"),
    )
    names = bounded(load_genre_codes(spark, data_dir), 100_000)
    return write_parquet(guessed.join(names, "code").select("track_id", "genre", "probability"), output or f"{base}/predicted")
