"""Genre-label jobs: cleaning, labelled vectors, splits, resampling and metrics.

The labelled vectors are the common input of the classification jobs.  Jobs
that reuse them several times land them first (a written table below the
checkpoint folder), which fixes the rows and cuts the lineage of the joins
that built them.

The metric jobs here score simple rule-based baselines derived from one
feature (a threshold, a monotone score, a binned class), whose metrics can be
stated exactly in SQL; the model jobs in ``cadenza.plans.classify`` use the
same metric operators on learned scores.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cadenza.functions.draws import binomial_cdf, sql_keyed_draw, sql_row_key
from cadenza.operators.activity import combine_single_rows
from cadenza.operators.joins import bounded
from cadenza.operators.labels import (
    encode_labels as encode_with,
    genre_distribution as distribution_of,
    labelled_vectors,
    quarantined_tracks,
    weight_classes as weight_with,
    weights_by_class as weights_of,
)
from cadenza.operators.metrics import (
    auroc as auroc_of,
    binary_metrics as binary_metrics_of,
    multiclass_metrics as multiclass_metrics_of,
    threshold_metrics as threshold_metrics_of,
)
from cadenza.operators.resample import (
    downsample_majority as downsample_with,
    rebalance_classes as rebalance_with,
    upsample_minority as upsample_with,
)
from cadenza.operators.splits import class_balance as class_balance_of
from cadenza.operators.splits import stratified_split as stratified_split_of
from cadenza.plans.catalog import load_feature_family
from cadenza.plans.common import load_clean_labels, load_genre_codes, load_genre_labels
from cadenza.plans.listening import UNRESOLVED_MISMATCHES_SQL
from cadenza.session import run_folder
from cadenza.sources.features import feature_columns
from cadenza.sources.sinks import write_parquet

# Columns that key the random draws of a labelled row (repeats are removed
# before labelling); the feature values only break ties between equal keys.
VECTOR_KEY = ("track_id", "genre")
VECTOR_TIEBREAK = ("features",)
# Columns that key the draws of resampling, where rows with equal keys must draw apart.
DRAW_KEY = (*VECTOR_KEY, "nth")

# --- reference SQL -----------------------------------------------------------

GENRE_DISTRIBUTION_SQL = "SELECT genre, count(*) AS tracks FROM track_genres GROUP BY genre"

ENCODE_LABELS_SQL = """
SELECT g.track_id, g.genre, c.code FROM track_genres g JOIN genre_codes c ON g.genre = c.genre
"""

CLEAN_GENRE_LABELS_SQL = f"""
SELECT track_id, genre FROM track_genres
WHERE track_id NOT IN (SELECT track_id FROM ({UNRESOLVED_MISMATCHES_SQL}) u)
"""

_MOMENTS = [f"moments_sd_{i}" for i in range(1, 6)] + [f"moments_mean_{i}" for i in range(1, 6)]

LABELLED_TRACK_VECTORS_SQL = f"""
WITH f AS (SELECT DISTINCT substr(track_ref, 2, 18) AS track_id, {", ".join(_MOMENTS)} FROM track_features),
fc AS (SELECT * FROM f WHERE {" AND ".join(c + " IS NOT NULL" for c in _MOMENTS)}),
l AS (SELECT DISTINCT track_id, genre FROM ({CLEAN_GENRE_LABELS_SQL}) x)
SELECT fc.track_id, l.genre, [{", ".join(_MOMENTS)}] AS features,
       CAST(CASE WHEN l.genre = 'Rap' THEN 1 ELSE 0 END AS INTEGER) AS label
FROM fc JOIN l ON fc.track_id = l.track_id
"""

LABEL_CLEANING_REPORT_SQL = f"""
SELECT (SELECT count(*) FROM track_genres) AS labels_before,
       (SELECT count(*) FROM ({CLEAN_GENRE_LABELS_SQL}) c) AS labels_after,
       (SELECT count(*) FROM ({LABELLED_TRACK_VECTORS_SQL}) v) AS labelled,
       (SELECT count(*) FROM ({LABELLED_TRACK_VECTORS_SQL}) v WHERE label = 1) AS positives,
       (SELECT count(DISTINCT substr(track_ref, 2, 18)) FROM track_features
         WHERE {" OR ".join(c + " IS NULL" for c in _MOMENTS)}) AS quarantined
"""

WEIGHT_CLASSES_SQL = f"""
SELECT track_id, genre, label, CASE WHEN label = 1 THEN 10.0 WHEN label = 0 THEN 1.0 ELSE 1.0 END AS weight
FROM ({LABELLED_TRACK_VECTORS_SQL}) v
"""

WEIGHTS_BY_CLASS_SQL = f"""
SELECT label, list(DISTINCT weight ORDER BY weight) AS weights FROM ({WEIGHT_CLASSES_SQL}) w GROUP BY label
"""

BINARY_METRICS_SQL = f"""
WITH s AS (SELECT label, CASE WHEN features[1] > 0.25 THEN 1 ELSE 0 END AS p FROM ({LABELLED_TRACK_VECTORS_SQL}) v),
c AS (SELECT count(*) AS total, count(*) FILTER (label = 1) AS actual_pos, count(*) FILTER (label = 0) AS actual_neg,
             count(*) FILTER (p = 1) AS pred_pos, count(*) FILTER (p = 0) AS pred_neg,
             count(*) FILTER (label = 1 AND p = 1) AS tp, count(*) FILTER (label = 0 AND p = 1) AS fp,
             count(*) FILTER (label = 1 AND p = 0) AS fn, count(*) FILTER (label = 0 AND p = 0) AS tn FROM s)
SELECT *, CASE WHEN pred_pos > 0 THEN tp / pred_pos END AS precision,
          CASE WHEN actual_pos > 0 THEN tp / actual_pos END AS recall FROM c
"""

AUROC_SQL = f"""
WITH s AS (SELECT features[1] AS score, label FROM ({LABELLED_TRACK_VECTORS_SQL}) v),
r AS (SELECT label, rank() OVER (ORDER BY score) + (count(*) OVER (PARTITION BY score) - 1) / 2.0 AS rk FROM s),
t AS (SELECT sum(rk) FILTER (label = 1) AS rs, count(*) FILTER (label = 1) AS p, count(*) FILTER (label = 0) AS n FROM r)
SELECT CASE WHEN p > 0 AND n > 0 THEN (rs - p * (p + 1) / 2.0) / (p * n) END AS auroc FROM t
"""

THRESHOLD_METRICS_SQL = f"""
WITH s AS (SELECT label, features[1] / (1 + features[1]) AS p FROM ({LABELLED_TRACK_VECTORS_SQL}) v),
t AS (SELECT unnest([0.1, 0.2, 0.3, 0.5, 0.7]::DOUBLE[]) AS threshold),
c AS (SELECT threshold, count(*) FILTER (p > threshold) AS pred_pos, count(*) FILTER (p > threshold AND label = 1) AS tp,
             count(*) FILTER (label = 1) AS actual FROM s, t GROUP BY threshold)
SELECT threshold, pred_pos, tp, CASE WHEN pred_pos > 0 THEN tp / pred_pos END AS precision,
       CASE WHEN actual > 0 THEN tp / actual END AS recall FROM c
"""

MULTICLASS_METRICS_SQL = f"""
WITH j AS (
  SELECT e.code AS y, CAST((((floor(v.features[6] * 10)::BIGINT % 21) + 21) % 21) + 1 AS INTEGER) AS p
  FROM ({ENCODE_LABELS_SQL}) e JOIN ({LABELLED_TRACK_VECTORS_SQL}) v ON e.track_id = v.track_id
),
sizes AS (SELECT y, count(*) AS size, count(*) FILTER (y = p) AS hit FROM j GROUP BY y),
called AS (SELECT p AS y, count(*) AS called FROM j GROUP BY p),
per AS (SELECT s.size, coalesce(s.hit / c.called, 0.0) AS pr, s.hit / s.size AS rc
        FROM sizes s LEFT JOIN called c ON s.y = c.y)
SELECT sum(CASE WHEN pr + rc > 0 THEN 2 * pr * rc / (pr + rc) ELSE 0 END * size) / sum(size) AS f1,
       sum(pr * size) / sum(size) AS weighted_precision, sum(rc * size) / sum(size) AS weighted_recall
FROM per
"""

_VECTOR_KEY_SQL = sql_row_key("track_id", "genre")

STRATIFIED_SPLIT_SQL = f"""
WITH v AS (SELECT *, {sql_keyed_draw(_VECTOR_KEY_SQL, 42, "stratified_split")} AS u, {_VECTOR_KEY_SQL} AS k
           FROM ({LABELLED_TRACK_VECTORS_SQL}) x),
r AS (SELECT *, row_number() OVER (PARTITION BY label ORDER BY u, k) AS pos, count(*) OVER (PARTITION BY label) AS n
      FROM v)
SELECT track_id, genre, label, CASE WHEN pos <= (4 * n + 4) // 5 - 1 THEN 'train' ELSE 'test' END AS split FROM r
"""

CLASS_BALANCE_SQL = f"""
WITH c AS (SELECT split, label, count(*) AS count FROM ({STRATIFIED_SPLIT_SQL}) s GROUP BY split, label)
SELECT split, label, count, sum(count) OVER (PARTITION BY split) AS total,
       count / sum(count) OVER (PARTITION BY split) AS ratio FROM c
"""

_DRAW_KEY_SQL = sql_row_key("track_id", "genre", "nth")

_TRAIN_ROWS_SQL = f"""
SELECT s.track_id, s.genre, s.label, row_number() OVER (PARTITION BY s.track_id, s.genre) AS nth FROM ({STRATIFIED_SPLIT_SQL}) s WHERE split = 'train'
"""

DOWNSAMPLE_MAJORITY_SQL = f"""
WITH t AS ({_TRAIN_ROWS_SQL}),
c AS (SELECT count(*) FILTER (label = 1) AS pos, count(*) FILTER (label = 0) AS neg FROM t)
SELECT track_id, genre, label FROM t, c
WHERE label = 1 OR (label = 0 AND {sql_keyed_draw(_DRAW_KEY_SQL, 42, "downsample_majority")}
                    < CASE WHEN neg > 0 THEN least(1.0, 2.0 * pos / neg) ELSE 1.0 END)
"""

UPSAMPLE_MINORITY_SQL = f"""
WITH t AS ({_TRAIN_ROWS_SQL}),
c AS (SELECT *, CASE WHEN label = 0 THEN 1 WHEN label = 1 THEN
        len(list_filter({[float(x) for x in binomial_cdf(20, 0.5)]!r}::DOUBLE[],
                        lambda x: x <= {sql_keyed_draw(_DRAW_KEY_SQL, 42, "upsample_minority")})) END AS copies
      FROM t)
SELECT track_id, genre, label, CAST(unnest(range(1, copies + 1)) AS INTEGER) AS copy FROM c WHERE copies > 0
"""

# --- preparation -------------------------------------------------------------


def prepare_labelled_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled vectors as a plan (not landed)."""
    family = load_feature_family(spark, data_dir)
    return labelled_vectors(family, load_clean_labels(spark, data_dir), feature_columns(family))


def landed_labelled_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled vectors written below the checkpoint folder and read back."""
    target = f"{run_folder(spark, 'labelled_vectors')}/vectors"
    return write_parquet(prepare_labelled_vectors(spark, data_dir), target)


def split_vectors(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Labelled vectors with the exact per-class 80/20 ``split``, landed."""
    vectors = landed_labelled_vectors(spark, data_dir)
    split = stratified_split_of(vectors, "label", VECTOR_KEY, 0.8, seed, VECTOR_TIEBREAK)
    return write_parquet(split, f"{run_folder(spark, 'stratified_split')}/split")


# --- jobs --------------------------------------------------------------------


def genre_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label rows per genre as written, largest first."""
    return distribution_of(load_genre_labels(spark, data_dir))


def encode_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Genre labels mapped to integer codes through the literal code table."""
    return encode_with(load_genre_labels(spark, data_dir), load_genre_codes(spark, data_dir))


def clean_genre_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Genre labels without tracks in unresolved mismatches."""
    return load_clean_labels(spark, data_dir)


def labelled_track_vectors(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Whole preparation job: clean labels + complete feature rows -> labelled vectors.

    Feature rows with a null value are quarantined to a side table next to
    the output; the vectors are landed and returned.
    """
    base = output or f"{run_folder(spark, 'labelled_track_vectors')}"
    family = load_feature_family(spark, data_dir)
    cols = feature_columns(family)
    nulls = F.lit(False)
    for c in cols:
        nulls = nulls | F.col(c).isNull()
    write_parquet(family.where(nulls), f"{base}/quarantine")
    vectors = labelled_vectors(family, load_clean_labels(spark, data_dir), cols)
    return write_parquet(vectors, f"{base}/vectors")


def label_cleaning_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label rows before and after cleaning, labelled tracks, positives and quarantined tracks."""
    family = load_feature_family(spark, data_dir)
    vectors = prepare_labelled_vectors(spark, data_dir)
    return combine_single_rows(
        load_genre_labels(spark, data_dir).agg(F.count(F.lit(1)).alias("labels_before")),
        load_clean_labels(spark, data_dir).agg(F.count(F.lit(1)).alias("labels_after")),
        vectors.agg(
            F.count(F.lit(1)).alias("labelled"), F.count_if(F.col("label") == 1).cast("long").alias("positives")
        ),
        quarantined_tracks(family, feature_columns(family)).agg(F.count(F.lit(1)).alias("quarantined")),
    )


def stratified_split(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Exact per-class 80/20 split of the labelled tracks."""
    return split_vectors(spark, data_dir, seed).select("track_id", "genre", "label", "split")


def class_balance(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Rows, split total and class share per split and class."""
    return class_balance_of(split_vectors(spark, data_dir, seed), "label", "split")


def weight_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled vectors with weight 1 for negatives and 10 for positives."""
    vectors = prepare_labelled_vectors(spark, data_dir)
    return weight_with(vectors).select("track_id", "genre", "label", "weight")


def weights_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct weights per class after weighting, to check the weighting."""
    return weights_of(weight_with(prepare_labelled_vectors(spark, data_dir)))


def numbered(rows: DataFrame) -> DataFrame:
    """Add ``nth``: the number of a vector among those of the same track and genre."""
    return rows.withColumn("nth", F.row_number().over(Window.partitionBy(*VECTOR_KEY).orderBy(*VECTOR_TIEBREAK)))


def training_rows(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    split = split_vectors(spark, data_dir, seed)
    return split.where(F.col("split") == "train").drop("split")


def downsample_majority(spark: SparkSession, data_dir: str, ratio: float = 2.0, seed: int = 42) -> DataFrame:
    """All positive training tracks and about ``ratio`` times as many negatives."""
    train = training_rows(spark, data_dir, seed)
    return downsample_with(numbered(train), DRAW_KEY, "label", ratio, seed).select("track_id", "genre", "label")


def upsample_minority(
    spark: SparkSession, data_dir: str, ratio: float = 10.0, trials: int = 20, seed: int = 42
) -> DataFrame:
    """Training rows with each positive repeated a Binomial(trials, ratio/trials) number of times."""
    train = training_rows(spark, data_dir, seed)
    return upsample_with(numbered(train), DRAW_KEY, "label", ratio, trials, seed).select(
        "track_id", "genre", "label", "copy"
    )


def coded_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled vectors whose genre has a code: ``track_id, genre, features, code``.

    A track with two genres gives two rows, each with its own genre's code.
    """
    codes = bounded(load_genre_codes(spark, data_dir).select("genre", "code"), 100_000)
    return prepare_labelled_vectors(spark, data_dir).join(codes, "genre").select("track_id", "genre", "features", "code")


def vectors_of_coded_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coded label rows with the features of their track: ``track_id, genre, features, code``.

    Each row of the coded labels (repeats kept; unmapped genres dropped) takes
    the features of its track from the labelled vectors, so only tracks with
    clean labels and complete features take part.
    """
    coded = encode_labels(spark, data_dir)
    vectors = prepare_labelled_vectors(spark, data_dir).select("track_id", "features")
    return coded.join(vectors, "track_id", "inner").select("track_id", "genre", "features", "code")


def multiclass_split(spark: SparkSession, coded: DataFrame, seed: int = 42) -> DataFrame:
    """``coded`` vectors with an exact per-code 80/20 split, landed."""
    coded = write_parquet(coded, f"{run_folder(spark, 'coded_vectors')}/vectors")
    split = stratified_split_of(coded, "code", VECTOR_KEY, 0.8, seed, VECTOR_TIEBREAK)
    return write_parquet(split, f"{run_folder(spark, 'multiclass_split')}/split")


def rebalance_classes(spark: SparkSession, data_dir: str, seed: int = 2020) -> DataFrame:
    """Multiclass training rows resampled per class toward the median class size."""
    train = multiclass_split(spark, vectors_of_coded_labels(spark, data_dir)).where(F.col("split") == "train")
    return rebalance_with(train, VECTOR_KEY, "code", seed=seed).select("track_id", "code")


# --- metric jobs on rule-based baselines ---------------------------------------


def binary_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confusion counts, precision and recall of the rule ``moments_sd_1 > 0.25``."""
    vectors = prepare_labelled_vectors(spark, data_dir)
    scored = vectors.withColumn("prediction", (F.col("features")[0] > 0.25).cast("int"))
    return binary_metrics_of(scored, "label", "prediction")


def auroc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact AUROC of ``moments_sd_1`` as a score for the positive genre."""
    vectors = prepare_labelled_vectors(spark, data_dir)
    return auroc_of(vectors.withColumn("score", F.col("features")[0]), "label", "score")


def threshold_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted positives, precision and recall at several thresholds of ``f / (1 + f)``."""
    vectors = prepare_labelled_vectors(spark, data_dir)
    f = F.col("features")[0]
    return threshold_metrics_of(vectors.withColumn("probability", f / (1 + f)))


def multiclass_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size-weighted F1, precision and recall of the binned class ``1 + floor(10 x) mod 21``."""
    joined = vectors_of_coded_labels(spark, data_dir)
    guess = (F.pmod(F.floor(F.col("features")[5] * 10), F.lit(21)) + 1).cast("int")
    return multiclass_metrics_of(joined.withColumn("prediction", guess), "code", "prediction")
