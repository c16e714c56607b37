"""Recommender jobs: training data, splits, id codes, ranked lists, models and metrics.

The training data are clean listens limited to active users and songs.  Two
splits are offered: a seeded random 70/30 split (for the full evaluation) and
a deterministic hold-out that keeps whole users out of training (to exercise
cold-user handling).  Jobs that reuse an intermediate land it below the
checkpoint folder first.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadenza.functions.draws import sql_keyed_draw, sql_row_key
from cadenza.operators.activity import cardinalities as cardinalities_of
from cadenza.operators.activity import song_popularity, user_activity
from cadenza.operators.catalogue_ranking import factors_unheard, popular_unheard
from cadenza.operators.core import activity_core as core_of
from cadenza.operators.joins import bounded
from cadenza.operators.limits import index_ids as index_of
from cadenza.operators.limits import keep_frequent
from cadenza.operators.limits import limit_listens as limit_of
from cadenza.operators.metrics import drop_unscored, group_mean_rmse
from cadenza.operators.metrics import rmse as rmse_of
from cadenza.operators.ranking import (
    best_plays,
    mean_average_precision as map_of,
    ndcg_at_k as ndcg_of,
    pair_lists,
    precision_at_k as precision_of,
    ranking_summary,
    top_k_lists,
)
from cadenza.operators.recommend import (
    fit_implicit_als as fit_als,
    flag_hits,
    popular_song_hits,
    recommend_for_users as recommend_with,
    score_pairs,
    with_codes,
)
from cadenza.operators.similar import similar_songs as similar_of
from cadenza.operators.splits import (
    cold_user_rows as cold_rows_of,
    holdout_split as holdout_of,
    random_split,
    repair_cold_users as repair_of,
    split_report as split_report_of,
)
from cadenza.operators.stats import histogram, quantiles
from cadenza.plans.common import load_clean_listens, load_listens
from cadenza.plans.listening import CLEAN_LISTENS_SQL
from cadenza.session import run_folder
from cadenza.sources.sinks import parquet_roundtrip, write_parquet

RANK_DEPTHS = (5, 10)
# Listeners that get recommendations when none are named: those with most rows.
DEFAULT_LISTENERS = 100

# --- reference SQL -----------------------------------------------------------

LIMIT_LISTENS_SQL = f"""
WITH c AS ({CLEAN_LISTENS_SQL}),
u AS (SELECT * FROM c WHERE user_id IN (SELECT user_id FROM c GROUP BY user_id HAVING count(*) > 20))
SELECT * FROM u WHERE song_id IN (SELECT song_id FROM u GROUP BY song_id HAVING count(*) > 5)
"""

LIMITED_CARDINALITIES_SQL = f"""
WITH c AS ({CLEAN_LISTENS_SQL}),
a AS (SELECT * FROM c WHERE user_id IN (SELECT user_id FROM c GROUP BY user_id HAVING count(*) > 20))
SELECT 'active_users' AS stage, count(*) AS rows, count(DISTINCT user_id) AS users, count(DISTINCT song_id) AS songs FROM a
UNION ALL
SELECT 'limited', count(*), count(DISTINCT user_id), count(DISTINCT song_id) FROM ({LIMIT_LISTENS_SQL}) l
"""

SIMILAR_SONGS_SQL = f"""
WITH h AS (SELECT DISTINCT user_id, song_id FROM ({LIMIT_LISTENS_SQL}) l),
n AS (SELECT song_id, count(*) AS listeners FROM h GROUP BY song_id),
p AS (SELECT a.song_id, b.song_id AS other_song_id, count(*) AS shared_users
      FROM h a JOIN h b ON a.user_id = b.user_id AND a.song_id <> b.song_id GROUP BY ALL HAVING count(*) >= 2),
s AS (SELECT p.*, shared_users / (x.listeners + y.listeners - shared_users) AS similarity
      FROM p JOIN n x ON p.song_id = x.song_id JOIN n y ON p.other_song_id = y.song_id),
r AS (SELECT *, row_number() OVER (PARTITION BY song_id ORDER BY similarity DESC, other_song_id) AS position FROM s)
SELECT song_id, CAST(position AS INTEGER) AS position, other_song_id, shared_users, similarity FROM r WHERE position <= 10
"""

HOLDOUT_SPLIT_SQL = f"""
SELECT *, CASE WHEN starts_with(user_id, '0') OR right(song_id, 1) IN ('0', '1', '2', '3', '4')
               THEN 'test' ELSE 'train' END AS split
FROM ({LIMIT_LISTENS_SQL}) l
"""

COLD_USER_ROWS_SQL = f"""
WITH h AS ({HOLDOUT_SPLIT_SQL})
SELECT user_id, song_id, plays FROM h
WHERE split = 'test' AND user_id NOT IN (SELECT user_id FROM h WHERE split = 'train')
"""

INDEX_IDS_SQL = f"""
WITH l AS ({LIMIT_LISTENS_SQL})
SELECT 'user' AS kind, user_id AS id, count(*) AS rows,
       CAST(row_number() OVER (ORDER BY count(*) DESC, user_id) - 1 AS INTEGER) AS code
FROM l GROUP BY user_id
UNION ALL
SELECT 'song', song_id, count(*), CAST(row_number() OVER (ORDER BY count(*) DESC, song_id) - 1 AS INTEGER)
FROM l GROUP BY song_id
"""

_RANKED_LIST_SQL = """
WITH ranked AS (
  SELECT user_id, song_id, rank() OVER (PARTITION BY user_id ORDER BY {score} DESC) AS r FROM ({rows}) x
), ks AS (SELECT unnest([5, 10]) AS k)
SELECT user_id, CAST(k AS INTEGER) AS k, list(song_id ORDER BY r, song_id) AS {name}
FROM ranked, ks WHERE r <= k GROUP BY user_id, k
"""

ACTUAL_TOP_SONGS_SQL = _RANKED_LIST_SQL.format(
    score="plays",
    name="actual",
    rows=f"SELECT user_id, song_id, max(plays) AS plays FROM ({HOLDOUT_SPLIT_SQL}) h "
    "WHERE split = 'test' AND plays IS NOT NULL GROUP BY user_id, song_id",
)

POPULARITY_TOP_SONGS_SQL = _RANKED_LIST_SQL.format(
    score="score",
    name="predicted",
    rows=f"""WITH h AS ({HOLDOUT_SPLIT_SQL}),
        s AS (SELECT song_id, count(DISTINCT user_id) AS score FROM h WHERE split = 'train' GROUP BY song_id)
        SELECT DISTINCT t.user_id, t.song_id, s.score FROM h t JOIN s ON t.song_id = s.song_id
        WHERE t.split = 'test'""",
)

RANKING_LISTS_SQL = f"""
SELECT p.user_id, p.k, p.predicted, a.actual
FROM ({POPULARITY_TOP_SONGS_SQL}) p JOIN ({ACTUAL_TOP_SONGS_SQL}) a ON p.user_id = a.user_id AND p.k = a.k
"""

POPULARITY_RMSE_SQL = f"""
WITH c AS (SELECT * FROM ({CLEAN_LISTENS_SQL}) x WHERE plays IS NOT NULL),
m AS (SELECT song_id, avg(plays) AS prediction FROM c GROUP BY song_id)
SELECT count(*) AS rows, sqrt(avg((c.plays - m.prediction) ^ 2)) AS rmse
FROM c JOIN m ON c.song_id = m.song_id
"""

POPULAR_RECOMMENDATION_HITS_SQL = f"""
WITH h AS ({HOLDOUT_SPLIT_SQL}),
top AS (
  SELECT song_id, CAST(row_number() OVER (ORDER BY count(DISTINCT user_id) DESC, song_id) AS INTEGER) AS position
  FROM h WHERE split = 'train' GROUP BY song_id ORDER BY position LIMIT 5
),
users AS (SELECT DISTINCT user_id FROM h WHERE split = 'test'),
played AS (SELECT DISTINCT user_id, song_id FROM h WHERE split = 'test')
SELECT u.user_id, t.position, t.song_id, p.user_id IS NOT NULL AS hit
FROM users u CROSS JOIN top t LEFT JOIN played p ON p.user_id = u.user_id AND p.song_id = t.song_id
"""

PRECISION_AT_K_SQL = f"""
SELECT k, count(*) AS users,
       avg(len(list_filter(list_slice(predicted, 1, k), lambda x: list_contains(actual, x))) / k) AS precision
FROM ({RANKING_LISTS_SQL}) l GROUP BY k
"""

_HITS_SQL = f"""
WITH e AS (SELECT user_id, k, actual, unnest(predicted) AS item, generate_subscripts(predicted, 1) AS i
           FROM ({RANKING_LISTS_SQL}) l)
SELECT user_id, k, actual, i, list_contains(actual, item) AS hit FROM e
"""

MEAN_AVERAGE_PRECISION_SQL = f"""
WITH h AS ({_HITS_SQL}),
c AS (SELECT *, sum(CASE WHEN hit THEN 1 ELSE 0 END) OVER (PARTITION BY user_id, k ORDER BY i) AS so_far FROM h),
ap AS (SELECT user_id, k, sum(CASE WHEN hit THEN so_far / i ELSE 0 END) / len(list_distinct(any_value(actual))) AS ap
       FROM c GROUP BY user_id, k)
SELECT k, avg(ap) AS map FROM ap GROUP BY k
"""

NDCG_AT_K_SQL = f"""
WITH h AS ({_HITS_SQL}),
d AS (SELECT user_id, k, sum(CASE WHEN hit AND i <= k THEN 1 / log2(i + 1) ELSE 0 END) AS dcg,
             len(list_distinct(any_value(actual))) AS n FROM h GROUP BY user_id, k)
SELECT k, avg(CASE WHEN n = 0 THEN 0 ELSE
              dcg / list_sum(list_transform(range(1, least(k, n) + 1), lambda x: 1 / log2(x + 1))) END) AS ndcg
FROM d GROUP BY k
"""

# The rows of model 'popularity' in the comparison of recommenders.
POPULARITY_COMPARISON_SQL = f"""
WITH l AS (SELECT DISTINCT user_id, song_id, md5(user_id || ' ' || song_id) < '5' AS test FROM ({LIMIT_LISTENS_SQL}) x),
users AS (SELECT user_id FROM l GROUP BY user_id HAVING bool_or(test) AND NOT bool_and(test)),
songs AS (SELECT song_id, count(*) AS n FROM l WHERE NOT test GROUP BY song_id),
best AS (
  SELECT u.user_id, s.song_id, row_number() OVER (PARTITION BY u.user_id ORDER BY s.n DESC, s.song_id) AS i
  FROM users u CROSS JOIN songs s
  WHERE NOT EXISTS (SELECT 1 FROM l WHERE l.user_id = u.user_id AND l.song_id = s.song_id AND NOT l.test)
  QUALIFY i <= 10
),
hits AS (SELECT b.*, l.song_id IS NOT NULL AS hit FROM best b
         LEFT JOIN l ON l.user_id = b.user_id AND l.song_id = b.song_id AND l.test),
actual AS (SELECT user_id, count(*) AS n FROM l WHERE test AND user_id IN (FROM users) GROUP BY user_id),
ks AS (SELECT unnest([5, 10]) AS k),
sums AS (
  SELECT user_id, k, sum(CAST(hit AS INTEGER)) AS hits, sum(CASE WHEN hit THEN so_far / i ELSE 0 END) AS ap,
         sum(CASE WHEN hit THEN 1 / log2(i + 1) ELSE 0 END) AS dcg
  FROM (SELECT *, sum(CAST(hit AS INTEGER)) OVER (PARTITION BY user_id ORDER BY i) AS so_far FROM hits) h, ks
  WHERE i <= k GROUP BY ALL
)
SELECT 'popularity' AS model, CAST(k AS INTEGER) AS k, count(*) AS users, avg(coalesce(hits, 0) / k) AS precision,
       avg(coalesce(ap, 0) / n) AS map,
       avg(coalesce(dcg, 0) / list_sum(list_transform(range(1, least(k, n) + 1), lambda x: 1 / log2(x + 1)))) AS ndcg
FROM actual CROSS JOIN ks LEFT JOIN sums USING (user_id, k) GROUP BY k
"""

_COPY_KEY_SQL = sql_row_key("user_id", "song_id", "plays", "copy")

RANDOM_SPLIT_SQL = f"""
WITH c AS (SELECT *, row_number() OVER (PARTITION BY user_id, song_id, plays) AS copy FROM ({LIMIT_LISTENS_SQL}) l)
SELECT user_id, song_id, plays,
       CASE WHEN {sql_keyed_draw(_COPY_KEY_SQL, 42, "random_split")} < 0.7 THEN 'train' ELSE 'test' END AS split FROM c
"""

REPAIR_COLD_USERS_SQL = f"""
WITH h AS ({HOLDOUT_SPLIT_SQL}),
flags AS (SELECT user_id, bool_or(split = 'train') AS has_train FROM h GROUP BY user_id),
cold AS (SELECT h.* FROM h JOIN flags f ON h.user_id = f.user_id WHERE NOT f.has_train),
warm AS (SELECT h.* FROM h JOIN flags f ON h.user_id = f.user_id WHERE f.has_train),
c AS (SELECT *, row_number() OVER (PARTITION BY user_id, song_id, plays, split) AS copy FROM cold),
k AS (SELECT *, {_COPY_KEY_SQL} AS k FROM c),
r AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY {sql_keyed_draw("k", 42, "repair_cold_users")}, k)
              AS pos, count(*) OVER (PARTITION BY user_id) AS v FROM k)
SELECT user_id, song_id, plays, CASE WHEN pos <= (7 * v + 9) // 10 - 1 THEN 'train' ELSE split END AS split FROM r
UNION ALL
SELECT user_id, song_id, plays, split FROM warm
"""

SPLIT_REPORT_SQL = f"""
WITH r AS ({REPAIR_COLD_USERS_SQL}),
flags AS (SELECT user_id, bool_or(split = 'train') AS has_train FROM r GROUP BY user_id),
s AS (SELECT split, count(*) AS rows, CAST(sum(plays) AS BIGINT) AS plays,
             count(*) FILTER (NOT has_train) AS cold_rows
      FROM r JOIN flags USING (user_id) GROUP BY split)
SELECT split, rows, plays, cold_rows, plays / sum(plays) OVER () AS play_share FROM s
"""

ACTIVITY_HISTOGRAM_SQL = """
WITH a AS (SELECT user_id, count(*) AS v FROM listens GROUP BY user_id),
b AS (SELECT min(v) AS lo, max(v) AS hi FROM a),
bins AS (SELECT unnest(range(10)) AS bin),
counted AS (
  SELECT least(floor((v - lo) / ((hi - lo) / 10.0)), 9) AS bin, count(*) AS n FROM a, b GROUP BY 1
)
SELECT CAST(bins.bin AS INTEGER) AS bin, lo + bins.bin * ((hi - lo) / 10.0) AS lower,
       lo + (bins.bin + 1) * ((hi - lo) / 10.0) AS upper, coalesce(n, 0) AS count
FROM bins CROSS JOIN b LEFT JOIN counted ON counted.bin = bins.bin
"""

# --- preparation -------------------------------------------------------------


LISTEN_COLUMNS = ("user_id", "song_id", "plays")


def limited_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean listens limited to active users and songs, landed."""
    limited = limit_of(load_clean_listens(spark, data_dir))
    return write_parquet(limited, f"{run_folder(spark, 'limit_listens')}/listens")


def holdout_rows(spark: SparkSession, data_dir: str, limited: DataFrame | None = None) -> DataFrame:
    """Limited rows with the deterministic hold-out ``split``."""
    rows = limited_rows(spark, data_dir) if limited is None else limited
    return holdout_of(rows.select(*LISTEN_COLUMNS))


def repaired_holdout(
    spark: SparkSession, data_dir: str, seed: int = 42, limited: DataFrame | None = None
) -> DataFrame:
    """Hold-out split after moving part of each cold user's rows to training, landed."""
    repaired = repair_of(holdout_rows(spark, data_dir, limited), 0.7, seed)
    return write_parquet(repaired, f"{run_folder(spark, 'repair_cold_users')}/split")


def model_inputs(spark: SparkSession, data_dir: str, seed: int = 42) -> tuple[DataFrame, DataFrame]:
    """Id codes and the repaired hold-out split, both built from one landed copy of the limited rows."""
    limited = limited_rows(spark, data_dir)
    return id_codes(limited), repaired_holdout(spark, data_dir, seed, limited)


def id_codes(limited: DataFrame) -> DataFrame:
    """User and song codes of the limited rows, landed."""
    codes = index_of(limited, "user_id", "user").unionByName(index_of(limited, "song_id", "song"))
    return write_parquet(codes, f"{run_folder(limited.sparkSession, 'index_ids')}/codes")


# --- jobs --------------------------------------------------------------------


def limit_listens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean listens of users with more than 20 rows, then of songs with more than 5."""
    return limited_rows(spark, data_dir).select(*LISTEN_COLUMNS)


def activity_core(spark: SparkSession, data_dir: str) -> DataFrame:
    """Largest subset of clean listens where every user has > 20 rows and every song > 5."""
    return core_of(load_clean_listens(spark, data_dir))


def holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deterministic train/test split of the limited rows with some users wholly held out."""
    return holdout_rows(spark, data_dir)


def random_split_listens(spark: SparkSession, data_dir: str, train: float = 0.7, seed: int = 42) -> DataFrame:
    """Seeded independent 70/30 split of the limited rows.

    Each row draws on its values and, among exact repeats, its number, so the
    split does not depend on how the table is stored.
    """
    split = random_split(limited_rows(spark, data_dir), train, seed)
    return split.select(*LISTEN_COLUMNS, "split")


def cold_user_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold-out test rows of users with no training rows."""
    return cold_rows_of(holdout_rows(spark, data_dir))


def repair_cold_users(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Hold-out split after moving ``ceil(0.7 v) - 1`` rows of each cold user to training."""
    return repaired_holdout(spark, data_dir, seed)


def split_report(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Rows, plays, cold-user rows and play share per split after the repair."""
    return split_report_of(repaired_holdout(spark, data_dir, seed))


def index_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dense user and song codes, most frequent first."""
    return id_codes(limited_rows(spark, data_dir))


def actual_top_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's most played hold-out test songs, ties kept, for k = 5 and 10."""
    test = holdout_rows(spark, data_dir).where(F.col("split") == "test")
    return top_k_lists(best_plays(test), "plays", RANK_DEPTHS, name="actual")


def _popularity_lists(split_df: DataFrame) -> DataFrame:
    train = split_df.where(F.col("split") == "train")
    test = split_df.where(F.col("split") == "test")
    score = train.select("user_id", "song_id").distinct().groupBy("song_id").agg(
        F.count(F.lit(1)).alias("score")
    )
    candidates = test.select("user_id", "song_id").distinct().join(bounded(score), "song_id", "inner")
    return top_k_lists(candidates, "score", RANK_DEPTHS, name="predicted")


def popularity_top_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's hold-out test songs re-ranked by training popularity, ties kept."""
    return _popularity_lists(holdout_rows(spark, data_dir))


def _ranking_lists(split_df: DataFrame, path: str) -> DataFrame:
    test = split_df.where(F.col("split") == "test")
    actual = top_k_lists(best_plays(test), "plays", RANK_DEPTHS, name="actual")
    return parquet_roundtrip(pair_lists(_popularity_lists(split_df), actual), path)


def ranking_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted (popularity) and actual lists per user and k, written as gzip Parquet and read back."""
    split_df = holdout_rows(spark, data_dir)
    return _ranking_lists(split_df, f"{run_folder(spark, 'ranking_lists')}/lists")


def persist_ranking_lists(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """The ranking lists written to compressed Parquet (overwriting) and read back unchanged."""
    target = output or f"{run_folder(spark, 'persist_ranking_lists')}/lists"
    return _ranking_lists(holdout_rows(spark, data_dir), target)


def precision_at_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean precision at k of the popularity lists against actual lists."""
    return precision_of(ranking_lists(spark, data_dir))


def mean_average_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean average precision of the popularity lists against actual lists."""
    return map_of(ranking_lists(spark, data_dir))


def ndcg_at_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean NDCG at k of the popularity lists against actual lists."""
    return ndcg_of(ranking_lists(spark, data_dir))


def popular_recommendation_hits(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """Whether each test user played each of the ``n`` most popular training songs."""
    return popular_song_hits(holdout_rows(spark, data_dir), n)


def popularity_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """RMSE of play counts against each song's mean plays."""
    return group_mean_rmse(load_clean_listens(spark, data_dir), "song_id", "plays")


def activity_quantiles(spark: SparkSession, data_dir: str, rel_error: float = 0.01) -> DataFrame:
    """Minimum, quartiles and maximum of songs per user and users per song."""
    listens = load_listens(spark, data_dir)
    per_user = quantiles(user_activity(listens), "song_count", rel_error=rel_error)
    per_song = quantiles(song_popularity(listens), "user_count", rel_error=rel_error)
    return per_user.select(F.lit("songs_per_user").alias("measure"), "p", F.col("value").cast("long")).unionByName(
        per_song.select(F.lit("users_per_song").alias("measure"), "p", F.col("value").cast("long"))
    )


def activity_histogram(spark: SparkSession, data_dir: str, bins: int = 10) -> DataFrame:
    """Equal-width histogram of songs per user."""
    return histogram(user_activity(load_listens(spark, data_dir)), "song_count", bins)


def play_count_quantiles(spark: SparkSession, data_dir: str, rel_error: float = 0.01) -> DataFrame:
    """Minimum, quartiles and maximum of clean plays per user and per song."""
    clean = load_clean_listens(spark, data_dir)
    measures = {"plays_per_user": user_activity(clean), "plays_per_song": song_popularity(clean)}
    parts = [
        quantiles(counts, "play_count", rel_error=rel_error).select(F.lit(name).alias("measure"), "p", "value")
        for name, counts in measures.items()
    ]
    return parts[0].unionByName(parts[1])


def limited_cardinalities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, users and songs left after limiting users ('active_users') and then songs ('limited')."""
    base = run_folder(spark, "limited_cardinalities")
    active = write_parquet(keep_frequent(load_clean_listens(spark, data_dir), "user_id", 20), f"{base}/active_users")
    return cardinalities_of([("active_users", active), ("limited", keep_frequent(active, "song_id", 5))])


def similar_songs(spark: SparkSession, data_dir: str, n: int = 10, min_shared: int = 2) -> DataFrame:
    """The ``n`` songs whose listeners overlap most with those of each song."""
    return similar_of(limited_rows(spark, data_dir), n, min_shared)


# --- factor model -------------------------------------------------------------


def _trained_model(split_df: DataFrame, codes: DataFrame, seed: int):
    coded = with_codes(split_df, codes)
    model = fit_als(coded.where(F.col("split") == "train"), seed=seed)
    return model, coded


def _scored_test(model, coded: DataFrame) -> DataFrame:
    test = coded.where(F.col("split") == "test")
    scored = drop_unscored(score_pairs(model, test), "prediction")
    return scored.select("user_id", "song_id", "plays", "user_code", "song_code", "prediction")


def fit_implicit_als(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Factorise training plays of the repaired hold-out split; returns the factors.

    One row per user and per song with its code and factor vector.
    """
    codes, split_df = model_inputs(spark, data_dir, seed)
    model, _ = _trained_model(split_df, codes, seed)
    users = model.userFactors.select(F.lit("user").alias("kind"), F.col("id").alias("code"), "features")
    songs = model.itemFactors.select(F.lit("song").alias("kind"), F.col("id").alias("code"), "features")
    names = codes.select("kind", "id", "code")
    return users.unionByName(songs).join(names, ["kind", "code"], "inner").select("kind", "id", "code", "features")


def score_test_pairs(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Implicit-ALS preference scores of every scorable hold-out test pair."""
    codes, split_df = model_inputs(spark, data_dir, seed)
    model, coded = _trained_model(split_df, codes, seed)
    return _scored_test(model, coded)


def most_active(codes: DataFrame, n: int = DEFAULT_LISTENERS) -> DataFrame:
    """The ``n`` listeners with most rows: codes are given in that order."""
    return codes.where((F.col("kind") == "user") & (F.col("code") < n)).select(F.col("id").alias("user_id"))


def recommend_for_users(
    spark: SparkSession,
    data_dir: str,
    users: Sequence[str] | None = None,
    n: int = 5,
    exclude_seen: bool = False,
    seed: int = 42,
) -> DataFrame:
    """Top ``n`` catalogue songs per chosen user (by default the ``DEFAULT_LISTENERS`` most active)."""
    codes, split_df = model_inputs(spark, data_dir, seed)
    model, coded = _trained_model(split_df, codes, seed)
    chosen = most_active(codes) if users is None else spark.createDataFrame([(u,) for u in users], "user_id string")
    train = coded.where(F.col("split") == "train")
    return recommend_with(model, codes, chosen, n, exclude_seen, train)


def recommend_unseen_for_users(
    spark: SparkSession, data_dir: str, users: Sequence[str] | None = None, n: int = 5, seed: int = 42
) -> DataFrame:
    """Top ``n`` catalogue songs per listener that are not among the listener's training songs."""
    return recommend_for_users(spark, data_dir, users, n, exclude_seen=True, seed=seed)


def recommendation_hits(spark: SparkSession, data_dir: str, n: int = 5, seed: int = 42) -> DataFrame:
    """Each model recommendation flagged by whether the user played it in test."""
    codes, split_df = model_inputs(spark, data_dir, seed)
    model, _ = _trained_model(split_df, codes, seed)
    recs = recommend_with(model, codes, most_active(codes), n)
    return flag_hits(recs, split_df.where(F.col("split") == "test"))


def implicit_recommender_evaluation(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Whole recommender job: RMSE and ranking metrics at 5 and 10 of implicit ALS.

    Lands the clean and limited tables, splits 70/30 at random, repairs cold
    users, trains on the training rows, persists the scored test rows, writes
    the per-user ranking lists to Parquet and scores them after reading back.
    """
    base = run_folder(spark, "recommender_evaluation")
    clean = write_parquet(load_clean_listens(spark, data_dir), f"{base}/clean")
    limited = write_parquet(limit_of(clean), f"{base}/limited")
    codes = write_parquet(
        index_of(limited, "user_id", "user").unionByName(index_of(limited, "song_id", "song")), f"{base}/codes"
    )
    split = random_split(limited, 0.7, seed).select(*LISTEN_COLUMNS, "split")
    split_df = write_parquet(repair_of(split, 0.7, seed), f"{base}/split")
    model, coded = _trained_model(split_df, codes, seed)
    scored = write_parquet(_scored_test(model, coded), f"{base}/scored")
    # A repeated test row scores the same pair twice; rank each song once.
    scored_songs = scored.select("user_id", "song_id", "prediction").distinct()
    predicted = top_k_lists(scored_songs, "prediction", RANK_DEPTHS, name="predicted")
    actual = top_k_lists(best_plays(scored), "plays", RANK_DEPTHS, name="actual")
    lists = parquet_roundtrip(pair_lists(predicted, actual), f"{base}/lists")
    depths = F.array(*[F.lit(k) for k in RANK_DEPTHS])
    error = rmse_of(scored, "plays", "prediction").select(F.explode(depths).alias("k"), "rmse")
    summary = ranking_summary(lists)
    return summary.join(F.broadcast(error), "k", "inner").select(
        F.col("k").cast("int").alias("k"), "rmse", "precision", "map", "ndcg"
    )


def compare_recommenders(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Whole experiment: unheard songs by popularity and by the factor model, scored on the same held-out plays.

    About a third of all user-song pairs is held out by a hash of both ids.  Every user
    with pairs on both sides gets the best ten songs of the whole catalogue that are
    not among the user's training songs.  The lists are written and scored after reading back.
    """
    base = run_folder(spark, "compare_recommenders")
    limited = limited_rows(spark, data_dir).select(*LISTEN_COLUMNS)
    held_out = F.md5(F.concat_ws(" ", "user_id", "song_id")) < "5"
    split = write_parquet(limited.withColumn("split", F.when(held_out, "test").otherwise("train")), f"{base}/split")
    pairs = split.select("user_id", "song_id", "split").distinct()
    heard, played = (write_parquet(pairs.where(F.col("split") == side).drop("split"), f"{base}/{side}") for side in ("train", "test"))
    actual = played.groupBy("user_id").agg(F.array_sort(F.collect_list("song_id")).alias("actual"))
    listeners = write_parquet(actual.join(heard, "user_id", "left_semi"), f"{base}/actual")
    users = listeners.select("user_id")

    deepest = max(RANK_DEPTHS)
    codes = id_codes(limited)
    model, _ = _trained_model(split, codes, seed)
    coded = with_codes(heard.join(users, "user_id", "left_semi"), codes)
    wanted = model.userFactors.join(coded.select(F.col("user_code").alias("id")), "id", "left_semi")
    best = factors_unheard(wanted, model.itemFactors, coded.select("user_code", "song_code"), deepest)
    names = {kind: codes.where(F.col("kind") == kind).select(F.col("id").alias(f"{kind}_id"), F.col("code").alias(f"{kind}_code")) for kind in ("user", "song")}
    by_factors = best.join(bounded(names["user"]), "user_code").join(bounded(names["song"]), "song_code")
    recommended = popular_unheard(heard, users, deepest).select(F.lit("popularity").alias("model"), "user_id", "position", "song_id").unionByName(
        by_factors.select(F.lit("factors").alias("model"), "user_id", "position", "song_id")
    )

    ranked = recommended.groupBy("model", "user_id").agg(F.array_sort(F.collect_list(F.struct("position", "song_id"))).alias("best"))
    everyone = listeners.withColumn("model", F.explode(F.array(F.lit("popularity"), F.lit("factors"))))
    depths = F.explode(F.array(*map(F.lit, RANK_DEPTHS))).alias("k")
    lists = everyone.join(ranked, ["model", "user_id"], "left").select("model", "user_id", "actual", "best", depths)
    predicted = F.coalesce(F.slice("best.song_id", F.lit(1), F.col("k")), F.array())
    stored = parquet_roundtrip(lists.select("model", "user_id", "k", predicted.alias("predicted"), "actual"), f"{base}/lists")
    return ranking_summary(stored, ["model", "k"])
