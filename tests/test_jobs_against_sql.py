"""Each job with a SQL statement of its result must return exactly those rows.

Runs on the smallest tables and on the odd tables (nulls, repeated rows and
repeated keys).
"""

from __future__ import annotations

import os

import pytest

from cadenza.plans import catalog, genres, landing, listening, recommender, streams
from sql_comparison import assert_same_rows

CASES = [
    (listening.parse_mismatch_log, listening.PARSED_MISMATCHES_SQL),
    (listening.parse_accepted_log, listening.PARSED_ACCEPTANCES_SQL),
    (listening.unresolved_mismatches, listening.UNRESOLVED_MISMATCHES_SQL),
    (listening.clean_listens, listening.CLEAN_LISTENS_SQL),
    (listening.cardinalities, listening.CARDINALITIES_SQL),
    (listening.user_activity, listening.USER_ACTIVITY_SQL),
    (listening.song_popularity, listening.SONG_POPULARITY_SQL),
    (listening.top_songs_after_cleaning, listening.TOP_SONGS_AFTER_CLEANING_SQL),
    (listening.top_users, listening.TOP_USERS_SQL),
    (listening.top_user_coverage, listening.TOP_USER_COVERAGE_SQL),
    (listening.export_song_popularity_csv, listening.CLEAN_SONG_POPULARITY_SQL),
    (listening.mismatch_exclusion_report, listening.MISMATCH_EXCLUSION_REPORT_SQL),
    (catalog.attribute_catalog, catalog.ATTRIBUTE_CATALOG_SQL),
    (catalog.attribute_types, catalog.ATTRIBUTE_TYPES_SQL),
    (catalog.load_feature_family, catalog.LOAD_FEATURE_FAMILY_SQL),
    (catalog.load_song_metadata, catalog.LOAD_SONG_METADATA_SQL),
    (catalog.part_row_counts, catalog.PART_ROW_COUNTS_SQL),
    (catalog.describe_features, catalog.DESCRIBE_FEATURES_SQL),
    (catalog.feature_correlations, catalog.FEATURE_CORRELATIONS_SQL),
    (catalog.correlated_feature_pairs, catalog.CORRELATED_FEATURE_PAIRS_SQL),
    (catalog.prune_correlated_features, catalog.PRUNE_CORRELATED_FEATURES_SQL),
    (genres.genre_distribution, genres.GENRE_DISTRIBUTION_SQL),
    (genres.encode_labels, genres.ENCODE_LABELS_SQL),
    (genres.clean_genre_labels, genres.CLEAN_GENRE_LABELS_SQL),
    (genres.labelled_track_vectors, genres.LABELLED_TRACK_VECTORS_SQL),
    (genres.label_cleaning_report, genres.LABEL_CLEANING_REPORT_SQL),
    (genres.stratified_split, genres.STRATIFIED_SPLIT_SQL),
    (genres.class_balance, genres.CLASS_BALANCE_SQL),
    (genres.weight_classes, genres.WEIGHT_CLASSES_SQL),
    (genres.weights_by_class, genres.WEIGHTS_BY_CLASS_SQL),
    (genres.downsample_majority, genres.DOWNSAMPLE_MAJORITY_SQL),
    (genres.upsample_minority, genres.UPSAMPLE_MINORITY_SQL),
    (genres.binary_metrics, genres.BINARY_METRICS_SQL),
    (genres.auroc, genres.AUROC_SQL),
    (genres.threshold_metrics, genres.THRESHOLD_METRICS_SQL),
    (genres.multiclass_metrics, genres.MULTICLASS_METRICS_SQL),
    (recommender.limit_listens, recommender.LIMIT_LISTENS_SQL),
    (recommender.holdout_split, recommender.HOLDOUT_SPLIT_SQL),
    (recommender.cold_user_rows, recommender.COLD_USER_ROWS_SQL),
    (recommender.repair_cold_users, recommender.REPAIR_COLD_USERS_SQL),
    (recommender.split_report, recommender.SPLIT_REPORT_SQL),
    (recommender.index_ids, recommender.INDEX_IDS_SQL),
    (recommender.actual_top_songs, recommender.ACTUAL_TOP_SONGS_SQL),
    (recommender.popularity_top_songs, recommender.POPULARITY_TOP_SONGS_SQL),
    (recommender.ranking_lists, recommender.RANKING_LISTS_SQL),
    (recommender.persist_ranking_lists, recommender.RANKING_LISTS_SQL),
    (recommender.precision_at_k, recommender.PRECISION_AT_K_SQL),
    (recommender.mean_average_precision, recommender.MEAN_AVERAGE_PRECISION_SQL),
    (recommender.ndcg_at_k, recommender.NDCG_AT_K_SQL),
    (recommender.popular_recommendation_hits, recommender.POPULAR_RECOMMENDATION_HITS_SQL),
    (recommender.popularity_rmse, recommender.POPULARITY_RMSE_SQL),
    (recommender.activity_histogram, recommender.ACTIVITY_HISTOGRAM_SQL),
    (recommender.random_split_listens, recommender.RANDOM_SPLIT_SQL),
    (recommender.limited_cardinalities, recommender.LIMITED_CARDINALITIES_SQL),
    (recommender.similar_songs, recommender.SIMILAR_SONGS_SQL),
    (listening.top_songs_by_listeners, listening.TOP_SONGS_BY_LISTENERS_SQL),
    (listening.listening_activity_summary, listening.LISTENING_ACTIVITY_SUMMARY_SQL),
    (listening.artist_popularity, listening.ARTIST_POPULARITY_SQL),
    (landing.land_play_counts, landing.LAND_PLAY_COUNTS_SQL),
    (landing.land_genre_labels, landing.LAND_GENRE_LABELS_SQL),
    (catalog.key_coverage, catalog.KEY_COVERAGE_SQL),
    (catalog.named_features, catalog.NAMED_FEATURES_SQL),
    (streams.stream_clean_listens, listening.CLEAN_LISTENS_SQL),
    (streams.stream_song_popularity, listening.CLEAN_SONG_POPULARITY_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[job.__name__ for job, _ in CASES])
def test_job_matches_sql(spark, data_root, folder, job, sql):
    data_dir = os.path.join(data_root, folder)
    if not os.path.isdir(data_dir):
        pytest.skip(f"no {folder} tables")
    assert_same_rows(job(spark, data_dir), data_dir, sql)


def test_inventory_rows_match_sql(spark, small_dir):
    inventory = catalog.dataset_inventory(spark, small_dir).select("dataset", "rows")
    assert_same_rows(inventory, small_dir, catalog.DATASET_ROWS_SQL)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_review_list_costs_match_sql(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    listed = listening.mismatch_review_list(spark, data_dir).drop("artist_distance", "title_distance")
    assert_same_rows(listed, data_dir, listening.REVIEW_COSTS_SQL)
