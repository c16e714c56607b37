"""Jobs over the catalogue tables: attribute files, feature families, metadata.

Also the dataset inventory used to size the inputs and the profiling reports
of the audio features (summaries and correlations).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cadenza.operators.columns import rename_features, select_features, sort_rows
from cadenza.operators.neighbours import similar_tracks as similar_of
from cadenza.operators.stats import (
    correlated_pairs,
    correlation_matrix,
    describe_columns,
    prune_correlated,
)
from cadenza.operators.wide import complete_vectors, vector_correlations
from cadenza.plans.common import (
    MUSIC_TABLES,
    load_accepted,
    load_attribute_lines,
    load_genre_labels,
    load_listens,
    load_mismatches,
)
from cadenza.session import read_table, run_folder, table_path
from cadenza.sources.attributes import attribute_catalog as catalog_of
from cadenza.sources.attributes import attribute_types as types_of
from cadenza.sources.features import feature_columns, load_feature_family as load_family
from cadenza.sources.inventory import dataset_inventory as inventory_of
from cadenza.sources.inventory import file_row_counts
from cadenza.sources.inventory import key_coverage as coverage_of
from cadenza.sources.schemas import SONG_METADATA, check_schema
from cadenza.sources.sinks import write_csv, write_parquet

# Feature family used for modelling, and the table that stores it.
MODEL_FAMILY = "moments"
FAMILY_TABLES = {"moments": "track_features"}

# --- reference SQL -----------------------------------------------------------

ATTRIBUTE_CATALOG_SQL = """
WITH parts AS (
  SELECT family, line_no, regexp_extract(line, '^(.*),([^,]*)$', 1) AS raw_name,
         regexp_replace(regexp_extract(line, '^(.*),([^,]*)$', 2), '^\\s+|\\s+$', '', 'g') AS declared_type
  FROM feature_attributes
)
SELECT family, CAST(line_no AS INTEGER) AS position,
       CASE WHEN length(raw_name) >= 2 AND starts_with(raw_name, '"') AND ends_with(raw_name, '"')
            THEN substr(raw_name, 2, length(raw_name) - 2) ELSE raw_name END AS name,
       declared_type,
       CASE WHEN declared_type IN ('NUMERIC', 'real') THEN 'double'
            WHEN declared_type IN ('string', 'STRING') THEN 'string' END AS spark_type
FROM parts
"""

ATTRIBUTE_TYPES_SQL = """
SELECT regexp_replace(regexp_extract(line, '^(.*),([^,]*)$', 2), '^\\s+|\\s+$', '', 'g') AS declared_type,
       count(*) AS lines, count(DISTINCT family) AS families
FROM feature_attributes GROUP BY 1
"""

_FEATURES = [f"moments_sd_{i}" for i in range(1, 6)] + [f"moments_mean_{i}" for i in range(1, 6)]

LOAD_FEATURE_FAMILY_SQL = f"""
SELECT substr(track_ref, 2, 18) AS track_id, {", ".join(_FEATURES)} FROM track_features
"""

DESCRIBE_FEATURES_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS feature, count({c}) AS count, avg({c}) AS mean, stddev_samp({c}) AS stddev, "
    f"min({c}) AS min, max({c}) AS max FROM track_features"
    for c in _FEATURES
)

_COMPLETE = " AND ".join(f"{c} IS NOT NULL" for c in _FEATURES)

FEATURE_CORRELATIONS_SQL = " UNION ALL ".join(
    f"SELECT '{a}' AS feature_a, '{b}' AS feature_b, "
    + ("CASE WHEN stddev_samp({a}) > 0 THEN 1.0 ELSE 'NaN'::DOUBLE END" if a == b else f"corr({a}, {b})").format(a=a)
    + f" AS r FROM track_features WHERE {_COMPLETE}"
    for a in _FEATURES
    for b in _FEATURES
)

CORRELATED_FEATURE_PAIRS_SQL = f"""
WITH c AS ({FEATURE_CORRELATIONS_SQL}),
pos AS (SELECT * FROM (VALUES {", ".join(f"('{c}', {i})" for i, c in enumerate(_FEATURES))}) t(feature, p))
SELECT c.feature_a, c.feature_b, c.r FROM c
JOIN pos pa ON pa.feature = c.feature_a JOIN pos pb ON pb.feature = c.feature_b
WHERE pa.p < pb.p AND NOT isnan(c.r) AND c.r > 0.95
"""

PRUNE_CORRELATED_FEATURES_SQL = f"""
WITH pairs AS ({CORRELATED_FEATURE_PAIRS_SQL}),
pos AS (SELECT * FROM (VALUES {", ".join(f"('{c}', {i + 1})" for i, c in enumerate(_FEATURES))}) t(feature, p))
SELECT CAST(p AS INTEGER) AS position, feature FROM pos WHERE feature NOT IN (SELECT feature_a FROM pairs)
"""

LOAD_SONG_METADATA_SQL = "SELECT * FROM song_meta"

KEY_COVERAGE_SQL = """
WITH keys AS (
  SELECT 'song_meta' AS dataset, 'song' AS kind, song_id AS key FROM song_meta
  UNION ALL SELECT 'listens', 'song', song_id FROM listens
  UNION ALL SELECT 'song_mismatches', 'song', substr(line, 9, 18) FROM song_mismatches WHERE starts_with(line, 'ERROR: ')
  UNION ALL SELECT 'accepted_matches', 'song', substr(line, 11, 18) FROM accepted_matches WHERE starts_with(line, '< ERROR: ')
  UNION ALL SELECT 'track_features', 'track', substr(track_ref, 2, 18) FROM track_features
  UNION ALL SELECT 'track_genres', 'track', track_id FROM track_genres
), catalogue AS (
  SELECT DISTINCT kind, key, true AS found FROM keys WHERE dataset IN ('song_meta', 'track_features')
), songs AS (SELECT count(DISTINCT song_id) AS n FROM song_meta)
SELECT dataset, count(*) AS rows, count(DISTINCT key) AS keys, count(DISTINCT CASE WHEN found THEN key END) AS known,
       count(*) FILTER (found IS NULL) AS unknown_rows, any_value(n) AS unique_songs,
       count(*) / nullif(any_value(n), 0) AS ratio
FROM keys LEFT JOIN catalogue USING (kind, key) CROSS JOIN songs GROUP BY dataset
"""

NAMED_FEATURES_SQL = "SELECT {}, substr(track_ref, 2, 18) AS track_id FROM track_features".format(
    ", ".join(f"moments_mean_{i + 1} AS feature_000{i}" for i in range(5))
)

DATASET_ROWS_SQL = " UNION ALL ".join(f"SELECT '{t}' AS dataset, count(*) AS rows FROM {t}" for t in MUSIC_TABLES)

# Per-file rows of the tables as stored in the folder (one file per table there).
PART_ROW_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS dataset, '{t}.parquet' AS file, count(*) AS rows FROM {t}" for t in MUSIC_TABLES
)

# --- jobs --------------------------------------------------------------------


def attribute_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Column positions, names, declared and Spark types of every feature family.

    Fails on a declared type that has no Spark mapping.
    """
    return catalog_of(load_attribute_lines(spark, data_dir))


def attribute_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct declared attribute types with the lines and families using each."""
    return types_of(load_attribute_lines(spark, data_dir))


def load_feature_family(spark: SparkSession, data_dir: str, family: str = MODEL_FAMILY) -> DataFrame:
    """One feature family with its catalogued schema and a clean ``track_id``.

    Fails if the stored columns disagree with the family's attribute lines.
    """
    catalog = catalog_of(load_attribute_lines(spark, data_dir))
    stored = read_table(spark, data_dir, FAMILY_TABLES.get(family, family))
    return load_family(stored, catalog, family)


def load_song_metadata(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Validate the 20-column metadata schema and land it as a typed table.

    Values are unchanged: text, NaN, nulls and exact repeats all survive.
    """
    stored = read_table(spark, data_dir, "song_meta")
    check_schema(stored, SONG_METADATA, "song_meta", exact_order=True)
    target = output or f"{run_folder(spark, 'song_metadata')}/song_meta"
    return write_parquet(stored, target)


def dataset_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Files, stored bytes and rows of every music table."""
    return inventory_of(spark, {t: table_path(data_dir, t) for t in MUSIC_TABLES})


def part_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per stored data file of every music table."""
    return file_row_counts(spark, {t: table_path(data_dir, t) for t in MUSIC_TABLES})


def key_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and distinct keys of every keyed music table against the catalogue and its number of songs."""
    songs = read_table(spark, data_dir, "song_meta").select("song_id")
    tracks = load_feature_family(spark, data_dir).select("track_id")
    datasets = {
        "song_meta": ("song", songs),
        "listens": ("song", load_listens(spark, data_dir).select("song_id")),
        "song_mismatches": ("song", load_mismatches(spark, data_dir).select("song_id")),
        "accepted_matches": ("song", load_accepted(spark, data_dir).select("song_id")),
        "track_features": ("track", tracks),
        "track_genres": ("track", load_genre_labels(spark, data_dir).select("track_id")),
    }
    coverage = coverage_of(datasets, {"song": songs, "track": tracks})
    # The report has one row per table, so a window over all of it is small.
    unique_songs = F.max(F.when(F.col("dataset") == "song_meta", F.col("keys"))).over(Window.partitionBy(F.lit(0)))
    return coverage.withColumn("unique_songs", unique_songs).withColumn("ratio", F.try_divide("rows", "unique_songs"))


def named_features(
    spark: SparkSession, data_dir: str, prefix: str = "moments_mean", output: str | None = None
) -> DataFrame:
    """Chosen features of a family under short positional names, sorted by track, as a CSV table for other tools.

    Columns: ``feature_0000``, ... in family order, then track_id.  Repeated rows stay.
    """
    chosen = select_features(load_feature_family(spark, data_dir), prefix=prefix)
    renamed = rename_features(chosen.select(*chosen.columns[1:], "track_id"))
    order = [("track_id", True)] + [(name, True) for name in renamed.columns[:-1]]
    return write_csv(sort_rows(renamed, order), output or f"{run_folder(spark, 'named_features')}/features")


def describe_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, sample standard deviation, min and max of each audio feature."""
    family = load_feature_family(spark, data_dir)
    return describe_columns(family, feature_columns(family))


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation of every ordered pair of audio features (rows with nulls left out)."""
    family = load_feature_family(spark, data_dir)
    return correlation_matrix(family, feature_columns(family))


def correlated_feature_pairs(spark: SparkSession, data_dir: str, threshold: float = 0.95) -> DataFrame:
    """Feature pairs, earlier column first, whose signed correlation exceeds ``threshold``."""
    family = load_feature_family(spark, data_dir)
    cols = feature_columns(family)
    return correlated_pairs(correlation_matrix(family, cols), cols, threshold)


def prune_correlated_features(spark: SparkSession, data_dir: str, threshold: float = 0.95) -> DataFrame:
    """Feature columns kept after dropping the earlier column of each correlated pair."""
    family = load_feature_family(spark, data_dir)
    cols = feature_columns(family)
    pairs = correlated_pairs(correlation_matrix(family, cols), cols, threshold)
    catalog = catalog_of(load_attribute_lines(spark, data_dir))
    columns = catalog.where(
        (F.col("family") == MODEL_FAMILY) & F.col("name").isin(cols)
    ).select("position", F.col("name").alias("feature"))
    return prune_correlated(columns, pairs)


def prune_wide_features(
    spark: SparkSession, data_dir: str, threshold: float = 0.95, width: int = 420, output: str | None = None
) -> DataFrame:
    """Whole feature selection for a wide family: drop one position of each highly correlated pair.

    Reads vectors of exactly ``width`` finite values and leaves others out.  A position is
    dropped when its largest correlation with any later one, ``max_r``, exceeds the threshold.
    The reduced vectors (track_id, features) are written to ``output``; returned is
    one row per position, from 1: ``position, max_r, kept``.
    """
    base = run_folder(spark, "prune_wide_features")
    stored = read_table(spark, data_dir, "wide_features").select("track_id", "features")
    vectors = write_parquet(complete_vectors(stored, width), f"{base}/complete")
    largest = vector_correlations(vectors, width).groupBy("a").agg(F.max("r").alias("max_r"))
    positions = spark.range(width).select((F.col("id") + 1).cast("int").alias("position"))
    kept = ~F.coalesce(F.col("max_r") > F.lit(threshold), F.lit(False))
    joined = positions.join(F.broadcast(largest), F.col("position") == F.col("a") + 1, "left")
    report = write_parquet(joined.select("position", "max_r", kept.alias("kept")), f"{base}/report")
    places = F.lit([row.position for row in report.where("kept").orderBy("position").collect()])
    reduced = F.transform(places, lambda place: F.element_at("features", place))
    write_parquet(vectors.select("track_id", reduced.alias("features")), output or f"{base}/reduced")
    return report


def similar_tracks(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The ``n`` tracks that sound most like each track by the distance of their scaled features.

    Rows with a missing or infinite feature are left out, and exact repeats count once.
    """
    family = load_feature_family(spark, data_dir)
    names = feature_columns(family)
    vectors = family.select("track_id", F.array(*[F.col(name).cast("double") for name in names]).alias("features"))
    return similar_of(complete_vectors(vectors, len(names)).distinct(), n)
