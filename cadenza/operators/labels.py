"""Genre labels: distributions, literal class codes and labelled feature vectors.

Genre names are compared exactly everywhere: case and white space matter, so
a class spelled with a trailing space is a different class from the same word
without it, and nothing is trimmed implicitly.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadenza.operators.joins import bounded

# The genre treated as the positive class of the binary task.
POSITIVE_GENRE = "Rap"


def class_distribution(df: DataFrame, label: str, name: str = "rows") -> DataFrame:
    """Rows per class value as written, largest first (ties by the value)."""
    return (
        df.groupBy(label)
        .agg(F.count(F.lit(1)).alias(name))
        .orderBy(F.col(name).desc(), F.col(label).asc())
    )


def genre_distribution(labels: DataFrame) -> DataFrame:
    """Label rows per genre as written (``genre, tracks``), largest first."""
    return class_distribution(labels, "genre", "tracks")


def encode_labels(labels: DataFrame, codes: DataFrame) -> DataFrame:
    """``track_id, genre, code`` for labels whose genre is in the code table exactly.

    The code table is a literal lookup; it is broadcast after a size check.
    Repeated label rows stay repeated and unmapped genres drop out.
    """
    lookup = bounded(codes.select("genre", "code"), 100_000)
    return labels.join(lookup, "genre", "inner").select("track_id", "genre", "code")


def binarize(genre, positive: str = POSITIVE_GENRE):
    """1 for the positive genre (exact match), 0 for every other value, null included."""
    return F.when(genre == F.lit(positive), F.lit(1)).otherwise(F.lit(0)).cast("int")


def complete_rows(features: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Feature rows with no null feature."""
    return features.dropna(how="any", subset=list(cols))


def quarantined_tracks(features: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Distinct track ids of feature rows left out for a null feature."""
    has_null = F.lit(False)
    for c in cols:
        has_null = has_null | F.col(c).isNull()
    return features.where(has_null).select("track_id").distinct()


def labelled_vectors(
    features: DataFrame, labels: DataFrame, cols: Sequence[str], positive: str = POSITIVE_GENRE
) -> DataFrame:
    """``track_id, genre, features, label`` for every labelled track with complete features.

    Exact repeated rows of either side count once.  A track with two genres
    gives two rows; unlabelled tracks and labels without features drop out.
    ``features`` lists the values in the order of ``cols``.
    """
    # Each task drops the repeats it has before anything is exchanged, so a row repeated
    # very often never gathers in one task.
    complete = complete_rows(features.select("track_id", *cols), cols)
    vectors = complete.distinct().select(
        "track_id", F.array(*[F.col(c).cast("double") for c in cols]).alias("features")
    )
    genres = labels.select("track_id", "genre").distinct()
    return vectors.join(genres, "track_id", "inner").select(
        "track_id", "genre", "features", binarize(F.col("genre"), positive).alias("label")
    )


def weight_classes(df: DataFrame, weights: Mapping[int, float] | None = None, default: float = 1.0) -> DataFrame:
    """Add ``weight`` by class: by default 1 for label 0 and 10 for label 1.

    Labels missing from ``weights`` get ``default``.
    """
    table = {0: 1.0, 1: 10.0} if weights is None else dict(weights)
    weight = F.lit(float(default))
    for label, value in sorted(table.items(), reverse=True):
        weight = F.when(F.col("label") == F.lit(label), F.lit(float(value))).otherwise(weight)
    return df.withColumn("weight", weight.cast("double"))


def weights_by_class(df: DataFrame) -> DataFrame:
    """Per label, the ascending list of distinct weights found in that class."""
    return df.groupBy("label").agg(F.array_sort(F.collect_set(F.col("weight"))).alias("weights"))
