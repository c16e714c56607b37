"""Audio-feature families read with the schema their attribute lines declare.

A family is a table of N feature columns followed by a single-quoted track id.
The catalogue fixes names, order and types; a table whose columns disagree with
it by position is rejected.  The track id exposed for joining is the 18
characters inside the quotes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cadenza.sources.attributes import family_schema

ID_LENGTH = 18


def check_family_columns(df: DataFrame, schema: StructType, family: str) -> None:
    """Fail unless ``df``'s columns match the catalogue by position, name and type."""
    got = [(f.name, f.dataType.simpleString()) for f in df.schema.fields]
    want = [(f.name, f.dataType.simpleString()) for f in schema.fields]
    if got != want:
        raise ValueError(
            f"feature family {family!r}: columns {got} disagree with its attribute lines {want}"
        )


def unquote_track_ref(col) -> "F.Column":
    """The 18-character track id inside the single quotes of a track reference."""
    return F.substring(col, 2, ID_LENGTH)


def load_feature_family(features: DataFrame, catalog: DataFrame, family: str) -> DataFrame:
    """Validated feature rows with ``track_id`` first and feature columns after it.

    Every input row is kept, exact repeats included, with values unchanged.
    """
    schema = family_schema(catalog, family)
    check_family_columns(features, schema, family)
    names = [f.name for f in schema.fields]
    ref, feature_names = names[-1], names[:-1]
    return features.select(unquote_track_ref(F.col(ref)).alias("track_id"), *feature_names)


def read_feature_csv(spark: SparkSession, path: str, catalog: DataFrame, family: str) -> DataFrame:
    """Read a raw family (headerless CSV parts, any compression) with its catalogued schema."""
    schema = family_schema(catalog, family)
    raw = spark.read.csv(path, schema=schema, header=False, mode="FAILFAST")
    return load_feature_family(raw, catalog, family)


def feature_columns(family_df: DataFrame) -> list[str]:
    """Names of the feature columns of a loaded family, in catalogue order."""
    return [c for c in family_df.columns if c != "track_id"]
