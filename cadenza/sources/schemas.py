"""Fixed schemas of the music tables and a check that a table matches one."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


# One play-count triplet per row.
LISTENS = _schema(("user_id", StringType()), ("song_id", StringType()), ("plays", IntegerType()))

# Track-to-genre labels.
GENRE_LABELS = _schema(("track_id", StringType()), ("genre", StringType()))

# Raw log tables: one text line per row with its position in the file.
LOG_LINES = _schema(("line_no", LongType()), ("line", StringType()))

# Parsed mismatch or acceptance entries.
PAIRINGS = _schema(
    ("line_no", LongType()),
    ("song_id", StringType()),
    ("track_id", StringType()),
    ("song_artist", StringType()),
    ("song_title", StringType()),
    ("track_artist", StringType()),
    ("track_title", StringType()),
)

# Song metadata: all 20 columns in file order, the last one included.
SONG_METADATA = _schema(
    ("analyzer_version", IntegerType()),
    ("artist_7digitalid", StringType()),
    ("artist_familiarity", DoubleType()),
    ("artist_hotttnesss", DoubleType()),
    ("artist_id", StringType()),
    ("artist_latitude", DoubleType()),
    ("artist_location", StringType()),
    ("artist_longitude", DoubleType()),
    ("artist_mbid", StringType()),
    ("artist_name", StringType()),
    ("artist_playmeid", StringType()),
    ("genre", StringType()),
    ("idx_artist_terms", StringType()),
    ("idx_similar_artists", StringType()),
    ("release", StringType()),
    ("release_7digitalid", StringType()),
    ("song_hotttnesss", DoubleType()),
    ("song_id", StringType()),
    ("title", StringType()),
    ("track_7digitalid", StringType()),
)

# Attribute lines of the feature families.
ATTRIBUTE_LINES = _schema(("family", StringType()), ("line_no", IntegerType()), ("line", StringType()))

# Literal genre-to-code table.
GENRE_CODES = _schema(("genre", StringType()), ("code", IntegerType()))


def check_schema(df: DataFrame, expected: StructType, what: str, exact_order: bool = True) -> None:
    """Fail unless ``df`` has exactly the expected columns and types.

    Nullability is ignored.  With ``exact_order`` the columns must also be in
    the expected order.
    """
    got = [(f.name, f.dataType.simpleString()) for f in df.schema.fields]
    want = [(f.name, f.dataType.simpleString()) for f in expected.fields]
    if exact_order:
        ok = got == want
    else:
        ok = sorted(got) == sorted(want)
    if not ok:
        raise ValueError(f"{what}: expected columns {want}, found {got}")
