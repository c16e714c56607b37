"""Activity limits that shape the recommender's training data, and id dictionaries.

Counts are grouped aggregations (combined map-side); rows are then kept with
semi-joins against the qualifying keys, never with a window over a user or a
song, which would put a very active account in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadenza.operators.joins import keep_keys
from cadenza.operators.ordering import global_positions


def keep_frequent(df: DataFrame, key: str, more_than: int) -> DataFrame:
    """Rows whose ``key`` has strictly more than ``more_than`` rows (repeats counted)."""
    frequent = df.groupBy(key).agg(F.count(F.lit(1)).alias("_rows")).where(F.col("_rows") > more_than)
    return keep_keys(df, frequent.select(key), key)


def limit_listens(df: DataFrame, users_more_than: int = 20, songs_more_than: int = 5) -> DataFrame:
    """One pass: keep users with more than the user limit, then songs above the song limit.

    A user may fall back under the limit after songs are removed; ``activity_core``
    in ``cadenza.operators.core`` goes on until none does.
    """
    return keep_frequent(keep_frequent(df, "user_id", users_more_than), "song_id", songs_more_than)


def index_ids(df: DataFrame, column: str, kind: str) -> DataFrame:
    """Dense codes 0, 1, ... for the distinct values of ``column``, most rows first.

    Ties are broken by the id as a string, so '10' precedes '9'.  Returns
    ``kind, id, rows, code``.  Positions come from a distributed sort, so no
    single task or the driver holds the dictionary.
    """
    counts = df.groupBy(F.col(column).alias("id")).agg(F.count(F.lit(1)).alias("rows"))
    coded = global_positions(counts, [F.col("rows").desc(), F.col("id").asc()], "code")
    return coded.select(F.lit(kind).alias("kind"), "id", "rows", F.col("code").cast("int").alias("code"))
