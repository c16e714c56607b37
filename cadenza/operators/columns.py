"""Column selection, positional renaming, row appends and ordered output.

Raw feature families arrive with generic or very long column names; these
helpers choose and name columns in one projection each, which Catalyst prunes
down to the Parquet scan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def select_features(
    df: DataFrame,
    prefix: str | None = None,
    keep: Sequence[str] | None = None,
    drop: Sequence[str] = (),
    always: Sequence[str] = ("track_id",),
) -> DataFrame:
    """Columns chosen by name prefix or explicit list, minus ``drop``, in table order.

    Columns in ``always`` (the row id) are kept first whenever present.
    """
    dropped = set(drop)
    chosen = []
    for c in df.columns:
        if c in always or c in dropped:
            continue
        if keep is not None and c not in keep:
            continue
        if prefix is not None and not c.startswith(prefix):
            continue
        chosen.append(c)
    ids = [c for c in always if c in df.columns]
    return df.select(*ids, *chosen)


def rename_features(df: DataFrame, id_name: str = "track_id", width: int = 4) -> DataFrame:
    """Rename columns by position to ``feature_0000``, ``feature_0001``, ... and the last to ``id_name``."""
    names = [f"feature_{i:0{width}d}" for i in range(len(df.columns) - 1)] + [id_name]
    return df.toDF(*names)


def append_rows(*frames: DataFrame) -> DataFrame:
    """UNION ALL of frames with the same columns, aligned by name; duplicates stay."""
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame)
    return out


def sort_rows(df: DataFrame, keys: Sequence[tuple[str, bool]]) -> DataFrame:
    """Global sort on several ``(column, ascending)`` keys; nulls first when ascending, last otherwise.

    A range-partitioned sort: use it for final output only, since a sort before
    caching or fitting adds a shuffle that the next step discards.
    """
    order = [F.col(c).asc_nulls_first() if asc else F.col(c).desc_nulls_last() for c, asc in keys]
    return df.orderBy(*order)
