"""Join helpers that broadcast only sides of a checked size.

A broadcast copies a table to every executor, so it is only safe for a side
whose size is known to be small.  ``bounded`` counts at most ``max_rows + 1``
rows of the candidate side (the count stops early) and hints a broadcast only
when the side is within the bound; a larger side is joined by a shuffle, where
adaptive execution still splits skewed partitions and may switch strategy at
run time from measured sizes.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadenza.session import cut_lineage

# Largest side, in rows, that is broadcast after the size check.
DEFAULT_BROADCAST_ROWS = 2_000_000


def bounded_count(small: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> tuple[DataFrame, int]:
    """``small`` (broadcast-hinted when within ``max_rows``) and its row count, capped at ``max_rows + 1``.

    The candidate side is materialised in the checkpoint folder first, so the
    size check and the join read it once instead of computing it twice.
    """
    landed = cut_lineage(small)
    rows = landed.limit(max_rows + 1).count()
    return (F.broadcast(landed) if rows <= max_rows else landed), rows


def bounded(small: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """``small`` with a broadcast hint if it has at most ``max_rows`` rows."""
    return bounded_count(small, max_rows)[0]


def exclude_keys(
    df: DataFrame,
    keys: DataFrame,
    on: str | Sequence[str],
    max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
) -> DataFrame:
    """Rows of ``df`` whose key occurs nowhere in ``keys`` (exact match).

    The key set is de-duplicated first, so its size is the number of distinct
    keys, and broadcast when that is within the bound.
    """
    cols = [on] if isinstance(on, str) else list(on)
    distinct_keys = keys.select(*cols).distinct()
    return df.join(bounded(distinct_keys, max_broadcast_rows), cols, "left_anti").select(*df.columns)


def keep_keys(
    df: DataFrame,
    keys: DataFrame,
    on: str | Sequence[str],
    max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
) -> DataFrame:
    """Rows of ``df`` whose key occurs in ``keys`` (a semi-join)."""
    cols = [on] if isinstance(on, str) else list(on)
    distinct_keys = keys.select(*cols).distinct()
    return df.join(bounded(distinct_keys, max_broadcast_rows), cols, "left_semi").select(*df.columns)
