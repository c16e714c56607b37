"""Repeatable random draws as native column expressions.

A *keyed draw* is a uniform number in [0, 1) computed from a seed, a purpose
string and a row key: the first 13 hex digits of the MD5 of
``"<seed>|<purpose>|<key>"`` read as an integer and divided by 2**52.  It
depends only on the row's values, so a split or a sample is the same however
the data is partitioned, retried or recomputed, and SQL engines with ``md5``
can reproduce it exactly.  Each operator passes its own purpose string so that
draws of different operators on the same row are independent.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_TWO_52 = float(2**52)
_NULL_MARK = "\u0000"
_FIELD_SEP = "\u001f"


def row_key(*cols: str | Column) -> Column:
    """A string that identifies a row by the given columns, nulls included."""
    parts = [
        F.coalesce((F.col(c) if isinstance(c, str) else c).cast("string"), F.lit(_NULL_MARK))
        for c in cols
    ]
    return F.concat_ws(_FIELD_SEP, *parts)


def keyed_draw(key: Column, seed: int, purpose: str) -> Column:
    """Uniform draw in [0, 1) fixed by (seed, purpose, key)."""
    digest = F.md5(F.concat(F.lit(f"{int(seed)}|{purpose}|"), key))
    return F.conv(F.substring(digest, 1, 13), 16, 10).cast("long") / F.lit(_TWO_52)


# Copies of one row generated by a single task; beyond this, copies are
# produced in chunks that are spread over tasks.
COPIES_PER_TASK = 100_000


def expand_copies(df: DataFrame, copies: str, name: str = "copy_no", chunk: int = COPIES_PER_TASK) -> DataFrame:
    """Repeat each row ``copies`` times, numbering its copies 1..copies in ``name``.

    Rows with at most ``chunk`` copies are expanded in place.  A row with
    more copies is first cut into chunk ranges, the ranges are spread over
    tasks by a shuffle, and each task expands only its ranges, so a single row
    asking for a very large number of copies never lands in one task.
    """
    n = F.col(copies).cast("long")
    few = df.where(n <= chunk).withColumn(name, F.explode(F.sequence(F.lit(1).cast("long"), n)))
    many = df.where(n > chunk).withColumn(
        "_chunk", F.explode(F.sequence(F.lit(0).cast("long"), F.ceil(n / F.lit(chunk)).cast("long") - 1))
    )
    many = many.repartition("_chunk", *[c for c in df.columns if c != copies]).withColumn(
        name,
        F.explode(
            F.sequence(F.col("_chunk") * chunk + 1, F.least((F.col("_chunk") + 1) * chunk, n))
        ),
    ).drop("_chunk")
    out = few.unionByName(many)
    return out.withColumn(name, F.col(name).cast("int"))


def number_copies(df: DataFrame, cols: Sequence[str], name: str = "copy_no") -> DataFrame:
    """Number exact repeats of a row 1, 2, ... so each copy has its own key.

    Rows equal in ``cols`` are indistinguishable, so which copy gets which
    number does not matter; the multiset of (row, number) pairs is fixed by the
    data alone.  Implemented as a grouped count (with map-side combining) and
    ``expand_copies``, so no group of copies is sorted or expanded in one task.
    """
    counted = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_copies"))
    return expand_copies(counted, "_copies", name).drop("_copies")


def _cdf_until(pmf_terms: list[float], tail: float = 1e-15) -> list[float]:
    out, acc = [], 0.0
    for p in pmf_terms:
        acc += p
        out.append(min(acc, 1.0))
        if 1.0 - acc < tail:
            break
    return out


def binomial_cdf(trials: int, p: float) -> list[float]:
    """Cumulative probabilities P(X <= c), c = 0..trials, of Binomial(trials, p)."""
    pmf = [math.comb(trials, c) * p**c * (1.0 - p) ** (trials - c) for c in range(trials + 1)]
    cdf, acc = [], 0.0
    for term in pmf:
        acc += term
        cdf.append(min(acc, 1.0))
    cdf[-1] = 1.0
    return cdf


def poisson_cdf(rate: float) -> list[float]:
    """Cumulative probabilities P(X <= c) of Poisson(rate) until the tail is negligible."""
    limit = int(rate + 12.0 * math.sqrt(rate) + 30)
    log_terms = [c * math.log(rate) - rate - math.lgamma(c + 1) for c in range(limit + 1)]
    return _cdf_until([math.exp(t) for t in log_terms])


# Largest Poisson rate sampled from one cumulative table; larger rates are
# drawn as a sum of independent pieces of at most this rate.
POISSON_PIECE_RATE = 400.0


def poisson_copies(key: Column, rate: float, seed: int, purpose: str) -> Column:
    """A Poisson(rate) draw per row, fixed by (seed, purpose, key).

    Small rates invert one cumulative table.  A larger rate is split into k
    pieces of rate/k, each drawn from its own keyed draw, and summed: the sum
    of independent Poisson variables is Poisson with the summed rate, so the
    result is exact while every table stays short.
    """
    pieces = max(1, math.ceil(rate / POISSON_PIECE_RATE))
    cdf = F.array(*[F.lit(v) for v in poisson_cdf(rate / pieces)])
    if pieces == 1:
        return copies_from_cdf(keyed_draw(key, seed, purpose), cdf)

    def piece(acc: Column, p: Column) -> Column:
        draw = keyed_draw(F.concat(key, F.lit("#"), p.cast("string")), seed, purpose)
        return acc + copies_from_cdf(draw, cdf).cast("long")

    return F.aggregate(F.sequence(F.lit(0), F.lit(pieces - 1)), F.lit(0).cast("long"), piece)


def copies_from_cdf(draw: Column, cdf: Column) -> Column:
    """Inverse-CDF sample: the smallest c with draw < cdf[c] (0-based).

    ``cdf`` is an array column of cumulative probabilities; the result is the
    number of entries not exceeding the draw.
    """
    return F.size(F.filter(cdf, lambda x: x <= draw))


def sql_row_key(*exprs: str) -> str:
    """The ``row_key`` of SQL expressions, written in SQL (for reference queries)."""
    parts = ", ".join(f"coalesce(CAST({e} AS VARCHAR), chr(0))" for e in exprs)
    return f"concat_ws(chr(31), {parts})"


def sql_keyed_draw(key_sql: str, seed: int, purpose: str) -> str:
    """The ``keyed_draw`` of a SQL key expression, written in SQL (DuckDB dialect)."""
    digest = f"md5('{int(seed)}|{purpose}|' || {key_sql})"
    return f"(('0x' || substr({digest}, 1, 13))::BIGINT / {_TWO_52!r})"
