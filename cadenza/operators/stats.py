"""Column statistics: summaries, quantiles, histograms and correlations.

Each statistic is one aggregation pass over the data, evaluated by Spark's
native aggregate functions with map-side partial results.  What reaches the
driver is bounded by the number of columns or bins, never by the rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_NAN = float("nan")


def describe_columns(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """One row per column: ``feature, count, mean, stddev, min, max`` over non-null values.

    ``stddev`` is the sample standard deviation (null below two values).
    Computed in a single aggregation and unpivoted with ``inline``.
    """
    aggs = []
    for i, c in enumerate(cols):
        x = F.col(c).cast("double")
        aggs += [
            F.count(x).alias(f"n{i}"),
            F.avg(x).alias(f"m{i}"),
            F.stddev_samp(x).alias(f"s{i}"),
            F.min(x).alias(f"lo{i}"),
            F.max(x).alias(f"hi{i}"),
        ]
    wide = df.agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(c).alias("feature"),
                F.col(f"n{i}").cast("long").alias("count"),
                F.col(f"m{i}").alias("mean"),
                F.col(f"s{i}").alias("stddev"),
                F.col(f"lo{i}").alias("min"),
                F.col(f"hi{i}").alias("max"),
            )
            for i, c in enumerate(cols)
        ]
    )
    return wide.select(F.inline(rows))


def quantiles(
    df: DataFrame, col: str, probs: Sequence[float] = (0.0, 0.25, 0.5, 0.75, 1.0), rel_error: float = 0.01
) -> DataFrame:
    """``p, value`` rows: approximate quantiles with rank error at most ``rel_error * n``.

    The 0 and 1 quantiles are the exact minimum and maximum.  With
    ``rel_error = 0`` every quantile is exact (``percentile_disc``), which
    sorts each value once and should be kept for modest inputs.
    """
    x = F.col(col)
    inner = [p for p in probs if 0.0 < p < 1.0]
    if rel_error > 0:
        accuracy = max(1, int(round(1.0 / rel_error)))
        approx = F.percentile_approx(x, inner, accuracy) if inner else F.array()
    else:
        exact = [F.expr(f"percentile_disc({p}) WITHIN GROUP (ORDER BY `{col}`)") for p in inner]
        approx = F.array(*exact) if inner else F.array()
    stats = df.agg(F.min(x).alias("lo"), F.max(x).alias("hi"), approx.alias("mid"))
    values = []
    k = 0
    for p in probs:
        if p <= 0.0:
            values.append(F.struct(F.lit(float(p)).alias("p"), F.col("lo").alias("value")))
        elif p >= 1.0:
            values.append(F.struct(F.lit(float(p)).alias("p"), F.col("hi").alias("value")))
        else:
            values.append(
                F.struct(F.lit(float(p)).alias("p"), F.col("mid")[k].cast(df.schema[col].dataType).alias("value"))
            )
            k += 1
    return stats.select(F.inline(F.array(*values)))


def histogram(df: DataFrame, col: str, bins: int = 10) -> DataFrame:
    """Equal-width bins over [min, max]: ``bin, lower, upper, count``.

    Bins are half-open except the last, which includes the maximum; empty bins
    are listed with count 0.  A constant column gives one bin ``0`` with
    ``lower = upper = value``.  Only the minimum and maximum (two numbers) are
    brought to the driver.
    """
    x = F.col(col).cast("double")
    bounds = df.agg(F.min(x).alias("lo"), F.max(x).alias("hi")).first()
    lo, hi = bounds["lo"], bounds["hi"]
    spark = df.sparkSession
    if lo is None:
        return spark.createDataFrame([], "bin int, lower double, upper double, count bigint")
    if lo == hi:
        counted = df.where(x.isNotNull()).agg(F.count(F.lit(1)).alias("count"))
        return counted.select(
            F.lit(0).alias("bin"), F.lit(float(lo)).alias("lower"), F.lit(float(hi)).alias("upper"), "count"
        )
    width = (hi - lo) / bins
    bucket = F.least(F.floor((x - F.lit(lo)) / F.lit(width)), F.lit(bins - 1)).cast("int")
    counts = df.where(x.isNotNull()).groupBy(bucket.alias("bin")).agg(F.count(F.lit(1)).alias("count"))
    grid = spark.range(bins).select(F.col("id").cast("int").alias("bin"))
    return (
        grid.join(F.broadcast(counts), "bin", "left")
        .select(
            "bin",
            (F.lit(lo) + F.col("bin") * F.lit(width)).alias("lower"),
            (F.lit(lo) + (F.col("bin") + 1) * F.lit(width)).alias("upper"),
            F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count"),
        )
    )


def correlation_matrix(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Pearson correlation of every ordered column pair: ``feature_a, feature_b, r``.

    Rows with a null in any of ``cols`` are left out.  Uses Spark's
    numerically stable co-moment aggregates in one pass; ``r`` is NaN when
    either column is constant and 1 on the diagonal otherwise.
    """
    complete = df.dropna(how="any", subset=list(cols))
    n = len(cols)
    aggs = [F.stddev_samp(F.col(c)).alias(f"sd{i}") for i, c in enumerate(cols)]
    for i in range(n):
        for j in range(i + 1, n):
            aggs.append(F.covar_samp(F.col(cols[i]), F.col(cols[j])).alias(f"cv{i}_{j}"))
    wide = complete.agg(*aggs)

    def r(i: int, j: int) -> str:
        degenerate = f"sd{i} IS NULL OR sd{j} IS NULL OR sd{i} = 0 OR sd{j} = 0"
        a, b = min(i, j), max(i, j)
        value = "1.0D" if i == j else f"cv{a}_{b} / (sd{i} * sd{j})"
        return f"CASE WHEN {degenerate} THEN double('NaN') ELSE {value} END"

    def quoted(name: str) -> str:
        return "'" + name.replace("\\", "\\\\").replace("'", "\\'") + "'"

    # The 100-odd output rows are one SQL expression, built in a single call.
    pairs = ", ".join(
        f"named_struct('feature_a', {quoted(cols[i])}, 'feature_b', {quoted(cols[j])}, 'r', {r(i, j)})"
        for i in range(n)
        for j in range(n)
    )
    return wide.selectExpr(f"inline(array({pairs}))")


def correlated_pairs(
    correlations: DataFrame, order: Sequence[str], threshold: float = 0.95, absolute: bool = False
) -> DataFrame:
    """Pairs with ``feature_a`` before ``feature_b`` in ``order`` and ``r > threshold``.

    The test is signed unless ``absolute``; NaN never qualifies.
    """
    position = F.create_map(*[x for i, c in enumerate(order) for x in (F.lit(c), F.lit(i))])
    strength = F.abs(F.col("r")) if absolute else F.col("r")
    return correlations.where(
        (position[F.col("feature_a")] < position[F.col("feature_b")])
        & ~F.isnan(F.col("r"))
        & (strength > F.lit(threshold))
    ).select("feature_a", "feature_b", "r")


def prune_correlated(columns: DataFrame, pairs: DataFrame) -> DataFrame:
    """Columns (``position, feature``) left after dropping the earlier column of each pair."""
    dropped = pairs.select(F.col("feature_a").alias("feature")).distinct()
    return columns.join(F.broadcast(dropped), "feature", "left_anti").select("position", "feature")
