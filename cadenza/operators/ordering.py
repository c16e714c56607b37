"""Exact positions along an order, computed without funnelling a group into one task.

Two building blocks serve the splits, the id dictionaries and the rank
statistics:

``random_positions``
    The 1-based position of each row within its group when the group is
    ordered by a keyed random draw, plus the group size.  A plain window
    partitioned by the group would sort a whole group in one task, and one
    class or one account may hold a large share of all rows.  Instead, groups
    larger than ``rows_per_bucket`` are cut into draw ranges (buckets) of
    about that size; each bucket is numbered by its own window and shifted by
    the number of rows in the group's earlier buckets.  Because buckets are
    ranges of the draw, the result equals one sort of the whole group.

``global_positions`` / ``running_totals``
    Dense 0-based positions, or exclusive running sums, along a total order
    over the whole table.  The table is range-partitioned by the order (a
    distributed sort), materialised so its layout is fixed, and each row's
    result is its partition's offset (from per-partition totals, one row per
    partition) plus its place within the partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cadenza.operators.joins import bounded, bounded_count
from cadenza.session import cut_lineage

# Target rows per sorted bucket of a large group.
DEFAULT_ROWS_PER_BUCKET = 1_000_000


def random_positions(
    df: DataFrame,
    group: Sequence[str],
    draw: str,
    tiebreak: Sequence[str],
    rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET,
    position: str = "_pos",
    size: str = "_group_rows",
) -> DataFrame:
    """Add ``position`` (1-based, ordered by ``draw`` then ``tiebreak``) and ``size``.

    ``draw`` must be a column of uniform values in [0, 1).  The input is
    scanned three times (group sizes, bucket sizes of large groups, numbering);
    cut its lineage first if it is expensive to recompute.
    """
    group = list(group)
    sizes = df.groupBy(*group).agg(F.count(F.lit(1)).alias("_hot_rows"))
    hot = sizes.where(F.col("_hot_rows") > rows_per_bucket).withColumn(
        "_buckets", F.ceil(F.col("_hot_rows") / F.lit(rows_per_bucket)).cast("int")
    )
    # Large groups number at most (rows / rows_per_bucket), so this side is small.
    hot, hot_groups = bounded_count(hot)
    if hot_groups == 0:
        # Every group fits one task: one window per group gives the same positions.
        whole = Window.partitionBy(*group)
        order = [F.col(draw), *[F.col(c) for c in tiebreak]]
        return df.withColumn(position, F.row_number().over(whole.orderBy(*order)).cast("long")).withColumn(
            size, F.count(F.lit(1)).over(whole).cast("long")
        )
    tagged = df.join(hot, group, "left")
    bucket = F.when(F.col("_buckets").isNull(), F.lit(0)).otherwise(
        F.least(F.floor(F.col(draw) * F.col("_buckets")), F.col("_buckets") - 1)
    )
    tagged = tagged.withColumn("_bucket", bucket.cast("int"))

    bucket_sizes = (
        tagged.where(F.col("_buckets").isNotNull())
        .groupBy(*group, "_bucket")
        .agg(F.count(F.lit(1)).alias("_bucket_rows"))
    )
    before = Window.partitionBy(*group).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = bucket_sizes.select(
        *group, "_bucket", F.coalesce(F.sum("_bucket_rows").over(before), F.lit(0)).alias("_offset")
    )

    in_bucket = Window.partitionBy(*group, "_bucket")
    numbered = tagged.withColumn(
        "_rn", F.row_number().over(in_bucket.orderBy(F.col(draw), *[F.col(c) for c in tiebreak]))
    ).withColumn("_bucket_count", F.count(F.lit(1)).over(in_bucket))
    out = numbered.join(bounded(offsets), [*group, "_bucket"], "left")
    return (
        out.withColumn(position, (F.coalesce(F.col("_offset"), F.lit(0)) + F.col("_rn")).cast("long"))
        .withColumn(size, F.coalesce(F.col("_hot_rows"), F.col("_bucket_count")).cast("long"))
        .drop("_hot_rows", "_buckets", "_bucket", "_rn", "_bucket_count", "_offset")
    )


def _sorted_with_partition_index(df: DataFrame, order: Sequence[Column]) -> DataFrame:
    ordered = df.orderBy(*order).select(
        "*",
        F.spark_partition_id().alias("_part"),
        F.monotonically_increasing_id().alias("_mid"),
    )
    # Fix the layout: positions below are read from it by two separate jobs.
    return cut_lineage(ordered).withColumn(
        "_in_part", F.col("_mid") - F.shiftleft(F.col("_part").cast("long"), 33)
    )


def global_positions(df: DataFrame, order: Sequence[Column], name: str = "position") -> DataFrame:
    """Add ``name``: the 0-based position of each row along ``order`` over the whole table.

    ``order`` must break every tie for the positions to be repeatable.
    """
    laid_out = _sorted_with_partition_index(df, order)
    per_part = laid_out.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    starts = per_part.select(
        "_part",
        F.coalesce(
            F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("_start"),
    )
    # One row per partition of the sort.
    out = laid_out.join(F.broadcast(starts), "_part", "inner")
    return out.withColumn(name, (F.col("_start") + F.col("_in_part")).cast("long")).drop(
        "_part", "_mid", "_in_part", "_start"
    )


def running_totals(
    df: DataFrame, order: Sequence[Column], values: Sequence[str], prefix: str = "before_"
) -> DataFrame:
    """Add ``before_<v>``: the sum of ``v`` over all rows earlier along ``order``.

    ``order`` must break every tie.  The within-partition sums use a window per
    sort partition, whose sizes the range partitioner keeps balanced.
    """
    laid_out = _sorted_with_partition_index(df, order)
    per_part = laid_out.groupBy("_part").agg(*[F.sum(v).alias(f"_t_{v}") for v in values])
    earlier_parts = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = per_part.select(
        "_part", *[F.coalesce(F.sum(f"_t_{v}").over(earlier_parts), F.lit(0)).alias(f"_s_{v}") for v in values]
    )
    earlier_rows = Window.partitionBy("_part").orderBy("_in_part").rowsBetween(Window.unboundedPreceding, -1)
    within = laid_out.select(
        "*", *[F.coalesce(F.sum(v).over(earlier_rows), F.lit(0)).alias(f"_w_{v}") for v in values]
    )
    out = within.join(F.broadcast(starts), "_part", "inner")
    for v in values:
        out = out.withColumn(f"{prefix}{v}", F.col(f"_s_{v}") + F.col(f"_w_{v}"))
    drop = ["_part", "_mid", "_in_part"] + [f"_s_{v}" for v in values] + [f"_w_{v}" for v in values]
    return out.drop(*drop)
