"""Correlations of wide feature vectors as a distributed matrix product.

One aggregate for each pair of columns does not work for hundreds of columns.
Instead every task multiplies the centred vectors of its rows with themselves, and the
partial products are added up position by position across the cluster.  Only one number
per column ever reaches the driver.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadenza.session import run_folder
from cadenza.sources.sinks import write_parquet

# Values multiplied at once, about.
BLOCK_VALUES = 4_000_000


def complete_vectors(df: DataFrame, width: int, features: str = "features") -> DataFrame:
    """Rows whose list holds exactly ``width`` values, all present and finite."""
    finite = F.forall(features, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    return df.where((F.size(features) == width) & finite)


def matrices(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[np.ndarray]:
    """The vectors of a task as matrices of bounded size, one row each."""
    rows = max(1, BLOCK_VALUES // width)
    for batch in batches:
        for start in range(0, len(batch), rows):
            values = batch.column(0).slice(start, rows).flatten()
            yield values.to_numpy(zero_copy_only=False).astype(np.float64, copy=False).reshape(-1, width)


def position_summary(vectors: DataFrame, width: int) -> DataFrame:
    """``position`` (from 0), ``mean``, and ``varies``: whether its values differ at all."""

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in matrices(batches, width):
            columns = [range(width), [len(block)] * width, block.mean(axis=0), block.min(axis=0), block.max(axis=0)]
            kinds = [pa.int32(), pa.int64(), pa.float64(), pa.float64(), pa.float64()]
            arrays = [pa.array(c, kind) for c, kind in zip(columns, kinds, strict=True)]
            yield pa.RecordBatch.from_arrays(arrays, ["position", "n", "mean", "low", "high"])

    parts = vectors.mapInArrow(summarise, "position int, n long, mean double, low double, high double")
    return parts.groupBy("position").agg(
        (F.sum(F.col("mean") * F.col("n")) / F.sum("n")).alias("mean"), (F.max("high") > F.min("low")).alias("varies")
    )


def vector_correlations(df: DataFrame, width: int, features: str = "features") -> DataFrame:
    """Pearson correlation of every two positions: ``a, b, r`` with ``a < b``, from 0.

    ``df`` holds complete vectors (see ``complete_vectors``); repeated rows count each
    time.  A position whose value never varies has no row.
    """
    vectors = df.select(F.col(features).cast("array<double>").alias("features"))
    summary = {row.position: row for row in position_summary(vectors, width).where("varies").collect()}
    used = np.array(sorted(summary), np.int64)
    if len(used) < 2:
        return df.sparkSession.createDataFrame([], "a int, b int, r double")
    means = np.array([summary[i].mean for i in used.tolist()])

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(used), len(used)))
        for block in matrices(batches, width):
            centred = block[:, used] - means
            total += centred.T @ centred
        if total.any():
            products = pa.ListArray.from_arrays(pa.array(range(0, total.size + 1, len(used)), pa.int32()), total.ravel())
            yield pa.RecordBatch.from_arrays([pa.array(used, pa.int32()), products], ["position", "products"])

    def add(parts: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"position": parts["position"][:1], "products": [np.sum(parts["products"].to_list(), axis=0)]})

    kind = "position int, products array<double>"
    summed = vectors.mapInArrow(multiply, kind).groupBy("position").applyInPandas(add, kind)
    matrix = write_parquet(summed, f"{run_folder(df.sparkSession, 'vector_correlations')}/products")
    place = {position: i for i, position in enumerate(used.tolist())}
    own = F.element_at(F.col("products"), F.array_position(F.lit(used.tolist()), F.col("position")).cast("int"))
    spread = {row.position: row.square for row in matrix.select("position", own.alias("square")).collect()}
    scale = F.lit([float(np.sqrt(spread[position])) for position in place])
    listed = matrix.select(
        F.col("position").alias("a"),
        F.sqrt(own).alias("a_scale"),
        F.inline(F.arrays_zip(F.lit(used.tolist()).alias("b"), F.col("products").alias("product"), scale.alias("b_scale"))),
    )
    return listed.where("a < b").select("a", F.col("b").cast("int").alias("b"), (F.col("product") / (F.col("a_scale") * F.col("b_scale"))).alias("r"))
