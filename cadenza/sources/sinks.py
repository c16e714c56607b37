"""Writers for reports and intermediate tables.

Each writer overwrites its target and returns the rows read back from storage,
so what a caller sees is exactly what was written, and the returned plan no
longer carries the lineage that produced it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_csv(df: DataFrame, path: str, single_file: bool = False) -> DataFrame:
    """Overwrite ``path`` with comma-separated text and a header line.

    ``single_file`` gathers the rows into one part with a shuffle (not a
    coalesce, which would also serialise the work that produced them); use it
    for reports that fit one task.
    """
    out = df.repartition(1) if single_file else df
    spaces = {"ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
    out.write.mode("overwrite").options(header=True, **spaces).csv(path)
    return df.sparkSession.read.csv(path, schema=df.schema, header=True, mode="FAILFAST", **spaces)


def write_parquet(df: DataFrame, path: str, compression: str = "snappy") -> DataFrame:
    """Overwrite ``path`` with Parquet and return the table read back."""
    df.write.mode("overwrite").option("compression", compression).parquet(path)
    return df.sparkSession.read.parquet(path)


def parquet_roundtrip(df: DataFrame, path: str) -> DataFrame:
    """Write gzip-compressed Parquet (array columns included) and read it back."""
    return write_parquet(df, path, compression="gzip")
