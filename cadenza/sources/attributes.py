"""Attribute files: one ``name,type`` line per column of a feature family.

The catalogue turns those lines into column positions, names and Spark types.
It is small (one row per feature column), so building a ``StructType`` from
it on the driver is bounded by the number of columns, never by the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

# Declared attribute types and the Spark type each one maps to.
TYPE_MAP = {
    "NUMERIC": "double",
    "real": "double",
    "string": "string",
    "STRING": "string",
}

_SPARK_TYPES = {"double": DoubleType(), "string": StringType()}


def _strip_space(col):
    return F.regexp_replace(col, r"^\s+|\s+$", "")


def declared_type(line) -> "F.Column":
    """Text after the last comma, surrounding white space removed, case kept."""
    return _strip_space(F.regexp_extract(line, r"^(.*),([^,]*)$", 2))


def attribute_name(line) -> "F.Column":
    """Text before the last comma with one pair of surrounding double quotes removed."""
    raw = F.regexp_extract(line, r"^(.*),([^,]*)$", 1)
    quoted = raw.startswith('"') & raw.endswith('"') & (F.length(raw) >= 2)
    return F.when(quoted, F.substring(raw, F.lit(2), F.length(raw) - 2)).otherwise(raw)


def attribute_catalog(lines: DataFrame) -> DataFrame:
    """``(family, position, name, declared_type, spark_type)`` per attribute line.

    An unknown declared type fails the job instead of producing a row.
    """
    dtype = declared_type(F.col("line"))
    mapped = F.lit(None).cast("string")
    for declared, spark_type in TYPE_MAP.items():
        mapped = F.when(dtype == declared, F.lit(spark_type)).otherwise(mapped)
    known = dtype.isin(list(TYPE_MAP))
    spark_type = F.when(known, mapped).otherwise(
        F.raise_error(F.concat(F.lit("unknown attribute type: "), F.coalesce(dtype, F.lit("<null>"))))
    )
    return lines.select(
        F.col("family"),
        F.col("line_no").cast("int").alias("position"),
        attribute_name(F.col("line")).alias("name"),
        dtype.alias("declared_type"),
        spark_type.cast("string").alias("spark_type"),
    )


def attribute_types(lines: DataFrame) -> DataFrame:
    """Distinct declared types with the number of lines and families using each."""
    return (
        lines.select("family", declared_type(F.col("line")).alias("declared_type"))
        .groupBy("declared_type")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.countDistinct("family").alias("families"),
        )
    )


def family_schema(catalog: DataFrame, family: str) -> StructType:
    """The ``StructType`` a family's attribute lines declare, in column order."""
    rows = (
        catalog.where(F.col("family") == family)
        .select("position", "name", "spark_type")
        .orderBy("position")
        .collect()
    )
    if not rows:
        raise ValueError(f"no attribute lines for feature family {family!r}")
    positions = [r["position"] for r in rows]
    if positions != list(range(1, len(rows) + 1)):
        raise ValueError(f"attribute positions of {family!r} are not 1..n: {positions}")
    return StructType([StructField(r["name"], _SPARK_TYPES[r["spark_type"]], True) for r in rows])
