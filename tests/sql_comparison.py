"""Comparison of a DataFrame with the rows of a SQL statement over the same tables."""

from __future__ import annotations

import math
import os
from collections import Counter


def normalise(value, digits: int = 6):
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return "NaN"
        return round(value, digits) + 0.0
    if isinstance(value, (list, tuple)):
        return tuple(normalise(v, digits) for v in value)
    if hasattr(value, "tolist"):
        return normalise(value.tolist(), digits)
    if isinstance(value, bool):
        return value
    return value


def rows_of_spark(df, digits: int = 6) -> Counter:
    return Counter(tuple(normalise(v, digits) for v in row) for row in df.collect())


def rows_of_sql(data_dir: str, sql: str, digits: int = 6) -> Counter:
    import duckdb

    con = duckdb.connect()
    for name in os.listdir(data_dir):
        if name.endswith(".parquet"):
            view = name[: -len(".parquet")]
            con.execute(f"CREATE VIEW {view} AS SELECT * FROM read_parquet('{data_dir}/{name}')")
    rows = con.execute(sql).fetchall()
    return Counter(tuple(normalise(v, digits) for v in row) for row in rows)


def assert_same_rows(df, data_dir: str, sql: str, digits: int = 6) -> None:
    got = rows_of_spark(df, digits)
    want = rows_of_sql(data_dir, sql, digits)
    missing = want - got
    extra = got - want
    assert not missing and not extra, (
        f"{sum(missing.values())} rows missing, e.g. {list(missing)[:3]}; "
        f"{sum(extra.values())} unexpected, e.g. {list(extra)[:3]}"
    )
