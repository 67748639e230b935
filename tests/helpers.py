"""Row comparison helpers shared by the tests."""

from __future__ import annotations

import datetime as dt
import decimal
import os

import duckdb


def norm_value(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if v != v else round(v, 6)
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, (list, tuple)):
        return tuple(norm_value(x) for x in v)
    if hasattr(v, "tolist"):
        return tuple(norm_value(x) for x in v.tolist())
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def spark_rows(df) -> list[tuple]:
    return sorted((tuple(norm_value(x) for x in r) for r in df.collect()), key=repr)


def duck_rows(folder: str, sql: str, columns: list[str]) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for f in os.listdir(folder):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{os.path.join(folder, f)}')")
    cols = ", ".join(f'"{c}"' for c in columns)
    res = con.execute(f"SELECT {cols} FROM ({sql})").fetchall()
    return sorted((tuple(norm_value(x) for x in r) for r in res), key=repr)
