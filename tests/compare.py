"""Compare a Spark result with DuckDB running the reference SQL over the same files."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

TABLES = ("readings", "sources", "gap_limits", "uploads", "upload_hints")


def duckdb_result(folder: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    try:
        for t in TABLES:
            path = os.path.join(folder, f"{t}.parquet")
            if os.path.exists(path):
                con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
        return con.execute(sql).fetchdf()
    finally:
        con.close()


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        try:
            v = v.item()
        except (ValueError, AttributeError):
            pass
    if isinstance(v, float) and math.isnan(v):
        return None
    if v is pd.NaT:
        return None
    return v


def _close(a, b, rel: float, abs_: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        if math.isinf(a) or math.isinf(b):
            return a == b
        return math.isclose(a, b, rel_tol=rel, abs_tol=abs_)
    if isinstance(a, pd.Timestamp) or isinstance(b, pd.Timestamp):
        return pd.Timestamp(a) == pd.Timestamp(b)
    return a == b


def rows_of(pdf: pd.DataFrame) -> list[tuple]:
    out = []
    for rec in pdf.itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return out


def _sort_key(row):
    def one(v):
        if v is None:
            return (1, "", 0.0)
        if isinstance(v, (int, float)) and not isinstance(v, bool):
            return (0, "number", float(v))
        return (0, type(v).__name__, v)

    return tuple(one(v) for v in row)


def assert_same(
    spark_df,
    expected: pd.DataFrame,
    ordered: bool = False,
    rel: float = 1e-9,
    abs_: float = 1e-9,
):
    got_pdf = spark_df.toPandas()
    assert list(got_pdf.columns) == list(expected.columns), (
        list(got_pdf.columns),
        list(expected.columns),
    )
    got, exp = rows_of(got_pdf), rows_of(expected)
    assert len(got) == len(exp), f"{len(got)} rows, expected {len(exp)}"
    if not ordered:
        got, exp = sorted(got, key=_sort_key), sorted(exp, key=_sort_key)
    bad = [
        (g, e)
        for g, e in zip(got, exp)
        if not all(_close(a, b, rel, abs_) for a, b in zip(g, e))
    ]
    assert not bad, f"{len(bad)} differing rows, first: {bad[:3]}"
