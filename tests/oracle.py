"""Compare a Spark result with a DuckDB statement over the same tables."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

TABLES = ["lead_landing", "sale_landing", "lead_history", "sale_history", "call_time_cache", "workbook_rows"]


def duckdb_result(tables_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(tables_dir, t + '.parquet')}')")
    rel = con.sql(sql)
    cols = rel.columns
    return pd.DataFrame(rel.fetchall(), columns=cols)


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 6)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        try:
            return _norm(v.item())
        except (ValueError, AttributeError):
            pass
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime()
    return v


def _rows(df: pd.DataFrame, cols: list[str]) -> list[tuple]:
    return [tuple(_norm(v) for v in row) for row in df[cols].itertuples(index=False, name=None)]


def _key(row):
    return tuple((x is None, "" if x is None else (str(type(x)), x)) for x in row)


def assert_same(spark_df, expected: pd.DataFrame, ordered: bool = False, rel_tol: float = 1e-9) -> None:
    cols = list(expected.columns)
    got_pd = pd.DataFrame([r.asDict() for r in spark_df.collect()], columns=spark_df.columns)
    assert list(got_pd.columns) == cols, (list(got_pd.columns), cols)
    got = _rows(got_pd, cols)
    want = _rows(expected, cols)
    if not ordered:
        got = sorted(got, key=_key)
        want = sorted(want, key=_key)
    assert len(got) == len(want), (len(got), len(want))
    for g, w in zip(got, want):
        for a, b in zip(g, w):
            if isinstance(a, float) and isinstance(b, float):
                assert math.isclose(a, b, rel_tol=rel_tol, abs_tol=1e-6), (g, w)
            else:
                assert a == b, (g, w)
