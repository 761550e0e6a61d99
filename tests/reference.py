"""Compare a Spark result with reference SQL run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

TABLES = (
    "us_daily", "cn_daily", "index_daily", "us_index_periods", "model_signals", "stock_chars",
    "strategy_returns", "country_counts", "intl_hl_returns",
)


def run_sql(sql: str, data_dir: str) -> pd.DataFrame:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.sql(sql).df()


def _same(a, b, rel: float, abs_: float) -> bool:
    na = a is None or (isinstance(a, float) and math.isnan(a)) or a is pd.NaT
    nb = b is None or (isinstance(b, float) and math.isnan(b)) or b is pd.NaT
    if na or nb:
        return na and nb
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    return a == b


def assert_matches(got_df, sql: str, data_dir: str, key: list[str], rel: float = 1e-9, abs_: float = 1e-9) -> int:
    """Every column of the Spark result equals the SQL result row for row, matched on ``key``."""
    got = got_df.toPandas()
    want = run_sql(sql, data_dir)
    assert list(got.columns) == list(want.columns), (list(got.columns), list(want.columns))
    for df in (got, want):
        for c in df.columns:
            if str(df[c].dtype).startswith("datetime"):
                df[c] = df[c].dt.date
    if key:
        assert not got.duplicated(key).any(), "duplicate keys in the Spark result"
    assert len(got) == len(want), (len(got), len(want))
    g = _by_key(got, key)
    w = _by_key(want, key)
    assert set(g) == set(w), f"key sets differ: {sorted(set(g) ^ set(w), key=repr)[:5]}"
    cols = [c for c in got.columns if c not in key]
    bad = []
    for k, row in g.items():
        for c, a, b in zip(cols, row, w[k]):
            if not _same(a, b, rel, abs_):
                bad.append((c, k, a, b))
    assert not bad, f"{len(bad)} differing values, first: {bad[:5]}"
    return len(got)


def _norm(v):
    if v is None or v is pd.NaT or (isinstance(v, float) and math.isnan(v)):
        return None
    if isinstance(v, float) and v.is_integer():
        return int(v)
    return v


def _by_key(df: pd.DataFrame, key: list[str]) -> dict:
    obj = df.astype(object).where(df.notna(), None)
    cols = [c for c in df.columns if c not in key]
    return {tuple(_norm(v) for v in r[:len(key)]): list(r[len(key):])
            for r in obj[key + cols].itertuples(index=False, name=None)}
