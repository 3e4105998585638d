"""Comparison of Spark results with DuckDB.

The folder holding sf0.001, sf0.01, sf0.1 and odd comes from TEST_DATA_DIR.
"""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd
import pytest

TABLES = ["train_rows", "test_rows", "submission_template", "fold_predictions"]


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def duck_frame(data_dir: str, sql: str) -> pd.DataFrame:
    return duck(data_dir).execute(sql).df()


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, pd.Timestamp):
        return v.tz_convert("UTC").tz_localize(None) if v.tzinfo is not None else v
    if hasattr(v, "item"):
        v = v.item()
    if isinstance(v, float) and math.isnan(v):
        return None
    return v


def assert_same_rows(spark_df, expected: pd.DataFrame, key: list[str], rel: float = 1e-9, abs_: float = 1e-9):
    got = spark_df.toPandas()
    assert list(got.columns) == list(expected.columns), (list(got.columns), list(expected.columns))
    assert len(got) == len(expected), (len(got), len(expected))
    got = got.sort_values(key, na_position="first").reset_index(drop=True)
    exp = expected.sort_values(key, na_position="first").reset_index(drop=True)
    bad = []
    for c in got.columns:
        for i, (a, b) in enumerate(zip(got[c].tolist(), exp[c].tolist())):
            a, b = _norm(a), _norm(b)
            if a is None or b is None:
                ok = a is None and b is None
            elif isinstance(a, float) or isinstance(b, float):
                ok = math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
            else:
                ok = a == b
            if not ok:
                bad.append((c, i, a, b))
                if len(bad) > 10:
                    break
    assert not bad, bad[:10]
