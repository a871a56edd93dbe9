"""Frame comparison for tests: same rows, floats within a tolerance."""

from __future__ import annotations

import math
from datetime import date, datetime

import duckdb
import pandas as pd

TABLES = ("sites", "cells", "metric_messages", "incident_log", "model_scores", "dlq_messages")


def duck(data_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{data_dir}/{t}.parquet'")
    return con.execute(sql).df()


def _norm(v):
    if v is None or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, date):
        return datetime(v.year, v.month, v.day)
    if hasattr(v, "tolist"):
        return _norm(v.tolist())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def rows_of(df: pd.DataFrame, columns) -> list[tuple]:
    return [tuple(_norm(x) for x in r) for r in df[list(columns)].itertuples(index=False, name=None)]


def _close(a, b, rel=1e-9, abs_=1e-9):
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b) if a is not None and b is not None else a is b
    if isinstance(a, int) and isinstance(b, int):
        return a == b
    return a == b


def _key(r):
    return tuple((x is None, str(type(x).__name__) if x is not None else "", x if x is not None else 0)
                 if not isinstance(x, float) else (x is None, "float", round(x, 6))
                 for x in r)


def assert_same(spark_rows: list[tuple], other_rows: list[tuple], ordered: bool = False):
    assert len(spark_rows) == len(other_rows), (len(spark_rows), len(other_rows))
    a = spark_rows if ordered else sorted(spark_rows, key=_key)
    b = other_rows if ordered else sorted(other_rows, key=_key)
    for x, y in zip(a, b):
        assert len(x) == len(y)
        assert all(_close(p, q) for p, q in zip(x, y)), (x, y)
