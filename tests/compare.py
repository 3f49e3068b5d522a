"""Compare a Spark DataFrame with a DuckDB query over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import math
import os
from collections import Counter

import duckdb
import numpy as np


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(glob.glob(os.path.join(data_dir, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(v, digits: int = 6):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, (float, np.floating, decimal.Decimal)):
        f = float(v)
        if f == 0:
            return 0.0
        return float(f"{f:.{digits}g}")
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (np.bool_,)):
        return bool(v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if hasattr(v, "asDict"):
        v = v.asDict(recursive=False)
    if isinstance(v, dict):
        return tuple(sorted((norm(k), norm(x)) for k, x in v.items()))
    if isinstance(v, np.ndarray):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        if v and isinstance(v[0], tuple) and len(v[0]) == 2 and all(isinstance(e, tuple) and len(e) == 2 and not hasattr(e, "asDict") for e in v):
            # Spark maps read back as lists of pairs
            return tuple(sorted((norm(k), norm(x)) for k, x in v))
        return tuple(norm(x) for x in v)
    return v


def spark_rows(df):
    return [tuple(norm(x) for x in r) for r in df.collect()]


def duck_rows(con, sql: str):
    return [tuple(norm(x) for x in r) for r in con.execute(sql).fetchall()]


def assert_same(df, con, sql: str, ordered: bool = False):
    got = spark_rows(df)
    exp = duck_rows(con, sql)
    assert len(got) == len(exp), f"row count {len(got)} != {len(exp)}"
    if ordered:
        assert got == exp
        return
    cg, ce = Counter(map(repr, got)), Counter(map(repr, exp))
    if cg != ce:
        extra = list((cg - ce).elements())[:5]
        missing = list((ce - cg).elements())[:5]
        raise AssertionError(f"rows differ\nspark only: {extra}\nduckdb only: {missing}")
