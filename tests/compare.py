"""Comparing DataFrames with each other and with DuckDB results, as multisets.

Floats match within a relative and absolute tolerance of 1e-9 and NaN
matches NaN; timestamps compare as UTC instants; lists compare element by
element.
"""

from __future__ import annotations

import datetime as dt
import math
import os
from decimal import Decimal

import duckdb
import numpy as np
import pandas as pd

TABLES = ["quotes", "api_responses", "topic_records", "landing_objects", "raw_quotes", "trading_calendar"]


def duckdb_rows(sql: str, data_dir: str) -> list[tuple]:
    """Rows of ``sql`` run by DuckDB over the tables of ``data_dir`` registered as views."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return [tuple(_norm(x) for x in rec) for rec in con.execute(sql).fetchall()]


def _norm(v):
    """A value in a form both engines agree on: timestamps and dates as UTC
    microseconds, NaN as the text ``nan``, sequences as tuples."""
    if v is None or v is pd.NaT:
        return None
    if isinstance(v, np.generic):
        v = v.item()
    if isinstance(v, (bool, int, str, bytes)):
        return v
    if isinstance(v, float):
        return "nan" if math.isnan(v) else v
    if isinstance(v, Decimal):
        return float(v)
    if isinstance(v, (dt.datetime, dt.date)):
        ts = pd.Timestamp(v)
        return (ts.tz_convert("UTC") if ts.tzinfo else ts.tz_localize("UTC")).value // 1000
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm(x) for x in v)
    return v


def _sort_key(row):
    return tuple((0, "") if x is None else (1, repr(round(x, 6)) if isinstance(x, float) else repr(x)) for x in row)


def _same(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        if isinstance(a, str) or isinstance(b, str):
            return a == b
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_same(x, y) for x, y in zip(a, b))
    return a == b


def diff_rows(left: list[tuple], right: list[tuple], ordered: bool = False, limit: int = 5) -> list[str]:
    """Differences between two row lists (as multisets unless ``ordered``)."""
    if len(left) != len(right):
        return [f"row counts differ: {len(left)} != {len(right)}"]
    if not ordered:
        left = sorted(left, key=_sort_key)
        right = sorted(right, key=_sort_key)
    problems = []
    for a, b in zip(left, right):
        if not (len(a) == len(b) and all(_same(x, y) for x, y in zip(a, b))):
            problems.append(f"{a} != {b}")
            if len(problems) >= limit:
                break
    return problems


def spark_rows(df) -> list[tuple]:
    """Rows of a Spark DataFrame as Python values; NULL and NaN stay distinct."""
    return [tuple(_norm(x) for x in row) for row in df.collect()]
