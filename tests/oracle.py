"""Compare a Spark DataFrame with a DuckDB query as multisets of rows."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

import duckdb

TABLES = ("crm_enrolments", "crm_leads", "ga_events", "etl_web_events")


def duckdb_rows(root: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, rel.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if hasattr(v, "asDict"):
        return _norm(v.asDict(recursive=True))
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def normalise(rows) -> Counter:
    return Counter(tuple(_norm(x) for x in r) for r in rows)


def assert_same_rows(df, root: str, sql: str, ordered: bool = False, drop=()):
    cols, expected = duckdb_rows(root, sql)
    keep = [c for c in df.columns if c not in drop]
    assert keep == [c for c in cols if c not in drop], (keep, cols)
    idx = [cols.index(c) for c in keep]
    expected = [tuple(r[i] for i in idx) for r in expected]
    actual = [tuple(r[c] for c in keep) for r in df.collect()]
    if ordered:
        assert [tuple(_norm(x) for x in r) for r in actual] == [tuple(_norm(x) for x in r) for r in expected]
    else:
        a, e = normalise(actual), normalise(expected)
        missing, extra = e - a, a - e
        assert not missing and not extra, f"missing={list(missing.items())[:5]} extra={list(extra.items())[:5]}"
