"""Small input rows built by the tests (all values are made up for the tests)."""

from __future__ import annotations

import datetime as dt
import hashlib

from funnelcast.schemas import RAW_EVENTS

UTC = dt.timezone.utc


def micros(day: dt.date, hour: int = 12) -> int:
    return int(dt.datetime(day.year, day.month, day.day, hour, tzinfo=UTC).timestamp() * 1_000_000)


def param(key, string=None, integer=None, double=None):
    return (key, (string, integer, None, double))


def event(day: dt.date, name: str, user: str, source=None, medium=None, txn=None, params=(),
          shard: str | None = None, date_text: str | None = None, hour: int = 12):
    ps = list(params)
    if txn is not None:
        ps.append(param("transaction_id", txn))
    return (shard or f"events_{day:%Y%m%d}", date_text or f"{day:%Y%m%d}", micros(day, hour), name, ps,
            None, user, (None, medium, source))


def raw_events(spark, rows):
    return spark.createDataFrame(rows, RAW_EVENTS)


def h(value: str) -> str:
    return hashlib.sha256(value.encode()).hexdigest()
