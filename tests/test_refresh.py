"""Shard ranges and date-window replacement of stored tables."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from funnelcast.sources.partitioned import replace_date_window
from funnelcast.sources.shards import shard_range
from funnelcast.workspace import new_workspace
from tests.builders import event, raw_events

D = dt.date


def test_shard_range_skips_intraday_and_out_of_range(spark):
    rows = [event(D(2025, 3, 5), "page_view", "u"), event(D(2025, 3, 6), "page_view", "u"),
            event(D(2025, 3, 10), "page_view", "u"),
            event(D(2025, 3, 10), "page_view", "u", shard="events_intraday_20250310")]
    got = sorted(r.shard for r in shard_range(raw_events(spark, rows), "20250306", "20250310").collect())
    assert got == ["events_20250306", "events_20250310"]
    assert shard_range(raw_events(spark, rows), "20250311", "20250320").count() == 0


def stored(spark, table):
    return sorted((r.d.isoformat(), r.x) for r in spark.table(table).collect())


def frame(spark, rows):
    return spark.createDataFrame(rows, "x long, d date")


def test_window_replacement(spark):
    ws = new_workspace(spark, "refreshtest")
    table = ws.table("t")
    start, end = D(2025, 3, 6), D(2025, 3, 10)
    replace_date_window(spark, frame(spark, [(1, D(2025, 3, 5))]), table, "d", D(2025, 3, 5), D(2025, 3, 5))
    replace_date_window(spark, frame(spark, [(2, D(2025, 3, 6)), (3, D(2025, 3, 9))]), table, "d", start, end)
    new = frame(spark, [(4, D(2025, 3, 9)), (5, D(2025, 3, 10)), (5, D(2025, 3, 10))])
    result = replace_date_window(spark, new, table, "d", start, end)
    expected = [("2025-03-05", 1), ("2025-03-09", 4), ("2025-03-10", 5), ("2025-03-10", 5)]
    assert stored(spark, table) == expected
    assert result.rows == 3 and D(2025, 3, 6) in result.dropped
    replace_date_window(spark, new, table, "d", start, end)
    assert stored(spark, table) == expected
    replace_date_window(spark, frame(spark, []), table, "d", start, end)
    assert stored(spark, table) == [("2025-03-05", 1)]


def test_failed_write_changes_nothing_and_outside_rows_are_rejected(spark):
    ws = new_workspace(spark, "refreshtest")
    table = ws.table("t")
    start, end = D(2025, 3, 6), D(2025, 3, 10)
    replace_date_window(spark, frame(spark, [(2, D(2025, 3, 6)), (3, D(2025, 3, 9))]), table, "d", start, end)
    failing = frame(spark, [(4, D(2025, 3, 9)), (99, D(2025, 3, 10))]).withColumn(
        "x", F.when(F.col("x") == 99, F.raise_error(F.lit("stopped mid-write"))).otherwise(F.col("x")))
    with pytest.raises(Exception):
        replace_date_window(spark, failing, table, "d", start, end)
    assert stored(spark, table) == [("2025-03-06", 2), ("2025-03-09", 3)]
    with pytest.raises(Exception, match="outside the window"):
        replace_date_window(spark, frame(spark, [(7, D(2025, 3, 1))]), table, "d", start, end)
    assert stored(spark, table) == [("2025-03-06", 2), ("2025-03-09", 3)]


def test_malformed_event_date_fails_refresh_and_leaves_table(spark):
    from funnelcast.plans import refresh

    ws = new_workspace(spark, "refreshtest")
    refresh.ensure_tables(spark, ws)
    good = raw_events(spark, [event(D(2025, 3, 9), "page_view", "u1"), event(D(2025, 3, 10), "page_view", "u2")])
    refresh.refresh_web_events(spark, ws, good, D(2025, 3, 10))
    before = sorted(tuple(r) for r in spark.table(ws.table("web_events")).drop("_ingestion_ts").collect())
    bad = raw_events(spark, [event(D(2025, 3, 9), "page_view", "u3"),
                             event(D(2025, 3, 10), "page_view", "u4", date_text="2025-13-45")])
    with pytest.raises(Exception, match="malformed event_date"):
        refresh.refresh_web_events(spark, ws, bad, D(2025, 3, 10))
    after = sorted(tuple(r) for r in spark.table(ws.table("web_events")).drop("_ingestion_ts").collect())
    assert after == before and len(before) == 2
    late_bad = raw_events(spark, [event(D(2025, 3, 1), "page_view", "u5", date_text="junk")])
    refresh.refresh_web_events(spark, ws, late_bad.union(good), D(2025, 3, 10))


def test_refuses_a_table_that_would_be_overwritten_whole(spark):
    ws = new_workspace(spark, "refreshtest")
    table = ws.table("plain")
    frame(spark, [(1, D(2025, 3, 1))]).write.partitionBy("d").saveAsTable(table)
    with pytest.raises(ValueError, match="dynamic partition overwrite"):
        replace_date_window(spark, frame(spark, [(2, D(2025, 3, 9))]), table, "d", D(2025, 3, 6), D(2025, 3, 10))
    assert stored(spark, table) == [("2025-03-01", 1)]


def test_replaced_dates_always_have_rows(spark):
    """Until a date is switched its old files are still there, and a leftover folder doesn't disturb a rerun."""
    import datetime as dt
    import os
    import uuid

    from funnelcast.sources.partitioned import replace_date_window, table_location

    table, day = f"w_{uuid.uuid4().hex[:8]}", dt.date(2025, 1, 2)
    rows = lambda n: spark.createDataFrame([(n, day)], "n int, d date")
    replace_date_window(spark, rows(1), table, "d", day, day)
    old = spark.table(table).inputFiles()
    os.makedirs(table_location(spark, table).removeprefix("file:") + "-stopped/_temporary")
    replace_date_window(spark, rows(2), table, "d", day, day)
    assert [r["n"] for r in spark.table(table).collect()] == [2]
    assert all(os.path.exists(f.removeprefix("file://")) for f in old)
    spark.sql(f"DROP TABLE {table}")
