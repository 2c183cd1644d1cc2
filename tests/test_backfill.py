"""Backfills over small rows made up for the tests: each source is read once, whatever the number of days."""

import datetime as dt
import os

import pytest

from funnelcast import schemas
from funnelcast.plans import refresh
from funnelcast.workspace import new_workspace
from tests.builders import UTC, event

START, END = dt.date(2025, 3, 7), dt.date(2025, 3, 9)


def counted(spark, rows, schema):
    """The rows as a frame, and how many of them Spark has read so far."""
    read = spark.sparkContext.accumulator(0)

    def note(row):
        read.add(1)
        return row

    return spark.createDataFrame(spark.sparkContext.parallelize(rows, 1).map(note), schema), read


def made_up_sources(spark, events):
    enrolment = (1, "Ana", "ana@example.com", "", "", "Brand", "2025-03-08T10:00:00", 1, "", "", "", "")
    lead = ("Ana", "ana@example.com", "", dt.datetime(2025, 3, 8, 9, tzinfo=UTC))
    frames = [counted(spark, [enrolment], schemas.RAW_ENROLMENTS), counted(spark, [lead], schemas.RAW_LEADS),
              counted(spark, events, schemas.RAW_EVENTS)]
    return refresh.Sources(*[df for df, _ in frames]), [read for _, read in frames]


@pytest.mark.parametrize("backfill", [refresh.history_backfill, refresh.leaderboard_history])
def test_every_source_is_read_once(spark, backfill):
    ws = new_workspace(spark, "backfilltest")
    late = event(START, "session_start", "u2", "s", "m", shard="events_20250309")
    sources, reads = made_up_sources(spark, [event(END, "session_start", "u1", "s", "m"), late])
    backfill(spark, ws, sources, START, END)
    assert [read.value for read in reads] == [1, 1, 2]
    assert {r.event_date for r in spark.table(ws.table("web_events")).collect()} == {START, END}
    assert spark.table(ws.table("leads")).count() == spark.table(ws.table("enrolments")).count() == 1
    assert os.listdir(ws.path("scratch").removeprefix("file:")) == []


def test_a_malformed_date_fails_only_the_runs_that_cover_its_shard(spark):
    ws = new_workspace(spark, "backfilltest")
    sources, _ = made_up_sources(spark, [event(START, "page_view", "u1"), event(END, "page_view", "u2", date_text="2025-13-45")])
    with pytest.raises(Exception, match="malformed event_date: 2025-13-45"):
        refresh.history_backfill(spark, ws, sources, START, END)
    assert [r.user_pseudo_id for r in spark.table(ws.table("web_events")).collect()] == ["u1"]
    assert {r.run_date for r in refresh.run_queue(spark, ws).log().collect()} == {START, START + dt.timedelta(days=1)}
