"""Table versions, turns of daily runs and undo, on small rows and on the 0.01 sample."""

import datetime as dt
import os
import threading

import pytest

from funnelcast import jobs
from funnelcast.plans import refresh
from funnelcast.sources.partitioned import adopt_history, replace_date_window, restore_dates
from funnelcast.sources.runs import RunQueue
from funnelcast.workspace import new_workspace

DAY = dt.date(2025, 3, 10)
TABLES = ["raw_enrolments", "enrolments", "leads", "web_events", "purchases", "channel_daily"]


def frame(spark, rows):
    return spark.createDataFrame(rows, "x long, d date")


def stored(spark, table):
    return sorted((r.d, r.x) for r in spark.table(table).collect())


def contents(spark, ws, stamp=True):
    found = {}
    for name in TABLES:
        df = spark.table(ws.table(name, "raw" if name == "raw_enrolments" else "etl"))
        found[name] = sorted(map(str, (df if stamp else df.drop("_ingestion_ts")).collect()))
    return found


def test_storage_stays_bounded_and_the_last_version_readable(spark):
    table = new_workspace(spark, "versiontest").table("t")
    early = dt.date(2025, 3, 9)
    for i in range(20):
        files = spark.table(table).inputFiles() if i else []
        begun = spark.read.parquet(*files) if i else None
        replace_date_window(spark, frame(spark, [(i, DAY), (-i, early)]), table, "d", early, DAY)
        assert all(os.path.exists(f.removeprefix("file://")) for f in files)
        assert not i or sorted(r.x for r in begun.collect()) == sorted([i - 1, 1 - i])
    assert stored(spark, table) == [(early, -19), (DAY, 19)]
    root = files[0].removeprefix("file://").split("/_version=")[0]
    assert sum("d=" in os.path.basename(p) for p, _, _ in os.walk(root)) <= 6


def test_history_load_that_was_stopped_is_done_again(spark):
    ws = new_workspace(spark, "historytest")
    table, history = ws.table("t"), frame(spark, [(1, DAY), (2, DAY - dt.timedelta(days=200))])
    folder = f"{ws.path('etl')}/t".removeprefix("file:")
    os.makedirs(f"{folder}/_temporary/0")
    assert adopt_history(spark, history, table, "d") and not adopt_history(spark, history, table, "d")
    spark.sql(f"ALTER TABLE {table} SET TBLPROPERTIES ('funnelcast.loading' = 'yes')")
    spark.sql(f"ALTER TABLE {table} DROP PARTITION (d = '2025-03-10')")
    assert adopt_history(spark, history, table, "d")
    assert [x for _, x in stored(spark, table)] == [2, 1]


def test_unfinished_runs_are_undone_together(spark, tmp_path):
    table = new_workspace(spark, "undotest").table("t")
    queue = RunQueue(spark, str(tmp_path))
    write = lambda n, run: replace_date_window(spark, frame(spark, [(n, DAY)] if n else []), table, "d", DAY, DAY, run)
    with queue.ask(DAY) as run:
        write(1, run)
    for n in (2, 3, 4):
        with pytest.raises(InterruptedError), queue.ask(DAY) as run:
            write(n, run)
            raise InterruptedError
    with queue.ask(DAY) as run:
        write(0, run)
    assert stored(spark, table) == []
    restore = lambda name, places: restore_dates(spark, name, "d", places)
    assert queue.undo(restore) == [table] and queue.undo(restore) == []
    assert stored(spark, table) == [(DAY, 1)]


def test_a_stopped_undo_is_finished_before_the_next_run(spark, tmp_path):
    queue = RunQueue(spark, str(tmp_path))
    with queue.ask(DAY) as run:
        run.keep("a", {"x": 1})
    with pytest.raises(OSError):
        queue.undo(lambda table, places: (_ for _ in ()).throw(OSError()))
    with pytest.raises(RuntimeError, match="undo"), queue.ask(DAY):
        pass
    assert queue.undo(lambda table, places: None) == ["a"]
    with queue.ask(DAY):
        pass


def test_runs_take_turns_by_date_and_pass_dead_ones(spark, tmp_path):
    queue = RunQueue(spark, str(tmp_path), lease=3, poll=0.02)
    dead = queue.ask(DAY - dt.timedelta(days=9))
    dead._over.set()
    active, order = [], []

    def take(run):
        with run:
            active.append(run.run_date)
            assert len(active) == 1
            order.append(run.run_date)
            active.pop()

    dates = [DAY + dt.timedelta(days=i) for i in (3, 1, 4, 0, 2)]
    threads = [threading.Thread(target=take, args=(run,)) for run in [queue.ask(day) for day in dates]]
    for thread in threads:
        thread.start()
    for thread in threads:
        thread.join(60)
    assert order == sorted(dates)


def test_queued_runs_leave_the_tables_of_runs_in_date_order(spark, sf001):
    days = [dt.date(2025, 3, 9), dt.date(2025, 3, 10), dt.date(2025, 3, 9)]
    ws, plain = jobs._workspace(spark, sf001), jobs._workspace(spark, sf001)
    sources = jobs._sources(spark, sf001)
    log = refresh.refresh_in_turns(spark, ws, sources, days[::-1]).orderBy("started_at").collect()
    assert [r.run_date for r in log] == [days[0]] * 6 + [days[1]] * 6 and {r.table_name for r in log} == set(TABLES)
    assert log[0].started_at <= log[0].ended_at <= log[-1].started_at <= log[-1].ended_at
    refresh.history_backfill(spark, plain, sources, days[0], days[1])
    assert contents(spark, ws, stamp=False) == contents(spark, plain, stamp=False)


def test_undo_brings_every_table_back(spark, sf001):
    ws, sources = jobs._workspace(spark, sf001), jobs._sources(spark, sf001)
    refresh.daily_refresh(spark, ws, sources, dt.date(2025, 3, 7))
    before = contents(spark, ws)
    refresh.daily_refresh(spark, ws, sources, DAY)
    after = contents(spark, ws, stamp=False)
    assert len(refresh.undo_last_run(spark, ws)) == 6
    assert contents(spark, ws) == before
    refresh.daily_refresh(spark, ws, sources, DAY)
    assert contents(spark, ws, stamp=False) == after
