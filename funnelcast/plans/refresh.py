"""The daily incremental load: land, load raw, refresh five date windows, publish views.

Every step is idempotent, so a failed or interrupted run is finished by running
it again, and a backfill is the daily run repeated for each date in order. The
CRM branch (enrolments, leads) and the web branch (events, purchases, daily
funnel) share no data and run side by side; each web step reads what the step
before it wrote. Runs on the same tables take turns, and the last one can be undone.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from funnelcast import schemas
from funnelcast.functions.temporal import as_date, utc_date
from funnelcast.operators.filters import stamp_ingestion, trailing_window, window_bounds
from funnelcast.operators.funnel import is_purchase
from funnelcast.operators.ranking import leaderboard_order
from funnelcast.plans import crm, web
from funnelcast.plans.reports import channel_leaderboard
from funnelcast.plans.views import publish_report_views
from funnelcast.sources.landing import land_snapshot, load_raw, point_snapshot
from funnelcast.sources.partitioned import (WindowWrite, adopt_history, create_empty_partitioned_table,
                                            read_window, replace_date_window, restore_dates, table_exists)
from funnelcast.sources.runs import Run, RunQueue
from funnelcast.workspace import Workspace, scratch_folder

# Trailing days rewritten per run: today and the 3 (CRM) or 4 (web) days before.
CRM_DAYS = 3
WEB_DAYS = 4

# Stored tables: name -> (schema, date column, layer).
STORED_TABLES = {
    "enrolments": (schemas.ENROLMENTS, "inscricao_dt"),
    "leads": (schemas.LEADS, "dt_lead_dt"),
    "web_events": (schemas.WEB_EVENTS, "event_date"),
    "purchases": (schemas.WEB_EVENTS, "event_date"),
    "channel_daily": (schemas.CHANNEL_DAILY, "event_dt"),
}


@dataclass
class Sources:
    """Where a run reads its inputs: the CRM snapshot, lead touches and the event export.

    With ``flattened`` the events are those of :func:`~funnelcast.plans.web.flatten_shards`.
    """

    crm_snapshot: DataFrame
    leads: DataFrame
    events: DataFrame
    flattened: bool = False


def ensure_tables(spark: SparkSession, ws: Workspace) -> None:
    """Create the empty date-partitioned tables that do not exist yet."""
    for name, (schema, date_col) in STORED_TABLES.items():
        table = ws.table(name)
        if not table_exists(spark, table):
            create_empty_partitioned_table(spark, table, schema, date_col)


def start_from_history(spark: SparkSession, ws: Workspace, history: DataFrame) -> bool:
    """Seed the stored events table with earlier loads' rows if it does not exist."""
    return adopt_history(spark, history.select(*schemas.WEB_EVENT_COLUMNS), ws.table("web_events"),
                         "event_date")


def refresh_enrolments(spark: SparkSession, ws: Workspace, raw: DataFrame, run_date,
                       days: int = CRM_DAYS, at=None, run: Run | None = None) -> WindowWrite:
    rows = crm.enrolments_window(raw, run_date, days, at)
    return replace_date_window(spark, rows, ws.table("enrolments"), "inscricao_dt",
                               *window_bounds(run_date, days), run=run)


def refresh_leads(spark: SparkSession, ws: Workspace, raw: DataFrame, run_date,
                  days: int = CRM_DAYS, at=None, run: Run | None = None) -> WindowWrite:
    rows = crm.leads_window(raw, run_date, days, at)
    return replace_date_window(spark, rows, ws.table("leads"), "dt_lead_dt",
                               *window_bounds(run_date, days), run=run)


def refresh_web_events(spark: SparkSession, ws: Workspace, raw_events: DataFrame, run_date,
                       days: int = WEB_DAYS, at=None, run: Run | None = None,
                       flattened: bool = False) -> WindowWrite:
    """Flatten the window's shards, unless they are already, and replace the window's dates of web_events.

    A malformed event_date among the rows read fails the write job, which then
    commits nothing.
    """
    window = web.flattened_window if flattened else web.web_events_window
    rows = window(raw_events, run_date, days, at)
    return replace_date_window(spark, rows, ws.table("web_events"), "event_date",
                               *window_bounds(run_date, days), run=run)


def refresh_purchases(spark: SparkSession, ws: Workspace, run_date, days: int = WEB_DAYS,
                      at=None, run: Run | None = None) -> WindowWrite:
    start, end = window_bounds(run_date, days)
    events = read_window(spark, ws.table("web_events"), "event_date", start, end)
    rows = stamp_ingestion(web.purchases(events), at)
    return replace_date_window(spark, rows.select(*schemas.WEB_EVENT_COLUMNS), ws.table("purchases"),
                               "event_date", start, end, run=run)


def refresh_channel_daily(spark: SparkSession, ws: Workspace, run_date, days: int = WEB_DAYS,
                          at=None, run: Run | None = None) -> WindowWrite:
    start, end = window_bounds(run_date, days)
    events = read_window(spark, ws.table("web_events"), "event_date", start, end)
    bought = read_window(spark, ws.table("purchases"), "event_date", start, end)
    daily = web.channel_daily_from_tables(events, bought, null_safe=False)
    rows = stamp_ingestion(daily, at).select(*schemas.CHANNEL_DAILY_COLUMNS)
    return replace_date_window(spark, rows, ws.table("channel_daily"), "event_dt", start, end, run=run)


def land_and_load(spark: SparkSession, ws: Workspace, snapshot: DataFrame, run: Run | None = None) -> int:
    """Land the CRM snapshot as Parquet and replace the raw-layer table with it."""
    land_snapshot(snapshot, ws.landing)
    return load_raw(spark, ws.landing, ws.table("raw_enrolments", "raw"), run)


def _crm_branch(spark, ws, sources, run_date, at, run) -> dict[str, int]:
    raw_rows = land_and_load(spark, ws, sources.crm_snapshot, run)
    raw = spark.table(ws.table("raw_enrolments", "raw"))
    return {
        "raw_enrolments": raw_rows,
        "enrolments": refresh_enrolments(spark, ws, raw, run_date, at=at, run=run).rows,
        "leads": refresh_leads(spark, ws, sources.leads, run_date, at=at, run=run).rows,
    }


def _web_branch(spark, ws, sources, run_date, at, run) -> dict[str, int]:
    return {
        "web_events": refresh_web_events(spark, ws, sources.events, run_date, at=at, run=run,
                                         flattened=sources.flattened).rows,
        "purchases": refresh_purchases(spark, ws, run_date, at=at, run=run).rows,
        "channel_daily": refresh_channel_daily(spark, ws, run_date, at=at, run=run).rows,
    }


def run_queue(spark: SparkSession, ws: Workspace) -> RunQueue:
    """The turns, log and undo notes of the runs on these tables."""
    return RunQueue(spark, ws.path("runs"))


def refresh_tables(spark: SparkSession, ws: Workspace, sources: Sources, run_date: dt.date, at=None,
                   parallel: bool = True, run: Run | None = None) -> dict[str, int]:
    """Land and load the CRM snapshot and refresh the five date windows; returns rows written per table."""
    at = at if at is not None else dt.datetime.now(dt.timezone.utc)
    ensure_tables(spark, ws)
    with ThreadPoolExecutor(max_workers=2 if parallel else 1) as pool:
        branches = [pool.submit(branch, spark, ws, sources, run_date, at, run) for branch in (_crm_branch, _web_branch)]
        return {table: rows for branch in branches for table, rows in branch.result().items()}


def daily_refresh(spark: SparkSession, ws: Workspace, sources: Sources, run_date=None, at=None,
                  parallel: bool = True, min_sessions: int = 200, turn: Run | None = None) -> dict[str, int]:
    """One whole daily run; returns rows written per table.

    ``run_date`` defaults to today (UTC); ``at`` stamps every written row with
    one run time. Running it again for the same date leaves the same tables. It waits
    while another run works on the same tables; ``turn`` is a place in the queue asked for earlier.
    """
    run_date = as_date(run_date) if run_date is not None else dt.datetime.now(dt.timezone.utc).date()
    with turn or run_queue(spark, ws).ask(run_date) as run:
        run.rows = refresh_tables(spark, ws, sources, run_date, at, parallel, run)
        publish_report_views(spark, ws.etl_db, ws.delivery_db, min_sessions=min_sessions)
    return run.rows


def refresh_in_turns(spark: SparkSession, ws: Workspace, sources: Sources, run_dates: list, **kwargs) -> DataFrame:
    """One daily run per distinct date, all asked for at once; returns the log of all runs on these tables.

    The runs take place one after the other in order of their dates. If one
    fails, the others still take place, and its error is raised at the end.
    """
    queue = run_queue(spark, ws)
    turns = [queue.ask(day) for day in dict.fromkeys(map(as_date, run_dates))]
    with ThreadPoolExecutor(max_workers=max(len(turns), 1)) as pool:
        runs = [pool.submit(daily_refresh, spark, ws, sources, turn.run_date, turn=turn, **kwargs) for turn in turns]
    for run in runs:
        run.result()
    return queue.log()


def undo_last_run(spark: SparkSession, ws: Workspace) -> list[str]:
    """Puts every stored table back as it stood before the last daily run; returns the changed tables.

    Only catalog entries move, no rows are written. A stopped undo is finished by
    running it again, and no daily run begins before that.
    """
    snapshot = ws.table("raw_enrolments", "raw")
    date_cols = {ws.table(name): date_col for name, (_, date_col) in STORED_TABLES.items()}

    def restore(table: str, places: dict) -> None:
        if table == snapshot:
            point_snapshot(spark, table, places)
        else:
            restore_dates(spark, table, date_cols[table], places)

    return run_queue(spark, ws).undo(restore)


@contextmanager
def sources_by_day(spark: SparkSession, ws: Workspace, sources: Sources, start: dt.date,
                   end: dt.date) -> Iterator[Callable[[dt.date], Sources]]:
    """Gives the sources of each run from start to end, which then reads its own days only.

    Each source is read once: events are flattened and stored by shard, lead touches by
    date, and the CRM snapshot in even files, as every run lands all of it.
    """
    with scratch_folder(spark, ws) as folder:
        def stored(name: str, rows: DataFrame, *by: str) -> DataFrame:
            rows.write.partitionBy(*by).parquet(f"{folder}/{name}")
            return spark.read.schema(rows.schema).parquet(f"{folder}/{name}")

        touches = trailing_window(sources.leads.withColumn("_day", utc_date(F.col("dt_lead"))), "_day", end,
                                  (end - start).days + CRM_DAYS)
        leads = stored("leads", touches, "_day")
        events = stored("events", web.flatten_shards(sources.events, window_bounds(start, WEB_DAYS)[0], end), "shard")
        snapshot = stored("snapshot", sources.crm_snapshot.repartition(spark.sparkContext.defaultParallelism))
        yield lambda day: Sources(snapshot, trailing_window(leads, "_day", day, CRM_DAYS).drop("_day"), events, True)


def history_backfill(spark: SparkSession, ws: Workspace, sources: Sources, start_date, end_date,
                     after: Callable[[dt.date], None] = lambda day: None, **kwargs) -> list[dt.date]:
    """Run the daily refresh for every date from start to end, in order, and call ``after`` with the date of each."""
    start, end = as_date(start_date), as_date(end_date)
    dates = [start + dt.timedelta(days=i) for i in range((end - start).days + 1)]
    if dates:
        with sources_by_day(spark, ws, sources, start, end) as of_day:
            for day in dates:
                daily_refresh(spark, ws, of_day(day), day, **kwargs)
                after(day)
    return dates


def leaderboard_history(spark: SparkSession, ws: Workspace, sources: Sources, start_date, end_date,
                        **kwargs) -> DataFrame:
    """Daily runs from start to end date; keeps the channel leaderboard that each day's readers saw.

    The leaderboard is read from the stored funnel after each run. Running a date
    again replaces its rows and leaves those of other dates.
    """
    table = ws.table("channel_leaderboard")
    ranked = Window.orderBy(*leaderboard_order())  # over the few rows of one leaderboard

    def keep_leaderboard(day: dt.date) -> None:
        top = channel_leaderboard(spark.table(ws.table("channel_daily")), day).select(
            F.lit(day).alias("run_date"), F.row_number().over(ranked).cast("long").alias("position"),
            "channel", "users", "purchasers", "conv_rate_users_pct")
        replace_date_window(spark, top, table, "run_date", day, day)

    history_backfill(spark, ws, sources, start_date, end_date, after=keep_leaderboard, **kwargs)
    return spark.table(table).select("run_date", "position", "channel", "users", "purchasers", "conv_rate_users_pct")


def stored_dates(spark: SparkSession, ws: Workspace) -> DataFrame:
    """Row count per stored table and date (dates holding rows only)."""
    frames = [
        spark.table(ws.table(name)).groupBy(F.col(date_col).alias("stored_date"))
        .agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table_name"), "stored_date", "rows")
        for name, (_, date_col) in STORED_TABLES.items()
    ]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def stored_counts(spark: SparkSession, ws: Workspace) -> DataFrame:
    """Total row count per stored table, raw layer included; a table that does not exist has none."""
    tables = {"raw_enrolments": ws.table("raw_enrolments", "raw"), **{name: ws.table(name) for name in STORED_TABLES}}
    frames = [(spark.table(table) if table_exists(spark, table) else spark.range(0))
              .agg(F.count(F.lit(1)).alias("rows_stored")).select(F.lit(name).alias("table_name"), "rows_stored")
              for name, table in tables.items()]
    return reduce(DataFrame.unionByName, frames)


def reload_impact(stored: DataFrame, raw_events: DataFrame, run_date, days: int = WEB_DAYS) -> DataFrame:
    """Per window date: stored rows and purchases versus what a reload would write."""
    start, end = window_bounds(run_date, days)
    new = web.web_events_window(raw_events, run_date, days)
    old = stored.where(F.col("event_date").between(F.lit(start), F.lit(end)))

    def counts(df, prefix):
        return df.groupBy("event_date").agg(
            F.count(F.lit(1)).alias(f"{prefix}_rows"),
            F.count_if(is_purchase()).alias(f"{prefix}_purchases"))

    spine = stored.sparkSession.range(1).select(
        F.explode(F.sequence(F.lit(start), F.lit(end))).alias("event_date"))
    joined = spine.join(counts(old, "stored"), "event_date", "left").join(counts(new, "new"), "event_date", "left")
    return joined.select("event_date", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in
                                         ("stored_rows", "new_rows", "stored_purchases", "new_purchases")])
