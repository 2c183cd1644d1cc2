"""Published views, the landing round trip, JDBC options and the daily load."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from funnelcast import jobs
from funnelcast.plans import leadtime, refresh, reports, views, web
from funnelcast.schemas import WEB_EVENT_COLUMNS
from funnelcast.sources.inputs import read_input
from funnelcast.sources.jdbc import jdbc_options
from funnelcast.sources.landing import land_snapshot, load_raw
from funnelcast.sources.shards import read_events
from funnelcast.workspace import new_workspace
from tests.oracle import normalise

RUN = dt.date(2025, 3, 10)


def rows(df, drop=("_ingestion_ts",)):
    return normalise(tuple(r) for r in df.select(*[c for c in df.columns if c not in drop]).collect())


@pytest.fixture(scope="module")
def loaded(spark, sf001):
    ws = new_workspace(spark, "viewtest")
    refresh.start_from_history(spark, ws, read_input(spark, sf001, "etl_web_events"))
    sources = refresh.Sources(read_input(spark, sf001, "crm_enrolments"), read_input(spark, sf001, "crm_leads"),
                              read_events(spark, f"{sf001}/ga_events.parquet"))
    written = refresh.daily_refresh(spark, ws, sources, RUN, min_sessions=20)
    return ws, sources, written


def test_daily_refresh_writes_every_table_and_is_repeatable(spark, loaded):
    ws, sources, written = loaded
    assert set(written) == {"raw_enrolments", "enrolments", "leads", "web_events", "purchases", "channel_daily"}
    before = {r.table_name: r.rows_stored for r in refresh.stored_counts(spark, ws).collect()}
    again = refresh.daily_refresh(spark, ws, sources, RUN, min_sessions=20)
    after = {r.table_name: r.rows_stored for r in refresh.stored_counts(spark, ws).collect()}
    assert again == written and before == after


def test_views_equal_dataframe_reports(spark, loaded):
    ws, _, _ = loaded
    as_of = "DATE'2025-03-10'"
    etl = ws.etl_db
    board = spark.sql(views.channel_leaderboard_sql(etl, as_of))
    assert [tuple(r) for r in board.collect()] == [
        tuple(r) for r in reports.channel_leaderboard(spark.table(f"{etl}.channel_daily"), RUN).collect()]
    lt = spark.sql(views.lead_to_conversion_sql(etl, as_of))
    want = leadtime.lead_to_conversion(spark.table(f"{etl}.enrolments"), spark.table(f"{etl}.leads"), RUN)
    assert rows(lt) == rows(want)
    trend = spark.sql(views.paid_channel_trend_sql(etl, min_sessions=0))
    daily = web.channel_daily_from_tables(spark.table(f"{etl}.web_events"), spark.table(f"{etl}.purchases"))
    assert rows(trend) == rows(reports.paid_channel_trend(daily, min_sessions=0))
    names = {r.viewName for r in spark.sql(f"SHOW VIEWS IN {ws.delivery_db}").collect()}
    assert names == {"paid_channel_trend", "channel_leaderboard", "lead_to_conversion"}


def test_landing_round_trip_replaces_previous_extract(spark, sf001):
    ws = new_workspace(spark, "landtest")
    src = read_input(spark, sf001, "crm_enrolments")
    assert land_snapshot(src.limit(10), ws.landing) == 10
    assert land_snapshot(src, ws.landing) == src.count()
    table = ws.table("raw_enrolments", "raw")
    assert load_raw(spark, ws.landing, table) == src.count()
    load_raw(spark, ws.landing, table)
    assert rows(spark.table(table)) == rows(src)
    assert spark.table(table).schema == src.schema


def test_jdbc_options():
    opts = jdbc_options("jdbc:postgresql://db/crm", query="select * from t;", partition_column="businesskey",
                        lower_bound=1, upper_bound=1000, num_partitions=8)
    assert opts["dbtable"] == "(select * from t) q" and opts["fetchsize"] == "100000"
    assert opts["numPartitions"] == "8" and opts["partitionColumn"] == "businesskey"
    with pytest.raises(ValueError):
        jdbc_options("jdbc:x", table="a", query="b")
    with pytest.raises(ValueError):
        jdbc_options("jdbc:x", table="a", partition_column="k")


def test_backfill_keeps_the_last_covering_run(spark, sf001):
    ws = new_workspace(spark, "backfilltest")
    refresh.start_from_history(spark, ws, read_input(spark, sf001, "etl_web_events"))
    sources = refresh.Sources(read_input(spark, sf001, "crm_enrolments"), read_input(spark, sf001, "crm_leads"),
                              read_events(spark, f"{sf001}/ga_events.parquet"))
    refresh.history_backfill(spark, ws, sources, dt.date(2025, 3, 7), RUN, min_sessions=20)
    events = spark.table(ws.table("web_events")).select(*WEB_EVENT_COLUMNS)
    for day in [dt.date(2025, 3, 3) + dt.timedelta(days=i) for i in range(8)]:
        last_run = min(day + dt.timedelta(days=4), RUN)
        want = web.web_events_window(sources.events, last_run, 4).where(F.col("event_date") == day)
        assert rows(events.where(F.col("event_date") == day)) == rows(want), day


def test_reload_impact_has_every_window_date(spark, sf001):
    got = jobs.reload_impact(spark, sf001).collect()
    assert [r.event_date for r in got] == [RUN - dt.timedelta(days=i) for i in range(4, -1, -1)] or \
        sorted(r.event_date for r in got) == [RUN - dt.timedelta(days=i) for i in range(4, -1, -1)]


def test_refreshed_tables_hold_their_window_rows(spark, loaded):
    ws, sources, _ = loaded
    start, end = RUN - dt.timedelta(days=4), RUN
    stored_events = spark.table(ws.table("web_events")).where(F.col("event_date").between(start, end))
    assert rows(stored_events.select(*WEB_EVENT_COLUMNS)) == rows(web.web_events_window(sources.events, RUN, 4))
    expected_daily = web.channel_daily(web.web_events_window(sources.events, RUN, 4))
    stored_daily = spark.table(ws.table("channel_daily")).where(F.col("event_dt").between(start, end))
    assert rows(stored_daily.select(*expected_daily.columns)) == rows(expected_daily)
    stored_purchases = spark.table(ws.table("purchases")).select(*WEB_EVENT_COLUMNS)
    assert rows(stored_purchases) == rows(web.purchases(web.web_events_window(sources.events, RUN, 4)))
    crm_start = RUN - dt.timedelta(days=3)
    from funnelcast.plans import crm
    stored_enrol = spark.table(ws.table("enrolments")).select(*crm.ENROLMENT_COLUMNS)
    assert rows(stored_enrol) == rows(crm.enrolments_window(sources.crm_snapshot, RUN, 3))
    assert stored_enrol.where(F.col("inscricao_dt") < crm_start).count() == 0


def test_published_views_read_filled_tables(spark, sf001):
    jobs.publish_report_views(spark, sf001)
    etl = max((d.name for d in spark.catalog.listDatabases("funnelcast_*_etl")),
              key=lambda name: spark.sql(f"DESCRIBE DATABASE {name}").where("info_name = 'Location'").first()["info_value"])
    for table in refresh.STORED_TABLES:
        assert not spark.table(f"{etl}.{table}").isEmpty(), table
