"""One entry point per report: ``job(spark, root) -> DataFrame``.

``root`` is a folder holding the input tables as ``<name>.parquet``:
``crm_enrolments``, ``crm_leads``, ``ga_events`` and ``etl_web_events``. Jobs
that store tables write into a fresh :class:`~funnelcast.workspace.Workspace`
under the session's shared folder. Run dates and windows use the defaults of
the underlying plans unless stated.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from funnelcast.operators.filters import window_bounds
from funnelcast.plans import crm, identity, leadtime, people, refresh, reports, views, visits, web
from funnelcast.schemas import (CHANNEL_DAILY_COLUMNS, ENROLMENT_COLUMNS, FUNNEL_COLUMNS, LEAD_COLUMNS,
                                WEB_EVENT_COLUMNS)
from funnelcast.session import configure
from funnelcast.sources.inputs import read_input, table_path, table_scan
from funnelcast.sources.landing import land_snapshot
from funnelcast.sources.partitioned import read_window
from funnelcast.sources.shards import daily_shards, read_events, sharded_scan
from funnelcast.workspace import Workspace, new_workspace, open_workspace

# Default run date of the date-windowed jobs; the plans take any run date.
RUN_DATE = dt.date(2025, 3, 10)


def _raw_events(spark: SparkSession, root: str) -> DataFrame:
    return read_events(configure(spark), table_path(root, "ga_events"))


def _events(spark, root):
    return web.web_events_flatten(_raw_events(spark, root))


def _enrolments(spark, root):
    return crm.enrolments_clean(read_input(configure(spark), root, "crm_enrolments"))


def _leads(spark, root):
    return crm.leads_clean(read_input(configure(spark), root, "crm_leads"))


# ---- CRM cleaning and lookups ------------------------------------------------

def enrolments_clean(spark: SparkSession, root: str) -> DataFrame:
    """Every enrolment cleaned, validated, hashed and time-parsed, over all dates."""
    return _enrolments(spark, root)


def leads_clean(spark: SparkSession, root: str) -> DataFrame:
    """Every lead touch cleaned and hashed, with its contact key, over all dates."""
    return _leads(spark, root)


def name_standardise(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct raw name of both CRM tables with its cleaned forms."""
    configure(spark)
    values = crm.distinct_values(read_input(spark, root, "crm_enrolments"),
                                 read_input(spark, root, "crm_leads"), col="nome")
    return crm.name_standardise(values)


def email_normalise(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct raw e-mail of both CRM tables with its normal form, flag and hash."""
    configure(spark)
    values = crm.distinct_values(read_input(spark, root, "crm_enrolments"),
                                 read_input(spark, root, "crm_leads"), col="email")
    return crm.email_normalise(values)


def phone_normalise(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct raw phone of both CRM tables with digits, E.164 form and hash."""
    configure(spark)
    values = crm.distinct_values(read_input(spark, root, "crm_enrolments"),
                                 read_input(spark, root, "crm_leads"), col="celular")
    return crm.phone_normalise(values)


def enrolment_time_parse(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct raw enrolment time with its UTC timestamp and date, or NULL."""
    values = crm.distinct_values(read_input(configure(spark), root, "crm_enrolments"),
                                 col="datainscricao")
    return crm.enrolment_time_parse(values)


def brand_label_map(spark: SparkSession, root: str) -> DataFrame:
    """Each raw brand label with its cleaned name and row count."""
    return crm.brand_label_map(read_input(configure(spark), root, "crm_enrolments"))


def duplicate_enrolments(spark: SparkSession, root: str) -> DataFrame:
    """Business keys on several extract rows and how many versions they have."""
    return crm.duplicate_enrolments(read_input(configure(spark), root, "crm_enrolments"))


def lead_contacts(spark: SparkSession, root: str) -> DataFrame:
    """Touch count, first and last touch and touch days per contact key."""
    return crm.lead_contacts(_leads(spark, root))


def brand_enrolments_daily(spark: SparkSession, root: str) -> DataFrame:
    """Daily enrolments per brand, with how many carry a valid e-mail."""
    return crm.brand_enrolments_daily(_enrolments(spark, root))


def lead_volume_daily(spark: SparkSession, root: str) -> DataFrame:
    """Daily lead touches with contact-quality counts."""
    return crm.lead_volume_daily(_leads(spark, root))


def email_domain_quality(spark: SparkSession, root: str) -> DataFrame:
    """Rows and valid rows per e-mail domain in enrolments and leads."""
    return crm.email_domain_quality(_enrolments(spark, root), _leads(spark, root))


# ---- Identity and lead time ----------------------------------------------------

def identity_matches(spark: SparkSession, root: str, run_date: dt.date = RUN_DATE) -> DataFrame:
    """Every recent enrolment and earlier lead touch sharing a non-blank hash."""
    return leadtime.identity_matches(_enrolments(spark, root), _leads(spark, root), run_date)


def first_touch(spark: SparkSession, root: str, run_date: dt.date = RUN_DATE) -> DataFrame:
    """Earliest earlier matching lead touch per recent enrolment, with the hours between."""
    return leadtime.first_touch(_enrolments(spark, root), _leads(spark, root), run_date)


def unmatched_enrolments(spark: SparkSession, root: str, run_date: dt.date = RUN_DATE) -> DataFrame:
    """Recent enrolments without any earlier matching lead touch."""
    return leadtime.unmatched_enrolments(_enrolments(spark, root), _leads(spark, root), run_date)


def lead_match_rate_by_brand(spark: SparkSession, root: str, run_date: dt.date = RUN_DATE) -> DataFrame:
    """Share of recent enrolments per brand traced to an earlier lead touch."""
    return leadtime.lead_match_rate_by_brand(_enrolments(spark, root), _leads(spark, root), run_date)


def touches_before_enrolment(spark: SparkSession, root: str, run_date: dt.date = RUN_DATE) -> DataFrame:
    """Earlier matching lead touches per recent enrolment: count, first and last."""
    return leadtime.touches_before_enrolment(_enrolments(spark, root), _leads(spark, root), run_date)


def lead_to_conversion(spark: SparkSession, root: str, run_date: dt.date = RUN_DATE) -> DataFrame:
    """Count, mean and approximate median hours from first touch to enrolment."""
    return leadtime.lead_to_conversion(_enrolments(spark, root), _leads(spark, root), run_date)


def lead_to_conversion_strict(spark: SparkSession, root: str, run_date: dt.date = RUN_DATE) -> DataFrame:
    """As lead_to_conversion, but blank contacts never match."""
    return leadtime.lead_to_conversion(_enrolments(spark, root), _leads(spark, root), run_date,
                                       match_blank=False)


def lead_to_conversion_exact_median(spark: SparkSession, root: str, run_date: dt.date = RUN_DATE) -> DataFrame:
    """As lead_to_conversion, with the exact lower median."""
    return leadtime.lead_to_conversion(_enrolments(spark, root), _leads(spark, root), run_date,
                                       median="exact")


def lead_time_quantiles(spark: SparkSession, root: str, run_date: dt.date = RUN_DATE) -> DataFrame:
    """Approximate deciles and quartiles of lead-to-enrolment hours."""
    return leadtime.lead_time_quantiles(_enrolments(spark, root), _leads(spark, root), run_date)


# ---- Web events -----------------------------------------------------------------

def shard_scan(spark: SparkSession, root: str, start: str = "20250306", end: str = "20250310") -> DataFrame:
    """Raw rows of the daily shards with suffix in [start, end]."""
    return sharded_scan(configure(spark), table_path(root, "ga_events"), start, end)


def web_events_flatten(spark: SparkSession, root: str) -> DataFrame:
    """Every daily-shard event flattened into one typed row."""
    return _events(spark, root)


def purchases_all(spark: SparkSession, root: str) -> DataFrame:
    """All purchase events with a transaction id."""
    return web.purchases(_events(spark, root))


def sessions_by_channel(spark: SparkSession, root: str) -> DataFrame:
    """Sessions and distinct session users per date and channel."""
    return web.sessions_by_channel(_events(spark, root))


def purchases_by_channel(spark: SparkSession, root: str) -> DataFrame:
    """Distinct purchasers and orders per date and channel."""
    return web.purchases_by_channel(_events(spark, root))


def channel_daily_full(spark: SparkSession, root: str) -> DataFrame:
    """Daily funnel per channel; NULL channels of the two sides stay apart."""
    return web.channel_daily(_events(spark, root), null_safe=False)


def channel_daily_null_safe(spark: SparkSession, root: str) -> DataFrame:
    """Daily funnel per channel with one row per channel, NULL included."""
    return web.channel_daily(_events(spark, root), null_safe=True)


def channel_daily_approx(spark: SparkSession, root: str) -> DataFrame:
    """Daily funnel with approximate distinct counts."""
    return web.channel_daily_approx(_events(spark, root))


def campaign_daily_funnel(spark: SparkSession, root: str) -> DataFrame:
    """Daily funnel per channel and campaign."""
    return web.campaign_daily_funnel(_events(spark, root))


def channel_weekly_funnel(spark: SparkSession, root: str) -> DataFrame:
    """Weekly funnel per channel, counting distinct people per week."""
    return web.channel_weekly_funnel(_events(spark, root))


def paid_channels(spark: SparkSession, root: str) -> DataFrame:
    """Every channel with its event count and whether it counts as paid."""
    return web.paid_channels(_events(spark, root))


def event_param_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per parameter key: events, entries, repeats and filled value slots."""
    return web.event_param_profile(_raw_events(spark, root))


def late_event_arrivals(spark: SparkSession, root: str) -> DataFrame:
    """Per daily shard: rows dated before the shard's day, and by how much."""
    return web.late_event_arrivals(daily_shards(_raw_events(spark, root)))


def purchase_revenue_daily(spark: SparkSession, root: str) -> DataFrame:
    """Daily revenue and orders per channel and currency."""
    return web.purchase_revenue_daily(_events(spark, root))


def duplicate_transactions(spark: SparkSession, root: str) -> DataFrame:
    """Order ids tagged on more than one purchase event."""
    return web.duplicate_transactions(_events(spark, root))


def attribution_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Per date: events attributed by struct, by parameters, or not at all."""
    return web.attribution_coverage(daily_shards(_raw_events(spark, root)))


# ---- Channel reports -----------------------------------------------------------

def _daily_funnel(spark: SparkSession, root: str, workspace: str | None) -> DataFrame:
    """The stored daily funnel of a workspace, of which reports read only their dates; else one computed from the export."""
    if workspace is None:
        return channel_daily_full(spark, root)
    return table_scan(spark, open_workspace(configure(spark), workspace).table("channel_daily"), FUNNEL_COLUMNS)


def paid_channel_trend(spark: SparkSession, root: str, min_sessions: int = 200, workspace: str | None = None) -> DataFrame:
    """Paid channel-days of over ``min_sessions`` sessions since 2025-01-01 with 30-day rolling rates."""
    return reports.paid_channel_trend(_daily_funnel(spark, root, workspace), min_sessions=min_sessions)


def rolling_channel_rates(spark: SparkSession, root: str, days: int = 30) -> DataFrame:
    """Rolling rates for every channel and day since 2024-12-01."""
    return reports.rolling_channel_rates(channel_daily_full(spark, root), days=days)


def channel_leaderboard(spark: SparkSession, root: str, run_date: dt.date = RUN_DATE,
                        workspace: str | None = None) -> DataFrame:
    """Top 20 channels of the last 31 days, ranked on the percentage text."""
    return reports.channel_leaderboard(_daily_funnel(spark, root, workspace), run_date)


def channel_leaderboard_numeric(spark: SparkSession, root: str, run_date: dt.date = RUN_DATE,
                                workspace: str | None = None) -> DataFrame:
    """Top 20 channels of the last 31 days, ranked on the numeric rate."""
    return reports.channel_leaderboard(_daily_funnel(spark, root, workspace), run_date, order="numeric")


def channel_totals(spark: SparkSession, root: str) -> DataFrame:
    """Whole-period funnel totals per channel."""
    return web.channel_totals_report(channel_daily_full(spark, root))


def rolling_distinct_users_approx(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct users and purchasers per channel over trailing 30 days."""
    return reports.rolling_distinct_users_approx(_events(spark, root))


# ---- Stored tables and the daily load ------------------------------------------
#
# These jobs write. Each call works in a fresh workspace under the session's
# shared folder (spark.checkpoint.dir, else the warehouse), starting from the
# given history of flattened events, and returns what it wrote.

def _sources(spark: SparkSession, root: str) -> refresh.Sources:
    return refresh.Sources(
        crm_snapshot=read_input(spark, root, "crm_enrolments"),
        leads=read_input(spark, root, "crm_leads"),
        events=_raw_events(spark, root),
    )


def _workspace(spark: SparkSession, root: str, with_history: bool = True, name: str | None = None) -> Workspace:
    ws = open_workspace(configure(spark), name) if name else new_workspace(configure(spark))
    if with_history:
        refresh.start_from_history(spark, ws, read_input(spark, root, "etl_web_events"))
    refresh.ensure_tables(spark, ws)
    return ws


def _window_rows(spark, ws, name, run_date, days, columns):
    start, end = window_bounds(run_date, days)
    return read_window(spark, ws.table(name), refresh.STORED_TABLES[name][1], start, end, columns)


def crm_snapshot_landing(spark: SparkSession, root: str) -> DataFrame:
    """Land the whole CRM enrolment table as Snappy Parquet; one row with the count.

    In production the snapshot comes from :func:`funnelcast.sources.jdbc.jdbc_extract`;
    here the input table stands for the database's rows.
    """
    ws = new_workspace(configure(spark))
    landed = land_snapshot(read_input(spark, root, "crm_enrolments"), ws.landing)
    return spark.createDataFrame([(landed,)], "rows_landed bigint")


def crm_raw_load(spark: SparkSession, root: str) -> DataFrame:
    """Land the CRM snapshot and replace the raw-layer enrolment table with it."""
    ws = new_workspace(configure(spark))
    refresh.land_and_load(spark, ws, read_input(spark, root, "crm_enrolments"))
    return spark.table(ws.table("raw_enrolments", "raw"))


def enrolments_refresh(spark: SparkSession, root: str, run_date: dt.date = RUN_DATE) -> DataFrame:
    """Replace the enrolments table's last four dates; return the rows written."""
    ws = _workspace(spark, root, with_history=False)
    refresh.refresh_enrolments(spark, ws, read_input(spark, root, "crm_enrolments"), run_date)
    return _window_rows(spark, ws, "enrolments", run_date, refresh.CRM_DAYS, ENROLMENT_COLUMNS)


def leads_refresh(spark: SparkSession, root: str, run_date: dt.date = RUN_DATE) -> DataFrame:
    """Replace the leads table's last four dates; return the rows written."""
    ws = _workspace(spark, root, with_history=False)
    refresh.refresh_leads(spark, ws, read_input(spark, root, "crm_leads"), run_date)
    return _window_rows(spark, ws, "leads", run_date, refresh.CRM_DAYS, LEAD_COLUMNS)


def web_events_refresh(spark: SparkSession, root: str, run_date: dt.date = RUN_DATE) -> DataFrame:
    """Replace the stored events' last five dates from the window's shards."""
    ws = _workspace(spark, root)
    refresh.refresh_web_events(spark, ws, _raw_events(spark, root), run_date)
    return _window_rows(spark, ws, "web_events", run_date, refresh.WEB_DAYS, WEB_EVENT_COLUMNS)


def purchases_refresh(spark: SparkSession, root: str, run_date: dt.date = RUN_DATE) -> DataFrame:
    """Refresh events, then replace the purchases table's last five dates."""
    ws = _workspace(spark, root)
    refresh.refresh_web_events(spark, ws, _raw_events(spark, root), run_date)
    refresh.refresh_purchases(spark, ws, run_date)
    return _window_rows(spark, ws, "purchases", run_date, refresh.WEB_DAYS, WEB_EVENT_COLUMNS)


def channel_daily_refresh(spark: SparkSession, root: str, run_date: dt.date = RUN_DATE) -> DataFrame:
    """Refresh events and purchases, then replace channel_daily's last five dates."""
    ws = _workspace(spark, root)
    refresh.refresh_web_events(spark, ws, _raw_events(spark, root), run_date)
    refresh.refresh_purchases(spark, ws, run_date)
    refresh.refresh_channel_daily(spark, ws, run_date)
    return _window_rows(spark, ws, "channel_daily", run_date, refresh.WEB_DAYS, CHANNEL_DAILY_COLUMNS)


def publish_report_views(spark: SparkSession, root: str, run_date: dt.date = RUN_DATE) -> DataFrame:
    """Fill the stored tables, then create or replace the three delivery views over them."""
    ws = _workspace(spark, root)
    refresh.refresh_tables(spark, ws, _sources(spark, root), run_date)
    return views.publish_report_views(spark, ws.etl_db, ws.delivery_db)


def daily_refresh(spark: SparkSession, root: str, run_date: dt.date = RUN_DATE,
                  workspace: str | None = None) -> DataFrame:
    """One whole daily run; rows written per table.

    With ``workspace`` the run works on the stored tables of that name, which
    earlier runs have filled; otherwise on new ones.
    """
    ws = _workspace(spark, root, name=workspace)
    written = refresh.daily_refresh(spark, ws, _sources(spark, root), run_date)
    return spark.createDataFrame(sorted(written.items()), "table_name string, rows_written bigint")


def daily_refresh_queue(spark: SparkSession, root: str, run_dates: tuple = (
        dt.date(2025, 3, 8), dt.date(2025, 3, 9), dt.date(2025, 3, 10))) -> DataFrame:
    """Daily runs asked for at the same time take turns; the log of what each wrote and when."""
    ws = _workspace(spark, root)
    return refresh.refresh_in_turns(spark, ws, _sources(spark, root), list(run_dates))


def daily_refresh_undo(spark: SparkSession, root: str, start_date=dt.date(2025, 3, 1), end_date=RUN_DATE) -> DataFrame:
    """Daily runs from start to end date, the last one undone; rows per stored table before it, after it and after the undo."""
    ws, sources = _workspace(spark, root), _sources(spark, root)
    refresh.history_backfill(spark, ws, sources, start_date, end_date - dt.timedelta(days=1))
    steps = [lambda: None, lambda: refresh.daily_refresh(spark, ws, sources, end_date),
             lambda: refresh.undo_last_run(spark, ws)]
    counts: dict[str, list[int]] = {}
    for step in steps:
        step()
        for row in refresh.stored_counts(spark, ws).collect():
            counts.setdefault(row["table_name"], []).append(row["rows_stored"])
    return spark.createDataFrame([(table, *rows) for table, rows in counts.items()],
                                 "table_name string, rows_before long, rows_after_run long, rows_restored long")


def history_backfill(spark: SparkSession, root: str, start_date=dt.date(2025, 1, 1),
                     end_date=RUN_DATE) -> DataFrame:
    """Daily runs from start to end date in order; rows per stored table and date."""
    ws = _workspace(spark, root)
    refresh.history_backfill(spark, ws, _sources(spark, root), start_date, end_date)
    return refresh.stored_dates(spark, ws)


def channel_daily_history(spark: SparkSession, root: str, start_date=dt.date(2025, 1, 1),
                          end_date=RUN_DATE) -> DataFrame:
    """The stored daily funnel, all dates, after daily runs from start to end date."""
    ws = _workspace(spark, root)
    refresh.history_backfill(spark, ws, _sources(spark, root), start_date, end_date)
    return spark.table(ws.table("channel_daily")).select(*CHANNEL_DAILY_COLUMNS)


def channel_leaderboard_history(spark: SparkSession, root: str, start_date=dt.date(2025, 1, 1),
                                end_date=RUN_DATE) -> DataFrame:
    """The channel leaderboard as it stood after each daily run from start to end date."""
    ws = _workspace(spark, root)
    return refresh.leaderboard_history(spark, ws, _sources(spark, root), start_date, end_date)


def reload_impact(spark: SparkSession, root: str, run_date: dt.date = RUN_DATE) -> DataFrame:
    """Per window date: stored flattened events versus what the reload would write."""
    configure(spark)
    return refresh.reload_impact(read_input(spark, root, "etl_web_events"), _raw_events(spark, root), run_date)


def unparseable_enrolments(spark: SparkSession, root: str) -> DataFrame:
    """Quarantine the enrolment rows dropped for a missing or unreadable time."""
    ws = new_workspace(configure(spark))
    rejected = crm.unparseable_enrolments(read_input(spark, root, "crm_enrolments"))
    table = ws.table("enrolments_quarantine", "raw")
    rejected.write.format("parquet").mode("overwrite").saveAsTable(table)
    return spark.table(table)


def contact_identity_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Group e-mail and phone identities into people across all leads and enrolments."""
    return identity.contact_identity_clusters(spark, _enrolments(spark, root), _leads(spark, root))


def lead_cohort_conversion(spark: SparkSession, root: str) -> DataFrame:
    """Per month of first contact: people, and how many of them enrolled afterwards."""
    enrolments, leads = _enrolments(spark, root), _leads(spark, root)
    clusters = identity.contact_identity_clusters(spark, enrolments, leads)
    return people.lead_cohort_conversion(enrolments, leads, clusters)


def lead_follow_up_list(spark: SparkSession, root: str, run_date: dt.date = RUN_DATE) -> DataFrame:
    """People with recent lead touches who have not enrolled, with their latest contact details."""
    leads = _leads(spark, root)
    clusters = identity.contact_identity_clusters(spark, _enrolments(spark, root), leads)
    return people.lead_follow_up_list(read_input(spark, root, "crm_enrolments"), leads, clusters, run_date)


def enrolment_versions_latest(spark: SparkSession, root: str) -> DataFrame:
    """Each CRM key's latest row across all extracts."""
    return crm.latest_versions(configure(spark).read.parquet(table_path(root, "crm_enrolment_versions")))


def web_sessions(spark: SparkSession, root: str) -> DataFrame:
    """One row per web session: times, channel, landing page, page views and orders."""
    return visits.web_sessions(_raw_events(spark, root))


def order_channel_credit(spark: SparkSession, root: str) -> DataFrame:
    """Orders per channel of the buyer's first and last visit before them."""
    return visits.order_channel_credit(_events(spark, root))
