"""Sessions, order credit, cohorts, follow-up list, latest versions and kept leaderboards."""

import datetime as dt
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from funnelcast import jobs
from funnelcast.plans import crm, visits, web
from tests.builders import event, param, raw_events
from tests.conftest import data_root

D = dt.date


def test_session_row(spark):
    day, session = D(2025, 3, 5), param("ga_session_id", integer=7)
    rows = [event(day, "page_view", "u", params=[session, param("page_location", "/b")], hour=2),
            event(day, "page_view", "u", params=[session, param("page_location", "/a")], hour=2),
            event(day, "purchase", "u", "Google", "CPC", txn="t1", params=[session], hour=5),
            event(day, "session_start", "u", params=[param("ga_session_id", "7")]),
            event(day, "page_view", None, params=[session])]
    row, = visits.web_sessions(raw_events(spark, rows)).collect()
    assert (row.session_id, row.channel, row.landing_page) == (7, "Google/CPC", "/a")
    assert (row.events, row.page_views, row.orders) == (3, 2, 1)
    assert row.ended_at - row.started_at == dt.timedelta(hours=3)


def test_order_credit_equals_brute_force(spark):
    events = web.web_events_flatten(spark.read.parquet(data_root("sf0.01") + "/ga_events.parquet"))
    seen, orders = defaultdict(list), {}
    for r in events.where("event_name IN ('session_start', 'purchase')").collect():
        if r.event_name == "session_start" and None not in (r.user_pseudo_id, r.source, r.medium):
            seen[r.user_pseudo_id].append((r.event_ts, f"{r.source}/{r.medium}"))
        elif r.event_name == "purchase" and r.transaction_id is not None:
            key = r.transaction_id, r.user_pseudo_id
            orders[key] = min(orders.get(key, r.event_ts), r.event_ts)
    first, last = Counter(), Counter()
    for (_, user), ts in orders.items():
        own = [v for v in seen.get(user, []) if v[0] <= ts]
        latest = max((t for t, _ in own), default=None)
        first[min(own)[1] if own else None] += 1
        last[min(c for t, c in own if t == latest) if own else None] += 1
    got = {r.channel: (r.first_visit_orders, r.last_visit_orders) for r in visits.order_channel_credit(events).collect()}
    assert got == {c: (first[c], last[c]) for c in first | last}


def test_cohorts_and_follow_up(spark):
    root = data_root("sf0.01")
    cluster = {r.contact_key: r.cluster_id for r in jobs.contact_identity_clusters(spark, root).collect()}

    def person(r):
        return cluster.get(f"e:{r.email_hash}") or cluster.get(f"p:{r.phone_hash}")

    touches, enrolled = defaultdict(set), defaultdict(set)
    for r in jobs.leads_clean(spark, root).collect():
        touches[person(r)].add(r.dt_lead)
    for r in jobs.enrolments_clean(spark, root).collect():
        enrolled[person(r)].add(r.inscricao_ts)
    expected = defaultdict(lambda: [0, 0, 0])
    for who, times in touches.items():
        if who:
            after = [t - min(times) for t in enrolled.get(who, ()) if t >= min(times)]
            row = expected[min(times).date().replace(day=1)]
            row[0] += 1
            row[1] += bool(after)
            row[2] += bool(after) and min(after) <= dt.timedelta(days=90)
    got = {r.cohort_month: [r.people, r.enrolled, r.enrolled_90d]
           for r in jobs.lead_cohort_conversion(spark, root).collect()}
    assert got == expected
    calls = jobs.lead_follow_up_list(spark, root).collect()
    assert calls and len({r.person_id for r in calls}) == len(calls)
    for r in calls:
        recent = {t for t in touches[r.person_id] if D(2024, 12, 10) <= t.date() <= D(2025, 3, 10)}
        assert (r.touches, r.last_touch) == (len(recent), max(recent)) and not enrolled.get(r.person_id)


def test_latest_version_is_one_whole_row(spark):
    rows = [(1, "old", "a@b.c", 1), (1, None, "", 3), (1, None, "", 3), (2, "x", None, 2)]
    got = crm.latest_versions(spark.createDataFrame(rows, "businesskey long, nome string, email string, extracted_at long"))
    assert sorted(map(tuple, got.collect())) == [(1, None, "", 3), (2, "x", None, 2)]


def test_leaderboard_and_funnel_of_each_day(spark):
    root, days = data_root("sf0.001"), (D(2025, 3, 9), D(2025, 3, 10))
    kept = jobs.channel_leaderboard_history(spark, root, *days)
    for day in days:
        places = [r.position for r in kept.where(F.col("run_date") == day).orderBy("position").collect()]
        assert places and places == list(range(1, len(places) + 1)) and len(places) <= 20
    stored = jobs.channel_daily_history(spark, root, *days).agg(F.min("event_dt"), F.max("event_dt")).first()
    assert tuple(stored) == (D(2025, 3, 5), D(2025, 3, 10))
