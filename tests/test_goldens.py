"""Hand-computed goldens for the funnel, the leaderboard, rolling rates and lead time."""

import datetime as dt

from pyspark.sql import functions as F

from funnelcast.functions.contacts import BLANK_HASH
from funnelcast.operators.funnel import with_rates
from funnelcast.plans import leadtime, reports, web
from tests.builders import event, h, raw_events

D = dt.date
RUN = D(2025, 3, 10)


def funnel_events(spark):
    g, f = ("google", "cpc"), ("facebook", "social")
    rows = [
        event(D(2025, 3, 5), "session_start", "u5", *g),
        *[event(D(2025, 3, 9), "session_start", "u1", *g)] * 2,
        event(D(2025, 3, 9), "session_start", "u2", *g),
        *[event(D(2025, 3, 9), "purchase", "u1", *g, txn="tx1")] * 2,
        event(D(2025, 3, 9), "purchase", "u1", *g, txn="tx2"),
        event(D(2025, 3, 9), "purchase", "u2", *g),
        event(D(2025, 3, 9), "session_start", "u3", *f),
        event(D(2025, 3, 10), "purchase", "u3", *f, txn="tx3"),
        event(D(2025, 3, 10), "session_start", "u4", None, "cpc"),
        event(D(2025, 3, 10), "purchase", "u4", None, "cpc", txn="tx4"),
    ]
    return web.web_events_window(raw_events(spark, rows), RUN, 4)


def test_funnel_and_leaderboard(spark):
    events = funnel_events(spark)
    assert web.purchases(events).count() == 5
    daily = web.channel_daily(events)
    got = sorted(((r.event_dt.day, r.channel, r.sessions, r.users, r.purchasers, r.orders, r.conv_rate_users,
                  None if r.conv_rate_sessions is None else round(r.conv_rate_sessions, 6))
                 for r in daily.collect()), key=str)
    assert got == sorted([
        (9, "google/cpc", 3, 2, 1, 2, 0.5, round(2 / 3, 6)),
        (9, "facebook/social", 1, 1, 0, 0, 0.0, 0.0),
        (10, "facebook/social", 0, 0, 1, 1, None, None),
        (10, None, 1, 1, 0, 0, 0.0, 0.0),
        (10, None, 0, 0, 1, 1, None, None),
    ], key=str)
    board = [tuple(r) for r in reports.channel_leaderboard(daily, RUN).collect()]
    assert board == [("google/cpc", 2, 1, "50.00%"), ("facebook/social", 1, 1, "100.00%"), (None, 1, 1, "100.00%")]
    numeric = [r.channel for r in reports.channel_leaderboard(daily, RUN, order="numeric").collect()]
    assert numeric == ["facebook/social", None, "google/cpc"]
    merged = web.channel_daily(events, null_safe=True).where(F.col("channel").isNull()).collect()
    assert [(r.sessions, r.users, r.purchasers, r.orders) for r in merged] == [(1, 1, 1, 1)]


def test_rolling_rates_skip_quiet_days(spark):
    rows = [(D(2025, 1, 1), 300, 200, 10, 12), (D(2025, 1, 15), 200, 100, 50, 50),
            (D(2025, 1, 30), 400, 300, 30, 30), (D(2025, 1, 31), 250, 100, 10, 22)]
    daily = with_rates(spark.createDataFrame(
        [(d, "google/cpc", *c) for d, *c in rows],
        "event_dt date, channel string, sessions long, users long, purchasers long, orders long"))
    trend = reports.paid_channel_trend(daily)
    got = {r.event_dt: (round(r.conv_rate_users_30d, 6), round(r.conv_rate_sessions_30d, 6)) for r in trend.collect()}
    assert got == {D(2025, 1, 1): (0.05, 0.04), D(2025, 1, 30): (0.08, 0.06), D(2025, 1, 31): (0.1, 0.08)}


def lead_inputs(spark):
    ts = dt.datetime
    enrol = [
        ("1", "Alpha", ts(2025, 3, 9, 12), h("a"), h("p")),
        ("2", "Alpha", ts(2025, 3, 9, 12), h("b"), h("q")),
        ("3", None, ts(2025, 3, 8), h("c"), BLANK_HASH),
        ("4", "Beta", ts(2025, 3, 7), h("d"), h("r")),
    ]
    leads = [
        (ts(2025, 3, 8, 12), h("a"), h("z")),
        (ts(2025, 3, 7, 12), h("x"), h("p")),
        (ts(2025, 3, 9, 6), h("b"), h("q")),
        (ts(2025, 3, 1), h("y"), BLANK_HASH),
        (ts(2025, 3, 7, 0, 0, 1), h("d"), h("r")),
        (ts(2023, 12, 10), h("a"), h("p")),
    ]
    e = spark.createDataFrame(enrol, "business_key string, brand_name string, inscricao_ts timestamp, "
                                     "email_hash string, phone_hash string").withColumn(
        "inscricao_dt", F.to_date("inscricao_ts"))
    l = spark.createDataFrame(leads, "dt_lead timestamp, email_hash string, phone_hash string").withColumns(
        {"dt_lead_dt": F.to_date("dt_lead"), "lead_sk": F.sha2(F.concat_ws("|", "email_hash", "phone_hash"), 256)})
    return e, l


def rows_of(df):
    return sorted(tuple(r) for r in df.collect())


def test_lead_time_golden(spark):
    e, l = lead_inputs(spark)
    assert rows_of(leadtime.lead_to_conversion(e, l, RUN)) == [
        ("Alpha", 2, 27.0, 6.0), ("Others", 3, 74.0, 48.0), ("Unknown", 1, 168.0, 168.0)]
    assert rows_of(leadtime.lead_to_conversion(e, l, RUN, median="exact")) == [
        ("Alpha", 2, 27.0, 6.0), ("Others", 3, 74.0, 48.0), ("Unknown", 1, 168.0, 168.0)]
    assert rows_of(leadtime.lead_to_conversion(e, l, RUN, match_blank=False)) == [
        ("Alpha", 2, 27.0, 6.0), ("Others", 2, 27.0, 6.0)]
    none = l.where(F.lit(False))
    assert rows_of(leadtime.lead_to_conversion(e, none, RUN)) == [("Others", 0, None, None)]
    assert rows_of(leadtime.lead_to_conversion(e, none, RUN, median="exact")) == [("Others", 0, None, None)]
    q = {r.brand_name: r for r in leadtime.lead_time_quantiles(e, none, RUN).collect()}
    assert list(q) == ["Others"] and q["Others"].n == 0 and q["Others"].p50 is None


def test_first_touch_and_unmatched_partition_units(spark):
    e, l = lead_inputs(spark)
    first = {r.business_key: r.hours_lead_to_inscricao for r in leadtime.first_touch(e, l, RUN).collect()}
    assert first == {"1": 48.0, "2": 6.0, "3": 168.0}
    assert [r.business_key for r in leadtime.unmatched_enrolments(e, l, RUN).collect()] == ["4"]
    rates = {r.brand_name: (r.enrolments, r.matched) for r in leadtime.lead_match_rate_by_brand(e, l, RUN).collect()}
    assert rates == {"Alpha": (2, 2), "Unknown": (1, 1), "Beta": (1, 0)}


def test_identity_pairs_never_match_blank(spark):
    e, l = lead_inputs(spark)
    got = sorted((r.business_key, r.dt_lead.day, r.matched_on) for r in leadtime.identity_matches(e, l, RUN).collect())
    assert got == [("1", 7, "phone"), ("1", 8, "email"), ("2", 9, "both")]


def test_repeated_rows_repeat_pairs_but_not_units(spark):
    e, l = lead_inputs(spark)
    e2, l2 = e.unionByName(e), l.unionByName(l)
    assert leadtime.identity_matches(e2, l2, RUN).count() == 4 * 3
    assert rows_of(leadtime.lead_to_conversion(e2, l2, RUN)) == rows_of(leadtime.lead_to_conversion(e, l, RUN))


def test_outer_merge_of_two_sides_equals_single_aggregation(spark, sf001):
    from funnelcast import jobs
    from funnelcast.operators.funnel import outer_merge_metrics
    from tests.oracle import normalise

    s = jobs.sessions_by_channel(spark, sf001)
    p = jobs.purchases_by_channel(spark, sf001)
    for null_safe, job in ((False, jobs.channel_daily_full), (True, jobs.channel_daily_null_safe)):
        merged = with_rates(outer_merge_metrics(s, p, ["event_dt", "channel"], null_safe=null_safe))
        want = job(spark, sf001)
        assert normalise(tuple(r) for r in merged.select(*want.columns).collect()) == \
            normalise(tuple(r) for r in want.collect())


def test_rolling_sum_and_conform(spark):
    from funnelcast.operators.rolling import rolling_sum
    from funnelcast.sources.inputs import conform

    daily = spark.createDataFrame([(D(2025, 1, 1), "c", 1), (D(2025, 1, 3), "c", 2), (D(2025, 1, 9), "c", 4)],
                                  "event_dt date, channel string, users long")
    got = [r.users_30d for r in rolling_sum(daily, ["users"], days=3).orderBy("event_dt").collect()]
    assert got == [1, 3, 4]
    out = conform(daily, ["channel", "n"], renames={"users": "n"}, casts={"n": "string"})
    assert out.columns == ["channel", "n"] and dict(out.dtypes)["n"] == "string"


def test_brand_named_like_the_total_keeps_its_row(spark):
    from funnelcast.operators.stats import latency_stats

    df = spark.createDataFrame([("Others", 10), ("Beta", 30)], "brand string, seconds long")
    for median in ("approx", "exact"):
        rows = sorted((r["brand"], r["n"], r["sum"]) for r in latency_stats(df, "seconds", "brand", "Others", median).collect())
        assert rows == [("Beta", 1, 30), ("Others", 1, 10), ("Others", 2, 40)]
