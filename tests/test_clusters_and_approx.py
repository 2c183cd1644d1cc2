"""Connected identity clusters against a brute-force union-find, and approximate
counts against exact ones. Identities are made up for the tests."""

import random

from pyspark.sql import functions as F

from funnelcast import jobs
from funnelcast.operators.identity import connected_components
from funnelcast.plans import reports, web


def union_find(vertices, edges):
    parent = {v: v for v in vertices}

    def find(v):
        while parent[v] != v:
            parent[v] = parent[parent[v]]
            v = parent[v]
        return v

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return {v: find(v) for v in vertices}


def test_components_match_union_find(spark):
    rng = random.Random(3)
    vertices = [f"v{i:04d}" for i in range(400)]
    edges = [(f"v{i:04d}", f"v{i + 1:04d}") for i in range(0, 60)]           # a long chain
    edges += [("v0100", f"v{i:04d}") for i in range(101, 160)]               # a hot star
    edges += [(rng.choice(vertices), rng.choice(vertices)) for _ in range(150)]
    edges += [("v0399", "v0399")]                                            # a self loop
    v = spark.createDataFrame([(x,) for x in vertices], "id string")
    e = spark.createDataFrame(edges, "src string, dst string")
    got = {r.id: r.component for r in connected_components(spark, v, e).collect()}
    assert got == union_find(vertices, edges)


def test_cluster_report_is_consistent(spark, sf001):
    rows = jobs.contact_identity_clusters(spark, sf001).collect()
    by_cluster = {}
    for r in rows:
        by_cluster.setdefault(r.cluster_id, []).append(r)
    for cid, members in by_cluster.items():
        assert cid == min(m.contact_key for m in members)
        assert all(m.cluster_size == len(members) for m in members)
    assert len({r.contact_key for r in rows}) == len(rows)


def within(approx, exact):
    return abs(approx - exact) <= max(1, 0.05 * exact) and ((approx == 0) == (exact == 0))


def test_approx_funnel_within_tolerance(spark, sf001):
    exact = {(r.event_dt, r.channel): r for r in jobs.channel_daily_null_safe(spark, sf001).collect()}
    approx = {(r.event_dt, r.channel): r for r in jobs.channel_daily_approx(spark, sf001).collect()}
    assert exact.keys() == approx.keys()
    for k, a in approx.items():
        e = exact[k]
        assert a.sessions == e.sessions
        assert within(a.users, e.users) and within(a.purchasers, e.purchasers) and within(a.orders, e.orders)


def test_rolling_distinct_users_within_tolerance(spark, sf001):
    events = web.with_channel(jobs.web_events_flatten(spark, sf001)).where(
        F.col("event_date").isNotNull() & F.col("channel").isNotNull())
    sessions = events.where(F.col("event_name") == "session_start").select("event_date", "channel", "user_pseudo_id")
    buyers = web.purchases(events).select("event_date", "channel", "user_pseudo_id")
    spine = jobs.channel_daily_null_safe(spark, sf001).where(F.col("channel").isNotNull()).select("event_dt", "channel")

    def exact(rows, name):
        joined = spine.join(rows, "channel").where(
            (F.col("event_date") <= F.col("event_dt")) & (F.col("event_date") >= F.date_sub("event_dt", 29)))
        return joined.groupBy("event_dt", "channel").agg(F.count_distinct("user_pseudo_id").alias(name))

    truth = spine.join(exact(sessions, "u"), ["event_dt", "channel"], "left").join(
        exact(buyers, "p"), ["event_dt", "channel"], "left").fillna(0)
    want = {(r.event_dt, r.channel): (r.u, r.p) for r in truth.collect()}
    got = {(r.event_dt, r.channel): (r.users_30d, r.purchasers_30d)
           for r in reports.rolling_distinct_users_approx(events).collect()}
    assert got.keys() == want.keys()
    for k, (u, p) in got.items():
        assert within(u, want[k][0]) and within(p, want[k][1]), (k, u, p, want[k])


def test_hashed_and_text_ids_give_the_same_clusters(spark):
    from funnelcast.plans.identity import clusters_from_links

    links = spark.createDataFrame(
        [("e:a", "p:1"), ("e:b", "p:1"), ("e:c", None), (None, "p:2"), ("e:d", "p:3"), ("e:d", "p:4")],
        "src string, dst string")
    hashed = sorted(tuple(r) for r in clusters_from_links(spark, links, hashed_ids=True).collect())
    text = sorted(tuple(r) for r in clusters_from_links(spark, links, hashed_ids=False).collect())
    assert hashed == text == [("e:a", "e:a", 3), ("e:b", "e:a", 3), ("e:c", "e:c", 1), ("e:d", "e:d", 3),
                              ("p:1", "e:a", 3), ("p:2", "p:2", 1), ("p:3", "e:d", 3), ("p:4", "e:d", 3)]
