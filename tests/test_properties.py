"""Property tests on random small inputs (all values are made up for the tests)."""

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from funnelcast.functions import text
from funnelcast.functions.contacts import BLANK_HASH
from funnelcast.operators.identity import earliest_match
from funnelcast.plans import leadtime
from funnelcast.sources.partitioned import replace_date_window
from funnelcast.workspace import new_workspace

SETTINGS = settings(max_examples=8, deadline=None)


def title_case_by_hand(s: str) -> str:
    out, prev = [], None
    for i, ch in enumerate(s.lower()):
        out.append(ch.upper() if i == 0 or prev in text.TITLE_DELIMITERS else ch)
        prev = ch
    return "".join(out)


ALPHABET = "abcdeXYZ áÉçõ'-./(),\t@_+"


@SETTINGS
@given(st.lists(st.text(alphabet=ALPHABET, max_size=12), min_size=1, max_size=40))
def test_title_case_matches_hand_written_rule(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r.t for r in df.select(text.title_case(F.col("v")).alias("t")).collect()]
    assert got == [title_case_by_hand(v) for v in values]


KEYS = ["a", "b", "c", ""]
T0 = dt.datetime(2025, 3, 1)


def hashed(k):
    return BLANK_HASH if k == "" else k * 8


@SETTINGS
@given(
    st.lists(st.tuples(st.integers(0, 5), st.sampled_from(KEYS), st.sampled_from(KEYS), st.integers(0, 48)),
             min_size=1, max_size=12),
    st.lists(st.tuples(st.sampled_from(KEYS), st.sampled_from(KEYS), st.integers(0, 48)), max_size=15),
    st.booleans(),
)
def test_earliest_match_equals_brute_force(spark, conv, touches, match_blank):
    c_rows = [(str(k), "B", T0 + dt.timedelta(hours=h), hashed(e), hashed(p)) for k, e, p, h in conv]
    t_rows = [(T0 + dt.timedelta(hours=h), hashed(e), hashed(p)) for e, p, h in touches]
    c = spark.createDataFrame(c_rows, "business_key string, brand_name string, inscricao_ts timestamp, "
                                      "email_hash string, phone_hash string")
    t = spark.createDataFrame(t_rows, "dt_lead timestamp, email_hash string, phone_hash string")
    got = {(r.business_key, r.inscricao_ts): r.first_contact_ts
           for r in earliest_match(c, t, match_blank=match_blank, partitions=3).collect()}
    want = {}
    for k, _, ts, e, p in c_rows:
        cands = [tt for tt, te, tp in t_rows if tt <= ts and (
            (te == e and (match_blank or e != BLANK_HASH)) or (tp == p and (match_blank or p != BLANK_HASH)))]
        best = min(cands) if cands else None
        prev = want.get((k, ts), None)
        want[(k, ts)] = min(x for x in (prev, best) if x is not None) if (prev or best) else None
    assert got == want


@SETTINGS
@given(st.lists(st.tuples(st.sampled_from(["Alpha", "Beta", "  ", None]), st.integers(1, 200)),
                max_size=12))
def test_brand_rows_add_up_to_total(spark, units):
    e_rows = [(str(i), b, T0 + dt.timedelta(hours=h), f"e{i}", BLANK_HASH) for i, (b, h) in enumerate(units)]
    l_rows = [(T0 - dt.timedelta(hours=i), f"e{i}", BLANK_HASH) for i in range(len(units))]
    e = spark.createDataFrame(e_rows, "business_key string, brand_name string, inscricao_ts timestamp, "
                                      "email_hash string, phone_hash string").withColumn(
        "inscricao_dt", F.to_date("inscricao_ts"))
    l = spark.createDataFrame(l_rows, "dt_lead timestamp, email_hash string, phone_hash string").withColumn(
        "dt_lead_dt", F.to_date("dt_lead"))
    rows = {r.brand_name: r for r in leadtime.lead_to_conversion(e, l, dt.date(2025, 3, 10),
                                                                 match_blank=False).collect()}
    total = rows.pop("Others")
    assert total.converted_leads == sum(r.converted_leads for r in rows.values()) == len(units)


@settings(max_examples=5, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 9), st.integers(1, 5)), max_size=10),
       st.lists(st.tuples(st.integers(3, 6), st.integers(1, 5)), max_size=10))
def test_window_replace_is_idempotent_and_local(spark, old, new):
    ws = new_workspace(spark, "proptest")
    table = ws.table("t")
    day = dt.date(2025, 3, 1)
    frame = spark.createDataFrame([(x, day + dt.timedelta(days=d)) for d, x in old], "x long, d date")
    replace_date_window(spark, frame, table, "d", day, day + dt.timedelta(days=9))
    update = spark.createDataFrame([(x, day + dt.timedelta(days=d)) for d, x in new], "x long, d date")
    start, end = day + dt.timedelta(days=3), day + dt.timedelta(days=6)
    replace_date_window(spark, update, table, "d", start, end)
    first = sorted((r.d, r.x) for r in spark.table(table).collect())
    replace_date_window(spark, update, table, "d", start, end)
    assert sorted((r.d, r.x) for r in spark.table(table).collect()) == first
    outside = sorted((day + dt.timedelta(days=d), x) for d, x in old if not 3 <= d <= 6)
    inside = sorted((day + dt.timedelta(days=d), x) for d, x in new)
    assert first == sorted(outside + inside)
