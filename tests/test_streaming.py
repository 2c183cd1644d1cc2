"""Streams over files that arrive in several batches, stopped and restarted.

The input files are cut from the 0.01 sample by the test itself.
"""

import os
import tempfile

from pyspark.sql import functions as F

from funnelcast.plans import crm, web
from funnelcast.sources.inputs import read_input
from funnelcast.sources.shards import read_events
from funnelcast.streaming import streams
from tests.oracle import normalise


def split_into_files(df, folder, parts):
    """Write ``df`` as ``parts`` Parquet files, one write per part, so they arrive as separate files."""
    buckets = df.withColumn("_b", F.pmod(F.xxhash64(*df.columns), F.lit(parts)))
    for i in range(parts):
        buckets.where(F.col("_b") == i).drop("_b").coalesce(1).write.mode("append").parquet(folder)


def drain(start):
    query = start()
    query.awaitTermination()
    return query


def as_rows(df, drop=("_ingestion_ts",)):
    cols = [c for c in df.columns if c not in drop]
    return normalise(tuple(r) for r in df.select(*cols).collect())


def test_web_and_purchase_streams_equal_batch(spark, sf001):
    scratch = tempfile.mkdtemp(prefix="stream-")
    src = os.path.join(scratch, "events")
    raw = read_events(spark, os.path.join(sf001, "ga_events.parquet"))
    split_into_files(raw, src, 4)
    sink, ck = os.path.join(scratch, "sink"), os.path.join(scratch, "ck")
    drain(lambda: streams.web_events_stream(spark, src, sink, ck, max_files_per_trigger=1))
    drain(lambda: streams.web_events_stream(spark, src, sink, ck, max_files_per_trigger=1))
    assert as_rows(spark.read.parquet(sink)) == as_rows(web.web_events_flatten(raw))
    psink, pck = os.path.join(scratch, "psink"), os.path.join(scratch, "pck")
    drain(lambda: streams.purchases_stream(spark, src, psink, pck, max_files_per_trigger=2))
    assert as_rows(spark.read.parquet(psink)) == as_rows(web.purchases(web.web_events_flatten(raw)))


def test_restart_after_new_files_neither_loses_nor_repeats(spark, sf001):
    scratch = tempfile.mkdtemp(prefix="stream-")
    src = os.path.join(scratch, "leads")
    raw = read_input(spark, sf001, "crm_leads")
    first, second = raw.randomSplit([0.5, 0.5], seed=7)
    split_into_files(first, src, 2)
    sink, ck = os.path.join(scratch, "sink"), os.path.join(scratch, "ck")
    drain(lambda: streams.leads_stream(spark, src, sink, ck, max_files_per_trigger=1))
    split_into_files(second, src, 2)
    drain(lambda: streams.leads_stream(spark, src, sink, ck, max_files_per_trigger=1))
    assert as_rows(spark.read.parquet(sink)) == as_rows(crm.leads_clean(raw))


def test_funnel_stream_counts_late_rows_exactly(spark, sf001):
    scratch = tempfile.mkdtemp(prefix="stream-")
    src = os.path.join(scratch, "events")
    raw = read_events(spark, os.path.join(sf001, "ga_events.parquet"))
    split_into_files(raw, src, 5)
    state, out, ck = (os.path.join(scratch, n) for n in ("state", "out", "ck"))
    drain(lambda: streams.channel_daily_stream(spark, src, state, out, ck, max_files_per_trigger=2))
    drain(lambda: streams.channel_daily_stream(spark, src, state, out, ck, max_files_per_trigger=2))
    expected = web.channel_daily(web.web_events_flatten(raw), null_safe=True)
    assert as_rows(streams.read_funnel_output(spark, out)) == as_rows(expected)


def test_replayed_batch_is_not_counted_twice(spark, sf001):
    scratch = tempfile.mkdtemp(prefix="stream-")
    raw = read_events(spark, os.path.join(sf001, "ga_events.parquet"))
    events = web.web_events_flatten(raw)
    writer = streams.FunnelBatchWriter(os.path.join(scratch, "state"), os.path.join(scratch, "out"))
    writer(events, 0)
    writer(events, 0)
    expected = web.channel_daily(events, null_safe=True)
    assert as_rows(streams.read_funnel_output(spark, os.path.join(scratch, "out"))) == as_rows(expected)


def test_empty_first_batch_is_harmless(spark, sf001):
    scratch = tempfile.mkdtemp(prefix="stream-")
    events = web.web_events_flatten(read_events(spark, os.path.join(sf001, "ga_events.parquet")))
    writer = streams.FunnelBatchWriter(os.path.join(scratch, "state"), os.path.join(scratch, "out"))
    writer(events.limit(0), 0)
    writer(events, 1)
    expected = web.channel_daily(events, null_safe=True)
    assert as_rows(streams.read_funnel_output(spark, os.path.join(scratch, "out"))) == as_rows(expected)
