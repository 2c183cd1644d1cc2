"""Streaming entry points: ``job(spark, root) -> DataFrame``.

Each consumes the input table as a stream into a fresh workspace, stops,
restarts from its checkpoint (which must neither lose nor repeat a row), and
returns what the sink holds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from funnelcast.schemas import FUNNEL_COLUMNS, LEAD_COLUMNS, WEB_EVENT_COLUMNS
from funnelcast.session import configure
from funnelcast.sources.inputs import table_path
from funnelcast.streaming import streams
from funnelcast.workspace import new_workspace


def _run_twice(start) -> None:
    for _ in range(2):
        query = start()
        query.awaitTermination()


def web_events_stream(spark: SparkSession, root: str) -> DataFrame:
    """Flattened events appended by a restartable stream over the export."""
    ws = new_workspace(configure(spark))
    sink, ck = ws.path("streams", "web_events"), ws.path("checkpoints", "web_events")
    _run_twice(lambda: streams.web_events_stream(spark, table_path(root, "ga_events"), sink, ck))
    return spark.read.parquet(sink).select(*WEB_EVENT_COLUMNS)


def purchases_stream(spark: SparkSession, root: str) -> DataFrame:
    """Purchase events appended by a restartable stream over the export."""
    ws = new_workspace(configure(spark))
    sink, ck = ws.path("streams", "purchases"), ws.path("checkpoints", "purchases")
    _run_twice(lambda: streams.purchases_stream(spark, table_path(root, "ga_events"), sink, ck))
    return spark.read.parquet(sink).select(*WEB_EVENT_COLUMNS)


def leads_stream(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned lead touches appended by a restartable stream."""
    ws = new_workspace(configure(spark))
    sink, ck = ws.path("streams", "leads"), ws.path("checkpoints", "leads")
    _run_twice(lambda: streams.leads_stream(spark, table_path(root, "crm_leads"), sink, ck))
    return spark.read.parquet(sink).select(*LEAD_COLUMNS)


def channel_daily_stream(spark: SparkSession, root: str) -> DataFrame:
    """The daily channel funnel as kept current by the streaming job."""
    ws = new_workspace(configure(spark))
    state, out = ws.path("streams", "funnel_state"), ws.path("streams", "channel_daily")
    ck = ws.path("checkpoints", "channel_daily")
    _run_twice(lambda: streams.channel_daily_stream(spark, table_path(root, "ga_events"), state, out, ck))
    return streams.read_funnel_output(spark, out).select(*FUNNEL_COLUMNS)
