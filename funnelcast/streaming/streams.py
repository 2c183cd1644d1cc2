"""Continuous loads over arriving export files.

Stateless loads (flattened events, purchases, cleaned leads) are plain
``readStream -> transform -> writeStream`` queries into a Parquet file sink;
the sink's commit log and the checkpoint make every row land exactly once
across stops and restarts. The daily funnel keeps exact distinct counts with
``foreachBatch``: each micro-batch stores its pre-aggregated members under its
own batch id (so a replayed batch overwrites itself instead of adding twice),
then recomputes and replaces only the dates the batch touched.

Why not a streaming aggregation: Spark's streaming aggregates do not support
distinct counts, and a deduplicate-then-count chain of stateful operators runs
only in append mode, which emits a date once, after its watermark passes, and
drops rows later than the watermark. The funnel must update a date's counts as
late rows arrive, days after the date, and drop none, so its state is kept as
files partitioned by date and batch.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from funnelcast.operators.funnel import count_members, member_counts, merge_member_counts, with_rates
from funnelcast.plans import crm, web
from funnelcast.schemas import FUNNEL_COLUMNS, RAW_EVENTS, RAW_LEADS
from funnelcast.sources.shards import daily_shards


def read_stream(spark: SparkSession, path: str, schema, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files arriving under ``path`` with a declared schema.

    ``path`` may be a folder or a single file. Its last component is read
    through a one-name glob (``{name}``), which matches exactly that entry and
    keeps the file source from treating a single file as a partition root.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(exact_glob(path))


def exact_glob(path: str) -> str:
    path = path.rstrip("/")
    return f"{posixpath.dirname(path)}/{{{posixpath.basename(path)}}}"


def _start(df: DataFrame, sink: str, checkpoint: str, available_now: bool, name: str) -> StreamingQuery:
    writer = (df.writeStream.format("parquet").outputMode("append").queryName(name)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start(sink)


def web_events_stream(spark: SparkSession, source: str, sink: str, checkpoint: str,
                      available_now: bool = True, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Flatten arriving daily-shard events and append them; a malformed date stops the stream."""
    raw = read_stream(spark, source, RAW_EVENTS, max_files_per_trigger)
    return _start(web.web_events_flatten(raw), sink, checkpoint, available_now, "web_events_stream")


def purchases_stream(spark: SparkSession, source: str, sink: str, checkpoint: str,
                     available_now: bool = True, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Append arriving purchase events that carry a transaction id."""
    raw = read_stream(spark, source, RAW_EVENTS, max_files_per_trigger)
    return _start(web.purchases(web.web_events_flatten(raw)), sink, checkpoint, available_now,
                  "purchases_stream")


def leads_stream(spark: SparkSession, source: str, sink: str, checkpoint: str,
                 available_now: bool = True, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Clean and hash arriving lead touches and append them."""
    raw = read_stream(spark, source, RAW_LEADS, max_files_per_trigger)
    return _start(crm.leads_clean(raw), sink, checkpoint, available_now, "leads_stream")


class FunnelBatchWriter:
    """``foreachBatch`` handler keeping the daily channel funnel exact and current.

    State lives at ``state`` as Parquet partitioned by (event_dt, batch_id):
    the batch's distinct members per (date, channel, kind) with row counts.
    Output lives at ``output`` partitioned by event_dt; each batch replaces the
    dates it touched with counts recomputed from all state of those dates, so a
    late event lands in its own date and nothing is counted twice. Both writes
    are dynamic partition overwrites, so replaying a batch is harmless.
    """

    def __init__(self, state: str, output: str):
        self.state = state
        self.output = output

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        observation = Observation(f"funnel_batch_{batch_id}")
        members = member_counts(web.with_channel(batch), ("channel",)).withColumn(
            "batch_id", F.lit(batch_id).cast("long")).observe(observation, F.count(F.lit(1)).alias("n"))
        (members.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("event_dt", "batch_id").parquet(self.state))
        if observation.get["n"] == 0:
            return
        touched = spark.read.parquet(self.state).where(F.col("batch_id") == batch_id).select(
            "event_dt").distinct()
        state = spark.read.parquet(self.state).join(touched, "event_dt", "left_semi")
        counts = with_rates(count_members(merge_member_counts(state.drop("batch_id"))))
        (counts.select(*FUNNEL_COLUMNS).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("event_dt").parquet(self.output))


def channel_daily_stream(spark: SparkSession, source: str, state: str, output: str, checkpoint: str,
                         available_now: bool = True, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Keep the null-safe daily channel funnel current as events arrive, late ones included."""
    raw = read_stream(spark, source, RAW_EVENTS, max_files_per_trigger)
    events = web.flatten_events(daily_shards(raw)).select(
        "event_date", "event_name", "user_pseudo_id", "transaction_id", "source", "medium")
    writer = (events.writeStream.queryName("channel_daily_stream")
              .option("checkpointLocation", checkpoint)
              .foreachBatch(FunnelBatchWriter(state, output)))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_funnel_output(spark: SparkSession, output: str) -> DataFrame:
    return spark.read.parquet(output).select(*FUNNEL_COLUMNS)
