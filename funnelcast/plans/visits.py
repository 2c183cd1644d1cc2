"""Web visits: the table of sessions, and orders credited to the visits before them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from funnelcast.functions.web import channel_key
from funnelcast.operators.funnel import is_purchase, is_session
from funnelcast.plans.web import flatten_events, purchases, with_channel
from funnelcast.sources.shards import daily_shards


def web_sessions(raw: DataFrame) -> DataFrame:
    """One row per browser id and session id, over all dates and shards it spans.

    The channel and the landing page come from the earliest event that has one; on
    equal times the smallest text wins. Events without either id are left out.
    """
    events = flatten_events(daily_shards(raw), more=[("session_id", "ga_session_id", "int_value"),
                                                     ("page", "page_location", "string_value")])
    viewed = F.col("event_name") == "page_view"

    def earliest(value, usable):
        return F.min(F.when(usable & value.isNotNull(), F.struct("event_ts", value.alias("value"))))["value"]

    return events.where(F.col("user_pseudo_id").isNotNull() & F.col("session_id").isNotNull()).groupBy(
        "user_pseudo_id", "session_id").agg(
        F.min("event_ts").alias("started_at"), F.max("event_ts").alias("ended_at"),
        earliest(channel_key(F.col("source"), F.col("medium")), F.lit(True)).alias("channel"),
        earliest(F.col("page"), viewed).alias("landing_page"),
        F.count(F.lit(1)).alias("events"), F.count_if(viewed).alias("page_views"),
        F.count_distinct(F.when(is_purchase(), F.col("transaction_id"))).alias("orders"))


def order_channel_credit(events: DataFrame) -> DataFrame:
    """Per channel, the orders whose buyer's first and last visit before them came through it.

    The last visit is looked up within the order's day and then over one summary
    row per earlier day, so no task has to sort all events of a busy browser id.
    Orders without an earlier visit are credited to the NULL channel.
    """
    day = F.to_date("ts").alias("day")
    orders = purchases(events).groupBy("transaction_id", F.col("user_pseudo_id").alias("user")).agg(
        F.min("event_ts").alias("ts"))
    visits = with_channel(events).where(is_session() & F.col("user_pseudo_id").isNotNull() & F.col("channel").isNotNull())
    visits = visits.groupBy(F.col("user_pseudo_id").alias("user"), F.col("event_ts").alias("ts")).agg(
        F.min("channel").alias("channel"))
    known = F.col("user").isNotNull()
    both = visits.select("user", day, "ts", F.lit(False).alias("order"), "channel").unionByName(
        orders.where(known).select("user", day, "ts", F.lit(True).alias("order"), F.lit(None).cast("string").alias("channel")))
    so_far = Window.partitionBy("user", "day").orderBy("ts", "order").rowsBetween(Window.unboundedPreceding, 0)
    placed = both.withColumn("today", F.last("channel", ignorenulls=True).over(so_far)).where("order")

    visit = F.when(F.col("channel").isNotNull(), F.struct("ts", "channel"))
    days = both.groupBy("user", "day").agg(F.min(visit).alias("opened"), F.max(visit).alias("closed"))
    by_day = Window.partitionBy("user").orderBy("day")
    days = days.select(
        "user", "day", F.min("opened").over(by_day).alias("first"),
        F.last("closed", ignorenulls=True).over(by_day.rowsBetween(Window.unboundedPreceding, -1)).alias("before"))
    credited = placed.join(days, ["user", "day"]).select(
        F.when(F.col("first.ts") <= F.col("ts"), F.col("first.channel")).alias("opening"),
        F.coalesce("today", "before.channel").alias("closing"))
    nobody = orders.where(~known).select(F.lit(None).cast("string").alias("opening"), F.lit(None).cast("string").alias("closing"))
    sides = credited.unionByName(nobody).select(F.inline(F.array(
        F.struct(F.col("opening").alias("channel"), F.lit(1).alias("opened"), F.lit(0).alias("closed")),
        F.struct(F.col("closing").alias("channel"), F.lit(0).alias("opened"), F.lit(1).alias("closed")))))
    return sides.groupBy("channel").agg(F.sum("opened").alias("first_visit_orders"),
                                        F.sum("closed").alias("last_visit_orders"))
