"""Channel reports: paid-channel trend, rolling rates, leaderboards, rolling reach."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelcast.functions.numeric import format_pct
from funnelcast.functions.web import PAID_CHANNEL_PATTERN
from funnelcast.operators.filters import (filter_min_volume, filter_paid_channels, since_date,
                                          trailing_window)
from funnelcast.operators.funnel import is_purchase, is_session
from funnelcast.operators.ranking import sort_by_rate, top_channels
from funnelcast.operators.rolling import rolling_distinct_estimate, rolling_rates
from funnelcast.plans.web import with_channel
from funnelcast.schemas import FUNNEL_COLUMNS

TREND_COLUMNS = FUNNEL_COLUMNS + ["conv_rate_users_30d", "conv_rate_sessions_30d"]


def paid_channel_trend(daily: DataFrame, since="2025-01-01", pattern: str = PAID_CHANNEL_PATTERN,
                       min_sessions: int = 200, days: int = 30) -> DataFrame:
    """Busy paid channel-days with rolling 30-day rates, best daily user rate first.

    The volume threshold applies before the window, so quiet days are absent
    from the rolling sums too.
    """
    kept = filter_min_volume(filter_paid_channels(since_date(daily, "event_dt", since), pattern),
                             min_sessions)
    return sort_by_rate(rolling_rates(kept, days=days).select(*TREND_COLUMNS))


def rolling_channel_rates(daily: DataFrame, since="2024-12-01", days: int = 30) -> DataFrame:
    """Rolling rates for every non-NULL channel and day (no paid filter, no threshold)."""
    rows = since_date(daily.where(F.col("channel").isNotNull()), "event_dt", since)
    return rolling_rates(rows, days=days).select(*TREND_COLUMNS)


def channel_leaderboard(daily: DataFrame, run_date, days: int = 30, k: int = 20,
                        order: str = "text") -> DataFrame:
    """Top ``k`` channels over [run_date - days, run_date] by user conversion rate.

    All NULL-channel rows form one group; users and purchasers are sums of
    daily counts (user-days).
    """
    recent = trailing_window(daily, "event_dt", run_date, days)
    sums = recent.groupBy("channel").agg(
        F.sum("users").cast("long").alias("users"),
        F.sum("purchasers").cast("long").alias("purchasers"),
    ).withColumn("conv_rate_users_pct", format_pct(F.col("purchasers"), F.col("users")))
    return top_channels(sums, k, order)


def rolling_distinct_users_approx(events: DataFrame, days: int = 30, lg_config_k: int = 14) -> DataFrame:
    """Approximate distinct session users and purchasers per channel over trailing days.

    Daily HyperLogLog sketches per channel (about 0.8% error at lg_config_k=14)
    are unioned over the frame, so people active on many days count once.
    Rows are the (date, channel) pairs with any session or purchase.
    """
    rows = with_channel(events).where(
        F.col("event_date").isNotNull() & F.col("channel").isNotNull() & (is_session() | is_purchase()))
    sketches = rows.groupBy(F.col("event_date").alias("event_dt"), "channel").agg(
        F.hll_sketch_agg(F.when(is_session(), F.col("user_pseudo_id")), lg_config_k).alias("_users"),
        F.hll_sketch_agg(F.when(is_purchase(), F.col("user_pseudo_id")), lg_config_k).alias("_buyers"),
    )
    return rolling_distinct_estimate(
        sketches, {"users_30d": "_users", "purchasers_30d": "_buyers"}, days=days)
