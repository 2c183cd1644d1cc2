"""Value-based rolling windows over daily per-channel rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from funnelcast.functions.numeric import safe_ratio
from funnelcast.functions.temporal import epoch_day


def trailing_frame(by: str = "channel", date_col: str = "event_dt", days: int = 30):
    """The current day and the ``days - 1`` calendar days before it; gaps count as days.

    Partitioned by channel, so one task holds one channel's days: bounded by the
    number of dates, not by the data volume.
    """
    return Window.partitionBy(by).orderBy(epoch_day(F.col(date_col))).rangeBetween(-(days - 1), 0)


def rolling_sum(daily: DataFrame, cols, by: str = "channel", date_col: str = "event_dt",
                days: int = 30, suffix: str = "_30d") -> DataFrame:
    """Add the trailing-frame sum of each column (gaps count as days)."""
    w = trailing_frame(by, date_col, days)
    return daily.withColumns({f"{c}{suffix}": F.sum(c).over(w) for c in cols})


def rolling_rates(daily: DataFrame, by: str = "channel", date_col: str = "event_dt",
                  days: int = 30) -> DataFrame:
    """Add conv_rate_users_30d and conv_rate_sessions_30d: ratios of rolling sums.

    All four sums share one frame, so Spark evaluates them in one Window node.
    """
    w = trailing_frame(by, date_col, days)
    return daily.withColumns({
        "conv_rate_users_30d": safe_ratio(F.sum("purchasers").over(w), F.sum("users").over(w)),
        "conv_rate_sessions_30d": safe_ratio(F.sum("orders").over(w), F.sum("sessions").over(w)),
    })


def rolling_distinct_estimate(sketches: DataFrame, sketch_cols: dict[str, str], by: str = "channel",
                              date_col: str = "event_dt", days: int = 30) -> DataFrame:
    """Distinct counts over a trailing frame from per-day HyperLogLog sketches.

    Union of daily sketches is exact set union up to sketch error, so a person
    active on many days counts once; each row carries only fixed-size sketches.
    """
    w = trailing_frame(by, date_col, days)
    return sketches.select(date_col, by, *[
        F.hll_sketch_estimate(F.hll_union_agg(F.col(src), True).over(w)).alias(out)
        for out, src in sketch_cols.items()
    ])
