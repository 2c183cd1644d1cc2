"""Row filters and stamps shared by the datasets and reports."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from funnelcast.functions.temporal import as_date, days_before
from funnelcast.functions.web import PAID_CHANNEL_PATTERN, is_paid_channel


def window_bounds(run_date, days: int) -> tuple[dt.date, dt.date]:
    """[run_date - days, run_date]: ``days + 1`` dates, both ends included."""
    end = as_date(run_date)
    return days_before(end, days), end


def trailing_window(df: DataFrame, date_col: str, run_date, days: int) -> DataFrame:
    """Keep rows dated from run_date - days to run_date.

    The bounds are literals, so on a date-partitioned table Spark prunes
    partitions and on plain Parquet it pushes the range to the scan.
    """
    start, end = window_bounds(run_date, days)
    return df.where(F.col(date_col).between(F.lit(start), F.lit(end)))


def since_date(df: DataFrame, date_col: str, since) -> DataFrame:
    """Lower date bound with no upper bound."""
    return df.where(F.col(date_col) >= F.lit(as_date(since)))


def require_not_null(df: DataFrame, *cols: str) -> DataFrame:
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return df.where(cond)


def filter_events(df: DataFrame, *names: str) -> DataFrame:
    """Case-sensitive match on the event name."""
    return df.where(F.col("event_name").isin(*names))


def filter_paid_channels(df: DataFrame, pattern: str = PAID_CHANNEL_PATTERN,
                         channel_col: str = "channel") -> DataFrame:
    """Keep channels whose lower-cased name contains a match; NULL channels drop."""
    return df.where(is_paid_channel(F.col(channel_col), pattern))


def filter_min_volume(df: DataFrame, min_sessions: int = 200, col: str = "sessions") -> DataFrame:
    """Keep aggregated rows with strictly more sessions than the threshold."""
    return df.where(F.col(col) > F.lit(min_sessions))


def ingestion_stamp(at=None) -> Column:
    """The run's time: the query start by default, or a fixed instant."""
    if at is None:
        return F.current_timestamp()
    return F.lit(at).cast("timestamp")


def stamp_ingestion(df: DataFrame, at=None) -> DataFrame:
    return df.withColumn("_ingestion_ts", ingestion_stamp(at))
