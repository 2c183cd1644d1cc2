"""Sorts and top-k rankings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelcast.functions.numeric import safe_ratio


def sort_by_rate(df: DataFrame, col: str = "conv_rate_users") -> DataFrame:
    """Global descending sort, NULLs last (a range-partitioned sort in Spark)."""
    return df.orderBy(F.desc_nulls_last(col))


def leaderboard_order(order: str = "text") -> list:
    """Sort columns of a leaderboard: conversion rate, then purchasers, then channel name."""
    if order == "text":
        first = F.desc_nulls_last("conv_rate_users_pct")
    elif order == "numeric":
        first = F.desc_nulls_last(safe_ratio(F.col("purchasers"), F.col("users")))
    else:
        raise ValueError(f"order must be 'text' or 'numeric', not {order!r}")
    return [first, F.desc_nulls_last("purchasers"), F.asc_nulls_last("channel")]


def top_channels(df: DataFrame, k: int = 20, order: str = "text") -> DataFrame:
    """First ``k`` channels by conversion rate, then purchasers, then channel name.

    ``order="text"`` ranks on the formatted percentage text, so '9.50%' ranks
    above '10.00%'; ``order="numeric"`` ranks on purchasers / users. Planned as
    a top-k (TakeOrderedAndProject): each task keeps only its best ``k`` rows.
    """
    return df.orderBy(*leaderboard_order(order)).limit(k)
