"""The daily conversion funnel: sessions, users, purchasers and orders per group.

Both funnel sides come from one scan and two aggregations. Each input row becomes
one "member" record per counted thing (a session row gives its user; a purchase
gives its user and its order id), the first aggregation removes repeats per
(date, group, kind, member) with a map-side combine, and the second counts
members per (date, group). Hot groups (a crawler, a blank channel) are thus
pre-aggregated before any shuffle and never collected into one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from funnelcast.functions.numeric import safe_ratio
from funnelcast.functions.web import PURCHASE_EVENT, SESSION_EVENT

SESSION, PURCHASER, ORDER = "s", "p", "o"


def is_session(name: Column | None = None) -> Column:
    return (F.col("event_name") if name is None else name) == F.lit(SESSION_EVENT)


def is_purchase() -> Column:
    """A purchase event (exact name) that carries a transaction id."""
    return (F.col("event_name") == F.lit(PURCHASE_EVENT)) & F.col("transaction_id").isNotNull()


def _members(events: DataFrame, date_col: str, keys: Sequence[str]) -> DataFrame:
    session_member = F.struct(F.lit(SESSION).alias("kind"), F.col("user_pseudo_id").alias("member"))
    purchaser_member = F.struct(F.lit(PURCHASER).alias("kind"), F.col("user_pseudo_id").alias("member"))
    order_member = F.struct(F.lit(ORDER).alias("kind"), F.col("transaction_id").alias("member"))
    members = (
        F.when(is_session(), F.array(session_member))
        .when(is_purchase(), F.array(purchaser_member, order_member))
    )
    return (
        events.where(F.col(date_col).isNotNull() & (is_session() | is_purchase()))
        .select(F.col(date_col).alias("event_dt"), *keys, F.inline(members))
    )


def member_counts(events: DataFrame, keys: Sequence[str] = ("channel",),
                  date_col: str = "event_date") -> DataFrame:
    """One row per (date, keys, kind, member) with how many input rows carried it.

    kind is 's' (a session row and its user), 'p' (a purchaser) or 'o' (an
    order id). Repeats collapse map-side before the shuffle.
    """
    keys = list(keys)
    return (
        _members(events, date_col, keys)
        .groupBy("event_dt", *keys, "kind", "member")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def count_members(per_member: DataFrame, keys: Sequence[str] = ("channel",)) -> DataFrame:
    """The four funnel counts from member rows unique per (date, keys, kind, member)."""
    kind = F.col("kind")
    known = F.col("member").isNotNull()
    return per_member.groupBy("event_dt", *keys).agg(
        F.coalesce(F.sum(F.when(kind == SESSION, F.col("n"))), F.lit(0)).cast("long").alias("sessions"),
        F.count_if((kind == SESSION) & known).alias("users"),
        F.count_if((kind == PURCHASER) & known).alias("purchasers"),
        F.count_if(kind == ORDER).alias("orders"),
    )


def merge_member_counts(per_member: DataFrame, keys: Sequence[str] = ("channel",)) -> DataFrame:
    """Combine member rows from several batches: a member seen in many counts once."""
    return per_member.groupBy("event_dt", *keys, "kind", "member").agg(
        F.sum("n").cast("long").alias("n"))


def funnel_counts(events: DataFrame, keys: Sequence[str] = ("channel",),
                  date_col: str = "event_date") -> DataFrame:
    """Per (date, keys), NULL keys grouped together: the four funnel counts.

    sessions counts ``session_start`` rows; users counts distinct non-NULL session
    users; purchasers and orders count distinct users and transaction ids of
    purchase events with an id.
    """
    return count_members(member_counts(events, keys, date_col), list(keys))


def with_rates(df: DataFrame) -> DataFrame:
    return df.withColumns({
        "conv_rate_users": safe_ratio(F.col("purchasers"), F.col("users")),
        "conv_rate_sessions": safe_ratio(F.col("orders"), F.col("sessions")),
    })


def split_unmatched_null_keys(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Reproduce a full outer join whose NULL keys never match.

    Where any key is NULL, the session side and the purchase side stay separate
    rows: one with the session counts (if there were sessions) and one with the
    purchase counts (if there were orders). Other rows pass unchanged.
    """
    counted = ["sessions", "users", "purchasers", "orders"]
    zero = F.lit(0).cast("long")
    whole = F.struct(*[F.col(c).alias(c) for c in counted])
    session_side = F.struct(F.col("sessions").alias("sessions"), F.col("users").alias("users"),
                            zero.alias("purchasers"), zero.alias("orders"))
    purchase_side = F.struct(zero.alias("sessions"), zero.alias("users"),
                             F.col("purchasers").alias("purchasers"), F.col("orders").alias("orders"))
    any_null = F.lit(False)
    for k in keys:
        any_null = any_null | F.col(k).isNull()
    parts = F.when(
        any_null,
        F.filter(F.array(F.when(F.col("sessions") > 0, session_side),
                         F.when(F.col("orders") > 0, purchase_side)),
                 lambda p: p.isNotNull()),
    ).otherwise(F.array(whole))
    return counts.select("event_dt", *keys, F.inline(parts))


def channel_funnel(events: DataFrame, keys: Sequence[str] = ("channel",), null_safe: bool = False,
                   date_col: str = "event_date") -> DataFrame:
    """Daily funnel with both rates.

    ``null_safe=False`` gives a full outer join of the two sides in which NULL
    keys never match (a date can have a NULL-channel row per side);
    ``null_safe=True`` merges them into one row per key.
    """
    counts = funnel_counts(events, keys, date_col)
    if not null_safe:
        counts = split_unmatched_null_keys(counts, keys)
    return with_rates(counts).select("event_dt", *keys, "sessions", "users", "purchasers", "orders",
                                     "conv_rate_users", "conv_rate_sessions")


def approx_channel_funnel(events: DataFrame, keys: Sequence[str] = ("channel",),
                          date_col: str = "event_date", rsd: float = 0.01) -> DataFrame:
    """One-shuffle funnel with HyperLogLog++ distinct counts (about 1% error).

    Each group carries a fixed-size sketch instead of its members, so the
    aggregation is a plain partial/final aggregate whatever the data size.
    """
    keys = list(keys)
    rows = events.where(F.col(date_col).isNotNull() & (is_session() | is_purchase()))
    counts = rows.groupBy(F.col(date_col).alias("event_dt"), *keys).agg(
        F.count_if(is_session()).alias("sessions"),
        F.approx_count_distinct(F.when(is_session(), F.col("user_pseudo_id")), rsd).alias("users"),
        F.approx_count_distinct(F.when(is_purchase(), F.col("user_pseudo_id")), rsd).alias("purchasers"),
        F.approx_count_distinct(F.when(is_purchase(), F.col("transaction_id")), rsd).alias("orders"),
    )
    return with_rates(counts).select("event_dt", *keys, "sessions", "users", "purchasers", "orders",
                                     "conv_rate_users", "conv_rate_sessions")


def channel_totals(daily: DataFrame, by: str = "channel") -> DataFrame:
    """Sums of daily counts per channel (users and purchasers are user-days)."""
    sums = daily.groupBy(by).agg(*[F.sum(c).cast("long").alias(c)
                                   for c in ("sessions", "users", "purchasers", "orders")])
    return with_rates(sums)


def outer_merge_metrics(left: DataFrame, right: DataFrame, keys: Sequence[str],
                        null_safe: bool = False) -> DataFrame:
    """Full outer join of two pre-aggregated metric tables on ``keys``.

    Keys are coalesced from either side and missing counts become 0. With
    ``null_safe=False`` NULL keys never match (each side keeps its own row).
    Both inputs are already one row per key, so the join is one-to-one.
    """
    keys = list(keys)
    metrics_l = [c for c in left.columns if c not in keys]
    metrics_r = [c for c in right.columns if c not in keys]
    l = left.select(*[F.col(k).alias(f"_l_{k}") for k in keys], *metrics_l)
    r = right.select(*[F.col(k).alias(f"_r_{k}") for k in keys], *metrics_r)
    on = F.lit(True)
    for k in keys:
        a, b = F.col(f"_l_{k}"), F.col(f"_r_{k}")
        on = on & (a.eqNullSafe(b) if null_safe else a == b)
    joined = l.join(r, on, "full")
    return joined.select(
        *[F.coalesce(F.col(f"_l_{k}"), F.col(f"_r_{k}")).alias(k) for k in keys],
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in metrics_l + metrics_r],
    )
