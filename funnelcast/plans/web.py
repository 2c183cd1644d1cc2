"""Web-analytics datasets: flattened events, purchases, funnels and profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelcast.functions.temporal import from_micros, parse_event_date, refuse_event_date, try_event_date
from funnelcast.functions.web import (PAID_CHANNEL_PATTERN, channel_key, event_param,
                                      is_paid_channel, numeric_param, param_keys,
                                      resolve_attribution)
from funnelcast.operators.filters import (filter_events, ingestion_stamp, require_not_null, trailing_window,
                                          window_bounds)
from funnelcast.operators.funnel import (PURCHASE_EVENT, approx_channel_funnel, channel_funnel, channel_totals,
                                         is_purchase, is_session)
from funnelcast.functions.temporal import shard_suffix
from funnelcast.sources.shards import daily_shards, shard_date, shard_range


def with_event_date(raw: DataFrame) -> DataFrame:
    """``raw`` with event_date parsed; a malformed text fails the job even if later steps skip its row.

    The filter keeps every row. Spark moves no later filter below one that isn't
    deterministic, so each row's date is read before rows are dropped.
    """
    parsed = raw.withColumn("event_date", parse_event_date(F.col("event_date")))
    return parsed.where(F.coalesce(F.unix_date("event_date") + F.rand(0) > -1e9, F.lit(True)))


def flatten_events(raw: DataFrame, at=None, more: list[tuple[str, str, str]] = ()) -> DataFrame:
    """One typed row per nested event, with resolved attribution and purchase fields.

    event_date is parsed strictly (a malformed text fails the job); source,
    medium and campaign take the traffic-source struct first, else the event
    parameter; the utm_*, transaction_id and currency columns are the string slot
    of the first parameter with that key; value is its double slot, else its
    integer slot. The key array is built once per row and searched per key.
    ``more`` adds (column, parameter key, value slot) columns.
    """
    params, keys = F.col("event_params"), F.col("_keys")
    return _event_columns(with_event_date(raw), ingestion_stamp(at).alias("_ingestion_ts"),
                          *[event_param(params, keys, key, slot).alias(name) for name, key, slot in more])


def _event_columns(dated: DataFrame, *more) -> DataFrame:
    """The typed columns of events whose event_date is a date already, then ``more``."""
    keyed = dated.select("*", param_keys(F.col("event_params")).alias("_keys"))
    params, keys = F.col("event_params"), F.col("_keys")
    attribution = resolve_attribution(F.col("traffic_source"), params, keys)
    return keyed.select(
        "event_date",
        from_micros(F.col("event_timestamp")).alias("event_ts"),
        "event_name", "user_pseudo_id", "user_id",
        attribution["source"].alias("source"),
        attribution["medium"].alias("medium"),
        attribution["campaign"].alias("campaign"),
        *[event_param(params, keys, k).alias(k)
          for k in ("utm_source", "utm_medium", "utm_campaign", "transaction_id")],
        numeric_param(params, keys, "value").alias("value"),
        event_param(params, keys, "currency").alias("currency"),
        *more,
    )


def web_events_flatten(raw: DataFrame, at=None) -> DataFrame:
    """Every event of the daily shards, flattened; intraday shards are left out."""
    return flatten_events(daily_shards(raw), at)


def web_events_window(raw: DataFrame, run_date, days: int = 4, at=None) -> DataFrame:
    """Flattened events of the window's shards whose own event_date is in the window.

    Reads only shards with suffix in [run_date - days, run_date]; late rows dated
    before the window are dropped.
    """
    start, end = window_bounds(run_date, days)
    shards = shard_range(raw, shard_suffix(start), shard_suffix(end))
    return trailing_window(flatten_events(shards, at), "event_date", run_date, days)


def flatten_shards(raw: DataFrame, start, end) -> DataFrame:
    """Events of the shards dated start to end, flattened ahead of several refreshes.

    Keeps the shard's name. A malformed event_date fails only the refreshes that cover
    its shard: its text waits in ``_malformed`` until :func:`flattened_window` reads the row.
    """
    date = try_event_date(F.col("event_date"))
    dated = shard_range(raw, shard_suffix(start), shard_suffix(end)).withColumns(
        {"_malformed": F.when(date.isNull(), F.col("event_date")), "event_date": date})
    return _event_columns(dated, "_malformed", "shard")


def flattened_window(flat: DataFrame, run_date, days: int = 4, at=None) -> DataFrame:
    """The rows of :func:`web_events_window`, from shards that :func:`flatten_shards` flattened."""
    start, end = window_bounds(run_date, days)
    rows = shard_range(flat, shard_suffix(start), shard_suffix(end))
    checked = rows.withColumns({"event_date": refuse_event_date(F.col("_malformed"), F.col("event_date")),
                                "_ingestion_ts": ingestion_stamp(at)})
    return trailing_window(checked, "event_date", run_date, days).drop("_malformed", "shard")


def purchases(events: DataFrame) -> DataFrame:
    """Purchase events (exact name) with a transaction id; repeats stay."""
    return require_not_null(filter_events(events, PURCHASE_EVENT), "transaction_id")


def with_channel(events: DataFrame) -> DataFrame:
    return events.withColumn("channel", channel_key(F.col("source"), F.col("medium")))


def channel_daily(events: DataFrame, null_safe: bool = False) -> DataFrame:
    """Daily funnel per channel from flattened events (purchases are derived from them)."""
    return channel_funnel(with_channel(events), ("channel",), null_safe=null_safe)


def channel_daily_from_tables(events: DataFrame, purchase_rows: DataFrame,
                              null_safe: bool = False) -> DataFrame:
    """Daily funnel from a stored events table and a stored purchases table.

    Sessions come from the events table and purchases from the purchases table,
    as the stored pipeline keeps them; one union feeds one aggregation.
    """
    cols = ["event_date", "event_name", "user_pseudo_id", "transaction_id", "source", "medium"]
    sessions = events.where(is_session()).select(*cols)
    bought = purchase_rows.where(is_purchase()).select(*cols)
    return channel_daily(sessions.unionByName(bought), null_safe=null_safe)


def campaign_daily_funnel(events: DataFrame) -> DataFrame:
    """Funnel per (date, channel, campaign); NULL channel and campaign each match NULL."""
    return channel_funnel(with_channel(events), ("channel", "campaign"), null_safe=True)


def channel_weekly_funnel(events: DataFrame) -> DataFrame:
    """Funnel per ISO week (starting Monday) and channel, NULL channel included.

    Users, purchasers and orders are distinct within the week, so a person
    active on several days of a week counts once (unlike sums of daily counts).
    """
    weekly = with_channel(events).withColumn(
        "week_start", F.date_trunc("week", F.col("event_date")).cast("date"))
    funnel = channel_funnel(weekly, ("channel",), null_safe=True, date_col="week_start")
    return funnel.withColumnRenamed("event_dt", "week_start")


def channel_daily_approx(events: DataFrame) -> DataFrame:
    return approx_channel_funnel(with_channel(events), ("channel",))


def sessions_by_channel(events: DataFrame) -> DataFrame:
    rows = with_channel(events).where(is_session() & F.col("event_date").isNotNull())
    return rows.groupBy(F.col("event_date").alias("event_dt"), "channel").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.count_distinct("user_pseudo_id").alias("users"),
    )


def purchases_by_channel(events: DataFrame) -> DataFrame:
    rows = with_channel(purchases(events)).where(F.col("event_date").isNotNull())
    return rows.groupBy(F.col("event_date").alias("event_dt"), "channel").agg(
        F.count_distinct("user_pseudo_id").alias("purchasers"),
        F.count_distinct("transaction_id").alias("orders"),
    )


def channel_totals_report(daily: DataFrame) -> DataFrame:
    return channel_totals(daily).select("channel", "sessions", "users", "purchasers", "orders",
                                        "conv_rate_users", "conv_rate_sessions")


def paid_channels(events: DataFrame, pattern: str = PAID_CHANNEL_PATTERN) -> DataFrame:
    """Every non-NULL channel with its event count and whether the paid pattern selects it."""
    rows = with_channel(events).where(F.col("channel").isNotNull())
    return rows.groupBy("channel").agg(F.count(F.lit(1)).alias("events")).withColumn(
        "is_paid", is_paid_channel(F.col("channel"), pattern))


def purchase_revenue_daily(events: DataFrame) -> DataFrame:
    """Revenue per (date, channel, currency); refunds (negative values) are summed as they are."""
    rows = with_channel(purchases(events)).where(F.col("event_date").isNotNull())
    return rows.groupBy(F.col("event_date").alias("event_dt"), "channel", "currency").agg(
        F.count(F.lit(1)).alias("purchase_events"),
        F.count_distinct("transaction_id").alias("orders"),
        F.sum("value").alias("revenue"),
    )


def duplicate_transactions(events: DataFrame) -> DataFrame:
    """Order ids tagged on two or more purchase events."""
    per_id = purchases(events).groupBy("transaction_id").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_distinct("user_pseudo_id").alias("users"),
        F.min("event_ts").alias("first_ts"),
        F.max("event_ts").alias("last_ts"),
        F.count_distinct("event_date").alias("dates"),
    )
    return per_id.where(F.col("events") >= 2)


def attribution_coverage(raw_daily: DataFrame) -> DataFrame:
    """Per event date: events attributed by the struct, by parameters, or not at all."""
    keyed = raw_daily.select("*", param_keys(F.col("event_params")).alias("_keys"))
    params, keys = F.col("event_params"), F.col("_keys")
    ts = F.col("traffic_source")
    attribution = resolve_attribution(ts, params, keys)
    rows = keyed.select(
        parse_event_date(F.col("event_date")).alias("event_date"),
        (ts["source"].isNotNull() & ts["medium"].isNotNull()).alias("struct_full"),
        (attribution["source"].isNotNull() & attribution["medium"].isNotNull()).alias("resolved"),
    )
    return rows.groupBy("event_date").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(F.col("struct_full")).alias("from_struct"),
        F.count_if(F.col("resolved") & ~F.col("struct_full")).alias("from_params"),
        F.count_if(~F.col("resolved")).alias("unattributed"),
    )


def late_event_arrivals(raw_daily: DataFrame) -> DataFrame:
    """Per daily shard: rows, rows without a date, rows dated before the shard's day."""
    rows = raw_daily.select(
        shard_date().alias("shard_date"),
        parse_event_date(F.col("event_date")).alias("event_date"),
    )
    late = F.col("event_date") < F.col("shard_date")
    return rows.groupBy("shard_date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("event_date").isNull()).alias("null_date_rows"),
        F.count_if(late).alias("late_rows"),
        F.max(F.when(late, F.datediff("shard_date", "event_date"))).cast("long").alias("max_days_late"),
    )


def event_param_profile(raw: DataFrame) -> DataFrame:
    """Per parameter key: events carrying it, entries, repeats and filled value slots.

    Entries are exploded with their position; an entry counts for ``events``
    when it is its key's first occurrence in the row, and for
    ``repeated_events`` when the key occurs again later in the row. Both tests
    are positional lookups in the row's key array, so one aggregation by key
    (a handful of groups, combined map-side) does the rest.
    """
    keys = param_keys(F.col("event_params"))
    entries = raw.select(keys.alias("_keys"), F.posexplode("event_params").alias("_pos", "_p"))
    key, pos, ks = F.col("_p")["key"], F.col("_pos"), F.col("_keys")
    first_null = F.array_position(F.transform(ks, lambda x: x.isNull()), F.lit(True))
    first_at = F.when(key.isNull(), first_null).otherwise(F.array_position(ks, key))
    later = F.slice(ks, pos + 2, F.greatest(F.size(ks) - pos - 1, F.lit(1)))
    again = F.when(key.isNull(), F.exists(later, lambda x: x.isNull())).otherwise(
        F.array_contains(later, key)) & (pos + 1 < F.size(ks))
    is_first = first_at == pos + 1
    value = F.col("_p")["value"]
    return entries.groupBy(key.alias("param_key")).agg(
        F.count_if(is_first).alias("events"),
        F.count(F.lit(1)).alias("entries"),
        F.count_if(is_first & again).alias("repeated_events"),
        *[F.count(value[s]).alias(out) for s, out in (
            ("string_value", "string_entries"), ("int_value", "int_entries"),
            ("float_value", "float_entries"), ("double_value", "double_entries"))],
    )
