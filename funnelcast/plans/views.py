"""The three delivery views, as Spark SQL over the stored tables.

A view stores only its query, so every read recomputes the report from the
tables' contents at read time, and ``current_date()`` is the reader's date.
``as_of`` replaces that date with a fixed one (a date literal) where a
reproducible reading is wanted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from funnelcast.functions.contacts import BLANK_HASH
from funnelcast.functions.web import PAID_CHANNEL_PATTERN
from funnelcast.operators.identity import MIN_SALT_BUCKETS, salt_buckets_for

CURRENT_DATE = "current_date()"


def paid_channel_trend_sql(etl_db: str, since: str = "2025-01-01", pattern: str = PAID_CHANNEL_PATTERN,
                           min_sessions: int = 200, days: int = 30) -> str:
    """Busy paid channel-days since ``since`` with rolling rates, from events and purchases.

    Same plan shape as :func:`funnelcast.operators.funnel.funnel_counts`: session
    and purchase rows become member records, counted per (date, channel, kind,
    member) and then per (date, channel), with no join. NULL channels never pass
    the paid-channel filter, so merging them is harmless here.
    """
    return f"""
WITH members AS (
  SELECT event_date AS event_dt, concat(source, '/', medium) AS channel,
         inline(array(named_struct('kind', 's', 'member', user_pseudo_id)))
  FROM {etl_db}.web_events
  WHERE event_name = 'session_start' AND event_date >= DATE'{since}'
  UNION ALL
  SELECT event_date AS event_dt, concat(source, '/', medium) AS channel,
         inline(array(named_struct('kind', 'p', 'member', user_pseudo_id),
                      named_struct('kind', 'o', 'member', transaction_id)))
  FROM {etl_db}.purchases
  WHERE event_name = 'purchase' AND transaction_id IS NOT NULL AND event_date >= DATE'{since}'
),
per_member AS (
  SELECT event_dt, channel, kind, member, count(*) AS n FROM members GROUP BY event_dt, channel, kind, member
),
daily AS (
  SELECT event_dt, channel,
         CAST(coalesce(sum(CASE WHEN kind = 's' THEN n END), 0) AS BIGINT) AS sessions,
         count_if(kind = 's' AND member IS NOT NULL) AS users,
         count_if(kind = 'p' AND member IS NOT NULL) AS purchasers,
         count_if(kind = 'o') AS orders
  FROM per_member GROUP BY event_dt, channel
),
kept AS (SELECT * FROM daily WHERE lower(channel) RLIKE R'{pattern}' AND sessions > {min_sessions})
SELECT event_dt, channel, sessions, users, purchasers, orders,
  try_divide(CAST(purchasers AS DOUBLE), CAST(nullif(users, 0) AS DOUBLE)) AS conv_rate_users,
  try_divide(CAST(orders AS DOUBLE), CAST(nullif(sessions, 0) AS DOUBLE)) AS conv_rate_sessions,
  try_divide(CAST(sum(purchasers) OVER w AS DOUBLE), CAST(nullif(sum(users) OVER w, 0) AS DOUBLE))
    AS conv_rate_users_30d,
  try_divide(CAST(sum(orders) OVER w AS DOUBLE), CAST(nullif(sum(sessions) OVER w, 0) AS DOUBLE))
    AS conv_rate_sessions_30d
FROM kept
WINDOW w AS (PARTITION BY channel ORDER BY unix_date(event_dt) RANGE BETWEEN {days - 1} PRECEDING AND CURRENT ROW)
ORDER BY conv_rate_users DESC NULLS LAST
"""


def channel_leaderboard_sql(etl_db: str, as_of: str = CURRENT_DATE, days: int = 30, k: int = 20) -> str:
    """Top channels of the trailing window, ranked on the formatted rate text."""
    hundredths = "((20000 * purchasers + users) div (2 * users))"
    return f"""
WITH g AS (
  SELECT channel, CAST(sum(users) AS BIGINT) AS users, CAST(sum(purchasers) AS BIGINT) AS purchasers
  FROM {etl_db}.channel_daily
  WHERE event_dt BETWEEN date_sub({as_of}, {days}) AND {as_of}
  GROUP BY channel
)
SELECT channel, users, purchasers,
  CASE WHEN users > 0 THEN concat(CAST({hundredths} div 100 AS STRING), '.',
                                  lpad(CAST({hundredths} % 100 AS STRING), 2, '0'), '%') END
    AS conv_rate_users_pct
FROM g
ORDER BY conv_rate_users_pct DESC NULLS LAST, purchasers DESC NULLS LAST, channel ASC NULLS LAST
LIMIT {k}
"""


def lead_to_conversion_sql(etl_db: str, as_of: str = CURRENT_DATE, days: int = 90,
                           touch_days: int = 365, total_label: str = "Others",
                           salt_buckets: int = MIN_SALT_BUCKETS) -> str:
    """Lead-to-enrolment hours per brand plus a total row, from the stored CRM tables.

    Same plan shape as :func:`funnelcast.operators.identity.earliest_match`: one
    join on (key kind, key) against the earliest touch per key, with the blank
    hash salted over ``salt_buckets``; brand rows and the total from one aggregation.
    """
    keyed = ("inline(array(named_struct('kind', 'e', 'key', email_hash), "
             "named_struct('kind', 'p', 'key', phone_hash)))")
    return f"""
WITH cap AS (
  SELECT business_key,
         coalesce(nullif(regexp_replace(brand_name, R'(?U)\\A\\s+|\\s+\\z', ''), ''), 'Unknown') AS brand_name,
         inscricao_ts, email_hash, phone_hash
  FROM {etl_db}.enrolments
  WHERE inscricao_dt BETWEEN date_sub({as_of}, {days}) AND {as_of}
),
firsts AS (
  SELECT kind, key, min(dt_lead) AS first
  FROM (SELECT dt_lead, {keyed} FROM {etl_db}.leads
        WHERE dt_lead_dt BETWEEN date_sub({as_of}, {days + touch_days}) AND {as_of})
  GROUP BY kind, key
),
salted AS (
  SELECT kind, key, first,
         explode(CASE WHEN key = '{BLANK_HASH}' THEN sequence(0, {salt_buckets - 1}) ELSE array(0) END) AS salt
  FROM firsts
),
conv AS (
  SELECT business_key, brand_name, inscricao_ts, kind, key,
         CASE WHEN key = '{BLANK_HASH}'
              THEN CAST(pmod(xxhash64(business_key, brand_name, inscricao_ts), {salt_buckets}) AS INT)
              ELSE 0 END AS salt
  FROM (SELECT business_key, brand_name, inscricao_ts, {keyed} FROM cap)
),
fc AS (
  SELECT c.business_key, c.brand_name, c.inscricao_ts,
         min(CASE WHEN s.first <= c.inscricao_ts THEN s.first END) AS first_contact_ts
  FROM conv c LEFT JOIN salted s ON c.kind = s.kind AND c.key = s.key AND c.salt = s.salt
  GROUP BY c.business_key, c.brand_name, c.inscricao_ts
),
d AS (
  SELECT g.name AS brand_name, g.total, seconds
  FROM (SELECT brand_name, timestampdiff(SECOND, first_contact_ts, inscricao_ts) AS seconds
        FROM fc WHERE first_contact_ts IS NOT NULL)
  LATERAL VIEW explode(array(struct(brand_name AS name, false AS total),
                             struct('{total_label}' AS name, true AS total))) t AS g
  UNION ALL SELECT '{total_label}', true, CAST(NULL AS BIGINT)
),
stats AS (
  SELECT brand_name, count(seconds) AS n, sum(seconds) AS s, percentile_approx(seconds, 0.5, 10000) AS m
  FROM d GROUP BY brand_name, total
)
SELECT brand_name, n AS converted_leads,
  CASE WHEN n > 0 THEN CAST((2 * s + 36 * n) div (72 * n) AS DOUBLE) / 100 END AS avg_hours_lead_to_inscricao,
  CAST((2 * m + 36) div 72 AS DOUBLE) / 100 AS median_hours_lead_to_inscricao
FROM stats
"""


def publish_view(spark: SparkSession, name: str, query: str) -> None:
    """Create or replace a named view (idempotent).

    A view whose stored text already is ``query`` is left as it is, which saves
    re-analysing it on every daily run.
    """
    if spark.catalog.tableExists(name):
        current = spark.sql(f"SHOW CREATE TABLE {name}").first()[0]
        if query.strip() in current:
            return
    spark.sql(f"CREATE OR REPLACE VIEW {name} AS {query}")


def publish_report_views(spark: SparkSession, etl_db: str, delivery_db: str,
                         min_sessions: int = 200) -> DataFrame:
    """Create or replace paid_channel_trend, channel_leaderboard and lead_to_conversion."""
    views = {
        "paid_channel_trend": paid_channel_trend_sql(etl_db, min_sessions=min_sessions),
        "channel_leaderboard": channel_leaderboard_sql(etl_db),
        "lead_to_conversion": lead_to_conversion_sql(etl_db, salt_buckets=salt_buckets_for(spark)),
    }
    for name, query in views.items():
        publish_view(spark, f"{delivery_db}.{name}", query)
    return spark.createDataFrame([(name,) for name in views], "view_name string")
