"""Independent check SQL (DuckDB) stating what the load jobs write, for run date 2025-03-10.

Row counts and contents that do not depend on the run's timestamp: the CRM
windows are 2025-03-07..10, the web windows 2025-03-06..10 (shards
events_20250306..events_20250310).
"""

from funnelcast.plans.crm_sql import ENROLMENTS, LEADS
from funnelcast.plans.web_sql import DAILY_EVENTS, _funnel

WINDOW_EVENTS = (DAILY_EVENTS.rstrip() +
                 "\n  AND shard >= 'events_20250306' AND shard <= 'events_20250310'\n")

NEW_WEB_EVENTS = f"""
SELECT * FROM ({WINDOW_EVENTS}) WHERE event_date BETWEEN DATE '2025-03-06' AND DATE '2025-03-10'
"""

NEW_PURCHASES = f"""
SELECT * FROM ({NEW_WEB_EVENTS}) WHERE event_name = 'purchase' AND transaction_id IS NOT NULL
"""

NEW_CHANNEL_DAILY = _funnel(["channel"], False, NEW_WEB_EVENTS)

NEW_ENROLMENTS = f"SELECT * FROM ({ENROLMENTS}) WHERE inscricao_dt BETWEEN DATE '2025-03-07' AND DATE '2025-03-10'"
NEW_LEADS = f"SELECT * FROM ({LEADS}) WHERE dt_lead_dt BETWEEN DATE '2025-03-07' AND DATE '2025-03-10'"

CRM_SNAPSHOT_LANDING = "SELECT CAST(count(*) AS BIGINT) AS rows_landed FROM crm_enrolments"

CRM_RAW_LOAD = "SELECT * FROM crm_enrolments"

PUBLISH_REPORT_VIEWS = """
SELECT 'paid_channel_trend' AS view_name
UNION ALL SELECT 'channel_leaderboard'
UNION ALL SELECT 'lead_to_conversion'
"""


def _counts(column: str, history: bool) -> str:
    web = (f"(SELECT count(*) FROM etl_web_events WHERE event_date NOT BETWEEN DATE '2025-03-06' AND DATE '2025-03-10')"
           f" + (SELECT count(*) FROM ({NEW_WEB_EVENTS}))" if history else f"(SELECT count(*) FROM ({NEW_WEB_EVENTS}))")
    parts = {
        "raw_enrolments": "(SELECT count(*) FROM crm_enrolments)",
        "enrolments": f"(SELECT count(*) FROM ({NEW_ENROLMENTS}))",
        "leads": f"(SELECT count(*) FROM ({NEW_LEADS}))",
        "web_events": web,
        "purchases": f"(SELECT count(*) FROM ({NEW_PURCHASES}))",
        "channel_daily": f"(SELECT count(*) FROM ({NEW_CHANNEL_DAILY}))",
    }
    return "\nUNION ALL\n".join(f"SELECT '{name}' AS table_name, CAST({expr} AS BIGINT) AS {column}"
                               for name, expr in parts.items())


# Rows each table receives in one daily run.
DAILY_REFRESH = _counts("rows_written", history=False)

# Rows each table holds after a stopped run is finished, starting from the events history.
DAILY_REFRESH_RERUN = _counts("rows_stored", history=True)

RELOAD_IMPACT = f"""
WITH d AS (SELECT CAST(unnest(generate_series(DATE '2025-03-06', DATE '2025-03-10', INTERVAL 1 DAY)) AS DATE) AS event_date),
s AS (
  SELECT event_date, count(*) AS n,
         count(*) FILTER (WHERE event_name = 'purchase' AND transaction_id IS NOT NULL) AS p
  FROM etl_web_events WHERE event_date BETWEEN DATE '2025-03-06' AND DATE '2025-03-10' GROUP BY event_date
),
w AS (
  SELECT event_date, count(*) AS n,
         count(*) FILTER (WHERE event_name = 'purchase' AND transaction_id IS NOT NULL) AS p
  FROM ({NEW_WEB_EVENTS}) GROUP BY event_date
)
SELECT d.event_date, CAST(COALESCE(s.n, 0) AS BIGINT) AS stored_rows, CAST(COALESCE(w.n, 0) AS BIGINT) AS new_rows,
       CAST(COALESCE(s.p, 0) AS BIGINT) AS stored_purchases, CAST(COALESCE(w.p, 0) AS BIGINT) AS new_purchases
FROM d LEFT JOIN s USING (event_date) LEFT JOIN w USING (event_date)
"""

# Daily-shard events with their shard's date, flattened as the loads flatten them.
_SHARDED_EVENTS = DAILY_EVENTS.replace(
    "SELECT\n", "SELECT CAST(strptime(substr(shard, 8, 8), '%Y%m%d') AS DATE) AS shard_day,\n", 1)

# After daily runs from 2025-01-01 to 2025-03-10, a web date d holds the rows of the last run covering
# it, run date r = least(d + 4, 2025-03-10): shards r - 4 .. r with event_date d. CRM dates hold all
# their cleaned rows. The events history starts within the covered range, so none of it survives.
_BACKFILLED_EVENTS = f"""
SELECT * EXCLUDE (shard_day) FROM ({_SHARDED_EVENTS})
WHERE event_date BETWEEN DATE '2024-12-28' AND DATE '2025-03-10'
  AND shard_day BETWEEN least(event_date + 4, DATE '2025-03-10') - 4 AND least(event_date + 4, DATE '2025-03-10')
"""

HISTORY_BACKFILL = f"""
SELECT 'enrolments' AS table_name, inscricao_dt AS stored_date, CAST(count(*) AS BIGINT) AS rows
FROM ({ENROLMENTS}) WHERE inscricao_dt BETWEEN DATE '2024-12-29' AND DATE '2025-03-10' GROUP BY inscricao_dt
UNION ALL
SELECT 'leads', dt_lead_dt, CAST(count(*) AS BIGINT)
FROM ({LEADS}) WHERE dt_lead_dt BETWEEN DATE '2024-12-29' AND DATE '2025-03-10' GROUP BY dt_lead_dt
UNION ALL
SELECT 'web_events', event_date, CAST(count(*) AS BIGINT) FROM ({_BACKFILLED_EVENTS}) GROUP BY event_date
UNION ALL
SELECT 'purchases', event_date, CAST(count(*) AS BIGINT) FROM ({_BACKFILLED_EVENTS})
WHERE event_name = 'purchase' AND transaction_id IS NOT NULL GROUP BY event_date
UNION ALL
SELECT 'channel_daily', event_dt, CAST(count(*) AS BIGINT) FROM ({_funnel(["channel"], False, _BACKFILLED_EVENTS)})
GROUP BY event_dt
"""
