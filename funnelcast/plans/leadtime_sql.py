"""Independent check SQL (DuckDB) stating what the lead-to-enrolment reports return.

Single matches come from the disjunctive condition (e-mail hash OR phone hash).
Run date 2025-03-10: enrolments from 2024-12-10, touches from 2023-12-11.
"""

from funnelcast.plans.crm_sql import ENROLMENTS, LEADS, trim

_WINDOWS = f"""
enrolled AS (
  SELECT business_key, COALESCE(NULLIF({trim('brand_name')}, ''), 'Unknown') AS brand_name,
         inscricao_ts, email_hash, phone_hash
  FROM ({ENROLMENTS}) WHERE inscricao_dt BETWEEN DATE '2024-12-10' AND DATE '2025-03-10'
),
touched AS (
  SELECT * FROM ({LEADS}) WHERE dt_lead_dt BETWEEN DATE '2023-12-11' AND DATE '2025-03-10'
)"""


def _first_contact(blank_matches: bool) -> str:
    """Earliest usable touch per enrolment: one look-up per contact hash in a table of first touches."""
    known = "" if blank_matches else "AND key NOT IN ('e' || sha256(''), 'p' || sha256(''))"
    return f"""
WITH {_WINDOWS},
units AS (SELECT DISTINCT business_key, brand_name, inscricao_ts FROM enrolled),
first_by_key AS (
  SELECT key, min(dt_lead) AS touched_at
  FROM (SELECT dt_lead, unnest(['e' || email_hash, 'p' || phone_hash]) AS key FROM touched) GROUP BY key
),
fc AS (
  SELECT business_key, brand_name, inscricao_ts, min(touched_at) AS first_contact_ts
  FROM (SELECT *, unnest(['e' || email_hash, 'p' || phone_hash]) AS key FROM enrolled) JOIN first_by_key USING (key)
  WHERE touched_at <= inscricao_ts {known} GROUP BY ALL
)"""


FIRST_TOUCH = _first_contact(True) + """
SELECT business_key, brand_name, inscricao_ts, first_contact_ts,
       CAST(date_sub('second', first_contact_ts, inscricao_ts) AS DOUBLE) / 3600 AS hours_lead_to_inscricao
FROM fc
"""

UNMATCHED_ENROLMENTS = _first_contact(True) + """
SELECT u.business_key, u.brand_name, u.inscricao_ts FROM units u
WHERE NOT EXISTS (SELECT 1 FROM fc WHERE fc.business_key = u.business_key AND fc.brand_name = u.brand_name
                  AND fc.inscricao_ts = u.inscricao_ts)
"""

LEAD_MATCH_RATE_BY_BRAND = _first_contact(True) + """
SELECT u.brand_name, CAST(count(*) AS BIGINT) AS enrolments, CAST(count(fc.first_contact_ts) AS BIGINT) AS matched,
       CAST(count(fc.first_contact_ts) AS DOUBLE) / count(*) AS match_rate
FROM units u LEFT JOIN fc USING (business_key, brand_name, inscricao_ts)
GROUP BY u.brand_name
"""

IDENTITY_MATCHES = f"""
WITH {_WINDOWS}
SELECT c.business_key, c.inscricao_ts, l.lead_sk, l.dt_lead,
       CASE WHEN l.email_hash = c.email_hash AND c.email_hash <> sha256('')
                 AND l.phone_hash = c.phone_hash AND c.phone_hash <> sha256('') THEN 'both'
            WHEN l.email_hash = c.email_hash AND c.email_hash <> sha256('') THEN 'email'
            ELSE 'phone' END AS matched_on
FROM enrolled c JOIN touched l
  ON ((l.email_hash = c.email_hash AND c.email_hash <> sha256(''))
      OR (l.phone_hash = c.phone_hash AND c.phone_hash <> sha256('')))
 AND l.dt_lead <= c.inscricao_ts
"""


def _lead_to_conversion(blank_matches: bool) -> str:
    return _first_contact(blank_matches) + """,
d AS (SELECT brand_name, date_sub('second', first_contact_ts, inscricao_ts) AS s FROM fc),
stats AS (
  SELECT brand_name, count(*) AS n, sum(s) AS total, quantile_disc(s, 0.5) AS m FROM d GROUP BY brand_name
  UNION ALL
  SELECT 'Others', count(*), sum(s), quantile_disc(s, 0.5) FROM d
)
SELECT brand_name, CAST(n AS BIGINT) AS converted_leads,
       CASE WHEN n > 0 THEN CAST((2 * total + 36 * n) // (72 * n) AS DOUBLE) / 100 END AS avg_hours_lead_to_inscricao,
       CAST((2 * m + 36) // 72 AS DOUBLE) / 100 AS median_hours_lead_to_inscricao
FROM stats
"""


LEAD_TO_CONVERSION = _lead_to_conversion(True)
LEAD_TO_CONVERSION_EXACT_MEDIAN = _lead_to_conversion(True)
LEAD_TO_CONVERSION_STRICT = _lead_to_conversion(False)

LEAD_TIME_QUANTILES = _first_contact(True) + """,
d AS (SELECT brand_name, date_sub('second', first_contact_ts, inscricao_ts) AS s FROM fc),
g AS (SELECT brand_name, s FROM d UNION ALL SELECT 'Others', s FROM d),
ranked AS (SELECT brand_name, s, row_number() OVER (PARTITION BY brand_name ORDER BY s) AS r,
                  count(*) OVER (PARTITION BY brand_name) AS n FROM g),
q AS (
  SELECT brand_name, max(n) AS n,
    max(s) FILTER (WHERE r = CAST(ceil(0.10 * n) AS BIGINT)) AS p10,
    max(s) FILTER (WHERE r = CAST(ceil(0.25 * n) AS BIGINT)) AS p25,
    max(s) FILTER (WHERE r = CAST(ceil(0.50 * n) AS BIGINT)) AS p50,
    max(s) FILTER (WHERE r = CAST(ceil(0.75 * n) AS BIGINT)) AS p75,
    max(s) FILTER (WHERE r = CAST(ceil(0.90 * n) AS BIGINT)) AS p90
  FROM ranked GROUP BY brand_name
),
all_groups AS (SELECT * FROM q UNION ALL SELECT 'Others', 0, NULL, NULL, NULL, NULL, NULL
               WHERE NOT EXISTS (SELECT 1 FROM q WHERE brand_name = 'Others'))
SELECT brand_name, CAST(n AS BIGINT) AS n, p10 / 3600.0 AS p10, p25 / 3600.0 AS p25, p50 / 3600.0 AS p50,
       p75 / 3600.0 AS p75, p90 / 3600.0 AS p90
FROM all_groups
"""

TOUCHES_BEFORE_ENROLMENT = f"""
WITH {_WINDOWS}
SELECT c.business_key, c.brand_name, c.inscricao_ts, CAST(count(DISTINCT l.dt_lead) AS BIGINT) AS touches,
       min(l.dt_lead) AS first_touch_ts, max(l.dt_lead) AS last_touch_ts
FROM enrolled c JOIN touched l
  ON ((l.email_hash = c.email_hash AND c.email_hash <> sha256(''))
      OR (l.phone_hash = c.phone_hash AND c.phone_hash <> sha256('')))
 AND l.dt_lead <= c.inscricao_ts
GROUP BY c.business_key, c.brand_name, c.inscricao_ts
"""
