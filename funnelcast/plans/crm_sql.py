"""Independent check SQL (DuckDB) stating what the CRM reports return.

Self-contained queries over the input tables registered as views under their
own names; the tests compare them with :mod:`funnelcast.plans.crm`. The
cleaning rules are restated here independently (RE2 patterns, list lambdas),
not generated from the Spark code.
"""

# Unicode white space, as trimming removes it at both ends.
_WS = r"[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"

# Characters that start a new word in title case: space, tab, CR, LF, form feed
# and [ ] ( ) { } / | \ < > ! ? @ " ^ # $ & ~ _ , . : ; * % + -
_DELIMS = ("[chr(32), chr(9), chr(13), chr(10), chr(12), '[', ']', '(', ')', '{', '}', '/', '|', "
           "'\\', '<', '>', '!', '?', '@', '\"', '^', '#', '$', '&', '~', '_', ',', '.', ':', ';', "
           "'*', '%', '+', '-']")


def trim(x: str) -> str:
    return f"regexp_replace({x}, '^{_WS}+|{_WS}+$', '', 'g')"


def squeeze(x: str) -> str:
    return rf"regexp_replace({x}, '[ \t\r\n\f]+', ' ', 'g')"


def title(x: str) -> str:
    chars = f"string_split(lower({x}), '')"
    return (f"CASE WHEN {x} IS NULL THEN NULL ELSE array_to_string(list_transform({chars}, "
            f"lambda ch, i: CASE WHEN i = 1 OR list_contains({_DELIMS}, {chars}[i - 1]) "
            f"THEN upper(ch) ELSE ch END), '') END")


def digits(x: str) -> str:
    return f"regexp_replace(COALESCE({x}, ''), '[^0-9]', '', 'g')"


def e164(d: str) -> str:
    return (f"CASE WHEN length({d}) IN (12, 13) AND starts_with({d}, '55') THEN '+' || {d} "
            f"WHEN length({d}) IN (10, 11) THEN '+55' || {d} END")


EMAIL_RE = r"[A-Za-z0-9._%+\-]+@[A-Za-z0-9.\-]+\.[A-Za-z]{2,}"

TIME_RE = (r"[0-9]{4}-[0-9]{2}-[0-9]{2}"
           r"([T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})?)?")


def parse_time(x: str) -> str:
    return (f"CASE WHEN regexp_full_match({x}, '{TIME_RE}') AND NOT starts_with({x}, '0000') "
            f"THEN CAST(TRY_CAST({x} AS TIMESTAMPTZ) AS TIMESTAMP) END")


def name_columns(x: str) -> str:
    sq = squeeze(trim(x))
    return (f"{trim(x)} AS complete_name, {title(sq)} AS name_clean, "
            f"NULLIF(regexp_extract({sq}, '^[^ ]+'), '') AS first_name, "
            f"NULLIF(regexp_extract({sq}, '[^ ]+$'), '') AS last_name")


# Cleaned enrolments without the run-time stamp.
ENROLMENTS = f"""
SELECT * FROM (
  SELECT CAST(businesskey AS VARCHAR) AS business_key, {name_columns('nome')},
    lower({trim('email')}) AS email_normalized,
    regexp_full_match(lower({trim('email')}), '{EMAIL_RE}') AS email_is_valid,
    {trim('celular')} AS phone_raw, {digits('celular')} AS phone_digits, {e164(digits('celular'))} AS phone_e164,
    sha256(COALESCE(lower({trim('email')}), '')) AS email_hash, sha256({digits('celular')}) AS phone_hash,
    sha256(COALESCE(cpf, '')) AS cpf_hash,
    NULLIF({title(trim('dsmarca'))}, '') AS brand_name,
    idmarca, dsmodalidade, periodocaptacao, uf, municipio,
    {parse_time('datainscricao')} AS inscricao_ts,
    CAST({parse_time('datainscricao')} AS DATE) AS inscricao_dt
  FROM crm_enrolments
) WHERE inscricao_ts IS NOT NULL
"""

# Cleaned lead touches without the run-time stamp.
LEADS = f"""
SELECT sha256(COALESCE(name_clean, '') || '|' || COALESCE(email_normalized, '') || '|' || COALESCE(phone_digits, ''))
         AS lead_sk, *
FROM (
  SELECT {name_columns('nome')},
    {trim('email')} AS email_raw, lower({trim('email')}) AS email_normalized,
    regexp_full_match(lower({trim('email')}), '{EMAIL_RE}') AS email_is_valid,
    sha256(COALESCE(lower({trim('email')}), '')) AS email_hash,
    {trim('celular')} AS phone_raw, {digits('celular')} AS phone_digits, {e164(digits('celular'))} AS phone_e164,
    sha256({digits('celular')}) AS phone_hash,
    CAST(dt_lead AS TIMESTAMP) AS dt_lead, CAST(CAST(dt_lead AS TIMESTAMP) AS DATE) AS dt_lead_dt
  FROM crm_leads WHERE dt_lead IS NOT NULL
)
"""

NAME_STANDARDISE = f"""
SELECT nome, {name_columns('nome')}
FROM (SELECT nome FROM crm_enrolments UNION SELECT nome FROM crm_leads)
"""

EMAIL_NORMALISE = f"""
SELECT email, {trim('email')} AS email_raw, lower({trim('email')}) AS email_normalized,
       regexp_full_match(lower({trim('email')}), '{EMAIL_RE}') AS email_is_valid,
       sha256(COALESCE(lower({trim('email')}), '')) AS email_hash
FROM (SELECT email FROM crm_enrolments UNION SELECT email FROM crm_leads)
"""

PHONE_NORMALISE = f"""
SELECT celular, {trim('celular')} AS phone_raw, {digits('celular')} AS phone_digits,
       {e164(digits('celular'))} AS phone_e164, sha256({digits('celular')}) AS phone_hash
FROM (SELECT celular FROM crm_enrolments UNION SELECT celular FROM crm_leads)
"""

ENROLMENT_TIME_PARSE = f"""
SELECT datainscricao, {parse_time('datainscricao')} AS inscricao_ts,
       CAST({parse_time('datainscricao')} AS DATE) AS inscricao_dt
FROM (SELECT DISTINCT datainscricao FROM crm_enrolments)
"""

BRAND_LABEL_MAP = f"""
SELECT dsmarca, NULLIF({title(trim('dsmarca'))}, '') AS brand_name, CAST(count(*) AS BIGINT) AS rows
FROM crm_enrolments GROUP BY dsmarca
"""

UNPARSEABLE_ENROLMENTS = f"""
SELECT businesskey, datainscricao,
       CASE WHEN datainscricao IS NULL THEN 'missing' ELSE 'unparseable' END AS reason
FROM crm_enrolments
WHERE ({parse_time('datainscricao')}) IS NULL
"""

DUPLICATE_ENROLMENTS = """
SELECT businesskey, CAST(count(*) AS BIGINT) AS copies,
       CAST(count(DISTINCT (nome, email, celular, cpf, dsmarca, datainscricao, idmarca, dsmodalidade,
                            periodocaptacao, uf, municipio)) AS BIGINT) AS distinct_versions
FROM crm_enrolments GROUP BY businesskey HAVING count(*) >= 2
"""

LEAD_CONTACTS = f"""
SELECT lead_sk, CAST(count(*) AS BIGINT) AS touches, min(dt_lead) AS first_touch, max(dt_lead) AS last_touch,
       CAST(count(DISTINCT dt_lead_dt) AS BIGINT) AS touch_days
FROM ({LEADS}) GROUP BY lead_sk
"""

BRAND_ENROLMENTS_DAILY = f"""
SELECT inscricao_dt, COALESCE(brand_name, 'Unknown') AS brand_name, CAST(count(*) AS BIGINT) AS enrolment_rows,
       CAST(count(DISTINCT business_key) AS BIGINT) AS enrolments,
       CAST(count(DISTINCT business_key) FILTER (WHERE email_is_valid) AS BIGINT) AS valid_email_enrolments
FROM ({ENROLMENTS}) GROUP BY ALL
"""

LEAD_VOLUME_DAILY = f"""
SELECT dt_lead_dt, CAST(count(*) AS BIGINT) AS lead_rows, CAST(count(DISTINCT lead_sk) AS BIGINT) AS contacts,
       CAST(count(*) FILTER (WHERE email_is_valid) AS BIGINT) AS valid_email_rows,
       CAST(count(phone_e164) AS BIGINT) AS e164_rows,
       CAST(count(*) FILTER (WHERE email_hash = sha256('') AND phone_hash = sha256('')) AS BIGINT)
         AS blank_contact_rows
FROM ({LEADS}) GROUP BY dt_lead_dt
"""

EMAIL_DOMAIN_QUALITY = f"""
WITH r AS (
  SELECT 'enrolments' AS source, email_normalized, email_is_valid FROM ({ENROLMENTS})
  UNION ALL
  SELECT 'leads', email_normalized, email_is_valid FROM ({LEADS})
)
SELECT source, CASE WHEN strpos(email_normalized, '@') > 0
                    THEN regexp_extract(email_normalized, '@([^@]*)$', 1) END AS domain,
       CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE email_is_valid) AS BIGINT) AS valid_rows
FROM r GROUP BY ALL
"""

CONTACT_IDENTITY_CLUSTERS = f"""
WITH RECURSIVE r AS (
  SELECT email_hash, phone_hash FROM ({ENROLMENTS}) UNION ALL SELECT email_hash, phone_hash FROM ({LEADS})
),
v AS (
  SELECT CASE WHEN email_hash <> sha256('') THEN 'e:' || email_hash END AS a,
         CASE WHEN phone_hash <> sha256('') THEN 'p:' || phone_hash END AS b
  FROM r
),
vertices AS (SELECT a AS id FROM v WHERE a IS NOT NULL UNION SELECT b FROM v WHERE b IS NOT NULL),
edges AS (
  SELECT a AS src, b AS dst FROM v WHERE a IS NOT NULL AND b IS NOT NULL
  UNION SELECT b, a FROM v WHERE a IS NOT NULL AND b IS NOT NULL
),
reach(id, other) AS (
  SELECT id, id FROM vertices
  UNION
  SELECT reach.id, edges.dst FROM reach JOIN edges ON reach.other = edges.src
)
SELECT id AS contact_key, min(other) AS cluster_id, CAST(count(*) AS BIGINT) AS cluster_size
FROM reach GROUP BY id
"""
