"""CRM datasets: cleaned enrolments and lead touches, lookups and quality reports.

Cleaning is a single projection over the raw rows (no shuffle); only the
reports that count distinct things aggregate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelcast.functions.contacts import (BLANK_HASH, clean_label, contact_columns, name_parts,
                                           sha256_hex, surrogate_key)
from funnelcast.functions.temporal import days_before, parse_enrolment_time, utc_date
from funnelcast.operators.filters import ingestion_stamp, require_not_null, trailing_window, window_bounds
from funnelcast.schemas import ENROLMENT_COLUMNS, LEAD_COLUMNS, RAW_ENROLMENTS

PASS_THROUGH = ["idmarca", "dsmodalidade", "periodocaptacao", "uf", "municipio"]


def enrolments_clean(raw: DataFrame, at=None) -> DataFrame:
    """Clean, validate and hash every enrolment; rows without a readable time are dropped.

    Invalid e-mails are flagged, never dropped; repeated rows stay.
    """
    c = contact_columns(F.col("nome"), F.col("email"), F.col("celular"))
    ts = parse_enrolment_time(F.col("datainscricao"))
    parsed = raw.select(
        F.col("businesskey").cast("string").alias("business_key"),
        *[c[k].alias(k) for k in ("complete_name", "name_clean", "first_name", "last_name",
                                  "email_normalized", "email_is_valid", "phone_raw",
                                  "phone_digits", "phone_e164", "email_hash", "phone_hash")],
        sha256_hex(F.col("cpf")).alias("cpf_hash"),
        clean_label(F.col("dsmarca")).alias("brand_name"),
        *PASS_THROUGH,
        ts.alias("inscricao_ts"),
        ingestion_stamp(at).alias("_ingestion_ts"),
    )
    return (require_not_null(parsed, "inscricao_ts")
            .withColumn("inscricao_dt", utc_date(F.col("inscricao_ts")))
            .select(*ENROLMENT_COLUMNS))


def enrolments_window(raw: DataFrame, run_date, days: int = 3, at=None) -> DataFrame:
    """Cleaned enrolments dated from run_date - days to run_date.

    A readable time begins with its date, which an offset moves by a day at most. So the text
    alone rules out most rows, and only the others are parsed.
    """
    start, end = window_bounds(run_date, days)
    text = F.col("datainscricao")
    near = raw.where((text >= days_before(start, 1).isoformat()) & (text < days_before(end, -2).isoformat()))
    return trailing_window(enrolments_clean(near, at), "inscricao_dt", run_date, days)


def leads_clean(raw: DataFrame, at=None) -> DataFrame:
    """Clean and hash every lead touch with a time, and key each contact.

    lead_sk hashes name_clean|email_normalized|phone_digits, so it names a
    contact (it repeats across touches), not a row.
    """
    c = contact_columns(F.col("nome"), F.col("email"), F.col("celular"))
    cleaned = require_not_null(raw, "dt_lead").select(
        *[c[k].alias(k) for k in ("complete_name", "name_clean", "first_name", "last_name",
                                  "email_raw", "email_normalized", "email_is_valid", "email_hash",
                                  "phone_raw", "phone_digits", "phone_e164", "phone_hash")],
        "dt_lead",
        utc_date(F.col("dt_lead")).alias("dt_lead_dt"),
        ingestion_stamp(at).alias("_ingestion_ts"),
    )
    return cleaned.withColumn(
        "lead_sk", surrogate_key(F.col("name_clean"), F.col("email_normalized"), F.col("phone_digits"))
    ).select(*LEAD_COLUMNS)


def leads_window(raw: DataFrame, run_date, days: int = 3, at=None) -> DataFrame:
    return trailing_window(leads_clean(raw, at), "dt_lead_dt", run_date, days)


def distinct_values(*frames: DataFrame, col: str) -> DataFrame:
    """Distinct values of one column across tables (NULL once); deduplicated before mapping."""
    values = frames[0].select(col)
    for f in frames[1:]:
        values = values.unionByName(f.select(col))
    return values.distinct()


def name_standardise(values: DataFrame) -> DataFrame:
    parts = name_parts(F.col("nome"))
    return values.select("nome", *[parts[k].alias(k) for k in
                                   ("complete_name", "name_clean", "first_name", "last_name")])


def email_normalise(values: DataFrame) -> DataFrame:
    c = contact_columns(F.lit(None).cast("string"), F.col("email"), F.lit(None).cast("string"))
    return values.select("email", *[c[k].alias(k) for k in
                                    ("email_raw", "email_normalized", "email_is_valid", "email_hash")])


def phone_normalise(values: DataFrame) -> DataFrame:
    c = contact_columns(F.lit(None).cast("string"), F.lit(None).cast("string"), F.col("celular"))
    return values.select("celular", *[c[k].alias(k) for k in
                                      ("phone_raw", "phone_digits", "phone_e164", "phone_hash")])


def enrolment_time_parse(values: DataFrame) -> DataFrame:
    ts = parse_enrolment_time(F.col("datainscricao"))
    return values.select("datainscricao", ts.alias("inscricao_ts"),
                         utc_date(ts).alias("inscricao_dt"))


def brand_label_map(raw: DataFrame) -> DataFrame:
    """Each raw brand label with its cleaned name and the rows using it (NULL once)."""
    counts = raw.groupBy("dsmarca").agg(F.count(F.lit(1)).alias("rows"))
    return counts.select("dsmarca", clean_label(F.col("dsmarca")).alias("brand_name"), "rows")


def unparseable_enrolments(raw: DataFrame) -> DataFrame:
    """The rows enrolment cleaning drops, with why: 'missing' or 'unparseable' time."""
    ts = parse_enrolment_time(F.col("datainscricao"))
    return raw.where(ts.isNull()).select(
        "businesskey", "datainscricao",
        F.when(F.col("datainscricao").isNull(), F.lit("missing"))
        .otherwise(F.lit("unparseable")).alias("reason"),
    )


def duplicate_enrolments(raw: DataFrame) -> DataFrame:
    """Business keys on two or more rows, and how many distinct versions they have.

    First grouped by all columns (NULL equals NULL, text compared exactly) with a
    map-side combine that collapses exact copies, then by key.
    """
    cols = [f.name for f in RAW_ENROLMENTS.fields]
    versions = raw.groupBy(*cols).agg(F.count(F.lit(1)).alias("n"))
    per_key = versions.groupBy("businesskey").agg(
        F.sum("n").cast("long").alias("copies"),
        F.count(F.lit(1)).alias("distinct_versions"),
    )
    return per_key.where(F.col("copies") >= 2)


def latest_versions(versions: DataFrame, key: str = "businesskey", time: str = "extracted_at") -> DataFrame:
    """The latest version of each key's row, whole and unchanged; equal copies give one row."""
    others = [c for c in versions.columns if c not in (key, time)]
    newest = versions.groupBy(key).agg(F.max(F.struct(time, *others)).alias("_row"))
    return newest.select(key, "_row.*").select(*versions.columns)


def lead_contacts(leads: DataFrame) -> DataFrame:
    """Touches per contact key: count, first and last touch, distinct touch days."""
    return leads.groupBy("lead_sk").agg(
        F.count(F.lit(1)).alias("touches"),
        F.min("dt_lead").alias("first_touch"),
        F.max("dt_lead").alias("last_touch"),
        F.count_distinct("dt_lead_dt").alias("touch_days"),
    )


def brand_enrolments_daily(enrolments: DataFrame) -> DataFrame:
    brand = F.coalesce(F.col("brand_name"), F.lit("Unknown"))
    return enrolments.groupBy("inscricao_dt", brand.alias("brand_name")).agg(
        F.count(F.lit(1)).alias("enrolment_rows"),
        F.count_distinct("business_key").alias("enrolments"),
        F.count_distinct(F.when(F.col("email_is_valid"), F.col("business_key")))
        .alias("valid_email_enrolments"),
    )


def lead_volume_daily(leads: DataFrame) -> DataFrame:
    blank = (F.col("email_hash") == F.lit(BLANK_HASH)) & (F.col("phone_hash") == F.lit(BLANK_HASH))
    return leads.groupBy("dt_lead_dt").agg(
        F.count(F.lit(1)).alias("lead_rows"),
        F.count_distinct("lead_sk").alias("contacts"),
        F.count_if(F.col("email_is_valid")).alias("valid_email_rows"),
        F.count(F.col("phone_e164")).alias("e164_rows"),
        F.count_if(blank).alias("blank_contact_rows"),
    )


def email_domain_quality(enrolments: DataFrame, leads: DataFrame) -> DataFrame:
    """Rows and valid rows per (source table, e-mail domain after the last '@')."""
    def tagged(df, source):
        return df.select(F.lit(source).alias("source"), "email_normalized", "email_is_valid")

    rows = tagged(enrolments, "enrolments").unionByName(tagged(leads, "leads"))
    normalized = F.col("email_normalized")
    domain = F.when(normalized.contains("@"), F.substring_index(normalized, "@", -1))
    return rows.groupBy("source", domain.alias("domain")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("email_is_valid")).alias("valid_rows"),
    )
