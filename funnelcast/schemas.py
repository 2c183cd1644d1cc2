"""Declared schemas of the raw inputs and of the stored tables."""

from __future__ import annotations

from pyspark.sql import types as T

EVENT_PARAM = T.StructType([
    T.StructField("key", T.StringType()),
    T.StructField("value", T.StructType([
        T.StructField("string_value", T.StringType()),
        T.StructField("int_value", T.LongType()),
        T.StructField("float_value", T.DoubleType()),
        T.StructField("double_value", T.DoubleType()),
    ])),
])

TRAFFIC_SOURCE = T.StructType([
    T.StructField("name", T.StringType()),
    T.StructField("medium", T.StringType()),
    T.StructField("source", T.StringType()),
])

# Web-analytics export, one row per event; ``shard`` names the daily table
# (events_YYYYMMDD) or the unfinished day (events_intraday_YYYYMMDD).
RAW_EVENTS = T.StructType([
    T.StructField("shard", T.StringType()),
    T.StructField("event_date", T.StringType()),
    T.StructField("event_timestamp", T.LongType()),
    T.StructField("event_name", T.StringType()),
    T.StructField("event_params", T.ArrayType(EVENT_PARAM)),
    T.StructField("user_id", T.StringType()),
    T.StructField("user_pseudo_id", T.StringType()),
    T.StructField("traffic_source", TRAFFIC_SOURCE),
])

RAW_ENROLMENTS = T.StructType([
    T.StructField("businesskey", T.LongType()),
    T.StructField("nome", T.StringType()),
    T.StructField("email", T.StringType()),
    T.StructField("celular", T.StringType()),
    T.StructField("cpf", T.StringType()),
    T.StructField("dsmarca", T.StringType()),
    T.StructField("datainscricao", T.StringType()),
    T.StructField("idmarca", T.LongType()),
    T.StructField("dsmodalidade", T.StringType()),
    T.StructField("periodocaptacao", T.StringType()),
    T.StructField("uf", T.StringType()),
    T.StructField("municipio", T.StringType()),
])

RAW_LEADS = T.StructType([
    T.StructField("nome", T.StringType()),
    T.StructField("email", T.StringType()),
    T.StructField("celular", T.StringType()),
    T.StructField("dt_lead", T.TimestampType()),
])

WEB_EVENTS = T.StructType([
    T.StructField("event_date", T.DateType()),
    T.StructField("event_ts", T.TimestampType()),
    T.StructField("event_name", T.StringType()),
    T.StructField("user_pseudo_id", T.StringType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("source", T.StringType()),
    T.StructField("medium", T.StringType()),
    T.StructField("campaign", T.StringType()),
    T.StructField("utm_source", T.StringType()),
    T.StructField("utm_medium", T.StringType()),
    T.StructField("utm_campaign", T.StringType()),
    T.StructField("transaction_id", T.StringType()),
    T.StructField("value", T.DoubleType()),
    T.StructField("currency", T.StringType()),
    T.StructField("_ingestion_ts", T.TimestampType()),
])

ENROLMENT_COLUMNS = [
    "business_key", "complete_name", "name_clean", "first_name", "last_name",
    "email_normalized", "email_is_valid", "phone_raw", "phone_digits", "phone_e164",
    "email_hash", "phone_hash", "cpf_hash", "brand_name", "idmarca", "dsmodalidade",
    "periodocaptacao", "uf", "municipio", "inscricao_ts", "inscricao_dt", "_ingestion_ts",
]

LEAD_COLUMNS = [
    "lead_sk", "complete_name", "name_clean", "first_name", "last_name", "email_raw",
    "email_normalized", "email_is_valid", "email_hash", "phone_raw", "phone_digits",
    "phone_e164", "phone_hash", "dt_lead", "dt_lead_dt", "_ingestion_ts",
]

WEB_EVENT_COLUMNS = [f.name for f in WEB_EVENTS.fields]

FUNNEL_COLUMNS = [
    "event_dt", "channel", "sessions", "users", "purchasers", "orders",
    "conv_rate_users", "conv_rate_sessions",
]

CHANNEL_DAILY_COLUMNS = FUNNEL_COLUMNS + ["_ingestion_ts"]

# Input tables by name, each stored as ``<root>/<name>.parquet``.
INPUT_SCHEMAS = {
    "crm_enrolments": RAW_ENROLMENTS,
    "crm_leads": RAW_LEADS,
    "ga_events": RAW_EVENTS,
    "etl_web_events": WEB_EVENTS,
}

ENROLMENTS = T.StructType([
    T.StructField(name, dtype) for name, dtype in [
        ("business_key", T.StringType()), ("complete_name", T.StringType()),
        ("name_clean", T.StringType()), ("first_name", T.StringType()), ("last_name", T.StringType()),
        ("email_normalized", T.StringType()), ("email_is_valid", T.BooleanType()),
        ("phone_raw", T.StringType()), ("phone_digits", T.StringType()), ("phone_e164", T.StringType()),
        ("email_hash", T.StringType()), ("phone_hash", T.StringType()), ("cpf_hash", T.StringType()),
        ("brand_name", T.StringType()), ("idmarca", T.LongType()), ("dsmodalidade", T.StringType()),
        ("periodocaptacao", T.StringType()), ("uf", T.StringType()), ("municipio", T.StringType()),
        ("inscricao_ts", T.TimestampType()), ("inscricao_dt", T.DateType()),
        ("_ingestion_ts", T.TimestampType()),
    ]
])

LEADS = T.StructType([
    T.StructField(name, dtype) for name, dtype in [
        ("lead_sk", T.StringType()), ("complete_name", T.StringType()), ("name_clean", T.StringType()),
        ("first_name", T.StringType()), ("last_name", T.StringType()), ("email_raw", T.StringType()),
        ("email_normalized", T.StringType()), ("email_is_valid", T.BooleanType()),
        ("email_hash", T.StringType()), ("phone_raw", T.StringType()), ("phone_digits", T.StringType()),
        ("phone_e164", T.StringType()), ("phone_hash", T.StringType()), ("dt_lead", T.TimestampType()),
        ("dt_lead_dt", T.DateType()), ("_ingestion_ts", T.TimestampType()),
    ]
])

CHANNEL_DAILY = T.StructType([
    T.StructField(name, dtype) for name, dtype in [
        ("event_dt", T.DateType()), ("channel", T.StringType()), ("sessions", T.LongType()),
        ("users", T.LongType()), ("purchasers", T.LongType()), ("orders", T.LongType()),
        ("conv_rate_users", T.DoubleType()), ("conv_rate_sessions", T.DoubleType()),
        ("_ingestion_ts", T.TimestampType()),
    ]
])
