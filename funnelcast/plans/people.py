"""Reports on people, who are clusters of linked e-mail and phone identities."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelcast.functions.contacts import contact_columns
from funnelcast.functions.numeric import safe_ratio
from funnelcast.functions.temporal import utc_date
from funnelcast.operators.filters import trailing_window
from funnelcast.plans.identity import identity_key


def _of_person(rows: DataFrame, clusters: DataFrame) -> DataFrame:
    """``rows`` with the person they belong to; rows without an identity are dropped.

    Both identities of a row are in one cluster, so either of them finds it.
    """
    key = F.coalesce(identity_key("e:", "email_hash"), identity_key("p:", "phone_hash"))
    people = clusters.select("contact_key", F.col("cluster_id").alias("person_id"))
    return rows.withColumn("contact_key", key).where("contact_key IS NOT NULL").join(people, "contact_key")


def lead_cohort_conversion(enrolments: DataFrame, leads: DataFrame, clusters: DataFrame,
                           within_days: int = 90) -> DataFrame:
    """Per month of first contact: people, how many enrolled afterwards, and how many within ``within_days``."""
    first = _of_person(leads.select("email_hash", "phone_hash", "dt_lead"), clusters).groupBy("person_id").agg(
        F.min("dt_lead").alias("first_lead"))
    signed = _of_person(enrolments.select("email_hash", "phone_hash", "inscricao_ts"), clusters).select(
        "person_id", "inscricao_ts").distinct()
    people = first.join(signed, "person_id", "left").groupBy("person_id", "first_lead").agg(
        F.min(F.when(F.col("inscricao_ts") >= F.col("first_lead"), F.col("inscricao_ts"))).alias("enrolled_at"))
    waited = F.unix_micros("enrolled_at") - F.unix_micros("first_lead")
    return people.groupBy(F.trunc(utc_date(F.col("first_lead")), "month").alias("cohort_month")).agg(
        F.count(F.lit(1)).alias("people"), F.count("enrolled_at").alias("enrolled"),
        F.count_if(waited <= within_days * 86_400_000_000).alias(f"enrolled_{within_days}d"),
    ).withColumn("conversion_rate", safe_ratio(F.col("enrolled"), F.col("people")))


def lead_follow_up_list(raw_enrolments: DataFrame, leads: DataFrame, clusters: DataFrame, run_date,
                        days: int = 90) -> DataFrame:
    """People with lead touches in the last ``days`` days and no enrolment at all, with their latest details.

    Enrolment rows count even when their time cannot be read.
    """
    recent = _of_person(trailing_window(leads, "dt_lead_dt", run_date, days), clusters)

    def latest(column, usable):
        newest_first = F.struct((-F.unix_micros("dt_lead")).alias("age"), F.col(column).alias("value"))
        return F.min(F.when(usable, newest_first))["value"].alias(column)

    people = recent.groupBy("person_id").agg(
        latest("name_clean", F.col("name_clean") != ""), latest("email_normalized", F.col("email_is_valid")),
        latest("phone_e164", F.col("phone_e164").isNotNull()),
        F.count_distinct("dt_lead").alias("touches"), F.max("dt_lead").alias("last_touch"))
    contact = contact_columns(F.col("nome"), F.col("email"), F.col("celular"))
    hashes = raw_enrolments.select(*[contact[k].alias(k) for k in ("email_hash", "phone_hash")])
    # An unread row may join two clusters that no other row links, so each of its identities counts.
    keys = hashes.select(F.explode(F.array(identity_key("e:", "email_hash"), identity_key("p:", "phone_hash"))).alias(
        "contact_key")).where("contact_key IS NOT NULL").distinct()
    enrolled = keys.join(clusters, "contact_key").select(F.col("cluster_id").alias("person_id")).distinct()
    return people.join(enrolled, "person_id", "left_anti")
