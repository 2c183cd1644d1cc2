"""Lead-to-enrolment reports: first touch, matches, match rates and lead time.

Windows: enrolments dated in [run_date - days, run_date]; lead touches dated in
[run_date - days - touch_days, run_date], one start for every enrolment. A unit
is a distinct (business_key, brand, enrolment time); repeated enrolment rows
collapse into one unit.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelcast.functions.contacts import default_label
from funnelcast.functions.numeric import hours_hundredths_half_up, safe_ratio
from funnelcast.functions.temporal import as_date, days_before, hours_between, seconds_between
from funnelcast.operators.filters import trailing_window
from funnelcast.operators.identity import earliest_match, identity_pairs
from funnelcast.operators.stats import (SKETCH_ACCURACY, half_up_hundredths_of_hour, latency_stats,
                                        with_total_group)

TOTAL_LABEL = "Others"


def windowed_inputs(enrolments: DataFrame, leads: DataFrame, run_date, days: int = 90,
                    touch_days: int = 365) -> tuple[DataFrame, DataFrame]:
    end = as_date(run_date)
    recent = trailing_window(enrolments, "inscricao_dt", end, days).withColumn(
        "brand_name", default_label(F.col("brand_name")))
    touch_start = days_before(end, days + touch_days)
    touches = leads.where(F.col("dt_lead_dt").between(F.lit(touch_start), F.lit(end)))
    return recent, touches


def enrolment_units(enrolments: DataFrame, leads: DataFrame, run_date, days: int = 90,
                    touch_days: int = 365, match_blank: bool = True) -> DataFrame:
    """Every recent unit with its earliest earlier matching touch (NULL when none)."""
    recent, touches = windowed_inputs(enrolments, leads, run_date, days, touch_days)
    return earliest_match(recent, touches, match_blank=match_blank)


def first_touch(enrolments: DataFrame, leads: DataFrame, run_date, days: int = 90,
                touch_days: int = 365, match_blank: bool = True) -> DataFrame:
    units = enrolment_units(enrolments, leads, run_date, days, touch_days, match_blank)
    return units.where(F.col("first_contact_ts").isNotNull()).select(
        "business_key", "brand_name", "inscricao_ts", "first_contact_ts",
        hours_between(F.col("first_contact_ts"), F.col("inscricao_ts")).alias("hours_lead_to_inscricao"),
    )


def unmatched_enrolments(enrolments: DataFrame, leads: DataFrame, run_date, days: int = 90,
                         touch_days: int = 365) -> DataFrame:
    units = enrolment_units(enrolments, leads, run_date, days, touch_days)
    return units.where(F.col("first_contact_ts").isNull()).select(
        "business_key", "brand_name", "inscricao_ts")


def lead_match_rate_by_brand(enrolments: DataFrame, leads: DataFrame, run_date, days: int = 90,
                             touch_days: int = 365) -> DataFrame:
    units = enrolment_units(enrolments, leads, run_date, days, touch_days)
    return units.groupBy("brand_name").agg(
        F.count(F.lit(1)).alias("enrolments"),
        F.count("first_contact_ts").alias("matched"),
    ).withColumn("match_rate", safe_ratio(F.col("matched"), F.col("enrolments")))


def identity_matches(enrolments: DataFrame, leads: DataFrame, run_date, days: int = 90,
                     touch_days: int = 365) -> DataFrame:
    recent, touches = windowed_inputs(enrolments, leads, run_date, days, touch_days)
    return identity_pairs(recent, touches)


def touches_before_enrolment(enrolments: DataFrame, leads: DataFrame, run_date, days: int = 90,
                             touch_days: int = 365) -> DataFrame:
    """Per recent enrolment with earlier matching touches: how many, the first and the last.

    Matches share a non-blank e-mail or phone hash; touches counts distinct
    touch instants, so repeated rows of one touch count once.
    """
    recent, touches = windowed_inputs(enrolments, leads, run_date, days, touch_days)
    pairs = identity_pairs(recent, touches, carry=("brand_name",))
    return pairs.groupBy("business_key", "brand_name", "inscricao_ts").agg(
        F.count_distinct("dt_lead").alias("touches"),
        F.min("dt_lead").alias("first_touch_ts"),
        F.max("dt_lead").alias("last_touch_ts"),
    )


def _seconds_to_enrol(enrolments, leads, run_date, days, touch_days, match_blank) -> DataFrame:
    units = enrolment_units(enrolments, leads, run_date, days, touch_days, match_blank)
    return units.where(F.col("first_contact_ts").isNotNull()).select(
        "brand_name", seconds_between(F.col("first_contact_ts"), F.col("inscricao_ts")).alias("seconds"))


def lead_to_conversion(enrolments: DataFrame, leads: DataFrame, run_date, days: int = 90,
                       touch_days: int = 365, match_blank: bool = True, median: str = "approx",
                       total_label: str = TOTAL_LABEL) -> DataFrame:
    """Count, mean and median hours from first touch to enrolment, per brand and overall.

    Means and medians are rounded half up to two decimals in exact integer
    arithmetic. ``median="approx"`` takes an observed value from a mergeable
    sketch (rank within 0.01% of the middle); ``median="exact"`` the value at
    rank ceil(n/2). The total row is present even when nothing matches, and it
    comes out of the same aggregation as the brand rows.
    """
    seconds = _seconds_to_enrol(enrolments, leads, run_date, days, touch_days, match_blank)
    stats = latency_stats(seconds, "seconds", "brand_name", total_label, median).select(
        "brand_name", F.col("n").alias("converted_leads"), F.col("sum").alias("_sum"),
        F.col("median").alias("_median"))
    return stats.select(
        "brand_name", "converted_leads",
        hours_hundredths_half_up(F.col("_sum"), F.col("converted_leads")).alias("avg_hours_lead_to_inscricao"),
        half_up_hundredths_of_hour(F.col("_median")).alias("median_hours_lead_to_inscricao"),
    )


QUANTILES = {"p10": 0.10, "p25": 0.25, "p50": 0.50, "p75": 0.75, "p90": 0.90}


def lead_time_quantiles(enrolments: DataFrame, leads: DataFrame, run_date, days: int = 90,
                        touch_days: int = 365, total_label: str = TOTAL_LABEL) -> DataFrame:
    """Approximate deciles and quartiles of lead-to-enrolment hours, per brand and overall."""
    seconds = _seconds_to_enrol(enrolments, leads, run_date, days, touch_days, True)
    rows = with_total_group(seconds, "brand_name", total_label, "seconds")
    stats = rows.groupBy("brand_name", "_total").agg(
        F.count("seconds").alias("n"),
        F.percentile_approx("seconds", list(QUANTILES.values()), SKETCH_ACCURACY).alias("_q"))
    return stats.select("brand_name", "n", *[
        (F.get(F.col("_q"), i).cast("double") / F.lit(3600.0)).alias(name)
        for i, name in enumerate(QUANTILES)])
