"""CRM and lead-time reports against independent DuckDB SQL on the 0.01 sample."""

import pytest

from funnelcast import jobs
from funnelcast.plans import crm_sql, leadtime_sql
from tests.oracle import assert_same_rows

CASES = {
    "name_standardise": crm_sql.NAME_STANDARDISE,
    "email_normalise": crm_sql.EMAIL_NORMALISE,
    "phone_normalise": crm_sql.PHONE_NORMALISE,
    "enrolment_time_parse": crm_sql.ENROLMENT_TIME_PARSE,
    "brand_label_map": crm_sql.BRAND_LABEL_MAP,
    "unparseable_enrolments": crm_sql.UNPARSEABLE_ENROLMENTS,
    "duplicate_enrolments": crm_sql.DUPLICATE_ENROLMENTS,
    "lead_contacts": crm_sql.LEAD_CONTACTS,
    "brand_enrolments_daily": crm_sql.BRAND_ENROLMENTS_DAILY,
    "lead_volume_daily": crm_sql.LEAD_VOLUME_DAILY,
    "email_domain_quality": crm_sql.EMAIL_DOMAIN_QUALITY,
    "contact_identity_clusters": crm_sql.CONTACT_IDENTITY_CLUSTERS,
    "identity_matches": leadtime_sql.IDENTITY_MATCHES,
    "first_touch": leadtime_sql.FIRST_TOUCH,
    "unmatched_enrolments": leadtime_sql.UNMATCHED_ENROLMENTS,
    "lead_match_rate_by_brand": leadtime_sql.LEAD_MATCH_RATE_BY_BRAND,
    "lead_to_conversion": leadtime_sql.LEAD_TO_CONVERSION,
    "lead_to_conversion_strict": leadtime_sql.LEAD_TO_CONVERSION_STRICT,
    "lead_to_conversion_exact_median": leadtime_sql.LEAD_TO_CONVERSION_EXACT_MEDIAN,
    "lead_time_quantiles": leadtime_sql.LEAD_TIME_QUANTILES,
    "touches_before_enrolment": leadtime_sql.TOUCHES_BEFORE_ENROLMENT,
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql(spark, sf001, name):
    assert_same_rows(getattr(jobs, name)(spark, sf001), sf001, CASES[name])


def test_enrolments_clean_matches_sql(spark, sf001):
    assert_same_rows(jobs.enrolments_clean(spark, sf001), sf001, crm_sql.ENROLMENTS, drop=("_ingestion_ts",))


def test_leads_clean_matches_sql(spark, sf001):
    assert_same_rows(jobs.leads_clean(spark, sf001), sf001, crm_sql.LEADS, drop=("_ingestion_ts",))
