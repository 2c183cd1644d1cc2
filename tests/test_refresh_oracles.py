"""Load jobs against independent DuckDB SQL on the 0.01 sample."""

import pytest

from funnelcast import jobs
from funnelcast.plans import refresh_sql
from tests.oracle import assert_same_rows

CASES = {
    "crm_snapshot_landing": refresh_sql.CRM_SNAPSHOT_LANDING,
    "crm_raw_load": refresh_sql.CRM_RAW_LOAD,
    "publish_report_views": refresh_sql.PUBLISH_REPORT_VIEWS,
    "daily_refresh": refresh_sql.DAILY_REFRESH,
    "reload_impact": refresh_sql.RELOAD_IMPACT,
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql(spark, sf001, name):
    assert_same_rows(getattr(jobs, name)(spark, sf001), sf001, CASES[name])


@pytest.mark.parametrize("name,sql", [("web_events_refresh", refresh_sql.NEW_WEB_EVENTS),
                                      ("purchases_refresh", refresh_sql.NEW_PURCHASES),
                                      ("enrolments_refresh", refresh_sql.NEW_ENROLMENTS),
                                      ("leads_refresh", refresh_sql.NEW_LEADS)])
def test_refreshed_rows_match_sql(spark, sf001, name, sql):
    assert_same_rows(getattr(jobs, name)(spark, sf001), sf001, sql, drop=("_ingestion_ts",))


def test_channel_daily_refresh_matches_sql(spark, sf001):
    assert_same_rows(jobs.channel_daily_refresh(spark, sf001), sf001, refresh_sql.NEW_CHANNEL_DAILY,
                     drop=("_ingestion_ts",))
