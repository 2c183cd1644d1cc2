"""Event dates and enrolment times that are malformed or finer than a microsecond."""

import pytest
from pyspark.sql import functions as F

from funnelcast.functions.temporal import parse_enrolment_time
from funnelcast.plans import web
from funnelcast.sources.shards import read_events
from tests.conftest import data_root

REPORTS = [web.purchases, web.paid_channels, web.sessions_by_channel, web.duplicate_transactions,
           web.purchases_by_channel, web.purchase_revenue_daily]


@pytest.mark.parametrize("report", REPORTS, ids=lambda f: f.__name__)
def test_one_malformed_date_fails_every_report(spark, report):
    raw = read_events(spark, f"{data_root('sf0.001')}/ga_events.parquet")
    page_view = raw.where("event_name = 'page_view' and shard not like '%intraday%'").limit(1)
    # The malformed date is made up for the test.
    damaged = raw.unionByName(page_view.withColumn("event_date", F.lit("10/03/2025")))
    report(web.web_events_flatten(raw)).collect()
    with pytest.raises(Exception, match="malformed event_date"):
        report(web.web_events_flatten(damaged)).collect()


def test_long_fractions_are_cut_to_microseconds(spark):
    df = spark.createDataFrame([("2025-03-01T10:00:00.123456789Z",), ("2025-03-01 10:00:00.5+01:00",)], "t string")
    found = [r[0] for r in df.select(parse_enrolment_time(F.col("t")).cast("string")).collect()]
    assert found == ["2025-03-01 10:00:00.123456", "2025-03-01 09:00:00.5"]
