"""The enrolments of a date window are found by their text first."""

import datetime as dt

from funnelcast import schemas
from funnelcast.plans import crm


def test_only_rows_near_the_window_are_parsed(spark, tmp_path):
    times = ["2025-03-06T23:00:00-02:00", "2025-03-11T01:00:00+02:00", "2025-03-07", "2025-03-10 23:59:59.9Z",
             "2025-03-06T23:00:00", "2025-03-11T00:00:00", "10/03/2025", "", None]
    rows = [(i, None, None, None, None, None, text, None, None, None, None, None) for i, text in enumerate(times)]
    spark.createDataFrame(rows, schemas.RAW_ENROLMENTS).write.parquet(f"{tmp_path}/rows")
    window = crm.enrolments_window(spark.read.parquet(f"{tmp_path}/rows"), dt.date(2025, 3, 10))
    assert sorted(r.business_key for r in window.collect()) == ["0", "1", "2", "3"]
    plan = window._jdf.queryExecution().optimizedPlan().toString()
    assert ">= 2025-03-06)" in plan and "< 2025-03-12)" in plan
