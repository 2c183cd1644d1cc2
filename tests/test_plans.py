"""Plan checks: pushed filters, pruned columns, no nested loops or Python UDFs."""

import pytest

from funnelcast import jobs

QUERIES = ["channel_daily_full", "first_touch", "identity_matches", "lead_to_conversion",
           "paid_channel_trend", "event_param_profile", "enrolments_clean", "web_events_flatten"]


def physical(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", QUERIES)
def test_no_nested_loop_cartesian_or_python(spark, sf001, name):
    plan = physical(getattr(jobs, name)(spark, sf001))
    for bad in ("NestedLoopJoin", "CartesianProduct", "BatchEvalPython", "ArrowEvalPython"):
        assert bad not in plan, bad


def test_shard_range_is_pushed_to_the_scan(spark, sf001):
    plan = physical(jobs.shard_scan(spark, sf001))
    assert "PushedFilters" in plan and "GreaterThanOrEqual(shard,events_20250306)" in plan


def test_identity_join_scans_each_table_once(spark, sf001):
    plan = physical(jobs.first_touch(spark, sf001))
    # Enrolments were stored in the one pass that looked for hot contacts; the plan reads that copy.
    assert plan.count("crm_enrolments.parquet") == 0 and plan.count("Scan ExistingRDD[business_key") == 1
    assert plan.count("crm_leads.parquet") == 1


def test_lead_scan_reads_only_needed_columns(spark, sf001):
    plan = physical(jobs.first_touch(spark, sf001))
    leads_scan = [line for line in plan.split("\n") if "crm_leads.parquet" in line][0]
    assert "nome" not in leads_scan.split("ReadSchema")[-1]


def test_funnel_reads_export_once(spark, sf001):
    plan = physical(jobs.channel_daily_full(spark, sf001))
    assert plan.count("ga_events.parquet") == 1


def test_window_reads_prune_partitions(spark, sf001):
    import datetime as dt

    from funnelcast.plans import refresh
    from funnelcast.sources.inputs import read_input
    from funnelcast.sources.partitioned import read_window
    from funnelcast.workspace import new_workspace

    ws = new_workspace(spark, "plantest")
    refresh.start_from_history(spark, ws, read_input(spark, sf001, "etl_web_events"))
    df = read_window(spark, ws.table("web_events"), "event_date", dt.date(2025, 3, 1), dt.date(2025, 3, 5))
    plan = physical(df)
    assert "PartitionFilters: [isnotnull(event_date" in plan and "2025-03-01" in plan
