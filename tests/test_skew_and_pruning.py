"""Hot keys spread over tasks, shard folders and reports that read only their dates."""

import datetime as dt
from collections import Counter
from statistics import median

from pyspark.sql import functions as F

from funnelcast import jobs
from funnelcast.operators.skew import spread_hot_keys
from funnelcast.plans import refresh
from funnelcast.sources.partitioned import replace_date_window
from funnelcast.sources.shards import scan_shard_folders, shard_folders
from funnelcast.workspace import open_workspace
from tests.builders import event, raw_events

DAY = dt.date(2025, 3, 10)


def test_no_join_task_gets_much_more_than_the_others(spark):
    # A third of all rows has one key, a tenth another, and one key is NULL.
    key = F.when(F.col("id") % 3 == 0, "hot").when(F.col("id") % 10 == 1, "warm").when(
        F.col("id") % 50 != 2, F.concat(F.lit("k"), F.col("id") % 20_011))
    many = spark.range(120_000).select("id", key.alias("key"))
    one = many.where("key is not null").select("key").distinct().withColumn("first", F.length("key"))
    left, right = spread_hot_keys(many, one, ["key"], ["id"], partitions=8)
    sizes = [r["count"] for r in left.repartition(8, "key", "_piece").groupBy(F.spark_partition_id()).count().collect()]
    assert len(sizes) == 8 and max(sizes) <= 2 * median(sizes)
    joined = left.join(right, ["key", "_piece"], "left")
    assert joined.count() == 120_000
    assert joined.where("key is not null and (first is null or first != length(key))").isEmpty()
    plain, same = spread_hot_keys(many.limit(0), one, ["key"], ["id"])
    assert plain.join(same, ["key", "_piece"], "left").count() == 0


def test_only_wanted_shard_folders_are_opened(spark, tmp_path):
    days = [dt.date(2025, 3, 5), dt.date(2025, 3, 8), DAY]
    for day in days:
        rows = raw_events(spark, [event(day, "page_view", f"u{day.day}")])
        rows.drop("shard").write.parquet(f"{tmp_path}/events_{day:%Y%m%d}")
    rows.drop("shard").write.parquet(f"{tmp_path}/events_intraday_20250310")
    (tmp_path / "events_20250309").mkdir()
    (tmp_path / "events_20250301").mkdir()
    (tmp_path / "events_20250301" / "part-0.parquet").write_text("not Parquet")
    found = scan_shard_folders(spark, str(tmp_path), "20250306", "20250310")
    assert sorted((r.shard, r.user_pseudo_id) for r in found.collect()) == [("events_20250308", "u8"), ("events_20250310", "u10")]
    assert found.columns == raw_events(spark, []).columns
    assert list(shard_folders(spark, str(tmp_path), "20250306", "20250310")) == ["events_20250308", "events_20250309", "events_20250310"]
    assert scan_shard_folders(spark, str(tmp_path), "20250401", "20250410").count() == 0


def test_reports_read_only_their_dates_of_a_stored_table(spark, sf001):
    ws = open_workspace(spark, "pruningtest")
    daily = jobs.channel_daily_full(spark, sf001).where("event_dt is not null").withColumn("_ingestion_ts", F.current_timestamp())
    refresh.ensure_tables(spark, ws)
    replace_date_window(spark, daily, ws.table("channel_daily"), "event_dt", dt.date(2024, 11, 1), dt.date(2025, 3, 31))
    board = jobs.channel_leaderboard(spark, sf001, workspace="pruningtest")
    plan = board._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(event_dt" in plan
    assert Counter(map(tuple, board.collect())) == Counter(map(tuple, jobs.channel_leaderboard(spark, sf001).collect()))
    trend = jobs.paid_channel_trend(spark, sf001, 5, "pruningtest")
    assert Counter(map(tuple, trend.collect())) == Counter(map(tuple, jobs.paid_channel_trend(spark, sf001, 5).collect()))
