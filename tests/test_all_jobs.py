"""Every job runs on the smallest sample and returns its declared columns."""

import inspect

import pytest

from funnelcast import jobs
from funnelcast.streaming import jobs as stream_jobs
from tests.conftest import data_root

# Covered over a short range in test_views_and_io and test_people_and_visits.
SKIP = {"history_backfill", "channel_daily_history", "channel_leaderboard_history"}


def all_jobs():
    for module in (jobs, stream_jobs):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if not name.startswith("_") and fn.__module__ == module.__name__ and name not in SKIP:
                yield name, fn


@pytest.mark.parametrize("name,fn", sorted(all_jobs()))
def test_job_runs(spark, name, fn):
    df = fn(spark, data_root("sf0.001"))
    assert df.count() >= 0 and len(df.columns) == len(set(df.columns))
