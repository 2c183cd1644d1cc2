"""Web-event reports against independent DuckDB SQL on the 0.01 sample."""

import inspect

import pytest

from funnelcast import jobs

# The samples hold no channel-day above the default threshold.
OPTIONS = {"paid_channel_trend": {"min_sessions": 20}}


def test_default_threshold():
    assert inspect.signature(jobs.paid_channel_trend).parameters["min_sessions"].default == 200
