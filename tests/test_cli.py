"""The command-line runner lists jobs and writes a job's result as Parquet."""

import os
import tempfile
import uuid

import pytest

from funnelcast.__main__ import available, main
from tests.conftest import data_root


def test_lists_every_job(capsys):
    main(["list"])
    out = capsys.readouterr().out
    assert "channel_daily_full" in out and "leads_stream" in out
    assert len(out.strip().splitlines()) == len(available())


def test_runs_a_job_to_parquet(spark):
    out = os.path.join(tempfile.mkdtemp(prefix="cli-"), "leaderboard")
    main(["run", "channel_leaderboard", "--root", data_root("sf0.001"), "--out", out])
    assert spark.read.parquet(out).columns == ["channel", "users", "purchasers", "conv_rate_users_pct"]


def test_daily_runs_build_on_each_other(spark):
    name = f"daily_{uuid.uuid4().hex[:8]}"
    for day in ("2025-03-05", "2025-03-10"):
        main(["run", "daily_refresh", "--root", data_root("sf0.001"), "--run-date", day, "--workspace", name])
    dates = {str(r[0]) for r in spark.table(f"{name}_etl.channel_daily").select("event_dt").distinct().collect()}
    assert {"2025-03-01", "2025-03-05", "2025-03-06", "2025-03-10"} <= dates


def test_refuses_options_a_job_lacks():
    with pytest.raises(SystemExit):
        main(["run", "channel_totals", "--root", "unused", "--run-date", "2025-03-05"])
