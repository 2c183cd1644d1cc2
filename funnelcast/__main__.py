"""Run one job from the command line and write its result as Parquet (or show it).

    python -m funnelcast list
    python -m funnelcast run channel_daily_full --root /data/marketing --out /data/out/channel_daily
    python -m funnelcast run lead_to_conversion --root /data/marketing --show 20
    python -m funnelcast run daily_refresh --root /data/marketing --run-date 2025-03-11 --workspace marketing
"""

from __future__ import annotations

import argparse
import datetime as dt
import inspect

from funnelcast import jobs
from funnelcast.session import build_session
from funnelcast.streaming import jobs as stream_jobs


def available() -> dict:
    found = {}
    for module in (jobs, stream_jobs):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if not name.startswith("_") and fn.__module__ == module.__name__:
                found[name] = fn
    return found


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="funnelcast")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job")
    run.add_argument("--root", required=True, help="folder holding the input tables")
    run.add_argument("--out", help="write the result here as Parquet (replacing it)")
    run.add_argument("--show", type=int, default=0, help="print this many rows")
    run.add_argument("--run-date", type=dt.date.fromisoformat, help="date of the run, for jobs on a date window")
    run.add_argument("--workspace", help="name of the stored tables to work on, for the daily load")
    run.add_argument("--master", default=None, help="Spark master; leave unset under spark-submit")
    args = parser.parse_args(argv)
    table = available()
    if args.command == "list":
        for name, fn in sorted(table.items()):
            print(f"{name:34s} {(inspect.getdoc(fn) or '').splitlines()[0]}")
        return
    options = {k: v for k, v in (("run_date", args.run_date), ("workspace", args.workspace)) if v is not None}
    if unknown := options.keys() - inspect.signature(table[args.job]).parameters:
        parser.error(f"{args.job} takes no {', '.join(sorted(unknown))}")
    spark = build_session(master=args.master)
    result = table[args.job](spark, args.root, **options)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    if args.show or not args.out:
        result.show(args.show or 20, truncate=False)


if __name__ == "__main__":
    main()
