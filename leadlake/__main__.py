"""Command line: list the jobs, or run one over a raw folder and write its result.

    python -m leadlake list
    python -m leadlake run recognized_sales --raw /data/raw --out /data/mart/recognized_sales
    python -m leadlake run source_quality_report --raw /data/raw --show 50

Under ``spark-submit`` the session comes from the submit configuration; otherwise a local session is
started.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from leadlake import jobs


def job_names() -> list[str]:
    names = []
    for name, fn in inspect.getmembers(jobs, inspect.isfunction):
        if name.startswith("_") or fn.__module__ != jobs.__name__:
            continue
        params = list(inspect.signature(fn).parameters)
        if params[:2] == ["spark", "raw_dir"]:
            names.append(name)
    return sorted(names)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="leadlake")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job", choices=job_names())
    run.add_argument("--raw", required=True, help="folder of the raw tables (one Parquet file per table)")
    run.add_argument("--out", help="write the result as Parquet to this path (replacing it)")
    run.add_argument("--show", type=int, default=0, help="print this many rows")
    run.add_argument("--state", help="folder where a stream job keeps its progress between runs")
    args = parser.parse_args(argv)
    if args.command == "list":
        print("\n".join(job_names()))
        return 0
    active = SparkSession.getActiveSession()
    if active is None:
        from leadlake.session import local_session

        active = local_session()
    more = {"state": args.state} if args.state else {}
    result = getattr(jobs, args.job)(active, args.raw, **more)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    if args.show:
        result.show(args.show, truncate=False)
    if not args.out and not args.show:
        result.write.format("noop").mode("overwrite").save()
    return 0


if __name__ == "__main__":
    sys.exit(main())
