"""Command line: ``python -m fleetops list`` and ``python -m fleetops run JOB --tables DIR [--out DIR]``.

``run`` executes the job over a folder of ``<table>.parquet`` tables and either
writes its result as Parquet to ``--out`` (a new folder; an existing one is
refused) or prints the first rows.  ``--master`` and ``--conf key=value``
configure the session; on a cluster set ``spark.checkpoint.dir`` to a shared
folder.
"""

from __future__ import annotations

import argparse
import sys

from fleetops.jobs import JOB_NAMES, run
from fleetops.session import build_session


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m fleetops")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    runner = sub.add_parser("run", help="run one job")
    runner.add_argument("job", choices=JOB_NAMES)
    runner.add_argument("--tables", required=True, help="folder holding <table>.parquet files")
    runner.add_argument("--out", help="write the result here as Parquet (must not exist)")
    runner.add_argument("--master")
    runner.add_argument("--conf", action="append", default=[], help="extra Spark setting key=value")
    runner.add_argument("--show", type=int, default=20, help="rows to print when --out is not given")
    args = parser.parse_args(argv)

    if args.command == "list":
        print("\n".join(JOB_NAMES))
        return 0
    extra = dict(item.split("=", 1) for item in args.conf)
    spark = build_session(args.master, app_name=f"fleetops-{args.job}", extra_conf=extra)
    try:
        result = run(spark, args.job, args.tables)
        if args.out:
            result.write.mode("error").parquet(args.out)
            print(f"{args.job}: wrote {spark.read.parquet(args.out).count()} rows to {args.out}")
        else:
            result.show(args.show, truncate=False)
    finally:
        spark.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main())
