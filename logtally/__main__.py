"""Run one named job and write its result.

    spark-submit --py-files logtally.zip logtally/__main__.py <job> <data_dir> <output> [--format parquet]
    spark-submit ... stream_log_counters <data_dir> --store <folder> --follow [--brokers host:port] [--cap 20000]
    python -m logtally --list

Jobs that keep a store go on from it when ``--store`` names the same folder
again.  ``--follow`` counts new messages until the job is stopped.
The session comes from the submitting environment; results are written with
Spark's DataFrameWriter in overwrite mode.
"""

from __future__ import annotations

import argparse
from inspect import signature

from logtally.plans.catalog import jobs
from logtally.plans.streams import follow_log_counters
from logtally.session import build_session


def main(argv=None) -> int:
    parser = argparse.ArgumentParser(prog="logtally", description="Run a logtally job.")
    parser.add_argument("job", nargs="?", help="job name, see --list")
    parser.add_argument("data_dir", nargs="?", help="folder holding the input tables as <name>.parquet")
    parser.add_argument("output", nargs="?", help="where to write the result")
    parser.add_argument("--format", default="parquet", help="output format (default parquet)")
    parser.add_argument("--store", help="folder in which the job keeps its totals and read positions")
    parser.add_argument("--follow", action="store_true", help="stream_log_counters: run until stopped")
    parser.add_argument("--brokers", help="with --follow: read the topic from this message queue")
    parser.add_argument("--cap", type=int, help="with --follow: most messages of the queue (or files) in one batch")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    catalog = jobs()
    if args.list or not args.job:
        for name in sorted(catalog):
            print(name)
        return 0
    if args.job not in catalog or not args.data_dir:
        parser.error("give a known job and a data folder")
    if args.follow:
        if args.job != "stream_log_counters" or not args.store:
            parser.error("--follow needs the job stream_log_counters and a --store")
        spark = build_session(app_name=f"logtally-{args.job}")
        follow_log_counters(spark, args.data_dir, args.store, args.brokers, cap=args.cap).awaitTermination()
        return 0
    if not args.output:
        parser.error("give an output path")
    kept = {"store_root": args.store} if args.store else {}
    if kept and "store_root" not in signature(catalog[args.job]).parameters:
        parser.error(f"{args.job} keeps no store")
    spark = build_session(app_name=f"logtally-{args.job}")
    catalog[args.job](spark, args.data_dir, **kept).write.mode("overwrite").format(args.format).save(args.output)
    return 0


if __name__ == "__main__":
    raise SystemExit(main())
