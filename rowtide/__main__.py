"""Run one named job from the command line.

    python -m rowtide <job> <data_dir> [--master local[8]] [--show 20] [--out PATH]
    python -m rowtide <job> <data_dir> --explain
    python -m rowtide --list

The job is looked up by name in the job modules of `rowtide.plans`. With
`--out`, the result is written as parquet; otherwise `--show` rows are printed.
"""

from __future__ import annotations

import argparse
import sys

from rowtide.plans import backfill_jobs, feed_jobs, history_jobs, monitor_jobs, replica_jobs, stream_jobs
from rowtide.session import build_session

JOB_MODULES = (feed_jobs, replica_jobs, history_jobs, monitor_jobs, backfill_jobs, stream_jobs)
ALIASES = {"read_changelog": "read_changelog_job"}


def find_job(name: str):
    attr = ALIASES.get(name, name)
    for module in JOB_MODULES:
        fn = getattr(module, attr, None)
        if callable(fn) and not attr.startswith("_"):
            return fn
    raise SystemExit(f"unknown job {name!r}")


def list_jobs() -> list:
    """(name, first docstring line) of every job: public functions of
    (spark, data_dir) in the job modules."""
    import inspect

    jobs = {}
    for module in JOB_MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            if list(inspect.signature(fn).parameters) != ["spark", "data_dir"]:
                continue
            alias = next((a for a, target in ALIASES.items() if target == name), name)
            doc = (inspect.getdoc(fn) or "").splitlines()
            jobs[alias] = doc[0] if doc else ""
    return sorted(jobs.items())


def main(argv=None) -> int:
    if argv is None:
        argv = sys.argv[1:]
    if argv[:1] == ["--list"]:
        for name, doc in list_jobs():
            print(f"{name:36s} {doc}")
        return 0
    parser = argparse.ArgumentParser(prog="rowtide", description=__doc__.splitlines()[0])
    parser.add_argument("job")
    parser.add_argument("data_dir")
    parser.add_argument("--master", default=None)
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--out", default=None)
    parser.add_argument("--explain", action="store_true", help="print the formatted physical plan")
    args = parser.parse_args(argv)
    job = find_job(args.job)
    spark = build_session(args.master, app_name=f"rowtide-{args.job}")
    result = job(spark, args.data_dir)
    if args.explain:
        result.explain("formatted")
    elif args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=60)
    return 0


if __name__ == "__main__":
    sys.exit(main())
