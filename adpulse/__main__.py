"""Run one job over a folder of tables and save its result as Parquet.

    python -m adpulse user_profiles /data/tables /data/out/profiles --master local[8]
    spark-submit --py-files adpulse.zip adpulse/__main__.py location_report \
        hdfs:///data/adlog/2026-06-02 hdfs:///out/location_report

    python -m adpulse daily_profile_job /data/tables --set day=20260603 --set store=/data/profile-store

    python -m adpulse ingest_log_files '/data/adlog/*.log' --set store=/data/typed
    python -m adpulse text_file_profile_job '/data/adlog/*.log' /data/out/profiles \
        --set catalog=/data/apps.txt --set stopwords=/data/stop.txt --set store=/data/typed

The job is any function ``job(spark, tables_dir)`` or ``job(spark, log_path)`` of the ``adpulse.plans``
modules (for example ``location_report``, ``user_profiles``,
``unified_profile_job``); ``--list`` prints them with the arguments that
``--set`` can give.  A job told where to write by ``store`` or ``path`` needs no
output folder.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import DataFrame

from adpulse.plans import exports, ingest, people, profiling, reports, stores, streams
from adpulse.session import build_session

JOB_MODULES = (ingest, reports, profiling, people, stores, exports, streams)
# What a job reads: a folder of tables, or raw log text files.
INPUTS = (["tables_dir"], ["log_path"])


def find_job(name: str):
    """The public ``(spark, tables_dir)`` or ``(spark, log_path)`` function called ``name`` in the job modules."""
    for module in JOB_MODULES:
        fn = getattr(module, name, None)
        if callable(fn) and not name.startswith("_") and fn.__module__ == module.__name__:
            sig = inspect.signature(fn)
            params = list(sig.parameters)
            if params[:1] == ["spark"] and params[1:2] in INPUTS and sig.return_annotation in ("DataFrame", DataFrame):
                return fn
    return None


def job_names() -> list[str]:
    names = set()
    for module in JOB_MODULES:
        for name, fn in vars(module).items():
            if find_job(name) is fn:
                names.add(name)
    return sorted(names)


def text_arguments(fn) -> list[str]:
    """Names of the job's further arguments that are plain text, such as ``day`` or ``store``."""
    params = list(inspect.signature(fn).parameters.values())[2:]
    return [p.name for p in params if str(p.annotation) in ("str", "str | None")]


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="adpulse", description=__doc__.split("\n")[0])
    parser.add_argument("job", nargs="?", help="job name, e.g. location_report")
    parser.add_argument("source", nargs="?", help="folder holding <table>.parquet files, or raw log text files")
    parser.add_argument("output", nargs="?", help="folder to write the result to (Parquet)")
    parser.add_argument("--set", action="append", default=[], metavar="NAME=VALUE",
                        help="further argument of the job, e.g. day=20260603")
    parser.add_argument("--master", default=None, help="Spark master, e.g. local[8]")
    parser.add_argument("--list", action="store_true", help="list the job names and exit")
    args = parser.parse_args(argv)
    if args.list:
        for name in job_names():
            print(" ".join([name, *("[{}=]".format(a) for a in text_arguments(find_job(name)))]))
        return 0
    if not (args.job and args.source):
        parser.error("job and source are required")
    fn = find_job(args.job)
    if fn is None:
        parser.error("unknown job {!r}; use --list".format(args.job))
    given = dict(item.partition("=")[::2] for item in args.set)
    unknown = sorted(set(given) - set(text_arguments(fn)))
    if unknown:
        parser.error("{} has no argument {}".format(args.job, ", ".join(unknown)))
    missing = [a for a in text_arguments(fn) if a not in given
               and inspect.signature(fn).parameters[a].default is inspect.Parameter.empty]
    if missing:
        parser.error("{} needs --set {}=".format(args.job, "= and --set ".join(missing)))
    if not args.output and not {"store", "path"} & set(given):
        parser.error("an output folder is required")
    spark = build_session(args.master, "adpulse-" + args.job)
    result = fn(spark, args.source, **given)
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
