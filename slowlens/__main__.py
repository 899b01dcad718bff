"""Run one job from the command line and write its result as Parquet.

    python -m slowlens JOB TABLES_FOLDER OUTPUT_FOLDER
    spark-submit --py-files slowlens.zip slowlens/__main__.py JOB TABLES_FOLDER OUTPUT_FOLDER

``JOB`` is a function name of ``slowlens.jobs`` (``--list`` prints them).
The output folder must not exist yet; nothing is overwritten. Report jobs also take
the dashboard's parameters (``--last``, ``--as-of``, ``--min-duration-ms``,
``--keyword``, ``--cluster``) and the path of a partitioned log table (``--log-table``).
"""

from __future__ import annotations

import argparse
import datetime as dt
import inspect
import sys

from pyspark.sql import SparkSession

from slowlens import jobs
from slowlens.operators.filters import PRESET_SPANS
from slowlens.session import intermediates_removed

HELPERS = {"log_of", "snapshots_of", "registry_of", "imported_cursors_of", "archive_of", "upgrade_snapshots_of"}


def job_names() -> list[str]:
    """Every runnable job: public functions of ``slowlens.jobs`` that need (spark, tables) alone."""
    names = []
    for name, fn in inspect.getmembers(jobs, inspect.isfunction):
        if fn.__module__ != jobs.__name__ or name.startswith("_") or name in HELPERS:
            continue
        given = inspect.signature(fn).parameters.values()
        if [p.name for p in given if p.default is p.empty and p.kind is not p.VAR_KEYWORD] == ["spark", "tables"]:
            names.append(name)
    return sorted(names)


def takes(job: str, parameter: str) -> bool:
    """Whether a job has a parameter; report jobs have all of the dashboard's."""
    given = inspect.signature(getattr(jobs, job)).parameters
    return parameter in given or any(p.kind is p.VAR_KEYWORD for p in given.values())


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="slowlens", description=__doc__.split("\n")[0])
    parser.add_argument("job", nargs="?", help="job name")
    parser.add_argument("tables", nargs="?", help="folder holding the input tables")
    parser.add_argument("output", nargs="?", help="new folder for the result (Parquet)")
    parser.add_argument("--list", action="store_true", help="print the job names and exit")
    options = [
        parser.add_argument("--last", choices=PRESET_SPANS, help="length of the report's range"),
        parser.add_argument("--as-of", type=dt.datetime.fromisoformat, help="end of the range, ISO-8601, UTC if no offset"),
        parser.add_argument("--min-duration-ms", type=int, help="only entries at least this slow"),
        parser.add_argument("--keyword", help="only commands that contain this text, ignoring case"),
        parser.add_argument("--cluster", help="only this cluster"),
        parser.add_argument("--log-table", help="log table partitioned by event date, read instead of slow_log"),
    ]
    args = parser.parse_args(argv)
    if args.list:
        print("\n".join(job_names()))
        return 0
    if not (args.job and args.tables and args.output):
        parser.error("JOB, TABLES and OUTPUT are required")
    if args.job not in job_names():
        parser.error(f"unknown job {args.job!r}; see --list")
    chosen = {o.dest: getattr(args, o.dest) for o in options if getattr(args, o.dest) is not None}
    for name in chosen:
        if not takes(args.job, name):
            parser.error(f"{args.job} has no parameter {name}")
    spark = SparkSession.builder.appName(f"slowlens-{args.job}").getOrCreate()
    with intermediates_removed(spark):
        result = getattr(jobs, args.job)(spark, args.tables, **chosen)
        result.write.mode("errorifexists").parquet(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
