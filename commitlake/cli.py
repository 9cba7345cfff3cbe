"""Command line: list the jobs, or run one over a table folder.

    python -m commitlake list
    python -m commitlake run committer_totals /data/history --show 20
    python -m commitlake run warehouse_refresh /data/history --output /data/out/refresh

    python -m commitlake load-logs /logs/atlas.txt --path /srv/git/atlas

Jobs that persist tables need ``spark.checkpoint.dir`` (pass
``--checkpoint-dir`` for local runs when the session has none).
"""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable

from commitlake.plans import builds, exporting, loading, parsing, reports, streams

MODULES = [parsing, reports, loading, builds, exporting, streams]


def jobs() -> dict[str, Callable]:
    """Every public job: a plan function of (spark, base_dir) returning a DataFrame."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "base_dir"] and fn.__annotations__.get("return") == "DataFrame":
                found[name] = fn
    return dict(sorted(found.items()))


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="commitlake", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job")
    run.add_argument("tables", help="folder holding the input Parquet tables")
    run.add_argument("--output", help="write the result here")
    run.add_argument("--format", default="parquet", choices=["parquet", "csv", "json"])
    run.add_argument("--show", type=int, default=0, help="print this many rows")
    logs = sub.add_parser("load-logs", help="load `git log --stat` text files onto the newest version of the warehouse")
    logs.add_argument("files", nargs="+")
    logs.add_argument("--path", required=True, help="checkout path of the repository that the files are logs of")
    for command in (run, logs):
        command.add_argument("--master", default=None, help="Spark master for a local run")
        command.add_argument("--checkpoint-dir", default=None)
    args = parser.parse_args(argv)

    registry = jobs()
    if args.command == "list":
        for name, fn in registry.items():
            doc = (inspect.getdoc(fn) or "").splitlines()
            print(f"{name:32s} {doc[0] if doc else ''}")
        return 0
    if args.command == "run" and args.job not in registry:
        parser.error(f"unknown job {args.job!r}; see 'list'")

    from pyspark.sql import SparkSession

    from commitlake.session import build_session
    if args.master:
        spark = build_session(args.master, checkpoint_dir=args.checkpoint_dir)
    else:
        spark = SparkSession.builder.appName("commitlake").getOrCreate()
        if args.checkpoint_dir and not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(args.checkpoint_dir)
    if args.command == "load-logs":
        builds.add_repository_logs(spark, args.path, *args.files).show(truncate=False)
        return 0
    result = registry[args.job](spark, args.tables)
    if args.output:
        result.write.mode("errorifexists").format(args.format).save(args.output)
    if args.show or not args.output:
        result.show(args.show or 20, truncate=False)
    return 0
