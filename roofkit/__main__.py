"""Command line: run a roofkit job over a data folder.

    python -m roofkit list
    python -m roofkit query NAME DATA_DIR OUT_DIR [--format parquet|csv]
    python -m roofkit nested-run DATA_DIR OUT_DIR [--fail-on-unsupported]
    python -m roofkit landing-run DATA_DIR OUT_DIR

``DATA_DIR`` holds the tables as ``<name>.parquet``.  Spark settings come from
the usual ``spark-submit`` configuration; without a master, local mode is used.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from roofkit import queries
from roofkit.sources.csv import write_csv


def _jobs() -> dict:
    return {name: fn for name, fn in inspect.getmembers(queries, inspect.isfunction)
            if fn.__module__ == queries.__name__ and not name.startswith("_")}


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="roofkit", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    q = sub.add_parser("query", help="run one job and write its result")
    q.add_argument("name")
    q.add_argument("data_dir")
    q.add_argument("out_dir")
    q.add_argument("--format", choices=["parquet", "csv"], default="parquet")
    n = sub.add_parser("nested-run", help="whole job over stored documents")
    n.add_argument("data_dir")
    n.add_argument("out_dir")
    n.add_argument("--fail-on-unsupported", action="store_true")
    ld = sub.add_parser("landing-run", help="whole job over landed JSON files")
    ld.add_argument("data_dir")
    ld.add_argument("out_dir")
    args = parser.parse_args(argv)

    if args.command == "list":
        for name, fn in sorted(_jobs().items()):
            doc = (fn.__doc__ or "").strip().splitlines()
            print(f"{name:36s} {doc[0] if doc else ''}")
        return 0

    from pyspark.sql import SparkSession

    from roofkit.session import build_session
    master = None if SparkSession.getActiveSession() else "local[*]"
    spark = build_session(master)
    if args.command == "query":
        jobs = _jobs()
        if args.name not in jobs:
            parser.error(f"unknown job {args.name!r}; see 'list'")
        df = jobs[args.name](spark, args.data_dir)
        if args.format == "csv":
            write_csv(df, args.out_dir)
        else:
            df.write.mode("overwrite").parquet(args.out_dir)
        return 0
    from roofkit.plans.batch import nested_site_model_run, site_model_run
    from roofkit.sources.tables import SITE_FILES, SITE_MODELS, read_table
    if args.command == "nested-run":
        mode = "fail" if args.fail_on_unsupported else "quarantine"
        result = nested_site_model_run(spark, read_table(spark, args.data_dir, SITE_MODELS),
                                       args.out_dir, on_unsupported=mode)
    else:
        result = site_model_run(spark, read_table(spark, args.data_dir, SITE_FILES), args.out_dir)
    for row in result.collect():
        print(f"{row['output']:24s} {row['rows']}")
    return 0


if __name__ == "__main__":
    sys.exit(main())
