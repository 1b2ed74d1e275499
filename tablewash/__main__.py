"""Command-line entry: run the batch jobs on a folder of staged Parquet tables.

    python -m tablewash clean-listings --tables DIR --out DIR [--audit PATH]
    python -m tablewash reports --tables DIR --out DIR
    python -m tablewash stage-csv --tables DIR --out DIR
    python -m tablewash profile --tables DIR --table NAME --out DIR [--no-duplicates]
    python -m tablewash query --tables DIR --name NAME --out DIR

Outputs are Parquet folders under ``--out``; the session's checkpoint folder
(``spark.checkpoint.dir``) holds intermediate lineage cuts.
"""

from __future__ import annotations

import argparse
import os
import sys

from tablewash.session import get_session


def _query_functions() -> dict:
    from tablewash.plans import (
        apps, calls, cases, catalog, cricket, csvfiles, freedom, listings, listings_reports, prices, salaries,
    )
    found = {}
    for module in (apps, calls, cases, catalog, cricket, csvfiles, freedom, listings, listings_reports, prices, salaries):
        for attr in dir(module):
            if attr.endswith("_query"):
                found[attr[: -len("_query")]] = getattr(module, attr)
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="tablewash", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    for name in ("clean-listings", "reports", "stage-csv", "profile", "query"):
        p = sub.add_parser(name)
        p.add_argument("--tables", required=True, help="folder of staged Parquet tables")
        p.add_argument("--out", required=True, help="output folder (must not exist yet)")
        if name == "clean-listings":
            p.add_argument("--audit", help="append-only audit table shared across runs")
        if name == "profile":
            p.add_argument("--table", required=True)
            p.add_argument("--no-duplicates", action="store_true", help="skip the full-row duplicate count")
        if name == "query":
            p.add_argument("--name", required=True)
    args = parser.parse_args(argv)
    spark = get_session()

    if args.command == "clean-listings":
        from tablewash.plans import listings_job
        paths = listings_job.run_cleaning_job(spark, args.tables, args.out, audit_path=args.audit)
        print("\n".join(f"{k}: {v}" for k, v in paths.items()))
    elif args.command == "reports":
        from pyspark.sql import functions as F

        from tablewash.plans import listings_job
        paths = listings_job.run_cleaning_job(spark, args.tables, os.path.join(args.out, "job"))
        ready = spark.read.parquet(paths["extract"]).withColumn(
            "instant_bookable", F.when(F.col("instant_bookable"), "TRUE").when(~F.col("instant_bookable"), "FALSE"))
        listings_job.store_reports(ready, os.path.join(args.out, "reports"), paths["audit_log"]).show(truncate=False)
    elif args.command == "stage-csv":
        from tablewash.plans import csvfiles
        csvfiles.stage_csv_files_query(spark, args.tables, args.out)
        print(f"staged under {args.out}")
    elif args.command == "profile":
        from tablewash.operators import profile
        from tablewash.sources.tables import read_table
        df = read_table(spark, args.tables, args.table)
        profile.profile_table(df, duplicates=not args.no_duplicates).write.mode("errorifexists").parquet(args.out)
        print(f"profile written to {args.out}")
    else:
        queries = _query_functions()
        if args.name not in queries:
            print(f"unknown query {args.name}; known: {', '.join(sorted(queries))}", file=sys.stderr)
            return 2
        queries[args.name](spark, args.tables).write.mode("errorifexists").parquet(args.out)
        print(f"{args.name} written to {args.out}")
    return 0


if __name__ == "__main__":
    sys.exit(main())
