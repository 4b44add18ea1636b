"""Command line: ``spark-submit -m indicata`` style entry for scheduled runs.

    python -m indicata list
    python -m indicata run NAME TABLES OUT [--format parquet|json|csv]
    python -m indicata refresh TABLES OUT
"""

from __future__ import annotations

import argparse
import sys


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="indicata")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the query jobs")
    run = sub.add_parser("run", help="run one query job and write its result")
    run.add_argument("name")
    run.add_argument("tables", help="folder holding the input tables")
    run.add_argument("out", help="output folder (replaced)")
    run.add_argument("--format", default="parquet", choices=["parquet", "json", "csv"])
    ref = sub.add_parser("refresh", help="run every stage in order, stop at the first failure")
    ref.add_argument("tables")
    ref.add_argument("out")
    args = parser.parse_args(argv)

    from indicata.plans import catalog

    if args.command == "list":
        print("\n".join(sorted(catalog.jobs())))
        return 0

    from indicata.session import build_session
    from indicata.sinks.writers import CSV_OPTIONS

    spark = build_session()
    if args.command == "run":
        df = catalog.jobs()[args.name](spark, args.tables)
        writer = df.write.mode("overwrite")
        if args.format == "csv":
            writer = writer.options(**CSV_OPTIONS)
        writer.format(args.format).save(args.out)
        return 0
    from indicata.plans import jobs

    results = jobs.daily_refresh(spark, args.tables, args.out)
    for stage, status, seconds, error in results:
        print(f"{stage}\t{status}\t{seconds}\t{error or ''}")
    return 0 if all(r[1] == "ok" for r in results) else 1


if __name__ == "__main__":
    sys.exit(main())
