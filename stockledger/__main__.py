"""Command line: run one job over a store folder.

    python -m stockledger list
    python -m stockledger show dashboard_kpis /data/store [--rows 20]
    python -m stockledger write stock_by_category /data/store /data/out/stock_by_category
    python -m stockledger publish apply_adjustments /data/store /data/out/batch-2026-07-01
"""

from __future__ import annotations

import argparse
import sys

from .plans import publish
from .plans.job_index import jobs
from .session import build_session

PUBLISHERS = {
    "apply_adjustments": publish.apply_adjustments,
    "write_tables": publish.write_tables,
    "stock_in": publish.stock_in,
    "stock_out": publish.stock_out,
    "append_history": publish.append_history,
    "import_products": publish.import_products,
    "export_csv": publish.export_csv,
    "validate_products": publish.validate_products,
    "quarantine": publish.quarantine,
    "patch_products": publish.patch_products,
    "backfill_contact_person": publish.backfill_contact_person,
    "upsert_roles": publish.upsert_roles,
    "merge_accounts": publish.merge_accounts,
}


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="stockledger", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("--master", default=None, help="Spark master, e.g. local[8]; default: the environment's")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    show = sub.add_parser("show", help="print a job's first rows")
    show.add_argument("job")
    show.add_argument("folder")
    show.add_argument("--rows", type=int, default=20)
    write = sub.add_parser("write", help="write a job's result as Parquet to a new folder")
    write.add_argument("job")
    write.add_argument("folder")
    write.add_argument("out")
    pub = sub.add_parser("publish", help="apply changes and write the resulting tables to a new folder")
    pub.add_argument("job", choices=sorted(PUBLISHERS))
    pub.add_argument("folder")
    pub.add_argument("out")
    args = parser.parse_args(argv)

    if args.command == "list":
        print("jobs:", ", ".join(jobs()))
        print("publish:", ", ".join(sorted(PUBLISHERS)))
        return 0
    from pyspark.sql import SparkSession

    already_running = SparkSession.getActiveSession() is not None
    spark = build_session(args.master)
    try:
        if args.command == "publish":
            print(PUBLISHERS[args.job](spark, args.folder, args.out))
            return 0
        found = jobs()
        if args.job not in found:
            print(f"unknown job {args.job!r}; see 'python -m stockledger list'", file=sys.stderr)
            return 2
        df = found[args.job](spark, args.folder)
        if args.command == "show":
            df.show(args.rows, truncate=False)
        else:
            df.write.mode("errorifexists").parquet(args.out)
            print(args.out)
        return 0
    finally:
        if not already_running:
            spark.stop()


if __name__ == "__main__":
    sys.exit(main())
