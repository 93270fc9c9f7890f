"""Run one job over the tables in a folder and print or save its result.

    python -m tendero sales_by_month /data/warehouse
    python -m tendero sales_by_month /data/warehouse --out /data/reports/monthly
    python -m tendero nightly_load_report /data/retail --warehouse /shared/warehouse --batch-id N1
    python -m tendero sales_by_month /data/retail --warehouse /shared/warehouse
    python -m tendero --list
"""

from __future__ import annotations

import argparse
import inspect
from datetime import datetime

from tendero.jobs.registry import JOBS
from tendero.session import build_session
from tendero.sources.warehouse import LoadedTables


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="tendero", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?", choices=sorted(JOBS))
    parser.add_argument("root", nargs="?", help="folder holding <table>.parquet")
    parser.add_argument("--warehouse", help="lasting warehouse folder: loads write to it, reports include what was loaded")
    parser.add_argument("--batch-id", help="batch id of a load job")
    parser.add_argument("--as-of", type=datetime.fromisoformat, help="reference time, such as 2025-01-15T12:00")
    parser.add_argument("--out", help="write the result here as Parquet instead of printing")
    parser.add_argument("--rows", type=int, default=50, help="rows to print")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    if args.list or not args.job:
        print("\n".join(sorted(JOBS)))
        return 0
    if not args.root:
        parser.error("root is required")
    options = {name: value for name in ("warehouse", "batch_id", "as_of")
               if (value := getattr(args, name)) is not None}
    known = inspect.signature(JOBS[args.job]).parameters.keys()
    unknown = options.keys() - known - {"warehouse"}
    if unknown:
        parser.error(f"{args.job} takes no {', '.join(sorted(unknown))}")
    spark = build_session(app_name=f"tendero-{args.job}")
    root = args.root
    if "warehouse" in options.keys() - known:
        root = LoadedTables(spark, root, options.pop("warehouse"))
    result = JOBS[args.job](spark, root, **options)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.rows, truncate=False)
    return 0


if __name__ == "__main__":
    raise SystemExit(main())
