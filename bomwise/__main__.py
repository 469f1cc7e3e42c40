"""Run one planning job from the command line (or through ``spark-submit``).

    python -m bomwise JOB TABLES_DIR [--out PATH] [--show N]

JOB is the name of a job in ``bomwise.plans`` (for example
``shortage_analysis``, ``order_reconciliation``, ``daily_planning_run``);
TABLES_DIR holds the stored tables and uploads as Parquet. With ``--out`` the
job's result is written there as Parquet; otherwise its first rows are shown.
"""

from __future__ import annotations

import argparse
import sys

from bomwise.plans import change_jobs, listing_jobs, order_jobs, shortage_jobs, upload_jobs
from bomwise.session import build_session

MODULES = (shortage_jobs, order_jobs, upload_jobs, listing_jobs, change_jobs)


def jobs() -> dict:
    """Job name -> function taking (spark, tables_dir)."""
    found = {}
    for module in MODULES:
        for name in dir(module):
            fn = getattr(module, name)
            if callable(fn) and not name.startswith("_") and getattr(fn, "__module__", "") == module.__name__:
                code = getattr(fn, "__code__", None)
                if code is not None and code.co_varnames[:2] == ("spark", "tables_dir"):
                    found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    known = jobs()
    parser = argparse.ArgumentParser(prog="python -m bomwise", description=__doc__.split("\n\n")[0])
    parser.add_argument("job", choices=sorted(known))
    parser.add_argument("tables_dir")
    parser.add_argument("--out", help="write the result here as Parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to show when not writing")
    args = parser.parse_args(argv)
    spark = build_session(app_name=f"bomwise-{args.job}")
    result = known[args.job](spark, args.tables_dir)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
