"""Run one named job: ``python -m quarry JOB TABLES_DIR [--out DIR] [--show N] [--master M]``.

Without ``--out`` the result is shown (``--show`` rows); with it the result is written
there as Parquet (a new folder).  ``--list`` prints the job names.
"""

from __future__ import annotations

import argparse
import sys

from quarry.plans.catalog import JOBS
from quarry.session import build_session


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m quarry", description=__doc__)
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("tables", nargs="?", help="folder holding the input tables as <name>.parquet")
    parser.add_argument("--out", help="write the result as Parquet into this new folder")
    parser.add_argument("--show", type=int, default=20, help="rows to show when not writing")
    parser.add_argument("--master", help="Spark master, e.g. local[8]; omit under spark-submit")
    parser.add_argument("--list", action="store_true", help="list the job names and exit")
    args = parser.parse_args(argv)
    if args.list:
        print("\n".join(sorted(JOBS)))
        return 0
    if args.job not in JOBS or not args.tables:
        parser.error("give a job name from --list and the tables folder")
    spark = build_session(args.master)
    result = JOBS[args.job](spark, args.tables)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
