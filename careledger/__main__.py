"""Command-line runner: ``python -m careledger <job> <raw_dir> [--out PATH] [--show N]``.

Runs one named job from ``careledger.jobs`` on a folder of raw tables and
either writes the result as Parquet or prints its first rows. Works the same
under ``spark-submit``, which supplies the cluster settings.

The full refresh from CSV exports: ``python -m careledger refresh <csv_dir>``.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from careledger import jobs
from careledger.session import build_session


def _job_names() -> list[str]:
    return sorted(
        name for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if fn.__module__ == jobs.__name__ and not name.startswith("_") and name != "analytics"
    )


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="careledger", description=__doc__.splitlines()[0])
    parser.add_argument("job", help="a job name, 'refresh', or 'list'")
    parser.add_argument("path", nargs="?", help="raw table folder (CSV export folder for 'refresh')")
    parser.add_argument("--out", help="write the result here as Parquet instead of printing it")
    parser.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    parser.add_argument("--as-of", help="run date (YYYY-MM-DD) for 'refresh'")
    args = parser.parse_args(argv)

    if args.job == "list":
        print("\n".join(_job_names() + ["refresh"]))
        return 0
    if not args.path:
        parser.error("a folder is required")
    spark = build_session(f"careledger-{args.job}")
    if args.job == "refresh":
        from careledger.plans.layers import refresh_warehouse
        from careledger.plans.warehouse import REPORTING_DATE

        df = refresh_warehouse(spark, args.path, args.as_of or REPORTING_DATE)
    elif args.job in _job_names():
        df = getattr(jobs, args.job)(spark, args.path)
    else:
        parser.error(f"unknown job {args.job!r}; 'list' shows the jobs")
    if args.out:
        df.write.mode("overwrite").parquet(args.out)
    else:
        df.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
