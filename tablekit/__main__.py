"""Run one job from the command line.

    python -m tablekit tickets.ticket_daily_sla /data/raw
    python -m tablekit billing.billing_by_category /data/raw --out /data/reports/by_category --format csv
    python -m tablekit --list

The job is ``<module>.<function>`` from ``tablekit.plans``; it reads its raw
tables from ``root``. Without ``--out`` the first rows are printed.
"""

from __future__ import annotations

import argparse
import importlib
import inspect
import sys

from tablekit.session import build_session

MODULES = ("billing", "chat", "machines", "messages", "profiling", "shop", "tickets", "transactions")


def _jobs() -> dict[str, object]:
    jobs = {}
    for name in MODULES:
        module = importlib.import_module(f"tablekit.plans.{name}")
        for fn_name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if (fn.__module__ == module.__name__ and not fn_name.startswith("_")
                    and params[:2] == ["spark", "root"]):
                jobs[f"{name}.{fn_name}"] = fn
    return jobs


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m tablekit", description="Run one tablekit job.")
    parser.add_argument("job", nargs="?", help="<module>.<function>, e.g. tickets.ticket_daily_sla")
    parser.add_argument("root", nargs="?", help="folder holding the raw <table>.parquet inputs")
    parser.add_argument("--out", help="write the result here instead of printing it")
    parser.add_argument("--format", default="parquet", choices=("parquet", "csv"))
    parser.add_argument("--master", default=None, help="Spark master, e.g. local[*]")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    jobs = _jobs()
    if args.list or not args.job:
        print("\n".join(sorted(jobs)))
        return 0
    if args.job not in jobs or not args.root:
        parser.error(f"unknown job {args.job!r} or missing root; see --list")
    from pyspark.sql import SparkSession

    existing = SparkSession.getActiveSession()
    spark = existing or build_session(master=args.master)
    result = jobs[args.job](spark, args.root)
    if args.out:
        if args.format == "csv":
            from tablekit.sources.sinks import write_csv
            write_csv(result, args.out)
        else:
            result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(20, truncate=False)
    if existing is None:
        spark.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main())
