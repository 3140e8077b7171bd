"""Run one job from the command line.

    python -m tarmac JOB DATA_DIR [--out PATH] [--show N]
    python -m tarmac import DATA_DIR [--flights PATH] [--airports PATH] [--planes PATH]

Without ``--out`` the first N rows are printed; with it the result is written
as Parquet to PATH, which must not exist yet. ``python -m tarmac --list``
lists the jobs. ``import`` writes the tables of DATA_DIR from raw CSV and text
files, so that every job can run on them.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from tarmac.plans import aircraft, data_quality, delay_reports, forecast, line_ops, loads, network, operations, raw_files, side_tables

PLAN_MODULES = (delay_reports, aircraft, data_quality, line_ops, loads, operations, side_tables, network, forecast)


def jobs() -> dict:
    """Every public ``job(spark, data_dir)`` defined in the plan modules."""
    found = {}
    for module in PLAN_MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if fn.__module__ == module.__name__ and not name.startswith("_") and params == ["spark", "data_dir"]:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m tarmac", description="Run a tarmac job.")
    parser.add_argument("job", nargs="?")
    parser.add_argument("data_dir", nargs="?")
    parser.add_argument("--out", help="write the result as Parquet to this new path")
    parser.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    for name in ("flights", "airports", "planes"):
        parser.add_argument(f"--{name}", help=f"{name} files to import")
    args = parser.parse_args(argv)
    available = jobs()
    if args.list or not args.job:
        for name, fn in sorted(available.items()):
            print(f"{name:36s} {(fn.__doc__ or '').strip().splitlines()[0]}")
        return
    if args.job == "import" and args.data_dir:
        spark = SparkSession.builder.appName("tarmac import").getOrCreate()
        raw_files.import_files(spark, args.data_dir, args.flights, args.airports, args.planes)
        return
    if args.job not in available or not args.data_dir:
        parser.error(f"unknown job {args.job!r} or missing DATA_DIR; see --list")
    spark = SparkSession.builder.appName(f"tarmac {args.job}").getOrCreate()
    result = available[args.job](spark, args.data_dir)
    if args.out:
        result.write.parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
