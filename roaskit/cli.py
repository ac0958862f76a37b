"""Run one job from the command line.

    spark-submit --py-files roaskit.zip roaskit/cli.py roas_cpa_daily /data/shop --output /data/out/gold
    python -m roaskit.cli --list

The session comes from ``spark-submit`` (or a local one when run with plain
Python). Without ``--output`` the first rows are printed.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from roaskit.plans import audits, core, incremental, loads, modeling, publishing, reports, steps, synthetic

MODULES = (core, reports, audits, loads, incremental, publishing, modeling, synthetic, steps)


def jobs() -> dict:
    """Every job taking (spark, tables_dir), by name."""
    out = {}
    for mod in MODULES:
        for name, fn in inspect.getmembers(mod, inspect.isfunction):
            if fn.__module__ == mod.__name__ and not name.startswith("_"):
                if list(inspect.signature(fn).parameters)[:2] == ["spark", "tables_dir"]:
                    out.setdefault(name, fn)
    return out


def main(argv: list[str] | None = None) -> int:
    """Parse the arguments, run the job and print or write its result."""
    parser = argparse.ArgumentParser(description="Run a roaskit job over a folder of raw tables.")
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("tables_dir", nargs="?", help="folder with transactions, campaign_results and landing_lines")
    parser.add_argument("--output", help="write the result as Parquet to this new folder")
    parser.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    registry = jobs()
    if args.list or not args.job:
        for name, fn in sorted(registry.items()):
            print(f"{name:32s} {(fn.__doc__ or '').strip().splitlines()[0]}")
        return 0
    if args.job not in registry or not args.tables_dir:
        parser.error("give a job from --list and the tables folder")
    spark = SparkSession.builder.appName(f"roaskit-{args.job}").getOrCreate()
    result = registry[args.job](spark, args.tables_dir)
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
