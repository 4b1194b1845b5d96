"""Command line: ``python -m ludex <job> <catalogue folder> [--out FOLDER] [--show N]``.

Runs one job from :mod:`ludex.jobs` or :mod:`ludex.plans.loads` and either
writes its result as Parquet to ``--out`` or prints the first rows.
"""

from __future__ import annotations

import argparse
import inspect

from ludex import jobs
from ludex.plans import loads
from ludex.session import configure


def available() -> dict:
    found = {}
    for module in (jobs, loads):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if fn.__module__ == module.__name__ and not name.startswith("_") and params[:2] == ["spark", "root"]:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> None:
    from pyspark.sql import SparkSession

    jobs_by_name = available()
    parser = argparse.ArgumentParser(prog="ludex", description=__doc__)
    parser.add_argument("job", choices=sorted(jobs_by_name))
    parser.add_argument("root", help="catalogue folder holding <table>.parquet")
    parser.add_argument("--out", help="write the result here as Parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    args = parser.parse_args(argv)
    spark = configure(SparkSession.builder.appName(f"ludex-{args.job}").getOrCreate())
    result = jobs_by_name[args.job](spark, args.root)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
