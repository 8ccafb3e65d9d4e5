"""Run a job by name from the command line.

    python -m quarry list
    python -m quarry run <job> <data_dir> [--show N] [--out FOLDER]

A job is any public function of quarry.plans or quarry.streaming whose first
two parameters are ``spark`` and ``data_dir`` and which returns a DataFrame.
``--out`` writes the result as a Parquet folder (overwritten); otherwise the
first rows are shown.
"""

from __future__ import annotations

import argparse
import inspect
import sys
from collections.abc import Callable

from quarry.plans import artists, listings, regression, reviews
from quarry.streaming import artists as artists_stream
from quarry.streaming import listings as listings_stream
from quarry.streaming import reviews as reviews_stream

MODULES = [artists, listings, reviews, regression, artists_stream, listings_stream, reviews_stream]


def jobs() -> dict[str, Callable]:
    """Every job, by function name."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            sig = inspect.signature(fn)
            if list(sig.parameters)[:2] == ["spark", "data_dir"] and sig.return_annotation == "DataFrame":
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m quarry")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job")
    run.add_argument("data_dir")
    run.add_argument("--show", type=int, default=20)
    run.add_argument("--out")
    args = parser.parse_args(argv)

    table = jobs()
    if args.command == "list":
        for name, fn in sorted(table.items()):
            summary = (fn.__doc__ or "").strip().split("\n")[0]
            print(f"{name:40s} {summary}")
        return 0
    if args.job not in table:
        print(f"unknown job {args.job!r}; see 'python -m quarry list'", file=sys.stderr)
        return 2

    from pyspark.sql import SparkSession

    from quarry.session import DEFAULT_CONF, ensure_checkpoint_dir

    builder = SparkSession.builder.appName(f"quarry {args.job}")
    for key, value in DEFAULT_CONF.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    ensure_checkpoint_dir(spark)
    result = table[args.job](spark, args.data_dir)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
