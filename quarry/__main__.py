"""Run one job from the command line and write its result.

    python -m quarry list
    python -m quarry <job> <tables_dir> <output_path> [--format parquet|csv|json] [--mode overwrite]

Jobs are the functions of ``quarry.plans`` that take ``(spark, tables_dir)``.
"""

from __future__ import annotations

import argparse
import importlib
import inspect
import pkgutil
import sys

import quarry.plans


def jobs() -> dict[str, object]:
    """Every public function of ``quarry.plans`` taking exactly (spark, tables_dir)."""
    found = {}
    for info in pkgutil.iter_modules(quarry.plans.__path__):
        module = importlib.import_module(f"quarry.plans.{info.name}")
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters.values())
            required = [p for p in params if p.default is inspect.Parameter.empty]
            if [p.name for p in required] == ["spark", "tables_dir"]:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m quarry")
    parser.add_argument("job")
    parser.add_argument("tables_dir", nargs="?")
    parser.add_argument("output", nargs="?")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv", "json"])
    parser.add_argument("--mode", default="errorifexists")
    args = parser.parse_args(argv)
    available = jobs()
    if args.job == "list":
        print("\n".join(sorted(available)))
        return 0
    if args.job not in available or not args.tables_dir or not args.output:
        parser.error("give a job name from 'list', a tables folder and an output path")
    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"quarry-{args.job}").getOrCreate()
    result = available[args.job](spark, args.tables_dir)
    writer = result.write.mode(args.mode)
    if args.format == "csv":
        writer = writer.option("header", "true")
    writer.format(args.format).save(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
