"""Command-line runner: ``python -m carelake <job> <tables_dir> <output> [--format parquet|json|csv]``.

Runs one named job from ``carelake.plans`` over a folder of landed tables and writes its result
table to ``output`` (replacing it). ``python -m carelake --list`` prints the job names.
"""

from __future__ import annotations

import argparse
import inspect
import sys
from collections.abc import Callable

PLAN_MODULES = ["layers", "quality", "reports", "governance", "admissions", "models", "streams", "medallion"]


def jobs() -> dict[str, Callable]:
    """Every public ``job(spark, tables_dir)`` function of the plan modules, by name."""
    import importlib

    found = {}
    for mod_name in PLAN_MODULES:
        mod = importlib.import_module(f"carelake.plans.{mod_name}")
        for name, fn in inspect.getmembers(mod, inspect.isfunction):
            if fn.__module__ != mod.__name__ or name.startswith("_"):
                continue
            params = list(inspect.signature(fn).parameters)
            if params == ["spark", "tables_dir"]:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="carelake", description=__doc__.split("\n")[0])
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("tables_dir", nargs="?", help="folder holding the landed tables")
    parser.add_argument("output", nargs="?", help="where to write the result table")
    parser.add_argument("--format", default="parquet", choices=["parquet", "json", "csv"])
    parser.add_argument("--master", default=None, help="Spark master when no session is configured")
    parser.add_argument("--list", action="store_true", help="print the job names and exit")
    args = parser.parse_args(argv)
    registry = jobs()
    if args.list:
        for name in sorted(registry):
            print(name)
        return 0
    if not (args.job and args.tables_dir and args.output):
        parser.error("job, tables_dir and output are required")
    if args.job not in registry:
        parser.error(f"unknown job {args.job!r}; see --list")

    from carelake.session import build_session

    spark = build_session(args.master or "local[*]", app_name=f"carelake-{args.job}")
    result = registry[args.job](spark, args.tables_dir)
    writer = result.write.mode("overwrite")
    if args.format == "csv":
        writer = writer.option("header", True)
    getattr(writer, args.format)(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
