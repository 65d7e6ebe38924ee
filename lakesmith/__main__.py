"""Run one job from the command line and write its result.

    python -m lakesmith <module>.<job> <tables_dir> <output_dir> [--format parquet]
    python -m lakesmith --list

``<module>`` is one of the plans modules (readings, registry, payloads, catalog_xml, oplogs, tables,
streams); the job is called as ``job(spark, tables_dir)`` and its result is written to ``output_dir``.
"""

from __future__ import annotations

import argparse
import importlib
import inspect

PLAN_MODULES = ["readings", "registry", "payloads", "catalog_xml", "oplogs", "tables", "streams"]


def jobs() -> dict[str, object]:
    found = {}
    for name in PLAN_MODULES:
        mod = importlib.import_module(f"lakesmith.plans.{name}")
        for attr, fn in vars(mod).items():
            if attr.startswith("_") or not inspect.isfunction(fn) or fn.__module__ != mod.__name__:
                continue
            if list(inspect.signature(fn).parameters)[:2] == ["spark", "tables_dir"]:
                found[f"{name}.{attr}"] = fn
    return found


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="lakesmith", description=__doc__.split("\n")[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("tables_dir", nargs="?")
    parser.add_argument("output_dir", nargs="?")
    parser.add_argument("--format", default="parquet")
    parser.add_argument("--list", action="store_true")
    args = parser.parse_args(argv)
    registry = jobs()
    if args.list or not args.job:
        for name, fn in sorted(registry.items()):
            print(f"{name}: {(fn.__doc__ or '').strip().splitlines()[0] if fn.__doc__ else ''}")
        return
    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"lakesmith {args.job}").getOrCreate()
    result = registry[args.job](spark, args.tables_dir)
    result.write.mode("errorifexists").format(args.format).save(args.output_dir)


if __name__ == "__main__":
    main()
