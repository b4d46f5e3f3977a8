"""Run one job from the command line.

    python -m streetlens <job> <tables_dir> [--output PATH] [--rows N]

``job`` is the name of a job function in ``streetlens.plans`` (for example
``congestion_windows`` or ``traffic_batch_archive``). Its result is written
as Parquet to ``--output`` (a folder that must not exist yet) or printed.
Spark settings come from ``spark-submit`` or the environment as usual.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from streetlens.plans import archives, energy, loads, lookups, producer, sequence, streams, topics, traffic, weather

PLAN_MODULES = [traffic, topics, weather, energy, loads, lookups, producer, sequence, archives, streams]


def find_job(name: str):
    """The job function called ``name`` in the plan modules."""
    for module in PLAN_MODULES:
        fn = getattr(module, name, None)
        if callable(fn) and not name.startswith("_") and getattr(fn, "__module__", "") == module.__name__:
            return fn
    raise SystemExit(f"unknown job: {name}")


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m streetlens", description=__doc__.splitlines()[0])
    parser.add_argument("job")
    parser.add_argument("tables_dir")
    parser.add_argument("--output", help="write the result here as Parquet (a new folder)")
    parser.add_argument("--rows", type=int, default=20, help="rows to print when there is no --output")
    args = parser.parse_args(argv)
    job = find_job(args.job)
    spark = SparkSession.builder.appName(f"streetlens-{args.job}").getOrCreate()
    result = job(spark, args.tables_dir)
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    else:
        result.show(args.rows, truncate=False)


if __name__ == "__main__":
    main()
