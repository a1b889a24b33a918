"""Run one job from the command line.

    python -m starforge <job> <data_dir> [--show N] [--out PATH]

``<job>`` is any function of ``starforge.jobs``; ``--out`` writes the result
as Parquet, otherwise the first ``--show`` rows are printed.  The session
comes from the environment (``spark-submit`` settings or a local default),
and jobs that store tables need ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from starforge import jobs


def job_names() -> list[str]:
    return sorted(
        name
        for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if fn.__module__ == jobs.__name__ and not name.startswith("_")
    )


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="starforge", description="Run one warehouse job.")
    parser.add_argument("job", choices=job_names())
    parser.add_argument("data_dir", help="folder holding <table>.parquet for each raw input")
    parser.add_argument("--show", type=int, default=20, help="rows to print")
    parser.add_argument("--out", help="write the result here as Parquet instead of printing")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"starforge-{args.job}").getOrCreate()
    result = getattr(jobs, args.job)(spark, args.data_dir)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
