"""Run one job over a table folder and write its result as Parquet.

    spark-submit --py-files stockbook.zip stockbook/__main__.py profit_by_item_type hdfs:///ledger out/
    python -m stockbook --list

The session comes from the environment (spark-submit settings or a local
session); ``spark.checkpoint.dir`` should name a folder shared by the cluster.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from stockbook import jobs


def available_jobs() -> dict:
    return {
        name: fn
        for name, fn in vars(jobs).items()
        if inspect.isfunction(fn) and fn.__module__ == jobs.__name__ and not name.startswith("_")
    }


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="stockbook", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?", help="job name, for example profit_by_item_type")
    parser.add_argument("tables", nargs="?", help="folder holding <table>.parquet")
    parser.add_argument("output", nargs="?", help="folder to write the result to")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    registry = available_jobs()
    if args.list or not args.job:
        print("\n".join(sorted(registry)))
        return
    if args.job not in registry or not args.tables or not args.output:
        parser.error("give a known job, a table folder and an output folder")
    spark = SparkSession.builder.appName(f"stockbook {args.job}").getOrCreate()
    registry[args.job](spark, args.tables).write.mode("errorifexists").parquet(args.output)


if __name__ == "__main__":
    main()
