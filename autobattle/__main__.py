"""Run one job from the command line and store its result as Parquet.

    python -m autobattle plans.predictions.predict_from_histories /data/landed /data/out/predictions

The first argument names a job function ``module.function`` under
``autobattle`` that takes ``(spark, tables_dir)``.  The session comes from
``SparkSession.builder.getOrCreate()``, so ``spark-submit`` settings apply;
outside a cluster a local session is used.
"""

from __future__ import annotations

import argparse
import importlib

from pyspark.sql import SparkSession

from autobattle.session import local_session


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m autobattle", description=__doc__.splitlines()[0])
    parser.add_argument("job", help="job function, e.g. plans.predictions.predict_from_histories")
    parser.add_argument("tables_dir", help="folder holding the landed <table>.parquet tables")
    parser.add_argument("output", help="folder to write the result to (must not exist)")
    parser.add_argument("--local", action="store_true", help="run in a local session")
    args = parser.parse_args(argv)

    module_name, _, func_name = args.job.rpartition(".")
    job = getattr(importlib.import_module(f"autobattle.{module_name}"), func_name)
    spark = local_session() if args.local else SparkSession.builder.getOrCreate()
    job(spark, args.tables_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
