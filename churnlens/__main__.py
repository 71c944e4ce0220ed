"""Run one job from the command line, e.g. under spark-submit.

    python -m churnlens businesses.business_churn_profile s3://exports/2022-01-19 --show 20

The job is ``<module>.<function>`` inside ``churnlens.plans``. The Spark session
comes from the environment (spark-submit settings or ``spark-defaults.conf``);
set ``spark.checkpoint.dir`` or ``spark.churnlens.workspace`` to the shared
folder the outputs should go to.
"""

from __future__ import annotations

import argparse
import importlib

from pyspark.sql import SparkSession


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m churnlens", description=__doc__.split("\n\n")[0])
    parser.add_argument("job", help="<module>.<function> in churnlens.plans, e.g. users.user_churn_features")
    parser.add_argument("tables_dir", help="folder holding review.parquet, reviewer.parquet, business.parquet, ...")
    parser.add_argument("--show", type=int, default=20, help="rows of the result to print (0 prints none)")
    args = parser.parse_args(argv)
    module_name, _, function_name = args.job.rpartition(".")
    job = getattr(importlib.import_module(f"churnlens.plans.{module_name}"), function_name)
    spark = SparkSession.builder.appName(f"churnlens {args.job}").getOrCreate()
    result = job(spark, args.tables_dir)
    if args.show:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
