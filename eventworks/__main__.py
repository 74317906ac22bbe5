"""Command line: run one job on a folder of tables.

    python -m eventworks plans.clickstream.hot_categories /data/tables --show 20
    python -m eventworks streaming.jobs.tracking_stream_ingest /data/tables --out /data/out

The job name is a module under ``eventworks`` followed by a job that has a ``*_query``
runner.  ``--out`` writes the result as Parquet; otherwise ``--show`` rows are printed.
"""

from __future__ import annotations

import argparse
import importlib

from pyspark.sql import DataFrame, SparkSession

from eventworks.session import build_session


def resolve(job: str):
    module_name, _, name = job.rpartition(".")
    module = importlib.import_module(f"eventworks.{module_name}")
    runner = getattr(module, f"{name}_query", None)
    if runner is None:
        raise SystemExit(f"unknown job {job!r}: no {name}_query in eventworks.{module_name}")
    return runner


def run(job: str, data_dir: str, spark: SparkSession) -> DataFrame:
    return resolve(job)(spark, data_dir)


def main(argv: list[str] | None = None, spark: SparkSession | None = None) -> DataFrame:
    parser = argparse.ArgumentParser(prog="python -m eventworks", description=__doc__.splitlines()[0])
    parser.add_argument("job", help="for example plans.clickstream.hot_categories")
    parser.add_argument("data_dir", help="folder holding <table>.parquet datasets")
    parser.add_argument("--out", help="write the result here as Parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    parser.add_argument("--master", default="local[*]")
    args = parser.parse_args(argv)
    spark = spark or build_session(args.master)
    result = run(args.job, args.data_dir, spark)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return result


if __name__ == "__main__":
    main()
