"""Run one job from the command line and write its result as Parquet.

    python -m riskloom <job> <tables folder> <output folder> [--master URL]

``<job>`` is any job name, for instance ``feature_table_full``,
``missing_value_report`` or ``kfold_gbt_preset_a``. Jobs that keep their own
outputs (parts, submissions, stream state) write them under
``spark.riskloom.output.dir`` or the checkpoint folder as well.
"""

from __future__ import annotations

import argparse
import sys

from riskloom.plans import (
    drift, feature_jobs, feature_table, model_jobs, model_reports, reports, tuning_jobs, validation_jobs,
)
from riskloom.session import build_session
from riskloom.sources import ingest
from riskloom.streaming import jobs as streaming_jobs

JOB_MODULES = (feature_jobs, feature_table, reports, validation_jobs, model_jobs, tuning_jobs,
               model_reports, drift, ingest, streaming_jobs)


def find_job(name: str):
    for module in JOB_MODULES:
        job = getattr(module, name, None)
        if callable(job) and not name.startswith("_"):
            return job
    raise SystemExit(f"unknown job {name!r}")


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m riskloom", description=__doc__.split("\n")[0])
    parser.add_argument("job")
    parser.add_argument("tables", help="folder holding one <table>.parquet per raw table")
    parser.add_argument("output", help="folder to write the job's result to")
    parser.add_argument("--master", default="local[*]")
    parser.add_argument("--shuffle-partitions", type=int,
                        help="partitions of each shuffle; the cluster's own setting if left out")
    args = parser.parse_args(argv)
    job = find_job(args.job)
    spark = build_session(master=args.master, shuffle_partitions=args.shuffle_partitions)
    job(spark, args.tables).write.mode("overwrite").parquet(args.output)
    spark.stop()


if __name__ == "__main__":
    main(sys.argv[1:])
