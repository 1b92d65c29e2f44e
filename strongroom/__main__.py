"""Command line: run the pipeline, one stage sequence per call.

    spark-submit --conf spark.checkpoint.dir=hdfs:///shared/ckpt \\
        -m strongroom run --landing s3://landing/2025-12-31 --lake s3://lake/corebank \\
        [--as-of "2025-12-31 00:00:00"] [--quarantine] [--resume RUN_ID]

Prints one line per stage and exits non-zero when a stage failed.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from strongroom.pipeline import FAILED, MedallionRun
from strongroom.schemas import AS_OF_DEFAULT
from strongroom.session import configure
from strongroom.sources.tables import TableStore


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="strongroom")
    sub = parser.add_subparsers(dest="command", required=True)
    run = sub.add_parser("run", help="run (or resume) the pipeline")
    run.add_argument("--landing", required=True, help="folder holding <feed>.parquet")
    run.add_argument("--lake", required=True, help="root folder of the versioned tables")
    run.add_argument("--as-of", default=AS_OF_DEFAULT)
    run.add_argument("--quarantine", action="store_true", help="quarantine bad rows instead of blocking")
    run.add_argument("--resume", default=None, help="run id of a stopped or failed run")
    run.add_argument("--catalog", default="corebank")
    args = parser.parse_args(argv)

    spark = configure(SparkSession.builder.appName("strongroom").getOrCreate())
    pipeline = MedallionRun(spark, args.landing, TableStore(spark, args.lake), args.as_of,
                            quarantine=args.quarantine, catalog=args.catalog)
    statuses = pipeline.run(run_id=args.resume)
    print(f"run {pipeline.last_run_id}")
    for stage, status in statuses:
        print(f"{stage:12s} {status}")
    return 1 if any(s == FAILED for _, s in statuses) else 0


if __name__ == "__main__":
    sys.exit(main())
