"""Command line: run one stage, or all three, for a declared dataset, or verify what a run left.

    spark-submit --py-files zoneflow.zip -m zoneflow --dataset games --lake s3a://lake \\
        --stage all --load-type FL

Arguments are checked (dataset declared, name safe, load type FL or IL, date
format) before a Spark session is even created.  The summary of rows written
per table is printed.
"""

from __future__ import annotations

import argparse
import datetime as _dt
import sys

STAGES = ("bronze", "silver", "gold", "all", "verify")


def parse(argv: list[str] | None = None) -> argparse.Namespace:
    p = argparse.ArgumentParser(prog="zoneflow", description="Layered data-lake pipeline jobs.")
    p.add_argument("--dataset", required=True, help="declared dataset name")
    p.add_argument("--lake", required=True, help="lake root URI")
    p.add_argument("--stage", choices=STAGES, default="all")
    p.add_argument("--load-type", default="FL", help="FL replaces silver tables, IL appends")
    p.add_argument("--run-date", help="yyyy-MM-dd (default: the run timestamp's UTC date, or the latest batch for silver)")
    p.add_argument("--batch-id", type=int, help="bronze batch id (default: run timestamp in epoch ms)")
    p.add_argument("--run-ts", help="ISO run timestamp (default: now)")
    p.add_argument("--mode", choices=("append", "overwrite"), default="append", help="gold publish mode")
    p.add_argument("--format", default="parquet", help="table format of silver and gold")
    p.add_argument("--run-id", help="resume a stopped run with the same id (all, silver or gold)")
    args = p.parse_args(argv)
    from zoneflow.datasets import dataset
    from zoneflow.spec import validate_load_type

    args.spec = dataset(args.dataset)
    validate_load_type(args.load_type)
    if args.run_date:
        _dt.date.fromisoformat(args.run_date)
    args.run_ts = _dt.datetime.fromisoformat(args.run_ts) if args.run_ts else None
    return args


def main(argv: list[str] | None = None) -> int:
    args = parse(argv)
    from pyspark.sql import SparkSession

    from zoneflow.plans import accounts, jobs
    from zoneflow.spec import LakePaths, run_date_of, run_instant

    spark = SparkSession.builder.appName(f"zoneflow-{args.dataset}-{args.stage}").getOrCreate()
    lake = LakePaths(args.lake, args.spec.name)
    run_ts = run_instant(args.run_ts)
    if args.stage == "all":
        out = jobs.run_pipeline(
            spark, args.spec, lake, args.load_type, run_ts, args.batch_id, args.run_date, mode=args.mode,
            run_id=args.run_id, fmt=args.format,
        )
    elif args.stage == "verify":
        out = accounts.verify_zones(spark, args.spec, lake, args.run_date, args.format)
    elif args.stage == "bronze":
        batch_id = args.batch_id if args.batch_id is not None else int(run_ts.timestamp() * 1000)
        out = jobs.landing_to_bronze(spark, args.spec, lake, args.run_date or run_date_of(run_ts), batch_id)
    elif args.stage == "silver":
        out = jobs.bronze_to_silver(
            spark, args.spec, lake, jobs.lake_bronze(spark, args.spec, lake), args.load_type,
            args.run_date, run_ts, run_id=args.run_id, fmt=args.format,
        )
    else:
        out = jobs.silver_to_gold(spark, args.spec, lake, args.mode, run_id=args.run_id, fmt=args.format)
    out.show(truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
