"""Command line: run the pipeline's jobs.

    python -m deedflow refresh-all --landing DIR --warehouse DIR
    python -m deedflow ingest --landing DIR --warehouse DIR [--limit 10000] [--single-line]
    python -m deedflow refresh-silver --warehouse DIR [--blank-town-ok] [--partition-by-year]
    python -m deedflow refresh-gold --warehouse DIR [--tables town_yearly_stats,...] [--procedure]
    python -m deedflow apply-changes --warehouse DIR --prior PATH --current PATH
    python -m deedflow stream-bronze --landing DIR --warehouse DIR --checkpoint DIR
    python -m deedflow stream-silver --raw DIR --sink DIR --checkpoint DIR

Under spark-submit the session comes from the submit settings; ``--local``
starts a local session instead.  Each command prints its counts as JSON.
"""

from __future__ import annotations

import argparse
import json
import sys

from pyspark.sql import SparkSession


def _session(local: bool) -> SparkSession:
    if local:
        from deedflow.session import local_session
        return local_session()
    return (SparkSession.builder.appName("deedflow")
            .config("spark.sql.session.timeZone", "UTC")
            .config("spark.sql.adaptive.enabled", "true")
            .getOrCreate())


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="deedflow", description="Property-sale pipeline jobs")
    parser.add_argument("--local", action="store_true", help="run on a local session")
    sub = parser.add_subparsers(dest="command", required=True)

    p = sub.add_parser("ingest", help="landed CSV files to the raw table")
    p.add_argument("--landing", required=True)
    p.add_argument("--warehouse", required=True)
    p.add_argument("--limit", type=int, default=None)

    p = sub.add_parser("refresh-silver", help="raw table to the validated table")
    p.add_argument("--warehouse", required=True)
    p.add_argument("--blank-town-ok", action="store_true")
    p.add_argument("--partition-by-year", action="store_true", help="one folder per sale year")

    p = sub.add_parser("refresh-gold", help="validated table to the market tables")
    p.add_argument("--warehouse", required=True)
    p.add_argument("--tables", default=None, help="comma-separated subset")
    p.add_argument("--procedure", action="store_true", help="town statistics, then trends without growth")

    p = sub.add_parser("refresh-all", help="landed files to all tables, in order")
    p.add_argument("--landing", required=True)
    p.add_argument("--warehouse", required=True)

    p = sub.add_parser("apply-changes", help="bring the validated table up to date from two raw snapshots")
    p.add_argument("--warehouse", required=True)
    p.add_argument("--prior", required=True)
    p.add_argument("--current", required=True)

    p = sub.add_parser("stream-bronze", help="load newly landed files into the raw table")
    p.add_argument("--landing", required=True)
    p.add_argument("--warehouse", required=True)
    p.add_argument("--checkpoint", required=True)
    p.add_argument("--max-files", type=int, default=1000, help="files a batch")

    p = sub.add_parser("stream-silver", help="validate newly appended raw rows into a sink")
    p.add_argument("--raw", required=True)
    p.add_argument("--sink", required=True)
    p.add_argument("--checkpoint", required=True)
    p.add_argument("--max-files", type=int, default=None)

    for name in ("ingest", "refresh-all", "stream-bronze"):
        sub.choices[name].add_argument("--single-line", action="store_true",
                                       help="no field holds a line break: split large files over tasks")

    args = parser.parse_args(argv)
    spark = _session(args.local)

    from deedflow.operators import changes
    from deedflow.plans import jobs
    from deedflow.schemas import BRONZE_SCHEMA, TABLE_SCHEMAS
    from deedflow.sources.tables import TableStore
    from deedflow.streaming import incremental

    store = TableStore(spark, args.warehouse, TABLE_SCHEMAS) if getattr(args, "warehouse", None) else None
    if args.command == "ingest":
        report = jobs.ingest_bronze(spark, args.landing, store, limit=args.limit, multi_line=not args.single_line)
        result = {"rows": report.rows, "top_towns": report.top_towns}
    elif args.command == "refresh-silver":
        report = jobs.refresh_silver(spark, store.read(jobs.RAW, BRONZE_SCHEMA), store,
                                     blank_town_ok=args.blank_town_ok,
                                     partition_by_year=args.partition_by_year)
        result = {"total_records": report.total_records, "valid_records": report.valid_records}
    elif args.command == "refresh-gold":
        if args.procedure:
            result = jobs.refresh_gold_procedure(spark, store)
        else:
            tables = args.tables.split(",") if args.tables else None
            result = jobs.refresh_gold(spark, store, tables=tables)
    elif args.command == "refresh-all":
        result = jobs.refresh_all(spark, args.landing, store, multi_line=not args.single_line)
    elif args.command == "apply-changes":
        prior = spark.read.schema(BRONZE_SCHEMA).parquet(args.prior)
        current = spark.read.schema(BRONZE_SCHEMA).parquet(args.current)
        change_set = jobs.write_change_set(store, changes.change_feed(prior, current), jobs.snapshot_id(prior))
        applied = jobs.apply_changes(spark, store, store.read("raw_changes"), change_set)
        result = {"change_set": [change_set.start, change_set.end], "applied": applied, "rows": store.count(jobs.VALIDATED)}
    elif args.command == "stream-bronze":
        incremental.stream_landed_to_bronze(spark, args.landing, store, args.checkpoint, max_files_per_trigger=args.max_files,
                                            multi_line=not args.single_line).awaitTermination()
        result = {"rows": store.count(jobs.RAW)}
    else:
        incremental.stream_to_silver(spark, args.raw, args.sink, args.checkpoint,
                                     max_files_per_trigger=args.max_files).awaitTermination()
        result = {"rows": incremental.read_silver_sink(spark, args.sink).count()}
    print(json.dumps(result, default=str))
    return 0


if __name__ == "__main__":
    sys.exit(main())
