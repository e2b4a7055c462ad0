"""Command-line entry for the standalone jobs.

    python -m arribo.plans.cli report --input <landed table or CSV folder>
    spark-submit --py-files arribo.zip arribo/plans/cli.py clean-export --input ... --output <folder>

Every job takes its input, output and thresholds as parameters.  Batch jobs
print the schema, a preview and their report tables; streaming jobs run
until stopped (or, with ``--available-now``, until the topic is drained).
Inputs ending in ``.csv`` or given with ``--csv`` are read as report CSV
files by header name; anything else is read as a landed parquet table.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arribo.operators import curation
from arribo.plans import jobs
from arribo.session import build_session, fresh_dir
from arribo.sources.csv_files import read_csv, read_csv_by_header
from arribo.sources.topics import read_topic, read_topic_files, write_topic, write_topic_files
from arribo.schema import DELIMITED_TOPIC, JSON_TOPIC, PERIOD_HEADER_TO_COLUMN
from arribo.streaming.sinks import watch


def _read(spark: SparkSession, args) -> DataFrame:
    if args.csv or args.input.endswith(".csv"):
        return read_csv_by_header(spark, args.input, lineage=True)
    return spark.read.parquet(args.input)


def _read_periods(spark: SparkSession, args) -> DataFrame:
    if not (args.csv or args.input.endswith(".csv")):
        return spark.read.parquet(args.input)
    df = read_csv(spark, args.input, infer=False).withColumnsRenamed(dict(PERIOD_HEADER_TO_COLUMN))
    if "period_id" not in df.columns:
        df = df.withColumn("period_id", F.monotonically_increasing_id())
    if "unit" not in df.columns:
        df = df.withColumn("unit", F.lit(None).cast("string"))
    return df


def _show(tables: dict[str, DataFrame], rows: int) -> None:
    for name, df in tables.items():
        print(f"== {name}")
        df.show(rows, truncate=False)


def _messages(spark: SparkSession, args, topic: str) -> DataFrame:
    if args.servers:
        return read_topic(
            spark, args.servers, args.topic or topic, args.starting_offsets,
            max_offsets_per_trigger=args.max_offsets_per_trigger,
        )
    return read_topic_files(spark, args.input, args.max_files_per_trigger)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="arribo")
    parser.add_argument("job", choices=[
        "explore", "clean-export", "report", "publish", "stream-counts", "stream-leaderboard",
        "quarantine", "validate-periods", "dedup", "upsert",
    ])
    parser.add_argument("--input", required=True, help="landed table, CSV folder or message folder")
    parser.add_argument("--output", help="output folder (exports, tables, checkpoints)")
    parser.add_argument("--csv", action="store_true", help="read the input as report CSV files")
    parser.add_argument("--threshold", type=float, help="row filter threshold")
    parser.add_argument("--top", type=int, default=None, help="size of rankings")
    parser.add_argument("--rows", type=int, default=20, help="rows to print per table")
    parser.add_argument("--servers", help="Kafka bootstrap servers; without it topics are message folders")
    parser.add_argument("--topic", help="Kafka topic name")
    parser.add_argument("--starting-offsets", default="latest")
    parser.add_argument("--max-files-per-trigger", type=int, default=None)
    parser.add_argument("--max-offsets-per-trigger", type=int, default=None)
    parser.add_argument("--available-now", action="store_true", help="drain what is there, then stop")
    parser.add_argument("--refresh-seconds", type=float, default=5.0)
    parser.add_argument("--keep-snapshots", type=int, default=3, help="running-table snapshots kept per run")
    parser.add_argument("--state-partitions", type=int, default=64, help="state partitions of a new stream")
    args = parser.parse_args(argv)

    spark = build_session(f"arribo-{args.job}")
    if args.job.startswith("stream-"):
        # Fixed for the life of the checkpoint: one state partition per
        # slice of the (few thousand) nationality keys.
        spark.conf.set("spark.sql.shuffle.partitions", str(args.state_partitions))
    trigger = {"availableNow": True} if args.available_now else None

    if args.job == "explore":
        threshold = jobs.REPORT_THRESHOLD if args.threshold is None else args.threshold
        _show(jobs.explore_valued_periods(spark, _read_periods(spark, args), threshold), args.rows)
    elif args.job == "clean-export":
        threshold = jobs.OUTLIER_THRESHOLD if args.threshold is None else args.threshold
        tables = jobs.clean_export(spark, _read(spark, args), args.output, threshold)
        _show({k: v for k, v in tables.items() if k not in ("cleaned", "sorted")}, args.rows)
    elif args.job == "report":
        threshold = jobs.REPORT_THRESHOLD if args.threshold is None else args.threshold
        tables = jobs.arrivals_report(spark, _read(spark, args), threshold, args.top or 10)
        _show({k: v for k, v in tables.items() if k != "cleaned"}, args.rows)
    elif args.job == "publish":

        def sink(messages: DataFrame) -> None:
            if args.servers:
                write_topic(messages, args.servers, args.topic or JSON_TOPIC)
            else:
                write_topic_files(messages, args.output, args.topic or JSON_TOPIC)

        jobs.publish(_read(spark, args), sink)
    elif args.job == "stream-counts":
        out = args.output or fresh_dir(spark, "stream-counts")
        query = jobs.stream_delimited_counts(
            _messages(spark, args, DELIMITED_TOPIC), f"{out}/checkpoint", f"{out}/table", trigger, args.rows,
            keep_last=args.keep_snapshots,
        )
        query.awaitTermination()
    elif args.job == "stream-leaderboard":
        out = args.output or fresh_dir(spark, "stream-leaderboard")
        table = f"{out}/table"
        query = jobs.stream_leaderboard(
            _messages(spark, args, JSON_TOPIC),
            f"{out}/checkpoint",
            table,
            trigger=trigger,
            keep_last=args.keep_snapshots,
        )
        k = args.top or 20
        watch(query, lambda: jobs.show_live_leaderboard(spark, table, k), args.refresh_seconds)
    elif args.job == "quarantine":
        jobs.quarantine(_read(spark, args), args.output)
    elif args.job == "validate-periods":
        jobs.validate_periods(_read_periods(spark, args), args.output)
    elif args.job == "dedup":
        jobs.deduplicate(_read(spark, args), args.output)
    elif args.job == "upsert":
        version = curation.merge_latest(spark, args.output, _read(spark, args))
        print(f"curated table {args.output} at snapshot {version}")


if __name__ == "__main__":
    main()
