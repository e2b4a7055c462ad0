"""End-to-end jobs: explore, clean and export, report, publish, and the two
streaming consumers.

Batch jobs return a dict of named DataFrames (the tables they report) and
write their exports; nothing is collected to the driver except what a
caller chooses to show.  Streaming jobs return the started query.  Paths,
thresholds and sizes are parameters with defaults (5,000 and 50,000 visitors, top 10 and top 20).
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from arribo.functions.messages import arrival_json_value
from arribo.functions.parsing import parse_decimal, parse_iso_date
from arribo.operators.analysis import (
    above,
    count_by,
    extremes,
    outliers,
    preview,
    sort_by,
    top_groups,
    top_rows,
)
from arribo.operators.cleaning import clean_for_export, report_rows, sorted_for_export
from arribo.operators.profiling import describe, schema_report, summarize
from arribo.operators.quality import dedup_rows, split_valid, split_valued_periods
from arribo.operators.trends import count_by_year
from arribo.sources.csv_files import write_csv
from arribo.sources.intermediate import in_shares, stored
from arribo.streaming.running import delimited_counts, json_running_sum
from arribo.streaming.sinks import live_top, read_snapshot, to_console, to_memory_table, to_snapshot_table

REPORT_THRESHOLD = 5000
OUTLIER_THRESHOLD = 50000


def write_tables(tables: dict[str, DataFrame], out_dir: str) -> None:
    """Write each table to a folder of its name under ``out_dir``, failing if
    it exists.  The writes are independent jobs and run side by side."""
    with ThreadPoolExecutor(max_workers=4) as pool:
        writes = [
            pool.submit(table.write.mode("errorifexists").parquet, f"{out_dir.rstrip('/')}/{name}")
            for name, table in tables.items()
        ]
        for done in writes:
            done.result()


# --- valued periods --------------------------------------------------------


def parsed_periods(periods: DataFrame) -> DataFrame:
    """Valued periods with the amount as a double and the validity days as
    dates (NULL when unreadable); the unit is kept as text."""
    return periods.select(
        "period_id",
        parse_decimal("amount").alias("amount"),
        "unit",
        parse_iso_date("valid_from").alias("valid_from"),
        parse_iso_date("valid_to").alias("valid_to"),
    )


def sorted_periods(periods: DataFrame) -> DataFrame:
    """Every period by parsed amount, largest first, NULL last, ties by id;
    the validity columns stay raw text."""
    rows = periods.select(
        "period_id", parse_decimal("amount").alias("amount"), "unit", "valid_from", "valid_to"
    )
    return sort_by(rows, "amount", ties=["period_id"])


def explore_valued_periods(
    spark: SparkSession, periods: DataFrame, threshold: float = REPORT_THRESHOLD
) -> dict[str, DataFrame]:
    """Profile the valued periods, keep those above ``threshold`` with their
    validity days, and sort the whole table by amount."""
    parsed = parsed_periods(periods)
    return {
        "schema": schema_report(spark, periods),
        "preview": preview(periods, 20),
        "summary": summarize(parsed, ["amount"]),
        "above": above(parsed, "amount", threshold, keep=["period_id", "amount", "valid_from", "valid_to"]),
        "sorted": sorted_periods(periods),
    }


def validate_periods(periods: DataFrame, out_dir: str) -> DataFrame:
    """Write the valid and the failing periods as two tables; the failing
    ones, with the reasons."""
    valid, failing = split_valued_periods(periods)
    write_tables({"valid": valid, "failing": failing}, out_dir)
    return periods.sparkSession.read.parquet(f"{out_dir}/failing")


# --- arrival batch jobs ----------------------------------------------------

EXPORT_STATS = ["year", "female", "male", "total", "female_pct"]
REPORT_STATS = ["year", "female", "male", "total"]


def clean_export(
    spark: SparkSession,
    raw: DataFrame,
    out_dir: str | None = None,
    threshold: int = OUTLIER_THRESHOLD,
) -> dict[str, DataFrame]:
    """Fill-then-parse cleaning with the female percentage, and its exports.

    When ``out_dir`` is given, three CSV tables are written under it, each
    failing if it exists: ``cleaned``, ``outliers`` (total above
    ``threshold``) and ``sorted`` (by total descending, globally ordered
    across part files).  The exports run as concurrent jobs that each read
    the landed parquet again rather than caching the cleaned table, which
    at scale costs less than spilling a cache of the whole table.
    """
    cleaned = clean_for_export(raw)
    tables = {
        "schema": schema_report(spark, raw),
        "preview": preview(raw, 5),
        "cleaned": cleaned,
        "outliers": outliers(cleaned, "total", threshold),
        "sorted": sorted_for_export(raw),
        "describe": describe(cleaned, EXPORT_STATS),
        "count_by_nationality": count_by(raw, ["nationality"]),
    }
    if out_dir:
        # The three exports are independent jobs; submitting them together
        # lets one job's tasks fill the slots another leaves idle.
        with ThreadPoolExecutor(max_workers=3) as pool:
            writes = [
                pool.submit(write_csv, tables[name], f"{out_dir.rstrip('/')}/{name}")
                for name in ("cleaned", "outliers", "sorted")
            ]
            for done in writes:
                done.result()
    return tables


def arrivals_report(
    spark: SparkSession,
    raw: DataFrame,
    threshold: int = REPORT_THRESHOLD,
    k: int = 10,
    exact_quartiles: bool = False,
) -> dict[str, DataFrame]:
    """The arrivals report: drop rows without total or country code, parse
    the counts, then statistics, rows per year, extremes, rows above
    ``threshold``, the ``k`` largest rows and the ``k`` largest
    nationalities."""
    cleaned = report_rows(raw)
    return {
        "schema": schema_report(spark, raw),
        "preview": preview(raw, 5),
        "cleaned": cleaned,
        "summary": summarize(cleaned, REPORT_STATS, exact=exact_quartiles),
        "count_by_year": count_by_year(raw),
        "extremes": extremes(cleaned, "total", "max_entradas", "min_entradas"),
        "above": above(cleaned, "total", threshold, keep=["total", "year", "month", "nationality"]),
        "top_rows": top_rows(cleaned, "total", k, ties=["source_file", "line_no"]),
        "top_nationalities": top_groups(cleaned, ["nationality"], "total", "total_entradas", k),
    }


def quarantine(raw: DataFrame, out_dir: str) -> DataFrame:
    """Write the rows that pass validation and those that fail it as two
    tables; the failing ones, with the reasons."""
    clean, failing = split_valid(raw)
    write_tables({"clean": clean, "quarantine": failing}, out_dir)
    return raw.sparkSession.read.parquet(f"{out_dir}/quarantine")


def deduplicate(raw: DataFrame, path: str) -> DataFrame:
    """Write one copy of each distinct row as a new table; that table."""
    dedup_rows(raw).write.mode("errorifexists").parquet(path)
    return raw.sparkSession.read.parquet(path)


def arrival_messages(raw: DataFrame) -> DataFrame:
    """One JSON message per raw row: source_file, line_no and the value."""
    return raw.select(
        "source_file",
        "line_no",
        arrival_json_value(
            "year", "month", "nationality", "iso_code", "female", "male", "total", "lat_lon"
        ).alias("value"),
    )


def publish(raw: DataFrame, sink: Callable[[DataFrame], None]) -> DataFrame:
    """Clean each raw row into a JSON message and hand the messages to
    ``sink`` (for instance :func:`arribo.sources.topics.write_topic`).
    Returns the messages."""
    messages = arrival_messages(raw)
    sink(messages)
    return messages


def missing_messages(messages: DataFrame, topic: DataFrame) -> DataFrame:
    """What ``topic`` lacks of ``messages``: each ``value`` and how many
    ``copies`` of it.

    Messages are equal when their JSON objects are, whatever the order of keys.
    Both sides are counted together, byte for byte first, so only payloads that
    one side has more often are parsed and compared as JSON.
    """
    both = messages.select("value", F.lit(1).alias("n")).unionByName(topic.select("value", F.lit(-1).alias("n")))
    uneven = in_shares(both, messages.count() + topic.count(), "value").groupBy("value").agg(F.sum("n").alias("n")).where("n <> 0")
    content = F.coalesce(F.to_json(F.try_parse_json(F.col("value").cast("string"))), F.hex("value")).alias("content")
    lacking = uneven.select(content, "value", "n").groupBy("content").agg(F.sum("n").alias("copies"), F.min("value").alias("value")).where("copies > 0")
    return lacking.select("value", "copies")


def resume_publishing(raw: DataFrame, topic: DataFrame, sink: Callable[[DataFrame], None]) -> DataFrame:
    """Publish the messages of ``raw`` that an interrupted run did not; those
    messages with their copies.  A further run on the full topic sends none."""
    missing = stored(missing_messages(arrival_messages(raw), topic), "missing-messages")
    sink(missing.select("value", F.explode(F.sequence(F.lit(1).cast("bigint"), "copies"))).select("value"))
    return missing


# --- streaming jobs ----------------------------------------------------------


def stream_delimited_counts(
    messages: DataFrame,
    checkpoint: str,
    table_path: str | None = None,
    trigger: dict | None = None,
    print_rows: int = 20,
    keep_last: int | None = None,
    console: bool = False,
) -> StreamingQuery:
    """Keep all-time message counts per nationality from a delimited topic
    stream and print the table after every micro-batch.

    Every micro-batch's table is stored as a snapshot in ``table_path`` (beside
    the checkpoint by default; the newest ``keep_last`` of this run, when given)
    and printed from there.  With ``console`` nothing is stored and the whole
    table passes through Spark's driver, which suits few groups only.
    """
    counts = delimited_counts(messages)
    if console:
        return to_console(counts, checkpoint, print_rows, trigger)
    table_path = table_path or _beside(checkpoint)

    def echo(batch: DataFrame) -> None:
        batch.show(print_rows, truncate=False)

    return to_snapshot_table(counts, table_path, checkpoint, trigger, echo if print_rows else None, keep_last)


def _beside(checkpoint: str) -> str:
    return f"{checkpoint.rstrip('/')}-table"


LEADERBOARD_TABLE = "top_paises"
RUNNING_SUM_SCHEMA = "nationality string, total_visitantes bigint"


def stream_leaderboard(
    messages: DataFrame,
    checkpoint: str,
    table_path: str | None = None,
    name: str = LEADERBOARD_TABLE,
    trigger: dict | None = None,
    keep_last: int | None = None,
    in_memory: bool = False,
) -> StreamingQuery:
    """Keep the running visitor sum per nationality from a JSON topic stream.

    Every micro-batch's table is stored as a snapshot in ``table_path`` (beside
    the checkpoint by default) and :func:`publish_live_table` names the newest one
    ``name``, so nothing of size is held on the driver.  With ``in_memory`` the
    running table is the in-memory table ``name``, which suits few groups only.
    """
    sums = json_running_sum(messages)
    if in_memory:
        return to_memory_table(sums, name, checkpoint, trigger)
    return to_snapshot_table(sums, table_path or _beside(checkpoint), checkpoint, trigger, keep_last=keep_last)


def publish_live_table(spark: SparkSession, table_path: str, name: str = LEADERBOARD_TABLE) -> DataFrame:
    """Point the temporary view ``name`` at the newest snapshot of a running
    table (empty before the first micro-batch) and return it."""
    table = read_snapshot(spark, table_path, RUNNING_SUM_SCHEMA)
    table.createOrReplaceTempView(name)
    return table


def show_live_leaderboard(spark: SparkSession, table_path: str, k: int = 20) -> None:
    """Print the ranking over the newest snapshot of a running table."""
    publish_live_table(spark, table_path)
    spark.sql(live_leaderboard_sql(k=k)).show(k, truncate=False)


def leaderboard(table: DataFrame, k: int = 20) -> DataFrame:
    """Top ``k`` nationalities of a running-sum table."""
    return live_top(table, "total_visitantes", k, ties=["nationality"])


def live_leaderboard_sql(name: str = LEADERBOARD_TABLE, k: int = 20) -> str:
    """The periodic ranking query over the live table ``name``."""
    return (
        f"SELECT nationality, total_visitantes FROM {name} "
        f"ORDER BY total_visitantes DESC NULLS LAST, nationality ASC NULLS LAST LIMIT {int(k)}"
    )
