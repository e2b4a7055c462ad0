"""Named queries over a folder of landed tables.

Each function takes a SparkSession and the folder holding the landed
parquet tables (``arrivals_raw``, ``arrival_csv_lines``,
``arrival_messages``, ``arrival_lines``, ``valued_periods``) and returns a
DataFrame over the whole of its tables.  Queries that write (exports,
streams, curated tables) use new folders under the session's checkpoint
folder (``spark.checkpoint.dir``).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arribo.functions.messages import decode_delimited_messages, decode_json_messages
from arribo.functions.parsing import parse_count_or_zero, percentage
from arribo.operators import cleaning, curation, quality, trends
from arribo.plans import jobs
from arribo.schema import JSON_TOPIC
from arribo.session import fresh_dir
from arribo.sources.intermediate import stored
from arribo.sources.tables import read_table, table_path
from arribo.sources.topics import read_topic_files, write_topic_files
from arribo.sources.versions import part_of_month, read_appended, read_merged
from arribo.streaming import running
from arribo.streaming.sinks import (
    read_snapshot,
    run_to_end,
    to_append_table,
    to_merged_table,
    to_snapshot_table,
    to_tables,
    watch,
)

RAW = "arrivals_raw"
CSV_LINES = "arrival_csv_lines"
JSON_MESSAGES = "arrival_messages"
DELIMITED_MESSAGES = "arrival_lines"
PERIODS = "valued_periods"
MONTHLY_MESSAGES = "monthly_messages"

# Message files that one micro-batch reads.
FILES_PER_BATCH = 1000
AVAILABLE_NOW = {"availableNow": True}


def _raw(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, RAW)


# --- counts, extremes and rankings --------------------------------------------


def count_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """Report rows per year, ordered by year with NULL first."""
    return trends.count_by_year(_raw(spark, folder))


TOP_ROW_COLUMNS = [
    "rank", "source_file", "line_no", "year", "month", "nationality", "iso_code", "female", "male", "total",
]


def sort_by_total_desc(spark: SparkSession, folder: str) -> DataFrame:
    """The whole export-cleaned table by total, largest first."""
    return cleaning.sorted_for_export(_raw(spark, folder))


# --- trends -------------------------------------------------------------------


def monthly_visitor_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Visitors and report rows per year and month number."""
    return trends.monthly_visitor_totals(_raw(spark, folder))


def visitors_by_year_nationality(spark: SparkSession, folder: str) -> DataFrame:
    """Visitors and report rows per year and nationality."""
    return trends.visitors_by_year_nationality(_raw(spark, folder))


def gender_totals_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """Female, male, unspecified and total visitors per year."""
    return trends.gender_totals_by_year(_raw(spark, folder))


def female_share_by_nationality(spark: SparkSession, folder: str) -> DataFrame:
    """Female share of visitors per nationality."""
    return trends.female_share_by_nationality(_raw(spark, folder))


def yearly_growth_by_nationality(spark: SparkSession, folder: str) -> DataFrame:
    """Year-over-year change of each nationality's visitors."""
    return trends.yearly_growth_by_nationality(_raw(spark, folder))


def nationality_share_of_total(spark: SparkSession, folder: str) -> DataFrame:
    """Each nationality's share of all visitors."""
    return trends.nationality_share_of_total(_raw(spark, folder))


def nationality_map_points(spark: SparkSession, folder: str) -> DataFrame:
    """Visitors and most frequent coordinates per nationality."""
    return trends.nationality_map_points(_raw(spark, folder))


def nationality_seasonality(spark: SparkSession, folder: str) -> DataFrame:
    """Visitors per nationality and calendar month, with the month's share."""
    return trends.nationality_seasonality(_raw(spark, folder))


def total_quantiles_by_nationality(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median and 90th percentile of totals per nationality."""
    return trends.total_quantiles_by_nationality(_raw(spark, folder))


# --- row cleaning -------------------------------------------------------------

RAW_TEXT_COLUMNS = [
    "source_file", "line_no", "year", "month", "nationality", "iso_code",
    "female", "male", "unspecified", "total", "lat_lon",
]


def drop_null_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Raw rows that have both a total and a country code."""
    return cleaning.require(_raw(spark, folder), ["total", "iso_code"])


def fill_nulls(spark: SparkSession, folder: str) -> DataFrame:
    """Missing counts filled with 0 and a missing unspecified count with
    Desconocido, before any parsing."""
    defaults = {"female": "0", "male": "0", "total": "0", "unspecified": "Desconocido"}
    return cleaning.fill_nulls(_raw(spark, folder), defaults).select(*RAW_TEXT_COLUMNS)


def cast_integers(spark: SparkSession, folder: str) -> DataFrame:
    """Counts cast to integers as they are; grouped counts become NULL."""
    counts = ["female", "male", "total"]
    return cleaning.cast_columns(_raw(spark, folder), counts).select("source_file", "line_no", *counts)


def parse_grouped_counts(spark: SparkSession, folder: str) -> DataFrame:
    """The four counts parsed after removing thousands separators."""
    counts = ["female", "male", "unspecified", "total"]
    return cleaning.parse_counts(_raw(spark, folder), counts).select("source_file", "line_no", *counts)


def parse_counts_default_zero(spark: SparkSession, folder: str) -> DataFrame:
    """Counts parsed for publishing: a missing or empty count is 0."""
    counts = ["female", "male", "total"]
    parsed = cleaning.parse_counts_or_zero(_raw(spark, folder), counts, empty_is_zero=True)
    return parsed.select("source_file", "line_no", *counts)


def split_coordinates(spark: SparkSession, folder: str) -> DataFrame:
    """Latitude and longitude from the combined coordinate text."""
    raw = _raw(spark, folder).select("source_file", "line_no", "lat_lon")
    return cleaning.split_coordinates(raw)


def female_percentage(spark: SparkSession, folder: str) -> DataFrame:
    """Female share of each row's total, in percent."""
    female = parse_count_or_zero("female")
    total = parse_count_or_zero("total")
    return _raw(spark, folder).select(
        "source_file",
        "line_no",
        female.alias("female"),
        total.alias("total"),
        percentage(female, total).alias("female_pct"),
    )


# --- jobs -----------------------------------------------------------------------


def arrivals_report(spark: SparkSession, folder: str) -> DataFrame:
    """Write the tables of the arrivals report job into a new folder; the
    cleaned report table."""
    tables = jobs.arrivals_report(spark, _raw(spark, folder))
    cleaned = tables.pop("cleaned")
    jobs.write_tables(tables, fresh_dir(spark, "arrivals-report"))
    return cleaned


def arrivals_clean_export(spark: SparkSession, folder: str) -> DataFrame:
    """Run the clean-and-export job into a new folder; the cleaned table."""
    out = fresh_dir(spark, "arrivals-export")
    tables = jobs.clean_export(spark, _raw(spark, folder), out)
    profiles = ["schema", "preview", "describe", "count_by_nationality"]
    jobs.write_tables({name: tables[name] for name in profiles}, f"{out}/profiles")
    return tables["cleaned"]


def valued_periods_explore(spark: SparkSession, folder: str) -> DataFrame:
    """Write the tables of the exploration job into a new folder; the valued
    periods above 5,000 with their validity days."""
    tables = jobs.explore_valued_periods(spark, read_table(spark, folder, PERIODS))
    above = tables.pop("above")
    jobs.write_tables(tables, fresh_dir(spark, "periods-explored"))
    return above


def valued_periods_sorted(spark: SparkSession, folder: str) -> DataFrame:
    """Every valued period by parsed amount, largest first."""
    return jobs.sorted_periods(read_table(spark, folder, PERIODS))


def valued_periods_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Set valued periods failing a check apart from the valid ones, in new
    tables; the failing ones with the reasons."""
    failing = jobs.validate_periods(read_table(spark, folder, PERIODS), fresh_dir(spark, "periods-checked"))
    return failing.select("period_id", "reasons")


def arrivals_publish_json(spark: SparkSession, folder: str) -> DataFrame:
    """Publish every raw row as a JSON message to a new landed topic folder;
    the published messages, read back with their source line."""
    out = fresh_dir(spark, "arrivals-topic")
    lineage = ["source_file", "line_no"]
    jobs.publish(_raw(spark, folder), lambda m: write_topic_files(m, out, JSON_TOPIC, carry=lineage))
    return spark.read.parquet(out).select(*lineage, "value")


# --- profiles -----------------------------------------------------------------------


# --- data quality ---------------------------------------------------------------------


def arrivals_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Write valid and failing raw rows to two new tables; the failing ones
    with the reasons."""
    failing = jobs.quarantine(_raw(spark, folder), fresh_dir(spark, "arrivals-checked"))
    return failing.select("source_file", "line_no", "reasons")


def duplicate_rows_report(spark: SparkSession, folder: str) -> DataFrame:
    """Raw rows landed more than once, with their number of copies."""
    return quality.duplicate_rows(_raw(spark, folder))


def arrivals_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """One copy of each distinct raw row, written as a new table."""
    return jobs.deduplicate(_raw(spark, folder), f"{fresh_dir(spark, 'arrivals-distinct')}/table")


def iso_code_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Nationalities carrying more than one country code."""
    return quality.iso_code_conflicts(_raw(spark, folder))


def nationality_codes(spark: SparkSession, folder: str) -> DataFrame:
    """The country code each nationality carries most often."""
    return quality.nationality_codes(_raw(spark, folder))


def count_mismatch_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Rows whose counts do not add up to the total."""
    return quality.count_mismatch_rows(_raw(spark, folder))


def late_revisions_report(spark: SparkSession, folder: str) -> DataFrame:
    """Rows revising an earlier month than their file's period."""
    return quality.late_revisions(_raw(spark, folder))


def nationality_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Nationality spellings differing only in case, spaces or Unicode form."""
    return quality.nationality_variants(_raw(spark, folder))


def file_load_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, reloads, load times and visitors per landed file."""
    return quality.file_load_summary(_raw(spark, folder))


def csv_header_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Header layout, data lines and short lines of each exported file."""
    return quality.csv_header_audit(read_table(spark, folder, CSV_LINES))


def message_decode_errors(spark: SparkSession, folder: str) -> DataFrame:
    """Messages of both topics per decoding outcome."""
    json_kinds = quality.json_message_kinds(read_table(spark, folder, JSON_MESSAGES))
    delimited_kinds = quality.delimited_message_kinds(read_table(spark, folder, DELIMITED_MESSAGES))
    return json_kinds.unionByName(delimited_kinds)


def late_message_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Messages with a time stamp older than one already seen, per topic
    partition."""
    cols = ["topic", "partition", "offset", "timestamp"]
    both = read_table(spark, folder, JSON_MESSAGES).select(*cols).unionByName(
        read_table(spark, folder, DELIMITED_MESSAGES).select(*cols)
    )
    return quality.late_messages(both)


def arrivals_period_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the raw rows into a new curated table; its current content."""
    target = fresh_dir(spark, "arrivals-curated")
    curation.merge_latest(spark, target, _raw(spark, folder))
    return curation.read_curated(spark, target)


def curated_changes(spark: SparkSession, folder: str, since: dt.datetime = dt.datetime(2019, 1, 1, tzinfo=dt.timezone.utc)) -> DataFrame:
    """Rows of the curated table that the files loaded from ``since`` on inserted
    or updated."""
    target = fresh_dir(spark, "arrivals-curated")
    later = F.col("loaded_at") >= F.lit(since)
    curation.merge_latest(spark, target, _raw(spark, folder).where(~later))
    return curation.changed_rows(spark, target, curation.merge_latest(spark, target, _raw(spark, folder).where(later)))


# --- the clean dataset and what builds on it ------------------------------------------------


# --- message decoding -------------------------------------------------------------------


def json_decode(spark: SparkSession, folder: str) -> DataFrame:
    """Every JSON message decoded into typed fields."""
    return decode_json_messages(read_table(spark, folder, JSON_MESSAGES), ["partition", "offset"])


def delimited_decode(spark: SparkSession, folder: str) -> DataFrame:
    """Every delimited message decoded into seven fields."""
    return decode_delimited_messages(read_table(spark, folder, DELIMITED_MESSAGES), ["partition", "offset"])


# --- streams --------------------------------------------------------------------------------


def _stream(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return read_topic_files(spark, table_path(folder, table), FILES_PER_BATCH)


def _run_snapshot(spark: SparkSession, sdf: DataFrame, purpose: str, schema: str) -> DataFrame:
    base = fresh_dir(spark, purpose)
    run_to_end(to_snapshot_table(sdf, f"{base}/table", f"{base}/checkpoint", AVAILABLE_NOW))
    return read_snapshot(spark, f"{base}/table", schema)


def stream_delimited_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Running message count per nationality over the delimited topic,
    printed after every micro-batch."""
    base = fresh_dir(spark, "delimited-counts")
    query = jobs.stream_delimited_counts(
        _stream(spark, folder, DELIMITED_MESSAGES), f"{base}/checkpoint", f"{base}/table", AVAILABLE_NOW
    )
    run_to_end(query)
    return read_snapshot(spark, f"{base}/table", "nationality string, count bigint")


def stream_running_sum(spark: SparkSession, folder: str) -> DataFrame:
    """Running visitor sum per nationality over the JSON topic."""
    sums = running.json_running_sum(_stream(spark, folder, JSON_MESSAGES))
    return _run_snapshot(spark, sums, "running-sum", "nationality string, total_visitantes bigint")


def stream_json_leaderboard(spark: SparkSession, folder: str) -> DataFrame:
    """Top twenty nationalities of the running visitor sum, asked with SQL
    of the live table ``top_paises`` every five seconds while the stream runs
    and after its end."""
    base = fresh_dir(spark, "leaderboard")
    query = jobs.stream_leaderboard(
        _stream(spark, folder, JSON_MESSAGES), f"{base}/checkpoint", f"{base}/table", trigger=AVAILABLE_NOW
    )
    watch(query, lambda: jobs.show_live_leaderboard(spark, f"{base}/table"))
    return spark.sql(jobs.live_leaderboard_sql(k=20))


def stream_monthly_visitors(spark: SparkSession, folder: str) -> DataFrame:
    """Running visitors and messages per report year and month over the
    JSON topic."""
    sums = running.monthly_running_visitors(_stream(spark, folder, JSON_MESSAGES))
    return _run_snapshot(
        spark, sums, "monthly-visitors", "year int, month_no int, total_visitors bigint, messages bigint"
    )


def stream_distinct_payload_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Running visitor sum per nationality, each distinct payload once."""
    sums = running.distinct_payload_totals(_stream(spark, folder, JSON_MESSAGES))
    return _run_snapshot(
        spark, sums, "distinct-payloads", "nationality string, total_visitantes bigint, payloads bigint"
    )


def _append_stream(spark: SparkSession, decoded: DataFrame, purpose: str) -> DataFrame:
    base = fresh_dir(spark, purpose)
    run_to_end(to_append_table(decoded, f"{base}/table", f"{base}/checkpoint", AVAILABLE_NOW))
    return spark.read.parquet(f"{base}/table")


def stream_messages_to_table(spark: SparkSession, folder: str) -> DataFrame:
    """The JSON topic decoded into an append-only table."""
    decoded = running.decoded_json_messages(_stream(spark, folder, JSON_MESSAGES))
    return _append_stream(spark, decoded, "json-messages")


def stream_lines_to_table(spark: SparkSession, folder: str) -> DataFrame:
    """The delimited topic decoded into an append-only table."""
    decoded = running.decoded_delimited_messages(_stream(spark, folder, DELIMITED_MESSAGES))
    return _append_stream(spark, decoded, "delimited-messages")


def stream_late_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Running visitors per report month and nationality of the monthly topic,
    without messages that come more than three months late."""
    base = fresh_dir(spark, "late-totals")
    rows = running.timely_totals(_stream(spark, folder, MONTHLY_MESSAGES))
    run_to_end(to_merged_table(rows, f"{base}/table", f"{base}/checkpoint", running.summed_totals, part_of_month(), AVAILABLE_NOW))
    return read_merged(spark, f"{base}/table", running.MONTHLY_TOTALS)


def stream_latest_figures(spark: SparkSession, folder: str) -> DataFrame:
    """The figures sent last for each report month and nationality."""
    base = fresh_dir(spark, "latest-figures")
    rows = running.report_figures(_stream(spark, folder, MONTHLY_MESSAGES))
    run_to_end(to_merged_table(rows, f"{base}/table", f"{base}/checkpoint", running.latest_figures, part_of_month(), AVAILABLE_NOW))
    return read_merged(spark, f"{base}/table", running.LATEST_FIGURES)


def stream_dead_letters(spark: SparkSession, folder: str) -> DataFrame:
    """Messages of both arrival topics that cannot be decoded; the others go to
    a table for each topic."""
    base = fresh_dir(spark, "dead-letters")
    topics = {JSON_MESSAGES: running.deal_json_messages, DELIMITED_MESSAGES: running.deal_delimited_messages}
    streams = [
        to_tables(_stream(spark, folder, topic), f"{base}/{topic}", f"{base}/checkpoint-{topic}", deal, AVAILABLE_NOW)
        for topic, deal in topics.items()
    ]
    for stream in streams:
        run_to_end(stream)
    first, second = (read_appended(spark, f"{base}/{topic}/rejected", running.REJECTED) for topic in topics)
    return first.unionByName(second)


def publish_then_leaderboard(spark: SparkSession, folder: str) -> DataFrame:
    """Publish every raw row as a JSON message, consume the messages as a
    stream and rank nationalities: the top twenty."""
    topic = fresh_dir(spark, "published-topic")
    jobs.publish(_raw(spark, folder), lambda m: write_topic_files(m, topic, JSON_TOPIC))
    sums = running.json_running_sum(read_topic_files(spark, topic))
    table = _run_snapshot(spark, sums, "published-sum", "nationality string, total_visitantes bigint")
    return jobs.leaderboard(table, 20)

