"""Data-quality reports over landed rows, files and messages.

These reports find what the cleaning would otherwise hide: rows that fail
validation, copies of landed rows, conflicting country codes, counts that do
not add up, late revisions, spelling variants of a nationality, invalid
valued periods, malformed CSV files and messages, and out-of-order message
time stamps.  All are DataFrame plans: per-row checks are narrow
expressions, and groupings use partial aggregation, so that no group is
collected into one task.  Only the copies of one whole row meet in a task,
which counts them without holding them.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from arribo.functions.messages import with_delimited_kind, with_json_kind
from arribo.functions.parsing import (
    is_valid_coordinates,
    is_valid_iso_code,
    is_valid_year,
    month_number,
    normalized_iso_code,
    parse_decimal,
    parse_grouped_int,
    parse_int,
    parse_iso_date,
    strip_ws,
)
from arribo.schema import ISO_HEADERS, UNSPECIFIED_HEADER
from arribo.sources.intermediate import in_shares, stored


def _reasons(checks: list[tuple[str, Column]]) -> Column:
    """Array of the names whose check failed, in the given order."""
    return F.array_compact(F.array(*[F.when(failed, F.lit(name)) for name, failed in checks]))


# --- arrival rows ---------------------------------------------------------


def arrival_checks() -> list[tuple[str, Column]]:
    """(check name, failed) for each validation of a raw arrival row, in
    report order: year, month, nationality, iso_code, female, male, total,
    unspecified, lat_lon."""
    def count_fails(c: str) -> Column:
        return F.col(c).isNull() | parse_grouped_int(c).isNull()

    return [
        ("year", F.col("year").isNull() | ~is_valid_year("year")),
        ("month", F.col("month").isNull() | month_number("month").isNull()),
        ("nationality", F.col("nationality").isNull() | (strip_ws("nationality") == "")),
        ("iso_code", F.col("iso_code").isNull() | ~is_valid_iso_code("iso_code")),
        ("female", count_fails("female")),
        ("male", count_fails("male")),
        ("total", count_fails("total")),
        ("unspecified", F.col("unspecified").isNotNull() & parse_grouped_int("unspecified").isNull()),
        ("lat_lon", F.col("lat_lon").isNull() | ~is_valid_coordinates("lat_lon")),
    ]


def with_arrival_reasons(raw: DataFrame, name: str = "reasons") -> DataFrame:
    """Add the array of failed check names (empty when the row is valid)."""
    return raw.withColumn(name, _reasons(arrival_checks()))


def _any_failed(checks: list[tuple[str, Column]]) -> Column:
    failed = F.lit(False)
    for _, check in checks:
        failed = failed | check
    return F.coalesce(failed, F.lit(True))


def split_valid(raw: DataFrame, reasons: str = "reasons") -> tuple[DataFrame, DataFrame]:
    """(passing rows, failing rows with the array of failed check names);
    every row lands in exactly one of the two.

    Rows are split on a plain OR of the checks, so the array of reasons is
    built only for the failing rows.
    """
    failed = _any_failed(arrival_checks())
    bad = raw.where(failed).withColumn(reasons, _reasons(arrival_checks()))
    return raw.where(~failed), bad


def quarantine(raw: DataFrame) -> DataFrame:
    """Rows failing at least one check: source_file, line_no and reasons."""
    _, bad = split_valid(raw)
    return bad.select("source_file", "line_no", "reasons")


def duplicate_rows(raw: DataFrame) -> DataFrame:
    """Each distinct row landed more than once, with its number of copies.

    Copies are equal in every column (NULL equal to NULL); rows are dealt to
    tasks of bounded size by all columns, so copies meet in one.
    """
    counted = in_shares(raw, raw.count(), *raw.columns).groupBy(*raw.columns).agg(F.count(F.lit(1)).alias("copies"))
    return counted.where(F.col("copies") > 1).select("source_file", "line_no", "copies")


def dedup_rows(raw: DataFrame) -> DataFrame:
    """One copy of each distinct row, unchanged in every column.

    Nearly all rows are distinct, so they are dealt to tasks of bounded size
    first instead of being grouped where they are read.
    """
    return in_shares(raw, raw.count(), *raw.columns).dropDuplicates()


def iso_code_conflicts(raw: DataFrame) -> DataFrame:
    """Nationalities (as stored) whose rows carry two or more distinct valid
    country codes after zero-padding, with the sorted codes and the number
    of rows with a valid code.  The code set per group is bounded by the
    1,000 possible codes."""
    rows = raw.select("nationality", normalized_iso_code("iso_code").alias("code")).where(
        F.col("nationality").isNotNull() & F.col("code").isNotNull()
    )
    per = rows.groupBy("nationality").agg(
        F.sort_array(F.collect_set("code")).alias("codes"),
        F.count(F.lit(1)).alias("rows"),
    )
    return per.where(F.size("codes") >= 2)


def nationality_codes(raw: DataFrame) -> DataFrame:
    """Per non-NULL nationality (as stored): the zero-padded valid country
    code carried by most of its rows (ties to the smallest code), the rows
    with a valid code, and the share of them carrying that code, in percent.

    Rows are counted per (nationality, code) with partial aggregation; the
    winner per nationality is the minimum of (-rows, code) over those small
    counts.
    """
    rows = raw.select("nationality", normalized_iso_code("iso_code").alias("code")).where(
        F.col("nationality").isNotNull() & F.col("code").isNotNull()
    )
    per_code = rows.groupBy("nationality", "code").agg(F.count(F.lit(1)).alias("n"))
    best = per_code.groupBy("nationality").agg(
        F.min(F.struct((-F.col("n")).alias("neg_n"), "code")).alias("best"),
        F.sum("n").cast("bigint").alias("rows"),
    )
    return best.select(
        "nationality",
        F.col("best.code").alias("code"),
        "rows",
        (F.lit(-100.0) * F.col("best.neg_n") / F.col("rows")).alias("share_pct"),
    )


def count_mismatch_rows(raw: DataFrame) -> DataFrame:
    """Rows whose female, male and unspecified counts do not add up to the
    total.  A row is checked when female, male and total parse and the
    unspecified count parses or is NULL (NULL counts as 0)."""
    female = parse_grouped_int("female")
    male = parse_grouped_int("male")
    total = parse_grouped_int("total")
    unspecified = parse_grouped_int("unspecified")
    rows = raw.select(
        "source_file",
        "line_no",
        female.alias("female"),
        male.alias("male"),
        F.coalesce(unspecified, F.lit(0)).alias("unspecified"),
        total.alias("total"),
        (F.col("unspecified").isNull() | unspecified.isNotNull()).alias("checkable"),
    ).where(
        F.col("checkable") & F.col("female").isNotNull() & F.col("male").isNotNull() & F.col("total").isNotNull()
    )
    parts = F.col("female").cast("bigint") + F.col("male").cast("bigint") + F.col("unspecified").cast("bigint")
    diff = F.col("total").cast("bigint") - parts
    return rows.withColumn("difference", diff).where(F.col("difference") != 0).drop("checkable")


def late_revisions(raw: DataFrame) -> DataFrame:
    """Rows that revise a period earlier than the one their file reports.

    A file's period is the (year, month) held by most of its rows, ties to
    the latest period.  Rows are counted per (file, period) with partial
    aggregation, the winner per file is a ``max`` over (rows, year, month),
    and the per-file table is stored and joined back to the rows, so the
    planner sees whether it is small enough to broadcast.
    """
    rows = raw.select(
        "source_file",
        "line_no",
        parse_int("year").alias("year"),
        month_number("month").alias("month_no"),
    ).where(F.col("year").isNotNull() & F.col("month_no").isNotNull())
    per_period = rows.groupBy("source_file", "year", "month_no").agg(F.count(F.lit(1)).alias("n"))
    per_file = per_period.groupBy("source_file").agg(
        F.max(F.struct("n", "year", "month_no")).alias("period")
    ).select(
        "source_file",
        F.col("period.year").alias("file_year"),
        F.col("period.month_no").alias("file_month_no"),
    )
    joined = rows.join(stored(per_file, "file-periods"), "source_file")
    earlier = (F.col("year") < F.col("file_year")) | (
        (F.col("year") == F.col("file_year")) & (F.col("month_no") < F.col("file_month_no"))
    )
    return joined.where(earlier).select("source_file", "line_no", "year", "month_no", "file_year", "file_month_no")



def file_load_summary(raw: DataFrame) -> DataFrame:
    """Per landed file: rows, distinct line numbers (fewer than rows when
    the file was loaded more than once), first and last load time, report
    rows and their parsed visitor total."""
    report = F.col("total").isNotNull() & F.col("iso_code").isNotNull()
    return raw.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("rows"),
        F.countDistinct("line_no").alias("distinct_lines"),
        F.min("loaded_at").alias("first_loaded_at"),
        F.max("loaded_at").alias("last_loaded_at"),
        F.count(F.when(report, 1)).alias("report_rows"),
        F.sum(F.when(report, parse_grouped_int("total"))).cast("bigint").alias("total_visitors"),
    )


@F.pandas_udf(T.StringType())
def nfc(s: pd.Series) -> pd.Series:
    """Unicode composed form (NFC) of each text; Spark has no built-in."""
    return s.map(lambda v: unicodedata.normalize("NFC", v) if isinstance(v, str) else v)


def fold_spelling(c: Column | str) -> Column:
    """Trimmed, NFC-composed, lower-cased text."""
    return F.lower(nfc(strip_ws(c)))


def nationality_variants(raw: DataFrame) -> DataFrame:
    """Stored spellings that fold to the same text, with their row counts.

    Rows are first counted per stored spelling (partial aggregation), so the
    Python Unicode normalisation runs once per distinct spelling, not once
    per row.  Folded forms with a single spelling are left out.
    """
    spellings = (
        raw.where(F.col("nationality").isNotNull())
        .groupBy(F.col("nationality").alias("spelling"))
        .agg(F.count(F.lit(1)).alias("rows"))
        .withColumn("folded", fold_spelling("spelling"))
    )
    w = Window.partitionBy("folded")
    counted = spellings.withColumn("spellings", F.count(F.lit(1)).over(w))
    return counted.where(F.col("spellings") >= 2).select("folded", "spelling", "rows")


# --- valued periods -------------------------------------------------------


def valued_period_checks() -> list[tuple[str, Column]]:
    """(check name, failed) for a valued period: amount, valid_from,
    valid_to (non-NULL and not a date), order (valid_to before valid_from).
    A NULL valid_to is open-ended and passes."""
    start = parse_iso_date("valid_from")
    end = parse_iso_date("valid_to")
    return [
        ("amount", parse_decimal("amount").isNull()),
        ("valid_from", start.isNull()),
        ("valid_to", F.col("valid_to").isNotNull() & end.isNull()),
        ("order", F.coalesce(end < start, F.lit(False))),
    ]


def valued_period_failures(periods: DataFrame) -> DataFrame:
    """Periods failing at least one check, with the failed check names."""
    out = periods.select("period_id", _reasons(valued_period_checks()).alias("reasons"))
    return out.where(F.size("reasons") > 0)


def split_valued_periods(periods: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid periods, failing periods with the failed check names); every
    period lands in exactly one of the two."""
    failed = _any_failed(valued_period_checks())
    bad = periods.where(failed).withColumn("reasons", _reasons(valued_period_checks()))
    return periods.where(~failed), bad


# --- CSV files ------------------------------------------------------------

def _strip_line(line: Column) -> Column:
    return F.regexp_replace(line, r"\r$", "")


def header_fields(line: Column) -> Column:
    """Header names: the line without a leading byte-order mark or trailing
    carriage return, split at every comma."""
    text = F.regexp_replace(_strip_line(line), "^\ufeff", "")
    return F.split(text, ",")


def csv_field_count(line: Column) -> Column:
    """Number of fields of a CSV line, splitting only at commas outside
    double quotes.

    The line is cut at every double quote: pieces at even positions lie
    outside quotes (a doubled quote inside a field leaves an empty outside
    piece, and an unclosed quote keeps the rest of the line inside), so the
    commas of those pieces separate fields.  No regular expression is
    involved, so very long fields cost no stack.
    """
    pieces = F.split(_strip_line(line), '"')
    outside = F.array_join(F.filter(pieces, lambda piece, i: i % 2 == 0), "")
    return F.length(outside) - F.length(F.translate(outside, ",", "")) + F.lit(1)


def csv_header_audit(lines: DataFrame) -> DataFrame:
    """Per file: header names, whether ``Indefinido`` is present, which
    country-code spelling is used, data lines and data lines shorter than
    the header.

    Data lines are first reduced to (file, field count, lines) with partial
    aggregation; only those small counts are joined to the headers.
    """
    headers = lines.where(F.col("line_no") == 1).select(
        "source_file", header_fields(F.col("line")).alias("header_fields")
    )
    iso = F.coalesce(*[F.when(F.array_contains("header_fields", h), F.lit(h)) for h in ISO_HEADERS])
    headers = headers.select(
        "source_file",
        "header_fields",
        F.array_contains("header_fields", UNSPECIFIED_HEADER).alias("has_unspecified"),
        iso.alias("iso_header"),
        F.size("header_fields").alias("header_n"),
    )
    data = (
        lines.where(F.col("line_no") > 1)
        .groupBy("source_file", csv_field_count(F.col("line")).alias("fields"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    joined = headers.join(data, "source_file", "left")
    return joined.groupBy("source_file", "header_fields", "has_unspecified", "iso_header").agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("data_lines"),
        F.coalesce(F.sum(F.when(F.col("fields") < F.col("header_n"), F.col("n"))), F.lit(0))
        .cast("bigint")
        .alias("short_lines"),
    )


# --- messages -------------------------------------------------------------


def message_kinds(classified: DataFrame) -> DataFrame:
    """Messages per topic and decoding outcome (``kind``)."""
    return classified.groupBy("topic", "kind").agg(F.count(F.lit(1)).alias("messages"))


def json_message_kinds(messages: DataFrame) -> DataFrame:
    """Outcome counts of a JSON topic: null, empty, malformed, bad_field, ok."""
    return message_kinds(with_json_kind(messages, ["topic"]))


def delimited_message_kinds(messages: DataFrame) -> DataFrame:
    """Outcome counts of a delimited topic: null, empty, short, long,
    bad_count, ok."""
    return message_kinds(with_delimited_kind(messages, ["topic"]))


def late_messages(messages: DataFrame, block_size: int = 1 << 20) -> DataFrame:
    """Per topic partition: messages, late messages (time stamp earlier than
    the latest time stamp at a smaller offset) and the largest delay in whole
    seconds.

    The running maximum over offsets is a two-level scan, so no task ever
    holds a whole topic partition: offsets are cut into blocks of
    ``block_size``; one aggregation gives each block's maximum time stamp; a
    window over the (few) block maxima gives the maximum before each block;
    and a window per block finishes the running maximum inside the block.
    """
    keyed = messages.select(
        "topic",
        "partition",
        "offset",
        "timestamp",
        F.floor(F.col("offset") / F.lit(block_size)).alias("block"),
    )
    part = ["topic", "partition"]
    blocks = keyed.groupBy(*part, "block").agg(F.max("timestamp").alias("block_max"))
    before_block = Window.partitionBy(*part).orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.select(*part, "block", F.max("block_max").over(before_block).alias("prior_max"))
    in_block = Window.partitionBy(*part, "block").orderBy("offset").rowsBetween(Window.unboundedPreceding, -1)
    seen = keyed.join(blocks, [*part, "block"]).select(
        *part,
        "timestamp",
        F.greatest(F.max("timestamp").over(in_block), F.col("prior_max")).alias("seen_max"),
    )
    late = F.col("timestamp") < F.col("seen_max")
    delay = F.floor((F.unix_micros("seen_max") - F.unix_micros("timestamp")) / F.lit(1_000_000))
    return seen.groupBy(*part).agg(
        F.count(F.lit(1)).alias("messages"),
        F.count(F.when(late, 1)).alias("late"),
        F.coalesce(F.max(F.when(late, delay)), F.lit(0)).cast("bigint").alias("max_delay_seconds"),
    )
