"""Row-level cleaning of landed arrival rows.

Each function is a narrow transformation (no shuffle): projections, null
handling and parsing all fuse into one whole-stage-codegen span above the
parquet scan, and filters on raw columns are pushed into the scan.

Three cleaning policies exist, each used by a different job:

- report rows (:func:`report_rows`): drop rows whose raw total or country
  code is NULL, then parse year and counts;
- export cleaning (:func:`clean_for_export`): fill missing counts with 0
  first, then parse, and add the female percentage;
- publishing (:func:`arribo.functions.arrival_json_value`): missing counts
  become 0, coordinates are split into numbers.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from arribo.functions.parsing import (
    coordinates,
    parse_count_or_zero,
    parse_grouped_int,
    parse_int,
    percentage,
)
from arribo.schema import UNKNOWN_TEXT


def project(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Keep the named columns, in the given order."""
    return df.select(*[F.col(c) for c in cols])


def rename(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename columns; names that are absent are ignored."""
    present = {k: v for k, v in mapping.items() if k in df.columns}
    return df.withColumnsRenamed(present) if present else df


def drop_columns(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Drop the named columns that exist."""
    return df.drop(*[c for c in cols if c in df.columns])


def fill_nulls(df: DataFrame, defaults: Mapping[str, object]) -> DataFrame:
    """Replace NULL with a per-column default; other values are unchanged.

    A text default on a numeric column turns the column into text, and a
    numeric default on a text column is written as text (0 becomes ``'0'``),
    so the fill never silently does nothing.  Absent columns are ignored.
    """
    exprs = {}
    for name, default in defaults.items():
        if name not in df.columns:
            continue
        dtype = df.schema[name].dataType.simpleString()
        target = "string" if isinstance(default, str) else dtype
        exprs[name] = F.coalesce(F.col(name).cast(target), F.lit(default).cast(target))
    return df.withColumns(exprs) if exprs else df


def require(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Keep rows where every named column is non-NULL (only NULL counts as
    missing: ``n/a`` or a blank-looking value is kept)."""
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return df.where(cond)


def cast_columns(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Cast text columns to 32-bit integers as they are, thousands separators
    included: ``1,234`` becomes NULL.  Use :func:`parse_counts` to remove the
    separators first."""
    return df.withColumns({c: parse_int(c) for c in cols})


def parse_counts(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Parse text counts to integers after deleting every comma."""
    return df.withColumns({c: parse_grouped_int(c) for c in cols})


def parse_counts_or_zero(df: DataFrame, cols: Iterable[str], empty_is_zero: bool = False) -> DataFrame:
    """Parse text counts after deleting commas; a missing count becomes 0."""
    return df.withColumns({c: parse_count_or_zero(c, empty_is_zero) for c in cols})


def with_percentage(df: DataFrame, part: str, whole: str, name: str) -> DataFrame:
    """Add ``name = part / whole * 100``, NULL when ``whole`` is 0."""
    return df.withColumn(name, percentage(part, whole))


def split_coordinates(
    df: DataFrame, col: str = "lat_lon", lat: str = "latitude", lon: str = "longitude"
) -> DataFrame:
    """Replace the combined ``lat, lon`` text column by two doubles."""
    la, lo = coordinates(col)
    return df.withColumns({lat: la, lon: lo}).drop(col)


# --- the three cleaning policies -------------------------------------------


def report_filter(df: DataFrame) -> DataFrame:
    """Report rows: raw total and raw country code both present."""
    return require(df, ["total", "iso_code"])


def report_rows(raw: DataFrame) -> DataFrame:
    """The cleaned report table.

    Rows whose raw total or country code is NULL are dropped; year and the
    female, male and total counts are parsed after deleting commas and
    surrounding white space (unparsable ones NULL); the unspecified count and
    the load time are dropped; text columns stay as they are.
    """
    return report_filter(raw).select(
        "source_file",
        "line_no",
        parse_grouped_int("year").alias("year"),
        "month",
        "nationality",
        "iso_code",
        parse_grouped_int("female").alias("female"),
        parse_grouped_int("male").alias("male"),
        parse_grouped_int("total").alias("total"),
        "lat_lon",
    )


def clean_for_export(raw: DataFrame, total: Column | None = None) -> DataFrame:
    """The cleaned export table: fill, then parse, then derive.

    Every row is kept.  Missing female, male and total counts become 0, the
    rest are parsed after deleting commas (unparsable ones NULL, never 0);
    the year is parsed without the fill; a missing unspecified count becomes
    ``Desconocido`` and stays text; ``female_pct`` is the unrounded female
    share of the total in percent.  ``total`` may pass an already parsed
    total column of ``raw``.
    """
    female = parse_count_or_zero("female")
    total = parse_count_or_zero("total") if total is None else total
    return raw.select(
        "source_file",
        "line_no",
        parse_grouped_int("year").alias("year"),
        "month",
        "nationality",
        "iso_code",
        female.alias("female"),
        parse_count_or_zero("male").alias("male"),
        F.coalesce(F.col("unspecified"), F.lit(UNKNOWN_TEXT)).alias("unspecified"),
        total.alias("total"),
        "lat_lon",
        percentage(female, total).alias("female_pct"),
    )



def sorted_for_export(raw: DataFrame) -> DataFrame:
    """The cleaned export table ordered by total descending (NULL last),
    ties by source_file and line_no.

    Only the sort key is parsed before the range-partitioned sort; the
    other columns are cleaned after it, in the sorted partitions.  Spark's
    range partitioner evaluates its input once more to sample the keys, so
    this keeps that extra pass down to one parsed column.
    """
    keyed = raw.withColumn("_sort_total", parse_count_or_zero("total"))
    key = F.col("_sort_total").desc_nulls_last()
    ordered = keyed.orderBy(key, F.col("source_file").asc_nulls_last(), F.col("line_no").asc_nulls_last())
    return clean_for_export(ordered, total=F.col("_sort_total"))
