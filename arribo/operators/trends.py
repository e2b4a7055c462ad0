"""Visitor totals over report rows: by period, by nationality, shares,
growth, map points and quantiles.

All inputs are raw landed rows; each function applies the parsing its
report needs.  Aggregates are partial-then-final hash aggregates, so the hot
nationality is pre-aggregated inside every task before the shuffle.  Only
already aggregated, small tables take part in the later window or join
steps.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from arribo.functions.parsing import (
    coordinates,
    month_number,
    parse_grouped_int,
    parse_int,
)
from arribo.operators.cleaning import report_filter


def _report(raw: DataFrame, **cols) -> DataFrame:
    """Report rows with the given parsed columns."""
    return report_filter(raw).select(*[c.alias(n) for n, c in cols.items()])


def count_by_year(raw: DataFrame) -> DataFrame:
    """Report rows per parsed year (rows, not visitors), ordered by year,
    NULL first."""
    rows = _report(raw, year=parse_int("year"))
    return rows.groupBy("year").agg(F.count(F.lit(1)).alias("count")).orderBy(F.col("year").asc_nulls_first())


def monthly_visitor_totals(raw: DataFrame) -> DataFrame:
    """Visitors and report rows per (year, month number), NULLs as groups."""
    rows = _report(
        raw,
        year=parse_grouped_int("year"),
        month_no=month_number("month"),
        total=parse_grouped_int("total"),
    )
    return rows.groupBy("year", "month_no").agg(
        F.sum("total").cast("bigint").alias("total_visitors"),
        F.count(F.lit(1)).alias("rows"),
    )


def visitors_by_year_nationality(raw: DataFrame) -> DataFrame:
    """Visitors and report rows per (year, nationality as stored)."""
    rows = _report(
        raw, year=parse_grouped_int("year"), nationality=F.col("nationality"), total=parse_grouped_int("total")
    )
    return rows.groupBy("year", "nationality").agg(
        F.sum("total").cast("bigint").alias("total_visitors"),
        F.count(F.lit(1)).alias("rows"),
    )


def gender_totals_by_year(raw: DataFrame) -> DataFrame:
    """Sums of the four parsed counts per parsed year, over all rows; each
    column is summed on its own and they need not add up."""
    counts = ["female", "male", "unspecified", "total"]
    rows = raw.select(parse_grouped_int("year").alias("year"), *[parse_grouped_int(c).alias(c) for c in counts])
    return rows.groupBy("year").agg(*[F.sum(c).cast("bigint").alias(c) for c in counts])


def female_share_by_nationality(raw: DataFrame) -> DataFrame:
    """Female and total visitors per nationality over rows where both
    counts parse, and the female share in percent (NULL for a zero total)."""
    rows = raw.select(
        "nationality",
        parse_grouped_int("female").alias("female"),
        parse_grouped_int("total").alias("total"),
    ).where(F.col("female").isNotNull() & F.col("total").isNotNull())
    sums = rows.groupBy("nationality").agg(
        F.sum("female").cast("bigint").alias("female"),
        F.sum("total").cast("bigint").alias("total"),
    )
    return sums.withColumn("female_pct", F.try_divide(F.col("female") * F.lit(100.0), F.col("total")))


def yearly_growth_by_nationality(raw: DataFrame) -> DataFrame:
    """Each (nationality, year) total next to the same nationality's total of
    the previous calendar year, and the change in percent.

    The previous year is found with a one-year range frame over the yearly
    totals of each nationality: a window over an aggregated table of at most
    one row per year, with no self-join.
    """
    rows = _report(
        raw, nationality=F.col("nationality"), year=parse_grouped_int("year"), total=parse_grouped_int("total")
    )
    rows = rows.where(F.col("year").isNotNull() & F.col("nationality").isNotNull())
    yearly = rows.groupBy("nationality", "year").agg(
        F.sum("total").cast("bigint").alias("total_visitors")
    )
    prev = Window.partitionBy("nationality").orderBy(F.col("year").cast("bigint")).rangeBetween(-1, -1)
    out = yearly.select(
        "nationality",
        "year",
        "total_visitors",
        F.max("total_visitors").over(prev).alias("previous_total"),
    )
    change = F.try_divide(
        (F.col("total_visitors") - F.col("previous_total")) * F.lit(100.0),
        F.col("previous_total"),
    )
    return out.withColumn("growth_pct", change)


def nationality_share_of_total(raw: DataFrame) -> DataFrame:
    """Visitors per nationality and their share of all visitors in percent.

    The grand total is a scalar subquery over the same per-nationality sums,
    so no join and no single-partition window is needed.
    """
    rows = _report(raw, nationality=F.col("nationality"), total=parse_grouped_int("total"))
    sums = rows.groupBy("nationality").agg(F.sum("total").cast("bigint").alias("total_visitors"))
    grand = sums.select(F.sum("total_visitors")).scalar()
    share = F.try_divide(F.col("total_visitors") * F.lit(100.0), grand)
    return sums.withColumn("share_pct", share)


def nationality_map_points(raw: DataFrame) -> DataFrame:
    """Per non-NULL nationality: its visitors and the point its report rows
    carry most often (ties to the smaller latitude, then longitude).

    One shuffle groups (nationality, point) with partial aggregation; the
    second, small aggregation keeps the most frequent point per nationality
    as the minimum of (-rows, latitude, longitude).
    """
    lat, lon = coordinates("lat_lon")
    rows = _report(
        raw,
        nationality=F.col("nationality"),
        total=parse_grouped_int("total"),
        latitude=lat,
        longitude=lon,
    ).where(F.col("nationality").isNotNull())
    per_point = rows.groupBy("nationality", "latitude", "longitude").agg(
        F.sum("total").cast("bigint").alias("total"),
        F.count(F.lit(1)).alias("rows"),
    )
    best = F.min(
        F.when(
            F.col("latitude").isNotNull(),
            F.struct((-F.col("rows")).alias("neg_rows"), "latitude", "longitude"),
        )
    )
    out = per_point.groupBy("nationality").agg(
        F.sum("total").cast("bigint").alias("total_visitors"),
        best.alias("point"),
    )
    return out.select(
        "nationality",
        "total_visitors",
        F.col("point.latitude").alias("latitude"),
        F.col("point.longitude").alias("longitude"),
    )


def total_quantiles_by_nationality(raw: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of the parsed totals per
    nationality, with the exact count of totals.

    ``percentile_approx`` keeps a mergeable sketch per group, so even the
    hot nationality is summarised inside each task before the shuffle; the
    rank error is at most ``1/accuracy`` of the group's count.
    """
    rows = _report(raw, nationality=F.col("nationality"), total=parse_grouped_int("total"))
    rows = rows.where(F.col("total").isNotNull())
    return rows.groupBy("nationality").agg(
        F.count("total").alias("n"),
        F.percentile_approx("total", 0.5, accuracy).cast("int").alias("p50"),
        F.percentile_approx("total", 0.9, accuracy).cast("int").alias("p90"),
    )


def nationality_seasonality(raw: DataFrame) -> DataFrame:
    """Visitors per nationality and calendar month over all years, and the
    month's share of that nationality's visitors, in percent.

    Report rows with a readable month count; nationality is compared as
    stored (NULL is a group).  The share divides by a window sum over the
    at most twelve monthly rows of each nationality, after aggregation.
    """
    rows = _report(
        raw, nationality=F.col("nationality"), month_no=month_number("month"), total=parse_grouped_int("total")
    )
    monthly = rows.where(F.col("month_no").isNotNull()).groupBy("nationality", "month_no").agg(
        F.sum("total").cast("bigint").alias("total_visitors")
    )
    whole = F.sum("total_visitors").over(Window.partitionBy("nationality"))
    return monthly.withColumn("share_pct", F.try_divide(F.col("total_visitors") * F.lit(100.0), whole))
