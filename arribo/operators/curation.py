"""A curated table with one row per (year, month, nationality).

The newest landed row of each period and nationality wins: latest
``loaded_at``, then the greatest ``source_file``, then the greatest
``line_no``.  Choosing the winner is a ``max`` over a struct led by that
ordering, so merging is associative, commutative and idempotent: loading
the files in batches gives the same table as one full load, and merging a
batch twice changes nothing.

The stored table is cut by year (see :mod:`arribo.sources.versions`).  A merge
reads and writes only the years of its batch, and nothing is overwritten, so a
failed merge leaves the table intact and readers never see part of one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arribo.functions.parsing import month_number, parse_grouped_int
from arribo.sources.intermediate import in_shares
from arribo.sources.versions import merge_version, next_version, part_of_year, read_merged, versions

KEY = ["year", "month_no", "nationality"]
# Ordering that picks the winning row of a key, most significant first.
WINNER_ORDER = ["loaded_at", "source_file", "line_no"]
# Shares that the rows of one key are spread over.
SALTS = 16
PAYLOAD = ["iso_code", "female", "male", "unspecified", "total"]
CURATED_COLUMNS = KEY + PAYLOAD + ["source_file", "line_no", "loaded_at"]
CURATED_SCHEMA = (
    "year int, month_no int, nationality string, iso_code string, female int, male int, unspecified int, total int, "
    "source_file string, line_no bigint, loaded_at timestamp"
)


def period_rows(raw: DataFrame) -> DataFrame:
    """Raw rows parsed into curated columns; rows without a year, month
    number or nationality are left out."""
    out = raw.select(
        parse_grouped_int("year").alias("year"),
        month_number("month").alias("month_no"),
        "nationality",
        "iso_code",
        *[parse_grouped_int(c).alias(c) for c in ["female", "male", "unspecified", "total"]],
        "source_file",
        "line_no",
        "loaded_at",
    )
    return out.where(F.col("year").isNotNull() & F.col("month_no").isNotNull() & F.col("nationality").isNotNull())


def dealt_period_rows(raw: DataFrame) -> DataFrame:
    """:func:`period_rows` in tasks of bounded size.

    Choosing winners sorts the rows of a task.  Those of one key mostly meet, so
    that few are left of each, but a key with very many rows is spread.
    """
    spread = F.pmod("line_no", F.lit(SALTS))
    return in_shares(period_rows(raw).select(*CURATED_COLUMNS), raw.count(), *KEY, spread)


def latest_per_period(rows: DataFrame) -> DataFrame:
    """The winning row of each key among curated rows."""
    best = F.max(F.struct(*WINNER_ORDER, *PAYLOAD)).alias("w")
    out = rows.groupBy(*KEY).agg(best)
    return out.select(*KEY, *[F.col(f"w.{c}").alias(c) for c in CURATED_COLUMNS[len(KEY):]])


def read_curated(spark: SparkSession, target: str) -> DataFrame | None:
    """The curated table as the last complete merge left it, or None."""
    return read_merged(spark, target, CURATED_SCHEMA) if versions(spark, target) else None


def merge_latest(spark: SparkSession, target: str, batch: DataFrame) -> int:
    """Merge raw landed rows into the curated table at ``target``: newer rows
    replace their key, new keys are inserted.  Returns the version number,
    which :func:`changed_rows` takes."""
    version = next_version(spark, target)
    merge_version(spark, target, version, dealt_period_rows(batch), latest_per_period, part_of_year())
    return version


def changed_rows(spark: SparkSession, target: str, version: int) -> DataFrame:
    """The curated rows that a merge inserted or changed in any column.

    ``change`` is ``inserted`` for a new key, else ``updated``.  Putting these
    rows into the table before the merge, by key, gives the one after it.  Only
    the years that the merge wrote are read.
    """
    after = read_merged(spark, target, CURATED_SCHEMA, before=version + 1, changed_in=version)
    before = read_merged(spark, target, CURATED_SCHEMA, before=version, changed_in=version)
    values = [name for name in CURATED_COLUMNS if name not in KEY]
    before = before.select(*KEY, F.struct(*values).alias("earlier"))
    joined = after.join(before, KEY, "left").where(~F.struct(*values).eqNullSafe(F.col("earlier")))
    change = F.when(F.col("earlier").isNull(), "inserted").otherwise("updated")
    return joined.select(*CURATED_COLUMNS, change.alias("change"))
