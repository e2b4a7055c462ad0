"""Tables kept as numbered writes that nothing changes afterwards.

Each write is a folder ``version=<number>-<attempt>`` and counts once it is
complete.  A repeated write of one number, such as a micro-batch that runs again
after a failure, is another attempt at the same rows, and readers take one
attempt of each number.  So every row counts once, on any storage.

A merged table is cut into parts, one folder each.  A merge reads and writes only
the parts that its rows belong to; the newest version of every part is the table.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from arribo.sources.intermediate import stored

PART = "part"
_VERSION = re.compile(r"version=(\d+)-")


def _list(spark: SparkSession, path: str) -> list[str]:
    jpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark._jsc.hadoopConfiguration())
    return [status.getPath().toString() for status in fs.listStatus(jpath)] if fs.exists(jpath) else []


def versions(spark: SparkSession, path: str) -> dict[int, str]:
    """The folder of one complete attempt at each number, in order."""
    found = {}
    for folder in sorted(_list(spark, path)):
        match = _VERSION.search(folder.rsplit("/", 1)[-1])
        if match and int(match[1]) not in found and any(file.endswith("/_SUCCESS") for file in _list(spark, folder)):
            found[int(match[1])] = folder
    return found


def next_version(spark: SparkSession, path: str) -> int:
    """A number above those of all writes, complete or not."""
    return 1 + max((int(match[1]) for match in map(_VERSION.search, _list(spark, path)) if match), default=0)


def write_version(table: DataFrame, path: str, number: int, partition_by: tuple[str, ...] = ()) -> None:
    """Write ``table`` as an attempt at version ``number``."""
    table.write.partitionBy(*partition_by).parquet(f"{path}/version={number:012d}-{uuid.uuid4().hex}")


def read_appended(spark: SparkSession, path: str, schema: str, numbers: set[int] | None = None) -> DataFrame:
    """All rows written, each version once; only those in ``numbers`` if given."""
    folders = [folder for number, folder in versions(spark, path).items() if numbers is None or number in numbers]
    return spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)


def _parts(spark: SparkSession, path: str, before: int | None) -> dict[str, tuple[int, str]]:
    """The version and folder of each part, leaving out versions from ``before`` on."""
    found = {}
    for number, folder in versions(spark, path).items():
        if before is None or number < before:
            found |= {name.rsplit(f"{PART}=", 1)[1]: (number, name) for name in _list(spark, folder) if f"/{PART}=" in name}
    return found


def read_merged(spark: SparkSession, path: str, schema: str, before: int | None = None, changed_in: int | None = None) -> DataFrame:
    """A merged table as it is, or as it was ``before`` a version.

    With ``changed_in``, only the parts that this version wrote are read.
    """
    parts = _parts(spark, path, before)
    if changed_in is not None:
        wanted = {part for part, (number, _) in _parts(spark, path, changed_in + 1).items() if number == changed_in}
        parts = {part: place for part, place in parts.items() if part in wanted}
    folders = [folder for _, folder in parts.values()]
    return spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)


def merge_version(
    spark: SparkSession, path: str, number: int, rows: DataFrame, combine: Callable[[DataFrame], DataFrame], part: Column
) -> None:
    """Merge ``rows`` into the table at ``path`` as version ``number``.

    ``combine`` reduces rows to those of the table and may be applied to its own
    result again, as a sum or a maximum may.  ``part`` is a column expression
    that says which part a row belongs to; rows of one key share it, and there
    should be no more parts than a folder holds well.
    """
    reduced = stored(combine(rows), "merge")
    wanted = {str(row[0]) for row in reduced.select(part).distinct().collect()}
    if not wanted:
        return
    folders = [folder for name, (_, folder) in _parts(spark, path, number).items() if name in wanted]
    if folders:
        reduced = combine(spark.read.schema(reduced.schema).parquet(*folders).unionByName(reduced))
    write_version(reduced.withColumn(PART, part).hint("rebalance", PART), path, number, (PART,))


def part_of_year(year: str = "year") -> Column:
    """The year itself for years of this and the neighbouring centuries, else 0."""
    return F.when(F.col(year).between(1900, 2100), F.col(year)).otherwise(0)


def part_of_month(year: str = "year", month_no: str = "month_no") -> Column:
    """As :func:`part_of_year`, for each month, as in 202503."""
    return F.when(F.col(year).between(1900, 2100), F.col(year) * 100 + F.col(month_no)).otherwise(0)
