"""Intermediate tables in the shared checkpoint folder, and rows in bounded shares."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame

from arribo.session import fresh_dir

# Rows that one task groups or sorts at a time.
SHARE = 500_000


def stored(frame: DataFrame, purpose: str) -> DataFrame:
    """Write a table and read it back.

    The planner then knows its true size, so that a join broadcasts it only
    if it is small, and a lost executor costs no recomputation.
    """
    path = fresh_dir(frame.sparkSession, purpose)
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def in_shares(frame: DataFrame, rows: int, *by: Column | str) -> DataFrame:
    """Deal ``frame``, which has about ``rows`` rows, to tasks by the values of ``by``.

    The number of tasks grows with the rows, so that what one task holds to
    group its share does not, however large the files or the table are.
    """
    return frame.repartition(max(1, -(-rows // SHARE)), *by)
