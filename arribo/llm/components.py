"""Connected components of a link table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arribo.session import fresh_dir


def stored(frame: DataFrame, purpose: str) -> DataFrame:
    """Write a table to the shared checkpoint folder and read it back."""
    spark = frame.sparkSession
    path = fresh_dir(spark, purpose)
    frame.write.parquet(path)
    return spark.read.schema(frame.schema).parquet(path)


def connected_components(links: DataFrame) -> DataFrame:
    """Columns (node, root) for every node of ``links`` but the roots.

    ``links`` has long columns ``a`` and ``b``; a root is the smallest node
    of its component.  Each round points the larger neighbours of every node
    at its smallest neighbour, then does the same among smaller neighbours,
    until no link changes.  Nothing but two totals a round reaches the driver.
    """
    links = stored(_pointing_down(links), "links")
    total = _digest(links)
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
        outer = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        outer = _pointing_down(outer)
        least = outer.groupBy("a").agg(F.min("b").alias("low"))
        inner = outer.join(least, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        links = stored(_pointing_down(inner.unionByName(least.select("a", F.col("low").alias("b")))), "links")
        before, total = total, _digest(links)
        if total == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root"))


def _pointing_down(links: DataFrame) -> DataFrame:
    return links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def _digest(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
