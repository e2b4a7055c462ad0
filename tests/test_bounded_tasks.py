"""Work that a task does on whole rows or payloads stays bounded as tables grow."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from arribo.operators import curation, quality
from arribo.plans import jobs
from arribo.schema import RAW_COLUMNS, TOPIC_SCHEMA
from arribo.sources import intermediate
from arribo.streaming import running

ROWS = 20_000


def _rows(spark):
    """Made-up landed rows, each its own, of 500 nationalities."""
    values = {name: F.lit("1").alias(name) for name in RAW_COLUMNS} | {
        "line_no": F.col("id").alias("line_no"),
        "loaded_at": F.timestamp_seconds("id").alias("loaded_at"),
        "year": F.lit("2020").alias("year"),
        "nationality": F.concat(F.lit("N"), F.col("id") % 500).alias("nationality"),
    }
    return spark.range(ROWS).select(*values.values())


def _most_in_a_task(rows):
    return rows.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]


def test_distinct_rows_are_found_in_small_shares(spark, monkeypatch):
    monkeypatch.setattr(intermediate, "SHARE", 1000)
    rows = _rows(spark)
    distinct = quality.dedup_rows(rows.unionByName(rows.where("line_no < 10")))
    assert distinct.count() == ROWS
    assert _most_in_a_task(distinct) < 1500


def test_copies_are_counted_in_small_shares(spark, monkeypatch):
    monkeypatch.setattr(intermediate, "SHARE", 1000)
    rows = _rows(spark)
    copies = quality.duplicate_rows(rows.unionByName(rows))
    assert copies.where("copies = 2").count() == copies.count() == ROWS
    assert _most_in_a_task(copies) < 1000


def test_winners_are_chosen_in_small_shares(spark, monkeypatch):
    monkeypatch.setattr(intermediate, "SHARE", 1000)
    dealt = curation.dealt_period_rows(_rows(spark))
    assert dealt.count() == ROWS
    assert _most_in_a_task(dealt) < 2000


@pytest.mark.parametrize("deal, parse", [(running.deal_json_messages, "from_json("), (running.deal_delimited_messages, "split(")])
def test_payloads_are_parsed_once_to_judge_and_once_to_decode(spark, deal, parse):
    for table in deal(spark.createDataFrame([], TOPIC_SCHEMA)).values():
        assert table._jdf.queryExecution().optimizedPlan().toString().count(parse) <= 2


def test_only_payloads_that_differ_are_compared_as_json(spark):
    """Made-up messages: one sent as it is, one with its keys in another order."""
    rows = spark.createDataFrame([('{"a":1,"b":2}',), ('{"a":3,"b":4}',), ('{"a":5}',), ('{"a":5}',)], "value string")
    sent = spark.createDataFrame([('{"a":1,"b":2}',), ('{"b":4,"a":3}',), ('{"a":5}',)], "value string")
    rows, sent = (side.select(F.col("value").cast("binary")).localCheckpoint() for side in (rows, sent))
    missing = jobs.missing_messages(rows, sent)
    assert [(bytes(row["value"]), row["copies"]) for row in missing.collect()] == [(b'{"a":5}', 1)]
    plan = missing._jdf.queryExecution().optimizedPlan().toString()
    assert 0 < plan.rindex("parseJson") < plan.rindex("Aggregate")
