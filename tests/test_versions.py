"""Tables written by numbered versions: restarts, repeated batches, resumed runs.

All messages are made up for the tests.
"""

from __future__ import annotations

import json
import os

import pytest
from pyspark.sql import functions as F

from arribo.plans import jobs
from arribo.schema import JSON_TOPIC
from arribo.sources.topics import read_topic_files, write_topic_files
from arribo.sources.versions import merge_version, next_version, part_of_month, read_appended, read_merged, write_version
from arribo.streaming import running
from arribo.streaming.sinks import run_to_end, to_merged_table, to_tables

NOW = {"availableNow": True}


def _land(spark, topic: str, payloads: list[str | None], day: str) -> None:
    rows = [(None if text is None else text.encode(), i) for i, text in enumerate(payloads)]
    messages = spark.createDataFrame(rows, "value binary, offset long").withColumns(
        {"topic": F.lit(JSON_TOPIC), "partition": F.lit(0), "timestamp": F.lit(day).cast("timestamp"), "key": F.lit(None).cast("binary"), "timestampType": F.lit(0)}
    )
    messages.write.mode("append").parquet(topic)


def _payload(month: int, total: int) -> str:
    return json.dumps({"Año": "2025", "Mes": str(month), "Nacionalidad": "Alfa", "Total": total})


def test_late_totals_survive_a_restart_and_leave_old_months_alone(spark, workdir):
    topic, table, checkpoint = (os.path.join(workdir, name) for name in ("topic", "table", "checkpoint"))

    def run():
        rows = running.timely_totals(read_topic_files(spark, topic))
        run_to_end(to_merged_table(rows, table, checkpoint, running.summed_totals, part_of_month(), NOW))
        return {row.month_no: row.total_visitantes for row in read_merged(spark, table, running.MONTHLY_TOTALS).collect()}

    _land(spark, topic, [_payload(1, 5), _payload(1, 6), _payload(2, 7)], "2025-03-01")
    assert run() == {1: 11, 2: 7}
    _land(spark, topic, [_payload(1, 100), _payload(2, 1), _payload(5, 2)], "2025-05-31")
    assert run() == {1: 11, 2: 8, 5: 2}
    latest = max(name for name in os.listdir(table) if name.startswith("version="))
    assert {name for name in os.listdir(os.path.join(table, latest)) if name.startswith("part=")} == {"part=202502", "part=202505"}
    assert run() == {1: 11, 2: 8, 5: 2}
    with pytest.raises(FileExistsError):
        to_merged_table(read_topic_files(spark, topic), table, f"{checkpoint}-new", running.summed_totals, part_of_month(), NOW)


def test_a_repeated_batch_adds_nothing(spark, workdir):
    merged, appended = os.path.join(workdir, "merged"), os.path.join(workdir, "appended")
    rows = spark.createDataFrame([(2025, 1, "Alfa", 5), (2025, 1, "Alfa", 6), (9999, 2, None, None)], running.MONTHLY_TOTALS)
    for number in (0, 1, 1):
        merge_version(spark, merged, number, rows, running.summed_totals, part_of_month())
        write_version(rows, appended, number)
    os.makedirs(os.path.join(appended, "version=000000000002-interrupted"))
    found = {row.nationality: row.total_visitantes for row in read_merged(spark, merged, running.MONTHLY_TOTALS).collect()}
    assert found == {"Alfa": 22, None: None}
    assert read_appended(spark, appended, running.MONTHLY_TOTALS).count() == 6
    assert next_version(spark, appended) == 3
    assert read_merged(spark, merged, running.MONTHLY_TOTALS, before=1).count() == 2


def test_each_message_lands_in_one_table(spark, workdir):
    topic, tables, checkpoint = (os.path.join(workdir, name) for name in ("topic", "tables", "checkpoint"))
    for day in ("2025-03-01", "2025-03-02"):
        _land(spark, topic, [_payload(1, 5), "{", None, ""], day)
        run_to_end(to_tables(read_topic_files(spark, topic), tables, checkpoint, running.deal_json_messages, NOW))
    rejected = read_appended(spark, f"{tables}/rejected", running.REJECTED).collect()
    assert sorted(row.reason for row in rejected) == ["empty"] * 2 + ["malformed"] * 2 + ["null"] * 2
    assert [row.total for row in read_appended(spark, f"{tables}/decoded", "offset bigint, total int").collect()] == [5, 5]


def test_publishing_resumes_with_what_the_topic_lacks(spark, workdir):
    columns = ["source_file", "line_no", "year", "month", "nationality", "iso_code", "female", "male", "total", "lat_lon"]
    rows = [("a", i, "2025", "Mayo", "Alfa" if i < 5 else f"N{i}", "008", "1", None, "2", "1.5, 2") for i in range(8)]
    raw = spark.createDataFrame(rows, ", ".join(f"{name} {'long' if name == 'line_no' else 'string'}" for name in columns))
    topic = os.path.join(workdir, "topic")

    def send(messages):
        write_topic_files(messages, topic, JSON_TOPIC)

    jobs.publish(raw.where("line_no IN (0, 1, 6)"), send)
    jobs.publish(raw.where("line_no = 6"), send)
    missing = jobs.resume_publishing(raw, spark.read.parquet(topic), send).collect()
    assert sorted((json.loads(bytes(row.value))["Nacionalidad"], row.copies) for row in missing) == [("Alfa", 3), ("N5", 1), ("N7", 1)]
    assert jobs.resume_publishing(raw, spark.read.parquet(topic), send).count() == 0
    assert spark.read.parquet(topic).count() == 9
