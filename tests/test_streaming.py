"""Streams over landed message files: the final table equals the batch
aggregate of the same messages, including after a restart from the
checkpoint with new files."""

from __future__ import annotations

import json
import os

from pyspark.sql import functions as F

from arribo.plans import jobs
from arribo.sources.tables import read_table
from arribo.sources.topics import read_topic_files
from arribo.streaming import running
from arribo.streaming.sinks import read_snapshot, run_to_end, to_append_table, to_snapshot_table
from tests.conftest import data_dir

AVAILABLE_NOW = {"availableNow": True}


def _land_in_parts(spark, table, target, parts):
    """Write the messages as ``parts`` groups of files; returns the folders."""
    messages = read_table(spark, data_dir("odd"), table).withColumn("part", F.col("offset") % parts)
    folders = []
    for p in range(parts):
        folder = os.path.join(target, f"part-{p}")
        messages.where(F.col("part") == p).drop("part").repartition(3).write.parquet(folder)
        folders.append(folder)
    return folders


def _stage(src_folders, topic_dir):
    """Move landed message files into the topic folder, as a connector would."""
    os.makedirs(topic_dir, exist_ok=True)
    for folder in src_folders:
        for name in os.listdir(folder):
            if name.endswith(".parquet"):
                os.link(os.path.join(folder, name), os.path.join(topic_dir, f"{os.path.basename(folder)}-{name}"))


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda r: tuple((v is None, str(v)) for v in r))


def test_running_sum_survives_restart(spark, workdir):
    parts = _land_in_parts(spark, "arrival_messages", os.path.join(workdir, "landed"), 3)
    topic = os.path.join(workdir, "topic")
    table, checkpoint = os.path.join(workdir, "table"), os.path.join(workdir, "ck")

    _stage(parts[:2], topic)
    sums = running.json_running_sum(read_topic_files(spark, topic, max_files_per_trigger=1))
    run_to_end(to_snapshot_table(sums, table, checkpoint, AVAILABLE_NOW))
    first = read_snapshot(spark, table)

    _stage(parts[2:], topic)
    sums = running.json_running_sum(read_topic_files(spark, topic, max_files_per_trigger=1))
    run_to_end(to_snapshot_table(sums, table, checkpoint, AVAILABLE_NOW))
    final = read_snapshot(spark, table)

    batch = running.json_running_sum(read_table(spark, data_dir("odd"), "arrival_messages"))
    assert _rows(final) == _rows(batch)
    assert _rows(first) != _rows(final)


def test_distinct_payloads_counted_once_across_restarts(spark, workdir):
    parts = _land_in_parts(spark, "arrival_messages", os.path.join(workdir, "landed"), 2)
    topic = os.path.join(workdir, "topic")
    table, checkpoint = os.path.join(workdir, "table"), os.path.join(workdir, "ck")
    for chunk in (parts[:1], parts[1:]):
        _stage(chunk, topic)
        sums = running.distinct_payload_totals(read_topic_files(spark, topic, max_files_per_trigger=1))
        run_to_end(to_snapshot_table(sums, table, checkpoint, AVAILABLE_NOW))
    final = read_snapshot(spark, table)
    payloads = {r["value"] and bytes(r["value"]) for r in read_table(spark, data_dir("odd"), "arrival_messages").select("value").collect()}
    assert _rows(final) == sorted(_python_totals(payloads), key=lambda r: tuple((v is None, str(v)) for v in r))


def _python_totals(payloads):
    """Brute force with Python's json module: sum and count per nationality."""
    groups = {}
    for p in payloads:
        nationality = total = None
        try:
            obj = json.loads(p.decode("utf-8")) if p else None
        except ValueError:
            obj = None
        if isinstance(obj, dict):
            n, t = obj.get("Nacionalidad"), obj.get("Total")
            nationality = n if isinstance(n, str) else None
            total = t if isinstance(t, int) and not isinstance(t, bool) and -(2**31) <= t < 2**31 else None
        s, c = groups.get(nationality, (None, 0))
        groups[nationality] = (s if total is None else (s or 0) + total, c + 1)
    return [(k, v[0], v[1]) for k, v in groups.items()]


def test_append_table_lands_each_message_once(spark, workdir):
    parts = _land_in_parts(spark, "arrival_lines", os.path.join(workdir, "landed"), 2)
    topic = os.path.join(workdir, "topic")
    table, checkpoint = os.path.join(workdir, "table"), os.path.join(workdir, "ck")
    for chunk in (parts[:1], parts[1:], []):
        _stage(chunk, topic)
        decoded = running.decoded_delimited_messages(read_topic_files(spark, topic, max_files_per_trigger=1))
        run_to_end(to_append_table(decoded, table, checkpoint, AVAILABLE_NOW))
    out = spark.read.parquet(table)
    total = read_table(spark, data_dir("odd"), "arrival_lines").count()
    assert out.count() == total
    assert out.select("partition", "offset").distinct().count() == total


def test_delimited_counts_job_prints_and_stores(spark, workdir):
    topic = os.path.join(workdir, "topic")
    _stage(_land_in_parts(spark, "arrival_lines", os.path.join(workdir, "landed"), 2), topic)
    table = os.path.join(workdir, "table")
    query = jobs.stream_delimited_counts(
        read_topic_files(spark, topic), os.path.join(workdir, "ck"), table, AVAILABLE_NOW, print_rows=5
    )
    run_to_end(query)
    counts = read_snapshot(spark, table)
    lines = read_table(spark, data_dir("odd"), "arrival_lines")
    assert counts.agg(F.sum("count")).first()[0] == lines.count()
    assert _rows(counts) == _rows(running.delimited_counts(lines))


def test_leaderboard_memory_table(spark, workdir):
    topic = os.path.join(workdir, "topic")
    _stage(_land_in_parts(spark, "arrival_messages", os.path.join(workdir, "landed"), 2), topic)
    name = "top_paises_test"
    query = jobs.stream_leaderboard(read_topic_files(spark, topic), os.path.join(workdir, "ck"), name=name, trigger=AVAILABLE_NOW, in_memory=True)
    run_to_end(query)
    live = jobs.leaderboard(spark.table(name), 20).collect()
    batch = jobs.leaderboard(running.json_running_sum(read_table(spark, data_dir("odd"), "arrival_messages")), 20).collect()
    assert [tuple(r) for r in live] == [tuple(r) for r in batch]
    totals = [r["total_visitantes"] for r in live]
    non_null = [t for t in totals if t is not None]
    assert non_null == sorted(non_null, reverse=True)


def test_leaderboard_snapshot_table_as_live_view(spark, workdir):
    topic = os.path.join(workdir, "topic")
    _stage(_land_in_parts(spark, "arrival_messages", os.path.join(workdir, "landed"), 2), topic)
    table = os.path.join(workdir, "table")
    assert jobs.publish_live_table(spark, table, "top_paises_empty").count() == 0
    query = jobs.stream_leaderboard(read_topic_files(spark, topic), os.path.join(workdir, "ck"), table, trigger=AVAILABLE_NOW)
    run_to_end(query)
    jobs.publish_live_table(spark, table, "top_paises_view")
    live = spark.sql(jobs.live_leaderboard_sql("top_paises_view", 20)).collect()
    batch = jobs.leaderboard(running.json_running_sum(read_table(spark, data_dir("odd"), "arrival_messages")), 20).collect()
    assert [tuple(r) for r in live] == [tuple(r) for r in batch]


def test_snapshot_retention_touches_only_this_runs_folders(spark, workdir):
    parts = _land_in_parts(spark, "arrival_messages", os.path.join(workdir, "landed"), 4)
    topic, table, checkpoint = (os.path.join(workdir, n) for n in ("topic", "table", "ck"))
    _stage(parts[:1], topic)
    sums = running.json_running_sum(read_topic_files(spark, topic, max_files_per_trigger=1))
    run_to_end(to_snapshot_table(sums, table, checkpoint, AVAILABLE_NOW))
    first_run = set(os.listdir(table))
    _stage(parts[1:], topic)
    sums = running.json_running_sum(read_topic_files(spark, topic, max_files_per_trigger=1))
    run_to_end(to_snapshot_table(sums, table, checkpoint, AVAILABLE_NOW, keep_last=2))
    after = set(os.listdir(table))
    assert first_run <= after
    assert len(after - first_run) == 2
    batch = running.json_running_sum(read_table(spark, data_dir("odd"), "arrival_messages"))
    assert _rows(read_snapshot(spark, table)) == _rows(batch)
