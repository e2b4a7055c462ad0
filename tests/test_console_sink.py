"""The console sink prints the running table after every micro-batch; the
printing happens in the JVM, so the job runs in a child process whose
output is captured."""

from __future__ import annotations

import os
import subprocess
import sys
import textwrap
from pathlib import Path

from tests.conftest import data_dir

ROOT = Path(__file__).resolve().parent.parent


def test_stream_counts_print_every_micro_batch(workdir):
    script = textwrap.dedent(
        f"""
        import sys
        sys.path.insert(0, {str(ROOT)!r})
        from pyspark.sql import SparkSession
        from arribo.plans import jobs
        from arribo.sources.topics import read_topic_files
        spark = (SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false")
                 .config("spark.sql.shuffle.partitions", "2").getOrCreate())
        spark.sparkContext.setLogLevel("ERROR")
        topic = {os.path.join(workdir, "topic")!r}
        lines = spark.read.parquet({os.path.join(data_dir("sf0.001"), "arrival_lines.parquet")!r})
        lines.repartition(2).write.parquet(topic)
        query = jobs.stream_delimited_counts(
            read_topic_files(spark, topic, max_files_per_trigger=1),
            {os.path.join(workdir, "ck")!r},
            trigger={{"availableNow": True}},
            print_rows=500,
            console=True,
        )
        query.awaitTermination()
        spark.stop()
        """
    )
    done = subprocess.run([sys.executable, "-c", script], capture_output=True, text=True, timeout=600)
    assert done.returncode == 0, done.stderr[-2000:]
    out = done.stdout
    assert "Batch: 0" in out and "Batch: 1" in out
    assert "|nationality" in out and "|count|" in out
    assert "Varessia" in out
