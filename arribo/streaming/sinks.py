"""Sinks and runners for streaming queries.

- :func:`to_console` prints the whole running table after every
  micro-batch.
- :func:`to_memory_table` keeps the running table as a named in-memory
  table on the driver.  It suits aggregates with few groups only; the
  driver holds the whole result.
- :func:`to_snapshot_table` writes the whole running table as a new parquet
  snapshot after every micro-batch; :func:`read_snapshot` reads the newest
  one.  Nothing is held on the driver and nothing is overwritten.
- :func:`to_append_table` appends rows to a parquet folder.  Spark's file
  sink commits each micro-batch once in its log, so with a checkpoint a
  restarted query neither loses nor repeats a message.
- :func:`to_merged_table` merges every micro-batch into a stored table by key;
  the table is all the state there is.
- :func:`to_tables` deals the messages of one stream to several tables.

Every query takes a checkpoint folder, which must be on storage shared by
the cluster.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from arribo.operators.analysis import top_rows
from arribo.sources.versions import merge_version, versions, write_version

_EPOCH = re.compile(r"epoch=(\d+)-")


def _writer(sdf: DataFrame, mode: str, checkpoint: str, trigger: dict | None):
    w = sdf.writeStream.outputMode(mode).option("checkpointLocation", checkpoint)
    return w.trigger(**trigger) if trigger else w


def to_console(
    sdf: DataFrame, checkpoint: str, num_rows: int = 20, trigger: dict | None = None
) -> StreamingQuery:
    """Print the whole aggregate (``num_rows`` rows of it) after every
    micro-batch."""
    w = _writer(sdf, "complete", checkpoint, trigger).format("console")
    return w.option("numRows", str(num_rows)).option("truncate", "false").start()


def to_memory_table(sdf: DataFrame, name: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Keep the whole aggregate as the in-memory table ``name``."""
    return _writer(sdf, "complete", checkpoint, trigger).format("memory").queryName(name).start()


def to_snapshot_table(
    sdf: DataFrame,
    path: str,
    checkpoint: str,
    trigger: dict | None = None,
    echo: Callable[[DataFrame], None] | None = None,
    keep_last: int | None = None,
    finish: Callable[[DataFrame], DataFrame] | None = None,
) -> StreamingQuery:
    """Write the whole aggregate after every micro-batch as a new snapshot
    folder ``path/epoch=<batch>-<attempt>``, after ``finish`` has turned it into
    the table to keep, if given; ``echo`` is called with each
    snapshot as written (for instance to print it), so the micro-batch is
    not computed a second time.

    With ``keep_last``, a long-running query removes the older snapshots it
    wrote itself in this run, keeping the newest ``keep_last``; snapshots of
    earlier runs are never touched.

    Batches are numbered by the checkpoint.  A new checkpoint would start
    again below the snapshots of an earlier one, so it needs a new ``path``.
    """
    spark = sdf.sparkSession
    if _latest_snapshot(spark, path) and not _exists(spark, f"{checkpoint}/metadata"):
        raise FileExistsError(f"{path} holds the table of another checkpoint than {checkpoint}")
    written: list[str] = []

    def write_snapshot(batch: DataFrame, batch_id: int) -> None:
        target = f"{path}/epoch={batch_id:012d}-{uuid.uuid4().hex}"
        (finish(batch) if finish else batch).write.mode("errorifexists").parquet(target)
        written.append(target)
        if echo is not None:
            echo(batch.sparkSession.read.parquet(target))
        if keep_last:
            while len(written) > keep_last:
                _remove_own_folder(batch.sparkSession, written.pop(0))

    return _writer(sdf, "complete", checkpoint, trigger).foreachBatch(write_snapshot).start()


def _remove_own_folder(spark: SparkSession, folder: str) -> None:
    jpath = spark._jvm.org.apache.hadoop.fs.Path(folder)
    jpath.getFileSystem(spark._jsc.hadoopConfiguration()).delete(jpath, True)


def _exists(spark: SparkSession, path: str) -> bool:
    jpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark._jsc.hadoopConfiguration()).exists(jpath)


def _latest_snapshot(spark: SparkSession, path: str) -> str | None:
    jvm = spark._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark._jsc.hadoopConfiguration())
    if not fs.exists(jpath):
        return None
    best = None
    for status in fs.listStatus(jpath):
        m = _EPOCH.search(status.getPath().getName())
        if m and fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
            epoch = int(m.group(1))
            if best is None or epoch > best[0]:
                best = (epoch, status.getPath().toString())
    return best[1] if best else None


def read_snapshot(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    """The newest complete snapshot written by :func:`to_snapshot_table`;
    an empty table of ``schema`` when there is none yet."""
    latest = _latest_snapshot(spark, path)
    if latest is None:
        if schema is None:
            raise FileNotFoundError(f"no snapshot under {path}")
        return spark.createDataFrame([], schema)
    return spark.read.parquet(latest)


def to_append_table(
    sdf: DataFrame,
    path: str,
    checkpoint: str,
    trigger: dict | None = None,
    partition_by: Sequence[str] = (),
) -> StreamingQuery:
    """Append rows to a parquet folder, exactly once per message."""
    w = _writer(sdf, "append", checkpoint, trigger).format("parquet").option("path", path)
    if partition_by:
        w = w.partitionBy(*partition_by)
    return w.start()


def _own_checkpoint(spark: SparkSession, path: str, checkpoint: str) -> None:
    """Micro-batches are numbered by the checkpoint, so a table belongs to one."""
    if versions(spark, path) and not _exists(spark, f"{checkpoint}/metadata"):
        raise FileExistsError(f"{path} holds the table of another checkpoint than {checkpoint}")


def to_merged_table(
    sdf: DataFrame,
    path: str,
    checkpoint: str,
    combine: Callable[[DataFrame], DataFrame],
    part: Column,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Merge every micro-batch into the table at ``path``, once each.

    ``combine`` reduces rows to one for each key, and its own results again;
    ``part`` is the part of the table that a row belongs to.  A micro-batch
    touches only the parts of its rows, and no state is held outside the table:
    parts that no message belongs to any more cost nothing and stay.  Read the
    table with :func:`arribo.sources.versions.read_merged`.
    """
    _own_checkpoint(sdf.sparkSession, path, checkpoint)

    def merge(batch: DataFrame, batch_id: int) -> None:
        merge_version(batch.sparkSession, path, batch_id, batch, combine, part)

    return _writer(sdf, "append", checkpoint, trigger).foreachBatch(merge).start()


def to_tables(
    sdf: DataFrame,
    path: str,
    checkpoint: str,
    deal: Callable[[DataFrame], dict[str, DataFrame]],
    trigger: dict | None = None,
) -> StreamingQuery:
    """Append each micro-batch to several tables, ``path/<name>``, once each.

    ``deal`` gives the rows of every table.  A micro-batch that failed between
    two tables is written again as a whole, and readers take one attempt.  Read a
    table with :func:`arribo.sources.versions.read_appended`.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            for name, rows in deal(batch).items():
                write_version(rows, f"{path}/{name}", batch_id)
        finally:
            batch.unpersist()

    return _writer(sdf, "append", checkpoint, trigger).foreachBatch(write).start()


def live_top(table: DataFrame, col: str, k: int = 20, ties: Sequence[str] = ()) -> DataFrame:
    """The ``k`` rows of a running table with the largest ``col`` (NULL
    last), ties by ``ties`` ascending with NULL last."""
    return top_rows(table, col, k, ties=ties, rank=None)


def watch(
    query: StreamingQuery,
    refresh: Callable[[], None],
    every_seconds: float = 5.0,
) -> None:
    """Call ``refresh`` every ``every_seconds`` while ``query`` is active,
    and once more after it ends; raise the error of a query that failed."""
    while not query.awaitTermination(every_seconds):
        refresh()
    run_to_end(query)
    refresh()


def run_to_end(query: StreamingQuery) -> None:
    """Wait for a query started with an ``availableNow`` trigger, raising
    its error if it failed."""
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))
