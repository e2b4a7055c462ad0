"""Message topics: Kafka, and topics landed as parquet files.

Decoders and aggregates only need a DataFrame with a binary ``value``
column, so the same query runs on a live Kafka subscription or on message
files landed by a connector.  Kafka needs the ``spark-sql-kafka-0-10``
package that matches the cluster's Spark version on the classpath.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arribo.schema import TOPIC_SCHEMA


def kafka_source_options(
    servers: str,
    topic: str,
    starting_offsets: str = "latest",
    max_offsets_per_trigger: int | None = None,
) -> dict[str, str]:
    """Options of a Kafka subscription to one topic.  ``max_offsets_per_trigger``
    caps the messages of one micro-batch, which bounds every task of it."""
    options = {
        "kafka.bootstrap.servers": servers,
        "subscribe": topic,
        "startingOffsets": starting_offsets,
    }
    if max_offsets_per_trigger:
        options["maxOffsetsPerTrigger"] = str(max_offsets_per_trigger)
    return options


def read_topic(
    spark: SparkSession,
    servers: str,
    topic: str,
    starting_offsets: str = "latest",
    options: Mapping[str, str] | None = None,
    max_offsets_per_trigger: int | None = None,
) -> DataFrame:
    """Subscribe to a Kafka topic as a stream of (key, value, topic,
    partition, offset, timestamp, timestampType)."""
    reader = spark.readStream.format("kafka")
    base = kafka_source_options(servers, topic, starting_offsets, max_offsets_per_trigger)
    opts = {**base, **(options or {})}
    return reader.options(**opts).load()


def write_topic(df: DataFrame, servers: str, topic: str, options: Mapping[str, str] | None = None) -> None:
    """Publish each row's binary ``value`` as one unkeyed Kafka message.

    The write returns after every task's producer has flushed.  Kafka's sink
    is at-least-once: a retried task may send its messages again.
    """
    (
        df.select("value")
        .write.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("topic", topic)
        .options(**(options or {}))
        .save()
    )


def _is_file(spark: SparkSession, path: str) -> bool:
    jpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark._jsc.hadoopConfiguration())
    return fs.exists(jpath) and fs.getFileStatus(jpath).isFile()


def read_topic_files(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream messages landed as parquet files (one file or a folder).

    New files are picked up as they land; the checkpoint of the consuming
    query records which files were read, so a restart neither loses nor
    repeats a message.
    """
    reader = spark.readStream.schema(TOPIC_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if _is_file(spark, path):
        folder, name = path.rstrip("/").rsplit("/", 1)
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def write_topic_files(df: DataFrame, path: str, topic: str, carry: Sequence[str] = ()) -> None:
    """Land the binary ``value`` of each row as a message file in ``path``.

    Messages get the topic name and the write time; the Kafka offset of a
    landed message is unknown, so partition and offset stay NULL.  ``carry``
    columns (for instance the source line) are stored next to the message
    for tracing; topic readers ignore them.
    """
    out = df.select(
        F.lit(None).cast("binary").alias("key"),
        F.col("value").cast("binary"),
        F.lit(topic).alias("topic"),
        F.lit(None).cast("int").alias("partition"),
        F.lit(None).cast("bigint").alias("offset"),
        F.current_timestamp().alias("timestamp"),
        F.lit(0).alias("timestampType"),
        *carry,
    )
    out.write.mode("append").parquet(path)
