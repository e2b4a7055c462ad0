"""Running aggregates over message streams.

The functions take a DataFrame with a binary ``value`` column and work the
same on a stream (``readStream``) and on a batch of messages, so a stream's
final table can be checked against the batch aggregate of the same
messages.  State is one row per group (nationality), kept by Spark's state
store and restored from the checkpoint on restart; payload deduplication
keeps one 32-byte digest per distinct payload.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arribo.functions.messages import (
    decode_delimited_messages,
    decode_json_messages,
    delimited_fields,
    with_delimited_kind,
    with_json_kind,
)
from arribo.functions.parsing import month_number

# Shares in which the copies of one payload are reduced before they meet.
SALTS = 16


def decoded_json_messages(messages: DataFrame) -> DataFrame:
    """partition, offset, timestamp and the decoded JSON fields."""
    return decode_json_messages(messages, ["partition", "offset", "timestamp"])


def decoded_delimited_messages(messages: DataFrame) -> DataFrame:
    """partition, offset, timestamp and the seven delimited fields."""
    return decode_delimited_messages(messages, ["partition", "offset", "timestamp"])


def delimited_counts(messages: DataFrame) -> DataFrame:
    """All-time message count per nationality (the third delimited field,
    NULL when missing).  Every message counts, malformed ones included."""
    nationality = F.get(delimited_fields("value"), 2).alias("nationality")
    return messages.select(nationality).groupBy("nationality").agg(F.count(F.lit(1)).alias("count"))


def json_running_sum(messages: DataFrame) -> DataFrame:
    """All-time sum of ``Total`` per nationality as ``total_visitantes``;
    NULL for a group whose totals are all NULL.  Every message counts."""
    rows = decode_json_messages(messages).select("nationality", "total")
    return rows.groupBy("nationality").agg(F.sum("total").cast("bigint").alias("total_visitantes"))


def distinct_payload_totals(messages: DataFrame) -> DataFrame:
    """As :func:`json_running_sum`, but a resent, byte-identical payload
    counts once, and ``payloads`` counts the distinct payloads per group.

    Payloads are deduplicated on their SHA-256 digest, so the state keeps 32
    bytes per distinct payload rather than the payload itself; all NULL
    payloads are one payload.  Copies are first reduced within SALTS shares
    of the offsets, so a payload resent very often is spread over as many
    tasks.
    """
    digest = F.sha2(F.col("value"), 256).alias("payload_digest")
    salt = F.pmod(F.xxhash64("partition", "offset"), F.lit(SALTS)).alias("salt")
    decoded = decode_json_messages(messages.select("value", digest, salt), ["payload_digest", "salt"])
    rows = decoded.select("payload_digest", "salt", "nationality", "total")
    rows = rows.dropDuplicates(["payload_digest", "salt"]).dropDuplicates(["payload_digest"])
    return rows.groupBy("nationality").agg(
        F.sum("total").cast("bigint").alias("total_visitantes"),
        F.count(F.lit(1)).alias("payloads"),
    )


def monthly_running_visitors(messages: DataFrame) -> DataFrame:
    """All-time visitors and messages per report (year, month number) from a
    JSON topic; NULL year or month (unreadable) are groups of their own."""
    rows = decode_json_messages(messages).select(
        "year", month_number("month").alias("month_no"), "total"
    )
    return rows.groupBy("year", "month_no").agg(
        F.sum("total").cast("bigint").alias("total_visitors"),
        F.count(F.lit(1)).alias("messages"),
    )


def delimited_totals(messages: DataFrame) -> DataFrame:
    """All-time messages and summed totals per nationality of a delimited topic."""
    rows = decode_delimited_messages(messages)
    return rows.groupBy("nationality").agg(F.count(F.lit(1)).alias("messages"), F.sum("total").cast("bigint").alias("total_visitantes"))


REPORT_KEY = ["year", "month_no", "nationality"]
MONTHLY_TOTALS = "year int, month_no int, nationality string, total_visitantes bigint"


def timely_totals(messages: DataFrame, months: int = 3) -> DataFrame:
    """Report month, nationality and total of each JSON message that is in time.

    A message is too late if its report month lies more than ``months`` calendar
    months before the month (UTC) of its own time stamp.  Those without a
    readable year and month are left out too.
    """
    rows = decode_json_messages(messages, ["timestamp"])
    sent = F.date_from_unix_date(F.floor(F.unix_seconds("timestamp") / 86400).cast("int"))
    rows = rows.select("year", month_number("month").alias("month_no"), "nationality", F.col("total").cast("bigint").alias("total_visitantes"), sent.alias("sent"))
    age = F.year("sent").cast("bigint") * 12 + F.month("sent") - F.col("year").cast("bigint") * 12 - F.col("month_no")
    return rows.where(F.col("year").isNotNull() & F.col("month_no").isNotNull() & (age <= months)).drop("sent")


def summed_totals(rows: DataFrame) -> DataFrame:
    """Visitors per report month and nationality; sums add up again."""
    return rows.groupBy(*REPORT_KEY).agg(F.sum("total_visitantes").alias("total_visitantes"))


LATEST_FIGURES = (
    "year int, month_no int, nationality string, female int, male int, total int, timestamp timestamp, partition int, offset bigint"
)


def report_figures(messages: DataFrame) -> DataFrame:
    """The figures of each JSON message that names a month and a nationality."""
    rows = decode_json_messages(messages, ["timestamp", "partition", "offset"])
    rows = rows.withColumn("month_no", month_number("month")).dropna(subset=REPORT_KEY)
    return rows.select(*REPORT_KEY, "female", "male", "total", "timestamp", "partition", "offset")


def latest_figures(rows: DataFrame) -> DataFrame:
    """The figures sent last for each report month and nationality, ties to the
    greatest partition, then offset."""
    sent, figures = ["timestamp", "partition", "offset"], ["female", "male", "total"]
    last = rows.groupBy(*REPORT_KEY).agg(F.max(F.struct(*sent, *figures)).alias("last"))
    return last.select(*REPORT_KEY, *[F.col(f"last.{name}").alias(name) for name in figures + sent])


PLACE = ["topic", "partition", "offset"]
REJECTED = "topic string, partition int, offset bigint, reason string, value binary"


def deal_json_messages(messages: DataFrame) -> dict[str, DataFrame]:
    """``decoded`` JSON messages, and ``rejected`` ones with the reason."""
    kinds = _judged_once(with_json_kind(messages.withColumn("payload", F.col("value")), [*PLACE, "timestamp", "payload"]))
    return {"decoded": decode_json_messages(_good(kinds), [*PLACE, "timestamp"]), "rejected": _rejected(kinds)}


def deal_delimited_messages(messages: DataFrame) -> dict[str, DataFrame]:
    """``decoded`` delimited messages, and ``rejected`` ones with the reason."""
    kinds = _judged_once(with_delimited_kind(messages.withColumn("payload", F.col("value")), [*PLACE, "timestamp", "payload"]))
    return {"decoded": decode_delimited_messages(_good(kinds), [*PLACE, "timestamp"]), "rejected": _rejected(kinds)}


def _judged_once(kinds: DataFrame) -> DataFrame:
    """The same rows, with ``kind`` as a generated column.

    Spark moves a filter on a computed column below it and then parses the
    payload anew for each mention of a field; one on a generated column stays.
    """
    return kinds.select(*PLACE, "timestamp", "payload", F.explode(F.array("kind")).alias("kind"))


def _good(kinds: DataFrame) -> DataFrame:
    return kinds.where("kind = 'ok'").withColumnRenamed("payload", "value")


def _rejected(kinds: DataFrame) -> DataFrame:
    return kinds.where("kind <> 'ok'").select(*PLACE, F.col("kind").alias("reason"), F.col("payload").alias("value"))
