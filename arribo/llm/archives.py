"""WARC files of web pages, and audits of their replicas by hash trees.

Every record is hashed at its place, a file and an offset in it; each node of
the tree hashes a range of places below it, up to one root.  Two replicas are
compared at their roots, and only ranges whose hashes differ are followed down
to the damaged records.

A lost or longer record shifts all records behind it.  So the places of the
first replica are the index of both: a record of the second is hashed where the
index has its id, and only records that the index lacks keep their own place.
"""

from __future__ import annotations

import datetime as dt
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from arribo.llm.batches import utf8
from arribo.llm.components import stored

# Bits of a place that the offset takes, and those that the lowest ranges and
# each level above them cover.
OFFSET_BITS = 40
RANGE_BITS = 16
LEVEL_BITS = 6

_START = "WARC/1.1\r\n"
_BETWEEN = "\r\n\r\n"
_SEPARATOR = f"{_BETWEEN}{_START}"
_LENGTH = re.compile(rb"(?:^|\r\n)Content-Length: ([0-9]{1,18})(?:\r\n|$)")
_PAGE = re.compile(rb"<urn:page:([0-9]{1,18})>")
_URL = re.compile(rb"\r\nWARC-Target-URI: ([^\r\n]*)")


def write_warc(pages: DataFrame, path: str, date: dt.datetime) -> None:
    """Write page_id, url and html as gzip-compressed WARC resource records.

    ``date`` is when the pages were fetched (UTC).  Each task writes a file of its
    own.  A null url or page is written empty, a null id as a record without one.
    """
    html, url = F.coalesce("html", F.lit("")), F.coalesce("url", F.lit(""))
    head = F.concat(
        F.lit(f"{_START}WARC-Type: resource\r\nWARC-Record-ID: <urn:page:"), F.coalesce(F.col("page_id").cast("string"), F.lit("")),
        F.lit(f">\r\nWARC-Date: {date:%Y-%m-%dT%H:%M:%SZ}\r\nWARC-Target-URI: "), F.regexp_replace(url, r"[\r\n]", ""),
        F.lit("\r\nContent-Type: text/html\r\nContent-Length: "), F.octet_length(html).cast("string"), F.lit(_BETWEEN),
    )
    pages.select(F.concat(head, html).alias("value")).write.option("lineSep", _BETWEEN).option("compression", "gzip").text(path)


def _whole_records(parts: Iterator[tuple[str, bytes]]) -> Iterator[tuple[str, int, bytes]]:
    """File, offset and bytes of each record, from what stands between marks.

    A page may hold the mark of a new record itself.  Parts are joined where that
    gives just the length in the record's header; otherwise each is a record.
    """
    file, offset, waiting, missing = None, 0, [], 0

    def ended() -> Iterator[tuple[str, int, bytes]]:
        nonlocal offset
        for record in [_SEPARATOR.encode().join(waiting)] if missing == 0 else waiting:
            yield file, offset, record
            offset += len(_SEPARATOR) + len(record)

    for name, part in parts:
        if name != file:
            yield from ended() if waiting else ()
            file, offset, waiting, part = name, 0, [], part.removeprefix(_START.encode())
        elif missing >= len(_SEPARATOR) + len(part):
            waiting.append(part)
            missing -= len(_SEPARATOR) + len(part)
            continue
        elif missing > 0 and missing + len(_BETWEEN) == len(_SEPARATOR) + len(part) and part.endswith(_BETWEEN.encode()):
            waiting.append(part[: -len(_BETWEEN)])
            missing = 0
            continue
        yield from ended() if waiting else ()
        head, _, body = part.partition(_BETWEEN.encode())
        length = _LENGTH.search(head)
        missing = max(0, int(length[1]) - len(body)) if length else 0
        # Only the last record of a file still has its end behind it.
        if length and len(body) == int(length[1]) + len(_BETWEEN) and body.endswith(_BETWEEN.encode()):
            part = part[: -len(_BETWEEN)]
        waiting = [part]
    yield from ended() if waiting else ()


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    parts = ((name, part) for batch in batches for name, part in zip(batch.column(0).to_pylist(), utf8(batch.column(1))))
    rows: list[tuple] = []
    size = 0

    def batch() -> pa.RecordBatch:
        kinds = {"file": pa.string(), "offset": pa.int64(), "page_id": pa.int64(), "url": pa.string(), "html": pa.string(), "record": pa.string()}
        return pa.RecordBatch.from_arrays([pa.array([row[i] for row in rows], kind) for i, kind in enumerate(kinds.values())], list(kinds))

    for file, offset, record in _whole_records(parts):
        head, _, html = record.partition(_BETWEEN.encode())
        page, url = _PAGE.search(head), _URL.search(head)
        rows.append((file, offset, int(page[1]) if page else None, url[1].decode() if url else "", html.decode(), record.decode()))
        size += len(record)
        if size > 8_000_000:
            yield batch()
            rows, size = [], 0
    yield batch()


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """The records of gzip-compressed WARC files of :func:`write_warc`.

    Columns: ``file`` and ``offset``, where the record begins in the uncompressed
    file; page_id, url, html; and ``record``, all of it.  Each file is read by one
    task, record by record.
    """
    raw = spark.read.option("lineSep", _SEPARATOR).text(path).select("_metadata.file_name", "value")
    return raw.mapInArrow(_read, "file string, offset long, page_id long, url string, html string, record string")


def record_digests(records: DataFrame) -> DataFrame:
    """page_id, ``copy`` (repeated ids are counted), ``place`` and digest of each record."""
    digests = stored(records.select("file", "offset", "page_id", F.sha2(F.col("record").cast("binary"), 256).alias("digest")), "digests")
    # One row for each file, in one task.
    files = digests.select("file").distinct().withColumn("number", F.row_number().over(Window.orderBy("file")).cast("long"))
    placed = digests.join(files, "file").withColumn("place", F.shiftleft("number", OFFSET_BITS) + F.col("offset"))
    copy = F.when(F.col("page_id").isNotNull(), F.row_number().over(Window.partitionBy("page_id", F.when(F.col("page_id").isNull(), F.col("place"))).orderBy("place")))
    return stored(placed.select("page_id", copy.alias("copy"), "place", "digest"), "places")


def at_index_places(digests: DataFrame, index: DataFrame) -> DataFrame:
    """Digests at the places that the index has for their ids."""
    places = index.where("page_id IS NOT NULL").select("page_id", "copy", F.col("place").alias("indexed"))
    joined = digests.join(places, ["page_id", "copy"], "left")
    return stored(joined.select("page_id", "copy", F.coalesce("indexed", "place").alias("place"), "digest"), "places")


def hash_tree(digests: DataFrame) -> list[DataFrame]:
    """Levels (node, digest) of the hashes of ranges of places, up to one root."""
    nodes = digests.select(F.shiftright("place", RANGE_BITS).alias("node"), F.concat_ws(":", "place", "page_id", "digest").alias("digest"))
    levels = [stored(_hashed(nodes), "tree")]
    while levels[-1].where("node <> 0").limit(1).count():
        above = levels[-1].select(F.shiftright("node", LEVEL_BITS).alias("node"), F.concat_ws(":", "node", "digest").alias("digest"))
        levels.append(stored(_hashed(above), "tree"))
    return levels


def _hashed(children: DataFrame) -> DataFrame:
    return children.groupBy("node").agg(F.sha2(F.array_join(F.sort_array(F.collect_list("digest")), ",").cast("binary"), 256).alias("digest"))


def damaged_records(first: DataFrame, second: DataFrame) -> DataFrame:
    """The records that differ between two replicas, from their records.

    Columns: ``page_id``, null for records without one; ``first_digest`` and
    ``second_digest``, null where that replica lacks the record; ``file_number``
    and ``offset``, its place.  Equal roots end the audit.
    """
    index = record_digests(first)
    replicas = [index, at_index_places(record_digests(second), index)]
    trees = [hash_tree(replica) for replica in replicas]
    depth = max(map(len, trees))
    open_nodes = None
    for level in reversed(range(depth)):
        sides = [tree[level] if level < len(tree) else tree[-1].limit(0) for tree in trees]
        if open_nodes is not None:
            sides = [side.join(open_nodes, F.shiftright(side["node"], LEVEL_BITS) == open_nodes["above"], "left_semi") for side in sides]
        both = sides[0].withColumnRenamed("digest", "first_digest").join(sides[1].withColumnRenamed("digest", "second_digest"), "node", "full")
        open_nodes = stored(both.where("NOT first_digest <=> second_digest").select(F.col("node").alias("above")), "differing")
    names = ["page_id", "copy", "place"]
    sides = [
        replica.join(open_nodes, F.shiftright("place", RANGE_BITS) == F.col("above"), "left_semi").select(F.struct(*names).alias("record"), F.col("digest").alias(name))
        for replica, name in zip(replicas, ("first_digest", "second_digest"))
    ]
    both = sides[0].join(sides[1], sides[0]["record"].eqNullSafe(sides[1]["record"]), "full")
    record = F.coalesce(sides[0]["record"], sides[1]["record"])
    differing = both.where("NOT first_digest <=> second_digest").select(record.alias("record"), "first_digest", "second_digest")
    place = F.col("record.place")
    return differing.select(
        "record.page_id", "first_digest", "second_digest", F.shiftright(place, OFFSET_BITS).alias("file_number"),
        (place - F.shiftleft(F.shiftright(place, OFFSET_BITS), OFFSET_BITS)).alias("offset"),
    )
