"""Exact removal of byte strings that occur more than once in a corpus.

Every window of WINDOW bytes is assigned to the anchor inside it: the
GRAM-byte string with the smallest hash.  Equal windows have equal anchors, so
only windows around anchors that occur again can repeat.  Neighbouring
windows of one anchor are handled as one stretch of text: equal stretches
repeat as a whole.  Different stretches around one anchor are divided into
pieces whose windows all hold the same CORE bytes, and meet again only where
those are equal too.  What still differs there is compared through a suffix
array, where equal windows stand side by side.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StructField

from arribo.llm.batches import add_columns, free_name, utf8
from arribo.llm.components import stored
from arribo.llm.suffix_array import suffix_array

WINDOW = 200
GRAM = 64
CORE = 166
# Different pieces around one core that one suffix array takes.
GROUP_PIECES = 500
SPANS_PER_BATCH = 10_000

STRETCH = "gram long, whole long, text_key long, first long, last long, anchor long"

_CODES = np.random.default_rng(2).integers(0, 2**63, 256, np.uint64) * np.uint64(2) + np.uint64(1)


def _gram_hashes(data: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the GRAM bytes from each position on."""
    value, width = _CODES[data], 1
    while width < GRAM:
        value = (value[:-width] ^ (value[:-width] >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15) + value[width:]
        width *= 2
    return value ^ (value >> np.uint64(29))


def stretches(text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each anchor: its position and its first and last window start."""
    count = len(text) - WINDOW + 1
    if count < 1:
        return (np.empty(0, np.int64),) * 3
    places = np.arange(len(text) - GRAM + 1, dtype=np.uint64)
    # Of equal hashes the last in the window counts.
    least = (_gram_hashes(np.frombuffer(text, np.uint8)) & np.uint64(0xFFFFFFFF00000000)) | (np.uint64(0xFFFFFFFF) - places)
    span, width = WINDOW - GRAM + 1, 1
    while 2 * width <= span:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    least = np.minimum(least[:count], least[span - width : span - width + count])
    anchors = (np.uint64(0xFFFFFFFF) - (least & np.uint64(0xFFFFFFFF))).astype(np.int64)
    first = np.flatnonzero(np.diff(anchors, prepend=-1))
    return anchors[first], first, np.append(first[1:], count) - 1


def _text_stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    digest = xxhash.xxh3_64_intdigest
    for batch in batches:
        rows = []
        for key, text in zip(batch.column(0).to_pylist(), utf8(batch.column(1))):
            for anchor, first, last in zip(*(column.tolist() for column in stretches(text))):
                whole = digest(text[first : last + WINDOW], anchor - first)
                rows.append((digest(text[anchor : anchor + GRAM]) - 2**63, whole - 2**63, key, first, last, anchor))
        columns = [pa.array(column, pa.int64()) for column in zip(*rows)] or [pa.array([], pa.int64())] * 6
        yield pa.RecordBatch.from_arrays(columns, ["gram", "whole", "text_key", "first", "last", "anchor"])


def _core_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Divide stretches into pieces, with the core in the place of the anchor."""
    digest = xxhash.xxh3_64_intdigest
    width = WINDOW - CORE + 1
    for batch in batches:
        rows = []
        for key, text, parts in zip(batch.column(0).to_pylist(), utf8(batch.column(1)), batch.column(2).to_pylist()):
            for part in parts:
                for core in range(part["anchor"], part["anchor"] - (WINDOW - GRAM) - 1, -width):
                    first, last = max(part["first"], core - width + 1), min(part["last"], core)
                    if first <= last:
                        whole = digest(text[first : last + WINDOW], core - first)
                        rows.append((digest(text[core : core + CORE]) - 2**63, whole - 2**63, key, first, last, core))
        columns = [pa.array(column, pa.int64()) for column in zip(*rows)] or [pa.array([], pa.int64())] * 6
        yield pa.RecordBatch.from_arrays(columns, ["gram", "whole", "text_key", "first", "last", "anchor"])


def _cut_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = [
            (part["gram"], key, part["first"], part["anchor"] - part["first"], text[part["first"] : part["last"] + WINDOW], part["different"])
            for key, text, parts in zip(batch.column(0).to_pylist(), utf8(batch.column(1)), batch.column(2).to_pylist())
            for part in parts
        ]
        kinds = (pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int64())
        columns = [pa.array([row[i] for row in rows], kind) for i, kind in enumerate(kinds)]
        yield pa.RecordBatch.from_arrays(columns, ["gram", "text_key", "first", "core", "piece", "different"])


def _windows_by_core(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Repeated windows of pieces that arrive sorted by their core."""
    rows = itertools.chain.from_iterable(zip(*(column.to_pylist() for column in batch.columns)) for batch in batches)
    spans: list[list[int]] = []
    for _, pieces in itertools.groupby(rows, key=lambda row: row[0]):
        spans += repeated_windows([row[1:] for row in pieces])
        if len(spans) >= SPANS_PER_BATCH:
            yield _span_batch(spans)
            spans = []
    yield _span_batch(spans)


def _span_batch(spans: list[list[int]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_pydict(
        {name: pa.array([span[i] for span in spans], pa.int64()) for i, name in enumerate(("text_key", "start", "end"))}
    )


def repeated_windows(pieces: list[tuple[int, int, int, bytes]]) -> list[list[int]]:
    """Spans of the windows that occur in two of the pieces around one core.

    A piece is the key of its text, its start there, the place of the core in
    it, and its bytes; a span is the key, start and end.  All windows hold the
    core whole, so it is one symbol of the suffix array.
    """
    keys, firsts, cores, texts = zip(*pieces)
    owner, offset, joined = [], [], []
    for number, (text, core) in enumerate(zip(texts, cores)):
        symbols = [*(byte + 1 for byte in text[:core]), 257, *(byte + 1 for byte in text[core + CORE :]), 0]
        joined += symbols
        owner += [number] * len(symbols)
        offset += range(core + 1)
        offset += [len(text)] * (len(symbols) - core - 1)
    found, before, last = set(), None, None
    for start in suffix_array(joined):
        number, begin = owner[start], offset[start]
        if begin + WINDOW <= len(texts[number]):
            window = texts[number][begin : begin + WINDOW]
            if window == before:
                found |= {last, (number, begin)}
            before, last = window, (number, begin)
    spans: list[list[int]] = []
    for number, begin in sorted(found):
        start = firsts[number] + begin
        if (number, begin - 1) in found:
            spans[-1][2] = start + WINDOW
        else:
            spans.append([keys[number], start, start + WINDOW])
    return spans


def _counted_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = [
            (xxhash.xxh3_64_intdigest(text[i : i + WINDOW]) - 2**63, key, first + i)
            for key, first, text in zip(*(batch.column(i).to_pylist() for i in (1, 2, 4)))
            for i in range(len(text) - WINDOW + 1)
        ]
        columns = [pa.array([row[i] for row in rows], pa.int64()) for i in range(3)]
        yield pa.RecordBatch.from_arrays(columns, ["window", "text_key", "start"])


def _equal_and_different(found: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Spans of stretches that occur again, and one of each kind that shares its anchor with others."""
    place = F.xxhash64("text_key", "first")
    wholes = found.groupBy("gram", "whole").agg(
        F.min(place).alias("low"), F.max(place).alias("high"), F.min(F.struct("text_key", "first", "last", "anchor")).alias("one")
    )
    equal = found.join(wholes.where("low < high").select("gram", "whole"), ["gram", "whole"], "left_semi")
    sizes = wholes.groupBy("gram").agg(F.count("*").alias("different")).where("different > 1")
    return (
        equal.select("text_key", F.col("first").alias("start"), (F.col("last") + WINDOW).alias("end")),
        wholes.join(sizes, "gram").select("different", "gram", "one.*"),
    )


def _with_texts(stretches: DataFrame, texts: DataFrame) -> DataFrame:
    parts = F.collect_list(F.struct("gram", "first", "last", "anchor", "different")).alias("parts")
    wanted = stretches.groupBy("text_key").agg(parts)
    return texts.join(wanted, "text_key").dropDuplicates(["text_key"]).select("text_key", "text", "parts")


def remove_repeated_strings(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Add what is left of each text without its repeated strings.

    A byte goes if a string of WINDOW bytes that covers it starts anywhere
    else as well, in the same or another row.  Columns: ``kept``, the bytes
    left in order; ``n_removed``; ``n_spans``, the runs removed.  They replace
    columns of those names.  A null text is empty.  Every copy of a repeated
    row counts as another text.

    Cores with more than GROUP_PIECES different pieces do not fit one suffix
    array; their windows are hashed and counted instead.
    """
    key, parts_removed = free_name(docs, "text_key"), free_name(docs, "removed_parts")
    docs = docs.withColumn(key, F.xxhash64(F.coalesce(F.col(text_col), F.lit(""))))
    texts = docs.select(F.col(key).alias("text_key"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    copies = texts.groupBy("text_key").agg(F.count("*").alias("n"), F.max(F.octet_length("text")).alias("end"))
    copies = copies.where((F.col("n") > 1) & (F.col("end") >= WINDOW)).select("text_key", F.lit(0).cast("long").alias("start"), F.col("end").cast("long"))

    found = texts.mapInArrow(_text_stretches, STRETCH)
    place = F.xxhash64("text_key", "first")
    again = found.groupBy("gram").agg(F.min(place).alias("low"), F.max(place).alias("high")).where("low < high").select("gram")
    equal, different = _equal_and_different(stored(found.join(again, "gram"), "stretches"))
    pieces = stored(_with_texts(different, texts).mapInArrow(_core_pieces, STRETCH), "pieces")
    equal_pieces, different = _equal_and_different(pieces)
    cut = "gram long, text_key long, first long, core long, piece binary, different long"
    cut = stored(_with_texts(different, texts).mapInArrow(_cut_pieces, cut), "different")
    spans = "text_key long, start long, end long"
    # Suffix arrays take time rather than space: many small partitions.
    tasks = 4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    small = cut.where(F.col("different") <= GROUP_PIECES).drop("different").repartition(tasks, "gram")
    small = small.sortWithinPartitions("gram").mapInArrow(_windows_by_core, spans)
    counted = cut.where(F.col("different") > GROUP_PIECES).mapInArrow(_counted_windows, "window long, text_key long, start long")
    place = F.xxhash64("text_key", "start")
    twice = counted.groupBy("window").agg(F.min(place).alias("low"), F.max(place).alias("high")).where("low < high").select("window")
    large = counted.join(twice, "window").select("text_key", "start", (F.col("start") + WINDOW).alias("end"))

    removed = copies.unionByName(equal).unionByName(equal_pieces).unionByName(small).unionByName(large).distinct()
    removed = removed.groupBy(F.col("text_key").alias(key)).agg(F.collect_list(F.struct("start", "end")).alias(parts_removed))
    fields = [StructField("kept", BinaryType()), StructField("n_removed", LongType()), StructField("n_spans", LongType())]

    def compute(batch: pa.RecordBatch):
        column = {name: batch.column(i) for i, name in enumerate(batch.schema.names)}
        left = [_without(text, parts or ()) for text, parts in zip(utf8(column[text_col]), column[parts_removed].to_pylist())]
        return [pa.array([row[i] for row in left], kind) for i, kind in enumerate((pa.binary(), pa.int64(), pa.int64()))]

    return add_columns(docs.join(removed, key, "left"), fields, compute).drop(key, parts_removed)


def _without(text: bytes, parts) -> tuple[bytes, int, int]:
    kept, at, spans = [], 0, 0
    reached = -1
    for start, end in sorted((part["start"], part["end"]) for part in parts):
        if start > reached:
            spans += 1
            kept.append(text[at:start])
        reached = at = max(reached, end)
    kept.append(text[at:])
    left = b"".join(kept)
    return left, len(text) - len(left), spans
