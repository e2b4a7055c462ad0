"""Removal of passages that repeat across documents, by content-defined chunks.

A gear hash rolls over the bytes of each text and cuts a chunk wherever the
hash of the last GEAR_WINDOW bytes has its low bits at zero.  Cuts depend on
the text around them alone, so a passage falls into the same chunks wherever
it stands.  Each distinct chunk keeps one document as its owner; every other
document loses the chunk where it is part of a repeated run.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField

from arribo.llm.batches import add_columns, free_name, utf8

GEAR_WINDOW = 16
CUT_MASK = np.uint32(15)
MIN_CHUNK = 8
LONG_CHUNK = 1024
# Shorter repeats are common phrases and stay.
MIN_REMOVED = 120

_GEAR = np.random.default_rng(9).integers(0, 2**32, 256, np.uint64).astype(np.uint32)


def gear_hash(data: np.ndarray) -> np.ndarray:
    """The gear hash of the last GEAR_WINDOW bytes at each position.

    Each step doubles the window: the hash of the older half is shifted by
    as many bits as the newer half has bytes.
    """
    value = _GEAR[data]
    width = 1
    while width < GEAR_WINDOW:
        value[width:] += value[:-width] << np.uint32(width)
        width *= 2
    return value >> np.uint32(GEAR_WINDOW - 1)


def chunk_ends(text: bytes) -> list[int]:
    """Ends of the content-defined chunks of a text, at character boundaries."""
    data = np.frombuffer(text, np.uint8)
    hashes, whole = gear_hash(data)[:-1], (data[1:] & 0xC0) != 0x80
    natural = np.flatnonzero((hashes & CUT_MASK == 0) & whole) + 1
    borders = np.concatenate([[0], natural, [len(text)]])
    uncut = np.flatnonzero(np.diff(borders) > LONG_CHUNK)
    within = [_cuts_within(hashes, whole, borders[i], borders[i + 1]) for i in uncut]
    ends, last = [], 0
    for end in np.sort(np.concatenate([natural, *within, [len(text)]])).tolist():
        if end - last >= MIN_CHUNK or end == len(text):
            ends.append(end)
            last = end
    return ends


def _cuts_within(hashes: np.ndarray, whole: np.ndarray, start: int, end: int) -> np.ndarray:
    """Cuts in a long stretch that has no natural one.

    Such a stretch repeats a short pattern, so its hashes take few values.  It is
    cut at the smallest of the common ones: at the same place of every repeat,
    wherever the stretch begins.
    """
    places = np.flatnonzero(whole[start + GEAR_WINDOW : end - 1]) + start + GEAR_WINDOW
    values, counts = np.unique(hashes[places], return_counts=True)
    common = values[2 * counts >= counts.max(initial=0)]
    return places[hashes[places] == common[0]] + 1 if len(common) else places


def chunks(text: bytes) -> tuple[list[int], list[int]]:
    """Ends and 64-bit digests of the chunks of a text."""
    if not text:
        return [], []
    ends = chunk_ends(text)
    return ends, [xxhash.xxh3_64_intdigest(text[a:b]) - 2**63 for a, b in zip([0, *ends], ends)]


def without_repeats(text: bytes, repeated: set[int]) -> tuple[bytes, int]:
    """The text without its repeated runs, and the number of runs removed.

    A chunk is repeated if it is owned elsewhere or came before in this text.
    """
    ends, digests = chunks(text)
    seen, kept, runs, start, run_start = set(), [], 0, 0, None
    for end, digest in zip([*ends, len(text) + 1], [*digests, None]):
        if digest is not None and (digest in repeated or digest in seen):
            run_start = start if run_start is None else run_start
        else:
            if run_start is not None:
                if start - run_start >= MIN_REMOVED:
                    runs += 1
                else:
                    kept.append(text[run_start:start])
                run_start = None
            kept.append(text[start:end])
        seen.add(digest)
        start = end
    return b"".join(kept), runs


def _document_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        own = [list(set(chunks(text)[1])) for text in utf8(batch.column(1))]
        keys = np.repeat(batch.column(0).to_numpy(), [len(digests) for digests in own])
        digests = np.fromiter((digest for digests in own for digest in digests), np.int64, len(keys))
        yield pa.RecordBatch.from_arrays([pa.array(keys, pa.int64()), pa.array(digests)], ["row_key", "digest"])


def remove_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents with every repeated passage left in one of them only.

    Runs of at least MIN_REMOVED bytes of chunks that another document owns,
    or that stand earlier in the same text, are cut out.  The owner is the
    same document for all chunks that the same documents share.  Added columns:
    ``n_removed``, the bytes cut out, and ``n_spans``, the runs; columns of
    these names are replaced, all others stay.

    Every row comes back, also one left empty.  A null text counts as empty
    and stays null.  Rows that repeat both id and text are one document and
    get the same result.
    """
    key, chunks_lost = free_name(docs, "row_key"), free_name(docs, "lost_chunks")
    keyed = docs.withColumn(key, F.xxhash64(F.col(id_col), F.col(text_col)))
    found = keyed.select(F.col(key).alias("row_key"), F.col(text_col).alias("text")).mapInArrow(_document_chunks, "row_key long, digest long")
    owners = found.groupBy("digest").agg(F.min("row_key").alias("owner"), F.max("row_key").alias("last")).where("owner < last")
    lost = found.join(owners, "digest").where("row_key <> owner").groupBy(F.col("row_key").alias(key)).agg(F.collect_set("digest").alias(chunks_lost))
    fields = [StructField(text_col, StringType()), StructField("n_removed", LongType()), StructField("n_spans", LongType())]

    def compute(batch: pa.RecordBatch):
        column = {name: batch.column(i) for i, name in enumerate(batch.schema.names)}
        texts, removed, spans = [], [], []
        valid = column[text_col].is_valid().to_pylist()
        for text, lost_chunks, present in zip(utf8(column[text_col]), column[chunks_lost].to_pylist(), valid):
            left, runs = without_repeats(text, set(lost_chunks or ()))
            texts.append(left.decode() if present else None)
            removed.append(len(text) - len(left))
            spans.append(runs)
        return [pa.array(texts, pa.string()), pa.array(removed, pa.int64()), pa.array(spans, pa.int64())]

    cleaned = add_columns(keyed.join(lost, key, "left"), fields, compute)
    return cleaned.select(*docs.columns, *[name for name in ("n_removed", "n_spans") if name not in docs.columns])
