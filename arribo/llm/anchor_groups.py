"""Near-duplicate documents by SimHash fingerprints compared around anchors.

Four-word shingles vote on the 64 bits of a fingerprint, and documents whose
fingerprints differ in at most RADIUS bits are linked.  The words of a perfect
covering code are the anchors: every 23-bit number has exactly one within
COVERING bits, its home.  A fingerprint is copied to all anchors within the
covering radius plus the allowed difference, so two linked fingerprints always
meet at the home of either, and only fingerprints of one anchor are compared.

The fingerprint is cut into PARTS parts, as close fingerprints differ even less
in their best parts.  One part gives each anchor a share of 1/4096 of all
fingerprints; beyond PAIRED_FROM distinct ones, two parts together are anchored,
which takes more copies and leaves 1/16,777,216 to each.  Both find every link.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate, combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arribo.llm.batches import utf8
from arribo.llm.components import connected_components, stored

SHINGLE_WORDS = 4
SEED = 42
RADIUS = 4

PARTS = ((0, 22), (22, 43), (43, 64))
PAIRED_FROM = 40_000_000
# The perfect binary code of length 23: its generator polynomial and radius.
CODE_BITS = 23
GENERATOR = 0b101011100011
COVERING = 3

# Fingerprints at one anchor that a task compares at once, and comparisons
# that it holds in memory.
BLOCK = 20_000
COMPARISONS = 2_000_000


def fingerprint(text: bytes) -> int:
    """The 64 voted bits of a text as a signed number; 0 without words.

    Words are runs of anything but ASCII white space, with A-Z lowered.  Every
    occurrence of a shingle votes; a text of one to three words is one shingle.
    """
    words = text.lower().split()
    if not words:
        return 0
    clean = b" ".join(words)
    ends = list(accumulate(len(word) + 1 for word in words))
    hashes = [
        xxhash.xxh64_intdigest(clean[start : end - 1], SEED)
        for start, end in zip([0, *ends], ends[min(SHINGLE_WORDS, len(words)) - 1 :])
    ]
    votes = np.zeros(64, np.int64)
    for first in range(0, len(hashes), 50_000):
        own = np.array(hashes[first : first + 50_000], "<u8").view(np.uint8)
        votes += np.unpackbits(own, bitorder="little").reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * votes > len(hashes), bitorder="little").view("<i8")[0])


def _mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        prints = pa.array([fingerprint(text) for text in utf8(batch.column(1))], pa.int64())
        yield pa.RecordBatch.from_arrays([batch.column(0), prints], ["doc_id", "fingerprint"])


def _remainders(numbers: np.ndarray) -> np.ndarray:
    """Remainders by the generator polynomial; those of code words are 0."""
    for bit in range(CODE_BITS - 1, 10, -1):
        numbers = numbers ^ ((numbers >> bit & 1) * (GENERATOR << (bit - 11)))
    return numbers


@lru_cache
def _offsets(reach: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ways from a number to the anchors within ``reach`` bits of it.

    They depend on its remainder alone: where the ways of each remainder
    start, the bits to change, and how many they are beyond COVERING.
    """
    steps = [sum(1 << bit for bit in chosen) for size in range(reach + 1) for chosen in combinations(range(CODE_BITS), size)]
    changes = np.array(steps, np.int64)
    remainders = _remainders(changes)
    order = np.argsort(remainders, kind="stable")
    starts = np.searchsorted(remainders[order], np.arange(2**11 + 1))
    excess = np.maximum(np.bitwise_count(changes[order]).astype(np.int64) - COVERING, 0)
    return starts, changes[order], excess


def _near_anchors(numbers: np.ndarray, allowed: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, anchor and excess distance for all anchors near each number."""
    starts, changes, excess = _offsets(COVERING + allowed)
    remainders = _remainders(numbers)
    rows, ways = _ranges(starts[remainders], starts[remainders + 1])
    return rows, numbers[rows] ^ changes[ways], excess[ways]


def _ranges(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All numbers of several ranges, each with the index of its range."""
    sizes = ends - starts
    rows = np.repeat(np.arange(len(sizes)), sizes)
    return rows, np.arange(len(rows)) - np.repeat(np.cumsum(sizes) - sizes, sizes) + starts[rows]


def anchors(prints: np.ndarray, joined: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, anchor and whether it is the home, for fingerprints cut into PARTS.

    ``joined`` parts are anchored together.  Among all choices of so many
    parts, one holds at most its share of the RADIUS differing bits.
    """
    bits = prints.view(np.uint64)
    parts = [((bits >> np.uint64(low)) & np.uint64(2 ** (high - low) - 1)).astype(np.int64) for low, high in PARTS]
    allowed = RADIUS * joined // len(PARTS)
    near = [_near_anchors(part, allowed) for part in parts]
    found = []
    for number, chosen in enumerate(combinations(near, joined)):
        rows, anchor, excess = chosen[0]
        for other_rows, other_anchor, other_excess in chosen[1:]:
            starts = np.searchsorted(other_rows, np.arange(len(prints) + 1))
            pairs, others = _ranges(starts[rows], starts[rows + 1])
            total = excess[pairs] + other_excess[others]
            pairs, others, excess = pairs[total <= allowed], others[total <= allowed], total[total <= allowed]
            rows, anchor = rows[pairs], anchor[pairs] << CODE_BITS | other_anchor[others]
        found.append((rows, anchor * len(PARTS) + number, excess == 0))
    return tuple(np.concatenate(columns) for columns in zip(*found))


def _members(joined: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = batch.column(0).to_numpy()
            rows, anchor, home = anchors(prints, joined)
            yield pa.RecordBatch.from_arrays([pa.array(anchor), pa.array(prints[rows]), pa.array(home)], ["anchor", "fingerprint", "home"])

    return run


def _merged(group: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Groups after joining those of every two linked places ``a`` and ``b``."""
    while (group[a] != group[b]).any():
        lower = np.arange(len(group))
        np.minimum.at(lower, np.maximum(group[a], group[b]), np.minimum(group[a], group[b]))
        while (lower[lower] != lower).any():
            lower = lower[lower]
        group = lower[group]
    return group


def connecting_links(prints: np.ndarray, home: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect the close fingerprints of one anchor, fewer than those.

    Fingerprints at home here are compared with all others, but not within the
    largest group found so far, so a dense group costs little.
    """
    group, bits = np.arange(len(prints)), prints.view(np.uint64)
    waiting = np.flatnonzero(home)
    while len(waiting):
        largest = np.bincount(group).argmax()
        inside = group[waiting] == largest
        own = waiting[inside] if inside.any() else waiting
        others = np.flatnonzero(group != largest) if inside.any() else np.arange(len(prints))
        own = own[: max(1, COMPARISONS // max(1, len(others)))]
        a, b = np.nonzero(np.bitwise_count(bits[own, None] ^ bits[others]) <= RADIUS)
        group = _merged(group, own[a], others[b])
        waiting = np.setdiff1d(waiting, own, assume_unique=True)
    linked = group != np.arange(len(prints))
    return prints[linked], prints[group[linked]]


def _links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links within each anchor's fingerprints, which arrive one after the other."""
    waiting = []
    for batch in _ended(batches):
        if batch is not None:
            waiting.append([column.to_numpy(zero_copy_only=False) for column in batch.columns])
        rows = [np.concatenate(column) for column in zip(*waiting)]
        if not rows:
            return
        anchor, low, high, prints, home = rows
        borders = np.flatnonzero((np.diff(anchor) != 0) | (np.diff(low) != 0) | (np.diff(high) != 0)) + 1
        if batch is None:
            borders = np.append(borders, len(anchor))
        a, b = [], []
        for first, last in zip([0, *borders], borders):
            for side, values in zip((a, b), connecting_links(prints[first:last], home[first:last])):
                side.append(values)
        if a:
            waiting = [[column[borders[-1] :] for column in rows]]
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(a)), pa.array(np.concatenate(b))], ["a", "b"])


def _ended(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch | None]:
    yield from batches
    yield None


def fingerprint_groups(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", paired_from: int = PAIRED_FROM
) -> DataFrame:
    """One row per document: ``doc_id``, ``fingerprint`` and ``component_id``.

    Links of at most RADIUS differing bits connect documents to groups;
    ``component_id`` is the smallest id of the group.  Null, empty and blank
    texts have fingerprint 0 and are linked like others.  Repeated rows and ids
    each keep their row.  Rows without an id are linked too, but give no group
    its id: a group of such rows alone has none.
    """
    source = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    prints = stored(source.mapInArrow(_mark, "doc_id long, fingerprint long"), "fingerprints")
    distinct = stored(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("least_id")), "distinct")
    joined = 1 if distinct.count() < paired_from else 2
    members = distinct.select("fingerprint").mapInArrow(_members(joined), "anchor long, fingerprint long, home boolean")
    members = stored(members, "anchored")

    # An anchor with many fingerprints is split into blocks, and every two
    # blocks meet in a group of their own.
    crowded = members.groupBy("anchor").agg(F.ceil(F.count("*") / BLOCK).alias("blocks")).where("blocks > 1")
    dealt = members.join(stored(crowded, "crowded"), "anchor", "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
    dealt = dealt.withColumn("own", F.pmod(F.xxhash64("fingerprint"), "blocks"))
    dealt = dealt.withColumn("other", F.explode(F.expr("sequence(0, blocks - 1)"))).where("blocks = 1 OR own <> other")
    place = ["anchor", "low", "high"]
    dealt = dealt.select("anchor", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"), "fingerprint", "home")
    links = dealt.repartition(*place).sortWithinPartitions(*place).mapInArrow(_links, "a long, b long")

    roots = connected_components(links).withColumnRenamed("node", "fingerprint")
    rooted = distinct.join(roots, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))
    groups = rooted.groupBy("root").agg(F.min("least_id").alias("component_id"))
    labels = stored(rooted.join(groups, "root").select("fingerprint", "component_id"), "labels")
    return prints.join(labels, "fingerprint", "left").select("doc_id", "fingerprint", "component_id")
