"""SimHash fingerprints of documents and the search for close ones.

Every pair of neighbouring words is a term; its 64-bit hash votes for or
against each bit, once per occurrence.  Texts that share most of their terms
get fingerprints that differ in few bits.  All work is DataFrame functions.
"""

from __future__ import annotations

from itertools import combinations
from math import ceil, sqrt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITS = 64
RADIUS = 3
# Blocks in which close fingerprints agree for certain.
EQUAL_BLOCKS = 3
RANGE_ROWS = 5_000
_LANES = 1 | 1 << 32


def _terms(text: Column) -> Column:
    words = F.split(F.lower(F.coalesce(text, F.lit(""))), r"\s+")
    return F.zip_with(words, F.slice(words, 2, 2**30), lambda word, following: F.xxhash64(word, following))


def fingerprints(texts: DataFrame, text_col: str = "text") -> DataFrame:
    """Replace the text column by ``fingerprint``, a long of 64 voted bits.

    The other columns are the grouping key and must tell texts apart.  Rows
    equal in all of them vote together, which leaves their fingerprint as it
    is, and each gets its row back.  A null or empty text has the fingerprint
    of one empty word.
    """
    # The other columns travel as one, so that none can clash with those below.
    others = F.struct(*[F.col(name) for name in texts.columns if name != text_col]).alias("others")
    votes = texts.select(others, F.posexplode(_terms(F.col(text_col))).alias("place", "vote"))
    # Each sum counts two bits, 32 apart, in the two halves of one long.
    counts = [F.sum(F.shiftrightunsigned("vote", bit).bitwiseAND(F.lit(_LANES))).alias(f"votes_{bit}") for bit in range(32)]
    # Every text has a first term, so these count the rows.
    rows = F.count_if(F.col("place") == 0).alias("rows")
    counted = votes.groupBy("others").agg(F.count("*").alias("terms"), rows, *counts)
    value = F.lit(0).cast("long")
    for bit in range(32):
        low = F.col(f"votes_{bit}").bitwiseAND(F.lit(0xFFFFFFFF))
        high = F.shiftrightunsigned(f"votes_{bit}", 32)
        for place, count in ((bit, low), (bit + 32, high)):
            value = value.bitwiseOR(F.shiftleft((count * 2 > F.col("terms")).cast("long"), place))
    marked = counted.select("others", value.alias("fingerprint"), F.explode(F.sequence(F.lit(1), F.col("rows"))).alias("row"))
    return marked.select("others.*", "fingerprint")


def likeness(a: Column, b: Column) -> Column:
    """The share of equal bits of two fingerprints."""
    return 1 - F.bit_count(a.bitwiseXOR(b)) / BITS


def close_fingerprints(frame: DataFrame, radius: int = RADIUS) -> DataFrame:
    """All pairs of distinct fingerprints that differ in at most ``radius`` bits.

    The bits are cut into EQUAL_BLOCKS more blocks than may differ.  Two close
    fingerprints agree in at least EQUAL_BLOCKS whole blocks, so each fingerprint
    is posted in one table for every choice of that many, keyed by their bits.
    """
    blocks = radius + EQUAL_BLOCKS
    edges = [round(BITS * i / blocks) for i in range(blocks + 1)]
    masks = [sum(1 << bit for bit in range(low, high)) for low, high in zip(edges, edges[1:])]
    tables = [sum(chosen) for chosen in combinations(masks, EQUAL_BLOCKS)]
    signed = [mask - 2**64 if mask >= 2**63 else mask for mask in tables]
    distinct = frame.select("fingerprint").distinct()
    posted = distinct.select(F.posexplode(F.array(*[F.lit(mask).cast("long") for mask in signed])).alias("table", "mask"), "fingerprint")
    posted = posted.select("table", F.col("fingerprint").bitwiseAND(F.col("mask")).alias("blocks"), "fingerprint")
    other = posted.withColumnRenamed("fingerprint", "close")
    near = F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("close"))) <= radius
    return posted.join(other, ["table", "blocks"]).where((F.col("fingerprint") != F.col("close")) & near).select("fingerprint", "close").distinct()


def _range_of(frame: DataFrame, column: str, range_rows: int) -> Column:
    """The number of the range of about ``range_rows`` rows that a value is in.

    The borders lie in groups of about as many as there are groups, so a value is
    compared with the last border of each group and then with one group's.
    """
    ranges = ceil(frame.count() / range_rows)
    if ranges < 2:
        return F.lit(0)
    splits = frame.approxQuantile(column, [i / ranges for i in range(1, ranges)], 0.1 / ranges)
    borders = sorted({int(split) for split in splits})
    size = ceil(sqrt(len(borders)))
    groups = [borders[first : first + size] for first in range(0, len(borders), size)]

    def below(numbers: Column) -> Column:
        return F.size(F.filter(numbers, lambda border: border < F.col(column)))

    group = below(F.lit([own[-1] for own in groups]).cast("array<bigint>"))
    inner = F.get(F.array(*[F.lit(own).cast("array<bigint>") for own in groups]), group)
    return group * size + F.coalesce(below(inner), F.lit(0))


def with_next_document(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", range_rows: int = RANGE_ROWS) -> DataFrame:
    """Add ``next_text`` and ``next_key`` of the document with the next lower id.

    After the lowest id comes the highest.  Ids are cut into ranges of about
    ``range_rows`` rows, each a window of its own, however many documents there
    are; only the last row of a range looks up the first of the next one.  ``row_key`` tells rows apart;
    a missing id counts as the lowest.  Columns of these three names are replaced,
    all others stay.
    """
    kept = [name for name in docs.columns if name not in ("row_key", "next_text", "next_key")]
    others = F.struct(*[F.col(name) for name in kept if name != text_col])
    rank = F.coalesce(F.col(id_col).cast("long"), F.lit(-(2**63)))
    docs = docs.select(others.alias("others"), F.col(text_col).alias("text"), rank.alias("rank"), F.xxhash64(F.col(id_col), F.col(text_col)).alias("row_key"))
    docs = docs.withColumn("range", _range_of(docs, "rank", range_rows))
    order = "PARTITION BY range ORDER BY rank DESC, row_key"
    follower = docs.withColumns({
        "next_text": F.expr(f"lead(struct(text, row_key AS key)) OVER ({order})"),
    })
    first = docs.groupBy("range").agg(F.min(F.struct(-F.col("rank").cast("decimal(20,0)"), "row_key")).alias("first"))
    lowest = "OVER (ORDER BY range DESC)"
    first = first.selectExpr("first.row_key AS row_key", "range", f"lag(range) {lowest} AS before", f"min(range) OVER () AS last")
    first = first.withColumn("range", F.coalesce("before", "last")).select("row_key", "range")
    heads = docs.select("row_key", F.col("text").alias("head")).join(F.broadcast(first), "row_key").dropDuplicates(["range"])
    heads = heads.select("range", F.struct(F.col("head").alias("text"), F.col("row_key").alias("key")).alias("head"))
    joined = follower.join(heads, "range", "left").withColumn("next", F.coalesce("next_text", "head"))
    own = [F.col("text").alias(name) if name == text_col else F.col("others").getField(name).alias(name) for name in kept]
    return joined.select(*own, "row_key", F.col("next.text").alias("next_text"), F.col("next.key").alias("next_key"))
