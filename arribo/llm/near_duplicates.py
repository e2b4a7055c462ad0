"""Near-duplicate documents by an inverted join over MinHash coordinates.

A document's set is its distinct five-word shingles.  Documents with equal
sets form one class, and one signature of SIGNATURE coordinates stands for
the class.  Similar classes agree in many coordinates, so each class is
posted only under its rarest (coordinate, value) pairs: any two classes that
agree in MIN_MATCHES coordinates meet in at least one of those lists, while
long lists are skipped and only looked up for pairs found elsewhere.  Pairs
with enough matches are confirmed on their full shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arribo.llm.batches import utf8
from arribo.llm.components import connected_components, stored

SHINGLE_WORDS = 5
LOOSELY_SIMILAR = "100 * common >= 40 * (size_a + size_b - common)"
SIMILAR = "100 * common >= 75 * (size_a + size_b - common)"
# Two sets of similarity 0.75 agree in 24 of 32 coordinates on average, and in
# fewer than 12 about once in a million pairs.
SIGNATURE = 32
MIN_MATCHES = 12
HOME_BLOCK = 2_000
CACHED_WORDS = 400_000

PREFIX = SIGNATURE - MIN_MATCHES + 1

_COORDINATES = np.arange(SIGNATURE, dtype=np.int64) << 32
_MULTIPLIERS = np.random.default_rng(20).integers(1, 2**63, SIGNATURE, np.uint64) * np.uint64(2) + np.uint64(1)
_OFFSETS = np.random.default_rng(21).integers(0, 2**63, SIGNATURE, np.uint64)
_PLACES = np.random.default_rng(22).integers(1, 2**63, SHINGLE_WORDS, np.uint64) * np.uint64(2) + np.uint64(1)


class _WordHashes(dict):
    """64-bit hashes of words, kept for up to CACHED_WORDS of them."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= CACHED_WORDS:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value


_hashes = _WordHashes()


def shingles(text: bytes) -> np.ndarray:
    """Sorted distinct hashes of the five-word shingles of a text.

    Words are runs of anything but ASCII white space, with A-Z lowered.  A
    text of one to four words has its whole sequence as the one shingle.
    """
    words = text.lower().split()
    if not words:
        return np.empty(0, np.uint64)
    values = np.fromiter(map(_hashes.__getitem__, words), np.uint64, len(words))
    size = min(SHINGLE_WORDS, len(words))
    total = np.full(len(words) - size + 1, size, np.uint64)
    for place in range(size):
        part = values[place : place + len(total)] * _PLACES[place]
        total = (total ^ (part >> np.uint64(29)) ^ part) * _PLACES[place]
    total ^= total >> np.uint64(32)
    return np.unique(total)


def signature(items: np.ndarray) -> np.ndarray:
    """The smallest 32-bit hash of a non-empty set under each hash function.

    The number of the function stands in the bits above, so that one number
    is a coordinate and its value.
    """
    out = np.full(SIGNATURE, 2**64 - 1, np.uint64)
    for first in range(0, len(items), 4096):
        mixed = (items[first : first + 4096, None] ^ _OFFSETS) * _MULTIPLIERS
        out = np.minimum(out, mixed.min(axis=0))
    return (out >> np.uint64(32)).astype(np.int64) + _COORDINATES


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes, nodes, signatures = [], [], []
        for text in utf8(batch.column(2)):
            items = shingles(text)
            sizes.append(len(items))
            nodes.append(xxhash.xxh3_64_intdigest(items.tobytes()) - 2**63 if len(items) else None)
            signatures.append(signature(items) if len(items) else None)
        columns = [batch.column(0), batch.column(1), pa.array(sizes, pa.int64()), pa.array(nodes, pa.int64())]
        yield pa.RecordBatch.from_arrays(
            [*columns, pa.array(signatures, pa.list_(pa.int64()))], ["doc_id", "row_key", "n_shingles", "node", "signature"]
        )


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document with the group of near duplicates it belongs to.

    Two documents are linked when their shingle sets have a similarity
    (intersection over union) of at least 0.75; a group is all documents that
    links connect.  Columns: ``doc_id``; ``row_key``, a hash of id and text
    that finds the row again; ``n_shingles``, the size of the set;
    ``component_id``, the smallest id of the group; ``kept``, whether that is
    the document itself; ``root``, a number of the group's own, null for a
    document that cannot be linked.

    A null, empty or blank text has an empty set and is linked with nothing.
    Repeated rows and repeated ids each keep their row.  Rows without an id
    are linked like others but never give a group its id; a group of such
    rows alone has no id and keeps them all.
    """
    source = docs.select(
        F.col(id_col).cast("long").alias("doc_id"), row_key(id_col, text_col).alias("row_key"), F.col(text_col).alias("text")
    )
    sketches = stored(
        source.mapInArrow(_sketch, "doc_id long, row_key long, n_shingles long, node long, signature array<long>"), "sketches"
    )
    classes = sketches.where("node is not null").groupBy("node").agg(
        F.min("doc_id").alias("least_id"), F.min("row_key").alias("row_key"), F.first("signature").alias("signature"), F.first("n_shingles").alias("n_shingles")
    )
    classes = stored(classes, "classes")
    postings = stored(_postings(classes), "postings")
    texts = stored(_posted_texts(source, classes, postings), "texts")

    # Copies and near copies nearly always link to the centre of their lists.
    centres = postings.groupBy("token").agg(F.min(F.struct(-F.col("weight"), "node")).alias("first"))
    listed = postings.join(centres.select("token", F.col("first.node").alias("b")), "token")
    pairs = listed.where("node <> b").select(F.col("node").alias("a"), "b")
    compared = stored(_compared(_matching(pairs, classes), texts), "compared")
    # Classes that loosely similar pairs connect share a home, and the classes
    # of one home are compared among themselves.
    loose = connected_components(compared.where(LOOSELY_SIMILAR).select("a", "b"))
    homes = loose.unionByName(loose.select(F.col("root").alias("node"), "root").distinct()).withColumnRenamed("root", "home")
    links = compared.where(SIMILAR).select("a", "b").unionByName(_links_within_homes(homes, texts))
    roots = connected_components(links)

    # What is left are pairs across groups, in lists that hold several groups.
    pairs = _pairs_across_groups(_with_roots(listed, roots).join(homes, "node", "left"), compared, classes)
    links = _compared(pairs, texts).where(SIMILAR).select("a", "b")
    roots = connected_components(links.unionByName(roots.select(F.col("node").alias("a"), F.col("root").alias("b"))))

    members = _with_roots(classes.select("node", "least_id"), roots)
    groups = members.groupBy("root").agg(F.min("least_id").alias("component_id"))
    labels = members.join(groups, "root").select("node", "component_id", "root")
    result = sketches.drop("signature").join(labels, "node", "left")
    component = F.when(F.col("node").isNull(), F.col("doc_id")).otherwise(F.col("component_id"))
    return result.select(
        "doc_id", "row_key", "n_shingles", component.alias("component_id"), F.col("doc_id").eqNullSafe(component).alias("kept"), "root"
    )


def row_key(id_col: str = "doc_id", text_col: str = "text"):
    """A hash of a document's id and text."""
    return F.xxhash64(F.col(id_col).cast("long"), F.col(text_col))


def _postings(classes: DataFrame) -> DataFrame:
    """(token, node) for the rarest PREFIX coordinates of each class.

    A coordinate value that no other class has counts towards the prefix but
    needs no posting.  ``weight`` is high for the classes whose values most
    others share: the centre of a group of near copies.
    """
    tokens = classes.select("node", F.explode("signature").alias("token"))
    counts = tokens.groupBy("token").agg(F.count("*").alias("n")).where("n > 1")
    shared = tokens.join(counts, "token").groupBy("node").agg(
        F.sort_array(F.collect_list(F.struct("n", "token"))).alias("own"), F.sum("n").alias("weight")
    )
    posted = F.slice("own", 1, F.greatest(F.size("own") - (SIGNATURE - PREFIX), F.lit(0)))
    prefix = shared.select("node", "weight", F.transform(posted, lambda pair: pair["token"]).alias("prefix"))
    return prefix.select(F.explode("prefix").alias("token"), "node", "weight", "prefix")


def _posted_texts(source: DataFrame, classes: DataFrame, postings: DataFrame) -> DataFrame:
    """One text of each posted class."""
    wanted = classes.join(postings.select("node").distinct(), "node").select("node", "row_key")
    return source.select("row_key", "text").join(wanted, "row_key").dropDuplicates(["node"]).select("node", "text")


def _with_roots(nodes: DataFrame, roots: DataFrame) -> DataFrame:
    return nodes.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))


def _matching(pairs: DataFrame, classes: DataFrame) -> DataFrame:
    """Distinct pairs whose signatures agree in MIN_MATCHES coordinates."""
    signatures = classes.select(F.col("node").alias("a"), F.col("signature").alias("left"))
    partners = classes.select(F.col("node").alias("b"), F.col("signature").alias("right"))
    agreeing = F.size(F.array_intersect("left", "right")) >= MIN_MATCHES
    return pairs.distinct().join(signatures, "a").join(partners, "b").where(agreeing).select("a", "b")


def _links_within_homes(homes: DataFrame, texts: DataFrame) -> DataFrame:
    """Links that connect the similar classes of each home.

    A home with more than HOME_BLOCK classes is split into blocks, and every
    two blocks meet in a task of their own.
    """
    sizes = homes.groupBy("home").agg(F.ceil(F.count("*") / HOME_BLOCK).alias("blocks"), F.count("*").alias("n")).where("n > 1")
    own = F.pmod(F.xxhash64("node"), F.col("blocks"))
    dealt = homes.join(sizes, "home").withColumn("own", own).withColumn("other", F.explode(F.expr("sequence(0, blocks - 1)")))
    dealt = dealt.where("blocks = 1 OR own <> other").join(texts, "node")
    dealt = dealt.select("home", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"), "node", "text")
    return dealt.groupBy("home", "i", "j").applyInArrow(_connecting_links, "a long, b long")


def _connecting_links(table: pa.Table) -> pa.Table:
    """Links between similar members: one for each two groups that they join.

    The members that share items with a set are counted over the items'
    lists, which gives every intersection size exactly.
    """
    nodes = table["node"].to_numpy()
    sets = [shingles(text) for text in utf8(table["text"].combine_chunks())]
    sizes = np.array([len(items) for items in sets])
    _, items = np.unique(np.concatenate(sets), return_inverse=True)
    owners = np.repeat(np.arange(len(sets)), sizes)[np.argsort(items, kind="stable")]
    lists = np.split(owners, np.cumsum(np.bincount(items))[:-1])
    groups = np.arange(len(sets))
    links = []
    for member, own in enumerate(np.split(items, np.cumsum(sizes)[:-1])):
        common = np.bincount(np.concatenate([lists[item] for item in own]), minlength=len(sets))
        similar = np.flatnonzero(100 * common >= 75 * (sizes + sizes[member] - common))
        joined, first = np.unique(groups[similar], return_index=True)
        links += [(nodes[member], nodes[other]) for other in similar[first] if groups[other] != groups[member]]
        if len(joined) > 1:
            groups[np.isin(groups, joined)] = groups[member]
    return pa.table({name: pa.array([link[i] for link in links], pa.int64()) for i, name in enumerate("ab")})


def _pairs_across_groups(listed: DataFrame, compared: DataFrame, classes: DataFrame) -> DataFrame:
    """Pairs of different groups and homes in one list that may be similar.

    Each member of a list was compared with its centre.  Two sets have at
    most as many common items as the first has with the centre and the
    second has outside the centre, which rules out most pairs exactly; the
    rest must agree in MIN_MATCHES coordinates.  A pair that meets in several
    lists is formed in one of them.
    """
    mixed = listed.groupBy("token").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low < high")
    with_centre = compared.select(F.col("a").alias("node"), "b", "common")
    members = (
        listed.join(mixed.select("token"), "token", "left_semi")
        .join(with_centre, ["node", "b"], "left")
        .join(classes.select("node", "signature", "n_shingles"), "node")
        .withColumn("common", F.when(F.col("node") == F.col("b"), F.col("n_shingles")).otherwise(F.col("common")))
        .withColumn("outside", F.col("n_shingles") - F.col("common"))
        .select("token", "node", "root", "home", "prefix", "signature", "n_shingles", "common", "outside")
    )
    members = stored(members, "mixed")
    u, v = members.alias("u"), members.alias("v")
    needed = "3 * (u.n_shingles + v.n_shingles)"
    possible = F.expr(
        f"""u.token = v.token AND u.root < v.root AND coalesce(u.home <> v.home, true)
        AND 7 * least(u.n_shingles, v.n_shingles) >= {needed}
        AND coalesce(7 * least(u.common + v.outside, v.common + u.outside) >= {needed}, true)
        AND size(array_intersect(u.signature, v.signature)) >= {MIN_MATCHES}
        AND array_min(array_intersect(u.prefix, v.prefix)) = u.token"""
    )
    return u.join(v, possible).select(F.col("u.node").alias("a"), F.col("v.node").alias("b"))


def _compared(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The sizes of both full shingle sets of each pair and of what they share."""
    left = texts.select(F.col("node").alias("a"), F.col("text").alias("left"))
    right = texts.select(F.col("node").alias("b"), F.col("text").alias("right"))
    return pairs.join(left, "a").join(right, "b").mapInArrow(_overlap, "a long, b long, size_a long, size_b long, common long")


def _overlap(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    known, items = None, None
    for batch in batches:
        column = {name: batch.column(i) for i, name in enumerate(batch.schema.names)}
        sizes = []
        for b, left, right in zip(column["b"].to_pylist(), utf8(column["left"]), utf8(column["right"])):
            if b != known:  # the pairs of one b mostly arrive together
                known, items = b, shingles(right)
            own = shingles(left)
            sizes.append((len(own), len(items), len(np.intersect1d(own, items, assume_unique=True))))
        counts = [pa.array(values, pa.int64()) for values in zip(*sizes)] or [pa.array([], pa.int64())] * 3
        yield pa.RecordBatch.from_arrays([column["a"], column["b"], *counts], ["a", "b", "size_a", "size_b", "common"])
