"""Phrases whose words occur together more often than apart.

The texts of a language form a weighted de Bruijn graph: every run of three
words is an edge between its first two and its last two words.  Edges are all
that is counted in the texts.  What leaves a node is how often its two words
occur, and what leaves all nodes of a word is how often the word occurs; pieces
that end early are edges into nothing, so these sums miss no occurrence.

Among frequent edges, unary paths are compacted: where a node lets through just
what comes in, the edges before and behind it are one path, and all nodes
within a path are known to occur as often as the path.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from arribo.llm.batches import utf8
from arribo.llm.components import stored

LONGEST = 3
MIN_COUNT = 10
TOP = 2_000
# A phrase is left out where at least this share of it stands in a longer one.
CONTAINED_PERCENT = 50
UNKNOWN_LANGUAGE = "und"

# Bytes of text that are counted at once, and that give one bucket of edges.
CHUNK_BYTES = 16_000_000
BUCKET_BYTES = 12_000_000

_BREAKS = b".,;:!?\n\r\x0b\x0c"
_FOLD = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ\t" + _BREAKS, b"abcdefghijklmnopqrstuvwxyz " + b"." * len(_BREAKS))
_PLACES = np.random.default_rng(12).integers(1, 2**62, LONGEST, np.uint64) * np.uint64(2) + np.uint64(1)
_WORDS = [f"word_{i}" for i in range(LONGEST)]
_COUNTED = ", ".join(f"{name} string" for name in _WORDS)


def edge_counts(texts: list[bytes]) -> pa.Table:
    """How often each run of three words occurs; missing words are empty.

    There is one run for each word of the texts.  A piece ends at a full stop,
    comma, semicolon, colon, mark or line end; words are what blanks separate.
    """
    whole = b" . ".join([b"", *texts, b"", b""]).translate(_FOLD).replace(b".", b" . ")
    tokens = pc.list_flatten(pc.split_pattern(pa.array([whole], pa.large_binary()), b" "))
    encoded = tokens.filter(pc.not_equal(tokens, b"")).dictionary_encode()
    words, codes = encoded.dictionary.to_pylist(), encoded.indices.to_numpy()
    stop = words.index(b".")
    runs = [codes[i : len(codes) - LONGEST + 1 + i] for i in range(LONGEST)]
    for before, run in enumerate(runs[1:]):
        runs[before + 1] = np.where(runs[before] == stop, stop, run)
    table = pa.table({name: run[runs[0] != stop] for name, run in zip(_WORDS, runs)})
    table = table.group_by(_WORDS, use_threads=False).aggregate([([], "count_all")]).rename_columns([*_WORDS, "n"])
    words[stop] = b""
    names = pa.array(words, pa.binary()).cast(pa.string())
    return pa.table({name: pa.DictionaryArray.from_arrays(table[name].combine_chunks(), names) for name in _WORDS} | {"n": table["n"]})


def _in_buckets(lang: str | None, table: pa.Table, buckets: int) -> pa.RecordBatch:
    """Counts dealt to buckets by their words: one row holds all of a bucket,
    the words as lines of text and the counts as 64-bit numbers."""
    names = table.column_names[:-1]
    columns = [table[name].combine_chunks() for name in names]
    columns = [column if pa.types.is_dictionary(column.type) else column.dictionary_encode() for column in columns]
    codes = [column.indices.to_numpy() for column in columns]
    mixed = np.zeros(len(table), np.uint64)
    hashed: dict[int, np.ndarray] = {}
    for column, code, place in zip(columns, codes, _PLACES):
        words = column.dictionary
        if id(words) not in hashed:
            hashed[id(words)] = np.fromiter(map(xxhash.xxh3_64_intdigest, words.to_pylist()), np.uint64, len(words))
        mixed = (mixed ^ hashed[id(words)][code]) * place
        mixed ^= mixed >> np.uint64(32)
    bucket = (mixed % np.uint64(buckets)).astype(np.int64)
    order = np.lexsort((*codes[::-1], bucket))
    bucket = bucket[order]
    starts = np.flatnonzero(np.diff(bucket, prepend=-1))
    ends = np.append(starts, len(bucket)).astype(np.int32)
    lines = {name: _joined(column.dictionary.take(pa.array(code[order])), ends) for name, column, code in zip(names, columns, codes)}
    counts = table["n"].to_numpy()[order].astype("<i8")
    numbers = pa.Array.from_buffers(pa.binary(), len(starts), [None, pa.py_buffer(ends * np.int32(8)), pa.py_buffer(counts)])
    empty = pa.nulls(len(starts), pa.string())
    columns = [pa.array([lang] * len(starts), pa.string()), pa.array(bucket[starts]), *[lines.get(name, empty) for name in _WORDS], numbers]
    return pa.RecordBatch.from_arrays(columns, ["lang", "bucket", *_WORDS, "counts"])


def _joined(words: pa.Array, ends: np.ndarray) -> pa.Array:
    return pc.binary_join(pa.ListArray.from_arrays(pa.array(ends), words), "\n")


def _count_edges(buckets: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: dict[str, list[bytes]] = {}
        sizes: dict[str, int] = {}
        for batch in batches:
            for lang, text in zip(batch.column(0).to_pylist(), utf8(batch.column(1))):
                waiting.setdefault(lang, []).append(text)
                sizes[lang] = sizes.get(lang, 0) + len(text)
                if sizes[lang] >= CHUNK_BYTES:
                    yield _in_buckets(lang, edge_counts(waiting.pop(lang)), buckets)
                    del sizes[lang]
                elif len(sizes) > 1 and sum(sizes.values()) >= 2 * CHUNK_BYTES:
                    for other in list(waiting):
                        yield _in_buckets(other, edge_counts(waiting.pop(other)), buckets)
                    sizes.clear()
        for lang, texts in waiting.items():
            yield _in_buckets(lang, edge_counts(texts), buckets)

    return run


def _add_up(length: int, min_count: int, buckets: int):
    """Sum one bucket of runs of ``length`` words: the frequent ones become
    phrases, and the sums of their first words go to buckets again."""
    names = _WORDS[:length]

    def run(key: tuple, table: pa.Table) -> pa.Table:
        columns = {name: pc.list_flatten(pc.split_pattern(table[name], "\n")) for name in names}
        counts = np.concatenate([np.frombuffer(part, "<i8") for part in table["counts"].to_pylist()])
        summed = pa.table(columns | {"n": counts}).group_by(names, use_threads=False).aggregate([("n", "sum")])
        summed = summed.select([*names, "n_sum"]).rename_columns([*names, "n"])
        wanted = pc.and_(pc.greater_equal(summed["n"], min_count if length > 1 else 1), pc.not_equal(summed[names[-1]], ""))
        found = summed.filter(wanted)
        phrases = pc.binary_join_element_wise(*[found[name] for name in names], " ")
        out = pa.table({"lang": pa.array([key[0].as_py()] * len(found), pa.string()), "phrase": phrases, "n": found["n"]})
        if length > 1:
            heads = summed.group_by(names[:-1], use_threads=False).aggregate([("n", "sum")])
            heads = heads.select([*names[:-1], "n_sum"]).rename_columns([*names[:-1], "n"])
            dealt = pa.Table.from_batches([_in_buckets(key[0].as_py(), heads, buckets)])
            out = pa.concat_tables([out, dealt], promote_options="default")
        else:
            out = pa.concat_tables([out, table.slice(0, 0)], promote_options="default")
        return out.select(["lang", "phrase", "n", "bucket", *_WORDS, "counts"])

    return run


def phrase_counts(docs: DataFrame, lang_col: str = "lang", text_col: str = "text", min_count: int = MIN_COUNT) -> list[DataFrame]:
    """Tables (lang, phrase, n) of phrases of one, two and three words.

    Longer phrases are there from ``min_count`` occurrences on, all words.
    Only three-word runs are counted in the texts; see the module's text.
    """
    lang, text = F.coalesce(F.col(lang_col), F.lit(UNKNOWN_LANGUAGE)), F.col(text_col)
    source = docs.select(lang.alias("lang"), text.alias("text"))
    size = source.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = math.ceil(size / BUCKET_BYTES) or 1
    counted = source.mapInArrow(_count_edges(buckets), f"lang string, bucket long, {_COUNTED}, counts binary")
    found = []
    for length in range(LONGEST, 0, -1):
        schema = f"lang string, phrase string, n long, bucket long, {_COUNTED}, counts binary"
        summed = stored(counted.groupBy("lang", "bucket").applyInArrow(_add_up(length, min_count, buckets), schema), "phrases")
        found.append(summed.where("phrase IS NOT NULL").select("lang", "phrase", "n"))
        counted = summed.where("phrase IS NULL").drop("phrase", "n")
    return found[::-1]


def _first_words(phrase: Column | str) -> Column:
    return F.substring_index(phrase, " ", LONGEST - 1)


def _last_words(phrase: Column | str) -> Column:
    return F.substring_index(phrase, " ", 1 - LONGEST)


def compact_paths(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Join edges (lang, phrase, n) at nodes that let through all that comes in.

    One row per path: lang, ``words``, and ``n``, its weight.  Each round
    doubles the steps back to the first edge of a path.
    """
    into = edges.select("lang", _last_words("phrase").alias("node"), "n", F.col("phrase").alias("before"))
    out = edges.select("lang", _first_words("phrase").alias("node"), "n", "phrase")
    unary = nodes.withColumnRenamed("phrase", "node").join(into, ["lang", "node", "n"]).join(out, ["lang", "node", "n"])
    places = edges.join(unary.select("lang", "phrase", "before"), ["lang", "phrase"], "left").select(
        "lang", "phrase", "n", F.coalesce("before", "phrase").alias("head"), F.col("before").isNotNull().cast("long").alias("steps")
    )
    places = stored(places, "paths")
    while True:
        earlier = places.where("steps > 0").select("lang", F.col("phrase").alias("head"), F.col("head").alias("first"), F.col("steps").alias("more"))
        moved = stored(places.join(earlier, ["lang", "head"], "left"), "paths")
        if moved.where("more IS NOT NULL").isEmpty():
            break
        places = moved.select("lang", "phrase", "n", F.coalesce("first", "head").alias("head"), (F.col("steps") + F.coalesce("more", F.lit(0))).alias("steps"))
    last = F.substring_index("phrase", " ", -1)
    paths = places.groupBy("lang", "head").agg(F.first("n").alias("n"), F.array_sort(F.collect_list(F.struct("steps", last.alias("word")))).alias("edges"))
    words = F.concat(F.split(_first_words("head"), " "), F.transform("edges", lambda edge: edge["word"]))
    return paths.select("lang", words.alias("words"), "n")


def collocations(
    docs: DataFrame, lang_col: str = "lang", text_col: str = "text", min_count: int = MIN_COUNT, top: int = TOP
) -> DataFrame:
    """The ``top`` phrases of two or three words in each language.

    A phrase of ``a`` occurrences is cut in two where that gives the lowest
    score 1,000,000 * a * a / (l * r), rounded down, with ``l`` and ``r`` the
    occurrences of the two parts.  Two words that mostly stand in one frequent
    longer phrase are left out.  Columns: lang, rank, phrase, a, l, r, ``n``
    (words of the language), score.  Ties go to the more frequent phrase, then
    to the first in byte order.  A null language is ``und``; null texts are
    empty, and repeated rows count each time.
    """
    words, pairs, edges = phrase_counts(docs, lang_col, text_col, min_count)
    paths = stored(compact_paths(edges, pairs), "compacted")

    size = F.size("words")
    bounds = paths.select(
        "lang", "n", "words", F.concat_ws(" ", F.slice("words", 1, 2)).alias("start"), F.concat_ws(" ", F.slice("words", size - 1, 2)).alias("end")
    )
    starts = pairs.select("lang", F.col("phrase").alias("start"), F.col("n").alias("start_n"))
    ends = pairs.select("lang", F.col("phrase").alias("end"), F.col("n").alias("end_n"))
    bounds = bounds.join(starts, ["lang", "start"]).join(ends, ["lang", "end"])
    runs = bounds.select("lang", "n", "start_n", "end_n", "words", F.explode(F.sequence(F.lit(1), size - LONGEST + 1)).alias("at"))
    longer = runs.select(
        "lang",
        F.concat_ws(" ", F.slice("words", F.col("at"), LONGEST)).alias("phrase"),
        F.col("n").alias("a"),
        F.when(F.col("at") == 1, F.col("start_n")).otherwise(F.col("n")).alias("first_n"),
        F.when(F.col("at") == size - LONGEST + 1, F.col("end_n")).otherwise(F.col("n")).alias("last_n"),
    )
    inside = paths.select("lang", "n", F.explode(F.transform(F.sequence(F.lit(1), size - 1), lambda at: F.concat_ws(" ", F.slice("words", at, 2)))).alias("phrase"))
    inside = inside.groupBy("lang", "phrase").agg(F.max("n").alias("longer"))
    shorter = pairs.join(inside, ["lang", "phrase"], "left").where(f"longer IS NULL OR 100 * longer < {CONTAINED_PERCENT} * n")
    none = F.lit(None).cast("long")
    phrases = longer.unionByName(shorter.select("lang", "phrase", F.col("n").alias("a"), none.alias("first_n"), none.alias("last_n")))

    first = words.select("lang", F.col("phrase").alias("first"), F.col("n").alias("left"))
    last = words.select("lang", F.col("phrase").alias("last"), F.col("n").alias("right"))
    phrases = phrases.withColumns({"first": F.substring_index("phrase", " ", 1), "last": F.substring_index("phrase", " ", -1)})
    phrases = phrases.join(first, ["lang", "first"]).join(last, ["lang", "last"])
    cut = F.least(_cut(1, "left", F.coalesce("last_n", "right")), F.when(F.col("first_n").isNotNull(), _cut(2, "first_n", "right")))
    best = phrases.select("lang", "phrase", "a", cut.alias("cut")).select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    totals = words.groupBy("lang").agg(F.sum("n").alias("n"))
    return ranked.join(totals, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def _cut(place: int, left: Column | str, right: Column | str) -> Column:
    """The score of a phrase cut after ``place`` words, comparable by score."""
    left, right = (F.col(side) if isinstance(side, str) else side for side in (left, right))
    exact = "decimal(19,0)"
    above = F.lit(1_000_000).cast("decimal(7,0)") * (F.col("a").cast(exact) * F.col("a").cast(exact)).cast("decimal(31,0)")
    score = F.call_function("div", above, left.cast(exact) * right.cast(exact))
    return F.struct(score.alias("score"), F.lit(place).alias("place"), left.alias("l"), right.alias("r"))
