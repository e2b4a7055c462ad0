"""Grouping of spelling variants: words that differ by one character.

All words of one length form a trie, and its edges are a distributed table.  A
frontier of (word, position, node, edits) states is joined with that table
level by level: a state follows an edge whose label continues its word, spends
its one edit on a label that nearly does, or ends.  States that reach a word
with one edit are neighbours.

An edit lies in the later half of a word or, read backwards, of the reversed
word.  So there is one trie for each direction, entered halfway along the word
without an edit, where few branches are left.  Unary paths are single edges,
which keeps the levels few however long the words are.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from arribo.llm.batches import utf8
from arribo.llm.components import stored

LETTERS = "A-Za-zÀ-ÿ"
MIN_LENGTH = 7
MIN_COUNT = 2
# A word is taken for a variant of one that is this many times as frequent.
USUAL_RATIO = 10


def document_words(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_length: int = MIN_LENGTH) -> DataFrame:
    """Columns doc_id, word and n: each document's words and their counts.

    Words are whole runs of Latin letters of at least ``min_length``, with A-Z
    lowered.  A null text has none.
    """
    runs = re.compile(f"[{LETTERS}]{{{min_length},}}")
    source = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, 1000):
                part = batch.slice(first, 1000)
                rows, words, counts = [], [], []
                for row, text in enumerate(utf8(part.column(1))):
                    found = Counter(runs.findall(text.lower().decode()))
                    rows += [row] * len(found)
                    words += found
                    counts += found.values()
                ids = part.column(0).take(pa.array(rows, pa.int64()))
                yield pa.RecordBatch.from_arrays([ids, pa.array(words, pa.string()), pa.array(counts, pa.int64())], ["doc_id", "word", "n"])

    return source.mapInArrow(run, f"doc_id {source.schema['doc_id'].dataType.simpleString()}, word string, n long")


def _half(size: Column) -> Column:
    """How far along the words of a trie its edges begin."""
    return F.floor((size - 1) / 2).cast("int")


def _node(depth: Column) -> Column:
    """The node below the first ``depth`` characters."""
    return F.xxhash64("side", "size", depth, F.col("text").substr(F.lit(1), depth))


def _key(kind: str, character: Column) -> Column:
    """Edges of a node by their first character (``own``), or by their second
    one where the first is to be replaced (``other``)."""
    return F.xxhash64("node", F.lit(kind), character)


def _both_ways(words: DataFrame) -> DataFrame:
    texts = F.posexplode(F.array("word", F.reverse("word"))).alias("side", "text")
    return words.select("id", F.char_length("word").alias("length"), texts)


def trie_edges(words: DataFrame) -> DataFrame:
    """The edges of the tries over the rows (id, word), one for each length and side.

    Columns: ``key``, the upper node with a character of the label, one row for
    each ``kind`` of key, 0 or 1; ``label``, the characters of the edge; ``child``, its lower
    node; ``leaf`` and ``leaf_text``, the one word below it, if it is alone.
    """
    texts = _both_ways(words).withColumnRenamed("length", "size")
    depths = texts.withColumn("depth", F.explode(F.sequence(_half(F.col("size")) + 1, "size")))
    trie = (2 * F.col("size") + F.col("side")).alias("trie")
    nodes = depths.select(trie, "depth", "id", _node(F.col("depth")).alias("node"))
    nodes = nodes.groupBy("trie", "node").agg(F.count("*").alias("below"), F.min("id").alias("id"), F.min("depth").alias("depth"))
    # All nodes of a unary path have the same words below, so the same number
    # and the same first one; and no other node has.
    paths = nodes.groupBy("trie", "below", "id").agg(F.min("depth").alias("top"), F.max("depth").alias("end"))
    paths = paths.join(texts.withColumn("trie", trie), ["id", "trie"])
    alone = F.col("below") == 1
    edges = paths.select(
        _node(F.col("top") - 1).alias("node"),
        F.col("text").substr(F.col("top"), F.col("end") - F.col("top") + 1).alias("label"),
        _node(F.col("end")).alias("child"),
        F.when(alone, F.col("id")).alias("leaf"),
        F.when(alone, F.col("text")).alias("leaf_text"),
    )
    keys = F.array(_key("own", F.col("label").substr(1, 1)), _key("other", F.col("label").substr(2, 1)))
    return edges.select(F.posexplode(keys).alias("kind", "key"), "label", "child", "leaf", "leaf_text")


def _entering(words: DataFrame) -> DataFrame:
    """Every word halfway along the tries of its own length, where it may replace
    a character, and of the next shorter words, where it loses one."""
    sizes = F.explode(F.array(F.col("length"), F.col("length") - 1)).alias("size")
    states = _both_ways(words).select("id", "side", "text", "length", sizes)
    at = _half(F.col("size"))
    return states.select("id", "text", (F.col("length") - F.col("size")).alias("longer"), at.alias("at"), _node(at).alias("node"), F.lit(0).alias("edits"))


def _wanted_keys() -> Column:
    """Keys of the edges that a state can follow."""
    following, next_one = (F.col("text").substr(F.col("at") + i, F.lit(1)) for i in (1, 2))
    own = _key("own", following)
    return (
        F.when(F.col("edits") == 1, F.array(own))
        .when(F.col("longer") == 1, F.array_distinct(F.array(own, _key("own", next_one))))
        .otherwise(F.array_distinct(F.array(own, _key("other", next_one), _key("other", F.lit("")))))
    )


def _advanced(met: DataFrame) -> DataFrame:
    """The states behind the edges that they have met, and the neighbours found.

    Of two words that differ by a replaced character, the smaller one finds the
    other.
    """
    size = F.char_length("label")
    same = F.col("text").substr(F.col("at") + 1, size)
    changed = F.col("text").substr(F.col("at") + 1, size + F.col("longer"))
    ordered = (F.col("longer") == 1) | (F.col("label") > changed)
    one_edit = (F.col("edits") == 0) & ordered & (F.levenshtein(changed, "label", 1) == 1)
    moves = F.array(
        F.when(same == F.col("label"), F.struct((F.col("at") + size).alias("at"), F.col("edits").alias("edits"))),
        F.when(one_edit, F.struct((F.col("at") + size + F.col("longer")).alias("at"), F.lit(1).alias("edits"))),
    )
    found = ((F.col("longer") == 1) | (F.col("leaf_text") > F.col("text"))) & (F.levenshtein("text", "leaf_text", 1) == 1)
    end = F.array(F.when(found, F.struct("at", F.lit(1).alias("edits"))))
    moved = F.explode(F.array_compact(F.when(F.col("leaf").isNull(), moves).otherwise(end))).alias("move")
    return met.select("id", "text", "longer", F.col("child").alias("node"), "leaf", moved).select("id", "text", "longer", "move.*", "node", "leaf")


def neighbours(words: DataFrame) -> DataFrame:
    """Pairs (a, b) of the ids of words that differ by exactly one character
    inserted, deleted or replaced, each pair both ways.

    ``words`` has a unique long ``id`` and a unique ``word``.
    """
    edges = stored(trie_edges(words), "trie")
    frontier, found = _entering(words), []
    while True:
        keyed = frontier.withColumn("key", F.explode(_wanted_keys())).drop("node")
        # Edges found by their second character must differ in the first.
        met = keyed.join(edges, "key").where("kind = 0 OR left(label, 1) <> substring(text, at + 1, 1)")
        states = stored(_advanced(met), "frontier")
        found.append(states.where("leaf IS NOT NULL").select(F.least("id", "leaf").alias("a"), F.greatest("id", "leaf").alias("b")))
        frontier = states.where("leaf IS NULL").drop("leaf")
        if frontier.isEmpty():
            break
    pairs = found[0]
    for more in found[1:]:
        pairs = pairs.unionByName(more)
    both = F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))).alias("pair")
    return pairs.distinct().select(both).select("pair.*")


def spelling_variants(
    counts: DataFrame, min_length: int = MIN_LENGTH, min_count: int = MIN_COUNT, ratio: int = USUAL_RATIO
) -> DataFrame:
    """The usual form of each word, from rows of ``word`` and ``n`` occurrences.

    Rows of one word are added up; words shorter than ``min_length`` or rarer
    than ``min_count`` are left out, as are null words.  Columns: ``word``;
    ``form``, the most frequent neighbour (ties: the first in code-point order)
    if it is at least ``ratio`` times as frequent, else null; ``root``, the end
    of the forms from the word on, itself without a form; ``n``; ``n_near``,
    its neighbours; ``form_n``, the count of the form.
    """
    words = counts.where(F.char_length("word") >= min_length).groupBy("word").agg(F.sum("n").alias("n"))
    words = stored(words.where(F.col("n") >= min_count).withColumn("id", F.monotonically_increasing_id()), "words")

    near = stored(neighbours(words).join(words.select(F.col("id").alias("b"), F.col("n").alias("near_n")), "b"), "neighbours")
    most = near.groupBy(F.col("a").alias("id")).agg(F.count("*").alias("n_near"), F.max("near_n").alias("form_n"))
    counted = stored(words.join(most, "id", "left").withColumn("form_n", F.expr(f"if(form_n >= {ratio} * n, form_n, NULL)")), "counted")
    usual = counted.where("form_n IS NOT NULL").select(F.col("id").alias("a"), F.col("form_n").alias("near_n"))
    named = words.select(F.col("id").alias("b"), F.struct("word", "id").alias("form"))
    best = near.join(usual, ["a", "near_n"]).join(named, "b").groupBy(F.col("a").alias("id")).agg(F.min("form").alias("form"))
    best = stored(best.select("id", F.col("form.id").alias("form_id"), F.col("form.word").alias("form")), "forms")

    roots = _roots(best.select("id", F.col("form_id").alias("root_id")))
    names = words.select(F.col("id").alias("root_id"), F.col("word").alias("root"))
    named = roots.join(names, "root_id").select("id", "root")
    return counted.join(best, "id", "left").join(named, "id", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), "form_n"
    )


def _roots(forms: DataFrame) -> DataFrame:
    """Follow (id, root_id) to the last root; every round doubles the steps.

    A form is more frequent than its word, so there are no circles.
    """
    while True:
        onward = forms.select(F.col("id").alias("root_id"), F.col("root_id").alias("next"))
        moved = stored(forms.join(onward, "root_id", "left").select("id", F.coalesce("next", "root_id").alias("root_id"), F.col("next").isNotNull().alias("moved")), "roots")
        forms = moved.select("id", "root_id")
        if moved.where("moved").isEmpty():
            return forms
