"""Finding benchmark passages in documents.

Every benchmark item is cut into windows of consecutive words.  A document
contains a window only if it contains the window's rarest word, so that one
word is the window's join prefix: documents are searched for prefix words
alone, rare over the whole corpus, and each find is checked for room before
and after it and then for equality of the whole window.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from math import ceil

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField

from arribo.llm.batches import add_columns, utf8
from arribo.llm.components import stored

WINDOW_WORDS = 10
# Bounds on the windows that are broadcast at a time.
BLOCK_WINDOWS = 200_000
BLOCK_BYTES = 64 << 20
CUT_WINDOWS = 10_000
_SEPARATORS = bytes(byte for byte in range(128) if not chr(byte).isalnum())
_FOLD = bytes.maketrans(_SEPARATORS, b" " * len(_SEPARATORS))


def words(text: bytes) -> list[bytes]:
    """Runs of ASCII letters, digits and non-ASCII characters, A-Z lowered."""
    return text.lower().translate(_FOLD).split()


def _cut_windows(size: int):
    """Arrow function from (id, text) to the text's runs of ``size`` words.

    A shorter text is one window, if it has words.  Windows leave in batches of
    bounded number, however long the text is.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for item_id, text in zip(batch.column(0).to_pylist(), utf8(batch.column(1))):
                item = words(text)
                starts = range(max(1, len(item) - size + 1)) if item else range(0)
                for first in range(0, len(starts), CUT_WINDOWS):
                    runs = [b" ".join(item[start : start + size]) for start in starts[first : first + CUT_WINDOWS]]
                    yield pa.RecordBatch.from_arrays([pa.array(runs, pa.binary()), pa.array([item_id] * len(runs), pa.string())], ["window", "item"])

    return run


def _window_blocks(benchmark: DataFrame, id_col: str, text_col: str, size: int) -> Iterator[dict]:
    """The items of each window, in blocks of bounded number and size.

    Windows are dealt to blocks together with their item, so that one window of
    very many items spreads over all blocks.
    """
    items = benchmark.select(F.col(id_col).cast("string"), F.col(text_col))
    windows = stored(items.mapInArrow(_cut_windows(size), "window binary, item string").distinct(), "windows")
    number, length = windows.agg(F.count("*"), F.coalesce(F.sum(F.octet_length("window")), F.lit(0))).first()
    blocks = max(1, ceil(number / BLOCK_WINDOWS), ceil(length / BLOCK_BYTES))
    for block in range(blocks):
        found: dict[tuple[bytes, ...], set] = defaultdict(set)
        for window, item in windows.where(F.pmod(F.xxhash64("window", "item"), F.lit(blocks)) == block).toLocalIterator():
            found[tuple(bytes(window).split())].add(item)
        yield dict(found)


def document_frequencies(docs: DataFrame, vocabulary: set[bytes], text_col: str) -> Counter:
    """In how many documents each word of a bounded vocabulary occurs."""
    known = docs.sparkSession.sparkContext.broadcast(frozenset(vocabulary))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter = Counter()
        for batch in batches:
            for text in utf8(batch.column(0)):
                found.update(known.value.intersection(words(text)))
        yield pa.RecordBatch.from_arrays([pa.array(list(found), pa.binary()), pa.array(list(found.values()), pa.int64())], ["word", "n"])

    counts = docs.select(text_col).mapInArrow(run, "word binary, n long").groupBy("word").agg(F.sum("n"))
    return Counter({bytes(word): n for word, n in counts.collect()})


def _prefix_index(block: dict, frequency: Counter) -> dict[bytes, set[tuple[int, int]]]:
    """Per prefix word, where in its windows it stands and how long they are."""
    index: dict[bytes, set[tuple[int, int]]] = defaultdict(set)
    for window in block:
        place = min(range(len(window)), key=lambda i: (frequency[window[i]], window[i], i))
        index[window[place]].add((place, len(window)))
    return dict(index)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    text_col: str = "text",
    item_id_col: str = "item_id",
    item_text_col: str = "text",
) -> DataFrame:
    """Add to each document the benchmark windows that it contains.

    New columns: ``n_words``; ``hit_spans``, the word ranges covered by
    windows as flattened start and end pairs, disjoint and in order;
    ``hit_items``, the ids (as strings, sorted) of the items they belong to.
    They replace columns of those names; all rows and other columns stay.

    Benchmark windows are broadcast in blocks of bounded size.  Each further
    block is one more pass over the documents, which are stored in between, so
    that a task holds one block at a time.  A null or empty text
    has no words; an item without words matches nothing, and an item without
    an id marks words but is not listed.
    """
    fields = [
        StructField("n_words", LongType()),
        StructField("hit_spans", ArrayType(LongType())),
        StructField("hit_items", ArrayType(StringType())),
    ]
    none = F.array().cast("array<bigint>")
    found = docs.withColumns({"n_words": F.lit(0).cast("long"), "hit_spans": none, "hit_items": F.array().cast("array<string>")})
    context = docs.sparkSession.sparkContext
    for number, block in enumerate(_window_blocks(benchmark, item_id_col, item_text_col, window)):
        if number:
            found = stored(found, "searched")
        frequency = document_frequencies(docs, {word for run in block for word in run}, text_col)
        shared = context.broadcast((block, _prefix_index(block, frequency)))
        found = add_columns(found, fields, _search(shared, text_col))
    return found


def _search(shared, text_col: str):
    def compute(batch: pa.RecordBatch):
        block, index = shared.value
        prefixes = index.keys()
        column = {name: batch.column(i) for i, name in enumerate(batch.schema.names)}
        counts, all_spans, all_items = [], [], []
        earlier = zip(column["hit_spans"].to_pylist(), column["hit_items"].to_pylist())
        for text, (spans, items) in zip(utf8(column[text_col]), earlier):
            text_words = words(text)
            if not prefixes.isdisjoint(text_words):
                hits, ids = _contained(text_words, block, index)
                spans = _merged([*zip(spans[::2], spans[1::2]), *hits])
                items = sorted(ids.union(items))
            counts.append(len(text_words))
            all_spans.append(spans)
            all_items.append(items)
        return [
            pa.array(counts, pa.int64()),
            pa.array(all_spans, pa.list_(pa.int64())),
            pa.array(all_items, pa.list_(pa.string())),
        ]

    return compute


def _contained(text_words: list[bytes], block: dict, index: dict) -> tuple[list[tuple[int, int]], set[str]]:
    hits, ids = [], set()
    for position, word in enumerate(text_words):
        for place, length in index.get(word, ()):
            start = position - place
            if start >= 0 and start + length <= len(text_words):
                items = block.get(tuple(text_words[start : start + length]))
                if items is not None:
                    hits.append((start, start + length))
                    ids.update(items)
    ids.discard(None)
    return hits, ids


def _merged(spans: list[tuple[int, int]]) -> list[int]:
    out: list[int] = []
    for start, end in sorted(spans):
        if out and start <= out[-1]:
            out[-1] = max(out[-1], end)
        else:
            out += [start, end]
    return out
