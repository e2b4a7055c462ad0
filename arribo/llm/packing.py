"""Packing of tokenised documents into fixed-length training sequences.

Documents become token pieces of at most one sequence length.  Pieces are
packed by best fit inside bounded groups; nearly full sequences are final,
and the underfull ones of several groups meet again as single items in the
next round, so space left over in one group is filled from another.
"""

from __future__ import annotations

import itertools
import json
import math
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arribo.session import fresh_dir

SEQUENCE_LENGTH = 2048
GROUP_ITEMS = 100_000
NEARLY_FULL = 0.998
# Longer runs of white space exceed what the fast encoder can backtrack.
LONG_BLANK = 100_000
# The split pattern of the byte-level vocabulary.
WORD_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def _byte_of_letter() -> dict[str, int]:
    """Byte-level vocabularies write each byte as one printable letter."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    other = [byte for byte in range(256) if byte not in plain]
    return {chr(byte): byte for byte in plain} | {chr(256 + i): byte for i, byte in enumerate(other)}


@lru_cache(maxsize=2)
def load_encoding(tokenizer_file: str):
    """A fast encoder with the ids of a byte-level BPE ``tokenizer.json``."""
    import tiktoken

    with open(tokenizer_file, encoding="utf-8") as file:
        content = json.load(file)
    special = {token["content"]: token["id"] for token in content["added_tokens"]}
    letters = _byte_of_letter()
    ranks = {
        bytes(letters[letter] for letter in piece): rank
        for piece, rank in content["model"]["vocab"].items()
        if piece not in special
    }
    return tiktoken.Encoding(tokenizer_file, pat_str=WORD_PATTERN, mergeable_ranks=ranks, special_tokens=special)


@lru_cache(maxsize=2)
def load_tokenizer(tokenizer_file: str):
    """The tokenizer of a ``tokenizer.json`` by its own library."""
    from tokenizers import Tokenizer

    return Tokenizer.from_file(tokenizer_file)


def encode(tokenizer_file: str, text: str) -> list[int]:
    """The ids of a text, special tokens in it included."""
    if len(text) >= LONG_BLANK and any(blank.end() - blank.start() >= LONG_BLANK for blank in re.finditer(r"\s+", text)):
        return load_tokenizer(tokenizer_file).encode(text, add_special_tokens=False).ids
    return load_encoding(tokenizer_file).encode(text, allowed_special="all")


def token_pieces(
    docs: DataFrame,
    tokenizer_file: str,
    sequence_length: int = SEQUENCE_LENGTH,
    end_id: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Tokenise whole texts, end each with ``end_id`` and cut the longer ones.

    One row per piece: the document's id, ``piece`` (from 0), ``start`` (its
    tokens before this piece), ``length`` and ``tokens`` (little-endian
    unsigned 32-bit ids).  Only a document longer than a sequence is cut; all
    of its pieces but the first are full.  A null or empty text is the end
    token alone.  Repeated rows are documents of their own.
    """
    docs.sparkSession.sparkContext.addFile(tokenizer_file)
    name = tokenizer_file.rpartition("/")[2]
    source = docs.select(F.col(id_col), F.col(text_col).alias("text"))
    id_field = source.schema[id_col]
    out = f"`{id_col}` {id_field.dataType.simpleString()}, piece int, start long, length long, tokens binary"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file = SparkFiles.get(name)
        for batch in batches:
            for first in range(0, batch.num_rows, 500):
                part = batch.slice(first, 500)
                rows, piece, start, length, tokens = [], [], [], [], []
                for row, text in enumerate(part.column(1).to_pylist()):
                    ids = encode(file, text or "")
                    ids.append(end_id)
                    data = np.array(ids, "<u4")
                    cuts = [0, *range(len(ids) % sequence_length or sequence_length, len(ids) + 1, sequence_length)]
                    if len(ids) <= sequence_length:
                        cuts = [0, len(ids)]
                    for number, (low, high) in enumerate(zip(cuts, cuts[1:])):
                        rows.append(row)
                        piece.append(number)
                        start.append(low)
                        length.append(high - low)
                        tokens.append(data[low:high].tobytes())
                columns = [
                    part.column(0).take(pa.array(rows, pa.int64())),
                    pa.array(piece, pa.int32()),
                    pa.array(start, pa.int64()),
                    pa.array(length, pa.int64()),
                    pa.array(tokens, pa.binary()),
                ]
                yield pa.RecordBatch.from_arrays(columns, [id_col, "piece", "start", "length", "tokens"])

    return source.mapInArrow(run, out)


def best_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, int]:
    """The bin of each item and the number of bins, longest items first.

    Each item goes to the fullest bin that still holds it.  Bins are stacked
    by free space, and the bits of one integer tell which stacks have bins.
    """
    bins = np.empty(len(lengths), np.int64)
    stacks: list[list[int]] = [[] for _ in range(capacity + 1)]
    open_stacks, count = 0, 0
    for item in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[item])
        fitting = open_stacks >> length
        if fitting:
            free = length + (fitting & -fitting).bit_length() - 1
            chosen = stacks[free].pop()
            if not stacks[free]:
                open_stacks ^= 1 << free
        else:
            free, chosen = capacity, count
            count += 1
        bins[item] = chosen
        free -= length
        if free:
            stacks[free].append(chosen)
            open_stacks |= 1 << free
    return bins, count


def _pack_group(capacity: int):
    """Best fit within one group: each new bin holds the members of its items."""

    def run(table: pa.Table) -> pa.Table:
        table = table.sort_by([("load", "descending"), ("item", "ascending")])
        loads = table["load"].to_numpy()
        bins, count = best_fit(loads, capacity)
        order = np.argsort(bins, kind="stable")
        members = table["members"].combine_chunks()
        sizes = np.asarray(members.value_lengths())[order]
        taken = members.take(pa.array(order))
        per_bin = np.bincount(bins[order], weights=sizes, minlength=count).astype(np.int64)
        ends = np.concatenate([[0], np.cumsum(per_bin)]).astype(np.int32)
        first = np.searchsorted(bins[order], np.arange(count))
        return pa.table(
            {
                "item": table["item"].take(pa.array(order[first])),
                "load": pa.array(np.bincount(bins, weights=loads, minlength=count).astype(np.int64)),
                "members": pa.ListArray.from_arrays(pa.array(ends), taken.flatten()),
            }
        )

    return run


def pack(
    pieces: DataFrame,
    sequence_length: int = SEQUENCE_LENGTH,
    group_items: int = GROUP_ITEMS,
) -> DataFrame:
    """Assign every piece a ``sequence_id`` and a gapless ``offset`` in it.

    ``pieces`` has a ``length`` from 1 to the sequence length; its other
    columns are carried along, except that columns named ``sequence_id`` and
    ``offset`` are replaced.  Every round deals the items to groups of about
    ``group_items``, so no task ever holds more than that; rounds end when
    one group held all that was left, or when merging no longer helps.
    Each round is a table in the shared checkpoint folder.
    """
    spark = pieces.sparkSession
    pieces = pieces.drop("sequence_id", "offset")
    columns = pieces.columns
    items = pieces.select(
        F.xxhash64(*[F.col(c) for c in columns]).alias("item"),
        F.col("length").cast("long").alias("load"),
        F.array(F.struct(*columns)).alias("members"),
    )
    items = _stored(spark, items)
    finished = []
    left = items.count()
    for turn in itertools.count():
        groups = math.ceil(left / group_items)
        if not groups:
            break
        dealt = items.withColumn("group", F.pmod(F.xxhash64("item", F.lit(turn)), F.lit(groups)))
        packed = _stored(spark, dealt.groupBy("group").applyInArrow(
            _drop_group(_pack_group(sequence_length)), items.schema
        ))
        full = F.col("load") >= math.ceil(NEARLY_FULL * sequence_length)
        items = packed.where(~full)
        remaining = items.count()
        if groups == 1 or remaining > 0.98 * left:
            finished.append(packed)
            break
        finished.append(packed.where(full))
        left = remaining
    if not finished:
        finished = [items]
    sequences = finished[0]
    for more in finished[1:]:
        sequences = sequences.unionByName(more)
    return _placed(sequences, columns)


def _drop_group(run):
    return lambda table: run(table.drop_columns(["group"]))


def _stored(spark, frame: DataFrame) -> DataFrame:
    path = fresh_dir(spark, "packing")
    frame.write.parquet(path)
    return spark.read.schema(frame.schema).parquet(path)


def _placed(sequences: DataFrame, columns: list[str]) -> DataFrame:
    """One row per piece with its offset: the lengths before it in its bin."""
    numbered = sequences.select(F.monotonically_increasing_id().alias("sequence_id"), "members")
    id_type = numbered.schema["members"].dataType.elementType
    piece_type = f"struct<{','.join(f'`{f.name}`:{f.dataType.simpleString()}' for f in id_type)}>"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            members = batch.column(1)
            counts = np.asarray(members.value_lengths())
            flat = members.flatten()
            lengths = flat.field("length").to_numpy()
            before = np.cumsum(lengths) - lengths
            firsts = np.cumsum(counts) - counts
            offsets = before - np.repeat(before[firsts], counts)
            ids = batch.column(0).take(pa.array(np.repeat(np.arange(len(counts)), counts)))
            yield pa.RecordBatch.from_arrays([ids, pa.array(offsets, pa.int64()), flat], ["sequence_id", "offset", "piece_row"])

    placed = numbered.mapInArrow(run, f"sequence_id long, offset long, piece_row {piece_type}")
    return placed.select(*[F.col("piece_row").getField(c).alias(c) for c in columns], "sequence_id", "offset")
