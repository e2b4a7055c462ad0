"""Corpus operators against plain Python that tries everything."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from arribo.llm import decontamination
from arribo.llm.conversations import longest_conversations
from arribo.llm.decontamination import find_contamination
from arribo.llm.fingerprints import BITS, fingerprints, with_next_document
from arribo.llm.near_duplicates import near_duplicate_groups
from arribo.llm.substring_dedup import chunk_ends, remove_repeated_passages


def _text(rng: random.Random, count: int, longest: int = 3) -> list[str]:
    return ["".join(rng.choices("abcdefghij", k=rng.randint(1, longest))) for _ in range(count)]


def _covered(text: str | None, items: list[tuple]) -> tuple[int, set[int], set[str]]:
    """Words, places of hit words and items, by trying every window everywhere."""
    def cut(value: str | None) -> list[str]:
        lowered = "".join(c.lower() if c.isascii() else c for c in value or "")
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)

    words, hit, found = cut(text), set(), set()
    for item_id, item_text in items:
        item = cut(item_text)
        size = min(10, len(item))
        for start in range(len(item) - size + 1 if size else 0):
            for place in range(len(words) - size + 1):
                if words[place : place + size] == item[start : start + size]:
                    hit.update(range(place, place + size))
                    found.update([] if item_id is None else [item_id])
    return len(words), hit, found


@pytest.mark.parametrize("block_windows", [decontamination.BLOCK_WINDOWS, 60])
def test_contamination(spark, monkeypatch, block_windows):
    monkeypatch.setattr(decontamination, "BLOCK_WINDOWS", block_windows)
    monkeypatch.setattr(decontamination, "CUT_WINDOWS", 7)
    rng = random.Random(3)
    items = [(f"i{n}", " ".join(_text(rng, rng.choice([2, 9, 10, 11, 40])))) for n in range(12)]
    items += [("copy", items[0][1]), (None, items[1][1]), ("null", None), ("blank", " ,.")]
    texts = [None, "", "É é", items[3][1].upper()]
    for _ in range(40):
        passage = rng.choice(items[:12])[1].split()
        first = rng.randrange(len(passage))
        texts.append(" - ".join(_text(rng, 15) + passage[first : first + rng.randint(5, 30)] + _text(rng, 5)))
    docs = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")
    rows = find_contamination(docs, spark.createDataFrame(items, "item_id string, text string")).collect()
    assert len(rows) == len(texts)
    for row in rows:
        n_words, hit, found = _covered(texts[row.doc_id], items)
        spans = zip(row.hit_spans[::2], row.hit_spans[1::2])
        assert (row.n_words, {i for a, b in spans for i in range(a, b)}, row.hit_items) == (n_words, hit, sorted(found))


def test_near_duplicate_groups(spark):
    rng = random.Random(4)
    texts: list[str | None] = [None, "", "a b", "A  b", "a b c d e"]
    for length in (12, 40, 90):
        for _ in range(6):
            base = _text(rng, length)
            texts.append(" ".join(base))
            for _ in range(rng.randint(0, 6)):
                changed = list(base)
                for place in rng.sample(range(length), rng.randint(0, max(1, length // 25))):
                    changed[place] = "zz"
                texts.append(" ".join(changed))
    sets = []
    for text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        size = min(5, len(words))
        sets.append({tuple(words[i : i + size]) for i in range(len(words) - size + 1)} if words else set())
    group = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 75 * len(a | b):
                low, high = sorted((group[i], group[j]))
                group = [low if own == high else own for own in group]
    found = near_duplicate_groups(spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")).collect()
    assert {row.doc_id: (row.n_shingles, row.component_id) for row in found} == {i: (len(sets[i]), group[i]) for i in range(len(texts))}


def test_fingerprint_bits_are_majority_votes(spark):
    rng = random.Random(5)
    texts = ["", "one", *(" ".join(_text(rng, count)) for count in (2, 3, 30, 400))]
    docs = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")
    pairs = []
    for doc_id, text in enumerate(texts):
        words = [*text.lower().split(" "), None]
        pairs += [(doc_id, *pair) for pair in zip(words, words[1:])]
    hashes = defaultdict(list)
    for row in spark.createDataFrame(pairs, "doc_id long, a string, b string").select("doc_id", F.xxhash64("a", "b").alias("h")).collect():
        hashes[row.doc_id].append(row.h % 2**BITS)
    for row in fingerprints(docs).collect():
        own = hashes[row.doc_id]
        assert row.fingerprint % 2**BITS == sum(1 << bit for bit in range(BITS) if 2 * sum(h >> bit & 1 for h in own) > len(own))


@pytest.mark.parametrize("range_rows", [1, 7, 60, 1000])
def test_next_document_for_any_number_of_ranges(spark, range_rows):
    ids = random.Random(6).sample(range(-500, 500), 150)
    docs = spark.createDataFrame([(i, f"text {i}") for i in [*ids, None]], "doc_id long, text string")
    ordered = [*sorted(ids, reverse=True), None]
    expected = {own: f"text {following}" for own, following in zip(ordered, [*ordered[1:], ordered[0]])}
    assert {row.doc_id: row.next_text for row in with_next_document(docs, range_rows=range_rows).collect()} == expected


def test_only_conversations_that_nothing_continues_stay(spark):
    # Made-up chats over two turns' texts, so that many begin alike.
    rng = random.Random(7)
    chats = {conv: tuple((rng.choice("ua"), rng.choice(["x", None])) for _ in range(rng.randint(1, 4))) for conv in range(80)}
    kept = {
        conv
        for conv, told in chats.items()
        if not any(other[: len(told)] == told and (len(other) > len(told) or i < conv) for i, other in chats.items() if i != conv)
    }
    rows = [(conv, turn, *told) for conv, chat in chats.items() for turn, told in enumerate(chat)]
    result = longest_conversations(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string"))
    assert Counter(row.conv_id for row in result.collect()) == {conv: len(chats[conv]) for conv in kept}


def test_long_repeated_patterns_are_chunked_alike_after_a_shift():
    rng = random.Random(8)
    for period in (1, 2, 3, 7, 40, 64):
        pattern = "".join(rng.choices("abcdeé", k=period)).encode()
        stretch = pattern * (200_000 // len(pattern))
        ends = [0, *chunk_ends(stretch)]
        own = {stretch[a:b] for a, b in zip(ends, ends[1:])}
        moved = b"".join(rng.choices([b"q", b"w", b"r"], k=5003)) + stretch[len(pattern) :] + b" the end"
        ends = [0, *chunk_ends(moved)]
        assert ends[-1] == len(moved) and all(moved[a:b].decode() for a, b in zip(ends, ends[1:]))
        new = sum(b - a for a, b in zip(ends, ends[1:]) if moved[a:b] not in own)
        assert new < 5003 + 2_000


def test_planted_passages_are_cut_and_other_text_stays(spark):
    # What is cut must stand in another document; most of each passage must go.
    rng = random.Random(9)
    passages = [" ".join(_text(rng, 80, 12)) for _ in range(8)]
    texts = []
    for number in range(40):
        before, after = (" ".join(_text(rng, 60, 12)) for _ in range(2))
        texts.append((number, f"{before} {passages[number % 8]} {after}", len(passages[number % 8])))
    rows = remove_repeated_passages(spark.createDataFrame(texts, "doc_id long, text string, size int")).collect()
    for passage in range(8):
        group = [row for row in rows if row.doc_id % 8 == passage]
        assert sorted(row.n_removed > 0 for row in group) == [False, True, True, True, True]
        assert all(row.n_removed <= row.size + 20 for row in group)
    assert sum(row.n_removed for row in rows) > 0.7 * sum(row.size for row in rows) * 4 / 5
