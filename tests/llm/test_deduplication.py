"""Deduplication operators against brute force on made-up texts."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from arribo.llm.components import connected_components
from arribo.llm.fingerprints import fingerprints, with_next_document
from arribo.llm.near_duplicates import near_duplicate_groups
from arribo.llm.repeated_strings import WINDOW, remove_repeated_strings
from arribo.llm.substring_dedup import remove_repeated_passages
from arribo.llm.suffix_array import suffix_array
from corpus_pipeline import keep_one_of_near_duplicates

SCHEMA = "doc_id long, text string, kept string, row_key string"


def _words(rng: random.Random, count: int) -> list[str]:
    return ["".join(rng.choices("abcdéf", k=rng.randint(2, 8))) for _ in range(count)]


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(5)
    base, passage = _words(rng, 120), " ".join(_words(rng, 60))
    texts = [" ".join(base), " ".join(base), " ".join([*base[:-4], *_words(rng, 4)]), " ".join(_words(rng, 90))]
    texts += [f"{' '.join(_words(rng, 30))} {passage} {' '.join(_words(rng, 30))}" for _ in range(4)]
    texts += [None, "", " \n", "one two", "One two", "a" * 900, texts[0]]
    out = [(number, text, "x", "y") for number, text in enumerate(texts)]
    return [*out, out[3], (None, texts[3], None, None)]


def test_suffix_array_equals_sorting():
    rng = random.Random(1)
    for _ in range(500):
        text = [rng.randrange(rng.choice([1, 2, 3, 9])) for _ in range(rng.randrange(40))]
        assert suffix_array(text) == sorted(range(len(text)), key=lambda start: text[start:])


def test_components(spark):
    links = spark.createDataFrame([(5, 4), (4, 3), (9, 8), (3, 9), (20, 21), (7, 7)], "a long, b long")
    assert {tuple(row) for row in connected_components(links).collect()} == {(4, 3), (5, 3), (8, 3), (9, 3), (21, 20)}


def test_repeated_strings_equal_brute_force(spark, rows):
    texts = [(text or "").encode() for _, text, _, _ in rows]
    counts = Counter(text[i : i + WINDOW] for text in texts for i in range(len(text) - WINDOW + 1))
    expected = Counter()
    for (doc_id, *_), text in zip(rows, texts):
        covered = bytearray(len(text))
        for i in range(len(text) - WINDOW + 1):
            if counts[text[i : i + WINDOW]] > 1:
                covered[i : i + WINDOW] = b"x" * WINDOW
        expected[doc_id, bytes(byte for byte, gone in zip(text, covered) if not gone)] += 1
    result = remove_repeated_strings(spark.createDataFrame(rows, SCHEMA)).collect()
    assert Counter((row.doc_id, bytes(row.kept)) for row in result) == expected


def test_near_duplicates(spark, rows):
    groups = near_duplicate_groups(spark.createDataFrame(rows, SCHEMA)).collect()
    found = {row.doc_id: row.component_id for row in groups}
    assert len(groups) == len(rows)
    assert [found[i] for i in (0, 1, 2, 3, 14, None)] == [0, 0, 0, 3, 0, 3]
    assert [found[i] for i in (8, 9, 10, 11, 12)] == [8, 9, 10, 11, 11]
    assert all(row.kept == (row.doc_id == row.component_id) for row in groups if row.doc_id is not None)


def test_one_row_of_each_near_duplicate_group_stays(spark):
    rng = random.Random(8)
    base, second, third, fourth = (_words(rng, 80) for _ in range(4))
    near = " ".join([*base[:-2], "zz", "zz"])
    texts = {"base": " ".join(base), "near": near, "second": " ".join(second), "third": " ".join(third), "fourth": " ".join(fourth)}
    rows = [(1, texts["base"])] * 3 + [(1, near), (2, near), (1, texts["second"]), (7, texts["second"])]
    rows += [(None, texts["third"]), (None, texts["third"]), (None, texts["fourth"]), (9, ""), (9, ""), (None, None), (None, None)]
    kept = keep_one_of_near_duplicates(spark, spark.createDataFrame(rows, "doc_id long, text string"), "").collect()
    names = {text: name for name, text in texts.items()} | {near: "base"}
    found = Counter((row.doc_id, names.get(row.text, row.text)) for row in kept)
    assert found == {(1, "base"): 1, (1, "second"): 1, (None, "third"): 1, (None, "fourth"): 1, (9, ""): 2, (None, None): 2}


def test_callers_columns_stay(spark):
    rng = random.Random(9)
    texts = [" ".join(_words(rng, 90)) for _ in range(3)] + [""]
    texts += texts
    names = ["row_key", "text_key", "rank", "terms", "rows", "vote", "place", "repeated", "lost_chunks", "removed_parts", "range", "head", "others"]
    rows = [(i, text, *(f"{name} {i}" for name in names)) for i, text in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, " + ", ".join(f"`{name}` string" for name in names))
    expected = {row[0]: row[2:] for row in rows}
    own = [name for name in names if name != "row_key"]
    for result in (remove_repeated_passages(docs), remove_repeated_strings(docs), keep_one_of_near_duplicates(spark, docs, "")):
        found = {row.doc_id: tuple(row[name] for name in names) for row in result.collect()}
        assert found and all(expected[doc_id] == values for doc_id, values in found.items())
    for result in (with_next_document(docs), fingerprints(docs)):
        found = {row.doc_id: tuple(row[name] for name in own) for row in result.collect()}
        assert found == {doc_id: values[1:] for doc_id, values in expected.items()}


def test_repeated_passage_stays_once(spark, rows):
    result = remove_repeated_passages(spark.createDataFrame(rows, SCHEMA)).collect()
    passages = [row for row in result if row.doc_id in (4, 5, 6, 7)]
    assert sorted(row.n_removed > 200 for row in passages) == [False, True, True, True]
    assert sum(bool(row.text) for row in result if row.doc_id in (0, 1, 14)) == 1
    assert next(row for row in result if row.doc_id == 8).text is None


@pytest.mark.parametrize("operator", [near_duplicate_groups, remove_repeated_strings, remove_repeated_passages])
def test_empty_table(spark, operator):
    assert operator(spark.createDataFrame([], SCHEMA)).count() == 0
