"""Collocations, spelling variants and fingerprint groups against brute force.

All texts are made up for the tests.
"""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash

from arribo.llm import anchor_groups
from arribo.llm.anchor_groups import RADIUS, anchors, fingerprint_groups
from arribo.llm.collocations import collocations
from arribo.llm.spelling_variants import document_words, spelling_variants

SCHEMA = "doc_id long, text string, lang string, word string, n string, phrase string, anchor string"


def _docs(spark, rows):
    return spark.createDataFrame([(i, text, lang, "a", "b", "c", "d") for i, text, lang in rows], SCHEMA)


def _texts() -> list[tuple]:
    rng = random.Random(3)
    words = ["Alpha", "beta", "gamma,", "délta", "epsilon.", "zeta\n", "eta", "theta", "w" * 2000]
    texts = [" ".join(rng.choices(words, weights=[9, 8, 3, 7, 2, 1, 6, 5, 1], k=rng.randint(0, 60))) for _ in range(150)]
    texts += ["one\ttwo three  four", "one two three four five"] * 12 + ["", None, " ., ", "alone", texts[0]]
    rows = [(i, text, rng.choice(["en", "en", "de", None])) for i, text in enumerate(texts)]
    return [*rows, rows[0], (None, texts[1], "en")]


def test_collocations_equal_brute_force(spark):
    rows, min_count, top = _texts(), 4, 15
    counts = defaultdict(Counter)
    for _, text, lang in rows:
        for piece in re.split("[.,;:!?\n-\r]", (text or "").replace("A", "a")):
            words = [word for word in re.split("[ \t]", piece) if word]
            for size in (1, 2, 3):
                counts[lang or "und"].update(tuple(words[i : i + size]) for i in range(len(words) - size + 1))
    expected = []
    for lang, found in counts.items():
        total = sum(n for phrase, n in found.items() if len(phrase) == 1)
        candidates = {phrase: n for phrase, n in found.items() if len(phrase) > 1 and n >= min_count}
        contained = {
            part for phrase, n in candidates.items() if len(phrase) == 3 for part in (phrase[:2], phrase[1:]) if 100 * n >= 50 * candidates[part]
        }
        scored = []
        for phrase in candidates.keys() - contained:
            a = candidates[phrase]
            cuts = [(found[phrase[:k]], found[phrase[k:]]) for k in range(1, len(phrase))]
            score, _, (left, right) = min((1_000_000 * a * a // (left * right), k, (left, right)) for k, (left, right) in enumerate(cuts))
            scored.append((-score, -a, " ".join(phrase).encode(), left, right))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(scored)[:top], 1):
            expected.append((lang, rank, phrase.decode(), -a, left, right, total, -score))
    result = collocations(_docs(spark, rows), min_count=min_count, top=top).collect()
    assert sorted(map(tuple, result)) == sorted(expected)
    assert len(expected) > 20


def _one_edit(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(a) + 1 == len(b) and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def test_spelling_variants_equal_brute_force(spark):
    rng = random.Random(4)
    words = {"".join(rng.choices("abé", k=rng.randint(4, 9))) for _ in range(500)} | {"a" * size for size in range(5, 40)} | {"b" * 3000, "b" * 2999}
    counts = {word: rng.choice([1, 2, 3, 30, 400, 5000]) for word in words}
    rows = [(word, n) for word, n in counts.items()] + [(None, 9), ("aaaaaab", 1), ("aaaaaab", 1)]
    counts["aaaaaab"] = counts.get("aaaaaab", 0) + 2
    known = {word: n for word, n in counts.items() if len(word) >= 5 and n >= 2}
    near = {word: [other for other in known if abs(len(word) - len(other)) < 2 and _one_edit(word, other)] for word in known}
    form = {}
    for word, others in near.items():
        best = min(others, key=lambda other: (-known[other], other), default=word)
        form[word] = best if known[best] >= 10 * known[word] else None
    expected = set()
    for word, n in known.items():
        root = word
        while form[root]:
            root = form[root]
        expected.add((word, form[word], root, n, len(near[word]), known.get(form[word])))
    result = spelling_variants(spark.createDataFrame(rows, "word string, n long"), min_length=5)
    assert result.columns == ["word", "form", "root", "n", "n_near", "form_n"]
    assert Counter(map(tuple, result.collect())) == Counter(expected)
    assert sum(row[1] is not None for row in expected) > 50


def test_words_of_documents(spark):
    rows = [(1, "Straße2straße ÀÉÎ-grande Grande grandes", "x"), (2, None, "x"), (None, "grandes", "x"), (3, "", "x")]
    found = {tuple(row) for row in document_words(_docs(spark, rows), min_length=6).collect()}
    assert found == {(1, "straße", 2), (1, "grande", 2), (1, "grandes", 1), (None, "grandes", 1)}


def _fingerprint(text: str | None) -> int:
    words = re.findall("[^ \t-\r]+", re.sub("[A-Z]", lambda letter: letter[0].lower(), text or ""))
    shingles = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes))


@pytest.mark.parametrize("paired_from, block", [(10**9, 20_000), (0, 20_000), (10**9, 7)])
def test_fingerprint_groups_equal_brute_force(spark, monkeypatch, paired_from, block):
    monkeypatch.setattr(anchor_groups, "BLOCK", block)
    rng = random.Random(6)
    texts = [None, "", " \n", "ÄB c", "Äb C", "one two three", *(" ".join(rng.choices("abcdef", k=9)) for _ in range(30))]
    for _ in range(4):
        base = [str(rng.random()) for _ in range(400)]
        for _ in range(15):
            base[rng.randrange(400)] = "other"
            texts.append(" ".join(base))
    rows = [(i, text, "en") for i, text in enumerate(texts)]
    rows += [rows[-1], (None, texts[-1], "en"), (None, "nobody else", "en")]
    prints = [_fingerprint(text) for _, text, _ in rows]
    groups = list(range(len(rows)))
    for i in range(len(rows)):
        for j in range(i):
            if (prints[i] ^ prints[j]).bit_count() <= RADIUS and groups[i] != groups[j]:
                groups = [groups[j] if group == groups[i] else group for group in groups]
    least = {group: min((row[0] for row, own in zip(rows, groups) if own == group and row[0] is not None), default=None) for group in groups}
    expected = Counter((row[0], value, least[group]) for row, value, group in zip(rows, prints, groups))
    result = fingerprint_groups(_docs(spark, rows), paired_from=paired_from).collect()
    assert Counter((row.doc_id, row.fingerprint % 2**64, row.component_id) for row in result) == expected


def test_close_fingerprints_share_an_anchor():
    rng = np.random.default_rng(7)
    prints = rng.integers(-(2**63), 2**63 - 1, 2000)
    changed = prints.copy()
    for row in range(len(prints)):
        for bit in rng.choice(64, RADIUS, replace=False):
            changed[row] ^= np.uint64(1 << int(bit)).astype(np.int64)
    for joined in (1, 2):
        rows, places, home = anchors(prints, joined)
        other_rows, other_places, _ = anchors(changed, joined)
        met = set(zip(rows[home].tolist(), places[home].tolist())) & set(zip(other_rows.tolist(), other_places.tolist()))
        assert {row for row, _ in met} == set(range(len(prints)))


def test_empty_tables(spark):
    docs = _docs(spark, [])
    assert collocations(docs).count() == 0
    assert spelling_variants(document_words(docs)).count() == 0
    assert fingerprint_groups(docs).count() == 0
