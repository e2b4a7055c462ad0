"""Tokens, packing, leaks, fingerprints, quality, chats and archives."""

from __future__ import annotations

import datetime as dt
import gzip
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from arribo.llm.archives import damaged_records, read_warc, write_warc
from arribo.llm.conversations import longest_conversations, render_chat
from arribo.llm.decontamination import find_contamination
from arribo.llm.fingerprints import BITS, RADIUS, close_fingerprints, fingerprints
from arribo.llm.packing import encode, pack, token_pieces
from arribo.llm.quality import features, fit, score_quality, train
from arribo.llm.queries import document_fingerprints
from arribo.llm.token_counts import count_tokens
from tests.conftest import data_dir

TEXTS = [None, "", "  a  b ", "Ünï <|endoftext|> 日本 🎉\r\n\n x", "</s> 12 it's", "word " * 3000, "word " * 3000]


@pytest.fixture(scope="module")
def docs(spark):
    made_up = spark.createDataFrame([*enumerate(TEXTS)], "doc_id long, text string")
    landed = spark.read.parquet(f"{data_dir('sf0.001')}/documents.parquet").select(F.col("doc_id") + 100, "text")
    return made_up.union(landed)


def test_token_counts_equal_the_library(docs):
    import sentencepiece

    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    for row in count_tokens(docs, path).collect():
        assert row.n_tokens == len(model.encode(row.text or ""))


def test_pieces_hold_the_library_ids_and_fill_sequences(docs):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    rows = pack(token_pieces(docs, path), group_items=40).toPandas()
    for row in docs.collect():
        own = rows[rows.doc_id == row.doc_id].sort_values("piece")
        ids = np.frombuffer(b"".join(own.tokens), "<u4").tolist()
        assert ids == [*library.encode(row.text or "", add_special_tokens=False).ids, 0]
        assert (own.length[1:] == 2048).all()
    ordered = rows.sort_values(["sequence_id", "offset"])
    ends = ordered.groupby("sequence_id").length.cumsum()
    assert (ends - ordered.length == ordered.offset).all() and ends.max() <= 2048
    assert rows.sequence_id.nunique() <= 1.05 * rows.length.sum() / 2048 + 1


def test_benchmark_windows_are_found_whole(spark):
    item = "a b c d e f g h i j k l"
    benchmark = spark.createDataFrame([(1, item), (2, "Short, item"), (3, None), (None, "no id")], "item_id long, text string")
    texts = [f"x {item.upper()}! y", "a b c d e f g h i", "z short item short item", None, "no id"]
    docs = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string").withColumn("n_words", F.lit("clash"))
    found = {row.doc_id: (row.n_words, row.hit_spans, row.hit_items) for row in find_contamination(docs, benchmark).collect()}
    assert found == {0: (14, [1, 13], ["1"]), 1: (9, [], []), 2: (5, [1, 5], ["2"]), 3: (0, [], []), 4: (2, [0, 2], [])}


@pytest.mark.parametrize("radius", [RADIUS, 7])
def test_close_fingerprints_equal_brute_force(spark, docs, radius):
    marked = fingerprints(docs)
    values = {row.fingerprint for row in marked.collect()} | {5, 4, 3, -1, -2, 2**62}
    frame = spark.createDataFrame([(value,) for value in values], "fingerprint long")
    near = {(a, b) for a in values for b in values if a != b and ((a ^ b) % 2**BITS).bit_count() <= radius}
    assert {tuple(row) for row in close_fingerprints(frame, radius).collect()} == near


def test_repeated_documents_keep_their_rows_and_edits(spark, workdir):
    text, other = "one two three four five six", "seven eight nine ten eleven"
    rows = [(2, text)] * 4 + [(1, other)]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{workdir}/documents.parquet")
    edits = [text[:14] + text[:13], text[:14] + other[:13], other[:14] + text[:13]]
    marked = fingerprints(spark.createDataFrame([*enumerate(edits)], "edit long, text string")).collect()
    own, last, lowest = (f"{row.fingerprint % 2**64:016x}" for row in sorted(marked))
    found = sorted((row.doc_id, row.edited_fingerprint) for row in document_fingerprints(spark, workdir).collect())
    assert found == sorted([(2, own)] * 3 + [(2, last), (1, lowest)])


def test_quality_model_learns_an_interaction():
    rows = np.random.default_rng(3).normal(size=(4000, 3))
    labels = ((rows[:, 0] > 0) ^ (rows[:, 1] > 0)).astype(float)
    model = fit(rows[:3000], labels[:3000])
    assert ((model.score(rows[3000:]) > 0.5) == labels[3000:]).mean() > 0.85


def test_quality_features_see_long_words_at_the_end():
    text = b"word " * 5000
    assert features(text)[-1] == 4
    assert features(text + b" ".join([b"x" * 104] * 2))[-1] == (2 * 104 + 3 * 4) / 5
    assert features(b"")[-1] == 0


def test_quality_without_labels_scores_one_half(docs, spark):
    model = train(docs, spark.createDataFrame([], "doc_id long, quality int"))
    assert {row.score for row in score_quality(docs, model).collect()} == {0.5}


def test_only_longest_snapshots_are_rendered(spark):
    # Made-up chat turns.
    told = [("user", "hi"), ("assistant", "hello"), ("user", None)]
    rows = [(conv, turn, *told[turn]) for conv, length in ((1, 1), (2, 3), (3, 3), (4, 2)) for turn in range(length)]
    rows += [(5, 0, "user", "other"), (5, 0, "user", "other"), (None, 0, "user", "hi")]
    result = render_chat(longest_conversations(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")))
    assert {(row.conv_id, row.n_turns) for row in result.collect()} == {(2, 3), (5, 1)}
    assert result.where("conv_id = 5").first().text == "<|user|>\nother\n<|end|>\n"


def test_archive_round_trip_and_audit(spark, workdir):
    # Made-up pages: empty ones, some with line ends at their end, and some that
    # hold the start of an archive record; every tenth has no id.
    pages = spark.range(300).selectExpr("if(id % 10 = 9, NULL, id) AS page_id", "concat('http://x/', id) AS url", "concat('<p>\\r\\n\\r\\n', id, 'é</p>\\n') AS html")
    mark = "\\r\\n\\r\\nWARC/1.1\\r\\nContent-Length: 3\\r\\n\\r\\n"
    ends = f"CASE length(url) + ascii(right(url, 1)) % 5 - 10 WHEN 1 THEN '' WHEN 2 THEN concat(html, '\\r\\n\\r\\n') WHEN 3 THEN concat(html, '{mark}', url, '{mark}') ELSE html END"
    pages = pages.withColumn("html", F.expr(ends)).repartition(3, "url")
    day = dt.datetime(2025, 1, 1)
    write_warc(pages, f"{workdir}/a", day)
    # Made-up damage: two pages altered, one missing, one more.
    damaged = pages.where("url <> 'http://x/7'").withColumn("html", F.expr("if(url IN ('http://x/200', 'http://x/299'), reverse(html), html)"))
    write_warc(damaged.unionByName(spark.createDataFrame([(1000, "u", "h")], pages.schema)).coalesce(3), f"{workdir}/b", day)
    first, second = (read_warc(spark, f"{workdir}/{name}") for name in "ab")
    assert first.select(*pages.columns).exceptAll(pages).count() == 0 and first.count() == 300
    assert first.where("record LIKE '%WARC-Date: 2025-01-01T00:00:00Z%'").count() == 300
    assert damaged_records(first, first).count() == 0
    found = {row.page_id: (row.first_digest is None, row.second_digest is None) for row in damaged_records(first, second).collect()}
    assert {7: (False, True), 200: (False, False), 1000: (True, False)}.items() <= found.items()
    assert found.keys() == {7, 200, 1000, None}


def test_archive_with_a_wrong_length_keeps_its_other_records(spark, workdir):
    # A made-up file whose first record is shorter than its header says.
    records = [f"WARC/1.1\r\nWARC-Record-ID: <urn:page:{i}>\r\nContent-Length: {size}\r\n\r\nabc" for i, size in enumerate([5, 3, 3])]
    os.makedirs(workdir, exist_ok=True)
    with gzip.open(f"{workdir}/x.gz", "wb") as file:
        file.write(("\r\n\r\n".join(records) + "\r\n\r\n").encode())
    found = sorted((row.offset, row.page_id, row.html) for row in read_warc(spark, workdir).collect())
    size = len(records[0]) + 4
    assert found == [(0, 0, "abc"), (size, 1, "abc"), (2 * size, 2, "abc")]


def test_long_blanks_have_the_library_ids():
    from tokenizers import Tokenizer

    text = "a" + " " * 1_200_000 + "b  c"
    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    assert encode(file, text) == Tokenizer.from_file(file).encode(text, add_special_tokens=False).ids
