"""Named queries over a folder of corpus tables.

Each takes (spark, folder), runs its operator over the whole table and
returns the full result.  Tokenizer files come from the folder that the
environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arribo.llm.anchor_groups import fingerprint_groups
from arribo.llm.collocations import collocations
from arribo.llm.components import stored
from arribo.llm.conversations import longest_conversations, render_chat
from arribo.llm.decontamination import find_contamination
from arribo.llm.fingerprints import close_fingerprints, fingerprints, likeness, with_next_document
from arribo.llm.near_duplicates import near_duplicate_groups
from arribo.llm.packing import pack, token_pieces
from arribo.llm.quality import score_quality, train
from arribo.llm.repeated_strings import remove_repeated_strings
from arribo.llm.substring_dedup import remove_repeated_passages
from arribo.llm.token_counts import count_tokens

TOKEN_LIMIT = 4096
GOOD_QUALITY = 0.7


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Words of each document that lie in a benchmark window, and the items."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    found = find_contamination(docs, _table(spark, folder, "benchmark"))
    # Spans alternate start and end, so the covered words are a signed sum.
    covered = F.aggregate(
        F.transform("hit_spans", lambda edge, i: F.when(i % 2 == 0, -edge).otherwise(edge)),
        F.lit(0).cast("long"),
        lambda total, edge: total + edge,
    )
    return found.select(
        "doc_id",
        "n_words",
        covered.alias("n_hit"),
        F.size("hit_items").cast("long").alias("n_items"),
        F.sha2(F.array_join("hit_items", ",").cast("binary"), 256).alias("items_sha256"),
        (F.size("hit_spans") > 0).alias("contaminated"),
    )


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near duplicates of every document and the one to keep."""
    groups = near_duplicate_groups(_table(spark, folder, "documents"))
    return groups.select("doc_id", "n_shingles", "component_id", "kept")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Place of every document piece in training sequences of 2,048 tokens."""
    pieces = token_pieces(_table(spark, folder, "documents"), tokenizer("byte_bpe_50k.json"))
    return pack(pieces.withColumn("ids_crc32", F.crc32("tokens")).drop("tokens")).select(
        "doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"
    )


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every document, and whether they exceed a context of 4,096."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    counted = count_tokens(docs, tokenizer("piece_bpe_32k.model"))
    return counted.select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit"),
    )


def repeated_passages_removed(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the passages that another document keeps."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    return remove_repeated_passages(docs)


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint of every text and of a half-replaced edit of it.

    The second half of the edited text comes from the next document.  The
    likenesses to the edit and to the next document show how well the
    fingerprint tells related from unrelated texts; ``n_close`` counts the
    other fingerprints of the corpus within three bits.
    """
    docs = with_next_document(_table(spark, folder, "documents").select("doc_id", "text"))
    text, following = F.coalesce("text", F.lit("")), F.coalesce("next_text", F.lit(""))
    n_chars = F.char_length(text)
    half = F.floor(n_chars / 2).cast("int")
    edited = F.concat(F.substring(text, F.lit(1), n_chars - half), F.substring(following, F.lit(1), half))
    both = docs.select(
        "doc_id", "row_key", "next_key", n_chars.cast("long").alias("n_chars"), text.alias("text"), edited.alias("edited")
    ).withColumn("edited_sha256", F.sha2(F.col("edited").cast("binary"), 256))
    versions = both.select(
        "doc_id", "row_key", "next_key", "n_chars", "edited_sha256", F.posexplode(F.array("text", "edited")).alias("version", "text")
    )
    marked = fingerprints(versions)
    marked = stored(marked, "fingerprints")
    own = marked.where("version = 0").drop("version")
    edits = marked.where("version = 1").select("row_key", "next_key", F.col("fingerprint").alias("edit")).dropDuplicates(["row_key", "next_key"])
    nexts = own.select(F.col("row_key").alias("next_key"), F.col("fingerprint").alias("next")).dropDuplicates(["next_key"])
    close = close_fingerprints(own).groupBy("fingerprint").agg(F.count("*").alias("n_close"))
    joined = own.join(edits, ["row_key", "next_key"]).join(nexts, "next_key").join(close, "fingerprint", "left")
    return joined.select(
        "doc_id",
        "n_chars",
        "edited_sha256",
        F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"),
        F.lpad(F.lower(F.hex("edit")), 16, "0").alias("edited_fingerprint"),
        likeness(F.col("fingerprint"), F.col("edit")).alias("near_edited"),
        likeness(F.col("fingerprint"), F.col("next")).alias("near_next"),
        F.coalesce("n_close", F.lit(0)).cast("long").alias("n_close"),
    )


def held_out(id_col: str = "doc_id"):
    """Whether a document belongs to the quarter never used for training."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, from a model of the labelled ones."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    model = train(docs, _table(spark, folder, "labels").where(~held_out()))
    scored = score_quality(docs, model)
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= GOOD_QUALITY).cast("int").alias("predicted"))


def chat_transcripts(spark: SparkSession, folder: str) -> DataFrame:
    """Chat-formatted text of every conversation that no other one continues."""
    return render_chat(longest_conversations(_table(spark, folder, "conversations")))


def repeated_strings_removed(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes of each document in strings of 200 bytes that occur elsewhere."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    return remove_repeated_strings(docs).select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        "n_removed",
        "n_spans",
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def fingerprint_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The fingerprint of every document and the group that close ones form."""
    groups = fingerprint_groups(_table(spark, folder, "documents"))
    return groups.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def phrase_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The phrases of each language whose words belong together most."""
    return collocations(_table(spark, folder, "documents"))
