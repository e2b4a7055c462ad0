"""From raw documents to packed training sequences, in five stages.

Each stage takes (spark, docs, folder of tables) and returns the documents it
keeps, with the columns of ``documents``; the last returns the place of every
token piece in its training sequence.  ``run`` writes each stage's result to
the shared checkpoint folder and reads it back for the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arribo.llm.batches import free_name
from arribo.llm.components import stored
from arribo.llm.decontamination import find_contamination
from arribo.llm.near_duplicates import near_duplicate_groups, row_key
from arribo.llm.packing import pack, token_pieces
from arribo.llm.quality import score_quality, train
from arribo.llm.queries import GOOD_QUALITY, held_out, tokenizer
from arribo.llm.substring_dedup import remove_repeated_passages


def keep_good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    labels = spark.read.parquet(f"{folder}/labels.parquet").where(~held_out())
    return score_quality(docs, train(docs, labels)).where(F.col("score") >= GOOD_QUALITY).select(*docs.columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of every group of near duplicates, the one with the least id.

    Where several have that id, or none of the group has one, the least
    ``row_key`` decides.  Rows that repeat both id and text are one document
    and leave one row.  Texts without words are in no group and all stay.
    """
    groups = near_duplicate_groups(docs).where("kept").withColumn("alone", F.expr("if(root IS NULL, row_key, NULL)"))
    kept = groups.groupBy("root", "alone").agg(F.min("row_key").alias("row_key"), F.count("*").alias("n"))
    key, repeated = free_name(docs, "row_key"), free_name(docs, "repeated")
    kept = stored(kept.select(F.col("row_key").alias(key), F.expr("root IS NOT NULL AND n > 1").alias(repeated)), "kept")
    found = docs.withColumn(key, row_key()).join(kept, key)
    single = found.where(F.col(repeated)).dropDuplicates([key])
    return found.where(~F.col(repeated)).unionByName(single).select(*docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without passages that another one keeps; emptied ones go."""
    cleaned = remove_repeated_passages(docs).where("n_removed = 0 OR trim(text) <> ''")
    return cleaned.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without any window of a benchmark item."""
    benchmark = spark.read.parquet(f"{folder}/benchmark.parquet")
    return find_contamination(docs, benchmark).where(F.size("hit_spans") == 0).select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Place of every document piece in training sequences of 2,048 tokens."""
    return pack(token_pieces(docs, tokenizer("byte_bpe_50k.json")).drop("tokens"))


STAGES = [
    ("quality classifier", keep_good_quality),
    ("near-duplicate removal", keep_one_of_near_duplicates),
    ("repeated passage removal", cut_repeated_passages),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("sequence packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's documents."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, folder), "stage")
    return docs
