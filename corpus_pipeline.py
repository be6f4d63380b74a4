"""From raw documents to packed training sequences, stage by stage.

Each stage works on what the one before it kept, written as Parquet in
between.  All but the last return the columns of ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadsmith.llm import language, mixing, near_copies, packing, repeats, tokens
from leadsmith.llm.staging import staged
from leadsmith.sources.tables import table_path

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents without any letter and fill in missing languages.

    Where no document has a language there is nothing to learn from, and all stay without one.
    """
    model = language.train(docs.select("doc_id", "text", "lang"))
    lettered = docs.where(language.has_letter(F.col("text"))).select(*COLUMNS)
    if model is None:
        return lettered
    return language.with_language(lettered, model).withColumn("lang", F.coalesce("lang", "lang_pred")).select(*COLUMNS)


def one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document, the one with the smallest id, of each group of near copies.

    Of rows that share an id one stays.  Rows without an id are in no group.
    """
    groups = near_copies.near_copies(docs).where("doc_id is not null").groupBy("doc_id").agg(
        F.max("component_id").alias("component_id"), F.count("*").alias("rows"))
    listed = staged(groups.where("doc_id <> component_id or rows > 1"), "near-copies", narrow=True)
    kept = docs.join(listed, "doc_id", "left_anti").select(*COLUMNS)
    repeated = listed.where("doc_id = component_id")
    if repeated.isEmpty():
        return kept
    # Only rows with a repeated id are gathered by it.
    rows = docs.join(repeated, "doc_id", "left_semi").groupBy("doc_id").agg(F.min(F.struct(*COLUMNS)).alias("row"))
    return kept.unionByName(rows.select("row.*"))


def without_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take out passages that an earlier document has, and documents of which nothing is left."""
    kept = repeats.without_repeats(docs.select(*COLUMNS), keep_spaces=True)
    return kept.where("n_removed < n_words").withColumn("n_chars", F.length("text").cast("long")).select(*COLUMNS)


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that the sources have the shares of the mix."""
    sized = staged(docs.select("doc_id", "source", mixing.word_count(F.col("text")).alias("size")), "mixing", narrow=True)
    return mixing.repeated(mixing.mix(docs.select(*COLUMNS), mixing.source_rates(sized))).select(*COLUMNS)


def packed_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The place of each document's tokens in training sequences."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return packing.pack(docs, tokens.read_tokenizer(tokenizer))


STAGES = [
    ("language", known_language),
    ("near copies", one_of_near_copies),
    ("repeated passages", without_repeats),
    ("source mix", mixed_sources),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a data folder; returns the last one's result."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), "pipeline-" + name.replace(" ", "-"))
    return docs
