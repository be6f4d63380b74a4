"""The operations of this package over the tables of a data folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadsmith.llm import (
    fingerprints, html_text, language, mixing, near_copies, nearest, packing, phrases, repeats, sharding, tokens, url_filter,
)
from leadsmith.llm.staging import staged
from leadsmith.sources.tables import read_table


def _tokenizer(path: str | None) -> str:
    return tokens.read_tokenizer(path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix of the sources by weight takes."""
    docs = read_table(spark, data_dir, "documents")
    sized = staged(docs.select("doc_id", "source", mixing.word_count(F.col("text")).alias("size")), "mixing", narrow=True)
    mixed = mixing.mix(sized, mixing.source_rates(sized))
    return mixed.select("doc_id", "source", "size", "source_size", "target", "copies",
                        (F.col("copies") * F.col("size")).alias("taken"))


def packed_sequences(spark: SparkSession, data_dir: str, tokenizer: str | None = None) -> DataFrame:
    """The place of every document's tokens in training sequences of 4,096 tokens."""
    return packing.pack(read_table(spark, data_dir, "documents"), _tokenizer(tokenizer))


def context_limits(spark: SparkSession, data_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Documents and tokens that each context limit keeps and cuts."""
    docs = read_table(spark, data_dir, "documents")
    return tokens.length_totals(staged(tokens.length_histogram(docs, _tokenizer(tokenizer)), "lengths", narrow=True))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shard of every document and its place there, for 40 shards of near equal bytes."""
    rows = sharding.shard_rows(read_table(spark, data_dir, "documents"))
    return rows.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                       F.lit(None).cast("int").alias("grown_shard"))


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every stored web page."""
    return html_text.page_texts(read_table(spark, data_dir, "pages"))


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from four fifths of the labelled ones."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    model = language.train(docs.where(~held_out))
    return language.with_language(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score")


def top_vector_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 highest inner products of every twentieth embedding with all others."""
    vectors = read_table(spark, data_dir, "embeddings").select("vec_id", nearest.scaled(F.col("embedding")).alias("vector"))
    return nearest.top_products(vectors, F.col("vec_id") % 20 == 0)


def without_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document repeat an earlier one, and a hash of the rest."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return repeats.without_repeats(docs).select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def near_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents linked by a similarity of 90 % or more of their three-word sequences."""
    return near_copies.near_copies(read_table(spark, data_dir, "documents"), length=3, percent=90)


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's fingerprint, and how alike it stays when a third of the text changes."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    found = fingerprints.edit_robustness(docs, fingerprints.entropy_ranks(docs))
    return found.withColumn("fingerprint", F.base64("fingerprint")).withColumn("edited_fingerprint", F.base64("edited_fingerprint"))


#: All of .com is welcome but one section of a site, which its www host may have; two languages of .net are not.
URL_RULES = [
    url_filter.Rule("com", "/", "allow"), url_filter.Rule("example.com", "/en/", "block"),
    url_filter.Rule("www.example.com", "/en/", "allow"), url_filter.Rule("net", "/es/", "block"),
    url_filter.Rule("net", "/fr/", "block"),
]


def judged_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each web page's address is allowed, by rules or by its host's standing in the link graph."""
    return url_filter.judged(read_table(spark, data_dir, "pages"), URL_RULES)


def collocated_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 phrases of each language whose words most belong together."""
    return phrases.collocations(read_table(spark, data_dir, "documents"))
