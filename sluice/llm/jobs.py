"""Ready-made corpus jobs over a folder of Parquet tables."""

from __future__ import annotations

import functools
import os
import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.jobs.catalog import table

from . import (
    alignment,
    bpe,
    exact_dedup,
    html_text,
    multiset_hash,
    packing,
    repeats,
    sharding,
    simhash,
    suffix_tree,
    surrogates,
    toxicity,
)
from .common import text_of


def tokenizer(name: str) -> str:
    """A tokenizer file of the folder that ``TOKENIZER_DIR`` names."""
    return bpe.read_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], name))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every web page."""
    pages = html_text.extract_text(table(spark, tables_dir, "pages"))
    return pages.select("page_id", "url", "text", F.char_length("text").cast("bigint").alias("n_chars"))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents packed into training sequences of at most 2048 tokens."""
    docs = table(spark, tables_dir, "documents")
    return packing.pack(docs, tokenizer("word_bpe_49k.json"))


def text_probabilities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's log10 probability, learnt from nine tenths of the documents."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    model = suffix_tree.train(docs.filter(~held_out(10, 0)))
    return suffix_tree.score(docs, model).withColumn("held_out", held_out(10, 0))


def toxicity_model(docs: DataFrame, labels: DataFrame) -> toxicity.Model:
    """Learn from labelled documents, a quarter of them left out to measure the model on."""
    return toxicity.train(docs, labels.filter(~held_out(4, 2)))


def held_out(parts: int, part: int) -> Column:
    """Whether a document is in one of ``parts`` equal parts, dealt out by ``doc_id``."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % parts == part, F.lit(False))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's toxicity from 0 to 1, and whether the model had its label to learn from."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    score = toxicity_model(docs, table(spark, tables_dir, "labels")).score_udf()
    return docs.select("doc_id", held_out(4, 2).alias("held_out"), score("text").alias("score")).withColumn(
        "predicted", (F.col("score") >= toxicity.THRESHOLD).cast("int")
    )


def exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document with the one that stays among equal texts."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    return exact_dedup.mark_duplicates(docs).select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's SimHash and the smallest id among its near-duplicates."""
    return simhash.near_duplicates(table(spark, tables_dir, "documents"), words=4, max_bits=4)


@functools.cache
def surrogate_key() -> str:
    """The key of all surrogates, from ``SURROGATE_KEY``. Without it, every process draws one of its own."""
    return os.environ.get("SURROGATE_KEY") or secrets.token_hex()


def private_data_replaced(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents with surrogates for personal data and secrets, and how many each one has."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    return surrogates.replace_private(docs, surrogate_key())


def byte_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents in 24 shards of nearly equal size; equal texts lie side by side."""
    rows = table(spark, tables_dir, "documents").select(
        "doc_id",
        (F.coalesce(F.octet_length("text"), F.lit(0)) + 8).cast("bigint").alias("size"),
        F.crc32(text_of("text")).alias("text_crc32"),
        F.xxhash64(text_of("text")).alias("text_hash"),
    )
    return sharding.shard_by_size(rows, 24, "size", ["text_hash", "doc_id"]).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Checksums of each document's token ids and of the text decoded from them."""
    docs = bpe.round_trip(table(spark, tables_dir, "documents"), tokenizer("byte_bpe_50k.json"))
    return docs.select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def paragraph_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order-independent fingerprints of documents, and how alike they stay when half a text changes."""
    found = multiset_hash.compare_with_edits(table(spark, tables_dir, "documents"))
    return found.select(
        "doc_id",
        "n_chars",
        F.sha2("edited", 256).alias("edited_sha256"),
        multiset_hash.as_hex(F.col("sums")).alias("fingerprint"),
        multiset_hash.as_hex(F.col("edited_sums")).alias("edited_fingerprint"),
        "near_edited",
        "near_next",
    )


def repeated_passages_removed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents without passages of 50 words or more that an earlier document has, as checksums."""
    kept = repeats.remove_repeats(table(spark, tables_dir, "documents").select("doc_id", "text"), length=50)
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def aligned_tokenizers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the tokens of two vocabularies correspond in each document, weighed by how common each match is."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        pieces = file.read()
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    return alignment.align_tokenizers(docs, tokenizer("byte_bpe_50k.json"), pieces)[0]
