"""Corpus jobs over stored tables, each a function of (spark, data_dir)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.llm import (
    fingerprints,
    language_id,
    mixing,
    neighbours,
    sharding,
    simhash,
    similarity_join,
    suffix_dedup,
    tokenize,
    urls,
    whitening,
)
from contrail.sources.tables import read_table

#: Host, path and verdict of the configured url rules.
URL_RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]
VOCABULARY = "byte_bpe_multi_50k.tiktoken"
#: Of four equal groups of documents by checksum of their id, the one held out of training.
HELD_OUT_GROUP = 2


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words to take of every document so that sources reach their target weights."""
    return mixing.mix_sources(read_table(spark, data_dir, "documents"))


def similar_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten nearest neighbours of every hundredth embedding among all others."""
    return neighbours.nearest_neighbours(read_table(spark, data_dir, "embeddings"), query_every=100)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block every page by its url; words are learned from the text of all pages."""
    pages = read_table(spark, data_dir, "pages")
    texts = pages.select(urls.page_text(F.col("html")).alias("text"))
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return urls.judge_urls(pages, rules, texts, "text")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard and place of every document in 24 contiguous shards of nearly equal size."""
    placed = sharding.shard_by_bytes(read_table(spark, data_dir, "documents"), 24)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint of every document, and how much it tells of an edited text and of another document.

    In the edited text, the start of the next document replaces the last third.
    """
    docs = read_table(spark, data_dir, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    # Sketches are larger than their texts, so only texts are shuffled.
    pairs = fingerprints.with_next_document(docs, ["text"]).select(
        "doc_id", fingerprints.sketch(F.col("text")).alias("sketch"),
        fingerprints.sketch(F.col("next_text")).alias("next_sketch"),
        F.char_length("text").cast("long").alias("n_chars"),
        fingerprints.with_tail_replaced(F.col("text"), F.col("next_text")).alias("edited"),
    )
    compared = pairs.withColumn("edited_sketch", fingerprints.sketch(F.col("edited")))
    return compared.select(
        "doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"),
        fingerprints.as_text(F.col("sketch")).alias("fingerprint"),
        fingerprints.as_text(F.col("edited_sketch")).alias("edited_fingerprint"),
        fingerprints.containment(F.col("sketch"), F.col("edited_sketch")).alias("near_edited"),
        fingerprints.containment(F.col("sketch"), F.col("next_sketch")).alias("near_next"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from those that aren't held out."""
    docs = read_table(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == HELD_OUT_GROUP
    profiles = language_id.learn_profiles(docs.where(~held_out))
    found = language_id.identify_language(docs, profiles)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def document_tokens(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Digests of every document's token ids and of the bytes that they decode to."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    ranks = tokenize.read_ranks(spark, f"file://{os.path.abspath(os.path.join(folder, VOCABULARY))}")
    encoded = tokenize.encode(read_table(spark, data_dir, "documents"), ranks)
    return tokenize.decode(encoded, ranks).select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share three quarters of their five-word shingles."""
    return similarity_join.similarity_components(read_table(spark, data_dir, "documents"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What every document loses when strings of 100 bytes that occur earlier are removed."""
    left = suffix_dedup.remove_repeats(read_table(spark, data_dir, "documents"))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose SimHash fingerprints differ in at most three bits."""
    found = simhash.near_duplicates(read_table(spark, data_dir, "documents"))
    digits = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return found.select("doc_id", digits.alias("fingerprint"), "component_id")


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first four whitened components of every embedding."""
    found = whitening.whiten_embeddings(read_table(spark, data_dir, "embeddings"), components=4)
    return found.withColumn("deviation", F.col("deviation").try_cast("long"))
