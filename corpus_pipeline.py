"""A training corpus from raw documents: filtered, deduplicated, mixed and tokenized.

Every stage works on all that the one before kept.  All but the last return
the columns of the documents table: doc_id, text, lang, source, n_chars.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.llm import language_id, mixing, similarity_join, suffix_dedup, tokenize
from contrail.llm.batches import bound_batches
from contrail.llm.queries import VOCABULARY
from contrail.session import workspace
from contrail.sources.tables import table_path

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def keep_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without a language: null, empty and those without letters.

    Profiles are learned from all documents that name their language; documents
    that don't take the language found.  Documents without an id get one that
    follows from their content, above 2**62, so that later stages can tell them apart.
    """
    bound_batches(spark)
    found = language_id.identify_language(docs, language_id.learn_profiles(docs), carry=tuple(COLUMNS[1:]))
    content = F.shiftrightunsigned(F.xxhash64("text", "lang", "source"), 2)
    return (
        found.where(F.col("lang_pred") != language_id.UNDETERMINED)
        .withColumn("doc_id", F.coalesce("doc_id", content + F.lit(1 << 62)))
        .withColumn("lang", F.coalesce("lang", "lang_pred"))
        .select(COLUMNS)
    )


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of each group of similar documents, keep the one with the smallest id; of repeated rows, keep one."""
    bound_batches(spark)
    groups = similarity_join.similarity_components(docs)
    others = groups.where("component_id <> doc_id").select("doc_id")
    # Texts are dealt once, by id, for both steps.
    return docs.select(COLUMNS).repartition("doc_id").join(others, "doc_id", "left_anti").select(COLUMNS).distinct()


def remove_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that occur earlier; drop documents of which nothing is left."""
    bound_batches(spark)
    left = suffix_dedup.remove_repeats(docs, carry=("lang", "source"))
    # A cut inside a character leaves an incomplete one, which goes too.
    valid = F.translate(F.make_valid_utf8(F.col("kept").cast("string")), "�", "")
    text = F.when(F.col("n_removed") > 0, valid).otherwise(F.col("kept").cast("string"))
    return (
        left.select("doc_id", text.alias("text"), "lang", "source")
        .where(F.trim("text") != "")
        .withColumn("n_chars", F.char_length("text").cast("long"))
        .select(COLUMNS)
    )


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that sources reach their target weights.

    A document of which the mix takes only a part is used if that is at least half.
    """
    taken = mixing.mix_sources(docs).where("taken > 0")
    copies = taken.select("doc_id", F.round(F.col("taken") / F.col("size")).cast("int").alias("copies"))
    repeated = docs.select(COLUMNS).join(copies.where("copies > 0"), "doc_id")
    return repeated.select(*COLUMNS, F.explode(F.sequence(F.lit(1), "copies"))).select(COLUMNS)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, packed as 32-bit integers, and the bytes that they decode to."""
    bound_batches(spark)
    folder = os.path.abspath(os.environ["TOKENIZER_DIR"])
    ranks = tokenize.read_ranks(spark, f"file://{folder}/{VOCABULARY}")
    decoded = tokenize.decode(tokenize.encode(docs, ranks), ranks)
    return decoded.select(
        "doc_id", "ids", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.octet_length("decoded").cast("long").alias("n_bytes"),
    )


STAGES = [
    ("language_id", keep_languages),
    ("ngram_jaccard_join", keep_one_of_similar),
    ("suffix_array_dedup", remove_repeated_passages),
    ("source_mixing", mix_to_weights),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder; each is stored before the next begins."""
    folder = workspace(spark, "corpus", uuid.uuid4().hex)
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
