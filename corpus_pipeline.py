"""From raw documents to token ids: language, copies, near copies, benchmark passages, encoding.

Each stage takes ``(spark, docs, tables)`` and works on all rows that the one
before it kept.  All but the last return the columns of ``docs`` unchanged.
Repeated rows leave the second stage once; rows without an id pass like others.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from followrank.llm import bpe, language, ngram_join, recipes, winnowing
from followrank.llm.queries import vocabulary
from followrank.llm.stored import stored
from followrank.session import read_table


def row_key() -> Column:
    """Tells rows apart by id and text, since an id may be null or stand for several texts."""
    return F.xxhash64("doc_id", "text")


def known_language(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drops documents in which no language can be told, and fills in the language of unlabelled ones.

    If there is no labelled text to learn from, all documents with letters stay as they are.
    """
    profiles = language.learn_profiles(docs)
    if not profiles.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = docs.select("*", language.language_of(spark, "text", profiles).alias("_found"))
    told = found.where(F.col("_found.lang_pred") != language.UNDETERMINED)
    return told.withColumn("lang", F.coalesce("lang", "_found.lang_pred")).select(docs.columns)


def without_copies(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keeps one document of each group of exact copies."""
    kept = recipes.exact_copies(docs).where("kept").select(F.col("doc_id").alias("id"), F.col("text_sha256").alias("sha")).distinct()
    named = docs.select(F.struct("*").alias("doc"), F.sha2(recipes.normalised(F.col("text")), 256).alias("own"))
    same = F.col("doc.doc_id").eqNullSafe(F.col("id")) & (F.col("own") == F.col("sha"))
    return named.join(kept, same).dropDuplicates(["id", "sha"]).select("doc.*")


def without(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """``docs`` without the rows whose ``row_key`` is among ``keys`` (``doc_id``)."""
    named = docs.select(F.struct("*").alias("doc"), row_key().alias("doc_id"))
    return named.join(keys, "doc_id", "left_anti").select("doc.*")


def without_near_copies(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keeps one document of each group of near copies."""
    groups = ngram_join.near_copies(docs.select(row_key().alias("doc_id"), "text"))
    return without(docs, groups.where("component_id != doc_id").select("doc_id"))


def without_benchmark(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drops documents of which a twentieth or more stands in the benchmark."""
    hits = winnowing.benchmark_hits(docs.select(row_key().alias("doc_id"), "text"), read_table(spark, tables, "benchmark"))
    return without(docs, winnowing.contamination(hits).where("contaminated").select("doc_id"))


def encoded(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Language and token ids of every document, and the text that the ids decode to."""
    words = vocabulary(spark)
    named = docs.select(F.struct("doc_id", "lang").alias("doc_id"), "text")
    # Stored in between, so that a task needs one Python process at a time.
    found = bpe.decode(stored(bpe.encode_documents(named, words), "ids"), words)
    return found.select(
        "doc_id.doc_id", "doc_id.lang", F.size("ids").cast("long").alias("n_tokens"), "ids", F.col("decoded").cast("string").alias("text")
    )


STAGES = [
    ("language", known_language),
    ("exact copies", without_copies),
    ("near copies", without_near_copies),
    ("benchmark", without_benchmark),
    ("encoding", encoded),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Applies all stages to the table ``documents`` in the folder ``tables``."""
    docs = read_table(spark, tables, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables), name.replace(" ", "-"))
    return docs
