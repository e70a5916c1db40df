"""Queries over a folder of corpus tables, each the full result of one operator."""

from __future__ import annotations

import hashlib
import os
from pathlib import Path

from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from followrank.llm import (
    bpe, language, ngram_join, perspectives, recipes, repeated_passages, secret_scan, toxicity, url_templates,
    vector_codes, winnowing, wrappers,
)
from followrank.llm.spread import with_group_facts
from followrank.session import read_table

#: What is known about hosts and paths: the longest entry that fits a URL decides.
URL_RULES = {"org/": "allow", "example.org/es/": "block", "example.org/en/1": "block", "com/fr/": "allow", "com/de/": "block"}


def rank_file(folder: str | None = None) -> str:
    """The rank file in the folder of tokenizers, by default the one that TOKENIZER_DIR names."""
    return str(Path(folder or os.environ["TOKENIZER_DIR"]) / "byte_bpe_50k.tiktoken")


def vocabulary(spark: SparkSession) -> Broadcast:
    return bpe.Vocabulary.share(spark, rank_file())


def encoded_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Number of tokens of every document, with digests of its ids and of the text decoded from them."""
    words = vocabulary(spark)
    ids = bpe.encode_documents(read_table(spark, tables, "documents"), words)
    return bpe.decode(ids, words).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def contaminated_documents(spark: SparkSession, tables: str) -> DataFrame:
    """How much of every document stands in the benchmark, and in which items."""
    found = winnowing.benchmark_hits(read_table(spark, tables, "documents"), read_table(spark, tables, "benchmark"))
    return winnowing.contamination(found).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join(F.sort_array("items"), ","), 256).alias("items_sha256"),
        "contaminated",
    )


def document_copies(spark: SparkSession, tables: str) -> DataFrame:
    """For every document, the exact copy that stays and how many copies there are."""
    return recipes.exact_copies(read_table(spark, tables, "documents"))


def document_secrets(spark: SparkSession, tables: str) -> DataFrame:
    """Number and position of the secrets in every document."""
    found = secret_scan.find_secrets(read_table(spark, tables, "documents"), vocabulary(spark))

    def listed(spans: Column) -> Column:
        line = lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["stop"].cast("string"))
        return F.array_join(F.transform(spans, line), ",")

    known = F.filter("found", lambda s: s["kind"].isin(*secret_scan.SHAPES))
    counted = lambda kind: F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(counted, secret_scan.SHAPES), F.sha2(listed(known), 256).alias("base_sha256"), listed(F.col("found")).alias("spans"))


def id_remainder(by: int) -> Column:
    """Deals documents into ``by`` folds by the CRC-32 of their id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % by, F.lit(0))


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """The language of every document, learned from three quarters of them."""
    documents = read_table(spark, tables, "documents").select("doc_id", "text", "lang")
    held_out = id_remainder(4) == 2
    profiles = language.learn_profiles(documents.where(~held_out))
    return language.identify(documents.select("doc_id", "text", held_out.alias("held_out")), profiles).drop("text")


def document_toxicity(spark: SparkSession, tables: str) -> DataFrame:
    """The toxicity of every document, learned from four fifths of the labelled ones."""
    documents = read_table(spark, tables, "documents").select("doc_id", "text")
    labels = read_table(spark, tables, "labels").select("doc_id", "toxic")
    model = toxicity.fit(toxicity.labelled_texts(documents, labels.where(id_remainder(5) != 0)))
    return toxicity.score(documents, model).select(
        "doc_id", (id_remainder(5) == 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def page_texts(spark: SparkSession, tables: str) -> DataFrame:
    """The main text of every page."""
    found = wrappers.extract_main_text(read_table(spark, tables, "pages"))
    return found.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def conversation_perspectives(spark: SparkSession, tables: str) -> DataFrame:
    """Every conversation from the view of each of its participants."""
    return perspectives.rotate_perspectives(read_table(spark, tables, "conversations"))


def document_near_copies(spark: SparkSession, tables: str) -> DataFrame:
    """For every document, the group of near copies that it belongs to."""
    return ngram_join.near_copies(read_table(spark, tables, "documents"))


def document_passages(spark: SparkSession, tables: str) -> DataFrame:
    """Passages of 50 words and more that stand in more than one place, within a document or across documents."""
    return repeated_passages.repeated_passages(read_table(spark, tables, "documents"))


def vector_code_table(spark: SparkSession, tables: str) -> DataFrame:
    """Every vector as a code of eight numbers, with its error and that of all vectors with its label."""
    vectors = read_table(spark, tables, "embeddings").select("vec_id", "embedding", "label")
    found, codebooks = vector_codes.compress_vectors(vectors)
    summed = with_group_facts(found, ["label"], "vec_id", {"part": F.sum("error")}, {"label_error": F.sum("part")})
    digits = F.transform("code", lambda entry: F.lpad(F.lower(F.hex(entry)), 2, "0"))
    digest = hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
    return summed.select("vec_id", F.array_join(digits, "").alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256"))


def page_url_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """Whether the URL of every page is allowed, by rule or by the form of its path."""
    pages = read_table(spark, tables, "pages").select("page_id", "url")
    return url_templates.judge_urls(pages, URL_RULES).select("page_id", "host", "path", "rule", "verdict", "template", "rejected_share")
