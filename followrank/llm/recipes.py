"""Exact copies among documents, found by comparing lists of chunk identifiers.

Each text is cut where its own content says so, hence equal texts get equal
chunks.  Distinct chunks get short identifiers, which are verified by comparing
the chunks themselves, and a document becomes its recipe: the ordered list of
its chunks' identifiers.  Only recipes are grouped and joined; the text of a
chunk moves once, however many documents hold it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from followrank.llm.spread import with_group_facts

#: A chunk ends after white space in front of one of these letters, once it has 1,024
#: characters, and after 8,192 characters at the latest.
CHUNK_PATTERN = r"(?s).{1024,8192}?(?<=\s)(?=[a-d])|.{1,8192}"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def normalised(text: Column) -> Column:
    """Lower-cases A-Z only; null becomes the empty text."""
    text = F.coalesce(text.cast("string"), F.lit(""))
    ascii_only = F.length(text) == F.octet_length(text)
    return F.when(ascii_only, F.lower(text)).otherwise(F.translate(text, UPPER, LOWER))


def chunks_of(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(CHUNK_PATTERN), F.lit(0))


def identifier(chunk: Column, salt: int) -> Column:
    """16 bytes that name a chunk."""
    return F.unhex(F.md5(F.concat(F.lit(f"{salt}:"), chunk)))


def verified_salt(texts: DataFrame) -> int:
    """The first salt under which no two different chunks of ``texts`` share an identifier."""
    salt = 0
    while True:
        chunk = texts.select(F.explode(chunks_of(F.col("text"))).alias("chunk"))
        distinct = chunk.select(identifier(F.col("chunk"), salt).alias("id"), "chunk").distinct()
        if distinct.groupBy("id").count().where("count > 1").isEmpty():
            return salt
        salt += 1


def exact_copies(documents: DataFrame) -> DataFrame:
    """One row per row of ``documents``: ``doc_id, keep_id, group_size, kept, text_sha256``.

    Texts are equal when they are identical after lower-casing A-Z; null counts as
    empty.  Of equal texts the one with the largest ``doc_id`` is kept.  Should
    that ``doc_id`` occur twice in a group, both rows count as kept; null ids are
    kept only if the group has no other.  Other columns are not read.
    """
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), normalised(F.col("text")).alias("text"))
    salt = verified_salt(texts)
    recipes = texts.select(
        "doc_id",
        F.transform(chunks_of(F.col("text")), lambda c: identifier(c, salt)).alias("recipe"),
        F.sha2("text", 256).alias("text_sha256"),
    )
    grouped = with_group_facts(
        recipes,
        ["recipe"],
        "doc_id",
        {"last": F.max("doc_id"), "n": F.count(F.lit(1))},
        {"keep_id": F.max("last"), "group_size": F.sum("n")},
    )
    return grouped.select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"
    )
