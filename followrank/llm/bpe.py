"""Byte-level BPE encoding and decoding of documents of any length.

Short texts are encoded where they lie.  Long ones are cut into overlapping
chunks that are split into pre-tokens in parallel.  Neighbouring chunks are
stitched at the first pre-token border on which both agree inside their
overlap: from there on both would split the text alike.  The pieces between the
stitches are then encoded and their ids joined.  A text whose chunks agree
nowhere in an overlap is encoded in one piece.  Decoding joins the bytes of the ids.
"""

from __future__ import annotations

import base64
import hashlib
import re
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from followrank.llm.words import lists, slices

#: Splits a text into pre-tokens, each of which is encoded by itself.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Characters of a chunk, and of the text that it shares with the next one.
CHUNK_CHARS = 32_768
OVERLAP_CHARS = 1_024

#: White space from this length on is one pre-token without asking the pattern, whose matching would run out of stack.
LONG_BLANK = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{10000,}")

_ENCODERS: dict[str, tiktoken.Encoding] = {}


class Vocabulary:
    """The content of a rank file (base64 token and rank per line) and its split pattern, as sent to the tasks."""

    def __init__(self, ranks: bytes, pattern: str = SPLIT_PATTERN):
        self.ranks, self.pattern = ranks, pattern
        self.key = hashlib.sha256(ranks + pattern.encode()).hexdigest()

    @classmethod
    def share(cls, spark: SparkSession, path: str, pattern: str = SPLIT_PATTERN) -> Broadcast:
        """Reads a rank file on the driver and sends its content to all tasks."""
        return spark.sparkContext.broadcast(cls(Path(path).read_bytes(), pattern))

    def encoder(self, pattern: str | None = None) -> tiktoken.Encoding:
        """Built once per Python process; another ``pattern`` may take the place of the vocabulary's own."""
        key = self.key + (pattern or "")
        if key not in _ENCODERS:
            ranks = {base64.b64decode(t): int(r) for t, r in map(bytes.split, self.ranks.splitlines()) if t}
            _ENCODERS[key] = tiktoken.Encoding(key, pat_str=pattern or self.pattern, mergeable_ranks=ranks, special_tokens={})
        return _ENCODERS[key]

    def encode(self, text: str) -> np.ndarray:
        """The ids of a text with white space of any length."""
        parts, at = [], 0
        for blank in LONG_BLANK.finditer(text):
            # The last character of white space belongs to what follows.
            end = blank.end() - (blank.end() < len(text))
            parts += [self.encoder().encode_to_numpy(text[at : blank.start()], disallowed_special=())]
            parts += [self.encoder("(?s:.+)").encode_to_numpy(text[blank.start() : end], disallowed_special=())]
            at = end
        rest = self.encoder().encode_to_numpy(text[at:], disallowed_special=())
        return np.concatenate([*parts, rest]) if parts else rest


def _kept(frame: DataFrame, *without: str) -> str:
    return "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in frame.schema if f.name not in without)


def encode_pieces(texts: DataFrame, vocabulary: Broadcast) -> DataFrame:
    """Puts the column ``ids`` in the place of ``text``, each row encoded by itself; null gives no ids."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slices(batch, "text"):
                found = [vocabulary.value.encode(t or "") for t in rows.column("text").to_pylist()]
                first = np.concatenate([[0], np.cumsum([len(x) for x in found])])
                columns = {n: rows.column(n) for n in rows.schema.names if n != "text"}
                yield pa.record_batch(columns | {"ids": lists(first, np.concatenate(found).astype(np.int32))})

    return texts.mapInArrow(encode, _kept(texts, "text") + "ids array<int>")


def decode(encoded: DataFrame, vocabulary: Broadcast) -> DataFrame:
    """Adds the column ``decoded``, the bytes of the ``ids`` one after another."""

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = vocabulary.value.encoder()
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                rows = batch.slice(at, 256)
                texts = [encoder.decode_bytes(ids or []) for ids in rows.column("ids").to_pylist()]
                yield pa.record_batch([*rows.columns, pa.array(texts, pa.binary())], [*rows.schema.names, "decoded"])

    return encoded.mapInArrow(join, _kept(encoded) + "decoded binary")


def pretokenise(chunks: DataFrame, pattern: str, overlap: int) -> DataFrame:
    """Splits each chunk into pre-tokens and adds where they begin in its first and last ``overlap`` characters.

    The positions count from the start of the whole text.  Borders after white
    space are left out, since white space at the end of a piece is split otherwise,
    and so is the last one, which more text could move.
    """
    # The encoder takes as white space what Unicode does.
    split = pattern.replace(r"\s", r"\p{White_Space}").replace(r"\S", r"\P{White_Space}")

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compiled, kind = regex.compile(split), pa.list_(pa.int64())
        for batch in batches:
            head, tail = [], []
            for start, text in zip(batch.column("start").to_pylist(), batch.column("text").to_pylist()):
                found = [m.start() for m in compiled.finditer(text)][1:-1]
                found = [i for i in found if not text[i - 1].isspace()]
                head.append([start + i for i in found if i < overlap])
                tail.append([start + i for i in found if i >= len(text) - overlap])
            yield pa.record_batch([*batch.columns, pa.array(head, kind), pa.array(tail, kind)], [*batch.schema.names, "head", "tail"])

    return chunks.mapInArrow(scan, _kept(chunks) + "head array<long>, tail array<long>")


def stitched_pieces(texts: DataFrame, pattern: str, chunk: int, overlap: int) -> DataFrame:
    """Pieces ``doc, piece, text`` of the texts that can be encoded one by one."""
    starts = F.sequence(F.lit(0).cast("long"), F.greatest(F.length("text") - overlap - 1, F.lit(0)).cast("long"), F.lit(chunk).cast("long"))
    chunks = texts.select("*", F.explode(starts).alias("start")).withColumn(
        "text", F.substring("text", (F.col("start") + 1).cast("int"), F.lit(chunk + overlap))
    )
    by_text = Window.partitionBy("doc").orderBy("start")
    cut = F.when(F.col("start") == 0, F.lit(0).cast("long")).otherwise(
        F.array_min(F.array_intersect(F.lag("tail").over(by_text), "head"))
    )
    cuts = pretokenise(chunks, pattern, overlap).withColumn("cut", cut)
    # Without a stitch the piece goes on into the next chunk.
    begins = F.coalesce("cut", "start")
    ends = F.coalesce(F.lead(begins).over(by_text), F.col("start") + F.length("text"))
    return (
        cuts.withColumn("piece", F.count("cut").over(by_text))
        .withColumn("part", F.substring("text", (begins - F.col("start") + 1).cast("int"), (ends - begins).cast("int")))
        .groupBy("doc", "piece")
        .agg(F.array_sort(F.collect_list(F.struct("start", "part"))).alias("parts"))
        .select("doc", "piece", F.array_join(F.col("parts.part"), "").alias("text"))
    )


def encode_documents(
    documents: DataFrame,
    vocabulary: Broadcast,
    chunk: int = CHUNK_CHARS,
    overlap: int = OVERLAP_CHARS,
) -> DataFrame:
    """``doc_id, ids`` for every row of ``documents``; null and empty texts have no ids.

    Rows that share a ``doc_id`` stay apart.  Other columns are not read.
    """
    texts = documents.select("doc_id", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    long = F.length("text") > chunk + overlap
    short = encode_pieces(texts.where(~long), vocabulary)
    # Copies of a row are equal, but a doc_id may stand for several texts.
    named = texts.where(long).groupBy("doc_id", "text").agg(F.count(F.lit(1)).alias("copies"))
    pieces = stitched_pieces(
        named.select(F.struct("doc_id", F.xxhash64("text").alias("of"), "copies").alias("doc"), "text"),
        vocabulary.value.pattern, chunk, overlap,
    )
    joined = (
        encode_pieces(pieces, vocabulary)
        .groupBy("doc")
        .agg(F.array_sort(F.collect_list(F.struct("piece", "ids"))).alias("pieces"))
        .select("doc.doc_id", F.flatten("pieces.ids").alias("ids"), F.explode(F.sequence(F.lit(1).cast("long"), "doc.copies")))
        .select("doc_id", "ids")
    )
    return short.unionByName(joined)
