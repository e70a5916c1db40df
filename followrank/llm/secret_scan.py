"""Secrets in texts: known shapes, and strings that a tokenizer finds unusually hard.

A BPE vocabulary covers words and names with few tokens, but needs about one
token for every one or two characters of a random key.  Strings with few
characters per token are therefore reported, unless they are digests or plain
numbers.  Of words and numbers joined to a name or path, only the words count.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from followrank.llm.words import slices

#: The known shapes, with the group whose length counts and the least length.
SHAPES = {
    "assign": (re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A), 2, 6),
    "access": (re.compile(r"AKIA[A-Z0-9]+"), 0, 20),
    "hex": (re.compile(r"[0-9a-f]{24,}"), 0, 24),
}
KEYWORDS = re.compile(r"password|passwd|secret|token|api_?key", re.I | re.A)
ORDER = [*SHAPES, "random"]
CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{16,}")
#: Most characters per token of a random string.
MAX_CHARS_PER_TOKEN = 2.0
#: Digests of 128 to 512 bits in hexadecimal, and UUIDs.
DIGEST = re.compile(r"(?:[0-9a-f]{32}|[0-9a-f]{40}|[0-9a-f]{56}|[0-9a-f]{64}|[0-9a-f]{96}|[0-9a-f]{128}"
                    r"|[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12})", re.I)
#: Names and paths: words in one case or capitalised, and numbers, joined by separators or capitals.
IDENTIFIER = re.compile(r"(?:[A-Z]?[a-z]+|[A-Z]+|[0-9]+)(?:[_/=+-]+(?:[A-Z]?[a-z]+|[A-Z]+|[0-9]+))*[_/=+-]*|(?:[a-z]{2,})?(?:[A-Z][a-z]{2,})*[0-9]{0,4}")
WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

SPANS = "doc_id long, found array<struct<kind:string,start:int,stop:int>>"


def shaped(text: str) -> Iterator[tuple[int, int, int]]:
    """(start, kind number, stop) of the known shapes."""
    for number, (kind, (pattern, group, least)) in enumerate(SHAPES.items()):
        if kind == "assign" and not KEYWORDS.search(text):
            continue
        for m in pattern.finditer(text):
            if len(m[group]) >= least:
                yield m.start(), number, m.end()


def hard_to_encode(text: str, encoder, limit: float) -> Iterator[tuple[int, int, int]]:
    """(start, kind number, stop) of strings with at most ``limit`` characters per token."""
    for m in CANDIDATE.finditer(text):
        s = m[0]
        if DIGEST.fullmatch(s) or len(set(s)) < 8:
            continue
        n = len(s)
        if IDENTIFIER.fullmatch(s):
            # Separators and capitals would cost tokens in ordinary names, too.
            parts = WORD.findall(s)
            n, s = sum(map(len, parts)), " " + " ".join(parts).lower()
        if n and n <= limit * len(encoder.encode_ordinary(s)):
            yield m.start(), len(SHAPES), m.end()


def find_secrets(documents: DataFrame, vocabulary: Broadcast, limit: float = MAX_CHARS_PER_TOKEN) -> DataFrame:
    """``doc_id, found`` for every row: the spans in code points, by start, then kind as in ``ORDER``.

    Spans of different kinds may overlap.  Null and empty texts have none.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = vocabulary.value.encoder()
        for batch in batches:
            for rows in slices(batch, "text"):
                found = []
                for text in rows.column("text").to_pylist():
                    spans = sorted([*shaped(text), *hard_to_encode(text, encoder, limit)]) if text else []
                    found.append([{"kind": ORDER[k], "start": a, "stop": b} for a, k, b in spans])
                kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("stop", pa.int32())]))
                yield pa.record_batch({"doc_id": rows.column("doc_id"), "found": pa.array(found, kind)})

    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(scan, SPANS)
