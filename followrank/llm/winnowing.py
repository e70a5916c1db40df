"""Benchmark passages inside training documents, found through winnowed fingerprints.

Of every sliding window of word k-grams, documents and benchmark items alike
keep the k-gram with the smallest hash.  A passage of ``passage`` words that
both contain spans one whole window, hence both keep the same fingerprint in
it.  Fingerprints of the documents are joined with those of the benchmark where
the documents lie, and each hit is extended to the full passages around it.

The benchmark is handled in blocks of bounded size, each of which is sent to
all tasks; documents are never moved.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from followrank.llm import words as W

#: Words of a passage, and of a fingerprint's k-gram.
PASSAGE_WORDS = 13
GRAM_WORDS = 5
#: Bytes of benchmark text sent to the tasks at once.
BLOCK_BYTES = 16 << 20

HITS = "doc_id long, n_words long, spans array<struct<start:int,stop:int>>, items array<string>"


class BenchmarkBlock:
    """Fingerprints and passages of some benchmark items.

    ``passages[n]`` has the sorted hashes of the passages of ``n`` words, and for
    each the items that contain it.  ``n`` is ``passage``, or the length of an item shorter than that.
    """

    def __init__(self, ids: list[str | None], texts: list[str | None], passage: int, gram: int):
        self.passage, self.gram, self.ids = passage, gram, np.array(ids, object)
        found = W.find_words(*W.text_bytes(pa.array(texts, pa.string())), W.ALPHANUMERIC)
        counts = found.counts()
        self.passages: dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]] = {}
        for n in np.unique(np.minimum(counts[counts > 0], passage)).tolist():
            hashes, inside = found.grams(n)
            item = np.repeat(np.arange(len(counts)), counts)[: len(hashes)]
            keep = inside & ((counts[item] == n) | (n == passage))
            pairs = np.unique(np.rec.fromarrays([hashes[keep], item[keep]], names="h,i"))
            unique, first = np.unique(pairs.h, return_index=True)
            self.passages[n] = unique, np.append(first, len(pairs)), pairs.i
        self.prints = np.empty(0, np.uint64)
        if passage in self.passages:
            hashes, kept = fingerprints(found, passage, gram)
            self.prints = np.unique(hashes[kept])


def fingerprints(found: W.Words, passage: int, gram: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the k-grams at every word, and which of them winnowing keeps."""
    hashes, inside = found.grams(gram)
    ranked = np.where(inside, hashes, np.uint64(2**64 - 1))
    return hashes, W.local_minima(ranked, passage - gram + 1) & inside


def among(values: np.ndarray, ordered: np.ndarray) -> np.ndarray:
    """Which of the values occur in a sorted array."""
    if not len(ordered):
        return np.zeros(len(values), bool)
    return ordered[np.minimum(np.searchsorted(ordered, values), len(ordered) - 1)] == values


def find_passages(found: W.Words, block: BenchmarkBlock) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """First words, stops, passage lengths' items: (start, stop) of each hit and (hit, item) pairs."""
    starts, stops, hit_of, item_of, n_hits = [], [], [], [], 0
    for n, (hashes, first, items) in block.passages.items():
        grams, inside = found.grams(n)
        if n == block.passage:
            prints, kept = fingerprints(found, n, block.gram)
            at = np.flatnonzero(kept)
            at = at[among(prints[at], block.prints)]
            # The passages around a fingerprint begin up to passage - gram words before it.
            at = np.unique((at[:, None] - np.arange(n - block.gram + 1)).ravel())
            at = at[(at >= 0) & (at < len(grams))]
        else:
            at = np.arange(len(grams))
        at = at[inside[at]]
        at = at[among(grams[at], hashes)]
        where = np.searchsorted(hashes, grams[at])
        sizes = first[where + 1] - first[where]
        hit = np.repeat(np.arange(len(at)), sizes)
        step = np.arange(len(hit)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        starts.append(at)
        stops.append(at + n)
        hit_of.append(hit + n_hits)
        item_of.append(items[first[where][hit] + step] if len(hit) else np.empty(0, np.int64))
        n_hits += len(at)
    join = lambda parts: np.concatenate(parts) if parts else np.empty(0, np.int64)
    return join(starts), join(stops), join(hit_of), join(item_of)


def benchmark_blocks(benchmark: DataFrame, passage: int, gram: int, block_bytes: int) -> Iterator[BenchmarkBlock]:
    ids, texts, size = [], [], 0
    for row in benchmark.select(F.col("item_id").cast("string"), F.col("text").cast("string")).toLocalIterator():
        ids.append(row[0])
        texts.append(row[1])
        size += len(row[1] or "")
        if size >= block_bytes:
            yield BenchmarkBlock(ids, texts, passage, gram)
            ids, texts, size = [], [], 0
    yield BenchmarkBlock(ids, texts, passage, gram)


def benchmark_hits(
    documents: DataFrame,
    benchmark: DataFrame,
    passage: int = PASSAGE_WORDS,
    gram: int = GRAM_WORDS,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Per document: its words, the word spans found in the benchmark, and the items found.

    Words are runs of ASCII letters, digits and non-ASCII characters, A-Z as a-z.
    A passage is ``passage`` consecutive words of an item, or all words of a
    shorter item.  Null and empty texts have no words; items without an id mark
    words but are not listed; an item id that occurs twice is listed once.
    Spans are ordered and may overlap only between benchmark blocks.
    """
    spark = documents.sparkSession
    source = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))

    def match(block) -> DataFrame:
        def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for rows in W.slices(batch, "text"):
                    yield hits_of(rows, block.value)

        return source.mapInArrow(scan, HITS)

    found = [match(spark.sparkContext.broadcast(b)) for b in benchmark_blocks(benchmark, passage, gram, block_bytes)]
    if len(found) == 1:
        return found[0]
    every = found[0]
    for more in found[1:]:
        every = every.unionByName(more)
    return every.groupBy("doc_id").agg(
        F.max("n_words").alias("n_words"),
        F.array_sort(F.flatten(F.collect_list("spans"))).alias("spans"),
        F.array_distinct(F.flatten(F.collect_list("items"))).alias("items"),
    )


def hits_of(rows: pa.RecordBatch, block: BenchmarkBlock) -> pa.RecordBatch:
    found = W.batch_words(rows, "text", W.ALPHANUMERIC)
    start, stop, hit, item = find_passages(found, block)
    # Overlapping passages become one span, which ends with its document.
    order = np.argsort(start, kind="stable")
    s, e = start[order], np.maximum.accumulate(stop[order]) if len(order) else stop
    doc = np.searchsorted(found.first, s, "right") - 1
    new = np.ones(len(s), bool)
    new[1:] = (s[1:] > e[:-1]) | (doc[1:] != doc[:-1])
    opens = np.flatnonzero(new)
    closes = np.append(opens[1:], len(s))[: len(opens)] - 1
    of = doc[opens]
    spans = pa.StructArray.from_arrays(
        [pa.array((s[opens] - found.first[of]).astype(np.int32)), pa.array((e[closes] - found.first[of]).astype(np.int32))],
        ["start", "stop"],
    )
    docs = np.arange(rows.num_rows + 1)
    item_doc = np.searchsorted(found.first, start[hit], "right") - 1 if len(hit) else np.empty(0, np.int64)
    pairs = sorted({(d, block.ids[i]) for d, i in zip(item_doc.tolist(), item.tolist()) if block.ids[i] is not None})
    names = pa.array([name for _, name in pairs], pa.string())
    return pa.record_batch({
        "doc_id": rows.column("doc_id"),
        "n_words": pa.array(found.counts().astype(np.int64)),
        "spans": W.lists(np.searchsorted(of, docs), spans),
        "items": W.lists(np.searchsorted(np.array([d for d, _ in pairs], np.int64), docs), names),
    })


def contamination(hits: DataFrame, share: int = 20) -> DataFrame:
    """``hits`` with the number of words hit and whether they are at least 1 in ``share`` of all."""
    covered = F.aggregate(
        "spans",
        F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).alias("upto")),
        lambda a, s: F.struct(
            (a["n"] + F.greatest(s["stop"] - F.greatest(s["start"], a["upto"]), F.lit(0))).alias("n"),
            F.greatest(s["stop"], a["upto"]).alias("upto"),
        ),
        lambda a: a["n"],
    )
    counted = hits.withColumn("n_hit", covered)
    return counted.withColumn("contaminated", (F.col("n_hit") > 0) & (F.lit(share) * F.col("n_hit") >= F.col("n_words")))
