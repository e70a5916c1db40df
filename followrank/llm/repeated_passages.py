"""Long passages that stand more than once in a corpus, found with a sparse suffix array.

Of all suffixes of a text only those are kept that begin at a minimiser, the
smallest word k-gram of some window; equal passages keep equal suffixes.  The
suffixes of all documents are sorted across tasks, and neighbours that begin alike
are compared.  The beginnings have fewer words than a passage, so where more than
two suffixes begin alike, the nearest one need not hold the whole passage.  There
the suffixes just before the kept ones are sorted, too, by the words of a whole
passage.  Matches are extended to the left and right in both texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from followrank.llm import words as W
from followrank.llm.spread import with_group_facts
from followrank.llm.stored import stored
from followrank.llm.winnowing import among

#: Words of the shortest passage, positions of a minimiser's window, words of its k-gram.
PASSAGE_WORDS, WINDOW, GRAM_WORDS = 50, 20, 8

SUFFIX = "key long, row long, at int"


def suffixes(row: pa.Array, keys: np.ndarray, places: list[np.ndarray]) -> pa.RecordBatch:
    """One row per suffix: ``places[i]`` are the word numbers of those of text ``i``."""
    text = np.repeat(np.arange(len(places)), [len(p) for p in places])
    at = np.concatenate(places).astype(np.int32) if places else np.empty(0, np.int32)
    return pa.record_batch({"key": keys.view(np.int64), "row": row.take(pa.array(text)), "at": at})


def kept_suffixes(texts: DataFrame, passage: int, window: int) -> DataFrame:
    """The suffixes that begin at a minimiser, with a hash of their first words as ``key``.

    Every passage contains the first ``passage - window + 1`` words of one of its suffixes.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in W.slices(batch, "text"):
                found = W.batch_words(rows, "text", W.NOT_BLANK)
                grams, inside = found.grams(min(GRAM_WORDS, passage - window + 1))
                kept = W.local_minima(np.where(inside, grams, np.uint64(2**64 - 1)), window)
                heads, whole = found.grams(passage - window + 1)
                at = np.flatnonzero(kept[: len(heads)] & whole)
                cuts = np.searchsorted(at, found.first)
                places = [at[a:b] - first for a, b, first in zip(cuts, cuts[1:], found.first)]
                yield suffixes(rows.column("row"), heads[at], places)

    return texts.select("row", "text").mapInArrow(scan, SUFFIX)


def suffixes_around(texts: DataFrame, heads: DataFrame, passage: int, window: int) -> DataFrame:
    """All suffixes whose first ``passage`` words, hashed as ``key``, contain one of the ``heads`` (``key, row``)."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        size = passage - window + 1
        for batch in batches:
            for rows in W.slices(batch, "text"):
                found = W.batch_words(rows, "text", W.NOT_BLANK)
                begins, whole = found.grams(size)[0], found.grams(passage)[0]
                keys, places = [np.empty(0, np.uint64)], []
                for i, wanted in enumerate(rows.column("heads")):
                    first, stop = found.first[i], found.first[i + 1]
                    at = np.flatnonzero(among(begins[first : max(stop - size + 1, first)], np.sort(wanted.values.to_numpy().view(np.uint64))))
                    near = np.zeros(max(stop - first - passage + 1, 0), bool)
                    for back in range(window):
                        near[at[(at >= back) & (at - back < len(near))] - back] = True
                    places.append(np.flatnonzero(near))
                    keys.append(whole[first + places[-1]])
                yield suffixes(rows.column("row"), np.concatenate(keys), places)

    wanted = heads.groupBy("row").agg(F.collect_set("key").alias("heads"))
    return texts.join(wanted, "row").select("row", "text", "heads").mapInArrow(scan, SUFFIX)


def sorted_neighbours(found: DataFrame) -> DataFrame:
    """``key, row, other, shift, edge``: neighbours with equal keys in the order of all suffixes.

    ``shift`` is how many words later the suffix of ``row`` begins than that of
    ``other``, which comes first in the order.  Rows with an ``edge`` are instead
    the first and the last suffix of each task (``shift`` is their place), by
    which ``across_tasks`` compares neighbours in different tasks.
    """

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, last = 2 * TaskContext.get().partitionId(), None

        def edge(suffix: list[np.ndarray], number: int) -> pa.RecordBatch:
            key, row, at = suffix
            return pa.record_batch({"key": key, "row": row, "other": pa.nulls(1, pa.int64()), "shift": at, "edge": pa.array([number], pa.int32())})

        for batch in batches:
            if batch.num_rows:
                columns = [batch.column(c).to_numpy() for c in ("key", "row", "at")]
                if last is None:
                    yield edge([c[:1] for c in columns], task)
                else:
                    columns = [np.concatenate(pair) for pair in zip(last, columns)]
                last = [c[-1:].copy() for c in columns]
                key, row, at = columns
                same = (key[1:] == key[:-1]) & ((row[1:] != row[:-1]) | (at[1:] != at[:-1]))
                yield pa.record_batch({
                    "key": key[1:][same], "row": row[1:][same], "other": row[:-1][same], "shift": (at[1:] - at[:-1])[same],
                    "edge": pa.nulls(int(same.sum()), pa.int32()),
                })
        if last is not None:
            yield edge(last, task + 1)

    order = ["key", "row", "at"]
    ranges = found.repartitionByRange(*order).sortWithinPartitions(*order)
    return ranges.mapInArrow(compare, "key long, row long, other long, shift int, edge int")


def across_tasks(neighbours: DataFrame) -> DataFrame:
    """``key, row, other, shift``: the neighbours, also those whose suffixes were in different tasks."""
    # Two rows per task, so one window over all of them is small.
    edges = neighbours.where("edge is not null")
    before = [F.lag(c).over(Window.orderBy("edge")).alias(f"last_{c}") for c in ("key", "row", "shift")]
    met = edges.select("*", *before).where("edge % 2 = 0 and key = last_key and (row != last_row or shift != last_shift)")
    return neighbours.where("edge is null").drop("edge").unionByName(
        met.select("key", "row", F.col("last_row").alias("other"), (F.col("shift") - F.col("last_shift")).alias("shift"))
    )


def common_stretches(a: np.ndarray, b: np.ndarray, shift: int, passage: int) -> list[tuple[int, int]]:
    """Where at least ``passage`` words of ``a`` equal those of ``b`` that stand ``shift`` places earlier."""
    low, high = max(shift, 0), min(len(a), len(b) + shift)
    same = np.zeros(max(high - low, 0) + 2, np.int8)
    same[1:-1] = a[low:high] == b[low - shift : high - shift]
    turns = np.diff(same)
    starts, stops = np.flatnonzero(turns == 1) + low, np.flatnonzero(turns == -1) + low
    long = stops - starts >= passage
    return list(zip(starts[long].tolist(), stops[long].tolist()))


def repeated_passages(documents: DataFrame, passage: int = PASSAGE_WORDS, window: int = WINDOW) -> DataFrame:
    """``doc_id, other_id, start, stop, other_start, again``: words that stand in another place, too.

    Each stretch of at least ``passage`` words is as long as both places allow.  The
    places of a passage form a chain, and each is reported with its neighbours in
    it, so every place has a row.  ``again`` tells whether the other place comes
    first: deleting the words of these rows leaves each passage once.  Both
    places may be in one document.

    Words are runs without ASCII white space, A-Z as a-z.  Texts that are null or
    shorter than a passage have no rows.  Rows equal in id and text count as one;
    an id may be null or stand for several texts.
    """
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    texts = texts.where("text is not null").withColumn("row", F.xxhash64("doc_id", "text"))

    # Stored before sorting, since finding the ranges reads the suffixes once more.
    alike = stored(sorted_neighbours(stored(kept_suffixes(texts, passage, window), "suffixes")), "neighbours")
    counted = stored(
        with_group_facts(across_tasks(alike), ["key"], "row", {"part": F.count(F.lit(1))}, {"n": F.sum("part")}), "runs"
    )
    many = counted.where("n > 1").select("key", F.explode(F.array("row", "other")).alias("row")).distinct()
    around = sorted_neighbours(stored(suffixes_around(texts, many, passage, window), "suffixes"))
    # Only those at the edge of a task still need their key.
    places = around.withColumn("key", F.when(F.col("edge").isNotNull(), F.col("key"))).distinct()
    matches = counted.where("n = 1").drop("n").unionByName(across_tasks(stored(places, "neighbours")))
    pairs = stored(matches.groupBy("row", "other").agg(F.collect_set("shift").alias("shifts")), "pairs")

    def extend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("start", pa.int32()), ("stop", pa.int32()), ("shift", pa.int32())]))
        for batch in batches:
            for at in range(0, batch.num_rows, 128):
                rows = batch.slice(at, 128)
                a, b = (W.batch_words(rows, c, W.NOT_BLANK) for c in ("text", "other_text"))
                found = []
                for i, shifts in enumerate(rows.column("shifts").to_pylist()):
                    own, other = (w.hashes[w.first[i] : w.first[i + 1]] for w in (a, b))
                    found.append([
                        {"start": start, "stop": stop, "shift": shift}
                        for shift in shifts for start, stop in common_stretches(own, other, shift, passage)
                    ])
                yield pa.record_batch({"doc_id": rows.column("doc_id"), "other_id": rows.column("other_id"), "found": pa.array(found, kind)})

    # Both joins read the texts by the same key, hence these move once.
    single = texts.repartition("row").dropDuplicates(["row"])
    own = pairs.join(single, "row").select("other", "shifts", F.col("doc_id").alias("own_id"), F.col("text").alias("own_text"))
    both = own.join(single, F.col("other") == F.col("row")).select(
        F.col("own_id").alias("doc_id"), F.col("doc_id").alias("other_id"), F.col("own_text").alias("text"), F.col("text").alias("other_text"), "shifts"
    )
    extended = both.mapInArrow(extend, "doc_id long, other_id long, found array<struct<start:int,stop:int,shift:int>>")
    later = extended.select("doc_id", "other_id", F.inline("found"))
    sides = F.array(
        F.struct("doc_id", "other_id", "start", "stop", (F.col("start") - F.col("shift")).alias("other_start"), F.lit(True).alias("again")),
        F.struct(
            F.col("other_id").alias("doc_id"), F.col("doc_id").alias("other_id"), (F.col("start") - F.col("shift")).alias("start"),
            (F.col("stop") - F.col("shift")).alias("stop"), F.col("start").alias("other_start"), F.lit(False).alias("again"),
        ),
    )
    return later.select(F.inline(sides))
