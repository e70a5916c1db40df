"""Documents that share most of their word n-grams, joined by prefixes of token combinations.

A document is the set of its word shingles.  All sets are ordered alike: shingles
that many documents hold come last.  Two similar sets must share one of their
first shingles, as many as may differ plus one, and these prefixes are indexed.
Rare shingles are indexed one by one.  A frequent one alone would bring together
too many documents; the prefix is made longer by ``m`` there, so that similar sets
share ``m + 1`` shingles of it, and its frequent shingles are dealt into ``m`` classes,
one of which then holds two of those shared.  Pairs within a class are indexed.

Documents with the same set are one entry of the index.  Only the links that
components need are verified on the texts: first each entry against the most
central one that it meets, then whatever pairs are still in different components.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from followrank.llm import words as W
from followrank.llm.components import components
from followrank.llm.language import add_counts, count
from followrank.llm.spread import with_group_facts
from followrank.llm.stored import stored

SHINGLE_WORDS = 5
#: Sets are similar if the share of common shingles among all is at least 4/5.
NUMERATOR, DENOMINATOR = 4, 5
#: A shingle is frequent if about one in so many documents holds it, and at least so many do.
#: Hence there are at most ``FREQUENT_SHARE`` times the mean size of a set of them.
FREQUENT_SHARE, FREQUENT_LEAST = 2_000, 100
#: Longs of a set's parities: bit ``i`` tells whether an odd number of its shingles fall on it.
#: Sets whose parities differ in ``d`` bits differ in ``d`` shingles at least.
PARITY_LONGS = 16
#: Counters that a task keeps while it looks for frequent shingles.
COUNTERS = 1 << 19


def shingle_sets(rows: pa.RecordBatch, column: str = "text", size: int = SHINGLE_WORDS) -> Iterator[np.ndarray]:
    """The sorted distinct shingles of each text; a text of fewer words has its whole sequence as one."""
    found = W.batch_words(rows, column, W.NOT_BLANK)
    grams = {n: found.grams(n)[0] for n in {size, *np.unique(found.counts()).tolist()} if 0 < n <= size}
    for first, n in zip(found.first.tolist(), found.counts().tolist()):
        if n >= size:
            own = np.sort(grams[size][first : first + n - size + 1])
            yield own[np.append(True, own[1:] != own[:-1])]
        else:
            yield grams[n][first : first + 1] if n else np.empty(0, np.uint64)


def frequent_shingles(documents: DataFrame) -> np.ndarray:
    """Shingles of a noticeable share of all documents, sorted.

    Each task counts with a bounded number of counters; when they run out, all
    are lowered alike, which only ever loses shingles that are rare.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, waiting, n = (np.empty(0, np.int64), np.empty(0, np.int64)), [], 0
        for batch in batches:
            for rows in W.slices(batch, "text"):
                waiting += shingle_sets(rows)
                n += sum(map(len, waiting[-rows.num_rows :]))
                if n > COUNTERS:
                    held, waiting, n = lowered(add_counts(held, count(np.concatenate(waiting).view(np.int64)))), [], 0
        if waiting:
            held = lowered(add_counts(held, count(np.concatenate(waiting).view(np.int64))))
        often = held[1] > 1
        yield pa.record_batch({"shingle": held[0][often], "n": held[1][often]})

    def lowered(held: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        if len(held[0]) <= COUNTERS:
            return held
        by = np.partition(held[1], -COUNTERS - 1)[-COUNTERS - 1]
        left = held[1] > by
        return held[0][left], held[1][left] - by

    least = max(FREQUENT_LEAST, documents.count() // FREQUENT_SHARE)
    found = documents.select("text").mapInArrow(scan, "shingle long, n long").groupBy("shingle").agg(F.sum("n").alias("n"))
    return np.sort(np.array([r[0] for r in found.where(F.col("n") >= least).select("shingle").collect()], np.int64).view(np.uint64))


def classes(size: int) -> dict[int, int]:
    """Number of classes for frequent shingles, by the order of magnitude of a set.

    A set takes part in those of all sizes that it can be similar to.
    """
    levels = {(-(-size * NUMERATOR // DENOMINATOR)).bit_length(), (size * DENOMINATOR // NUMERATOR).bit_length()}
    return {level: max(1, (1 << level) // 16) for level in range(min(levels), max(levels) + 1)}


def index_entries(shingles: np.ndarray, frequent: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
    """Rare shingles and combinations of frequent ones under which a set is indexed, and the classes used."""
    n = len(shingles)
    prefix = n - -(-n * NUMERATOR // DENOMINATOR) + 1
    at = np.minimum(np.searchsorted(frequent, shingles), max(len(frequent) - 1, 0))
    often = frequent[at] == shingles if len(frequent) else np.zeros(n, bool)
    rare = shingles[~often]
    if len(rare) >= prefix:
        return rare[:prefix], shingles[:0], 0
    common, pairs, used = shingles[often], [], 0
    for level, m in classes(n).items():
        own = common[: prefix + m - len(rare)]
        deal = own % np.uint64(m)
        for c in np.unique(deal) if len(own) > 1 else ():
            same = own[deal == c]
            i, j = np.triu_indices(len(same), 1)
            pairs.append(W.mix(same[i] * np.uint64(0x9E3779B97F4A7C15) + same[j] + np.uint64(level)))
        used = max(used, m)
    return rare, np.concatenate(pairs) if pairs else shingles[:0], used


def parities(shingles: np.ndarray) -> np.ndarray:
    bits = 64 * PARITY_LONGS
    return np.packbits((np.bincount((shingles % np.uint64(bits)).astype(np.int64), minlength=bits) & 1).astype(bool)).view(np.int64)


def index_documents(documents: DataFrame, frequent: np.ndarray) -> DataFrame:
    """``doc_id, entry, n, slack, parity, rare, combined`` per row; a task lists the index entries of equal sets once."""
    shared = documents.sparkSession.sparkContext.broadcast(frequent)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            for rows in W.slices(batch, "text"):
                entry, n, slack, parity, lists = [], [], [], [], ([], [])
                for own in shingle_sets(rows):
                    key = int(W.mix(own ^ np.uint64(0xA5A5A5A5A5A5A5A5)).sum(dtype=np.uint64).astype(np.int64)) if len(own) else 0
                    found = (own[:0], own[:0], 0)
                    if len(own) and key not in seen:
                        seen.add(key)
                        found = index_entries(own, shared.value)
                    entry.append(key)
                    n.append(len(own))
                    slack.append(found[2])
                    parity.append(parities(own) if len(found[0]) + len(found[1]) else own[:0].view(np.int64))
                    for held, values in zip(lists, found):
                        held.append(values)
                columns = [
                    W.lists(np.append(0, np.cumsum([len(x) for x in held])), np.concatenate(held).view(np.int64))
                    for held in (parity, *lists)
                ]
                yield pa.record_batch({
                    "doc_id": rows.column("doc_id"), "entry": pa.array(entry, pa.int64()), "n": pa.array(n, pa.int64()),
                    "slack": pa.array(slack, pa.int64()), "parity": columns[0], "rare": columns[1], "combined": columns[2],
                })

    return documents.mapInArrow(scan, "doc_id long, entry long, n long, slack long, parity array<long>, rare array<long>, combined array<long>")


def index_lists(indexed: DataFrame) -> DataFrame:
    """``token, entry, n, slack, parity, alone`` for the tokens that several entries share.

    ``alone`` counts the shingles of an entry's prefix that stand in no other prefix.
    It tells how central an entry is, not what it can be similar to.
    """

    def rows(column: str) -> DataFrame:
        return indexed.select("entry", "n", "slack", F.size("rare").alias("n_rare"), F.explode(column).alias("token"))

    by_token = Window.partitionBy("token")
    rare = rows("rare").select("*", F.min("entry").over(by_token).alias("low"), F.max("entry").over(by_token).alias("high"))
    combined = with_group_facts(
        rows("combined"), ["token"], "entry", {"a": F.min("entry"), "b": F.max("entry")}, {"low": F.min("a"), "high": F.max("b")}
    )
    shared = rare.withColumn("single", F.lit(1)).unionByName(combined.withColumn("single", F.lit(0))).where("low != high")
    shared = stored(shared.drop("low", "high").distinct(), "shared")
    alone = shared.groupBy("entry").agg((F.max("n_rare") - F.sum("single")).alias("alone"))
    parity = indexed.where(F.size("parity") > 0).groupBy("entry").agg(F.first("n").alias("n"), F.first("parity").alias("parity"))
    return shared.select("entry", "token", "slack").join(parity.join(alone, "entry"), "entry")


def alike() -> Column:
    """Whether sets ``a`` and ``b`` can be similar by their sizes and their parities.

    ``alone`` must not count here: one set may hold behind its prefix what stands in the prefix of the other.
    """
    sized = F.greatest("na", "nb") * NUMERATOR <= F.least("na", "nb") * DENOMINATOR
    apart = sum(F.bit_count(F.col("parity_a")[i].bitwiseXOR(F.col("parity_b")[i])) for i in range(PARITY_LONGS))
    most = (F.col("na") + F.col("nb")) * (DENOMINATOR - NUMERATOR)
    return sized & (apart * (DENOMINATOR + NUMERATOR) <= most)


def enough(shared: Column) -> Column:
    """Whether ``shared`` common index entries leave room for all the shingles that similar sets share."""
    a, b = F.col("na"), F.col("nb")
    rest = F.ceil(F.greatest(a, b) * NUMERATOR / DENOMINATOR) - 1  # shingles behind the prefix
    return shared + F.greatest("slack_a", "slack_b") + rest >= F.ceil((a + b) * NUMERATOR / (NUMERATOR + DENOMINATOR))


def side(name: str) -> list[Column]:
    return [F.col(c).alias(to) for c, to in (("entry", name), ("n", f"n{name}"), ("slack", f"slack_{name}"), ("alone", f"alone_{name}"), ("parity", f"parity_{name}"))]


def central_pairs(lists: DataFrame) -> DataFrame:
    """For each entry one pair with the most central entry that it can be similar to.

    The most central entry of a list has the fewest shingles of its own.  In a
    group of edited copies that is the original, or the copy nearest to it.
    """
    rank = F.col("alone") * (1 << 32) + F.pmod("entry", F.lit(1 << 32))
    heads = lists.groupBy("token").agg(F.min_by("entry", rank).alias("b"))
    entries = lists.groupBy("entry").agg(*(F.max(c).alias(c) for c in ("n", "slack", "alone")), F.first("parity").alias("parity"))
    met = lists.join(heads, "token").where("entry != b").groupBy(F.col("entry").alias("a"), "b").agg(F.count(F.lit(1)).alias("shared"))
    sized = met.join(entries.select(*side("a")), "a").join(entries.select(*side("b"), rank.alias("rank")), "b")
    return sized.where(alike() & enough(F.col("shared"))).groupBy("a").agg(F.min_by("b", "rank").alias("b"))


def verified(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The pairs of entries ``a, b`` whose texts are similar; ``texts`` has ``entry, text``."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                rows = batch.slice(at, 256)
                good = []
                for x, y in zip(shingle_sets(rows, "text_a"), shingle_sets(rows, "text_b")):
                    both = len(np.intersect1d(x, y, assume_unique=True))
                    good.append(both * DENOMINATOR >= (len(x) + len(y) - both) * NUMERATOR)
                yield rows.select(["a", "b"]).filter(pa.array(good, pa.bool_()))

    with_texts = pairs.join(texts.select(F.col("entry").alias("a"), F.col("text").alias("text_a")), "a").join(
        texts.select(F.col("entry").alias("b"), F.col("text").alias("text_b")), "b"
    )
    return with_texts.select("a", "b", "text_a", "text_b").mapInArrow(scan, "a long, b long")


def near_copies(documents: DataFrame) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for every row of ``documents``.

    Words are runs without ASCII white space, A-Z as a-z.  Documents link when
    their sets share at least 4/5 of all shingles in either; ``component_id`` is
    the smallest ``doc_id`` that links lead to.  Texts without words, null ones
    too, link with nothing, not even with each other.
    """
    documents = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    indexed = stored(index_documents(documents, frequent_shingles(documents)), "index")
    lists = stored(index_lists(indexed), "lists")
    holders = indexed.where("n > 0").groupBy("entry").agg(F.min("doc_id").alias("doc_id"))

    def texts_of(pairs: DataFrame) -> DataFrame:
        wanted = pairs.select(F.col("a").alias("entry")).unionByName(pairs.select(F.col("b").alias("entry"))).distinct()
        ids = stored(wanted.join(holders, "entry"), "wanted")
        return documents.join(ids, "doc_id").groupBy("entry").agg(F.first("text").alias("text"))

    first = stored(central_pairs(lists), "pairs")
    links = stored(verified(first, texts_of(first)), "links")
    second = stored(unlinked_pairs(lists, components(links)), "pairs")
    links = links.unionByName(verified(second, texts_of(second)))
    found = components(links).withColumnRenamed("node", "entry")
    members = indexed.select("doc_id", "entry", F.col("n").alias("n_shingles")).join(found, "entry", "left")
    group = F.when(F.col("n_shingles") > 0, F.coalesce("component", "entry"))
    grouped = with_group_facts(
        members.where("n_shingles > 0").select("doc_id", "n_shingles", group.alias("group")), ["group"], "doc_id",
        {"least": F.min("doc_id")}, {"component_id": F.min("least")},
    )
    alone = members.where("n_shingles = 0").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id"))
    return grouped.select(alone.columns).unionByName(alone)


def unlinked_pairs(lists: DataFrame, found: DataFrame) -> DataFrame:
    """All pairs of entries that share a list, can be similar and are in different components.

    In each list, the entries outside its largest component meet all others, so
    that a large group of copies costs nothing once it is linked.
    """
    placed = lists.join(found.withColumnRenamed("node", "entry"), "entry", "left").withColumn("component", F.coalesce("component", "entry"))
    sizes = placed.groupBy("token", "component").agg(F.count(F.lit(1)).alias("size"))
    mixed = sizes.groupBy("token").agg(F.max_by("component", F.struct("size", "component")).alias("main"), F.count(F.lit(1)).alias("parts")).where("parts > 1")
    open_lists = stored(placed.join(mixed.select("token", "main"), "token"), "open")
    outside = open_lists.where("component != main").select("token", "main", F.col("component").alias("in_a"), *side("a"))
    others = open_lists.select("token", F.col("component").alias("in_b"), *side("b"))
    # Two entries outside the largest component meet twice; one of the two counts.
    met = outside.join(others, "token").where(F.expr("in_a != in_b and (in_b = main or a < b)") & alike())
    swap = F.col("a") > F.col("b")
    either = lambda x, y: F.when(swap, F.col(y)).otherwise(F.col(x)).alias(x)
    names = [(p.format("a"), p.format("b")) for p in ("{}", "n{}", "slack_{}")]
    return (
        met.select(*(either(x, y) for pair in names for x, y in (pair, pair[::-1])))
        .groupBy("a", "b")
        .agg(F.count(F.lit(1)).alias("shared"), *(F.max(c).alias(c) for c in ("na", "nb", "slack_a", "slack_b")))
        .where(enough(F.col("shared"))).select("a", "b")
    )
