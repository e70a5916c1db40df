"""Stretches of words that repeat with a period, and texts without the repetitions.

The method is a dictionary of basic factors.  For each power of two, every stretch
of so many words gets a number that equal stretches share, made from the numbers of
its two halves.  A run of period ``q`` repeats its first ``m`` words after ``q``
words, ``m`` being the largest power of two up to ``q``.  The occurrences of a stretch
that lie within half its length of each other form an arithmetic progression, and at
most three further progressions begin within twice its length.  The distances between
their members are the periods that are tried; each is extended to both sides as far as the
words agree, again with the numbers of the dictionary, and equal results count once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from followrank.llm.words import lists, slices

#: Words of the shortest run.
LEAST_WORDS = 12
RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


def split_words(column: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The words of all texts in a row, and where those of each text begin and end; null has none."""
    found = pc.ascii_split_whitespace(pc.fill_null(column, ""))
    flat, ends = found.flatten(), found.offsets.to_numpy() - found.offsets[0].as_py()
    full = pc.greater(pc.binary_length(flat), 0)
    counted = np.append(0, np.cumsum(full.to_numpy(zero_copy_only=False)))
    return flat.filter(full), counted[ends]


def number_equal(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Numbers that equal keys share, -1 for keys that occur once, and the order that brings equal keys together."""
    order = np.argsort(keys, kind="stable")
    same = keys[order[1:]] == keys[order[:-1]]
    group = np.append(0, np.cumsum(~same))[: len(keys)]
    numbers = np.full(len(keys), -1, np.int64)
    again = np.append(same, False) | np.append(False, same)
    numbers[order[again[: len(keys)]]] = group[again[: len(keys)]]
    return numbers, order


def basic_factors(words: np.ndarray, text_of: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For 1, 2, 4, ... words: the numbers of all stretches, and the positions of repeated ones, equal ones together.

    Only stretches of one text are equal.  It ends when no stretch occurs twice.
    """
    n = len(words)
    at, keys, length = np.arange(n), words * (int(text_of[-1]) + 1 if n else 1) + text_of, 1
    while len(at):
        own, order = number_equal(keys)
        numbers = np.full(n, -1, np.int32)
        numbers[at] = own
        together = at[order]
        together = together[numbers[together] >= 0]
        yield numbers, together
        at = np.sort(together)
        at = at[at + length < n]
        at = at[(numbers[at + length] >= 0) & (text_of[at] == text_of[np.minimum(at + length, n - 1)])]
        keys = numbers[at].astype(np.int64) * n + numbers[at + length]
        length *= 2


def proposed_periods(numbers: np.ndarray, at: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions whose stretch of ``length`` words occurs again after ``length`` to ``2 * length - 1`` words, and after how many.

    Pairs with the same distance that lie side by side belong to one run; only the first is returned.
    """
    if not len(at):
        return at, at
    name, gap = numbers[at], np.diff(at)
    close = (name[1:] == name[:-1]) & (2 * gap <= length)
    opens = np.flatnonzero(np.append(True, ~close))
    closes = np.append(opens[1:], len(at)) - 1
    first, last, name = at[opens], at[closes], name[opens]
    step = np.where(closes > opens, at[np.minimum(opens + 1, len(at) - 1)] - first, 0)
    starts, periods = [], []
    for ahead in (1, 2, 3):
        a, b = np.arange(max(len(first) - ahead, 0)), np.arange(ahead, max(len(first), ahead))
        least = first[b] - last[a]
        near = (name[a] == name[b]) & (least < 2 * length)
        a, b, least = a[near], b[near], least[near]
        by = np.maximum(np.maximum(step[a], step[b]), 1)
        most = np.minimum(2 * length - 1, last[b] - first[a])
        skipped = np.maximum(-(-(length - least) // by), 0)  # distances below ``length``
        times = np.maximum((most - least) // by + 1 - skipped, 0)
        a, least, by, skipped = (np.repeat(x, times) for x in (a, least, by, skipped))
        t = np.arange(len(a)) - np.repeat(np.cumsum(times) - times, times) + skipped
        starts.append(last[a] - np.minimum(t, (last[a] - first[a]) // by) * by)
        periods.append(least + t * by)
    both = np.unique(np.concatenate(periods) * len(numbers) + np.concatenate(starts))
    both = both[np.append(True, np.diff(both) > 1)[: len(both)]]
    return both % len(numbers), both // len(numbers)


def find_runs(words: np.ndarray, first: np.ndarray, least_words: int = LEAST_WORDS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and smallest period of every run, sorted by start and period.

    ``words`` numbers the words of consecutive texts, ``first`` tells where those of each
    text begin, and where the last ends.  A run has ``least_words`` words and two periods at least.
    """
    n = len(words)
    text_of = np.repeat(np.arange(len(first) - 1), np.diff(first))
    levels, starts, periods = [], [], []
    for numbers, together in basic_factors(words.astype(np.int64), text_of):
        found = proposed_periods(numbers, together, 1 << len(levels))
        levels.append(numbers)
        starts.append(found[0])
        periods.append(found[1])
    if not levels or not sum(map(len, starts)):
        return (np.empty(0, np.int64),) * 3
    low, period = np.concatenate(starts), np.concatenate(periods)
    high = low.copy()
    for level in range(len(levels) - 1, -1, -1):
        numbers, length = levels[level], 1 << level
        own = numbers[np.minimum(high, n - 1)]
        high += length * ((high + period < n) & (own >= 0) & (own == numbers[np.minimum(high + period, n - 1)]))
        own = numbers[np.maximum(low - length, 0)]
        low -= length * ((low >= length) & (own >= 0) & (own == numbers[np.maximum(low - length, 0) + period]))
    high += period
    long = high - low >= np.maximum(least_words, 2 * period)
    low, high, period = low[long], high[long], period[long]
    order = np.lexsort((period, high, low))
    low, high, period = low[order], high[order], period[order]
    new = np.append(True, (np.diff(low) != 0) | (np.diff(high) != 0))[: len(low)]
    low, high, period = low[new], high[new], period[new]
    order = np.lexsort((period, low))
    return low[order], high[order], period[order]


def periodic_runs(documents: DataFrame, least_words: int = LEAST_WORDS) -> DataFrame:
    """``doc_id, n_words, runs, collapsed`` for every row of ``documents``.

    Words are separated by ASCII white space and count as they are written.  ``runs``
    lists ``start, length, period`` of each run in words, by start and period; it has at least
    ``least_words`` words and twice its smallest period, and cannot be made longer.
    ``collapsed`` is the text, its words joined by blanks, without what runs repeat: of
    each run, only the first period stays.  A null text has no words and an empty
    ``collapsed``.  Rows are independent, so repeated rows and ids stay as they are.

    A task holds about 1 MB of text at a time, or one longer text, with four bytes for
    each of its words and power of two up to the longest repetition.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slices(batch, "text"):
                words, first = split_words(rows.column("text"))
                low, high, period = find_runs(words.dictionary_encode().indices.to_numpy(), first, least_words)
                change = np.zeros(len(words) + 1, np.int64)
                np.add.at(change, low + period, 1)
                np.add.at(change, high, -1)
                kept = np.cumsum(change)[:-1] == 0
                left = lists(np.append(0, np.cumsum(kept))[first], words.filter(pa.array(kept)))
                of_text = np.searchsorted(low, first)
                text_first = np.repeat(first[:-1], np.diff(of_text))
                runs = pa.StructArray.from_arrays([pa.array(x) for x in (low - text_first, high - low, period)], fields=list(RUN))
                yield pa.record_batch({
                    "doc_id": rows.column("doc_id"), "n_words": pa.array(np.diff(first)),
                    "runs": lists(of_text, runs), "collapsed": pc.binary_join(left, " "),
                })

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", F.col("text").cast("string").alias("text")).mapInArrow(
        scan, f"doc_id {kind}, n_words long, runs array<struct<start:long,length:long,period:long>>, collapsed string"
    )
