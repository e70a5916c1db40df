"""Language identification by rank-order profiles of character n-grams.

A profile lists the most frequent n-grams of a language in order.  A text's own
list is compared with every profile: each n-gram adds by how many places it is
out of place, or the length of a profile if it is missing there.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from followrank.llm.words import slices

#: Places in a profile.
PROFILE_SIZE = 300
#: Predicted for texts without letters.
UNDETERMINED = "und"
#: Characters handled at once, and n-grams counted before a task passes them on.
PIECE_CHARS, HELD_GRAMS = 1 << 17, 1 << 19


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """For each code point itself if it is a letter, else a blank."""
    return np.array([i if chr(i).isalpha() else 32 for i in range(0x110000)], np.int64)


def gram_counts(text: str) -> tuple[np.ndarray, np.ndarray]:
    """The n-grams of one to three characters and how often each occurs.

    Letters count in lower case; everything between two words counts as one blank.
    """
    total, at = (np.empty(0, np.int64), np.empty(0, np.int64)), 0
    while at < len(text):
        end = at + PIECE_CHARS
        if end < len(text):  # cut at a blank, so that no word is torn unless it is longer than a piece
            end = text.rfind(" ", at, end) + 1 or end
        piece, at = text[at:end].lower().encode("utf-32-le", "replace"), end
        c = _letters()[np.frombuffer(piece, np.uint32)]
        c = np.concatenate([[32], c, [32]])
        c = c[np.append(True, (c[1:] != 32) | (c[:-1] != 32))]
        pairs = c[:-1] << 21 | c[1:]
        grams = np.concatenate([c[c != 32], pairs, pairs[:-1] << 21 | c[2:]])
        total = add_counts(total, count(grams) if len(c) > 1 else total)
    return total


def count(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    values = np.sort(values)
    first = np.flatnonzero(np.append(True, values[1:] != values[:-1])[: len(values)])
    return values[first], np.diff(np.append(first, len(values)))


def add_counts(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    if not len(a[0]) or not len(b[0]):
        return b if len(b[0]) else a
    keys = np.concatenate([a[0], b[0]])
    order = np.argsort(keys, kind="stable")
    keys, counts = keys[order], np.concatenate([a[1], b[1]])[order]
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
    return keys[first], np.add.reduceat(counts, first)


@dataclass
class Profiles:
    """``places[i, j]``: the place of n-gram ``grams[i]`` in the profile of ``languages[j]``, or -1."""

    languages: list[str]
    grams: np.ndarray
    places: np.ndarray
    size: int

    def predict(self, text: str | None) -> tuple[str, float]:
        """The nearest language, and how near it is: 1 for the same order, 0 for nothing in common."""
        grams, counts = gram_counts(text or "")
        if not len(grams) or not self.languages:
            return UNDETERMINED, 0.0
        own = grams[np.argsort(-counts, kind="stable")[: self.size]]
        at = np.minimum(np.searchsorted(self.grams, own), len(self.grams) - 1)
        places = np.where((self.grams[at] == own)[:, None], self.places[at], -1)
        out = np.where(places >= 0, np.abs(places - np.arange(len(own))[:, None]), self.size).sum(0)
        best = int(np.argmin(out))
        return self.languages[best], float(1 - out[best] / (self.size * len(own)))


def learn_profiles(labelled: DataFrame, size: int = PROFILE_SIZE) -> Profiles:
    """Profiles from all rows of ``labelled`` (``text, lang``); rows without a language or text are left out.

    Every task adds up its own counts first.  At most ``size`` n-grams of a language reach the driver.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[str, tuple[np.ndarray, np.ndarray]] = {}
        for batch in batches:
            for rows in slices(batch, "text"):
                texts: dict[str, list[str]] = {}
                for lang, text in zip(rows.column("lang").to_pylist(), rows.column("text").to_pylist()):
                    texts.setdefault(lang, []).append(text)
                for lang, own in texts.items():
                    counted = gram_counts(" ".join(own))
                    held[lang] = add_counts(held[lang], counted) if lang in held else counted
                if sum(len(g) for g, _ in held.values()) > HELD_GRAMS:
                    yield from passed_on(held)
                    held = {}
        yield from passed_on(held)

    def passed_on(held: dict) -> Iterator[pa.RecordBatch]:
        for lang, (grams, counts) in held.items():
            yield pa.record_batch({"lang": pa.array([lang] * len(grams)), "gram": grams, "n": counts})

    source = labelled.where("lang is not null and text is not null").select("text", "lang")
    best = Window.partitionBy("lang").orderBy(F.desc("n"), "gram")
    ranked = (
        source.mapInArrow(scan, "lang string, gram long, n long")
        .groupBy("lang", "gram").agg(F.sum("n").alias("n"))
        .withColumn("place", F.row_number().over(best)).where(F.col("place") <= size)
        .select("lang", "gram", "place").collect()
    )
    languages = sorted({r.lang for r in ranked})
    grams = np.unique(np.array([r.gram for r in ranked], np.int64))
    places = np.full((len(grams), len(languages)), -1)
    for r in ranked:
        places[np.searchsorted(grams, r.gram), languages.index(r.lang)] = r.place - 1
    return Profiles(languages, grams, places, size)


def language_of(spark: SparkSession, text: Column | str, profiles: Profiles) -> Column:
    """``lang_pred, score`` of a text column; only the texts are sent to Python, the other columns stay where they are."""
    shared = spark.sparkContext.broadcast(profiles)

    def predict(texts: pa.Array) -> pa.Array:
        batch = pa.record_batch({"text": texts})
        found = [shared.value.predict(t) for rows in slices(batch, "text") for t in rows.column("text").to_pylist()]
        columns = [pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64())]
        return pa.StructArray.from_arrays(columns, ["lang_pred", "score"])

    # Marked so that a filter on the result doesn't make Spark predict twice.
    return F.arrow_udf(predict, "lang_pred string, score double").asNondeterministic()(text)


def identify(documents: DataFrame, profiles: Profiles) -> DataFrame:
    """``documents`` with ``lang_pred`` and ``score``; null texts and those without letters are ``und`` with score 0.

    Only the text is looked at.  Columns of those names are replaced.
    """
    rest = documents.drop("lang_pred", "score").columns
    found = documents.select(*rest, language_of(documents.sparkSession, "text", profiles).alias("lang_pred"))
    return found.select(*rest, "lang_pred.lang_pred", "lang_pred.score")
