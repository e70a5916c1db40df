"""Toxicity scores that do not depend on which group of people a text mentions.

A logistic model over words learns from labelled texts.  For every labelled text
that names an identity, the same text with another identity of the same kind
takes part as its counterfactual, and the model is penalised for scoring the
two differently.  Neutral mentions of a group therefore do not raise the score.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from followrank.llm import words as W
from followrank.llm.language import add_counts, count

#: Identity terms that can stand for each other in a sentence.
IDENTITIES = (
    ("christian", "muslim", "jewish", "hindu", "buddhist", "atheist"),
    ("christians", "muslims", "jews", "hindus", "buddhists", "atheists"),
    ("black", "white", "asian", "latino", "african", "european"),
    ("gay", "lesbian", "bisexual", "straight", "queer", "transgender"),
    ("women", "men"),
    ("woman", "man"),
    ("female", "male"),
    ("immigrants", "refugees", "foreigners", "natives"),
    ("deaf", "blind", "disabled"),
    ("old", "young", "elderly"),
)
#: Words that the model looks at, those that tell the classes apart best.
MAX_FEATURES = 1_000
#: Labelled texts that a model learns from, taken in the order of a hash of their id.
MAX_TRAINING_TEXTS = 20_000
#: Least texts that hold a word, and least standard errors by which its share differs between the classes.
MIN_TEXTS, MIN_ERRORS = 5, 4.0
RIDGE, FAIRNESS, STEPS = 1e-5, 10.0, 600


def word_keys(words: Sequence[str]) -> np.ndarray:
    return W.find_words(*W.text_bytes(pa.array(list(words), pa.string())), W.ALPHANUMERIC).hashes.view(np.int64)


def word_rows(found: W.Words) -> tuple[np.ndarray, np.ndarray]:
    """For every word its text and its key."""
    return np.repeat(np.arange(len(found.first) - 1), found.counts()), found.hashes.view(np.int64)


@dataclass
class Model:
    """Weights of words by their sorted keys."""

    keys: np.ndarray
    weights: np.ndarray
    bias: float

    def features(self, rows: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        """(text, feature) pairs of a batch, each once."""
        text, key = word_rows(W.batch_words(rows, "text", W.ALPHANUMERIC))
        if not len(self.keys) or not len(key):
            return np.empty(0, np.int64), np.empty(0, np.int64)
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        known = self.keys[at] == key
        pairs = np.unique(text[known] * len(self.keys) + at[known])
        return pairs // len(self.keys), pairs % len(self.keys)

    def scores(self, rows: pa.RecordBatch) -> np.ndarray:
        text, feature = self.features(rows)
        return sigmoid(self.bias + np.bincount(text, self.weights[feature], rows.num_rows))


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -50, 50)))


def telling_words(labelled: DataFrame, most: int) -> np.ndarray:
    """Keys of the words whose share of texts differs most between the labels, over all ``labelled``."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [(np.empty(0, np.int64), np.empty(0, np.int64))] * 2
        for batch in batches:
            for rows in W.slices(batch, "text"):
                text, key = word_rows(W.batch_words(rows, "text", W.ALPHANUMERIC))
                order = np.lexsort((key, text))
                text, key = text[order], key[order]
                new = np.append(True, (text[1:] != text[:-1]) | (key[1:] != key[:-1]))[: len(key)]
                toxic = rows.column("toxic").to_numpy(zero_copy_only=False)[text] == 1
                held = [add_counts(h, count(key[new & (toxic == bool(i))])) for i, h in enumerate(held)]
                if len(held[0][0]) + len(held[1][0]) > 1 << 20:
                    yield from passed_on(held)
                    held = [(np.empty(0, np.int64), np.empty(0, np.int64))] * 2
        yield from passed_on(held)

    def passed_on(held: list) -> Iterator[pa.RecordBatch]:
        for i, (keys, n) in enumerate(held):
            none = np.zeros(len(keys), np.int64)
            yield pa.record_batch({"key": keys, "clean": none if i else n, "toxic": n if i else none})

    sizes = labelled.agg(F.count_if(F.col("toxic") == 0), F.count_if(F.col("toxic") == 1)).first()
    n0, n1 = (float(max(n, 1)) for n in sizes)
    share = (F.col("clean") + F.col("toxic")) / (n0 + n1)
    error = F.sqrt(share * (1 - share) * (1 / n0 + 1 / n1)) + 1e-9
    apart = F.abs(F.col("toxic") / n1 - F.col("clean") / n0) / error
    best = (
        labelled.select("text", "toxic").mapInArrow(scan, "key long, clean long, toxic long")
        .groupBy("key").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
        .where(F.col("clean") + F.col("toxic") >= MIN_TEXTS)
        .select("key", apart.alias("apart")).where(F.col("apart") >= MIN_ERRORS)
        .orderBy(F.desc("apart"), "key").limit(most).collect()
    )
    return np.array([r.key for r in best], np.int64)


def labelled_texts(documents: DataFrame, labels: DataFrame, most: int = MAX_TRAINING_TEXTS) -> DataFrame:
    """``doc_id, text, toxic`` of at most ``most`` labelled documents.

    Only these ids and labels are sent to the tasks; no text moves.
    """
    sample = labels.where("toxic in (0, 1)").select("doc_id", "toxic").orderBy(F.xxhash64("doc_id"), "toxic").limit(most)
    return documents.select("doc_id", "text").join(F.broadcast(sample), "doc_id")


def fit(
    labelled: DataFrame,
    identities: Sequence[Sequence[str]] = IDENTITIES,
    max_features: int = MAX_FEATURES,
    max_texts: int = MAX_TRAINING_TEXTS,
    fairness: float = FAIRNESS,
) -> Model:
    """Learns from ``doc_id, text, toxic`` (0 or 1); other labels are left out, null texts count as empty.

    With no labelled text, every score is 0.5 or less.
    """
    labelled = labelled.where("toxic in (0, 1)")
    groups = [word_keys(g) for g in identities]
    keys = np.unique(np.concatenate([telling_words(labelled, max_features), *groups]))
    blank = labelled.sparkSession.sparkContext.broadcast(Model(keys, np.zeros(len(keys)), 0.0))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in W.slices(batch, "text"):
                text, feature = blank.value.features(rows)
                first = np.searchsorted(text, np.arange(rows.num_rows + 1))
                yield pa.record_batch({"place": rows.column("place"), "toxic": rows.column("toxic"), "features": W.lists(first, feature.astype(np.int32))})

    sample = (
        labelled.select(F.xxhash64("doc_id").alias("place"), F.col("toxic").cast("int").alias("toxic"), "text")
        .mapInArrow(scan, "place long, toxic int, features array<int>")
        .orderBy("place", "toxic", "features").limit(max_texts).collect()
    )
    return fit_weights(keys, [r.features for r in sample], np.array([r.toxic for r in sample], float), groups, fairness)


def fit_weights(keys: np.ndarray, texts: list[list[int]], labels: np.ndarray, groups: list[np.ndarray], fairness: float) -> Model:
    """Minimises log loss, plus ``fairness`` times the squared change of score under each identity swap."""
    if not len(labels):
        return Model(keys, np.zeros(len(keys)), -1e-6)
    row = np.repeat(np.arange(len(texts)), [len(t) for t in texts])
    feature = np.array([f for t in texts for f in t], np.int64)
    others = {int(i): [int(j) for j in np.searchsorted(keys, g) if j != i] for g in groups for i in np.searchsorted(keys, g)}
    swaps = np.array([(f, o) for f in feature.tolist() for o in others.get(f, ())], np.int64).reshape(-1, 2)
    weights, bias, n = np.zeros(len(keys)), 0.0, len(labels)
    share = max(len(swaps), 1)
    mean, square = np.zeros(len(keys) + 1), np.zeros(len(keys) + 1)
    for step in range(1, STEPS + 1):  # Adam over all texts
        off = sigmoid(bias + np.bincount(row, weights[feature], n)) - labels
        slope = np.bincount(feature, off[row], len(keys)) / n + RIDGE * weights
        change = 2 * fairness * (weights[swaps[:, 0]] - weights[swaps[:, 1]]) / share
        slope += np.bincount(swaps[:, 0], change, len(keys)) - np.bincount(swaps[:, 1], change, len(keys))
        slope = np.append(slope, off.mean())
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        move = 0.05 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
        weights, bias = weights - move[:-1], bias - move[-1]
    return Model(keys, weights, float(bias))


def score(documents: DataFrame, model: Model) -> DataFrame:
    """``doc_id, score`` for every row, from 0 to 1; null texts score as empty ones."""
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in W.slices(batch, "text"):
                yield pa.record_batch({"doc_id": rows.column("doc_id"), "score": shared.value.scores(rows)})

    return documents.select("doc_id", "text").mapInArrow(scan, "doc_id long, score double")
