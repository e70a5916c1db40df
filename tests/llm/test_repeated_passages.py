"""Repeated passages against a search that compares every place with every other."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pytest

from followrank.llm.repeated_passages import repeated_passages

PASSAGE, WINDOW = 12, 5


def invented(rng, n):
    return [f"w{i}" for i in rng.integers(0, 10**6, n)]


def small_corpus(seed):
    """Texts put together from a few invented pieces, so that passages overlap, nest and repeat within a text."""
    rng = np.random.default_rng(seed)
    pieces = [invented(rng, n) for n in (6, 7, 9, 11, 12, 13, 20, 30)]
    rows = []
    for i in range(60):
        text = []
        for _ in range(rng.integers(0, 7)):
            piece = pieces[rng.integers(len(pieces))]
            text += piece[rng.integers(3) :] if rng.random() < 0.8 else invented(rng, 5)
        rows.append((i, " ".join(text)))
    return rows + [(60, None), (61, ""), (None, rows[3][1]), (5, rows[7][1]), (5, rows[7][1]), (62, "a b " * 40), (63, "a b " * 3)]


def covered_places(rows):
    """Words by document that lie in a passage standing in at least two places."""
    places = defaultdict(set)
    for i, text in set(rows):
        words = (text or "").split()
        for at in range(len(words) - PASSAGE + 1):
            places[tuple(words[at : at + PASSAGE])].add((i, text, at))
    return {(i, at + k) for found in places.values() if len(found) > 1 for i, _, at in found for k in range(PASSAGE)}


@pytest.mark.parametrize("seed", [1, 2])
def test_every_repeated_word_is_found(spark, seed):
    rows = small_corpus(seed)
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, row string").repartition(3)
    found = repeated_passages(docs, PASSAGE, WINDOW).collect()
    assert {(r.doc_id, at) for r in found for at in range(r.start, r.stop)} == covered_places(rows)


def test_deleting_repeated_words_leaves_each_passage_once(spark):
    rng = np.random.default_rng(5)
    shared, line = invented(rng, 15), invented(rng, 20)
    rows = [(i, " ".join(invented(rng, 9) + shared + invented(rng, 4))) for i in range(50)] + [(50, " ".join(line * 6))]
    found = repeated_passages(spark.createDataFrame(rows, "doc_id long, text string"), PASSAGE, WINDOW).where("again").collect()
    texts = {i: dict(enumerate(text.split())) for i, text in rows}
    for r in found:
        for at in range(r.start, r.stop):
            texts[r.doc_id].pop(at, None)
    left = [" ".join(t.values()) for t in texts.values()]
    assert sum(" ".join(shared) in t for t in left) == 1
    assert left[50] == " ".join(line)


def test_no_documents(spark):
    assert repeated_passages(spark.createDataFrame([], "doc_id long, text string")).count() == 0
