import itertools
import random

import numpy as np

from followrank.llm.periodic_runs import find_runs, periodic_runs


def plain_runs(words, least):
    """All runs, found by comparing the words for every period."""
    found = {}
    for q in range(1, len(words) // 2 + 1):
        i = 0
        while i + q < len(words):
            j = i
            while j + q < len(words) and words[j] == words[j + q]:
                j += 1
            if j + q - i >= max(least, 2 * q):
                found.setdefault((i, j + q), q)
            i = max(j, i + 1)
    return sorted((s, e - s, q) for (s, e), q in found.items())


def runs_of(texts, least):
    first = np.append(0, np.cumsum([len(t) for t in texts]))
    low, high, period = find_runs(np.array([ord(c) for t in texts for c in t], np.int64), first, least)
    found = [[] for _ in texts]
    for s, e, q in zip(low.tolist(), high.tolist(), period.tolist()):
        i = int(np.searchsorted(first, s, "right")) - 1
        found[i].append((s - int(first[i]), e - s, q))
    return [sorted(f) for f in found]


def test_every_short_sequence():
    texts = [t for n in range(12) for t in itertools.product("ab", repeat=n)]
    assert runs_of(texts, 2) == [plain_runs(t, 2) for t in texts]


def test_nested_repetitions():
    pick = random.Random(4)
    texts = []
    for _ in range(3000):
        a, b = ("".join(pick.choice("aab") for _ in range(pick.randint(1, 7))) * 9 for _ in "ab")
        part = a[: pick.randint(1, 20)] + b[: pick.randint(0, 12)] + a[: pick.randint(0, 20)]
        texts.append((part * 4)[pick.randint(0, 9) : pick.randint(20, 150)])
    for least in (2, 12):
        assert runs_of(texts, least) == [plain_runs(t, least) for t in texts]


def test_texts_with_odd_rows(spark):
    # Made-up texts: the white space and the repetitions are deliberate.
    song = "la la la la la la la la la la la la la\tend"
    rows = [(1, song), (2, None), (3, ""), (4, " \n "), (1, song), (None, "one"), (5, "A a " * 6 + "\u00a0x"), (6, "word " * 300_000)]
    found = periodic_runs(spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 AS runs", "2 AS n_words")).collect()
    assert [r.doc_id for r in found] == [r[0] for r in rows]
    assert [r.n_words for r in found] == [14, 0, 0, 0, 14, 1, 13, 300_000]
    assert found[0] == found[4] and [tuple(x) for x in found[0].runs] == [(0, 13, 1)]
    assert [r.collapsed for r in found] == ["la end", "", "", "", "la end", "one", "A a \u00a0x", "word"]
    assert [tuple(x) for x in found[6].runs] == [(0, 12, 2)] and [tuple(x) for x in found[7].runs] == [(0, 300_000, 1)]


def test_empty_table(spark):
    assert periodic_runs(spark.createDataFrame([], "doc_id string, text string")).collect() == []
