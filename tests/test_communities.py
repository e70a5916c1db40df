import random

import pytest
from conftest import edges_df
from followrank.operators.graph import recommend_follows
from followrank.settings import SkewPolicy

# Every key counts as hot, so the broadcast side of each split join is exercised.
ALL_HOT = SkewPolicy(max_keys=1_000_000, min_rows=1)


def reached(edges, start):
    seen, new = {start}, {start}
    while new:
        new = {b for a, b in edges if a in new} - seen
        seen |= new
    return seen


# A ring with a tail at either end, a self-loop and a negative id.
RING = {(100, 101), (101, 102), (102, 100), (99, 100), (102, 98), (50, 50), (-1, 51), (51, -1)}
RANDOM = {(a, b) for rng in [random.Random(5)] for a, b in ((rng.randrange(20), rng.randrange(20)) for _ in range(26))}


def test_recommendations_count_every_path_however_followers_are_dealt(spark):
    edges = [(1, 2), (1, 3), (2, 4), (3, 4), (2, 5), (3, 1), (1, 6), (6, 5), (6, 7), (7, 7), (2, 3)]
    expected = [(1, 1, 4, 2), (1, 2, 5, 2), (1, 3, 7, 1), (2, 1, 1, 1), (3, 1, 2, 1), (3, 2, 6, 1)]
    for policy, paths in ((SkewPolicy(), 1_000_000), (ALL_HOT, 1)):
        got = recommend_follows(edges_df(spark, edges), policy=policy, paths_per_share=paths).collect()
        assert sorted(tuple(r) for r in got) == expected
    assert [tuple(r) for r in recommend_follows(edges_df(spark, edges), k=1).where("node = 1").collect()] == [(1, 1, 4, 2)]


def test_recommendations_move_lists_between_tasks_not_paths(spark):
    found = recommend_follows(edges_df(spark, [(1, 2), (2, 3), (4, 2), (2, 5)]))
    plan = found._jdf.queryExecution().executedPlan().toString()
    # Paths of two edges are written out, counted and ordered after the last exchange.
    assert plan.split("Exchange")[0].count("Generate explode") == 2
