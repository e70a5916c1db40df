import datetime as dt
import random

import pytest
from conftest import edges_df

from followrank.operators.edge_diff import edge_table_diff
from followrank.operators.follow_events import apply_follow_events
from followrank.plans.event_queries import ranks_before_events, spam_removal, write_edge_changes
from followrank.plans.pipeline import rank
from followrank.settings import RankSettings

MIDNIGHT = dt.datetime(2026, 3, 3)


def random_edges(seed, n=60, nodes=12):
    rng = random.Random(seed)
    return {(rng.randrange(nodes), rng.randrange(nodes)) for _ in range(n)}


def ranks_of(edges, **settings):
    return {r.node: pytest.approx(r.rank) for r in rank(edges, RankSettings(**settings)).ranks().collect()}


def test_edge_tables_differ_by_their_changes(spark, tmp_path):
    old, new = random_edges(1), random_edges(2)
    a, b = edges_df(spark, [*old, *old]), edges_df(spark, new)
    changes = {tuple(r) for r in edge_table_diff(a, b).collect()}
    assert changes == {(*e, "removed") for e in old - new} | {(*e, "added") for e in new - old}
    assert {r.change for r in edge_table_diff(b, b.union(edges_df(spark, [(99, 1)]))).collect()} == {"added"}
    assert edge_table_diff(a, edges_df(spark, old)).isEmpty()
    assert write_edge_changes(edges_df(spark, old), b, str(tmp_path / "changes")).count() == len(changes)


def test_events_get_the_ranks_before_them(spark):
    edges = edges_df(spark, random_edges(3))
    # Made-up events on two days, some of them exactly at midnight.
    times = [MIDNIGHT + dt.timedelta(hours=h) for h in (-20, -3, 0, 0, 5, 23)]
    rows = [(i, i, (3 * i + 1) % 12, "unfollow" if i % 2 else "follow", at, at) for i, at in enumerate(times)]
    clean = spark.createDataFrame(
        [*rows, (9, 77, 1, "follow", MIDNIGHT, MIDNIGHT)],
        "event_id long, follower_id long, followee_id long, action string, event_time timestamp, arrival_time timestamp",
    )
    found = {r.event_id: r for r in ranks_before_events(edges, clean).collect()}
    first, second = ranks_of(edges), ranks_of(apply_follow_events(edges, clean, before=MIDNIGHT.replace(tzinfo=dt.timezone.utc)))
    assert set(found) == {0, 1, 2, 3, 4, 5, 9}
    for i, a, b, _, at, _ in [*rows, (9, 77, 1, "", MIDNIGHT, None)]:
        day, known = (MIDNIGHT, second) if at >= MIDNIGHT else (MIDNIGHT - dt.timedelta(days=1), first)
        assert (found[i].ranked_at, found[i].follower_rank, found[i].followee_rank) == (day, known.get(a), known.get(b))
    assert ranks_before_events(edges, clean.limit(0)).isEmpty()


def test_ranks_without_spam(spark):
    edges, spam = random_edges(4) | {(2, 2)}, {2, 5}
    accounts = spark.createDataFrame([(i, i in spam if i % 3 else None) for i in range(1, 9)], "account_id long, spam_label boolean")
    found = {r.node: r for r in spam_removal(edges_df(spark, edges), accounts, 5).collect()}
    clean = {(a, b) for a, b in edges if not {a, b} & spam}
    before, after = (ranks_of(edges_df(spark, e), tol=0.0, max_iter=5) for e in (edges, clean))
    assert set(found) == {n for e in edges for n in e}
    for node, r in found.items():
        assert (r.is_spam, r.spam_followers) == (node in spam, sum(a in spam and b == node for a, b in edges))
        assert (r.rank_with, r.rank_without) == (before.get(node), after.get(node))


def test_spam_report_computes_the_edges_once(spark):
    computed = spark.sparkContext.accumulator(0)

    def counted(edge):
        computed.add(1)
        return edge

    rows = spark.sparkContext.parallelize([(1, 2), (2, 3), (3, 1)], 2).map(counted)
    accounts = spark.createDataFrame([(3, True)], "account_id long, spam_label boolean")
    found = spam_removal(spark.createDataFrame(rows, "src long, dst long"), accounts, 1).collect()
    assert {r.node: r.spam_followers for r in found} == {1: 1, 2: 0, 3: 0}
    assert computed.value == 3
