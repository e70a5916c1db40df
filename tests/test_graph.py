from conftest import edges_df

from followrank.operators import graph as g
from followrank.settings import SkewPolicy

F1 = [(1, 2), (1, 3), (2, 4), (3, 1), (3, 4), (3, 5), (5, 1), (5, 4)]
# Every key counts as hot, so the broadcast side of each split join is exercised.
ALL_HOT = SkewPolicy(max_keys=1_000_000, min_rows=1)


def pairs(df, a="src", b="dst"):
    return sorted((r[a], r[b]) for r in df.collect())


def nodes(df):
    return sorted(r.node for r in df.collect())


def test_sample_graph_sets(spark):
    e = edges_df(spark, F1)
    assert nodes(g.vertices(e)) == [1, 2, 3, 4, 5]
    assert nodes(g.sinks(e)) == [4]
    assert nodes(g.follower_nodes(e)) == [1, 2, 3, 5]
    assert nodes(g.followed_nodes(e)) == [1, 2, 3, 4, 5]
    assert nodes(g.unfollowed_nodes(e)) == []
    assert pairs(g.reverse_edges(e)) == sorted((b, a) for a, b in F1)


def test_backlinks_and_degrees(spark):
    e = edges_df(spark, F1)
    for policy in (SkewPolicy(), ALL_HOT):
        assert pairs(g.backlinks(e, policy=policy)) == [(4, 2), (4, 3), (4, 5)]
        repaired = g.add_backlinks(e, policy=policy)
        assert nodes(g.sinks(repaired)) == []
        out = {r.node: r.out_degree for r in g.repaired_out_degrees(e).collect()}
        assert out == {1: 2, 2: 1, 3: 3, 4: 3, 5: 2}
        weights = g.transition_weights(e, policy=policy).collect()
        assert len(weights) == 11
        sums = {}
        for r in weights:
            sums[r.src] = sums.get(r.src, 0.0) + r.weight
        assert all(abs(s - 1.0) < 1e-12 for s in sums.values())
    row = g.graph_stats(e).first()
    assert (row.n_nodes, row.n_edges, row.n_backlinks) == (5, 8, 3)


def test_self_loops_and_duplicates(spark):
    e = g.distinct_edges(edges_df(spark, [(1, 1), (1, 2), (1, 2), (3, 3)]))
    assert e.count() == 3
    assert nodes(g.sinks(e)) == [2]
    assert nodes(g.self_loops(e)) == [1, 3]
    assert nodes(g.unfollowed_nodes(e)) == []
    assert pairs(g.backlinks(e)) == [(2, 1)]


def test_degree_distribution_sums_to_node_count(spark):
    e = edges_df(spark, F1 + [(6, 7)])
    rows = g.degree_distribution(e).collect()
    for direction in ("out", "in"):
        assert sum(r.n_nodes for r in rows if r.direction == direction) == 7
    assert {(r.direction, r.degree): r.n_nodes for r in rows}[("out", 0)] == 2


def test_mutual_and_reciprocity(spark):
    e = edges_df(spark, [(1, 2), (2, 1), (1, 3), (3, 3), (2, 3), (3, 2)])
    assert pairs(g.mutual_follows(e), "a", "b") == [(1, 2), (2, 3)]
    rec = {r.node: (r.out_degree, r.mutual, r.reciprocity) for r in g.reciprocity_by_node(e).collect()}
    assert rec[1] == (2, 1, 0.5)
    assert rec[3] == (2, 1, 0.5)


def test_keyed_graphs_match_separate_graphs(spark):
    from pyspark.sql import functions as F

    a = edges_df(spark, F1).withColumn("k", F.lit(1))
    b = edges_df(spark, [(1, 2), (2, 3)]).withColumn("k", F.lit(2))
    bl = g.backlinks(a.unionByName(b), keys=("k",), policy=ALL_HOT).collect()
    assert sorted((r.k, r.src, r.dst) for r in bl) == [(1, 4, 2), (1, 4, 3), (1, 4, 5), (2, 3, 2)]
