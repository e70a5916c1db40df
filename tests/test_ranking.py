import pytest
from conftest import edges_df
from pyspark.sql import functions as F

from followrank.operators.ranking import StopRule, run_ranking
from followrank.plans.pipeline import rank, rank_both_modes, ranked_edges
from followrank.settings import RankSettings, SkewPolicy

F1 = [(1, 2), (1, 3), (2, 4), (3, 1), (3, 4), (3, 5), (5, 1), (5, 4)]
ALL_HOT = SkewPolicy(max_keys=1_000_000, min_rows=1)


def ranks_of(df):
    return {r.node: r.rank for r in df.collect()}


def close(a, b, tol=1e-6):
    assert set(a) == set(b), (a, b)
    for k in a:
        assert abs(a[k] - b[k]) < tol, (k, a[k], b[k])


@pytest.mark.parametrize("policy", [SkewPolicy(), ALL_HOT])
def test_sample_graph_rounds(spark, policy):
    e = edges_df(spark, F1)
    run = rank(e, RankSettings(tol=0.0, max_iter=25), policy=policy, need_stats=True)
    close(ranks_of(run.round_ranks(1)), {1: 0.858333, 2: 0.858333, 3: 0.858333, 4: 1.708333, 5: 0.716667})
    close(ranks_of(run.round_ranks(3)), {1: 0.805818, 2: 0.850975, 3: 0.850975, 4: 1.654815, 5: 0.837418})
    close(ranks_of(run.ranks()), {1: 0.770215, 2: 0.916146, 3: 0.916146, 4: 1.549047, 5: 0.848445})
    deltas = dict(run.log())
    assert abs(deltas[0] - 0.708333) < 1e-6 and abs(deltas[1] - 0.280972) < 1e-6
    for s in run.summary():
        assert abs(s.rank_sum - 5.0) < 1e-9


def test_sample_graph_without_backlinks(spark):
    run = rank(edges_df(spark, F1), RankSettings(tol=0.0, max_iter=3, backlinks=False))
    close(ranks_of(run.ranks()), {1: 0.428847, 2: 0.361260, 3: 0.361260, 4: 0.866420, 5: 0.295858})


@pytest.mark.parametrize("tol,with_bl,without", [(30, 1, 1), (0.1, 6, 5), (0.01, 14, 8), (0.001, 21, 11)])
def test_stop_rounds(spark, tol, with_bl, without):
    e = edges_df(spark, F1)
    assert rank(e, RankSettings(tol=tol)).stop_round() == with_bl
    assert rank(e, RankSettings(tol=tol, backlinks=False)).stop_round() == without


def test_cycle_stays_at_one_and_runs_to_cap(spark):
    run = rank(edges_df(spark, [(1, 2), (2, 3), (3, 1)]), RankSettings(tol=0.0, max_iter=4), need_stats=True)
    assert run.stop_round() == 4
    close(ranks_of(run.ranks()), {1: 1.0, 2: 1.0, 3: 1.0})
    assert [d for _, d in run.log()] == [0.0, 0.0, 0.0, 0.0]


def test_unfollowed_node_drops_out(spark):
    e = edges_df(spark, [(1, 2), (2, 3), (3, 2)])
    run = rank(e, RankSettings(tol=0.0, max_iter=2))
    close(ranks_of(run.round_ranks(1)), {2: 1.85, 3: 1.0})
    close(ranks_of(run.round_ranks(2)), {2: 1.0, 3: 1.7225})


def test_self_loops_duplicates_and_repair(spark):
    e = edges_df(spark, [(1, 1), (1, 2), (3, 3)])
    run = rank(e, RankSettings(tol=0.0, max_iter=1))
    close(ranks_of(run.ranks()), {1: 1.425, 2: 0.575, 3: 1.0})


def test_draining_graph_ends_empty(spark):
    e = edges_df(spark, [(1, 2), (2, 3)])
    run = rank(e, RankSettings(tol=0.0, max_iter=10, backlinks=False), need_stats=True)
    close(ranks_of(run.round_ranks(1)), {2: 1.0, 3: 1.0})
    close(ranks_of(run.round_ranks(2)), {3: 1.0})
    assert run.round_ranks(3).count() == 0
    assert run.stop_round() == 4
    assert run.ranks().count() == 0
    assert [d for _, d in run.log()] == [1.0, 1.0, 1.0, None]


def test_empty_graph(spark):
    e = spark.createDataFrame([], "src long, dst long")
    run = rank(e, RankSettings())
    assert run.ranks().count() == 0


def test_star_into_sink(spark):
    e = edges_df(spark, [(i, 0) for i in range(1, 101)])
    run = rank(e, RankSettings(tol=0.0, max_iter=25), policy=ALL_HOT)
    assert abs(ranks_of(run.round_ranks(1))[0] - 85.15) < 1e-9
    assert abs(ranks_of(run.round_ranks(2))[0] - 13.6225) < 1e-9
    assert abs(ranks_of(run.round_ranks(3))[0] - 74.420875) < 1e-9
    assert abs(ranks_of(run.ranks())[0] - 47.268754) < 1e-6
    assert rank(e, RankSettings()).stop_round() > 1


def test_max_iter_zero_returns_seed(spark):
    run = rank(edges_df(spark, F1), RankSettings(tol=5.0, max_iter=0))
    assert ranks_of(run.ranks()) == {1: 1.0, 2: 1.0, 3: 1.0, 4: 1.0, 5: 1.0}


def test_invalid_settings_rejected():
    for bad in (dict(tol=-1.0), dict(tol=float("nan")), dict(tol=float("inf")), dict(max_iter=-1)):
        with pytest.raises(ValueError):
            RankSettings(**bad)


def test_both_modes_in_one_loop_match_separate_runs(spark):
    e = edges_df(spark, F1 + [(6, 1), (7, 6)])
    both = rank_both_modes(e, StopRule(0.01, 25))
    for flag in (True, False):
        alone = rank(e, RankSettings(tol=0.01, backlinks=flag))
        assert both.stop_round((flag,)) == alone.stop_round()
        close(ranks_of(both.ranks((flag,))), ranks_of(alone.ranks()), 1e-12)


def test_several_rules_share_rounds(spark):
    e = edges_df(spark, F1)
    g = ranked_edges(e, True)
    rules = [StopRule(0.1, 25), StopRule(0.001, 25), StopRule(0.0, 3)]
    run = run_ranking(g, rules)
    assert [run.stop_round((), r) for r in rules] == [6, 21, 3]


def test_rank_plan_has_no_python_and_does_not_grow(spark):
    e = edges_df(spark, F1)
    run = rank(e, RankSettings(tol=0.0, max_iter=6))
    plans = [run.round_ranks(i)._jdf.queryExecution().optimizedPlan().toString() for i in (1, 6)]
    assert len(plans[0]) == len(plans[1])
    assert "Python" not in plans[1] and "ArrowEval" not in plans[1]


def test_order_and_partitioning_do_not_change_ranks(spark):
    e = edges_df(spark, F1 + [(2, 5), (4, 4)])
    base = ranks_of(rank(e, RankSettings(tol=0.0, max_iter=5)).ranks())
    shuffled = e.unionByName(e).repartition(7).orderBy(F.rand(3))
    again = ranks_of(rank(shuffled.distinct(), RankSettings(tol=0.0, max_iter=5)).ranks())
    close(base, again, 1e-12)
