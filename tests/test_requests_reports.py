import datetime as dt

from conftest import edges_df, lines_df
from followrank.operators.topk import overlap_sweep, top_ranks
from followrank.plans.jobs import TRACE_SCHEMA, local_rank_job_with_args, serve_job_requests
from followrank.plans.pipeline import rank
from followrank.settings import RankSettings

F1 = [(1, 2), (1, 3), (2, 4), (3, 1), (3, 4), (3, 5), (5, 1), (5, 4)]


def requests_df(spark, rows):
    when = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
    return spark.createDataFrame(
        [(i, when, bl, args) for i, bl, args in rows],
        "request_id long, submitted_at timestamp, backlinks boolean, args array<string>",
    )


REQUESTS = [
    (1, True, []),
    (2, False, ["30", "25"]),
    (3, None, [" 0.5 ", "7"]),
    (4, True, ["1e-3", "60", "debug"]),
    (5, True, ["abc"]),
    (6, True, ["-1", "10"]),
    (7, True, ["30", "2.5"]),
    (8, True, ["NaN"]),
    (9, True, ["0.1", "0"]),
    (10, True, ["30", " 25"]),
    (11, True, ["1e999"]),
    (12, True, ["0.1", "+3"]),
]


def test_requests_share_rounds_and_match_single_runs(spark, tmp_path):
    e = edges_df(spark, F1)
    rows = [(1, True, ["0.01"]), (2, True, ["0.01"]), (3, False, ["0", "4"]), (4, True, ["x"]), (5, True, ["0", "3", "d"]),
            (6, True, ["0", "3", "debug"]), (7, True, ["0", "0", "d"])]
    result = serve_job_requests(requests_df(spark, rows), e)
    tops = {}
    for r in result.tops.collect():
        tops.setdefault(r.request_id, []).append((r.position, r.node, round(r.rank, 9)))
    assert set(tops) == {1, 2, 3, 5, 6, 7}
    assert sorted(tops[1]) == sorted(tops[2])
    single = top_ranks(rank(e, RankSettings(tol=0.0, max_iter=4, backlinks=False)).ranks(), 10).collect()
    assert sorted(tops[3]) == [(r.position, r.node, round(r.rank, 9)) for r in single]
    assert [r.request_id for r in result.rejected.collect()] == [4]
    run = rank(e, RankSettings(tol=0.0, max_iter=3), need_stats=True)
    result.write(str(tmp_path))
    result.write(str(tmp_path))  # a rerun doubles nothing
    traces = [tuple(r) for r in spark.read.schema(TRACE_SCHEMA).parquet(f"{tmp_path}/traces").select("request_id", "iteration", "node", "rank").collect()]
    trace = [tuple(r) for r in run.trace().collect()]
    assert sorted(traces) == sorted((i, *r) for i in (5, 6) for r in trace)
    ledger = {r.request_id: tuple(r)[1:] for r in result.ledger.collect()}
    assert set(ledger) == set(range(1, 8)) and ledger[1] == ledger[2]
    assert ledger[4] == ("rejected", "threshold", None, None, None)
    assert ledger[5] == ("served", None, 3, run.ranks().count(), run.trace().count())
    assert ledger[3][1:3] == (None, 4) and ledger[3][4] == 0


def test_local_job_with_args_and_trace(spark):
    lines = lines_df(spark, [f"{a} {b}" for a, b in F1] + ["1 2"])
    result = local_rank_job_with_args(lines, ["0.1", "25", "debug"])
    assert result.counts == {"n_nodes": 5, "n_edges": 8, "n_backlinks": 3}
    assert result.rounds == 6
    top = result.top.collect()
    assert [r.node for r in top] == [4, 2, 3, 5, 1]
    assert result.trace.where("iteration = 0").count() == 5


def test_overlap_sweep(spark):
    a = spark.createDataFrame([(i, float(100 - i)) for i in range(20)], "node long, rank double")
    b = spark.createDataFrame([(i, float(i)) for i in range(20)], "node long, rank double")
    got = {r.k: r.n_common for r in overlap_sweep(a, b, (10, 15, 100)).collect()}
    assert got == {10: 0, 15: 10, 100: 20}
