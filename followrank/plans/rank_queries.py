"""Named ranking queries over a folder of tables.

All rank over E, the distinct edges of the valid lines of ``edge_lines``.  The
default run repairs sinks with backlinks and stops below a change of 30.0 or
after 25 rounds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from followrank.operators import ranking
from followrank.operators.graph import add_backlinks, in_degrees, join_on_source, repaired_out_degrees
from followrank.operators.accounts import rank_by_language as _rank_by_language
from followrank.operators.accounts import spam_rank_share as _spam_rank_share
from followrank.operators.accounts import with_accounts
from followrank.operators.reports import comparison_report as _comparison_report
from followrank.operators.reports import rank_listing as _rank_listing
from followrank.operators.seeded import rank_from_seeds
from followrank.operators.stats import exact_quantiles
from followrank.operators.tables import merge_run_ranks
from followrank.operators.topk import compare_top_lists, common_nodes as _common, exclusive_both_ways, overlap_sweep, top_k, top_ranks as _top
from followrank.plans.pipeline import follow_graph, rank, rank_both_modes
from followrank.session import checkpointed, read_table, stored, work_dir
from followrank.settings import RankSettings

MODES = ((True, "with_backlinks"), (False, "without_backlinks"))


def pagerank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ranks of the repaired graph with the default stop rule."""
    return rank(follow_graph(spark, tables_dir)).ranks()


def pagerank_converged(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ranks with threshold 0.5 and cap 25, with the index of the result round."""
    run = rank(follow_graph(spark, tables_dir), RankSettings(tol=0.5, max_iter=25))
    return run.ranks().withColumn("rounds", F.lit(run.stop_round()).cast("int"))


def pagerank_no_backlinks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ranks of the unrepaired graph: rank reaching a sink is lost."""
    return rank(follow_graph(spark, tables_dir), RankSettings(backlinks=False)).ranks()


def pagerank_fixed_rounds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exactly five rounds with backlinks, whatever the changes."""
    return rank(follow_graph(spark, tables_dir), RankSettings(tol=0.0, max_iter=5)).ranks()


def initial_ranks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Round 0: 1.0 for every source of the repaired graph."""
    return rank(follow_graph(spark, tables_dir), RankSettings(tol=0.0, max_iter=0)).ranks()


def contributions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``src, dst, contribution``: what each repaired edge carries from round 1 to round 2."""
    edges = follow_graph(spark, tables_dir)
    run = rank(edges, RankSettings(tol=0.0, max_iter=1))
    out = repaired_out_degrees(edges)
    info = out.select("node", (F.lit(1.0) / F.col("out_degree")).alias("inv_out"))
    share = ranking.scaled_ranks(run.round_ranks(1), info)
    return join_on_source(add_backlinks(edges), share, out).select(
        "src", "dst", F.col("share").alias("contribution")
    )


def rank_step(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Round 2 computed from round 1."""
    return rank(follow_graph(spark, tables_dir), RankSettings(tol=0.0, max_iter=2)).round_ranks(2)


def rank_deltas(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``node, delta`` between round 0 and round 1."""
    run = rank(follow_graph(spark, tables_dir), RankSettings(tol=0.0, max_iter=1))
    return ranking.rank_deltas(run.round_ranks(1), run.round_ranks(0)).select("node", "delta")


def max_delta(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The largest change of round 1."""
    run = rank(follow_graph(spark, tables_dir), RankSettings(tol=0.0, max_iter=1))
    return ranking.max_delta(run.round_ranks(1), run.round_ranks(0))


def top_ranks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``position, node, rank`` of the ten highest ranks of the default run."""
    return _top(rank(follow_graph(spark, tables_dir)).ranks(), 10)


def rank_trace(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every node's rank going into each executed round (threshold 0.5)."""
    return rank(follow_graph(spark, tables_dir), RankSettings(tol=0.5, max_iter=25)).trace()


def convergence_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``iteration, max_delta`` of every executed round (threshold 0.5)."""
    run = rank(follow_graph(spark, tables_dir), RankSettings(tol=0.5, max_iter=25))
    return spark.createDataFrame(run.log(), "iteration int, max_delta double")


def _both_tops(spark: SparkSession, tables_dir: str, k: int = 10):
    run = rank_both_modes(follow_graph(spark, tables_dir))
    return _top(run.ranks((True,)), k), _top(run.ranks((False,)), k), run


def compare_backlink_modes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top-ten nodes labelled common or exclusive to one mode."""
    top_with, top_without, _ = _both_tops(spark, tables_dir)
    return compare_top_lists(top_with, top_without)


def common_nodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    top_with, top_without, _ = _both_tops(spark, tables_dir)
    return _common(top_with, top_without)


def exclusive_nodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    top_with, top_without, _ = _both_tops(spark, tables_dir)
    return exclusive_both_ways(top_with, top_without)


def comparison_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three-line comparison report (also written as one text file)."""
    from followrank.operators.reports import write_lines

    lines = checkpointed(_comparison_report(compare_backlink_modes(spark, tables_dir)))
    write_lines(lines, work_dir(spark, "comparison-report"))
    return lines


def rank_listing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(node, rank)`` lines of the default top ten (also written as one text file)."""
    from followrank.operators.reports import write_lines

    lines = checkpointed(_rank_listing(top_ranks(spark, tables_dir)))
    write_lines(lines, work_dir(spark, "rank-listing"))
    return lines


def round_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per mode and non-empty round up to 25: nodes ranked and their rank sum."""
    run = rank_both_modes(follow_graph(spark, tables_dir), ranking.StopRule(0.0, 25), need_stats=True)
    rows = []
    for flag, mode in MODES:
        for s in run.summary((flag,)):
            if s.n_ranked == 0:
                break
            rows.append((mode, s.iteration, s.n_ranked, float(s.rank_sum)))
    return spark.createDataFrame(rows, "mode string, iteration int, n_ranked bigint, rank_sum double")


def rank_convergence_by_mode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The largest change of each of 25 rounds with and without backlinks, side by side."""
    run = rank_both_modes(follow_graph(spark, tables_dir), ranking.StopRule(0.0, 25), need_stats=True)
    with_backlinks, without = (dict(run.log((flag,))) for flag, _ in MODES)
    rows = [(i, with_backlinks.get(i), without.get(i)) for i in range(25)]
    rows = [r for r in rows if r[1:] != (None, None)]
    return spark.createDataFrame(rows, "iteration int, max_delta_with double, max_delta_without double")


def rank_shift_between_modes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each node's rank with and without the repair, and the difference."""
    run = rank_both_modes(follow_graph(spark, tables_dir))
    w = run.ranks((True,)).withColumnRenamed("rank", "rank_with")
    wo = run.ranks((False,)).withColumnRenamed("rank", "rank_without")
    return w.join(wo, "node", "full").withColumn("change", F.col("rank_with") - F.col("rank_without"))


def top_k_overlap_sweep(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nodes shared by the two modes' top 10, 100 and 1000."""
    run = rank_both_modes(follow_graph(spark, tables_dir))
    return overlap_sweep(run.ranks((True,)), run.ranks((False,)), (10, 100, 1000))


def rank_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nearest-rank percentiles 50, 90, 99 and 99.9 of the default ranks."""
    ranks = rank(follow_graph(spark, tables_dir)).ranks()
    return exact_quantiles(ranks, "rank", (0.5, 0.9, 0.99, 0.999)).select(
        "p", F.col("value").alias("rank"), "n_ranked"
    )


def top_ranks_with_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The default top ten with handle, display name and language."""
    return with_accounts(top_ranks(spark, tables_dir), read_table(spark, tables_dir, "accounts"))


def rank_by_language(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of the total rank held per interface language."""
    ranks = rank(follow_graph(spark, tables_dir)).ranks()
    return _rank_by_language(ranks, read_table(spark, tables_dir, "accounts"))


def spam_rank_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rank held by spam, clean and unreviewed accounts."""
    ranks = rank(follow_graph(spark, tables_dir)).ranks()
    return _spam_rank_share(ranks, read_table(spark, tables_dir, "accounts"))


def rank_history_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A rank table keyed by run and node after merging both runs, twice."""
    table = work_dir(spark, "rank-history")
    run = rank_both_modes(follow_graph(spark, tables_dir))
    for _ in range(2):
        for flag, name in MODES:
            merge_run_ranks(spark, table, name, run.ranks((flag,)))
    return spark.read.parquet(table).select("run", "node", "rank")


def monte_carlo_ranks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Walk-based estimates of the ranks of the repaired graph, without iterating to convergence."""
    from followrank.operators.walks import monte_carlo_ranks as walk_ranks
    from followrank.plans.pipeline import ranked_edges

    return walk_ranks(ranked_edges(stored(follow_graph(spark, tables_dir)), True))


def seeded_ranks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ranks from the viewpoint of each of the ten most followed nodes."""
    edges = follow_graph(spark, tables_dir)
    return rank_from_seeds(edges, top_k(in_degrees(edges), "in_degree", 10).select("node"))
