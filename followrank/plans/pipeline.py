"""Building blocks shared by the named queries: the graph and its ranking."""

from __future__ import annotations

from collections.abc import Sequence

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from followrank.operators.graph import add_backlinks, graph_backlinks, graph_nodes, node_degrees, repaired_out_degrees
from followrank.operators.ranking import RankRun, StopRule, run_ranking
from followrank.session import read_table
from followrank.settings import DEFAULT_MAX_ITER, DEFAULT_RESET, DEFAULT_TOL, RankSettings, SkewPolicy
from followrank.sources.edge_text import distinct_valid_edges

DEFAULT_RULE = StopRule(DEFAULT_TOL, DEFAULT_MAX_ITER)


def edge_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "edge_lines")


def follow_graph(spark: SparkSession, tables_dir: str) -> DataFrame:
    """E: the distinct edges of the valid lines of the ``edge_lines`` table."""
    return distinct_valid_edges(edge_lines(spark, tables_dir))


def ranked_edges(edges: DataFrame, backlinks: bool = True, keys: Sequence[str] = (), policy: SkewPolicy = SkewPolicy()) -> DataFrame:
    """The graph the ranking runs on: E, plus backlinks when the repair is on."""
    return add_backlinks(edges, keys, policy) if backlinks else edges.select(*keys, "src", "dst")


@dataclass
class PreparedGraph:
    """E persisted once with its per-node degrees, and the hot-key threshold."""

    edges: DataFrame
    degrees: DataFrame
    n_edges: int
    threshold: int

    def repaired(self, backlinks: bool, policy: SkewPolicy) -> DataFrame:
        if not backlinks:
            return self.edges
        return add_backlinks(self.edges, (), policy, self.degrees, self.threshold)

    def out_degrees(self, backlinks: bool) -> DataFrame:
        return repaired_out_degrees(degrees=self.degrees, backlinks_on=backlinks)

    def release(self) -> None:
        self.degrees.unpersist()
        self.edges.unpersist()


def prepare(edges: DataFrame, policy: SkewPolicy = SkewPolicy()) -> PreparedGraph:
    """Persists E and its node degrees (one aggregation) for the ranking set-up."""
    e = edges.select("src", "dst").persist(StorageLevel.MEMORY_AND_DISK)
    deg = node_degrees(e).persist(StorageLevel.MEMORY_AND_DISK)
    n_edges = int(deg.agg(F.sum("out_degree")).first()[0] or 0)
    return PreparedGraph(e, deg, n_edges, policy.threshold(n_edges))


def rank_graphs(
    edges: DataFrame,
    rules,
    graphs: Sequence[tuple] = ((),),
    *,
    repair: int = -1,
    reset: float = DEFAULT_RESET,
    policy: SkewPolicy = SkewPolicy(),
    need_stats: bool = False,
) -> RankRun:
    """Ranks several graphs in one loop, as ``run_ranking`` does, after repairing their sinks.

    ``edges`` are ``src, dst`` and, with several graphs, ``graphs``: the bits of those that have the edge.
    Graphs whose bit is set in ``repair`` get backlinks, all by default.
    """
    if "graphs" not in edges.columns:
        edges = edges.withColumn("graphs", F.lit((1 << len(graphs)) - 1).cast("long"))
    e = edges.select("src", "dst", "graphs").persist(StorageLevel.MEMORY_AND_DISK)
    nodes = graph_nodes(e, repair).persist(StorageLevel.MEMORY_AND_DISK)
    run = run_ranking(
        e.unionByName(graph_backlinks(e, nodes, policy)),
        rules,
        graphs=graphs,
        reset=reset,
        policy=policy,
        need_stats=need_stats,
        out_degrees=nodes.select("node", (F.col("n_out") + F.when(F.col("sink_in") != 0, F.col("n_in")).otherwise(0)).alias("out_degree")),
    )
    run.release()
    nodes.unpersist()
    e.unpersist()
    return run


def rank(
    edges: DataFrame,
    settings: RankSettings = RankSettings(),
    *,
    policy: SkewPolicy = SkewPolicy(),
    need_stats: bool = False,
) -> RankRun:
    """Ranks one graph of distinct edges with ``settings``; returns every round."""
    rule = StopRule(float(settings.tol), int(settings.max_iter))
    repair = -1 if settings.backlinks else 0
    return rank_graphs(edges.select("src", "dst"), rule, repair=repair, reset=settings.reset, policy=policy, need_stats=need_stats)


def pagerank(
    edges: DataFrame,
    *,
    backlinks: bool = True,
    reset: float = DEFAULT_RESET,
    tol: float = DEFAULT_TOL,
    max_iter: int = DEFAULT_MAX_ITER,
    policy: SkewPolicy = SkewPolicy(),
) -> DataFrame:
    """``node, rank`` of the result round of the ranking of distinct ``edges``."""
    return rank(edges, RankSettings(tol=tol, max_iter=max_iter, reset=reset, backlinks=backlinks), policy=policy).ranks()


def rank_modes(
    edges: DataFrame,
    rules: dict[bool, list[StopRule]],
    *,
    policy: SkewPolicy = SkewPolicy(),
    need_stats: bool = False,
) -> RankRun:
    """Ranks E with and/or without backlinks in one loop, as graphs ``(True,)`` and ``(False,)``.

    The modes share every round's jobs; each rule finds its own stop round.
    """
    modes = sorted(rules, reverse=True)
    repair = sum(1 << k for k, flag in enumerate(modes) if flag)
    by_mode = {(flag,): list(rules[flag]) for flag in modes}
    return rank_graphs(edges.select("src", "dst"), by_mode, list(by_mode), repair=repair, policy=policy, need_stats=need_stats)


def rank_both_modes(
    edges: DataFrame, rule: StopRule = DEFAULT_RULE, *, policy: SkewPolicy = SkewPolicy(), need_stats: bool = False
) -> RankRun:
    """Ranks E with and without backlinks in one loop, as graphs ``(True,)`` and ``(False,)``."""
    return rank_modes(edges, {True: [rule], False: [rule]}, policy=policy, need_stats=need_stats)
