"""The iterative, unnormalised ranking of a follower graph.

With ``G`` the ranked edge set and ``out(u)`` the out-degree of ``u`` in ``G``::

    r[0](u) = 1.0                                  for each u with out(u) > 0
    r[i](v) = reset + (1 - reset) * sum(r[i-1](u) / out(u))
              over edges u -> v of G with u ranked in round i-1
    delta[i] = max |r[i](v) - r[i-1](v)| over v ranked in either round
               (a missing rank counts as 0; null when both rounds are empty)

A node nobody (ranked) follows gets no rank in the next round; it is not kept at
``reset``.  The result is the first round ``i >= 1`` with ``delta[i] < tol`` or
null, else round ``max_iter``.

Several graphs can be ranked in one loop, each with its own stop rules.  They are
held as one edge list whose column ``graphs`` tells by its bits which of them an edge
belongs to, so edges that graphs have in common are stored and visited once.

Execution plan per round, for a graph of any size:

* The out-edges of a node lie in lists, hash-partitioned by node and persisted.  Those
  of a node with very many edges are dealt into several lists, which tasks share.
* The previous ranks, one row per node, are the only rows that move to the lists.
  Contributions are summed per target with map-side partial aggregation, so a
  heavily followed node costs one partial row per task.
* A round is written as a table with a column per graph, under the session's shared
  checkpoint folder.  That cuts the lineage (the plan does not grow with rounds) and
  survives executor loss.  The statistics for the stop rules are observed while the
  round is written.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from followrank.session import shuffle_partitions, work_dir
from followrank.settings import DEFAULT_RESET, RankSettings, SkewPolicy

# Edges that one task joins with ranks in a round; more edges make more tasks.
EDGES_PER_PART = 4_000_000

# Graphs that one loop can rank: the bits of a long, without its sign.
MAX_GRAPHS = 63

GraphId = tuple


@dataclass(frozen=True)
class StopRule:
    tol: float
    max_iter: int


@dataclass
class RoundStats:
    iteration: int
    graph: GraphId
    max_delta: float | None
    n_ranked: int
    rank_sum: float | None


@dataclass
class RankRun:
    """Every round of a ranking loop, with per-graph statistics and stop rounds.

    A round holds ``node`` and a column ``rank_<k>`` for the k-th of ``graphs``, null where
    the node is unranked; a graph has no column after its last stop round.  ``ranked`` names
    the graphs of each round by their places.
    """

    spark: SparkSession
    folder: str
    ranked: list[list[int]]
    stats: list[RoundStats]
    stop_rounds: dict[tuple[GraphId, StopRule], int]
    graphs: list[GraphId]
    _persisted: list[DataFrame] = field(default_factory=list)

    def round(self, i: int) -> DataFrame:
        """Round ``i`` of all graphs, as stored."""
        return _read_round(self.spark, self.folder, i, self.ranked[i])

    def stop_round(self, graph: GraphId = (), rule: StopRule | None = None) -> int:
        if rule is None:
            (rule,) = {r for g, r in self.stop_rounds if g == graph}
        return self.stop_rounds[(graph, rule)]

    def ranks(self, graph: GraphId = (), rule: StopRule | None = None) -> DataFrame:
        """``node, rank`` of the result round of one graph and stop rule."""
        return self.round_ranks(self.stop_round(graph, rule), graph)

    def round_ranks(self, i: int, graph: GraphId = ()) -> DataFrame:
        rank = _rank(self.graphs.index(graph))
        return self.round(i).where(F.col(rank).isNotNull()).select("node", F.col(rank).alias("rank"))

    def all_ranks(self, *keys: str) -> DataFrame:
        """``keys..., node, rank`` of every graph's result round (one rule per graph); ``keys`` name the parts of its id."""
        by_round: dict[int, list[Column]] = {}
        for k, graph in enumerate(self.graphs):
            named = [F.lit(value).alias(key) for key, value in zip(keys, graph)]
            by_round.setdefault(self.stop_round(graph), []).append(F.struct(*named, "node", F.col(_rank(k)).alias("rank")))
        parts = [self.round(i).select(F.inline(F.array(*ranks))).where("rank is not null") for i, ranks in by_round.items()]
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out

    def trace(self, graph: GraphId = (), rule: StopRule | None = None) -> DataFrame:
        """``iteration, node, rank`` going into each executed round (0 .. stop - 1)."""
        n = self.stop_round(graph, rule)
        out = self.spark.createDataFrame([], "iteration int, node bigint, rank double")
        for i in range(n):
            out = out.unionByName(
                self.round_ranks(i, graph).select(F.lit(i).cast("int").alias("iteration"), "node", "rank")
            )
        return out

    def log(self, graph: GraphId = (), rule: StopRule | None = None) -> list[tuple[int, float | None]]:
        """``(iteration, max_delta)`` for executed rounds 1 .. stop, numbered from 0."""
        n = self.stop_round(graph, rule)
        by_round = {s.iteration: s.max_delta for s in self.stats if s.graph == graph and s.iteration > 0}
        return [(i - 1, by_round.get(i)) for i in range(1, n + 1)]

    def summary(self, graph: GraphId = ()) -> list[RoundStats]:
        return sorted((s for s in self.stats if s.graph == graph), key=lambda s: s.iteration)

    def release(self) -> None:
        """Frees the persisted edge lists; the rounds stay readable."""
        for df in self._persisted:
            df.unpersist()
        self._persisted.clear()


def _rank(k: int) -> str:
    return f"rank_{k}"


def _in_graph(k: int) -> Column:
    return F.col("graphs").bitwiseAND(F.lit(1 << k)) != 0


def _normalise_rules(rules, graphs: list[GraphId]) -> dict[GraphId, list[StopRule]]:
    if isinstance(rules, (StopRule, RankSettings)):
        rules = [rules]
    if isinstance(rules, Mapping):
        out = {g: [_as_rule(r) for r in (rs if isinstance(rs, (list, tuple)) else [rs])] for g, rs in rules.items()}
        missing = [g for g in graphs if g not in out]
        if missing:
            raise ValueError(f"no stop rule for graphs {missing[:5]}")
        return out
    return {g: [_as_rule(r) for r in rules] for g in graphs}


def _as_rule(r) -> StopRule:
    if isinstance(r, StopRule):
        return r
    if isinstance(r, RankSettings):
        return StopRule(float(r.tol), int(r.max_iter))
    raise TypeError(f"not a stop rule: {r!r}")


def run_ranking(
    repaired: DataFrame,
    rules=RankSettings(),
    *,
    graphs: Sequence[GraphId] = ((),),
    reset: float = DEFAULT_RESET,
    policy: SkewPolicy = SkewPolicy(),
    need_stats: bool = False,
    partitions: int | None = None,
    out_degrees: DataFrame | None = None,
) -> RankRun:
    """Runs the ranking loop on the distinct edges ``repaired`` (``src, dst``).

    With several ``graphs`` (ids of your choice) the column ``graphs`` of ``repaired`` has bit k
    set where an edge belongs to the k-th; an edge may have several rows with different bits.
    ``rules`` is one rule (or ``RankSettings``), a list of rules applied to every
    graph, or a mapping from graph id to rules.  The loop
    runs until every rule of every graph has found its result round.  Round
    statistics are computed when some rule has ``tol > 0`` or ``need_stats``.
    ``out_degrees`` (``node, out_degree``, the rows of ``repaired`` with that source) saves
    an aggregation when the caller already has it.
    """
    spark: SparkSession = repaired.sparkSession
    graphs = [tuple(gid) for gid in graphs]
    if len(graphs) > MAX_GRAPHS:
        raise ValueError(f"one loop ranks at most {MAX_GRAPHS} graphs, got {len(graphs)}")
    rule_map = _normalise_rules(rules, graphs)
    wants_stats = need_stats or any(r.tol > 0 for rs in rule_map.values() for r in rs)
    if out_degrees is None:
        out_degrees = repaired.groupBy(F.col("src").alias("node")).agg(F.count(F.lit(1)).alias("out_degree"))
    lists, split = edge_lists(repaired, out_degrees, len(graphs), policy, partitions)

    folder = work_dir(spark, "ranking")
    first = lists if split is None else lists.drop("followed").dropDuplicates(["node"])
    seeds = first.select("node", *(F.when(F.col(f"inv_out_{k}").isNotNull(), 1.0).alias(_rank(k)) for k in range(len(graphs))))
    ranked = [list(range(len(graphs)))]
    found = _store_round(seeds, ranked[0], _round_path(folder, 0), True)
    stats = [RoundStats(0, gid, None, found[k].n_ranked, found[k].rank_sum) for k, gid in enumerate(graphs)]

    stop: dict[tuple[GraphId, StopRule], int] = {(g, r): 0 for g in graphs for r in rule_map[g] if r.max_iter == 0}
    waiting = lambda gid: any((gid, r) not in stop for r in rule_map[gid])
    active = [k for k, gid in enumerate(graphs) if waiting(gid)]
    i = 0
    while active:
        i += 1
        prev = _read_round(spark, folder, i - 1, ranked[-1]).select("node", *map(_rank, active))
        new = rank_step(prev, lists, split, active, len(graphs), reset)
        if wants_stats:
            old = prev.select("node", *(F.col(_rank(k)).alias(f"old_{k}") for k in active))
            new = new.join(old, "node", "full")
        found = _store_round(new, active, _round_path(folder, i), wants_stats)
        ranked.append(active)
        for k in active:
            gid, s = graphs[k], found.get(k)
            if s is not None:
                stats.append(RoundStats(i, gid, s.max_delta, s.n_ranked, s.rank_sum))
            for rule in rule_map[gid]:
                settled = s is not None and (s.max_delta is None or s.max_delta < rule.tol)
                if (gid, rule) not in stop and (settled or i >= rule.max_iter):
                    stop[(gid, rule)] = i
        active = [k for k in active if waiting(graphs[k])]
    return RankRun(spark, folder, ranked, stats, stop, graphs, [lists])


def edge_lists(
    repaired: DataFrame, out_degrees: DataFrame, n_graphs: int, policy: SkewPolicy, partitions: int | None = None
) -> tuple[DataFrame, DataFrame | None]:
    """The persisted out-edges of each node in lists, and the nodes whose edges lie in several.

    Lists have ``node, part, followed`` and per graph ``inv_out_<k>``, one by the node's out-degree there
    (null for none).  The other table has ``node, parts``; it is None if no node has that many edges.
    """
    sizes = out_degrees.agg(F.sum("out_degree").alias("n"), F.max("out_degree").alias("most")).first()
    threshold = policy.threshold(sizes.n or 0)
    n_parts = partitions or max(shuffle_partitions(repaired.sparkSession), -(-(sizes.n or 0) // EDGES_PER_PART))
    several = n_graphs > 1
    edge = F.struct("dst", "graphs") if several else F.col("dst")
    members = [F.count_if(_in_graph(k)) if several else F.count(F.lit(1)) for k in range(n_graphs)]
    out = [f"out_{k}" for k in range(n_graphs)]
    edges, split, key = repaired.withColumnRenamed("src", "node"), None, ["node"]
    if (sizes.most or 0) >= threshold:
        # At most as many nodes as the policy allows, so they can be broadcast.
        split = out_degrees.where(F.col("out_degree") >= threshold).select("node", F.ceil(F.col("out_degree") / threshold).cast("int").alias("parts"))
        split, key = split.persist(StorageLevel.MEMORY_AND_DISK), ["node", "part"]
        part = F.pmod(F.xxhash64("dst"), F.coalesce("parts", F.lit(1))).cast("int")
        edges = edges.join(F.broadcast(split), "node", "left").withColumn("part", part)
    lists = edges.repartition(n_parts, *key).groupBy(*key).agg(F.collect_list(edge).alias("followed"), *(m.alias(o) for m, o in zip(members, out)))
    if split is not None:
        totals = edges.where("parts is not null").groupBy("node").agg(*(m.alias(f"all_{o}") for m, o in zip(members, out)))
        lists = lists.join(F.broadcast(totals), "node", "left").select(*key, "followed", *(F.coalesce(f"all_{o}", o).alias(o) for o in out))
    inverse = [F.when(F.col(o) > 0, F.lit(1.0) / F.col(o)).alias(f"inv_{o}") for o in out]
    return lists.select(*key, "followed", *inverse).persist(StorageLevel.MEMORY_AND_DISK), split


def rank_step(ranks: DataFrame, lists: DataFrame, split: DataFrame | None, active: Sequence[int], n_graphs: int, reset: float) -> DataFrame:
    """One round: ``node`` and the ranks in the ``active`` graphs of every node that receives a contribution."""
    key = ["node"]
    if split is not None:
        parts = F.explode(F.sequence(F.lit(0), F.coalesce("parts", F.lit(1)) - 1))
        ranks, key = ranks.join(F.broadcast(split), "node", "left").withColumn("part", parts).drop("parts"), ["node", "part"]
    shares = [(F.col(_rank(k)) * F.col(f"inv_out_{k}")).alias(f"share_{k}") for k in active]
    to = F.inline("followed") if n_graphs > 1 else F.explode("followed").alias("dst")
    sent = lists.join(ranks.hint("shuffle_hash"), key).select(to, *shares)
    carried = lambda k: F.when(_in_graph(k), F.col(f"share_{k}")) if n_graphs > 1 else F.col(f"share_{k}")
    summed = sent.groupBy(F.col("dst").alias("node")).agg(*(F.sum(carried(k)).alias(f"sum_{k}") for k in active))
    return summed.select("node", *((F.lit(float(reset)) + F.lit(1.0 - float(reset)) * F.col(f"sum_{k}")).alias(_rank(k)) for k in active))


def _round_path(folder: str, i: int) -> str:
    return f"{folder}/round={i}"


def _read_round(spark: SparkSession, folder: str, i: int, ranked: Sequence[int]) -> DataFrame:
    columns = ["node long", *(f"{_rank(k)} double" for k in ranked)]
    return spark.read.schema(", ".join(columns)).parquet(_round_path(folder, i))


def _store_round(new: DataFrame, active: Sequence[int], path: str, wants_stats: bool) -> dict[int, RoundStats]:
    """Writes a round and returns the statistics of each graph, if wanted.

    Changes are known where ``new`` has the ranks of the round before, as ``old_<k>``.
    """
    ranks, observed = [_rank(k) for k in active], Observation()
    if wants_stats:
        measures = []
        for k in active:
            rank, old = F.col(_rank(k)), F.col(f"old_{k}") if f"old_{k}" in new.columns else F.lit(None).cast("double")
            change = F.when(rank.isNotNull() | old.isNotNull(), F.abs(F.coalesce(rank, F.lit(0.0)) - F.coalesce(old, F.lit(0.0))))
            measures += [F.max(change).alias(f"delta_{k}"), F.count(rank).alias(f"n_{k}"), F.sum(rank).alias(f"sum_{k}")]
        new = new.observe(observed, *measures)
    new.select("node", *ranks).where(F.coalesce(*ranks).isNotNull()).write.parquet(path)
    if not wants_stats:
        return {}
    got = observed.get
    return {k: RoundStats(0, (), got[f"delta_{k}"], int(got[f"n_{k}"] or 0), got[f"sum_{k}"]) for k in active}


def scaled_ranks(ranks: DataFrame, info: DataFrame) -> DataFrame:
    """``src, share``: each ranked node's rank divided by its out-degree."""
    return ranks.join(info, "node").select(F.col("node").alias("src"), (F.col("rank") * F.col("inv_out")).alias("share"))


def rank_deltas(new: DataFrame, old: DataFrame) -> DataFrame:
    """``node, delta``: absolute change per node; a missing rank counts as 0."""
    n = new.select("node", F.col("rank").alias("_new"))
    o = old.select("node", F.col("rank").alias("_old"))
    change = F.abs(F.coalesce(F.col("_new"), F.lit(0.0)) - F.coalesce(F.col("_old"), F.lit(0.0)))
    return n.join(o, "node", "full").select("node", change.alias("delta"))


def max_delta(new: DataFrame, old: DataFrame) -> DataFrame:
    """One row: the largest change between two rounds, null when both are empty."""
    return rank_deltas(new, old).agg(F.max("delta").alias("max_delta"))
