"""End-to-end ranking jobs: strict local and submitted jobs, the comparison run,
the at-scale ranking of an edge table, and serving submitted requests.

A strict job fails on the first malformed line it meets, naming the file and
line; the check is part of the scan that builds the graph.  Each job returns a
result object with its DataFrames and the counts it reports; the ``(spark,
tables_dir)`` functions return the main DataFrame.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from followrank.operators.graph import graph_stats
from followrank.operators.ranking import RankRun, StopRule
from followrank.operators.reports import comparison_report, rank_listing, write_lines
from followrank.operators.topk import compare_top_lists, top_ranks
from followrank.plans.pipeline import edge_lines, rank, rank_both_modes, rank_modes
from followrank.session import checkpointed, read_table, work_dir
from followrank.settings import RankSettings, SkewPolicy
from followrank.sources.edge_text import distinct_valid_edges, quarantine_edge_lines, read_edge_list
from followrank.sources.job_requests import parse_job_args, validate_job_requests


@dataclass
class RankJobResult:
    top: DataFrame
    counts: dict[str, int]
    rounds: int
    last_delta: float | None
    trace: DataFrame | None = None
    extra: dict[str, object] = field(default_factory=dict)


def _counts(edges: DataFrame, with_backlinks: bool) -> dict[str, int]:
    row = graph_stats(edges).first()
    out = {"n_nodes": int(row["n_nodes"]), "n_edges": int(row["n_edges"])}
    if with_backlinks:
        out["n_backlinks"] = int(row["n_backlinks"])
    return out


def _last_delta(run: RankRun) -> float | None:
    log = run.log()
    return log[-1][1] if log else None


def strict_rank_job(lines: DataFrame, settings: RankSettings, debug: bool = False, k: int = 10) -> RankJobResult:
    """Strict read, optional sink repair, ranking, top ``k``; fails on a malformed line."""
    edges = checkpointed(read_edge_list(lines).distinct())
    counts = _counts(edges, settings.backlinks)
    run = rank(edges, settings, need_stats=True)
    result = RankJobResult(
        top=top_ranks(run.ranks(), k),
        counts=counts,
        rounds=run.stop_round(),
        last_delta=_last_delta(run),
        trace=run.trace() if debug else None,
    )
    return result


def local_rank_job_with_args(lines: DataFrame, args: list[str] = ()) -> RankJobResult:
    """The local job with command-line style arguments ``[threshold [cap [debug]]]``."""
    tol, max_iter, debug = parse_job_args(list(args))
    return strict_rank_job(lines, RankSettings(tol=tol, max_iter=max_iter, backlinks=True), debug)


def local_rank_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top ten of the strict local job with the default stop rule."""
    return local_rank_job_with_args(edge_lines(spark, tables_dir)).top


def remote_rank_job_backlinks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top ten of the submitted job with backlinks (threshold 30, cap 25)."""
    return strict_rank_job(edge_lines(spark, tables_dir), RankSettings(backlinks=True)).top


def remote_rank_job_no_backlinks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top ten of the submitted job without backlinks (threshold 30, cap 25)."""
    return strict_rank_job(edge_lines(spark, tables_dir), RankSettings(backlinks=False)).top


@dataclass
class ComparisonResult:
    comparison: DataFrame
    report: DataFrame
    listing: DataFrame
    report_path: str
    listing_path: str


def backlink_comparison(lines: DataFrame, out_dir: str, k: int = 10) -> ComparisonResult:
    """Reads the text once (strictly), ranks both modes, compares, writes both reports."""
    edges = checkpointed(read_edge_list(lines).distinct())
    run = rank_both_modes(edges)
    top_with = checkpointed(top_ranks(run.ranks((True,)), k))
    top_without = checkpointed(top_ranks(run.ranks((False,)), k))
    comparison = checkpointed(compare_top_lists(top_with, top_without))
    report = checkpointed(comparison_report(comparison))
    listing = checkpointed(rank_listing(top_with))
    report_path, listing_path = f"{out_dir}/comparison-report", f"{out_dir}/rank-listing"
    write_lines(report, report_path)
    write_lines(listing, listing_path)
    return ComparisonResult(comparison, report, listing, report_path, listing_path)


def backlink_comparison_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The comparison rows of the strict comparison run."""
    return backlink_comparison(edge_lines(spark, tables_dir), work_dir(spark, "comparison")).comparison


@dataclass
class EdgeTableRankResult:
    ranks_table: str
    top_table: str
    quarantine_table: str
    rounds: int
    last_delta: float | None


def rank_edge_table_job(lines: DataFrame, out_dir: str, settings: RankSettings = RankSettings()) -> EdgeTableRankResult:
    """Quarantines malformed lines, ranks the valid edges, stores the rank table and top ten."""
    quarantine = f"{out_dir}/quarantine"
    quarantine_edge_lines(lines).write.mode("overwrite").parquet(quarantine)
    run = rank(distinct_valid_edges(lines), settings, need_stats=True)
    ranks_path, top_path = f"{out_dir}/ranks", f"{out_dir}/top"
    run.ranks().write.mode("overwrite").parquet(ranks_path)
    spark = lines.sparkSession
    top_ranks(spark.read.parquet(ranks_path), 10).write.mode("overwrite").parquet(top_path)
    return EdgeTableRankResult(ranks_path, top_path, quarantine, run.stop_round(), _last_delta(run))


def rank_edge_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The full rank table written by the at-scale ranking run."""
    result = rank_edge_table_job(edge_lines(spark, tables_dir), work_dir(spark, "rank-table"))
    return spark.read.parquet(result.ranks_table)


def validate_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each request resolved to its settings, or marked invalid."""
    return validate_job_requests(read_table(spark, tables_dir, "job_requests")).drop("reason")


@dataclass
class ServedRequests:
    """``ledger``: one row per request; ``tops``: ``request_id, position, node, rank``;
    ``rejected``: the raw requests with the reason; ``traces``: ``request_id, iteration, node, rank``,
    the ranks going into every round of each debug request.
    """

    ledger: DataFrame
    tops: DataFrame
    rejected: DataFrame
    traces: DataFrame

    def write(self, root: str) -> None:
        """Writes the four tables under ``root``; a rerun replaces them."""
        # A folder per request, so that reading one trace reads no other.
        self.traces.hint("rebalance", "request_id").write.mode("overwrite").partitionBy("request_id").parquet(f"{root}/traces")
        for name in ("tops", "rejected", "ledger"):
            getattr(self, name).write.mode("overwrite").parquet(f"{root}/{name}")


TRACE_SCHEMA = "request_id long, iteration int, node long, rank double"
#: Parts into which the nodes of a round are dealt when requests fetch their traces.
TRACE_PARTS = 256


SETTINGS = ("threshold", "max_iter", "backlinks")


def serve_job_requests(requests: DataFrame, edges: DataFrame, policy: SkewPolicy = SkewPolicy(), k: int = 10) -> ServedRequests:
    """Ranks the graph once per backlink setting, with the stop rule of every request.

    Only the distinct settings go to the driver, which needs them to end the loop;
    requests find their results by a join on their settings.  Requests with one
    backlink setting share its rounds; each debug request gets those up to its own end.
    """
    spark = requests.sparkSession
    checked = validate_job_requests(requests)
    settings = checked.where("valid").groupBy(*SETTINGS).agg(F.max("debug").alias("debug")).collect()
    rules: dict[bool, list[StopRule]] = {}
    for s in settings:
        rules.setdefault(s.backlinks, []).append(StopRule(s.threshold, s.max_iter))
    run = rank_modes(edges, rules, policy=policy, need_stats=True) if rules else None

    results, top_rounds, traced = [], set(), dict.fromkeys(rules, 0)
    for s in settings:
        rounds = run.stop_round((s.backlinks,), StopRule(s.threshold, s.max_iter))
        ranked = [r.n_ranked for r in run.summary((s.backlinks,))]
        results.append((s.threshold, s.max_iter, s.backlinks, rounds, ranked[rounds], sum(ranked[:rounds])))
        top_rounds.add((s.backlinks, rounds))
        if s.debug:
            traced[s.backlinks] = max(traced[s.backlinks], rounds)

    tops = spark.createDataFrame([], "backlinks boolean, rounds int, position int, node bigint, rank double")
    for flag, i in sorted(top_rounds):
        top = top_ranks(run.round_ranks(i, (flag,)), k)
        tops = tops.unionByName(top.select(F.lit(flag).alias("backlinks"), F.lit(i).alias("rounds"), "position", "node", "rank"))
    traces = spark.createDataFrame([], "backlinks boolean, iteration int, node bigint, rank double")
    for flag, i in ((flag, i) for flag, n in traced.items() for i in range(n)):
        traces = traces.unionByName(
            run.round_ranks(i, (flag,)).select(F.lit(flag).alias("backlinks"), F.lit(i).alias("iteration"), "node", "rank")
        )

    found = spark.createDataFrame(
        results, "threshold double, max_iter int, backlinks boolean, rounds int, n_ranked bigint, n_trace_rows bigint"
    )
    ledger = checked.join(found, list(SETTINGS), "left").select(
        "request_id",
        F.when(F.col("valid"), "served").otherwise("rejected").alias("status"),
        F.when(F.col("reason").startswith("invalid threshold"), "threshold").when(~F.col("valid"), "round_cap").alias("reason"),
        F.when(F.col("valid"), F.col("rounds")).alias("rounds"),
        F.when(F.col("valid"), F.col("n_ranked")).alias("n_ranked"),
        F.when(F.col("valid"), F.when(F.col("debug"), F.col("n_trace_rows")).otherwise(0)).alias("n_trace_rows"),
    )
    served = checked.where("valid").join(found, list(SETTINGS)).select("request_id", "backlinks", "rounds", "debug")
    asked = served.where("debug and rounds > 0").select("request_id", "backlinks", F.explode(F.expr("sequence(0, rounds - 1)")).alias("iteration"))
    parts = asked.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(TRACE_PARTS - 1))))
    dealt = traces.withColumn("part", F.pmod(F.xxhash64("node"), F.lit(TRACE_PARTS)).cast("int"))
    return ServedRequests(
        ledger=ledger,
        tops=served.join(tops, ["backlinks", "rounds"]).select("request_id", "position", "node", "rank"),
        rejected=requests.join(checked.where(~F.col("valid")).select("request_id", "reason"), "request_id"),
        traces=parts.join(dealt, ["backlinks", "iteration", "part"]).select("request_id", "iteration", "node", "rank"),
    )


def _served(spark: SparkSession, tables_dir: str) -> str:
    root = work_dir(spark, "served-requests")
    serve_job_requests(read_table(spark, tables_dir, "job_requests"), distinct_valid_edges(edge_lines(spark, tables_dir))).write(root)
    return root


def run_job_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top ten of every valid submitted request."""
    return spark.read.parquet(f"{_served(spark, tables_dir)}/tops")


def job_request_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What became of every submitted request; top lists, traces and rejections are stored beside it."""
    return spark.read.parquet(f"{_served(spark, tables_dir)}/ledger")


def request_rank_traces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ranks going into every round of each valid debug request."""
    traces = spark.read.schema(TRACE_SCHEMA).parquet(f"{_served(spark, tables_dir)}/traces")
    return traces.select("request_id", "iteration", "node", "rank")
