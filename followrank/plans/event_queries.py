"""Named queries over the follow-event table and the graph it changes."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from followrank.operators import cascades, follow_events as fe
from followrank.operators.edge_diff import apply_edge_changes, differing_buckets, edge_table_diff as diff_edge_tables
from followrank.operators.influence import account_influence, graphs_at_midnight, mark_spam, ranks_at_events, spam_follower_counts
from followrank.operators.ranking import RankRun, StopRule
from followrank.operators.refresh import RankStore
from followrank.operators.tables import read_version, upsert_follow_state
from followrank.operators.topk import top_ranks
from followrank.plans.pipeline import DEFAULT_RULE, edge_lines, follow_graph, rank, rank_graphs
from followrank.session import checkpointed, read_table, stored, work_dir
from followrank.sources.edge_text import distinct_valid_edges, quarantine_edge_lines, read_edge_list, read_edge_text
from followrank.streaming.follow_state import FollowStateStore

# The instant of the as-of graph, and the month of the daily top lists (UTC).
AS_OF = dt.datetime(2026, 3, 15, 0, 0, 0, tzinfo=dt.timezone.utc)
FIRST_DAY = dt.date(2026, 3, 1)
N_DAYS = 31
# Days whose graphs are ranked in one loop; each adds a column to its rounds.
DAYS_PER_RUN = 31


def follow_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "follow_events")


def clean_follow_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Usable events, one per event id, as written to the clean event table."""
    root = work_dir(spark, "follow-events")
    write_follow_events(follow_events(spark, tables_dir), root)
    return spark.read.parquet(f"{root}/clean")


def write_follow_events(events: DataFrame, root: str) -> None:
    """Writes the tables ``clean`` and ``quarantine`` under ``root``; a rerun replaces both."""
    fe.clean_follow_events(events).write.mode("overwrite").parquet(f"{root}/clean")
    fe.unusable_follow_events(events).write.mode("overwrite").parquet(f"{root}/quarantine")


def ingest_follow_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loads the events into a clean and a quarantine table; returns what became of each event."""
    events = follow_events(spark, tables_dir)
    write_follow_events(events, work_dir(spark, "follow-events"))
    return fe.event_outcomes(events)


def follow_state_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The follower graph after all events, written to and read back from an edge table."""
    table = work_dir(spark, "follow-state")
    clean = fe.clean_follow_events(follow_events(spark, tables_dir))
    upsert_follow_state(spark, table, follow_graph(spark, tables_dir), clean)
    return read_version(spark, table)


def follow_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every period in which a pair was followed, to read the graph as of any instant."""
    clean = fe.clean_follow_events(follow_events(spark, tables_dir))
    return fe.follow_periods(follow_graph(spark, tables_dir), clean)


def publish_edge_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes the current graph as edge-list text and returns its lines, once they read back the same."""
    folder = work_dir(spark, "edge-list")
    return write_edge_list(current_follow_graph(spark, tables_dir), folder)


def write_edge_list(edges: DataFrame, folder: str) -> DataFrame:
    """Replaces the text in ``folder`` by one ``src dst`` line per edge; fails if it reads back differently."""
    edges.select(F.concat_ws(" ", "src", "dst").alias("line")).write.mode("overwrite").text(folder)
    spark = edges.sparkSession
    read = read_edge_list(read_edge_text(spark, folder))
    both = edges.select("src", "dst", F.lit(1).alias("n")).unionByName(read.select("src", "dst", F.lit(-1).alias("n")))
    if not both.groupBy("src", "dst").agg(F.sum("n").alias("n")).where("n != 0").isEmpty():
        raise RuntimeError(f"the edge list in {folder} differs from the graph it was written from")
    return spark.read.text(folder).withColumnRenamed("value", "line")


def influence_change_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ranks and follower counts of every node before and after all follow events.

    Malformed lines and unusable events go to quarantine tables; the updated edge
    table and the report are written beside them.
    """
    root = work_dir(spark, "influence")
    lines, events = edge_lines(spark, tables_dir), follow_events(spark, tables_dir)
    quarantine_edge_lines(lines).write.mode("overwrite").parquet(f"{root}/malformed-lines")
    write_follow_events(events, f"{root}/events")
    distinct_valid_edges(lines).write.mode("overwrite").parquet(f"{root}/edges-before")
    before = spark.read.parquet(f"{root}/edges-before")
    upsert_follow_state(spark, f"{root}/edges", before, spark.read.parquet(f"{root}/events/clean"))
    influence_change(before, read_version(spark, f"{root}/edges")).write.mode("overwrite").parquet(f"{root}/report")
    return spark.read.parquet(f"{root}/report")


def influence_change(before: DataFrame, after: DataFrame, rounds: int = 25) -> DataFrame:
    """``node, rank_before, rank_after, followers_before, followers_after`` for the nodes of either graph.

    Both graphs are ranked for equally many rounds, in one loop.
    """
    graph = lambda edges, bit: edges.select("src", "dst", F.lit(bit).cast("long").alias("graphs"))
    both = graph(before, 1).unionByName(graph(after, 2)).groupBy("src", "dst").agg(F.bit_or("graphs").alias("graphs"))
    return influence_in_both(checkpointed(both), rounds)


def influence_in_both(edges: DataFrame, rounds: int = 25) -> DataFrame:
    """As ``influence_change``, for edges whose column ``graphs`` is 1 before, 2 after and 3 in both graphs."""
    run = rank_graphs(edges, StopRule(0.0, rounds), [(False,), (True,)])
    ranks = run.round(rounds).select("node", F.col("rank_0").alias("rank_before"), F.col("rank_1").alias("rank_after"))
    ends = F.array(
        F.struct(F.col("src").alias("node"), F.lit(0).cast("long").alias("graphs")), F.struct(F.col("dst").alias("node"), "graphs")
    )
    count = lambda bit: F.count_if(F.col("graphs").bitwiseAND(F.lit(bit)) != 0)
    followers = edges.select(F.inline(ends)).groupBy("node").agg(count(1).alias("followers_before"), count(2).alias("followers_after"))
    return followers.join(ranks, "node", "left").select("node", "rank_before", "rank_after", "followers_before", "followers_after")


def current_follow_graph(spark: SparkSession, tables_dir: str) -> DataFrame:
    clean = fe.clean_follow_events(follow_events(spark, tables_dir))
    return fe.apply_follow_events(follow_graph(spark, tables_dir), clean)


def follow_graph_as_of(spark: SparkSession, tables_dir: str, instant: dt.datetime = AS_OF) -> DataFrame:
    """The follower graph as it stood at ``instant`` (UTC)."""
    clean = fe.clean_follow_events(follow_events(spark, tables_dir))
    return fe.apply_follow_events(follow_graph(spark, tables_dir), clean, before=instant)


def late_event_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events that arrived more than two hours after they happened."""
    return fe.late_events(fe.clean_follow_events(follow_events(spark, tables_dir)))


def hourly_follow_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Follows and unfollows per hour of event time, late events left out."""
    return fe.hourly_activity(fe.clean_follow_events(follow_events(spark, tables_dir)))


def rerank_after_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ranks of the follower graph after all events."""
    return rank(current_follow_graph(spark, tables_dir)).ranks()


def daily_top_ten(spark: SparkSession, tables_dir: str, first_day: dt.date = FIRST_DAY, n_days: int = N_DAYS) -> DataFrame:
    """For each day, the top ten of the graph as it stood at the end of that day.

    All days are ranked in one loop over the edges of the whole month, each held once with
    the days on which it stood; each day keeps its own stop round.
    """
    clean = fe.clean_follow_events(follow_events(spark, tables_dir))
    days = [first_day + dt.timedelta(days=i) for i in range(n_days)]
    tops = []
    for some, run in ranked_at_midnight(follow_graph(spark, tables_dir), clean, [day + dt.timedelta(days=1) for day in days]):
        for midnight in some:
            top = top_ranks(run.ranks((midnight,)), 10)
            tops.append(top.select(F.lit(midnight - dt.timedelta(days=1)).alias("day"), "position", "node", "rank"))
    return reduce(DataFrame.unionByName, tops)


def ranked_at_midnight(edges: DataFrame, clean: DataFrame, days: Sequence[dt.date]) -> Iterator[tuple[Sequence[dt.date], RankRun]]:
    """Ranks the graph as it stood at 00:00 UTC of each of ``days``, as many in one loop as this can hold."""
    for first in range(0, len(days), DAYS_PER_RUN):
        some = days[first : first + DAYS_PER_RUN]
        yield some, rank_graphs(graphs_at_midnight(edges, clean, some), DEFAULT_RULE, [(day,) for day in some])


def incremental_ranks(spark: SparkSession, tables_dir: str, batches: int = 3) -> DataFrame:
    """The ranks of the current graph, brought up to date after each of several batches of events.

    All ranks are the limit of the ranking's rounds.  The graph before the events is ranked
    once; each batch, in order of arrival, then moves only the ranks that it has an effect on.
    """
    root = work_dir(spark, "incremental-ranks")
    state, ranks = FollowStateStore(spark, f"{root}/state"), RankStore(spark, f"{root}/ranks")
    state.initialise(follow_graph(spark, tables_dir))
    ranks.refresh(0, state.state())
    events = read_table(spark, tables_dir, "follow_events").withColumn("arrived", F.unix_micros("arrival_time"))
    cuts = events.approxQuantile("arrived", [i / batches for i in range(1, batches)], 0.01)
    batch = sum((F.col("arrived") > cut).cast("int") for cut in cuts) + F.lit(0)
    for epoch in range(batches):
        state.apply_batch(events.where(batch == epoch).drop("arrived"), epoch)
        changed = state.changes().where(F.col("epoch") == epoch)
        ranks.refresh(epoch + 1, state.state(epoch), changed.select("src", "dst"))
    return ranks.ranks()


def rank_at_follow_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every follow event with the ranks that both accounts had at the start of its day."""
    clean = checkpointed(fe.clean_follow_events(follow_events(spark, tables_dir)))
    return ranks_before_events(follow_graph(spark, tables_dir), clean)


def ranks_before_events(edges: DataFrame, clean: DataFrame) -> DataFrame:
    """Ranks the graph at the start of each day with events, in one loop, and gives every event the ranks of its day."""
    days = sorted(r.day for r in clean.select(fe.utc_date(F.col("event_time")).alias("day")).distinct().collect())
    if not days:
        return ranks_at_events(clean, clean.sparkSession.createDataFrame([], "day date, node long, rank double"))
    runs = [run.all_ranks("day") for _, run in ranked_at_midnight(edges, clean, days)]
    # Computed once, since the events are joined with the ranks of both their ends.
    return ranks_at_events(clean, checkpointed(reduce(DataFrame.unionByName, runs)))


def edge_table_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The edges that all follow events together added to the graph or removed from it."""
    root = work_dir(spark, "edge-diff")
    follow_graph(spark, tables_dir).write.parquet(f"{root}/old")
    old = spark.read.parquet(f"{root}/old")
    fe.apply_follow_events(old, fe.clean_follow_events(follow_events(spark, tables_dir))).write.parquet(f"{root}/new")
    return write_edge_changes(old, spark.read.parquet(f"{root}/new"), f"{root}/changes")


def write_edge_changes(old: DataFrame, new: DataFrame, folder: str) -> DataFrame:
    """Writes what differs between two edge tables; fails if the changes don't turn ``old`` into ``new``."""
    diff_edge_tables(old, new).write.mode("overwrite").parquet(folder)
    changes = old.sparkSession.read.parquet(folder)
    if not differing_buckets(apply_edge_changes(old, changes), new).isEmpty():
        raise RuntimeError(f"the changes in {folder} do not lead from one edge table to the other")
    return changes


def spam_removal_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ranks of every node with and without the accounts labelled spam, and how many of these follow it."""
    root, lines = work_dir(spark, "spam-removal"), edge_lines(spark, tables_dir)
    quarantine_edge_lines(lines).write.mode("overwrite").parquet(f"{root}/malformed-lines")
    spam_removal(distinct_valid_edges(lines), read_table(spark, tables_dir, "accounts")).write.mode("overwrite").parquet(f"{root}/report")
    return spark.read.parquet(f"{root}/report")


def spam_removal(edges: DataFrame, accounts: DataFrame, rounds: int = 25) -> DataFrame:
    """``node, is_spam, spam_followers, rank_with, rank_without``; both graphs are ranked for equally many rounds."""
    marked = stored(mark_spam(stored(edges), accounts))
    without = F.when(F.col("src_spam") | F.col("dst_spam"), 1).otherwise(3).cast("long")
    change = influence_in_both(marked.select("src", "dst", without.alias("graphs")), rounds)
    ranks = change.select("node", F.col("rank_before").alias("rank_with"), F.col("rank_after").alias("rank_without"))
    return spam_follower_counts(marked).join(ranks, "node", "left")


def account_influence_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every account and node with its profile, follower figures and rank, as written for other teams."""
    root = work_dir(spark, "account-influence")
    lines, events = edge_lines(spark, tables_dir), follow_events(spark, tables_dir)
    quarantine_edge_lines(lines).write.mode("overwrite").parquet(f"{root}/malformed-lines")
    write_follow_events(events, f"{root}/events")
    edges = checkpointed(fe.apply_follow_events(distinct_valid_edges(lines), spark.read.parquet(f"{root}/events/clean")))
    accounts = read_table(spark, tables_dir, "accounts")
    account_influence(edges, rank(edges).ranks(), accounts).write.mode("overwrite").parquet(f"{root}/accounts")
    return spark.read.parquet(f"{root}/accounts")


def follow_cascades(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every follow, whose follows of the same account it continues, and through how many hands it came."""
    clean = fe.clean_follow_events(follow_events(spark, tables_dir))
    return cascades.follow_cascades(follow_graph(spark, tables_dir), clean)
