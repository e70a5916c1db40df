"""Named graph queries over a folder of tables (``<dir>/<table>.parquet``).

Each function takes ``(spark, tables_dir)`` and returns a lazy DataFrame.  The
graph E is the distinct edges of the valid lines of ``edge_lines``; malformed
lines are skipped except where a query is strict.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from followrank.operators import approx, communities, reach
from followrank.operators import graph as g
from followrank.operators.cores import find_core_numbers
from followrank.operators.topk import top_k
from followrank.plans.pipeline import edge_lines, follow_graph
from followrank.session import read_table, work_dir
from followrank.sources import edge_text


def parse_edge_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every line with its parsed ids and a validity flag."""
    return edge_text.parse_edge_lines(edge_lines(spark, tables_dir))


def quarantine_edge_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The malformed lines with their file and line number."""
    return edge_text.quarantine_edge_lines(edge_lines(spark, tables_dir))


def read_edge_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One edge per line, repeats kept; fails on the first malformed line it meets."""
    return edge_text.read_edge_list(edge_lines(spark, tables_dir))


def ingest_edge_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes the distinct-edge table and the quarantine, then returns the edge table."""
    base = work_dir(spark, "ingest")
    report = edge_text.ingest_edge_lines(edge_lines(spark, tables_dir), f"{base}/edges", f"{base}/quarantine")
    return spark.read.parquet(report.edge_table)


def distinct_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    return follow_graph(spark, tables_dir)


def duplicate_edge_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return edge_text.duplicate_edge_report(edge_lines(spark, tables_dir))


def reverse_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    return g.reverse_edges(follow_graph(spark, tables_dir))


def follower_nodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return g.follower_nodes(follow_graph(spark, tables_dir))


def followed_nodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return g.followed_nodes(follow_graph(spark, tables_dir))


def vertices(spark: SparkSession, tables_dir: str) -> DataFrame:
    return g.vertices(follow_graph(spark, tables_dir))


def sinks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return g.sinks(follow_graph(spark, tables_dir))


def unfollowed_nodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return g.unfollowed_nodes(follow_graph(spark, tables_dir))


def self_loops(spark: SparkSession, tables_dir: str) -> DataFrame:
    return g.self_loops(follow_graph(spark, tables_dir))


def backlinks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return g.backlinks(follow_graph(spark, tables_dir))


def add_backlinks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return g.add_backlinks(follow_graph(spark, tables_dir))


def out_degrees(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Out-degree in the repaired graph, from the degrees of E."""
    return g.repaired_out_degrees(follow_graph(spark, tables_dir), backlinks_on=True)


def in_degrees(spark: SparkSession, tables_dir: str) -> DataFrame:
    return g.in_degrees(follow_graph(spark, tables_dir))


def transition_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    return g.transition_weights(follow_graph(spark, tables_dir))


def graph_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return g.graph_stats(follow_graph(spark, tables_dir))


def degree_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    return g.degree_distribution(follow_graph(spark, tables_dir))


def mutual_follows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return g.mutual_follows(follow_graph(spark, tables_dir))


def reciprocity_by_node(spark: SparkSession, tables_dir: str) -> DataFrame:
    return g.reciprocity_by_node(follow_graph(spark, tables_dir))


def sink_backlink_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return g.sink_backlink_counts(follow_graph(spark, tables_dir))


def top_followed(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The k most-followed nodes by distinct follower count."""
    return top_k(g.in_degrees(follow_graph(spark, tables_dir)), "in_degree", k)


def nodes_without_account(spark: SparkSession, tables_dir: str) -> DataFrame:
    return g.nodes_without_account(follow_graph(spark, tables_dir), read_table(spark, tables_dir, "accounts"))


def approx_node_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated number of distinct nodes, from one sketch pass over the lines."""
    return approx.approx_node_count(edge_text.valid_edge_rows(edge_lines(spark, tables_dir)))


def approx_graph_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated node, edge and backlink counts without deduplicating the edges."""
    return approx.approx_graph_stats(edge_text.valid_edge_rows(edge_lines(spark, tables_dir)))


def approx_in_degrees(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.approx_in_degrees(follow_graph(spark, tables_dir))


def approx_in_degree_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.approx_in_degree_quantiles(follow_graph(spark, tables_dir))


def approx_top_followed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.approx_top_followed(follow_graph(spark, tables_dir))


def clustering_coefficients(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How closely the contacts of each node are linked among themselves."""
    return g.clustering_coefficients(follow_graph(spark, tables_dir))


def recommend_follows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Up to ten accounts per node that it doesn't follow, but many of those it follows do."""
    return g.recommend_follows(follow_graph(spark, tables_dir))


def strong_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The groups of accounts that all reach each other through follows."""
    return communities.strong_components(follow_graph(spark, tables_dir))


def follow_communities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Communities of accounts that mostly follow each other, with followers from within and beyond."""
    return communities.follow_communities(follow_graph(spark, tables_dir))


def core_numbers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How deep each node sits in the densely linked core of the graph."""
    return find_core_numbers(follow_graph(spark, tables_dir))


def reach_by_distance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimates how many accounts a post of each account can reach after one step, two steps and so on."""
    return reach.reach_by_distance(follow_graph(spark, tables_dir))
