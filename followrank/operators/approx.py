"""Approximate graph statistics for inputs too large for exact counting.

Counts of distinct ids and edges use HyperLogLog++ sketches straight from the
valid lines: each task folds its rows into one fixed-size sketch and only the
sketches are merged, so there is no shuffle of ids or edges.  Per-node
follower counts and heavy hitters use one deduplicating shuffle with map-side
partial aggregation, which costs the same as a per-node sketch would and is
exact.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from followrank.operators.graph import in_degrees
from followrank.operators.skew import split_semi_join
from followrank.settings import SkewPolicy

# Relative standard deviation of the sketches: a 2% bound is four deviations.
SKETCH_RSD = 0.005


def approx_node_count(valid_rows: DataFrame, rsd: float = SKETCH_RSD) -> DataFrame:
    """One row: estimated number of distinct ids at either end of a valid line."""
    ids = valid_rows.select(F.explode(F.array("src", "dst")).alias("node"))
    return ids.agg(F.approx_count_distinct("node", rsd).cast("double").alias("n_nodes"))


def approx_graph_stats(valid_rows: DataFrame, rsd: float = SKETCH_RSD, policy: SkewPolicy = SkewPolicy()) -> DataFrame:
    """One row: ``n_nodes``, ``n_edges`` and ``n_backlinks`` as doubles, from raw valid rows.

    Repeated lines are never deduplicated.  One per-node aggregation (with
    map-side partial aggregation) gives the node count and the sinks (nodes with
    no out-edge); the distinct edges, and the distinct edges into sinks, are
    counted with sketches.  Edges into sinks are found with a semi join that
    broadcasts the hottest sinks.
    """
    ends = valid_rows.select(
        F.explode(
            F.array(
                F.struct(F.col("src").alias("node"), F.lit(1).alias("o")),
                F.struct(F.col("dst").alias("node"), F.lit(0).alias("o")),
            )
        ).alias("e")
    )
    per_node = ends.groupBy(F.col("e.node").alias("node")).agg(
        F.max("e.o").alias("has_out"), F.count(F.lit(1)).alias("rows_in")
    )
    sinks = per_node.where(F.col("has_out") == 0).select("node")
    hot = per_node.where(F.col("rows_in") >= policy.threshold(valid_rows.count())).select("node")
    into = valid_rows.select(F.col("dst").alias("node"), "src")
    to_sinks = split_semi_join(into, sinks, ["node"], hot)
    n_nodes = per_node.agg(F.count(F.lit(1)).cast("double")).scalar()
    n_edges = valid_rows.agg(F.approx_count_distinct(F.xxhash64("src", "dst"), rsd).cast("double")).scalar()
    n_back = to_sinks.agg(F.approx_count_distinct(F.xxhash64("src", "node"), rsd).cast("double")).scalar()
    spark = valid_rows.sparkSession
    return spark.range(1).select(n_nodes.alias("n_nodes"), n_edges.alias("n_edges"), n_back.alias("n_backlinks"))


def approx_in_degrees(edges: DataFrame) -> DataFrame:
    """``node, in_degree`` (as a double) of every followed node of distinct ``edges``."""
    return in_degrees(edges).select("node", F.col("in_degree").cast("double").alias("in_degree"))


def approx_in_degree_quantiles(edges: DataFrame, ps: Sequence[float] = (0.5, 0.9, 0.99, 0.999), accuracy: int = 10_000) -> DataFrame:
    """``p, in_degree``: quantiles of the follower counts within ``1/accuracy`` of rank."""
    q = in_degrees(edges).agg(F.percentile_approx("in_degree", list(ps), accuracy).alias("q"))
    probs = F.array(*[F.lit(float(p)) for p in ps])
    return q.select(F.posexplode("q").alias("i", "v")).select(
        F.element_at(probs, F.col("i") + 1).alias("p"), F.col("v").cast("long").alias("in_degree")
    )


def approx_top_followed(edges: DataFrame, share: float = 0.005) -> DataFrame:
    """``node, in_degree`` of every node with at least ``share`` of all edges.

    Follower counts come from one aggregation; the edge total is a scalar
    subquery over the same counts, so the cut needs no extra pass on the driver.
    """
    counts = in_degrees(edges)
    total = counts.agg(F.sum("in_degree")).scalar()
    return counts.where(F.col("in_degree") >= F.lit(share) * total).select(
        "node", F.col("in_degree").cast("double").alias("in_degree")
    )
