"""Top lists and their comparison.

``top_k`` is a bounded ``ORDER BY ... LIMIT k``: Spark plans it as a per-task
top-k followed by a merge of at most ``k`` rows per task, never a global sort.
Comparisons then work on lists of at most ``k`` rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

WITH = "with_backlinks_only"
WITHOUT = "without_backlinks_only"
COMMON = "common"
# Report categories in the order the comparison report prints them.
CATEGORIES = (COMMON, WITH, WITHOUT)


def top_k(df: DataFrame, value: str, k: int, node: str = "node") -> DataFrame:
    """``position, node, value``: the ``k`` largest values, ties by ascending node."""
    if k < 0:
        raise ValueError("k must be >= 0")
    order = [F.col(value).desc(), F.col(node).asc()]
    limited = df.select(node, value).orderBy(*order).limit(int(k))
    pos = F.row_number().over(Window.orderBy(*order)).cast("int")
    return limited.select(pos.alias("position"), node, value)


def top_ranks(ranks: DataFrame, k: int = 10) -> DataFrame:
    """``position, node, rank``: the k highest ranks in descending order."""
    return top_k(ranks, "rank", k)


def common_nodes(top_a: DataFrame, top_b: DataFrame) -> DataFrame:
    """``position, node`` of nodes in both lists, with positions from the first."""
    return top_a.select("position", "node").join(top_b.select("node"), "node", "left_semi").select("position", "node")


def exclusive_nodes(top_a: DataFrame, top_b: DataFrame) -> DataFrame:
    """``position, node`` of nodes only in the first list."""
    return top_a.select("position", "node").join(top_b.select("node"), "node", "left_anti").select("position", "node")


def compare_top_lists(top_with: DataFrame, top_without: DataFrame) -> DataFrame:
    """``category, position, node`` for every node of either list."""
    return (
        common_nodes(top_with, top_without)
        .select(F.lit(COMMON).alias("category"), "position", "node")
        .unionByName(exclusive_nodes(top_with, top_without).select(F.lit(WITH).alias("category"), "position", "node"))
        .unionByName(
            exclusive_nodes(top_without, top_with).select(F.lit(WITHOUT).alias("category"), "position", "node")
        )
    )


def exclusive_both_ways(top_with: DataFrame, top_without: DataFrame) -> DataFrame:
    """``side, position, node`` of nodes in exactly one list."""
    return (
        exclusive_nodes(top_with, top_without)
        .select(F.lit(WITH).alias("side"), "position", "node")
        .unionByName(exclusive_nodes(top_without, top_with).select(F.lit(WITHOUT).alias("side"), "position", "node"))
    )


def overlap_sweep(ranks_a: DataFrame, ranks_b: DataFrame, ks: Sequence[int] = (10, 100, 1000)) -> DataFrame:
    """``k, n_common``: how many nodes two rankings share in their top-k lists."""
    kmax = max(ks)
    a = top_ranks(ranks_a, kmax).select("node", F.col("position").alias("pa"))
    b = top_ranks(ranks_b, kmax).select("node", F.col("position").alias("pb"))
    # A shared node is in both top-k lists exactly when k reaches its worse position.
    worse = a.join(b, "node").select(F.greatest("pa", "pb").alias("m"))
    counts = worse.agg(*[F.count_if(F.col("m") <= int(k)).alias(f"c{i}") for i, k in enumerate(ks)])
    rows = F.array(
        *[F.struct(F.lit(int(k)).cast("int").alias("k"), F.col(f"c{i}").cast("long").alias("n_common")) for i, k in enumerate(ks)]
    )
    return counts.select(F.explode(rows).alias("r")).select("r.k", "r.n_common")
