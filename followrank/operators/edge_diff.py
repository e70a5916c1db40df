"""Differences between two large, nearly equal edge tables.

Edges are dealt into buckets by their hash, and each version is reduced to one digest per
bucket, which depends neither on the order of rows nor on how files are cut.  Only the edges of buckets
whose digests differ are compared one by one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Buckets of a digest.  Their numbers are broadcast, so this bounds what is sent.
BUCKETS = 1 << 16


def _hash() -> Column:
    return F.xxhash64("src", "dst")


def _bucket() -> Column:
    return F.pmod(_hash(), F.lit(BUCKETS)).cast("int").alias("bucket")


def edge_digests(edges: DataFrame) -> DataFrame:
    """``bucket, digest``: the number of edges in each bucket, and two sums over parts of their hashes."""
    high, low = F.shiftrightunsigned(_hash(), 28), _hash().bitwiseAND(F.lit((1 << 36) - 1))
    return edges.groupBy(_bucket()).agg(F.struct(F.count(F.lit(1)), F.sum(high), F.sum(low)).alias("digest"))


def differing_buckets(old: DataFrame, new: DataFrame) -> DataFrame:
    """``bucket``: those in which the versions differ."""
    both = edge_digests(old).join(edge_digests(new).withColumnRenamed("digest", "other"), "bucket", "full")
    return both.where(~F.col("digest").eqNullSafe(F.col("other"))).select("bucket")


def edge_table_diff(old: DataFrame, new: DataFrame) -> DataFrame:
    """``src, dst, change``: edges that only ``new`` has (``added``) or only ``old`` (``removed``).

    An edge that one version repeats counts as one.
    """
    suspects = F.broadcast(differing_buckets(old, new))
    sides = [
        edges.select("src", "dst", _bucket(), F.lit(change).alias("change")).join(suspects, "bucket", "left_semi")
        for edges, change in ((old, "removed"), (new, "added"))
    ]
    found = sides[0].unionByName(sides[1]).groupBy("src", "dst").agg(F.min("change").alias("change"), F.max("change").alias("last"))
    return found.where("change = last").drop("last")


def apply_edge_changes(edges: DataFrame, changes: DataFrame) -> DataFrame:
    """``edges`` without the removed ones and with the added ones."""
    kept = edges.select("src", "dst").join(changes.where("change = 'removed'"), ["src", "dst"], "left_anti")
    return kept.unionByName(changes.where("change = 'added'").select("src", "dst"))
