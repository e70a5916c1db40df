"""Exact order statistics without gathering the values in one place."""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction
from math import ceil

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from followrank.session import shuffle_partitions


def nearest_rank_position(p: float, n: int) -> int:
    """1-based position of the nearest-rank p-quantile among n sorted values."""
    return max(1, ceil(Fraction(str(p)) * n))


def exact_quantiles(df: DataFrame, column: str, ps: Sequence[float], partitions: int | None = None) -> DataFrame:
    """``p, value, n_ranked``: the nearest-rank quantiles of a column.

    The value for ``p`` is the smallest ``v`` such that at least ``p * N`` values
    are at most ``v``.  Values are range-partitioned and sorted within their
    partitions; per-partition counts (one row per partition) locate each wanted
    position, and only those few rows are read back.
    """
    spark = df.sparkSession
    n_parts = partitions or shuffle_partitions(spark)
    vals = df.select(F.col(column).cast("double").alias("v")).where(F.col("v").isNotNull())
    placed = (
        vals.repartitionByRange(n_parts, "v")
        .sortWithinPartitions("v")
        .select("v", F.spark_partition_id().alias("pid"), F.monotonically_increasing_id().alias("mid"))
        .persist(StorageLevel.MEMORY_AND_DISK)
    )
    try:
        counts = sorted((r["pid"], r["n"]) for r in placed.groupBy("pid").agg(F.count(F.lit(1)).alias("n")).collect())
        n = sum(c for _, c in counts)
        if n == 0:
            return spark.createDataFrame([(float(p), None, 0) for p in ps], "p double, value double, n_ranked bigint")
        wanted: dict[tuple[int, int], list[float]] = {}
        for p in ps:
            pos = nearest_rank_position(p, n)
            before = 0
            for pid, c in counts:
                if pos <= before + c:
                    wanted.setdefault((pid, pos - before - 1), []).append(float(p))
                    break
                before += c
        cond = F.lit(False)
        for pid, idx in wanted:
            cond = cond | ((F.col("pid") == pid) & (F.col("mid") - (F.lit(pid).cast("long") * (2**33)) == idx))
        found = {(r["pid"], r["mid"] - r["pid"] * 2**33): r["v"] for r in placed.where(cond).collect()}
        rows = [(p, found[key], n) for key, plist in wanted.items() for p in plist]
        rows.sort(key=lambda r: ps.index(r[0]) if r[0] in ps else 0)
        return spark.createDataFrame(rows, "p double, value double, n_ranked bigint")
    finally:
        placed.unpersist()
