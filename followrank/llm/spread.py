"""Facts about groups of rows, given back to every row of the group, however large the group is."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Parts into which the rows of one key are dealt.
PARTS = 256


def with_group_facts(
    rows: DataFrame,
    keys: Sequence[str],
    spread_by: str,
    partial: Mapping[str, Column],
    total: Mapping[str, Column],
) -> DataFrame:
    """``rows`` with the columns ``total``, aggregated over all rows that are equal in ``keys``.

    The rows of a key are dealt into ``PARTS`` parts by the column ``spread_by``.
    ``partial`` aggregates each part, ``total`` those partial results.  The
    totals then go back only to the parts that exist, so that no task receives
    more than a part of a key's rows, and nothing is broadcast.  Null keys form a group.
    """
    part = F.pmod(F.xxhash64(spread_by), F.lit(PARTS)).cast("int")
    rows = rows.withColumn("_part", part)
    parts = rows.groupBy(*keys, "_part").agg(*(c.alias(n) for n, c in partial.items()))
    totals = parts.groupBy(*keys).agg(F.collect_list("_part").alias("_parts"), *(c.alias(n) for n, c in total.items()))
    back = totals.select(
        *(F.col(k).alias(f"_{k}") for k in keys), F.explode("_parts").alias("_to"), *total
    )
    same = F.col("_part") == F.col("_to")
    for k in keys:
        same &= F.col(k).eqNullSafe(F.col(f"_{k}"))
    return rows.join(back, same).drop("_part", "_to", *(f"_{k}" for k in keys))
