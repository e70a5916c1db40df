"""Joins that stay balanced when one key holds a large share of the rows.

In a follower graph a few accounts are followed by, or (after sink repair)
link to, a large fraction of all edges.  A plain shuffle join on such a key
sends all of its rows to one task.  Here the keys whose row count reaches a
threshold are split off: the threshold is chosen so that there are at most
``SkewPolicy.max_keys`` of them, which bounds the table that is broadcast.
Their rows are joined against that broadcast table where they already sit;
all other rows take the ordinary shuffle join, whose largest key then carries
fewer rows than the threshold.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from followrank.settings import SkewPolicy


def threshold_column(total: DataFrame, policy: SkewPolicy) -> Column:
    """The hot-key threshold as a scalar subquery over a one-row ``total`` frame."""
    n = total.select(F.col(total.columns[0]).cast("long")).scalar()
    return F.greatest(
        F.lit(policy.min_rows).cast("long"),
        F.ceil(F.coalesce(n, F.lit(0)) / F.lit(policy.max_keys)).cast("long"),
        F.lit(1).cast("long"),
    )


def hot_keys(counts: DataFrame, keys: Sequence[str], count_col: str, threshold: Column | int) -> DataFrame:
    """Keys whose ``count_col`` reaches ``threshold`` (at most max_keys rows by construction)."""
    return counts.where(F.col(count_col) >= threshold).select(*keys)


def split_semi_join(
    big: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    hot: DataFrame,
    how: str = "left_semi",
) -> DataFrame:
    """``big`` semi- (or inner-) joined with ``lookup`` on ``on``, with hot keys split off.

    ``hot`` holds the keys (columns ``on``) that may carry too many rows of ``big``
    for one task; it must have a proven size bound.  Rows of ``big`` with a hot key
    meet the matching ``lookup`` rows through a broadcast of those (bounded) rows;
    the others take a shuffle join with the remaining ``lookup`` rows.
    """
    on = list(on)
    hot_b = F.broadcast(hot.select(*on))
    lookup_hot = lookup.join(hot_b, on, "left_semi")
    lookup_cold = lookup.join(hot_b, on, "left_anti")
    big_hot = big.join(hot_b, on, "left_semi")
    big_cold = big.join(hot_b, on, "left_anti")
    return big_hot.join(F.broadcast(lookup_hot), on, how).unionByName(big_cold.join(lookup_cold, on, how))
