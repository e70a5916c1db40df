"""Joining ranks with the account table.

``accounts`` has one row per ``account_id``; graph nodes without an account
row are kept and reported as unknown or unlabelled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Leading or trailing white space of any script.
_EDGE_SPACE = r"(?U)^\s+|\s+$"


def strip_space(c: Column) -> Column:
    return F.regexp_replace(c, _EDGE_SPACE, "")


def language_code(lang: Column) -> Column:
    """Trimmed, lower-cased language cut at the first '-' or '_'; 'unknown' when empty."""
    code = F.split(F.lower(strip_space(lang)), "[-_]", 2).getItem(0)
    return F.when(code.isNull() | (code == ""), F.lit("unknown")).otherwise(code)


def with_accounts(top: DataFrame, accounts: DataFrame) -> DataFrame:
    """A short list (``position, node, rank``) with each node's handle, name and language.

    The list is broadcast to the account scan, so the account table is never shuffled.
    """
    wanted = F.broadcast(top.select("node"))
    found = accounts.join(wanted, F.col("account_id") == F.col("node")).select(
        "node",
        strip_space(F.col("handle")).alias("handle"),
        "display_name",
        "lang",
    )
    return top.join(found, "node", "left").select("position", "node", "rank", "handle", "display_name", "lang")


def _ranked_accounts(ranks: DataFrame, accounts: DataFrame, *cols: str) -> DataFrame:
    acc = accounts.select(F.col("account_id").alias("node"), *cols)
    return ranks.select("node", "rank").join(acc, "node", "left")


def rank_by_language(ranks: DataFrame, accounts: DataFrame) -> DataFrame:
    """``lang, n_nodes, rank_sum, rank_share`` over all ranked nodes."""
    total = ranks.agg(F.sum("rank")).scalar()
    grouped = (
        _ranked_accounts(ranks, accounts, "lang")
        .groupBy(language_code(F.col("lang")).alias("lang"))
        .agg(F.count(F.lit(1)).alias("n_nodes"), F.sum("rank").alias("rank_sum"))
    )
    return grouped.withColumn("rank_share", F.col("rank_sum") / total)


def spam_rank_share(ranks: DataFrame, accounts: DataFrame) -> DataFrame:
    """``label_group, n_nodes, rank_sum, mean_rank`` for spam, clean and unlabelled nodes."""
    label = F.col("spam_label")
    group = F.when(label, F.lit("spam")).when(~label, F.lit("clean")).otherwise(F.lit("unlabelled"))
    return (
        _ranked_accounts(ranks, accounts, "spam_label")
        .groupBy(group.alias("label_group"))
        .agg(F.count(F.lit(1)).alias("n_nodes"), F.sum("rank").alias("rank_sum"))
        .withColumn("mean_rank", F.col("rank_sum") / F.col("n_nodes"))
    )
