"""Named queries that learn from the follow graph."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from followrank.operators import learning
from followrank.operators.follow_events import clean_follow_events
from followrank.plans.pipeline import follow_graph
from followrank.session import read_table, work_dir


def spam_account_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A spam score for every account; accounts with ``account_id % 7 = 0`` are held out of training."""
    accounts = read_table(spark, tables_dir, "accounts")
    return learning.spam_account_scores(accounts, follow_graph(spark, tables_dir), F.pmod("account_id", F.lit(7)) != 0)


def follow_back_prediction(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every one-way follow, the predicted chance that it is returned.

    The label of a one-way follow ``u -> v`` is whether ``v`` followed ``u`` in
    the event stream; a fifth of the pairs (by hash) is held out of training.
    """
    edges = follow_graph(spark, tables_dir)
    clean = clean_follow_events(read_table(spark, tables_dir, "follow_events"))
    examples = work_dir(spark, "follow-back")
    learning.follow_back_examples(edges, clean, read_table(spark, tables_dir, "accounts")).write.parquet(examples)
    held_out = F.pmod(F.xxhash64("src", "dst"), F.lit(5)) == 0
    return learning.follow_back_scores(spark.read.parquet(examples), ~held_out).select("src", "dst", "follow_back_score")
