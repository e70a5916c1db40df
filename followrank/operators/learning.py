"""Models learned from the follow graph: spam scores and follow-back prediction.

Features are per-node graph statistics computed with the same aggregations as
the rest of the library (degrees, returned follows) plus account columns.  The
models are Spark ML logistic regressions, trained and applied as distributed
jobs; nothing is collected to the driver but the fitted coefficients.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from followrank.operators.follow_events import last_pair_events
from followrank.operators.graph import node_degrees, reciprocity_by_node
from followrank.operators.skew import hot_keys, split_semi_join
from followrank.session import checkpointed
from followrank.settings import SkewPolicy


def _log1p(c: str) -> Column:
    return F.log1p(F.coalesce(F.col(c).cast("double"), F.lit(0.0)))


def node_features(edges: DataFrame) -> DataFrame:
    """``node`` with log degrees, returned-follow counts and reciprocity."""
    deg = node_degrees(edges)
    rec = reciprocity_by_node(edges).select("node", "mutual", "reciprocity")
    f = deg.join(rec, "node", "left")
    return f.select(
        "node",
        _log1p("out_degree").alias("log_out"),
        _log1p("in_degree").alias("log_in"),
        _log1p("mutual").alias("log_mutual"),
        F.coalesce("reciprocity", F.lit(0.0)).alias("reciprocity"),
        (_log1p("in_degree") - _log1p("out_degree")).alias("log_in_out_ratio"),
    )


NODE_FEATURES = ("log_out", "log_in", "log_mutual", "reciprocity", "log_in_out_ratio")


def account_features(accounts: DataFrame, edges: DataFrame) -> DataFrame:
    """One row per account: graph features (zero without edges) and account columns."""
    nf = node_features(edges).withColumnRenamed("node", "account_id")
    handle = F.regexp_replace(F.col("handle"), r"(?U)^\s+|\s+$", "")
    newest = accounts.agg(F.max("created_at")).scalar()
    acc = accounts.select(
        "account_id",
        "spam_label",
        F.col("is_protected").cast("double").alias("protected"),
        F.length(handle).cast("double").alias("handle_len"),
        F.length(F.regexp_replace(handle, r"[^0-9]", "")).cast("double").alias("handle_digits"),
        F.col("display_name").isNull().cast("double").alias("no_name"),
        F.col("lang").isNull().cast("double").alias("no_lang"),
        F.log1p(
            F.greatest(F.lit(0.0), (F.unix_seconds(newest) - F.unix_seconds("created_at")) / F.lit(86400.0))
        ).alias("log_age_days"),
    )
    out = acc.join(nf, "account_id", "left")
    return out.fillna(0.0, subset=list(NODE_FEATURES))


ACCOUNT_FEATURES = NODE_FEATURES + ("protected", "handle_len", "handle_digits", "no_name", "no_lang", "log_age_days")


def _pipeline(features, label: str) -> Pipeline:
    return Pipeline(
        stages=[
            VectorAssembler(inputCols=list(features), outputCol="_raw", handleInvalid="keep"),
            StandardScaler(inputCol="_raw", outputCol="_features", withMean=True, withStd=True),
            LogisticRegression(featuresCol="_features", labelCol=label, maxIter=50, regParam=0.01),
        ]
    )


@dataclass
class SpamModel:
    model: PipelineModel

    def score(self, features: DataFrame) -> DataFrame:
        scored = self.model.transform(features)
        return scored.select("account_id", vector_to_array("probability").getItem(1).alias("spam_score"))


def train_spam_model(features: DataFrame, train_filter: Column) -> SpamModel:
    """Fits the spam model on labelled accounts selected by ``train_filter``."""
    train = features.where(F.col("spam_label").isNotNull() & train_filter).withColumn(
        "_label", F.col("spam_label").cast("double")
    )
    return SpamModel(_pipeline(ACCOUNT_FEATURES, "_label").fit(train))


def spam_account_scores(accounts: DataFrame, edges: DataFrame, train_filter: Column | None = None) -> DataFrame:
    """``account_id, spam_score`` for every account, from a model fit on labelled accounts.

    ``train_filter`` selects the labelled accounts to learn from (all by default),
    so a held-out set can judge the scores.
    """
    features = checkpointed(account_features(accounts, edges))
    model = train_spam_model(features, train_filter if train_filter is not None else F.lit(True))
    return model.score(features)


def one_way_follows(edges: DataFrame) -> DataFrame:
    """Edges ``u -> v`` (u != v) whose reverse ``v -> u`` is not an edge; the join is on the pair."""
    back = edges.select(F.col("dst").alias("src"), F.col("src").alias("dst"))
    return edges.where(F.col("src") != F.col("dst")).join(back, ["src", "dst"], "left_anti")


ACCOUNT_COLUMNS = ("protected", "no_name", "account_days")
END_FEATURES = NODE_FEATURES + ACCOUNT_COLUMNS


def follow_back_examples(edges: DataFrame, clean_events: DataFrame, accounts: DataFrame, policy: SkewPolicy = SkewPolicy()) -> DataFrame:
    """One row per one-way follow ``src -> dst`` with features of both ends and the label.

    The label says whether ``dst`` followed ``src`` back in the events (its last
    event on the pair ``dst -> src`` is a follow).  Features are those of the graph
    and of the accounts, 0 where a node has no account.  They are attached by
    joins on ``src`` and on ``dst``; heavily followed nodes are matched by
    broadcast.
    """
    pairs = one_way_follows(edges)
    known = accounts.select(
        F.col("account_id").alias("node"),
        F.col("is_protected").cast("double").alias("protected"),
        F.col("display_name").isNull().cast("double").alias("no_name"),
        (F.unix_seconds("created_at") / F.lit(86400.0)).alias("account_days"),
    )
    nf = node_features(edges).join(known, "node", "left").fillna(0.0, subset=list(ACCOUNT_COLUMNS))
    deg = node_degrees(edges)
    total = edges.count()
    hot_in = hot_keys(deg, ["node"], "in_degree", policy.threshold(total))
    hot_out = hot_keys(deg, ["node"], "out_degree", policy.threshold(total))
    f_src = nf.select(F.col("node").alias("src"), *[F.col(c).alias(f"src_{c}") for c in END_FEATURES])
    f_dst = nf.select(F.col("node").alias("dst"), *[F.col(c).alias(f"dst_{c}") for c in END_FEATURES])
    with_src = split_semi_join(pairs, f_src, ["src"], hot_out.withColumnRenamed("node", "src"), how="inner")
    with_both = split_semi_join(with_src, f_dst, ["dst"], hot_in.withColumnRenamed("node", "dst"), how="inner")
    returned = last_pair_events(clean_events).where("follows").select(
        F.col("dst").alias("src"), F.col("src").alias("dst"), F.lit(1.0).alias("returned")
    )
    return with_both.join(returned, ["src", "dst"], "left").fillna(0.0, subset=["returned"])


PAIR_FEATURES = tuple(f"{end}_{c}" for end in ("src", "dst") for c in END_FEATURES)


def follow_back_scores(examples: DataFrame, train_filter: Column) -> DataFrame:
    """``src, dst, follow_back_score`` for every example, from a model fit on ``train_filter`` rows."""
    model = _pipeline(PAIR_FEATURES, "returned").fit(examples.where(train_filter))
    scored = model.transform(examples)
    return scored.select("src", "dst", vector_to_array("probability").getItem(1).alias("follow_back_score"), "returned")
