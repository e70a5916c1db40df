import os

from conftest import edges_df, lines_df
from pyspark.sql import functions as F

from followrank.operators import approx, graph
from followrank.plans.pipeline import follow_graph, rank
from followrank.settings import SkewPolicy
from followrank.sources.edge_text import valid_edge_rows

F1 = [(1, 2), (1, 3), (2, 4), (3, 1), (3, 4), (3, 5), (5, 1), (5, 4)]


def test_approx_stats_within_two_percent(spark, data_dir):
    tables = os.path.join(data_dir, "sf0.01")
    lines = spark.read.parquet(f"{tables}/edge_lines.parquet")
    exact = graph.graph_stats(follow_graph(spark, tables)).first()
    est = approx.approx_graph_stats(valid_edge_rows(lines)).first()
    for c in ("n_nodes", "n_edges", "n_backlinks"):
        assert abs(est[c] - exact[c]) <= 0.02 * exact[c], c
    n = approx.approx_node_count(valid_edge_rows(lines)).first().n_nodes
    assert abs(n - exact.n_nodes) <= 0.02 * exact.n_nodes


def test_approx_on_repeated_lines(spark):
    lines = lines_df(spark, ["1 2", "1 2", "01 2", "2 3", "3 3", "x"])
    est = approx.approx_graph_stats(valid_edge_rows(lines), policy=SkewPolicy(max_keys=10, min_rows=1)).first()
    assert (est.n_nodes, est.n_edges, est.n_backlinks) == (3.0, 3.0, 0.0)


def test_quantiles_and_heavy_followed(spark):
    e = edges_df(spark, [(i, 0) for i in range(1, 201)] + [(i, i + 1) for i in range(1, 100)])
    q = {r.p: r.in_degree for r in approx.approx_in_degree_quantiles(e).collect()}
    assert q[0.5] == 1 and q[0.999] == 200
    heavy = {r.node for r in approx.approx_top_followed(e).collect()}
    assert 0 in heavy and len(heavy) == 1


def test_spam_scores_rank_spam_above_clean(spark, data_dir):
    from followrank.plans.learning_queries import spam_account_scores
    from pyspark.ml.evaluation import BinaryClassificationEvaluator

    tables = os.path.join(data_dir, "sf0.1")
    scores = spam_account_scores(spark, tables)
    acc = spark.read.parquet(f"{tables}/accounts.parquet")
    held = scores.join(acc, "account_id").where("spam_label IS NOT NULL AND pmod(account_id, 7) = 0")
    held = held.select("spam_score", F.col("spam_label").cast("double").alias("y"))
    assert held.where("y = 1").count() >= 20 and held.where("y = 0").count() >= 20
    auc = BinaryClassificationEvaluator(rawPredictionCol="spam_score", labelCol="y").evaluate(held)
    assert auc >= 0.8
    assert scores.count() == acc.count()
    assert scores.where("spam_score < 0 OR spam_score > 1").count() == 0
