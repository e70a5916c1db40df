"""Each named query against its DuckDB reference SQL on the small tables."""

import os

import pytest
from compare import duckdb_result, same_rows

from followrank.plans import event_queries, graph_queries, jobs, rank_queries, stream_queries
from followrank.plans.reference_sql import REFERENCE_SQL

MODULES = (graph_queries, rank_queries, event_queries, jobs, stream_queries)
ALIASES = {"validate_job_requests": jobs.validate_requests}
# Compared by the numbers they hold: the text of a rank depends on summation order.
TEXT_OF_NUMBERS = {"rank_listing"}
# Slower ones run only on the smallest tables.
ODD_TABLES = ("parse_edge_lines", "quarantine_edge_lines", "distinct_edges", "sinks", "backlinks", "graph_stats",
              "degree_distribution", "reciprocity_by_node", "pagerank", "pagerank_no_backlinks", "clean_follow_events",
              "follow_state_upsert", "late_event_report", "hourly_follow_activity", "rank_by_language",
              "top_ranks_with_accounts", "nodes_without_account", "validate_job_requests", "ingest_follow_events",
              "follow_history", "compact_follow_state", "publish_edge_list", "influence_change_report",
              "rank_convergence_by_mode", "clustering_coefficients")


def query(name):
    if name in ALIASES:
        return ALIASES[name]
    for m in MODULES:
        if hasattr(m, name):
            return getattr(m, name)
    raise KeyError(name)


def check(spark, tables, name):
    got = query(name)(spark, tables).toPandas()
    ref = duckdb_result(tables, REFERENCE_SQL[name])
    if name in TEXT_OF_NUMBERS:
        got["line"] = got["line"].str.extract(r", (.*)\)")[0].astype(float)
        ref["line"] = ref["line"].str.extract(r", (.*)\)")[0].astype(float)
    why = same_rows(got, ref)
    assert why is None, why


@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
def test_small_tables(spark, data_dir, name):
    check(spark, os.path.join(data_dir, "sf0.001"), name)


@pytest.mark.parametrize("name", ODD_TABLES)
def test_odd_tables(spark, data_dir, name):
    check(spark, os.path.join(data_dir, "odd"), name)
