"""Reference SQL, for DuckDB, of what the named queries return.

Each constant is a complete query over the tables registered as views under
their own names (``edge_lines``, ``follow_events``, ``accounts``,
``job_requests``).  The tests compare the Spark queries with these.  The
ranking is written as a recursive CTE: DuckDB accepts an aggregate over the
recursive reference, which Spark's ``WITH RECURSIVE`` does not.
"""

from __future__ import annotations

from followrank.functions.ids import ASCII_WHITESPACE_RUN_RE2, unicode_digit_map

_DIGITS, _ASCII = unicode_digit_map()


def _id_token(tok: str) -> str:
    t = f"translate({tok}, '{_DIGITS}', '{_ASCII}')"
    return f"CASE WHEN regexp_full_match({t}, '[+-]?[0-9]+') THEN TRY_CAST({t} AS BIGINT) END"


# Parsed lines, the graph E, its nodes, sinks, backlinks and the repaired graph G.
GRAPH_CTES = f"""
parsed_tok AS (
    SELECT line_id, file_name, line_no, value,
           regexp_split_to_array(value, '{ASCII_WHITESPACE_RUN_RE2}') AS t
    FROM edge_lines
),
parsed_raw AS (
    SELECT line_id, file_name, line_no, value, {_id_token('t[1]')} AS a, {_id_token('t[2]')} AS b
    FROM parsed_tok
),
parsed AS (
    SELECT line_id, file_name, line_no, value,
           CASE WHEN a IS NOT NULL AND b IS NOT NULL THEN a END AS src,
           CASE WHEN a IS NOT NULL AND b IS NOT NULL THEN b END AS dst,
           (a IS NOT NULL AND b IS NOT NULL) AS valid
    FROM parsed_raw
),
e AS (SELECT DISTINCT src, dst FROM parsed WHERE valid),
v AS (SELECT src AS node FROM e UNION SELECT dst FROM e),
sinks AS (SELECT dst AS node FROM e EXCEPT SELECT src FROM e),
bl AS (SELECT dst AS src, src AS dst FROM e WHERE dst IN (SELECT node FROM sinks)),
g AS (SELECT src, dst FROM e UNION ALL SELECT src, dst FROM bl)
"""

# Clean follow events: both ids, a known action, one row per event id.
CLEAN_EVENTS_CTE = """
clean AS (
    SELECT DISTINCT ON (event_id) event_id, follower_id, followee_id,
           lower(trim(action)) AS action, event_time, arrival_time
    FROM follow_events
    WHERE follower_id IS NOT NULL AND followee_id IS NOT NULL
      AND lower(trim(action)) IN ('follow', 'unfollow')
    ORDER BY event_id
)
"""


def _rank_ctes(graph: str, rules: str, reset: float = 0.15) -> str:
    """CTEs ``w, r, pairs, deltas, stop, final`` for keyed graphs.

    ``graph`` has columns ``k, src, dst``; ``rules`` has ``k, tol, m`` (one row per
    graph key): threshold and round cap.  ``final`` holds ``k, node, rank`` of each
    graph's result round and ``stop`` its index.
    """
    keep = 1.0 - reset
    return f"""
w AS (SELECT k, src, dst, 1.0::DOUBLE / count(*) OVER (PARTITION BY k, src) AS weight FROM {graph}),
r(k, i, node, rank) AS (
    SELECT DISTINCT k, 0, src, 1.0::DOUBLE FROM {graph}
    UNION ALL
    SELECT r.k, r.i + 1, w.dst, {reset}::DOUBLE + {keep}::DOUBLE * sum(r.rank * w.weight)
    FROM r JOIN w ON r.k = w.k AND r.node = w.src
    WHERE r.i < (SELECT max(m) FROM {rules})
    GROUP BY r.k, r.i, w.dst
),
pairs AS (
    SELECT coalesce(n.k, o.k) AS k, coalesce(n.i, o.i + 1) AS i,
           abs(coalesce(n.rank, 0.0) - coalesce(o.rank, 0.0)) AS diff
    FROM (SELECT * FROM r WHERE i >= 1) n
    FULL OUTER JOIN (SELECT * FROM r) o ON n.k = o.k AND n.i = o.i + 1 AND n.node = o.node
),
deltas AS (SELECT k, i, max(diff) AS delta FROM pairs GROUP BY k, i),
stop AS (
    SELECT ru.k,
           CASE WHEN ru.m = 0 THEN 0 ELSE coalesce(
               (SELECT min(s.i) FROM generate_series(1, ru.m) s(i)
                LEFT JOIN deltas dl ON dl.k = ru.k AND dl.i = s.i
                WHERE dl.delta IS NULL OR dl.delta < ru.tol), ru.m) END AS n
    FROM {rules} ru
),
final AS (SELECT r.k, r.node, r.rank FROM r JOIN stop ON r.k = stop.k AND r.i = stop.n)
"""


def _one_graph(graph: str, tol: float, max_iter: int) -> str:
    return f"""
gk AS (SELECT 0 AS k, src, dst FROM {graph}),
rules AS (SELECT 0 AS k, {float(tol)}::DOUBLE AS tol, {int(max_iter)} AS m),
{_rank_ctes('gk', 'rules')}
"""


def _both_modes(tol: float = 30.0, max_iter: int = 25) -> str:
    return f"""
gk AS (SELECT 1 AS k, src, dst FROM g UNION ALL SELECT 0 AS k, src, dst FROM e),
rules AS (SELECT k, {float(tol)}::DOUBLE AS tol, {int(max_iter)} AS m FROM (VALUES (0), (1)) t(k)),
{_rank_ctes('gk', 'rules')},
top_w AS (
    SELECT CAST(row_number() OVER (ORDER BY rank DESC, node) AS INTEGER) AS position, node, rank
    FROM final WHERE k = 1 ORDER BY rank DESC, node LIMIT 10
),
top_wo AS (
    SELECT CAST(row_number() OVER (ORDER BY rank DESC, node) AS INTEGER) AS position, node, rank
    FROM final WHERE k = 0 ORDER BY rank DESC, node LIMIT 10
),
cmp AS (
    SELECT 'common' AS category, position, node FROM top_w WHERE node IN (SELECT node FROM top_wo)
    UNION ALL
    SELECT 'with_backlinks_only', position, node FROM top_w WHERE node NOT IN (SELECT node FROM top_wo)
    UNION ALL
    SELECT 'without_backlinks_only', position, node FROM top_wo WHERE node NOT IN (SELECT node FROM top_w)
)
"""


def _top10(rel: str) -> str:
    return f"""
SELECT CAST(row_number() OVER (ORDER BY rank DESC, node) AS INTEGER) AS position, node, rank
FROM {rel} ORDER BY rank DESC, node LIMIT 10
"""


PARSE_EDGE_LINES_SQL = f"WITH {GRAPH_CTES} SELECT line_id, src, dst, valid FROM parsed"
QUARANTINE_EDGE_LINES_SQL = f"WITH {GRAPH_CTES} SELECT line_id, file_name, line_no, value FROM parsed WHERE NOT valid"
DISTINCT_EDGES_SQL = f"WITH {GRAPH_CTES} SELECT src, dst FROM e"
DUPLICATE_EDGE_REPORT_SQL = (
    f"WITH {GRAPH_CTES} SELECT src, dst, count(*) AS n_lines FROM parsed WHERE valid "
    "GROUP BY src, dst HAVING count(*) >= 2"
)
REVERSE_EDGES_SQL = f"WITH {GRAPH_CTES} SELECT dst AS src, src AS dst FROM e"
FOLLOWER_NODES_SQL = f"WITH {GRAPH_CTES} SELECT DISTINCT src AS node FROM e"
FOLLOWED_NODES_SQL = f"WITH {GRAPH_CTES} SELECT DISTINCT dst AS node FROM e"
VERTICES_SQL = f"WITH {GRAPH_CTES} SELECT node FROM v"
SINKS_SQL = f"WITH {GRAPH_CTES} SELECT node FROM sinks"
UNFOLLOWED_NODES_SQL = f"WITH {GRAPH_CTES} SELECT src AS node FROM e EXCEPT SELECT dst FROM e"
SELF_LOOPS_SQL = f"WITH {GRAPH_CTES} SELECT src AS node FROM e WHERE src = dst"
BACKLINKS_SQL = f"WITH {GRAPH_CTES} SELECT src, dst FROM bl"
ADD_BACKLINKS_SQL = f"WITH {GRAPH_CTES} SELECT src, dst FROM g"
OUT_DEGREES_SQL = f"WITH {GRAPH_CTES} SELECT src AS node, count(*) AS out_degree FROM g GROUP BY src"
IN_DEGREES_SQL = f"WITH {GRAPH_CTES} SELECT dst AS node, count(*) AS in_degree FROM e GROUP BY dst"
TRANSITION_WEIGHTS_SQL = (
    f"WITH {GRAPH_CTES} SELECT src, dst, 1.0::DOUBLE / count(*) OVER (PARTITION BY src) AS weight FROM g"
)
GRAPH_STATS_SQL = f"""WITH {GRAPH_CTES}
SELECT (SELECT count(*) FROM v) AS n_nodes, (SELECT count(*) FROM e) AS n_edges,
       (SELECT count(*) FROM bl) AS n_backlinks"""
DEGREE_DISTRIBUTION_SQL = f"""WITH {GRAPH_CTES},
deg AS (
    SELECT v.node,
           (SELECT count(*) FROM e WHERE e.src = v.node) AS out_degree,
           (SELECT count(*) FROM e WHERE e.dst = v.node) AS in_degree
    FROM v
)
SELECT 'out' AS direction, out_degree AS degree, count(*) AS n_nodes FROM deg GROUP BY out_degree
UNION ALL
SELECT 'in', in_degree, count(*) FROM deg GROUP BY in_degree"""
MUTUAL_FOLLOWS_SQL = f"""WITH {GRAPH_CTES}
SELECT e1.src AS a, e1.dst AS b FROM e e1 JOIN e e2 ON e1.src = e2.dst AND e1.dst = e2.src
WHERE e1.src < e1.dst"""
RECIPROCITY_BY_NODE_SQL = f"""WITH {GRAPH_CTES},
marked AS (
    SELECT e1.src, e1.dst, (e1.src <> e1.dst AND e2.src IS NOT NULL) AS back
    FROM e e1 LEFT JOIN e e2 ON e1.src = e2.dst AND e1.dst = e2.src
)
SELECT src AS node, count(*) AS out_degree, count(*) FILTER (WHERE back) AS mutual,
       (count(*) FILTER (WHERE back))::DOUBLE / count(*) AS reciprocity
FROM marked GROUP BY src"""
SINK_BACKLINK_COUNTS_SQL = f"""WITH {GRAPH_CTES}
SELECT dst AS node, count(*) AS n_backlinks FROM e WHERE dst IN (SELECT node FROM sinks) GROUP BY dst"""
TOP_FOLLOWED_SQL = f"""WITH {GRAPH_CTES},
ind AS (SELECT dst AS node, count(*) AS in_degree FROM e GROUP BY dst)
SELECT CAST(row_number() OVER (ORDER BY in_degree DESC, node) AS INTEGER) AS position, node, in_degree
FROM ind ORDER BY in_degree DESC, node LIMIT 10"""
NODES_WITHOUT_ACCOUNT_SQL = f"""WITH {GRAPH_CTES}
SELECT node FROM v WHERE node NOT IN (SELECT account_id FROM accounts WHERE account_id IS NOT NULL)"""

PAGERANK_SQL = f"WITH RECURSIVE {GRAPH_CTES}, {_one_graph('g', 30.0, 25)} SELECT node, rank FROM final"
PAGERANK_CONVERGED_SQL = f"""WITH RECURSIVE {GRAPH_CTES}, {_one_graph('g', 0.5, 25)}
SELECT node, rank, CAST((SELECT n FROM stop) AS INTEGER) AS rounds FROM final"""
PAGERANK_NO_BACKLINKS_SQL = f"WITH RECURSIVE {GRAPH_CTES}, {_one_graph('e', 30.0, 25)} SELECT node, rank FROM final"
PAGERANK_FIXED_ROUNDS_SQL = f"WITH RECURSIVE {GRAPH_CTES}, {_one_graph('g', 0.0, 5)} SELECT node, rank FROM final"
INITIAL_RANKS_SQL = f"WITH {GRAPH_CTES} SELECT DISTINCT src AS node, 1.0::DOUBLE AS rank FROM g"
RANK_STEP_SQL = f"WITH RECURSIVE {GRAPH_CTES}, {_one_graph('g', 0.0, 2)} SELECT node, rank FROM r WHERE i = 2"
CONTRIBUTIONS_SQL = f"""WITH RECURSIVE {GRAPH_CTES}, {_one_graph('g', 0.0, 1)}
SELECT w.src, w.dst, r.rank * w.weight AS contribution FROM w JOIN r ON r.i = 1 AND r.node = w.src"""
RANK_DELTAS_SQL = f"""WITH RECURSIVE {GRAPH_CTES}, {_one_graph('g', 0.0, 1)}
SELECT coalesce(n.node, o.node) AS node, abs(coalesce(n.rank, 0.0) - coalesce(o.rank, 0.0)) AS delta
FROM (SELECT * FROM r WHERE i = 1) n FULL OUTER JOIN (SELECT * FROM r WHERE i = 0) o ON n.node = o.node"""
MAX_DELTA_SQL = f"""WITH RECURSIVE {GRAPH_CTES}, {_one_graph('g', 0.0, 1)}
SELECT max(abs(coalesce(n.rank, 0.0) - coalesce(o.rank, 0.0))) AS max_delta
FROM (SELECT * FROM r WHERE i = 1) n FULL OUTER JOIN (SELECT * FROM r WHERE i = 0) o ON n.node = o.node"""
TOP_RANKS_SQL = f"WITH RECURSIVE {GRAPH_CTES}, {_one_graph('g', 30.0, 25)} {_top10('final')}"
RANK_EDGE_TABLE_SQL = PAGERANK_SQL
RANK_TRACE_SQL = f"""WITH RECURSIVE {GRAPH_CTES}, {_one_graph('g', 0.5, 25)}
SELECT CAST(i AS INTEGER) AS iteration, node, rank FROM r WHERE i < (SELECT n FROM stop)"""
CONVERGENCE_LOG_SQL = f"""WITH RECURSIVE {GRAPH_CTES}, {_one_graph('g', 0.5, 25)}
SELECT CAST(s.i - 1 AS INTEGER) AS iteration, dl.delta AS max_delta
FROM generate_series(1, (SELECT n FROM stop)) s(i) LEFT JOIN deltas dl ON dl.i = s.i"""

COMPARE_BACKLINK_MODES_SQL = f"WITH RECURSIVE {GRAPH_CTES}, {_both_modes()} SELECT category, position, node FROM cmp"
COMMON_NODES_SQL = f"WITH RECURSIVE {GRAPH_CTES}, {_both_modes()} SELECT position, node FROM cmp WHERE category = 'common'"
EXCLUSIVE_NODES_SQL = f"""WITH RECURSIVE {GRAPH_CTES}, {_both_modes()}
SELECT category AS side, position, node FROM cmp WHERE category <> 'common'"""
COMPARISON_REPORT_SQL = f"""WITH RECURSIVE {GRAPH_CTES}, {_both_modes()},
labels AS (SELECT * FROM (VALUES (1, 'common'), (2, 'with_backlinks_only'), (3, 'without_backlinks_only')) t(line_no, category))
SELECT CAST(l.line_no AS INTEGER) AS line_no,
       l.category || ': ' || coalesce(string_agg(CAST(c.node AS VARCHAR) || ', ', '' ORDER BY c.position), '') AS line
FROM labels l LEFT JOIN cmp c ON c.category = l.category
GROUP BY l.line_no, l.category"""
RANK_LISTING_SQL = f"""WITH RECURSIVE {GRAPH_CTES}, {_one_graph('g', 30.0, 25)},
top AS ({_top10('final')})
SELECT position AS line_no, '(' || CAST(node AS VARCHAR) || ', ' || CAST(rank AS VARCHAR) || ')' AS line FROM top"""
ROUND_SUMMARY_SQL = f"""WITH RECURSIVE {GRAPH_CTES},
gk AS (SELECT 1 AS k, src, dst FROM g UNION ALL SELECT 0 AS k, src, dst FROM e),
rules AS (SELECT k, 0.0::DOUBLE AS tol, 25 AS m FROM (VALUES (0), (1)) t(k)),
{_rank_ctes('gk', 'rules')}
SELECT CASE WHEN k = 1 THEN 'with_backlinks' ELSE 'without_backlinks' END AS mode,
       CAST(i AS INTEGER) AS iteration, count(*) AS n_ranked, sum(rank) AS rank_sum
FROM r GROUP BY k, i"""
RANK_SHIFT_BETWEEN_MODES_SQL = f"""WITH RECURSIVE {GRAPH_CTES}, {_both_modes()}
SELECT coalesce(a.node, b.node) AS node, a.rank AS rank_with, b.rank AS rank_without, a.rank - b.rank AS change
FROM (SELECT node, rank FROM final WHERE k = 1) a FULL OUTER JOIN (SELECT node, rank FROM final WHERE k = 0) b
ON a.node = b.node"""
TOP_K_OVERLAP_SWEEP_SQL = f"""WITH RECURSIVE {GRAPH_CTES}, {_both_modes()},
pos AS (SELECT k, node, row_number() OVER (PARTITION BY k ORDER BY rank DESC, node) AS p FROM final)
SELECT CAST(kk.k AS INTEGER) AS k,
       (SELECT count(*) FROM pos a JOIN pos b ON a.node = b.node AND a.k = 1 AND b.k = 0
        WHERE a.p <= kk.k AND b.p <= kk.k) AS n_common
FROM (VALUES (10), (100), (1000)) kk(k)"""
RANK_PERCENTILES_SQL = f"""WITH RECURSIVE {GRAPH_CTES}, {_one_graph('g', 30.0, 25)},
ordered AS (SELECT rank, row_number() OVER (ORDER BY rank) AS pos, count(*) OVER () AS n FROM final)
SELECT CAST(ps.p AS DOUBLE) AS p, o.rank, o.n AS n_ranked
FROM (VALUES (0.5), (0.9), (0.99), (0.999)) ps(p)
JOIN ordered o ON o.pos = greatest(1, CAST(ceil(CAST(ps.p AS DECIMAL(10, 4)) * o.n) AS BIGINT))"""
TOP_RANKS_WITH_ACCOUNTS_SQL = f"""WITH RECURSIVE {GRAPH_CTES}, {_one_graph('g', 30.0, 25)},
top AS ({_top10('final')})
SELECT t.position, t.node, t.rank, trim(a.handle) AS handle, a.display_name, a.lang
FROM top t LEFT JOIN accounts a ON a.account_id = t.node"""
RANK_BY_LANGUAGE_SQL = f"""WITH RECURSIVE {GRAPH_CTES}, {_one_graph('g', 30.0, 25)},
coded AS (
    SELECT f.rank, split_part(lower(trim(a.lang)), '-', 1) AS c0 FROM final f LEFT JOIN accounts a ON a.account_id = f.node
),
langs AS (SELECT rank, CASE WHEN split_part(c0, '_', 1) IS NULL OR split_part(c0, '_', 1) = '' THEN 'unknown'
                             ELSE split_part(c0, '_', 1) END AS lang FROM coded)
SELECT lang, count(*) AS n_nodes, sum(rank) AS rank_sum, sum(rank) / (SELECT sum(rank) FROM final) AS rank_share
FROM langs GROUP BY lang"""
SPAM_RANK_SHARE_SQL = f"""WITH RECURSIVE {GRAPH_CTES}, {_one_graph('g', 30.0, 25)},
grouped AS (
    SELECT f.rank, CASE WHEN a.spam_label THEN 'spam' WHEN NOT a.spam_label THEN 'clean' ELSE 'unlabelled' END AS label_group
    FROM final f LEFT JOIN accounts a ON a.account_id = f.node
)
SELECT label_group, count(*) AS n_nodes, sum(rank) AS rank_sum, sum(rank) / count(*) AS mean_rank
FROM grouped GROUP BY label_group"""
RANK_HISTORY_MERGE_SQL = f"""WITH RECURSIVE {GRAPH_CTES}, {_both_modes()}
SELECT CASE WHEN k = 1 THEN 'with_backlinks' ELSE 'without_backlinks' END AS run, node, rank FROM final"""

VALIDATE_JOB_REQUESTS_SQL = r"""
WITH a AS (
    SELECT request_id, backlinks, args, len(args) AS n,
           CASE WHEN len(args) >= 1 THEN args[1] END AS t_arg,
           CASE WHEN len(args) >= 2 THEN args[2] END AS c_arg
    FROM job_requests
),
p AS (
    SELECT *,
           CASE WHEN regexp_full_match(t_arg, '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*')
                THEN TRY_CAST(trim(t_arg) AS DOUBLE) END AS t_val,
           CASE WHEN regexp_full_match(c_arg, '[+-]?[0-9]+') THEN TRY_CAST(c_arg AS INTEGER) END AS c_val
    FROM a
),
q AS (
    SELECT *,
           (t_arg IS NULL OR (t_val IS NOT NULL AND isfinite(t_val) AND t_val >= 0)) AND
           (c_arg IS NULL OR (c_val IS NOT NULL AND c_val >= 0)) AS ok
    FROM p
)
SELECT request_id, ok AS valid,
       CASE WHEN ok THEN coalesce(t_val, 30.0) END AS threshold,
       CASE WHEN ok THEN coalesce(c_val, 25) END AS max_iter,
       n >= 3 AS debug, coalesce(backlinks, true) AS backlinks
FROM q"""

CLEAN_FOLLOW_EVENTS_SQL = f"WITH {CLEAN_EVENTS_CTE} SELECT * FROM clean"
LATE_EVENT_REPORT_SQL = f"""WITH {CLEAN_EVENTS_CTE}
SELECT event_id, follower_id, followee_id, action,
       (epoch_us(arrival_time) - epoch_us(event_time)) / 1e6 AS lateness_seconds
FROM clean WHERE epoch_us(arrival_time) - epoch_us(event_time) > 7200000000"""
HOURLY_FOLLOW_ACTIVITY_SQL = f"""WITH {CLEAN_EVENTS_CTE},
kept AS (SELECT *, epoch_us(event_time) // 3600000000 AS h FROM clean
         WHERE epoch_us(arrival_time) - epoch_us(event_time) <= 7200000000)
SELECT make_timestamp(h * 3600000000) AS window_start, make_timestamp((h + 1) * 3600000000) AS window_end,
       count(*) FILTER (WHERE action = 'follow') AS follows,
       count(*) FILTER (WHERE action = 'unfollow') AS unfollows
FROM kept GROUP BY h"""


def _state_sql(before_us: int | None = None) -> str:
    cond = "" if before_us is None else f"WHERE epoch_us(event_time) < {before_us}"
    return f"""
lastev AS (
    SELECT follower_id AS src, followee_id AS dst, action FROM (
        SELECT *, row_number() OVER (PARTITION BY follower_id, followee_id ORDER BY event_time DESC, event_id DESC) AS rn
        FROM clean {cond}
    ) WHERE rn = 1
),
state AS (
    SELECT src, dst FROM e WHERE NOT EXISTS (SELECT 1 FROM lastev l WHERE l.src = e.src AND l.dst = e.dst)
    UNION ALL
    SELECT src, dst FROM lastev WHERE action = 'follow'
)
"""


_AS_OF_US = 1773532800 * 1_000_000  # 2026-03-15 00:00:00 UTC in microseconds
FOLLOW_STATE_UPSERT_SQL = f"WITH {GRAPH_CTES}, {CLEAN_EVENTS_CTE}, {_state_sql()} SELECT src, dst FROM state"
FOLLOW_GRAPH_AS_OF_SQL = f"WITH {GRAPH_CTES}, {CLEAN_EVENTS_CTE}, {_state_sql(_AS_OF_US)} SELECT src, dst FROM state"
FOLLOWER_COUNTS_SQL = f"""WITH {GRAPH_CTES}, {CLEAN_EVENTS_CTE}, {_state_sql()}
SELECT dst AS node, count(*) AS followers FROM state GROUP BY dst"""
_STATE_SINKS = """
st_sinks AS (SELECT dst AS node FROM state EXCEPT SELECT src FROM state),
st_g AS (SELECT src, dst FROM state UNION ALL SELECT dst, src FROM state WHERE dst IN (SELECT node FROM st_sinks))
"""
RERANK_AFTER_EVENTS_SQL = f"""WITH RECURSIVE {GRAPH_CTES}, {CLEAN_EVENTS_CTE}, {_state_sql()}, {_STATE_SINKS},
{_one_graph('st_g', 30.0, 25)} SELECT node, rank FROM final"""
DAILY_TOP_TEN_SQL = f"""WITH RECURSIVE {GRAPH_CTES}, {CLEAN_EVENTS_CTE},
days AS (SELECT CAST(d AS DATE) AS day FROM generate_series(DATE '2026-03-01', DATE '2026-03-31', INTERVAL 1 DAY) t(d)),
lastev AS (
    SELECT day, src, dst, action FROM (
        SELECT days.day, c.follower_id AS src, c.followee_id AS dst, c.action,
               row_number() OVER (PARTITION BY days.day, c.follower_id, c.followee_id
                                  ORDER BY c.event_time DESC, c.event_id DESC) AS rn
        FROM days JOIN clean c ON epoch_us(c.event_time) < epoch_us(CAST(days.day AS TIMESTAMP) + INTERVAL 1 DAY)
    ) WHERE rn = 1
),
state AS (
    SELECT d.day, e.src, e.dst FROM days d CROSS JOIN e
    WHERE NOT EXISTS (SELECT 1 FROM lastev l WHERE l.day = d.day AND l.src = e.src AND l.dst = e.dst)
    UNION ALL
    SELECT day, src, dst FROM lastev WHERE action = 'follow'
),
st_sinks AS (SELECT day, dst AS node FROM state EXCEPT SELECT day, src FROM state),
gk AS (
    SELECT day AS k, src, dst FROM state
    UNION ALL
    SELECT s.day, s.dst, s.src FROM state s JOIN st_sinks k ON k.day = s.day AND k.node = s.dst
),
rules AS (SELECT day AS k, 30.0::DOUBLE AS tol, 25 AS m FROM days),
{_rank_ctes('gk', 'rules')},
ordered AS (SELECT k AS day, node, rank, row_number() OVER (PARTITION BY k ORDER BY rank DESC, node) AS p FROM final)
SELECT CAST(day AS DATE) AS day, CAST(p AS INTEGER) AS position, node, rank FROM ordered WHERE p <= 10"""

INGEST_FOLLOW_EVENTS_SQL = """
SELECT event_id,
       min(CASE WHEN follower_id IS NULL OR followee_id IS NULL THEN 'missing_id'
                WHEN lower(trim(action)) IN ('follow', 'unfollow') THEN 'clean' ELSE 'unknown_action' END) AS outcome,
       count(*) AS deliveries
FROM follow_events GROUP BY event_id"""
PUBLISH_EDGE_LIST_SQL = f"WITH {GRAPH_CTES}, {CLEAN_EVENTS_CTE}, {_state_sql()} SELECT src || ' ' || dst AS line FROM state"
COMPACT_FOLLOW_STATE_SQL = f"""WITH {GRAPH_CTES}, {CLEAN_EVENTS_CTE},
lastev AS (
    SELECT follower_id AS src, followee_id AS dst, action, event_id, event_time FROM clean
    QUALIFY row_number() OVER (PARTITION BY follower_id, followee_id ORDER BY event_time DESC, event_id DESC) = 1
)
SELECT src, dst, coalesce(action = 'follow', true) AS present, event_id AS last_event_id, event_time AS last_event_time
FROM e FULL JOIN lastev USING (src, dst)"""
# Each follow that changes a pair's state, with the next unfollow after it.
FOLLOW_HISTORY_SQL = f"""WITH {GRAPH_CTES}, {CLEAN_EVENTS_CTE},
ev AS (
    SELECT follower_id AS src, followee_id AS dst, event_time, action = 'follow' AS follows FROM clean
    QUALIFY row_number() OVER (PARTITION BY follower_id, followee_id, event_time ORDER BY event_id DESC) = 1
),
states AS (SELECT * FROM ev UNION ALL SELECT src, dst, NULL, true FROM e),
begun AS (
    SELECT * FROM states
    QUALIFY follows AND NOT coalesce(lag(follows) OVER (PARTITION BY src, dst ORDER BY event_time NULLS FIRST), false)
)
SELECT src, dst, CAST(row_number() OVER (PARTITION BY src, dst ORDER BY event_time NULLS FIRST) AS INTEGER) AS period,
       event_time AS valid_from,
       (SELECT min(ev.event_time) FROM ev WHERE ev.src = begun.src AND ev.dst = begun.dst AND NOT ev.follows
        AND (begun.event_time IS NULL OR ev.event_time > begun.event_time)) AS valid_to
FROM begun"""
RANK_CONVERGENCE_BY_MODE_SQL = f"""WITH RECURSIVE {GRAPH_CTES}, {_both_modes(0.0)}
SELECT CAST(i - 1 AS INTEGER) AS iteration, max(delta) FILTER (WHERE k = 1) AS max_delta_with,
       max(delta) FILTER (WHERE k = 0) AS max_delta_without
FROM deltas WHERE i BETWEEN 1 AND 25 GROUP BY i"""
INFLUENCE_CHANGE_REPORT_SQL = f"""WITH RECURSIVE {GRAPH_CTES}, {CLEAN_EVENTS_CTE}, {_state_sql()}, {_STATE_SINKS},
gk AS (SELECT 0 AS k, src, dst FROM g UNION ALL SELECT 1 AS k, src, dst FROM st_g),
rules AS (SELECT k, 0.0::DOUBLE AS tol, 25 AS m FROM (VALUES (0), (1)) t(k)),
{_rank_ctes('gk', 'rules')},
nodes AS (SELECT node FROM v UNION SELECT src FROM state UNION SELECT dst FROM state),
f0 AS (SELECT dst AS node, count(*) AS n FROM e GROUP BY dst),
f1 AS (SELECT dst AS node, count(*) AS n FROM state GROUP BY dst)
SELECT node, r0.rank AS rank_before, r1.rank AS rank_after,
       coalesce(f0.n, 0) AS followers_before, coalesce(f1.n, 0) AS followers_after
FROM nodes LEFT JOIN (SELECT node, rank FROM final WHERE k = 0) r0 USING (node)
LEFT JOIN (SELECT node, rank FROM final WHERE k = 1) r1 USING (node)
LEFT JOIN f0 USING (node) LEFT JOIN f1 USING (node)"""
CLUSTERING_COEFFICIENTS_SQL = f"""WITH {GRAPH_CTES},
links AS (SELECT src AS a, dst AS b FROM e WHERE src <> dst UNION SELECT dst, src FROM e WHERE src <> dst),
near AS (SELECT a AS node, count(*) AS n FROM links GROUP BY a),
closed AS (SELECT x.a AS node, count(*) AS n FROM links x JOIN links y ON x.a = y.a AND x.b < y.b
           JOIN links z ON z.a = x.b AND z.b = y.b GROUP BY x.a)
SELECT node, coalesce(near.n, 0) AS n_neighbours, coalesce(closed.n, 0) AS n_triangles,
       CASE WHEN near.n >= 2 THEN coalesce(closed.n, 0) / (near.n * (near.n - 1) / 2) END AS coefficient
FROM v LEFT JOIN near USING (node) LEFT JOIN closed USING (node)"""


# Query name -> reference SQL.
RECOMMEND_FOLLOWS_SQL = f"""WITH {GRAPH_CTES},
met AS (SELECT a.src AS node, b.dst AS candidate, count(*) AS n_via FROM e a JOIN e b ON a.dst = b.src
        WHERE a.src <> b.dst GROUP BY a.src, b.dst),
placed AS (SELECT node, row_number() OVER (PARTITION BY node ORDER BY n_via DESC, candidate)::INT AS position, candidate, n_via
           FROM met ANTI JOIN e ON e.src = met.node AND e.dst = met.candidate)
SELECT node, position, candidate, n_via FROM placed WHERE position <= 10"""

REFERENCE_SQL = {
    "recommend_follows": RECOMMEND_FOLLOWS_SQL,
    "stream_hourly_follow_activity": HOURLY_FOLLOW_ACTIVITY_SQL,
    "parse_edge_lines": PARSE_EDGE_LINES_SQL,
    "quarantine_edge_lines": QUARANTINE_EDGE_LINES_SQL,
    "ingest_edge_lines": DISTINCT_EDGES_SQL,
    "distinct_edges": DISTINCT_EDGES_SQL,
    "duplicate_edge_report": DUPLICATE_EDGE_REPORT_SQL,
    "reverse_edges": REVERSE_EDGES_SQL,
    "follower_nodes": FOLLOWER_NODES_SQL,
    "followed_nodes": FOLLOWED_NODES_SQL,
    "vertices": VERTICES_SQL,
    "sinks": SINKS_SQL,
    "unfollowed_nodes": UNFOLLOWED_NODES_SQL,
    "self_loops": SELF_LOOPS_SQL,
    "backlinks": BACKLINKS_SQL,
    "add_backlinks": ADD_BACKLINKS_SQL,
    "out_degrees": OUT_DEGREES_SQL,
    "in_degrees": IN_DEGREES_SQL,
    "transition_weights": TRANSITION_WEIGHTS_SQL,
    "graph_stats": GRAPH_STATS_SQL,
    "degree_distribution": DEGREE_DISTRIBUTION_SQL,
    "mutual_follows": MUTUAL_FOLLOWS_SQL,
    "reciprocity_by_node": RECIPROCITY_BY_NODE_SQL,
    "sink_backlink_counts": SINK_BACKLINK_COUNTS_SQL,
    "top_followed": TOP_FOLLOWED_SQL,
    "nodes_without_account": NODES_WITHOUT_ACCOUNT_SQL,
    "pagerank": PAGERANK_SQL,
    "pagerank_converged": PAGERANK_CONVERGED_SQL,
    "pagerank_no_backlinks": PAGERANK_NO_BACKLINKS_SQL,
    "pagerank_fixed_rounds": PAGERANK_FIXED_ROUNDS_SQL,
    "initial_ranks": INITIAL_RANKS_SQL,
    "contributions": CONTRIBUTIONS_SQL,
    "rank_step": RANK_STEP_SQL,
    "rank_deltas": RANK_DELTAS_SQL,
    "max_delta": MAX_DELTA_SQL,
    "top_ranks": TOP_RANKS_SQL,
    "rank_trace": RANK_TRACE_SQL,
    "convergence_log": CONVERGENCE_LOG_SQL,
    "compare_backlink_modes": COMPARE_BACKLINK_MODES_SQL,
    "common_nodes": COMMON_NODES_SQL,
    "exclusive_nodes": EXCLUSIVE_NODES_SQL,
    "comparison_report": COMPARISON_REPORT_SQL,
    "rank_listing": RANK_LISTING_SQL,
    "round_summary": ROUND_SUMMARY_SQL,
    "rank_shift_between_modes": RANK_SHIFT_BETWEEN_MODES_SQL,
    "top_k_overlap_sweep": TOP_K_OVERLAP_SWEEP_SQL,
    "rank_percentiles": RANK_PERCENTILES_SQL,
    "top_ranks_with_accounts": TOP_RANKS_WITH_ACCOUNTS_SQL,
    "rank_by_language": RANK_BY_LANGUAGE_SQL,
    "spam_rank_share": SPAM_RANK_SHARE_SQL,
    "rank_history_merge": RANK_HISTORY_MERGE_SQL,
    "rank_edge_table": RANK_EDGE_TABLE_SQL,
    "validate_job_requests": VALIDATE_JOB_REQUESTS_SQL,
    "clean_follow_events": CLEAN_FOLLOW_EVENTS_SQL,
    "late_event_report": LATE_EVENT_REPORT_SQL,
    "hourly_follow_activity": HOURLY_FOLLOW_ACTIVITY_SQL,
    "follow_state_upsert": FOLLOW_STATE_UPSERT_SQL,
    "follow_graph_as_of": FOLLOW_GRAPH_AS_OF_SQL,
    "rerank_after_events": RERANK_AFTER_EVENTS_SQL,
    "daily_top_ten": DAILY_TOP_TEN_SQL,
    "ingest_follow_events": INGEST_FOLLOW_EVENTS_SQL,
    "publish_edge_list": PUBLISH_EDGE_LIST_SQL,
    "compact_follow_state": COMPACT_FOLLOW_STATE_SQL,
    "follow_history": FOLLOW_HISTORY_SQL,
    "rank_convergence_by_mode": RANK_CONVERGENCE_BY_MODE_SQL,
    "influence_change_report": INFLUENCE_CHANGE_REPORT_SQL,
    "clustering_coefficients": CLUSTERING_COEFFICIENTS_SQL,
}
