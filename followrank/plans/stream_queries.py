"""Named streaming queries: the follow-event stream on top of the edge table.

Each runs the stream over the ``follow_events`` files of a table folder until
everything available has been processed, then returns the resulting table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from followrank.operators.tables import stored_parts
from followrank.plans.pipeline import follow_graph, rank
from followrank.session import read_table, work_dir
from followrank.streaming.activity import HourlyActivityStore, run_activity_stream, run_windowed_activity, windowed_activity
from followrank.streaming.edge_ingest import EdgeIngestStore, run_line_ingest
from followrank.streaming.follow_state import FollowStateStore, follow_event_stream, run_follow_stream
from followrank.streaming.returned_follows import returned_follows, run_returned_follows

# A stream takes a table that is a single file only through a pattern; these match no other name.
EVENT_TABLE = "{follow_events}.parquet"
LINE_TABLE = "{edge_lines}.parquet"


def _stream(spark: SparkSession, tables_dir: str, name: str, *, counts: bool = False, ranks: bool = False) -> FollowStateStore:
    root = work_dir(spark, name)
    store = FollowStateStore(spark, f"{root}/state")
    store.initialise(follow_graph(spark, tables_dir))
    schema = read_table(spark, tables_dir, "follow_events").schema
    events = follow_event_stream(spark, f"{tables_dir.rstrip('/')}/{EVENT_TABLE}", schema)
    rank_fn = (lambda edges: rank(edges).ranks()) if ranks else None
    query = run_follow_stream(events, store, f"{root}/checkpoint", counts=counts, rank_fn=rank_fn)
    query.awaitTermination()
    return store


def stream_follow_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The follower graph after the whole event stream."""
    return _stream(spark, tables_dir, "follow-stream").state()


def stream_follower_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Follower counts kept up to date per batch of the event stream."""
    return _stream(spark, tables_dir, "follower-counts", counts=True).follower_counts()


def stream_rank_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ranks published after the last batch of the event stream."""
    return _stream(spark, tables_dir, "rank-refresh", ranks=True).latest_ranks()


def hourly_follow_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Follows and unfollows per hour, kept from the event stream; late events go to a side table."""
    root = work_dir(spark, "hourly-activity")
    store = HourlyActivityStore(spark, f"{root}/tables")
    schema = read_table(spark, tables_dir, "follow_events").schema
    events = follow_event_stream(spark, f"{tables_dir.rstrip('/')}/{EVENT_TABLE}", schema)
    run_activity_stream(events, store, f"{root}/checkpoint").awaitTermination()
    return store.activity()


def stream_hourly_follow_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Follows and unfollows per hour, counted by a stream that forgets closed hours."""
    root = work_dir(spark, "windowed-activity")
    schema = read_table(spark, tables_dir, "follow_events").schema
    events = follow_event_stream(spark, f"{tables_dir.rstrip('/')}/{EVENT_TABLE}", schema)
    run_windowed_activity(events, f"{root}/hours", f"{root}/checkpoint").awaitTermination()
    return windowed_activity(spark, f"{root}/hours")


def stream_returned_follows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every new follow, when it was returned and when it was withdrawn within three days."""
    root = work_dir(spark, "returned-follows")
    schema = read_table(spark, tables_dir, "follow_events").schema
    events = follow_event_stream(spark, f"{tables_dir.rstrip('/')}/{EVENT_TABLE}", schema)
    run_returned_follows(events, f"{root}/answers", f"{root}/checkpoint").awaitTermination()
    return returned_follows(spark, f"{root}/answers")


def compact_follow_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The base table after the event log is folded into it: each pair's state and last event."""
    store = _stream(spark, tables_dir, "compact")
    store.compact(max(int(part.removeprefix("epoch=")) for part in stored_parts(spark, f"{store.root}/changes")))
    return store.base()[0]


def stream_ingest_edge_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The distinct edges of the edge lines, taken in as a stream of the table's files."""
    root = work_dir(spark, "edge-ingest")
    lines = spark.readStream.schema(read_table(spark, tables_dir, "edge_lines").schema)
    store = EdgeIngestStore(spark, f"{root}/tables")
    run_line_ingest(lines.parquet(f"{tables_dir.rstrip('/')}/{LINE_TABLE}"), store, f"{root}/checkpoint").awaitTermination()
    return store.edges()
