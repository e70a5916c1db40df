import datetime as dt

from followrank.operators.follow_events import apply_follow_events, clean_follow_events
from followrank.operators.graph import in_degrees
from followrank.streaming.edge_ingest import EdgeIngestStore, run_edge_ingest

UTC = dt.timezone.utc
SCHEMA = (
    "event_id long, follower_id long, followee_id long, action string, event_time timestamp, "
    "arrival_time timestamp, client string"
)


def t(day, hour=0):
    return dt.datetime(2026, 3, day, hour, tzinfo=UTC)


# Made-up follow events, in three arrival files.
FILES = [
    [(1, 1, 2, "unfollow", t(2), t(2)), (2, 3, 4, "follow", t(3), t(3)), (3, 5, 6, "unfollow", t(9), t(9))],
    [(2, 3, 4, "follow", t(3), t(3)), (4, 5, 6, "follow", t(8), t(10)), (5, 6, 5, "follow", t(10), t(10))],
    [(6, 3, 4, "Unfollow", t(11), t(11)), (7, None, 4, "follow", t(11), t(11)), (8, 2, 1, "follow", t(12), t(12))],
]


def write_events(spark, folder, i):
    rows = [(*r, "web") for r in FILES[i]]
    spark.createDataFrame(rows, SCHEMA).coalesce(1).write.mode("overwrite").parquet(f"{folder}/batch-{i}")


def test_edge_ingest_stream_appends_only_new_edges(spark, tmp_path):
    incoming = tmp_path / "in"
    (incoming / "a").mkdir(parents=True)
    (incoming / "a" / "part-0.txt").write_text("1 2\n2 3\nbad\n1 2\n")
    (incoming / "a" / "part-1.txt").write_text("3\t1\n")
    store = EdgeIngestStore(spark, str(tmp_path / "tables"), str(incoming))
    ckpt = str(tmp_path / "ckpt")
    run_edge_ingest(spark, str(incoming), store, ckpt, max_files_per_trigger=1).awaitTermination()
    (incoming / "b.txt").write_text("001 2\n4 1\n\n")
    run_edge_ingest(spark, str(incoming), store, ckpt, max_files_per_trigger=1).awaitTermination()
    rows = sorted(tuple(r) for r in store.edges().collect())
    assert rows == [(1, 2), (2, 3), (3, 1), (4, 1)]
    q = store.quarantine().collect()
    assert sorted((r.file_name, r.line_no) for r in q) == [("a/part-0.txt", 3), ("b.txt", 3)]
