"""Whether new follows are returned or withdrawn within a few days, told from the event stream.

The stream is joined with itself by pair of accounts: each follow with the events
on its pair up to ``ANSWER_HOURS`` later.  A follow also meets itself, so it has a row at
once and nothing waits for the watermark; what comes later adds rows.  Spark lets go
of events that can no longer match.  Every batch writes the earliest answers that
it saw to its own folder, which a repeated batch replaces, and readers take the earliest of all.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from followrank.operators.follow_events import usable_follow_events
from followrank.streaming.activity import MAX_SKEW_SECONDS

#: How long a follow waits for an answer, and how late an event may arrive to count.
ANSWER_HOURS, MAX_DELAY_HOURS = 72, 72

ANSWERS = "event_id long, follower_id long, followee_id long, returned_at timestamp, withdrawn_at timestamp"


def _answers(met: DataFrame) -> DataFrame:
    return met.groupBy("event_id", "follower_id", "followee_id").agg(
        F.min("returned_at").alias("returned_at"), F.min("withdrawn_at").alias("withdrawn_at")
    )


def run_returned_follows(
    events: DataFrame, table: str, checkpoint_location: str, answer_hours: int = ANSWER_HOURS, max_delay_hours: int = MAX_DELAY_HOURS
) -> StreamingQuery:
    """Takes a stream of follow events in arrival order until nothing is left, and writes answers to ``table``.

    Events that arrive more than ``max_delay_hours`` after they happened don't count, nor do
    self-follows.  The watermark trails the latest event by that delay and the clock
    skew, so all events that count are ahead of it.
    """
    delay = F.unix_micros("arrival_time") - F.unix_micros("event_time")
    counted = usable_follow_events(events).where((delay <= F.lit(max_delay_hours * 3_600_000_000)) & F.expr("follower_id != followee_id"))
    counted = counted.withWatermark("event_time", f"{max_delay_hours * 3600 + MAX_SKEW_SECONDS} seconds")
    follows = counted.where("action = 'follow'").select("event_id", "follower_id", "followee_id", F.col("event_time").alias("followed_at"))
    later = counted.select(
        F.col("follower_id").alias("actor"), F.col("followee_id").alias("target"), F.col("action").alias("answer"),
        F.col("event_time").alias("answered_at"),
    )
    same_pair = F.expr(
        "least(follower_id, followee_id) = least(actor, target) AND greatest(follower_id, followee_id) = greatest(actor, target)"
        f" AND answered_at >= followed_at AND answered_at <= followed_at + INTERVAL '{answer_hours}' HOUR"
    )
    after = F.col("answered_at") > F.col("followed_at")
    returned = after & (F.col("answer") == "follow") & (F.col("actor") == F.col("followee_id"))
    withdrawn = after & (F.col("answer") == "unfollow") & (F.col("actor") == F.col("follower_id"))
    met = follows.join(later, same_pair).select(
        "event_id", "follower_id", "followee_id",
        F.when(returned, F.col("answered_at")).alias("returned_at"), F.when(withdrawn, F.col("answered_at")).alias("withdrawn_at"),
    )

    def write(batch: DataFrame, epoch_id: int) -> None:
        _answers(batch).write.mode("overwrite").parquet(f"{table}/epoch={epoch_id}")

    return met.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint_location).trigger(availableNow=True).start()


def returned_follows(spark: SparkSession, table: str) -> DataFrame:
    """``event_id, follower_id, followee_id, returned_at, withdrawn_at`` of every follow so far; null without an answer."""
    return _answers(spark.read.schema(ANSWERS).parquet(table))
