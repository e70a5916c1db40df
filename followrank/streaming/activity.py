"""Hourly follow activity kept from the follow-event stream.

Per micro-batch N the store writes, each under ``epoch=N`` with ``overwrite``:

* ``seen``: ids of the clean events first seen in this batch, by day of the event;
* ``late``: those of them that arrived more than two hours after they happened;
* ``counts``: follows and unfollows per UTC hour of the others.

A redelivered event whose id an earlier epoch has seen is dropped, so a copy
that arrives in a later batch is not counted twice; a replayed epoch is
compared with the same earlier epochs and rewrites the same rows.  Copies have the
same event time, so a batch reads only the ids of the days that it has events of.
The hourly totals are the sums of the per-epoch counts.

``run_windowed_activity`` counts the same with Spark's own streaming state instead,
which forgets an hour once no event that counts can still arrive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from followrank.operators.follow_events import clean_follow_events, hourly_counts, late_events, usable_follow_events, utc_date
from followrank.operators.tables import stored_parts

MAX_DELAY_SECONDS = 7200
# How far the clock of a client may run ahead of the store, with a minute to spare.
MAX_SKEW_SECONDS = 360
SEEN_SCHEMA = "event_id long, epoch long, day date"


class HourlyActivityStore:
    def __init__(self, spark: SparkSession, root: str, max_delay_seconds: int = MAX_DELAY_SECONDS):
        self.spark = spark
        self.root = root.rstrip("/")
        self.max_delay = int(max_delay_seconds)

    def _read(self, part: str) -> DataFrame | None:
        folder = f"{self.root}/{part}"
        return self.spark.read.parquet(folder) if stored_parts(self.spark, folder) else None

    def apply_batch(self, batch: DataFrame, epoch_id: int) -> None:
        clean = clean_follow_events(batch)
        day = utc_date(F.col("event_time")).alias("day")
        if stored_parts(self.spark, f"{self.root}/seen"):
            days = [r["day"] for r in clean.select(day).distinct().collect()]
            seen = self.spark.read.schema(SEEN_SCHEMA).parquet(f"{self.root}/seen")
            seen = seen.where((F.col("epoch") < epoch_id) & F.col("day").isin(days))
            clean = clean.join(seen.select("event_id"), "event_id", "left_anti")
        clean = clean.cache()
        clean.select("event_id", day).write.mode("overwrite").partitionBy("day").parquet(f"{self.root}/seen/epoch={epoch_id}")
        late_events(clean, self.max_delay).write.mode("overwrite").parquet(f"{self.root}/late/epoch={epoch_id}")
        delay = F.unix_micros("arrival_time") - F.unix_micros("event_time")
        kept = clean.where(delay <= F.lit(self.max_delay * 1_000_000))
        hourly_counts(kept).write.mode("overwrite").parquet(f"{self.root}/counts/epoch={epoch_id}")
        clean.unpersist()

    def activity(self) -> DataFrame:
        counts = self._read("counts")
        if counts is None:
            return self.spark.createDataFrame(
                [], "window_start timestamp, window_end timestamp, follows bigint, unfollows bigint"
            )
        return counts.groupBy("window_start", "window_end").agg(
            F.sum("follows").alias("follows"), F.sum("unfollows").alias("unfollows")
        )

    def late(self) -> DataFrame | None:
        late = self._read("late")
        return None if late is None else late.drop("epoch")


def run_activity_stream(events: DataFrame, store: HourlyActivityStore, checkpoint_location: str, *, available_now: bool = True) -> StreamingQuery:
    writer = events.writeStream.foreachBatch(store.apply_batch).option("checkpointLocation", checkpoint_location)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def run_windowed_activity(
    events: DataFrame, table: str, checkpoint_location: str, max_delay_seconds: int = MAX_DELAY_SECONDS
) -> StreamingQuery:
    """Counts follows and unfollows per hour of a stream in arrival order until nothing is left.

    Each batch writes the new totals of the hours that it changed to ``epoch=N`` under
    ``table``; a repeated batch replaces its own folder.  The last hours are there too,
    since no total waits for the watermark.  The watermark trails the latest event time by the
    longest delay that counts and the clock skew.  Any event that counts is ahead of
    it, and a copy of an event it has passed is dropped.
    """
    delay = F.unix_micros("arrival_time") - F.unix_micros("event_time")
    timely = usable_follow_events(events).where(delay <= F.lit(max_delay_seconds * 1_000_000))
    once = timely.withWatermark("event_time", f"{max_delay_seconds + MAX_SKEW_SECONDS} seconds").dropDuplicates(["event_id", "event_time"])

    def write(changed: DataFrame, epoch_id: int) -> None:
        changed.write.mode("overwrite").parquet(f"{table}/epoch={epoch_id}")

    writer = hourly_counts(once).writeStream.outputMode("update").foreachBatch(write)
    return writer.option("checkpointLocation", checkpoint_location).trigger(availableNow=True).start()


def windowed_activity(spark: SparkSession, table: str) -> DataFrame:
    """The latest totals of each hour that ``run_windowed_activity`` wrote to ``table``."""
    written = spark.read.schema("window_start timestamp, window_end timestamp, follows long, unfollows long, epoch long").parquet(table)
    latest = written.groupBy("window_start", "window_end").agg(F.max_by(F.struct("follows", "unfollows"), "epoch").alias("n"))
    return latest.select("window_start", "window_end", "n.follows", "n.unfollows")
