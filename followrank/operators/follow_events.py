"""Follow and unfollow events: cleaning, merging into the graph, and activity.

A clean event has both ids, an action that is ``follow`` or ``unfollow`` once
trimmed and lower-cased, and is kept once per ``event_id`` (a redelivery
repeats the whole row).  Events apply in ``(event_time, event_id)`` order, so
for every pair the last event decides and pairs without events keep their
state.  That makes every merge an aggregation by pair -- independent of
arrival order, redeliveries and how the events are batched.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from followrank.operators.accounts import strip_space

EVENT_COLUMNS = ("event_id", "follower_id", "followee_id", "action", "event_time", "arrival_time")
ACTIONS = ("follow", "unfollow")


def normalised_action(c: Column) -> Column:
    return F.lower(strip_space(c))


def _usable(events: DataFrame) -> Column:
    return (
        F.col("follower_id").isNotNull()
        & F.col("followee_id").isNotNull()
        & normalised_action(F.col("action")).isin(*ACTIONS)
    )


def clean_follow_events(events: DataFrame) -> DataFrame:
    """One row per usable event: ``event_id, follower_id, followee_id, action, event_time, arrival_time``."""
    return usable_follow_events(events).dropDuplicates(["event_id"])


def usable_follow_events(events: DataFrame) -> DataFrame:
    """Every delivery of a usable event, copies included, with its action normalised."""
    return events.where(_usable(events).eqNullSafe(True)).select(
        "event_id",
        "follower_id",
        "followee_id",
        normalised_action(F.col("action")).alias("action"),
        "event_time",
        "arrival_time",
    )


def quarantine_follow_events(events: DataFrame) -> DataFrame:
    """Unusable rows with the reason they were set aside."""
    reason = (
        F.when(F.col("follower_id").isNull() | F.col("followee_id").isNull(), F.lit("null id"))
        .otherwise(F.lit("unknown action"))
    )
    return events.where(~_usable(events).eqNullSafe(True)).withColumn("reason", reason)


def event_outcomes(events: DataFrame) -> DataFrame:
    """What became of every event: ``event_id, outcome, deliveries``, one row per event id.

    The outcome is ``clean``, ``missing_id`` or ``unknown_action``; deliveries
    counts the copies, so their sum is the number of rows delivered.
    """
    return events.groupBy("event_id").agg(F.min(_outcome()).alias("outcome"), F.count(F.lit(1)).alias("deliveries"))


def unusable_follow_events(events: DataFrame) -> DataFrame:
    """Each unusable event once, as delivered, with its outcome."""
    return events.withColumn("outcome", _outcome()).where("outcome != 'clean'").dropDuplicates(["event_id"])


def _outcome() -> Column:
    return (
        F.when(F.col("follower_id").isNull() | F.col("followee_id").isNull(), "missing_id")
        .when(normalised_action(F.col("action")).isin(*ACTIONS), "clean")
        .otherwise("unknown_action")
    )


def last_pair_events(clean: DataFrame, before: dt.datetime | Column | None = None) -> DataFrame:
    """Per pair, its deciding event: ``src, dst, follows, event_time, event_id``.

    With ``before``, only events with ``event_time`` before that instant count.
    """
    ev = clean if before is None else clean.where(F.col("event_time") < _instant(before))
    order = F.struct("event_time", "event_id")
    last = ev.groupBy(F.col("follower_id").alias("src"), F.col("followee_id").alias("dst")).agg(
        F.max_by(F.struct("action", "event_time", "event_id"), order).alias("e")
    )
    return last.select(
        "src",
        "dst",
        (F.col("e.action") == "follow").alias("follows"),
        F.col("e.event_time").alias("event_time"),
        F.col("e.event_id").alias("event_id"),
    )


def _instant(t) -> Column:
    return t if isinstance(t, Column) else F.lit(t).cast("timestamp")


def apply_follow_events(edges: DataFrame, clean: DataFrame, before: dt.datetime | Column | None = None) -> DataFrame:
    """The follower graph after the events: ``src, dst`` per pair present at the end.

    The state starts as ``edges`` (distinct).  The join between edges and the
    pairs with events is on the whole pair, which spreads evenly.
    """
    last = last_pair_events(clean, before)
    untouched = edges.select("src", "dst").join(last.select("src", "dst"), ["src", "dst"], "left_anti")
    return untouched.unionByName(last.where("follows").select("src", "dst"))


def follow_periods(edges: DataFrame, clean: DataFrame) -> DataFrame:
    """``src, dst, period, valid_from, valid_to``: every unbroken period in which a pair was followed.

    ``valid_from`` is null for follows in ``edges``, which holds the state before all
    events; ``valid_to`` is null for follows that still stand.  Of a pair's events at
    one instant, the one with the largest id counts.  Only changes of state begin
    or end a period.
    """
    known = clean.groupBy(F.col("follower_id").alias("src"), F.col("followee_id").alias("dst"), "event_time").agg(
        F.max_by(F.col("action") == "follow", "event_id").alias("follows")
    )
    initial = edges.select("src", "dst", F.lit(None).cast("timestamp").alias("event_time"), F.lit(True).alias("follows"))
    in_time = Window.partitionBy("src", "dst").orderBy(F.col("event_time").asc_nulls_first())
    changes = (
        initial.unionByName(known)
        .withColumn("before", F.lag("follows", 1, False).over(in_time))
        .where(F.col("follows") != F.col("before"))
    )
    # Changes alternate between follow and unfollow, beginning with a follow.
    return (
        changes.withColumn("valid_to", F.lead("event_time").over(in_time))
        .withColumn("period", F.ceil(F.row_number().over(in_time) / 2).cast("int"))
        .where("follows")
        .select("src", "dst", "period", F.col("event_time").alias("valid_from"), "valid_to")
    )


def late_events(clean: DataFrame, max_delay_seconds: int = 7200) -> DataFrame:
    """Clean events that arrived more than ``max_delay_seconds`` after they happened."""
    lateness = (F.unix_micros("arrival_time") - F.unix_micros("event_time")) / F.lit(1e6)
    return (
        clean.select("event_id", "follower_id", "followee_id", "action", lateness.alias("lateness_seconds"))
        .where(F.col("lateness_seconds") > max_delay_seconds)
    )


def hourly_activity(clean: DataFrame, max_delay_seconds: int = 7200) -> DataFrame:
    """Follows and unfollows per UTC hour of event time, late events left out."""
    delay = F.unix_micros("arrival_time") - F.unix_micros("event_time")
    kept = clean.where(delay <= F.lit(max_delay_seconds * 1_000_000))
    return hourly_counts(kept)


def hourly_counts(kept: DataFrame) -> DataFrame:
    w = F.window("event_time", "1 hour")
    return kept.groupBy(w.alias("w")).agg(
        F.count_if(F.col("action") == "follow").alias("follows"),
        F.count_if(F.col("action") == "unfollow").alias("unfollows"),
    ).select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "follows", "unfollows")


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def daily_graphs(edges: DataFrame, clean: DataFrame, first_day: dt.date, n_days: int) -> DataFrame:
    """``day, src, dst``: the graph at the end of each of ``n_days`` days from ``first_day``.

    A pair's state at the end of day d is its last event up to that day, carried
    forward with a window over at most ``n_days`` rows per pair; pairs without
    events are present on every day they were in ``edges``.
    """
    days = F.sequence(F.lit(first_day), F.date_add(F.lit(first_day), n_days - 1))
    last_day = first_day + dt.timedelta(days=n_days - 1)
    ev = clean.where(utc_date(F.col("event_time")) <= F.lit(last_day))
    eff_day = F.greatest(utc_date(F.col("event_time")), F.lit(first_day))
    order = F.struct("event_time", "event_id")
    per_day = ev.groupBy(
        F.col("follower_id").alias("src"), F.col("followee_id").alias("dst"), eff_day.alias("day")
    ).agg(F.max_by(F.col("action") == "follow", order).alias("follows"))
    touched = per_day.select("src", "dst").distinct()
    initial = edges.select("src", "dst", F.lit(True).alias("initial")).join(touched, ["src", "dst"], "right")
    grid = initial.select("src", "dst", F.coalesce("initial", F.lit(False)).alias("initial"), F.explode(days).alias("day"))
    carried = grid.join(per_day, ["src", "dst", "day"], "left").withColumn(
        "state",
        F.last("follows", ignorenulls=True).over(Window.partitionBy("src", "dst").orderBy("day")),
    )
    changed = carried.where(F.coalesce("state", "initial")).select("day", "src", "dst")
    untouched = edges.select("src", "dst").join(touched, ["src", "dst"], "left_anti")
    return untouched.select(F.explode(days).alias("day"), "src", "dst").unionByName(changed)
