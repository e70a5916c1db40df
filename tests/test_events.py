import datetime as dt

from conftest import edges_df

from followrank.operators import follow_events as fe

UTC = dt.timezone.utc


def t(day, hour=0, minute=0):
    return dt.datetime(2026, 3, day, hour, minute, tzinfo=UTC)


def events_df(spark, rows):
    # Made-up follow events for the test: (event_id, follower, followee, action, event_time, arrival_time).
    return spark.createDataFrame(
        [(i, a, b, act, et, at, "web") for i, a, b, act, et, at in rows],
        "event_id long, follower_id long, followee_id long, action string, event_time timestamp, "
        "arrival_time timestamp, client string",
    )


ROWS = [
    (1, 1, 2, "unfollow", t(2, 1), t(2, 1)),
    (2, 3, 4, " Follow", t(3, 1), t(3, 1)),
    (2, 3, 4, " Follow", t(3, 1), t(3, 1)),  # redelivered copy
    (3, 3, 4, "UNFOLLOW ", t(5, 1), t(5, 2)),
    (4, 5, 6, "follow", t(10, 1), t(13, 1)),  # three days late
    (5, 5, 6, "unfollow", t(9, 1), t(9, 1)),  # older than event 4, arrived earlier
    (6, 7, 7, "follow", t(20, 1), t(20, 1)),  # self-follow is kept
    (7, None, 2, "follow", t(4, 1), t(4, 1)),
    (8, 8, 9, "mute", t(4, 1), t(4, 1)),
    (9, 8, 9, None, t(4, 1), t(4, 1)),
    (10, 2, 3, "follow", t(16, 0), t(15, 23, 56)),  # arrives before it happened
]


def test_clean_and_quarantine(spark):
    ev = events_df(spark, ROWS)
    clean = fe.clean_follow_events(ev).orderBy("event_id").collect()
    assert [r.event_id for r in clean] == [1, 2, 3, 4, 5, 6, 10]
    assert {r.action for r in clean} == {"follow", "unfollow"}
    assert sorted(r.event_id for r in fe.quarantine_follow_events(ev).collect()) == [7, 8, 9]


def test_apply_events_last_event_decides(spark):
    e = edges_df(spark, [(1, 2), (2, 1), (9, 9)])
    clean = fe.clean_follow_events(events_df(spark, ROWS))
    state = sorted((r.src, r.dst) for r in fe.apply_follow_events(e, clean).collect())
    assert state == [(2, 1), (2, 3), (5, 6), (7, 7), (9, 9)]
    as_of = sorted((r.src, r.dst) for r in fe.apply_follow_events(e, clean, before=t(4)).collect())
    assert as_of == [(2, 1), (3, 4), (9, 9)]


def test_late_events_and_hourly_counts(spark):
    clean = fe.clean_follow_events(events_df(spark, ROWS))
    late = fe.late_events(clean).collect()
    assert [(r.event_id, r.lateness_seconds) for r in late] == [(4, 3 * 86400.0)]
    hours = {r.window_start: (r.follows, r.unfollows) for r in fe.hourly_activity(clean).collect()}
    assert len(hours) == 6
    assert hours[dt.datetime(2026, 3, 5, 1)] == (0, 1)


def test_daily_graphs_match_as_of(spark):
    e = edges_df(spark, [(1, 2), (2, 1), (9, 9)])
    clean = fe.clean_follow_events(events_df(spark, ROWS)).cache()
    per_day = fe.daily_graphs(e, clean, dt.date(2026, 3, 1), 31).collect()
    for day in (1, 2, 3, 9, 10, 20, 31):
        expected = sorted((r.src, r.dst) for r in fe.apply_follow_events(e, clean, before=t(day) + dt.timedelta(days=1)).collect())
        got = sorted((r.src, r.dst) for r in per_day if r.day == dt.date(2026, 3, day))
        assert got == expected, day
