"""Visits, returning clients, silent intervals and lost late events, with results worked out by hand."""

import datetime as dt

from logtally.operators.activity import dropped_by_watermark, idle_stretches, retention, sessions

START = dt.datetime(2026, 3, 2, 23, 50, tzinfo=dt.timezone.utc)


def at(seconds):
    return START + dt.timedelta(seconds=seconds)


def test_sessions_go_on_at_the_gap_and_over_hours(spark):
    # Made-up visits: client a comes twice, its first visit crosses midnight.
    rows = [
        ("a", at(0), 0, 1, "-", None), ("a", at(1800), 0, 2, "x", "p1"), ("a", at(3600), 0, 3, "x", "p2"), ("a", at(3600), 0, 4, "x", "p1"),
        ("a", at(5401), 0, 5, "y", None), ("", at(7), 1, 1, "z", "p9"),
    ]
    events = spark.createDataFrame(rows, "clientId string, event_time timestamp, partition bigint, offset bigint, referrer string, page string")
    found = {(r["clientId"], r["events"]): tuple(r)[4:] for r in sessions(events).collect()}
    assert found == {("a", 4): (2, "-", "p1", "p1"), ("a", 1): (0, "y", None, None), ("", 1): (1, "z", "p9", "p9")}
    assert sessions(events.limit(0)).count() == 0


def test_retention_counts_clients_once_a_day(spark):
    days = [dt.date(2026, 3, d) for d in (1, 2, 4)]
    rows = [("a", days[0]), ("a", days[0]), ("a", days[2]), ("b", days[0]), ("", days[1])]
    found = {tuple(r) for r in retention(spark.createDataFrame(rows, "clientId string, day date")).collect()}
    assert found == {("2026-03-01", 0, 2, 2, 1.0), ("2026-03-01", 3, 1, 2, 0.5), ("2026-03-02", 0, 1, 1, 1.0)}


def test_idle_stretches_within_and_across_days(spark):
    day = 17_280  # intervals in a day
    busy = spark.createDataFrame([(day - 3,), (day - 3,), (day - 1,), (day + 4,), (day + 5,)], "interval bigint")
    assert sorted(r["intervals"] for r in idle_stretches(busy).collect()) == [1, 4]


def test_only_events_behind_the_watermark_are_dropped(spark):
    # The first batch sets the watermark of the second to 400 s after START.
    rows = [(0, at(1000), at(1000)), (0, at(1000), at(0)), (0, at(1005), at(374)), (0, at(1005), at(375)), (0, at(1005), at(900))]
    events = spark.createDataFrame(rows, "partition bigint, message_time timestamp, event_time timestamp")
    found = {tuple(r)[2:] for r in dropped_by_watermark(events).collect()}
    assert found == {(3, 1), (2, 0)}  # the hour before midnight, and the one after
