"""Checks of loads and the reach of webcasts, on rows whose results are worked out by hand."""

from __future__ import annotations

import datetime as dt

from vidlytics.operators import monitoring, reach

DAY = dt.date(2025, 1, 1)


def test_reports_are_compared_per_video_day(spark):
    at = [dt.datetime(2025, 2, i) for i in (1, 2, 3)]
    summary = spark.createDataFrame(
        [("a", "v", "2025-01-01", 5, at[0]), ("a", "v", "2025-01-01T09", 7, at[1]), ("a", "v", "2025-01-02", None, at[0]),
         ("a", "w", "2025-01-02", 3, at[0]), ("a", "", "2025-01-02", 3, at[0]), ("a", "w", "2025-13-02", 3, at[0])],
        "account_id string, video_id string, date string, video_view long, fetched_at timestamp",
    )
    views = spark.createDataFrame(
        [("a", "v", "2025-01-01", 7, at[0]), ("a", "v", "2025-01-02", 2, at[0]), ("a", "V", "2025-01-02", 9, at[0]), ("a", "v", "2025-02-01", 1, at[2])],
        "account_id string, video string, date string, video_view long, fetched_at timestamp",
    )
    devices = spark.createDataFrame(
        [("a", "w", "2025-01-02", "Mobile", 1, at[0]), ("a", "w", "2025-01-02", None, 2, at[0]), ("a", None, "2025-01-02", "tv", 2, at[0])],
        "account_id string, video_id string, date string, device_type string, video_view long, fetched_at timestamp",
    )
    compared = monitoring.compared_video_days(summary, devices, views)
    got = {(r.report, r.month.month): tuple(r)[3:] for r in monitoring.reconcile_view_reports(compared).collect()}
    assert got == {("views", 1): (2, 1, 1, 1, 7, 9), ("views", 2): (0, 0, 1, 0, 0, 0), ("devices", 1): (1, 2, 0, 0, 3, 3)}
    assert [(r.video_id, r.date.day, r.summary_views, r.report_views) for r in monitoring.differing_video_days(compared).collect()] == [("v", 2, 0, 2)]


def test_days_are_held_against_the_same_weekday(spark):
    views = {0: 10, 7: 20, 14: 90, 21: 4, 28: 15, 35: 0}
    rows = [("A", "w", DAY + dt.timedelta(d), n) for d, n in views.items()] + [("A", "v", DAY + dt.timedelta(14), 90), (None, "v", DAY + dt.timedelta(99), 1)]
    daily = spark.createDataFrame([*rows, ("B", "x", DAY + dt.timedelta(42), 1)], "channel string, video_id string, date date, video_view long")
    found = monitoring.view_alerts(daily).collect()
    got = {(r.date - DAY).days: (r.views, r.usual, r.status, r.top_video_id) for r in found if r.channel == "A"}
    assert sorted(got) == list(range(43))
    assert [got[d] for d in range(0, 43, 7)] == [
        (10, None, "new", "w"), (20, 10.0, "normal", "w"), (180, 15.0, "spike", "v"), (4, 20.0, "drop", "w"),
        (15, 15.0, "normal", "w"), (0, 15.0, "drop", None), (0, 12.5, "missing", None),
    ]
    assert got[1] == (0, None, "missing", None)
    assert [(r.status, r.usual) for r in found if r.channel == "B"] == [("new", None)]


def test_reach_counts_the_recording_from_the_day_of_the_webcast(spark):
    start = dt.datetime(2025, 1, 1, 23)
    webcasts = [("e", "t", "v", start, 10), ("f", "t", "v", start, 0), ("g", "t", "", start, 0), ("h", "t", "v", None, 4), ("i", "t", None, start, 5)]
    attendance = spark.createDataFrame(webcasts, "event_id string, title string, vod_id string, start_date timestamp, attendee_total long")
    days = [(-1, 100), (0, 1), (6, 2), (7, 4), (29, 8), (30, 16), (95, 32)]
    video = spark.createDataFrame([("v", DAY + dt.timedelta(d), n) for d, n in days] + [("", DAY, 7)], "video_id string, date date, views long")
    got = {r.event_id: tuple(r)[3:] for r in reach.webcast_reach(attendance, video, as_of="2025-01-31").collect()}
    assert got == {
        "e": (10, 3, 15, None, 63, 73, 63 * 100 / 73), "f": (0, 3, 15, None, 63, 63, 100.0), "g": (0, 0, 0, None, 0, 0, None),
        "h": (4, None, None, None, None, None, None), "i": (5, 0, 0, None, 0, 5, 0.0),
    }
