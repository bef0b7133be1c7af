"""Comparison of catalog extracts, webcast tables and title topics on rows whose results are worked out by hand."""

from __future__ import annotations

import math

import pytest

from vidlytics.operators import portal, quality

EXTRACT = "account_id string, video_id string, name string, tags array<string>, dt_last_viewed string"


@pytest.fixture(scope="module")
def extracts(spark):
    left = [("a", "1", " Town Hall", ["x", "Y"], "2025-01-01"), ("a", "2", None, None, None), ("a", "3", "only", [], "2025-01-01"), ("b", "1", "b", [], None)]
    right = [("a", "1", "town hall", ["y", "x", "x"], "2025-01-02T10:00"), ("a", "2", "new", ["z"], "2025-01-03"), ("c", "9", "other", [], None)]
    return spark.createDataFrame(left, EXTRACT), spark.createDataFrame(right, EXTRACT)


def test_extracts_differ_in_keys_cells_and_dates(extracts):
    keys = {tuple(r) for r in quality.diff_keys(*extracts).collect()}
    assert keys == {("a", "3", "left", "only"), ("b", "1", "left", "b"), ("c", "9", "right", "other")}
    cells = {(r.video_id, r.column, r.left_value, r.right_value) for r in quality.diff_values(*extracts).collect()}
    assert cells == {("2", "name", None, "new"), ("2", "tags", None, "z")}
    dates = {(r.account_id, r.video_id): r.status for r in quality.diff_last_viewed(*extracts).collect()}
    assert dates == {("a", "1"): "different", ("a", "2"): "right_only", ("a", "3"): "left_only", ("b", "1"): "left_only", ("c", "9"): "right_only"}


def test_the_summary_adds_up_to_its_total(extracts):
    got = {r.account_id: tuple(r)[1:] for r in quality.diff_summary(*extracts).collect()}
    assert got == {
        "a": (3, 2, 2, 1, 2, "differences"), "b": (1, 0, 0, 0, 0, "missing_right"),
        "c": (0, 1, 0, 0, 0, "missing_left"), "TOTAL": (4, 3, 2, 1, 2, None),
    }


@pytest.fixture(scope="module")
def attendance(spark):
    webcasts = spark.createDataFrame(
        [("e", "t", "v", "u", "2025-01-01T10:00:00Z", None, 3), ("f", "t", None, "u", "soon", None, None)],
        "id string, title string, linked_video_id string, event_url string, start_date string, end_date string, attendee_count int",
    )
    sessions = spark.createDataFrame(
        [("e", " APAC", "Chrome", "PC", "1:00:05"), ("e", None, "Safari", "Mobile", "x"), ("e", "APAC", "Edge", None, "0:01:00"), ("g", "EMEA", None, None, None)],
        "event_id string, zone string, browser string, device_type string, viewing_time string",
    )
    return webcasts, sessions, portal.webcast_attendance(webcasts, sessions)


def test_unstored_webcasts_are_new_or_failed(spark, attendance):
    webcasts, sessions, _ = attendance
    nothing = spark.createDataFrame([], "event_id string")
    assert {r.event_id: r.status for r in portal.new_webcasts(webcasts, nothing, sessions).collect()} == {"e": "new", "f": "failed"}
    stored = spark.createDataFrame([("e",)], "event_id string")
    assert [r.event_id for r in portal.new_webcasts(webcasts, stored, sessions).collect()] == ["f"]


def test_webcast_counts_become_long_rows(spark, attendance):
    video = spark.createDataFrame([], "video_id string, date date").selectExpr(
        "video_id", "date", "0L duration", "current_timestamp() last_viewed", "current_timestamp() when_published", "0L views",
        *[f"0L {c}" for c in (*portal.VIDEO_DEVICE_COLUMNS, *portal.VIDEO_BROWSER_COLUMNS)],
    )
    rows = portal.unpivot_webcast_dimensions(portal.merge_webcast_video(attendance[2], video)).collect()
    assert {r.event_id for r in rows} == {"e"} and all(r.v_views is None for r in rows)
    counts = sorted(r.attendee_total for r in rows)
    assert counts == [1] * 7 + [2]  # three sessions in each family: two and one in a zone, the others one by one
    assert {(r.label, r.attendee_total) for r in rows if r.attendee_total == 2} == {("apac", 2)}


def test_ranges_are_dealt_out_before_they_become_days(spark):
    pairs = "array<struct<key string, value long>>"
    stats = spark.createDataFrame([], f"video_id string, range_start string, total_views_by_day {pairs}, device_counts {pairs}, browser_counts {pairs}")
    videos = spark.createDataFrame([], "id string, title string, duration long, comment_count long, score double, when_uploaded string, "
                                   "last_viewed string, when_published string, uploaded_by string, tags array<string>, playback_url string")
    plan = portal.portal_video_daily(videos, stats)._jdf.queryExecution().analyzed().toString()
    assert "Repartition" in plan[plan.index("Generate") :]  # what comes later in the text runs first


def test_recordings_take_the_totals_of_their_first_day(spark):
    columns = (*portal.VIDEO_DEVICE_COLUMNS, *portal.VIDEO_BROWSER_COLUMNS)
    days = [("v", "2025-01-02", 5, 9), ("v", "2025-01-01", 1, None), ("w", "2025-01-03", 2, 7)]
    video = spark.createDataFrame(days, "video_id string, day string, views long, n long").selectExpr(
        "video_id", "date(day) date", "views", "1L duration", "timestamp(day) last_viewed", "timestamp(day) when_published", *[f"n {c}" for c in columns],
    )
    stats = portal.recorded_video_stats(video)
    assert {r.video_id: (r.v_views, r.v_device_desktop, r.v_browser_other) for r in stats.collect()} == {"v": (6, None, None), "w": (2, 7, 7)}
    assert "SortAggregate" not in stats._jdf.queryExecution().executedPlan().toString()  # which would hold all daily rows of a task


def test_attendance_counts_events_without_a_topic(spark, attendance):
    labels = spark.createDataFrame([("e", "Strategy")], "event_id string, category string")
    got = {(r.zone, r.category): (r.attendees, r.events) for r in portal.attendance_by_zone_category(attendance[2], labels).collect()}
    assert len(got) == 10
    assert got["apac", "Strategy"] == (2, 1) and got["other", "Strategy"] == (1, 1) and got["apac", "Uncategorized"] == (0, 1)
