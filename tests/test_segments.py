"""Reports over many groupings, on rows whose results are worked out by hand."""

from __future__ import annotations

import datetime as dt

from vidlytics.operators import segments

COLUMNS = (
    "account_id string, video_id string, date date, channel string, division string, region string, video_content_type string, "
    "name string, cf_video_owner_email string, video_view long, video_impression long, video_seconds_viewed long, "
    "views_desktop long, views_mobile long, views_tablet long, views_other long, video_engagement_1 double, "
    "video_engagement_25 double, video_engagement_50 double, video_engagement_75 double, video_engagement_100 double"
)


def _rows(spark, *rows):
    """Rows of (video, day, channel, division, content type, views, completions); a view lasts a minute on a desktop."""
    return spark.createDataFrame(
        [("a", v, dt.date.fromisoformat(day), ch, div, None, kind, f"title {v}", f"{v}@example.org", n, 2 * n, 60 * n,
          n, 0, 0, 0, *[float(m)] * 5) for v, day, ch, div, kind, n, m in rows],
        COLUMNS,
    )


def test_cube_keeps_null_values_apart_from_subtotals(spark):
    daily = _rows(
        spark, ("v", "2025-01-01", "A", None, None, 2, 1), ("v", "2025-01-02", "A", "D", None, 4, 3),
        ("w", "2025-01-02", None, "D", None, 6, 5), ("w", "2025-01-03", "A", "D", None, 0, 0),
    )
    cube = {(r.level, r.day and r.day.day, r.channel, r.division): r for r in segments.audience_cube(daily).collect()}
    assert len({k[0] for k in cube}) == 16
    total = cube["all", None, None, None]
    assert (total.videos, total.views, total.watch_hours, total.desktop, total.completed) == (2, 12, 0.2, 100.0, 3.0)
    assert {k[2]: r.views for k, r in cube.items() if k[0] == "channel"} == {"A": 6, None: 6}
    assert {k[2:]: r.videos for k, r in cube.items() if k[0] == "channel,division"} == {("A", None): 1, ("A", "D"): 1, (None, "D"): 1}
    for level in {k[0] for k in cube}:
        assert sum(r.views for k, r in cube.items() if k[0] == level) == 12
    assert segments.audience_cube(daily.limit(0)).collect() == []


def test_only_large_named_channels_can_be_weak(spark):
    star = _rows(
        spark, ("v", "2025-01-01", "A", None, "Training", 100, 50), ("w", "2025-01-01", "B", None, None, 90, 9),
        ("x", "2025-01-01", "Lobby Loop", None, None, 900, 900), ("y", "2025-01-01", None, None, None, 80, 0),
        ("z", "2025-01-01", "C", None, None, 1, 0),
    )
    got = {(r.dimension, r.segment): r for r in segments.segment_benchmarks(star, top=2).collect()}
    assert {k[1]: r.weak for k, r in got.items() if k[0] == "channel"} == {"A": False, "B": True, "Lobby Loop": None, None: None, "C": None}
    a = got["channel", "A"]
    assert (a.completion, a.completion_gap, a.play_rate, a.play_rate_gap, a.minutes_per_view) == (50.0, 2.0, 50.0, 12.0, 1.0)
    assert got["overall", "all"].view_share == 100.0 and got["overall", "all"].views == 1171
    assert got["division", None].views == 1171


def test_programs_are_held_against_the_other_videos_of_their_quarter(spark):
    daily = _rows(
        spark, ("v", "2025-01-01", "A", None, "Training", 10, 6), ("v", "2025-03-31", "A", None, "Training", 10, 8),
        ("w", "2025-02-01", "A", None, "Compliance", 20, 10), ("x", "2025-02-01", "A", None, None, 40, 10),
        ("y", "2025-04-01", "A", None, "Quarterly Results", 5, 5), ("z", "2025-02-01", "Lobby Loop", None, None, 9, 9),
        ("v", "2025-05-02", "A", None, "Training", 10, 0),
    )
    videos = segments.program_videos(daily, as_of="2025-05-20")
    got = {(r.program, r.quarter.month): tuple(r)[2:] for r in segments.program_review(videos).collect()}
    assert got == {
        ("training", 1): (2, 40, 50.0, 60.0, 25.0, 35.0, 1),
        ("results", 4): (1, 5, 100.0, 100.0, None, None, None),
    }
    late = segments.training_below_target(videos).collect()
    assert [(r.video_id, r.completion, r.owner_email) for r in late] == [("w", 50.0, "w@example.org")]


def test_cube_counts_a_video_once_per_group_without_grouping_by_video(spark):
    daily = _rows(
        spark, ("v", "2025-01-01", "A", "D", None, 1, 1), ("v", "2025-01-01", "B", "D", None, 1, 1),
        ("v", "2025-01-02", "B", "E", None, 1, 1), ("w", "2025-01-01", "B", None, None, 1, 1),
    )
    cube = segments.audience_cube(daily)
    videos = {(r.level, r.day and r.day.day, r.channel, r.division): r.videos for r in cube.collect()}
    assert videos["all", None, None, None] == 2 and videos["division", None, None, "D"] == 1
    assert videos["day", 1, None, None] == 2 and videos["channel", None, "B", None] == 2
    grouped = [x for x in cube._jdf.queryExecution().executedPlan().toString().splitlines() if "Aggregate(key" in x]
    assert grouped and not any("video_id" in x.split("functions=")[0] for x in grouped)
