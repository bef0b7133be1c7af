"""Operators on small hand-built tables, including odd rows (NULLs, repeats, bad dates)."""

from __future__ import annotations

import datetime as dt
import json
import random
import statistics

import pytest
from pyspark.sql import functions as F
from vidlytics.operators import incremental as inc
from vidlytics.operators import reports as rp
from vidlytics.operators.catalog import last_viewed
from vidlytics.operators.facts import (
    DIMENSION_COLUMNS,
    STAR_FACT_COLUMNS,
    device_pivot,
    latest_video_metadata,
    star_facts,
    star_join,
    star_rows,
)
from vidlytics.operators.portal import webcast_attendance
from vidlytics.operators.stats import exact_median

T0 = dt.datetime(2025, 1, 1)
T1 = dt.datetime(2025, 2, 1)


def _funnel_rows(spark):
    cols = "channel string, video_view bigint, video_engagement_1 double, video_engagement_25 double, " \
           "video_engagement_50 double, video_engagement_75 double, video_engagement_100 double"
    return spark.createDataFrame(
        [
            ("A", 400, 390.0, 300.0, 240.0, 180.0, 140.0),
            ("A", 600, 590.0, 450.0, 360.0, 270.0, 210.0),
            ("A", 0, 5.0, 5.0, 5.0, 5.0, 5.0),  # not viewed: ignored
            (None, 10, 0.0, 0.0, 0.0, 0.0, 0.0),  # NULL channel is its own group; started 0
        ],
        cols,
    )


def test_engagement_funnel_worked_example(spark):
    rows = {r.channel: r for r in rp.engagement_funnel(_funnel_rows(spark)).collect()}
    a = rows["A"]
    assert (a.views, a.started, a.p50, a.completed, a.retention_ratio) == (1000, 98.0, 60.0, 35.0, 35.7)
    assert rows[None].views == 10
    assert rows[None].retention_ratio is None


def test_engagement_funnel_exclude_keeps_null_channel(spark):
    out = rp.engagement_funnel(_funnel_rows(spark), exclude=["A"]).collect()
    assert [r.channel for r in out] == [None]


def test_upsert_later_wins_and_is_idempotent(spark):
    schema = "k string, d date, v bigint, note string, fetched timestamp"
    target = spark.createDataFrame(
        [("a", dt.date(2025, 1, 1), 1, "old", T0), ("b", dt.date(2025, 1, 1), 5, "keep", T0)], schema
    )
    updates = spark.createDataFrame(
        [("a", dt.date(2025, 1, 1), 2, None, T1), ("c", dt.date(2025, 1, 2), 7, "new", T1),
         ("b", dt.date(2025, 1, 1), 9, "stale", dt.datetime(2024, 12, 1))],
        schema,
    )
    once = inc.upsert(target, updates, ["k", "d"], "fetched")
    twice = inc.upsert(once, updates, ["k", "d"], "fetched")
    got = sorted(tuple(r) for r in once.collect())
    assert got == sorted([
        ("a", dt.date(2025, 1, 1), 2, None, T1),  # whole row replaced, NULL included
        ("b", dt.date(2025, 1, 1), 5, "keep", T0),  # older update loses
        ("c", dt.date(2025, 1, 2), 7, "new", T1),
    ])
    assert sorted(tuple(r) for r in twice.collect()) == got


def test_merge_shards_shard_beats_target(spark):
    schema = "k string, v bigint"
    target = spark.createDataFrame([("a", 1), ("b", 2)], schema)
    s1 = spark.createDataFrame([("a", 10), ("c", 30)], schema)
    s2 = spark.createDataFrame([("a", 100)], schema)
    got = dict(inc.merge_shards(target, [s1, s2], ["k"]).collect())
    assert got == {"a": 100, "b": 2, "c": 30}


def test_device_pivot_folds_labels_and_keeps_latest_fetch(spark):
    schema = "account_id string, video_id string, date string, device_type string, video_view bigint, fetched_at timestamp"
    items = spark.createDataFrame(
        [
            ("acc", "v1", "2025-03-01", "Desktop", 3, T0),
            ("acc", "v1", "2025-03-01", "Desktop", 5, T1),  # later fetch of the same label wins
            ("acc", "v1", "2025-03-01", " desktop", 2, T0),  # differs only in case/space: still desktop
            ("acc", "v1", "2025-03-01", "MOBILE ", 4, T0),
            ("acc", "v1", "2025-03-01", "tv", 1, T0),
            ("acc", "v1", "2025-03-01", None, 1, T0),
            ("acc", "v1", "2025-03-01T08:00:00", "tablet", 6, T0),
            ("acc", "v1", "03/01/2025", "tablet", 99, T0),  # invalid date: dropped
        ],
        schema,
    )
    (row,) = device_pivot(items).collect()
    assert (row.views_desktop, row.views_mobile, row.views_tablet, row.views_other) == (7, 4, 6, 2)


def test_last_viewed_ignores_zero_views_and_blank_ids(spark):
    schema = "account_id string, video string, date string, video_view bigint, fetched_at timestamp"
    items = spark.createDataFrame(
        [
            ("acc", "v1", "2025-01-03", 2, T0),
            ("acc", "v1", "2025-01-09", 0, T0),
            ("acc", "v1", "2025-01-05", 1, T1),
            ("acc", "v1", "2025-01-05", 1, T1),  # repeated row
            ("acc", "", "2025-02-01", 3, T0),
            ("acc", "v2", "2025-01-01", 0, T0),  # never viewed: no row
            ("acc", "V1", "2025-01-07", 1, T0),  # ids compare exactly
        ],
        schema,
    )
    got = {(r.account_id, r.video_id): r.dt_last_viewed for r in last_viewed(items).collect()}
    assert got == {("acc", "v1"): dt.date(2025, 1, 5), ("acc", "V1"): dt.date(2025, 1, 7)}


def test_webcast_attendance_labels_and_zero_rows(spark):
    webcasts = spark.createDataFrame(
        [("e1", "Town Hall", "vid", "u1", "2025-01-01T10:00:00Z", None, 3, T0),
         ("e2", "Quiet", None, "u2", "2025-01-02T10:00:00Z", "2025-01-02T11:00:00Z", None, T0)],
        "id string, title string, linked_video_id string, event_url string, start_date string, "
        "end_date string, attendee_count bigint, fetched_at timestamp",
    )
    sessions = spark.createDataFrame(
        [(1, "e1", "APAC", "Chrome Mobile", "PC ", "01:00:00", T0),
         (2, "e1", "apac", " Chrome", "pc", "n/a", T0),
         (3, "e1", None, "Edge", "Mobile", "00:10", T0),
         (4, "zz", "EMEA", "Edge", "PC", "01:00:00", T0)],  # unknown event: ignored
        "session_id bigint, event_id string, zone string, browser string, device_type string, "
        "viewing_time string, reported_at timestamp",
    )
    rows = {r.event_id: r for r in webcast_attendance(webcasts, sessions).collect()}
    e1, e2 = rows["e1"], rows["e2"]
    assert (e1.attendee_total, e1.total_viewing_time) == (3, 3600)
    assert (e1.zone_apac, e1.zone_other, e1.browser_chrome, e1.browser_edge) == (1, 2, 2, 1)
    assert (e1.device_pc, e1.device_mobile, e1.device_other) == (1, 1, 1)  # "pc" is not "PC"
    assert (e2.attendee_total, e2.total_viewing_time, e2.zone_other) == (0, 0, 0)
    total = e1.zone_apac + e1.zone_america + e1.zone_emea + e1.zone_swiss + e1.zone_other
    assert total == e1.attendee_total


@pytest.mark.parametrize("n", [1, 2, 7, 1000, 5001])
def test_exact_median_matches_python(spark, n):
    rnd = random.Random(n)
    values = [float(rnd.randint(0, 50)) for _ in range(n)] + [None]
    df = spark.createDataFrame([(i % 3, v) for i, v in enumerate(values)], "g int, v double")
    (whole,) = exact_median(df, "v").collect()
    assert whole.median == statistics.median([v for v in values if v is not None])
    per = dict(exact_median(df, "v", ["g"]).collect())
    for g in per:
        assert per[g] == statistics.median([v for i, v in enumerate(values) if i % 3 == g and v is not None])


def test_exact_median_empty_is_null(spark):
    df = spark.createDataFrame([(None,)], "v double")
    assert exact_median(df, "v").collect()[0].median is None


def test_results_do_not_depend_on_partition_count(spark):
    df = _funnel_rows(spark)
    a = sorted(map(tuple, rp.engagement_funnel(df.repartition(1)).collect()), key=repr)
    b = sorted(map(tuple, rp.engagement_funnel(df.repartition(7)).collect()), key=repr)
    assert a == b


def test_high_water_marks_per_year(spark):
    daily = spark.createDataFrame(
        [("a", "v", dt.date(2024, 5, 1)), ("a", "v", dt.date(2025, 2, 1)), ("a", "w", dt.date(2024, 1, 1))],
        "account_id string, video_id string, date date",
    )
    got = {(r.account_id, r.video_id): r[2] for r in inc.high_water_marks(daily, year=2024).collect()}
    assert got == {("a", "v"): dt.date(2024, 5, 1), ("a", "w"): dt.date(2024, 1, 1)}




def test_scope_rows_filters(spark):
    daily = spark.createDataFrame(
        [
            ("A", dt.date(2025, 12, 3), 5),
            ("A", dt.date(2025, 11, 30), 0),
            ("Lobby", dt.date(2025, 6, 1), 9),
            (None, dt.date(2024, 6, 1), 2),
            ("B", dt.date(2026, 1, 2), 1),
        ],
        "channel string, date date, video_view bigint",
    )

    def days(df):
        return sorted(str(r.date) for r in df.collect())

    assert days(rp.scope_rows(daily, as_of="2026-01-05", closed="month")) == [
        "2024-06-01", "2025-06-01", "2025-11-30", "2025-12-03"]
    assert days(rp.scope_rows(daily, as_of="2026-01-05", closed="year", exclude=["Lobby"], only_viewed=True)) == [
        "2025-12-03"]
    assert days(rp.scope_rows(daily, since="2025-06-01", channels=["A", "B"])) == [
        "2025-11-30", "2025-12-03", "2026-01-02"]
    with pytest.raises(ValueError):
        rp.scope_rows(daily, closed="month")


def test_prorata_allocation_sums_to_range_totals(spark):
    from vidlytics.operators.portal import portal_video_daily

    kv = "array<struct<key string, value bigint>>"
    stats = spark.createDataFrame(
        [
            ("p1", "2024-01-01", "2024-12-31",
             [("2024-03-01", 1), ("2024-03-02T00:00:00", 2), ("2024-03-02", 1), ("bad", 5), ("2024-03-04", 0)],
             [("Desktop", 10), ("Mobile", 7), ("TV", 1), (None, 2)], [("Chrome", 9), ("Edge", 4)], T0),
            ("p1", "2025-01-01", "2025-12-31", [("2025-01-05", 0), ("2025-01-06", 0), ("2025-01-07", 0)],
             [("Desktop", 5)], [], T0),  # a range without views: spread evenly
            ("p2", "2024-01-01", "2024-12-31", [], [("Desktop", 3)], [], T0),  # empty series: no rows
        ],
        f"video_id string, range_start string, range_end string, total_views_by_day {kv}, "
        f"device_counts {kv}, browser_counts {kv}, fetched_at timestamp",
    )
    videos = spark.createDataFrame(
        [("p1", "T", None, "2024-01-01T00:00:00Z", None, None, "u", 60, 0, None, ["a"], T0),
         ("p2", "U", None, "2024-01-01T00:00:00Z", None, None, "u", 60, 0, None, [], T0)],
        "id string, title string, playback_url string, when_uploaded string, last_viewed string, "
        "when_published string, uploaded_by string, duration bigint, comment_count bigint, score double, "
        "tags array<string>, fetched_at timestamp",
    )
    rows = portal_video_daily(videos, stats, allocation="prorata").collect()
    y24 = [r for r in rows if r.date.year == 2024]
    y25 = [r for r in rows if r.date.year == 2025]
    assert sum(r.device_desktop for r in y24) == 10 and sum(r.device_other for r in y24) == 3
    assert sum(r.browser_chrome for r in y24) == 9 and sum(r.browser_other for r in y24) == 4  # "Edge" is other
    assert sorted(r.device_desktop for r in y25) == [1, 2, 2] and sum(r.device_desktop for r in y25) == 5
    by_day = {str(r.date): r for r in y24}
    assert by_day["2024-03-02"].views == 3 and by_day["2024-03-04"].device_desktop == 0
    assert all(r.video_id == "p1" for r in rows)
    copied = portal_video_daily(videos, stats).collect()
    assert {str(r.date): r.device_desktop for r in copied if r.date.year == 2024} == {
        "2024-03-01": 10, "2024-03-02": 10, "2024-03-04": 10}


def test_prorata_totals_hold_on_the_tables(spark, data_dir):
    import os

    from vidlytics.functions.core import parse_day
    from vidlytics.operators.portal import _range_total, portal_video_daily
    from vidlytics.functions.labels import VIDEO_DEVICES
    from vidlytics.sources.tables import Tables

    t = Tables(spark, os.path.join(data_dir, "sf0.01"))
    got = portal_video_daily(t.portal_videos, t.portal_stats, allocation="prorata").groupBy("video_id").agg(
        F.sum("device_desktop").alias("d"), F.sum("device_other").alias("o"))
    has_day = F.exists("total_views_by_day", lambda e: parse_day(e["key"]).isNotNull())
    ranges = t.portal_stats.where(has_day).join(t.portal_videos.select(F.col("id").alias("video_id")), "video_id")
    want = ranges.groupBy("video_id").agg(
        F.sum(_range_total("device_counts", VIDEO_DEVICES, "desktop")).alias("d"),
        F.sum(_range_total("device_counts", VIDEO_DEVICES, "other")).alias("o"))
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))


def test_profile_fields_overall_and_per_group(spark):
    from vidlytics.operators.quality import profile_fields

    df = spark.createDataFrame(
        [("a", "x", None, ["t"]), ("a", "", "None", None), ("b", "y", "z", [])],
        "account_id string, name string, note string, tags array<string>",
    )
    rows = {r.field: tuple(r)[1:] for r in profile_fields(df, ["name", "note", "tags", "missing"]).collect()}
    assert rows == {
        "name": (False, 1, 2, False), "note": (False, 2, 1, False),
        "tags": (False, 1, 2, False), "missing": (True, 0, 0, True),
    }
    per = {(r.account_id, r.field): (r.empty, r.filled, r.all_empty)
           for r in profile_fields(df, ["note"], by=["account_id"]).collect()}
    assert per == {("a", "note"): (2, 0, True), ("b", "note"): (0, 1, False)}


def test_refresh_worklist_rules_and_floor(spark):
    enriched = spark.createDataFrame(
        [
            ("a", "new", dt.datetime(2026, 2, 1), None),
            ("a", "idle", dt.datetime(2024, 1, 1), dt.date(2025, 8, 1)),
            ("a", "done", dt.datetime(2024, 1, 1), dt.date(2025, 12, 19)),
            ("a", "part", dt.datetime(2025, 3, 10), dt.date(2025, 12, 1)),
            ("a", "never", dt.datetime(2025, 5, 5), None),
        ],
        "account_id string, video_id string, created_at timestamp, dt_last_viewed date",
    )
    daily = spark.createDataFrame(
        [("a", "done", dt.date(2025, 12, 20)), ("a", "part", dt.date(2025, 3, 12))],
        "account_id string, video_id string, date date",
    )
    got = {r.video_id: (r.reason, r.refresh_from, r.refresh_to)
           for r in inc.refresh_worklist(enriched, daily, year=2025, as_of="2025-12-20").collect()}
    end = dt.date(2025, 12, 20)
    assert got == {
        "new": ("created_after", None, None),
        "idle": ("idle", None, None),
        "done": ("complete", None, None),
        "part": ("refresh", dt.date(2025, 3, 5), end),
        "never": ("refresh", dt.date(2025, 1, 1), end),  # never viewed passes the idle test
    }
    floored = {r.video_id: r.refresh_from
               for r in inc.refresh_worklist(enriched, daily, year=2025, as_of="2025-12-20", floor="created_at").collect()}
    assert floored["part"] == dt.date(2025, 3, 10) and floored["never"] == dt.date(2025, 5, 5)


def test_star_rows_equal_the_joined_star(spark):
    kinds = {"video_id": "string", "account_id": "string", "date": "date", "name": "string", "video_view": "bigint", "video_duration": "bigint"}
    days = [dt.date(2025, 1, d) for d in (1, 2, 3)]
    rows = [
        ("v", "a", days[0], "old", 1, 1000),
        ("v", "a", days[2], None, 2, 1500),  # the latest name is missing
        ("v", "b", days[1], "other account", 3, 2000),
        ("w", "a", days[0], "first", 4, None),
        ("w", "b", days[0], "greater account", 5, 500),
        (None, "a", days[0], "no video", 6, 100),
    ]
    daily = spark.createDataFrame(rows, ", ".join(f"{c} {t}" for c, t in kinds.items()))
    rest = {*DIMENSION_COLUMNS, *STAR_FACT_COLUMNS} - {*kinds, "year", "video_duration_seconds"}
    daily = daily.select("*", *[F.lit(None).cast("string").alias(c) for c in sorted(rest)])
    star, joined = star_rows(daily), star_join(star_facts(daily), latest_video_metadata(daily))
    assert star.columns == joined.columns
    assert sorted(map(tuple, star.collect()), key=repr) == sorted(map(tuple, joined.collect()), key=repr)
    assert {(r.video_view, r.name, r.video_duration_seconds) for r in star.collect()} == {
        (1, None, 1.5), (2, None, 1.5), (3, None, 1.5), (4, "greater account", 0.5), (5, "greater account", 0.5),
    }
