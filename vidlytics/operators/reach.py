"""How many people a webcast reaches, live and through its recording."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vidlytics.functions.core import date_lit, nonblank, pct
from vidlytics.operators.portal import PORTAL_VIDEO_DAILY_SQL, WEBCAST_ATTENDANCE_SQL

SPANS = (7, 30, 90)


def webcast_reach(attendance: DataFrame, video_daily: DataFrame, as_of: dt.date | str) -> DataFrame:
    """Live attendance of each webcast plus its recording's views since, also in the first 7, 30 and 90 days.

    The webcast's day is the first. A span that was not over before ``as_of`` is
    NULL, so that young webcasts do not look weak. Without a recording there
    are 0 views; without a readable start only the live attendance is known. A
    recording that several webcasts link to counts in full for each.
    """
    webcasts = attendance.select("event_id", "title", "vod_id", F.to_date("start_date").alias("day"), F.col("attendee_total").alias("live"))
    # Webcasts with the same recording and day share their sums, and repeated events stay apart.
    wanted = webcasts.where(nonblank("vod_id") & F.col("day").isNotNull()).select("vod_id", "day").distinct()
    days = video_daily.select(F.col("video_id").alias("vod_id"), "date", "views")
    since = F.date_diff("date", "day")
    replays = wanted.join(days, "vod_id").where(since >= 0).groupBy("vod_id", "day").agg(
        F.sum("views").alias("all"), *[F.sum(F.when(since < n, F.col("views"))).alias(f"first_{n}") for n in SPANS]
    )
    dated = F.col("day").isNotNull()
    spans = [
        F.when(F.date_add("day", n - 1) < date_lit(as_of), F.coalesce(f"first_{n}", F.lit(0))).cast("bigint").alias(f"replay_{n}")
        for n in SPANS
    ]
    counted = webcasts.join(replays, ["vod_id", "day"], "left").select(
        "event_id", "title", "day", "live", *spans, F.when(dated, F.coalesce("all", F.lit(0))).cast("bigint").alias("replay_all")
    )
    reached = counted.withColumn("total_reach", F.col("live") + F.col("replay_all"))
    return reached.withColumn("replay_share", pct("replay_all", "total_reach"))


WEBCAST_REACH_SQL = f"""
WITH a AS ({WEBCAST_ATTENDANCE_SQL}), p AS ({PORTAL_VIDEO_DAILY_SQL}), w AS (
    SELECT event_id, any_value(title) AS title, CAST(any_value(start_date) AS DATE) AS day, any_value(attendee_total) AS live,
           any_value(vod_id) AS vod_id
    FROM a GROUP BY event_id
), r AS (
    SELECT w.event_id, w.title, w.day, w.live, {', '.join(
        f"CASE WHEN w.day + {n - 1} < DATE '2026-01-05' THEN CAST(coalesce(sum(p.views) FILTER (WHERE p.date < w.day + {n}), 0) AS BIGINT) END AS replay_{n}"
        for n in SPANS)},
           CASE WHEN w.day IS NOT NULL THEN CAST(coalesce(sum(p.views), 0) AS BIGINT) END AS replay_all
    FROM w LEFT JOIN p ON p.video_id = w.vod_id AND w.vod_id <> '' AND p.date >= w.day
    GROUP BY w.event_id, w.title, w.day, w.live
)
SELECT *, live + replay_all AS total_reach, replay_all * 100.0 / nullif(live + replay_all, 0) AS replay_share FROM r
"""
