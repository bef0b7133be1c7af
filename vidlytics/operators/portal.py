"""Portal operators: recorded-video daily rows, webcast attendance and their merge.

Sessions are aggregated per event with conditional counts (a partial aggregate),
so one very large event is folded in every task before the shuffle; the
webcast table (about a thousand events per unit of scale) is joined afterwards.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vidlytics.functions.core import nonblank, parse_day, parse_ts, ratio, round_half_up, views_sum
from vidlytics.functions.labels import (
    SESSION_BROWSERS,
    SESSION_DEVICES,
    SESSION_ZONES,
    VIDEO_BROWSERS,
    VIDEO_DEVICES,
    group_labels,
    label_set,
)

VIDEO_DEVICE_COLUMNS = ("device_desktop", "device_mobile", "device_other")
VIDEO_BROWSER_COLUMNS = ("browser_chrome", "browser_edge", "browser_other")

PORTAL_DAILY_COLUMNS = (
    "video_id", "date", "title", "views", *VIDEO_DEVICE_COLUMNS, *VIDEO_BROWSER_COLUMNS,
    "duration", "comment_count", "score", "when_uploaded", "last_viewed", "when_published",
    "uploaded_by", "tags", "playback_url",
)


def _range_total(pairs: str, mapping: Mapping[str, str], label: str) -> F.Column:
    """Sum of the pair values whose key maps to ``label`` (NULL keys and values count as other / 0)."""
    def add(acc, e):
        return acc + F.when(group_labels(e["key"], mapping) == F.lit(label), F.coalesce(e["value"], F.lit(0))).otherwise(0)

    return F.aggregate(F.col(pairs), F.lit(0).cast("bigint"), add)


def prorate_range_totals(days: DataFrame, columns: tuple[str, ...], weight: str = "v") -> DataFrame:
    """Spread each fetch range's totals over its days in proportion to ``weight``.

    Within one stats row (``video_id``, ``range_start``), in date order, a day
    gets ``round(T * W_i / W) - round(T * W_(i-1) / W)`` where ``W_i`` is the
    running weight: integers within one of the exact share that add up to the
    range total ``T`` exactly. A range without views is spread evenly over its
    days. A window holds one range (at most a year of days), never a whole video.
    """
    rng = Window.partitionBy("video_id", "range_start")
    ordered = rng.orderBy("date", "_i").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    w = F.coalesce(F.col(weight), F.lit(0))
    total_w = F.sum(w).over(rng)
    use_views = total_w > 0
    run = F.when(use_views, F.sum(w).over(ordered)).otherwise(F.count("*").over(ordered))
    whole = F.when(use_views, total_w).otherwise(F.count("*").over(rng))
    tagged = days.withColumn("_run", run.cast("double")).withColumn("_whole", whole.cast("double"))

    def share(c: str) -> F.Column:
        upto = F.round(F.col(c) * F.col("_run") / F.col("_whole"))
        before = F.round(F.col(c) * (F.col("_run") - F.when(use_views, w).otherwise(F.lit(1))) / F.col("_whole"))
        return (upto - before).cast("bigint")

    spread = tagged.withColumns({"_w_" + c: share(c) for c in columns})
    return spread.select(*[c for c in days.columns if c not in columns], *[F.col("_w_" + c).alias(c) for c in columns])


def portal_video_daily(
    videos: DataFrame,
    stats: DataFrame,
    devices: Mapping[str, str] = VIDEO_DEVICES,
    browsers: Mapping[str, str] = VIDEO_BROWSERS,
    allocation: str = "copy",
) -> DataFrame:
    """One row per recorded video and day of its view series, with metadata and range totals.

    Device and browser totals cover the whole fetch range. With
    ``allocation="copy"`` they are copied onto each of its days, as the portal
    reports them; with ``"prorata"`` they are spread over the days by each day's
    share of the range's views (see :func:`prorate_range_totals`), so device and
    browser sums over days equal the range totals.

    Ranges are dealt out by video before they become days: a small file of ranges
    makes many days, which would otherwise all be worked out and grouped by the
    task that reads the file.
    """
    if allocation not in ("copy", "prorata"):
        raise ValueError(f"allocation must be 'copy' or 'prorata', not {allocation!r}")
    totals = stats.repartition("video_id").select(
        "video_id",
        "range_start",
        "total_views_by_day",
        *[_range_total("device_counts", devices, lab).alias(f"device_{lab}") for lab in label_set(devices)],
        *[_range_total("browser_counts", browsers, lab).alias(f"browser_{lab}") for lab in label_set(browsers)],
    )
    days = totals.select(
        "video_id", "range_start", *VIDEO_DEVICE_COLUMNS, *VIDEO_BROWSER_COLUMNS,
        F.posexplode("total_views_by_day").alias("_i", "e"),
    ).select(
        "video_id", "range_start", "_i", parse_day(F.col("e.key")).alias("date"), F.col("e.value").alias("v"),
        *VIDEO_DEVICE_COLUMNS, *VIDEO_BROWSER_COLUMNS,
    ).where(F.col("date").isNotNull())
    range_cols = (*VIDEO_DEVICE_COLUMNS, *VIDEO_BROWSER_COLUMNS)
    if allocation == "prorata":
        days = prorate_range_totals(days, range_cols)
        day_totals = [F.sum(c).cast("bigint").alias(c) for c in range_cols]
    else:
        day_totals = [F.max(c).alias(c) for c in range_cols]
    per_day = days.groupBy("video_id", "date").agg(F.sum("v").cast("bigint").alias("views"), *day_totals)
    meta = videos.select(
        F.col("id").alias("video_id"),
        "title",
        F.col("duration").cast("bigint").alias("duration"),
        F.col("comment_count").cast("bigint").alias("comment_count"),
        F.col("score").cast("double").alias("score"),
        parse_ts("when_uploaded").alias("when_uploaded"),
        parse_ts("last_viewed").alias("last_viewed"),
        parse_ts("when_published").alias("when_published"),
        "uploaded_by",
        F.array_join("tags", ", ").alias("tags"),
        "playback_url",
    )
    return per_day.join(meta, ["video_id"], "inner").select(*PORTAL_DAILY_COLUMNS)


def _pair_sum_sql(col: str, keys: list[str] | None, negate: bool = False) -> str:
    if keys is None:
        return f"coalesce(list_sum(list_transform({col}, lambda e: coalesce(e.value, 0))), 0)"
    cond = " OR ".join(f"e.key = '{k}'" for k in keys)
    cond = f"NOT coalesce({cond}, false)" if negate else f"coalesce({cond}, false)"
    return f"coalesce(list_sum(list_transform(list_filter({col}, lambda e: {cond}), lambda e: coalesce(e.value, 0))), 0)"


PORTAL_VIDEO_DAILY_SQL = f"""
WITH t AS (
    SELECT video_id, total_views_by_day,
           CAST({_pair_sum_sql('device_counts', ['Desktop'])} AS BIGINT) AS device_desktop,
           CAST({_pair_sum_sql('device_counts', ['Mobile'])} AS BIGINT) AS device_mobile,
           CAST({_pair_sum_sql('device_counts', ['Desktop', 'Mobile'], negate=True)} AS BIGINT) AS device_other,
           CAST({_pair_sum_sql('browser_counts', ['Chrome'])} AS BIGINT) AS browser_chrome,
           CAST({_pair_sum_sql('browser_counts', ['Microsoft Edge'])} AS BIGINT) AS browser_edge,
           CAST({_pair_sum_sql('browser_counts', ['Chrome', 'Microsoft Edge'], negate=True)} AS BIGINT) AS browser_other
    FROM portal_stats
), e AS (
    SELECT video_id, device_desktop, device_mobile, device_other, browser_chrome, browser_edge, browser_other,
           unnest(total_views_by_day) AS p FROM t
), dd AS (
    SELECT video_id, CAST(strptime(substr(p.key, 1, 10), '%Y-%m-%d') AS DATE) AS date, CAST(sum(p.value) AS BIGINT) AS views,
           max(device_desktop) AS device_desktop, max(device_mobile) AS device_mobile, max(device_other) AS device_other,
           max(browser_chrome) AS browser_chrome, max(browser_edge) AS browser_edge, max(browser_other) AS browser_other
    FROM e WHERE regexp_full_match(substr(p.key, 1, 10), '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
             AND try_strptime(substr(p.key, 1, 10), '%Y-%m-%d') IS NOT NULL
    GROUP BY 1, 2
)
SELECT dd.video_id, dd.date, v.title, dd.views, dd.device_desktop, dd.device_mobile, dd.device_other,
       dd.browser_chrome, dd.browser_edge, dd.browser_other, CAST(v.duration AS BIGINT) AS duration,
       CAST(v.comment_count AS BIGINT) AS comment_count, CAST(v.score AS DOUBLE) AS score,
       try_cast(v.when_uploaded AS TIMESTAMPTZ) AS when_uploaded, try_cast(v.last_viewed AS TIMESTAMPTZ) AS last_viewed,
       try_cast(v.when_published AS TIMESTAMPTZ) AS when_published, v.uploaded_by,
       array_to_string(v.tags, ', ') AS tags, v.playback_url
FROM dd JOIN portal_videos v ON dd.video_id = v.id
"""

ZONE_COLUMNS = ("zone_apac", "zone_america", "zone_emea", "zone_swiss", "zone_other")
SESSION_BROWSER_COLUMNS = ("browser_chrome", "browser_edge", "browser_other")
SESSION_DEVICE_COLUMNS = ("device_pc", "device_mobile", "device_other")

ATTENDANCE_COLUMNS = (
    "event_id", "title", "vod_id", "event_url", "start_date", "end_date", "attendee_count",
    "attendee_total", "total_viewing_time", *ZONE_COLUMNS, *SESSION_BROWSER_COLUMNS, *SESSION_DEVICE_COLUMNS,
)


def viewing_seconds(c: str = "viewing_time") -> F.Column:
    """``H:M:S`` text with three integer parts as seconds (hours may exceed 23); anything else is 0."""
    parts = F.split(F.col(c), ":")
    secs = (
        parts[0].cast("bigint") * F.lit(3600) + parts[1].cast("bigint") * F.lit(60) + parts[2].cast("bigint")
    )
    return F.when(F.col(c).rlike(r"^[0-9]+:[0-9]+:[0-9]+$"), secs).otherwise(F.lit(0)).cast("bigint")


def session_counts(
    sessions: DataFrame,
    zones: Mapping[str, str] = SESSION_ZONES,
    browsers: Mapping[str, str] = SESSION_BROWSERS,
    devices: Mapping[str, str] = SESSION_DEVICES,
) -> DataFrame:
    """Per event: sessions, summed viewing time and counts per zone, browser and device label."""
    z = group_labels(F.trim("zone"), zones)
    b = group_labels(F.trim("browser"), browsers)
    d = group_labels(F.trim("device_type"), devices)
    aggs = [F.count("*").alias("attendee_total"), F.sum(viewing_seconds()).cast("bigint").alias("total_viewing_time")]
    aggs += [F.count_if(z == lab).alias(f"zone_{lab}") for lab in label_set(zones)]
    aggs += [F.count_if(b == lab).alias(f"browser_{lab}") for lab in label_set(browsers)]
    aggs += [F.count_if(d == lab).alias(f"device_{lab}") for lab in label_set(devices)]
    return sessions.groupBy("event_id").agg(*aggs)


def webcast_attendance(webcasts: DataFrame, sessions: DataFrame) -> DataFrame:
    """One row per webcast with its session counts; webcasts without sessions get zeros."""
    counts = session_counts(sessions)
    events = webcasts.select(
        F.col("id").alias("event_id"),
        "title",
        F.col("linked_video_id").alias("vod_id"),
        "event_url",
        parse_ts("start_date").alias("start_date"),
        parse_ts("end_date").alias("end_date"),
        F.col("attendee_count").cast("bigint").alias("attendee_count"),
    )
    numbers = ["attendee_total", "total_viewing_time", *ZONE_COLUMNS, *SESSION_BROWSER_COLUMNS, *SESSION_DEVICE_COLUMNS]
    return events.join(counts, ["event_id"], "left").select(
        *[c for c in ATTENDANCE_COLUMNS if c not in numbers],
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in numbers],
    ).select(*ATTENDANCE_COLUMNS)


WEBCAST_ATTENDANCE_SQL = """
WITH s AS (
    SELECT event_id, trim(zone) AS z, trim(browser) AS b, trim(device_type) AS dv,
           CASE WHEN regexp_full_match(viewing_time, '[0-9]+:[0-9]+:[0-9]+')
                THEN CAST(split_part(viewing_time, ':', 1) AS BIGINT) * 3600
                   + CAST(split_part(viewing_time, ':', 2) AS BIGINT) * 60
                   + CAST(split_part(viewing_time, ':', 3) AS BIGINT) ELSE 0 END AS secs
    FROM webcast_sessions
), a AS (
    SELECT event_id, count(*) AS attendee_total, sum(secs) AS total_viewing_time,
           count(*) FILTER (WHERE z = 'APAC') AS zone_apac, count(*) FILTER (WHERE z = 'America') AS zone_america,
           count(*) FILTER (WHERE z = 'EMEA') AS zone_emea, count(*) FILTER (WHERE z = 'Swiss') AS zone_swiss,
           count(*) FILTER (WHERE z IS NULL OR z NOT IN ('APAC', 'America', 'EMEA', 'Swiss')) AS zone_other,
           count(*) FILTER (WHERE b IN ('Chrome', 'Chrome Mobile')) AS browser_chrome,
           count(*) FILTER (WHERE b = 'Edge') AS browser_edge,
           count(*) FILTER (WHERE b IS NULL OR b NOT IN ('Chrome', 'Chrome Mobile', 'Edge')) AS browser_other,
           count(*) FILTER (WHERE dv = 'PC') AS device_pc, count(*) FILTER (WHERE dv = 'Mobile') AS device_mobile,
           count(*) FILTER (WHERE dv IS NULL OR dv NOT IN ('PC', 'Mobile')) AS device_other
    FROM s GROUP BY event_id
)
SELECT w.id AS event_id, w.title, w.linked_video_id AS vod_id, w.event_url,
       try_cast(w.start_date AS TIMESTAMPTZ) AS start_date, try_cast(w.end_date AS TIMESTAMPTZ) AS end_date,
       CAST(w.attendee_count AS BIGINT) AS attendee_count,
""" + ",\n".join(
    f"       CAST(coalesce(a.{c}, 0) AS BIGINT) AS {c}"
    for c in ["attendee_total", "total_viewing_time", *ZONE_COLUMNS, *SESSION_BROWSER_COLUMNS, *SESSION_DEVICE_COLUMNS]
) + """
FROM webcasts w LEFT JOIN a ON w.id = a.event_id
"""


def new_webcasts(incoming: DataFrame, stored: DataFrame, sessions: DataFrame) -> DataFrame:
    """Fetched webcasts not yet stored: ``new`` when any session exists for them, else ``failed``."""
    fresh = incoming.join(stored.select(F.col("event_id").alias("id")), ["id"], "left_anti")
    reported = sessions.select(F.col("event_id").alias("id")).distinct()
    flagged = fresh.join(reported.withColumn("_has", F.lit(True)), ["id"], "left")
    return flagged.select(
        F.col("id").alias("event_id"),
        parse_ts("start_date").alias("start_date"),
        F.when(F.col("_has"), "new").otherwise("failed").alias("status"),
    )


V_COLUMNS = (
    "v_duration", "v_last_viewed", "v_when_published", "v_views",
    "v_device_desktop", "v_device_mobile", "v_device_other",
    "v_browser_chrome", "v_browser_edge", "v_browser_other",
)
MERGED_COLUMNS = (
    "event_id", "title", "vod_id", "attendee_count", "attendee_total", "total_viewing_time", *V_COLUMNS,
)


def recorded_video_stats(video_daily: DataFrame, mode: str = "first") -> DataFrame:
    """Per recorded video: max length and dates, summed views, and device/browser totals.

    ``mode='first'`` takes the range totals of the video's earliest day (they are
    copied onto every day of a range); ``mode='sum'`` adds them over all days.
    """
    counts = (*VIDEO_DEVICE_COLUMNS, *VIDEO_BROWSER_COLUMNS)
    if mode == "first":
        # One for each column: totals that are plain numbers need no sort of the daily rows.
        extra = [F.min_by(c, "date").alias(f"v_{c}") for c in counts]
    elif mode == "sum":
        extra = [F.sum(c).cast("bigint").alias(f"v_{c}") for c in counts]
    else:
        raise ValueError(f"unknown mode {mode!r}")
    return video_daily.groupBy("video_id").agg(
        F.max("duration").alias("v_duration"),
        F.max("last_viewed").alias("v_last_viewed"),
        F.max("when_published").alias("v_when_published"),
        views_sum("views").alias("v_views"),
        *extra,
    )


def merge_webcast_video(attendance: DataFrame, video_daily: DataFrame, mode: str = "first") -> DataFrame:
    """Every attendance row with its recording's ``v_`` statistics; no match gives 0 and NULL dates.

    The recordings are aggregated to one row per video before the join.
    """
    stats = recorded_video_stats(video_daily, mode).withColumnRenamed("video_id", "vod_id")
    joined = attendance.join(stats, ["vod_id"], "left")
    numbers = [c for c in V_COLUMNS if c not in ("v_last_viewed", "v_when_published")]
    return joined.select(
        *attendance.columns,
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) if c in numbers else F.col(c) for c in V_COLUMNS],
    )


def merged_columns(merged: DataFrame) -> DataFrame:
    return merged.select(*MERGED_COLUMNS)


MERGE_WEBCAST_VIDEO_SQL = f"""
WITH att AS ({WEBCAST_ATTENDANCE_SQL}), pv AS ({PORTAL_VIDEO_DAILY_SQL}),
st AS (
    SELECT video_id, max(duration) AS v_duration, max(last_viewed) AS v_last_viewed,
           max(when_published) AS v_when_published, sum(views) AS v_views,
           arg_min(struct_pack(device_desktop, device_mobile, device_other, browser_chrome, browser_edge, browser_other), date) AS f
    FROM pv GROUP BY video_id
)
SELECT a.event_id, a.title, a.vod_id, a.attendee_count, a.attendee_total, a.total_viewing_time,
       CAST(coalesce(st.v_duration, 0) AS BIGINT) AS v_duration, st.v_last_viewed, st.v_when_published,
       CAST(coalesce(st.v_views, 0) AS BIGINT) AS v_views,
       CAST(coalesce(st.f.device_desktop, 0) AS BIGINT) AS v_device_desktop,
       CAST(coalesce(st.f.device_mobile, 0) AS BIGINT) AS v_device_mobile,
       CAST(coalesce(st.f.device_other, 0) AS BIGINT) AS v_device_other,
       CAST(coalesce(st.f.browser_chrome, 0) AS BIGINT) AS v_browser_chrome,
       CAST(coalesce(st.f.browser_edge, 0) AS BIGINT) AS v_browser_edge,
       CAST(coalesce(st.f.browser_other, 0) AS BIGINT) AS v_browser_other
FROM att a LEFT JOIN st ON a.vod_id = st.video_id
"""

# Families of the long webcast table: (family, source column prefix, labels, measure column).
DIMENSION_FAMILIES = (
    ("zone", "zone_", ("apac", "america", "emea", "swiss", "other"), "attendee_total"),
    ("live_browser", "browser_", ("chrome", "edge", "other"), "attendee_total"),
    ("live_device", "device_", ("pc", "mobile", "other"), "attendee_total"),
    ("recorded_browser", "v_browser_", ("chrome", "edge", "other"), "v_views"),
    ("recorded_device", "v_device_", ("desktop", "mobile", "other"), "v_views"),
)


def unpivot_webcast_dimensions(merged: DataFrame) -> DataFrame:
    """Seventeen count columns in five families as long rows; zero and NULL counts give no row."""
    entries = []
    for family, prefix, labels, measure in DIMENSION_FAMILIES:
        for lab in labels:
            entries.append(f"'{family}', '{lab}', '{measure}', CAST({prefix}{lab} AS BIGINT)")
    long = merged.selectExpr("event_id", f"stack({len(entries)}, {', '.join(entries)}) AS (family, label, measure, n)")
    kept = long.where(F.col("n") > 0)
    return kept.select(
        "event_id",
        "family",
        "label",
        F.when(F.col("measure") == "attendee_total", F.col("n")).alias("attendee_total"),
        F.when(F.col("measure") == "v_views", F.col("n")).alias("v_views"),
    )


def webcast_overview(attendance: DataFrame) -> DataFrame:
    """One-row summary: events, events with a recording, date range, attendance and zone totals."""
    return attendance.agg(
        F.count("*").alias("events"),
        F.count_if(nonblank("vod_id")).alias("with_recording"),
        F.min("start_date").alias("first_start"),
        F.max("start_date").alias("last_start"),
        F.sum("attendee_count").cast("bigint").alias("total_attendance"),
        round_half_up(F.avg("attendee_count"), 0).alias("mean_attendance"),
        *[F.sum(c).cast("bigint").alias(c) for c in ZONE_COLUMNS[:4]],
    )


WEBCAST_OVERVIEW_SQL = f"""
SELECT CAST(count(*) AS BIGINT) AS events,
       CAST(count(*) FILTER (WHERE vod_id IS NOT NULL AND vod_id <> '') AS BIGINT) AS with_recording,
       min(start_date) AS first_start, max(start_date) AS last_start,
       CAST(sum(attendee_count) AS BIGINT) AS total_attendance, floor(avg(attendee_count) + 0.5) AS mean_attendance,
       CAST(sum(zone_apac) AS BIGINT) AS zone_apac, CAST(sum(zone_america) AS BIGINT) AS zone_america,
       CAST(sum(zone_emea) AS BIGINT) AS zone_emea, CAST(sum(zone_swiss) AS BIGINT) AS zone_swiss
FROM ({WEBCAST_ATTENDANCE_SQL})
"""


def webcast_vod_multiplier(webcasts: DataFrame, video_daily: DataFrame, k: int = 20) -> DataFrame:
    """Recorded views over live attendance for the latest ``k`` webcasts with a recording id."""
    views = video_daily.groupBy("video_id").agg(views_sum("views").alias("recorded_views"))
    linked = webcasts.where(nonblank("linked_video_id")).select(
        F.col("id").alias("event_id"),
        "title",
        parse_ts("start_date").alias("start_date"),
        F.col("attendee_count").cast("bigint").alias("live_attendance"),
        F.col("linked_video_id").alias("video_id"),
    )
    joined = linked.join(views, ["video_id"], "left").withColumn(
        "recorded_views", F.coalesce("recorded_views", F.lit(0)).cast("bigint")
    )
    out = joined.select(
        "event_id", "title", "start_date", "live_attendance", "recorded_views",
        round_half_up(ratio("recorded_views", "live_attendance"), 2).alias("multiplier"),
    )
    return out.orderBy(F.desc("start_date"), "event_id").limit(k)


WEBCAST_VOD_MULTIPLIER_SQL = f"""
WITH pv AS ({PORTAL_VIDEO_DAILY_SQL}), v AS (SELECT video_id, sum(views) AS rv FROM pv GROUP BY 1)
SELECT w.id AS event_id, w.title, try_cast(w.start_date AS TIMESTAMPTZ) AS start_date,
       CAST(w.attendee_count AS BIGINT) AS live_attendance, CAST(coalesce(v.rv, 0) AS BIGINT) AS recorded_views,
       floor(CAST(coalesce(v.rv, 0) AS DOUBLE) / nullif(w.attendee_count, 0) * 100 + 0.5) / 100 AS multiplier
FROM webcasts w LEFT JOIN v ON w.linked_video_id = v.video_id
WHERE w.linked_video_id IS NOT NULL AND w.linked_video_id <> ''
ORDER BY start_date DESC, event_id LIMIT 20
"""


def attendance_by_zone_category(attendance: DataFrame, topics: DataFrame) -> DataFrame:
    """Session counts per zone and learned topic category."""
    zones = attendance.selectExpr(
        "event_id",
        "stack(5, " + ", ".join(f"'{z[5:]}', {z}" for z in ZONE_COLUMNS) + ") AS (zone, attendees)",
    )
    labelled = zones.join(topics.select("event_id", "category"), ["event_id"], "left").withColumn(
        "category", F.coalesce("category", F.lit("Uncategorized"))
    )
    return labelled.groupBy("zone", "category").agg(
        F.sum("attendees").cast("bigint").alias("attendees"), F.count("*").alias("events")
    )
