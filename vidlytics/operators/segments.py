"""Reports that measure many groupings of the same rows in one pass.

Each row is repeated once for every grouping it belongs to, so the facts are read once
however many groupings a report has, and partial sums are what is shuffled.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from functools import reduce
from itertools import combinations
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vidlytics.functions.core import date_lit, pct, views_sum
from vidlytics.operators.facts import with_daily_cte, with_star_cte
from vidlytics.operators.star_reports import BENCHMARKS, TRAINING_TYPES
from vidlytics.operators.stats import materialize, with_scalars

DEVICES = ("desktop", "mobile", "tablet", "other")
LOOPING_CHANNELS = ("Lobby Loop",)  # players that repeat one video all day, which inflates completion

CUBE_DIMENSIONS = ("day", "channel", "division", "region")
MILESTONES = {"started": 1, "p25": 25, "p50": 50, "p75": 75, "completed": 100}


def _device_shares(whole: Column) -> list[Column]:
    """Each device's share of the views; of the four device sums together where ``whole`` holds."""
    together = sum((F.col(f"views_{d}") for d in DEVICES), F.lit(0))
    return [pct(f"views_{d}", F.when(whole, together).otherwise(F.col("views"))).alias(d) for d in DEVICES]


def audience_cube(daily: DataFrame) -> DataFrame:
    """Audience, device shares and mean milestones of viewed rows for every subset of day, channel, division and region.

    ``level`` names the subset (``all`` for the empty one); dimensions outside it are
    NULL, while a NULL value inside it is a group of its own. Rows are dealt by video
    first. A video counts in a group at its first row there, which the places (channel,
    division and region) of its earlier rows tell. So distinct videos are counted by adding
    up, and a task holds an entry for each group, not for each video of each group.
    """
    levels = [c for n in range(len(CUBE_DIMENSIONS) + 1) for c in combinations(CUBE_DIMENSIONS, n)]
    sums = ["video_view", "video_seconds_viewed", *[f"views_{d}" for d in DEVICES], *[f"video_engagement_{m}" for m in MILESTONES.values()]]
    rows = daily.where(F.col("video_view") > 0).withColumnRenamed("date", "day").select("video_id", *CUBE_DIMENSIONS, *sums)
    places = CUBE_DIMENSIONS[1:]
    earlier = Window.orderBy(*places, "day").rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.repartition("video_id")
    for name, within in (("_of_video", ["video_id"]), ("_of_day", ["video_id", "day"])):
        rows = rows.withColumn(name, F.collect_set(F.struct(*places)).over(earlier.partitionBy(*within)))

    def first(level: Sequence[str]) -> Column:
        """1 at a video's first row in its group of ``level``, else 0."""
        same = lambda e: reduce(and_, [e[c].eqNullSafe(F.col(c)) for c in level if c != "day"], F.lit(True))
        return F.when(F.exists("_of_day" if "day" in level else "_of_video", same), 0).otherwise(1)

    groups = F.array(*[
        F.struct(
            F.lit(",".join(level) or "all").alias("level"),
            first(level).alias("first"),
            *[(F.col(c) if c in level else F.lit(None).cast(rows.schema[c].dataType)).alias(c) for c in CUBE_DIMENSIONS],
        )
        for level in levels
    ])
    keys = ["level", *CUBE_DIMENSIONS]
    cube = rows.select(*sums, F.inline(groups)).groupBy(*keys).agg(
        F.sum("first").alias("videos"), views_sum().alias("views"), *[F.sum(c).alias(c) for c in sums[1:]], F.count("*").alias("rows")
    )
    return cube.select(
        *keys, "videos", "views", (F.col("video_seconds_viewed") / F.lit(3600.0)).alias("watch_hours"),
        *_device_shares(F.col("level") == "all"),
        *[(F.col(f"video_engagement_{m}") / F.col("rows")).alias(name) for name, m in MILESTONES.items()],
    )


AUDIENCE_CUBE_SQL = with_daily_cte("""
WITH g AS (
    SELECT concat_ws(',', CASE WHEN grouping(date) = 0 THEN 'day' END, CASE WHEN grouping(channel) = 0 THEN 'channel' END,
                     CASE WHEN grouping(division) = 0 THEN 'division' END, CASE WHEN grouping(region) = 0 THEN 'region' END) AS level,
           date AS day, channel, division, region, count(DISTINCT video_id) AS videos, sum(video_view) AS views,
           sum(video_seconds_viewed) / 3600.0 AS watch_hours, sum(views_desktop) AS desktop, sum(views_mobile) AS mobile,
           sum(views_tablet) AS tablet, sum(views_other) AS other, avg(video_engagement_1) AS started,
           avg(video_engagement_25) AS p25, avg(video_engagement_50) AS p50, avg(video_engagement_75) AS p75,
           avg(video_engagement_100) AS completed
    FROM d WHERE video_view > 0 GROUP BY CUBE (date, channel, division, region)
), w AS (SELECT *, CASE WHEN level = '' THEN nullif(desktop + mobile + tablet + other, 0) ELSE views END AS whole FROM g)
SELECT CASE WHEN level = '' THEN 'all' ELSE level END AS level, day, channel, division, region, videos,
       CAST(views AS BIGINT) AS views, watch_hours, desktop * 100.0 / whole AS desktop, mobile * 100.0 / whole AS mobile,
       tablet * 100.0 / whole AS tablet, other * 100.0 / whole AS other, started, p25, p50, p75, completed
FROM w
""")

SEGMENT_DIMENSIONS = ("channel", "division", "region", "video_content_type")


def segment_benchmarks(star: DataFrame, exclude: Sequence[str] = LOOPING_CHANNELS, top: int = 10, weak_below: float = 0.8) -> DataFrame:
    """Completion, play rate, minutes per view and devices of every segment against the benchmarks, and weak channels.

    One row for each channel, division, region and content type (NULL is a segment) and one ``overall``. The gaps are
    the top-quartile benchmarks minus the value. ``weak`` is set for the ``top`` named channels with most views outside
    ``exclude``: completion below ``weak_below`` times the mean of theirs. Without facts there are no rows.
    """
    sums = ["video_view", "video_engagement_100", "video_impression", "video_seconds_viewed", *[f"views_{d}" for d in DEVICES]]
    groups = [F.struct(F.lit(c).alias("dimension"), F.col(c).alias("segment")) for c in SEGMENT_DIMENSIONS]
    groups.append(F.struct(F.lit("overall").alias("dimension"), F.lit("all").alias("segment")))
    totals = star.select(*sums, F.inline(F.array(*groups))).groupBy("dimension", "segment").agg(
        views_sum().alias("views"), *[F.sum(c).alias(c) for c in sums[1:]]
    )
    views = F.when(F.col("views") != 0, F.col("views"))
    segments = materialize(totals.select(
        "dimension", "segment", "views",
        pct("video_engagement_100", "views").alias("completion"),
        pct("views", "video_impression").alias("play_rate"),
        (F.col("video_seconds_viewed") / F.lit(60.0) / views).alias("minutes_per_view"),
        *_device_shares(F.col("dimension") == "overall"),
    ))
    named = segments.where((F.col("dimension") == "channel") & F.col("segment").isNotNull() & ~F.col("segment").isin(*exclude))
    largest = named.orderBy(F.desc("views"), "segment").limit(top)
    mean = largest.agg(F.avg("completion").alias("_mean"))
    flags = with_scalars(largest, mean).select(
        "dimension", "segment", (F.col("completion") < F.lit(weak_below) * F.col("_mean")).alias("weak")
    )
    everything = segments.where("dimension = 'overall'").agg(F.max("views").alias("_all"))
    gaps = [(F.lit(BENCHMARKS[c][1]) - F.col(c)).alias(name) for c, name in (
        ("completion", "completion_gap"), ("play_rate", "play_rate_gap"), ("minutes_per_view", "minutes_gap"))]
    return with_scalars(segments.join(flags, ["dimension", "segment"], "left"), everything).select(
        "dimension", "segment", "views", pct("views", "_all").alias("view_share"), "completion", "play_rate",
        "minutes_per_view", *DEVICES, *gaps, "weak",
    )


SEGMENT_BENCHMARKS_SQL = with_star_cte("""
WITH r AS (
    SELECT 'channel' AS dimension, channel AS segment, * EXCLUDE (channel) FROM s
    UNION ALL BY NAME SELECT 'division' AS dimension, division AS segment, * EXCLUDE (channel) FROM s
    UNION ALL BY NAME SELECT 'region' AS dimension, region AS segment, * EXCLUDE (channel) FROM s
    UNION ALL BY NAME SELECT 'video_content_type' AS dimension, video_content_type AS segment, * EXCLUDE (channel) FROM s
    UNION ALL BY NAME SELECT 'overall' AS dimension, 'all' AS segment, * EXCLUDE (channel) FROM s
), t AS (
    SELECT dimension, segment, sum(video_view) AS views, sum(video_engagement_100) * 100 / nullif(sum(video_view), 0) AS completion,
           sum(video_view) * 100.0 / nullif(sum(video_impression), 0) AS play_rate,
           sum(video_seconds_viewed) / 60.0 / nullif(sum(video_view), 0) AS minutes_per_view,
           sum(views_desktop) AS d, sum(views_mobile) AS m, sum(views_tablet) AS tb, sum(views_other) AS o,
           nullif(CASE WHEN dimension = 'overall' THEN sum(views_desktop + views_mobile + views_tablet + views_other)
                       ELSE sum(video_view) END, 0) AS whole
    FROM r GROUP BY dimension, segment
), big AS (
    SELECT segment, completion FROM t WHERE dimension = 'channel' AND segment IS NOT NULL AND segment <> 'Lobby Loop'
    ORDER BY views DESC, segment LIMIT 10
)
SELECT t.dimension, t.segment, CAST(t.views AS BIGINT) AS views,
       t.views * 100.0 / nullif((SELECT sum(video_view) FROM s), 0) AS view_share, t.completion, play_rate, minutes_per_view,
       d * 100.0 / whole AS desktop, m * 100.0 / whole AS mobile, tb * 100.0 / whole AS tablet, o * 100.0 / whole AS other,
       52 - t.completion AS completion_gap, 62 - play_rate AS play_rate_gap, 6.8 - minutes_per_view AS minutes_gap,
       CASE WHEN t.dimension = 'channel' AND big.segment IS NOT NULL
            THEN t.completion < 0.8 * (SELECT avg(completion) FROM big) END AS weak
FROM t LEFT JOIN big ON t.dimension = 'channel' AND t.segment = big.segment
""")

PROGRAMS = {"training": TRAINING_TYPES, "results": ("Quarterly Results",)}


def program_videos(daily: DataFrame, as_of: dt.date | str = "2026-01-05", exclude: Sequence[str] = LOOPING_CHANNELS) -> DataFrame:
    """Views and completions per quarter, program and video, over viewed rows of named channels in full months.

    ``program`` follows the content type; all other videos have none (NULL).
    """
    program = F.lit(None).cast("string")
    for name, types in PROGRAMS.items():
        program = F.when(F.col("video_content_type").isin(*types), name).otherwise(program)
    rows = daily.where(
        (F.col("video_view") > 0) & (F.col("date") < F.trunc(date_lit(as_of), "month"))
        & F.col("channel").isNotNull() & ~F.col("channel").isin(*exclude)
    )
    return rows.groupBy(F.trunc("date", "quarter").alias("quarter"), program.alias("program"), "video_id").agg(
        views_sum().alias("views"),
        F.sum("video_engagement_100").alias("completions"),
        F.max_by("name", F.struct("date", "account_id")).alias("name"),
        F.max_by("cf_video_owner_email", F.struct("date", "account_id")).alias("owner_email"),
    ).withColumn("completion", pct("completions", "views"))


def program_review(videos: DataFrame, target: float = 70.0) -> DataFrame:
    """Each program's quarters against all other videos of the quarter, from the rows of :func:`program_videos`."""
    below = F.count(F.when(F.col("completion") < target, 1))
    totals = videos.groupBy("quarter", "program").agg(
        F.count("*").alias("videos"), F.sum("views").alias("views"), F.sum("completions").alias("m"), below.alias("below")
    )
    quarter = Window.partitionBy("quarter")  # at most one row for each program and one for the rest
    all_views, all_m = F.sum("views").over(quarter), F.sum("m").over(quarter)
    return totals.select(
        "program", "quarter", "videos", "views", pct("views", all_views).alias("view_share"),
        pct("m", "views").alias("completion"), pct(all_m - F.col("m"), all_views - F.col("views")).alias("others"),
        F.when(F.col("program") == "training", F.col("below")).alias("below_target"),
    ).where(F.col("program").isNotNull()).select(
        "program", "quarter", "videos", "views", "view_share", "completion", "others",
        (F.col("completion") - F.col("others")).alias("lift"), "below_target",
    )


def training_below_target(videos: DataFrame, target: float = 70.0) -> DataFrame:
    """Training videos whose completion in a quarter is under ``target``, with their owners."""
    found = videos.where((F.col("program") == "training") & (F.col("completion") < target))
    return found.select("quarter", "video_id", "name", "completion", "owner_email")


PROGRAM_REVIEW_SQL = with_daily_cte("""
WITH v AS (
    SELECT date_trunc('quarter', date)::DATE AS quarter, video_id, sum(video_view) AS views, sum(video_engagement_100) AS m,
           CASE WHEN video_content_type IN ('Training', 'Compliance') THEN 'training'
                WHEN video_content_type = 'Quarterly Results' THEN 'results' END AS program
    FROM d WHERE video_view > 0 AND date < DATE '2026-01-01' AND channel IS NOT NULL AND channel <> 'Lobby Loop'
    GROUP BY quarter, program, video_id
), q AS (SELECT quarter, sum(views) AS views, sum(m) AS m FROM v GROUP BY quarter),
p AS (SELECT program, quarter, count(*) AS videos, sum(views) AS views, sum(m) AS m,
             count(*) FILTER (m * 100 / views < 70) AS below FROM v WHERE program IS NOT NULL GROUP BY program, quarter)
SELECT program, p.quarter, videos, CAST(p.views AS BIGINT) AS views, p.views * 100.0 / q.views AS view_share,
       p.m * 100 / p.views AS completion, (q.m - p.m) * 100 / nullif(q.views - p.views, 0) AS others,
       p.m * 100 / p.views - (q.m - p.m) * 100 / nullif(q.views - p.views, 0) AS lift,
       CASE WHEN program = 'training' THEN below END AS below_target
FROM p JOIN q ON p.quarter = q.quarter
""")
