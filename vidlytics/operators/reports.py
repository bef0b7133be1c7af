"""Volume, engagement and content reports over the daily fact table (D).

Each report is one aggregation plan. Rates are ratios of sums (``views`` is
``SUM(video_view)``), engagement is the plain mean of ``engagement_score`` over
video-days, and milestone shares may exceed 100 because milestones are viewer
counts, never clamped.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vidlytics.functions.core import date_lit, pct, ratio, round_half_up, views_sum, weekday_sunday0
from vidlytics.operators.facts import with_daily_cte

AUTOPLAY_CHANNELS = ("Lobby Loop",)
MILESTONES = (1, 25, 50, 75, 100)


def viewed(daily: DataFrame) -> DataFrame:
    """Rows of days with at least one view."""
    return daily.where(F.col("video_view") > 0)


def without_channels(daily: DataFrame, exclude: Sequence[str], keep_null: bool) -> DataFrame:
    """Drop channels in ``exclude``; a NULL channel stays only when ``keep_null``."""
    cond = ~F.col("channel").isin(list(exclude)) if exclude else F.lit(True)
    if keep_null:
        return daily.where(F.col("channel").isNull() | cond)
    return daily.where(F.col("channel").isNotNull() & cond)


def scope_rows(
    daily: DataFrame,
    as_of: dt.date | str | None = None,
    since: dt.date | str | None = None,
    channels: Sequence[str] | None = None,
    exclude: Sequence[str] = (),
    only_viewed: bool = False,
    closed: str | None = None,
) -> DataFrame:
    """The shared report filters in one place, all pushed down as plain predicates.

    ``since`` keeps rows dated on or after it; ``channels`` keeps only those
    channels; ``exclude`` drops channels (a NULL channel drops too when
    anything is excluded); ``only_viewed`` keeps days with views; ``closed`` is
    ``"month"`` or ``"year"`` and keeps rows before the month or year of
    ``as_of``, so a partial period never enters a trend.
    """
    rows = daily
    if since is not None:
        rows = rows.where(F.col("date") >= date_lit(since))
    if channels is not None:
        rows = rows.where(F.col("channel").isin(list(channels)))
    if exclude:
        rows = without_channels(rows, exclude, keep_null=False)
    if only_viewed:
        rows = viewed(rows)
    if closed is not None:
        if as_of is None:
            raise ValueError("closed periods need as_of")
        if closed not in ("month", "year"):
            raise ValueError(f"closed must be 'month' or 'year', not {closed!r}")
        rows = rows.where(F.col("date") < F.trunc(date_lit(as_of), closed))
    return rows


def completion_of(views: Column | str = "views") -> Column:
    return pct(F.sum("video_engagement_100"), views)


# --- funnel ----------------------------------------------------------------------


def engagement_funnel(
    daily: DataFrame, by: Sequence[str] = ("channel",), exclude: Sequence[str] = ()
) -> DataFrame:
    """Share of views reaching each milestone, per group, and completed over started."""
    rows = without_channels(viewed(daily), exclude, keep_null=True)
    agg = rows.groupBy(*by).agg(
        views_sum().alias("views"), *[F.sum(f"video_engagement_{m}").alias(f"_m{m}") for m in MILESTONES]
    )
    names = {1: "started", 25: "p25", 50: "p50", 75: "p75", 100: "completed"}
    out = agg.select(
        *by, "views", *[round_half_up(pct(f"_m{m}", "views"), 1).alias(names[m]) for m in MILESTONES]
    )
    return out.withColumn(
        "retention_ratio", round_half_up(ratio("completed", "started") * F.lit(100.0), 1)
    )


ENGAGEMENT_FUNNEL_SQL = with_daily_cte("""
SELECT channel, views,
       floor(m1 * 100 / views * 10 + 0.5) / 10 AS started,
       floor(m25 * 100 / views * 10 + 0.5) / 10 AS p25,
       floor(m50 * 100 / views * 10 + 0.5) / 10 AS p50,
       floor(m75 * 100 / views * 10 + 0.5) / 10 AS p75,
       floor(m100 * 100 / views * 10 + 0.5) / 10 AS completed,
       floor((floor(m100 * 100 / views * 10 + 0.5) / 10)
             / nullif(floor(m1 * 100 / views * 10 + 0.5) / 10, 0) * 100 * 10 + 0.5) / 10 AS retention_ratio
FROM (SELECT channel, CAST(sum(video_view) AS BIGINT) AS views,
             sum(video_engagement_1) AS m1, sum(video_engagement_25) AS m25, sum(video_engagement_50) AS m50,
             sum(video_engagement_75) AS m75, sum(video_engagement_100) AS m100
      FROM d WHERE video_view > 0 GROUP BY channel)
""")

STAGES = (("Started", "started"), ("25%", "p25"), ("50%", "p50"), ("75%", "p75"), ("Completed", "completed"))


def funnel_stages(daily: DataFrame) -> DataFrame:
    """The overall funnel as five ordered ``(stage, stage_order, retention_pct)`` rows."""
    overall = engagement_funnel(daily, by=())
    stack = ", ".join(f"'{label}', {i + 1}, {c}" for i, (label, c) in enumerate(STAGES))
    return overall.selectExpr(f"stack(5, {stack}) AS (stage, stage_order, retention_pct)").select(
        "stage", F.col("stage_order").cast("int"), F.col("retention_pct").cast("double")
    )


def funnel_dropoff(daily: DataFrame) -> DataFrame:
    """Point drop between consecutive stages, the largest drop, and views that could be recovered."""
    overall = engagement_funnel(daily, by=())
    stack = ", ".join(f"'{label}', {i + 1}, {c}" for i, (label, c) in enumerate(STAGES))
    stages = overall.selectExpr("views", f"stack(5, {stack}) AS (stage, stage_order, retention_pct)")
    order = Window.orderBy("stage_order")  # five rows
    drops = stages.withColumn(
        "drop", round_half_up(F.lag("retention_pct").over(order) - F.col("retention_pct"), 1)
    ).where(F.col("stage_order") > 1)
    best = Window.orderBy(F.col("drop").desc_nulls_last(), "stage_order")
    return drops.select(
        "stage",
        F.col("stage_order").cast("int"),
        "drop",
        (F.row_number().over(best) == 1).alias("is_largest"),
        (F.col("views") * F.col("drop") / F.lit(100.0) * F.lit(0.2)).cast("bigint").alias("recoverable_views"),
    )


_OVERALL_FUNNEL_SQL = """
SELECT views,
       floor(m1 * 100 / views * 10 + 0.5) / 10 AS started, floor(m25 * 100 / views * 10 + 0.5) / 10 AS p25,
       floor(m50 * 100 / views * 10 + 0.5) / 10 AS p50, floor(m75 * 100 / views * 10 + 0.5) / 10 AS p75,
       floor(m100 * 100 / views * 10 + 0.5) / 10 AS completed
FROM (SELECT CAST(sum(video_view) AS BIGINT) AS views, sum(video_engagement_1) AS m1, sum(video_engagement_25) AS m25,
             sum(video_engagement_50) AS m50, sum(video_engagement_75) AS m75, sum(video_engagement_100) AS m100
      FROM d WHERE video_view > 0)
"""

_STAGE_ROWS_SQL = """
SELECT 'Started' AS stage, 1 AS stage_order, started AS retention_pct, views FROM f
UNION ALL SELECT '25%', 2, p25, views FROM f
UNION ALL SELECT '50%', 3, p50, views FROM f
UNION ALL SELECT '75%', 4, p75, views FROM f
UNION ALL SELECT 'Completed', 5, completed, views FROM f
"""

FUNNEL_STAGES_SQL = with_daily_cte(f"""
WITH f AS ({_OVERALL_FUNNEL_SQL}), s AS ({_STAGE_ROWS_SQL})
SELECT stage, stage_order, retention_pct FROM s
""")

FUNNEL_DROPOFF_SQL = with_daily_cte(f"""
WITH f AS ({_OVERALL_FUNNEL_SQL}), s AS ({_STAGE_ROWS_SQL}),
dr AS (SELECT stage, stage_order, views,
              floor((lag(retention_pct) OVER (ORDER BY stage_order) - retention_pct) * 10 + 0.5) / 10 AS drop
       FROM s)
SELECT stage, stage_order, drop,
       row_number() OVER (ORDER BY drop DESC NULLS LAST, stage_order) = 1 AS is_largest,
       CAST(trunc(views * drop / 100 * 0.2) AS BIGINT) AS recoverable_views
FROM dr WHERE stage_order > 1
""")


# --- headline KPIs and trends ------------------------------------------------------


def executive_kpis(
    daily: DataFrame, as_of: dt.date | str = "2026-01-05", since: dt.date | str | None = None
) -> DataFrame:
    """One row of headline KPIs for the period from ``since`` (default: all rows)."""
    rows = daily if since is None else daily.where(F.col("date") >= date_lit(since))
    agg = rows.agg(
        F.count_distinct("video_id").alias("videos"),
        F.count_distinct("channel").alias("channels"),
        views_sum().alias("views"),
        F.sum("video_impression").cast("bigint").alias("impressions"),
        (F.sum("video_seconds_viewed") / F.lit(3600.0)).alias("watch_hours"),
        F.avg("engagement_score").alias("engagement"),
        F.sum("video_engagement_100").alias("_m100"),
        F.avg("video_percent_viewed").alias("percent_viewed"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.count_distinct("date").alias("days_with_data"),
    )
    return agg.select(
        "videos",
        "channels",
        "views",
        "impressions",
        "watch_hours",
        "engagement",
        pct("_m100", "views").alias("completion"),
        "percent_viewed",
        pct("views", "impressions").alias("play_rate"),
        "first_date",
        "last_date",
        (F.datediff("last_date", "first_date") + 1).cast("int").alias("period_days"),
        "days_with_data",
        F.datediff(date_lit(as_of), F.col("last_date")).cast("int").alias("days_since_last"),
    )


EXECUTIVE_KPIS_SQL = with_daily_cte("""
SELECT CAST(count(DISTINCT video_id) AS BIGINT) AS videos, CAST(count(DISTINCT channel) AS BIGINT) AS channels,
       CAST(sum(video_view) AS BIGINT) AS views, CAST(sum(video_impression) AS BIGINT) AS impressions,
       sum(video_seconds_viewed) / 3600.0 AS watch_hours, avg(engagement_score) AS engagement,
       sum(video_engagement_100) * 100 / nullif(sum(video_view), 0) AS completion,
       avg(video_percent_viewed) AS percent_viewed,
       CAST(sum(video_view) AS DOUBLE) * 100 / nullif(sum(video_impression), 0) AS play_rate,
       min(date) AS first_date, max(date) AS last_date,
       CAST(max(date) - min(date) + 1 AS INTEGER) AS period_days,
       CAST(count(DISTINCT date) AS BIGINT) AS days_with_data,
       CAST(DATE '2026-01-05' - max(date) AS INTEGER) AS days_since_last
FROM d
""")


def period_start(grain: str) -> Column:
    if grain == "month":
        return F.trunc("date", "month")
    if grain == "week":
        return F.trunc("date", "week")  # weeks start on Monday
    raise ValueError(f"unknown grain {grain!r}")


def volume_trend(daily: DataFrame, grain: str = "month", by: Sequence[str] = ()) -> DataFrame:
    """Views, active videos and engagement per month or week (and group)."""
    return (
        viewed(daily)
        .groupBy(period_start(grain).alias("period"), *by)
        .agg(
            views_sum().alias("views"),
            F.count_distinct("video_id").alias("active_videos"),
            F.avg("engagement_score").alias("engagement"),
        )
    )


VOLUME_TREND_SQL = with_daily_cte("""
SELECT date_trunc('month', date)::DATE AS period, CAST(sum(video_view) AS BIGINT) AS views,
       CAST(count(DISTINCT video_id) AS BIGINT) AS active_videos, avg(engagement_score) AS engagement
FROM d WHERE video_view > 0 GROUP BY 1
""")

# Rating cut-offs (Good at or above the first, Fair at or above the second).
QUALITY_CUTS = {
    "engagement": (50.0, 35.0),
    "completion": (40.0, 25.0),
    "halfway": (55.0, 40.0),
    "percent_viewed": (50.0, 35.0),
}


def quality_rows(daily: DataFrame, exclude: Sequence[str] = AUTOPLAY_CHANNELS) -> DataFrame:
    """Viewed rows of named channels outside the autoplay list."""
    return without_channels(viewed(daily), exclude, keep_null=False)


def quality_scorecard(daily: DataFrame, exclude: Sequence[str] = AUTOPLAY_CHANNELS) -> DataFrame:
    """Engagement, completion, halfway and percent viewed, each rated Good, Fair or Needs Improvement."""
    agg = quality_rows(daily, exclude).agg(
        F.avg("engagement_score").alias("engagement"),
        pct(F.sum("video_engagement_100"), F.sum("video_view")).alias("completion"),
        pct(F.sum("video_engagement_50"), F.sum("video_view")).alias("halfway"),
        F.avg("video_percent_viewed").alias("percent_viewed"),
    )
    stack = ", ".join(f"'{m}', {m}" for m in QUALITY_CUTS)
    long = agg.selectExpr(f"stack({len(QUALITY_CUTS)}, {stack}) AS (metric, raw)")
    value = round_half_up("raw", 1)
    good = F.col("metric")
    rating = F.lit("Needs Improvement")
    for metric, (hi, lo) in QUALITY_CUTS.items():
        rating = F.when((good == metric) & (value >= hi), "Good").when(
            (good == metric) & (value >= lo), "Fair"
        ).otherwise(rating)
    return long.select("metric", value.alias("value"), rating.alias("rating"))


QUALITY_SCORECARD_SQL = with_daily_cte("""
WITH a AS (
    SELECT avg(engagement_score) AS engagement,
           sum(video_engagement_100) * 100 / nullif(sum(video_view), 0) AS completion,
           sum(video_engagement_50) * 100 / nullif(sum(video_view), 0) AS halfway,
           avg(video_percent_viewed) AS percent_viewed
    FROM d WHERE video_view > 0 AND channel IS NOT NULL AND channel NOT IN ('Lobby Loop')
), l AS (
    SELECT 'engagement' AS metric, floor(engagement * 10 + 0.5) / 10 AS value, 50 AS hi, 35 AS lo FROM a
    UNION ALL SELECT 'completion', floor(completion * 10 + 0.5) / 10, 40, 25 FROM a
    UNION ALL SELECT 'halfway', floor(halfway * 10 + 0.5) / 10, 55, 40 FROM a
    UNION ALL SELECT 'percent_viewed', floor(percent_viewed * 10 + 0.5) / 10, 50, 35 FROM a
)
SELECT metric, value, CASE WHEN value >= hi THEN 'Good' WHEN value >= lo THEN 'Fair' ELSE 'Needs Improvement' END AS rating
FROM l
""")


# --- length buckets ----------------------------------------------------------------


def bucket_labels(edges: Sequence[float]) -> list[str]:
    def fmt(x: float) -> str:
        return str(int(x)) if float(x).is_integer() else str(x)

    bounds = [0, *edges]
    return [f"{fmt(a)}-{fmt(b)}" for a, b in zip(bounds, bounds[1:])] + [f"{fmt(edges[-1])}+"]


def bucket_of(minutes: Column, edges: Sequence[float]) -> tuple[Column, Column]:
    """Bucket label and order for inclusive upper edges; beyond the last edge is ``<last>+``."""
    labels = bucket_labels(edges)
    label = F.lit(labels[-1])
    order = F.lit(len(labels))
    for i in range(len(edges) - 1, -1, -1):
        label = F.when(minutes <= F.lit(float(edges[i])), F.lit(labels[i])).otherwise(label)
        order = F.when(minutes <= F.lit(float(edges[i])), F.lit(i + 1)).otherwise(order)
    return label, order.cast("int")


DEFAULT_EDGES = (1, 3, 5, 10, 20, 30)


def duration_buckets(
    daily: DataFrame, edges: Sequence[float] = DEFAULT_EDGES, by: Sequence[str] = ()
) -> DataFrame:
    """Videos, views, engagement, completion and halfway rate per video-length bucket."""
    minutes = F.col("video_duration") / F.lit(60000.0)
    label, order = bucket_of(minutes, edges)
    rows = viewed(daily).where(F.col("video_duration") > 0)
    return rows.groupBy(*by, label.alias("bucket"), order.alias("bucket_order")).agg(
        F.count_distinct("video_id").alias("videos"),
        views_sum().alias("views"),
        F.avg("engagement_score").alias("engagement"),
        pct(F.sum("video_engagement_100"), F.sum("video_view")).alias("completion"),
        pct(F.sum("video_engagement_50"), F.sum("video_view")).alias("halfway"),
    )


DURATION_BUCKETS_SQL = with_daily_cte("""
SELECT bucket, bucket_order, CAST(count(DISTINCT video_id) AS BIGINT) AS videos,
       CAST(sum(video_view) AS BIGINT) AS views, avg(engagement_score) AS engagement,
       sum(video_engagement_100) * 100 / nullif(sum(video_view), 0) AS completion,
       sum(video_engagement_50) * 100 / nullif(sum(video_view), 0) AS halfway
FROM (SELECT *,
        CASE WHEN video_duration / 60000.0 <= 1 THEN '0-1' WHEN video_duration / 60000.0 <= 3 THEN '1-3'
             WHEN video_duration / 60000.0 <= 5 THEN '3-5' WHEN video_duration / 60000.0 <= 10 THEN '5-10'
             WHEN video_duration / 60000.0 <= 20 THEN '10-20' WHEN video_duration / 60000.0 <= 30 THEN '20-30'
             ELSE '30+' END AS bucket,
        CAST(CASE WHEN video_duration / 60000.0 <= 1 THEN 1 WHEN video_duration / 60000.0 <= 3 THEN 2
             WHEN video_duration / 60000.0 <= 5 THEN 3 WHEN video_duration / 60000.0 <= 10 THEN 4
             WHEN video_duration / 60000.0 <= 20 THEN 5 WHEN video_duration / 60000.0 <= 30 THEN 6
             ELSE 7 END AS INTEGER) AS bucket_order
      FROM d WHERE video_view > 0 AND video_duration > 0)
GROUP BY bucket, bucket_order
""")


def duration_sweet_spot(
    daily: DataFrame,
    exclude: Sequence[str] = AUTOPLAY_CHANNELS,
    by: Sequence[str] = (),
    edges: Sequence[float] = DEFAULT_EDGES,
) -> DataFrame:
    """Best and worst bucket by completion, their gap, the most produced bucket and a mismatch flag."""
    buckets = duration_buckets(without_channels(daily, exclude, keep_null=False), edges, by)
    agg = buckets.groupBy(*by).agg(
        F.max_by(F.struct("bucket", "completion"), F.struct("completion", -F.col("bucket_order"))).alias("_best"),
        F.min_by(F.struct("bucket", "completion"), F.struct("completion", "bucket_order")).alias("_worst"),
        F.max_by("bucket", F.struct("videos", -F.col("bucket_order"))).alias("most_produced"),
    )
    return agg.select(
        *by,
        F.col("_best.bucket").alias("best_bucket"),
        F.col("_worst.bucket").alias("worst_bucket"),
        (F.col("_best.completion") - F.col("_worst.completion")).alias("gap"),
        "most_produced",
        (F.col("most_produced") != F.col("_best.bucket")).alias("mismatch"),
    )


DURATION_SWEET_SPOT_SQL = with_daily_cte("""
WITH b AS (
    SELECT bucket, bucket_order, count(DISTINCT video_id) AS videos,
           sum(video_engagement_100) * 100 / nullif(sum(video_view), 0) AS completion
    FROM (SELECT *,
            CASE WHEN video_duration / 60000.0 <= 1 THEN '0-1' WHEN video_duration / 60000.0 <= 3 THEN '1-3'
                 WHEN video_duration / 60000.0 <= 5 THEN '3-5' WHEN video_duration / 60000.0 <= 10 THEN '5-10'
                 WHEN video_duration / 60000.0 <= 20 THEN '10-20' WHEN video_duration / 60000.0 <= 30 THEN '20-30'
                 ELSE '30+' END AS bucket,
            CASE WHEN video_duration / 60000.0 <= 1 THEN 1 WHEN video_duration / 60000.0 <= 3 THEN 2
                 WHEN video_duration / 60000.0 <= 5 THEN 3 WHEN video_duration / 60000.0 <= 10 THEN 4
                 WHEN video_duration / 60000.0 <= 20 THEN 5 WHEN video_duration / 60000.0 <= 30 THEN 6
                 ELSE 7 END AS bucket_order
          FROM d WHERE video_view > 0 AND video_duration > 0 AND channel IS NOT NULL AND channel NOT IN ('Lobby Loop'))
    GROUP BY 1, 2
),
best AS (SELECT bucket, completion FROM b ORDER BY completion DESC, bucket_order LIMIT 1),
worst AS (SELECT bucket, completion FROM b ORDER BY completion ASC, bucket_order LIMIT 1),
most AS (SELECT bucket FROM b ORDER BY videos DESC, bucket_order LIMIT 1)
SELECT best.bucket AS best_bucket, worst.bucket AS worst_bucket, best.completion - worst.completion AS gap,
       most.bucket AS most_produced, most.bucket <> best.bucket AS mismatch
FROM best, worst, most
""")


# --- channels and content ------------------------------------------------------------


def channel_performance(daily: DataFrame) -> DataFrame:
    """Per-channel scorecard over viewed rows (a NULL channel is a group); unrounded."""
    agg = viewed(daily).groupBy("channel").agg(
        F.count_distinct("video_id").alias("videos"),
        views_sum().alias("views"),
        (F.sum("video_seconds_viewed") / F.lit(3600.0)).alias("watch_hours"),
        F.avg("engagement_score").alias("engagement"),
        F.sum("video_engagement_100").alias("_m100"),
        F.avg("video_percent_viewed").alias("percent_viewed"),
        F.sum("video_impression").alias("_imp"),
        F.sum("views_mobile").alias("_mobile"),
        F.avg(F.col("video_duration") / F.lit(60000.0)).alias("avg_minutes"),
    )
    return agg.select(
        "channel",
        "videos",
        "views",
        ratio("views", "videos").alias("views_per_video"),
        "watch_hours",
        "engagement",
        pct("_m100", "views").alias("completion"),
        "percent_viewed",
        pct("views", "_imp").alias("play_rate"),
        pct("_mobile", "views").alias("mobile_share"),
        "avg_minutes",
    )


CHANNEL_PERFORMANCE_BODY = """
SELECT channel, CAST(count(DISTINCT video_id) AS BIGINT) AS videos, CAST(sum(video_view) AS BIGINT) AS views,
       CAST(sum(video_view) AS DOUBLE) / count(DISTINCT video_id) AS views_per_video,
       sum(video_seconds_viewed) / 3600.0 AS watch_hours, avg(engagement_score) AS engagement,
       sum(video_engagement_100) * 100 / nullif(sum(video_view), 0) AS completion,
       avg(video_percent_viewed) AS percent_viewed,
       CAST(sum(video_view) AS DOUBLE) * 100 / nullif(sum(video_impression), 0) AS play_rate,
       CAST(sum(views_mobile) AS DOUBLE) * 100 / nullif(sum(video_view), 0) AS mobile_share,
       avg(video_duration / 60000.0) AS avg_minutes
FROM d WHERE video_view > 0 GROUP BY channel
"""
CHANNEL_PERFORMANCE_SQL = with_daily_cte(CHANNEL_PERFORMANCE_BODY)


def device_mix_engagement(daily: DataFrame, min_views: int = 100) -> DataFrame:
    """Mobile share beside engagement and completion for channels with enough views."""
    return channel_performance(daily).where(F.col("views") >= min_views).select(
        "channel", "views", "mobile_share", "engagement", "completion"
    )


DEVICE_MIX_ENGAGEMENT_SQL = with_daily_cte(f"""
SELECT channel, views, mobile_share, engagement, completion FROM ({CHANNEL_PERFORMANCE_BODY}) WHERE views >= 100
""")


def content_type_performance(daily: DataFrame, min_views: int = 100, k: int = 15) -> DataFrame:
    """Top content types by views (NULL type as ``Unclassified``)."""
    agg = (
        viewed(daily)
        .groupBy(F.coalesce("video_content_type", F.lit("Unclassified")).alias("content_type"))
        .agg(
            F.count_distinct("video_id").alias("videos"),
            views_sum().alias("views"),
            F.avg("engagement_score").alias("engagement"),
            pct(F.sum("video_engagement_100"), F.sum("video_view")).alias("completion"),
            F.avg(F.col("video_duration") / F.lit(60000.0)).alias("avg_minutes"),
        )
        .withColumn("views_per_video", ratio("views", "videos"))
    )
    return agg.where(F.col("views") >= min_views).orderBy(F.desc("views"), "content_type").limit(k)


CONTENT_TYPE_PERFORMANCE_SQL = with_daily_cte("""
SELECT coalesce(video_content_type, 'Unclassified') AS content_type,
       CAST(count(DISTINCT video_id) AS BIGINT) AS videos, CAST(sum(video_view) AS BIGINT) AS views,
       avg(engagement_score) AS engagement,
       sum(video_engagement_100) * 100 / nullif(sum(video_view), 0) AS completion,
       avg(video_duration / 60000.0) AS avg_minutes,
       CAST(sum(video_view) AS DOUBLE) / count(DISTINCT video_id) AS views_per_video
FROM d WHERE video_view > 0 GROUP BY 1 HAVING sum(video_view) >= 100
ORDER BY views DESC, content_type LIMIT 15
""")


def country_performance(
    daily: DataFrame,
    exclude: Sequence[str] = AUTOPLAY_CHANNELS,
    min_views: int = 50,
    k: int = 15,
    by: Sequence[str] = (),
) -> DataFrame:
    """Top video countries (the video's country tag, NULL as ``Not Specified``) by views."""
    rows = without_channels(viewed(daily), exclude, keep_null=False)
    agg = rows.groupBy(*by, F.coalesce("country", F.lit("Not Specified")).alias("country")).agg(
        views_sum().alias("views"),
        F.count_distinct("video_id").alias("videos"),
        F.avg("engagement_score").alias("engagement"),
        pct(F.sum("video_engagement_100"), F.sum("video_view")).alias("completion"),
        pct(F.sum("views_mobile"), F.sum("video_view")).alias("mobile_share"),
    )
    return agg.where(F.col("views") >= min_views).orderBy(F.desc("views"), "country").limit(k)


COUNTRY_PERFORMANCE_SQL = with_daily_cte("""
SELECT coalesce(country, 'Not Specified') AS country, CAST(sum(video_view) AS BIGINT) AS views,
       CAST(count(DISTINCT video_id) AS BIGINT) AS videos, avg(engagement_score) AS engagement,
       sum(video_engagement_100) * 100 / nullif(sum(video_view), 0) AS completion,
       CAST(sum(views_mobile) AS DOUBLE) * 100 / nullif(sum(video_view), 0) AS mobile_share
FROM d WHERE video_view > 0 AND channel IS NOT NULL AND channel NOT IN ('Lobby Loop')
GROUP BY 1 HAVING sum(video_view) >= 50 ORDER BY views DESC, country LIMIT 15
""")


def day_of_week_pattern(daily: DataFrame) -> DataFrame:
    """Views and engagement per weekday (0 = Sunday), each day's share and the peak day."""
    agg = viewed(daily).groupBy(weekday_sunday0("date").alias("weekday")).agg(
        views_sum().alias("views"), F.avg("engagement_score").alias("engagement")
    )
    everything = Window.partitionBy()  # at most seven rows
    peak = Window.orderBy(F.desc("views"), "weekday")
    return agg.select(
        "weekday",
        "views",
        "engagement",
        pct("views", F.sum("views").over(everything)).alias("share"),
        (F.row_number().over(peak) == 1).alias("is_peak"),
    )


DAY_OF_WEEK_PATTERN_SQL = with_daily_cte("""
SELECT weekday, views, engagement, views * 100.0 / sum(views) OVER () AS share,
       row_number() OVER (ORDER BY views DESC, weekday) = 1 AS is_peak
FROM (SELECT CAST(dayofweek(date) AS INTEGER) AS weekday, CAST(sum(video_view) AS BIGINT) AS views,
             avg(engagement_score) AS engagement FROM d WHERE video_view > 0 GROUP BY 1)
""")


def monthly_seasonality(daily: DataFrame, min_months: int = 4) -> DataFrame:
    """Views and engagement per calendar month, with peak and low month when enough months exist."""
    agg = viewed(daily).groupBy(F.month("date").alias("month")).agg(
        views_sum().alias("views"), F.avg("engagement_score").alias("engagement")
    )
    everything = Window.partitionBy()  # at most twelve rows
    enough = F.count("*").over(everything) >= min_months
    return agg.select(
        F.col("month").cast("int"),
        "views",
        "engagement",
        (enough & (F.row_number().over(Window.orderBy(F.desc("views"), "month")) == 1)).alias("is_peak"),
        (enough & (F.row_number().over(Window.orderBy("views", "month")) == 1)).alias("is_low"),
    )


MONTHLY_SEASONALITY_SQL = with_daily_cte("""
SELECT month, views, engagement,
       count(*) OVER () > 3 AND row_number() OVER (ORDER BY views DESC, month) = 1 AS is_peak,
       count(*) OVER () > 3 AND row_number() OVER (ORDER BY views, month) = 1 AS is_low
FROM (SELECT CAST(month(date) AS INTEGER) AS month, CAST(sum(video_view) AS BIGINT) AS views,
             avg(engagement_score) AS engagement FROM d WHERE video_view > 0 GROUP BY 1)
""")


# --- stale and ageing content -----------------------------------------------------------


def stale_content(daily: DataFrame, as_of: dt.date | str = "2026-01-05", days: int = 180) -> DataFrame:
    """Videos whose last viewed day is more than ``days`` before ``as_of``; never viewed excluded."""
    end = date_lit(as_of)
    agg = daily.groupBy("channel", "video_id").agg(
        F.max("dt_last_viewed").alias("last_viewed"),
        F.max("name").alias("name"),
        views_sum().alias("lifetime_views"),
        F.to_date(F.max("created_at")).alias("created"),
        (F.max("video_duration") / F.lit(60000.0)).alias("minutes"),
    )
    idle = F.datediff(end, F.col("last_viewed"))
    return agg.where(F.col("last_viewed").isNotNull() & (idle > days)).select(
        "channel", "video_id", "name", "last_viewed", "lifetime_views", "created", "minutes",
        idle.cast("int").alias("idle_days"),
    )


STALE_CONTENT_BODY = """
SELECT channel, video_id, max(name) AS name, max(dt_last_viewed) AS last_viewed,
       CAST(sum(video_view) AS BIGINT) AS lifetime_views, CAST(max(created_at) AS DATE) AS created,
       max(video_duration) / 60000.0 AS minutes, CAST(DATE '2026-01-05' - max(dt_last_viewed) AS INTEGER) AS idle_days
FROM d GROUP BY channel, video_id
HAVING max(dt_last_viewed) IS NOT NULL AND DATE '2026-01-05' - max(dt_last_viewed) > 180
"""
STALE_CONTENT_SQL = with_daily_cte(STALE_CONTENT_BODY)


def stale_summary(stale: DataFrame) -> DataFrame:
    """Count, stored hours and lifetime views of stale videos; zeros when there are none."""
    return stale.agg(
        F.count("*").alias("videos"),
        F.coalesce(F.sum("minutes") / F.lit(60.0), F.lit(0.0)).alias("stored_hours"),
        F.coalesce(F.sum("lifetime_views"), F.lit(0)).cast("bigint").alias("lifetime_views"),
    )


STALE_SUMMARY_SQL = with_daily_cte(f"""
SELECT CAST(count(*) AS BIGINT) AS videos, coalesce(sum(minutes) / 60.0, 0.0) AS stored_hours,
       CAST(coalesce(sum(lifetime_views), 0) AS BIGINT) AS lifetime_views
FROM ({STALE_CONTENT_BODY})
""")

AGE_EDGES = (90, 180, 365, 730)
AGE_LABELS = ("0-90", "91-180", "181-365", "366-730", "730+")


def content_age_distribution(daily: DataFrame, as_of: dt.date | str = "2026-01-05") -> DataFrame:
    """Videos, views and engagement (mean of per-video means) by content age bucket."""
    per_video = viewed(daily).groupBy("video_id").agg(
        views_sum().alias("views"),
        F.avg("engagement_score").alias("engagement"),
        F.to_date(F.max("created_at")).alias("created"),
    )
    age = F.datediff(date_lit(as_of), F.col("created"))
    label = F.lit(AGE_LABELS[-1])
    order = F.lit(len(AGE_LABELS))
    for i in range(len(AGE_EDGES) - 1, -1, -1):
        label = F.when(age <= AGE_EDGES[i], F.lit(AGE_LABELS[i])).otherwise(label)
        order = F.when(age <= AGE_EDGES[i], F.lit(i + 1)).otherwise(order)
    return (
        per_video.where(age.isNotNull())
        .groupBy(label.alias("bucket"), order.cast("int").alias("bucket_order"))
        .agg(
            F.count("*").alias("videos"),
            F.sum("views").cast("bigint").alias("views"),
            F.avg("engagement").alias("engagement"),
        )
    )


CONTENT_AGE_DISTRIBUTION_SQL = with_daily_cte("""
SELECT CASE WHEN age <= 90 THEN '0-90' WHEN age <= 180 THEN '91-180' WHEN age <= 365 THEN '181-365'
            WHEN age <= 730 THEN '366-730' ELSE '730+' END AS bucket,
       CAST(CASE WHEN age <= 90 THEN 1 WHEN age <= 180 THEN 2 WHEN age <= 365 THEN 3
            WHEN age <= 730 THEN 4 ELSE 5 END AS INTEGER) AS bucket_order,
       CAST(count(*) AS BIGINT) AS videos, CAST(sum(views) AS BIGINT) AS views, avg(engagement) AS engagement
FROM (SELECT video_id, sum(video_view) AS views, avg(engagement_score) AS engagement,
             DATE '2026-01-05' - CAST(max(created_at) AS DATE) AS age
      FROM d WHERE video_view > 0 GROUP BY video_id)
WHERE age IS NOT NULL GROUP BY 1, 2
""")
