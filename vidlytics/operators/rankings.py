"""Top-k video rankings over the daily table.

Each ranking aggregates per (channel, video_id), filters, and takes the first k
with ``orderBy(..).limit(k)``, which Spark plans as a per-partition top-k
(``TakeOrderedAndProject``) rather than a full sort. Ties always end on the key.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vidlytics.functions.core import date_lit, pct, round_half_up, views_sum
from vidlytics.operators.facts import with_daily_cte
from vidlytics.operators.reports import viewed, without_channels
from vidlytics.operators.stats import exact_median, materialize, with_scalars

GROUP = ("channel", "video_id")


def ranked(df: DataFrame, order: list[Column], k: int, columns: list[str]) -> DataFrame:
    """First ``k`` rows by ``order`` with ``rank`` 1..k; the window only sees the k kept rows."""
    top = df.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), *columns)


def video_totals_viewed(daily: DataFrame) -> DataFrame:
    return viewed(daily).groupBy(*GROUP).agg(
        F.max("name").alias("title"),
        views_sum().alias("views"),
        F.avg("engagement_score").alias("engagement"),
        pct(F.sum("video_engagement_100"), F.sum("video_view")).alias("completion"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
    )


def top_by_views(daily: DataFrame, k: int = 20) -> DataFrame:
    """Most viewed videos with engagement, completion and first and last view date."""
    order = [F.desc("views"), F.asc("video_id"), F.asc_nulls_first("channel")]
    cols = ["channel", "video_id", "title", "views", "engagement", "completion", "first_date", "last_date"]
    return ranked(video_totals_viewed(daily), order, k, cols)


VIDEO_GROUPS_BODY = """
SELECT channel, video_id, max(name) AS title, CAST(sum(video_view) AS BIGINT) AS views,
       avg(engagement_score) AS engagement,
       sum(video_engagement_100) * 100 / nullif(sum(video_view), 0) AS completion,
       min(date) AS first_date, max(date) AS last_date
FROM d WHERE video_view > 0 GROUP BY channel, video_id
"""

TOP_BY_VIEWS_SQL = with_daily_cte(f"""
SELECT CAST(row_number() OVER (ORDER BY views DESC, video_id, channel NULLS FIRST) AS INTEGER) AS rank,
       channel, video_id, title, views, engagement, completion, first_date, last_date
FROM ({VIDEO_GROUPS_BODY}) ORDER BY rank LIMIT 20
""")


def top_by_engagement(daily: DataFrame, min_views: int = 100, k: int = 20, exclude=()) -> DataFrame:
    """Highest (rounded) engagement among videos with at least ``min_views`` views."""
    rows = without_channels(daily, exclude, keep_null=True) if exclude else daily
    g = video_totals_viewed(rows).where(F.col("views") >= min_views).withColumn(
        "engagement", round_half_up("engagement", 1)
    )
    order = [F.desc("engagement"), F.desc("views"), F.asc("video_id"), F.asc_nulls_first("channel")]
    return ranked(g, order, k, ["channel", "video_id", "title", "views", "engagement"])


TOP_BY_ENGAGEMENT_SQL = with_daily_cte(f"""
SELECT CAST(row_number() OVER (ORDER BY e DESC, views DESC, video_id, channel NULLS FIRST) AS INTEGER) AS rank,
       channel, video_id, title, views, e AS engagement
FROM (SELECT *, floor(engagement * 10 + 0.5) / 10 AS e FROM ({VIDEO_GROUPS_BODY}) WHERE views >= 100)
ORDER BY rank LIMIT 20
""")


def impression_groups(daily: DataFrame) -> DataFrame:
    return daily.where(F.col("video_impression") > 0).groupBy(*GROUP).agg(
        F.max("name").alias("title"),
        F.sum("video_impression").cast("bigint").alias("impressions"),
        views_sum().alias("views"),
    ).withColumn("play_rate", pct("views", "impressions"))


IMPRESSION_GROUPS_BODY = """
SELECT channel, video_id, max(name) AS title, CAST(sum(video_impression) AS BIGINT) AS impressions,
       CAST(sum(video_view) AS BIGINT) AS views,
       CAST(sum(video_view) AS DOUBLE) * 100 / nullif(sum(video_impression), 0) AS play_rate
FROM d WHERE video_impression > 0 GROUP BY channel, video_id
"""


def problem_videos(daily: DataFrame, k: int = 20, min_impressions: int = 200, max_play_rate: float = 30.0):
    """Videos shown often but rarely played: many impressions and a low play rate."""
    g = impression_groups(daily).where(
        (F.col("impressions") >= min_impressions) & (F.col("play_rate") < max_play_rate)
    )
    order = [F.desc("impressions"), F.asc("video_id"), F.asc_nulls_first("channel")]
    return ranked(g, order, k, ["channel", "video_id", "title", "impressions", "views", "play_rate"])


PROBLEM_VIDEOS_SQL = with_daily_cte(f"""
SELECT CAST(row_number() OVER (ORDER BY impressions DESC, video_id, channel NULLS FIRST) AS INTEGER) AS rank,
       channel, video_id, title, impressions, views, play_rate
FROM ({IMPRESSION_GROUPS_BODY}) WHERE impressions >= 200 AND play_rate < 30 ORDER BY rank LIMIT 20
""")


def hidden_gems(daily: DataFrame, k: int = 20, min_engagement: float = 70.0, views_range=(20, 199)):
    """Highly engaging videos with few views."""
    g = video_totals_viewed(daily).where(
        (F.col("engagement") > min_engagement) & F.col("views").between(*views_range)
    )
    order = [F.desc("engagement"), F.asc("video_id"), F.asc_nulls_first("channel")]
    return ranked(g, order, k, ["channel", "video_id", "title", "views", "engagement"])


HIDDEN_GEMS_SQL = with_daily_cte(f"""
SELECT CAST(row_number() OVER (ORDER BY engagement DESC, video_id, channel NULLS FIRST) AS INTEGER) AS rank,
       channel, video_id, title, views, engagement
FROM ({VIDEO_GROUPS_BODY}) WHERE engagement > 70 AND views BETWEEN 20 AND 199 ORDER BY rank LIMIT 20
""")


def lowest_play_rate(daily: DataFrame, k: int = 20, min_impressions: int = 100) -> DataFrame:
    """Lowest play rate (2 decimals) among videos with enough impressions."""
    g = impression_groups(daily).where(F.col("impressions") >= min_impressions).withColumn(
        "play_rate", round_half_up("play_rate", 2)
    )
    order = [F.asc("play_rate"), F.desc("impressions"), F.asc("video_id"), F.asc_nulls_first("channel")]
    return ranked(g, order, k, ["channel", "video_id", "title", "impressions", "views", "play_rate"])


LOWEST_PLAY_RATE_SQL = with_daily_cte(f"""
SELECT CAST(row_number() OVER (ORDER BY pr, impressions DESC, video_id, channel NULLS FIRST) AS INTEGER) AS rank,
       channel, video_id, title, impressions, views, pr AS play_rate
FROM (SELECT *, floor(play_rate * 100 + 0.5) / 100 AS pr FROM ({IMPRESSION_GROUPS_BODY}) WHERE impressions >= 100)
ORDER BY rank LIMIT 20
""")


def trending_videos(daily: DataFrame, as_of: dt.date | str = "2025-12-31", days: int = 30, k: int = 15):
    """Most viewed videos since ``as_of - days`` (inclusive, no upper bound)."""
    rows = viewed(daily).where(F.col("date") >= F.date_sub(date_lit(as_of), days))
    g = rows.groupBy(*GROUP).agg(
        F.max("name").alias("title"), views_sum().alias("views"), F.avg("engagement_score").alias("engagement")
    )
    order = [F.desc("views"), F.asc("video_id"), F.asc_nulls_first("channel")]
    return ranked(g, order, k, ["channel", "video_id", "title", "views", "engagement"])


TRENDING_VIDEOS_SQL = with_daily_cte("""
SELECT CAST(row_number() OVER (ORDER BY views DESC, video_id, channel NULLS FIRST) AS INTEGER) AS rank,
       channel, video_id, title, views, engagement
FROM (SELECT channel, video_id, max(name) AS title, CAST(sum(video_view) AS BIGINT) AS views,
             avg(engagement_score) AS engagement
      FROM d WHERE video_view > 0 AND date >= DATE '2025-12-31' - 30 GROUP BY channel, video_id)
ORDER BY rank LIMIT 15
""")


def recent_performers(daily: DataFrame, as_of: dt.date | str = "2026-01-05", days: int = 90, k: int = 10):
    """Recently created videos far above (over 2x) or below (under half) the cohort's median views."""
    end = date_lit(as_of)
    created = F.to_date("created_at")
    cohort = materialize(
        viewed(daily)
        .where(created.between(F.date_sub(end, days), end))
        .groupBy("video_id")
        .agg(F.max("name").alias("name"), views_sum().alias("views"))
    )
    median = exact_median(cohort, "views")
    tagged = with_scalars(cohort, median)
    top = ranked(
        tagged.where(F.col("views") > 2 * F.col("median")),
        [F.desc("views"), F.asc("video_id")], k, ["video_id", "name", "views", "median"],
    ).withColumn("grp", F.lit("top"))
    bottom = ranked(
        tagged.where(F.col("views") < F.col("median") / 2),
        [F.asc("views"), F.asc("video_id")], k, ["video_id", "name", "views", "median"],
    ).withColumn("grp", F.lit("bottom"))
    return top.unionByName(bottom).select("grp", "rank", "video_id", "name", "views", "median")


RECENT_PERFORMERS_SQL = with_daily_cte("""
WITH c AS (
    SELECT video_id, max(name) AS name, CAST(sum(video_view) AS BIGINT) AS views
    FROM d WHERE video_view > 0 AND CAST(created_at AS DATE) BETWEEN DATE '2026-01-05' - 90 AND DATE '2026-01-05'
    GROUP BY video_id
), m AS (SELECT CAST(median(views) AS DOUBLE) AS median FROM c)
SELECT * FROM (
    SELECT 'top' AS grp, CAST(row_number() OVER (ORDER BY views DESC, video_id) AS INTEGER) AS rank,
           video_id, name, views, median FROM c, m WHERE views > 2 * median
) WHERE rank <= 10
UNION ALL
SELECT * FROM (
    SELECT 'bottom' AS grp, CAST(row_number() OVER (ORDER BY views, video_id) AS INTEGER) AS rank,
           video_id, name, views, median
    FROM c, m WHERE views < median / 2
) WHERE rank <= 10
""")
