"""Cross-platform tables: both platforms' daily rows in one keyed table, and reports on it."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vidlytics.functions.core import pct, views_sum
from vidlytics.operators.facts import DAILY_FACTS_SQL, with_cte
from vidlytics.operators.portal import PORTAL_VIDEO_DAILY_SQL

PORTAL_ACCOUNT = "portal-0001"

UNIFIED_TYPES = (
    ("platform", "string"), ("account_id", "string"), ("video_id", "string"), ("date", "date"),
    ("channel", "string"), ("title", "string"), ("views", "bigint"),
    ("views_desktop", "bigint"), ("views_mobile", "bigint"), ("views_tablet", "bigint"), ("views_other", "bigint"),
    ("browser_chrome", "bigint"), ("browser_edge", "bigint"), ("browser_other", "bigint"),
    ("video_impression", "bigint"), ("video_seconds_viewed", "bigint"), ("duration_seconds", "double"),
    ("comment_count", "bigint"), ("play_rate", "double"), ("engagement_score", "double"),
    ("video_engagement_1", "double"), ("video_engagement_50", "double"), ("video_engagement_100", "double"),
    ("score", "double"), ("created_at", "timestamp"), ("published_at", "timestamp"), ("dt_last_viewed", "date"),
    ("uploaded_by", "string"), ("tags", "string"), ("category", "string"),
    ("video_content_type", "string"), ("business_unit", "string"),
)
UNIFIED_COLUMNS = tuple(c for c, _ in UNIFIED_TYPES)


def _typed(exprs: dict[str, F.Column]) -> list[F.Column]:
    """Every unified column in order; absent ones are typed NULLs, never 0."""
    return [
        (exprs[c] if c in exprs else F.lit(None)).cast(t).alias(c) for c, t in UNIFIED_TYPES
    ]


def _categories(accounts: DataFrame) -> DataFrame:
    # Spark broadcasts this configuration table when its measured size allows.
    return accounts.select("account_id", F.col("category").alias("_category")).dropDuplicates(["account_id"])


def conform_cloud(daily: DataFrame, accounts: DataFrame) -> DataFrame:
    """Video-cloud daily rows in the unified shape; browser, comment and score columns NULL."""
    rows = daily.join(_categories(accounts), ["account_id"], "left")
    return rows.select(*_typed({
        "platform": F.lit("cloud"),
        "account_id": F.col("account_id"),
        "video_id": F.col("video_id"),
        "date": F.col("date"),
        "channel": F.col("channel"),
        "title": F.col("name"),
        "views": F.col("video_view"),
        **{c: F.col(c) for c in ("views_desktop", "views_mobile", "views_tablet", "views_other")},
        "video_impression": F.col("video_impression"),
        "video_seconds_viewed": F.col("video_seconds_viewed"),
        "duration_seconds": F.col("video_duration") / F.lit(1000.0),
        **{c: F.col(c) for c in ("play_rate", "engagement_score", "video_engagement_1", "video_engagement_50",
                                 "video_engagement_100", "created_at", "published_at", "dt_last_viewed", "tags",
                                 "video_content_type", "business_unit")},
        "uploaded_by": F.col("cf_video_owner_email"),
        "category": F.col("_category"),
    }))


def conform_portal(video_daily: DataFrame, accounts: DataFrame, account_id: str = PORTAL_ACCOUNT) -> DataFrame:
    """Portal recorded-video rows in the unified shape under one constant account."""
    rows = video_daily.withColumn("account_id", F.lit(account_id)).join(_categories(accounts), ["account_id"], "left")
    return rows.select(*_typed({
        "platform": F.lit("portal"),
        "account_id": F.col("account_id"),
        "video_id": F.col("video_id"),
        "date": F.col("date"),
        "title": F.col("title"),
        "views": F.col("views"),
        "views_desktop": F.col("device_desktop"),
        "views_mobile": F.col("device_mobile"),
        "views_other": F.col("device_other"),
        **{c: F.col(c) for c in ("browser_chrome", "browser_edge", "browser_other", "comment_count", "score",
                                 "uploaded_by", "tags")},
        "duration_seconds": F.col("duration"),
        "created_at": F.col("when_uploaded"),
        "published_at": F.col("when_published"),
        "dt_last_viewed": F.to_date("last_viewed"),
        "category": F.col("_category"),
    }))


def unify_platforms(
    daily: DataFrame | None, video_daily: DataFrame | None, accounts: DataFrame
) -> DataFrame:
    """Both conformed sources in one table keyed by platform, account, video and date.

    Either source may be ``None`` (not loaded); the other's rows pass unchanged.
    """
    parts = []
    if daily is not None:
        parts.append(conform_cloud(daily, accounts))
    if video_daily is not None:
        parts.append(conform_portal(video_daily, accounts))
    if not parts:
        raise ValueError("at least one platform is required")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


UNIFY_PLATFORMS_BODY = f"""
WITH d AS ({DAILY_FACTS_SQL}), pv AS ({PORTAL_VIDEO_DAILY_SQL})
SELECT 'cloud' AS platform, d.account_id, d.video_id, d.date, d.channel, d.name AS title, d.video_view AS views,
       d.views_desktop, d.views_mobile, d.views_tablet, d.views_other,
       CAST(NULL AS BIGINT) AS browser_chrome, CAST(NULL AS BIGINT) AS browser_edge, CAST(NULL AS BIGINT) AS browser_other,
       d.video_impression, d.video_seconds_viewed, d.video_duration / 1000.0 AS duration_seconds,
       CAST(NULL AS BIGINT) AS comment_count, d.play_rate, d.engagement_score, d.video_engagement_1,
       d.video_engagement_50, d.video_engagement_100, CAST(NULL AS DOUBLE) AS score, d.created_at, d.published_at,
       d.dt_last_viewed, d.cf_video_owner_email AS uploaded_by, d.tags, a.category, d.video_content_type, d.business_unit
FROM d LEFT JOIN accounts a ON d.account_id = a.account_id
UNION ALL
SELECT 'portal', 'portal-0001', pv.video_id, pv.date, NULL, pv.title, pv.views,
       pv.device_desktop, pv.device_mobile, NULL, pv.device_other, pv.browser_chrome, pv.browser_edge, pv.browser_other,
       NULL, NULL, CAST(pv.duration AS DOUBLE), pv.comment_count, NULL, NULL, NULL, NULL, NULL, pv.score,
       pv.when_uploaded, pv.when_published, CAST(pv.last_viewed AS DATE), pv.uploaded_by, pv.tags,
       (SELECT category FROM accounts WHERE account_id = 'portal-0001'), NULL, NULL
FROM pv
"""
UNIFY_PLATFORMS_SQL = UNIFY_PLATFORMS_BODY


def with_unified_cte(body: str) -> str:
    return with_cte("u", UNIFY_PLATFORMS_BODY, body)


def account_dimension(accounts: DataFrame) -> DataFrame:
    """The account dimension: every configured account, active."""
    return accounts.select(
        "platform", "account_id", "account_name", F.col("category").alias("account_category"),
        F.lit(True).alias("is_active"),
    )


ACCOUNT_DIMENSION_SQL = """
SELECT platform, account_id, account_name, category AS account_category, true AS is_active FROM accounts
"""


def unified_video_dimension(unified: DataFrame) -> DataFrame:
    """Per platform, account and video: metadata of the latest row, date range and total views."""
    attrs = ("title", "channel", "category", "duration_seconds", "created_at", "uploaded_by")
    return unified.groupBy("platform", "account_id", "video_id").agg(
        F.max_by(F.struct(*attrs), F.col("date")).alias("_r"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        views_sum("views").alias("total_views"),
    ).select("platform", "account_id", "video_id", *[F.col(f"_r.{a}").alias(a) for a in attrs],
             "first_date", "last_date", "total_views")


UNIFIED_VIDEO_DIMENSION_SQL = with_unified_cte("""
SELECT platform, account_id, video_id, arg_max(title, date) AS title, arg_max(channel, date) AS channel,
       arg_max(category, date) AS category, arg_max(duration_seconds, date) AS duration_seconds,
       arg_max(created_at, date) AS created_at, arg_max(uploaded_by, date) AS uploaded_by,
       min(date) AS first_date, max(date) AS last_date, CAST(sum(views) AS BIGINT) AS total_views
FROM u GROUP BY 1, 2, 3
""")


def views_by_platform(unified: DataFrame) -> DataFrame:
    return unified.groupBy("platform").agg(
        views_sum("views").alias("views"), F.count_distinct("video_id").alias("videos"), F.count("*").alias("rows")
    )


VIEWS_BY_PLATFORM_SQL = with_unified_cte("""
SELECT platform, CAST(sum(views) AS BIGINT) AS views, CAST(count(DISTINCT video_id) AS BIGINT) AS videos,
       CAST(count(*) AS BIGINT) AS rows
FROM u GROUP BY platform
""")


def device_share(unified: DataFrame) -> DataFrame:
    """Device shares of views per platform over viewed rows; an all-NULL device column stays NULL."""
    rows = unified.where(F.col("views") > 0)
    return rows.groupBy("platform").agg(
        *[pct(F.sum(f"views_{d}"), F.sum("views")).alias(f"{d}_pct") for d in ("desktop", "mobile", "tablet", "other")]
    )


DEVICE_SHARE_SQL = with_unified_cte("""
SELECT platform,
       CAST(sum(views_desktop) AS DOUBLE) * 100 / nullif(sum(views), 0) AS desktop_pct,
       CAST(sum(views_mobile) AS DOUBLE) * 100 / nullif(sum(views), 0) AS mobile_pct,
       CAST(sum(views_tablet) AS DOUBLE) * 100 / nullif(sum(views), 0) AS tablet_pct,
       CAST(sum(views_other) AS DOUBLE) * 100 / nullif(sum(views), 0) AS other_pct
FROM u WHERE views > 0 GROUP BY platform
""")


def browser_share_monthly(unified: DataFrame, months: int = 12, platform: str = "portal") -> DataFrame:
    """Monthly Chrome, Edge and other views of one platform, Chrome's share, latest ``months`` months."""
    rows = unified.where(F.col("platform") == platform)
    m = rows.groupBy(F.trunc("date", "month").alias("month")).agg(
        F.sum("browser_chrome").cast("bigint").alias("chrome"),
        F.sum("browser_edge").cast("bigint").alias("edge"),
        F.sum("browser_other").cast("bigint").alias("other"),
    )
    m = m.withColumn("chrome_pct", pct("chrome", F.col("chrome") + F.col("edge") + F.col("other")))
    return m.orderBy(F.desc("month")).limit(months)


BROWSER_SHARE_MONTHLY_SQL = with_unified_cte("""
SELECT date_trunc('month', date)::DATE AS month, CAST(sum(browser_chrome) AS BIGINT) AS chrome,
       CAST(sum(browser_edge) AS BIGINT) AS edge, CAST(sum(browser_other) AS BIGINT) AS other,
       CAST(sum(browser_chrome) AS DOUBLE) * 100 / nullif(sum(browser_chrome) + sum(browser_edge) + sum(browser_other), 0) AS chrome_pct
FROM u WHERE platform = 'portal' GROUP BY 1 ORDER BY month DESC LIMIT 12
""")


def mean_milestone_funnel(unified: DataFrame) -> DataFrame:
    """Plain means of milestones 1, 50 and 100 and of engagement, per platform, over started rows."""
    rows = unified.where(F.col("video_engagement_1") > 0)
    return rows.groupBy("platform").agg(
        F.count_distinct("video_id").alias("videos"),
        F.avg("video_engagement_1").alias("m1"),
        F.avg("video_engagement_50").alias("m50"),
        F.avg("video_engagement_100").alias("m100"),
        F.avg("engagement_score").alias("engagement"),
    )


MEAN_MILESTONE_FUNNEL_SQL = with_unified_cte("""
SELECT platform, CAST(count(DISTINCT video_id) AS BIGINT) AS videos, avg(video_engagement_1) AS m1,
       avg(video_engagement_50) AS m50, avg(video_engagement_100) AS m100, avg(engagement_score) AS engagement
FROM u WHERE video_engagement_1 > 0 GROUP BY platform
""")


def top_videos_per_platform(unified: DataFrame, k: int = 10) -> DataFrame:
    """Top ``k`` (video, title) groups by total views within each platform.

    The per-platform ``row_number() <= k`` filter is planned with a partial
    group limit before the shuffle, so each task sends at most k rows per platform.
    """
    g = unified.groupBy("platform", "video_id", "title").agg(
        views_sum("views").alias("total_views"), F.max("date").alias("last_date")
    ).where(F.col("total_views") > 0)
    w = Window.partitionBy("platform").orderBy(F.desc("total_views"), "video_id", F.asc_nulls_first("title"))
    return g.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k).select(
        "platform", "rank", "video_id", "title", "total_views", "last_date"
    )


TOP_VIDEOS_PER_PLATFORM_SQL = with_unified_cte("""
SELECT platform, rank, video_id, title, total_views, last_date FROM (
    SELECT *, CAST(row_number() OVER (PARTITION BY platform ORDER BY total_views DESC, video_id, title NULLS FIRST) AS INTEGER) AS rank
    FROM (SELECT platform, video_id, title, CAST(sum(views) AS BIGINT) AS total_views, max(date) AS last_date
          FROM u GROUP BY 1, 2, 3 HAVING sum(views) > 0)
) WHERE rank <= 10
""")


def approx_video_medians(unified: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles of per-video total views per platform (rank error about 1 / accuracy)."""
    per_video = unified.groupBy("platform", "account_id", "video_id").agg(views_sum("views").alias("v"))
    agg = per_video.groupBy("platform").agg(
        F.count("*").alias("videos"), F.percentile_approx("v", [0.25, 0.5, 0.75], accuracy).alias("_q")
    )
    return agg.select(
        "platform", "videos", *[F.col("_q")[i].cast("bigint").alias(n) for i, n in enumerate(("p25", "p50", "p75"))]
    )


def unified_webcasts(attendance: DataFrame, topics: DataFrame | None = None) -> DataFrame:
    """Webcast attendance rows in the cross-platform webcast shape, with topic labels when given."""
    rows = attendance
    if topics is not None:
        rows = rows.join(topics.select("event_id", "category", "subcategory"), ["event_id"], "left")
    else:
        rows = rows.withColumn("category", F.lit(None).cast("string")).withColumn(
            "subcategory", F.lit(None).cast("string")
        )
    return rows.select(
        F.lit("portal").alias("platform"),
        "event_id", "title", F.col("vod_id").alias("vod_video_id"), "start_date", "end_date",
        "attendee_count", "attendee_total", "total_viewing_time",
        "zone_apac", F.col("zone_america").alias("zone_americas"), "zone_emea", "zone_swiss", "zone_other",
        "category", "subcategory",
    )
