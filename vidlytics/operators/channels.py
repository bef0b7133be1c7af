"""Channel positioning reports and per-video totals.

Channel reports start from the per-channel aggregate (one row per configured
channel), so their unpartitioned windows run over a dozen rows. ``video_totals``
works at row grain and joins a per-video aggregate back instead of using a
window, so one very large video is split by adaptive skew handling.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vidlytics.functions.core import pct, views_sum
from vidlytics.operators.facts import with_daily_cte
from vidlytics.operators.reports import CHANNEL_PERFORMANCE_BODY, channel_performance, viewed

def all_channels() -> Window:
    """The whole per-channel aggregate as one window (a dozen rows)."""
    return Window.partitionBy()


def named_channels(daily: DataFrame) -> DataFrame:
    return channel_performance(daily).where(F.col("channel").isNotNull())


def channel_tiers(daily: DataFrame, high_engagement: float = 60.0, medium_engagement: float = 40.0):
    """Reach tier against the P25/P75 of channel views, engagement tier, and a strategic label."""
    agg = viewed(daily).where(F.col("channel").isNotNull()).groupBy("channel").agg(
        views_sum().alias("views"), F.avg("engagement_score").alias("engagement")
    )
    p75 = F.percentile("views", 0.75).over(all_channels())
    p25 = F.percentile("views", 0.25).over(all_channels())
    reach = F.when(F.col("views") >= p75, "High").when(F.col("views") >= p25, "Medium").otherwise("Low")
    eng = F.when(F.col("engagement") >= high_engagement, "High").when(
        F.col("engagement") >= medium_engagement, "Medium"
    ).otherwise("Low")
    tiers = agg.select("channel", "views", "engagement", reach.alias("reach"), eng.alias("eng_tier"))
    r, e = F.col("reach"), F.col("eng_tier")
    label = (
        F.when((r == "High") & (e == "High"), "star")
        .when((r == "Low") & (e == "High"), "opportunity")
        .when((r == "Low") & (e == "Low"), "consolidate")
        .otherwise("core")
    )
    return tiers.withColumn("label", label)


CHANNEL_TIERS_SQL = with_daily_cte("""
WITH c AS (SELECT channel, CAST(sum(video_view) AS BIGINT) AS views, avg(engagement_score) AS engagement
           FROM d WHERE video_view > 0 AND channel IS NOT NULL GROUP BY 1),
p AS (SELECT quantile_cont(views, 0.75) AS p75, quantile_cont(views, 0.25) AS p25 FROM c),
t AS (SELECT channel, views, engagement,
             CASE WHEN views >= p75 THEN 'High' WHEN views >= p25 THEN 'Medium' ELSE 'Low' END AS reach,
             CASE WHEN engagement >= 60 THEN 'High' WHEN engagement >= 40 THEN 'Medium' ELSE 'Low' END AS eng_tier
      FROM c, p)
SELECT *, CASE WHEN reach = 'High' AND eng_tier = 'High' THEN 'star'
               WHEN reach = 'Low' AND eng_tier = 'High' THEN 'opportunity'
               WHEN reach = 'Low' AND eng_tier = 'Low' THEN 'consolidate' ELSE 'core' END AS label
FROM t
""")


def channel_quadrants(daily: DataFrame) -> DataFrame:
    """Star, Opportunity, Cash Cow or Reconsider by views and engagement against their medians."""
    ch = named_channels(daily).select("channel", "views", "engagement")
    high_views = F.col("views") >= F.median("views").over(all_channels())
    high_eng = F.col("engagement") >= F.median("engagement").over(all_channels())
    quadrant = (
        F.when(high_views & high_eng, "Star")
        .when(high_eng, "Opportunity")
        .when(high_views, "Cash Cow")
        .otherwise("Reconsider")
    )
    placed = ch.withColumn("quadrant", quadrant)
    share = pct(
        F.sum(F.when(F.col("quadrant") == "Reconsider", F.col("views")).otherwise(0)).over(all_channels()),
        F.sum("views").over(all_channels()),
    )
    return placed.withColumn("reconsider_share", share)


CHANNEL_QUADRANTS_SQL = with_daily_cte(f"""
WITH c AS (SELECT channel, views, engagement FROM ({CHANNEL_PERFORMANCE_BODY}) WHERE channel IS NOT NULL),
q AS (SELECT channel, views, engagement,
             CASE WHEN views >= median(views) OVER () AND engagement >= median(engagement) OVER () THEN 'Star'
                  WHEN engagement >= median(engagement) OVER () THEN 'Opportunity'
                  WHEN views >= median(views) OVER () THEN 'Cash Cow' ELSE 'Reconsider' END AS quadrant
      FROM c)
SELECT *, sum(CASE WHEN quadrant = 'Reconsider' THEN views ELSE 0 END) OVER () * 100.0 / nullif(sum(views) OVER (), 0)
          AS reconsider_share
FROM q
""")

NORMALIZED_METRICS = ("views", "engagement", "completion", "percent_viewed", "play_rate")


def normalize_channel_metrics(daily: DataFrame, metrics=NORMALIZED_METRICS) -> DataFrame:
    """Each metric min-max scaled across channels, with the best and worst channel per metric."""
    ch = named_channels(daily)
    stack = ", ".join(f"'{m}', CAST({m} AS DOUBLE)" for m in metrics)
    long = ch.selectExpr("channel", f"stack({len(metrics)}, {stack}) AS (metric, value)")
    per_metric = Window.partitionBy("metric")
    lo, hi = F.min("value").over(per_metric), F.max("value").over(per_metric)
    best = Window.partitionBy("metric").orderBy(F.desc_nulls_last("value"), "channel")
    worst = Window.partitionBy("metric").orderBy(F.asc_nulls_last("value"), "channel")
    present = F.col("value").isNotNull()
    return long.select(
        "channel",
        "metric",
        "value",
        ((F.col("value") - lo) / (hi - lo + F.lit(1e-9))).alias("scaled"),
        (present & (F.row_number().over(best) == 1)).alias("is_best"),
        (present & (F.row_number().over(worst) == 1)).alias("is_worst"),
    )


NORMALIZE_CHANNEL_METRICS_SQL = with_daily_cte(f"""
WITH c AS (SELECT * FROM ({CHANNEL_PERFORMANCE_BODY}) WHERE channel IS NOT NULL),
l AS (SELECT channel, 'views' AS metric, CAST(views AS DOUBLE) AS value FROM c
      UNION ALL SELECT channel, 'engagement', engagement FROM c
      UNION ALL SELECT channel, 'completion', completion FROM c
      UNION ALL SELECT channel, 'percent_viewed', percent_viewed FROM c
      UNION ALL SELECT channel, 'play_rate', play_rate FROM c)
SELECT channel, metric, value,
       (value - min(value) OVER m) / (max(value) OVER m - min(value) OVER m + 1e-9) AS scaled,
       value IS NOT NULL AND row_number() OVER (PARTITION BY metric ORDER BY value DESC NULLS LAST, channel) = 1 AS is_best,
       value IS NOT NULL AND row_number() OVER (PARTITION BY metric ORDER BY value ASC NULLS LAST, channel) = 1 AS is_worst
FROM l WINDOW m AS (PARTITION BY metric)
""")


def view_concentration(daily: DataFrame) -> DataFrame:
    """Each channel's view share, rank and cumulative share, and whether it is in the bottom half."""
    ch = named_channels(daily).select("channel", "views")
    order = Window.orderBy(F.desc("views"), "channel")
    running = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    n = F.count("*").over(all_channels())
    shared = ch.withColumn("share", pct("views", F.sum("views").over(all_channels())))
    return shared.select(
        "channel",
        "views",
        "share",
        F.row_number().over(order).cast("int").alias("rank"),
        F.sum("share").over(running).alias("cumulative_share"),
        (F.row_number().over(order) > n - (n / 2).cast("int")).alias("bottom_half"),
    )


VIEW_CONCENTRATION_SQL = with_daily_cte(f"""
WITH c AS (SELECT channel, views, views * 100.0 / sum(views) OVER () AS share
           FROM ({CHANNEL_PERFORMANCE_BODY}) WHERE channel IS NOT NULL)
SELECT channel, views, share, CAST(row_number() OVER o AS INTEGER) AS rank,
       sum(share) OVER (ORDER BY views DESC, channel ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cumulative_share,
       row_number() OVER o > count(*) OVER () - count(*) OVER () // 2 AS bottom_half
FROM c WINDOW o AS (ORDER BY views DESC, channel)
""")


def video_totals(daily: DataFrame) -> DataFrame:
    """Every daily row with its video's whole-history views, mean engagement and latest creation time."""
    totals = daily.groupBy("video_id").agg(
        views_sum().alias("total_views"),
        F.avg("engagement_score").alias("avg_engagement"),
        F.max("created_at").alias("latest_created_at"),
    )
    return daily.select("account_id", "video_id", "date", "video_view").join(totals, ["video_id"], "inner").select(
        "account_id", "video_id", "date", "video_view", "total_views", "avg_engagement", "latest_created_at"
    )


VIDEO_TOTALS_SQL = with_daily_cte("""
SELECT account_id, video_id, date, video_view,
       CAST(sum(video_view) OVER v AS BIGINT) AS total_views, avg(engagement_score) OVER v AS avg_engagement,
       max(created_at) OVER v AS latest_created_at
FROM d WINDOW v AS (PARTITION BY video_id)
""")
