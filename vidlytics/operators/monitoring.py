"""Checks of the landed reports and of the daily views, for whoever runs the loads."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vidlytics.functions.core import month_start, nonblank, parse_day
from vidlytics.operators.facts import DEVICE_COLUMNS, DEVICE_PIVOT_SQL, device_pivot, with_daily_cte

VIDEO_DAY = ("account_id", "video_id", "date")


def _latest_views(items: DataFrame, video: str, name: str) -> DataFrame:
    """Views per video-day of the latest fetch, then the larger count; no count is 0."""
    dated = items.select(
        "account_id", F.col(video).alias("video_id"), parse_day("date").alias("date"),
        F.struct("fetched_at", F.coalesce("video_view", F.lit(0)).alias("n")).alias("fetch"),
    ).where(nonblank("video_id") & F.col("date").isNotNull())
    return dated.groupBy(*VIDEO_DAY).agg(F.max("fetch")["n"].cast("bigint").alias(name))


def compared_video_days(summary_items: DataFrame, device_items: DataFrame, view_items: DataFrame) -> DataFrame:
    """Every video-day of the views and device reports beside the summary report.

    One row per account_id, video_id, date and report (``views`` or ``devices``)
    with ``summary_views`` and ``report_views``, NULL where a report lacks the day.
    """
    sides = {
        "summary": _latest_views(summary_items, "video_id", "n"),
        "views": _latest_views(view_items, "video", "n"),
        "devices": device_pivot(device_items).where(nonblank("video_id")).select(*VIDEO_DAY, sum(map(F.col, DEVICE_COLUMNS)).alias("n")),
    }
    # One shuffle brings the three counts of a video-day together.
    stacked = None
    for side, counts in sides.items():
        rows = counts.select(*VIDEO_DAY, *[(F.col("n") if c == side else F.lit(None).cast("bigint")).alias(c) for c in sides])
        stacked = rows if stacked is None else stacked.union(rows)
    days = stacked.groupBy(*VIDEO_DAY).agg(*[F.max(c).alias(c) for c in sides])
    reports = F.array(*[F.struct(F.lit(c).alias("report"), F.col(c).alias("n")) for c in ("views", "devices")])
    return days.select(*VIDEO_DAY, "summary", F.explode(reports).alias("r")).select(
        *VIDEO_DAY, "r.report", F.col("summary").alias("summary_views"), F.col("r.n").alias("report_views")
    ).where("summary_views IS NOT NULL OR report_views IS NOT NULL")


def differing_video_days(compared: DataFrame) -> DataFrame:
    """Video-days that both reports have, with different counts."""
    return compared.where("summary_views <> report_views")


def reconcile_view_reports(compared: DataFrame) -> DataFrame:
    """Per account, month and report, how far it agrees with the summary report.

    ``differing`` and the two sums of views are over the video-days that both have.
    """
    both = F.col("summary_views").isNotNull() & F.col("report_views").isNotNull()

    def over_both(c: str) -> Column:
        return F.coalesce(F.sum(F.when(both, F.col(c))), F.lit(0)).cast("bigint").alias(c)

    return compared.groupBy("account_id", month_start("date").alias("month"), "report").agg(
        F.count_if(both).alias("in_both"),
        F.count_if(F.col("report_views").isNull()).alias("summary_only"),
        F.count_if(F.col("summary_views").isNull()).alias("report_only"),
        F.count_if(both & (F.col("summary_views") != F.col("report_views"))).alias("differing"),
        over_both("summary_views"), over_both("report_views"),
    )


def _latest_views_sql(table: str, video: str) -> str:
    return f"""
    SELECT account_id, {video} AS video_id, CAST(substr(date, 1, 10) AS DATE) AS date,
           arg_max(coalesce(video_view, 0), (fetched_at, coalesce(video_view, 0))) AS n
    FROM {table}
    WHERE {video} <> '' AND regexp_full_match(substr(date, 1, 10), '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
      AND try_strptime(substr(date, 1, 10), '%Y-%m-%d') IS NOT NULL
    GROUP BY 1, 2, 3"""


RECONCILE_VIEW_REPORTS_SQL = f"""
WITH s AS ({_latest_views_sql('summary_items', 'video_id')}), r AS (
    SELECT 'views' AS report, * FROM ({_latest_views_sql('view_items', 'video')})
    UNION ALL
    SELECT 'devices', account_id, video_id, date, {' + '.join(DEVICE_COLUMNS)} FROM ({DEVICE_PIVOT_SQL}) WHERE video_id <> ''
), j AS (
    SELECT account_id, date, report, s.n AS a, r.n AS b
    FROM (SELECT * FROM s, (VALUES ('views'), ('devices')) k(report)) s FULL JOIN r USING (account_id, video_id, date, report)
)
SELECT account_id, CAST(date_trunc('month', date) AS DATE) AS month, report, count(a + b) AS in_both,
       count(*) FILTER (WHERE b IS NULL) AS summary_only, count(*) FILTER (WHERE a IS NULL) AS report_only,
       count(*) FILTER (WHERE a <> b) AS differing,
       CAST(coalesce(sum(a) FILTER (WHERE b IS NOT NULL), 0) AS BIGINT) AS summary_views,
       CAST(coalesce(sum(b) FILTER (WHERE a IS NOT NULL), 0) AS BIGINT) AS report_views
FROM j GROUP BY 1, 2, 3
"""

WEEKS = 8


def view_alerts(daily: DataFrame, factor: float = 3) -> DataFrame:
    """Each channel's views on every calendar day, against what is usual for that weekday.

    ``usual`` is the median of the same weekday in the eight weeks before, as far
    back as the channel goes. A day is ``missing`` when nothing was loaded for
    the channel, ``new`` without an earlier week, a ``spike`` above ``factor``
    times the usual views and a ``drop`` below the usual views over ``factor``.
    ``top_video_id`` is the day's most viewed video.
    """
    videos = daily.where(F.col("channel").isNotNull()).groupBy("channel", "date", "video_id").agg(F.sum("video_view").alias("n"))
    loaded = videos.groupBy("channel", "date").agg(
        F.sum("n").cast("bigint").alias("views"), F.min_by("video_id", F.struct(-F.col("n"), "video_id")).alias("top")
    )
    # The last day is that of all channels; this window holds one row per channel.
    spans = loaded.groupBy("channel").agg(F.min("date").alias("first"), F.max("date").alias("last"))
    last = F.max("last").over(Window.partitionBy())
    calendar = spans.select("channel", "first", last.alias("last")).select("channel", F.explode(F.sequence("first", "last")).alias("date"))
    days = calendar.join(loaded, ["channel", "date"], "left").select(
        "channel", "date", F.col("views").isNull().alias("missing"), F.coalesce("views", F.lit(0)).alias("views"), "top"
    )
    weeks = Window.partitionBy("channel", F.dayofweek("date")).orderBy("date").rowsBetween(-WEEKS, -1)
    before = F.array_sort(F.collect_list("views").over(weeks))
    n = F.size("before")
    middle = (F.get("before", F.floor((n - 1) / 2).cast("int")) + F.get("before", F.floor(n / 2).cast("int"))) / 2
    usual = F.when(n > 0, middle)
    status = (
        F.when(F.col("missing"), "missing").when(F.col("usual").isNull(), "new")
        .when(F.col("views") > factor * F.col("usual"), "spike").when(F.col("views") * factor < F.col("usual"), "drop")
        .otherwise("normal")
    )
    return days.withColumn("before", before).withColumn("usual", usual).select(
        "channel", "date", "views", "usual", status.alias("status"), F.when(F.col("views") != 0, F.col("top")).alias("top_video_id")
    )


VIEW_ALERTS_SQL = with_daily_cte("""
WITH v AS (
    SELECT channel, date, video_id, sum(video_view) AS n FROM d WHERE channel IS NOT NULL GROUP BY ALL
), l AS (
    SELECT channel, date, sum(n) AS views, first(video_id ORDER BY n DESC, video_id) AS top FROM v GROUP BY ALL
), c AS (
    SELECT channel, CAST(unnest(generate_series(min(date), (SELECT max(date) FROM l), INTERVAL 1 DAY)) AS DATE) AS date FROM l GROUP BY channel
), a AS (
    SELECT c.channel, c.date, l.views IS NULL AS missing, CAST(coalesce(l.views, 0) AS BIGINT) AS views, l.top
    FROM c LEFT JOIN l ON c.channel = l.channel AND c.date = l.date
), u AS (
    SELECT a.channel, a.date, any_value(a.missing) AS missing, any_value(a.views) AS views, any_value(a.top) AS top,
           CAST(median(b.views) AS DOUBLE) AS usual
    FROM a LEFT JOIN a b ON a.channel = b.channel AND b.date BETWEEN a.date - 56 AND a.date - 7 AND (a.date - b.date) % 7 = 0
    GROUP BY 1, 2
)
SELECT channel, date, views, usual,
       CASE WHEN missing THEN 'missing' WHEN usual IS NULL THEN 'new' WHEN views > 3 * usual THEN 'spike'
            WHEN views * 3 < usual THEN 'drop' ELSE 'normal' END AS status,
       CASE WHEN views <> 0 THEN top END AS top_video_id
FROM u
""")
