"""The daily fact table and the published star built from it.

The daily table (called D in the report docstrings) has one row per account,
video and day reported by the summary feed, with its device split, catalog
metadata and last viewed date.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vidlytics.functions.core import empty_to_null, nonblank, parse_day, ts_lit
from vidlytics.functions.frames import latest_rows
from vidlytics.operators.catalog import LAST_VIEWED_SQL, LOAD_CATALOG_SQL

DEVICE_CLASSES = ("desktop", "mobile", "tablet")

SUMMARY_METRICS = (
    "video_view",
    "video_impression",
    "play_rate",
    "engagement_score",
    "video_engagement_1",
    "video_engagement_25",
    "video_engagement_50",
    "video_engagement_75",
    "video_engagement_100",
    "video_percent_viewed",
    "video_seconds_viewed",
)
LONG_METRICS = ("video_view", "video_impression", "video_seconds_viewed")
DEVICE_COLUMNS = ("views_desktop", "views_mobile", "views_tablet", "views_other")

# Catalog custom fields carried onto every daily row, with '' read as missing.
METADATA_FIELDS = (
    "video_content_type",
    "country",
    "language",
    "business_unit",
    "division",
    "region",
)

DAILY_COLUMNS = (
    "account_id",
    "video_id",
    "date",
    "channel",
    "name",
    "video_view",
    "views_desktop",
    "views_mobile",
    "views_tablet",
    "views_other",
    "video_impression",
    "play_rate",
    "engagement_score",
    "video_engagement_1",
    "video_engagement_25",
    "video_engagement_50",
    "video_engagement_75",
    "video_engagement_100",
    "video_percent_viewed",
    "video_seconds_viewed",
    "video_duration",
    "created_at",
    "published_at",
    "dt_last_viewed",
    *METADATA_FIELDS,
    "cf_video_owner_email",
    "tags",
    "data_type",
    "report_generated_on",
)


def device_pivot(device_items: DataFrame, classes: Sequence[str] = DEVICE_CLASSES) -> DataFrame:
    """Views per video-day split into the named device classes and ``other``.

    Each stored label keeps its latest fetch; labels are then trimmed and
    lower-cased, so ``'Desktop'`` and ``' desktop'`` both count as desktop, and
    every other label (NULL included) is summed into ``views_other``.
    """
    dated = device_items.select(
        "account_id", "video_id", parse_day("date").alias("date"), "device_type", "video_view", "fetched_at"
    ).where(F.col("date").isNotNull())
    latest = latest_rows(
        dated, ("account_id", "video_id", "date", "device_type"), (F.desc("fetched_at"), F.desc_nulls_last("video_view"))
    )
    label = F.lower(F.trim("device_type"))
    known = F.lit(list(classes)) if classes else None
    aggs = [
        F.coalesce(F.sum(F.when(label == F.lit(c), F.col("video_view"))), F.lit(0)).cast("bigint").alias(f"views_{c}")
        for c in classes
    ]
    other = F.coalesce(
        F.sum(F.when(label.isNull() | ~F.array_contains(known, label), F.col("video_view"))), F.lit(0)
    ).cast("bigint")
    return latest.groupBy("account_id", "video_id", "date").agg(*aggs, other.alias("views_other"))


DEVICE_PIVOT_SQL = """
WITH latest AS (
    SELECT account_id, video_id, d AS date, device_type,
           arg_max(video_view, (fetched_at, video_view)) AS video_view
    FROM (SELECT *, CAST(strptime(substr(date, 1, 10), '%Y-%m-%d') AS DATE) AS d FROM device_items
          WHERE regexp_full_match(substr(date, 1, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
            AND try_strptime(substr(date, 1, 10), '%Y-%m-%d') IS NOT NULL)
    GROUP BY account_id, video_id, d, device_type
)
SELECT account_id, video_id, date,
       CAST(coalesce(sum(video_view) FILTER (WHERE lower(trim(device_type)) = 'desktop'), 0) AS BIGINT) AS views_desktop,
       CAST(coalesce(sum(video_view) FILTER (WHERE lower(trim(device_type)) = 'mobile'), 0) AS BIGINT) AS views_mobile,
       CAST(coalesce(sum(video_view) FILTER (WHERE lower(trim(device_type)) = 'tablet'), 0) AS BIGINT) AS views_tablet,
       CAST(coalesce(sum(video_view) FILTER (WHERE device_type IS NULL
            OR lower(trim(device_type)) NOT IN ('desktop', 'mobile', 'tablet')), 0) AS BIGINT) AS views_other
FROM latest GROUP BY account_id, video_id, date
"""


def reported_days(summary_items: DataFrame) -> DataFrame:
    """Summary rows that name a video and a valid day, with ``date`` as a date; a day may have several fetches."""
    return summary_items.where(nonblank("video_id")).withColumn("date", parse_day("date")).where(F.col("date").isNotNull())


def latest_days(summary_items: DataFrame) -> DataFrame:
    """The summary row of each video's latest day: all that the video dimension needs of the daily rows."""
    latest = (F.desc("date"), F.desc("fetched_at"), F.desc_nulls_last("video_view"))
    return latest_rows(reported_days(summary_items), ("account_id", "video_id"), latest).withColumn("date", F.col("date").cast("string"))


def latest_summary(summary_items: DataFrame) -> DataFrame:
    """One summary row per (account_id, video_id, date): the latest fetch, then the larger view count."""
    latest = latest_rows(
        reported_days(summary_items), ("account_id", "video_id", "date"), (F.desc("fetched_at"), F.desc_nulls_last("video_view"))
    )
    return latest.select("account_id", "video_id", "date", *SUMMARY_METRICS, "fetched_at")


def build_daily_facts(
    summary_items: DataFrame,
    devices: DataFrame,
    last: DataFrame,
    catalog: DataFrame,
    accounts: DataFrame,
    run_time: dt.datetime | str | None = None,
    keep_fetched_at: bool = False,
) -> DataFrame:
    """Assemble the daily fact table (D).

    Summary rows drive the result; the device pivot and last-viewed date are
    left-joined, and the catalog is inner-joined so that videos unknown to the
    catalog drop. Missing metrics become 0. ``accounts`` is the channel
    configuration; Spark broadcasts it when its measured size is under the
    broadcast threshold and shuffles it otherwise.
    ``run_time`` stamps ``report_generated_on``; it defaults to the current time.
    """
    summary = latest_summary(summary_items)
    metrics = [
        F.coalesce(F.col(m), F.lit(0)).cast("bigint" if m in LONG_METRICS else "double").alias(m)
        for m in SUMMARY_METRICS
    ]
    channels = accounts.select("account_id", F.col("account_name").alias("channel")).dropDuplicates(["account_id"])
    meta = catalog.select(
        "account_id",
        "video_id",
        "name",
        "original_filename",
        "created_at",
        "published_at",
        F.array_join("tags", ",").alias("tags"),
        F.col("duration").alias("video_duration"),
        *[empty_to_null(f"cf_{f}").alias(f) for f in METADATA_FIELDS],
        empty_to_null("cf_video_owner_email").alias("cf_video_owner_email"),
    )
    stamp = F.current_timestamp() if run_time is None else ts_lit(run_time)
    joined = (
        summary.join(devices, ["account_id", "video_id", "date"], "left")
        .join(meta, ["account_id", "video_id"], "inner")
        .join(last, ["account_id", "video_id"], "left")
        .join(channels, ["account_id"], "left")
    )
    extra = ["original_filename"] + (["fetched_at"] if keep_fetched_at else [])
    return joined.select(
        "account_id",
        "video_id",
        "date",
        "channel",
        "name",
        metrics[0],
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in DEVICE_COLUMNS],
        *metrics[1:],
        "video_duration",
        "created_at",
        "published_at",
        "dt_last_viewed",
        *METADATA_FIELDS,
        "cf_video_owner_email",
        "tags",
        F.concat(F.lit("year_"), F.year("date").cast("string")).alias("data_type"),
        stamp.alias("report_generated_on"),
        *extra,
    )


def daily_columns(daily: DataFrame) -> DataFrame:
    """Project the wide daily table onto its stored columns."""
    return daily.select(*DAILY_COLUMNS)


# The daily fact table in DuckDB over the landed tables; run time fixed at the report as-of.
DAILY_FACTS_SQL = f"""
WITH s AS (
    SELECT account_id, video_id, d AS date,
           arg_max(struct_pack(video_view, video_impression, play_rate, engagement_score,
                   video_engagement_1, video_engagement_25, video_engagement_50, video_engagement_75,
                   video_engagement_100, video_percent_viewed, video_seconds_viewed, fetched_at),
                   (fetched_at, video_view)) AS r
    FROM (SELECT *, CAST(strptime(substr(date, 1, 10), '%Y-%m-%d') AS DATE) AS d FROM summary_items
          WHERE video_id IS NOT NULL AND video_id <> ''
            AND regexp_full_match(substr(date, 1, 10), '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
            AND try_strptime(substr(date, 1, 10), '%Y-%m-%d') IS NOT NULL)
    GROUP BY account_id, video_id, d
), dev AS ({DEVICE_PIVOT_SQL}), cat AS ({LOAD_CATALOG_SQL}), lv AS ({LAST_VIEWED_SQL})
SELECT s.account_id, s.video_id, s.date, a.account_name AS channel, cat.name,
       CAST(coalesce(r.video_view, 0) AS BIGINT) AS video_view,
       CAST(coalesce(dev.views_desktop, 0) AS BIGINT) AS views_desktop,
       CAST(coalesce(dev.views_mobile, 0) AS BIGINT) AS views_mobile,
       CAST(coalesce(dev.views_tablet, 0) AS BIGINT) AS views_tablet,
       CAST(coalesce(dev.views_other, 0) AS BIGINT) AS views_other,
       CAST(coalesce(r.video_impression, 0) AS BIGINT) AS video_impression,
       CAST(coalesce(r.play_rate, 0) AS DOUBLE) AS play_rate,
       CAST(coalesce(r.engagement_score, 0) AS DOUBLE) AS engagement_score,
       CAST(coalesce(r.video_engagement_1, 0) AS DOUBLE) AS video_engagement_1,
       CAST(coalesce(r.video_engagement_25, 0) AS DOUBLE) AS video_engagement_25,
       CAST(coalesce(r.video_engagement_50, 0) AS DOUBLE) AS video_engagement_50,
       CAST(coalesce(r.video_engagement_75, 0) AS DOUBLE) AS video_engagement_75,
       CAST(coalesce(r.video_engagement_100, 0) AS DOUBLE) AS video_engagement_100,
       CAST(coalesce(r.video_percent_viewed, 0) AS DOUBLE) AS video_percent_viewed,
       CAST(coalesce(r.video_seconds_viewed, 0) AS BIGINT) AS video_seconds_viewed,
       cat.duration AS video_duration, cat.created_at, cat.published_at, lv.dt_last_viewed,
       nullif(cat.cf_video_content_type, '') AS video_content_type,
       nullif(cat.cf_country, '') AS country,
       nullif(cat.cf_language, '') AS language,
       nullif(cat.cf_business_unit, '') AS business_unit,
       nullif(cat.cf_division, '') AS division,
       nullif(cat.cf_region, '') AS region,
       nullif(cat.cf_video_owner_email, '') AS cf_video_owner_email,
       array_to_string(cat.tags, ',') AS tags,
       'year_' || CAST(year(s.date) AS VARCHAR) AS data_type,
       TIMESTAMPTZ '2026-01-05 00:00:00+00' AS report_generated_on,
       cat.original_filename, r.fetched_at
FROM s
LEFT JOIN dev ON s.account_id = dev.account_id AND s.video_id = dev.video_id AND s.date = dev.date
JOIN cat ON s.account_id = cat.account_id AND s.video_id = cat.video_id
LEFT JOIN lv ON s.account_id = lv.account_id AND s.video_id = lv.video_id
LEFT JOIN accounts a ON s.account_id = a.account_id
"""

LOAD_DAILY_FACTS_SQL = f"SELECT {', '.join(DAILY_COLUMNS)} FROM ({DAILY_FACTS_SQL})"


def with_cte(name: str, sql: str, body: str) -> str:
    """Prefix ``body`` with the common table ``name AS (sql)``, merging a leading WITH."""
    text = body.lstrip()
    if text[:4].upper() == "WITH":
        return f"WITH {name} AS ({sql}),\n{text[4:]}"
    return f"WITH {name} AS ({sql})\n{text}"


def with_daily_cte(body: str) -> str:
    """Wrap a report's SQL so that ``d`` names the daily fact table."""
    return with_cte("d", DAILY_FACTS_SQL, body)


# --- published star ---------------------------------------------------------

FACT_METRICS = (
    "video_view",
    "views_desktop",
    "views_mobile",
    "views_tablet",
    "views_other",
    "video_impression",
    "play_rate",
    "engagement_score",
    "video_engagement_1",
    "video_engagement_25",
    "video_engagement_50",
    "video_engagement_75",
    "video_engagement_100",
    "video_percent_viewed",
    "video_seconds_viewed",
)

STAR_FACT_COLUMNS = (
    "video_id",
    "date",
    "year",
    *FACT_METRICS,
    "original_filename",
    "dt_last_viewed",
    "report_generated_on",
)

DIMENSION_COLUMNS = (
    "video_id",
    "account_id",
    "channel",
    "name",
    "video_content_type",
    "country",
    "language",
    "business_unit",
    "division",
    "region",
    "created_at",
    "published_at",
    "video_duration",
    "video_duration_seconds",
    "tags",
)


def star_facts(daily: DataFrame) -> DataFrame:
    """Fact rows of the published star: keys, ``year``, the 15 metrics and three trailing fields."""
    return daily.select(
        "video_id", "date", F.year("date").cast("int").alias("year"), *FACT_METRICS,
        "original_filename", "dt_last_viewed", "report_generated_on",
    )


_STORED_ATTRIBUTES = [c for c in DIMENSION_COLUMNS if c not in ("video_id", "video_duration_seconds")]


def latest_in_year(daily: DataFrame) -> DataFrame:
    """Each video's latest row per year, of which :func:`latest_video_metadata` makes the same dimension as of all rows."""
    latest = F.max_by(F.struct("date", *_STORED_ATTRIBUTES), F.struct("date", "account_id"))
    return daily.groupBy("year", "video_id").agg(latest.alias("r")).select("year", "video_id", "r.*")


def latest_video_metadata(daily: DataFrame) -> DataFrame:
    """One dimension row per ``video_id``: the row with the latest date, then the greatest account.

    ``max_by`` keeps the dimension unique on ``video_id`` so the star join cannot
    multiply fact rows, and folds each partition's rows before the shuffle.
    """
    return (
        daily.groupBy("video_id")
        .agg(F.max_by(F.struct(*_STORED_ATTRIBUTES), F.struct("date", "account_id")).alias("r"))
        .select("video_id", "r.*")
        .withColumn("video_duration_seconds", (F.col("video_duration") / F.lit(1000.0)).cast("double"))
        .select(*DIMENSION_COLUMNS)
    )


LATEST_VIDEO_METADATA_SQL = with_daily_cte("""
SELECT video_id, account_id, channel, name, video_content_type, country, language, business_unit,
       division, region, created_at, published_at, video_duration,
       CAST(video_duration / 1000.0 AS DOUBLE) AS video_duration_seconds, tags
FROM (SELECT *, row_number() OVER (PARTITION BY video_id ORDER BY date DESC, account_id DESC) AS rn FROM d)
WHERE rn = 1
""")

PUBLISH_STAR_SQL = with_daily_cte(f"""
SELECT video_id, date, CAST(year(date) AS INTEGER) AS year, {', '.join(FACT_METRICS)},
       original_filename, dt_last_viewed, report_generated_on
FROM d
""")


def star_join(facts: DataFrame, dims: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Attach dimension attributes to facts by ``video_id``; facts without a dimension drop."""
    keep = [c for c in (cols or dims.columns) if c != "video_id"]
    return facts.join(dims.select("video_id", *keep), ["video_id"], "inner")


def star_rows(daily: DataFrame) -> DataFrame:
    """Fact rows with their video's latest attributes: :func:`star_join` of the published star, in one pass over ``daily``.

    The window holds one video's days. Attributes that a report does not read
    drop out of it, and without any the pass needs no shuffle.
    """
    video = Window.partitionBy("video_id")
    latest = {
        c: F.max_by(c, F.struct("date", "account_id")).over(video)
        for c in DIMENSION_COLUMNS if c not in ("video_id", "video_duration_seconds")
    }
    rows = daily.where(F.col("video_id").isNotNull()).withColumn("year", F.year("date").cast("int"))
    rows = rows.select(*STAR_FACT_COLUMNS, *[value.alias(c) for c, value in latest.items()])
    return rows.withColumn("video_duration_seconds", (F.col("video_duration") / F.lit(1000.0)).cast("double")).select(
        *STAR_FACT_COLUMNS, *DIMENSION_COLUMNS[1:]
    )


# The star (facts joined to the video dimension) in DuckDB, for the star reports.
STAR_SQL = f"""
WITH d AS ({DAILY_FACTS_SQL}),
dim AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT video_id, account_id, channel, name, video_content_type, country, language, business_unit,
               division, region, created_at, published_at, video_duration,
               CAST(video_duration / 1000.0 AS DOUBLE) AS video_duration_seconds, tags,
               row_number() OVER (PARTITION BY video_id ORDER BY date DESC, account_id DESC) AS rn
        FROM d) WHERE rn = 1
)
SELECT f.video_id, f.date, CAST(year(f.date) AS INTEGER) AS year,
       {', '.join('f.' + m for m in FACT_METRICS)},
       dim.account_id, dim.channel, dim.name, dim.video_content_type, dim.country, dim.language,
       dim.business_unit, dim.division, dim.region, dim.created_at, dim.published_at,
       dim.video_duration, dim.video_duration_seconds, dim.tags
FROM d f JOIN dim ON f.video_id = dim.video_id
"""


def with_star_cte(body: str) -> str:
    """Wrap a report's SQL so that ``s`` names the star (facts with dimension columns)."""
    return with_cte("s", STAR_SQL, body)


def assign_category(daily: DataFrame, accounts: DataFrame, default: str = "other") -> DataFrame:
    """Business category of each row's account; unlisted accounts get ``default``.

    ``accounts`` is the channel configuration; Spark broadcasts it when its
    measured size is under the broadcast threshold.
    """
    cats = accounts.select("account_id", F.col("category").alias("_cat")).dropDuplicates(["account_id"])
    return (
        daily.join(cats, ["account_id"], "left")
        .withColumn("category", F.coalesce(F.col("_cat"), F.lit(default)))
        .drop("_cat")
    )
