"""Reports over the published star: facts joined to the video dimension (S).

Per-video statistics (completion per video, minutes per video) are grouped by
``video_id`` first; medians at that grain use the distributed exact median.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vidlytics.functions.core import date_lit, pct, round_half_up, views_sum
from vidlytics.operators.facts import with_star_cte
from vidlytics.operators.stats import exact_median, materialize, with_scalars

SEGMENT = ("division", "region")


def segment_performance(star: DataFrame, by: Sequence[str] = SEGMENT) -> DataFrame:
    """Videos, views, completion, watch hours and mobile share per segment (NULLs form groups)."""
    return star.groupBy(*by).agg(
        F.count_distinct("video_id").alias("videos"),
        views_sum().alias("views"),
        pct(F.sum("video_engagement_100"), F.sum("video_view")).alias("completion"),
        (F.sum("video_seconds_viewed") / F.lit(3600.0)).alias("watch_hours"),
        pct(F.sum("views_mobile"), F.sum("video_view")).alias("mobile_share"),
    )


SEGMENT_PERFORMANCE_SQL = with_star_cte("""
SELECT division, region, CAST(count(DISTINCT video_id) AS BIGINT) AS videos, CAST(sum(video_view) AS BIGINT) AS views,
       sum(video_engagement_100) * 100 / nullif(sum(video_view), 0) AS completion,
       sum(video_seconds_viewed) / 3600.0 AS watch_hours,
       CAST(sum(views_mobile) AS DOUBLE) * 100 / nullif(sum(video_view), 0) AS mobile_share
FROM s GROUP BY division, region
""")

WORK_HOURS_PER_YEAR = 2080
VALUE_PER_HOUR = 50


def watch_time(star: DataFrame, by: Sequence[str] = SEGMENT) -> DataFrame:
    """Watch hours, views and minutes per view per segment, with working-year and value equivalents."""
    agg = star.groupBy(*by).agg(
        (F.sum("video_seconds_viewed") / F.lit(3600.0)).alias("hours"),
        views_sum().alias("views"),
        F.sum("video_seconds_viewed").alias("_secs"),
    )
    return agg.select(
        *by,
        "hours",
        "views",
        F.try_divide(F.col("_secs") / F.lit(60.0), F.col("views").cast("double")).alias("minutes_per_view"),
        (F.col("hours") / F.lit(float(WORK_HOURS_PER_YEAR))).alias("work_years"),
        (F.col("hours") * F.lit(float(VALUE_PER_HOUR))).alias("value"),
    )


WATCH_TIME_SQL = with_star_cte("""
SELECT division, region, sum(video_seconds_viewed) / 3600.0 AS hours, CAST(sum(video_view) AS BIGINT) AS views,
       sum(video_seconds_viewed) / 60.0 / nullif(sum(video_view), 0) AS minutes_per_view,
       sum(video_seconds_viewed) / 3600.0 / 2080 AS work_years, sum(video_seconds_viewed) / 3600.0 * 50 AS value
FROM s GROUP BY division, region
""")


def quarterly_comparison(star: DataFrame, content_type: str | None = None) -> DataFrame:
    """Views and completion per viewing year and quarter, with prior-year change, best quarter and Q4 lift."""
    rows = star if content_type is None else star.where(F.col("video_content_type") == content_type)
    q = rows.groupBy(F.year("date").cast("int").alias("year"), F.quarter("date").cast("int").alias("quarter")).agg(
        views_sum().alias("views"), pct(F.sum("video_engagement_100"), F.sum("video_view")).alias("completion")
    )
    same_q = Window.partitionBy("quarter").orderBy("year")
    prev_year = F.lag("year").over(same_q)
    prev_views = F.when(prev_year == F.col("year") - 1, F.lag("views").over(same_q))
    in_year = Window.partitionBy("year")
    best = Window.partitionBy("year").orderBy(F.desc("views"), "quarter")
    q4 = F.max(F.when(F.col("quarter") == 4, F.col("views"))).over(in_year)
    early = F.avg(F.when(F.col("quarter") < 4, F.col("views"))).over(in_year)
    return q.select(
        "year",
        "quarter",
        "views",
        "completion",
        pct(F.col("views") - prev_views, prev_views).alias("views_change_pct"),
        (F.row_number().over(best) == 1).alias("is_best"),
        pct(q4 - early, early).alias("q4_lift_pct"),
    )


QUARTERLY_COMPARISON_SQL = with_star_cte("""
WITH q AS (SELECT CAST(year(date) AS INTEGER) AS year, CAST(quarter(date) AS INTEGER) AS quarter,
                  CAST(sum(video_view) AS BIGINT) AS views,
                  sum(video_engagement_100) * 100 / nullif(sum(video_view), 0) AS completion
           FROM s GROUP BY 1, 2),
w AS (SELECT *, CASE WHEN lag(year) OVER sq = year - 1 THEN lag(views) OVER sq END AS pv,
             max(views) FILTER (WHERE quarter = 4) OVER y AS q4, avg(views) FILTER (WHERE quarter < 4) OVER y AS early
      FROM q WINDOW sq AS (PARTITION BY quarter ORDER BY year), y AS (PARTITION BY year))
SELECT year, quarter, views, completion, (views - pv) * 100.0 / nullif(pv, 0) AS views_change_pct,
       row_number() OVER (PARTITION BY year ORDER BY views DESC, quarter) = 1 AS is_best,
       (q4 - early) * 100.0 / nullif(early, 0) AS q4_lift_pct
FROM w
""")


def per_video(star: DataFrame) -> DataFrame:
    """Per video of the star with views and a positive length: minutes and completion, unrounded."""
    return (
        star.groupBy("video_id")
        .agg(
            views_sum().alias("views"),
            F.sum("video_engagement_100").alias("_m100"),
            F.max("video_duration_seconds").alias("_secs"),
        )
        .where((F.col("views") > 0) & (F.col("_secs") > 0))
        .select("video_id", "views", (F.col("_secs") / F.lit(60.0)).alias("minutes"), pct("_m100", "views").alias("completion"))
    )


CORRELATION_BINS = ((3, "0-3"), (5, "3-5"), (10, "5-10"), (20, "10-20"), (100, "20-100"))


def duration_completion_correlation(star: DataFrame, gap_at: float = 10.0) -> DataFrame:
    """Pearson r, least-squares line, 10-minute completion gap and best length bin over per-video values."""
    v = per_video(star).select(
        round_half_up("minutes", 1).alias("x"), round_half_up("completion", 1).alias("y")
    )
    label = F.lit(None).cast("string")
    order = F.lit(None).cast("int")
    for i in range(len(CORRELATION_BINS) - 1, -1, -1):
        edge, name = CORRELATION_BINS[i]
        label = F.when(F.col("x") <= edge, F.lit(name)).otherwise(label)
        order = F.when(F.col("x") <= edge, F.lit(i)).otherwise(order)
    bins = v.groupBy(label.alias("bin"), order.alias("bin_order")).agg(F.avg("y").alias("m")).where(
        F.col("bin").isNotNull()
    )
    best = bins.agg(F.max_by("bin", F.struct("m", -F.col("bin_order"))).alias("best_bin"))
    stats = v.agg(
        F.count("*").alias("n"),
        F.corr("x", "y").alias("_r"),
        F.var_pop("x").alias("_vx"),
        F.var_pop("y").alias("_vy"),
        F.regr_slope("y", "x").alias("slope"),
        F.regr_intercept("y", "x").alias("intercept"),
        (F.avg(F.when(F.col("x") <= gap_at, F.col("y"))) - F.avg(F.when(F.col("x") > gap_at, F.col("y")))).alias("gap_10"),
    )
    r = F.when((F.col("_vx") > 0) & (F.col("_vy") > 0), F.col("_r"))
    out = stats.select(
        "n", r.alias("r"), "slope", "intercept", "gap_10"
    ).withColumn(
        "strength",
        F.when(F.abs("r") > 0.5, "strong").when(F.abs("r") > 0.3, "moderate").otherwise("weak"),
    )
    return with_scalars(out, best).select("n", "r", "strength", "slope", "intercept", "gap_10", "best_bin")


DURATION_COMPLETION_CORRELATION_SQL = with_star_cte("""
WITH v AS (SELECT floor(max(video_duration_seconds) / 60.0 * 10 + 0.5) / 10 AS x,
                  floor(sum(video_engagement_100) * 100 / sum(video_view) * 10 + 0.5) / 10 AS y
           FROM s GROUP BY video_id HAVING sum(video_view) > 0 AND max(video_duration_seconds) > 0),
b AS (SELECT CASE WHEN x <= 3 THEN '0-3' WHEN x <= 5 THEN '3-5' WHEN x <= 10 THEN '5-10'
                  WHEN x <= 20 THEN '10-20' WHEN x <= 100 THEN '20-100' END AS bin,
             CASE WHEN x <= 3 THEN 0 WHEN x <= 5 THEN 1 WHEN x <= 10 THEN 2 WHEN x <= 20 THEN 3 WHEN x <= 100 THEN 4 END AS o,
             avg(y) AS m
      FROM v GROUP BY 1, 2 HAVING bin IS NOT NULL),
st AS (SELECT CAST(count(*) AS BIGINT) AS n,
              CASE WHEN var_pop(x) > 0 AND var_pop(y) > 0 THEN corr(y, x) END AS r,
              regr_slope(y, x) AS slope, regr_intercept(y, x) AS intercept,
              avg(y) FILTER (WHERE x <= 10) - avg(y) FILTER (WHERE x > 10) AS gap_10
       FROM v)
SELECT n, r, CASE WHEN abs(r) > 0.5 THEN 'strong' WHEN abs(r) > 0.3 THEN 'moderate' ELSE 'weak' END AS strength,
       slope, intercept, gap_10, (SELECT bin FROM b ORDER BY m DESC, o LIMIT 1) AS best_bin
FROM st
""")


def completion_distribution(star: DataFrame, benchmark: float = 38.0) -> DataFrame:
    """Mean, exact median, sample deviation and threshold counts of per-video completion."""
    pv = materialize(
        star.groupBy("video_id")
        .agg(views_sum().alias("views"), F.sum("video_engagement_100").alias("_m"))
        .where(F.col("views") > 0)
        .select("video_id", pct("_m", "views").alias("completion"))
    )
    c = F.col("completion")
    stats = pv.agg(
        F.count("*").alias("videos"),
        F.avg(c).alias("mean"),
        F.stddev_samp(c).alias("stddev"),
        F.count_if(c < benchmark).alias("below"),
        F.count_if(c >= benchmark).alias("at_or_above"),
        F.count_if(c < 20).alias("under_20"),
        F.count_if(c >= 50).alias("over_50"),
    )
    stats = stats.withColumn("stddev", F.when(F.col("videos") > 1, F.col("stddev")))
    return with_scalars(stats, exact_median(pv, "completion")).select(
        "videos", "mean", "median", "stddev", "below", "at_or_above", "under_20", "over_50"
    )


PER_VIDEO_COMPLETION_BODY = """
SELECT video_id, sum(video_engagement_100) * 100 / sum(video_view) AS completion
FROM s GROUP BY video_id HAVING sum(video_view) > 0
"""

COMPLETION_DISTRIBUTION_SQL = with_star_cte(f"""
SELECT CAST(count(*) AS BIGINT) AS videos, avg(completion) AS mean, CAST(median(completion) AS DOUBLE) AS median,
       stddev_samp(completion) AS stddev,
       CAST(count(*) FILTER (WHERE completion < 38) AS BIGINT) AS below,
       CAST(count(*) FILTER (WHERE completion >= 38) AS BIGINT) AS at_or_above,
       CAST(count(*) FILTER (WHERE completion < 20) AS BIGINT) AS under_20,
       CAST(count(*) FILTER (WHERE completion >= 50) AS BIGINT) AS over_50
FROM ({PER_VIDEO_COMPLETION_BODY})
""")


def completion_histogram(star: DataFrame, bins: int = 20, top: float = 100.0) -> DataFrame:
    """Videos per equal-width completion bin over 0..top; values at or above ``top`` go to the last bin."""
    width = top / bins
    pv = (
        star.groupBy("video_id")
        .agg(views_sum().alias("views"), F.sum("video_engagement_100").alias("_m"))
        .where(F.col("views") > 0)
        .select(pct("_m", "views").alias("completion"))
    )
    counted = pv.groupBy(F.least(F.floor(F.col("completion") / F.lit(width)), F.lit(bins - 1)).cast("int").alias("bin")).agg(
        F.count("*").alias("videos")
    )
    edges = star.sparkSession.range(bins).select(F.col("id").cast("int").alias("bin"))
    return edges.join(counted, ["bin"], "left").select(
        "bin",
        (F.col("bin") * F.lit(width)).alias("lower"),
        (F.col("bin") * F.lit(width) + F.lit(width)).alias("upper"),
        F.coalesce("videos", F.lit(0)).cast("bigint").alias("videos"),
    )


COMPLETION_HISTOGRAM_SQL = with_star_cte(f"""
WITH c AS (SELECT CAST(least(floor(completion / 5.0), 19) AS INTEGER) AS bin, count(*) AS n
           FROM ({PER_VIDEO_COMPLETION_BODY}) GROUP BY 1)
SELECT CAST(b.bin AS INTEGER) AS bin, b.bin * 5.0 AS lower, b.bin * 5.0 + 5.0 AS upper,
       CAST(coalesce(c.n, 0) AS BIGINT) AS videos
FROM (SELECT range AS bin FROM range(20)) b LEFT JOIN c ON b.bin = c.bin
""")

# Industry and top-quartile benchmarks used by the gap report.
BENCHMARKS = {
    "completion": (38.0, 52.0),
    "play_rate": (45.0, 62.0),
    "minutes_per_view": (4.2, 6.8),
    "mobile": (35.0, None),
}


def benchmark_gaps(star: DataFrame, top_quartile: float = 52.0, mobile_flag_at: float = 30.0) -> DataFrame:
    """Gap to top-quartile completion, extra completions it implies, a mobile flag and the best content type."""
    rows = star.where(F.col("video_view") > 0)
    totals = rows.agg(
        views_sum().alias("views"),
        F.sum("video_engagement_100").alias("_m"),
        F.sum("views_mobile").alias("_mobile"),
    )
    types = rows.where(F.col("video_content_type").isNotNull()).groupBy("video_content_type").agg(
        pct(F.sum("video_engagement_100"), F.sum("video_view")).alias("c")
    )
    best = types.agg(
        F.min_by("video_content_type", F.struct(-F.col("c"), F.col("video_content_type"))).alias("best_content_type")
    )
    gap = F.lit(top_quartile) - F.col("completion")
    out = totals.select("views", pct("_m", "views").alias("completion"), pct("_mobile", "views").alias("mobile_share"))
    out = out.select(
        "views",
        "completion",
        gap.alias("gap"),
        F.when(gap > 0, (F.col("views") * gap / F.lit(100.0)).cast("bigint")).otherwise(F.lit(0).cast("bigint")).alias(
            "extra_completions"
        ),
        "mobile_share",
        (F.col("mobile_share") > mobile_flag_at).alias("mobile_flag"),
    )
    return with_scalars(out, best)


BENCHMARK_GAPS_SQL = with_star_cte("""
WITH t AS (SELECT CAST(sum(video_view) AS BIGINT) AS views,
                  sum(video_engagement_100) * 100 / nullif(sum(video_view), 0) AS completion,
                  CAST(sum(views_mobile) AS DOUBLE) * 100 / nullif(sum(video_view), 0) AS mobile_share
           FROM s WHERE video_view > 0),
ty AS (SELECT video_content_type, sum(video_engagement_100) * 100 / nullif(sum(video_view), 0) AS c
       FROM s WHERE video_view > 0 AND video_content_type IS NOT NULL GROUP BY 1),
b AS (SELECT (SELECT video_content_type FROM ty ORDER BY c DESC, video_content_type LIMIT 1) AS best_content_type)
SELECT views, completion, 52 - completion AS gap,
       CAST(CASE WHEN 52 - completion > 0 THEN trunc(views * (52 - completion) / 100) ELSE 0 END AS BIGINT) AS extra_completions,
       mobile_share, mobile_share > 30 AS mobile_flag, best_content_type
FROM t, b
""")


def cohort_comparison(star: DataFrame, as_of: dt.date | str = "2026-01-05", days: int = 90) -> DataFrame:
    """Completion and view share of recently created videos against the rest and against all."""
    end = date_lit(as_of)
    created = F.to_date("created_at")
    in_cohort = F.coalesce(created.between(F.date_sub(end, days), end), F.lit(False))
    rows = star.select("video_id", "video_view", "video_engagement_100", in_cohort.alias("_c"))
    agg = rows.groupBy("_c").agg(
        F.count_distinct("video_id").alias("videos"),
        views_sum().alias("views"),
        F.sum("video_engagement_100").alias("_m"),
    )
    everything = rows.agg(
        F.count_distinct("video_id").alias("videos"), views_sum().alias("views"), F.sum("video_engagement_100").alias("_m")
    ).withColumn("group", F.lit("all"))
    groups = agg.select(
        F.when(F.col("_c"), "cohort").otherwise("rest").alias("group"), "videos", "views", "_m"
    )
    labels = star.sparkSession.createDataFrame([("cohort",), ("rest",), ("all",)], "group string")
    both = labels.join(groups.unionByName(everything), ["group"], "left")
    total = everything.select(F.col("views").alias("_all"))
    return with_scalars(both, total).select(
        "group",
        F.coalesce("videos", F.lit(0)).cast("bigint").alias("videos"),
        F.coalesce("views", F.lit(0)).cast("bigint").alias("views"),
        pct(F.coalesce("views", F.lit(0)), "_all").alias("view_share"),
        pct("_m", "views").alias("completion"),
    )


COHORT_COMPARISON_SQL = with_star_cte("""
WITH r AS (SELECT video_id, video_view, video_engagement_100,
                  coalesce(CAST(created_at AS DATE) BETWEEN DATE '2026-01-05' - 90 AND DATE '2026-01-05', false) AS c FROM s),
g AS (SELECT CASE WHEN c THEN 'cohort' ELSE 'rest' END AS "group", count(DISTINCT video_id) AS videos,
             sum(video_view) AS views, sum(video_engagement_100) AS m FROM r GROUP BY 1
      UNION ALL SELECT 'all', count(DISTINCT video_id), sum(video_view), sum(video_engagement_100) FROM r),
l AS (SELECT * FROM (VALUES ('cohort'), ('rest'), ('all')) t("group"))
SELECT l."group", CAST(coalesce(g.videos, 0) AS BIGINT) AS videos, CAST(coalesce(g.views, 0) AS BIGINT) AS views,
       coalesce(g.views, 0) * 100.0 / nullif((SELECT sum(video_view) FROM r), 0) AS view_share,
       g.m * 100 / nullif(g.views, 0) AS completion
FROM l LEFT JOIN g ON l."group" = g."group"
""")

TRAINING_TYPES = ("Training", "Compliance")


def training_compliance(star: DataFrame, target: float = 70.0, k: int = 10, types: Sequence[str] = TRAINING_TYPES):
    """Most viewed training and compliance videos, flagged when completion is under ``target``."""
    rows = star.where(F.col("video_content_type").isin(list(types)))
    agg = rows.groupBy("video_id").agg(
        F.max("name").alias("name"),
        F.max("division").alias("division"),
        F.max("region").alias("region"),
        views_sum().alias("views"),
        pct(F.sum("video_engagement_100"), F.sum("video_view")).alias("completion"),
    )
    top = agg.orderBy(F.desc("views"), "video_id").limit(k)
    return top.withColumn("below_target", F.col("completion") < target)


TRAINING_COMPLIANCE_SQL = with_star_cte("""
SELECT video_id, max(name) AS name, max(division) AS division, max(region) AS region,
       CAST(sum(video_view) AS BIGINT) AS views,
       sum(video_engagement_100) * 100 / nullif(sum(video_view), 0) AS completion,
       sum(video_engagement_100) * 100 / nullif(sum(video_view), 0) < 70 AS below_target
FROM s WHERE video_content_type IN ('Training', 'Compliance')
GROUP BY video_id ORDER BY views DESC, video_id LIMIT 10
""")


def video_quadrants(star: DataFrame) -> DataFrame:
    """Videos split at the exact median length and median completion into four quadrants."""
    pv = materialize(per_video(star))
    med_m = exact_median(pv, "minutes").withColumnRenamed("median", "_mm")
    med_c = exact_median(pv, "completion").withColumnRenamed("median", "_mc")
    tagged = with_scalars(with_scalars(pv, med_m), med_c)
    long = F.col("minutes") >= F.col("_mm")
    high = F.col("completion") >= F.col("_mc")
    quadrant = (
        F.when(long & ~high, "problem")
        .when(~long & high, "efficient")
        .when(long & high, "engaging_long")
        .otherwise("short_low")
    )
    return tagged.select("video_id", "minutes", "completion", quadrant.alias("quadrant"))


VIDEO_QUADRANTS_SQL = with_star_cte("""
WITH v AS (SELECT video_id, max(video_duration_seconds) / 60.0 AS minutes,
                  sum(video_engagement_100) * 100 / sum(video_view) AS completion
           FROM s GROUP BY video_id HAVING sum(video_view) > 0 AND max(video_duration_seconds) > 0),
m AS (SELECT median(minutes) AS mm, median(completion) AS mc FROM v)
SELECT video_id, minutes, completion,
       CASE WHEN minutes >= mm AND completion < mc THEN 'problem'
            WHEN minutes < mm AND completion >= mc THEN 'efficient'
            WHEN minutes >= mm AND completion >= mc THEN 'engaging_long' ELSE 'short_low' END AS quadrant
FROM v, m
""")


def insight_flags(star: DataFrame, as_of: dt.date | str = "2026-01-05") -> DataFrame:
    """Rule-based insights: recency, mobile, training, quarterly content and early drop.

    One row per rule with the measured value, its threshold and whether it fires.
    """
    end = date_lit(as_of)
    recent = F.to_date("created_at").between(F.date_sub(end, 90), end)
    training = F.col("video_content_type") == "Training"
    quarterly = F.lower(F.coalesce("name", F.lit(""))).contains("quarterly")
    a = star.agg(
        pct(F.sum("video_engagement_100"), F.sum("video_view")).alias("completion"),
        pct(F.sum(F.when(recent, F.col("video_engagement_100"))), F.sum(F.when(recent, F.col("video_view")))).alias("recent"),
        pct(F.sum("views_mobile"), F.sum("video_view")).alias("mobile"),
        pct(F.sum(F.when(training, F.col("video_engagement_100"))), F.sum(F.when(training, F.col("video_view")))).alias("training"),
        pct(F.sum(F.when(quarterly, F.col("video_view"))), F.sum("video_view")).alias("quarterly_share"),
        pct(F.sum("video_engagement_1") - F.sum("video_engagement_25"), F.sum("video_view")).alias("early_drop"),
    )
    regions = star.where(F.col("region").isNotNull()).groupBy("region").agg(
        pct(F.sum("views_mobile"), F.sum("video_view")).alias("m")
    ).agg(F.max("m").alias("max_region_mobile"))
    both = with_scalars(a, regions)
    rules = [
        ("recent_cohort_completion", "recent", "completion * 0.85", "recent < completion * 0.85"),
        ("mobile_heavy_region", "mobile", "35.0", "mobile > 35 AND max_region_mobile > 40"),
        ("training_completion", "training", "70.0", "training < 70"),
        ("quarterly_view_share", "quarterly_share", "10.0", "quarterly_share > 10"),
        ("early_drop", "early_drop", "30.0", "early_drop > 30"),
    ]
    stack = ", ".join(f"'{n}', CAST({v} AS DOUBLE), CAST({t} AS DOUBLE), coalesce({c}, false)" for n, v, t, c in rules)
    return both.selectExpr(f"stack({len(rules)}, {stack}) AS (insight, value, threshold, triggered)")
