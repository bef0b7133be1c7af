"""The executive insights report: headline KPIs, trends, funnel, channels, content and recommendations.

One run stores the daily table once, computes every section from that stored
copy (so the raw tables are read and joined a single time), writes the sections
as one long table partitioned by section, and adds rule-based recommendations
derived from the section results with Spark expressions, never on the driver.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vidlytics.functions.core import round_half_up
from vidlytics.operators import reports as rp
from vidlytics.operators import trends as tr
from vidlytics.sources.writers import write_partitioned_parquet

REPORT_COLUMNS = ("section", "item", "metric", "value", "note")
_NUMERIC = ("tinyint", "smallint", "int", "bigint", "float", "double")


def long_section(section: str, df: DataFrame) -> DataFrame:
    """A section result as ``(section, item, metric, value, note)`` rows.

    Text, date and flag columns name the row (joined with ' | ', or 'all' for a
    one-row section); every numeric column becomes one metric row.
    """
    keys = [n for n, t in df.dtypes if not (t in _NUMERIC or t.startswith("decimal"))]
    metrics = [n for n, t in df.dtypes if t in _NUMERIC or t.startswith("decimal")]
    item = F.concat_ws(" | ", *[F.coalesce(F.col(k).cast("string"), F.lit("null")) for k in keys]) if keys else F.lit("all")
    if not metrics:
        return df.select(
            F.lit(section).alias("section"), item.alias("item"), F.lit(None).cast("string").alias("metric"),
            F.lit(None).cast("double").alias("value"), F.lit(None).cast("string").alias("note"),
        )
    pairs = ", ".join(f"'{m}', CAST(`{m}` AS DOUBLE)" for m in metrics)
    return df.select(item.alias("item"), *metrics).selectExpr(
        f"'{section}' AS section", "item", f"stack({len(metrics)}, {pairs}) AS (metric, value)"
    ).select("section", "item", "metric", "value", F.lit(None).cast("string").alias("note"))


def _text(c: str) -> F.Column:
    return F.coalesce(F.col(c).cast("string"), F.lit("n/a"))


def _num(c: str) -> F.Column:
    """A number rounded half up to one decimal, as text."""
    return F.coalesce(round_half_up(c, 1).cast("string"), F.lit("n/a"))


def recommendations(sections: dict[str, DataFrame]) -> DataFrame:
    """Rule rows computed from the section results: each states a finding and the number behind it."""
    drop = sections["funnel_dropoff"].where("is_largest").select(
        F.lit("largest_funnel_drop").alias("item"), F.col("drop").alias("value"),
        F.concat(F.lit("Largest viewer drop is before the "), F.col("stage"), F.lit(" stage ("), _text("drop"),
                 F.lit(" points); recovering a fifth of it is about "), _text("recoverable_views"),
                 F.lit(" views")).alias("note"),
    )
    spot = sections["duration_sweet_spot"].where("mismatch").select(
        F.lit("length_mismatch").alias("item"), F.col("gap").alias("value"),
        F.concat(F.lit("Completion is best for "), F.col("best_bucket"), F.lit(" minute videos, but most videos are "),
                 F.col("most_produced"), F.lit(" minutes")).alias("note"),
    )
    stale = sections["stale_summary"].where(F.col("videos") > 0).select(
        F.lit("stale_content").alias("item"), F.col("videos").cast("double").alias("value"),
        F.concat(_text("videos"), F.lit(" videos have not been viewed for over 180 days and hold "),
                 _num("stored_hours"), F.lit(" stored hours")).alias("note"),
    )
    growth = sections["growth_trend"].select(
        F.lit("view_growth").alias("item"), F.col("change_pct").alias("value"),
        F.concat(F.lit("Monthly views are "), _text("trend"), F.lit(" ("),
                 _num("change_pct"), F.lit("% from first to last closed month)")).alias("note"),
    )
    weak = sections["quality_scorecard"].where(F.col("rating") == "Needs Improvement").select(
        F.concat(F.lit("improve_"), F.col("metric")).alias("item"), F.col("value"),
        F.concat(F.initcap(F.regexp_replace("metric", "_", " ")), F.lit(" needs improvement at "), _num("value")).alias("note"),
    )
    rules = drop.unionByName(spot).unionByName(stale).unionByName(growth).unionByName(weak)
    return rules.select(
        F.lit("recommendations").alias("section"), "item", F.lit(None).cast("string").alias("metric"),
        F.col("value").cast("double").alias("value"), "note",
    )


def report_sections(daily: DataFrame, as_of: dt.date | str) -> dict[str, DataFrame]:
    stale = rp.stale_content(daily, as_of=as_of)
    return {
        "kpis": rp.executive_kpis(daily, as_of=as_of),
        "monthly_volume": rp.volume_trend(daily),
        "funnel": rp.funnel_stages(daily),
        "funnel_dropoff": rp.funnel_dropoff(daily),
        "quality_scorecard": rp.quality_scorecard(daily),
        "channels": rp.channel_performance(daily),
        "content_types": rp.content_type_performance(daily),
        "duration_buckets": rp.duration_buckets(daily),
        "duration_sweet_spot": rp.duration_sweet_spot(daily),
        "day_of_week": rp.day_of_week_pattern(daily),
        "year_over_year": tr.year_over_year(daily, as_of=as_of),
        "growth_trend": tr.growth_trend(daily, as_of=as_of),
        "quality_trend": tr.quality_trend(daily, as_of=as_of),
        "mobile_trend": tr.mobile_trend(daily, as_of=as_of),
        "stale_summary": rp.stale_summary(stale),
    }


def executive_insights_report(
    spark: SparkSession, daily: DataFrame, out: str, as_of: dt.date | str = "2026-01-05"
) -> DataFrame:
    """Run every section over ``daily``, write the long report under ``out`` and return it.

    ``daily`` is first written to ``out/daily`` and read back, so the sections
    share one stored copy instead of each rebuilding it.
    """
    write_partitioned_parquet(daily, f"{out}/daily")
    stored = spark.read.parquet(f"{out}/daily")
    sections = report_sections(stored, as_of)
    parts = [long_section(name, df) for name, df in sections.items()] + [recommendations(sections)]
    report = parts[0]
    for p in parts[1:]:
        report = report.unionByName(p)
    write_partitioned_parquet(report, f"{out}/report", by=("section",), sort=("item", "metric"))
    return spark.read.parquet(f"{out}/report").select(*REPORT_COLUMNS)
