"""Named queries: each takes a session and a folder of landed tables and returns a DataFrame.

These are the entry points a scheduler or notebook calls; every one reads the
whole tables of the folder and runs the operators of :mod:`vidlytics.operators`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vidlytics.operators import catalog as cat
from vidlytics.operators import facts as fx
from vidlytics.operators import incremental as inc
from vidlytics.operators import monitoring as mo
from vidlytics.operators import portal as pt
from vidlytics.operators import quality as ql
from vidlytics.operators import unify as un
from vidlytics.operators import channels as ch
from vidlytics.operators import rankings as rk
from vidlytics.operators import reach as rc
from vidlytics.operators import reports as rp
from vidlytics.operators import segments as sg
from vidlytics.operators import star_reports as sr
from vidlytics.plans import insights, jobs
from vidlytics.plans.inputs import AS_OF, RUN_TIME, catalog_table, daily_table, daily_wide, star_table
from vidlytics.session import run_dir
from vidlytics.sources.tables import Tables, table_path
from vidlytics.sources.writers import write_csv, write_partitioned_parquet


def _t(spark: SparkSession, root: str) -> Tables:
    return Tables(spark, root)


# --- catalog and facts -----------------------------------------------------------------


def last_viewed(spark: SparkSession, root: str) -> DataFrame:
    return cat.last_viewed(_t(spark, root).view_items)


def load_daily_facts(spark: SparkSession, root: str) -> DataFrame:
    """Assemble the daily fact rows and upsert them into a stored, year-partitioned daily table."""
    return jobs.store_daily_facts(spark, _t(spark, root), run_dir(spark, "daily"))


# --- reports over the daily table ----------------------------------------------------------


def engagement_funnel(spark: SparkSession, root: str) -> DataFrame:
    return rp.engagement_funnel(daily_table(_t(spark, root)))


def _d(spark: SparkSession, root: str) -> DataFrame:
    return daily_table(_t(spark, root))


def _s(spark: SparkSession, root: str) -> DataFrame:
    return star_table(_t(spark, root))


def funnel_stages(spark, root):
    return rp.funnel_stages(_d(spark, root))


def funnel_dropoff(spark, root):
    return rp.funnel_dropoff(_d(spark, root))


def executive_kpis(spark, root):
    return rp.executive_kpis(_d(spark, root), as_of=AS_OF)


def volume_trend(spark, root):
    return rp.volume_trend(_d(spark, root))


def quality_scorecard(spark, root):
    return rp.quality_scorecard(_d(spark, root))


def duration_buckets(spark, root):
    return rp.duration_buckets(_d(spark, root))


def duration_sweet_spot(spark, root):
    return rp.duration_sweet_spot(_d(spark, root))


def channel_performance(spark, root):
    return rp.channel_performance(_d(spark, root))


def device_mix_engagement(spark, root):
    return rp.device_mix_engagement(_d(spark, root))


def content_type_performance(spark, root):
    return rp.content_type_performance(_d(spark, root))


def country_performance(spark, root):
    return rp.country_performance(_d(spark, root))


def day_of_week_pattern(spark, root):
    return rp.day_of_week_pattern(_d(spark, root))


def monthly_seasonality(spark, root):
    return rp.monthly_seasonality(_d(spark, root))


def stale_content(spark, root):
    return rp.stale_content(_d(spark, root), as_of=AS_OF)


def stale_summary(spark, root):
    return rp.stale_summary(rp.stale_content(_d(spark, root), as_of=AS_OF))


def content_age_distribution(spark, root):
    return rp.content_age_distribution(_d(spark, root), as_of=AS_OF)


# --- rankings ---------------------------------------------------------------------------


def top_by_views(spark, root):
    return rk.top_by_views(_d(spark, root))


def top_by_engagement(spark, root):
    return rk.top_by_engagement(_d(spark, root))


def problem_videos(spark, root):
    return rk.problem_videos(_d(spark, root))


def hidden_gems(spark, root):
    return rk.hidden_gems(_d(spark, root))


def lowest_play_rate(spark, root):
    return rk.lowest_play_rate(_d(spark, root))


def trending_videos(spark, root):
    return rk.trending_videos(_d(spark, root), as_of="2025-12-31")


def recent_performers(spark, root):
    return rk.recent_performers(_d(spark, root), as_of=AS_OF)


# --- trends -------------------------------------------------------------------------------


# --- channels -----------------------------------------------------------------------------


def channel_tiers(spark, root):
    return ch.channel_tiers(_d(spark, root))


def channel_quadrants(spark, root):
    return ch.channel_quadrants(_d(spark, root))


def normalize_channel_metrics(spark, root):
    return ch.normalize_channel_metrics(_d(spark, root))


def view_concentration(spark, root):
    return ch.view_concentration(_d(spark, root))


def video_totals(spark, root):
    return ch.video_totals(_d(spark, root))


# --- star reports -----------------------------------------------------------------------


def segment_performance(spark, root):
    return sr.segment_performance(_s(spark, root))


def watch_time(spark, root):
    return sr.watch_time(_s(spark, root))


def quarterly_comparison(spark, root):
    return sr.quarterly_comparison(_s(spark, root))


def duration_completion_correlation(spark, root):
    return sr.duration_completion_correlation(_s(spark, root))


def completion_distribution(spark, root):
    return sr.completion_distribution(_s(spark, root))


def completion_histogram(spark, root):
    return sr.completion_histogram(_s(spark, root))


def insight_flags(spark, root):
    return sr.insight_flags(_s(spark, root), as_of=AS_OF)


def benchmark_gaps(spark, root):
    return sr.benchmark_gaps(_s(spark, root))


def cohort_comparison(spark, root):
    return sr.cohort_comparison(_s(spark, root), as_of=AS_OF)


def training_compliance(spark, root):
    return sr.training_compliance(_s(spark, root))


def video_quadrants(spark, root):
    return sr.video_quadrants(_s(spark, root))


# --- catalog extracts and coverage ------------------------------------------------------


def enrich_catalog_last_viewed(spark, root):
    t = _t(spark, root)
    enriched = cat.enrich_last_viewed(catalog_table(t), cat.last_viewed(t.view_items))
    return enriched.select(*cat.ENRICHED_COLUMNS)


def active_catalog(spark, root):
    return cat.active_catalog(catalog_table(_t(spark, root)))


def recently_viewed_catalog(spark, root):
    t = _t(spark, root)
    return cat.recently_viewed_catalog(catalog_table(t), t.view_items, as_of="2025-12-31")


def device_pivot(spark, root):
    return fx.device_pivot(_t(spark, root).device_items)


def latest_video_metadata(spark, root):
    t = _t(spark, root)
    return fx.latest_video_metadata(daily_wide(t, summary=fx.latest_days(t.summary_items)))


def _published(spark, root) -> tuple[str, DataFrame]:
    """Folder and facts of a star published from a newly stored daily table."""
    out = run_dir(spark, "star")
    jobs.store_daily_facts(spark, _t(spark, root), f"{out}/daily", RUN_TIME)
    return f"{out}/star", jobs.publish_star(spark, f"{out}/daily", f"{out}/star")


def publish_star(spark, root):
    """Store the daily table and publish the star from it; return the facts."""
    return _published(spark, root)[1]


def query_star(spark, root, sql: str | None = None):
    """Run trusted SQL over a freshly published star (default: views and completion per channel)."""
    return jobs.query_star(spark, _published(spark, root)[0], sql or STAR_CHANNEL_SQL)


STAR_CHANNEL_SQL = """
SELECT d.channel, COUNT(DISTINCT f.video_id) AS videos, SUM(f.video_view) AS views,
       SUM(f.video_engagement_100) * 100.0 / NULLIF(SUM(f.video_view), 0) AS completion
FROM facts f JOIN dimensions d ON f.video_id = d.video_id
GROUP BY d.channel
"""


def write_report_csv(spark, root):
    t = _t(spark, root)
    return jobs.write_report_csv(daily_table(t), t.accounts, run_dir(spark, "report"))


def write_catalog_snapshot(spark, root, period: str = "2025-12"):
    t = _t(spark, root)
    enriched = cat.enrich_last_viewed(catalog_table(t), cat.last_viewed(t.view_items))
    return jobs.write_catalog_snapshot(enriched, run_dir(spark, "lifecycle"), period).select(
        "period", "account_id", "video_id", "name", "state", "created_at", "published_at", "tags",
        "dt_last_viewed", "cf_business_unit", "cf_country", "cf_video_owner_email",
    )


def profile_fields(spark, root):
    return ql.profile_fields(enrich_catalog_last_viewed(spark, root))


def table_coverage(spark, root):
    return ql.table_coverage(_d(spark, root))


def account_year_matrix(spark, root):
    return ql.account_year_matrix(_d(spark, root))


def load_completeness(spark, root):
    t = _t(spark, root)
    return ql.load_completeness(catalog_table(t), daily_table(t), year=2025)


def catalog_coverage(spark, root):
    t = _t(spark, root)
    return ql.catalog_coverage(t.video_catalog, t.summary_items)


def high_water_marks(spark, root):
    return inc.high_water_marks(_d(spark, root))


def refresh_worklist(spark, root):
    t = _t(spark, root)
    enriched = cat.enrich_last_viewed(catalog_table(t), cat.last_viewed(t.view_items))
    worklist = inc.refresh_worklist(enriched, daily_table(t), year=2025, as_of="2025-12-20")
    return jobs.store_worklist(spark, worklist, run_dir(spark, "worklist"))


def calendar_periods(spark, root):
    return inc.calendar_periods(_d(spark, root))


def daily_log_ingest(spark, root):
    """Quarantine bad log lines, count lines per status and upsert the rows into a stored table."""
    return jobs.ingest_daily_log(spark, _t(spark, root).daily_log, run_dir(spark, "log"))


def cloud_ingest_publish(spark, root):
    return jobs.cloud_ingest_publish(spark, _t(spark, root), run_dir(spark, "cloud"), run_time=RUN_TIME)


# --- portal and webcasts -----------------------------------------------------------------


def _pv(spark, root):
    t = _t(spark, root)
    return pt.portal_video_daily(t.portal_videos, t.portal_stats)


def _att(spark, root):
    t = _t(spark, root)
    return pt.webcast_attendance(t.webcasts, t.webcast_sessions)


def portal_video_daily(spark, root):
    return jobs.store_portal_daily(spark, _pv(spark, root), run_dir(spark, "portal-daily"))


def webcast_attendance(spark, root):
    return jobs.store_webcasts(spark, _att(spark, root), run_dir(spark, "webcasts"))


def merge_webcast_video(spark, root):
    return pt.merged_columns(pt.merge_webcast_video(_att(spark, root), _pv(spark, root)))


def unpivot_webcast_dimensions(spark, root):
    long_rows = pt.unpivot_webcast_dimensions(pt.merge_webcast_video(_att(spark, root), _pv(spark, root)))
    return jobs.write_long_webcasts(spark, long_rows, run_dir(spark, "webcast-long"))


def webcast_overview(spark, root):
    return pt.webcast_overview(_att(spark, root))


def webcast_vod_multiplier(spark, root):
    return pt.webcast_vod_multiplier(_t(spark, root).webcasts, _pv(spark, root))


def localize_numbers_export(spark, root):
    merged = pt.merged_columns(pt.merge_webcast_video(_att(spark, root), _pv(spark, root)))
    return jobs.localize_numbers_export(merged, run_dir(spark, "merged")).select(
        "event_id", "title", "vod_id", "attendee_total", "total_viewing_time", "v_views", "v_duration"
    )


def legacy_export_roundtrip(spark, root):
    back = jobs.legacy_export_roundtrip(spark, _pv(spark, root), run_dir(spark, "legacy"))
    return back.select(
        "video_id", "date", "title", "views", "device_desktop", "device_mobile", "device_other",
        "browser_chrome", "browser_edge", "browser_other", "duration", "comment_count", "score",
        "when_uploaded", "tags",
    )


def portal_webcast_ingest(spark, root):
    return jobs.portal_webcast_ingest(spark, _t(spark, root), run_dir(spark, "portal"))


# --- cross-platform -----------------------------------------------------------------------


def _u(spark, root):
    t = _t(spark, root)
    return un.unify_platforms(daily_table(t), pt.portal_video_daily(t.portal_videos, t.portal_stats), t.accounts)


def unify_platforms(spark, root):
    """Unify both platforms and upsert into the stored table partitioned by platform and year."""
    return jobs.store_unified_daily(spark, _u(spark, root), run_dir(spark, "unified"))


def account_dimension(spark, root):
    return un.account_dimension(_t(spark, root).accounts)


def views_by_platform(spark, root):
    return un.views_by_platform(_u(spark, root))


def device_share(spark, root):
    return un.device_share(_u(spark, root))


def browser_share_monthly(spark, root):
    return un.browser_share_monthly(_u(spark, root))


def mean_milestone_funnel(spark, root):
    return un.mean_milestone_funnel(_u(spark, root))


def top_videos_per_platform(spark, root):
    return un.top_videos_per_platform(_u(spark, root))


def approx_video_medians(spark, root):
    return un.approx_video_medians(_u(spark, root))


def catalog_history(spark, root):
    """Every version of each catalog video, from the stored fetches."""
    return jobs.store_catalog_history(spark, _t(spark, root).video_catalog, run_dir(spark, "catalog-history"))


def audience_cube(spark, root):
    """The cube that dashboards read, stored with one folder for each level."""
    path = run_dir(spark, "audience-cube")
    cube = sg.audience_cube(_d(spark, root))
    write_partitioned_parquet(cube, path, by=("level",))
    return spark.read.schema(cube.schema).parquet(path).select(*cube.columns)


def segment_benchmarks(spark, root):
    return sg.segment_benchmarks(_s(spark, root))


def program_review(spark, root):
    """Quarterly review of training and results videos; stores the list of training videos under target."""
    out = run_dir(spark, "program-review")
    write_partitioned_parquet(sg.program_videos(_d(spark, root), as_of=AS_OF), f"{out}/videos")
    videos = spark.read.parquet(f"{out}/videos")
    write_csv(sg.training_below_target(videos), f"{out}/training_below_target", sort=("quarter", "video_id"))
    return sg.program_review(videos)


def reconcile_view_reports(spark, root):
    """Agreement of the views and device reports with the summary report; stores every video-day that differs."""
    t, out = _t(spark, root), run_dir(spark, "view-reports")
    write_partitioned_parquet(mo.compared_video_days(t.summary_items, t.device_items, t.view_items), f"{out}/compared")
    compared = spark.read.parquet(f"{out}/compared")
    write_partitioned_parquet(mo.differing_video_days(compared), f"{out}/differing", sort=mo.VIDEO_DAY)
    return mo.reconcile_view_reports(compared)


def view_alerts(spark, root):
    """Every channel's days against their usual views; stores the missing days, spikes and drops as CSV."""
    out = run_dir(spark, "view-alerts")
    write_partitioned_parquet(mo.view_alerts(_d(spark, root)), f"{out}/days")
    days = spark.read.parquet(f"{out}/days")
    write_csv(days.where(F.col("status").isin("missing", "spike", "drop")), f"{out}/alerts", sort=("date", "channel"))
    return days


def webcast_reach(spark, root):
    t = _t(spark, root)
    attendance = pt.webcast_attendance(t.webcasts, t.webcast_sessions)
    return rc.webcast_reach(attendance, pt.portal_video_daily(t.portal_videos, t.portal_stats), as_of=AS_OF)


def backfill_daily_history(spark, root):
    """Fill gaps of a newly stored daily table from the older log; return its rows with their source."""
    t, out = _t(spark, root), run_dir(spark, "backfill")
    jobs.store_daily_facts(spark, t, f"{out}/daily")
    return jobs.backfill_daily_history(spark, f"{out}/daily", t.daily_log, catalog_table(t), t.accounts, out).select(
        "account_id", "video_id", "date", "channel", "name", "video_view", "video_impression", "engagement_score",
        "video_engagement_100", "video_seconds_viewed", "source",
    )


def executive_insights_report(spark, root):
    """KPIs, trends, funnel, channels, content and recommendations in one run, written as a long report."""
    return insights.executive_insights_report(spark, _d(spark, root), run_dir(spark, "insights"), as_of=AS_OF)


def portal_video_daily_prorata(spark, root):
    """Portal daily rows with range device and browser totals spread over days by their share of views."""
    t = _t(spark, root)
    return pt.portal_video_daily(t.portal_videos, t.portal_stats, allocation="prorata")
