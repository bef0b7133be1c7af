"""Jobs that persist tables: ingest and publish runs, exports and conversions.

Every job writes under an output folder it is given (on a cluster, a folder of
the shared checkpoint location, see :func:`vidlytics.session.run_dir`), merges or
replaces whole partitions rather than appending, and returns a DataFrame read back from
what it wrote. Running a job twice on the same input leaves the same rows and
files; a run stopped part way reaches the same final state when started again.
"""

from __future__ import annotations

import datetime as dt
from collections import Counter
from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from vidlytics.functions.export import clean_text_columns, derive_calendar_columns, localize_numbers
from vidlytics.operators import catalog as cat
from vidlytics.operators import daily_log
from vidlytics.operators import facts
from vidlytics.operators import history
from vidlytics.operators import incremental as inc
from vidlytics.operators import portal
from vidlytics.operators import quality
from vidlytics.operators import topics
from vidlytics.operators import unify
from vidlytics.sources.header_csv import read_header_csv
from vidlytics.sources.landed import coerce_schema
from vidlytics.sources.versions import changed_partitions, current_version, mark_made_from, merge_into, read_table
from vidlytics.sources.writers import (
    read_legacy_export,
    write_csv,
    write_json_lines,
    write_legacy_export,
    write_partitioned_parquet,
)

DAILY_KEY = ("account_id", "video_id", "date")
MOST_YEARS = 1000  # bins of the counts per year, so that each year has its own


# --- video cloud --------------------------------------------------------------------------


def store_catalog(spark: SparkSession, raw: DataFrame, out: str) -> DataFrame:
    """Deduplicated, flattened catalog (latest fetch per video) written to ``out``; returned as stored."""
    write_partitioned_parquet(cat.load_catalog(raw), out, sort=("account_id", "video_id"))
    return spark.read.parquet(out)


def store_catalog_history(spark: SparkSession, raw: DataFrame, out: str) -> DataFrame:
    """Add landed catalog records to the stored fetches at ``out``; return every video's versions.

    The fetches are what is stored, so a late one still opens and closes the right versions.
    """
    return history.catalog_history(merge_into(spark, out, history.catalog_fetches(raw), history.FETCH_KEY, ()))


def store_daily_facts(spark: SparkSession, t, out: str, run_time: str | None = None) -> DataFrame:
    """Assemble the daily fact rows and upsert them into the year-partitioned table at ``out``.

    Per (account, video, date) the row of the later summary fetch wins (then the
    larger view count), so re-running with re-fetched items replaces rows and never
    duplicates them. Returns the stored table in the daily fact columns.
    """
    rows = facts.build_daily_facts(
        t.summary_items, facts.device_pivot(t.device_items), cat.last_viewed(t.view_items),
        cat.load_catalog(t.video_catalog), t.accounts, run_time, keep_fetched_at=True,
    ).withColumn("year", F.year("date").cast("int"))
    stored = merge_into(
        spark, out, rows, DAILY_KEY, ("fetched_at", "video_view"), by=("year",), sort=("account_id", "video_id", "date")
    )
    return facts.daily_columns(stored)


def backfill_daily_history(
    spark: SparkSession, table: str, log: DataFrame, catalog: DataFrame, accounts: DataFrame, out: str
) -> DataFrame:
    """Add the video-days that only the older daily log has to the stored daily table at ``table``; return it.

    Stored rows stay as they are. An added row has no fetch time, which is how
    ``source`` tells it (``log``) from the others (``current``), and why a later
    fetch of its day replaces it. Columns that the log lacks are NULL. Writes
    unusable log lines to ``out/log/quarantine`` and the table's coverage before
    and after to ``out/coverage``. A second run adds nothing.
    """
    stored = read_table(spark, table)
    names = catalog.select("account_id", "video_id", "name")
    channels = accounts.select("account_id", F.col("account_name").alias("channel")).dropDuplicates(["account_id"])
    missing = (
        ingest_daily_log(spark, log, f"{out}/log").join(stored, list(DAILY_KEY), "left_anti")
        .join(names, ["account_id", "video_id"], "left").join(channels, ["account_id"], "left")
        .withColumn("year", F.year("date")).withColumn("data_type", F.concat(F.lit("year_"), F.col("year").cast("string")))
    )
    added = missing.select(*[(F.col(f.name) if f.name in missing.columns else F.lit(None)).cast(f.dataType).alias(f.name) for f in stored.schema])
    after = merge_into(spark, table, added, DAILY_KEY, ("fetched_at", "video_view"), by=("year",), sort=DAILY_KEY)
    coverage = [quality.table_coverage(x, by=()).withColumn("state", F.lit(state)) for state, x in (("before", stored), ("after", after))]
    write_partitioned_parquet(coverage[0].unionByName(coverage[1]), f"{out}/coverage")
    return after.withColumn("source", F.when(F.col("fetched_at").isNull(), "log").otherwise("current"))


def ingest_daily_log(spark: SparkSession, log: DataFrame, out: str) -> DataFrame:
    """Load log lines into the stored daily-log table under ``out``.

    Writes malformed and rejected lines with file name and line number to
    ``out/quarantine``, line counts per status (skipped, malformed, rejected,
    valid) to ``out/counts``, and upserts the winning row per key into
    ``out/daily`` (a later report time wins). Returns the stored table.
    """
    # The three outputs share one parse of the log: the classified lines are kept
    # (memory, spilling to disk) for the length of the job.
    lines = daily_log.classify_log_lines(log).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        write_partitioned_parquet(
            lines.where(F.col("status").isin("malformed", "rejected")).select("file_name", "line_no", "status", "line"),
            f"{out}/quarantine", sort=("file_name", "line_no"),
        )
        write_partitioned_parquet(lines.groupBy("status").agg(F.count("*").alias("lines")), f"{out}/counts")
        rows = daily_log.latest_log_rows(lines.where(F.col("status") == "valid"))
        return merge_into(
            spark, f"{out}/daily", rows.select(*daily_log.LOG_COLUMNS), daily_log.KEY, ("report_generated_on",),
            sort=("account_id", "video_id", "date"),
        )
    finally:
        lines.unpersist()


def store_worklist(spark: SparkSession, worklist: DataFrame, out: str) -> DataFrame:
    """Write the work list and its counts per reason; return the stored work list."""
    write_partitioned_parquet(worklist, f"{out}/worklist", sort=("account_id", "video_id"))
    stored = spark.read.parquet(f"{out}/worklist")
    write_partitioned_parquet(inc.worklist_counts(stored), f"{out}/worklist_counts")
    return stored


def write_catalog_snapshot(enriched: DataFrame, path: str, period: str = "2025-12", fmt: str = "csv") -> DataFrame:
    """Monthly lifecycle extract: the enriched catalog cleaned for flat export, per period and account.

    Written under ``period=<period>/account=<account_id>/`` as header CSV (or
    JSON Lines); only that period's folders are replaced. Columns: the fixed
    catalog fields, then the ``cf_`` columns sorted by name. Returns the
    written extract, read back.
    """
    spark = enriched.sparkSession
    fixed = [c for c in enriched.columns if not c.startswith("cf_")]
    custom = sorted(c for c in enriched.columns if c.startswith("cf_"))
    cleaned = clean_text_columns(enriched.select(*fixed, *custom)).select(F.lit(period).alias("period"), "*")
    out = cleaned.withColumn("account", F.col("account_id"))
    if fmt == "csv":
        write_csv(out, path, by=("period", "account"), sort=("video_id",))
        back = read_header_csv(spark, [path])
    else:
        write_json_lines(out, path, by=("period", "account"))
        schema = StructType([*out.schema.fields])
        back = spark.read.schema(schema).json(path)
    return back.where(F.col("period") == period).select(*cleaned.columns)


def write_report_csv(daily: DataFrame, accounts: DataFrame, path: str, codec: str = "gzip") -> DataFrame:
    """Daily rows as header CSV split by year and business category; returns the rows written per split.

    The all-years view of a category is a read of the parent folder. The rows are
    counted while they are written: per category, a histogram over the years
    with more bins than there are years. Categories come from the configured accounts.
    Files are compressed, as each day repeats its video's texts; ``codec="none"`` gives plain ones.
    """
    spark = daily.sparkSession
    rows = facts.assign_category(daily, accounts).withColumn("year", F.year("date").cast("int"))
    categories = sorted({r[0] for r in facts.assign_category(accounts, accounts).select("category").distinct().collect()} | {"other"})
    counts = [F.histogram_numeric(F.when(F.col("category") == c, F.col("year")), F.lit(MOST_YEARS)).alias(f"c{i}") for i, c in enumerate(categories)]
    written = Observation()
    write_csv(rows.observe(written, *counts), path, by=("year", "category"), sort=("account_id", "video_id", "date"), codec=codec)
    splits: Counter[tuple[int, str]] = Counter()
    for i, c in enumerate(categories):
        for year, n in written.get[f"c{i}"] or []:
            splits[round(year), c] += round(n)
    return spark.createDataFrame([(*split, n) for split, n in sorted(splits.items())], "year int, category string, rows long")


def publish_star(spark: SparkSession, table: str, path: str, codec: str = "snappy") -> DataFrame:
    """Publish the stored daily table at ``table`` as facts by year and a video dimension under ``path``; return the facts.

    Only years that changed since the last publication are read and written. The
    dimension comes from each video's latest row per year, which is kept beside
    it, and equals that of a full rebuild. A run that stopped is made up for by the next.
    """
    version = current_version(spark, table)
    changed = changed_partitions(spark, table, path)
    if changed is not None:
        write_partitioned_parquet(facts.star_facts(changed), f"{path}/facts", by=("year",), sort=("video_id", "date"), codec=codec)
        write_partitioned_parquet(facts.latest_in_year(changed), f"{path}/latest", by=("year",))
        latest = spark.read.parquet(f"{path}/latest")
        write_partitioned_parquet(facts.latest_video_metadata(latest), f"{path}/dimensions", codec=codec)
        mark_made_from(spark, path, version)
    return spark.read.parquet(f"{path}/facts").select(*facts.STAR_FACT_COLUMNS)


def query_star(spark: SparkSession, path: str, sql: str, args: dict | None = None) -> DataFrame:
    """Expose a published star as views ``facts`` and ``dimensions`` and run trusted SQL on them."""
    spark.read.parquet(f"{path}/facts").createOrReplaceTempView("facts")
    spark.read.parquet(f"{path}/dimensions").createOrReplaceTempView("dimensions")
    return spark.sql(sql, args or {})


def cloud_ingest_publish(
    spark: SparkSession,
    t,
    out: str,
    year: int = 2025,
    as_of: dt.date | str = "2025-12-20",
    period: str = "2025-12",
    run_time: str | None = None,
) -> DataFrame:
    """Nightly video-cloud run over the inputs of ``t`` into ``out``.

    ``t`` carries ``accounts``, ``video_catalog``, ``summary_items``,
    ``device_items`` and ``view_items``: a
    :class:`~vidlytics.sources.landed.LandedCloud` read from landed JSON with
    explicit schemas, or a :class:`~vidlytics.sources.tables.Tables` folder.

    Catalog table, monthly lifecycle extract, work list with counts per reason,
    daily facts upserted by account, video and date, the star and the report CSV.
    Returns the stored daily table.
    """
    catalog = cat.load_catalog(t.video_catalog)
    write_partitioned_parquet(catalog, f"{out}/catalog")
    catalog = spark.read.parquet(f"{out}/catalog")
    last = cat.last_viewed(t.view_items)
    enriched = cat.enrich_last_viewed(catalog, last)
    write_catalog_snapshot(enriched, f"{out}/lifecycle", period)
    # The days this run has fetched decide what is left to do, on a first run as on a repeated one.
    worklist = inc.refresh_worklist(enriched, facts.reported_days(t.summary_items), year=year, as_of=as_of)
    write_partitioned_parquet(worklist, f"{out}/worklist")
    write_partitioned_parquet(inc.worklist_counts(spark.read.parquet(f"{out}/worklist")), f"{out}/worklist_counts")
    daily = facts.build_daily_facts(
        t.summary_items, facts.device_pivot(t.device_items), last, catalog, t.accounts, run_time, keep_fetched_at=True
    ).withColumn("year", F.year("date").cast("int"))
    stored = merge_into(
        spark, f"{out}/daily", daily, DAILY_KEY, ("fetched_at", "video_view"), by=("year",), sort=("account_id", "video_id", "date")
    )
    publish_star(spark, f"{out}/daily", f"{out}/star")
    write_report_csv(facts.daily_columns(stored), t.accounts, f"{out}/report")
    return stored.select(
        "account_id", "video_id", "date", "channel", "name", "video_view", "engagement_score",
        "video_engagement_100", "dt_last_viewed",
    )


def csv_to_parquet(spark: SparkSession, paths: Sequence[str], dst: str, types: dict[str, str]) -> DataFrame:
    """Typed, year-partitioned Parquet with calendar columns from exported daily CSV files."""
    raw = read_header_csv(spark, paths).drop("source_file")
    typed = derive_calendar_columns(coerce_schema(raw, types))
    write_partitioned_parquet(typed, dst, by=("year",), sort=("account_id", "video_id", "date"))
    return spark.read.parquet(dst)


def concat_periods(spark: SparkSession, paths: Sequence[str], types: dict[str, str]) -> DataFrame:
    """Append yearly CSV extracts by column name, keeping duplicates and recording ``source_file``.

    Files may differ in columns; one that a file lacks is NULL for its rows.
    """
    return coerce_schema(read_header_csv(spark, paths), types)


def refresh_open_partitions(
    spark: SparkSession, star_facts: DataFrame, path: str, frozen: Sequence[int] = (2022, 2023), force: bool = False
) -> DataFrame:
    """Rewrite the fact partitions of open years (every year when ``force``); frozen years keep their files.

    Returns one row per year present afterwards with its action and row count.
    """
    rewrite = star_facts if force else star_facts.where(~F.col("year").isin(list(frozen)))
    write_partitioned_parquet(rewrite, path, by=("year",), sort=("video_id", "date"))
    after = spark.read.parquet(path).groupBy(F.col("year").cast("int").alias("year")).agg(F.count("*").alias("rows"))
    written = rewrite.select(F.col("year").cast("int").alias("year")).distinct().withColumn("_w", F.lit(True))
    return after.join(written, ["year"], "left").select(
        "year", F.when(F.col("_w"), "rewritten").otherwise("kept").alias("action"), "rows"
    )


# --- portal -------------------------------------------------------------------------------


def store_portal_daily(spark: SparkSession, video_daily: DataFrame, out: str) -> DataFrame:
    """Upsert recorded-video daily rows into the stored portal daily table by video and date."""
    return merge_into(spark, out, video_daily, ("video_id", "date"), (), sort=("video_id", "date"))


def store_webcasts(spark: SparkSession, attendance: DataFrame, out: str) -> DataFrame:
    """Upsert webcast attendance rows into the stored webcast table by event id."""
    return merge_into(spark, out, attendance, ("event_id",), (), sort=("event_id",))


def split_new_webcasts(spark: SparkSession, fresh: DataFrame, out: str) -> DataFrame:
    """Write loadable (``new``) and ``failed`` events to separate folders; return both, as stored."""
    write_partitioned_parquet(fresh.where(F.col("status") == "new"), f"{out}/new", sort=("event_id",))
    write_partitioned_parquet(fresh.where(F.col("status") == "failed"), f"{out}/failed", sort=("event_id",))
    return spark.read.parquet(f"{out}/new").unionByName(spark.read.parquet(f"{out}/failed"))


def write_long_webcasts(spark: SparkSession, long_rows: DataFrame, path: str) -> DataFrame:
    """Write the long webcast table as one flat CSV file and return it read back."""
    write_csv(long_rows, path, single_file=True)
    return coerce_schema(
        read_header_csv(spark, [f"{path}/*.csv"]).drop("source_file"),
        {"attendee_total": "bigint", "v_views": "bigint"},
    )


def legacy_export_roundtrip(spark: SparkSession, video_daily: DataFrame, path: str) -> DataFrame:
    """Write portal daily rows as legacy CSV and read the file back into the stored schema."""
    write_legacy_export(video_daily, path, "video")
    return read_legacy_export(spark, f"{path}/*.csv", "video")


def localize_numbers_export(merged: DataFrame, path: str) -> DataFrame:
    """Merged webcast rows with numbers as decimal-comma text, written as one flat file."""
    out = localize_numbers(merged)
    write_csv(out, path, single_file=True)
    return out


def portal_webcast_ingest(spark: SparkSession, t, out: str, seed: int = 42) -> DataFrame:
    """Portal run: recorded daily rows, topics, attendance, merge with recordings, long side output.

    All webcasts are relabelled on each fit, so topic labels never drift between
    stored and new events. Returns the stored webcast table.
    """
    video_daily = portal.portal_video_daily(t.portal_videos, t.portal_stats)
    stored_daily = merge_into(
        spark, f"{out}/portal_daily", video_daily.withColumn("_order", F.lit(0)), ("video_id", "date"), ("_order",)
    ).drop("_order")
    stored_events = (
        # An event without attendance has failed and stays on the list of failed events.
        read_table(spark, f"{out}/webcasts").where("attendee_total > 0").select("event_id")
        if current_version(spark, f"{out}/webcasts")
        else t.webcasts.select(F.col("id").alias("event_id")).limit(0)
    )
    fresh = portal.new_webcasts(t.webcasts, stored_events, t.webcast_sessions)
    write_partitioned_parquet(fresh.where(F.col("status") == "failed"), f"{out}/failed_webcasts")
    labels = topics.webcast_topics(t.webcasts, seed=seed)
    write_partitioned_parquet(labels, f"{out}/topics")
    labels = spark.read.parquet(f"{out}/topics")
    attendance = portal.webcast_attendance(t.webcasts, t.webcast_sessions).join(
        labels.select("event_id", "category", "subcategory"), ["event_id"], "left"
    )
    stored = merge_into(
        spark, f"{out}/webcasts", attendance.withColumn("_order", F.lit(0)), ("event_id",), ("_order",)
    ).drop("_order")
    merged = portal.merge_webcast_video(stored, stored_daily)
    localize_numbers_export(portal.merged_columns(merged), f"{out}/merged_webcasts")
    localize_numbers_export(portal.unpivot_webcast_dimensions(merged), f"{out}/webcast_dimensions")
    return stored.select(
        "event_id", "title", "vod_id", "attendee_count", "attendee_total", "total_viewing_time",
        "zone_apac", "zone_america", "category", "subcategory",
    )


UNIFIED_KEY = ("platform", "account_id", "video_id", "date")


def store_unified_daily(spark: SparkSession, unified: DataFrame, out: str) -> DataFrame:
    """Upsert unified daily rows into the table at ``out``, partitioned by platform and year.

    Only the (platform, year) partitions present in ``unified`` are rewritten, so
    a run carrying one platform leaves the other's rows unchanged.
    """
    rows = unified.withColumn("year", F.year("date").cast("int"))
    stored = merge_into(
        spark, out, rows, UNIFIED_KEY, (), by=("platform", "year"), sort=("account_id", "video_id", "date")
    )
    return stored.drop("year")


def store_unified_webcasts(spark: SparkSession, webcasts: DataFrame, out: str) -> DataFrame:
    """Upsert unified webcast rows into the table at ``out`` by event id."""
    return merge_into(spark, out, webcasts, ("event_id",), (), sort=("event_id",))


def publish_unified_star(
    spark: SparkSession, daily: DataFrame, webcasts: DataFrame, accounts: DataFrame, out: str
) -> DataFrame:
    """Write the unified star under ``out`` and return the stored video dimension.

    ``daily_video_facts`` partitioned by platform and year, ``webcast_facts`` with
    the year of the start date, ``dim_videos``, ``dim_accounts`` and
    ``row_counts`` (rows per platform and year).
    """
    with_year = daily.withColumn("year", F.year("date").cast("int"))
    write_partitioned_parquet(
        with_year, f"{out}/daily_video_facts", by=("platform", "year"), sort=("account_id", "video_id", "date")
    )
    write_partitioned_parquet(
        webcasts.withColumn("year", F.year("start_date").cast("int")), f"{out}/webcast_facts", sort=("event_id",)
    )
    write_partitioned_parquet(unify.unified_video_dimension(daily), f"{out}/dim_videos", sort=("platform", "account_id", "video_id"))
    write_partitioned_parquet(unify.account_dimension(accounts), f"{out}/dim_accounts")
    facts_read = spark.read.parquet(f"{out}/daily_video_facts")
    write_partitioned_parquet(
        facts_read.groupBy("platform", F.col("year").cast("int").alias("year")).agg(F.count("*").alias("rows")),
        f"{out}/row_counts",
    )
    return spark.read.parquet(f"{out}/dim_videos")


def cross_platform_sync(
    spark: SparkSession, daily: DataFrame | None, video_daily: DataFrame | None, t, out: str, topics_df: DataFrame | None = None
) -> DataFrame:
    """Unify both platforms, upsert the unified tables and publish the unified star.

    Either platform's rows may be ``None``; the other's stored rows are then
    left as they are. Returns the stored unified daily table.
    """
    unified = unify.unify_platforms(daily, video_daily, t.accounts)
    stored = store_unified_daily(spark, unified, f"{out}/unified_daily")
    webcasts = unify.unified_webcasts(portal.webcast_attendance(t.webcasts, t.webcast_sessions), topics_df)
    stored_webcasts = store_unified_webcasts(spark, webcasts, f"{out}/unified_webcasts")
    publish_unified_star(spark, stored, stored_webcasts, t.accounts, f"{out}/star")
    return stored.select("platform", "account_id", "video_id", "date", "views", "category")
