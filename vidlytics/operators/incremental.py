"""Incremental maintenance: keyed upserts, shard merges, work lists and calendar coverage.

All of these are pure transforms; persisting them is done by the jobs in
:mod:`vidlytics.plans.jobs`, which replace whole partitions.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vidlytics.functions.core import date_lit, ts_lit
from vidlytics.functions.frames import latest_rows
from vidlytics.operators.catalog import ENRICH_CATALOG_LAST_VIEWED_SQL, viewed_items
from vidlytics.operators.facts import with_daily_cte


def upsert(
    target: DataFrame, updates: DataFrame, keys: Sequence[str], order: Sequence[str] | str
) -> DataFrame:
    """Whole-row replace by key: the row with the greatest ``order`` wins, NULLs included.

    On an order tie the update wins over the target. Re-applying the same
    updates gives the same table, so the operation is idempotent.
    """
    order = [order] if isinstance(order, str) else list(order)
    cols = target.columns
    tagged = target.select(*cols, F.lit(0).alias("_src")).unionByName(
        updates.select(*cols, F.lit(1).alias("_src"))
    )
    payload = [c for c in cols if c not in keys]
    return (
        tagged.groupBy(*keys)
        .agg(F.max_by(F.struct(*payload), F.struct(*order, "_src")).alias("_r"))
        .select(*keys, *[F.col(f"_r.{c}").alias(c) for c in payload])
        .select(*cols)
    )


def merge_shards(target: DataFrame, shards: Sequence[DataFrame], keys: Sequence[str]) -> DataFrame:
    """Fold per-account shards into the target: any shard beats the target, a later shard an earlier one.

    Columns that a caller does not read are neither sorted nor shuffled.
    """
    cols = target.columns
    parts = [target.select(*cols, F.lit(0).alias("_p"))]
    parts += [s.select(*cols, F.lit(i + 1).alias("_p")) for i, s in enumerate(shards)]
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    return latest_rows(union, keys, (F.desc("_p"),)).select(*cols)


def high_water_marks(daily: DataFrame, account: str | None = None, year: int | None = None) -> DataFrame:
    """Latest stored date per account and video, optionally for one account and one year."""
    rows = daily
    if account is not None:
        rows = rows.where(F.col("account_id") == account)
    if year is not None:
        rows = rows.where(F.col("date").between(dt.date(year, 1, 1), dt.date(year, 12, 31)))
    return rows.groupBy("account_id", "video_id").agg(F.max("date").alias("max_date"))


HIGH_WATER_MARKS_SQL = with_daily_cte("""
SELECT account_id, video_id, max(date) AS max_date FROM d GROUP BY account_id, video_id
""")


def refresh_worklist(
    enriched: DataFrame,
    daily: DataFrame,
    year: int = 2025,
    as_of: dt.date | str = "2025-12-20",
    idle_days: int = 90,
    overlap_days: int = 7,
    floor: str | None = None,
) -> DataFrame:
    """Per catalog video, whether year ``year`` needs fetching and from which date.

    The first matching rule gives the reason: created_after, not_viewed_in_year,
    idle, complete, else refresh; only refresh rows carry a date range.
    ``enriched`` is the catalog with ``dt_last_viewed``. ``floor`` names a
    column (such as the upload date) before which nothing is fetched.
    """
    end = date_lit(as_of)
    start, stop = F.lit(dt.date(year, 1, 1)), F.lit(dt.date(year, 12, 31))
    marks = high_water_marks(daily, year=year).withColumnRenamed("max_date", "_mark")
    extra = [F.to_date(F.col(floor)).alias("_floor")] if floor else []
    rows = enriched.select("account_id", "video_id", "created_at", "dt_last_viewed", *extra).join(
        marks, ["account_id", "video_id"], "left"
    )
    current = F.year(end) == F.lit(year)
    past = F.lit(year) < F.year(end)
    last, mark = F.col("dt_last_viewed"), F.col("_mark")
    reason = (
        F.when(F.to_date("created_at") > stop, "created_after")
        .when(past & (last < start), "not_viewed_in_year")
        .when(current & (F.datediff(end, last) > idle_days), "idle")
        .when((past & mark.isNotNull()) | (current & (mark >= end)), "complete")
        .otherwise("refresh")
    )
    refresh = F.col("reason") == "refresh"
    lo = F.when(mark.isNull(), start).otherwise(F.greatest(F.date_sub(mark, overlap_days), start))
    if floor:
        lo = F.greatest(lo, F.coalesce(F.col("_floor"), lo))
    return rows.withColumn("reason", reason).select(
        "account_id",
        "video_id",
        "reason",
        F.when(refresh, lo).alias("refresh_from"),
        F.when(refresh, F.least(stop, end)).alias("refresh_to"),
    )


REFRESH_WORKLIST_SQL = with_daily_cte(f"""
WITH e AS ({ENRICH_CATALOG_LAST_VIEWED_SQL}),
mk AS (SELECT account_id, video_id, max(date) AS mark FROM d WHERE year(date) = 2025 GROUP BY 1, 2),
r AS (
    SELECT e.account_id, e.video_id, mk.mark,
           CASE WHEN CAST(e.created_at AS DATE) > DATE '2025-12-31' THEN 'created_after'
                WHEN DATE '2025-12-20' - e.dt_last_viewed > 90 THEN 'idle'
                WHEN mk.mark >= DATE '2025-12-20' THEN 'complete'
                ELSE 'refresh' END AS reason
    FROM e LEFT JOIN mk ON e.account_id = mk.account_id AND e.video_id = mk.video_id
)
SELECT account_id, video_id, reason,
       CASE WHEN reason = 'refresh' THEN
            CASE WHEN mark IS NULL THEN DATE '2025-01-01'
                 ELSE greatest(CAST(mark - INTERVAL 7 DAY AS DATE), DATE '2025-01-01') END END AS refresh_from,
       CASE WHEN reason = 'refresh' THEN DATE '2025-12-20' END AS refresh_to
FROM r
""")


def worklist_counts(worklist: DataFrame) -> DataFrame:
    """Videos per work-list reason."""
    return worklist.groupBy("reason").agg(F.count("*").alias("videos"))


GRAINS = {"month": 1, "quarter": 3, "half-year": 6}


def _period_floor(c: Column, grain: str) -> Column:
    if grain == "month":
        return F.trunc(c, "month")
    if grain == "quarter":
        return F.trunc(c, "quarter")
    if grain == "half-year":
        return F.make_date(F.year(c), F.when(F.month(c) <= 6, 1).otherwise(7), F.lit(1))
    raise ValueError(f"unknown grain {grain!r}")


def calendar_periods(
    daily: DataFrame, grain: str = "month", done: Iterable[tuple[str, dt.date | str]] = ()
) -> DataFrame:
    """Each account's date range cut into calendar periods, clipped at both ends, minus ``done``.

    Both ends are included, so a one-day range gives one period.
    """
    step = GRAINS[grain]
    span = daily.groupBy("account_id").agg(F.min("date").alias("_lo"), F.max("date").alias("_hi"))
    starts = F.sequence(
        _period_floor(F.col("_lo"), grain), _period_floor(F.col("_hi"), grain), F.expr(f"INTERVAL {step} MONTH")
    )
    periods = span.select("account_id", "_lo", "_hi", F.explode(starts).alias("_p")).select(
        "account_id",
        F.greatest("_p", "_lo").alias("period_start"),
        F.least(F.date_sub(F.add_months("_p", step), 1), F.col("_hi")).alias("period_end"),
    )
    done = [(a, d if isinstance(d, dt.date) else dt.date.fromisoformat(str(d))) for a, d in done]
    if not done:
        return periods
    loaded = daily.sparkSession.createDataFrame(done, "account_id string, period_start date")
    return periods.join(loaded, ["account_id", "period_start"], "left_anti")


CALENDAR_PERIODS_SQL = with_daily_cte("""
WITH span AS (SELECT account_id, min(date) AS lo, max(date) AS hi FROM d GROUP BY account_id),
p AS (SELECT account_id, lo, hi,
             unnest(generate_series(date_trunc('month', lo), date_trunc('month', hi), INTERVAL 1 MONTH)) AS ps
      FROM span)
SELECT account_id, greatest(CAST(ps AS DATE), lo) AS period_start,
       least(CAST(ps + INTERVAL 1 MONTH - INTERVAL 1 DAY AS DATE), hi) AS period_end
FROM p
""")


def update_last_viewed(
    state: DataFrame,
    items: DataFrame,
    last_run: dt.datetime | str = "2025-07-01T00:00:00Z",
    overlap_days: int = 3,
) -> DataFrame:
    """Fold view items dated from ``last_run - overlap`` into the stored last-viewed dates.

    The date of a video only moves forward: the result is the greater of the
    stored date and the batch's latest viewed day.
    """
    since = F.to_date(ts_lit(last_run) - F.expr(f"INTERVAL {overlap_days} DAYS"))
    batch = viewed_items(items).where(F.col("date") >= since)
    fresh = batch.groupBy("account_id", "video_id").agg(F.max("date").alias("dt_last_viewed"))
    return (
        state.select("account_id", "video_id", "dt_last_viewed")
        .unionByName(fresh)
        .groupBy("account_id", "video_id")
        .agg(F.max("dt_last_viewed").alias("dt_last_viewed"))
    )
