"""Data-quality checks: coverage of the daily table and reconciliation of two catalog extracts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType

from vidlytics.functions.core import nonblank, views_sum
from vidlytics.operators.catalog import LOAD_CATALOG_SQL
from vidlytics.operators.daily_log import DAILY_LOG_INGEST_SQL
from vidlytics.operators.facts import with_daily_cte

COVERAGE_GROUPS = {
    "none": (),
    "account_id": ("account_id",),
    "channel": ("channel",),
    "year": ("year",),
    "account_year": ("account_id", "year"),
}


def table_coverage(daily: DataFrame, by: str | Sequence[str] = "account_id") -> DataFrame:
    """Rows, distinct videos, accounts and days, date range and views, overall or per group."""
    keys = COVERAGE_GROUPS[by] if isinstance(by, str) else tuple(by)
    rows = daily.withColumn("year", F.year("date").cast("int")) if "year" in keys else daily
    return rows.groupBy(*keys).agg(
        F.count("*").alias("rows"),
        F.count_distinct("video_id").alias("videos"),
        F.count_distinct("account_id").alias("accounts"),
        F.count_distinct("date").alias("days"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        views_sum().alias("views"),
    )


TABLE_COVERAGE_SQL = with_daily_cte("""
SELECT account_id, CAST(count(*) AS BIGINT) AS rows, CAST(count(DISTINCT video_id) AS BIGINT) AS videos,
       CAST(count(DISTINCT account_id) AS BIGINT) AS accounts, CAST(count(DISTINCT date) AS BIGINT) AS days,
       min(date) AS first_date, max(date) AS last_date, CAST(sum(video_view) AS BIGINT) AS views
FROM d GROUP BY account_id
""")

DEFAULT_YEARS = (2022, 2023, 2024, 2025)


def account_year_matrix(daily: DataFrame, years: Sequence[int] = DEFAULT_YEARS) -> DataFrame:
    """Row counts per account and year over the full grid; a zero count is flagged missing.

    The counts are conditional aggregates in one pass, then stacked to long rows.
    """
    wide = daily.groupBy("account_id").agg(
        *[F.count_if(F.year("date") == y).alias(f"y{y}") for y in years]
    )
    stack = ", ".join(f"{y}, y{y}" for y in years)
    long = wide.selectExpr("account_id", f"stack({len(years)}, {stack}) AS (year, rows)")
    return long.select(
        "account_id", F.col("year").cast("int"), F.col("rows").cast("bigint"), (F.col("rows") == 0).alias("missing")
    )


ACCOUNT_YEAR_MATRIX_SQL = with_daily_cte("""
SELECT a.account_id, CAST(y.year AS INTEGER) AS year, CAST(count(d.date) AS BIGINT) AS rows, count(d.date) = 0 AS missing
FROM (SELECT DISTINCT account_id FROM d) a CROSS JOIN (SELECT unnest([2022, 2023, 2024, 2025]) AS year) y
LEFT JOIN d ON d.account_id = a.account_id AND year(d.date) = y.year
GROUP BY 1, 2
""")


def load_completeness(catalog: DataFrame, daily: DataFrame, year: int = 2025) -> DataFrame:
    """Catalog videos by their last stored date in ``year``: complete, partial by month or quarter, none."""
    last = (
        daily.where(F.year("date") == year)
        .groupBy("account_id", "video_id")
        .agg(F.max("date").alias("_last"))
    )
    rows = catalog.select("account_id", "video_id").join(last, ["account_id", "video_id"], "left")
    m = F.month("_last")
    status = (
        F.when(F.col("_last").isNull(), "none")
        .when((m == 12) & (F.dayofmonth("_last") == 31), "complete")
        .when(m == 12, "partial_dec")
        .when(m == 11, "partial_nov")
        .when(m == 10, "partial_oct")
        .when(m >= 7, "partial_q3")
        .when(m >= 4, "partial_q2")
        .otherwise("partial_q1")
    )
    return rows.groupBy(status.alias("status")).agg(F.count("*").alias("videos"))


LOAD_COMPLETENESS_SQL = with_daily_cte(f"""
WITH c AS ({LOAD_CATALOG_SQL}),
l AS (SELECT account_id, video_id, max(date) AS last FROM d WHERE year(date) = 2025 GROUP BY 1, 2)
SELECT CASE WHEN l.last IS NULL THEN 'none'
            WHEN l.last = DATE '2025-12-31' THEN 'complete'
            WHEN month(l.last) = 12 THEN 'partial_dec'
            WHEN month(l.last) = 11 THEN 'partial_nov'
            WHEN month(l.last) = 10 THEN 'partial_oct'
            WHEN month(l.last) >= 7 THEN 'partial_q3'
            WHEN month(l.last) >= 4 THEN 'partial_q2'
            ELSE 'partial_q1' END AS status,
       CAST(count(*) AS BIGINT) AS videos
FROM c LEFT JOIN l ON c.account_id = l.account_id AND c.video_id = l.video_id
GROUP BY 1
""")


def catalog_coverage(raw_catalog: DataFrame, summary_items: DataFrame) -> DataFrame:
    """Per account: video ids in both the catalog and the metrics, only in one, or only in the other."""
    cat = raw_catalog.select("account_id", F.col("id").alias("video_id")).distinct().withColumn("_c", F.lit(True))
    met = (
        summary_items.where(nonblank("video_id"))
        .select("account_id", "video_id")
        .distinct()
        .withColumn("_m", F.lit(True))
    )
    both = cat.join(met, ["account_id", "video_id"], "full_outer")
    return both.groupBy("account_id").agg(
        F.count_if(F.col("_c") & F.col("_m")).alias("in_both"),
        F.count_if(F.col("_c") & F.col("_m").isNull()).alias("catalog_only"),
        F.count_if(F.col("_c").isNull() & F.col("_m")).alias("metrics_only"),
    )


CATALOG_COVERAGE_SQL = """
WITH c AS (SELECT DISTINCT account_id, id AS video_id FROM video_catalog),
m AS (SELECT DISTINCT account_id, video_id FROM summary_items WHERE video_id IS NOT NULL AND video_id <> ''),
j AS (SELECT coalesce(c.account_id, m.account_id) AS account_id, c.video_id AS cv, m.video_id AS mv
      FROM c FULL OUTER JOIN m ON c.account_id = m.account_id AND c.video_id = m.video_id)
SELECT account_id, CAST(count(*) FILTER (WHERE cv IS NOT NULL AND mv IS NOT NULL) AS BIGINT) AS in_both,
       CAST(count(*) FILTER (WHERE cv IS NOT NULL AND mv IS NULL) AS BIGINT) AS catalog_only,
       CAST(count(*) FILTER (WHERE cv IS NULL AND mv IS NOT NULL) AS BIGINT) AS metrics_only
FROM j GROUP BY account_id
"""


def snapshot_recovery_diff(catalog: DataFrame, daily: DataFrame, log_rows: DataFrame) -> DataFrame:
    """Catalog videos absent from the daily table, and which of them the older log holds, by creation year."""
    keys = ["account_id", "video_id"]
    missing = catalog.select(*keys, F.year("created_at").cast("int").alias("created_year")).join(
        daily.select(*keys).distinct(), keys, "left_anti"
    )
    held = log_rows.select(*keys).distinct().withColumn("_r", F.lit(True))
    flagged = missing.join(held, keys, "left")
    return flagged.groupBy("created_year").agg(
        F.count("*").alias("missing"),
        F.count_if(F.col("_r").isNotNull()).alias("recoverable"),
    ).withColumn("still_missing", F.col("missing") - F.col("recoverable"))


SNAPSHOT_RECOVERY_DIFF_SQL = with_daily_cte(f"""
WITH c AS ({LOAD_CATALOG_SQL}), lg AS ({DAILY_LOG_INGEST_SQL}),
m AS (SELECT c.account_id, c.video_id, CAST(year(c.created_at) AS INTEGER) AS created_year FROM c
      WHERE NOT EXISTS (SELECT 1 FROM d WHERE d.account_id = c.account_id AND d.video_id = c.video_id)),
h AS (SELECT DISTINCT account_id, video_id FROM lg)
SELECT created_year, CAST(count(*) AS BIGINT) AS missing, CAST(count(h.video_id) AS BIGINT) AS recoverable,
       CAST(count(*) - count(h.video_id) AS BIGINT) AS still_missing
FROM m LEFT JOIN h ON m.account_id = h.account_id AND m.video_id = h.video_id
GROUP BY created_year
""")


def profile_fields(df: DataFrame, expected: Sequence[str] | None = None, by: Sequence[str] = ()) -> DataFrame:
    """Per expected field: absent or not, and counts of empty (NULL, '' or 'None') and filled values.

    One pass of conditional counts over the table (per ``by`` group when given,
    e.g. per account); lists count as empty only when NULL.
    """
    fields = list(expected) if expected is not None else [*[c for c in df.columns if c not in by], "cf_campaign"]
    types = dict(df.dtypes)
    aggs = []
    for f in fields:
        if f not in types:
            continue
        c = F.col(f"`{f}`")
        empty = c.isNull() | (c.isin("", "None") if types[f] == "string" else F.lit(False))
        aggs.append(F.count_if(empty).alias(f"e_{f}"))
    grouped = df.groupBy(*by) if by else df.groupBy()
    counts = grouped.agg(F.count("*").alias("_n"), *aggs)
    entries = []
    for f in fields:
        if f in types:
            entries.append(f"'{f}', false, `e_{f}`, _n - `e_{f}`")
        else:
            entries.append(f"'{f}', true, CAST(0 AS BIGINT), CAST(0 AS BIGINT)")
    keys = [f"`{b}`" for b in by]
    long = counts.selectExpr(*keys, f"stack({len(entries)}, {', '.join(entries)}) AS (field, absent, empty, filled)")
    return long.select(
        *by, "field", "absent", F.col("empty").cast("bigint"), F.col("filled").cast("bigint"),
        (F.col("absent") | (F.col("filled") == 0)).alias("all_empty"),
    )


# --- comparison of two catalog extracts ---------------------------------------------------

KEYS = ("account_id", "video_id")
LAST_VIEWED = "dt_last_viewed"
EMPTY_SPELLINGS = ("none", "null", "nan", "nat")
_WS = r"^[ \t\n\r\f\x0B]+|[ \t\n\r\f\x0B]+$"


def normalize_name(name: str) -> str:
    n = name.strip().lower()
    return n[3:] if n.startswith("cf_") else n


def _columns_by_name(df: DataFrame) -> dict[str, str]:
    return {normalize_name(c): c for c in df.columns}


def diff_columns(left: DataFrame, right: DataFrame) -> DataFrame:
    """Normalized column names present on exactly one side (a schema comparison, no data is read)."""
    lc, rc = _columns_by_name(left), _columns_by_name(right)
    rows = [(n, "left") for n in sorted(lc) if n not in rc] + [(n, "right") for n in sorted(rc) if n not in lc]
    return left.sparkSession.createDataFrame(rows, "column string, side string")


def diff_keys(left: DataFrame, right: DataFrame, name: str = "name") -> DataFrame:
    """Ids on only one side, with the name from that side; NULL ids are ignored."""
    lk = left.where(F.col("video_id").isNotNull()).select(*KEYS, F.col(name).alias("_ln")).withColumn("_l", F.lit(True))
    rk = right.where(F.col("video_id").isNotNull()).select(*KEYS, F.col(name).alias("_rn")).withColumn("_r", F.lit(True))
    j = lk.join(rk, list(KEYS), "full_outer")
    return j.where(F.col("_l").isNull() | F.col("_r").isNull()).select(
        *KEYS,
        F.when(F.col("_l"), "left").otherwise("right").alias("side"),
        F.coalesce("_ln", "_rn").alias("name"),
    )


def _text(c: Column, dtype: str) -> Column:
    """A value as text: lists joined with ', ', timestamps as ``yyyy-MM-dd HH:mm:ss.SSS``."""
    if dtype.startswith("array"):
        return F.array_join(c, ", ")
    if dtype == "timestamp":
        return F.date_format(c, "yyyy-MM-dd HH:mm:ss.SSS")
    return c.cast("string")


def _norm_text(c: Column) -> Column:
    t = F.lower(F.regexp_replace(c, _WS, ""))
    return F.when(c.isNull() | t.isin(*EMPTY_SPELLINGS), F.lit("")).otherwise(t)


def _norm_set(c: Column) -> Column:
    items = F.transform(F.coalesce(c, F.array().cast(ArrayType(StringType()))), lambda x: F.lower(F.regexp_replace(x, _WS, "")))
    return F.array_sort(F.array_distinct(items))


def diff_values(left: DataFrame, right: DataFrame) -> DataFrame:
    """One row per differing cell for ids on both sides, columns matched by normalized name.

    Values compare as trimmed, lower-cased text with NULL and empty spellings
    equal to ''; list columns compare as sets. The last-viewed date is left to
    :func:`diff_last_viewed`. Every mismatch is returned.
    """
    lc, rc = _columns_by_name(left), _columns_by_name(right)
    common = [n for n in sorted(lc) if n in rc and n not in KEYS and n != LAST_VIEWED]
    lt, rt = dict(left.dtypes), dict(right.dtypes)
    ls = left.select(*KEYS, *[F.col(f"`{lc[n]}`").alias(f"l_{n}") for n in common])
    rs = right.select(*KEYS, *[F.col(f"`{rc[n]}`").alias(f"r_{n}") for n in common])
    j = ls.join(rs, list(KEYS), "inner")
    cells = []
    for n in common:
        l, r = F.col(f"l_{n}"), F.col(f"r_{n}")
        ltype, rtype = lt[lc[n]], rt[rc[n]]
        if ltype.startswith("array") or rtype.startswith("array"):
            differs = ~(_norm_set(l) == _norm_set(r))
        else:
            differs = _norm_text(_text(l, ltype)) != _norm_text(_text(r, rtype))
        cells.append(F.struct(F.lit(n).alias("column"), _text(l, ltype).alias("left_value"),
                              _text(r, rtype).alias("right_value"), differs.alias("_d")))
    if not cells:
        return j.select(*KEYS, F.lit(None).cast("string").alias("column"), F.lit(None).cast("string").alias("left_value"),
                        F.lit(None).cast("string").alias("right_value")).where(F.lit(False))
    exploded = j.select(*KEYS, F.explode(F.filter(F.array(*cells), lambda x: x["_d"])).alias("_c"))
    return exploded.select(*KEYS, "_c.column", "_c.left_value", "_c.right_value")


def diff_last_viewed(left: DataFrame, right: DataFrame) -> DataFrame:
    """Last viewed dates of both sides (first 10 characters) with a match status, for all ids."""
    lv = left.select(*KEYS, F.substring(F.col(LAST_VIEWED).cast("string"), 1, 10).alias("left_date")).withColumn("_l", F.lit(True))
    rv = right.select(*KEYS, F.substring(F.col(LAST_VIEWED).cast("string"), 1, 10).alias("right_date")).withColumn("_r", F.lit(True))
    j = lv.join(rv, list(KEYS), "full_outer")
    l, r = F.col("left_date"), F.col("right_date")
    status = (
        F.when(F.col("_r").isNull(), "left_only")
        .when(F.col("_l").isNull(), "right_only")
        .when(l.eqNullSafe(r), "match")
        .when(l.isNotNull() & r.isNotNull(), "different")
        .when(l.isNotNull(), "left_only")
        .otherwise("right_only")
    )
    return j.select(*KEYS, "left_date", "right_date", status.alias("status"))


def diff_summary(left: DataFrame, right: DataFrame, diffs: DataFrame | None = None) -> DataFrame:
    """Per account: rows on each side, common and matching videos, mismatches and a status; plus TOTAL."""
    diffs = diff_values(left, right) if diffs is None else diffs
    lr = left.groupBy("account_id").agg(F.count("*").alias("left_rows"))
    rr = right.groupBy("account_id").agg(F.count("*").alias("right_rows"))
    common = left.select(*KEYS).distinct().join(right.select(*KEYS).distinct(), list(KEYS), "inner")
    bad = diffs.groupBy(*KEYS).agg(F.count("*").alias("_n"))
    per_video = common.join(bad, list(KEYS), "left")
    cv = per_video.groupBy("account_id").agg(
        F.count("*").alias("common_videos"),
        F.count_if(F.col("_n").isNull()).alias("matching_videos"),
        F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("mismatches"),
    )
    accounts = lr.join(rr, ["account_id"], "full_outer").join(cv, ["account_id"], "left")
    filled = accounts.select(
        "account_id",
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in
          ("left_rows", "right_rows", "common_videos", "matching_videos", "mismatches")],
    )
    status = (
        F.when(F.col("left_rows") == 0, "missing_left")
        .when(F.col("right_rows") == 0, "missing_right")
        .when(F.col("mismatches") == 0, "ok")
        .otherwise("differences")
    )
    per_account = filled.withColumn("status", status)
    total = filled.agg(
        *[F.sum(c).cast("bigint").alias(c) for c in
          ("left_rows", "right_rows", "common_videos", "matching_videos", "mismatches")]
    ).select(F.lit("TOTAL").alias("account_id"), "*", F.lit(None).cast("string").alias("status"))
    return per_account.unionByName(total)
