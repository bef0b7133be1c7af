"""Catalog operators: the deduplicated catalog table, last-viewed dates and catalog filters."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vidlytics.functions.core import date_lit, nonblank, parse_day, parse_ts
from vidlytics.functions.frames import latest_rows

# Custom-field keys flattened into cf_<key> columns of the stored catalog table.
CUSTOM_FIELD_KEYS = (
    "video_owner_email",
    "relatedlinkname",
    "relatedlink",
    "business_unit",
    "country",
    "language",
    "video_content_type",
    "video_category",
    "video_length",
    "division",
    "region",
    "records_retention",
    "signoff_owner",
    "signoff_date",
)

CATALOG_COLUMNS = (
    "account_id",
    "video_id",
    "name",
    "original_filename",
    "reference_id",
    "state",
    "publishing_state",
    "created_at",
    "updated_at",
    "published_at",
    "duration",
    "tags",
)


def custom_field(fields: str, key: str):
    """Value of the last ``{key, value}`` entry with exactly this key; NULL if none.

    Written as one SQL expression, which builds faster than a Python lambda.
    """
    literal = key.replace("\\", "\\\\").replace("'", "\\'")
    matches = f"filter(`{fields}`, e -> e.key = '{literal}')"
    return F.expr(f"CASE WHEN size({matches}) > 0 THEN element_at({matches}, -1).value END")


def flatten_custom_fields(
    df: DataFrame,
    keys: Sequence[str] | None = None,
    prefix: str = "cf_",
    fields: str = "custom_fields",
) -> DataFrame:
    """Add one ``<prefix><key>`` column per custom-field key.

    With ``keys=None`` the key set is discovered from the data: only the distinct
    key names reach the driver, never the values.
    """
    if keys is None:
        keys = sorted(
            r[0]
            for r in df.select(F.explode(F.col(fields)["key"]).alias("k"))
            .where(F.col("k").isNotNull())
            .distinct()
            .collect()
        )
    return df.withColumns({f"{prefix}{k}": custom_field(fields, k) for k in keys})


def latest_catalog_records(raw: DataFrame) -> DataFrame:
    """One record per (account_id, id): the latest fetch, then the latest ``updated_at`` text.

    The group limit runs partially before the shuffle, so each task drops its
    older fetches of a video first.
    """
    return latest_rows(raw, ("account_id", "id"), (F.desc("fetched_at"), F.desc_nulls_last("updated_at")))


# Landed catalog fields the stored table is built from; descriptions and images
# are left in the scan, which keeps the multi-KB text columns out of the shuffle.
CATALOG_SOURCE_FIELDS = (
    "account_id", "id", "name", "original_filename", "reference_id", "state", "publishing_state",
    "created_at", "updated_at", "published_at", "duration", "tags", "custom_fields", "fetched_at",
)


def load_catalog(raw: DataFrame, keys: Sequence[str] = CUSTOM_FIELD_KEYS) -> DataFrame:
    """The stored catalog table: latest record per video, typed dates, ``cf_*`` columns."""
    latest = latest_catalog_records(raw.select(*CATALOG_SOURCE_FIELDS))
    flat = flatten_custom_fields(latest, keys)
    return flat.select(
        "account_id",
        F.col("id").alias("video_id"),
        "name",
        "original_filename",
        "reference_id",
        "state",
        "publishing_state",
        parse_ts("created_at").alias("created_at"),
        parse_ts("updated_at").alias("updated_at"),
        parse_ts("published_at").alias("published_at"),
        F.col("duration").cast("bigint").alias("duration"),
        "tags",
        *[f"cf_{k}" for k in keys],
        "fetched_at",
    )


LOAD_CATALOG_SQL = """
SELECT account_id, id AS video_id, name, original_filename, reference_id, state, publishing_state,
       try_cast(created_at AS TIMESTAMPTZ) AS created_at,
       try_cast(updated_at AS TIMESTAMPTZ) AS updated_at,
       try_cast(published_at AS TIMESTAMPTZ) AS published_at,
       CAST(duration AS BIGINT) AS duration, tags,
""" + ",\n".join(
    f"       list_filter(custom_fields, lambda e: e.key = '{k}')[-1].value AS cf_{k}"
    for k in CUSTOM_FIELD_KEYS
) + """,
       fetched_at
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY account_id, id ORDER BY fetched_at DESC, updated_at DESC NULLS LAST) AS rn
    FROM video_catalog
) WHERE rn = 1
"""


def viewed_items(view_items: DataFrame) -> DataFrame:
    """View-report rows that count as a viewed day: views > 0, a video id and a valid date."""
    return (
        view_items.where((F.col("video_view") > 0) & nonblank("video"))
        .select("account_id", F.col("video").alias("video_id"), parse_day("date").alias("date"))
        .where(F.col("date").isNotNull())
    )


def last_viewed(view_items: DataFrame) -> DataFrame:
    """Latest viewed day per (account_id, video_id); repeats and re-reads cannot change a max."""
    return (
        viewed_items(view_items)
        .groupBy("account_id", "video_id")
        .agg(F.max("date").alias("dt_last_viewed"))
    )


LAST_VIEWED_SQL = """
SELECT account_id, video AS video_id, max(CAST(strptime(substr(date, 1, 10), '%Y-%m-%d') AS DATE)) AS dt_last_viewed
FROM view_items
WHERE video_view > 0 AND video IS NOT NULL AND video <> ''
  AND regexp_full_match(substr(date, 1, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
  AND try_strptime(substr(date, 1, 10), '%Y-%m-%d') IS NOT NULL
GROUP BY 1, 2
"""


def enrich_last_viewed(catalog: DataFrame, last: DataFrame) -> DataFrame:
    """Every catalog video with its last viewed date; never viewed gives NULL."""
    return catalog.join(last, ["account_id", "video_id"], "left")


ENRICHED_COLUMNS = (
    "account_id",
    "video_id",
    "name",
    "state",
    "created_at",
    "published_at",
    "tags",
    "cf_video_owner_email",
    "cf_business_unit",
    "cf_country",
    "dt_last_viewed",
)

ENRICH_CATALOG_LAST_VIEWED_SQL = f"""
WITH c AS ({LOAD_CATALOG_SQL}), lv AS ({LAST_VIEWED_SQL})
SELECT c.account_id, c.video_id, name, state, created_at, published_at, tags,
       cf_video_owner_email, cf_business_unit, cf_country, lv.dt_last_viewed
FROM c LEFT JOIN lv ON c.account_id = lv.account_id AND c.video_id = lv.video_id
"""


def active_catalog(catalog: DataFrame, years: Sequence[int] = (2024, 2025)) -> DataFrame:
    """Videos created in one of ``years``, with state ACTIVE (case-insensitive) and a publish time."""
    return catalog.where(
        F.year("created_at").isin(list(years))
        & (F.upper("state") == F.lit("ACTIVE"))
        & F.col("published_at").isNotNull()
    ).select("account_id", "video_id", "name", "created_at", "published_at")


ACTIVE_CATALOG_SQL = f"""
SELECT account_id, video_id, name, created_at, published_at
FROM ({LOAD_CATALOG_SQL})
WHERE year(created_at) IN (2024, 2025) AND upper(state) = 'ACTIVE' AND published_at IS NOT NULL
"""


def recently_viewed_catalog(
    catalog: DataFrame,
    view_items: DataFrame,
    as_of: dt.date | str = "2025-12-31",
    days: int = 90,
) -> DataFrame:
    """Active, published videos with any item (0 views included) in the lookback window."""
    end = date_lit(as_of)
    items = (
        view_items.select("account_id", F.col("video").alias("video_id"), parse_day("date").alias("date"))
        .where(F.col("date").between(F.date_sub(end, days), end))
        .groupBy("account_id", "video_id")
        .agg(F.max("date").alias("last_date"))
    )
    live = catalog.where(
        (F.upper("state") == F.lit("ACTIVE")) & (F.col("publishing_state") == F.lit("published"))
    ).select("account_id", "video_id", "name")
    return live.join(items, ["account_id", "video_id"], "inner")


RECENTLY_VIEWED_CATALOG_SQL = f"""
WITH items AS (
    SELECT account_id, video AS video_id, max(CAST(strptime(substr(date, 1, 10), '%Y-%m-%d') AS DATE)) AS last_date
    FROM view_items
    WHERE regexp_full_match(substr(date, 1, 10), '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
      AND try_strptime(substr(date, 1, 10), '%Y-%m-%d') IS NOT NULL
      AND CAST(strptime(substr(date, 1, 10), '%Y-%m-%d') AS DATE) BETWEEN DATE '2025-12-31' - 90 AND DATE '2025-12-31'
    GROUP BY 1, 2
)
SELECT c.account_id, c.video_id, c.name, i.last_date
FROM ({LOAD_CATALOG_SQL}) c JOIN items i ON c.account_id = i.account_id AND c.video_id = i.video_id
WHERE upper(c.state) = 'ACTIVE' AND c.publishing_state = 'published'
"""
