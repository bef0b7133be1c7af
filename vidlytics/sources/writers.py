"""Writers of published outputs: partitioned Parquet, report CSV, catalog snapshots, legacy CSV.

By default a write adds no shuffle: each task sorts its rows by the partition
columns and the sort key and writes one sorted file per partition value it
holds, so the fact table is never shuffled a second time just to be laid out
and no single task receives a whole year. ``cluster=True`` range-partitions
first, for fewer files with disjoint key ranges (better min/max skipping) at the
cost of a sampling pass and a full shuffle. Partition replacement is dynamic:
only the partition values present in the written data are replaced, the rest of
the dataset is left as it was.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vidlytics.functions.export import ISO_DATE, ISO_TIMESTAMP
from vidlytics.sources.header_csv import read_header_csv
from vidlytics.sources.landed import read_legacy_numbers

CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    # Keep text exactly: Spark trims leading and trailing spaces on write by default.
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSXXX",
    "dateFormat": ISO_DATE,
}


def layout(df: DataFrame, by: Sequence[str], sort: Sequence[str] = (), cluster: bool = False) -> DataFrame:
    """Sort each task's rows on ``by`` then ``sort``; a NULL partition value is an error, as its row would be lost.

    With ``cluster`` the rows are first range-partitioned on the same keys.
    """
    rows = df
    for c in by:
        rows = rows.withColumn(c, F.coalesce(c, F.raise_error(F.lit(f"NULL in partition column {c}")).cast(df.schema[c].dataType)))
    keys = [*by, *sort]
    if keys and cluster:
        rows = rows.repartitionByRange(*keys)
    if keys:
        rows = rows.sortWithinPartitions(*keys)
    return rows


def write_partitioned_parquet(
    df: DataFrame,
    path: str,
    by: Sequence[str] = (),
    sort: Sequence[str] = (),
    codec: str = "snappy",
    replace: str = "dynamic",
    cluster: bool = False,
) -> None:
    """Write Parquet partitioned by ``by``; ``replace='dynamic'`` replaces only the partitions written."""
    w = layout(df, by, sort, cluster).write.mode("overwrite").option("compression", codec)
    if by:
        w = w.option("partitionOverwriteMode", replace).partitionBy(*by)
    w.parquet(path)


def write_csv(
    df: DataFrame, path: str, by: Sequence[str] = (), sort: Sequence[str] = (), single_file: bool = False, codec: str = "none"
) -> None:
    """Header CSV with ISO dates and timestamps, optionally partitioned, optionally one file.

    For one file, many tasks work out the rows and one task only writes them. With the
    ``codec`` ``gzip`` files end in ``.csv.gz``; Spark reads them like plain ones, each by one task.
    """
    rows = df.repartition(1) if single_file else layout(df, by, sort)
    w = rows.write.mode("overwrite").options(**CSV_OPTIONS, compression=codec)
    if by:
        w = w.option("partitionOverwriteMode", "dynamic").partitionBy(*by)
    w.csv(path)


def write_json_lines(df: DataFrame, path: str, by: Sequence[str] = ()) -> None:
    """JSON Lines with ISO timestamps, optionally partitioned; only the partitions written are replaced."""
    w = layout(df, by).write.mode("overwrite").option("timestampFormat", ISO_TIMESTAMP)
    if by:
        w = w.option("partitionOverwriteMode", "dynamic").partitionBy(*by)
    w.json(path)


# Legacy CSV headers of the portal exports, in file order, with their stored names.
LEGACY_VIDEO_HEADERS = {
    "video_id": "video_id",
    "title": "title",
    "playbackUrl": "playback_url",
    "duration": "duration",
    "whenUploaded": "when_uploaded",
    "lastViewed": "last_viewed",
    "whenPublished": "when_published",
    "commentCount": "comment_count",
    "score": "score",
    "uploadedBy": "uploaded_by",
    "tags": "tags",
    "date": "date",
    "views": "views",
    "Desktop": "device_desktop",
    "Mobile": "device_mobile",
    "Other Device": "device_other",
    "Chrome": "browser_chrome",
    "Microsoft Edge": "browser_edge",
    "Other Browser": "browser_other",
}
LEGACY_WEBCAST_HEADERS = {
    "id": "event_id",
    "title": "title",
    "vodId": "vod_id",
    "eventUrl": "event_url",
    "attendeeCount": "attendee_count",
    "attendeeTotal": "attendee_total",
    "startDate": "start_date",
    "endDate": "end_date",
    "total_viewingTime": "total_viewing_time",
    "category": "category",
    "subcategory": "subcategory",
    "zone_APAC": "zone_apac",
    "zone_America": "zone_america",
    "zone_EMEA": "zone_emea",
    "zone_Swiss": "zone_swiss",
    "zone_Other": "zone_other",
    "browser_Chrome": "browser_chrome",
    "browser_Edge": "browser_edge",
    "browser_Other": "browser_other",
    "deviceType_PC": "device_pc",
    "deviceType_Mobile": "device_mobile",
    "deviceType_Other": "device_other",
}
LEGACY = {"video": (LEGACY_VIDEO_HEADERS, "video_id"), "webcast": (LEGACY_WEBCAST_HEADERS, "event_id")}

LEGACY_TYPES: Mapping[str, str] = {
    "duration": "bigint", "comment_count": "bigint", "score": "double", "views": "bigint",
    "device_desktop": "bigint", "device_mobile": "bigint", "device_other": "bigint",
    "browser_chrome": "bigint", "browser_edge": "bigint", "browser_other": "bigint",
    "attendee_count": "bigint", "attendee_total": "bigint", "total_viewing_time": "bigint",
    "zone_apac": "bigint", "zone_america": "bigint", "zone_emea": "bigint", "zone_swiss": "bigint",
    "zone_other": "bigint", "device_pc": "bigint",
    "when_uploaded": "timestamp", "last_viewed": "timestamp", "when_published": "timestamp",
    "start_date": "timestamp", "end_date": "timestamp", "date": "date",
}


def write_legacy_export(df: DataFrame, path: str, kind: str = "video", single_file: bool = False) -> None:
    """The legacy camel-case CSV (19 video or 22 webcast columns), each part file with its header.

    Parts are written in parallel; ``single_file`` gathers them into one file
    through one task, for small webcast-grain tables only.
    """
    headers, _ = LEGACY[kind]
    out = df.select(*[F.col(stored).alias(header) for header, stored in headers.items()])
    write_csv(out, path, single_file=single_file)


def read_legacy_export(spark: SparkSession, paths: Sequence[str] | str, kind: str = "video") -> DataFrame:
    """Read legacy CSV back into stored names and types; rows with an empty key drop."""
    headers, key = LEGACY[kind]
    raw = read_header_csv(spark, [paths] if isinstance(paths, str) else list(paths))
    cols = []
    for header, stored in headers.items():
        if header not in raw.columns:
            continue
        c = F.col(f"`{header}`")
        t = LEGACY_TYPES.get(stored)
        if t in ("bigint", "double"):
            c = read_legacy_numbers(c, t)
        elif t == "timestamp":
            c = c.try_cast("timestamp")
        elif t == "date":
            c = c.try_cast("date")
        cols.append(c.alias(stored))
    out = raw.select(*cols)
    return out.where(F.col(key).isNotNull() & (F.trim(F.col(key)) != ""))
