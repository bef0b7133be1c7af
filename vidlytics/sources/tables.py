"""Access to a folder of landed tables, one Parquet dataset per table."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

CLOUD_TABLES = ("accounts", "video_catalog", "summary_items", "device_items", "view_items")
PORTAL_TABLES = ("portal_videos", "portal_stats", "webcasts", "webcast_sessions")
LOG_TABLES = ("daily_log",)
ALL_TABLES = CLOUD_TABLES + PORTAL_TABLES + LOG_TABLES


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read ``<root>/<name>.parquet``; Spark prunes columns and pushes filters into the scan."""
    return spark.read.parquet(table_path(root, name))


@dataclass
class Tables:
    """Lazy handle on the tables of one folder; each table is read once per handle."""

    spark: SparkSession
    root: str
    _cache: dict[str, DataFrame] = field(default_factory=dict)

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name in ("spark", "root"):
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.root, name)
        return self._cache[name]

    def __getitem__(self, name: str) -> DataFrame:
        return getattr(self, name)
