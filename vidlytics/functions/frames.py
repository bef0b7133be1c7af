"""Row-selection helpers over DataFrames."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest_rows(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """The first row per ``keys`` under ``order`` (give descending columns for "latest").

    Planned as ``row_number() = 1``, which Spark runs as a partial group limit
    before the shuffle and a final one after it, so repeated fetches of a key are
    dropped map-side and no aggregation buffer holds whole rows. Meant for keys
    whose groups are small (repeated fetches of one video-day).
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")
