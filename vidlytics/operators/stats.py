"""Distributed statistics helpers that never gather a whole column into one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vidlytics.session import ensure_shared_dir

# Sketch accuracy for the rank bracket: the bracket holds about 6 / ACCURACY of a
# group's values, and the sketch is exact for groups under ACCURACY / 2 values.
ACCURACY = 100_000
_EPS = 3.0 / ACCURACY


def exact_median(df: DataFrame, value: str, by: Sequence[str] = ()) -> DataFrame:
    """Exact median of ``value`` per group (mean of the two middle values for an even count).

    A ``percentile_approx`` sketch (a partial aggregate) brackets the middle ranks;
    only the values inside the bracket, grouped by value, are ranked exactly, so
    no task holds more than a small slice of a group. Groups without values are
    absent; with ``by=()`` the result is a single row, NULL when there are no values.
    """
    keys = list(by) or ["_g"]
    vals = df.select(*(by or [F.lit(0).alias("_g")]), F.col(value).cast("double").alias("_v")).where(
        F.col("_v").isNotNull()
    )
    stats = vals.groupBy(*keys).agg(
        F.count("_v").alias("_n"),
        F.percentile_approx("_v", [0.5 - _EPS, 0.5 + _EPS], ACCURACY).alias("_b"),
    ).select(
        *keys,
        ((F.col("_n") - 1) / 2).cast("long").alias("_k1"),
        (F.col("_n") / 2).cast("long").alias("_k2"),
        F.col("_b")[0].alias("_lo"),
        F.col("_b")[1].alias("_hi"),
    )
    tagged = vals.join(stats, keys, "inner")
    below = tagged.groupBy(*keys).agg(F.count_if(F.col("_v") < F.col("_lo")).alias("_below"))
    inside = (
        tagged.where((F.col("_v") >= F.col("_lo")) & (F.col("_v") <= F.col("_hi")))
        .groupBy(*keys, "_v", "_k1", "_k2")
        .agg(F.count("*").alias("_c"))
        .join(below, keys, "inner")
    )
    w = Window.partitionBy(*keys).orderBy("_v").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = inside.withColumn("_end", F.col("_below") + F.sum("_c").over(w))
    picked = ranked.groupBy(*keys).agg(
        F.min(F.when(F.col("_end") > F.col("_k1"), F.col("_v"))).alias("_m1"),
        F.min(F.when(F.col("_end") > F.col("_k2"), F.col("_v"))).alias("_m2"),
    ).select(*keys, ((F.col("_m1") + F.col("_m2")) / 2).alias("median"))
    if by:
        return picked
    one = df.sparkSession.range(1).select(F.lit(0).alias("_g"))
    return one.join(picked, ["_g"], "left").select("median")


def with_scalars(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Attach the columns of a one-row aggregate (totals, medians) to every row of ``df``.

    The aggregate runs once as a scalar subquery and its values are read as
    constants by every task: no join, no shuffle of ``df``. ``one_row`` must
    hold at most one row (a global aggregate); with none, the columns are NULL.
    """
    packed = one_row.select(F.struct(*[F.col(f"`{c}`") for c in one_row.columns]).alias("_scalars")).scalar()
    return df.withColumn("_scalars", packed).select("*", "_scalars.*").drop("_scalars")


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and continue from the written copy.

    For small derived tables (one row per video) that several passes read: the
    expensive plan behind them runs once, and the lineage is cut, so a lost
    executor recomputes from the checkpoint rather than from the fact table.
    """
    ensure_shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)
