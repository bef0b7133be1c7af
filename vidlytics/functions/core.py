"""Scalar column expressions used across the operators.

All helpers return native Spark expressions, so they stay inside whole-stage
code generation; none of them evaluates Python per row.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnLike = Column | str


def col(c: ColumnLike) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_half_up(c: ColumnLike, digits: int = 1) -> Column:
    """Round half up to ``digits`` decimals as ``floor(x * 10^n + 0.5) / 10^n``.

    Spark's ``round`` works on the decimal expansion and DuckDB's on the binary
    double, so they disagree on values such as 1.005; this form gives the same
    double in both engines.
    """
    scale = float(10**digits)
    return (F.floor(col(c) * F.lit(scale) + F.lit(0.5)) / F.lit(scale)).cast("double")


def ratio(num: ColumnLike, den: ColumnLike) -> Column:
    """``num / den`` as a double, NULL when ``den`` is 0 or NULL."""
    return F.try_divide(col(num).cast("double"), col(den).cast("double"))


def pct(num: ColumnLike, den: ColumnLike) -> Column:
    """``num * 100 / den`` as a double, NULL when ``den`` is 0 or NULL."""
    return F.try_divide(col(num).cast("double") * F.lit(100.0), col(den).cast("double"))


def parse_day(c: ColumnLike) -> Column:
    """The first 10 characters as a ``yyyy-MM-dd`` date; anything else is NULL.

    The digit pattern is checked first so that short forms such as ``2023-2-3``
    are rejected rather than read leniently.
    """
    head = F.substring(col(c), 1, 10)
    return F.when(
        head.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.try_to_date(head, "yyyy-MM-dd")
    )


def parse_ts(c: ColumnLike) -> Column:
    """ISO-8601 text (with or without fraction, ``Z`` or offset) as a timestamp."""
    return col(c).try_cast("timestamp")


def empty_to_null(c: ColumnLike) -> Column:
    """Turn ``''`` into NULL so that ``coalesce`` treats it as missing."""
    return F.when(col(c) != F.lit(""), col(c))


def nonblank(c: ColumnLike) -> Column:
    """True when the value is neither NULL nor ``''``."""
    return col(c).isNotNull() & (col(c) != F.lit(""))


def to_date_value(value: dt.date | str | None) -> dt.date | None:
    if value is None or isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value)[:10])


def date_lit(value: dt.date | str) -> Column:
    return F.lit(to_date_value(value))


def ts_lit(value: dt.datetime | str) -> Column:
    """A UTC timestamp literal from a datetime or ISO text."""
    if isinstance(value, str):
        return F.lit(value).cast("timestamp")
    return F.lit(value)


def month_start(c: ColumnLike) -> Column:
    return F.trunc(col(c), "month")


def weekday_sunday0(c: ColumnLike) -> Column:
    """Day of week with Sunday as 0 and Saturday as 6."""
    return (F.dayofweek(col(c)) - F.lit(1)).cast("int")


def sum_long(c: ColumnLike) -> Column:
    return F.sum(col(c)).cast("bigint")


def views_sum(c: ColumnLike = "video_view") -> Column:
    return F.sum(col(c)).cast("bigint")
