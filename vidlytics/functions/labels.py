"""Label maps that fold raw platform labels into small reporting sets.

Matching is exact and case-sensitive; anything unmapped (NULL included) falls
into the default label. Callers pass their own maps where a feed differs.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from vidlytics.functions.core import ColumnLike, col

# Webcast session zone, browser and device labels (values are trimmed first).
SESSION_ZONES = {"APAC": "apac", "America": "america", "EMEA": "emea", "Swiss": "swiss"}
SESSION_BROWSERS = {"Chrome": "chrome", "Chrome Mobile": "chrome", "Edge": "edge"}
SESSION_DEVICES = {"PC": "pc", "Mobile": "mobile"}

# Portal recorded-video device and browser keys of the summary statistics.
VIDEO_DEVICES = {"Desktop": "desktop", "Mobile": "mobile"}
VIDEO_BROWSERS = {"Chrome": "chrome", "Microsoft Edge": "edge"}


def group_labels(c: ColumnLike, mapping: Mapping[str, str], default: str = "other") -> Column:
    """Map a raw label through ``mapping``; unmapped or NULL gives ``default``."""
    expr = F.lit(default)
    for raw, label in mapping.items():
        expr = F.when(col(c) == F.lit(raw), F.lit(label)).otherwise(expr)
    return expr


def label_set(mapping: Mapping[str, str], default: str = "other") -> list[str]:
    """Distinct target labels in first-seen order, then the default."""
    out: list[str] = []
    for v in mapping.values():
        if v not in out:
            out.append(v)
    if default not in out:
        out.append(default)
    return out
