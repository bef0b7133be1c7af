"""Derived tables every job starts from, built from a folder of landed tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame

from vidlytics.operators.catalog import last_viewed, load_catalog
from vidlytics.operators.facts import (
    build_daily_facts,
    daily_columns,
    device_pivot,
    star_rows,
)
from vidlytics.sources.tables import Tables

# Default report date and the run time stamped on rebuilt daily rows, so that a
# rebuild from the same tables gives the same rows.
AS_OF = dt.date(2026, 1, 5)
RUN_TIME = "2026-01-05T00:00:00Z"


def catalog_table(t: Tables) -> DataFrame:
    return load_catalog(t.video_catalog)


def daily_wide(t: Tables, run_time: str | None = RUN_TIME, summary: DataFrame | None = None) -> DataFrame:
    """The daily fact table with the extra catalog fields the star needs."""
    return build_daily_facts(
        t.summary_items if summary is None else summary,
        device_pivot(t.device_items),
        last_viewed(t.view_items),
        catalog_table(t),
        t.accounts,
        run_time=run_time,
    )


def daily_table(t: Tables, run_time: str | None = RUN_TIME) -> DataFrame:
    return daily_columns(daily_wide(t, run_time))


def star_table(t: Tables) -> DataFrame:
    """Star facts with the attributes of the video dimension (S in the report docstrings)."""
    return star_rows(daily_wide(t))
