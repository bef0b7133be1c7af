"""The star follows the stored daily table; the report counts what it writes; gaps are filled once."""

from __future__ import annotations

import json
import os
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from vidlytics.operators.catalog import load_catalog
from vidlytics.plans import jobs
from vidlytics.plans.inputs import daily_table
from vidlytics.sources.tables import Tables


@pytest.fixture(scope="module")
def tables(spark, data_dir):
    return Tables(spark, os.path.join(data_dir, "sf0.001"))


def _same(a, b):
    assert sorted(map(str, a.collect())) == sorted(map(str, b.collect()))


def test_the_report_counts_the_rows_it_writes(spark, tables, scratch):
    daily = daily_table(tables)
    counts = jobs.write_report_csv(daily, tables.accounts, f"{scratch}/report")
    written = spark.read.options(header=True, multiLine=True, escape='"').csv(f"{scratch}/report")
    _same(counts, written.groupBy(F.col("year").cast("int").alias("year"), "category").agg(F.count("*").alias("rows")))
    assert jobs.write_report_csv(daily.limit(0), tables.accounts, f"{scratch}/empty").collect() == []


def test_report_files_take_less_room_than_their_rows(spark, tables, scratch):
    daily = daily_table(tables)
    jobs.write_report_csv(daily, tables.accounts, f"{scratch}/small")
    jobs.write_report_csv(daily, tables.accounts, f"{scratch}/plain", codec="none")
    small, plain = (list(Path(scratch, x).rglob("part-*")) for x in ("small", "plain"))
    assert 3 * sum(f.stat().st_size for f in small) < sum(f.stat().st_size for f in plain)
    options = {"header": True, "multiLine": True, "escape": '"'}
    _same(spark.read.options(**options).csv(f"{scratch}/small"), spark.read.options(**options).csv(f"{scratch}/plain"))
