"""Scalar helpers: rounding, parsing, labels and text similarity."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from vidlytics.functions.core import parse_day, round_half_up
from vidlytics.functions.text import jaro_winkler, jaro_winkler_bound, jaro_winkler_col
from vidlytics.operators.portal import viewing_seconds


@pytest.mark.parametrize(
    "a, b, expected",
    [
        ("martha", "marhta", 0.9611),
        ("Abc", "abc", 0.7778),
        ("", "", 0.0),
        ("abxxxx", "abyyyy", 0.5556),
        ("café", "cafe", 0.8483),
    ],
)
def test_jaro_winkler_known_values(a, b, expected):
    assert jaro_winkler(a, b) == pytest.approx(expected, abs=1e-4)


def test_jaro_winkler_null_and_identity():
    assert jaro_winkler(None, "x") is None
    assert jaro_winkler("Town Hall", "Town Hall") == pytest.approx(1.0)


def test_jaro_winkler_column_matches_python(spark):
    titles = ["Town Hall Q1", "town hall", None, "", "Tówn Hall 🎉", "Quarterly Town Hall"]
    df = spark.createDataFrame([(t,) for t in titles], "title string")
    got = [r.s for r in df.select(jaro_winkler_col("Town Hall", "title").alias("s")).collect()]
    want = [jaro_winkler("Town Hall", t) for t in titles]
    assert got == pytest.approx(want, nan_ok=True) or got == want


def test_round_half_up_matches_duckdb_rule(spark):
    df = spark.createDataFrame([(0.25,), (0.35,), (1.005,), (-0.25,), (None,)], "x double")
    got = [r.r for r in df.select(round_half_up("x", 1).alias("r")).collect()]
    assert got[0] == 0.3
    assert got[1] == 0.4
    assert got[3] == -0.2
    assert got[4] is None
    assert [r.r for r in df.select(round_half_up("x", 2).alias("r")).collect()][2] == 1.0


def test_parse_day_first_ten_characters(spark):
    rows = [("2024-03-05",), ("2024-03-05T10:11:12Z",), ("2024-3-5",), ("",), (None,), ("2024-02-30",), ("junk",)]
    df = spark.createDataFrame(rows, "d string")
    got = [r.d for r in df.select(parse_day("d").alias("d")).collect()]
    assert got == [dt.date(2024, 3, 5), dt.date(2024, 3, 5), None, None, None, None, None]


def test_viewing_seconds(spark):
    rows = [("01:02:03",), ("25:00:00",), ("02:03",), ("",), ("n/a",), (None,)]
    df = spark.createDataFrame(rows, "viewing_time string")
    got = [r.s for r in df.select(viewing_seconds().alias("s")).collect()]
    assert got[0] == 3723
    assert got[1] == 90000
    assert got[2:] == [0, 0, 0, 0]


def test_custom_field_takes_last_exact_key(spark):
    from vidlytics.operators.catalog import custom_field

    df = spark.createDataFrame(
        [([("a", "1"), ("b", "2"), ("a", "3"), ("o'k", "q"), ("A", "x")],), (None,), ([],)],
        "cf array<struct<key string, value string>>",
    )
    got = [tuple(r) for r in df.select(custom_field("cf", "a"), custom_field("cf", "c"), custom_field("cf", "o'k")).collect()]
    assert got == [("3", None, "q"), (None, None, None), (None, None, None)]


@pytest.mark.parametrize("term", ["Town Hall", "Zürich é", "aa"])
def test_the_letter_bound_is_never_below_the_similarity(spark, term):
    rng = random.Random(7)
    titles = ["".join(rng.choices("Town Hallüéa", k=rng.randrange(14))) for _ in range(400)] + [term, term + "!", "", "日本"]
    df = spark.createDataFrame([(t,) for t in titles], "title string")
    bounds = [r.b for r in df.select(jaro_winkler_bound(term, "title").alias("b")).collect()]
    assert all(b >= jaro_winkler(term, t) - 1e-12 for b, t in zip(bounds, titles, strict=True))
    assert sum(b < 0.6 for b in bounds) > 10
