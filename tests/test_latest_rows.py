"""Picking the latest rows reads and moves only what is asked for."""

from __future__ import annotations

from vidlytics.operators import facts
from vidlytics.operators.incremental import merge_shards


def test_merged_shards_leave_out_columns_that_are_not_read(spark, scratch):
    schema = "id string, a long, unread string"
    for name, rows in (("target", [("x", 1, "t"), ("y", 1, "t")]), ("s1", [("x", 2, "s")]), ("s2", [("x", 3, "s"), ("z", 3, "s")])):
        spark.createDataFrame(rows, schema).write.parquet(f"{scratch}/{name}")
    target, *shards = (spark.read.parquet(f"{scratch}/{name}") for name in ("target", "s1", "s2"))
    merged = merge_shards(target, shards, ("id",)).select("id", "a")
    assert sorted(map(tuple, merged.collect())) == [("x", 3), ("y", 1), ("z", 3)]
    assert "unread" not in merged._jdf.queryExecution().executedPlan().toString()


def test_latest_day_of_each_video_comes_from_its_last_fetch(spark):
    items = spark.createDataFrame(
        [("a", "v", "2025-01-02", 1, 5), ("a", "v", "2025-01-02", 2, 4), ("a", "v", "2025-01-01", 3, 9),
         ("b", "v", "2025-01-01", 1, 1), ("a", "v", "no day", 9, 9), ("a", "", "2025-01-03", 1, 1)],
        "account_id string, video_id string, date string, fetched_at long, video_view long",
    )
    assert sorted(map(tuple, facts.latest_days(items).collect())) == [("a", "v", "2025-01-02", 2, 4), ("b", "v", "2025-01-01", 1, 1)]
