"""Stored tables survive runs that are stopped part way; exports and logs keep every value."""

from __future__ import annotations

import pytest
from vidlytics.sources.writers import write_partitioned_parquet


def _table(spark, rows):
    return spark.createDataFrame(rows, "id int, year int, value int")


def test_a_null_partition_value_is_an_error(spark, scratch):
    with pytest.raises(Exception, match="NULL in partition column year"):
        write_partitioned_parquet(_table(spark, [(1, None, 1)]), f"{scratch}/t", ("year",))
