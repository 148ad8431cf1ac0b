"""Partitions stay as the source gives them unless a caller asks for others."""

from __future__ import annotations

from feedline.operators.partitioning import spread_stream


def test_stream_spreading_is_explicit(spark):
    df = spark.range(10)
    assert spread_stream(df, None) is df
    assert "RoundRobinPartitioning" in spread_stream(df, 3)._jdf.queryExecution().executedPlan().toString()
