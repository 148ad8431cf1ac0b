"""Run folders live under the session's checkpoint folder and never repeat."""

from __future__ import annotations

from feedline.workspace import checkpoint_root, new_run_dir


def test_run_dirs_are_fresh_and_under_the_root(spark):
    root = checkpoint_root(spark)
    a, b = new_run_dir(spark, "job"), new_run_dir(spark, "job")
    assert a != b and a.startswith(root) and b.startswith(root)
    assert spark.sparkContext.getCheckpointDir()
