"""Equal rows are found by fingerprints and confirmed in full."""

from __future__ import annotations

from collections import Counter

import pytest

from feedline import layouts as L
from feedline.operators.copies import merge_copies, repeated_rows
from feedline.plans.stored import stored_duplicate_rows

# A null leaves no trace in a fingerprint, so the first two rows share theirs.
ROWS = [("x", None, 1), (None, "x", 1), (None, "x", 1), (None, None, 2), (None, None, 2), ("x", "y", 3)] + [("z", "", 0)] * 50


@pytest.mark.parametrize(("count", "least"), [(merge_copies, 1), (repeated_rows, 2)])
def test_copies_match_plain_count(spark, count, least):
    got = [tuple(row) for row in count(spark.createDataFrame(ROWS, "a string, b string, c int")).collect()]
    assert sorted(got, key=str) == sorted(((*row, n) for row, n in Counter(ROWS).items() if n >= least), key=str)


def test_only_rows_that_share_a_fingerprint_are_counted_whole(spark, scratch_dir):
    spark.createDataFrame([], L.APPROVAL_SCHEMA).write.parquet(f"{scratch_dir}/approvals.parquet")
    plan = stored_duplicate_rows(spark, scratch_dir)._jdf.queryExecution().executedPlan().toString()
    # Children stand below their parents: every count of whole rows comes after the join.
    assert 0 < plan.rfind("HashAggregate(keys=[dispositif") < plan.find("LeftSemi")
