"""The company directory: newest message wins, late ones count, restarts go on."""

from __future__ import annotations

import pytest
from oracle import assert_same_rows

from feedline.plans import ingest as IG
from feedline.sources.topic import FileTopic
from feedline.streaming.company_directory import CompanyDirectory


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_directory_matches_sql(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    assert assert_same_rows(IG.company_directory_stream(spark, data_dir), data_dir, IG.COMPANY_DIRECTORY_STREAM_SQL)


def test_late_messages_after_a_restart(spark, odd_dir, scratch_dir):
    messages = spark.read.parquet(f"{odd_dir}/approval_messages.parquet")
    topic = FileTopic(f"{scratch_dir}/topic", max_files_per_trigger=1)
    written = []
    # The newest messages come first, so that all later runs bring late ones.
    for wave in ("timestamp >= '2024-01-01'", "timestamp < '2024-01-01' and partition > 0", "timestamp < '2024-01-01' and partition = 0"):
        messages.where(wave).coalesce(2).write.mode("append").parquet(topic.path)
        directory = CompanyDirectory(topic, f"{scratch_dir}/companies", f"{scratch_dir}/checkpoint")
        directory.run(spark)
        written.append(directory.versions.read(spark).count())
    assert_same_rows(directory.read(spark), odd_dir, IG.COMPANY_DIRECTORY_STREAM_SQL)
    directory.run(spark)  # no new messages: no new versions
    assert directory.versions.read(spark).count() == written[-1]
