"""Live reports keep their state across a restart from the checkpoint."""

from __future__ import annotations

import datetime as dt
import json

from feedline import layouts as L
from feedline.sources.topic import FileTopic
from feedline.streaming import live_reports as LR


def _wave(spark, first: int, n: int):
    # Made-up topic messages for the test: every third payload is not JSON.
    ts = dt.datetime(2024, 3, 1, 10)
    rows = []
    for i in range(first, first + n):
        line = ";".join(["x"] * 8 + ["2015", "", "1"] + ["y"] * 21)
        value = b"raw text" if i % 3 == 0 else json.dumps(line).encode()
        rows.append(("approvals.raw", 0, i, ts + dt.timedelta(minutes=i), None, value))
    return spark.createDataFrame(rows, L.TOPIC_SCHEMA)


def test_reject_counts_survive_restart(spark, scratch_dir):
    topic = FileTopic(path=f"{scratch_dir}/topic")
    _wave(spark, 0, 30).write.parquet(topic.path)
    report = LR.LiveReport(topic, LR.reject_counts, f"{scratch_dir}/out", f"{scratch_dir}/ck")
    first = {r.reason: r.messages for r in report.drain(spark).collect()}
    assert first == {"bad_json": 10}

    _wave(spark, 30, 60).write.mode("append").parquet(topic.path)
    again = LR.LiveReport(topic, LR.reject_counts, f"{scratch_dir}/out", f"{scratch_dir}/ck")
    assert {r.reason: r.messages for r in again.drain(spark).collect()} == {"bad_json": 30}


def test_hourly_counts_keep_late_messages(spark, scratch_dir):
    topic = FileTopic(path=f"{scratch_dir}/topic")
    wave = _wave(spark, 0, 90)
    wave.write.parquet(topic.path)
    report = LR.LiveReport(topic, LR.hourly_counts, f"{scratch_dir}/out", f"{scratch_dir}/ck")
    rows = {r.hour_start: (r.accepted, r.rejected) for r in report.drain(spark).collect()}
    assert sum(a + r for a, r in rows.values()) == 90
    assert rows[dt.datetime(2024, 3, 1, 10)] == (40, 20)


def test_report_survives_a_crash_between_write_and_commit(spark, scratch_dir):
    import shutil

    topic = FileTopic(path=f"{scratch_dir}/topic")
    _wave(spark, 0, 30).write.parquet(topic.path)
    report = LR.LiveReport(topic, LR.reject_counts, f"{scratch_dir}/out", f"{scratch_dir}/ck")
    first = {tuple(r) for r in report.drain(spark).collect()}
    # A copy of the checkpoint as a crash leaves it: the result is stored, its commit and state are not.
    shutil.copytree(f"{scratch_dir}/ck", f"{scratch_dir}/ck2", ignore=shutil.ignore_patterns("commits", "state"))
    again = LR.LiveReport(topic, LR.reject_counts, f"{scratch_dir}/out", f"{scratch_dir}/ck2")
    assert {tuple(r) for r in again.drain(spark).collect()} == first == {("bad_json", 10)}
    _wave(spark, 30, 60).write.mode("append").parquet(topic.path)
    assert {tuple(r) for r in again.drain(spark).collect()} == {("bad_json", 30)}
