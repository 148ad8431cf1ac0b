"""Redeliveries, classification by history and reloaded spans: same results however runs are cut."""

from __future__ import annotations

import datetime as dt

import pytest
from oracle import assert_same_rows

from feedline import layouts as L
from feedline.plans import ingest as IG
from feedline.sources.tables import ParquetTable
from feedline.sources.topic import FileTopic
from feedline.streaming.history import CLASSIFIED_SCHEMA, IncomingApprovals, approval_history
from feedline.streaming.redeliveries import RedeliveryWatch, find_redeliveries
from feedline.streaming.reload import ReloadableTable

START = dt.datetime(2024, 1, 1)


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
@pytest.mark.parametrize("name", ["redelivered_messages_stream", "classify_incoming_approvals"])
def test_matches_sql(spark, request, folder, name):
    data_dir = request.getfixturevalue(folder)
    assert_same_rows(getattr(IG, name)(spark, data_dir), data_dir, getattr(IG, f"{name.upper()}_SQL"))


def _sent(spark, rows):
    """Made-up messages: partition, offset, day sent and payload."""
    days = [("t", p, o, START + dt.timedelta(days=day), None, value) for p, o, day, value in rows]
    return spark.createDataFrame(days, L.TOPIC_SCHEMA)


# Partition 1 lags a year behind partition 0; its clock is its own.
MESSAGES = [
    (0, 0, 0, b"a"), (0, 1, 1, b"b"), (0, 2, 7, b"a"), (0, 4, 2, b"a"), (0, 5, 15, b"b"), (0, 6, 8, b"a"), (0, 7, 16, None),
    (0, 8, 16, None), (0, 9, 22, b"b"), (1, 0, -365, b"a"), (1, 1, -360, b"a"), (1, 2, -300, b"a"), (1, 3, -365, b"a"),
]
REPEATED = {(0, 2, 0), (0, 4, 2), (0, 9, 5), (1, 1, 0), (1, 3, 2)}


@pytest.mark.parametrize("cuts", [(10,), (3, 10), (1, 2, 4, 5, 6, 8, 10)])
def test_redeliveries_in_any_batches(spark, scratch_dir, cuts):
    topic = FileTopic(f"{scratch_dir}/topic", max_files_per_trigger=1)
    before = 0
    for cut in cuts:
        _sent(spark, [m for m in MESSAGES if before <= m[1] < cut]).coalesce(1).write.mode("append").parquet(topic.path)
        watch = RedeliveryWatch(topic, f"{scratch_dir}/watch", f"{scratch_dir}/checkpoint")
        watch.run(spark)
        before = cut
    assert {(r.partition, r.offset, r.previous_offset) for r in watch.found.read(spark).collect()} == REPEATED
    # The last batch once more, as after a crash before it was committed.
    last = len([p for p in spark.read.parquet(topic.path).inputFiles()]) - 1
    watch._write(_sent(spark, [m for m in MESSAGES if (cuts[-2] if len(cuts) > 1 else 0) <= m[1]]), last)
    assert watch.found.read(spark).count() == len(REPEATED)


def test_frequent_payload_is_compared_within_ranges(spark):
    rows = [("t", 0, b"x", i, START + dt.timedelta(hours=i), START + dt.timedelta(hours=i)) for i in range(0, 100, 3)]
    table = spark.createDataFrame(rows, "topic string, partition int, digest binary, offset long, timestamp timestamp, clock timestamp")
    got = find_redeliveries(table, table.limit(0), hours=3, bucket_width=10).collect()
    assert {(r.offset, r.previous_offset) for r in got} == {(i, i - 3) for i in range(3, 100, 3)}


def test_classification_goes_on_after_a_restart(spark, odd_dir, scratch_dir):
    messages = spark.read.parquet(f"{odd_dir}/approval_messages.parquet")
    history = approval_history(spark.read.parquet(f"{odd_dir}/approvals.parquet"))
    table = ParquetTable(f"{scratch_dir}/classified", CLASSIFIED_SCHEMA)
    for part in ("offset % 3 = 0", "offset % 3 > 0"):
        messages.where(part).write.mode("append").parquet(f"{scratch_dir}/topic")
        IncomingApprovals(FileTopic(f"{scratch_dir}/topic"), history, table, f"{scratch_dir}/checkpoint").run(spark)
    assert_same_rows(table.read(spark), odd_dir, IG.CLASSIFY_INCOMING_APPROVALS_SQL)
    assert {r[0] for r in table.read(spark).select("status").distinct().collect()} > {"first", "stored", "renewal"}


def _record(name: str) -> str:
    return ";".join([name, *["x"] * 7, "2015", "", "12", *["x"] * 21])


def test_reload_replaces_just_its_span(spark, scratch_dir):
    table = ReloadableTable(f"{scratch_dir}/table")
    stored = [(0, i, i, f'"{_record("new" if i % 2 else "")}"'.encode()) for i in range(10)]
    topic = _sent(spark, stored)
    empty = [f"cast(null as {field.dataType.simpleString()}) as {field.name}" for field in L.APPROVAL_SCHEMA.fields[1:]]
    old = topic.selectExpr("topic", "partition", "offset", "timestamp", "'old' as dispositif", *empty)
    table.append(old, "first-load")

    def names() -> dict:
        rows = table.read(spark).collect()
        assert len({r.offset for r in rows}) == len(rows)
        return {r.offset: r.dispositif for r in rows}

    span = (START + dt.timedelta(days=3), START + dt.timedelta(days=6))
    want = {i: "old" for i in range(10)} | {3: "new", 4: "", 5: "new"}
    for _ in range(2):  # again changes nothing
        table.reload(topic, *span)
        assert names() == want
    # A reload that broke off after its rows: nothing counts until it is repeated.
    covers = ParquetTable.append
    try:
        ParquetTable.append = lambda self, *a, **k: 1 / 0 if self.path.endswith("reloads") else covers(self, *a, **k)
        with pytest.raises(ZeroDivisionError):
            table.reload(topic, START, span[0])
    finally:
        ParquetTable.append = covers
    assert names() == want
    table.reload(topic, START, span[0])
    assert names() == want | {0: "", 1: "new", 2: ""}
    # A late message of a reloaded span, stored after the reload, keeps its row.
    late = old.limit(1).selectExpr("topic", "partition", "99L as offset", "timestamp + interval 4 days as timestamp", *L.APPROVAL_COLUMNS)
    table.append(late, "later-load")
    assert names()[99] == "old"
