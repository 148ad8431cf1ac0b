"""File, ingest and reporting jobs against the same results stated in SQL (run by DuckDB)."""

from __future__ import annotations

import pytest
from oracle import assert_same_rows, duckdb_rows

from feedline.plans import files as FL
from feedline.plans import ingest as IG

CASES = [
    (FL.scan_text_lines, FL.SCAN_TEXT_LINES_SQL),
    (FL.payload_roundtrip_check, FL.PAYLOAD_ROUNDTRIP_CHECK_SQL),
    (FL.batch_file_ingest, FL.BATCH_FILE_INGEST_SQL),
    (FL.approval_line_rejects, FL.APPROVAL_LINE_REJECTS_SQL),
    (IG.subscribe_topic, IG.SUBSCRIBE_TOPIC_SQL),
    (IG.ingest_approval_stream, IG.INGEST_APPROVAL_STREAM_SQL),
    (IG.approval_reject_table, IG.APPROVAL_REJECT_TABLE_SQL),
    (IG.approvals_table_after_ingest, IG.APPROVALS_TABLE_AFTER_INGEST_SQL),
    (IG.ingest_guest_stream, IG.INGEST_GUEST_STREAM_SQL),
    (IG.guest_reject_table, IG.GUEST_REJECT_TABLE_SQL),
    (IG.guests_table_after_ingest, IG.GUESTS_TABLE_AFTER_INGEST_SQL),
    (IG.ingest_then_report, IG.INGEST_THEN_REPORT_SQL),
    (IG.report_run_export, IG.REPORT_RUN_EXPORT_SQL),
    (IG.file_to_report, IG.FILE_TO_REPORT_SQL),
    (IG.export_csv, IG.EXPORT_CSV_SQL),
    (IG.streaming_activity_report, IG.STREAMING_ACTIVITY_REPORT_SQL),
    (IG.streaming_year_report, IG.STREAMING_YEAR_REPORT_SQL),
    (IG.streaming_reject_counts, IG.STREAMING_REJECT_COUNTS_SQL),
    (IG.streaming_hourly_ingest_counts, IG.STREAMING_HOURLY_INGEST_COUNTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_matches_sql(spark, request, folder, job, sql):
    data_dir = request.getfixturevalue(folder)
    assert_same_rows(job(spark, data_dir), data_dir, sql)


def test_published_messages_decode_to_the_lines(spark, odd_dir):
    from pyspark.sql import functions as F

    from feedline.functions import json_codec as J

    sent = FL.publish_approval_files(spark, odd_dir)
    assert sent.filter(F.col("key").isNotNull()).count() == 0
    lines = sent.select(J.decode_json_string("value").alias("line"))
    assert_same_rows(lines, odd_dir, "WITH x AS (" + FL.SCAN_TEXT_LINES_SQL + ") SELECT line FROM x")


def test_run_snapshot_counts_match_reports(spark, small_dir):
    got = {r.report: r for r in IG.export_run_snapshot(spark, small_dir).collect()}
    want = dict(
        duckdb_rows(
            small_dir,
            f"SELECT report, COUNT(*) FROM ({IG.REPORT_RUN_EXPORT_SQL}) r GROUP BY report",
        )
    )
    assert {k: v.rows for k, v in got.items()} == want
    stamps = {v.directory[len("resultN"):] for v in got.values()}
    assert len(stamps) == 1 and all(v.directory.endswith(".csv") for v in got.values())
    assert got["request1"].directory.startswith("result1") and got["request2"].directory.startswith("result2")


def test_hourly_counts_are_utc_hours_in_any_session_zone(spark, small_dir):
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        got = IG.streaming_hourly_ingest_counts(spark, small_dir)
        rows = [(r.hour_start, r.accepted, r.rejected) for r in got.collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    got_utc = spark.createDataFrame(rows, "hour_start timestamp, accepted long, rejected long")
    assert_same_rows(got_utc, small_dir, IG.STREAMING_HOURLY_INGEST_COUNTS_SQL)


def test_batch_outcomes_add_up_per_partition(spark, odd_dir):
    from pyspark.sql import functions as F

    got = IG.ingest_batch_outcomes(spark, odd_dir).groupBy("topic", "partition").agg(
        F.min("first_offset"), F.max("last_offset"), F.sum("accepted"), F.sum("rejected")
    )
    sql = IG.Q.APPROVAL_PARSE_CTE + (
        'SELECT topic, "partition", MIN("offset"), MAX("offset"), COUNT(*) FILTER (WHERE reason IS NULL), '
        'COUNT(*) FILTER (WHERE reason IS NOT NULL) FROM parsed GROUP BY topic, "partition"'
    )
    assert_same_rows(got, odd_dir, sql)
