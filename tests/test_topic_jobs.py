"""Topic-message jobs against the same results stated in SQL (run by DuckDB)."""

from __future__ import annotations

import pytest
from oracle import assert_same_rows

from feedline.plans import topic as T

CASES = [
    (T.decode_payload_json, T.DECODE_PAYLOAD_JSON_SQL),
    (T.decode_payload_raw, T.DECODE_PAYLOAD_RAW_SQL),
    (T.strip_quotes, T.STRIP_QUOTES_SQL),
    (T.split_fields, T.SPLIT_FIELDS_SQL),
    (T.filter_min_fields, T.FILTER_MIN_FIELDS_SQL),
    (T.int_or_zero, T.INT_OR_ZERO_SQL),
    (T.int_strict, T.INT_STRICT_SQL),
    (T.project_approvals, T.PROJECT_APPROVALS_SQL),
    (T.project_guests, T.PROJECT_GUESTS_SQL),
    (T.reject_reason_summary, T.REJECT_REASON_SUMMARY_SQL),
    (T.field_count_histogram, T.FIELD_COUNT_HISTOGRAM_SQL),
    (T.shifted_record_audit, T.SHIFTED_RECORD_AUDIT_SQL),
    (T.bad_int_field_audit, T.BAD_INT_FIELD_AUDIT_SQL),
    (T.header_message_audit, T.HEADER_MESSAGE_AUDIT_SQL),
    (T.duplicate_payload_audit, T.DUPLICATE_PAYLOAD_AUDIT_SQL),
    (T.late_message_audit, T.LATE_MESSAGE_AUDIT_SQL),
    (T.offset_gap_audit, T.OFFSET_GAP_AUDIT_SQL),
    (T.partition_offset_summary, T.PARTITION_OFFSET_SUMMARY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_matches_sql(spark, request, folder, job, sql):
    data_dir = request.getfixturevalue(folder)
    assert_same_rows(job(spark, data_dir), data_dir, sql)


@pytest.mark.parametrize("width", [1, 7, 64])
def test_order_audits_across_bucket_edges(spark, odd_dir, width):
    from feedline.operators import topic_audits as A

    messages = spark.read.parquet(f"{odd_dir}/approval_messages.parquet")
    assert_same_rows(A.late_messages(messages, width), odd_dir, T.LATE_MESSAGE_AUDIT_SQL)
    assert_same_rows(A.offset_gaps(messages, width), odd_dir, T.OFFSET_GAP_AUDIT_SQL)


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir", "mid_dir"])
def test_key_mismatch_audit(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    assert_same_rows(T.message_key_mismatch_audit(spark, data_dir), data_dir, T.MESSAGE_KEY_MISMATCH_AUDIT_SQL)


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_guest_id_name_conflicts(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    assert_same_rows(T.guest_id_name_conflicts(spark, data_dir), data_dir, T.GUEST_ID_NAME_CONFLICTS_SQL)


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir", "mid_dir"])
def test_late_message_lag_histogram(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    assert_same_rows(T.late_message_lag_histogram(spark, data_dir), data_dir, T.LATE_MESSAGE_LAG_HISTOGRAM_SQL)
