"""Physical plan properties the jobs rely on for large inputs."""

from __future__ import annotations

import pytest

from feedline.plans import files as FL
from feedline.plans import stored as S
from feedline.plans import topic as T


def _optimized(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


def _physical(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_report_scan_is_pruned_and_filtered(spark, small_dir):
    plan = _physical(S.report_activity_by_department(spark, small_dir))
    assert "EqualTo(activite,Chimie)" in plan and "EqualTo(pays,France)" in plan
    assert "ReadSchema: struct<activite:string,departement:string,pays:string>" in plan
    assert "partial_count" in plan


@pytest.mark.parametrize(
    "job",
    [
        T.reject_reason_summary,
        T.int_or_zero,
        T.shifted_record_audit,
        T.project_approvals,
        T.header_message_audit,
        FL.payload_roundtrip_check,
    ],
)
def test_each_payload_is_parsed_once(spark, small_dir, job):
    assert _optimized(job(spark, small_dir)).count("from_json") == 1


def test_top_n_is_cut_before_the_shuffle(spark, small_dir):
    plan = _physical(S.top_departments_per_activity(spark, small_dir))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_order_audits_sort_within_offset_buckets(spark, small_dir):
    plan = _physical(T.late_message_audit(spark, small_dir))
    assert "hashpartitioning(topic#" in plan
    window_lines = [line for line in plan.splitlines() if "Window [" in line and "_bucket" in line]
    assert window_lines


@pytest.mark.parametrize(
    "job",
    [T.project_approvals, T.project_guests, FL.encode_json_string, FL.approval_line_rejects, S.repair_escaped_text],
)
def test_no_python_in_plans(spark, small_dir, job):
    plan = _physical(job(spark, small_dir))
    assert "EvalPython" not in plan and "PythonUDF" not in plan and "MapInPandas" not in plan
