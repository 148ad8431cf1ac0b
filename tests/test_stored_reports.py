"""Stored-table jobs against the same results stated in SQL (run by DuckDB)."""

from __future__ import annotations

from collections import Counter

import pytest
from oracle import assert_same_rows, duckdb_rows

from feedline.plans import stored as S

CASES = [
    (S.scan_stored_approvals, S.SCAN_STORED_APPROVALS_SQL),
    (S.filter_like_year, S.FILTER_LIKE_YEAR_SQL),
    (S.filter_equals_and, S.FILTER_EQUALS_AND_SQL),
    (S.group_count, S.GROUP_COUNT_SQL),
    (S.order_by_count, S.ORDER_BY_COUNT_SQL),
    (S.preview_rows, S.PREVIEW_ROWS_SQL),
    (S.report_year_by_department, S.REPORT_YEAR_BY_DEPARTMENT_SQL),
    (S.report_activity_by_department, S.REPORT_ACTIVITY_BY_DEPARTMENT_SQL),
    (S.year_report_any_country, S.YEAR_REPORT_ANY_COUNTRY_SQL),
    (S.activity_report_all_activities, S.ACTIVITY_REPORT_ALL_ACTIVITIES_SQL),
    (S.top_departments_per_activity, S.TOP_DEPARTMENTS_PER_ACTIVITY_SQL),
    (S.escaped_text_audit, S.ESCAPED_TEXT_AUDIT_SQL),
    (S.stored_duplicate_rows, S.STORED_DUPLICATE_ROWS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_matches_sql(spark, request, folder, job, sql):
    data_dir = request.getfixturevalue(folder)
    assert_same_rows(job(spark, data_dir), data_dir, sql)


def test_report_order_is_total(spark, odd_dir):
    rows = S.report_activity_by_department(spark, odd_dir).collect()
    keys = [(-r.Nombre_Agrements, r.departement is not None, r.departement or "") for r in rows]
    assert keys == sorted(keys)


def test_group_count_sums_to_table(spark, odd_dir):
    total = sum(r.Nombre_Agrements for r in S.group_count(spark, odd_dir).collect())
    assert total == duckdb_rows(odd_dir, "SELECT COUNT(*) FROM approvals")[0][0]


def test_ranks_are_distinct_and_dense(spark, odd_dir):
    ranks = [r["rank"] for r in S.order_by_count(spark, odd_dir).collect()]
    assert sorted(ranks) == list(range(1, len(ranks) + 1))


def test_preview_limits_rows(spark, small_dir):
    from feedline.operators import reports as R

    keys = ["activite", "departement"]
    counts = R.group_count(spark.read.parquet(f"{small_dir}/approvals.parquet"), keys)
    top = R.preview(counts, keys, n=7).collect()
    full = R.rank_by_count(counts, keys).filter("rank <= 7").orderBy("rank").collect()
    assert [tuple(r) for r in top] == [tuple(r) for r in full]


def test_named_sql_equals_dataframe_reports(spark, small_dir):
    got = S.run_named_sql(spark, small_dir)
    year = S.report_year_by_department(spark, small_dir)
    act = S.report_activity_by_department(spark, small_dir)
    want = [("request1", *r) for r in year.collect()] + [("request2", *r) for r in act.collect()]
    assert Counter(tuple(r) for r in got.collect()) == Counter(want)


@pytest.mark.parametrize("folder", ["small_dir", "mid_dir"])
def test_distinct_company_estimate_within_bounds(spark, request, folder):
    small_dir = request.getfixturevalue(folder)
    exact = dict(
        duckdb_rows(
            small_dir,
            "SELECT departement, COUNT(DISTINCT numero_siren) FROM approvals GROUP BY departement",
        )
    )
    for dep, est in S.approx_distinct_companies_by_department(spark, small_dir).collect():
        n = exact[dep]
        assert abs(est - n) <= (2 if n < 40 else 0.05 * n)


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_year_coverage(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    assert_same_rows(S.year_coverage_by_department(spark, data_dir), data_dir, S.YEAR_COVERAGE_BY_DEPARTMENT_SQL)


def test_designation_variants_match_brute_force(spark, odd_dir):
    import re

    import pandas as pd
    from test_codec import _python_repair

    df = pd.read_parquet(f"{odd_dir}/approvals.parquet", columns=["numero_siren", "designation"])
    df = df[df.designation.notna()].drop_duplicates()
    df["rep"] = df.designation.map(_python_repair)
    df["norm"] = df.rep.map(lambda s: re.sub(r"\s+", " ", s.lower()).strip(" \t\n\x0b\f\r"))
    g = df.groupby("numero_siren").agg(a=("designation", "nunique"), b=("rep", "nunique"), c=("norm", "nunique"))
    want = {(int(k), r.a, r.b, r.c) for k, r in g[g.a > 1].iterrows()}
    got = {tuple(r) for r in S.company_designation_variants(spark, odd_dir).collect()}
    assert got == want


def _repaired_frame(folder):
    import pandas as pd
    from test_codec import _python_repair

    from feedline import layouts as L

    df = pd.read_parquet(f"{folder}/approvals.parquet")
    for c in L.APPROVAL_STRING_COLUMNS:
        df[c] = df[c].map(lambda v: None if v is None else _python_repair(v))
    return df


def test_repair_matches_brute_force(spark, odd_dir):
    from oracle import as_multiset

    want = _repaired_frame(odd_dir)
    got = S.repair_escaped_text(spark, odd_dir).collect()
    assert as_multiset(got) == as_multiset(want.astype(object).where(want.notna(), None).itertuples(index=False))


def test_activity_report_after_repair_matches_brute_force(spark, odd_dir):
    df = _repaired_frame(odd_dir)
    kept = df[(df.activite == "Chimie") & (df.pays == "France")]
    counts = kept.groupby(["activite", "departement"], dropna=False).size()
    want = Counter({(a, None if d != d else d, int(n)) for (a, d), n in counts.items()})
    got = Counter(tuple(r) for r in S.activity_report_after_repair(spark, odd_dir).collect())
    assert got == want


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir", "mid_dir"])
def test_code_spelling_variants(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    assert_same_rows(S.code_spelling_variants(spark, data_dir), data_dir, S.CODE_SPELLING_VARIANTS_SQL)


def test_department_spelling_merges_match_brute_force(spark, odd_dir):
    import pandas as pd
    from test_codec import _python_repair

    df = pd.read_parquet(f"{odd_dir}/approvals.parquet", columns=["departement"]).dropna()
    counts = df.groupby("departement").size().reset_index(name="rows")
    counts["norm"] = counts.departement.map(_python_repair)
    multi = counts.groupby("norm").departement.transform("count") > 1
    want = Counter(("departement", r.norm, r.departement, int(r.rows)) for r in counts[multi].itertuples())
    got = Counter(tuple(r) for r in S.department_spelling_merges(spark, odd_dir).collect())
    assert got == want and len(want) > 0


def test_active_approvals_match_their_statement(spark, small_dir, odd_dir):
    from oracle import assert_same_rows

    from feedline.plans import stored

    for data_dir in (small_dir, odd_dir):
        assert assert_same_rows(
            stored.approvals_active_by_year(spark, data_dir), data_dir, stored.APPROVALS_ACTIVE_BY_YEAR_SQL
        )
