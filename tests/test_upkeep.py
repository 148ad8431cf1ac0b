"""Upkeep of the stored table: comparison with an export, retries of rejects, the clean copy."""

from __future__ import annotations

from collections import Counter

import pandas as pd
import pytest
from oracle import as_multiset, assert_same_rows, duckdb_rows
from test_codec import _python_repair

from feedline import layouts as L
from feedline.plans import ingest as IG
from feedline.plans import upkeep as U


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_comparison_matches_sql(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    assert assert_same_rows(U.compare_export_with_table(spark, data_dir), data_dir, U.COMPARE_EXPORT_WITH_TABLE_SQL)


def test_swapped_inputs_swap_new_and_gone(spark):
    schema = "numero_siren int, dispositif string, debut_agrement int, fin_agrement int"
    stored = spark.createDataFrame([(1, "cir ", 2010, 0), (1, "CIR", 2010, 0), (2, None, 0, 0), (3, "CII", 2011, 2012)], schema)
    export = spark.createDataFrame([(1, "CIR", 2010, 0), (3, "CII", 2011, 0), (3, "CII", 2011, 0)], schema)
    there = {tuple(row) for row in U.compare_approvals(stored, export).collect()}
    back = {tuple(row) for row in U.compare_approvals(export, stored).collect()}
    assert there == {
        (1, "CIR", 2010, 0, 2, 1, "kept"), (2, None, 0, 0, 1, 0, "gone"),
        (3, "CII", 2011, 2012, 1, 0, "gone"), (3, "CII", 2011, 0, 0, 2, "new"),
    }
    swapped = {"new": "gone", "gone": "new", "kept": "kept"}
    assert back == {(*row[:4], row[5], row[4], swapped[row[6]]) for row in there}


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_recovered_records_match_sql(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    assert assert_same_rows(U.recover_rejected_approvals(spark, data_dir), data_dir, U.RECOVER_REJECTED_APPROVALS_SQL)


def test_second_retry_recovers_nothing_twice(spark, odd_dir, scratch_dir):
    store = U.ApprovalStore(scratch_dir, IG.approval_topic(odd_dir))
    store.follow(spark)
    accepted, rejected = store.read(spark).count(), store.ingest.rejects.read(spark).count()
    seen = []
    for _ in range(2):
        store.recovery.run(spark)
        recovered = store.recovery.recovered.read(spark)
        remaining = store.recovery.still_rejected(spark)
        assert recovered.count() + remaining.count() == rejected
        assert store.read(spark).count() == accepted + recovered.count()
        seen.append((as_multiset(recovered.collect()), as_multiset(remaining.collect())))
    assert seen[0] == seen[1] and seen[0][0]
    # Without a raw text or an empty last field to forgive, the reason stays the ingest's.
    reasons = Counter(row[0] for row in duckdb_rows(odd_dir, IG.Q.APPROVAL_PARSE_CTE + "SELECT reason FROM parsed WHERE reason = 'null_payload'"))
    assert remaining.where("reason = 'null_payload'").count() == reasons["null_payload"] > 0


def _plain_clean(table: pd.DataFrame) -> Counter:
    for c in L.APPROVAL_STRING_COLUMNS:
        table[c] = table[c].map(lambda v: _python_repair(v or "").strip(" "))
    table["dispositif"] = table.dispositif.map(lambda v: "".join(ch.upper() if ch.isascii() else ch for ch in v))
    table.loc[table.pays.map(lambda v: v.isascii() and v.lower() == "france"), "pays"] = "France"
    named = table[(table.departement != "") & (table.code_departement_fr != "")]
    counts = named.groupby(["code_departement_fr", "departement"]).size().reset_index(name="n")
    usual = {}
    for row in counts.sort_values(["n", "departement"], ascending=[False, True]).itertuples():
        usual.setdefault(row.code_departement_fr, row.departement)
    empty = table.departement == ""
    table.loc[empty, "departement"] = table[empty].code_departement_fr.map(lambda code: usual.get(code, "") if code else "")
    return Counter(table.itertuples(index=False, name=None))


def test_clean_table_matches_plain_version(spark, odd_dir):
    before = spark.read.parquet(f"{odd_dir}/approvals.parquet").count()
    got = {tuple(row)[:-1]: row.copies for row in U.clean_approval_table(spark, odd_dir).collect()}
    assert got == _plain_clean(pd.read_parquet(f"{odd_dir}/approvals.parquet")[list(L.APPROVAL_COLUMNS)])
    assert sum(got.values()) == before == spark.read.parquet(f"{odd_dir}/approvals.parquet").count()


def test_rows_of_one_department_code_do_not_meet_in_one_task(spark):
    table = spark.createDataFrame([], L.APPROVAL_SCHEMA)
    threshold = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(threshold)
    spark.conf.set(threshold, "-1")
    try:
        plan = U.clean_approvals(table)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set(threshold, before)
    assert "BroadcastHashJoin [code_departement_fr" in plan and "SortMergeJoin [code_departement_fr" not in plan
