"""CSV exports: overwrite replaces a folder, run snapshots keep earlier runs."""

from __future__ import annotations

import glob
from collections import Counter

import pytest

from feedline.sources import files as FS

SCHEMA = "activite string, departement string, Nombre_Agrements bigint"


def test_export_csv_replaces_folder(spark, scratch_dir):
    path = f"{scratch_dir}/report.csv"
    first = spark.createDataFrame([("Chimie", "A", 3), ("Chimie", "B", 1)], SCHEMA)
    second = spark.createDataFrame([("Chimie", " C ", 2), ("Chimie", "", 1), ("x,y", 'q"z', 1)], SCHEMA)
    FS.export_csv(first, path)
    with pytest.raises(Exception):
        FS.export_csv(second, path)
    FS.export_csv(second, path, replace=True)
    schema = spark.createDataFrame([], SCHEMA).schema
    back = Counter(tuple(r) for r in FS.read_csv_export(spark, path, schema).collect())
    assert back == Counter([("Chimie", "C", 2), ("Chimie", None, 1), ("x,y", 'q"z', 1)])
    header = spark.read.text(path).filter("value LIKE 'activite%'").first().value
    assert header == "activite,departement,Nombre_Agrements"


def test_run_snapshots_keep_earlier_runs(spark, scratch_dir):
    report = spark.createDataFrame([("Chimie", "A", 3)], SCHEMA)
    one = FS.export_run({"request1": report, "request2": report}, scratch_dir, "20240101_000000")
    two = FS.export_run({"request1": report, "request2": report}, scratch_dir, "20240101_000001")
    assert [e.directory for e in one] == ["result120240101_000000.csv", "result220240101_000000.csv"]
    counts = {(r.report, r.directory): r.rows for r in FS.exported_row_counts(spark, one + two).collect()}
    assert len(counts) == 4 and set(counts.values()) == {1}


def test_activity_report_export_format(spark, scratch_dir):
    from feedline.operators import reports as R

    # Made-up departments with a known count distribution, apostrophes and literal escapes.
    counts = [7, 5] + [3] * 3 + [2] * 7 + [1] * 18
    names = [f"Dep {i}" for i in range(len(counts))]
    names[1], names[10], names[20] = "Rh\\u00f4ne", "Côtes-d'Armor", "H\\u00e9rault"
    rows = [("CIR", "Chimie", n, "France") for n, c in zip(names, counts) for _ in range(c)]
    rows += [("CIR", "Chimie", "Dep 0", "Belgique"), ("CIR", "Optique", "Dep 0", "France")]
    table = spark.createDataFrame(rows, "dispositif string, activite string, departement string, pays string")
    report = R.activity_by_department().run(table)
    FS.export_csv(report, f"{scratch_dir}/out")
    parts = sorted(glob.glob(f"{scratch_dir}/out/part-*.csv"))
    texts = [open(p, encoding="utf-8").read().splitlines() for p in parts]
    assert all(t[0] == "activite,departement,Nombre_Agrements" for t in texts)
    lines = [line for t in texts for line in t[1:]]
    body = [line.split(",") for line in lines]
    assert len(body) == 30 and sum(int(b[2]) for b in body) == 53
    assert [int(b[2]) for b in body] == sorted((int(b[2]) for b in body), reverse=True)
    assert "Chimie,Côtes-d'Armor,2" in lines and "Chimie,Rh\\u00f4ne,5" in lines


def test_named_reports_print_and_export_the_same_rows(spark, small_dir, scratch_dir):
    from feedline.plans import ingest as IG
    from feedline.plans import stored as S

    table = spark.read.parquet(f"{small_dir}/approvals.parquet")
    results = IG.run_named_reports(spark, table, scratch_dir, stamp="20240102_030405", show=False)
    assert set(results) == {"request1", "request2"}
    for name, prefix in [("request1", "result1"), ("request2", "result2")]:
        exported = spark.read.option("header", True).csv(f"{scratch_dir}/{prefix}20240102_030405.csv")
        assert exported.count() == results[name].count()
    want = Counter(tuple(r) for r in S.report_activity_by_department(spark, small_dir).collect())
    assert Counter(tuple(r) for r in results["request2"].collect()) == want


def test_exports_with_line_breaks_count_and_read_back(spark, scratch_dir):
    # A made-up department with everything that CSV quotes.
    rows = [("Chimie", 'North\nand, "South"', 2), ("Chimie", "B", 1)]
    export = FS.export_run({"request2": spark.createDataFrame(rows, SCHEMA)}, scratch_dir, "20240101_000000")
    assert [r.rows for r in FS.exported_row_counts(spark, export).collect()] == [2]
    assert {tuple(r) for r in FS.read_csv_export(spark, export[0].path, SCHEMA).collect()} == set(rows)


def test_reports_come_by_count_then_keys(spark, small_dir, scratch_dir):
    from feedline.plans import ingest as IG

    rows = IG.report_run_export(spark, small_dir).collect()
    keys = [
        (r.report, -r.Nombre_Agrements, r.group_value is not None, r.group_value or "", r.departement is not None, r.departement or "")
        for r in rows
    ]
    assert len(rows) > 2 and keys == sorted(keys)
