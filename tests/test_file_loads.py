"""Export files that arrive in a folder: each loaded once, whatever breaks off or comes late."""

from __future__ import annotations

import os

import pytest

from feedline import layouts as L
from feedline.sources.tables import ParquetTable
from feedline.streaming.file_loads import FileLoads, line_reject_table, loaded_table

RECORD = ";".join(["cir", "x", "2015", "x", "Été", "", "Chimie", "x", "2015", "", "12", *["1"] * 21])


@pytest.fixture()
def loads(scratch_dir):
    os.mkdir(f"{scratch_dir}/exports")
    table = ParquetTable(f"{scratch_dir}/table", L.APPROVAL_SCHEMA)
    rejects, loaded = line_reject_table(f"{scratch_dir}/rejects"), loaded_table(f"{scratch_dir}/loaded")
    return FileLoads(f"{scratch_dir}/exports", table, rejects, loaded, f"{scratch_dir}/checkpoint", max_files_per_batch=2)


def arrive(loads: FileLoads, name: str, lines: list[str], end: str = "\n", days_old: int = 0) -> None:
    """A made-up export file with a header."""
    path = f"{loads.folder}/{name}"
    with open(path, "w", encoding="utf-8", newline="") as out:
        out.write(end.join(["﻿" + ";".join(L.APPROVAL_COLUMNS), *lines]) + end)
    if days_old:
        os.utime(path, (os.path.getmtime(path) - days_old * 86_400,) * 2)


def account(loads: FileLoads, spark) -> dict:
    return {r.file_name: (r.lines, r.accepted, r.rejected) for r in loads.loaded.read(spark).collect()}


def test_each_file_is_loaded_once(spark, loads):
    arrive(loads, "a.csv", [RECORD, "cut;short", RECORD, ""], "\r\n")
    arrive(loads, "header é + 5%.csv", [])
    arrive(loads, "b.csv", [RECORD])
    loads.run(spark)
    want = {"a.csv": (4, 2, 2), "header é + 5%.csv": (0, 0, 0), "b.csv": (1, 1, 0)}
    assert account(loads, spark) == want
    loads.run(spark)  # nothing new
    assert account(loads, spark) == want and loads.table.read(spark).count() == 3
    arrive(loads, "old.csv", [RECORD, RECORD.replace("2015;", "20l5;")], days_old=900)
    loads.run(spark)
    assert account(loads, spark) == want | {"old.csv": (2, 1, 1)}
    assert loads.table.read(spark).where("designation = 'Été' and typei = '1'").count() == 4
    rejects = {(r.file_name, r.line_no, r.reason) for r in loads.rejects.read(spark).collect()}
    assert rejects == {("a.csv", 3, "too_few_fields"), ("a.csv", 5, "too_few_fields"), ("old.csv", 3, "bad_int")}


def test_line_numbers_of_a_file_in_many_splits(spark, loads):
    arrive(loads, "long.csv", [RECORD if i % 7 else f"short {i}" for i in range(3_000)])
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    try:
        loads.run(spark)
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    got = {r.line_no: r.line for r in loads.rejects.read(spark).collect()}
    assert got == {i + 2: f"short {i}" for i in range(0, 3_000, 7)}
