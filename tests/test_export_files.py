"""Raw export files read back as numbered lines equal the line table."""

from __future__ import annotations

import os

import pandas as pd
from oracle import as_multiset
from pyspark.sql import functions as F

from feedline.plans.files import spread_lines
from feedline.sources import files as FS


def _write_files(lines: pd.DataFrame, folder: str) -> None:
    for name, group in lines.groupby("file_name"):
        text = "\n".join(group.sort_values("line_no").line) + "\n"
        with open(os.path.join(folder, name), "wb") as fh:
            fh.write(text.encode("utf-8"))


def test_raw_files_match_line_table(spark, odd_dir, scratch_dir):
    lines = pd.read_parquet(f"{odd_dir}/approval_lines.parquet")
    _write_files(lines, scratch_dir)
    got = FS.read_export_files(spark, scratch_dir)
    # The line reader drops a byte-order mark at the start of a file.
    lines.loc[lines.line_no == 1, "line"] = lines.line.str.removeprefix("\ufeff")
    assert as_multiset(got.collect()) == as_multiset(lines[["file_name", "line_no", "line"]].itertuples(index=False))
    data = FS.data_lines(spark.read.parquet(f"{odd_dir}/approval_lines.parquet"))
    assert as_multiset(FS.data_lines(got).collect()) == as_multiset(data.collect())


def test_numbering_across_many_splits(spark, scratch_dir):
    # Made-up lines; small splits force every file across several tasks.
    rows = [("f1.csv", i, f"header{i}" if i == 1 else ("" if i % 7 == 0 else f"l{i};x\r")) for i in range(1, 400)]
    rows += [("f2.csv", i, f"m{i}") for i in range(1, 50)]
    df = pd.DataFrame(rows, columns=["file_name", "line_no", "line"])
    _write_files(df, scratch_dir)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "256")
    spark.conf.set("spark.sql.files.openCostInBytes", "1")
    try:
        got = FS.read_export_files(spark, scratch_dir)
        assert got.rdd.getNumPartitions() > 4
        assert as_multiset(got.collect()) == as_multiset(df.itertuples(index=False))
        data = FS.data_lines(got).filter("file_name = 'f1.csv' AND line_no = 2").first()
        assert data.line == "l2;x"
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
        spark.conf.unset("spark.sql.files.openCostInBytes")


def test_many_lines_are_dealt_over_tasks(spark):
    lines = spark.range(120_000).coalesce(1).selectExpr("'a.csv' as file_name", "id as line_no", "'too;short' as line")
    sizes = spread_lines(lines).groupBy(F.spark_partition_id()).count().agg(F.sum("count"), F.max("count")).first()
    assert sizes[0] == 120_000 and sizes[1] < 50_000
    few = lines.limit(10)
    assert spread_lines(few) is few
