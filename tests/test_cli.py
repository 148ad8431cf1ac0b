"""The command line: listing jobs, running named SQL reports, publishing files and ingesting topics."""

from __future__ import annotations

import glob
import os

from feedline.__main__ import main
from feedline.jobs import JOBS
from feedline.layouts import APPROVAL_COLUMNS, APPROVAL_SCHEMA
from feedline.sources.tables import ParquetTable


def test_list_names_every_job(capsys):
    assert main(["list"]) == 0
    out = capsys.readouterr().out
    assert all(name in out for name in JOBS)


def test_report_command_exports_each_named_query(spark, small_dir, scratch_dir, capsys):
    sql = "top=SELECT activite, COUNT(*) AS n FROM dataset GROUP BY activite ORDER BY n DESC, activite"
    code = main(
        ["report", "--parquet", f"{small_dir}/approvals.parquet", "--export-root", scratch_dir, "--sql", sql]
    )
    assert code == 0
    assert "activite" in capsys.readouterr().out
    exported = glob.glob(f"{scratch_dir}/top*.csv/part-*.csv")
    assert exported


def _export_file(path: str, companies: list[str]) -> None:
    """An export file with made-up records, the last one cut short."""
    rows = [";".join(["cir", company, *["1"] * 30]) for company in companies]
    with open(path, "w", encoding="utf-8", newline="") as out:
        out.write("\r\n".join([";".join(APPROVAL_COLUMNS), *rows, "cir;cut"]))


def _exported(folder: str, name: str) -> int:
    with open(glob.glob(f"{folder}/{name}*.csv/part-*.csv")[0], encoding="utf-8") as lines:
        return int(lines.read().split("\n")[1])


def test_reports_count_complete_writes_only(spark, scratch_dir):
    count = ["--sql", "n=SELECT COUNT(*) AS n FROM dataset"]
    table = ParquetTable(f"{scratch_dir}/table", APPROVAL_SCHEMA)
    rows = spark.createDataFrame([[str(i)] * 8 + [2015, 0, i] + ["x"] * 21 for i in range(20)], APPROVAL_SCHEMA)
    table.append(rows, "one")
    rows.limit(10).write.parquet(table._folder("two", "cut-short"))  # a write without its marker
    assert main(["report", "--parquet", table.path, "--export-root", f"{scratch_dir}/a", *count]) == 0
    assert _exported(f"{scratch_dir}/a", "n") == 20

    # The main job: what the topic holds joins the table, then the reports run.
    _export_file(f"{scratch_dir}/export.csv", ["a", "b"])
    topic = ["--topic-path", f"{scratch_dir}/topic", "--topic", "approvals"]
    assert main(["publish", f"{scratch_dir}/export.csv", *topic]) == 0
    folders = ["--parquet", table.path, "--rejects", f"{scratch_dir}/rejects", "--checkpoint", f"{scratch_dir}/checkpoint"]
    assert main(["ingest", *topic, *folders, "--export-root", f"{scratch_dir}/b", *count]) == 0
    assert _exported(f"{scratch_dir}/b", "n") == 22


def test_load_command_takes_new_files_only(spark, scratch_dir):
    folders = [f"--{name}={scratch_dir}/{name}" for name in ("parquet", "rejects", "loaded", "checkpoint")]
    for number in range(2):
        os.makedirs(f"{scratch_dir}/exports", exist_ok=True)
        _export_file(f"{scratch_dir}/exports/{number}.csv", ["a", "b"])
        assert main(["load", f"{scratch_dir}/exports", *folders]) == 0
        assert ParquetTable(f"{scratch_dir}/parquet", APPROVAL_SCHEMA).read(spark).count() == 2 * (number + 1)
