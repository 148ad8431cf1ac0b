"""Keeping the stored approval table in order over many runs.

``ApprovalStore`` is one lasting table that batch loads, topic runs and retries of
rejected messages all append to. The jobs compare new export files with the stored
table, retry rejects, and write a clean copy for the reports.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedline import layouts as L
from feedline.functions import json_codec as J
from feedline.functions.text import ascii_upper, scheme
from feedline.operators import records as P
from feedline.operators.copies import merge_copies
from feedline.plans import sql_rules as Q
from feedline.plans.files import _data_lines, load_lines
from feedline.plans.ingest import approval_ingest, approval_topic
from feedline.sources.tables import ParquetTable, read_table, table_path
from feedline.streaming.file_loads import line_reject_table
from feedline.streaming.ingest import Ingest
from feedline.streaming.recovery import RECOVERED_SCHEMA, Recovery
from feedline.workspace import new_run_dir

# The jobs this module offers, each a function of (spark, data_dir).
JOB_NAMES = ("recover_rejected_approvals", "compare_export_with_table", "clean_approval_table")


@dataclass
class ApprovalStore:
    """One approval table in the folder ``root``, kept up over any number of runs.

    It starts with the rows of ``snapshots``. Every run appends; a run that was cut short is
    finished by the next one of its kind, and none adds rows twice.
    """

    root: str
    topic: object  # FileTopic or KafkaTopic
    snapshots: Sequence[str] = ()

    @property
    def ingest(self) -> Ingest:
        return approval_ingest(self.root, self.topic, self.snapshots)

    @property
    def line_rejects(self) -> ParquetTable:
        return line_reject_table(f"{self.root}/line_rejects")

    @property
    def recovery(self) -> Recovery:
        return Recovery(self.ingest.rejects, self.ingest.table, f"{self.root}/recovery")

    def load(self, lines: DataFrame, name: str) -> None:
        """Append the records of export lines; a load of the same ``name`` happens once."""
        load_lines(lines, self.ingest.table, self.line_rejects, name)

    def follow(self, spark: SparkSession) -> None:
        """Append the records of the messages that arrived since the last run."""
        self.ingest.run(spark)

    def read(self, spark: SparkSession) -> DataFrame:
        return self.ingest.table.read(spark)


def recover_rejected_approvals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected approval messages that a retry turns into stored records after all, with their first reason."""
    root = new_run_dir(spark, "recover_rejected_approvals")
    store = ApprovalStore(root, approval_topic(data_dir), [table_path(data_dir, "approvals")])
    store.follow(spark)
    store.recovery.run(spark)
    return store.recovery.recovered.read(spark)


RECOVER_REJECTED_APPROVALS_SQL = (
    Q.APPROVAL_PARSE_CTE
    + """
, again AS (
  SELECT topic, "partition", "offset", reason AS ingest_reason,
    string_split(replace(CASE WHEN reason = 'bad_json' THEN CASE WHEN NOT contains(TRY(decode(value)), '\\')
                              THEN decode(value) END ELSE line END, '"', ''), ';') AS fields
  FROM parsed WHERE reason <> 'null_payload'
), retyped AS (
  SELECT *, """
    + ", ".join(
        f"CASE WHEN fields[{i}] = '' THEN 0 WHEN regexp_full_match(fields[{i}], '[+-]?[0-9]+') "
        f"THEN TRY_CAST(fields[{i}] AS INTEGER) END AS {c}"
        for i, c in enumerate(L.APPROVAL_INT_COLUMNS, L.APPROVAL_COLUMNS.index(L.APPROVAL_INT_COLUMNS[0]) + 1)
    )
    + f"""
  FROM again WHERE len(fields) >= 32
)
SELECT topic, "partition", "offset", ingest_reason, {Q.APPROVAL_FIELDS} FROM retyped
WHERE debut_agrement IS NOT NULL AND fin_agrement IS NOT NULL AND numero_siren IS NOT NULL
"""
)


_KNOWN_BY = ("numero_siren", "scheme", "debut_agrement", "fin_agrement")


def compare_approvals(stored: DataFrame, export: DataFrame) -> DataFrame:
    """Approvals of two tables by company, scheme and years: how many rows each has, and what that means.

    ``status`` is ``new`` for approvals of ``export`` alone, ``gone`` for those of ``stored`` alone
    and ``kept`` for both. A null scheme is one of its own. Rows are counted where they are, so that neither
    table is joined and repeated rows cost nothing more.
    """

    def counted(table: DataFrame, stored_rows: int) -> DataFrame:
        known = table.select("numero_siren", scheme("dispositif").alias("scheme"), "debut_agrement", "fin_agrement")
        return known.withColumns({"stored": F.lit(stored_rows), "export": F.lit(1 - stored_rows)})

    both = counted(stored, 1).unionByName(counted(export, 0))
    rows = both.groupBy(*_KNOWN_BY).agg(F.sum("stored").alias("stored_rows"), F.sum("export").alias("export_rows"))
    status = F.when(F.col("stored_rows") == 0, "new").when(F.col("export_rows") == 0, "gone").otherwise("kept")
    return rows.withColumn("status", status)


def compare_export_with_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which approvals of the export files are new, and which stored ones they no longer have."""
    parsed = P.parse_lines(_data_lines(spark, data_dir), L.APPROVALS, [])
    return compare_approvals(read_table(spark, data_dir, "approvals"), P.accepted(parsed, L.APPROVALS))


COMPARE_EXPORT_WITH_TABLE_SQL = (
    Q.LINE_PARSE_CTE
    + f"""
, known AS (
  SELECT numero_siren, {Q.SCHEME.format('dispositif')} AS scheme, debut_agrement, fin_agrement, 1 AS s, 0 AS e
  FROM approvals
  UNION ALL
  SELECT numero_siren, {Q.SCHEME.format('fields[1]')}, debut_agrement, fin_agrement, 0, 1 FROM parsed WHERE reason IS NULL
)
SELECT numero_siren, scheme, debut_agrement, fin_agrement, sum(s)::BIGINT, sum(e)::BIGINT,
       CASE WHEN sum(s) = 0 THEN 'new' WHEN sum(e) = 0 THEN 'gone' ELSE 'kept' END AS status
FROM known GROUP BY ALL
"""
)


def clean_approvals(approvals: DataFrame) -> DataFrame:
    """Stored approvals with one spelling for each thing, and equal rows merged into one with ``copies``.

    Null text becomes empty, literal escapes are repaired and outer spaces dropped. The scheme
    is in upper case, every spelling of France is ``France``. An empty department takes the one that
    most rows with its department code have, of equals the smaller. Company names stay as they are.
    """

    def text(name: str):
        return F.trim(J.repair_literal_escapes(F.coalesce(F.col(name), F.lit("")))).alias(name)

    repaired = approvals.select(*[text(c) if c in L.APPROVAL_STRING_COLUMNS else c for c in L.APPROVAL_COLUMNS])
    country = F.when(ascii_upper("pays") == "FRANCE", "France").otherwise(F.col("pays"))
    cleaned = repaired.withColumns({"dispositif": ascii_upper("dispositif"), "pays": country})

    named = cleaned.where("departement <> '' and code_departement_fr <> ''")
    counts = named.groupBy("code_departement_fr", "departement").agg(F.count(F.lit(1)).alias("n"))
    most = F.min(F.struct(-F.col("n"), "departement"))["departement"].alias("_usual")
    # One row for each department code goes to every task. The codes are few, but a single one can hold
    # a tenth of the approvals, too many to meet in one task.
    usual = F.broadcast(counts.groupBy("code_departement_fr").agg(most))
    department = F.when(F.col("departement") == "", F.coalesce("_usual", F.lit(""))).otherwise(F.col("departement"))
    filled = cleaned.join(usual, "code_departement_fr", "left").withColumn("departement", department)
    return merge_copies(filled.select(*L.APPROVAL_COLUMNS))


def clean_approval_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """A clean copy of the stored approvals, written beside the table that the reports can read."""
    path = f"{new_run_dir(spark, 'clean_approval_table')}/approvals_clean"
    clean = clean_approvals(read_table(spark, data_dir, "approvals"))
    clean.write.parquet(path)
    return spark.read.schema(clean.schema).parquet(path)
