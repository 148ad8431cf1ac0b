"""Streaming jobs: subscribe, ingest, live reports, and the reporting runs.

Each job runs in a fresh folder under the session's checkpoint root (see
``feedline.workspace``), drains the topic with an ``availableNow`` trigger,
and returns what it wrote, read back as a table.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedline import layouts as L
from feedline.operators import reports as R
from feedline.plans import sql_rules as Q
from feedline.plans.files import _data_lines, publish_lines
from feedline.sources import files as FS
from feedline.sources.tables import ParquetTable, table_path
from feedline.sources.topic import FileTopic
from feedline.streaming import live_reports as LR
from feedline.streaming.company_directory import CompanyDirectory
from feedline.streaming.history import CLASSIFIED_SCHEMA, IncomingApprovals, approval_history
from feedline.streaming.ingest import AVAILABLE_NOW, Ingest, outcome_table, reject_table
from feedline.streaming.redeliveries import RedeliveryWatch
from feedline.workspace import checkpoint_root, new_run_dir

# The jobs this module offers, each a function of (spark, data_dir).
JOB_NAMES = (
    "subscribe_topic",
    "ingest_approval_stream",
    "approval_reject_table",
    "approvals_table_after_ingest",
    "ingest_batch_outcomes",
    "ingest_guest_stream",
    "guest_reject_table",
    "guests_table_after_ingest",
    "ingest_then_report",
    "report_run_export",
    "file_to_report",
    "export_csv",
    "export_run_snapshot",
    "streaming_activity_report",
    "streaming_year_report",
    "streaming_reject_counts",
    "streaming_hourly_ingest_counts",
    "company_directory_stream",
    "redelivered_messages_stream",
    "classify_incoming_approvals",
)


def approval_topic(data_dir: str) -> FileTopic:
    return FileTopic(path=table_path(data_dir, "approval_messages"), name="approvals.raw")


def guest_topic(data_dir: str) -> FileTopic:
    return FileTopic(path=table_path(data_dir, "guest_messages"), name="guests.raw")


def approval_ingest(
    run: str,
    topic,
    snapshots: Sequence[str] = (),
    spread_to: int | None = None,
    with_outcomes: bool = False,
) -> Ingest:
    """Ingest of approval messages into ``run``: stored table, reject table, checkpoint.

    ``with_outcomes`` also records per-batch outcomes (one small extra job per batch).
    """
    return Ingest(
        topic=topic,
        layout=L.APPROVALS,
        table=ParquetTable(f"{run}/approvals", L.APPROVAL_SCHEMA, tuple(snapshots)),
        rejects=reject_table(f"{run}/approval_rejects"),
        checkpoint=f"{run}/checkpoints/approvals",
        name="approvals",
        spread_to=spread_to,
        outcomes=outcome_table(f"{run}/approval_batches") if with_outcomes else None,
    )


def guest_ingest(run: str, topic, snapshots: Sequence[str] = (), spread_to: int | None = None) -> Ingest:
    """Ingest of guest messages into ``run``: stored table, reject table, checkpoint."""
    return Ingest(
        topic=topic,
        layout=L.GUESTS,
        table=ParquetTable(f"{run}/guests", L.GUEST_SCHEMA, tuple(snapshots)),
        rejects=reject_table(f"{run}/guest_rejects"),
        checkpoint=f"{run}/checkpoints/guests",
        name="guests",
        spread_to=spread_to,
    )


def subscribe_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every approval message read as a stream from the earliest offset, metadata included."""
    run = new_run_dir(spark, "subscribe_topic")
    stream = approval_topic(data_dir).read_stream(spark, "earliest")
    query = (
        stream.writeStream.format("parquet")
        .option("checkpointLocation", f"{run}/checkpoint")
        .trigger(availableNow=True)
        .start(f"{run}/messages")
    )
    query.awaitTermination()
    return spark.read.schema(L.TOPIC_SCHEMA).parquet(f"{run}/messages")


def ingest_approval_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records the approval ingest appends to the stored table after draining the topic."""
    run = new_run_dir(spark, "ingest_approval_stream")
    ing = approval_ingest(run, approval_topic(data_dir), [table_path(data_dir, "approvals")])
    ing.run(spark, AVAILABLE_NOW)
    return ing.table.read_appended(spark)


def approval_reject_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approval messages the ingest rejects, with position, raw payload and reason."""
    run = new_run_dir(spark, "approval_reject_table")
    ing = approval_ingest(run, approval_topic(data_dir))
    ing.run(spark, AVAILABLE_NOW)
    return ing.rejects.read(spark)


def approvals_table_after_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored approval table after one ingest run appends the topic's accepted records."""
    run = new_run_dir(spark, "approvals_table_after_ingest")
    ing = approval_ingest(run, approval_topic(data_dir), [table_path(data_dir, "approvals")])
    ing.run(spark, AVAILABLE_NOW)
    return ing.table.read(spark)


def ingest_batch_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per ingest batch and topic partition: offset range, accepted and rejected messages."""
    run = new_run_dir(spark, "ingest_batch_outcomes")
    ing = approval_ingest(run, approval_topic(data_dir), with_outcomes=True)
    ing.run(spark, AVAILABLE_NOW)
    return ing.outcomes.read(spark)


def ingest_guest_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Guests the guest ingest appends to the stored guest table after draining the guest topic."""
    run = new_run_dir(spark, "ingest_guest_stream")
    ing = guest_ingest(run, guest_topic(data_dir), [table_path(data_dir, "guests")])
    ing.run(spark, AVAILABLE_NOW)
    return ing.table.read_appended(spark)


def guest_reject_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Guest messages the guest ingest rejects, with position, raw payload and reason."""
    run = new_run_dir(spark, "guest_reject_table")
    ing = guest_ingest(run, guest_topic(data_dir))
    ing.run(spark, AVAILABLE_NOW)
    return ing.rejects.read(spark)


def guests_table_after_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored guest table after one ingest run appends the guest topic's accepted records."""
    run = new_run_dir(spark, "guests_table_after_ingest")
    ing = guest_ingest(run, guest_topic(data_dir), [table_path(data_dir, "guests")])
    ing.run(spark, AVAILABLE_NOW)
    return ing.table.read(spark)


def run_reports(
    spark: SparkSession,
    table: DataFrame,
    export_root: str,
    stamp: str | None = None,
    reports: Sequence[R.Report] = R.CONFIGURED_REPORTS,
    show: bool = True,
) -> tuple[DataFrame, list[FS.Export]]:
    """Run the configured reports, print them and export each as stamped CSV.

    All reports are counted in one pass over the table and materialised once
    (a reliable checkpoint), so the printed and exported rows come from the
    same snapshot even if the table keeps changing. Returns all groups in
    long form and the exports written.
    """
    stamp = stamp or FS.run_stamp()
    checkpoint_root(spark)
    # One scan and one shuffle for all reports, materialised once.
    snapshot = R.counts_in_one_pass(table, reports).checkpoint(eager=True)
    ordered = {}
    for report in reports:
        one = snapshot.filter(F.col("report") == report.name).select(
            F.col("group_value").alias(report.keys[0]), F.col("departement").alias(report.keys[1]), R.COUNT_ALIAS
        )
        ordered[report.name] = R.order_by_count(one, report.keys)
        if show:
            R.show_report(ordered[report.name])
    exports = FS.export_run(ordered, export_root, stamp)
    in_order = snapshot.orderBy("report", F.desc(R.COUNT_ALIAS), "group_value", "departement")
    return in_order, exports


def run_named_reports(
    spark: SparkSession,
    table: DataFrame,
    export_root: str,
    queries: Mapping[str, str] = R.CONFIGURED_REPORT_SQL,
    stamp: str | None = None,
    show: bool = True,
) -> dict[str, DataFrame]:
    """Named SQL reports over ``table`` (as view ``dataset``): print and export each as stamped CSV.

    Each result is materialised once, so what is printed is what is exported.
    """
    stamp = stamp or FS.run_stamp()
    checkpoint_root(spark)
    results = {}
    for name, df in R.run_named_sql(spark, table, queries).items():
        results[name] = df.checkpoint(eager=True)
        if show:
            R.show_report(results[name])
    FS.export_run(results, export_root, stamp)
    return results


def ingest_and_report(
    spark: SparkSession,
    ingest: Ingest,
    export_root: str,
    trigger: str = AVAILABLE_NOW,
    wait_seconds: float | None = None,
    show: bool = True,
) -> DataFrame:
    """The main job over any topic and store: ingest, then report, print and export.

    With ``available_now`` the topic is drained before reporting; with a
    processing-time trigger the ingest runs for ``wait_seconds`` (say 30) and
    is then stopped, or forever when ``wait_seconds`` is None.
    """
    ingest.run(spark, trigger, wait_seconds)
    result, _ = run_reports(spark, ingest.table.read(spark), export_root, show=show)
    return result


def report_run_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reporting job alone: both configured reports over the stored table, printed and exported."""
    run = new_run_dir(spark, "report_run_export")
    table = ParquetTable(f"{run}/approvals", L.APPROVAL_SCHEMA, (table_path(data_dir, "approvals"),))
    result, _ = run_reports(spark, table.read(spark), f"{run}/exports")
    return result


def ingest_then_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main job: drain the approval topic into the stored table, then report and export."""
    run = new_run_dir(spark, "ingest_then_report")
    ing = approval_ingest(run, approval_topic(data_dir), [table_path(data_dir, "approvals")])
    return ingest_and_report(spark, ing, f"{run}/exports")


def file_to_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """End to end: publish the export files to an empty topic, ingest it, report and export."""
    run = new_run_dir(spark, "file_to_report")
    topic = FileTopic(path=f"{run}/topic", name="approvals.raw")
    publish_lines(_data_lines(spark, data_dir), topic)
    ing = approval_ingest(run, topic, [table_path(data_dir, "approvals")])
    return ingest_and_report(spark, ing, f"{run}/exports")


def export_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report request2 written as CSV with a header into a folder of this run, then read back."""
    run = new_run_dir(spark, "export_csv")
    report = R.activity_by_department().run(spark.read.parquet(table_path(data_dir, "approvals")))
    path = f"{run}/request2.csv"
    # The folder belongs to this run, so replacing its content touches nothing else.
    FS.export_csv(report, path, replace=True)
    schema = "activite string, departement string, Nombre_Agrements bigint"
    return FS.read_csv_export(spark, path, schema)


def export_run_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both reports exported under one run stamp; the folders written and their row counts."""
    run = new_run_dir(spark, "export_run_snapshot")
    table = spark.read.parquet(table_path(data_dir, "approvals"))
    _, exports = run_reports(spark, table, f"{run}/exports", show=False)
    return FS.exported_row_counts(spark, exports)


def _live(spark: SparkSession, data_dir: str, label: str, build) -> DataFrame:
    run = new_run_dir(spark, label)
    live = LR.LiveReport(approval_topic(data_dir), build, f"{run}/report", f"{run}/checkpoint")
    return live.drain(spark)


def streaming_activity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report request2 (Chimie, France, per department) kept up to date while the topic streams in."""
    return _live(spark, data_dir, "streaming_activity_report", LR.accepted_report(R.activity_by_department()))


def streaming_year_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report request1 (year text with 2015, France, per department) kept up to date while streaming."""
    return _live(spark, data_dir, "streaming_year_report", LR.accepted_report(R.year_by_department()))


def streaming_reject_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected approval messages per reason, kept up to date while the topic streams in."""
    return _live(spark, data_dir, "streaming_reject_counts", LR.reject_counts)


def streaming_hourly_ingest_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted and rejected messages per hour of producer time, late messages included."""
    return _live(spark, data_dir, "streaming_hourly_ingest_counts", LR.hourly_counts)


def company_directory_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each company's latest name, activity and place, kept up to date while the approval topic streams in."""
    run = new_run_dir(spark, "company_directory_stream")
    directory = CompanyDirectory(approval_topic(data_dir), f"{run}/companies", f"{run}/checkpoint")
    directory.run(spark)
    return directory.read(spark)


def redelivered_messages_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages whose payload the same partition had within seven days before, found while the topic streams in."""
    run = new_run_dir(spark, "redelivered_messages_stream")
    watch = RedeliveryWatch(approval_topic(data_dir), f"{run}/watch", f"{run}/checkpoint")
    watch.run(spark)
    return watch.found.read(spark)


def classify_incoming_approvals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each approval that streams in is a company's first, a renewal, a return or already stored."""
    run = new_run_dir(spark, "classify_incoming_approvals")
    checkpoint_root(spark)
    # Every batch reads the history, so it is worked out once.
    history = approval_history(spark.read.parquet(table_path(data_dir, "approvals"))).checkpoint()
    table = ParquetTable(f"{run}/classified", CLASSIFIED_SCHEMA)
    IncomingApprovals(approval_topic(data_dir), history, table, f"{run}/checkpoint").run(spark)
    return table.read(spark)


# The same results stated in SQL over views named after the tables.
_COLS = ", ".join(L.APPROVAL_COLUMNS)
_ACCEPTED = f", acc AS (SELECT {Q.APPROVAL_FIELDS} FROM parsed WHERE reason IS NULL)\n"
_STORED_PLUS_ACCEPTED = f", t AS (SELECT {_COLS} FROM approvals UNION ALL SELECT {_COLS} FROM acc)\n"


def _report_union_sql(source: str) -> str:
    return (
        "SELECT 'request1' AS report, annee_agrement AS group_value, departement, COUNT(*) AS Nombre_Agrements "
        f"FROM {source} WHERE annee_agrement LIKE '%2015%' AND pays = 'France' GROUP BY annee_agrement, departement "
        "UNION ALL SELECT 'request2', activite, departement, COUNT(*) "
        f"FROM {source} WHERE activite = 'Chimie' AND pays = 'France' GROUP BY activite, departement"
    )


SUBSCRIBE_TOPIC_SQL = 'SELECT topic, "partition", "offset", "timestamp", key, value FROM approval_messages'
INGEST_APPROVAL_STREAM_SQL = Q.APPROVAL_PARSE_CTE + _ACCEPTED + "SELECT * FROM acc"
APPROVAL_REJECT_TABLE_SQL = (
    Q.APPROVAL_PARSE_CTE + 'SELECT topic, "partition", "offset", value, reason FROM parsed WHERE reason IS NOT NULL'
)
APPROVALS_TABLE_AFTER_INGEST_SQL = Q.APPROVAL_PARSE_CTE + _ACCEPTED + _STORED_PLUS_ACCEPTED + "SELECT * FROM t"
INGEST_GUEST_STREAM_SQL = Q.GUEST_PARSE_CTE + "SELECT id, name FROM parsed WHERE reason IS NULL"
GUEST_REJECT_TABLE_SQL = (
    Q.GUEST_PARSE_CTE + 'SELECT topic, "partition", "offset", value, reason FROM parsed WHERE reason IS NOT NULL'
)
GUESTS_TABLE_AFTER_INGEST_SQL = (
    Q.GUEST_PARSE_CTE + "SELECT id, name FROM guests UNION ALL SELECT id, name FROM parsed WHERE reason IS NULL"
)
REPORT_RUN_EXPORT_SQL = _report_union_sql("approvals")
INGEST_THEN_REPORT_SQL = Q.APPROVAL_PARSE_CTE + _ACCEPTED + _STORED_PLUS_ACCEPTED + _report_union_sql("t")
FILE_TO_REPORT_SQL = Q.LINE_PARSE_CTE + _ACCEPTED + _STORED_PLUS_ACCEPTED + _report_union_sql("t")
EXPORT_CSV_SQL = (
    "SELECT NULLIF(trim(activite), ''), NULLIF(trim(departement), ''), COUNT(*) "
    "FROM approvals WHERE activite = 'Chimie' AND pays = 'France' GROUP BY activite, departement"
)
STREAMING_ACTIVITY_REPORT_SQL = (
    Q.APPROVAL_PARSE_CTE
    + _ACCEPTED
    + "SELECT activite, departement, COUNT(*) AS Nombre_Agrements FROM acc "
    "WHERE activite = 'Chimie' AND pays = 'France' GROUP BY activite, departement"
)
STREAMING_YEAR_REPORT_SQL = (
    Q.APPROVAL_PARSE_CTE
    + _ACCEPTED
    + "SELECT annee_agrement, departement, COUNT(*) AS Nombre_Agrements FROM acc "
    "WHERE annee_agrement LIKE '%2015%' AND pays = 'France' GROUP BY annee_agrement, departement"
)
STREAMING_REJECT_COUNTS_SQL = (
    Q.APPROVAL_PARSE_CTE + "SELECT reason, COUNT(*) AS messages FROM parsed WHERE reason IS NOT NULL GROUP BY reason"
)
STREAMING_HOURLY_INGEST_COUNTS_SQL = (
    Q.APPROVAL_PARSE_CTE
    + "SELECT date_trunc('hour', \"timestamp\") AS hour_start, COUNT(*) FILTER (WHERE reason IS NULL) AS accepted, "
    "COUNT(*) FILTER (WHERE reason IS NOT NULL) AS rejected FROM parsed GROUP BY 1"
)
COMPANY_DIRECTORY_STREAM_SQL = (
    Q.APPROVAL_PARSE_CTE
    + f"""
, numbered AS (
  SELECT *, count(*) OVER (PARTITION BY numero_siren) AS messages,
    row_number() OVER (PARTITION BY numero_siren
                       ORDER BY "timestamp" DESC, topic DESC, "partition" DESC, "offset" DESC) AS place
  FROM (SELECT {Q.APPROVAL_FIELDS}, topic, "partition", "offset", "timestamp" FROM parsed WHERE reason IS NULL) a
  WHERE numero_siren <> 0
)
SELECT numero_siren, designation, sigle, activite, code_postal, ville, departement, pays, "timestamp", messages
FROM numbered WHERE place = 1
"""
)
REDELIVERED_MESSAGES_STREAM_SQL = """
WITH told AS (
  SELECT *, max("timestamp") OVER (PARTITION BY topic, "partition" ORDER BY "offset") AS clock FROM approval_messages
), sent AS (
  SELECT *, lag("offset") OVER same AS previous_offset, lag(clock) OVER same AS previous_clock
  FROM told WHERE value IS NOT NULL
  WINDOW same AS (PARTITION BY topic, "partition", value ORDER BY "offset")
)
SELECT topic, "partition", "offset", "timestamp", previous_offset FROM sent WHERE clock - previous_clock <= INTERVAL 168 HOURS
"""
CLASSIFY_INCOMING_APPROVALS_SQL = (
    Q.APPROVAL_PARSE_CTE
    + f"""
, held AS (
  SELECT DISTINCT numero_siren AS n, {Q.SCHEME.format("dispositif")} AS s, debut_agrement AS d, fin_agrement AS f FROM approvals
  WHERE numero_siren <> 0 AND debut_agrement <> 0 AND (fin_agrement = 0 OR fin_agrement >= debut_agrement)
), acc AS (
  SELECT topic, "partition", "offset", numero_siren, {Q.SCHEME.format("fields[1]")} AS scheme, debut_agrement, fin_agrement
  FROM parsed WHERE reason IS NULL
)
SELECT topic, "partition", "offset", numero_siren, scheme,
  CASE WHEN numero_siren = 0 OR debut_agrement = 0 THEN 'incomplete'
       WHEN bool_or(d = debut_agrement AND f = fin_agrement) THEN 'stored'
       WHEN bool_or(d < debut_agrement AND (f = 0 OR f >= debut_agrement - 1)) THEN 'renewal'
       WHEN bool_or(d < debut_agrement) THEN 'return' ELSE 'first' END AS status
FROM acc LEFT JOIN held ON n = numero_siren AND s = scheme
GROUP BY topic, "partition", "offset", numero_siren, scheme, debut_agrement, fin_agrement
"""
)
