"""Jobs over the export files: lines, payload encoding, publishing and batch loads."""

from __future__ import annotations

import math

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedline import layouts as L
from feedline.functions import json_codec as J
from feedline.operators import records as P
from feedline.plans import sql_rules as Q
from feedline.sources import files as FS
from feedline.sources.tables import ParquetTable, read_table, table_path
from feedline.sources.topic import FileTopic
from feedline.workspace import new_run_dir

# The jobs this module offers, each a function of (spark, data_dir).
JOB_NAMES = (
    "scan_text_lines",
    "encode_json_string",
    "payload_roundtrip_check",
    "publish_approval_files",
    "batch_file_ingest",
    "approval_line_rejects",
)


LINE_POSITION = ["file_name", "line_no"]

def _data_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return FS.data_lines(read_table(spark, data_dir, "approval_lines"))


def scan_text_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export file lines without each file's header, final carriage return removed."""
    return _data_lines(spark, data_dir)


SCAN_TEXT_LINES_SQL = Q.DATA_LINES_CTE + "SELECT file_name, line_no, line FROM data_lines"


def encode_json_string(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each data line as the ASCII-only JSON string payload the publisher sends."""
    lines = _data_lines(spark, data_dir)
    return lines.select(*LINE_POSITION, J.encode_json_string("line").alias("value"))


def payload_roundtrip_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether encoding then decoding each data line gives the line back exactly."""
    lines = _data_lines(spark, data_dir)
    encoded = lines.select(*LINE_POSITION, "line", J.encode_json_string("line").alias("value"))
    decoded = P.decode_payloads(encoded, L.APPROVALS, [*LINE_POSITION, "line"])
    return decoded.select(*LINE_POSITION, F.coalesce(F.col(P.LINE) == F.col("line"), F.lit(False)).alias("same"))


PAYLOAD_ROUNDTRIP_CHECK_SQL = Q.DATA_LINES_CTE + "SELECT file_name, line_no, true AS same FROM data_lines"


def publish_lines(lines: DataFrame, topic) -> None:
    """Publish each line as one keyless JSON-string message (identical lines stay separate)."""
    messages = lines.select(F.lit(None).cast("binary").alias("key"), J.encode_json_string("line").alias("value"))
    topic.publish(messages)


def publish_approval_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish every data line of the export files to an empty topic; the messages sent."""
    topic = FileTopic(path=f"{new_run_dir(spark, 'publish_approval_files')}/topic")
    publish_lines(_data_lines(spark, data_dir), topic)
    return topic.read_batch(spark).select("key", "value")


#: Lines that a task of a load parses and keeps, about.
LINES_PER_TASK = 50_000


def spread_lines(lines: DataFrame) -> DataFrame:
    """Lines dealt over enough tasks; few lines stay as they are.

    Lines are stored in a small part of the space that their parsed records take, so
    a split of a large table would become more than a task should keep.
    """
    tasks = math.ceil(lines.count() / LINES_PER_TASK)
    if tasks <= 1:
        return lines
    return lines.repartition(max(tasks, lines.sparkSession.sparkContext.defaultParallelism), *LINE_POSITION)


def load_lines(lines: DataFrame, table, rejects: ParquetTable, batch_key: str | None = None) -> None:
    """Batch load: parse data lines, append accepted records, keep rejected lines with a reason.

    The parsed lines are kept (memory, then disk) for the two writes; a lost
    executor re-parses its splits of the immutable input. With a
    ``batch_key``, a load that is complete is not repeated; without one, each
    load adds its rows.
    """
    parsed = P.parse_lines(spread_lines(lines), L.APPROVALS, [*LINE_POSITION, "line"])
    parsed = parsed.persist(StorageLevel.MEMORY_AND_DISK_DESER)
    try:
        table.append(P.accepted(parsed, L.APPROVALS), batch_key)
        rejects.append(P.rejected(parsed, [*LINE_POSITION, "line"]), batch_key)
    finally:
        parsed.unpersist()


def batch_file_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the export files straight into a stored table in one batch; the rows appended."""
    run = new_run_dir(spark, "batch_file_ingest")
    table = ParquetTable(f"{run}/approvals", L.APPROVAL_SCHEMA, (table_path(data_dir, "approvals"),))
    rejects = ParquetTable(f"{run}/line_rejects", FS.LINE_REJECT_SCHEMA)
    load_lines(_data_lines(spark, data_dir), table, rejects, "files")
    return table.read_appended(spark)


def approval_line_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every data line the batch load rejects, with its position, text and reason."""
    parsed = P.parse_lines(_data_lines(spark, data_dir), L.APPROVALS, [*LINE_POSITION, "line"])
    return P.rejected(parsed, [*LINE_POSITION, "line"])


APPROVAL_LINE_REJECTS_SQL = (
    Q.LINE_PARSE_CTE + "SELECT file_name, line_no, line, reason FROM parsed WHERE reason IS NOT NULL"
)

BATCH_FILE_INGEST_SQL = Q.LINE_PARSE_CTE + "SELECT " + ", ".join(
    c if c in L.APPROVAL_INT_COLUMNS else f"fields[{i + 1}] AS {c}" for i, c in enumerate(L.APPROVAL_COLUMNS)
) + " FROM parsed WHERE reason IS NULL"
