"""Jobs over the topic messages: decoding, splitting, typing, rejects and audits.

Each function takes a session and the folder holding the input tables and
reads ``approval_messages`` or ``guest_messages`` (Kafka's columns). The SQL
constants state the same results over views named after the tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedline import layouts as L
from feedline.functions import json_codec as J
from feedline.functions import text as X
from feedline.operators import records as P
from feedline.operators import topic_audits as A
from feedline.plans import sql_rules as Q
from feedline.sources.tables import read_table

# The jobs this module offers, each a function of (spark, data_dir).
JOB_NAMES = (
    "late_message_lag_histogram",
    "guest_id_name_conflicts",
    "message_key_mismatch_audit",
    "decode_payload_json",
    "decode_payload_raw",
    "strip_quotes",
    "split_fields",
    "filter_min_fields",
    "int_or_zero",
    "int_strict",
    "project_approvals",
    "project_guests",
    "reject_reason_summary",
    "field_count_histogram",
    "shifted_record_audit",
    "bad_int_field_audit",
    "header_message_audit",
    "duplicate_payload_audit",
    "late_message_audit",
    "offset_gap_audit",
    "partition_offset_summary",
)


POSITION = list(L.TOPIC_POSITION)


def _approval_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "approval_messages")


def _guest_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "guest_messages")


def decoded_approval_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Position, decode status and decoded line of every approval message."""
    return P.decode_payloads(_approval_messages(spark, data_dir), L.APPROVALS, POSITION)


def _split_approvals(spark: SparkSession, data_dir: str) -> DataFrame:
    decoded = decoded_approval_lines(spark, data_dir).filter(F.col(P.STATUS) == J.OK)
    return P.split_lines(decoded, L.APPROVALS)


def parsed_approvals(spark: SparkSession, data_dir: str, keep=L.TOPIC_POSITION) -> DataFrame:
    """Every approval message with its reason (NULL when accepted) and typed columns."""
    return P.parse_messages(_approval_messages(spark, data_dir), L.APPROVALS, keep)


def parsed_guests(spark: SparkSession, data_dir: str, keep=L.TOPIC_POSITION) -> DataFrame:
    """Every guest message with its reason (NULL when accepted) and typed columns."""
    return P.parse_messages(_guest_messages(spark, data_dir), L.GUESTS, keep)


def decode_payload_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each approval payload decoded from a JSON string literal, with its status."""
    d = decoded_approval_lines(spark, data_dir)
    return d.select(*POSITION, F.col(P.STATUS).alias("status"), F.col(P.LINE).alias("line"))


DECODE_PAYLOAD_JSON_SQL = Q.APPROVAL_PARSE_CTE + 'SELECT topic, "partition", "offset", status, line FROM lin'


def decode_payload_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each guest payload read as UTF-8 text, nothing removed."""
    m = _guest_messages(spark, data_dir)
    return m.select(*POSITION, F.col("value").cast("string").alias("text"))


DECODE_PAYLOAD_RAW_SQL = 'SELECT topic, "partition", "offset", decode(value) AS text FROM guest_messages'


def strip_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decoded approval lines with every double quote removed."""
    d = decoded_approval_lines(spark, data_dir).filter(F.col(P.STATUS) == J.OK)
    return d.select(*POSITION, X.strip_quotes(P.LINE).alias("text"))


STRIP_QUOTES_SQL = (
    Q.APPROVAL_PARSE_CTE + "SELECT topic, \"partition\", \"offset\", replace(line, '\"', '') AS text "
    "FROM lin WHERE status = 'ok'"
)


def split_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quote-stripped approval lines split on ';' (trailing empty fields dropped)."""
    return _split_approvals(spark, data_dir).select(*POSITION, P.N_FIELDS, P.FIELDS)


SPLIT_FIELDS_SQL = (
    Q.APPROVAL_PARSE_CTE + 'SELECT topic, "partition", "offset", n_fields, fields FROM typ WHERE status = \'ok\''
)


def filter_min_fields(spark: SparkSession, data_dir: str, n: int = L.APPROVALS.min_fields) -> DataFrame:
    """Approval messages whose split line has at least ``n`` fields."""
    s = _split_approvals(spark, data_dir)
    return s.filter(F.col(P.N_FIELDS) >= n).select(*POSITION, P.N_FIELDS)


FILTER_MIN_FIELDS_SQL = (
    Q.APPROVAL_PARSE_CTE
    + "SELECT topic, \"partition\", \"offset\", n_fields FROM typ WHERE status = 'ok' AND n_fields >= 32"
)


def int_or_zero(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three integer fields of complete approval records: empty 0, malformed NULL."""
    s = _split_approvals(spark, data_dir).filter(F.col(P.N_FIELDS) >= L.APPROVALS.min_fields)
    ints = [
        X.int_or_zero(X.field(P.FIELDS, L.APPROVAL_COLUMNS.index(c))).alias(c)
        for c in L.APPROVAL_INT_COLUMNS
    ]
    return s.select(*POSITION, *ints)


INT_OR_ZERO_SQL = (
    Q.APPROVAL_PARSE_CTE + 'SELECT topic, "partition", "offset", debut_agrement, fin_agrement, numero_siren '
    "FROM typ WHERE status = 'ok' AND n_fields >= 32"
)


def int_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Guest id text and its strict 32-bit value, for payloads with at least two fields."""
    m = _guest_messages(spark, data_dir).filter(F.col("value").isNotNull())
    split = P.split_lines(
        m.select(*POSITION, F.col("value").cast("string").alias("line")), L.GUESTS, "line"
    ).filter(F.col(P.N_FIELDS) >= L.GUESTS.min_fields)
    id_text = X.field(P.FIELDS, 0)
    return split.select(*POSITION, id_text.alias("id_text"), X.int_strict(id_text).alias("id"))


INT_STRICT_SQL = (
    Q.GUEST_PARSE_CTE
    + 'SELECT topic, "partition", "offset", id_text, id FROM typ WHERE value IS NOT NULL AND n_fields >= 2'
)


def project_approvals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted approval messages as typed 32-column records with their topic position."""
    return P.accepted(parsed_approvals(spark, data_dir), L.APPROVALS, POSITION)


PROJECT_APPROVALS_SQL = (
    Q.APPROVAL_PARSE_CTE + f'SELECT topic, "partition", "offset", {Q.APPROVAL_FIELDS} '
    "FROM parsed WHERE reason IS NULL"
)


def project_guests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted guest messages as (id, name) with their topic position."""
    return P.accepted(parsed_guests(spark, data_dir), L.GUESTS, POSITION)


PROJECT_GUESTS_SQL = (
    Q.GUEST_PARSE_CTE + 'SELECT topic, "partition", "offset", id, name FROM parsed WHERE reason IS NULL'
)


def reject_reason_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected approval messages per reason."""
    parsed = parsed_approvals(spark, data_dir)
    return (
        parsed.filter(F.col(P.REASON).isNotNull())
        .groupBy(P.REASON)
        .agg(F.count(F.lit(1)).alias("messages"))
    )


REJECT_REASON_SUMMARY_SQL = (
    Q.APPROVAL_PARSE_CTE + "SELECT reason, COUNT(*) AS messages FROM parsed WHERE reason IS NOT NULL GROUP BY reason"
)


def field_count_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of decodable approval messages per field count."""
    s = _split_approvals(spark, data_dir)
    return s.groupBy(P.N_FIELDS).agg(F.count(F.lit(1)).alias("messages"))


FIELD_COUNT_HISTOGRAM_SQL = (
    Q.APPROVAL_PARSE_CTE
    + "SELECT CAST(n_fields AS INTEGER) AS n_fields, COUNT(*) AS messages FROM typ WHERE status = 'ok' GROUP BY n_fields"
)


def shifted_record_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted approval messages with more than 32 fields (later columns may have shifted)."""
    parsed = parsed_approvals(spark, data_dir)
    return parsed.filter(
        F.col(P.REASON).isNull() & (F.col(P.N_FIELDS) > L.APPROVALS.min_fields)
    ).select(*POSITION, P.N_FIELDS)


SHIFTED_RECORD_AUDIT_SQL = (
    Q.APPROVAL_PARSE_CTE
    + 'SELECT topic, "partition", "offset", CAST(n_fields AS INTEGER) FROM parsed WHERE reason IS NULL AND n_fields > 32'
)


def bad_int_field_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per integer field, complete approval messages carrying a malformed value there."""
    s = _split_approvals(spark, data_dir).filter(F.col(P.N_FIELDS) >= L.APPROVALS.min_fields)
    counts = []
    for c in L.APPROVAL_INT_COLUMNS:
        f = X.field(P.FIELDS, L.APPROVAL_COLUMNS.index(c))
        counts.append(F.count_if((f != "") & X.int_strict(f).isNull()).alias(c))
    one = s.agg(*counts)
    return one.unpivot([], list(L.APPROVAL_INT_COLUMNS), "field", "bad_values")


BAD_INT_FIELD_AUDIT_SQL = Q.APPROVAL_PARSE_CTE + " UNION ALL ".join(
    f"SELECT '{c}' AS field, COUNT(*) FILTER (WHERE {c} IS NULL) AS bad_values FROM typ "
    "WHERE status = 'ok' AND n_fields >= 32"
    for c in L.APPROVAL_INT_COLUMNS
)


def header_message_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Header lines published to the approval topic as if they were records."""
    return A.header_messages(_approval_messages(spark, data_dir))


HEADER_MESSAGE_AUDIT_SQL = (
    Q.APPROVAL_PARSE_CTE
    + "SELECT topic, \"partition\", \"offset\", value FROM lin WHERE status = 'ok' AND "
    "lower(split_part(regexp_replace(replace(line, '\"', ''), '^' || chr(65279), ''), ';', 1)) = 'dispositif'"
)


def duplicate_payload_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approval payloads delivered more than once, with copies and first timestamp."""
    return A.duplicate_payloads(_approval_messages(spark, data_dir))


DUPLICATE_PAYLOAD_AUDIT_SQL = (
    'SELECT value, COUNT(*) AS copies, MIN("timestamp") AS first_timestamp FROM approval_messages '
    "WHERE value IS NOT NULL GROUP BY value HAVING COUNT(*) > 1"
)


def late_message_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approval messages produced earlier than some lower offset of their partition."""
    return A.late_messages(_approval_messages(spark, data_dir))


LATE_MESSAGE_AUDIT_SQL = """
SELECT topic, "partition", "offset", "timestamp",
       (epoch_us(m) - epoch_us("timestamp")) / 1e6 AS behind_seconds
FROM (
  SELECT *, MAX("timestamp") OVER (PARTITION BY topic, "partition" ORDER BY "offset"
        RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS m
  FROM approval_messages
) t WHERE "timestamp" < m
"""


def offset_gap_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of missing offsets inside each partition of the approval topic."""
    return A.offset_gaps(_approval_messages(spark, data_dir))


OFFSET_GAP_AUDIT_SQL = """
SELECT topic, "partition", "offset" + 1 AS gap_start, nxt - 1 AS gap_end, nxt - "offset" - 1 AS missing
FROM (
  SELECT topic, "partition", "offset",
         LEAD("offset") OVER (PARTITION BY topic, "partition" ORDER BY "offset") AS nxt
  FROM approval_messages
) t WHERE nxt - "offset" > 1
"""


def partition_offset_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per topic partition: count, offset range, time range and NULL payloads."""
    return A.partition_summary(_approval_messages(spark, data_dir))


PARTITION_OFFSET_SUMMARY_SQL = """
SELECT topic, "partition", COUNT(*) AS messages, MIN("offset") AS min_offset, MAX("offset") AS max_offset,
       MIN("timestamp") AS first_timestamp, MAX("timestamp") AS last_timestamp,
       COUNT(*) FILTER (WHERE value IS NULL) AS null_values
FROM approval_messages GROUP BY topic, "partition"
"""


def message_key_mismatch_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keyed approval messages whose key is not the company number of their own record.

    A key, when present, is a company number as text. ``problem`` is
    ``key_not_int`` (the key is not a strict integer), ``no_record`` (the
    payload has no decodable record reaching the company number field) or
    ``mismatch`` (both are integers and differ).
    """
    m = _approval_messages(spark, data_dir).filter(F.col("key").isNotNull())
    keyed = m.select(*POSITION, F.col("key").cast("string").alias("key_text"), "value")
    decoded = P.decode_payloads(keyed, L.APPROVALS, [*POSITION, "key_text"])
    split = P.split_lines(decoded, L.APPROVALS)
    siren_at = L.APPROVAL_COLUMNS.index("numero_siren")
    siren_text = F.when(F.col(P.N_FIELDS) > siren_at, X.field(P.FIELDS, siren_at))
    staged = split.select(
        *POSITION,
        "key_text",
        X.int_strict("key_text").alias("_key"),
        X.int_strict(siren_text).alias("numero_siren"),
    )
    problem = (
        F.when(F.col("_key").isNull(), F.lit("key_not_int"))
        .when(F.col("numero_siren").isNull(), F.lit("no_record"))
        .when(F.col("_key") != F.col("numero_siren"), F.lit("mismatch"))
    )
    out = staged.select(*POSITION, "key_text", "numero_siren", problem.alias("problem"))
    return out.filter(F.col("problem").isNotNull())


MESSAGE_KEY_MISMATCH_AUDIT_SQL = (
    Q.APPROVAL_PARSE_CTE
    + """
, keyed AS (
  SELECT topic, "partition", "offset", decode(key) AS key_text,
         CASE WHEN regexp_full_match(decode(key), '[+-]?[0-9]+') THEN TRY_CAST(decode(key) AS INTEGER) END AS k,
         CASE WHEN n_fields > 10 AND regexp_full_match(fields[11], '[+-]?[0-9]+')
              THEN TRY_CAST(fields[11] AS INTEGER) END AS numero_siren
  FROM typ JOIN approval_messages USING (topic, "partition", "offset") WHERE key IS NOT NULL
)
SELECT topic, "partition", "offset", key_text, numero_siren,
       CASE WHEN k IS NULL THEN 'key_not_int' WHEN numero_siren IS NULL THEN 'no_record' ELSE 'mismatch' END
FROM keyed WHERE k IS NULL OR numero_siren IS NULL OR k <> numero_siren
"""
)


def guest_id_name_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Guest ids that carry more than one distinct name across stored and incoming guests.

    Stored guests and the accepted guest messages are combined; per id,
    ``names`` counts distinct non-NULL names and ``rows`` all rows. Rows are
    first reduced to distinct (id, name) pairs with their row counts, so an
    id repeated very often costs one row per name in the shuffle.
    """
    stored_rows = read_table(spark, data_dir, "guests").select("id", "name")
    incoming = P.accepted(parsed_guests(spark, data_dir), L.GUESTS)
    pairs = stored_rows.unionByName(incoming).groupBy("id", "name").agg(F.count(F.lit(1)).alias("_rows"))
    per_id = pairs.groupBy("id").agg(
        F.count("name").alias("names"),
        F.sum("_rows").alias("rows"),
    )
    return per_id.filter(F.col("names") > 1)


GUEST_ID_NAME_CONFLICTS_SQL = (
    Q.GUEST_PARSE_CTE
    + """
, allg AS (SELECT id, name FROM guests UNION ALL SELECT id, name FROM parsed WHERE reason IS NULL)
SELECT id, COUNT(DISTINCT name) AS names, COUNT(*) AS rows FROM allg GROUP BY id HAVING COUNT(DISTINCT name) > 1
"""
)


# Lateness classes of late_message_lag_histogram, as upper bounds in seconds.
LAG_CLASSES = (("under_1_minute", 60), ("under_1_hour", 3600), ("under_1_day", 86400))


def late_message_lag_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Late approval messages per topic partition and lateness class, to size a watermark.

    Classes: under a minute, under an hour, under a day, a day or more behind
    the latest earlier producer time of the partition (see late_message_audit).
    """
    late = A.late_messages(_approval_messages(spark, data_dir))
    lag = F.lit("a_day_or_more")
    for name, bound in reversed(LAG_CLASSES):
        lag = F.when(F.col("behind_seconds") < bound, F.lit(name)).otherwise(lag)
    return late.groupBy("topic", "partition", lag.alias("lag_class")).agg(
        F.count(F.lit(1)).alias("messages"), F.max("behind_seconds").alias("max_behind_seconds")
    )


LATE_MESSAGE_LAG_HISTOGRAM_SQL = (
    "WITH late AS ("
    + LATE_MESSAGE_AUDIT_SQL
    + """)
SELECT topic, "partition",
       CASE WHEN behind_seconds < 60 THEN 'under_1_minute' WHEN behind_seconds < 3600 THEN 'under_1_hour'
            WHEN behind_seconds < 86400 THEN 'under_1_day' ELSE 'a_day_or_more' END AS lag_class,
       COUNT(*) AS messages, MAX(behind_seconds) AS max_behind_seconds
FROM late GROUP BY 1, 2, 3
"""
)
