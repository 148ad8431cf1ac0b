"""The record rules restated in plain SQL, shared by the SQL statements of the jobs.

Each fragment is a ``WITH`` clause over views named after the input tables:
``APPROVAL_PARSE_CTE`` ends with ``parsed`` (every approval message with its
status, fields, typed integers and reason), ``GUEST_PARSE_CTE`` does the same
for guest messages, and ``LINE_PARSE_CTE`` for the data lines of the export
files. ``APPROVAL_FIELDS`` selects the 32 record columns from ``parsed``.
"""

from __future__ import annotations

from feedline import layouts as L

# The approval message rules in SQL: decode, strip quotes, split, type.
APPROVAL_PARSE_CTE = """
WITH dec AS (
  SELECT topic, "partition", "offset", "timestamp", value,
    CASE WHEN value IS NULL THEN 'null_payload'
         WHEN TRY(decode(value)) IS NULL THEN 'bad_json'
         WHEN NOT json_valid(decode(value)) THEN 'bad_json'
         WHEN json_type(decode(value)) = 'VARCHAR' THEN 'ok'
         ELSE 'bad_json' END AS status
  FROM approval_messages
), lin AS (
  SELECT *, CASE WHEN status = 'ok' THEN json_extract_string(decode(value), '$') END AS line FROM dec
), spl AS (
  SELECT *, CASE WHEN line IS NULL THEN NULL
                 WHEN rtrim(replace(line, '"', ''), ';') = '' THEN []::VARCHAR[]
                 ELSE string_split(rtrim(replace(line, '"', ''), ';'), ';') END AS fields
  FROM lin
), typ AS (
  SELECT *, len(fields) AS n_fields,
    CASE WHEN fields[9] = '' THEN 0 WHEN regexp_full_match(fields[9], '[+-]?[0-9]+')
         THEN TRY_CAST(fields[9] AS INTEGER) END AS debut_agrement,
    CASE WHEN fields[10] = '' THEN 0 WHEN regexp_full_match(fields[10], '[+-]?[0-9]+')
         THEN TRY_CAST(fields[10] AS INTEGER) END AS fin_agrement,
    CASE WHEN fields[11] = '' THEN 0 WHEN regexp_full_match(fields[11], '[+-]?[0-9]+')
         THEN TRY_CAST(fields[11] AS INTEGER) END AS numero_siren
  FROM spl
), parsed AS (
  SELECT *,
    CASE WHEN status <> 'ok' THEN status
         WHEN n_fields < 32 THEN 'too_few_fields'
         WHEN debut_agrement IS NULL OR fin_agrement IS NULL OR numero_siren IS NULL THEN 'bad_int'
    END AS reason
  FROM typ
)
"""

APPROVAL_FIELDS = ", ".join(
    f"{c}" if c in L.APPROVAL_INT_COLUMNS else f"fields[{i + 1}] AS {c}"
    for i, c in enumerate(L.APPROVAL_COLUMNS)
)

# The guest message rules in SQL: UTF-8 text, split on ',', strict id.
GUEST_PARSE_CTE = """
WITH lin AS (
  SELECT topic, "partition", "offset", value, TRY(decode(value)) AS line FROM guest_messages
), spl AS (
  SELECT *, CASE WHEN line IS NULL THEN NULL
                 WHEN rtrim(line, ',') = '' THEN []::VARCHAR[]
                 ELSE string_split(rtrim(line, ','), ',') END AS fields
  FROM lin
), typ AS (
  SELECT *, len(fields) AS n_fields, fields[1] AS id_text,
    CASE WHEN regexp_full_match(fields[1], '[+-]?[0-9]+') THEN TRY_CAST(fields[1] AS INTEGER) END AS id,
    fields[2] AS name
  FROM spl
), parsed AS (
  SELECT *,
    CASE WHEN value IS NULL THEN 'null_payload'
         WHEN n_fields < 2 THEN 'too_few_fields'
         WHEN id IS NULL THEN 'bad_int' END AS reason
  FROM typ
)
"""


# Data lines of the export files in SQL: header line skipped, one final CR removed.
DATA_LINES_CTE = """
WITH data_lines AS (
  SELECT file_name, line_no,
         CASE WHEN suffix(line, chr(13)) THEN left(line, length(line) - 1) ELSE line END AS line
  FROM approval_lines WHERE line_no <> 1
)
"""


# The line rules in SQL: strip quotes, split on ';', type fields 8-10.
LINE_PARSE_CTE = (
    DATA_LINES_CTE
    + """
, spl AS (
  SELECT *, CASE WHEN rtrim(replace(line, '"', ''), ';') = '' THEN []::VARCHAR[]
                 ELSE string_split(rtrim(replace(line, '"', ''), ';'), ';') END AS fields
  FROM data_lines
), typ AS (
  SELECT *, len(fields) AS n_fields,
    CASE WHEN fields[9] = '' THEN 0 WHEN regexp_full_match(fields[9], '[+-]?[0-9]+')
         THEN TRY_CAST(fields[9] AS INTEGER) END AS debut_agrement,
    CASE WHEN fields[10] = '' THEN 0 WHEN regexp_full_match(fields[10], '[+-]?[0-9]+')
         THEN TRY_CAST(fields[10] AS INTEGER) END AS fin_agrement,
    CASE WHEN fields[11] = '' THEN 0 WHEN regexp_full_match(fields[11], '[+-]?[0-9]+')
         THEN TRY_CAST(fields[11] AS INTEGER) END AS numero_siren
  FROM spl
), parsed AS (
  SELECT *, CASE WHEN n_fields < 32 THEN 'too_few_fields'
                 WHEN debut_agrement IS NULL OR fin_agrement IS NULL OR numero_siren IS NULL THEN 'bad_int'
            END AS reason
  FROM typ
)
"""
)

# The scheme that a spelling stands for: outer spaces dropped, ASCII letters in upper case.
SCHEME = "translate(trim({}, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')"
