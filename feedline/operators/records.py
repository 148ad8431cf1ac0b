"""Parse, validate and type delimited records.

One transform serves both record layouts and both input kinds:

* topic messages (a binary ``value`` per message), decoded as JSON string
  literals (approvals) or read as UTF-8 text (guests);
* text lines from export files, already decoded.

The result keeps the caller's position columns, a ``reason`` that is NULL for
an accepted record and otherwise names the first failing check
(``null_payload``, ``bad_json``, ``too_few_fields``, ``bad_int``), the field
count, and the typed record columns. Accepted and rejected records come from
the same DataFrame, so a stream can route both in one micro-batch.

Every step is a narrow, per-row column expression: parsing never shuffles,
and Catalyst keeps it inside whole-stage code generation.

Each stage (decode, split, type) ends in observed metrics -- counts of its
outcomes, visible in a stream's progress. They also stop the optimizer from
rewriting a later filter (say ``reason IS NULL`` or ``n_fields >= 32``) into
the expressions of the stage below, which would decode and split every
message several times over.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedline import layouts as L
from feedline.functions import json_codec as J
from feedline.functions import text as X

STATUS = "_status"
LINE = "_line"
FIELDS = "fields"
N_FIELDS = "n_fields"
REASON = "reason"


def decode_payloads(
    messages: DataFrame, layout: L.RecordLayout, keep: Sequence[str], metrics_name: str | None = None
) -> DataFrame:
    """Columns ``keep``, ``_status`` (ok / null_payload / bad_json) and ``_line`` (decoded text)."""
    value = F.col("value")
    carry = [] if "value" in keep else ["value"]
    if layout.payload == "json":
        # Parse once; status and text both come from the parsed literal.
        staged = messages.select(*keep, *carry, J.parse_json_string(value).alias("_parsed"))
        status = J.status_of(value, F.col("_parsed"))
        line = J.text_of(F.col("_parsed"))
    else:
        staged = messages.select(*keep, *carry)
        status = F.when(value.isNull(), F.lit(J.NULL_PAYLOAD)).otherwise(F.lit(J.OK))
        line = value.cast("string")
    decoded = staged.select(*keep, status.alias(STATUS), line.alias(LINE))
    return decoded.observe(
        metrics_name or _metrics_name(f"{layout.name}_decode"),
        F.count_if(F.col(STATUS) == J.OK).alias("decoded"),
        F.count_if(F.col(STATUS) == J.NULL_PAYLOAD).alias("null_payloads"),
        F.count_if(F.col(STATUS) == J.BAD_JSON).alias("bad_json"),
    )


def split_lines(
    df: DataFrame, layout: L.RecordLayout, line: str = LINE, metrics_name: str | None = None, split=X.split_fields
) -> DataFrame:
    """Add ``fields`` (split, after quote removal when the layout asks) and ``n_fields``."""
    text = X.strip_quotes(line) if layout.strip_quotes else F.col(line)
    with_fields = df.withColumn(FIELDS, split(text, layout.separator))
    split = with_fields.withColumn(N_FIELDS, F.size(FIELDS).cast("int"))
    return split.observe(
        metrics_name or _metrics_name(f"{layout.name}_split"),
        F.count_if(F.col(N_FIELDS) >= layout.min_fields).alias("complete"),
        F.count_if(F.col(N_FIELDS) < layout.min_fields).alias("short"),
    )


def _typed_field(layout: L.RecordLayout, index: int, name: str) -> Column:
    raw = X.field(FIELDS, index)
    if name not in layout.int_columns:
        return raw.alias(name)
    typed = X.int_or_zero(raw) if layout.empty_int == 0 else X.int_strict(raw)
    return typed.alias(name)


def type_fields(
    df: DataFrame, layout: L.RecordLayout, keep: Sequence[str], metrics_name: str | None = None
) -> DataFrame:
    """Columns ``keep``, ``reason``, ``n_fields`` and the typed layout columns.

    Expects ``_status`` (or none, for text lines), ``fields`` and ``n_fields``.
    """
    typed = [_typed_field(layout, i, c) for i, c in enumerate(layout.columns)]
    staged = df.select(*keep, *([STATUS] if STATUS in df.columns else []), N_FIELDS, *typed)
    bad_int = F.lit(False)
    for c in layout.int_columns:
        bad_int = bad_int | F.col(c).isNull()
    short = F.col(N_FIELDS).isNull() | (F.col(N_FIELDS) < layout.min_fields)
    reason = F.when(short, F.lit(L.TOO_FEW_FIELDS)).when(bad_int, F.lit(L.BAD_INT))
    if STATUS in df.columns:
        # Decoding failures come first; text lines have no decode step.
        reason = (
            F.when(F.col(STATUS) == J.NULL_PAYLOAD, F.lit(L.NULL_PAYLOAD))
            .when(F.col(STATUS) == J.BAD_JSON, F.lit(L.BAD_JSON))
            .otherwise(reason)
        )
    out = staged.select(*keep, reason.alias(REASON), N_FIELDS, *layout.columns)
    return observe_outcomes(out, metrics_name or _metrics_name(f"{layout.name}_records"))


def _metrics_name(stage: str) -> str:
    """A unique metrics name, for parses nobody reads the metrics of by name."""
    return f"{stage}_{uuid.uuid4().hex[:8]}"


def _stage_name(metrics_name: str | None, stage: str) -> str | None:
    """The metrics name of one stage of a named parse (None when the parse is unnamed)."""
    return f"{metrics_name}_{stage}" if metrics_name else None


def observe_outcomes(parsed: DataFrame, name: str) -> DataFrame:
    """Count accepted and rejected records as observed metrics named ``name``.

    The counts show up in a stream's progress (``observedMetrics``) for
    every micro-batch. The metrics node also keeps the parsed rows as one
    unit in the plan: a later filter on ``reason`` is applied to the parsed
    output instead of being rewritten into (and re-evaluating) the decoding
    and splitting expressions underneath.
    """
    return parsed.observe(
        name,
        F.count_if(F.col(REASON).isNull()).alias("accepted"),
        F.count_if(F.col(REASON).isNotNull()).alias("rejected"),
    )


def parse_messages(
    messages: DataFrame,
    layout: L.RecordLayout,
    keep: Sequence[str] = L.TOPIC_POSITION,
    metrics_name: str | None = None,
) -> DataFrame:
    """Topic messages to ``keep`` + ``reason`` + ``n_fields`` + typed layout columns.

    ``value`` may be listed in ``keep`` to carry the raw payload along (the
    reject table needs it).
    """
    decoded = decode_payloads(messages, layout, keep, _stage_name(metrics_name, "decode"))
    split = split_lines(decoded, layout, LINE, _stage_name(metrics_name, "split"))
    return type_fields(split, layout, keep, metrics_name)


def parse_lines(
    lines: DataFrame,
    layout: L.RecordLayout,
    keep: Sequence[str],
    line: str = "line",
    metrics_name: str | None = None,
) -> DataFrame:
    """Text lines (already decoded) to ``keep`` + ``reason`` + ``n_fields`` + typed columns."""
    split = split_lines(lines, layout, line, _stage_name(metrics_name, "split"))
    return type_fields(split, layout, keep, metrics_name)


def parse_rejected(messages: DataFrame, layout: L.RecordLayout, keep: Sequence[str]) -> DataFrame:
    """Rejected messages parsed once more with two faults forgiven; columns as in ``parse_messages``.

    A payload that was sent as plain text instead of a JSON string is taken as the line
    itself, if it has no backslash, which could be an escape. Empty last fields count as fields.
    """
    text = F.col("value").cast("string")
    plain = F.when((F.col(STATUS) == J.BAD_JSON) & F.is_valid_utf8(text) & ~text.contains("\\"), text)
    with_value = [*keep, *([] if "value" in keep else ["value"])]
    decoded = decode_payloads(messages, layout, with_value).withColumn("_plain", plain)
    lines = decoded.select(
        *keep,
        F.when(F.col("_plain").isNotNull(), F.lit(J.OK)).otherwise(F.col(STATUS)).alias(STATUS),
        F.coalesce("_plain", LINE).alias(LINE),
    )
    return type_fields(split_lines(lines, layout, split=X.split_all), layout, keep)


def accepted(parsed: DataFrame, layout: L.RecordLayout, keep: Sequence[str] = ()) -> DataFrame:
    """Accepted records: ``keep`` columns then the layout columns."""
    return parsed.filter(F.col(REASON).isNull()).select(*keep, *layout.columns)


def rejected(parsed: DataFrame, keep: Sequence[str]) -> DataFrame:
    """Rejected records: ``keep`` columns then ``reason``."""
    return parsed.filter(F.col(REASON).isNotNull()).select(*keep, REASON)
