"""JSON string literals as payloads, and repair of literal ``\\uXXXX`` escapes.

Publishing writes each text line as one ASCII-only JSON string literal;
ingesting decodes it back. A third function repairs text that an older loader
stored with its escapes left in (``Rh\\u00f4ne`` instead of ``Rhône``).

Everything is built from Spark expressions (``from_json``, ``to_json``,
fixed-string and regular-expression functions), so no Python runs per row.
Regular expressions are written without repeated groups so that
multi-kilobyte values cannot exhaust the Java regex stack.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Decode status values.
OK = "ok"
NULL_PAYLOAD = "null_payload"
BAD_JSON = "bad_json"

# JSON white space, trimmed around a payload.
_JSON_WS = " \t\n\r"

# Tokens of Spark's JSON output: a \uXXXX escape, another escape, or plain text.
_ENCODED_TOKENS = r"\\u[0-9A-F]{4}|\\.|[^\\]+"

# A backslash + 'u' + four hex digits written into stored text.
LITERAL_ESCAPE_PATTERN = r"\\u[0-9a-fA-F]{4}"

# Backslashes that must stay literal when literal escapes are repaired: those
# not starting \uXXXX, those starting a high-surrogate escape not followed by
# a low one, and those starting a low-surrogate escape not preceded by a high.
_KEEP_BACKSLASH = (
    r"\\(?!u[0-9a-fA-F]{4})"
    r"|\\(?=u[dD][89abAB][0-9a-fA-F]{2}(?!\\u[dD][c-fC-F][0-9a-fA-F]{2}))"
    r"|(?<!\\u[dD][89abAB][0-9a-fA-F]{2})\\(?=u[dD][c-fC-F][0-9a-fA-F]{2})"
)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _single_literal_shape(s: Column) -> Column:
    """Cheap, exact screen for 'one JSON string literal' that the JSON parser cannot give.

    The parser checks escapes and control characters but stops after the
    first complete value, so ``"a"]["b"`` would pass. Here the trimmed text
    must start and end with a quote. Only a closing bracket can end the value
    early, so just in texts that have one, no quote may remain between these
    two once escaped backslashes and escaped quotes are removed. Only
    fixed-string operations are used, no regular expression.
    """
    t = F.trim(s, F.lit(_JSON_WS))
    inner = t.substr(F.lit(2), F.length(t) - F.lit(2))
    unescaped = F.replace(F.replace(inner, F.lit("\\\\"), F.lit("")), F.lit('\\"'), F.lit(""))
    return (
        F.is_valid_utf8(s)
        & (F.octet_length(t) >= 2)
        & t.startswith('"')
        & t.endswith('"')
        & (~s.contains("]") | ~unescaped.contains('"'))
    )


def _parse_string_literal(literal: Column, options: dict[str, str] | None = None) -> Column:
    """The parsed literal as a one-element array, NULL when the JSON parser rejects it."""
    # from_json only parses documents, so the literal is wrapped in an array.
    return F.from_json(F.concat(F.lit("["), literal, F.lit("]")), "array<string>", options or {})


def parse_json_string(value: Column | str) -> Column:
    """A binary payload parsed as a JSON string literal: an array, NULL when it cannot be one.

    The payload is one string literal exactly when the array has one element
    (see ``status_of``); computing that in a later projection keeps the JSON
    parser to one call per payload.
    """
    s = _col(value).cast("string")
    return F.when(_single_literal_shape(s), _parse_string_literal(s))


def status_of(value: Column | str, parsed: Column) -> Column:
    """``ok``, ``null_payload`` or ``bad_json`` from a payload and its ``parse_json_string``."""
    return (
        F.when(_col(value).isNull(), F.lit(NULL_PAYLOAD))
        .when(F.size(parsed) == 1, F.lit(OK))
        .otherwise(F.lit(BAD_JSON))
    )


def text_of(parsed: Column) -> Column:
    """The decoded text from a ``parse_json_string`` array, NULL unless it decodes."""
    return F.when(F.size(parsed) == 1, F.get(parsed, 0))


def is_json_string_literal(text: Column | str) -> Column:
    """True when ``text`` is exactly one JSON string literal (white space around allowed)."""
    return F.coalesce(F.size(parse_json_string(text)) == 1, F.lit(False))


def decode_status(value: Column | str) -> Column:
    """``ok``, ``null_payload`` or ``bad_json`` for a binary payload.

    A payload decodes when it is valid UTF-8 and exactly one JSON string
    literal. Raw text, numbers, arrays, two strings in a row, bad escapes,
    unescaped control characters and invalid UTF-8 are ``bad_json``.
    """
    return status_of(value, parse_json_string(value))


def decode_json_string(value: Column | str) -> Column:
    """The text of a JSON string literal payload, NULL unless it decodes.

    Escapes are resolved, a surrogate pair of ``\\uXXXX`` escapes becoming one
    character. Nothing is trimmed.
    """
    return text_of(parse_json_string(value))


def encode_json_string(text: Column | str) -> Column:
    """Text as an ASCII-only JSON string literal, in UTF-8 bytes.

    Characters outside printable ASCII become ``\\uXXXX`` with lower-case hex
    (a surrogate pair above U+FFFF); quote, backslash, newline, carriage
    return, tab, backspace and form feed use their short escapes; DEL stays as
    it is. NULL gives NULL.
    """
    t = _col(text)
    as_array = F.to_json(F.array(t), {"writeNonAsciiCharacterAsCodePoint": "true"})
    # Spark writes ["..."]; keep the literal between the brackets.
    inner = as_array.substr(F.lit(2), F.length(as_array) - F.lit(2))
    tokens = F.regexp_extract_all(inner, F.lit(_ENCODED_TOKENS), 0)
    lowered = F.transform(
        tokens, lambda tok: F.when(tok.startswith("\\u"), F.lower(tok)).otherwise(tok)
    )
    return F.when(t.isNotNull(), F.array_join(lowered, "").cast("binary"))


def has_literal_escape(text: Column | str) -> Column:
    """True when the text holds a backslash, 'u' and four hex digits (either case).

    A plain substring test screens out most values before the regex runs.
    """
    t = _col(text)
    return t.contains("\\u") & t.rlike(LITERAL_ESCAPE_PATTERN)


def repair_literal_escapes(text: Column | str) -> Column:
    """Replace every literal ``\\uXXXX`` in the text by the character it stands for.

    A high-surrogate escape directly followed by a low-surrogate escape
    becomes one character; a lone surrogate escape stays as written. Other
    text, including other backslashes and quotes, is unchanged; NULL stays
    NULL. Values without an escape skip the work entirely.
    """
    t = _col(text)
    protected = F.regexp_replace(t, _KEEP_BACKSLASH, r"\\\\")
    quoted = F.regexp_replace(protected, '"', r'\\"')
    literal = F.concat(F.lit('"'), quoted, F.lit('"'))
    decoded = F.get(_parse_string_literal(literal, {"allowUnquotedControlChars": "true"}), 0)
    return F.when(has_literal_escape(t), decoded).otherwise(t)
