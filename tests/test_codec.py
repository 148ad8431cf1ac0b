"""Edge cases of the column functions, checked against Python's own codecs."""

from __future__ import annotations

import json
import re

import pytest

from feedline.functions import json_codec as J
from feedline.functions import text as X

# Made-up payloads for the test, including malformed ones on purpose.
PAYLOADS = [
    (b'"a;b"', "ok", "a;b"),
    (b'  "Rh\\u00f4ne"\n', "ok", "Rhône"),
    (b'"a\\"b"', "ok", 'a"b'),
    (b'"a\\\\b"', "ok", "a\\b"),
    (b'"\\ud83d\\ude00 x"', "ok", "😀 x"),
    (b'"line\\n"', "ok", "line\n"),
    (b'""', "ok", ""),
    (b"5", "bad_json", None),
    (b'["a"]', "bad_json", None),
    (b'"a" "b"', "bad_json", None),
    (b'"a""b"', "bad_json", None),
    (b'"a"]["b"', "bad_json", None),
    (b'"a" ] "b"', "bad_json", None),
    (b'"a\\"]b"', "ok", 'a"]b'),
    (b'"a\\\\"]"b"', "bad_json", None),
    (b'"bad\\x"', "bad_json", None),
    (b'"tab\there"', "bad_json", None),
    (b"raw;text", "bad_json", None),
    (b'"\xff"', "bad_json", None),
    (b'"\\u00e"', "bad_json", None),
    (b'"abc\\"', "bad_json", None),
    (b'"a\\\\"b"', "bad_json", None),
    (b'"a\\\\\\"b"', "ok", 'a\\"b'),
    (b'"\\u0000"', "ok", "\x00"),
    (b'"', "bad_json", None),
    (b'"a", "b"', "bad_json", None),
    (b'\t"x"\r\n', "ok", "x"),
    (None, "null_payload", None),
]


def test_decode_status_and_text(spark):
    df = spark.createDataFrame([(p,) for p, _, _ in PAYLOADS], "value binary")
    st = J.decode_status("value")
    got = df.select(st.alias("s"), J.decode_json_string("value").alias("t")).collect()
    assert [(r.s, r.t) for r in got] == [(s, t) for _, s, t in PAYLOADS]


LINES = ["plain;text", "Rhône", 'a"b', "a\\b", "tab\tcr\rnl\n", "ctl\x01\x1f", "del\x7f", "😀", "/", "", "é\\u00e9"]


def test_encode_matches_python_and_round_trips(spark):
    df = spark.createDataFrame([(s,) for s in LINES] + [(None,)], "line string")
    enc = df.select("line", J.encode_json_string("line").alias("v"))
    rows = enc.select("line", "v", J.decode_json_string("v").alias("back")).collect()
    for r in rows:
        if r.line is None:
            assert r.v is None
            continue
        want = json.dumps(r.line).replace("\\u007f", "\x7f")
        assert bytes(r.v).decode("utf-8") == want
        assert r.back == r.line


def _python_repair(s):
    def pair(m):
        hi, lo = int(m.group(1), 16), int(m.group(2), 16)
        return chr(0x10000 + ((hi - 0xD800) << 10) + (lo - 0xDC00))

    s = re.sub(r"\\u([dD][89abAB][0-9a-fA-F]{2})\\u([dD][c-fC-F][0-9a-fA-F]{2})", pair, s)
    return re.sub(
        r"\\u([0-9a-fA-F]{4})",
        lambda m: m.group(0) if 0xD800 <= int(m.group(1), 16) <= 0xDFFF else chr(int(m.group(1), 16)),
        s,
    )


REPAIR = [
    "Rh\\u00f4ne",
    "RH\\U00F4NE",
    "C\\u00f4tes-d'Armor",
    "no escape",
    "a\\\\u00e9",
    "\\ud83d\\ude00",
    "lone \\ud83d here",
    "lone low \\ude00",
    "\\ud800\\ud83d\\ude00",
    'quote " and \\u0041',
    "ctl \x01 \\u00e9",
    "\\u00E9\\u00e9\\u0022",
    "",
]


def test_repair_matches_python(spark):
    df = spark.createDataFrame([(s,) for s in REPAIR] + [(None,)], "t string")
    got = [r.r for r in df.select(J.repair_literal_escapes("t").alias("r")).collect()]
    want = [_python_repair(s) for s in REPAIR] + [None]
    assert got == want


@pytest.mark.parametrize(
    "text,fields",
    [("a;;b;;", ["a", "", "b"]), (";;;", []), ("", []), ("a", ["a"]), (";a", ["", "a"]), (None, None)],
)
def test_split_fields(spark, text, fields):
    df = spark.createDataFrame([(text,)], "t string")
    assert df.select(X.split_fields("t", ";").alias("f")).first().f == fields


@pytest.mark.parametrize(
    "text,strict,zero",
    [
        ("+5", 5, 5),
        ("-0012", -12, -12),
        ("005520176", 5520176, 5520176),
        ("2147483647", 2147483647, 2147483647),
        ("-2147483648", -2147483648, -2147483648),
        ("2147483648", None, None),
        (" 12", None, None),
        ("12 ", None, None),
        ("12.0", None, None),
        ("１２", None, None),
        ("20l7", None, None),
        ("12\n", None, None),
        ("", None, 0),
        ('"6', None, None),
    ],
)
def test_int_parsing(spark, text, strict, zero):
    df = spark.createDataFrame([(text,)], "t string")
    r = df.select(X.int_strict("t").alias("s"), X.int_or_zero("t").alias("z")).first()
    assert (r.s, r.z) == (strict, zero)
