"""Record rules on small made-up inputs, edge case by edge case."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from feedline import layouts as L
from feedline.functions import json_codec as J
from feedline.operators import records as P


def _approval_line(**changes) -> str:
    # A made-up, valid 32-field approval line; keyword arguments replace fields by index.
    fields = [f"v{i}" for i in range(32)]
    fields[8], fields[9], fields[10] = "2015", "2018", "005520176"
    for k, v in changes.items():
        fields[int(k[1:])] = v
    return ";".join(fields)


APPROVAL_CASES = [
    ("valid", _approval_line(), None),
    ("last field removed", ";".join(_approval_line().split(";")[:31]), "too_few_fields"),
    ("last field empty", _approval_line(f31=""), "too_few_fields"),
    ("33rd field added", _approval_line() + ";extra", None),
    ("empty 32nd, non-empty 33rd", _approval_line(f31="") + ";extra", None),
    ("sigle empty", _approval_line(f5=""), None),
    ("start empty", _approval_line(f8=""), None),
    ("start abc", _approval_line(f8="abc"), "bad_int"),
    ("start decimal", _approval_line(f8="2015.0"), "bad_int"),
    ("start with space", _approval_line(f8=" 2015"), "bad_int"),
    ("siren overflow", _approval_line(f10="2147483648"), "bad_int"),
    ("quoted separator", _approval_line(f15='"a;b"'), None),
    ("empty line", "", "too_few_fields"),
]


def test_approval_edge_cases(spark):
    rows = [(name, json.dumps(line).encode()) for name, line, _ in APPROVAL_CASES] + [("null", None)]
    df = spark.createDataFrame(rows, "case string, value binary")
    parsed = P.parse_messages(df, L.APPROVALS, ["case"])
    got = {r.case: r for r in parsed.collect()}
    for name, _, reason in APPROVAL_CASES:
        assert got[name].reason == reason, name
    assert got["null"].reason == "null_payload"
    assert got["valid"].numero_siren == 5520176 and got["valid"].typei == "v31"
    assert got["33rd field added"].typei == "v31"
    assert got["empty 32nd, non-empty 33rd"].typei == ""
    assert got["sigle empty"].sigle == ""
    assert got["start empty"].debut_agrement == 0
    shifted = got["quoted separator"]
    assert (shifted.ville, shifted.telephone, shifted.typei) == ("a", "b", "v30")


GUEST_CASES = [
    ("1,Ada", (1, "Ada"), None),
    ("2,Bo,extra", (2, "Bo"), None),
    ("3, Cy", (3, " Cy"), None),
    ("4,,x", (4, ""), None),
    ("5", None, "too_few_fields"),
    ("5,", None, "too_few_fields"),
    ("x,Di", None, "bad_int"),
    (",Di", None, "bad_int"),
    ('"6,Ed"', None, "bad_int"),
    (" 8,Ann", None, "bad_int"),
    ("7,O'Neil", (7, "O'Neil"), None),
    ("9,Zoé \"Z\"", (9, 'Zoé "Z"'), None),
    ("3000000000,Big", None, "bad_int"),
]


def test_guest_edge_cases(spark):
    # Made-up guest payloads for the test, including malformed ones.
    rows = [(p, p.encode()) for p, _, _ in GUEST_CASES]
    df = spark.createDataFrame(rows, "case string, value binary")
    got = {r.case: r for r in P.parse_messages(df, L.GUESTS, ["case"]).collect()}
    for payload, record, reason in GUEST_CASES:
        r = got[payload]
        assert r.reason == reason, payload
        if record is not None:
            assert (r.id, r.name) == record


def test_accepted_plus_rejected_is_everything(spark, odd_dir):
    messages = spark.read.parquet(f"{odd_dir}/approval_messages.parquet")
    parsed = P.parse_messages(messages, L.APPROVALS)
    n_acc = P.accepted(parsed, L.APPROVALS).count()
    n_rej = P.rejected(parsed, list(L.TOPIC_POSITION)).count()
    assert n_acc + n_rej == messages.count()


@pytest.mark.parametrize("folder", ["small_dir", "mid_dir"])
def test_document_texts_round_trip(spark, request, folder):
    docs = spark.read.parquet(f"{request.getfixturevalue(folder)}/documents.parquet").select("doc_id", "text")
    enc = docs.select("doc_id", "text", J.encode_json_string("text").alias("v"))
    back = enc.select("doc_id", "text", "v", J.decode_json_string("v").alias("back"))
    assert back.filter(~F.col("back").eqNullSafe(F.col("text"))).count() == 0
    for r in back.limit(50).collect():
        assert bytes(r.v).decode() == json.dumps(r.text).replace("\\u007f", "\x7f")


def test_header_detection(spark):
    from feedline.operators import topic_audits as A

    # Made-up payloads: header lines in several spellings, and near misses.
    payloads = {
        0: json.dumps("\ufeffdispositif;type_structure;annee_agrement"),
        1: json.dumps("DISPOSITIF;TYPE_STRUCTURE"),
        2: json.dumps('"dispositif";"type_structure"'),
        3: json.dumps("dispositifs;type_structure"),
        4: json.dumps("CIR;dispositif"),
        5: "dispositif;type_structure",
        6: json.dumps("Dispositif"),
    }
    rows = [("approvals.raw", 0, k, None, None, v.encode()) for k, v in payloads.items()]
    df = spark.createDataFrame(rows, L.TOPIC_SCHEMA)
    found = sorted(r.offset for r in A.header_messages(df).collect())
    assert found == [0, 1, 2, 6]
