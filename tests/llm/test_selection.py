"""Resampling towards a target, the filter audit and fingerprints, against plain versions of their rules."""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter
from itertools import permutations
from zlib import crc32

import pytest

from feedline.llm import queries, target_resampling, text_fingerprints
from feedline.llm.filter_audit import audit_filters

WORDS = "the of and river stone über naïve 42 it's don't LIGHT, north. 漢字 😀 # A".split()


def prose(seed: int, n: int) -> str:
    choose = random.Random(seed)
    return " ".join(choose.choice(WORDS) + choose.choice(["", "x", "y", "\n", "q7"]) for _ in range(n))


#: Null, empty, blank, short, repeated and very long texts, with null and repeated ids, made up for the tests.
TEXTS = [None, "", " \n ", "word", "Two words", *[prose(i, 60) for i in range(8)], prose(99, 30_000)]
ROWS = [(i, text, ["a", "b", None, ""][i % 4], "kept") for i, text in enumerate([*TEXTS, *TEXTS[3:8], *[prose(5, 60)] * 40])]
SCHEMA = "doc_id long, text string, source string, rank string"


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(ROWS, SCHEMA).repartition(5)


def plain_draw(rows: list[tuple], target: list[str | None], percent: int, least: int) -> dict:
    def features(text: str | None) -> tuple[int, list[int]]:
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
        runs = [" ".join(words[i : i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1)]
        return len(words), [crc32(run.encode()) % 10_000 for run in runs]

    found = {i: features(text) for i, text, *_ in rows}
    s = Counter(b for _, buckets in found.values() for b in buckets)
    t = Counter(b for text in target for b in features(text)[1])
    all_s, all_t = s.total() + 10_000, t.total() + 10_000
    gain = {b: math.floor(1000 * math.log((t[b] + 1) * all_s / ((s[b] + 1) * all_t))) for b in s}
    scores = {}
    for i, (_, buckets) in found.items():
        weight, h = sum(gain[b] for b in buckets), int(hashlib.sha256(f"42:{i}".encode()).hexdigest()[:8], 16)
        scores[i] = (len(buckets), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))))
    able = sorted((i for i in found if found[i][0] >= least), key=lambda i: (-scores[i][2], i))
    ranks = {i: rank for rank, i in enumerate(able[: len(able) * percent // 100], 1)}
    return {i: (*scores[i], ranks.get(i)) for i in found}


@pytest.mark.parametrize("percent", [5, 50, 100])
def test_draw_matches_plain_version(spark, docs, percent):
    target = [None, prose(3, 50), "Stone river stone"]
    table = spark.createDataFrame([(text,) for text in target], "text string")
    got = target_resampling.draw_like_target(docs, table, percent)
    assert got.columns == ["doc_id", "source", "n_words", "n_features", "weight", "score", "rank"]
    assert {r.doc_id: (r.n_features, r.weight, r.score, r["rank"]) for r in got.collect()} == plain_draw(ROWS, target, percent, 20)


def test_draw_of_odd_rows(spark, docs):
    table = spark.createDataFrame([("stone",)], "text string")
    empty = target_resampling.draw_like_target(docs.limit(0), table)
    assert empty.count() == 0
    # Rows with one id tie; as many as wanted are drawn, and rows without an id never are.
    rows = [(7, prose(1, 30))] * 9 + [(None, prose(1, 30))] * 3
    got = target_resampling.draw_like_target(spark.createDataFrame(rows, "doc_id long, text string"), table, 50).collect()
    assert sorted(r["rank"] for r in got if r["rank"]) == [1, 2, 3, 4]
    assert all(r["rank"] is None and r.score is None for r in got if r.doc_id is None)


def test_cut_is_the_value_that_enough_rows_reach(spark):
    values = [-50, -3, -3, 0, 8, 8, 8, 10**12]
    table = spark.createDataFrame([(v,) for v in values], "v long")
    for wanted in range(1, 9):
        assert target_resampling.highest_cut(table, "v", wanted) == sorted(values)[-wanted]
    assert target_resampling.highest_cut(table, "v", 9) is None


def plain_audit(rows: list[tuple], labels: dict) -> set:
    def fails(i: int, text: str) -> dict:
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        return {
            "A": len(words) < 50,
            "B": 100 * len(set(words)) < 65 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text),
            "D": bool(re.search(r"[#$%&*|]", text)),
            "E": any(j < i and (other or "") == text for j, other, *_ in rows),
        }

    found = [(part or "", labels.get(i, (0, 0)), fails(i, text or "")) for i, text, part, *_ in rows]
    result = []
    for name in {part for part, _, _ in found}:
        for order in permutations("ABCDE"):
            left = [row for row in found if row[0] == name]
            for step, letter in enumerate(order, 1):
                lost = [row for row in left if row[2][letter]]
                left = [row for row in left if not row[2][letter]]
                failing = [row for row in found if row[0] == name and row[2][letter]]
                alone = sum(sum(row[2].values()) == 1 for row in failing)
                good, toxic = (sum(row[1][k] == 1 for row in lost) for k in (0, 1))
                result.append((name, "".join(order), step, len(left), len(lost), len(failing) - len(lost), alone, good, toxic))
    totals = Counter()
    for row in result:
        totals[row[0], row[1][row[2] - 1]] += row[4]
    return {(*row, totals[row[0], row[1][row[2] - 1]]) for row in result}


def test_audit_matches_plain_version(spark, docs):
    labels = {i: (i % 2, int(i % 3 == 0)) for i in range(0, len(ROWS), 2)}
    table = spark.createDataFrame([(i, *marks) for i, marks in labels.items()] + [(None, 1, 1)], "doc_id long, quality int, toxic int")
    assert {tuple(row) for row in audit_filters(docs, table).collect()} == plain_audit(ROWS, labels)
    assert audit_filters(docs.limit(0), table).count() == 0


def test_fingerprints_follow_edits(spark, docs):
    got = {r.doc_id: r for r in text_fingerprints.fingerprint_edits(docs).collect()}
    texts = [text or "" for _, text, *_ in ROWS]
    marks = [text_fingerprints.fingerprint(text) for text in texts]
    assert sorted(got) == list(range(len(ROWS)))
    for i, text in enumerate(texts):
        following = texts[(i + 1) % len(texts)]
        cut = len(text) // 4
        edited = text[: len(text) - cut] + following[:cut]
        assert (got[i].n_chars, got[i].fingerprint) == (len(text), marks[i])
        assert got[i].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert got[i].edited_fingerprint == text_fingerprints.fingerprint(edited)
        assert got[i].near_next == text_fingerprints.likeness(marks[i], marks[(i + 1) % len(texts)])
        if len(text) > 100:
            assert got[i].near_edited > 0.55
            assert following == text or got[i].near_next < 0.4
    assert text_fingerprints.fingerprint_edits(docs.limit(0)).count() == 0
    assert text_fingerprints.fingerprint_edits(docs.where("doc_id = 9")).first().near_next == 1


def test_fingerprints_of_odd_texts(docs):
    mark, like = text_fingerprints.fingerprint, text_fingerprints.likeness
    assert mark(None) == mark("") and like(mark(""), mark("")) == 1 and like(mark(""), mark("word")) == 0
    text = prose(4, 400_000)  # several blocks of bytes
    assert like(mark(text), mark(text[:1_000_000] + "new words " * 5 + text[1_000_000:])) > 0.9
    assert len(mark("a" * 3_000_000)) < 300 and len(mark("ab " * 9)) < 300
    assert text_fingerprints.fingerprint_texts(docs).where("fingerprint is null").count() == 0


def test_common_chunks_match_plain_version():
    choose = random.Random(2)
    for _ in range(50):
        a, b = (choose.choices("abcde", k=choose.randrange(1, 65)) for _ in range(2))
        table = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
        for i, x in enumerate(a):
            for j, y in enumerate(b):
                table[i + 1][j + 1] = table[i][j] + 1 if x == y else max(table[i][j + 1], table[i + 1][j])
        assert text_fingerprints._common(a, b) == table[-1][-1]


def test_selection_queries_cover_whole_tables(spark, odd_dir):
    n = spark.read.parquet(f"{odd_dir}/documents.parquet").count()
    drawn = queries.documents_like_benchmark(spark, odd_dir)
    assert drawn.columns == ["doc_id", "n_features", "weight", "score", "rank"] and drawn.count() == n
    assert queries.edited_fingerprints(spark, odd_dir).count() == n
    last = queries.audited_filters(spark, odd_dir).where("filter_order = 'ABCDE'").groupBy("step").sum("removed", "kept").collect()
    assert sum(r[1] for r in last) + {r[0]: r[2] for r in last}[5] == n
