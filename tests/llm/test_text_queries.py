"""Queries over whole tables, each compared with a plain version of its rules, and the pipeline's stages."""

from __future__ import annotations

import hashlib
import os
import re
import time
import zlib
from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import tokenizers

import corpus_pipeline
from feedline.llm import license_scan, queries, token_packing, web_archive


def documents(folder: str) -> dict[int, str]:
    rows = pd.read_parquet(f"{folder}/documents.parquet", columns=["doc_id", "text"])
    return dict(zip(rows.doc_id.tolist(), rows.text.fillna(""), strict=True))


def lower(text: str) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


def test_license_query(spark, odd_dir):
    phrases = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}
    want = {}
    for i, text in documents(odd_dir).items():
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))
        at = [
            (k, label)
            for phrase, label in phrases.items()
            for k in range(len(words))
            if words[k : k + phrase.count(" ") + 1] == phrase.split()
        ]
        places = [k for k, _ in at]
        labels = ",".join(sorted({label for _, label in at}))
        want[i] = (len(words), len(at), min(places, default=None), max(places, default=None), labels)
    got = {r.doc_id: r for r in queries.documents_with_licenses(spark, odd_dir).collect()}
    assert {i: (r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) for i, r in got.items()} == want
    assert all(set(r.base_labels.split(",")) <= set(r.labels.split(",")) | {""} and 0 <= r.score <= 1 for r in got.values())


def test_every_notice_is_found_in_its_own_text(spark):
    texts = [(i, f"Some words before. {notice.text.upper()}; and after") for i, notice in enumerate(license_scan.NOTICES)]
    texts += [(-i, f"# SPDX-License-Identifier: {name}") for i, name in enumerate(license_scan.IDENTIFIERS, 1)]
    docs = spark.createDataFrame(texts, "doc_id int, text string")
    found = {r.doc_id: {m.label for m in r.license_matches} for r in license_scan.find_licenses(docs).collect()}
    assert all(notice.label in found[i] for i, notice in enumerate(license_scan.NOTICES))
    assert all(label in found[-i] for i, label in enumerate(license_scan.IDENTIFIERS.values(), 1))


def test_hundreds_of_templates_plan_quickly(spark):
    many = tuple(
        license_scan.Notice(f"made-up-{i}", f"this work is under terms number {i} of a made up licence", f"terms number {i} of")
        for i in range(600)
    )
    docs = spark.createDataFrame([("This work is under terms number 599 of a made up licence",), ("terms number 7 and",)], "text string")
    started = time.monotonic()
    found = license_scan.find_licenses(docs, notices=many).collect()
    assert [[m.label for m in r.license_matches] for r in found] == [["made-up-599"], []]
    assert time.monotonic() - started < 20


def test_archive_query(spark, odd_dir):
    pages = pd.read_parquet(f"{odd_dir}/pages.parquet")
    payloads = dict(zip(pages.page_id.tolist(), pages.html.fillna("").map(str.encode), strict=True))
    latest = {payload: i for i, payload in sorted(payloads.items())}
    want = {}
    for i, payload in payloads.items():
        revisit = len(payload) >= 1000 and latest[payload] != i
        want[i] = (len(payload), hashlib.sha1(payload).hexdigest(), *(("revisit", latest[payload]) if revisit else ("response", None)))
    got = queries.archived_pages(spark, odd_dir).collect()
    assert {r.page_id: (r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) for r in got} == want


def test_url_with_other_line_separators(spark, scratch_dir):
    # A made-up URL that tries to smuggle in a header line.
    rows = [(1, "http://a/ WARC-Refers-To: <urn:page:77> \u0085x", "text")]
    web_archive.write_archive(spark.createDataFrame(rows, "page_id long, url string, html string"), f"{scratch_dir}/archive")
    record = web_archive.read_archive(spark, f"{scratch_dir}/archive").select(
        web_archive.header_field("WARC-Refers-To").alias("of"), web_archive.header_field("WARC-Target-URI").alias("url")
    )
    assert tuple(record.first()) == (None, rows[0][1])


def test_packing_query(spark, odd_dir):
    plain = tokenizers.Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    want = {}
    for i, text in documents(odd_dir).items():
        ids = np.array([*plain.encode(text, add_special_tokens=False).ids, 1], "<u4")
        for piece, start in enumerate(range(0, len(ids), 4096)):
            part = ids[start : start + 4096]
            want[i, piece] = (start, len(part), zlib.crc32(part.tobytes()))
    got = queries.packed_documents(spark, odd_dir).collect()
    assert {(r.doc_id, r.piece): (r.start, r.length, r.ids_crc32) for r in got} == want
    filled: dict[int, int] = defaultdict(int)
    for r in sorted(got, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == filled[r.sequence_id]
        filled[r.sequence_id] += r.length
    assert max(filled.values()) <= 4096
    assert len(filled) == token_packing.fewest_bins(np.array([r.length for r in got]), 4096)


def test_groups_with_room_exchange_pieces():
    sizes, counts = np.array([1004, 1034, 1044, 2058]), np.array([1200, 600, 600, 600])
    assert token_packing.pack_counts(sizes, counts, 4096)[1] == 1100
    assert token_packing.pack_certified(sizes, counts, 4096)[1:] == (900, True)
    choose = np.random.default_rng(5)
    for _ in range(60):
        sizes = np.unique(choose.integers(20, 101, choose.integers(1, 30)))
        counts = choose.integers(1, 40, len(sizes))
        runs, made, certified = token_packing.pack_certified(sizes, counts, 100)
        lengths, ranks = np.repeat(sizes, counts), np.concatenate([np.arange(n) for n in counts])
        bins, offsets = token_packing.places(runs, lengths, ranks)
        taken = np.concatenate([b * 100 + o + np.arange(n) for b, o, n in zip(bins, offsets, lengths, strict=True)])
        assert len(np.unique(taken)) == lengths.sum() and (offsets + lengths).max() <= 100
        assert made == len(np.unique(bins)) <= token_packing.pack(lengths, 100)[0].max() + 1
        assert certified == (made == token_packing.fewest_bins(sizes, 100, counts))


def test_secret_query(spark, odd_dir):
    kinds = {
        "assign": (r"""(?ai:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""", 1, 8),
        "access": (r"AKIA[A-Z0-9]+", 0, 16),
        "hex": (r"[0-9a-f]+", 0, 32),
    }
    want = {}
    for i, text in documents(odd_dir).items():
        spans = []
        for rank, (kind, (pattern, group, least)) in enumerate(kinds.items()):
            for m in re.finditer(pattern, text):
                if len(m[group]) >= least:
                    spans.append((m.start(), rank, kind, m.end()))
        listed = ",".join(f"{kind}:{start}:{end}" for start, _, kind, end in sorted(spans))
        counts = Counter(kind for _, _, kind, _ in spans)
        want[i] = (*(counts[kind] for kind in kinds), hashlib.sha256(listed.encode()).hexdigest())
    got = {r.doc_id: (r.n_assign, r.n_access, r.n_hex, r.base_sha256) for r in queries.documents_with_secrets(spark, odd_dir).collect()}
    assert sum(n for row in want.values() for n in row[:3]) > 0
    assert got == want


def test_rules_query(spark, odd_dir):
    want = {}
    for i, text in documents(odd_dir).items():
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        windows = Counter(tuple(words[k : k + 5]) for k in range(len(words) - 4))
        repeated = {k + j for k in range(len(words) - 4) if windows[tuple(words[k : k + 5])] > 1 for j in range(5)}
        failed = len(words) < 10 or 100 * len(repeated) > 20 * len(words)
        want[i] = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated), failed)
    got = {r.doc_id: r for r in queries.judged_documents(spark, odd_dir).collect()}
    measured = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed")
    assert {i: tuple(r[c] for c in measured) for i, r in got.items()} == want
    assert not any(r.kept and r.base_failed for r in got.values())


def test_quality_query_on_held_out_labels(spark, mid_dir):
    labels = pd.read_parquet(f"{mid_dir}/labels.parquet").set_index("doc_id").quality
    rows = queries.scored_documents(spark, mid_dir).toPandas()
    assert (rows.held_out == rows.doc_id.map(lambda i: zlib.crc32(str(i).encode()) % 5 == 0)).all()
    held = rows[rows.held_out & rows.doc_id.isin(labels.index)]
    truth = held.doc_id.map(labels)
    good, bad = held.score[truth == 1].to_numpy(), held.score[truth == 0].to_numpy()
    assert (good[:, None] > bad).mean() > 0.9
    assert (rows.predicted == (rows.score >= 0.3)).all()


def test_stages_keep_columns_and_take_odd_rows(spark, odd_dir):
    table = spark.read.parquet(f"{odd_dir}/documents.parquet")
    # Made-up rows: null, empty, blank, repeated and very long texts, and columns named like those used inside.
    rows = [(-1, None), (-2, ""), (-3, " \n"), (-4, "one two three"), (-4, "one two three"), (None, "x y z"), (-5, "long words " * 60_000)]
    odd = spark.createDataFrame([(i, text, "en", "s", len(text or "")) for i, text in rows], table.schema)
    docs = table.limit(150).union(odd).selectExpr("*", "1 as score", "2 as row", "3 as node", "4 as text_key", "5 as measures")
    for name, stage in corpus_pipeline.STAGES:
        for given in (docs, docs.limit(0)):
            result = stage(spark, given, odd_dir)
            n = result.count()
            if name == "packing":
                assert result.select("doc_id", "piece").count() >= given.count()
            else:
                assert result.columns == docs.columns and n <= given.count()
                assert name != "secrets" or n == given.count()
