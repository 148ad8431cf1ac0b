"""The web archive, near-duplicate vectors and connected components, on rows made for the tests."""

from __future__ import annotations

import glob
import gzip
import hashlib

import numpy as np
from pyspark.sql import functions as F

from feedline.llm import components, vector_duplicates, web_archive
from feedline.llm.staging import look_up


def test_archive_returns_every_payload(spark, scratch_dir):
    long = "<p>é</p>" * 200
    rows = [(1, "u", long), (3, None, long), (2, "u\r\nx", long), (4, "v", "short"), (5, "v", "short"), (6, "w", None), (None, "n", long)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    web_archive.write_archive(pages, f"{scratch_dir}/archive")
    assert spark.read.parquet(f"{scratch_dir}/archive/payloads").count() == 3
    records = web_archive.read_archive(spark, f"{scratch_dir}/archive").withColumns(
        {"type": web_archive.header_field("WARC-Type"), "of": web_archive.header_field("WARC-Refers-To")}
    )
    found = sorted((bytes(r.payload).decode(), r.type, r.of or "") for r in records.collect())
    revisit = (long, "revisit", "<urn:page:3>")
    assert found == sorted([(long, "response", ""), *[revisit] * 3, *[("short", "response", "")] * 2, ("", "response", "")])

    web_archive.write_warc(records, f"{scratch_dir}/warc")
    read = 0
    for path in glob.glob(f"{scratch_dir}/warc/*.gz"):
        rest = gzip.open(path).read()
        while rest:
            header, rest = rest.split(b"\r\n\r\n", 1)
            fields = dict(line.split(b": ", 1) for line in header.split(b"\r\n")[1:])
            size = int(fields[b"Content-Length"])
            if fields[b"WARC-Type"] == b"response":
                assert fields[b"WARC-Payload-Digest"] == b"sha1:" + hashlib.sha1(rest[:size]).hexdigest().encode()
            assert rest[size : size + 4] == b"\r\n\r\n"
            rest, read = rest[size + 4 :], read + 1
    assert read == len(rows)


def test_vectors_match_all_pairs(spark):
    random = np.random.default_rng(4)
    centres = random.normal(size=(12, 24))
    vectors = [(centres[i % 12] + random.normal(size=24) * 0.15 * (i % 4)).tolist() for i in range(240)]
    rows = [(i, v, i % 2) for i, v in enumerate(vectors)] + [(300 + i, vectors[0], 0) for i in range(5)]
    rows += [(400, None, 0), (401, [0.0] * 24, 0), (402, vectors[0], None), (403, [float("nan")] * 24, 0), (404, [None, 1.0], 0)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    got = {r.vec_id: (r.n_links, r.component_id) for r in vector_duplicates.vector_groups(table).collect()}
    sound = [r for r in rows if r[0] < 400]
    unit = np.array([r[1] for r in sound])
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    labels = np.array([r[2] for r in sound])
    linked = (unit @ unit.T >= 0.93) & (labels[:, None] == labels)
    np.fill_diagonal(linked, False)
    least = components.local_components(*np.nonzero(linked), len(sound))
    want = {r[0]: (int(linked[i].sum()), sound[least[i]][0]) for i, r in enumerate(sound)}
    assert got == want | {i: (0, i) for i in range(400, 405)}
    assert vector_duplicates.vector_groups(table.limit(0)).count() == 0


def test_frequent_keys_are_looked_up_like_others(spark):
    keys = [1] * 60 + [2] * 30 + [None] * 20 + list(range(3, 13))
    rows = spark.createDataFrame(list(enumerate(keys)), "id long, k long")
    known = spark.createDataFrame([(k, keys.count(k), f"name {k}") for k in range(1, 12)], "k long, copies long, name string")
    for frequent_keys in (1, 3, 1000):
        got = {r.id: r.name for r in look_up(rows, known, "k", frequent_keys=frequent_keys).collect()}
        assert got == {i: None if k in (None, 12) else f"name {k}" for i, k in enumerate(keys)}
        assert look_up(rows, known, "k", frequent_keys=frequent_keys).count() == len(keys)
    assert look_up(rows, known.limit(0), "k").where("name is null").count() == len(keys)


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(300)] + [(1000, 1000 + i) for i in range(50)] + [(5000, 5000), (None, 7)]
    found = components.connected_components(spark.createDataFrame(links, "a long, b long"))
    groups = found.groupBy("component").agg(F.min("node").alias("least"), F.count("*").alias("n")).collect()
    assert {(g.least, g.n) for g in groups} == {(0, 301), (1000, 50)}
