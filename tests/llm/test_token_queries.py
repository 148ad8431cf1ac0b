"""Queries that encode documents, compared with the tokenizers' own libraries."""

from __future__ import annotations

import base64
import hashlib
import os
import re
import time

import pandas as pd
import sentencepiece
import tiktoken

from feedline.llm import queries, token_counts, word_cache
from feedline.llm.piece_codec import round_trip


def tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def documents(folder: str) -> dict[int, str]:
    rows = pd.read_parquet(f"{folder}/documents.parquet", columns=["doc_id", "text"])
    return dict(zip(rows.doc_id.tolist(), rows.text.fillna(""), strict=True))


def test_pieces_match_the_library(spark, odd_dir):
    model = sentencepiece.SentencePieceProcessor(model_file=tokenizer("piece_bpe_32k.model"))
    got = queries.piece_round_trip(spark, odd_dir).collect()
    want = {}
    for i, text in documents(odd_dir).items():
        ids = model.encode(text, add_eos=True)
        want[i] = (len(ids), sha256(" ".join(map(str, ids))), sha256(model.decode(ids)))
    assert {r.doc_id: (r.n_tokens, r.ids_sha256, r.decoded_sha256) for r in got} == want


def test_round_trip_keeps_other_columns(spark):
    docs = spark.createDataFrame([(1, None, "x", 5), (1, "a  b", "y", 6)], "doc_id int, text string, decoded string, `a.b` int")
    got = round_trip(docs, tokenizer("piece_bpe_32k.model"))
    assert got.columns == ["doc_id", "text", "a.b", "piece_ids", "decoded"]
    assert sorted((r["a.b"], r.decoded) for r in got.collect()) == [(5, ""), (6, "a  b")]


def test_token_counts_match_the_library(spark, odd_dir):
    with open(tokenizer("byte_bpe_50k.tiktoken"), "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    whole = tiktoken.Encoding("plain", pat_str=token_counts.PATTERN, mergeable_ranks=ranks, special_tokens={})
    contacts = re.compile(r"[\w.+-]+@[\w-]+(?:\.[\w-]+)+|\+?\(?\d[\d ().-]{7,}\d")
    want = {}
    for i, text in documents(odd_dir).items():
        masked, n = contacts.subn("[contact]", text)
        want[i] = (len(whole.encode_ordinary(text)), n, len(whole.encode_ordinary(masked)), len(masked))
    got = queries.token_counts_without_contacts(spark, odd_dir).collect()
    assert {r.doc_id: (r.n_tokens, r.n_masked, r.n_tokens_masked, r.n_characters_masked) for r in got} == want


def test_a_word_of_a_million_characters(spark):
    # Made-up words: letters, digits and signs that an address or a number could start with.
    words = ["ab.-" * 250_000, "0f" * 500_000, "1(" + "-" * 1_000_000, "x@" + "y" * 1_000_000]
    started = time.monotonic()
    assert [queries.mask_contacts(word) for word in words] == [[]] * 4
    docs = spark.createDataFrame([(word,) for word in words], "text string")
    counted = token_counts.count_edited_tokens(docs, tokenizer("byte_bpe_50k.tiktoken"), queries.mask_contacts)
    assert counted.where("tokens = edited_tokens and tokens > 1000").count() == 4
    assert time.monotonic() - started < 40


def test_cache_stays_within_its_bytes():
    cache = word_cache.WordCache(len, most_bytes=200_000)
    for i in range(5_000):
        assert cache[f"word{i}"] == len(f"word{i}") and cache.bytes <= 200_000
    assert cache["x" * 100_000] == 100_000 and "x" * 100_000 not in cache and len(cache) > 1
