"""Fingerprints that stay alike when a text is edited.

A rolling hash over eight bytes cuts a text where its leading bits are zero. Cuts
depend on the bytes around them alone, so an edit changes only the chunks that it
touches. The length of the text sets the block size, a power of two, for about 64 to
128 chunks. A fingerprint names that size and holds a signature of the chunks, two
letters each, at that size and at its double. Texts of about equal length thus share a
block size, and the edit distance of the signatures tells how alike the texts are.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedline.llm.staging import stored

CHUNKS = 128
#: A text whose repeated lines cut more often than this has a larger block size.
MOST_CUTS = 4 * CHUNKS
#: One of few different words, which cut less often than this, has a smaller block size.
LEAST_CUTS = CHUNKS // 8
_WINDOW = 8
#: Bytes hashed at a time, so that very long texts need little memory.
_BLOCK = 1 << 20
_FACTOR = 0x9E3779B1
_LETTERS = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789-_"
_PAIRS = [a + b for a in _LETTERS for b in _LETTERS]


def _rolling(data: np.ndarray) -> np.ndarray:
    """A 32-bit hash of every eight neighbouring bytes."""
    found, factor = data.astype(np.uint32) + np.uint32(1), _FACTOR
    for width in (1, 2, 4):
        found = found[:-width] * np.uint32(factor) + found[width:]
        factor = factor * factor & 0xFFFFFFFF
    return (found ^ found >> np.uint32(15)) * np.uint32(_FACTOR)


def _blocks(raw: bytes) -> Iterator[tuple[int, np.ndarray]]:
    """Where each block of a text starts, and its rolling hashes."""
    for start in range(0, max(len(raw) - _WINDOW + 1, 0), _BLOCK):
        yield start, _rolling(np.frombuffer(raw, np.uint8, min(_BLOCK + _WINDOW - 1, len(raw) - start), start))


def _places(raw: bytes, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The cuts at a block size, and their hashes."""
    places, hashes = [np.zeros(0, np.int64)], [np.zeros(0, np.uint32)]
    for start, block in _blocks(raw):
        at = np.flatnonzero(block < 1 << 32 - size) if size else np.arange(len(block))
        places.append(at + start + _WINDOW)
        hashes.append(block[at])
    return np.concatenate(places), np.concatenate(hashes)


def _smaller_size(raw: bytes, size: int) -> int:
    """The next smaller block size with enough cuts, or ``size`` if that has too many or there is none."""
    counts = np.zeros(size, np.int64)
    for _, block in _blocks(raw):
        counts[1:] += [np.count_nonzero(block < 1 << 32 - smaller) for smaller in range(1, size)]
    enough = np.flatnonzero(counts >= LEAST_CUTS)
    return int(enough[-1]) if len(enough) and counts[enough[-1]] <= MOST_CUTS else size


def _cuts(raw: bytes) -> tuple[int, np.ndarray, np.ndarray]:
    """The exponent of the block size, the places of the cuts there, and which of them stay at double the size."""
    size = (len(raw) // CHUNKS).bit_length()
    places, hashes = _places(raw, size)
    if size and len(places) < LEAST_CUTS:
        size = _smaller_size(raw, size)
        places, hashes = _places(raw, size)
    while len(places) > MOST_CUTS:
        size += 1
        stay = hashes < 1 << 32 - size if size <= 32 else np.zeros(len(places), bool)
        places, hashes = places[stay], hashes[stay]
    return size, places, hashes < 1 << max(31 - size, 0)


def _signature(raw: bytes, cuts: list[int]) -> str:
    # A chunk is hashed with the bytes that its cut depends on, so that even chunks of one byte are told apart.
    bounds = [0, *cuts, *([len(raw)] if not cuts or cuts[-1] < len(raw) else [])]
    return "".join(_PAIRS[crc32(raw[max(0, a - _WINDOW + 1) : b]) >> 20] for a, b in zip(bounds, bounds[1:], strict=False))


def fingerprint(text: str | None) -> str:
    """``size:signature:signature at double the size``; a null text is an empty one."""
    raw = (text or "").encode()
    size, places, stay = _cuts(raw)
    return f"{size}:{_signature(raw, places.tolist())}:{_signature(raw, places[stay].tolist())}"


def _common(a: list[str], b: list[str]) -> int:
    """The length of the longest common subsequence, one bit for each item of ``a``."""
    where: dict[str, int] = {}
    for i, item in enumerate(a):
        where[item] = where.get(item, 0) | 1 << i
    full = (1 << len(a)) - 1
    left = full
    for item in b:
        if item in where:
            met = left & where[item]
            left = (left + met | left - met) & full
    return len(a) - left.bit_count()


def likeness(a: str, b: str) -> float:
    """From 0 for no common chunk to 1 for equal fingerprints.

    It is 1 less the edit distance (chunks removed and added) as a part of all chunks, at
    the block size that both have; without one, the texts differ too much in length, which gives 0.
    Texts that repeat one word over and over have too few different chunks for a fair value.
    """
    if a == b:
        return 1.0
    (size_a, *signs_a), (size_b, *signs_b) = a.split(":"), b.split(":")
    best = 0.0
    for i, j in ((0, 0), (0, 1), (1, 0), (1, 1)):
        if int(size_a) + i == int(size_b) + j:
            chunks = [[s[k : k + 2] for k in range(0, len(s), 2)] for s in (signs_a[i], signs_b[j])]
            total = sum(map(len, chunks))
            best = max(best, 2 * _common(*chunks) / total if total else 0.0)
    return best


def fingerprint_texts(docs: DataFrame, text_col: str = "text", fingerprint_col: str = "fingerprint") -> DataFrame:
    """``docs`` with the fingerprint of each whole text; a column of that name is replaced."""

    @F.pandas_udf("string")
    def found(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            yield batch.map(fingerprint, na_action=None)

    return docs.withColumn(fingerprint_col, found(F.col(text_col)))


def likeness_of(a: Column, b: Column) -> Column:
    """The likeness of two columns of fingerprints, null where either is null."""

    @F.pandas_udf("double")
    def found(pairs: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        for left, right in pairs:
            yield pd.Series(
                [None if x is None or y is None else likeness(x, y) for x, y in zip(left, right, strict=True)], dtype=float
            )

    return found(a, b)


def splice(text: str, following: str) -> str:
    """``text`` with its last quarter replaced by as many characters from the start of the following text."""
    cut = len(text) // 4
    return text[: len(text) - cut] + following[:cut]


EDITED = (
    "n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
    "near_edited double, near_next double"
)


def _compared(text: str, mark: str, following: str, next_mark: str) -> tuple:
    edited = splice(text, following)
    edited_mark = fingerprint(edited)
    digest = hashlib.sha256(edited.encode()).hexdigest()
    return len(text), digest, mark, edited_mark, likeness(mark, edited_mark), likeness(mark, next_mark)


def fingerprint_edits(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """How well fingerprints tell an edited text from another one: the id and ``EDITED`` for each row.

    Each text is compared with its ``splice`` with the next text, and with that next text
    itself. Next is by ascending id, null ids first; the last text is followed by the first.
    Rows with equal ids follow each other in any order. A null text is an empty one.

    The texts are sorted by ranges of ids and read in one stream for each range. The first and
    last text of a range are kept besides, to compare the last with the first of the next range.
    """
    id_type = docs.schema[id_col].dataType.simpleString()
    columns = ["doc_id", *[field.split()[0] for field in EDITED.split(", ")], "range", "edge", "text"]

    def stream(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        part, before = TaskContext.get().partitionId(), None
        no_result = (None,) * 6
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"], strict=True):
                text = text or ""
                mark = fingerprint(text)
                if before is None:
                    rows.append((doc_id, *no_result, part, "first", text))
                else:
                    rows.append((before[0], *_compared(*before[1:], text, mark), part, None, None))
                before = doc_id, text, mark
            yield pd.DataFrame(rows, columns=columns)
        if before is not None:
            yield pd.DataFrame([(before[0], *no_result, part, "last", before[1])], columns=columns)

    def join_ranges(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [
                (doc_id, *_compared(text, fingerprint(text), following, fingerprint(following)))
                for doc_id, text, following in zip(batch["doc_id"], batch["text"], batch["following"], strict=True)
            ]
            yield pd.DataFrame(rows, columns=columns[:-3])

    ids = F.col(id_col).cast("string").alias("doc_id")
    in_order = docs.repartitionByRange(F.col(id_col)).sortWithinPartitions(id_col).select(ids, F.col(text_col).alias("text"))
    found = stored(in_order.mapInPandas(stream, f"doc_id string, {EDITED}, range int, edge string, text string"), "edits")

    # Two rows for each range of ids, however many documents there are.
    firsts, lasts = (found.where(F.col("edge") == edge).select("doc_id", "range", "text") for edge in ("first", "last"))
    ranges = sorted(row["range"] for row in firsts.select("range").collect())
    following = docs.sparkSession.createDataFrame(
        list(zip(ranges, ranges[1:] + ranges[:1], strict=True)), "range int, next_range int"
    )
    next_texts = firsts.select(F.col("range").alias("next_range"), F.col("text").alias("following"))
    edges = lasts.join(following, "range").join(next_texts, "next_range").select("doc_id", "text", "following")
    whole = found.where("edge is null").select(*columns[:-3])
    return whole.union(edges.mapInPandas(join_ranges, f"doc_id string, {EDITED}")).withColumn(
        "doc_id", F.col("doc_id").cast(id_type)
    )
