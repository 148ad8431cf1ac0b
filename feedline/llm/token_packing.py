"""Packing documents into fixed-length training sequences, with few and nearly full ones.

Documents are cut into pieces of at most one sequence, and the pieces of the whole
table are packed best-fit decreasing. Pieces of one length are interchangeable, so
the packing is worked out from the number of pieces of each length alone, which is
no more than one number per token of a sequence, however large the table. Each piece
then finds its place by its rank among the pieces of its length.

A lower bound from dual-feasible functions certifies the number of sequences. While there
is a gap, the groups of sequences with room left exchange their pieces and are packed again,
each longest piece with those others that fill its sequence best.
"""

from __future__ import annotations

import re
import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import tiktoken
import tokenizers
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedline.llm.staging import stored

_CACHED_WORDS, _LONGEST_CACHED = 500_000, 40

#: A piece, the partition that cut it, and its rank there among the pieces of its length.
PIECES = "doc_id string, piece int, start long, length long, ids_crc32 long, part int, rank long"


#: Letters that normalisation leaves as they are but for their case, with or without a final stop or comma.
_PLAIN = re.compile("([A-Za-zÀ-ÖØ-öø-ÿ]+)([.,]?)")
#: Stands for the end of a word; no plain word holds it.
_WORD_END = "\0"


class WordEncoder(dict):
    """Token ids of texts as little-endian 32-bit bytes.

    The tokenizer drops white space and looks at each stretch between it by
    itself, so stretches are encoded one by one and frequent ones remembered.
    Plain words go through the same vocabulary as ranks of byte pairs, which is
    several times faster; all other stretches go through the tokenizer itself.
    """

    def __init__(self, tokenizer_file: str):
        super().__init__()
        self.tokenizer = tokenizers.Tokenizer.from_file(tokenizer_file)
        # The vocabulary shows printable bytes as themselves and the others as characters from 256 on.
        printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
        shown = {chr(byte): byte for byte in printable}
        shown |= {chr(256 + i): byte for i, byte in enumerate(sorted({*range(256)} - printable))}
        ranks = {}
        for token, rank in self.tokenizer.get_vocab(with_added_tokens=False).items():
            ends = token.endswith("</w>") and token != "</w>"
            raw = bytes(shown[c] for c in (token[:-4] if ends else token))
            ranks.setdefault(raw + _WORD_END.encode() * ends, rank)
        self.plain = tiktoken.Encoding("plain-words", pat_str=".+", mergeable_ranks=ranks, special_tokens={})
        self.signs = {sign: self._ids(sign) for sign in (".", ",")} | {"": []}

    def _ids(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def __missing__(self, word: str) -> bytes:
        plain = _PLAIN.fullmatch(word)
        if plain:
            found = self.plain.encode_ordinary(plain[1].lower() + _WORD_END) + self.signs[plain[2]]
        else:
            found = self._ids(word)
        ids = np.array(found, "<u4").tobytes()
        if len(word) <= _LONGEST_CACHED:
            if len(self) >= _CACHED_WORDS:
                self.clear()
            self[word] = ids
        return ids

    def encode(self, text: str) -> bytes:
        return b"".join(map(self.__getitem__, text.replace("\n", " ").split(" ")))


@lru_cache(2)
def word_encoder(tokenizer_file: str) -> WordEncoder:
    """The encoder of a tokenizer file, built once in each Python worker."""
    return WordEncoder(tokenizer_file)


def pack(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Best-fit decreasing: the bin and the place in it of each length (at most ``capacity``)."""
    bins, places = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    open_bins: list[tuple[int, int]] = []  # room left and bin, by room
    made = 0
    for i in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[i])
        at = bisect_left(open_bins, (length, 0))
        if at < len(open_bins):
            room, bin_ = open_bins.pop(at)
        else:
            room, bin_ = capacity, made
            made += 1
        bins[i], places[i] = bin_, capacity - room
        if room > length:
            insort(open_bins, (room - length, bin_))
    return bins, places


def pack_counts(lengths: np.ndarray, counts: np.ndarray, capacity: int) -> tuple[np.ndarray, int]:
    """As many bins as ``pack`` makes, from how often each length occurs.

    Bins filled alike are handled as one range. A row of the result is a run of
    equal lengths: length, rank of the first one, first bin, how many go into each
    bin, and the place of the first in its bin. Rows are in order of length and rank.
    """
    runs: list[tuple[int, int, int, int, int]] = []
    open_bins: list[tuple[int, int, int]] = []  # room left, first bin and number of bins, by room
    made = 0
    for i in np.argsort(-lengths, kind="stable").tolist():
        length, left, rank = int(lengths[i]), int(counts[i]), 0
        while left:
            at = bisect_left(open_bins, (length, 0, 0))
            if at < len(open_bins):
                room, first, bins = open_bins.pop(at)
            else:
                room, first, bins = capacity, made, -(-left // (capacity // length))
                made += bins
            each = min(room // length, left)
            used = min(bins, left // each)
            runs.append((length, rank, first, each, capacity - room))
            if room > each * length:
                insort(open_bins, (room - each * length, first, used))
            if used < bins:
                insort(open_bins, (room, first + used, bins - used))
            rank, left = rank + used * each, left - used * each
    return np.array(sorted(runs), np.int64).reshape(-1, 5), made


#: Sequences filled alike: how often each length is in one of them, and how many there are.
Alike = tuple[dict[int, int], int]


def filled_alike(runs: np.ndarray, lengths: np.ndarray, counts: np.ndarray) -> list[Alike]:
    """The groups of bins that ``pack_counts`` filled alike."""
    after = np.append(runs[1:, 1], 0)
    last_of_length = np.append(runs[1:, 0] != runs[:-1, 0], True)
    pieces = np.where(last_of_length, counts[np.searchsorted(lengths, runs[:, 0])], after) - runs[:, 1]
    first, end = runs[:, 2], runs[:, 2] + pieces // runs[:, 3]
    bounds = np.unique(np.concatenate([first, end]))
    groups: list[dict[int, int]] = [{} for _ in bounds[1:]]
    for length, each, a, b in zip(runs[:, 0], runs[:, 3], *np.searchsorted(bounds, [first, end]), strict=True):
        for group in groups[a:b]:
            group[int(length)] = group.get(int(length), 0) + int(each)
    return list(zip(groups, np.diff(bounds).tolist(), strict=True))


def best_fill(room: int, left: dict[int, int]) -> dict[int, int]:
    """Lengths out of ``left`` (how many there are of each, longest first) that take up the most of ``room``."""
    reached, steps, full = 1, [], 1 << room  # a bit for each sum that some lengths have
    for length, n in left.items():
        n, share = min(n, room // length), 1
        while n and reached < full:
            taken = min(share, n)
            steps.append((reached, length, taken))
            reached |= reached << length * taken & 2 * full - 1
            n, share = n - taken, share * 2
        if reached >= full:
            break
    total, fill = reached.bit_length() - 1, {}
    for before, length, taken in reversed(steps):
        if not before >> total & 1:
            total -= length * taken
            fill[length] = fill.get(length, 0) + taken
    return fill


def exchange(left: dict[int, int], capacity: int) -> list[Alike]:
    """Pack lengths anew, the longest first, each with the others that fill its bin best."""
    left, groups = dict(sorted(left.items(), reverse=True)), []
    while left:
        longest = next(iter(left))
        left[longest] -= 1
        fill = best_fill(capacity - longest, left)
        left[longest] += 1
        fill[longest] = fill.get(longest, 0) + 1
        bins = min(left[length] // n for length, n in fill.items())
        groups.append((fill, bins))
        for length, n in fill.items():
            left[length] -= n * bins
            if not left[length]:
                del left[length]
    return groups


def runs_of(groups: list[Alike]) -> np.ndarray:
    """Groups of bins in the form of ``pack_counts``."""
    runs, ranks, first = [], {}, 0
    for fill, bins in groups:
        place = 0
        for length, each in sorted(fill.items(), reverse=True):
            rank = ranks.get(length, 0)
            runs.append((length, rank, first, each, place))
            ranks[length] = rank + each * bins
            place += length * each
        first += bins
    return np.array(sorted(runs), np.int64).reshape(-1, 5)


def pack_certified(lengths: np.ndarray, counts: np.ndarray, capacity: int) -> tuple[np.ndarray, int, bool]:
    """The runs and number of bins as of ``pack_counts``, and whether fewer are surely impossible.

    ``lengths`` are in order. First only bins with room exchange their lengths, then all.
    """
    runs, made = pack_counts(lengths, counts, capacity)
    fewest = fewest_bins(lengths, capacity, counts)
    for exchanging in ("those with room", "all"):
        if made == fewest:
            break
        kept, pool = [], {}
        for fill, bins in filled_alike(runs, lengths, counts):
            if exchanging != "all" and sum(length * n for length, n in fill.items()) == capacity:
                kept.append((fill, bins))
                continue
            for length, n in fill.items():
                pool[length] = pool.get(length, 0) + n * bins
        groups = kept + exchange(pool, capacity)
        if (bins := sum(n for _, n in groups)) < made:
            runs, made = runs_of(groups), bins
    return runs, made, made == fewest


def places(runs: np.ndarray, lengths: np.ndarray, ranks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The bin and the place in it of pieces given by length and rank, from the runs of ``pack_counts``."""
    bins, offsets = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    order = np.argsort(lengths, kind="stable")
    sizes, starts = np.unique(lengths[order], return_index=True)
    for size, rows in zip(sizes.tolist(), np.split(order, starts[1:]), strict=True):
        own = runs[slice(*np.searchsorted(runs[:, 0], [size, size + 1]))]
        _, first_rank, first_bin, each, offset = own[np.searchsorted(own[:, 1], ranks[rows], "right") - 1].T
        bins[rows] = first_bin + (ranks[rows] - first_rank) // each
        offsets[rows] = offset + (ranks[rows] - first_rank) % each * size
    return bins, offsets


def fewest_bins(lengths: np.ndarray, capacity: int, counts: np.ndarray | None = None) -> int:
    """A lower bound on the bins that the lengths need, the best of several dual-feasible functions.

    With ``counts``, each length (all different) occurs that often.

    With threshold ``t``, lengths over ``capacity - t`` count as a whole bin and
    those under ``t`` as nothing; with step ``k``, a length counts as the part of
    ``k`` that it surely takes. Each sum, rounded up, is a bound; so is the plain sum.
    """
    sizes, counts = np.unique(lengths, return_counts=True) if counts is None else (lengths, counts)
    best = -(-int((sizes * counts).sum()) // capacity)
    thresholds = np.unique(np.minimum(sizes, capacity - sizes))
    for t in thresholds[(thresholds > 0) & (thresholds <= capacity // 2)]:
        taken = np.where(sizes > capacity - t, capacity, np.where(sizes < t, 0, sizes))
        best = max(best, -(-int((taken * counts).sum()) // capacity))
    for k in range(1, 33):
        share = sizes * (k + 1)
        taken = np.where(share % capacity == 0, sizes * k, share // capacity * capacity)
        best = max(best, -(-int((taken * counts).sum()) // (capacity * k)))
    return best


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    capacity: int = 4096,
    end_id: int = 1,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """One row per piece of a document: where it lies in the document and in which sequence.

    ``doc_id, piece, start, length, ids_crc32`` describe the piece,
    ``sequence_id, offset`` its place, and ``certified`` tells that the table
    provably needs as many sequences as it got. A document is its
    token ids and ``end_id``, so an empty or null text has one token. Only
    documents over ``capacity`` are cut. Rows with null or repeated ids are
    packed like any other. Other columns of ``docs`` play no part.
    """
    end = np.array([end_id], "<u4").tobytes()

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder, seen = word_encoder(tokenizer_file), np.zeros(capacity + 1, np.int64)
        for rows in batches:
            pieces = []
            for row, text in enumerate(rows["text"]):
                ids = encoder.encode(text or "") + end
                for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[at : at + 4 * capacity]
                    pieces.append((row, piece, at // 4, len(part) // 4, zlib.crc32(part)))
            part = pd.DataFrame(pieces, columns=["row", "piece", "start", "length", "ids_crc32"])
            part.insert(0, "doc_id", rows["doc_id"].to_numpy()[part.pop("row").to_numpy(int)])
            lengths = part["length"].to_numpy(np.int64)
            ranks = seen[lengths] + part.groupby("length").cumcount().to_numpy(np.int64)
            seen += np.bincount(lengths, minlength=capacity + 1)
            yield part.assign(part=TaskContext.get().partitionId(), rank=ranks)

    texts = docs.select(F.col(id_col).cast("string").alias("doc_id"), F.col(text_col).alias("text"))
    pieces = stored(texts.mapInPandas(cut, PIECES), "pieces")
    by_part = pieces.groupBy("length", "part").count()
    # At most one row for each length up to the capacity.
    counted = by_part.groupBy("length").agg(F.sum("count").alias("count")).orderBy("length").collect()
    lengths, counts = np.array([(r["length"], r["count"]) for r in counted], np.int64).reshape(-1, 2).T
    runs, _, certified = pack_certified(lengths, counts, capacity)
    shared = docs.sparkSession.sparkContext.broadcast(runs)

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        bins, offsets = places(shared.value, length.to_numpy(np.int64), rank.to_numpy(np.int64))
        return pd.DataFrame({"sequence_id": bins, "offset": offsets})

    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    earlier = by_part.select("length", "part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("earlier"))
    return (
        pieces.join(earlier, ["length", "part"])
        .withColumn("place", place("length", F.col("rank") + F.col("earlier")))
        .select(
            F.col("doc_id").cast(docs.schema[id_col].dataType).alias("doc_id"),
            *("piece", "start", "length", "ids_crc32", "place.sequence_id", "place.offset"),
            F.lit(certified).alias("certified"),
        )
    )
