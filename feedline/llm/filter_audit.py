"""What each of several text filters removes, in every order in which they could run.

Documents that fail the same filters behave alike, so they are counted by the set of
filters that they fail. The survivors of every subset of filters come from one walk
in which neighbouring subsets differ by one filter: each set of failures keeps how many
active filters it fails, and survives while that is none. What a filter removes at
any place of any order is the difference between two of these states.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedline.llm.staging import stored

FILTERS = "ABCDE"
_SIGNS, _CAPITALS = b"#$%&*|", bytes(range(ord("A"), ord("Z") + 1))
_COPY = 1 << FILTERS.index("E")

STEPS = (
    "part string, filter_order string, step int, kept long, removed long, redundant long, "
    "unique_fails long, good_lost long, toxic_lost long, shapley long"
)


def text_failures(text: str) -> int:
    """The filters that a text fails by itself, as bits.

    A: under 50 words. B: under 65 % of its words differ. C: over 5 % capitals.
    D: a sign that prose rarely has.
    """
    raw = text.encode()
    words = raw.split()
    failed = (
        len(words) < 50,
        100 * len(set(words)) < 65 * len(words),
        100 * (len(raw) - len(raw.translate(None, _CAPITALS))) > 5 * len(text),
        len(raw) > len(raw.translate(None, _SIGNS)),
    )
    return sum(fails << i for i, fails in enumerate(failed))


def surviving(masks: np.ndarray, counts: np.ndarray, filters: int) -> np.ndarray:
    """What is left of each column of ``counts`` under every subset of filters.

    ``masks`` has the filters that a row of ``counts`` fails; the row of the result is the subset.
    """
    states = np.zeros((1 << filters, counts.shape[1]), np.int64)
    failures, active, left = np.zeros(len(masks), np.int64), 0, counts.sum(axis=0)
    states[0] = left
    for step in range(1, 1 << filters):
        toggled = (step & -step).bit_length() - 1  # the one bit in which neighbouring Gray codes differ
        fails = masks >> toggled & 1 == 1
        active ^= 1 << toggled
        if active >> toggled & 1:
            left = left - counts[fails & (failures == 0)].sum(axis=0)
            failures[fails] += 1
        else:
            failures[fails] -= 1
            left = left + counts[fails & (failures == 0)].sum(axis=0)
        states[active] = left
    return states


def steps_of_orders(part: str, masks: np.ndarray, counts: np.ndarray) -> pd.DataFrame:
    """One row for each order of the filters and each step in it; ``counts`` are rows, good ones, toxic ones."""
    n = len(FILTERS)
    states = surviving(masks, counts, n)
    everything = (1 << n) - 1
    rows, shapley = [], [0] * n
    for order in permutations(range(n)):
        before = 0
        for step, i in enumerate(order, 1):
            after = before | 1 << i
            lost = states[before] - states[after]
            fails = states[0, 0] - states[1 << i, 0]
            alone = states[everything ^ 1 << i, 0] - states[everything, 0]
            shapley[i] += int(lost[0])
            name = "".join(FILTERS[j] for j in order)
            rows.append((part, name, step, states[after, 0], lost[0], fails - lost[0], alone, lost[1], lost[2], i))
            before = after
    steps = pd.DataFrame(rows, columns=[field.split()[0] for field in STEPS.split(", ")])
    return steps.assign(shapley=steps["shapley"].map(shapley.__getitem__))


def audit_filters(
    docs: DataFrame, labels: DataFrame, part_col: str = "source", id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``STEPS``: for every part of ``docs``, every order of the filters and every step, what happens there.

    ``kept`` and ``removed`` count documents after and at the step. ``redundant`` ones fail
    its filter but were removed earlier, ``unique_fails`` fail this filter only;
    ``good_lost`` and ``toxic_lost`` are the labelled ones removed. ``shapley`` is what the
    filter removes, summed over all orders. Filter E finds texts that a row with a
    smaller id has as well, in any part.

    A null text is an empty one, a null part has the name of an empty one. Rows with a null
    id come last and have no labels. Of rows with the same id and text, one is no copy.
    Of several labels of a document, any that says good or toxic counts. Other columns play no part.
    """

    @F.pandas_udf("failed int, digest binary")
    def examine(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in texts:
            found = [(text_failures(text), hashlib.sha256(text.encode()).digest()) for text in batch.fillna("")]
            yield pd.DataFrame(found, columns=["failed", "digest"])

    def marked(column: str) -> Column:
        return F.max(F.coalesce(F.col(column) == 1, F.lit(False)).cast("long")).alias(column)

    known = labels.where("doc_id is not null").groupBy("doc_id").agg(marked("quality"), marked("toxic"))
    examined = docs.select(
        F.col(id_col).alias("doc_id"),
        F.coalesce(F.col(part_col).cast("string"), F.lit("")).alias("part"),
        examine(F.col(text_col)).alias("text"),
    ).select("doc_id", "part", "text.failed", "text.digest")
    labelled = examined.join(known, "doc_id", "left").fillna(0, ["quality", "toxic"])

    # Copies come together as counts, so a text of very many copies is one row for each task and part.
    text = ("digest", "failed")
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "part", "quality", "toxic")).alias("first")
    counts = [F.count("*").alias("n"), *[F.sum(c).alias(c) for c in ("quality", "toxic")]]
    texts = stored(labelled.groupBy(*text, "part").agg(*counts, first), "texts")
    firsts = texts.groupBy(*text).agg(F.min("first").alias("first")).select("failed", "first.*")
    # All rows count as copies, then the first row of each text moves to those that are none.
    copied = F.col("failed").bitwiseOR(F.lit(_COPY)).alias("failed")
    cells = (
        texts.select("part", copied, "n", "quality", "toxic")
        .union(firsts.select("part", copied, F.lit(-1), -F.col("quality"), -F.col("toxic")))
        .union(firsts.select("part", "failed", F.lit(1), "quality", "toxic"))
        .groupBy("part", "failed")
        .agg(*[F.sum(c).alias(c) for c in ("n", "quality", "toxic")])
    )

    def steps(key: tuple[str], cells: pd.DataFrame) -> pd.DataFrame:
        return steps_of_orders(key[0], cells["failed"].to_numpy(), cells[["n", "quality", "toxic"]].to_numpy())

    return cells.groupBy("part").applyInPandas(steps, STEPS)  # at most 32 rows a part
