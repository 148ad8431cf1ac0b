"""Quality of texts from rules that vote, weighed by how accurate they prove to be.

Every rule says good, bad or nothing about a text. No rule decides alone: the
votes of the whole corpus are counted by pattern, expectation-maximisation
estimates from the counts how often each rule is right, and a text's votes then
give its probability of being good.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from math import log

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_WHITE = b" \t\n\v\f\r"
_SYMBOLS = b"#*$%&|<>"
_CONTINUATION = bytes(range(0x80, 0xC0))

MEASURES = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, n_lines long, n_capitals long, n_marked_words long"

#: Rules: a name, a share between two measures, the share up to which a text is good and that from which it is bad.
RULES = (
    ("symbols", "n_symbols", "n_words", 0.05, 0.3),
    ("repeated_words", "n_repeat_words", "n_words", 0.1, 0.2),
    ("repeated_lines", "n_dup_lines", "n_lines", 0.1, 0.5),
    ("capitals", "n_capitals", "word_chars", 0.2, 0.5),
    ("marked_words", "n_marked_words", "n_words", 0.05, 0.3),
    ("long_words", "word_chars", "n_words", 9.0, 14.0),
)

#: Limits for how often a rule calls a good text bad, and a bad text bad. A rule is never worse than chance,
#: and no single vote outweighs all others.
FALSE_ALARMS, ALARMS = (0.01, 0.1), (0.2, 0.7)
#: Texts assumed good and bad before any is seen, and how often rules then call them bad.
PRIOR_GOOD, PRIOR_BAD, PRIOR_FALSE_ALARMS, PRIOR_ALARMS = 90.0, 10.0, 0.02, 0.4


def repeated_window_words(words: list[bytes], size: int = 5) -> int:
    """Words that lie in a window of ``size`` words found twice or more in the text."""
    if len(words) <= size:
        return 0
    known: dict[bytes, int] = {}
    ids = np.fromiter((known.setdefault(word, len(known)) for word in words), np.int64, len(words))
    if len(known) == len(words):
        return 0
    n = len(words) - size + 1
    windows, kinds = ids[:n], len(known)
    for k in range(1, size):
        if kinds * len(known) >= 2**62:
            windows = np.unique(windows, return_inverse=True)[1]
            kinds = n
        windows = windows * len(known) + ids[k : n + k]
        kinds *= len(known)
    _, inverse, counts = np.unique(windows, return_inverse=True, return_counts=True)
    repeated = counts[inverse] > 1
    covered = np.zeros(len(words) + 1, np.int64)
    covered[:n] += repeated
    covered[size : n + size] -= repeated
    return int((covered[:-1].cumsum() > 0).sum())


def measure(text: bytes | None) -> tuple[int, ...]:
    """The measures of one text, in the order of ``MEASURES``; all 0 without text."""
    text = text or b""
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip(_WHITE)]
    return (
        len(words),
        len(text.translate(None, _WHITE + _CONTINUATION)),
        len(text) - len(text.translate(None, _SYMBOLS)),
        len(lines) - len(set(lines)),
        repeated_window_words(words),
        len(lines),
        len(text) - len(text.translate(None, b"ABCDEFGHIJKLMNOPQRSTUVWXYZ")),
        sum(word[-1] in b"!#*$%&|<>" for word in words),
    )


def _measured(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
    names = [column.split()[0] for column in MEASURES.split(", ")]
    for batch in texts:
        yield pd.DataFrame([measure(text) for text in batch], columns=names, dtype="int64")


def measures_of(text_col: str) -> Column:
    """The measures of each text as one struct."""
    return F.pandas_udf(_measured, MEASURES)(F.col(text_col).cast("binary"))


def votes(measures: Column) -> list[Column]:
    """One column per rule: 1 for good, -1 for bad, 0 for no opinion (or nothing to judge)."""
    found = []
    for _, part, whole, good, bad in RULES:
        share = measures[part] / F.nullif(measures[whole], F.lit(0))
        found.append(F.when(share >= bad, -1).when(share <= good, 1).otherwise(0))
    return found


@dataclass(frozen=True)
class Accuracies:
    """The share of good texts; per rule, how often it calls a good text bad, and a bad one."""

    good: float
    false_alarms: np.ndarray
    alarms: np.ndarray

    def weights(self) -> tuple[float, np.ndarray, np.ndarray]:
        """Log-odds of a text being good: to begin with, for each rule's good vote and for its bad vote."""
        return (
            log(self.good / (1 - self.good)),
            np.log((1 - self.false_alarms) / (1 - self.alarms)),
            np.log(self.false_alarms / self.alarms),
        )


def estimate(patterns: np.ndarray, counts: np.ndarray, rounds: int = 100) -> Accuracies:
    """Expectation-maximisation over vote patterns (1 good, -1 bad, 0 none) and how many texts have each."""
    rules = patterns.shape[1]
    found = Accuracies(0.9, np.full(rules, PRIOR_FALSE_ALARMS), np.full(rules, PRIOR_ALARMS))
    for _ in range(rounds):
        start, for_good, for_bad = found.weights()
        chance = 1 / (1 + np.exp(-(start + (patterns == 1) @ for_good + (patterns == -1) @ for_bad)))
        good, bad = counts * chance, counts * (1 - chance)
        found = Accuracies(
            float(np.clip((good.sum() + PRIOR_GOOD) / (counts.sum() + PRIOR_GOOD + PRIOR_BAD), 0.5, 0.95)),
            ((good @ (patterns == -1) + PRIOR_GOOD * PRIOR_FALSE_ALARMS) / (good @ (patterns != 0) + PRIOR_GOOD)).clip(
                *FALSE_ALARMS
            ),
            ((bad @ (patterns == -1) + PRIOR_BAD * PRIOR_ALARMS) / (bad @ (patterns != 0) + PRIOR_BAD)).clip(*ALARMS),
        )
    return found


def judge(
    docs: DataFrame, text_col: str = "text", measures_col: str = "measures", chance_col: str = "good_chance"
) -> DataFrame:
    """``docs`` with the measures of each text and its probability of being good.

    Columns of these names are replaced. Null and empty texts have measures of 0,
    on which no rule votes, so they get the share of good texts in the corpus.
    """
    return weigh(docs.withColumn(measures_col, measures_of(text_col)), measures_col, chance_col)


def weigh(measured: DataFrame, measures_col: str = "measures", chance_col: str = "good_chance") -> DataFrame:
    """``measured``, a table with the measures of texts, with each one's probability of being good.

    The measures are read twice. Store them first where that takes little room; with whole texts beside
    them, measuring again is cheaper than a copy of the corpus. The driver receives the count of
    each vote pattern: 729 rows at most.
    """
    names = [rule[0] for rule in RULES]
    seen = (
        measured.select(*[vote.alias(name) for vote, name in zip(votes(F.col(measures_col)), names, strict=True)])
        .groupBy(*names)
        .count()
        .collect()
    )
    patterns = np.array([row[:-1] for row in seen], int).reshape(-1, len(RULES))
    start, for_good, for_bad = estimate(patterns, np.array([row[-1] for row in seen], float)).weights()
    score = F.lit(start)
    for vote, good, bad in zip(votes(F.col(measures_col)), for_good.tolist(), for_bad.tolist(), strict=True):
        score = score + F.when(vote == 1, good).when(vote == -1, bad).otherwise(0.0)
    return measured.withColumn(chance_col, 1 / (1 + F.exp(-score)))


def fails(measures: Column) -> Column:
    """Too short to judge (under 10 words) or over a fifth of it repeated, whatever the votes."""
    return (measures["n_words"] < 10) | (measures["n_repeat_words"] * 100 > measures["n_words"] * 20)


def good_texts(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` whose text is more likely good than bad and doesn't fail outright."""
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row")
    judged = judge(docs.select(row, F.col(text_col).alias("text")))
    return judged.where(~fails(F.col("measures")) & (F.col("good_chance") >= 0.5)).select("row.*")
