"""Drawing the documents that are most like a target text collection.

Every text is a bag of hashed features, its runs of one to three words. How much
more frequent a bucket of features is in the target than in the documents gives the
bucket's gain, and the gains of a document's features add up to its weight. Weights with
random noise of the right shape turn a draw without replacement, in proportion to
the likelihood ratio, into taking the highest scores.

The lowest score drawn is found by halving the range of scores, with exact counts
over the stored scores, so that no sort of all documents is needed. Only the rows drawn are
sorted, by range, for their ranks.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedline.llm.staging import stored
from feedline.operators.reports import rank_in_order

BUCKETS = 10_000
#: Halvings of the range that one pass over the scores decides.
_HALVINGS = 4

# ASCII letters in lower case, digits and all other characters are parts of words; other ASCII characters part them.
_WORD_BYTES = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)).lower()


def text_words(text: str | None) -> list[bytes]:
    """The lower-case words of a text in UTF-8."""
    return (text or "").encode().translate(_WORD_BYTES).split()


def feature_buckets(words: list[bytes]) -> np.ndarray:
    """The bucket of every run of one to three words, by the checksum of its words with a space between."""
    later = [b" " + word for word in words[1:]]
    # A checksum goes on from that of the run's first words.
    single = list(map(crc32, words))
    double = list(map(crc32, later, single))
    triple = list(map(crc32, later[1:], double))
    return np.array(single + double + triple, np.int64) % BUCKETS


def bucket_counts(texts: DataFrame, text_col: str = "text") -> np.ndarray:
    """How many features of all texts fall into each bucket."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for text in batch["text"]:
                counts += np.bincount(feature_buckets(text_words(text)), minlength=BUCKETS)
        yield pd.DataFrame({"bucket": np.arange(BUCKETS), "n": counts})[counts > 0]

    found = texts.select(F.col(text_col).alias("text")).mapInPandas(count, "bucket int, n long")
    counts = np.zeros(BUCKETS, np.int64)
    for row in found.groupBy("bucket").agg(F.sum("n").alias("n")).collect():  # at most one row a bucket
        counts[row["bucket"]] = row["n"]
    return counts


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the logarithm of how much likelier a bucket is in the target, each count raised by one."""
    all_source, all_target = float(source.sum() + BUCKETS), float(target.sum() + BUCKETS)
    return np.array(
        [
            math.floor(1000 * math.log((t + 1.0) * all_source / ((s + 1.0) * all_target)))
            for s, t in zip(source.tolist(), target.tolist(), strict=True)
        ],
        np.int64,
    )


def _noise(id_col: str, seed: int) -> Column:
    """Gumbel noise in thousandths, fixed by the seed and the id."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.col(id_col).cast("string")), 256)
    part = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296
    return F.floor(-1000 * F.log(-F.log(part)))


def highest_cut(rows: DataFrame, column: str, wanted: int) -> int | None:
    """The largest integer that at least ``wanted`` values of a column reach, None if there are too few.

    Each pass counts, exactly, how many values reach the cuts of the next few halvings.
    """
    low, high, n = rows.agg(F.min(column), F.max(column), F.count(column)).first()
    if n < max(wanted, 1):
        return None
    while low < high:  # the answer lies from low to high
        step = max(1, (high - low + 1) >> _HALVINGS)
        cuts = list(range(low + step, high + 1, step))
        reached = rows.agg(*[F.count_if(F.col(column) >= F.lit(cut)).alias(f"c{i}") for i, cut in enumerate(cuts)]).first()
        enough = sum(count >= wanted for count in reached)
        low, high = ([low] + cuts)[enough], ([*cuts, high + 1])[enough] - 1
    return low


def draw_like_target(
    docs: DataFrame,
    target: DataFrame,
    percent: int = 5,
    least_words: int = 20,
    seed: int = 42,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """``docs`` without its text, with ``n_words, n_features, weight, score`` and ``rank``.

    ``percent`` of the documents with ``least_words`` or more are drawn, those of the
    highest scores, and equal scores by the smaller id; they have ranks from 1, all
    others a null rank. Ids are integers. A null text has no words. A row with a null id
    has no score and is neither drawn nor counted; of rows with equal id and score,
    any may be drawn first. Columns of ``docs`` with the names of new ones are replaced.
    """
    gains = bucket_gains(bucket_counts(docs, text_col), bucket_counts(target))

    @F.pandas_udf("n_words long, n_features long, weight long")
    def weigh(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in texts:
            rows = []
            for text in batch:
                words = text_words(text)
                buckets = feature_buckets(words)
                rows.append((len(words), len(buckets), int(gains[buckets].sum())))
            yield pd.DataFrame(rows, columns=["n_words", "n_features", "weight"])

    new = ("n_words", "n_features", "weight", "score", "rank")
    kept = [F.col(f"`{c}`") for c in docs.columns if c not in (*new, text_col)]
    weighed = docs.select(*kept, weigh(F.col(text_col)).alias("_weighed")).select(*kept, "_weighed.*")
    scored = stored(weighed.withColumn("score", F.col("weight") + _noise(id_col, seed)), "scores")

    able = scored.where((F.col("n_words") >= least_words) & F.col("score").isNotNull())
    wanted = able.count() * percent // 100
    no_rank = F.lit(None).cast("long")
    lowest = highest_cut(able, "score", wanted) if wanted else None
    if lowest is None:
        return scored.withColumn("rank", no_rank)
    # Of those with the lowest score, the smallest ids fill what is left.
    tied = able.where(F.col("score") == lowest).select((-F.col(id_col).cast("long")).alias("id"))
    left = wanted - able.where(F.col("score") > lowest).count()
    last_id = -highest_cut(tied, "id", left)
    drawn = (F.col("n_words") >= least_words) & (
        (F.col("score") > lowest) | ((F.col("score") == lowest) & (F.col(id_col) <= last_id))
    )
    ranked = rank_in_order(scored.where(drawn), [F.desc("score"), F.asc(id_col)])
    rank = F.when(F.col("rank") <= wanted, F.col("rank").cast("long"))
    others = scored.where(~F.coalesce(drawn, F.lit(False))).withColumn("rank", no_rank)
    return others.unionByName(ranked.withColumn("rank", rank))
