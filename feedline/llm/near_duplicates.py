"""Near-duplicate documents through SetSketch registers of their word shingles.

A document is the set of its word shingles. Its sketch has one register per
hash function: the smallest hash over the set, read as an exponential variable
and truncated to a power of ``BASE``. Registers of a union are the register-wise
maximum, two registers are equal with a probability near the Jaccard similarity,
and together they give the likelihood of any similarity.

The steps, for documents with the same set taken as one:

1. Registers are banded; documents that share a band meet in a bucket.
2. Each document is compared with one hub of each of its buckets, so a group of
   near copies costs as many comparisons as it has members.
   Pairs whose registers make the threshold very unlikely are dropped, the rest
   confirmed on the full sets of shingles.
3. Where the documents around a hub still form several components, those outside
   the largest one are compared with all others there, so no link is lost to the
   choice of hubs. This happens within tasks, which return links, not pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedline.llm.components import connected_components
from feedline.llm.staging import look_up, stored

#: Registers of a sketch, the base and the rate of their scale.
REGISTERS, BASE, RATE = 128, 1.001, 20.0
#: Bands times rows use the first registers; at similarity 0.8, three pairs in a million share no band.
BANDS, BAND_ROWS = 24, 4
#: Pairs are dropped if the threshold is this much less likely (in log) than the best estimate.
UNLIKELY = 14.0
#: Documents around a hub that a task compares at most with as many others, and the shingles that these have on average.
SLICE, SLICE_SHINGLES = 2048, 4_000_000

_MIX = np.uint64(0x9E3779B97F4A7C15)
_SEEDS = np.random.default_rng(20_260_101).integers(1, 2**63, REGISTERS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


@dataclass(frozen=True)
class Likeness:
    """What counts as a near duplicate: shingles of ``words`` words, ``percent`` of the union shared."""

    words: int = 5
    percent: int = 80


def shingle_set(text: bytes | None, words: int) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the text's word shingles.

    ASCII letters are lower-cased; words are what ASCII white space separates.
    A text with fewer words gives one shingle of them all, one without words none.
    """
    found = text.lower().split() if text else []
    if not found:
        return np.empty(0, np.uint64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, found), np.uint64, len(found))
    size = min(words, len(found))
    mixed = np.full(len(found) - size + 1, size, np.uint64)
    for k in range(size):
        mixed = (mixed ^ hashes[k : len(found) - size + 1 + k]) * _MIX
        mixed ^= mixed >> np.uint64(29)
    mixed.sort()
    return mixed[np.append(True, mixed[1:] != mixed[:-1])]


def sketch(shingles: np.ndarray) -> np.ndarray:
    """SetSketch registers of a set of shingle hashes, 0 for an empty set."""
    if not len(shingles):
        return np.zeros(REGISTERS, np.uint16)
    least = np.full(REGISTERS, np.iinfo(np.uint64).max)
    # Products of this many shingles stay in the processor's cache.
    for at in range(0, len(shingles), 256):
        part = shingles[at : at + 256, None] * _SEEDS
        least = np.minimum(least, part.min(axis=0))
    exponential = -np.log1p(-(least.astype(float) + 0.5) / 2.0**64) / RATE
    return np.clip(np.floor(1 - np.log(exponential) / np.log(BASE)), 0, 65_535).astype(np.uint16)


def merged(one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """The sketch of the union of two sets."""
    return np.maximum(one, other)


def log_likelihoods(
    left: np.ndarray, right: np.ndarray, n_left: np.ndarray, n_right: np.ndarray, similarity: np.ndarray
) -> np.ndarray:
    """Log-likelihood of each Jaccard similarity, from the registers and sizes of pairs of sets.

    Rows are pairs, columns the given similarities; impossible ones (the sizes
    differ too much) are taken at the largest possible similarity.
    """
    above, below = (left > right).sum(1)[:, None], (left < right).sum(1)[:, None]
    u = (n_left / (n_left + n_right))[:, None]
    j = np.minimum(similarity[None, :], np.minimum(u / (1 - u), (1 - u) / u))

    def chance(x):
        return -np.log1p(-np.clip(x, 1e-9, 1) * (BASE - 1) / BASE) / np.log(BASE)

    up, down = chance(u - (1 - u) * j), chance(1 - u - u * j)
    same = np.clip(1 - up - down, 1e-9, 1)
    return above * np.log(up) + below * np.log(down) + (left.shape[1] - above - below) * np.log(same)


def _sketched(texts: pd.DataFrame, words: int) -> pd.DataFrame:
    rows = []
    for text in texts["text"]:
        found = shingle_set(text, words)
        if len(found):
            node = xxhash.xxh3_64_intdigest(found.tobytes()) - 2**63
            rows.append((node, len(found), sketch(found).tobytes()))
        else:
            rows.append((None, 0, None))
    out = pd.DataFrame(rows, columns=["node", "n_shingles", "registers"], dtype=object)
    return pd.concat([texts[["doc_id", "row_key"]].reset_index(drop=True), out], axis=1)


def _bands() -> Column:
    def band(i: Column) -> Column:
        return F.xxhash64(i, F.substring(F.col("registers"), i * (2 * BAND_ROWS) + 1, F.lit(2 * BAND_ROWS)))

    return F.transform(F.sequence(F.lit(0), F.lit(BANDS - 1)), band)


def _likely(pairs: DataFrame, sets: DataFrame, like: Likeness) -> DataFrame:
    """Pairs whose registers don't rule out the threshold."""
    grid = np.linspace(0, 1, 101)

    def choose(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            if not len(rows):
                continue
            left, right = (
                np.frombuffer(b"".join(rows[c]), np.uint16).reshape(-1, REGISTERS) for c in ("reg_a", "reg_b")
            )
            sizes = [rows[c].to_numpy(float) for c in ("n_a", "n_b")]
            fit = log_likelihoods(left, right, *sizes, grid)
            good = fit[:, grid >= like.percent / 100 - 1e-9].max(1) >= fit.max(1) - UNLIKELY
            yield rows.loc[good, ["a", "b"]]

    side = [
        sets.select(
            F.col("node").alias(c), F.col("n_shingles").alias(f"n_{c}"), F.col("registers").alias(f"reg_{c}")
        )
        for c in ("a", "b")
    ]
    sized = pairs.join(side[0], "a").join(side[1], "b")
    possible = sized.where(F.least("n_a", "n_b") * 100 >= F.greatest("n_a", "n_b") * like.percent)
    return possible.mapInPandas(choose, "a long, b long")


def _texts(nodes: DataFrame, sets: DataFrame, documents: DataFrame) -> DataFrame:
    """``node, text`` with one text for each of the sets named."""
    wanted = nodes.distinct().join(sets, "node").select("node", F.col("first.row_key").alias("row_key"))
    return documents.join(wanted, "row_key").select("node", "text").dropDuplicates(["node"])


def _confirmed(pairs: DataFrame, sets: DataFrame, documents: DataFrame, like: Likeness) -> DataFrame:
    """Pairs that reach the threshold on their full sets of shingles."""
    pairs = stored(pairs, "likely-pairs")
    texts = _texts(pairs.select(F.explode(F.array("a", "b")).alias("node")), sets, documents)

    def confirm(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hub, hub_set = None, None
        for rows in batches:
            good = []
            for b, text_a, text_b in zip(rows["b"], rows["text_a"], rows["text_b"], strict=True):
                if b != hub:
                    hub, hub_set = b, shingle_set(text_b, like.words)
                own = shingle_set(text_a, like.words)
                both = len(np.intersect1d(own, hub_set, assume_unique=True))
                good.append(100 * both >= like.percent * (len(own) + len(hub_set) - both))
            yield rows.loc[np.array(good, bool), ["a", "b"]]

    side = [texts.select(F.col("node").alias(c), F.col("text").alias(f"text_{c}")) for c in ("a", "b")]
    return pairs.join(side[0], "a").join(side[1], "b").mapInPandas(confirm, "a long, b long")


def _links_within(tried: DataFrame, groups: DataFrame, sets: DataFrame, documents: DataFrame, like: Likeness) -> DataFrame:
    """Links between components of documents that met the same hub.

    Documents outside the largest component around a hub are compared with all others
    there, about ``SLICE`` of these at a time, fewer if they are long. A task returns one link
    per document that reaches another one.
    """
    around = tried.select(F.col("b").alias("hub"), F.explode(F.array("a", "b")).alias("node")).distinct()
    around = around.join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    around = around.join(sets.select("node", "n_shingles"), "node")
    mixed = (
        around.groupBy("hub", "component")
        .agg(F.count(F.lit(1)).alias("count"), F.sum("n_shingles").alias("shingles"))
        .groupBy("hub")
        .agg(
            F.max(F.struct("count", "component")).alias("largest"),
            F.count("*").alias("components"),
            F.ceil(F.greatest(F.sum("count") / SLICE, F.sum("shingles") / SLICE_SHINGLES)).alias("parts"),
        )
        .where("components > 1")
        .select("hub", "parts", F.col("largest.component").alias("largest"))
    )
    around = stored(around.drop("n_shingles").join(mixed, "hub"), "mixed-groups")
    part, other = F.pmod("node", "parts"), F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1))
    return (
        around.join(_texts(around.select("node"), sets, documents), "node")
        .withColumn("part", part)
        .withColumn("other", other)
        .select(
            *("hub", "node", "component", "text", (F.col("component") != F.col("largest")).alias("outside")),
            *(F.least("part", "other").alias("one"), F.greatest("part", "other").alias("two")),
        )
        .groupBy("hub", "one", "two")
        .applyInPandas(lambda rows: _linked(rows, like), "a long, b long")
    )


def _linked(rows: pd.DataFrame, like: Likeness) -> pd.DataFrame:
    """Links from documents outside the largest component to others, each through all shingles they share."""
    found = [shingle_set(text, like.words) for text in rows["text"]]
    sizes = np.array([len(own) for own in found])
    shingles, owners = np.concatenate(found), np.repeat(np.arange(len(found)), sizes)
    order = np.argsort(shingles, kind="stable")
    shingles, owners = shingles[order], owners[order]
    node, component = rows["node"].to_numpy(), rows["component"].to_numpy()
    links = []
    for i in np.flatnonzero(rows["outside"].to_numpy()):
        first = np.searchsorted(shingles, found[i], "left")
        count = np.searchsorted(shingles, found[i], "right") - first
        at = np.repeat(first - np.r_[0, count.cumsum()[:-1]], count) + np.arange(count.sum())
        both = np.bincount(owners[at], minlength=len(found))
        near = (100 * both >= like.percent * (sizes[i] + sizes - both)) & (component != component[i])
        # One link to each component is enough to join them.
        for j in np.unique(component[near], return_index=True)[1]:
            links.append((node[i], node[near][j]))
    return pd.DataFrame(links, columns=["a", "b"], dtype="int64")


def _grouped(documents: DataFrame, like: Likeness) -> DataFrame:
    """Each row's ``doc_id, row_key, n_shingles`` and its group's ``first`` row and ``component_id``."""
    sketched = stored(
        documents.withColumn("doc_id", F.col("doc_id").cast("string"))
        .mapInPandas(
            lambda batches: (_sketched(rows, like.words) for rows in batches),
            "doc_id string, row_key long, node long, n_shingles long, registers binary",
        )
        .withColumn("doc_id", F.col("doc_id").cast(documents.schema["doc_id"].dataType)),
        "sketches",
    )
    first = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "row_key")).alias("first")
    sets = stored(
        sketched.where("node is not null")
        .groupBy("node", "n_shingles", "registers")
        .agg(first, F.count(F.lit(1)).alias("copies")),
        "shingle-sets",
    )

    buckets = sets.select("node", F.explode(_bands()).alias("band"))
    hubs = buckets.groupBy("band").agg(F.min("node").alias("b"), F.count("*").alias("n")).where("n > 1")
    tried = stored(
        buckets.join(hubs, "band").where("node <> b").select(F.col("node").alias("a"), "b").distinct(), "hub-pairs"
    )
    links = stored(_confirmed(_likely(tried, sets, like), sets, documents, like), "links")
    more = _links_within(tried, connected_components(links), sets, documents, like)
    groups = connected_components(links.union(more))

    linked = groups.join(sets.select("node", "first"), "node")
    firsts = linked.groupBy("component").agg(F.min("first").alias("first"))
    placed = groups.join(firsts, "component").select("node", F.col("first").alias("group_first"))
    placed = stored(
        sets.join(placed, "node", "left").select("node", "copies", F.coalesce("group_first", "first").alias("first")),
        "placed-sets",
    )
    return look_up(sketched.select("doc_id", "row_key", "node", "n_shingles"), placed, "node").select(
        "doc_id",
        "row_key",
        "n_shingles",
        F.when(F.col("node").isNull(), F.col("row_key")).otherwise(F.col("first.row_key")).alias("first_key"),
        F.when(F.col("node").isNull(), F.col("doc_id")).otherwise(F.col("first.doc_id")).alias("component_id"),
    )


def near_duplicate_groups(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", like: Likeness | None = None
) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` for each row of ``docs``.

    ``component_id`` is the smallest id that a row reaches through links of at
    least the wanted similarity, ``kept`` whether it is the row's own. Texts
    without words (null, empty, white space) link with nothing and are kept.
    Rows with a null id link like others but never name a group; a group of
    only such rows has a null ``component_id`` and is kept. Repeated rows are
    repeated in the result. Other columns of ``docs`` play no part.
    """
    documents = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("binary").alias("text"))
    keyed = documents.withColumn("row_key", F.xxhash64("doc_id", "text"))
    return _grouped(keyed, like or Likeness()).select(
        "doc_id",
        "n_shingles",
        "component_id",
        F.coalesce(F.col("doc_id") == F.col("component_id"), F.col("component_id").isNull()).alias("kept"),
    )


def without_near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", like: Likeness | None = None
) -> DataFrame:
    """The rows of ``docs`` with one row left of each group of near duplicates, that of the smallest id.

    Rows that repeat both id and text stay once, texts without words included.
    Columns are those of ``docs``.
    """
    key = F.xxhash64(F.col(id_col), F.col(text_col).cast("binary"))
    documents = docs.select(
        F.col(id_col).alias("doc_id"), F.col(text_col).cast("binary").alias("text"), key.alias("row_key")
    )
    # The id is compared too, so that two keys that happen to be equal lose no row.
    firsts = _grouped(documents, like or Likeness()).where("row_key = first_key").select("row_key", "doc_id").distinct()
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row")
    rows = docs.select(key.alias("row_key"), F.col(id_col).alias("doc_id"), row)
    same = (rows["row_key"] == firsts["row_key"]) & rows["doc_id"].eqNullSafe(firsts["doc_id"])
    return rows.join(firsts, same, "left_semi").dropDuplicates(["row_key", "doc_id"]).select("row.*")
