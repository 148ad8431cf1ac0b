"""Near-duplicate vectors by an exact join over low-dimensional blocks.

Two unit vectors of cosine ``c`` have a squared distance of ``2 - 2c``. A rotation
spreads every vector evenly over blocks of a few dimensions each; if two vectors are
close, then in at least one block their squared distance is within that block's share
of the budget. So each block is joined by itself: vectors meet in the cells of a grid
along the block's first dimension, those within the block's share are candidates, and
candidates are confirmed by their cosine in double precision. A pair that several
blocks find counts in the first of them only.

Pairs never leave a task: each cell reports how many links every vector has there, and
one link per vector that holds its linked vectors together.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedline.llm.components import connected_components, local_components
from feedline.llm.staging import look_up, stored

#: Dimensions of a block, and vectors of one label that a cell's task compares at most with as many others.
BLOCK, SLICE = 8, 8192
#: Allowance for rounding where only candidates are chosen.
_SLACK = 1e-9
_ROWS = 512


def rotate(vectors: np.ndarray) -> np.ndarray:
    """Unit vectors along other axes: fixed signs, then a Hadamard transform, with zeros up to a power of two.

    It adds and subtracts row by row, so a vector's result never depends on the others.
    """
    size = max(BLOCK, 1 << (vectors.shape[1] - 1).bit_length())
    turned = np.zeros((len(vectors), size))
    signs = np.random.default_rng(7).choice((-1.0, 1.0), vectors.shape[1])
    turned[:, : vectors.shape[1]] = vectors * signs
    half = 1
    while half < size:
        pairs = turned.reshape(len(vectors), -1, 2, half)
        turned = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2).reshape(
            len(vectors), size
        )
        half *= 2
    return turned / np.sqrt(size)


def unit(vectors: np.ndarray) -> np.ndarray:
    """Vectors of length 1, scaled first so that no square overflows or vanishes."""
    vectors = vectors / np.abs(vectors).max(1, keepdims=True)
    return vectors / np.sqrt((vectors**2).sum(1, keepdims=True))


def _budget(cosine: float, blocks: int) -> float:
    return (2 - 2 * cosine) / blocks + _SLACK


def _cells(cosine: float):
    """Each vector once per block and cell: its own cell, and the neighbour that it may have links into."""

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            if not len(rows):
                continue
            sizes = rows["vector"].map(len)
            for size, same in rows.groupby(sizes):
                turned = rotate(unit(np.array(same["vector"].to_list(), float)))
                blocks = turned.shape[1] // BLOCK
                reach = _budget(cosine, blocks) ** 0.5
                for block in range(blocks):
                    at = turned[:, block * BLOCK]
                    home = np.floor(at / (2 * reach)).astype(int)
                    for step in (-1, 0, 1):
                        near = np.abs(at - (home + (step > 0)) * 2 * reach) <= reach if step else slice(None)
                        part = same.iloc[np.flatnonzero(near) if step else near]
                        cells = home[near] + step
                        yield part.assign(size=size, block=block, cell=cells, home=step == 0)

    return place


def _links(cosine: float):
    def compare(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        block = int(key[2])
        vectors = unit(np.array(rows["vector"].to_list(), float))
        turned = rotate(vectors)
        blocks = turned.shape[1] // BLOCK
        budget = _budget(cosine, blocks)
        own = turned[:, block * BLOCK : (block + 1) * BLOCK]
        squares = (own**2).sum(1)
        part, weight = rows["part"].to_numpy(), rows["copies"].to_numpy(float)
        crossing = key[4] != key[5]
        home = np.flatnonzero(rows["home"].to_numpy())
        links, from_, to = np.zeros(len(rows)), [], []
        for at in range(0, len(home), _ROWS):
            mine = home[at : at + _ROWS]
            near = squares[mine, None] + squares - 2 * own[mine] @ own.T <= budget + _SLACK
            if crossing:
                near &= part[mine, None] != part
            i, j = np.nonzero(near)
            i = mine[i]
            for start in range(0, len(i), 100_000):
                a, b = i[start : start + 100_000], j[start : start + 100_000]
                linked = (a != b) & (np.einsum("ij,ij->i", vectors[a], vectors[b]) >= cosine)
                a, b = a[linked], b[linked]
                apart = ((turned[a] - turned[b]) ** 2).reshape(len(a), blocks, BLOCK).sum(2)
                first = (apart <= budget).argmax(1) == block
                a, b = a[first], b[first]
                links += np.bincount(a, weight[b], len(rows))
                from_.append(a)
                to.append(b)
        if not from_ or not links.any():
            return pd.DataFrame({"node": [], "links": [], "with": []}, dtype="int64")
        ids = rows["node"].to_numpy()
        least = local_components(np.concatenate(from_), np.concatenate(to), len(rows))
        used = np.flatnonzero((links > 0) | (least != np.arange(len(rows))))
        return pd.DataFrame({"node": ids[used], "links": links[used].astype("int64"), "with": ids[least[used]]})

    return compare


def vector_groups(
    vectors: DataFrame,
    cosine: float = 0.93,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` for each row of ``vectors``.

    Vectors of one label are linked from the given cosine on. ``n_links`` counts
    the other rows linked directly, ``component_id`` is the smallest id reachable
    by links, and ``kept`` tells whether it is the row's own. Nothing links with
    a vector that is null, empty or zero or has null or non-finite components, with one of a
    null label, or with one of another length. Equal vectors are compared once, and each row counts.
    Rows with a null id link like others but never name a group; a group of only
    such rows has a null ``component_id`` and is kept.
    """
    vector = F.col("vector")
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)) & ~F.isnan(x))
    usable = F.col("label").isNotNull() & finite & F.exists(vector, lambda x: x != 0)
    rows = vectors.select(
        F.col(id_col).alias("vec_id"), F.col(label_col).alias("label"), F.col(vector_col).alias("vector")
    ).withColumn("node", F.when(usable, F.xxhash64("label", "vector")))
    distinct = stored(
        rows.where("node is not null")
        .groupBy("node", "label", "vector")
        .agg(F.min("vec_id").alias("least_id"), F.count("*").alias("copies")),
        "distinct-vectors",
    )
    parts = distinct.groupBy("label").agg(F.ceil(F.count("*") / SLICE).alias("parts"))
    sliced = distinct.join(parts, "label").select(
        "node", "label", "vector", "copies", "parts", F.pmod(F.xxhash64("node"), "parts").alias("part")
    )
    kinds = {name: sliced.schema[name].dataType.simpleString() for name in sliced.columns}
    cells = sliced.mapInPandas(
        _cells(cosine),
        ", ".join(f"{name} {kind}" for name, kind in kinds.items()) + ", size int, block int, cell int, home boolean",
    )
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("other")
    found = stored(
        cells.select("*", other)
        .withColumns({"one": F.least("part", "other"), "two": F.greatest("part", "other")})
        .groupBy("label", "size", "block", "cell", "one", "two")
        .applyInPandas(_links(cosine), "node long, links long, `with` long"),
        "vector-links",
    )
    groups = connected_components(found.select(F.col("node").alias("a"), F.col("with").alias("b")))
    named = (
        groups.join(distinct.select("node", "least_id"), "node")
        .groupBy("component")
        .agg(F.min("least_id").alias("group_id"))
    )
    placed = stored(
        distinct.select("node", "least_id", "copies")
        .join(found.groupBy("node").agg(F.sum("links").alias("links")), "node", "left")
        .join(groups.join(named, "component").select("node", "group_id"), "node", "left"),
        "placed-vectors",
    )
    component = F.when(F.col("node").isNull(), F.col("vec_id")).otherwise(F.coalesce("group_id", "least_id"))
    return (
        look_up(stored(rows.select("vec_id", "node"), "vector-nodes"), placed, "node")
        .select(
            "vec_id",
            (F.coalesce("links", F.lit(0)) + F.coalesce("copies", F.lit(1)) - 1).alias("n_links"),
            component.alias("component_id"),
        )
        .withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.col("component_id").isNull()))
    )
