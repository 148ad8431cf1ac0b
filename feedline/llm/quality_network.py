"""A small convolutional network that reads the bytes of a text and scores its quality.

Filters slide over the whole text. Within each chunk (chunks overlap by half)
the strongest response of every filter counts; the strongest and the mean over
all chunks, for each filter, are combined into one probability. The network is
trained here, with numpy, on a bounded sample of labelled texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Bytes that a filter sees, bytes from one place to the next, numbers per byte, filters, places in half a chunk.
WIDTH, STRIDE, DEPTH, FILTERS, HALF = 12, 3, 6, 32, 64
#: Bytes scored at once.
_AT_ONCE = 300_000
#: Parts of a long text that are learnt from.
_PARTS = 10


@dataclass
class Network:
    """Weights: a vector per byte, the filters, and what combines their responses."""

    embedding: np.ndarray
    filters: np.ndarray
    bias: np.ndarray
    combine: np.ndarray
    offset: float

    @classmethod
    def untrained(cls, seed: int = 1) -> Network:
        random = np.random.default_rng(seed)
        return cls(
            random.normal(0, 0.5, (256, DEPTH)).astype(np.float32),
            random.normal(0, (WIDTH * DEPTH) ** -0.5, (WIDTH * DEPTH, FILTERS)).astype(np.float32),
            np.zeros(FILTERS, np.float32),
            np.zeros(2 * FILTERS, np.float32),
            0.0,
        )

    def windows(self, text: np.ndarray) -> np.ndarray:
        """The embedded bytes under each place of the filters, one row per place."""
        flat = self.embedding[text].ravel()
        places = (len(text) - WIDTH) // STRIDE + 1
        step = flat.strides[0]
        return np.lib.stride_tricks.as_strided(
            flat, (places, WIDTH * DEPTH), (step * STRIDE * DEPTH, step), writeable=False
        )

    def responses(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """For texts one after the other: the strongest responses of each half chunk, and each text's first half."""
        halves = [half_chunks(text) for text in texts]
        size = HALF * STRIDE
        joined = np.frombuffer(
            b"".join(text.ljust(n * size, b"\0") for text, n in zip(texts, halves, strict=True)) + bytes(WIDTH),
            np.uint8,
        )
        found = self.windows(joined)[: sum(halves) * HALF] @ self.filters
        strongest = found.reshape(-1, HALF, FILTERS).max(1) + self.bias
        return np.maximum(strongest, 0), np.cumsum([0, *halves[:-1]])

    def scores(self, texts: list[bytes]) -> np.ndarray:
        """The probability that each text is good; an empty text is read as blank."""
        strongest, first = self.responses(texts)
        pooled, _ = pool(strongest, first)
        return 1 / (1 + np.exp(-(pooled @ self.combine + self.offset).astype(float)))


def half_chunks(text: bytes) -> int:
    return max(1, -(-len(text) // (HALF * STRIDE)))


def pool(strongest: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each text's strongest and mean response over its chunks, and the chunks themselves.

    A chunk is a half and the next one of the same text; the last half is a chunk by itself.
    """
    after = np.vstack([strongest[1:], np.zeros_like(strongest[:1])])
    ends = np.append(first[1:], len(strongest)) - 1
    after[ends] = 0
    chunks = np.maximum(strongest, after)
    means = np.add.reduceat(chunks, first) / (ends - first + 1)[:, None]
    return np.hstack([np.maximum.reduceat(chunks, first), means]).astype(np.float32), chunks


def train(texts: list[bytes], good: np.ndarray, rounds: int = 12, batch: int = 32, seed: int = 1) -> Network:
    """A network fitted to labelled texts by Adam; each class weighs the same. Without both classes, scores are 0.5."""
    network = Network.untrained(seed)
    if len(set(good.tolist())) < 2:
        return network
    random = np.random.default_rng(seed)
    weight = np.where(good == 1, 0.5 / good.mean(), 0.5 / (1 - good.mean()))
    names = ("embedding", "filters", "bias", "combine")
    moments = {name: [np.zeros_like(getattr(network, name)) for _ in range(2)] for name in names}
    moments["offset"] = [0.0, 0.0]
    step = 0
    for _ in range(rounds):
        order = random.permutation(len(texts))
        for at in range(0, len(order), batch):
            chosen = order[at : at + batch]
            slopes = _slopes(network, [texts[i] for i in chosen], good[chosen], weight[chosen])
            step += 1
            for name, slope in slopes.items():
                first, second = moments[name]
                moments[name] = first, second = 0.9 * first + 0.1 * slope, 0.99 * second + 0.01 * slope**2
                move = 0.01 * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-8)
                setattr(network, name, getattr(network, name) - move)
    return network


def _slopes(network: Network, texts: list[bytes], good: np.ndarray, weight: np.ndarray) -> dict:
    """Slopes of the mean loss; a filter learns from the places where it responds strongest."""
    halves = [half_chunks(text) for text in texts]
    first = np.cumsum([0, *halves[:-1]])
    owner = np.repeat(np.arange(len(texts)), halves)
    size = HALF * STRIDE
    joined = np.frombuffer(
        b"".join(text.ljust(n * size, b"\0") for text, n in zip(texts, halves, strict=True)) + bytes(WIDTH), np.uint8
    )
    windows = network.windows(joined)[: sum(halves) * HALF]
    found = (windows @ network.filters).reshape(-1, HALF, FILTERS)
    place = found.argmax(1)
    strongest = np.maximum(np.take_along_axis(found, place[:, None], 1)[:, 0] + network.bias, 0)
    pooled, chunks = pool(strongest, first)
    score = 1 / (1 + np.exp(-(pooled @ network.combine + network.offset)))
    error = ((score - good) * weight / len(texts)).astype(np.float32)

    most, mean = np.split(network.combine, 2)
    count = np.array(halves, np.float32)
    on_chunk = error[owner, None] * (mean / count[owner, None] + most * (chunks == pooled[owner, :FILTERS]))
    from_before = np.vstack([np.zeros_like(chunks[:1]), np.where(strongest[1:] == chunks[:-1], on_chunk[:-1], 0)])
    from_before[first] = 0
    on_half = (np.where(strongest == chunks, on_chunk, 0) + from_before) * (strongest > 0)

    rows = np.arange(len(strongest))[:, None] * HALF + place
    slope_filters = np.empty_like(network.filters)
    slope_embedding = np.zeros_like(network.embedding)
    for k in range(FILTERS):
        used = np.flatnonzero(on_half[:, k])
        seen = windows[rows[used, k]]
        slope_filters[:, k] = on_half[used, k] @ seen
        places = rows[used, k, None] * STRIDE + np.arange(WIDTH)
        np.add.at(
            slope_embedding,
            joined[places],
            on_half[used, k, None, None] * network.filters[:, k].reshape(WIDTH, DEPTH),
        )
    return {
        "embedding": slope_embedding,
        "filters": slope_filters,
        "bias": on_half.sum(0),
        "combine": error @ pooled,
        "offset": float(error.sum()),
    }


def _spread_parts(text: Column, most_bytes: int) -> Column:
    """A text of at most ``most_bytes`` bytes as it is; of a longer one, parts from its start to its end."""
    size, length = most_bytes // _PARTS, F.octet_length(text)
    starts = [F.floor((length - size) * i / (_PARTS - 1)).cast("int") + 1 for i in range(_PARTS)]
    return F.when(length <= most_bytes, text).otherwise(F.concat(*[F.substring(text, at, size) for at in starts]))


def learn_quality(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
    most_texts: int = 3000,
    most_bytes: int = 20_000,
) -> Network:
    """Train on at most ``most_texts`` labelled texts, half of each label.

    Of texts over ``most_bytes`` bytes, parts spread over the whole text are read, as many bytes together.
    The sample is by a hash of the id, so it is the same for the same tables.
    Rows with a null id or label don't count; of an id that occurs repeatedly,
    one row does. A null text is read as an empty one. Where a label occurs but no
    document has it, nothing can be learnt, which is an error unless there are no documents.
    """
    given = labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("good")).where(
        "id is not null and good in (0, 1)"
    )
    marked = given.join(docs.select(F.col(id_col).alias("id")), "id", "left_semi")
    chosen = marked.where("false")
    for good in (0, 1):
        chosen = chosen.union(
            marked.where(F.col("good") == good).orderBy(F.xxhash64("id"), "id").limit(most_texts // 2)
        )
    rows = (
        docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col).cast("binary"), F.lit(b"")).alias("text"))
        .join(F.broadcast(chosen.dropDuplicates(["id"])), "id")
        .select("id", "good", _spread_parts(F.col("text"), most_bytes).alias("text"))
        .orderBy("id", "text")
        .limit(most_texts)
        .collect()
    )
    found = {row["good"] for row in rows}
    if len(found) < 2 and given.select("good").distinct().count() > len(found) and not docs.isEmpty():
        raise ValueError("no document has one of the labels, so quality cannot be learnt")
    return train([bytes(row["text"]) for row in rows], np.array([row["good"] for row in rows]))


def score_quality(docs: DataFrame, network: Network, text_col: str = "text", score_col: str = "score") -> DataFrame:
    """``docs`` with each whole text's probability of being good, a null text read as an empty one.

    A column of the name ``score_col`` is replaced.
    """

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            texts, found = [text or b"" for text in batch], []
            at = 0
            while at < len(texts):
                end, size = at, 0
                while end < len(texts) and (end == at or size + len(texts[end]) <= _AT_ONCE):
                    size += len(texts[end])
                    end += 1
                found.append(network.scores(texts[at:end]))
                at = end
            yield pd.Series(np.concatenate(found) if found else [], dtype=float)

    return docs.withColumn(score_col, score(F.col(text_col).cast("binary")))
