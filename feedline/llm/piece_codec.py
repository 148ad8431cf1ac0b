"""Encoding and decoding with the byte-pair vocabulary of a SentencePiece model.

Merge-type encoding defines its result by merging neighbours, best piece first.
The same result comes from left to right: a sequence of pieces is the encoding
exactly if merging the text of every two neighbours gives these two again. So
the encoder takes the longest piece that fits behind the last one and steps back
when none does; a bit per position marks those from which no way leads on.

No piece holds a space mark behind another character, so a text is encoded word
by word (a word with the spaces before it), and frequent words are remembered.
"""

from __future__ import annotations

import codecs
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import ahocorasick
import numpy as np
import pandas as pd
import regex
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedline.llm.word_cache import WordCache, slices

SPACE = "▁"
#: In place of a piece: a character outside the vocabulary.
_OTHER = -1
_WORD = regex.compile(f"{SPACE}+[^{SPACE}]*")
#: Pairs of pieces remembered, of about 100 bytes each.
_CACHED_PAIRS = 300_000


def _each_byte(error: UnicodeDecodeError) -> tuple[str, int]:
    return "�" * (error.end - error.start), error.end


codecs.register_error("feedline-each-byte", _each_byte)


class PieceCodec:
    """Encodes texts to piece ids and decodes them, as the model's own library does.

    ``encode`` adds the end id. The model must have a byte for every character
    outside its vocabulary, prefix texts with a space and leave them unchanged
    otherwise.
    """

    def __init__(self, model_file: str):
        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        ids = range(model.get_piece_size())
        self.end = model.eos_id()
        self._byte_ids = {
            int(model.id_to_piece(i)[1:-1], 16): i for i in ids if model.is_byte(i)
        }
        self._ids = {
            model.id_to_piece(i): i
            for i in ids
            if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i))
        }
        self._scores = {piece: model.get_score(i) for piece, i in self._ids.items()}
        self._pieces = ahocorasick.Automaton()
        for piece, i in self._ids.items():
            if len(piece) > 1:
                self._pieces.add_word(piece, i)
        self._pieces.make_automaton()
        self._texts = [model.id_to_piece(i) for i in ids]
        self._lengths = [*map(len, self._texts), 1]  # the last for _OTHER
        self._bytes = [text.replace(SPACE, " ").encode() for text in self._texts]
        for byte, i in self._byte_ids.items():
            self._bytes[i] = bytes([byte])
        self._bytes[model.unk_id()] = " ⁇ ".encode()
        for control in (model.bos_id(), self.end):
            self._texts[control], self._bytes[control] = "", b""
        # Ids by word, without its first space mark.
        self._words = WordCache(lambda word: self._word_ids(SPACE + word))
        self._pairs: dict[int, bool] = {}

    def _merged(self, text: str) -> list[str]:
        """The pieces of a short text by merging: the best neighbours first, the leftmost of equals."""
        parts = list(text)
        while True:
            pairs = [
                (-self._scores[pair], i)
                for i in range(len(parts) - 1)
                if (pair := parts[i] + parts[i + 1]) in self._scores
            ]
            if not pairs:
                return parts
            i = min(pairs)[1]
            parts[i : i + 2] = [parts[i] + parts[i + 1]]

    def _fits(self, last: int, following: int) -> bool:
        """Whether merging the text of two pieces gives these two again; the end id stands for no text."""
        a, b = self._texts[last], self._texts[following]
        if len(self._pairs) >= _CACHED_PAIRS:
            self._pairs.clear()
        found = self._merged(a + b) == [text for text in (a, b) if text]
        self._pairs[last * len(self._texts) + following] = found
        return found

    def _word_ids(self, word: str) -> tuple[int, ...]:
        """Ids of the pieces of a word, bytes for characters outside the vocabulary."""
        # Matches come by their last character, so those of one first character come by length.
        lengths, pairs, size = self._lengths, self._pairs, len(self._texts)
        fitting = [[self._ids.get(character, _OTHER)] for character in word]
        for last, piece in self._pieces.iter(word):
            fitting[last + 1 - lengths[piece]].append(piece)
        path: list[int] = []
        at = failed = 0
        before = self.end
        while at < len(word):
            options = fitting[at]
            while options:
                piece = options.pop()
                if piece == _OTHER:
                    at, before = at + 1, self.end
                    path.append(piece)
                    break
                to = at + lengths[piece]
                if failed >> to & 1:
                    continue
                fits = pairs.get(before * size + piece)
                if fits or fits is None and self._fits(before, piece):
                    at, before = to, piece
                    path.append(piece)
                    break
            else:
                failed |= 1 << at
                at -= lengths[path.pop()]
                before = path[-1] if path and path[-1] != _OTHER else self.end
        if _OTHER not in path:
            return tuple(path)
        ids: list[int] = []
        at = 0
        for piece in path:
            ids += [self._byte_ids[byte] for byte in word[at].encode()] if piece == _OTHER else [piece]
            at += lengths[piece]
        return tuple(ids)

    def encode(self, text: str) -> list[int]:
        """Ids of the text's pieces and the end id; an empty text has the end id only."""
        if not text:
            return [self.end]
        marked = text.replace(" ", SPACE)
        if marked[0] == SPACE or SPACE * 2 in marked:
            words = [word[1:] for word in _WORD.findall(SPACE + marked)]
        else:
            words = marked.split(SPACE)
        ids = list(chain.from_iterable(map(self._words.__getitem__, words)))
        ids.append(self.end)
        return ids

    def decode(self, ids: list[int]) -> str:
        """The text of ids: without the space put before it, a replacement character for each stray byte."""
        text = b"".join(map(self._bytes.__getitem__, ids)).decode("utf-8", "feedline-each-byte")
        first = next((self._texts[i] for i in ids if self._bytes[i]), "")
        return text[1:] if first.startswith(SPACE) else text


@lru_cache(2)
def codec(model_file: str) -> PieceCodec:
    """The codec of a model file, built once in each Python worker."""
    return PieceCodec(model_file)


def encode_texts(docs: DataFrame, model_file: str, text_col: str = "text", ids_col: str = "piece_ids") -> DataFrame:
    """``docs`` with the ids of each whole text, a null text as an empty one.

    A column of the name ``ids_col`` is replaced. ``model_file`` is opened on
    the executors, so it must exist there.
    """

    @F.pandas_udf("array<int>")
    def ids(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            yield batch.map(lambda text: codec(model_file).encode(text or ""), na_action=None)

    return docs.withColumn(ids_col, ids(F.col(text_col)))


def decode_ids(docs: DataFrame, model_file: str, ids_col: str = "piece_ids", text_col: str = "decoded") -> DataFrame:
    """``docs`` with the text of each list of ids; a null list gives an empty text."""

    @F.pandas_udf("string")
    def text(lists: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in lists:
            yield batch.map(
                lambda ids: codec(model_file).decode([] if ids is None else list(ids)), na_action=None
            )

    return docs.withColumn(text_col, text(F.col(ids_col)))


def round_trip(
    docs: DataFrame, model_file: str, text_col: str = "text", ids_col: str = "piece_ids", decoded_col: str = "decoded"
) -> DataFrame:
    """``encode_texts`` and ``decode_ids`` of the same rows in one pass, so that a task needs one Python worker."""

    @F.pandas_udf("ids array<int>, decoded string")
    def both(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        known = codec(model_file)
        for part in slices(texts):
            ids = [known.encode(text or "") for text in part]
            yield pd.DataFrame({"ids": [np.array(i, np.int32) for i in ids], "decoded": map(known.decode, ids)})

    result = both(F.col(text_col))
    others = [F.col(f"`{c}`") for c in docs.columns if c not in (ids_col, decoded_col)]
    return docs.select(*others, result.alias("_both")).select(
        *others, F.col("_both.ids").alias(ids_col), F.col("_both.decoded").alias(decoded_col)
    )
