"""Token counts that follow edits of a text without encoding all of it again.

The tokenizer first splits a text into pre-tokens (words, numbers, runs of signs
or spaces) and encodes each by itself. A document keeps a segment tree: leaves
are stretches of pre-tokens with their characters and tokens, inner nodes the
sums. An edit re-encodes from the last safe leaf before it until the pre-tokens fall
in step with an old leaf again; then only the sums above those leaves change.
"""

from __future__ import annotations

import base64
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import pandas as pd
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedline.llm.word_cache import WordCache, slices

#: How byte-level vocabularies of this family split a text.
PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Pre-tokens in a leaf.
LEAF = 64
#: Whether a pre-token ends somewhere depends on at most this many characters from there on.
_AHEAD = 2

TREE = "characters array<int>, tokens array<int>"
EDITS = "array<struct<start:int,end:int,text:string>>"


class TokenCounter(WordCache):
    """Tokens by pre-token."""

    def __init__(self, ranks_file: str):
        super().__init__(lambda word: len(self._encoding.encode_ordinary(word)))
        with open(ranks_file, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self._encoding = tiktoken.Encoding("counter", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.pattern = regex.compile(PATTERN)

    def leaves(self, words: list[str]) -> list[tuple[int, int]]:
        """Characters and tokens of each stretch of ``LEAF`` pre-tokens."""
        stretches = [words[at : at + LEAF] for at in range(0, len(words), LEAF)]
        return [(sum(map(len, part)), sum(map(self.__getitem__, part))) for part in stretches]


@lru_cache(2)
def token_counter(ranks_file: str) -> TokenCounter:
    """The counter of a vocabulary file, built once in each Python worker."""
    return TokenCounter(ranks_file)


@dataclass
class TokenTree:
    """Sums of characters and tokens: node 1 is the whole text, nodes 2i and 2i + 1 make up node i."""

    characters: list[int]
    tokens: list[int]

    @classmethod
    def of(cls, leaves: list[tuple[int, int]]) -> TokenTree:
        size = 1 << max(0, len(leaves) - 1).bit_length()
        sums = []
        for values in ([leaf[0] for leaf in leaves], [leaf[1] for leaf in leaves]):
            tree = [0] * size + values + [0] * (size - len(values))
            for node in range(size - 1, 0, -1):
                tree[node] = tree[2 * node] + tree[2 * node + 1]
            sums.append(tree)
        return cls(*sums)

    def leaf_at(self, place: int) -> tuple[int, int]:
        """The node of the leaf that holds a character, and the place where it starts."""
        node, start, size = 1, 0, len(self.characters) // 2
        while node < size:
            node *= 2
            if place >= start + self.characters[node] and self.characters[node + 1]:
                start += self.characters[node]
                node += 1
        return node, start

    def change(self, node: int, characters: int, tokens: int) -> None:
        """Give a leaf new sums and carry the difference up to the root."""
        more, extra = characters - self.characters[node], tokens - self.tokens[node]
        while node:
            self.characters[node] += more
            self.tokens[node] += extra
            node //= 2

    def edit(self, text: str, start: int, end: int, new: str, counter: TokenCounter) -> tuple[str, int]:
        """Put ``new`` in place of the characters from ``start`` to ``end``.

        Returns the edited text and how many of its characters were encoded.
        """
        edited = text[:start] + new + text[end:]
        shift = len(edited) - len(text)
        node, begin = self.leaf_at(max(0, start - _AHEAD))
        nodes, old_end = [node], begin + self.characters[node]
        words = []
        at = begin
        for word in counter.pattern.finditer(edited, begin):
            while old_end < end or old_end + shift < at:
                nodes.append(nodes[-1] + 1)
                old_end += self.characters[nodes[-1]]
            if at == old_end + shift:
                break
            words.append(word[0])
            at = word.end()
        while old_end + shift < at:
            nodes.append(nodes[-1] + 1)
            old_end += self.characters[nodes[-1]]
        share = -(-len(words) // len(nodes))
        for i, leaf in enumerate(nodes):
            part = words[i * share : (i + 1) * share]
            self.change(leaf, sum(map(len, part)), sum(map(counter.__getitem__, part)))
        return edited, at - begin


Edit = tuple[int, int, str]


def make_edits(tree: TokenTree, text: str, edits: list[Edit], counter: TokenCounter) -> tuple[str, int]:
    """The text after edits ``(start, end, new text)``, whose places are those in the text as it was; ``tree`` follows.

    The number tells how many characters were encoded.
    """
    encoded = 0
    for start, end, new in sorted(edits, key=lambda edit: -edit[0]):
        text, more = tree.edit(text, start, end, new, counter)
        encoded += more
    return text, encoded


def count_tokens(docs: DataFrame, ranks_file: str, text_col: str = "text", tree_col: str = "token_tree") -> DataFrame:
    """``docs`` with the segment tree of each whole text; ``tokens[1]`` of it is the text's count.

    A null text counts as an empty one, with a count of 0. A column of the name
    ``tree_col`` is replaced.
    """

    def trees(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        counter = token_counter(ranks_file)
        for batch in batches:
            found = [TokenTree.of(counter.leaves(counter.pattern.findall(text or ""))) for text in batch]
            yield pd.DataFrame(
                {"characters": [tree.characters for tree in found], "tokens": [tree.tokens for tree in found]}
            )

    return docs.withColumn(tree_col, F.pandas_udf(trees, TREE)(F.col(text_col)))


def apply_edits(
    docs: DataFrame,
    ranks_file: str,
    edits_col: str = "edits",
    text_col: str = "text",
    tree_col: str = "token_tree",
    encoded_col: str = "encoded_characters",
) -> DataFrame:
    """Rows of ``count_tokens`` with their edits made: new text, new tree, and how much was encoded.

    Edits are ``EDITS``: places in characters of the text as it was, which must not
    overlap. A null list changes nothing; a null text stays null.
    """

    def edited(batches: Iterator[tuple[pd.Series, pd.DataFrame, pd.Series]]) -> Iterator[pd.DataFrame]:
        counter = token_counter(ranks_file)
        for texts, trees, edits in batches:
            rows = []
            for text, characters, tokens, changes in zip(
                texts, trees["characters"], trees["tokens"], edits, strict=True
            ):
                tree, encoded = TokenTree(list(characters), list(tokens)), 0
                if text is not None and changes is not None:
                    places = [(change["start"], change["end"], change["text"] or "") for change in changes]
                    text, encoded = make_edits(tree, text, places, counter)
                rows.append((text, tree.characters, tree.tokens, encoded))
            yield pd.DataFrame(rows, columns=["text", "characters", "tokens", "encoded"])

    result = F.pandas_udf(
        edited, "text string, characters array<int>, tokens array<int>, encoded int"
    )(F.col(text_col), F.col(tree_col), F.col(edits_col))
    others = [F.col(f"`{c}`") for c in docs.columns if c not in (text_col, tree_col, encoded_col)]
    done = F.col("_edited")
    return docs.select(*others, result.alias("_edited")).select(
        *others,
        done["text"].alias(text_col),
        F.struct(done["characters"].alias("characters"), done["tokens"].alias("tokens")).alias(tree_col),
        done["encoded"].alias(encoded_col),
    )


COUNTED = (
    "tokens int, edits int, edited_text string, edited_tokens int, encoded_characters int, "
    "token_tree struct<characters:array<int>,tokens:array<int>>"
)


def count_edited_tokens(
    docs: DataFrame, ranks_file: str, find_edits: Callable[[str], list[Edit]], text_col: str = "text"
) -> DataFrame:
    """``docs`` with ``COUNTED``: its tokens before and after the edits that ``find_edits`` gives for each text.

    One pass builds the segment tree, finds the edits and makes them, so that a task
    needs one Python worker. Edits are ``(start, end, new text)`` and must not overlap. A null text
    counts as an empty one. Columns of ``docs`` with the names of new ones are replaced.
    """

    @F.pandas_udf(COUNTED)
    def counted(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        counter = token_counter(ranks_file)
        for part in slices(texts):
            rows = []
            for text in part:
                text = text or ""
                tree = TokenTree.of(counter.leaves(counter.pattern.findall(text)))
                tokens, edits = tree.tokens[1], find_edits(text)
                text, encoded = make_edits(tree, text, edits, counter)
                sums = {"characters": tree.characters, "tokens": tree.tokens}
                rows.append((tokens, len(edits), text, tree.tokens[1], encoded, sums))
            yield pd.DataFrame(rows, columns=names)

    names = ["tokens", "edits", "edited_text", "edited_tokens", "encoded_characters", "token_tree"]
    others = [F.col(f"`{c}`") for c in docs.columns if c not in names]
    return docs.select(*others, counted(F.col(text_col)).alias("_counted")).select(*others, "_counted.*")
