"""What was worked out for words seen before, within a bound on memory."""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator

import pandas as pd

#: Bytes that a dictionary needs for an entry besides its key and value.
_ENTRY_BYTES = 100
#: Rows handled at a time, so that the results of a large batch aren't all held at once.
ROWS_AT_A_TIME = 500


class WordCache(dict):
    """Values by word, worked out when first asked for; emptied when it takes more than ``most_bytes``."""

    def __init__(self, work_out: Callable, most_bytes: int = 48 << 20):
        super().__init__()
        self.work_out, self.most_bytes, self.bytes = work_out, most_bytes, 0

    def __missing__(self, word: str):
        value = self.work_out(word)
        size = sys.getsizeof(word) + sys.getsizeof(value) + _ENTRY_BYTES
        if self.bytes + size > self.most_bytes:
            self.clear()
            self.bytes = 0
        if size <= self.most_bytes // 1000:  # one long word must not push out many short ones
            self[word] = value
            self.bytes += size
        return value


def slices(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
    """The same rows in smaller batches."""
    for batch in batches:
        for at in range(0, len(batch), ROWS_AT_A_TIME):
            yield batch.iloc[at : at + ROWS_AT_A_TIME]
