"""Token counts of whole texts under a byte-level byte-pair vocabulary.

Only the number of tokens is wanted, so no identifiers are produced. Each piece
of a text starts as one symbol per byte; the adjacent pair of lowest rank is
merged, again and again, until no pair has a rank. The count is the number of
symbols at the start less the number of merges.
"""

from __future__ import annotations

import heapq
import json
from functools import lru_cache

import pandas as pd
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Splits a text into the pieces that are merged on their own.
PIECES = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
CACHED_PIECES = 1_000_000
CACHED_LENGTH = 48


def byte_letters() -> str:
    """The letter that stands for each byte in vocabulary files: printable
    Latin-1 characters stand for themselves, the others follow from U+0100."""
    own = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return "".join(chr(b if b in own else next(others)) for b in range(256))


def merged_length(symbols: list[int], merges: dict[tuple[int, int], tuple[int, int]]) -> int:
    """How many symbols are left when no adjacent pair has a rank.

    ``merges`` gives each pair's rank and the symbol it becomes. The symbols
    form a linked list; a heap holds the ranked pairs, lowest rank and then
    leftmost first. A pair whose symbols have changed since is passed over.
    """
    count = len(symbols)
    after = list(range(1, count + 1))
    before = list(range(-1, count - 1))
    heap = []
    for i in range(count - 1):
        if found := merges.get((symbols[i], symbols[i + 1])):
            heap.append((found[0], i, found[1], symbols[i], symbols[i + 1]))
    heapq.heapify(heap)
    end = left = count
    while heap:
        _, i, becomes, first, second = heapq.heappop(heap)
        j = after[i]
        if j == end or symbols[i] != first or symbols[j] != second:
            continue
        symbols[i], symbols[j] = becomes, -1
        after[i] = k = after[j]
        left -= 1
        if k != end:
            before[k] = i
            if found := merges.get((becomes, symbols[k])):
                heapq.heappush(heap, (found[0], i, found[1], becomes, symbols[k]))
        h = before[i]
        if h >= 0 and (found := merges.get((symbols[h], becomes))):
            heapq.heappush(heap, (found[0], h, found[1], symbols[h], becomes))
    return left


class PieceCounts(dict):
    """Tokens per piece, counted when first asked for. The frequent pieces of
    a language come back constantly; the store is emptied when it is full."""

    def __init__(self, vocabulary: dict) -> None:
        super().__init__()
        ids = vocabulary["model"]["vocab"]
        self.merges: dict[tuple[int, int], tuple[int, int]] = {}
        for rank, pair in enumerate(vocabulary["model"]["merges"]):
            a, b = pair.split(" ") if isinstance(pair, str) else pair
            self.merges.setdefault((ids[a], ids[b]), (rank, ids[a + b]))
        self.bytes = [ids[letter] for letter in byte_letters()]
        special = [t["content"] for t in vocabulary.get("added_tokens", [])]
        special.sort(key=len, reverse=True)
        self.special = regex.compile("|".join(map(regex.escape, special))) if special else None

    def __missing__(self, piece: str) -> int:
        count = merged_length([self.bytes[b] for b in piece.encode("utf-8")], self.merges)
        if len(piece) <= CACHED_LENGTH:
            if len(self) >= CACHED_PIECES:
                self.clear()
            self[piece] = count
        return count

    def tokens(self, text: str) -> int:
        """Tokens of a whole text; each added token written out in it is one."""
        total = at = 0
        for m in self.special.finditer(text) if self.special else ():
            total += 1 + self._ordinary(text, at, m.start())
            at = m.end()
        return total + self._ordinary(text, at, len(text))

    def _ordinary(self, text: str, start: int, end: int) -> int:
        part = text if end - start == len(text) else text[start:end]
        if len(part) < 1_000_000:
            return sum(map(self.__getitem__, PIECES.findall(part)))
        return sum(self[m.group()] for m in PIECES.finditer(part))  # no list of all pieces


@lru_cache(maxsize=2)
def _counts(vocabulary: str) -> PieceCounts:
    return PieceCounts(json.loads(vocabulary))


def read_vocabulary(path: str) -> str:
    """The text of a tokenizer's JSON file; it travels with the job, so the
    executors need no copy of the file."""
    with open(path, encoding="utf-8") as f:
        return f.read()


def count_tokens(vocabulary: str, text: Column) -> Column:
    """Number of tokens of each whole text as a long; NULL and empty have 0."""

    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        tokens = _counts(vocabulary).tokens
        return pd.Series([tokens(t) if t else 0 for t in texts], dtype="int64")

    return of(text)
