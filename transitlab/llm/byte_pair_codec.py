"""Byte-pair encoding of whole texts to token ids, and decoding back to bytes.

A vocabulary gives every token a rank, which is also its id; the lower the rank,
the earlier two neighbours merge into that token. The merges are replayed over all
distinct pieces of many texts at once. An index lists, for every rank, the places
where a pair that makes its token stands. The ranks are taken in order, each with
all its places, and only the neighbours of a merged pair enter the index again. So
no rank is looked for in a piece that lacks it, and a piece is merged once, however
often it occurs.

Encoded texts are the ids as little-endian 32-bit numbers, the form in which
training jobs read them.
"""

from __future__ import annotations

import base64
import heapq
from functools import lru_cache
from itertools import islice

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from transitlab.llm.token_counts import PIECES

KEPT_PIECES = 300_000
MERGED_PIECES = 100_000
#: Above every rank: no pair.
NONE = 1 << 40


def read_ranks(path: str) -> str:
    """The text of a rank file: on each line a token in base64 and its rank. It
    travels with the job, so the executors need no copy of the file."""
    with open(path, encoding="ascii") as f:
        return f.read()


class Parts:
    """Arrays of different lengths one behind the other, looked up by number."""

    def __init__(self, data: np.ndarray, lengths: np.ndarray) -> None:
        self.data, self.lengths = data, lengths
        self.starts = np.cumsum(lengths) - lengths

    def joined(self, numbers: np.ndarray) -> np.ndarray:
        lengths = self.lengths[numbers]
        ends = np.cumsum(lengths)
        shift = self.starts[numbers] - ends + lengths
        return self.data[np.repeat(shift, lengths) + np.arange(ends[-1] if len(ends) else 0)]

    def extended(self, data: np.ndarray, lengths: np.ndarray) -> Parts:
        return Parts(np.concatenate([self.data, data]), np.concatenate([self.lengths, lengths]))


class Numbers(dict):
    """Numbers pieces in the order in which they are first asked for."""

    def __missing__(self, piece: str) -> int:
        self[piece] = number = len(self)
        return number


class Vocabulary:
    """Tokens, the pairs that make them, and the encoded pieces met so far."""

    def __init__(self, lines: str) -> None:
        ranks = {base64.b64decode(token): int(rank)
                 for token, rank in (line.split() for line in lines.splitlines() if line)}
        self.gap = max(ranks.values()) + 1
        tokens = {rank: token for token, rank in ranks.items()}
        every = [tokens.get(i, b"") for i in range(self.gap)]
        self.tokens = Parts(np.frombuffer(b"".join(every), np.uint8), np.array(list(map(len, every))))
        self.bytes = np.array([ranks[bytes([b])] for b in range(256)])
        pairs = sorted((ranks[token[:i]] * (self.gap + 1) + ranks[token[i:]], rank)
                       for token, rank in ranks.items() for i in range(1, len(token))
                       if token[:i] in ranks and token[i:] in ranks)
        self.pairs, self.makes = np.array([*pairs, (NONE ** 2 >> 20, NONE)]).T.copy()
        self.doubled = self.rank(np.arange(self.gap), np.arange(self.gap))
        self._forget()

    def _forget(self) -> None:
        self.numbers = Numbers()
        self.pieces = Parts(np.empty(0, "<u4"), np.empty(0, np.int64))

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of the token that neighbours make, ``NONE`` if there is none."""
        pair = left * (self.gap + 1) + right
        at = self.pairs.searchsorted(pair)
        return np.where(self.pairs[at] == pair, self.makes[at], NONE)

    def beside(self, rank: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """What a token makes with the symbols to its left, then to its right."""
        both = np.full(2 * len(left), rank)
        first, second = both.copy(), both
        first[:len(left)], second[len(left):] = left, right
        return self.rank(first, second)

    def merge(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all words, and how many each has, after all merges.

        The words stand one behind the other with gaps between. Where pairs of one
        rank overlap, the one further left merges. Should a merge make a pair of a
        lower rank than its own, that pair goes before the rest of its word.
        """
        data = np.frombuffer(b"".join(words), np.uint8)
        word = np.repeat(np.arange(len(words)), np.array(list(map(len, words)), np.int64))
        used = np.arange(len(data)) + word + 1
        symbols = np.full(len(data) + len(words) + 1, self.gap)
        symbols[used] = self.bytes[data]
        owner = np.zeros(len(symbols), np.int64)
        owner[used] = word
        after, before = np.arange(1, len(symbols) + 1), np.arange(-1, len(symbols) - 1)
        merged = np.zeros(len(symbols), dtype=bool)
        index: dict[int, list[np.ndarray]] = {}
        queue: list[int] = []

        def enter(places: np.ndarray, ranks: np.ndarray) -> None:
            found = ranks < NONE
            places, ranks = places[found], ranks[found]
            order = np.argsort(ranks, kind="stable")
            places, ranks = places[order], ranks[order]
            cuts = [0, *(np.flatnonzero(ranks[1:] != ranks[:-1]) + 1).tolist(), len(ranks)]
            for a, b in zip(cuts, cuts[1:]):
                if a == b:
                    continue
                rank = int(ranks[a])
                if rank not in index:
                    index[rank] = []
                    heapq.heappush(queue, rank)
                index[rank].append(places[a:b])

        enter(np.arange(len(symbols) - 1), self.rank(symbols[:-1], symbols[1:]))
        while queue:
            rank = heapq.heappop(queue)
            at = np.sort(np.concatenate(index.pop(rank)))
            at = at[~merged[at] & np.concatenate([[True], at[1:] != at[:-1]])]
            # some have merged with another neighbour since
            at = at[self.rank(symbols[at], symbols[after[at]]) == rank]
            overlaps = at[1:] == after[at[:-1]]
            if overlaps.any():
                number = np.arange(len(at))
                chain = np.maximum.accumulate(np.where(np.concatenate([[True], ~overlaps]), number, 0))
                at = at[(number - chain) % 2 == 0]
            if len(at) > 1 and (self.doubled[rank] < rank or self.beside(
                    rank, symbols[before[at]], symbols[after[after[at]]]).min() < rank):
                first = np.concatenate([[True], owner[at[1:]] != owner[at[:-1]]])
                if not first.all():
                    enter(at[~first], np.full((~first).sum(), rank))
                    at = at[first]
            right = after[at]
            symbols[at], merged[right] = rank, True
            after[at] = after[right]
            before[after[at]] = at
            left = before[at]
            enter(np.concatenate([left, at]), self.beside(rank, symbols[left], symbols[after[at]]))
        left = used[~merged[used]]
        return symbols[left].astype("<u4"), np.bincount(owner[left], minlength=len(words))

    def encode(self, texts: list[str]) -> list[bytes]:
        """Token ids of every text; its pieces are merged apart from each other."""
        if len(self.numbers) > KEPT_PIECES:
            self._forget()
        known, number = len(self.numbers), self.numbers.__getitem__
        split = [np.array(list(map(number, PIECES.findall(text))), np.int32) for text in texts]
        new = list(islice(self.numbers, known, None))
        for i in range(0, len(new), MERGED_PIECES):
            self.pieces = self.pieces.extended(*self.merge(
                [piece.encode("utf-8") for piece in new[i:i + MERGED_PIECES]]))
        return [self.pieces.joined(numbers).tobytes() for numbers in split]

    def decode(self, ids: bytes) -> bytes:
        numbers = np.frombuffer(ids, "<u4")
        if len(numbers) and (numbers.max() >= self.gap or not self.tokens.lengths[numbers].all()):
            raise ValueError("an id without a token")
        return self.tokens.joined(numbers).tobytes()


@lru_cache(maxsize=2)
def _vocabulary(ranks: str) -> Vocabulary:
    return Vocabulary(ranks)


def encode(ranks: str, text: Column) -> Column:
    """Token ids of each whole text as binary; NULL and empty have none. Strings
    that other vocabularies treat as special are ordinary text."""

    @F.pandas_udf("binary")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series(_vocabulary(ranks).encode(texts.fillna("").tolist()), dtype=object)

    # else Spark would encode a text anew for every function that reads the ids
    return of.asNondeterministic()(text)


def decode(ranks: str, ids: Column) -> Column:
    """The bytes that encoded ids stand for; NULL stays NULL. An id without a
    token is an error."""

    @F.pandas_udf("binary")
    def of(encoded: pd.Series) -> pd.Series:
        vocabulary = _vocabulary(ranks)
        return pd.Series([None if x is None else vocabulary.decode(x) for x in encoded], dtype=object)

    return of(ids)


def round_trip(ranks: str, text: Column) -> Column:
    """Token ids of each whole text and the bytes that they decode to, as a struct of
    ``ids`` and ``decoded``. One Python process does both, which saves memory."""

    @F.pandas_udf("ids binary, decoded binary")
    def of(texts: pd.Series) -> pd.DataFrame:
        vocabulary = _vocabulary(ranks)
        ids = vocabulary.encode(texts.fillna("").tolist())
        return pd.DataFrame({"ids": ids, "decoded": list(map(vocabulary.decode, ids))}, dtype=object)

    return of.asNondeterministic()(text)


def token_count(ids: Column) -> Column:
    """Number of tokens in an encoded text."""
    return (F.octet_length(ids) / 4).cast("long")
