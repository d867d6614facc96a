"""Stretches of a text that repeat one passage over and over.

A run is a stretch of words that repeats with a smallest period, four times or
more, and that neither neighbour extends. Periods are searched by octave, from a
power of two to the next. Whatever repeats with a period of an octave covers one of
the boundaries set at twice the octave's lowest period. So at each boundary only the
Z-values for the octave's periods are needed: how far the words on either side agree
with those one period further on.

Long texts are cut into overlapping tiles, small ones for short periods and larger
ones for long periods, which Spark deals out. A run that crosses tiles leaves a
fragment in each. The fragments are brought together by document and period, and
those that overlap or touch are one stretch.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from transitlab.llm import windows as w
from transitlab.llm.substring_dedup import unique_places
from transitlab.llm.texts import words

CYCLES = 4
LEAST_WORDS = 6
TILE = 1 << 14
#: The octaves that share the smallest tiles.
SHORT_OCTAVES = 11
COMPARED = 1 << 21
TILES = "_place long, first long, octaves int, opened boolean, closed boolean, words binary"
FRAGMENTS = "_place long, period long, start long, end long"


class Hashes:
    """Tells whether stretches of words agree, from running sums. Only differing
    words can be taken for equal, and rarely, so what is found is compared again."""

    def __init__(self, codes: np.ndarray) -> None:
        self.powers = w.powers(w.WORD_BASE, len(codes) + 1)
        self.sums = np.zeros(len(codes) + 1, dtype=np.uint64)
        np.cumsum(codes * self.powers[:-1], out=self.sums[1:])

    def agree(self, at: np.ndarray, period: np.ndarray, length: np.ndarray | int) -> np.ndarray:
        """Whether the ``length`` words from ``at`` on return after ``period``."""
        sums, later = self.sums, at + period
        return ((sums[at + length] - sums[at]) * self.powers[period]
                == sums[later + length] - sums[later])

    def extent(self, at: np.ndarray, period: np.ndarray, limit: np.ndarray, step: int) -> np.ndarray:
        """Z-values: up to ``limit`` words before (step -1) or from (step 1) ``at``
        on that agree with those one period later."""
        low, high = np.zeros_like(limit), np.maximum(limit, 0)
        while (low < high).any():
            mid = (low + high + 1) // 2
            good = self.agree(at - mid if step < 0 else at, period, mid)
            low, high = np.where(good, mid, low), np.where(good, high, mid - 1)
        return low


def _octave(hashes: Hashes, edges: np.ndarray, opened: np.ndarray, closed: np.ndarray,
            octave: int) -> np.ndarray:
    """Rows (tile, start, end of the repeating stretch, period): places whose word
    returns one period later. ``opened`` and ``closed`` tiles begin or end inside
    a text, and what may go on there counts from two periods on."""
    size, found = 1 << octave, []
    length = np.diff(edges)
    used = np.flatnonzero((length >= max(CYCLES * size, LEAST_WORDS)) | ((opened | closed) & (length > size)))
    count = -(-length[used] // (2 * size))
    tile = np.repeat(used, count)
    at = edges[tile] + 2 * size * (np.arange(len(tile)) - np.repeat(np.cumsum(count) - count, count))
    periods = size + np.arange(size)
    for i in range(0, len(at), max(1, COMPARED // size)):
        t = tile[i:i + max(1, COMPARED // size), None]
        c = at[i:i + max(1, COMPARED // size), None]
        low, last = edges[t], edges[t + 1]
        # of a stretch across the boundary, one side has at least ``size`` words
        after = c + periods + size <= last
        before = (c - size >= low) & (c + periods <= last)
        good = after & hashes.agree(np.where(after, c, 0), np.where(after, periods, 0), size * after)
        good |= before & hashes.agree(np.where(before, c - size, 0), np.where(before, periods, 0), size * before)
        row, column = np.nonzero(good)
        t, c, low, last, q = t[row, 0], c[row, 0], low[row, 0], last[row, 0], periods[column]
        start = c - hashes.extent(c, q, c - low, -1)
        end = c + hashes.extent(c, q, last - q - c, 1)
        found.append(np.stack([t, start, end, q], axis=1)[_counts(
            end - start, q, (opened[t] & (start == low)) | (closed[t] & (end + q == last)), size)])
    return np.concatenate(found) if found else np.empty((0, 4), dtype=np.int64)


def _counts(length: np.ndarray, period: np.ndarray, cut: np.ndarray, size: int) -> np.ndarray:
    whole = length + period >= np.maximum(CYCLES * period, LEAST_WORDS)
    return whole | (cut & (length >= CYCLES * size - period))


def fragments(codes: np.ndarray, edges: np.ndarray, octaves: np.ndarray, opened: np.ndarray,
              closed: np.ndarray) -> Iterator[tuple[int, int, int, int]]:
    """(tile, period, start, end) of the repeating stretches in every tile. The
    tiles' words stand one behind the other in ``codes``, cut at ``edges``;
    ``octaves`` has a bit for every octave that is looked for in a tile."""
    hashes, found = Hashes(codes), [np.empty((0, 4), dtype=np.int64)]
    for octave in range(int(octaves.max(initial=0)).bit_length()):
        asked = (octaves >> octave) & 1 > 0
        if (np.diff(edges)[asked] > 1 << octave).any():
            rows = _octave(hashes, edges, opened, closed, octave)
            found.append(rows[asked[rows[:, 0]]])
    rows = np.unique(np.concatenate(found), axis=0)
    ends = rows[:, 2] + rows[:, 3]
    rows = rows[np.lexsort((rows[:, 3], ends, rows[:, 1]))]
    known: tuple[int, int, int] | None = None
    for tile, start, end, period in rows.tolist():
        # a multiple of the period over the same words says nothing new
        if known and known[:2] == (start, end + period) and period % known[2] == 0:
            continue
        if not known or known[:2] != (start, end + period):
            known = (start, end + period, period)
        equal = codes[start:end] == codes[start + period:end + period]
        turns = np.flatnonzero(np.diff(np.concatenate([[False], equal, [False]])))
        for a, b in zip(turns[::2].tolist(), turns[1::2].tolist()):
            yield tile, period, start + a - int(edges[tile]), start + b - int(edges[tile])


def _batch(rows: list[tuple[int, int, int, int]]) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [()] * 4
    return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns],
                                      names=["_place", "period", "start", "end"])


def _whole_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Fragments of texts that are a tile each."""
    for batch in batches:
        for ids, data, offsets in w.pieces(batch):
            starts, ends = w.word_bounds(data, offsets)
            edges = np.searchsorted(starts, offsets)
            inside = np.zeros(len(ids), dtype=bool)
            yield _batch([(int(ids[t]), q, a, b) for t, q, a, b in fragments(
                w.word_hashes(data, starts, ends), edges, np.full(len(ids), (1 << SHORT_OCTAVES + 2) - 1),
                inside, inside)])


def _tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Long texts cut into tiles, their words numbered."""
    for batch in batches:
        for ids, data, offsets in w.pieces(batch, 1):
            for place, a, b in zip(ids.tolist(), offsets, offsets[1:]):
                part = data[a:b]
                starts, ends = w.word_bounds(part, np.array([0, len(part)]))
                codes = np.unique(w.word_hashes(part, starts, ends), return_inverse=True)[1]
                n = len(codes)
                for octaves, core, reach in _tilings(n):
                    for first in range(0, n, core):
                        tile = codes[first:first + core + reach]
                        yield pa.RecordBatch.from_arrays(
                            [pa.array([x], k) for x, k in (
                                (place, pa.int64()), (first, pa.int64()), (octaves, pa.int32()), (first > 0, pa.bool_()),
                                (first + len(tile) < n, pa.bool_()), (w.pack(tile), pa.binary()))],
                            names=["_place", "first", "octaves", "opened", "closed", "words"])
                        if first + len(tile) >= n:
                            break


def _tilings(n: int) -> Iterator[tuple[int, int, int]]:
    """(octaves as bits, words per tile, further words) that a text of ``n`` words
    needs. Neighbouring tiles share two periods and more."""
    yield (1 << SHORT_OCTAVES) - 1, TILE // 2, CYCLES << SHORT_OCTAVES - 1
    octave = SHORT_OCTAVES
    while CYCLES << octave <= n:
        yield 1 << octave, 2 * CYCLES << octave, CYCLES << octave
        octave += 1


def _tile_fragments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            codes = w.mixed(w.unpack(row["words"]) + np.uint64(1))
            flag = lambda name: np.array([row[name]])
            yield _batch([(row["_place"], q, a + row["first"], b + row["first"]) for _, q, a, b in fragments(
                codes, np.array([0, len(codes)]), flag("octaves"), flag("opened"), flag("closed"))])


def _stitched(found: DataFrame) -> DataFrame:
    """(_place, start, length, period) of every run, once, with its least period."""
    order = Window.partitionBy("_place", "period").orderBy("start", "end")
    reached = F.max("end").over(order.rowsBetween(Window.unboundedPreceding, -1))
    apart = F.when(F.col("start") <= reached, 0).otherwise(1)
    joined = (found.distinct().withColumn("apart", apart)
              .withColumn("stretch", F.sum("apart").over(order))
              .groupBy("_place", "period", "stretch")
              .agg(F.min("start").alias("start"), F.max("end").alias("end")))
    length = F.col("end") - F.col("start") + F.col("period")
    return (joined.withColumn("length", length)
            .where(F.col("length") >= F.greatest(F.lit(LEAST_WORDS), CYCLES * F.col("period")))
            .groupBy("_place", "start", "length").agg(F.min("period").alias("period")))


def _collapsed(split: Column, runs: Column) -> Column:
    """The words left when each run keeps its first period only."""
    dropped = F.flatten(F.transform(runs, lambda r: F.sequence(
        r["start"] + r["period"], r["start"] + r["length"] - 1)))
    left = F.array_except(F.sequence(F.lit(0).cast("long"), F.size(split).cast("long") - 1), dropped)
    return F.array_join(F.when(F.size(runs) > 0, F.transform(
        left, lambda i: F.get(split, i.cast("int")))).otherwise(split), " ")


def find_runs(docs: DataFrame, *, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Every document with its runs: (_id, n_words, runs, collapsed).

    Words are runs without white space, numbered from 0. ``runs`` lists (start,
    length, period) by start and period. ``collapsed`` is the text with the first
    period of every run only, its words joined by one space. NULL texts have no
    words, no runs and an empty ``collapsed``. Rows that repeat an id are documents
    of their own.
    """
    placed = unique_places(docs, doc_id, text)
    texts, size = placed.select("_place", "_text"), F.octet_length("_text")
    # so many bytes hold half as many words at most
    found = texts.where(size <= 2 * TILE).mapInArrow(_whole_texts, FRAGMENTS).union(
        texts.where(size > 2 * TILE).mapInArrow(_tiles, TILES)
        .repartition("_place", "octaves", "first").mapInArrow(_tile_fragments, FRAGMENTS))
    runs = _stitched(found).groupBy("_place").agg(
        F.sort_array(F.collect_list(F.struct("start", "period", "length"))).alias("_sorted"))
    listed = F.transform("_sorted", lambda r: F.struct(r["start"], r["length"], r["period"]))
    empty = F.array().cast("array<struct<start: bigint, length: bigint, period: bigint>>")
    return (placed.join(runs, "_place", "left")
            .select("_id", words(F.col("_text")).alias("_split"), F.coalesce(listed, empty).alias("runs"))
            .select("_id", F.size("_split").cast("long").alias("n_words"), "runs",
                    _collapsed(F.col("_split"), F.col("runs")).alias("collapsed")))


def greatest_run(runs: Column) -> Column:
    """The run with the most repetitions, counted exactly; of equal ones the first,
    then the one of the shorter period. NULL without runs."""
    best = F.array_max(F.transform(runs, lambda r: F.struct(
        (r["length"] / r["period"]).alias("times"), (-r["start"]).alias("start"),
        (-r["period"]).alias("period"), r["length"].alias("length"))))
    return F.when(best.isNotNull(), F.struct(
        (-best["start"]).alias("start"), best["length"].alias("length"), (-best["period"]).alias("period")))
