"""Removal of word passages that already occurred earlier in the corpus.

Every window of a fixed number of words gets a Rabin-Karp hash. Spark brings
equal hashes together; each window whose words also start at an earlier place (a
smaller document id, or the same document further up) is marked, and the marked
windows of a document merge into maximal removal intervals.

A passage may occur in any share of the documents. Each task first settles the
repeats among its own documents and sends only the first occurrence of every
window, so that a hot passage costs one entry per task. Entries travel in
packed blocks of a few bytes per window.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transitlab.llm import windows as w
from transitlab.session import checkpoint_root

BUCKET_BYTES = 4 << 20
BLOCKS = "bucket int, hashes binary, ids binary, starts binary"


def unique_places(docs: DataFrame, doc_id: str, text: str) -> DataFrame:
    """(_place, _id, _text): a distinct long per row, ordered like the ids.

    Distinct ids serve themselves. If an id is NULL or repeated, the rows are
    sorted by id and text, NULL ids last, and numbered in that order.
    """
    rows = docs.select(F.col(doc_id).alias("_id"), F.col(text).alias("_text"))
    ids = rows.groupBy("_id").count().where("count > 1 OR _id IS NULL")
    if not ids.limit(1).count():
        return rows.select(F.col("_id").cast("long").alias("_place"), "_id", "_text")
    checkpoint_root(docs.sparkSession)
    return (rows.sort(F.col("_id").asc_nulls_last(), "_text")
            .select(F.monotonically_increasing_id().alias("_place"), "_id", "_text").checkpoint())


def bucket_count(docs: DataFrame, text: str) -> int:
    """Buckets among which text of this size is dealt: one for every 4 MB."""
    size = docs.agg(F.sum(F.octet_length(text).cast("long"))).first()[0] or 0
    return max(8, -(-size // BUCKET_BYTES))


def _first_windows(length: int, buckets: int):
    """Blocks of a task's distinct windows. A block without hashes holds windows
    that are repeats within the task; its bucket is any."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, data, offsets in w.pieces(batch):
                if not np.all(ids[1:] > ids[:-1]):  # places must rise with the ids
                    order = np.argsort(ids, kind="stable")
                    data = np.concatenate([data[offsets[i]:offsets[i + 1]] for i in order])
                    offsets = np.concatenate([[0], np.cumsum(np.diff(offsets)[order])])
                    ids = ids[order]
                starts, ends = w.word_bounds(data, offsets)
                first = np.searchsorted(starts, offsets)  # each text's first word
                hashes = w.window_hashes(w.word_hashes(data, starts, ends), length)
                doc = np.repeat(np.arange(len(ids)), np.diff(first))[:len(hashes)]
                inside = np.arange(len(hashes)) + length <= first[doc + 1]
                at = np.flatnonzero(inside)
                if not len(at):
                    continue
                found, doc = hashes[at], doc[at]
                order = np.argsort(found)
                ordered = found[order]
                new = np.concatenate([[True], ordered[1:] != ordered[:-1]])
                group = np.flatnonzero(new)
                earliest = np.minimum.reduceat(order, group)
                repeats = np.ones(len(at), dtype=bool)
                repeats[earliest] = False
                place = at - first[doc]
                rows = []
                distinct = ordered[group]
                bucket = (distinct >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)
                cuts = np.searchsorted(bucket, np.arange(buckets + 1))
                for b in np.flatnonzero(np.diff(cuts)):
                    s = slice(cuts[b], cuts[b + 1])
                    e = earliest[s]
                    rows.append((int(b), w.pack_sorted(distinct[s]), w.pack_ids(ids[doc[e]]),
                                 w.pack(place[e])))
                if repeats.any():
                    rows.append((int(ids[0] % buckets), None, w.pack_ids(ids[doc[repeats]]),
                                 w.pack(place[repeats])))
                yield _blocks(rows)
    return run


def _blocks(rows: list[tuple]) -> pa.RecordBatch:
    kinds = (pa.int32(), pa.binary(), pa.binary(), pa.binary())
    columns = list(zip(*rows)) or [()] * 4
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)],
                                      names=["bucket", "hashes", "ids", "starts"])


def _later_windows(buckets: int):
    """Of equal windows in a bucket all but the earliest, dealt by document."""
    def run(table: pa.Table) -> pa.Table:
        hashes, ids, starts, known_ids, known_starts = [], [], [], [], []
        for h, i, s in zip(*(table.column(c).to_pylist() for c in ("hashes", "ids", "starts"))):
            (known_ids if h is None else ids).append(w.unpack_ids(i))
            (known_starts if h is None else starts).append(w.unpack(s))
            if h is not None:
                hashes.append(w.unpack_sorted(h))
        if hashes:
            h, i, s = map(np.concatenate, (hashes, ids, starts))
            order = np.argsort(h)
            ordered = h[order]
            equal = ordered[1:] == ordered[:-1]
            order = order[np.concatenate([equal, [False]]) | np.concatenate([[False], equal])]
            order = order[np.lexsort((s[order], i[order], h[order]))]
            later = np.concatenate([[False], h[order][1:] == h[order][:-1]])[:len(order)]
            known_ids.append(i[order][later])
            known_starts.append(s[order][later])
        i, s = np.concatenate(known_ids), np.concatenate(known_starts)
        return deal(i, s, buckets)
    return run


def deal(ids: np.ndarray, starts: np.ndarray, buckets: int) -> pa.Table:
    """Marked windows as blocks, dealt by document."""
    to = (w.mixed(ids.astype(np.uint64)) % np.uint64(buckets)).astype(np.int64)
    order = np.argsort(to, kind="stable")
    cuts = np.searchsorted(to[order], np.arange(buckets + 1))
    parts = [(b, order[cuts[b]:cuts[b + 1]]) for b in np.flatnonzero(np.diff(cuts))]
    return pa.Table.from_batches([_blocks(
        [(int(b), None, w.pack_ids(ids[x]), w.pack(starts[x])) for b, x in parts])])


def merged_intervals(length: int):
    """Marked windows of each document merged: its intervals' starts and ends."""
    def run(table: pa.Table) -> pa.Table:
        ids = np.concatenate([w.unpack_ids(x) for x in table.column("ids").to_pylist()])
        starts = np.concatenate([w.unpack(x) for x in table.column("starts").to_pylist()])
        starts = starts.astype(np.int64)
        order = np.lexsort((starts, ids))
        ids, starts = ids[order], starts[order]
        change = ids[1:] != ids[:-1]
        opens = np.concatenate([[True], change | (starts[1:] > starts[:-1] + length)])
        closes = np.concatenate([opens[1:], [True]])
        owner = ids[opens]
        lists = np.concatenate([[0], np.flatnonzero(owner[1:] != owner[:-1]) + 1, [len(owner)]])
        lists = pa.array(lists, pa.int32())
        return pa.table({
            "_place": pa.array(owner[lists.to_numpy()[:-1]], pa.int64()),
            "starts": pa.ListArray.from_arrays(lists, pa.array(starts[opens], pa.int64())),
            "ends": pa.ListArray.from_arrays(lists, pa.array(starts[closes] + length, pa.int64()))})
    return run


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Take the intervals out of each text."""
    for batch in batches:
        counts, removed, kept = [], [], []
        texts = batch.column(1).cast(pa.large_binary())
        for text, starts, ends in zip(texts, batch.column(2).to_pylist(), batch.column(3).to_pylist()):
            words = (text.as_py() or b"").split()
            left, at = [], 0
            for a, b in zip(starts or (), ends or ()):
                left += words[at:a]
                at = b
            left += words[at:]
            counts.append(len(words))
            removed.append(len(words) - len(left))
            kept.append(b" ".join(left))
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(counts, pa.int64()), pa.array(removed, pa.int64()),
             batch.column(2), batch.column(3), pa.array(kept, pa.binary()).cast(pa.string())],
            names=["_id", "n_words", "n_removed", "starts", "ends", "kept"])


def remove_repeated_windows(docs: DataFrame, *, doc_id: str = "doc_id", text: str = "text",
                            length: int = 20) -> DataFrame:
    """Every document without the words of windows that occurred earlier.

    Returns (_id, n_words, n_removed, starts, ends, kept): the removal intervals
    in word positions (NULL: none) and the words left, joined by one space. NULL
    and empty texts have no words. Rows that repeat an id count as later
    documents in the order of their texts. Two different windows share one of
    2**64 hashes with a chance of about n * n / 2**65 for n distinct windows.
    """
    placed = unique_places(docs, doc_id, text)
    buckets = bucket_count(placed, "_text")
    blocks = placed.select("_place", "_text").mapInArrow(_first_windows(length, buckets), BLOCKS)
    marked = blocks.groupBy("bucket").applyInArrow(_later_windows(buckets), BLOCKS)
    spans = marked.groupBy("bucket").applyInArrow(
        merged_intervals(length), "_place long, starts array<long>, ends array<long>")
    kind = placed.schema["_id"].dataType.simpleString()
    return (placed.join(spans, "_place", "left").select("_id", "_text", "starts", "ends")
            .mapInArrow(_cut, f"_id {kind}, n_words long, n_removed long, starts array<long>, "
                              "ends array<long>, kept string"))
