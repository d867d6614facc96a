"""Removal of byte strings that already occur in an earlier document.

Only suffixes that may be repeats are sorted. Every string of the wanted length
belongs to a group, named by the least hash among its shorter parts, so that equal
strings are in the same group and neighbours mostly are, too. First only the names
of the groups are exchanged. Where a group occurs in several documents, the bytes
under its strings follow, each stretch in one piece. There the suffixes, cut to the
length that matters, are sorted, and equal ones stand side by side.

A string may occur in any share of the documents: of equal stretches a task sends
only those of its smallest document, as the others are repeats in any case. A
stretch has a bounded length, so that one repetitive document is many small ones.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transitlab.llm import windows as w
from transitlab.llm.substring_dedup import bucket_count, unique_places

TASK_BYTES = 4 << 20
STRETCH = 1 << 12
NAMES = "bucket int, names binary, ids binary, starts binary"
STRETCHES = "bucket int, texts binary, sizes binary, ids binary, starts binary"
SPANS = "bucket int, ids binary, starts binary, sizes binary"


def _least_parts(data: np.ndarray, length: int) -> np.ndarray:
    """Least hash among the parts of every string of ``length`` bytes."""
    part = max(1, 2 * length // 5)
    count = len(data) - part + 1
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    eight = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    least = np.zeros(count, np.uint64)
    for at in (*range(0, part - 8, 8), max(0, part - 8)):
        least ^= eight[at:at + count] & np.uint64((1 << 8 * min(part, 8)) - 1)
        least *= np.uint64(w.BASE)
        least ^= least >> np.uint64(32)
    least *= np.uint64(w.WORD_BASE)
    wide, span = length - part + 1, 1
    while 2 * span <= wide:
        least = np.minimum(least[:-span], least[span:])
        span *= 2
    return np.minimum(least[:len(data) - length + 1], least[wide - span:])


def _stretches(data: np.ndarray, offsets: np.ndarray, length: int
               ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Neighbouring strings of one group: (document, first start, number of
    strings, name of the group)."""
    last = np.maximum(offsets[1:] - length + 1, offsets[:-1])
    inner = [np.arange(a, b, STRETCH) for a, b in zip(offsets, last) if b - a > STRETCH]
    edges = np.unique(np.concatenate([offsets, last, *inner]))
    starts, names, before = [], [], None
    for at in range(0, len(data) - length + 1, w.STEP):
        least = _least_parts(data[at:at + w.STEP + length - 1], length)
        new = np.empty(len(least), bool)
        new[0], new[1:] = least[0] != before, least[1:] != least[:-1]
        new[edges[slice(*np.searchsorted(edges, (at, at + len(least))))] - at] = True
        own = np.flatnonzero(new)
        starts.append(own + at)
        names.append(least[own])
        before = least[-1]
    starts = np.concatenate([*starts, [max(0, len(data) - length + 1)]]).astype(np.int64)
    names = w.mixed(np.concatenate([*names, np.empty(0, np.uint64)]))
    doc = np.searchsorted(offsets, starts[:-1], side="right") - 1
    inside = starts[:-1] < last[doc]
    return doc[inside], starts[:-1][inside], np.diff(starts)[inside], names[inside]


def _dealt(to: np.ndarray, buckets: int) -> tuple[np.ndarray, Iterator[tuple[int, slice]]]:
    """An order by bucket, and the part of it that each bucket has."""
    order = np.argsort(to, kind="stable")
    cuts = np.searchsorted(to[order], np.arange(buckets + 1))
    return order, ((int(b), slice(cuts[b], cuts[b + 1])) for b in np.flatnonzero(np.diff(cuts)))


def _by_name(names: np.ndarray, buckets: int) -> np.ndarray:
    return ((names >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)).astype(np.int64)


def _by_document(ids: np.ndarray, buckets: int) -> np.ndarray:
    return (w.mixed(ids.astype(np.uint64)) % np.uint64(buckets)).astype(np.int64)


def _blocks(rows: list[tuple], schema: str) -> pa.RecordBatch:
    columns = [c.split() for c in schema.split(", ")]
    values = list(zip(*rows)) or [()] * len(columns)
    return pa.RecordBatch.from_arrays(
        [pa.array(v, pa.int32() if kind == "int" else pa.binary()) for v, (_, kind) in zip(values, columns)],
        names=[name for name, _ in columns])


def _several(group: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Whether a row's group, given in order, has more than one id."""
    first = np.flatnonzero(np.concatenate([[True], group[1:] != group[:-1]]))
    differ = np.minimum.reduceat(ids, first) != np.maximum.reduceat(ids, first)
    return np.repeat(differ, np.diff([*first, len(ids)]))


def _group_names(length: int, buckets: int):
    """Groups of every document. Those that a task finds in several documents are
    known; only one entry is sent for each, to tell the other tasks. Known places
    have no names; their bucket is the document's."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, data, offsets in w.pieces(batch, TASK_BYTES):
                doc, starts, _, names = _stretches(data, offsets, length)
                if not len(doc):
                    continue
                names >>= np.uint64(24)  # others of this name are told apart by their bytes
                order = np.argsort(names, kind="stable")
                names, place, ids = names[order], (starts - offsets[doc])[order], ids[doc[order]]
                known = _several(names, ids)
                sent = np.flatnonzero(~known | np.concatenate([[True], names[1:] != names[:-1]]))
                bucket = _by_name(names[sent] << np.uint64(24), buckets)
                rows = [(b, w.pack_sorted(names[x]), w.pack_ids(ids[x]), w.pack(place[x]))
                        for order, parts in [_dealt(bucket, buckets)] for b, s in parts for x in [sent[order[s]]]]
                yield _blocks(rows + _places(ids[known], place[known], buckets), NAMES)
    return run


def _places(ids: np.ndarray, starts: np.ndarray, buckets: int) -> list[tuple]:
    order, parts = _dealt(_by_document(ids, buckets), buckets)
    return [(b, None, w.pack_ids(ids[order[s]]), w.pack(starts[order[s]])) for b, s in parts]


def _shared_groups(buckets: int):
    """Places of groups that occur in several documents, dealt by document."""
    def run(table: pa.Table) -> pa.Table:
        names, ids, starts, known_ids, known_starts = [], [], [], [], []
        for n, i, s in zip(*(table.column(c).to_pylist() for c in ("names", "ids", "starts"))):
            (known_ids if n is None else ids).append(w.unpack_ids(i))
            (known_starts if n is None else starts).append(w.unpack(s))
            if n is not None:
                names.append(w.unpack_sorted(n))
        if names:
            n, i, s = map(np.concatenate, (names, ids, starts))
            order = np.argsort(n)
            several = order[_several(n[order], i[order])]
            known_ids.append(i[several])
            known_starts.append(s[several])
        return pa.Table.from_batches([_blocks(_places(
            np.concatenate(known_ids), np.concatenate(known_starts), buckets), NAMES)])
    return run


def _places_of_documents(table: pa.Table) -> pa.Table:
    """One row per document: the places of its groups that others have, too."""
    ids = np.concatenate([w.unpack_ids(x) for x in table.column("ids").to_pylist()])
    starts = np.concatenate([w.unpack(x) for x in table.column("starts").to_pylist()])
    order = np.lexsort((starts, ids))
    ids, starts = ids[order], starts[order]
    cuts = [0, *(np.flatnonzero(ids[1:] != ids[:-1]) + 1), len(ids)]
    return pa.table({"_place": pa.array(ids[cuts[:-1]], pa.int64()), "places": pa.array(
        [w.pack_sorted(np.unique(starts[a:b])) for a, b in zip(cuts, cuts[1:])], pa.binary())})


def _shared_stretches(length: int, buckets: int):
    """The bytes of all places that were found. A stretch that is also in a smaller
    document of the task is a repeat as a whole and sent without its bytes."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(batch.column(2).is_valid())
            places = iter(batch.column(2).to_pylist())
            for ids, data, offsets in w.pieces(batch, TASK_BYTES):
                doc, starts, counts, names = _stretches(data, offsets, length)
                wanted = np.concatenate([w.unpack_sorted(next(places)).astype(np.int64) + a for a in offsets[:-1]])
                own = np.flatnonzero(np.isin(starts, wanted, assume_unique=True))
                own = own[np.argsort(ids[doc[own]], kind="stable")]
                if not len(own):
                    continue
                doc, starts, sizes, names = doc[own], starts[own], counts[own] + length - 1, names[own]
                ids, place, whole = ids[doc], starts - offsets[doc], data.tobytes()
                texts = [whole[a:a + n] for a, n in zip(starts.tolist(), sizes.tolist())]
                first: dict[bytes, int] = {}
                known = np.array([first.setdefault(t, i) != i for t, i in zip(texts, ids.tolist())])
                left = np.flatnonzero(~known)
                order, parts = _dealt(_by_name(names[left], buckets), buckets)
                rows = []
                for b, s in parts:
                    x = left[order[s]]
                    rows.append((b, pa.compress(b"".join([texts[i] for i in x]), codec="zstd", asbytes=True),
                                 w.pack(sizes[x]), w.pack_ids(ids[x]), w.pack(place[x])))
                order, parts = _dealt(_by_document(ids[known], buckets), buckets)
                for b, s in parts:
                    x = np.flatnonzero(known)[order[s]]
                    rows.append((b, None, w.pack(sizes[x]), w.pack_ids(ids[x]), w.pack(place[x])))
                yield _blocks(rows, STRETCHES)
    return run


def least_ids(texts: list[bytes], ids: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """The smallest id that has each string of the texts, whose owners are ``ids``,
    and where each text's strings begin in that list."""
    sizes = np.array([len(t) for t in texts])
    ends = np.cumsum(sizes)
    counts = sizes - length + 1
    first = np.concatenate([[0], np.cumsum(counts)])
    at = np.arange(first[-1]) + np.repeat(ends - sizes - first[:-1], counts)
    data = np.frombuffer(b"".join(texts), np.uint8)
    suffixes = np.lib.stride_tricks.sliding_window_view(data, length)[at].view(f"S{length}").reshape(-1)
    order = np.argsort(suffixes, kind="stable")
    ordered = suffixes[order]
    new = np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1]]))
    least = np.empty(len(at), np.int64)
    least[order] = np.repeat(np.minimum.reduceat(np.repeat(ids, counts)[order], new), np.diff([*new, len(at)]))
    return least, first


def _repeats(length: int, buckets: int):
    """Runs of strings that also start in a document with a smaller id, as intervals
    of bytes, dealt by document."""
    def run(table: pa.Table) -> pa.Table:
        texts, ids, starts, found = [], [], [], []
        for t, n, i, s in zip(*(table.column(c).to_pylist() for c in ("texts", "sizes", "ids", "starts"))):
            n, i, s = w.unpack(n).astype(np.int64), w.unpack_ids(i), w.unpack(s).astype(np.int64)
            if t is None:
                found.append((i, s, n))
                continue
            ends = np.cumsum(n)
            whole = pa.decompress(t, int(ends[-1]), codec="zstd", asbytes=True)
            texts += [whole[a:b] for a, b in zip((ends - n).tolist(), ends.tolist())]
            ids.append(i)
            starts.append(s)
        if texts:
            i, s = np.concatenate(ids), np.concatenate(starts)
            distinct: dict[bytes, int] = {}
            text = np.array([distinct.setdefault(t, len(distinct)) for t in texts])
            owner = np.full(len(distinct), np.iinfo(np.int64).max)
            np.minimum.at(owner, text, i)
            least, first = least_ids(list(distinct), owner, length)
            counts = np.diff(first)[text]
            entry = np.repeat(np.arange(len(text)), counts)
            within = np.arange(len(entry)) - np.repeat(np.cumsum(counts) - counts, counts)
            hit = np.flatnonzero(least[first[text][entry] + within] < i[entry])
            if len(hit):
                apart = (hit[1:] != hit[:-1] + 1) | (entry[hit[1:]] != entry[hit[:-1]])
                a, b = hit[np.concatenate([[True], apart])], hit[np.concatenate([apart, [True]])]
                found.append((i[entry[a]], s[entry[a]] + within[a], b - a + length))
        if not found:
            return pa.Table.from_batches([_blocks([], SPANS)])
        i, s, n = map(np.concatenate, zip(*found))
        order, parts = _dealt(_by_document(i, buckets), buckets)
        return pa.Table.from_batches([_blocks(
            [(b, w.pack_ids(i[x]), w.pack(s[x]), w.pack(n[x])) for b, p in parts for x in [order[p]]], SPANS)])
    return run


def _merged(table: pa.Table) -> pa.Table:
    """Maximal removed runs of each document."""
    ids = np.concatenate([w.unpack_ids(x) for x in table.column("ids").to_pylist()])
    starts, sizes = (np.concatenate([w.unpack(x) for x in table.column(c).to_pylist()]).astype(np.int64)
                     for c in ("starts", "sizes"))
    order = np.lexsort((starts, ids))
    ids, starts, ends = ids[order], starts[order], (starts + sizes)[order]
    change = np.concatenate([[True], ids[1:] != ids[:-1]])
    shift = np.cumsum(change) * (int(ends.max()) + 1)  # keeps one document's ends below the next one's starts
    reach = np.maximum.accumulate(ends + shift)
    opens = change | np.concatenate([[True], (starts + shift)[1:] > reach[:-1]])
    closes = np.concatenate([opens[1:], [True]])
    lists = pa.array([*np.flatnonzero(change[opens]), int(opens.sum())], pa.int32())
    return pa.table({
        "_place": pa.array(ids[change], pa.int64()),
        "starts": pa.ListArray.from_arrays(lists, pa.array(starts[opens], pa.int64())),
        "ends": pa.ListArray.from_arrays(lists, pa.array((reach - shift)[closes], pa.int64()))})


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes, removed, kept = [], [], []
        for text, starts, ends in zip(batch.column(1).cast(pa.large_binary()).to_pylist(),
                                      batch.column(2).to_pylist(), batch.column(3).to_pylist()):
            text, starts, ends = text or b"", starts or [], ends or []
            kept.append(b"".join(text[a:b] for a, b in zip([0, *ends], [*starts, len(text)])))
            sizes.append(len(text))
            removed.append(len(text) - len(kept[-1]))
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(sizes, pa.int64()), pa.array(removed, pa.int64()),
             batch.column(2), batch.column(3), pa.array(kept, pa.binary())],
            names=["_id", "n_bytes", "n_removed", "starts", "ends", "kept"])


def remove_repeated_strings(docs: DataFrame, *, doc_id: str = "doc_id", text: str = "text",
                            length: int = 50) -> DataFrame:
    """Every document without the strings that occur in one with a smaller id.

    Returns (_id, n_bytes, n_removed, starts, ends, kept): the maximal removed runs
    in UTF-8 bytes (NULL: none) and the bytes left. A NULL text is empty. Rows
    that repeat an id count as later documents in the order of their texts.
    """
    placed = unique_places(docs, doc_id, text)
    buckets = bucket_count(placed, "_text")
    names = placed.select("_place", "_text").mapInArrow(_group_names(length, buckets), NAMES)
    places = (names.groupBy("bucket").applyInArrow(_shared_groups(buckets), NAMES)
              .groupBy("bucket").applyInArrow(_places_of_documents, "_place long, places binary"))
    # both joins are left joins of the same columns, so that the texts are exchanged once
    stretches = (placed.join(places, "_place", "left").select("_place", "_text", "places", "_id")
                 .mapInArrow(_shared_stretches(length, buckets), STRETCHES))
    spans = (stretches.groupBy("bucket").applyInArrow(_repeats(length, buckets), SPANS)
             .groupBy("bucket").applyInArrow(_merged, "_place long, starts array<long>, ends array<long>"))
    kind = placed.schema["_id"].dataType.simpleString()
    return (placed.join(spans, "_place", "left").select("_id", "_text", "starts", "ends")
            .mapInArrow(_cut, f"_id {kind}, n_bytes long, n_removed long, starts array<long>, "
                              "ends array<long>, kept binary"))
