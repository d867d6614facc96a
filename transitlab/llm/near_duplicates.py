"""Near-duplicate documents by SetSketch registers and exact confirmation.

A document is the set of its word shingles. Its sketch holds registers: each
takes the least of the exponentially distributed hashes of all shingles, on a
logarithmic scale cut to whole steps. Registers of a union are the larger ones of
the two sketches, so parts of a set can be sketched apart. Two sets share a
register with a probability close to their Jaccard similarity. Documents that
agree on a band of registers are candidates; the likelihood of all registers
together estimates their similarity, and what may reach the threshold is
confirmed on the full sets.

Documents with the same set are one class from the start. Classes that share a
band's bucket are compared until each two are done or in one component.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transitlab.llm import windows as w
from transitlab.llm.buckets import bucket_components
from transitlab.llm.substring_dedup import unique_places
from transitlab.session import checkpoint_root, stored

REGISTERS, BAND = 63, 3
SCALE = 1.001
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
FACTORS = w.mixed(np.arange(1000, 1000 + REGISTERS, dtype=np.uint64)) | np.uint64(1)


def shingles(ids: np.ndarray, data: np.ndarray, offsets: np.ndarray, length: int
             ) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of every text, in order of text and hash, and
    where each text's begin. A text with fewer words is one shingle."""
    starts, ends = w.word_bounds(data, offsets)
    words = w.word_hashes(LOWER[data], starts, ends)
    first = np.searchsorted(starts, offsets)
    count = np.diff(first)
    hashes = w.window_hashes(words, length)
    doc = np.repeat(np.arange(len(ids)), count)
    full = np.flatnonzero(np.arange(len(hashes)) + length <= first[doc[:len(hashes)] + 1])
    short = np.flatnonzero((count > 0) & (count < length))
    alone = np.array([w.window_hashes(words[first[i]:first[i + 1]], count[i])[0] for i in short],
                     dtype=np.uint64)
    doc, hashes = np.concatenate([doc[full], short]), np.concatenate([hashes[full], alone])
    order = np.lexsort((hashes, doc))
    doc, hashes = doc[order], hashes[order]
    new = np.ones(len(doc), dtype=bool)
    new[1:] = (doc[1:] != doc[:-1]) | (hashes[1:] != hashes[:-1])
    doc, hashes = doc[new], hashes[new]
    return hashes, np.searchsorted(doc, np.arange(len(ids) + 1))


def registers(hashes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """One row of registers per non-empty set: steps of the least exponential."""
    sets = first[:-1][np.diff(first) > 0]
    out = np.empty((len(sets), REGISTERS), dtype=np.uint16)
    for k in range(REGISTERS if len(sets) else 0):
        least = np.minimum.reduceat((hashes * FACTORS[k]) >> np.uint64(16), sets)
        exponential = -np.log1p(-(least + 0.5) / 2.0 ** 48)
        out[:, k] = np.clip(np.floor(1 - np.log(exponential) / np.log(SCALE)) + 4000, 0, 65535)
    return out


def similarity(a: np.ndarray, b: np.ndarray, sizes_a: np.ndarray, sizes_b: np.ndarray) -> np.ndarray:
    """Jaccard similarity with the greatest likelihood, given how many registers
    of ``a`` are larger, smaller and equal, for sets of known sizes.

    With shares u and v of the union's elements in only one of the sets, a
    register of ``a`` is larger with chance u and smaller with chance v, so the
    sizes tie u and v to the one unknown, which a grid of values tries out.
    """
    more, less = (a > b).sum(1), (a < b).sum(1)
    share = sizes_a / (sizes_a + sizes_b)
    grid = np.linspace(0.005, 0.995, 100)[:, None]
    u = np.clip(share * (1 + grid) - grid, 1e-9, 1)
    v = np.clip((1 - share) * (1 + grid) - grid, 1e-9, 1)
    fit = more * np.log(u) + less * np.log(v) + (a.shape[1] - more - less) * np.log(grid)
    return grid[:, 0][np.argmax(fit, axis=0)]


def _sketch(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, data, offsets in w.pieces(batch):
                hashes, first = shingles(ids, data, offsets, length)
                sizes = np.diff(first)
                found = registers(hashes, first)
                sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(w.mixed(hashes), dtype=np.uint64)])
                whole = (sums[first[1:]] - sums[first[:-1]]).astype(np.uint64).view(np.int64)
                rows = iter(found)
                sketches = [next(rows).tobytes() if n else None for n in sizes]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids), pa.array(sizes.astype(np.int64)), pa.array(whole),
                     pa.array(sketches, pa.binary())],
                    names=["_place", "n_shingles", "whole", "sketch"])
    return run


def _confirmed(length: int, share: float):
    """Pairs of texts whose shingle sets are similar enough."""
    def sets(texts: pa.Array) -> list[np.ndarray]:
        batch = pa.RecordBatch.from_arrays([pa.array(np.arange(len(texts))), texts], names=["i", "t"])
        out = []
        for ids, data, offsets in w.pieces(batch):
            hashes, first = shingles(ids, data, offsets, length)
            out += [hashes[a:b] for a, b in zip(first, first[1:])]
        return out

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            good = []
            for x, y in zip(sets(batch.column(2)), sets(batch.column(3))):
                both = len(np.intersect1d(x, y, assume_unique=True))
                good.append(both > 0 and 100 * both >= round(100 * share) * (len(x) + len(y) - both))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1)],
                                             names=["a", "b"]).filter(pa.array(good, pa.bool_()))
    return run


def _likely(share: float):
    @F.pandas_udf("boolean")
    def of(a: pd.Series, b: pd.Series, n: pd.Series, m: pd.Series) -> pd.Series:
        if not len(a):
            return pd.Series([], dtype=bool)
        x, y = (np.frombuffer(b"".join(s), np.uint16).reshape(-1, REGISTERS) for s in (a, b))
        return pd.Series(similarity(x, y, n.to_numpy(), m.to_numpy()) >= share - 0.2)
    return of


def near_duplicates(docs: DataFrame, *, doc_id: str = "doc_id", text: str = "text",
                    length: int = 4, share: float = 0.8) -> DataFrame:
    """Component of every document: (_id, _text_hash, n_shingles, component, kept).

    Words are runs without white space, A-Z lower-cased; a document's set holds
    its runs of ``length`` words. Documents are linked from a Jaccard similarity
    of ``share`` on. A component is named for its smallest id and only that
    document is kept. Texts without words are linked with nothing. Rows that
    repeat an id are documents of their own, of which the first by text is kept.
    """
    checkpoint_root(docs.sparkSession)
    placed = unique_places(docs, doc_id, text)
    sketched = placed.select("_place", "_text").mapInArrow(
        _sketch(length), "_place long, n_shingles long, whole long, sketch binary").checkpoint()
    classes = (sketched.where("n_shingles > 0").groupBy("whole", "n_shingles")
               .agg(F.min_by(F.struct("_place", "sketch"), "_place").alias("first"))
               .select(F.col("first._place").alias("node"), "whole", "n_shingles",
                       F.col("first.sketch").alias("sketch")).checkpoint())
    bands = F.transform(F.sequence(F.lit(0), F.lit(REGISTERS // BAND - 1)), lambda i: F.xxhash64(
        i, F.substring("sketch", i * (2 * BAND) + 1, F.lit(2 * BAND))))
    keys = classes.select("node", F.explode(bands).alias("bucket"))
    shared = keys.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1").select("bucket")
    keys = stored(keys.join(shared, "bucket"))
    # every round exchanges the texts again, so those that share no bucket stay out
    compared = stored(placed.select("_place", "_text").join(
        keys.select(F.col("node").alias("_place")).distinct(), "_place", "left_semi"))
    side = lambda n: classes.select(F.col("node").alias(n), F.col("sketch").alias(f"{n}_sketch"),
                                    F.col("n_shingles").alias(f"{n}_size"))
    texts = lambda n: compared.select(F.col("_place").alias(n), F.col("_text").alias(f"{n}_text"))

    def similar(pairs: DataFrame) -> DataFrame:
        likely = (pairs.join(side("a"), "a").join(side("b"), "b")
                  .where(F.least("a_size", "b_size") >= (share - 1e-9) * F.greatest("a_size", "b_size"))
                  .where(_likely(share)("a_sketch", "b_sketch", "a_size", "b_size")).select("a", "b"))
        return (likely.join(texts("a"), "a").join(texts("b"), "b").select("a", "b", "a_text", "b_text")
                .mapInArrow(_confirmed(length, share), "a long, b long"))

    labels = bucket_components(keys, similar)
    named = classes.join(labels, "node", "left").select(
        "whole", "n_shingles", F.coalesce("component", "node").alias("component"))
    members = (sketched.join(named, ["whole", "n_shingles"], "left")
               .select("_place", "n_shingles", F.coalesce("component", "_place").alias("_component")))
    ids = placed.select("_place", "_id", F.xxhash64("_text").alias("_text_hash"))
    names = ids.select(F.col("_place").alias("_component"), F.col("_id").alias("component"))
    return (members.join(ids, "_place").join(names, "_component")
            .select("_id", "_text_hash", "n_shingles", "component", (F.col("_place") == F.col("_component")).alias("kept")))
