"""Document quality from compressed sizes under two dictionaries.

One zstandard dictionary is built from text labelled good, one from text
labelled bad. Text that resembles the good sample shrinks more under the good
dictionary, and the other way round. The difference of the two compressed
sizes, divided by their sum, is calibrated to a probability by a logistic curve
fitted on labelled rows that built neither dictionary.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CHUNK_BYTES = 2048
DICTIONARY_BYTES = 65536
LEVEL = 3


@dataclass(frozen=True)
class CompressionClassifier:
    """Two dictionaries and the calibration weights over ``features``."""

    good: bytes
    bad: bytes
    weights: tuple[float, ...]


@lru_cache(maxsize=4)
def _compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    data = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
    if data:
        data.precompute_compress(level=LEVEL)
        return zstandard.ZstdCompressor(dict_data=data, write_content_size=False,
                                        write_dict_id=False)
    return zstandard.ZstdCompressor(level=LEVEL, write_content_size=False)


def features(text: str, good: bytes, bad: bytes) -> tuple[float, ...]:
    """(1, normalised difference, its square, compressed share, its square).

    The whole text counts. It is compressed in chunks, so that a long text
    leans on the dictionary as much as a short one.
    """
    data = text.encode("utf-8", "replace")
    with_good, with_bad = _compressor(good).compress, _compressor(bad).compress
    g = b = 0
    for at in range(0, len(data), CHUNK_BYTES):
        chunk = data[at:at + CHUNK_BYTES]
        g += len(with_good(chunk))
        b += len(with_bad(chunk))
    difference = 10.0 * (b - g) / (b + g)
    share = min(g, b) / len(data)
    return 1.0, difference, difference * difference, share, share * share


def _logistic(x: np.ndarray, y: np.ndarray, penalty: float = 1e-2) -> np.ndarray:
    """Ridge-penalised logistic regression by Newton steps."""
    w = np.zeros(x.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        gradient = x.T @ (p - y) + penalty * w
        hessian = (x * (p * (1 - p))[:, None]).T @ x + penalty * np.eye(len(w))
        step = np.linalg.solve(hessian, gradient)
        w -= step
        if np.abs(step).max() < 1e-8:
            break
    return w


def _dictionary(samples: list[bytes]) -> bytes:
    """A trained dictionary, or plain text as one where there is too little."""
    chunks = [s[at:at + CHUNK_BYTES] for s in samples for at in range(0, len(s), CHUNK_BYTES)]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, chunks).as_bytes()
    except zstandard.ZstdError:
        return b"".join(chunks)[-DICTIONARY_BYTES:]


def fit(docs: DataFrame, labels: DataFrame, *, doc_id: str = "doc_id", text: str = "text",
        quality: str = "quality", rows_per_class: int = 3000,
        longest_bytes: int = 32768) -> CompressionClassifier:
    """Fit on at most ``rows_per_class`` good and as many bad labelled rows.

    The rows are those with the smallest hashes of their ids, among texts of 1
    to ``longest_bytes`` bytes; both bounds keep what reaches the driver small.
    Two thirds of each class build the dictionaries, the rest calibrates.
    Labels other than 0 and 1, and labels without a document, are ignored. With
    a class missing, every text gets the same score, the share of good rows.
    """
    marked = (labels.select(F.col(doc_id).alias("_id"), F.col(quality).cast("int").alias("_good"))
              .where("_id IS NOT NULL AND _good IN (0, 1)"))
    order = F.xxhash64("_id")
    # twice the rows, as some of the ids may have no text of a fitting length
    ids = [marked.where(f"_good = {k}").orderBy(order, "_id").limit(2 * rows_per_class)
           for k in (0, 1)]
    texts = docs.select(F.col(doc_id).alias("_id"), F.col(text).alias("_text")).where(
        F.octet_length("_text").between(1, longest_bytes))
    sample: dict[int, list[str]] = {0: [], 1: []}
    rows = (texts.join(F.broadcast(ids[0].union(ids[1])), "_id")
            .withColumn("_order", order)
            .select("_good", "_order", "_text"))
    for k in (0, 1):
        sample[k] = [r["_text"] for r in rows.where(f"_good = {k}").orderBy("_order", "_text")
                     .limit(rows_per_class).collect()]
    built = {k: [t.encode() for i, t in enumerate(v) if i % 3] for k, v in sample.items()}
    if not sample[0] or not sample[1]:
        some = len(sample[0]) + len(sample[1])
        share = (len(sample[1]) + 1) / (some + 2)
        return CompressionClassifier(b"", b"", (float(np.log(share / (1 - share))), 0, 0, 0, 0))
    good, bad = _dictionary(built[1] or [t.encode() for t in sample[1]]), _dictionary(
        built[0] or [t.encode() for t in sample[0]])
    held = [(features(t, good, bad), k) for k, v in sample.items() for t in v[::3]]
    weights = _logistic(np.array([x for x, _ in held]), np.array([float(k) for _, k in held]))
    return CompressionClassifier(good, bad, tuple(map(float, weights)))


def score(model: CompressionClassifier, text: Column) -> Column:
    """Probability, 0 to 1, that a text is good; an empty or NULL text gets 0."""

    @F.pandas_udf("double")
    def of(texts: pd.Series) -> pd.Series:
        out = np.zeros(len(texts))
        for i, t in enumerate(texts):
            if t:
                x = np.dot(features(t, model.good, model.bad), model.weights)
                out[i] = 1 / (1 + np.exp(-np.clip(x, -30, 30)))
        return pd.Series(out)

    return of(text)
