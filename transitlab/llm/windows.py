"""Fixed-length windows of words as numbers, and packed blocks to exchange them.

The functions work on whole Arrow batches with numpy, inside Spark tasks. Words
are runs of bytes without white space. A window's hash is a Rabin-Karp polynomial
over its words' hashes, so that sliding by one word costs one step.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

PIECE_BYTES = 8 << 20
STEP = 1 << 16
SPACE = np.zeros(256, dtype=bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True
BASE, WORD_BASE = 0x9E3779B97F4A7C15 | 1, 0xC2B2AE3D27D4EB4F | 1


def powers(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64."""
    out = np.full(n, base, dtype=np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


def inverse(base: int) -> int:
    return pow(base, -1, 1 << 64)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit numbers over all others."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


BYTE_CODES = mixed(np.arange(1, 257, dtype=np.uint64))
POWERS, INVERSES = powers(BASE, STEP), powers(inverse(BASE), STEP)


def pieces(batch: pa.RecordBatch, limit: int = PIECE_BYTES
           ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """(ids, bytes, offsets) of consecutive rows with about ``limit`` bytes of
    text. The batch's columns are a long id and a text; NULL texts are empty."""
    ids = np.asarray(batch.column(0).to_numpy(zero_copy_only=False), dtype=np.int64)
    texts = batch.column(1).cast(pa.large_binary()).fill_null(b"")
    if not len(ids):
        return
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[
        texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", dtype=np.uint8)
    part = (offsets[:-1] - offsets[0]) // limit
    cuts = [0, *(np.flatnonzero(np.diff(part)) + 1), len(ids)]
    for a, b in zip(cuts, cuts[1:]):
        yield ids[a:b], data[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a]


def word_bounds(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of every word; a text's end also ends its last word."""
    space = SPACE[data]
    edge = np.zeros(len(data) + 1, dtype=bool)
    edge[offsets] = True
    before, after = np.empty(len(data), bool), np.empty(len(data), bool)
    before[:1], after[-1:] = True, True
    before[1:], after[:-1] = space[:-1], space[1:]
    before |= edge[:-1]
    after |= edge[1:]
    return np.flatnonzero(~space & before), np.flatnonzero(~space & after) + 1


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hash of every word's bytes, from running sums over the bytes."""
    low, high = np.empty(len(starts), np.uint64), np.empty(len(starts), np.uint64)
    unscaled = np.empty(len(starts), np.uint64)
    total, scale, unscale = np.uint64(0), 1, 1
    whole, back = pow(BASE, STEP, 1 << 64), pow(inverse(BASE), STEP, 1 << 64)
    sums = np.empty(STEP + 1, dtype=np.uint64)
    edges = np.arange(0, len(data) + STEP + 1, STEP)
    cuts, end_cuts = np.searchsorted(starts, edges), np.searchsorted(ends, edges)
    for i, at in enumerate(range(0, len(data) + 1, STEP)):
        part = data[at:at + STEP]
        codes = BYTE_CODES[part]
        codes *= POWERS[:len(part)] * np.uint64(scale)
        codes[:1] += total
        sums[0] = total
        np.cumsum(codes, out=sums[1:len(part) + 1])
        s, e = slice(cuts[i], cuts[i + 1]), slice(end_cuts[i], end_cuts[i + 1])
        here = starts[s] - at
        low[s], high[e] = sums[here], sums[ends[e] - at]
        unscaled[s] = INVERSES[here] * np.uint64(unscale)
        total = sums[len(part)]
        scale, unscale = scale * whole % (1 << 64), unscale * back % (1 << 64)
    return mixed((high - low) * unscaled + (ends - starts).astype(np.uint64))


def window_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """Hash of the ``length`` words from each word on; the last ones are left out."""
    n = len(words)
    if n < length:
        return np.empty(0, dtype=np.uint64)
    sums = np.zeros(n + 1, dtype=np.uint64)
    np.cumsum(words * powers(WORD_BASE, n), out=sums[1:])
    return mixed((sums[length:] - sums[:-length]) * powers(inverse(WORD_BASE), n - length + 1))


def pack(numbers: np.ndarray) -> bytes:
    """Non-negative integers in as few bytes each as the largest needs."""
    numbers = np.ascontiguousarray(numbers, dtype=np.uint64)
    width = max(1, (int(numbers.max()).bit_length() + 7) // 8) if len(numbers) else 1
    planes = numbers.view(np.uint8).reshape(-1, 8)[:, :width].T
    return bytes([width]) + np.ascontiguousarray(planes).tobytes()


def unpack(data: bytes) -> np.ndarray:
    planes = np.frombuffer(data, dtype=np.uint8, offset=1).reshape(data[0], -1)
    out = np.zeros((planes.shape[1], 8), dtype=np.uint8)
    out[:, :data[0]] = planes.T
    return out.view(np.uint64).reshape(-1)


def pack_sorted(numbers: np.ndarray) -> bytes:
    """Ascending integers as the first one and the packed steps."""
    numbers = np.ascontiguousarray(numbers, dtype=np.uint64)
    return numbers[:1].tobytes() + pack(np.diff(numbers)) if len(numbers) else b""


def unpack_sorted(data: bytes) -> np.ndarray:
    if not data:
        return np.empty(0, dtype=np.uint64)
    steps = unpack(data[8:])
    return np.cumsum(np.concatenate([np.frombuffer(data[:8], dtype=np.uint64), steps]),
                     dtype=np.uint64)


def pack_ids(ids: np.ndarray) -> bytes:
    """Long ids of either sign, as the smallest and packed differences from it."""
    low = int(ids.min())
    return low.to_bytes(8, "little", signed=True) + pack(
        ids.astype(np.uint64) - np.uint64(low % (1 << 64)))


def unpack_ids(data: bytes) -> np.ndarray:
    low = int.from_bytes(data[:8], "little", signed=True)
    return (unpack(data[8:]) + np.uint64(low % (1 << 64))).astype(np.int64)
