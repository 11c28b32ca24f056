"""Words, lines and word n-grams of text columns as 64-bit hashes.

Arrow keeps a text column as one run of UTF-8 bytes, so words are found and
hashed for many documents at once with NumPy, without a Python string per
word. A hash is a polynomial of random byte values, finished with a mixing
step; equal byte runs have equal hashes, and different ones differ except by
chance (about one pair in 2**64).
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Texts are worked on in slices of about this many bytes; a longer text is a slice of its own.
SLICE_BYTES = 4 << 20
#: Hash arithmetic needs some 24 bytes per text byte, so it runs over pieces of this size.
PIECE_BYTES = 1 << 19

WORD_BYTES = np.ones(256, bool)
WORD_BYTES[[0x20, *range(0x09, 0x0E)]] = False

MULTIPLIER = 0x9E3779B97F4A7C15 | 1


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit result."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(MULTIPLIER))
#: The same with A-Z valued as a-z.
FOLDED_VALUES = BYTE_VALUES.copy()
FOLDED_VALUES[65:91] = BYTE_VALUES[97:123]


@lru_cache(maxsize=1)
def _usual_powers() -> tuple[np.ndarray, np.ndarray]:
    return _powers(PIECE_BYTES + 1)


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first n powers of MULTIPLIER and of its inverse, modulo 2**64."""
    out = []
    for base in (MULTIPLIER, pow(MULTIPLIER, -1, 1 << 64)):
        power = np.full(n, base, np.uint64)
        power[0] = 1
        out.append(np.cumprod(power, dtype=np.uint64))
    return out[0], out[1]


def slices(batches: Iterator[pa.RecordBatch], column: str = "text") -> Iterator[pa.RecordBatch]:
    """The batches cut so that ``column`` holds at most SLICE_BYTES, or one row."""
    for batch in batches:
        if not batch.num_rows:
            continue
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
        at = 0
        while at < batch.num_rows:
            before = ends[at - 1] if at else 0
            to = max(at + 1, int(np.searchsorted(ends, before + SLICE_BYTES, "right")))
            yield batch.slice(at, to - at)
            at = to


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A text column's UTF-8 bytes and the n + 1 offsets of its rows; null is empty."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if data is None or offsets[-1] == offsets[0]:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def find_runs(data: np.ndarray, offsets: np.ndarray, members: np.ndarray = WORD_BYTES) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every longest run of ``members`` bytes within a row,
    and the number of runs before each row (n + 1 values)."""
    if not len(data):
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(len(offsets), np.int64)
    inside = members[data]
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    begins = offsets[:-1][offsets[:-1] < len(data)]
    first[begins] = inside[begins]
    finals = offsets[1:][offsets[1:] > 0] - 1
    last[finals] = inside[finals]
    starts = np.flatnonzero(first)
    return starts, np.flatnonzero(last) + 1, np.searchsorted(starts, offsets)


def hash_runs(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, values: np.ndarray = BYTE_VALUES) -> np.ndarray:
    """A hash of each byte run (runs in ascending order, not overlapping)."""
    out = np.zeros(len(starts), np.uint64)
    at = 0
    while at < len(starts):
        low = starts[at]
        to = max(at + 1, int(np.searchsorted(ends, low + PIECE_BYTES, "right")))
        size = int(ends[to - 1] - low)
        power, inverse = _usual_powers() if size <= PIECE_BYTES else _powers(size + 1)
        sums = np.zeros(size + 1, np.uint64)
        np.cumsum(values[data[low : low + size]] * power[:size], out=sums[1:])
        out[at:to] = (sums[ends[at:to] - low] - sums[starts[at:to] - low]) * inverse[starts[at:to] - low]
        at = to
    return mix(out)


def word_hashes(texts: pa.Array, values: np.ndarray = BYTE_VALUES) -> tuple[np.ndarray, np.ndarray]:
    """A hash of every word, and the number of words before each row (n + 1 values)."""
    data, offsets = text_bytes(texts)
    starts, ends, bounds = find_runs(data, offsets)
    return hash_runs(data, starts, ends, values), bounds


def rows_of(bounds: np.ndarray) -> np.ndarray:
    """The row of each item, from the items before each row."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def ngram_hashes(words: np.ndarray, bounds: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For every n consecutive words of a row: their hash and the index of the
    first word; and the n-grams before each row."""
    counts = np.maximum(np.diff(bounds) - (n - 1), 0)
    after = np.concatenate(([0], np.cumsum(counts)))
    at = np.arange(after[-1]) + np.repeat(bounds[:-1] - after[:-1], counts)
    out = np.zeros(len(at), np.uint64)
    for k in range(n):
        out = mix(out * np.uint64(MULTIPLIER) + words[at + k])
    return out, at, after


def repeated(values: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Whether an equal value stands earlier in the item's row, and whether one stands anywhere else in it."""
    keys = mix(values + rows.astype(np.uint64) * np.uint64(MULTIPLIER))
    order = np.argsort(keys, kind="stable")
    same = keys[order[1:]] == keys[order[:-1]]
    earlier = np.zeros(len(keys), bool)
    earlier[order[1:][same]] = True
    anywhere = earlier.copy()
    anywhere[order[:-1][same]] = True
    return earlier, anywhere


def sum_rows(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum of the items of each row."""
    sums = np.concatenate(([0], np.cumsum(values)))
    return sums[bounds[1:]] - sums[bounds[:-1]]
