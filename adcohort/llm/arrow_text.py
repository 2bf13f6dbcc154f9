"""Byte and word views of a column of texts, for numpy code inside tasks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Text bytes handled at once; one longer text is handled alone.
SLICE_BYTES = 4 << 20

SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True
LETTERS = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)
_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every bit depends on all (a finalizer of xorshifts)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def runs(sizes: np.ndarray, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Neighbouring rows of about ``limit`` bytes together; a larger row stands alone."""
    ends, row = np.cumsum(sizes), 0
    while row < len(sizes):
        before = ends[row - 1] if row else 0
        end = max(row + 1, int(np.searchsorted(ends, before + limit, "right")))
        yield row, end
        row = end


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in a row, and where each text begins and ends."""
    texts = texts.cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def slices(batch: pa.RecordBatch, column: str = "text", limit: int = SLICE_BYTES
           ) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """``batch`` in runs of bounded size, each with the bytes and offsets of its texts."""
    for begin, end in runs(pc.binary_length(batch.column(column)).to_numpy(zero_copy_only=False), limit):
        part = batch.slice(begin, end - begin)
        yield part, *text_bytes(part.column(column))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def word_spans(data: np.ndarray, offsets: np.ndarray, gap: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where words begin and end; ``gap`` tells of each byte value whether it parts words."""
    first = np.zeros(len(data) + 1, bool)
    first[offsets] = True
    apart = np.concatenate(([True], gap[data], [True]))
    inside = ~apart[1:-1]
    return (np.flatnonzero(inside & (apart[:-2] | first[:-1])),
            np.flatnonzero(inside & (apart[2:] | first[1:])) + 1)


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray,
                letters: np.ndarray = LETTERS) -> np.ndarray:
    """A 64-bit hash of the bytes of every span, alike wherever they stand."""
    if not len(starts):
        return np.zeros(0, np.uint64)
    # Sums of letter * base^-position, scaled back, depend on the bytes alone.
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(letters[data] * _powers(_INVERSE, len(data)), out=sums[1:])
    return mix((sums[ends] - sums[starts]) * _powers(_BASE, len(data) + 1)[starts]
               + (ends - starts).astype(np.uint64))


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A hash of every word (bytes between ASCII white space) and its row."""
    starts, ends = word_spans(data, offsets, SPACE)
    return span_hashes(data, starts, ends), np.searchsorted(offsets, starts, "right") - 1


def window_hashes(words: np.ndarray, rows: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """A hash of every run of ``k`` words within a row, and the run's first word."""
    n = max(0, len(words) - k + 1)
    if not n:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    total = np.zeros(n, np.uint64)
    for i in range(k):
        total = mix(total + words[i:i + n] + np.uint64(i))
    starts = np.flatnonzero(rows[:n] == rows[k - 1:k - 1 + n])
    return total[starts], starts
