"""Words of whole Arrow batches as NumPy arrays: byte spans and 64-bit hashes.

A word is a run of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return.  These are single bytes in UTF-8, so texts are cut
without being decoded, and many documents are cut at once.  Names of words,
shingles and windows are 64-bit hashes of their content: equal content has the
same name in every task, with nothing to look up.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

SEGMENT_BYTES = 1 << 20
BATCH_BYTES = 4 << 20

_ODD = 0x9E3779B97F4A7C15
_WORD_BYTE = np.ones(256, dtype=bool)
_WORD_BYTE[[0x20, *range(0x09, 0x0E)]] = False
_SAME = np.arange(256, dtype=np.uint8)
_LOWER = _SAME.copy()
_LOWER[ord("A") : ord("Z") + 1] += 32


class Words(NamedTuple):
    """Words of a batch of texts, in order.

    ``first`` has one entry per text and one more: text i owns the words
    ``first[i]:first[i + 1]``.  ``start`` and ``end`` are byte positions in ``data``.
    """

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray
    first: np.ndarray


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the finalizer of SplitMix64)."""
    with np.errstate(over="ignore"):
        out = x >> np.uint64(30)
        out ^= x
        out *= np.uint64(0xBF58476D1CE4E5B9)
        high = out >> np.uint64(27)
        out ^= high
        out *= np.uint64(0x94D049BB133111EB)
        out ^= np.right_shift(out, np.uint64(31), out=high if isinstance(high, np.ndarray) else None)
        return out


def distinct(values: np.ndarray) -> np.ndarray:
    """Sorted distinct values; by sorting, which is many times faster than ``np.unique`` on large integer arrays."""
    values = np.sort(values)
    return values[np.r_[True, values[1:] != values[:-1]]] if len(values) else values


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[0] = 1
    with np.errstate(over="ignore"):
        return np.multiply.accumulate(out)


_POWER = _powers(_ODD, SEGMENT_BYTES)
_INVERSE = _powers(pow(_ODD, -1, 1 << 64), SEGMENT_BYTES)


def _tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    if n <= SEGMENT_BYTES:
        return _POWER, _INVERSE
    return _powers(_ODD, n), _powers(pow(_ODD, -1, 1 << 64), n)


def names_of_spans(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Names of ordered spans of ``data``: a polynomial modulo 2**64, computed in bounded segments."""
    out = np.empty(len(start), dtype=np.uint64)
    at = 0
    while at < len(start):
        low = start[at]
        to = max(at + 1, int(np.searchsorted(end, low + SEGMENT_BYTES, side="right")))
        high = end[to - 1]
        power, inverse = _tables(int(high - low))
        with np.errstate(over="ignore"):
            total = np.zeros(high - low + 1, dtype=np.uint64)
            np.cumsum((data[low:high].astype(np.uint64) + np.uint64(1)) * power[: high - low], out=total[1:])
            s, e = start[at:to] - low, end[at:to] - low
            out[at:to] = (total[e] - total[s]) * inverse[s] + (e - s).astype(np.uint64)
        at = to
    return mix(out)


def words_of(texts: pa.Array, lower: bool = False) -> Words:
    """Cut the texts of an Arrow string array into words; a null text has none."""
    texts = texts.cast(pa.large_string()).fill_null("")
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    _, offsets, data = texts.buffers()
    n = len(texts)
    edge = np.frombuffer(offsets, dtype=np.int64)[texts.offset : texts.offset + n + 1] if n else np.zeros(1, np.int64)
    base = int(edge[0])
    data = np.frombuffer(data, dtype=np.uint8)[base : int(edge[-1])] if data is not None and n else np.zeros(0, np.uint8)
    edge = edge - base
    inside = np.zeros(len(data) + 2, dtype=bool)
    inside[1:-1] = _WORD_BYTE[data]
    begins, ends = inside[1:] & ~inside[:-1], inside[:-1] & ~inside[1:]
    cut = edge[1:-1]
    both = cut[inside[cut] & inside[cut + 1]]  # a text that begins in the middle of a run of word bytes
    begins[both] = ends[both] = True
    start, end = np.flatnonzero(begins), np.flatnonzero(ends)
    if lower:
        data = _LOWER[data]
    return Words(data, start, end, names_of_spans(data, start, end), np.searchsorted(start, edge).astype(np.int64))


def windows(words: np.ndarray, size: int) -> np.ndarray:
    """Names of all runs of ``size`` words, by the place of their first word."""
    if len(words) < size:
        return np.zeros(0, dtype=np.uint64)
    n = len(words) - size + 1
    out, done = np.zeros(n, dtype=np.uint64), 0
    run, length = words, 1  # names of all runs of ``length`` words, which is doubled each time
    with np.errstate(over="ignore"):
        while True:
            factor = np.uint64(pow(_ODD, length, 1 << 64))
            if size & length:
                out *= factor
                out += run[done : done + n]
                done += length
            if done == size:
                return mix(out)
            longer = run[:-length] * factor
            longer += run[length:]
            run, length = longer, 2 * length


def bounded(batch: pa.RecordBatch, column: str = "text", most: int = BATCH_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into slices whose texts have about ``most`` bytes, or one longer text."""
    if not batch.num_rows:
        return
    size = batch.column(column).cast(pa.large_string()).fill_null("")
    edge = np.frombuffer(size.buffers()[1], dtype=np.int64)[size.offset : size.offset + batch.num_rows + 1]
    at = 0
    while at < batch.num_rows:
        to = max(at + 1, int(np.searchsorted(edge, edge[at] + most, side="right")) - 1)
        to = min(to, batch.num_rows)
        yield batch.slice(at, to - at)
        at = to
