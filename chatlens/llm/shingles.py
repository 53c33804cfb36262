"""Distinct word shingles of documents and their MinHash signatures, as flat NumPy arrays."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from chatlens.llm.words import distinct, mix, windows, words_of

MINIMA = 128


def shingle_sets(texts: pa.Array, size: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct names of each text's shingles, and where each text's set begins.

    Words are lower-cased in A-Z.  A text with fewer words than ``size`` has its
    whole word sequence as one shingle; one without words has none.
    """
    words = words_of(texts, lower=True)
    sets = []
    for low, high in zip(words.first[:-1], words.first[1:]):
        own = words.hash[low:high]
        sets.append(distinct(windows(own, min(size, len(own)))) if len(own) else own)
    first = np.zeros(len(sets) + 1, dtype=np.int64)
    np.cumsum([len(x) for x in sets], out=first[1:])
    return (np.concatenate(sets) if sets else np.zeros(0, np.uint64)), first


def set_names(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """A 64-bit name of each whole set; equal sets have equal names, an empty set has 0."""
    with np.errstate(over="ignore"):
        total = np.zeros(len(values) + 1, dtype=np.uint64)
        np.cumsum(mix(values ^ np.uint64(0xA5A5A5A5A5A5A5A5)), out=total[1:])
        size = np.diff(first).astype(np.uint64)
        return np.where(size > 0, mix(total[first[1:]] - total[first[:-1]] + size), np.uint64(0))


def signatures(values: np.ndarray, first: np.ndarray, minima: int = MINIMA, seed: int = 7) -> np.ndarray:
    """``minima`` 32-bit minima per set; rows of empty sets hold no meaning."""
    draw = np.random.default_rng(seed)
    factor = draw.integers(0, 1 << 31, minima, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
    offset = draw.integers(0, 1 << 32, minima, dtype=np.uint32)
    out = np.full((minima, len(first) - 1), 0xFFFFFFFF, dtype=np.uint32)
    full = np.flatnonzero(np.diff(first))
    if len(full):
        short = (values >> np.uint64(32)).astype(np.uint32)
        at = first[full]
        drawn = np.empty_like(short)
        for k in range(minima):
            np.bitwise_xor(short, offset[k], out=drawn)
            np.multiply(drawn, factor[k], out=drawn)
            out[k, full] = np.minimum.reduceat(drawn, at)
    return out.T


def distinct_pairs(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct unordered pairs of different values, the smaller one first."""
    low, high = np.minimum(a, b), np.maximum(a, b)
    low, high = low[a != b], high[a != b]
    order = np.lexsort((high, low))
    low, high = low[order], high[order]
    new = np.ones(len(low), dtype=bool)
    new[1:] = (low[1:] != low[:-1]) | (high[1:] != high[:-1])
    return low[new], high[new]
