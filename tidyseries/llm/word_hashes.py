"""Word and shingle hashes of whole Arrow text columns, computed with numpy.

A word is a run of bytes other than space and U+0009 to U+000D; A to Z count
as a to z.  Hashes have 64 bits and depend on the word alone, so they agree
between tasks, runs and machines.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True
LOWER = np.arange(256, dtype=np.uint64)
LOWER[65:91] += np.uint64(32)

#: Bytes hashed at a time; small enough for the processor's cache.
PIECE = 1 << 17
#: An odd base and its inverse modulo 2**64 for the polynomial hash.
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.cumprod(out, dtype=np.uint64)


_POWERS = {}


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse, for at least ``n`` exponents."""
    if len(_POWERS.get("base", ())) < n:
        size = max(2 * PIECE, n)
        _POWERS.update(base=_powers(BASE, size), inverse=_powers(INVERSE, size))
    return _POWERS["base"], _POWERS["inverse"]


def mixed(x: np.ndarray) -> np.ndarray:
    """Spreads every input bit over all 64 output bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text column and where each row begins (one more entry for the end); null is empty."""
    column = column.cast(pa.large_string()).fill_null("")
    _, offsets, data = column.buffers()
    if not len(column) or data is None:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    at = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    return np.frombuffer(data, np.uint8)[at[0]:at[-1]], at - at[0]


def word_hashes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, and the number of the first word of each row (one more entry for the end)."""
    data, rows = text_bytes(column)
    hashes, starts = hash_runs(data, rows, ~SPACE[data])
    return hashes, np.searchsorted(starts, rows)


def hash_runs(data: np.ndarray, rows: np.ndarray, inside: np.ndarray,
              cuts: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Hashes and first bytes of the runs where ``inside`` holds; runs also end at rows and at ``cuts``."""
    size = len(data)
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    first = rows[:-1][rows[:-1] < size]
    begins[first] = inside[first]
    if cuts is not None:
        begins |= cuts & inside
    starts = np.flatnonzero(begins)
    if not len(starts):
        return np.zeros(0, np.uint64), starts
    gaps = np.flatnonzero(~inside)
    after = np.append(gaps, size)[np.searchsorted(gaps, starts)]
    ends = np.minimum(after, np.append(starts[1:], size))
    hashes = np.empty(len(starts), np.uint64)
    lo = 0
    while lo < len(starts):
        a = starts[lo]
        hi = max(lo + 1, int(np.searchsorted(ends, a + PIECE, side="right")))
        b = ends[hi - 1]
        up, down = _power_tables(b - a)
        total = np.zeros(b - a + 1, np.uint64)
        np.cumsum((LOWER[data[a:b]] + np.uint64(1)) * up[:b - a], out=total[1:])
        s, e = starts[lo:hi] - a, ends[lo:hi] - a
        hashes[lo:hi] = (total[e] - total[s]) * down[s]
        lo = hi
    return mixed(hashes), starts


def shingle_hashes(words: np.ndarray, rows: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``width`` words within rows, and where each row's begin.

    A row with fewer words has one shingle, its whole sequence; a row without words has none.
    """
    counts = np.diff(rows)
    each = np.where(counts >= width, counts - width + 1, np.minimum(counts, 1))
    out_rows = np.concatenate([[0], np.cumsum(each)])
    at = np.arange(out_rows[-1]) + np.repeat(rows[:-1] - out_rows[:-1], each)
    end = np.repeat(rows[1:], each)
    padded = np.concatenate([words, np.zeros(width, np.uint64)])
    total = np.zeros(len(at), np.uint64)
    short = len(at) and bool((counts < width).any())
    for j, factor in enumerate(_powers(INVERSE, width + 1)[1:]):
        word = padded[at + j]
        if short:
            word = np.where(at + j < end, word, np.uint64(0))
        total += word * factor
    return mixed(total), out_rows
