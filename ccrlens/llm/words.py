"""Words of many texts at once, as 64-bit hashes in numpy arrays."""

from __future__ import annotations

from functools import lru_cache

import numpy as np

from .arrow_text import BLOCK_BYTES

_BYTES = np.arange(256)
#: White space between words: space, tab, newline, vertical tab, form feed, carriage return.
SPACE = (_BYTES == 0x20) | (_BYTES >= 0x09) & (_BYTES <= 0x0D)
#: What a word is made of where punctuation counts: everything but white space.
VISIBLE = ~SPACE
_UPPER = (_BYTES >= 65) & (_BYTES <= 90)
#: What a word is made of where only its letters count: ASCII letters and digits, and all other scripts.
LETTERS = _UPPER | (_BYTES >= 97) & (_BYTES <= 122) | (_BYTES >= 48) & (_BYTES <= 57) | (_BYTES >= 128)

_BASE = 0x9E3779B97F4A7C15
_CODES = np.random.default_rng(7).integers(1, 1 << 63, 256, np.uint64)
_FOLDED = _CODES[np.where(_UPPER, _BYTES + 32, _BYTES)]


def mixed(x: np.ndarray) -> np.ndarray:
    """Spreads every bit of 64-bit values over all bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=1)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    def of(base: int) -> np.ndarray:
        factors = np.full(size, base, np.uint64)
        factors[0] = 1
        return np.multiply.accumulate(factors)

    return of(_BASE), of(pow(_BASE, -1, 1 << 64))


def run_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, fold: bool = False) -> np.ndarray:
    """Hashes of the byte runs [starts, ends) of one block, equal for equal bytes wherever they stand."""
    size = 1 << (max(len(data), BLOCK_BYTES) - 1).bit_length()
    up, down = _powers(size)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((_FOLDED if fold else _CODES)[data] * up[: len(data)], out=sums[1:])
    return mixed((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64))


def words(data: np.ndarray, offsets: np.ndarray, kind: np.ndarray, fold: bool = False) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(hash, row, start, end) of each maximal run of ``kind`` bytes in each text, in order.

    ``fold`` makes ASCII capitals equal to small letters.
    """
    found, start, end = [], int(offsets[0]), int(offsets[-1])
    while start < end:
        size = BLOCK_BYTES
        while (stop := min(start + size, end)) < end:
            gaps = np.flatnonzero(~kind[data[start:stop]])
            row = offsets[np.searchsorted(offsets, stop, "right") - 1]
            if (last := max(int(row), start + int(gaps[-1]) + 1 if len(gaps) else 0)) > start:
                stop = last
                break
            size *= 2
        block = data[start:stop]
        inside = kind[block]
        edge = np.zeros(len(block) + 1, bool)
        edge[offsets[np.searchsorted(offsets, start) : np.searchsorted(offsets, stop, "right")] - start] = True
        edge[[0, -1]] = True
        starts = np.flatnonzero(inside & (edge[:-1] | ~np.append(False, inside[:-1])))
        ends = np.flatnonzero(inside & (edge[1:] | ~np.append(inside[1:], False))) + 1
        found.append((run_hashes(block, starts, ends, fold), starts + start, ends + start))
        start = stop
    if not found:
        none = np.zeros(0, np.int64)
        return none.astype(np.uint64), none, none, none
    hashes, starts, ends = (np.concatenate(x) for x in zip(*found, strict=True))
    return hashes, np.searchsorted(offsets, starts, "right") - 1, starts, ends


def shingles(hashes: np.ndarray, rows: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """(hash, number of its first word) of every run of ``size`` words; a text with fewer words has one, of all its words."""
    if not len(hashes):
        return hashes, rows
    count = np.bincount(rows)
    first = np.cumsum(count) - count
    last = np.maximum(first + count - size, first)  # where the last run of each text begins
    start = np.flatnonzero(np.arange(len(rows)) <= last[rows])
    total = np.zeros(len(start), np.uint64)
    for k in range(size):
        at = np.minimum(start + k, len(rows) - 1)
        total = np.where(rows[at] == rows[start], mixed(total * np.uint64(3) + hashes[at]), total)
    return total, start
