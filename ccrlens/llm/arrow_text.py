"""Arrow text columns as flat byte arrays.

A text column is one run of UTF-8 bytes plus row offsets. The helpers here work
on that run in blocks of bounded size, so that neither many rows nor one very
long text needs more memory than a block.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa

#: Bytes of text handled at once.
BLOCK_BYTES = 2 << 20
#: Rows handled at once.
BLOCK_ROWS = 2000

#: Finds the positions in a part (start, stop) of some bytes at which texts may be cut.
Cuts = Callable[[np.ndarray, int, int], np.ndarray]


def flat(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes and the row offsets of a string column; a null is an empty text."""
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    return np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8), offsets


def slices(batch: pa.RecordBatch, column: int, most: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """Row slices of a batch with about ``most`` bytes of text each, and from one to BLOCK_ROWS rows."""
    if not len(batch):
        return
    _, offsets = flat(batch.column(column))
    start = 0
    while start < len(batch):
        stop = max(start + 1, int(np.searchsorted(offsets, offsets[start] + most, "right")) - 1)
        stop = min(stop, start + BLOCK_ROWS)
        yield batch.slice(start, stop - start)
        start = stop


#: Marks that end a word wherever they follow a letter. None of them occurs in special strings such as <|endoftext|>.
MARKS = b".,;:!?#$%&*)\"'"

_SPACE, _MARK, _LETTER = (np.isin(np.arange(256), list(x)) for x in (b" \n", MARKS, bytes([*range(65, 91), *range(97, 123)])))


def safe_cuts(data: np.ndarray, start: int, stop: int) -> np.ndarray:
    """Positions in (start, stop) at which tokenizers that split words before merging bytes always split.

    These are a space or newline after a visible character, and one of MARKS
    after a letter. No word pattern continues over such a position, and what
    begins there is read alike with or without the text before it. Characters
    whose lead byte also begins a Unicode space are left out before spaces,
    which only makes some pieces longer.
    """
    now, before = data[start + 1 : stop], data[start : stop - 1]
    cut = _SPACE[now] & (before > 0x20) | _MARK[now] & _LETTER[before]
    at = np.flatnonzero(cut) + start + 1
    wide = data[at - 1] >= 0x80
    lead2, lead3 = data[np.maximum(at - 2, 0)], data[np.maximum(at - 3, 0)]
    return at[~(wide & ((lead2 == 0xC2) | (lead3 >= 0xE1) & (lead3 <= 0xE3)))]


def space_cuts(data: np.ndarray, start: int, stop: int) -> np.ndarray:
    """Positions in (start, stop) of spaces that follow another character."""
    return np.flatnonzero((data[start + 1 : stop] == 0x20) & (data[start : stop - 1] != 0x20)) + start + 1


def pieces(data: np.ndarray, offsets: np.ndarray, block: int = BLOCK_BYTES, cuts: Cuts = safe_cuts) -> Iterator[tuple[pa.Array, np.ndarray]]:
    """The texts cut at every position that ``cuts`` finds: blocks of (pieces, row of each piece), in order."""
    start, end = int(offsets[0]), int(offsets[-1])
    while start < end:
        size = block
        while True:
            stop = min(start + size, end)
            rows = offsets[np.searchsorted(offsets, start, "right") : np.searchsorted(offsets, stop, "left")]
            bounds = _merged(cuts(data, start, stop), rows)
            if stop == end:
                bounds = np.append(bounds, end)
            if len(bounds):
                break
            size *= 2
        bounds = np.concatenate([[start], bounds]).astype(np.int64)
        found = pa.Array.from_buffers(pa.large_string(), len(bounds) - 1, [None, pa.py_buffer(bounds), pa.py_buffer(data)])
        yield found, np.searchsorted(offsets, bounds[:-1], "right") - 1
        start = int(bounds[-1])


def _merged(cuts: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """The distinct positions of both, in order."""
    both = np.sort(np.concatenate([cuts, rows]), kind="stable")
    return both[np.append(True, both[1:] != both[:-1])] if len(both) else both
