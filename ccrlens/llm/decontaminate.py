"""Finds passages of evaluation items in documents, copied exactly or with small edits.

A random walk copies the words of a window, staying on a word or moving on by a
hash of word and step. Two windows with a small edit distance meet again soon
after each edit, so their walks differ in few steps. Each repetition samples a
few steps of its own walk as a key; windows and items with an equal key are
candidates, whose edit distance is then computed exactly.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .arrow_text import flat, slices
from .tables import item_parts, sql_type, stored, table
from .words import LETTERS, mixed, shingles, words

#: Edits allowed, as a share of the item's words.
EDITS = 0.2
#: Items with fewer words are found as exact copies only; an edited one cannot be told from chance.
LEAST_WORDS = 8
#: Share of the passages with as many edits as allowed that are found, whatever their length.
RECALL = 0.98
#: Walks per window at least; long items take more.
LEAST_WALKS = 24
#: Steps sampled from each walk.
SAMPLED = 3
#: Items and their characters matched in one pass over the documents; more take more passes.
ITEMS_PER_PASS, CHARACTERS_PER_PASS = 20_000, 10_000_000
#: Walks taken at once.
WALKS = 200_000
#: Candidate pairs whose edit distances are computed at once.
PAIRS = 4096
#: Items whose lengths differ by less than this factor share one window size.
SIZE_STEP = 1.3


def _steps(values: np.ndarray, starts: np.ndarray, ends: np.ndarray, steps: int, repetitions: int) -> Iterator[np.ndarray]:
    """The words (repetition, window) that the walks read in each step; past ``ends`` they read blanks."""
    random = np.random.default_rng(steps)
    at = np.repeat(starts[None, :], repetitions, 0)
    for _ in range(steps):
        word = np.where(at < ends, values[np.minimum(at, len(values) - 1)], np.uint64(0))
        yield word
        factors = random.integers(0, 1 << 63, (repetitions, 1), np.uint64) * np.uint64(2) + np.uint64(1)
        at += ((word * factors) >> np.uint64(63)).astype(np.int64)


def walk(values: np.ndarray, starts: np.ndarray, ends: np.ndarray, steps: int, repetitions: int) -> np.ndarray:
    """Keys (repetition, window) of the windows that begin at ``starts``."""
    random = np.random.default_rng([steps, repetitions])
    sampled = np.zeros((steps, repetitions), bool)
    for k in range(repetitions):
        sampled[random.choice(steps, SAMPLED, replace=False), k] = True
    keys = np.zeros((repetitions, len(starts)), np.uint64)
    for own, word in zip(sampled, _steps(values, starts, ends, steps, repetitions), strict=True):
        keys[own] = mixed(keys[own] * np.uint64(3) + word[own] + np.uint64(1))
    return mixed(keys ^ np.arange(repetitions, dtype=np.uint64)[:, None])


@lru_cache(maxsize=1024)
def repetitions(size: int) -> int:
    """Walks that find RECALL of the passages of ``size`` words with all the edits allowed.

    Random passages are edited at random places, one word replaced, added or left
    out each time. How often their walks agree gives the chance of an equal key.
    """
    random, passages, walks = np.random.default_rng(size), 200, 100
    texts = []
    for _ in range(passages):
        item, new, following = (random.integers(1, 1 << 63, size, np.uint64) for _ in range(3))
        copy = [[word] for word in item]
        for place in random.choice(size, int(EDITS * size), replace=False):
            copy[place] = ([new[place]], [new[place], item[place]], [])[random.integers(3)]
        texts += [item, np.array([*sum(copy, []), *following], np.uint64)]
    sizes = np.array([len(x) for x in texts])
    ends = np.cumsum(sizes)
    agreed = np.zeros((walks, passages))
    for word in _steps(np.concatenate(texts), ends - sizes, ends, 2 * size, walks):
        agreed += word[:, ::2] == word[:, 1::2]
    chance = np.prod([np.maximum(agreed - k, 0) / (2 * size - k) for k in range(SAMPLED)], axis=0).mean(0)
    count = LEAST_WALKS
    while (1 - (1 - chance) ** count).mean() < RECALL:
        count += 1 + count // 50
    return count


def edit_distances(items: np.ndarray, sizes: np.ndarray, texts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Least word edits between each item and a beginning of its text, and the words of that beginning.

    Both matrices hold one row per pair; ``sizes`` are the words of each item.
    """
    place = np.arange(texts.shape[1] + 1, dtype=np.int32)
    row = np.tile(place, (len(items), 1))
    best, length = row.min(1), row.argmin(1)
    for k in range(items.shape[1]):
        step = np.empty_like(row)
        step[:, 0] = k + 1
        np.minimum(row[:, 1:] + 1, row[:, :-1] + (texts != items[:, k : k + 1]), out=step[:, 1:])
        row = np.minimum.accumulate(step - place, axis=1) + place
        ends = sizes == k + 1
        best[ends], length[ends] = row[ends].min(1), row[ends].argmin(1)
    return best, length


class ItemIndex:
    """Walk keys of a bounded set of items, grouped by window size; short items as hashes of all their words."""

    def __init__(self, items: list[tuple[object, str | None]]) -> None:
        found, rows, _, _ = words(*flat(pa.array([text for _, text in items], pa.string())), LETTERS, fold=True)
        count = np.bincount(rows, minlength=len(items))
        ends = np.cumsum(count)
        self.ids = [i for i, _ in items]
        self.sizes = count
        self.padded = np.zeros((len(items), count.max(initial=0)), np.uint64)
        self.padded[rows, np.arange(len(rows)) - (ends - count)[rows]] = found
        long = np.flatnonzero(count >= LEAST_WORDS)
        size = np.floor(np.log(np.maximum(count, 1) / LEAST_WORDS) / np.log(SIZE_STEP)).astype(int)
        self.groups = []
        for k in np.unique(size[long]):
            own = long[size[long] == k]
            edits = (EDITS * count[own]).astype(int)
            steps = 2 * int(count[own].min())
            walks = repetitions(steps // 2)
            keys = walk(found, ends[own] - count[own], ends[own], steps, walks)
            order = np.argsort(keys, axis=None, kind="stable")
            # A text within the edits keeps so many of the item's three-word runs.
            shared, width = int((count[own] - 2 - 3 * edits).min()), int((count[own] + edits).max())
            self.groups.append((steps, walks, max(shared, 1), width, keys.ravel()[order], np.tile(own, walks)[order]))
        runs, first = shingles(found, rows, 3)
        self.runs = np.unique(runs[count[rows[first]] >= LEAST_WORDS])
        self.maybe = np.zeros(1 << 20, bool)
        self.maybe[(self.runs & np.uint64((1 << 20) - 1)).astype(np.int64)] = True
        self.short = []
        for size in np.unique(count[(count > 0) & (count < LEAST_WORDS)]).tolist():
            own = count[rows] == size
            hashes, _ = shingles(found[own], rows[own], size)
            order = np.argsort(hashes, kind="stable")
            self.short.append((size, hashes[order], np.flatnonzero(count == size)[order]))

    def matches(self, texts: pa.Array) -> list[tuple[int, object, int, int, int]]:
        """(row, item, edits, first byte, last byte) of each item found in each text, once per text."""
        data, offsets = flat(texts)
        found, rows, begins, stops = words(data, offsets, LETTERS, fold=True)
        done: dict[tuple[int, int], tuple[int, int, int]] = {}
        if len(found):
            self._find_short(found, rows, done)
        if len(found) and len(self.runs):
            self._find_long(found, rows, done)
        found_at = [(row, item, edits, start, start + length - 1) for (row, item), (edits, start, length) in done.items()]
        return [(row, self.ids[item], edits, int(begins[a] - offsets[row]), int(stops[b] - offsets[row])) for row, item, edits, a, b in found_at]

    def _find_short(self, found: np.ndarray, rows: np.ndarray, done: dict[tuple[int, int], tuple[int, int, int]]) -> None:
        """Add the first exact copy of each short item in each text to ``done``."""
        for size, hashes, owners in self.short:
            runs, first = shingles(found, rows, size)
            low, high = np.searchsorted(hashes, runs, "left"), np.searchsorted(hashes, runs, "right")
            while (more := np.flatnonzero(low < high)).size:
                for start, item in zip(first[more].tolist(), owners[low[more]].tolist(), strict=True):
                    done.setdefault((int(rows[start]), item), (0, start, size))
                low[more] += 1

    def _find_long(self, found: np.ndarray, rows: np.ndarray, done: dict[tuple[int, int], tuple[int, int, int]]) -> None:
        """Add the closest passage for each longer item and text to ``done``."""
        runs, first = shingles(found, rows, 3)
        likely = np.flatnonzero(self.maybe[(runs & np.uint64((1 << 20) - 1)).astype(np.int64)])
        at = np.minimum(np.searchsorted(self.runs, runs[likely]), len(self.runs) - 1)
        shared = np.zeros(len(found) + 1, np.int64)
        shared[first[likely[self.runs[at] == runs[likely]]] + 1] = 1
        shared = np.cumsum(shared)
        last = np.searchsorted(rows, rows, "right") if shared[-1] else rows
        for steps, walks, least, width, keys, owners in self.groups:
            windows = np.flatnonzero(shared[np.minimum(np.arange(len(found)) + width, len(found))] - shared[:-1] >= least)
            at_once = max(1, WALKS // walks)
            for k in range(0, len(windows), at_once):
                part = windows[k : k + at_once]
                own = walk(found, part, last[part], steps, walks)
                low, high = np.searchsorted(keys, own, "left"), np.searchsorted(keys, own, "right")
                pairs = [np.zeros(0, np.int64)]
                while (more := low < high).any():
                    pairs.append(np.broadcast_to(part, own.shape)[more] * len(self.ids) + owners[low[more]])
                    low = low + more
                start, item = np.divmod(np.unique(np.concatenate(pairs)), len(self.ids))
                for j in range(0, len(start), PAIRS):
                    self._verify(found, last, start[j : j + PAIRS], item[j : j + PAIRS], width, rows, done)

    def _verify(
        self,
        found: np.ndarray,
        last: np.ndarray,
        start: np.ndarray,
        item: np.ndarray,
        width: int,
        rows: np.ndarray,
        done: dict[tuple[int, int], tuple[int, int, int]],
    ) -> None:
        """Add the pairs within the allowed edits to ``done``, the closest passage for each text and item."""
        sizes = self.sizes[item]
        at = start[:, None] + np.arange(width)
        texts = np.where(at < last[start][:, None], found[np.minimum(at, len(found) - 1)], np.uint64(0))
        edits, length = edit_distances(self.padded[item, : sizes.max(initial=0)], sizes, texts)
        for k in np.flatnonzero(edits <= EDITS * sizes):
            place, new = (int(rows[start[k]]), int(item[k])), (int(edits[k]), int(start[k]), int(length[k]))
            done[place] = min(done.get(place, new), new)


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """(doc_id, item_id, edits, first_byte, last_byte) of each benchmark item that a document holds.

    A document holds an item if some passage of it has an edit distance in words
    of at most EDITS of the item's length; case and punctuation don't count. The
    place of one such passage is given, in UTF-8 bytes, end exclusive.

    Items of fewer than LEAST_WORDS words are found as exact copies only, so a
    text holds an item of one word as soon as it uses that word.

    Null and empty texts hold nothing, and items without any word are not looked
    for. Repeated rows are reported each; other columns are ignored. Only one
    bounded part of the benchmark is in memory at a time.
    """
    schema = f"doc_id {sql_type(docs, 'doc_id')}, item_id {sql_type(benchmark, 'item_id')}, edits int, first_byte long, last_byte long"
    names = ["doc_id", "item_id", "edits", "first_byte", "last_byte"]

    def search(index: ItemIndex) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for part in slices(batch, 1):
                    if found := index.matches(part.column(1)):
                        rows, *rest = zip(*found, strict=True)
                        yield pa.RecordBatch.from_arrays([part.column(0).take(pa.array(rows)), *map(pa.array, rest[:1]), pa.array(rest[1], pa.int32()), *map(pa.array, rest[2:])], names)

        return run

    parts: list[DataFrame] = []
    for items in item_parts(benchmark, ITEMS_PER_PASS, CHARACTERS_PER_PASS):
        if parts:
            parts[-1] = stored(parts[-1], "leaks")
        parts.append(docs.select("doc_id", F.col("text").cast("string")).mapInArrow(search(ItemIndex(items)), schema))
    return reduce(DataFrame.union, parts)


def drop_leaking(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs``, all its columns kept, without the rows in which ``find_leaks`` finds an item."""
    column = docs.columns.index("text")

    def sift(index: ItemIndex) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for part in slices(batch, column):
                    clean = np.ones(len(part), bool)
                    clean[[row for row, *_ in index.matches(part.column(column))]] = False
                    yield part.filter(pa.array(clean))

        return run

    for k, items in enumerate(item_parts(benchmark, ITEMS_PER_PASS, CHARACTERS_PER_PASS)):
        docs = (stored(docs, "sifted") if k else docs).mapInArrow(sift(ItemIndex(items)), docs.schema)
    return docs


def document_benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """The benchmark items that documents hold."""
    return find_leaks(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
