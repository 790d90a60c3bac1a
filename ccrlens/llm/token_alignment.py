"""Aligns the tokens of two vocabularies over the same text, and counts which of their ids go together.

Both vocabularies cut a text into tokens, whose ends are byte offsets. Where two
tokens end together, a group of aligned tokens ends. Most groups hold one token
of each side, so long stretches have equal ends at a constant shift between
token numbers. Such a stretch is jumped by comparing ever longer slices of both
lists of ends; only between stretches are the ends compared one by one, which
gives the next shift.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .arrow_text import flat, pieces, slices, space_cuts
from .encoder import PieceEncoder, encoder
from .tables import sql_type, stored, table, vocabulary

#: Bytes of text aligned at once.
TEXT_BYTES = 1 << 20
#: Pieces whose ids a worker keeps for each vocabulary. The words that repeat are among them soon after every start over.
KEPT_PIECES = 300_000
#: Tokens in the shortest stretch that is compared as a whole.
FIRST_JUMP = 8
#: Id pairs, the most frequent ones, whose counts every task gets; the others are joined.
COMMON_PAIRS = 1_000_000
#: Distinct id pairs that a task counts before it hands them on.
COUNTED_AT_ONCE = 2_000_000

_COUNTS = ["n_a", "n_b", "n_groups", "n_links"]


def inner_tokens(ends_a: np.ndarray, ends_b: np.ndarray) -> tuple[list[int], list[int]]:
    """The tokens of each side that end inside a token of the other one; both sides must have the same last end."""
    a, b = ends_a.tolist(), ends_b.tolist()
    raw_a, raw_b, width = ends_a.tobytes(), ends_b.tobytes(), ends_a.itemsize
    inner_a: list[int] = []
    inner_b: list[int] = []
    i = j = 0
    while i < len(a):
        size, growing = FIRST_JUMP, True
        while size >= FIRST_JUMP:  # doubles the slice while the ends are equal, then halves it towards the first difference
            if i + size <= len(a) and raw_a[width * i : width * (i + size)] == raw_b[width * j : width * (j + size)]:
                i, j = i + size, j + size
                size = size * 2 if growing else size // 2
            else:
                size, growing = size // 2, False
        while i < len(a) and a[i] == b[j]:
            i, j = i + 1, j + 1
        if i < len(a):
            while (x := a[i]) != (y := b[j]):
                if x < y:
                    inner_a.append(i)
                    i += 1
                else:
                    inner_b.append(j)
                    j += 1
            i, j = i + 1, j + 1
    return inner_a, inner_b


class Vocabulary:
    """What each id of a vocabulary stands for in bytes, and how it is written in a description of groups."""

    def __init__(self, tokens: list[bytes], closing: str) -> None:
        self.lengths = np.array([len(x) for x in tokens], np.int64)
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.data = np.frombuffer(b"".join(tokens), np.uint8)
        self.written = [f"{k}{mark}".encode() for k in range(len(tokens)) for mark in (",", closing)]

    def same(self, ids: np.ndarray, counts: np.ndarray, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Whether the ids of each text, ``counts`` of them, stand for exactly its bytes."""
        lengths = self.lengths[ids]
        until = np.concatenate([[0], np.cumsum(lengths)])
        shift = self.starts[ids] - until[:-1]
        text = self.data[np.repeat(shift, lengths) + np.arange(until[-1])]
        bounds = until[np.concatenate([[0], np.cumsum(counts)])]
        data = data[offsets[0] : offsets[-1]]
        if np.array_equal(bounds, offsets - offsets[0]) and np.array_equal(text, data):
            return np.ones(len(counts), bool)
        own = zip(np.split(text, bounds[1:-1]), np.split(data, offsets[1:-1] - offsets[0]), strict=True)
        return np.array([np.array_equal(x, y) for x, y in own])


def byte_encoder(path: str) -> PieceEncoder:
    """The worker's encoder for a ``tokenizers`` file, which reads special strings as ordinary text."""
    return encoder(path, keep_ids=True, plain=True, kept_pieces=KEPT_PIECES)


@lru_cache(maxsize=1)
def byte_vocabulary(path: str) -> Vocabulary:
    """The byte-level vocabulary of a ``tokenizers`` file, whose tokens write each byte as one visible character."""
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [k for k in range(256) if k not in visible]
    code = {chr(k): k for k in visible} | {chr(256 + k): byte for k, byte in enumerate(hidden)}
    entries = byte_encoder(path).tokenizer.get_vocab()
    tokens = [b""] * (max(entries.values()) + 1)
    for entry, k in entries.items():
        tokens[k] = bytes(code[c] for c in entry) if all(c in code for c in entry) else entry.encode()
    return Vocabulary(tokens, "|")


class WordEncoder(PieceEncoder):
    """Encodes texts that begin with a space by a ``sentencepiece`` model, each distinct word once.

    Texts are cut before the spaces between words, unless the model has tokens that
    go on over such a space. The model itself puts one space before what it reads.
    """

    kept_pieces = KEPT_PIECES

    def __init__(self, path: str) -> None:
        from sentencepiece import SentencePieceProcessor

        self.model, self.keep_ids = SentencePieceProcessor(model_file=path), True
        size = range(self.model.get_piece_size())
        tokens = [self.model.id_to_piece(k).replace("▁", " ") for k in size]
        self.vocabulary = Vocabulary([bytes([int(x[1:-1], 16)]) if self.model.is_byte(k) else x.encode() for k, x in zip(size, tokens, strict=True)], ";")
        self.whole = any(" " in x.lstrip(" ") for x in tokens)
        self._forget()

    def _encoded(self, new: list[str]) -> list[list[int]]:
        space = [self.model.piece_to_id("▁")]  # the model finds nothing in an empty text, and puts no space before it
        return [ids or space for ids in self.model.encode([x[1:] for x in new], num_threads=1)]

    def _pieces(self, texts: pa.Array) -> Iterator[tuple[pa.Array, np.ndarray]]:
        return [(texts, np.arange(len(texts)))] if self.whole else pieces(*flat(texts), TEXT_BYTES, space_cuts)


@lru_cache(maxsize=1)
def word_encoder(path: str) -> WordEncoder:
    """The worker's encoder for a ``sentencepiece`` model, kept between tasks."""
    return WordEncoder(path)


class Alignment:
    """The aligned tokens of some texts, given the ids of both sides and how many of them each text has.

    A text ends with a token of both sides, so no group goes on into the next one.
    """

    def __init__(self, a: np.ndarray, b: np.ndarray, counts_a: np.ndarray, counts_b: np.ndarray, of_a: Vocabulary, of_b: Vocabulary) -> None:
        self.a, self.b, self.counts_a, self.counts_b = a, b, counts_a, counts_b
        self.ends = np.cumsum(of_a.lengths[a]), np.cumsum(of_b.lengths[b])
        self.inner = [np.array(x, np.int64) for x in inner_tokens(*self.ends)]
        self.closes = np.ones(len(a), np.int64), np.ones(len(b), np.int64)
        for closes, inner in zip(self.closes, self.inner, strict=True):
            closes[inner] = 0
        self.text = np.arange(len(counts_a))
        self.groups = np.bincount(np.repeat(self.text, counts_a), self.closes[0], len(self.text)).astype(np.int64)

    def links(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """The pairs of ids of each two tokens that share some bytes, text by text, and how many each text has.

        One link ends with every token of A and every inner one of B. A pair's number is the id of A times ``size`` plus the id of B.
        """
        (ends_a, ends_b), inner = self.ends, self.inner[1]
        pairs = [self.a * size + self.b[np.searchsorted(ends_b, ends_a)], self.a[np.searchsorted(ends_a, ends_b[inner])] * size + self.b[inner]]
        text = np.concatenate([np.repeat(self.text, self.counts_a), np.repeat(self.text, self.counts_b)[inner]])
        return np.concatenate(pairs)[np.argsort(text, kind="stable")], self.counts_a + self.counts_b - self.groups

    def digests(self, written: pa.Array, first_b: int) -> list[str]:
        """Hash of each text's groups, written as ``a1,a2|b1;a3|b2,b3``. ``written`` holds the written ids of A, then from ``first_b`` on those of B."""
        closes_a, closes_b = self.closes
        until_a, until_b = np.append(0, np.flatnonzero(closes_a) + 1), np.append(0, np.flatnonzero(closes_b) + 1)
        order = np.empty(len(self.a) + len(self.b), np.int64)
        order[np.arange(len(self.a)) + until_b[np.cumsum(closes_a) - closes_a]] = 2 * self.a + closes_a
        order[np.arange(len(self.b)) + until_a[np.cumsum(closes_b) - closes_b + 1]] = first_b + 2 * self.b + closes_b
        _, offsets, data = written.take(pa.array(order)).buffers()
        bounds = np.frombuffer(offsets, np.int32)[np.concatenate([[0], np.cumsum(self.counts_a + self.counts_b)])].tolist()
        data = memoryview(data)
        return [sha256(data[start : end - 1]).hexdigest() for start, end in zip(bounds, bounds[1:], strict=False)]


def _pair_type(pairs: int) -> type:
    """The smallest type that holds the number of any id pair."""
    return np.uint32 if pairs <= 1 << 32 else np.uint64


def aligned_documents(docs: DataFrame, byte_path: str, piece_path: str) -> DataFrame:
    """(row, doc_id, n_a, n_b, n_groups, n_links, groups_sha256, links) of each row; ``links`` numbers the id pair of each link.

    A pair's number is the id of A times the size of vocabulary B plus the id of B.
    """

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, of_a = word_encoder(piece_path), byte_vocabulary(byte_path)
        of_b = words.vocabulary
        written, size = pa.array(of_a.written + of_b.written, pa.binary()), len(of_b.lengths)
        kind = _pair_type(len(of_a.lengths) * size)
        for batch in batches:
            for part in slices(batch, 2, TEXT_BYTES):
                texts = pc.binary_join_element_wise(" ", part.column(2).fill_null(""), "")
                data, offsets = flat(texts)
                (a, counts_a), (b, counts_b) = byte_encoder(byte_path).encode(texts), words.encode(texts)
                known = (np.diff(offsets) > 1) & of_a.same(a, counts_a, data, offsets) & of_b.same(b, counts_b, data, offsets)
                a, b = (x.astype(np.int64)[np.repeat(known, counts)] for x, counts in ((a, counts_a), (b, counts_b)))
                found = Alignment(a, b, counts_a[known], counts_b[known], of_a, of_b)
                pairs, links = found.links(size)
                numbers = np.zeros((4, len(part)), np.int64)
                numbers[:, known] = found.counts_a, found.counts_b, found.groups, links
                digests = np.full(len(part), "", object)
                digests[known] = found.digests(written, len(of_a.written))
                ends = np.append(0, np.cumsum(numbers[3]) * np.dtype(kind).itemsize).astype(np.int32)
                held = pa.Array.from_buffers(pa.binary(), len(part), [None, pa.py_buffer(ends), pa.py_buffer(pairs.astype(kind))])
                columns = [part.column(0), part.column(1), *map(pa.array, numbers), pa.array(digests, pa.string()), held]
                yield pa.RecordBatch.from_arrays(columns, ["row", "doc_id", *_COUNTS, "groups_sha256", "links"])

    schema = f"row long, doc_id {sql_type(docs, 'doc_id')}, {', '.join(f'{c} long' for c in _COUNTS)}, groups_sha256 string, links binary"
    return docs.select(F.monotonically_increasing_id(), "doc_id", F.col("text").cast("string")).mapInArrow(align, schema)


def _joined(values: pa.Array) -> Iterator[bytes]:
    """The values joined to runs of at least 16 * TEXT_BYTES, the last one excepted."""
    run, held = [], 0
    for value in values:
        run.append(value.as_py())
        held += len(run[-1])
        if held >= 16 * TEXT_BYTES:
            yield b"".join(run)
            run, held = [], 0
    yield b"".join(run)


def pair_counts(aligned: DataFrame, size: int, kind: type) -> DataFrame:
    """(pair, n, best) of each id pair: its links in all documents, and whether no other A id has more with its B id."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, times = np.zeros(0, kind), np.zeros(0, np.int64)
        for batch in batches:
            for links in _joined(batch.column(0)):
                new, more = np.unique(np.frombuffer(links, kind), return_counts=True)
                pairs, places = np.unique(np.concatenate([pairs, new]), return_inverse=True)
                times = np.bincount(places, np.concatenate([times, more]), len(pairs)).astype(np.int64)
                if len(pairs) > COUNTED_AT_ONCE:
                    yield pa.RecordBatch.from_arrays([pa.array(pairs.astype(np.int64)), pa.array(times)], ["pair", "n"])
                    pairs, times = pairs[:0], times[:0]
        yield pa.RecordBatch.from_arrays([pa.array(pairs.astype(np.int64)), pa.array(times)], ["pair", "n"])

    counts = stored(aligned.select("links").mapInArrow(count, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")), "pair-counts")
    counts = counts.withColumn("b", F.col("pair") % size)
    most = counts.groupBy("b").agg(F.max("n").alias("most"))
    return stored(counts.join(most, "b").select("pair", "n", (F.col("n") == F.col("most")).alias("best")), "best-pairs")


def common_pairs(counts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The pairs with the highest counts, at most COMMON_PAIRS, and the others."""
    sizes = counts.groupBy(F.floor(F.log2("n")).alias("power")).count().orderBy(F.desc("power")).collect()
    least, held = 64, 0
    for power, pairs in sizes:  # one row for each power of two
        held += pairs
        if held > COMMON_PAIRS:
            break
        least = power
    common = F.floor(F.log2("n")) >= least
    return counts.where(common), counts.where(~common)


def align_tokens(docs: DataFrame, byte_path: str, piece_path: str) -> DataFrame:
    """How the tokens of two vocabularies align in each row of ``docs``.

    A is the byte-level vocabulary ``byte_path`` and B the sentencepiece model
    ``piece_path``. A group ends where tokens of both end. A link is two tokens
    that share some bytes, and counts as often as its two ids are linked in all
    documents. Columns: doc_id, n_a, n_b, n_groups, n_links, n_best (links whose
    count no other link of the same B id exceeds), count_sum (over all links) and
    groups_sha256 (hash of the groups' ids).

    A null or empty text has no tokens, nor has one that a vocabulary does not
    give back byte for byte: its numbers are 0 and its hash is empty. Repeated
    rows count each, as do rows without doc_id; other columns are ignored.
    """
    aligned = stored(aligned_documents(docs, byte_path, piece_path), "aligned")
    size = len(word_encoder(piece_path).vocabulary.lengths)
    kind = _pair_type(len(byte_vocabulary(byte_path).lengths) * size)
    common, rare = common_pairs(pair_counts(aligned, size, kind))
    common = common.orderBy("pair").toArrow()
    pairs, times, best = (common.column(k).to_numpy() for k in range(3))

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for links in batch.column(1):
                own, held = np.unique(np.frombuffer(links.as_buffer(), kind).astype(np.int64), return_counts=True)
                at = np.minimum(np.searchsorted(pairs, own), len(pairs) - 1)
                known = pairs[at] == own if len(pairs) else np.zeros(len(own), bool)
                at, sure = at[known], held[known]
                found.append((int(sure @ best[at]), int(sure @ times[at]), own[~known], held[~known]))
            columns = list(zip(*found, strict=True)) or [(), (), (), ()]
            kinds = [pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64())]
            columns = [batch.column(0), *map(pa.array, columns, kinds)]
            yield pa.RecordBatch.from_arrays(columns, ["row", "n_best", "count_sum", "pairs", "held"])

    sums = stored(aligned.select("row", "links").mapInArrow(add_up, "row long, n_best long, count_sum long, pairs array<long>, held array<long>"), "link-sums")
    open_ = sums.where("size(pairs) > 0").select("row", F.explode(F.arrays_zip("pairs", "held")).alias("x"))
    open_ = open_.select("row", F.col("x.pairs").alias("pair"), "x.held").join(rare, "pair")
    rest = open_.groupBy("row").agg(F.sum(F.when(F.col("best"), F.col("held")).otherwise(0)).alias("more_best"), F.sum(F.col("held") * F.col("n")).alias("more"))
    total = aligned.drop("links").join(sums.drop("pairs", "held"), "row").join(rest, "row", "left")
    return total.select(
        "doc_id",
        *_COUNTS,
        (F.col("n_best") + F.coalesce("more_best", F.lit(0))).alias("n_best"),
        (F.col("count_sum") + F.coalesce("more", F.lit(0))).alias("count_sum"),
        "groups_sha256",
    )


def document_token_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """How a byte-level and a sentencepiece vocabulary align in every document."""
    return align_tokens(table(spark, folder, "documents"), vocabulary("byte_bpe_50k.json"), vocabulary("piece_bpe_32k.model"))
