"""Packs documents into training sequences of fixed length, next to documents that share their rarer words."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from .arrow_text import slices
from .encoder import KEPT_PIECES, TEXT_BYTES, encoder
from .tables import sql_type, stored, table, vocabulary
from .words import mixed

#: Tokens of a sequence.
WINDOW = 4096
#: Tokens or documents, whichever comes first, that share one inverted index.
INDEX_TOKENS, INDEX_DOCUMENTS = 4_000_000, 4096
#: Terms of a seed document that are looked up: those that weigh most.
QUERY_TERMS = 24
#: How strongly rare ids are favoured when alike documents are brought together.
RARITY = 16
#: Usual constants of the BM25 formula.
K1, B = 1.2, 0.75

#: doc_id, start, length, ids, doc_tokens, sequence_id, offset
Piece = tuple[object, int, int, bytes, int, int, int]


def leading_terms(draw: int) -> tuple[np.ndarray, np.ndarray]:
    """The rank of every id in a random order that favours rare ones, and a hash for each rank.

    The id of a text with the lowest rank is its leading term. Vocabularies list
    frequent pieces first, so high ids are rare. The hash says nothing of the
    rank, so long texts, whose leading terms rank low, spread like short ones.
    """
    ids = np.arange(1 << 16, dtype=np.uint64)
    chance, places = (mixed(ids + np.uint64((draw + k) << 20)) >> np.uint64(33) for k in (0, 8))
    order = np.argsort(-np.log((chance + 1.0) / (2.0**31 + 1)) / np.log(2.0 + ids) ** RARITY)
    ranks = np.empty(1 << 16, np.uint16)
    ranks[order] = np.arange(1 << 16)
    return ranks, places[order].astype(np.int64)


def encode_documents(docs: DataFrame, tokenizer: str, end: int, kept_pieces: int = KEPT_PIECES) -> DataFrame:
    """(doc_id, ids, near, nearer): the 16-bit ids of each text and ``end``, and two hashes that alike texts often share."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = encoder(tokenizer, keep_ids=True)
        known.kept_pieces = kept_pieces
        size = known.tokenizer.get_vocab_size()
        if size > 1 << 16:
            raise ValueError(f"{tokenizer} has {size} ids; packing handles up to {1 << 16}")
        draws = [leading_terms(k) for k in (1, 2)]
        for batch in batches:
            for part in slices(batch, 1, TEXT_BYTES):
                ids, counts = known.encode(part.column(1))
                ids = np.insert(ids, np.cumsum(counts), end).astype(np.uint16)
                ends = np.cumsum(counts + 1)
                near = [pa.array(places[np.minimum.reduceat(ranks[ids], ends - counts - 1)]) for ranks, places in draws]
                offsets = np.concatenate([[0], 2 * ends]).astype(np.int32)
                packed = pa.Array.from_buffers(pa.binary(), len(part), [None, pa.py_buffer(offsets), pa.py_buffer(ids)])
                yield pa.RecordBatch.from_arrays([part.column(0), packed, *near], ["doc_id", "ids", "near", "nearer"])

    schema = f"doc_id {sql_type(docs, 'doc_id')}, ids binary, near long, nearer long"
    return docs.select("doc_id", F.col("text").cast("string")).mapInArrow(encode, schema)


def _groups(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list[object], list[np.ndarray]]]:
    """(doc_ids, ids of each document) of as many documents at a time as share an index."""
    owners, documents, tokens = [], [], 0
    for batch in batches:
        for owner, ids in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
            owners.append(owner)
            documents.append(np.frombuffer(ids.as_buffer(), np.uint16))
            tokens += len(documents[-1])
            if tokens >= INDEX_TOKENS or len(documents) == INDEX_DOCUMENTS:
                yield owners, documents
                owners, documents, tokens = [], [], 0
    if documents:
        yield owners, documents


def term_counts(documents: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(document, term, occurrences) of every distinct id of each document, in order."""
    both = np.repeat(np.arange(len(documents), dtype=np.uint32) << 16, [len(x) for x in documents])
    both |= np.concatenate(documents)
    both.sort()
    first = np.flatnonzero(np.append(True, both[1:] != both[:-1]))
    return (both[first] >> 16).astype(np.int64), both[first] & 0xFFFF, np.diff(first, append=len(both))


def term_statistics(encoded: DataFrame) -> tuple[np.ndarray, float]:
    """BM25's weight of every id and the mean length, over all documents. The size of the vocabulary bounds both."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder.cache_clear()  # all texts are encoded by now, so the worker's memory is free for other uses
        held, documents, tokens = np.zeros(1 << 16, np.int64), 0, 0
        for _, group in _groups(batches):
            held += np.bincount(term_counts(group)[1], minlength=1 << 16)
            documents, tokens = documents + len(group), tokens + sum(map(len, group))
        terms = np.flatnonzero(held)
        terms, held = np.append(terms, [-1, -2]), np.append(held[terms], [documents, tokens])
        yield pa.RecordBatch.from_arrays([pa.array(terms), pa.array(held)], ["term", "held"])

    rows = encoded.select("doc_id", "ids").mapInArrow(count, "term long, held long").groupBy("term").agg(F.sum("held")).collect()
    found = dict(map(tuple, rows))
    documents, tokens = found.pop(-1, 0), found.pop(-2, 0)
    held = np.zeros(1 << 16)
    held[list(found)] = list(found.values())
    return np.log1p((documents - held + 0.5) / (held + 0.5)), tokens / max(documents, 1)


class NeighbourIndex:
    """An inverted index over some documents that returns unused ones by their BM25 score for another."""

    def __init__(self, documents: list[np.ndarray], weight: np.ndarray, mean: float) -> None:
        owner, self.terms, counts = term_counts(documents)
        lengths = np.array([len(ids) for ids in documents])
        self.scores = weight[self.terms] * counts * (K1 + 1) / (counts + K1 * (1 - B + B * lengths[owner] / mean))
        self.own = np.searchsorted(owner, np.arange(len(documents) + 1))
        order = np.argsort(self.terms.astype(np.uint16), kind="stable")
        self.owner, self.score = owner[order], self.scores[order]
        self.first = np.searchsorted(self.terms[order], np.arange((1 << 16) + 1))
        self.unused = np.ones(len(documents), bool)

    def neighbours(self, seed: int) -> np.ndarray:
        """Unused documents that share terms with the seed, best first."""
        own = slice(self.own[seed], self.own[seed + 1])
        scores = -self.scores[own]
        best = np.argpartition(scores, QUERY_TERMS)[:QUERY_TERMS] if len(scores) > QUERY_TERMS else slice(None)
        spans = [slice(self.first[t], self.first[t + 1]) for t in self.terms[own][best].tolist()]
        owner, score = (np.concatenate([x[s] for s in spans]) for x in (self.owner, self.score))
        total = np.bincount(owner, score, len(self.unused)) * self.unused
        found = np.flatnonzero(total)
        return found[np.argsort(-total[found], kind="stable")]


class Packer:
    """Fills windows one after another; a document that doesn't fit is cut, and its rest begins the next window."""

    def __init__(self, weight: np.ndarray, mean: float, first_sequence: int) -> None:
        self.weight, self.mean = weight, mean
        self.sequence, self.filled = first_sequence, 0

    def place(self, ids: np.ndarray) -> Iterator[tuple[int, int, int, int]]:
        """(start, length, sequence, offset) of the pieces of one document."""
        start = 0
        while start < len(ids):
            length = min(len(ids) - start, WINDOW - self.filled)
            yield start, length, self.sequence, self.filled
            start, self.filled = start + length, self.filled + length
            if self.filled == WINDOW:
                self.sequence, self.filled = self.sequence + 1, 0

    def order(self, documents: list[np.ndarray]) -> Iterator[int]:
        """All documents: the one that begins a window is followed by its unused neighbours until the window is full."""
        index = NeighbourIndex(documents, self.weight, self.mean)
        waiting = iter(range(len(documents)))
        seed, filled = None, self.filled
        while True:
            full = False
            for near in index.neighbours(seed).tolist() if seed is not None and filled else ():
                index.unused[near] = False
                yield near
                full, filled = filled + len(documents[near]) >= WINDOW, (filled + len(documents[near])) % WINDOW
                if full:
                    seed = near
                    break
            if not full:
                seed = next((k for k in waiting if index.unused[k]), None)
                if seed is None:
                    return
                index.unused[seed] = False
                yield seed
                filled = (filled + len(documents[seed])) % WINDOW


def in_powers_of_two(pieces: list[Piece]) -> Iterator[Piece]:
    """The pieces of an unfinished window, cut anew into sequences whose lengths are powers of two and need no padding."""
    left, offset, sequence = sum(piece[2] for piece in pieces), 0, pieces[0][5]
    size = 1 << left.bit_length() - 1
    for owner, start, length, ids, total, _, _ in pieces:
        while length:
            part = min(length, size - offset)
            yield owner, start, part, ids[: 4 * part], total, sequence, offset
            start, length, ids = start + part, length - part, ids[4 * part :]
            left, offset = left - part, offset + part
            if offset == size and left:
                size, offset, sequence = 1 << left.bit_length() - 1, 0, sequence + 1


def pack_documents(docs: DataFrame, tokenizer: str, end: int, kept_pieces: int = KEPT_PIECES) -> DataFrame:
    """Pieces of documents in sequences of WINDOW tokens: (doc_id, start, length, ids, doc_tokens, sequence_id, offset).

    ``ids`` holds the piece's ids as little-endian unsigned 32-bit integers, and
    each document ends with the id ``end``. Documents are dealt into partitions
    by one of their rarer terms, so that alike ones often meet. There, an inverted index of
    bounded size finds the neighbours that fill up the window of each seed. What
    is left at the end of a partition makes shorter sequences, each as long as a
    power of two. A worker remembers the ids of ``kept_pieces`` pieces of text;
    fewer take less memory and more time.

    A null or empty text is the end id alone. Repeated rows are packed each, and
    rows without doc_id like any other. Other columns are ignored.
    """
    encoded = stored(encode_documents(docs, tokenizer, end, kept_pieces), "token-ids")
    weight, mean = term_statistics(encoded)
    schema = f"doc_id {sql_type(docs, 'doc_id')}, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"
    kinds, names = zip(*((x.type, x.name) for x in to_arrow_schema(StructType.fromDDL(schema))), strict=True)

    def batch_of(pieces: list[Piece]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*pieces, strict=True), kinds, strict=True)], names)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder.cache_clear()
        packer = Packer(weight, mean, TaskContext.get().partitionId() << 40)
        unfinished: list[Piece] = []
        for owners, documents in _groups(batches):
            done: list[Piece] = []
            for d in packer.order(documents):
                for start, length, sequence, offset in packer.place(documents[d]):
                    ids = documents[d][start : start + length].astype("<u4").tobytes()
                    unfinished.append((owners[d], start, length, ids, len(documents[d]), sequence, offset))
                    if offset + length == WINDOW:
                        done += unfinished
                        unfinished = []
                    if len(done) >= 256:
                        yield batch_of(done)
                        done = []
            if done:
                yield batch_of(done)
        if unfinished:
            yield batch_of(list(in_powers_of_two(unfinished)))

    place = ["near", "nearer", "doc_id"]
    dealt = encoded.repartitionByRange(*place).sortWithinPartitions(*place, "ids")
    return dealt.select("doc_id", "ids").mapInArrow(pack, schema)


def document_packing(spark: SparkSession, folder: str) -> DataFrame:
    """Where every piece of every document lies in sequences of 4096 tokens, with a checksum of its ids."""
    pieces = pack_documents(table(spark, folder, "documents"), vocabulary("word_bpe_49k.json"), end=2)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
