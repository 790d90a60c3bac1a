"""Ranks documents by the words they share with the items of a benchmark.

Documents are indexed in blocks. For each item the short posting lists of a
block are added up first, document by document. Their sums then act as one more
list with a known greatest score, next to the long lists. These are read in
order of documents, and a document is skipped as soon as the lists that are left
cannot lift it among the best ones found so far.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .arrow_text import flat, slices
from .tables import item_parts, sql_type, stored, table
from .words import LETTERS, words

#: Documents returned for an item.
TOP = 10
#: Items and their characters that are searched for in one pass over the documents.
ITEMS_PER_PASS, CHARACTERS_PER_PASS = 10_000, 5_000_000
#: Postings in a block of the index.
BLOCK_POSTINGS = 4_000_000
#: Documents of a block that are scored together.
STRIDE = 8192
#: Lists with at most this share of a block's documents are short.
SHORT = 1 / 64
#: Groups in which the results of all tasks are ranked before they meet.
MERGED_APART = 1024

#: (documents, scores) of a posting list, in order of documents.
Postings = tuple[np.ndarray, np.ndarray]


class Items:
    """A bounded set of items and the distinct terms they hold."""

    def __init__(self, items: list[tuple[object, str | None]]) -> None:
        hashes, rows, _, _ = words(*flat(pa.array([text for _, text in items], pa.string())), LETTERS, fold=True)
        self.ids = [i for i, _ in items]
        self.terms, places = np.unique(hashes, return_inverse=True)
        ends = np.cumsum(np.bincount(rows, minlength=len(items)))[:-1]
        #: (numbers of its terms, how often it holds each) of every item.
        self.queries = [np.unique(own, return_counts=True) for own in np.split(places, ends)]

    def held_in(self, docs: DataFrame) -> DataFrame:
        """(doc_id, n, terms, times): all terms of each document, and which of the items' terms it holds how often."""

        def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for part in slices(batch, 1):
                    hashes, rows, _, _ = words(*flat(part.column(1)), LETTERS, fold=True)
                    at = np.minimum(np.searchsorted(self.terms, hashes), max(len(self.terms) - 1, 0))
                    known = self.terms[at] == hashes if len(self.terms) else np.zeros(len(hashes), bool)
                    held, times = np.unique(rows[known] * (len(self.terms) + 1) + at[known], return_counts=True)
                    owner, term = np.divmod(held, len(self.terms) + 1)
                    ends = np.concatenate([[0], np.cumsum(np.bincount(owner, minlength=len(part)))]).astype(np.int32)
                    lists = [pa.ListArray.from_arrays(ends, x.astype(np.int32)) for x in (term, times)]
                    length = pa.array(np.bincount(rows, minlength=len(part)), pa.int64())
                    yield pa.RecordBatch.from_arrays([part.column(0), length, *lists], ["doc_id", "n", "terms", "times"])

        texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
        return texts.mapInArrow(find, "doc_id long, n long, terms array<int>, times array<int>")


class Scoring:
    """Counts over all documents that every score depends on; the items' terms bound their number."""

    def __init__(self, held: DataFrame, terms: int) -> None:
        with_terms = held.where("n > 0")
        self.documents, self.length = with_terms.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
        frequency = np.zeros(terms)
        for term, count in with_terms.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
            frequency[term] = count
        self.weights = np.floor(1000 * np.log((2 * self.documents + 2) / (2 * frequency + 1))).astype(np.int64)

    def scores(self, terms: np.ndarray, times: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """What each occurring term adds to the score of its document."""
        size = 25 + 75 * lengths * self.documents // self.length
        return self.weights[terms] * (1_000_000_000 * times // (1000 * times + 8 * size))


class Block:
    """An inverted index of some documents."""

    def __init__(self, batches: list[pa.RecordBatch], scoring: Scoring) -> None:
        rows = pa.Table.from_batches(batches).combine_chunks()
        self.ids = rows.column("doc_id")
        terms, times = (rows.column(c).combine_chunks().flatten().to_numpy() for c in ("terms", "times"))
        held = np.diff(rows.column("terms").combine_chunks().offsets.to_numpy())
        owner = np.repeat(np.arange(len(held)), held)
        scores = scoring.scores(terms, times.astype(np.int64), rows.column("n").to_numpy()[owner])
        order = np.argsort(terms, kind="stable")
        self.owner, self.scores = owner[order], scores[order]
        self.first = np.searchsorted(terms[order], np.arange(len(scoring.weights) + 1))

    def postings(self, term: int, times: int) -> Postings:
        own = slice(self.first[term], self.first[term + 1])
        return self.owner[own], self.scores[own] * times

    def lists(self, terms: np.ndarray, times: np.ndarray) -> list[Postings]:
        """The long posting lists of a query, and one list with the sums of all short ones."""
        found = [x for x in map(self.postings, terms.tolist(), times.tolist()) if len(x[0])]
        short = [x for x in found if len(x[0]) <= SHORT * len(self.ids)]
        if len(short) > 1:
            owner, score = (np.concatenate(x) for x in zip(*short, strict=True))
            documents, places = np.unique(owner, return_inverse=True)
            total = np.zeros(len(documents), np.int64)
            np.add.at(total, places, score)
            found = [x for x in found if len(x[0]) > SHORT * len(self.ids)] + [(documents, total)]
        return found


def completed(documents: np.ndarray, lists: list[Postings], left: np.ndarray, least: int) -> Postings:
    """The documents whose scores over all lists reach ``least``; ``left[k]`` bounds what lists from k on can add."""
    total = np.zeros(len(documents), np.int64)
    for k, (owner, score) in enumerate(lists):
        at = np.minimum(np.searchsorted(owner, documents), len(owner) - 1)
        total += np.where(owner[at] == documents, score[at], 0)
        open_ = total + left[k + 1] >= least
        documents, total = documents[open_], total[open_]
    return documents, total


class Best:
    """The best documents found so far for one item."""

    def __init__(self) -> None:
        self.scores, self.ids = np.zeros(0, np.int64), np.zeros(0, np.int64)

    def least(self) -> int:
        """The score that a further document needs."""
        return int(self.scores[-1]) if len(self.scores) == TOP else 1

    def add(self, ids: np.ndarray, scores: np.ndarray) -> None:
        ids, scores = np.concatenate([self.ids, ids]), np.concatenate([self.scores, scores])
        order = np.lexsort((ids, -scores))[:TOP]
        self.ids, self.scores = ids[order], scores[order]

    def search(self, block: Block, ids: np.ndarray, terms: np.ndarray, times: np.ndarray) -> None:
        """Take in the documents of a block that belong among the best."""
        lists = block.lists(terms, times)
        most = np.array([score.max() for _, score in lists], np.int64)
        order = np.argsort(-most, kind="stable")
        lists = [lists[k] for k in order]
        left = np.append(np.cumsum(most[order][::-1])[::-1], 0)
        for start in range(0, len(ids), STRIDE) if lists else ():
            least = self.least()
            # A document that only later lists hold cannot reach the least score.
            leading = lists[: np.count_nonzero(left[:-1] >= least)]
            spans = [slice(*np.searchsorted(owner, (start, start + STRIDE))) for owner, _ in leading]
            if not any(x.start < x.stop for x in spans):
                continue
            documents = np.unique(np.concatenate([owner[x] for (owner, _), x in zip(leading, spans, strict=True)]))
            documents, total = completed(documents, lists, left, least)
            self.add(ids[documents], total)


def _top(rows: DataFrame, *keys: Column | str) -> DataFrame:
    order = Window.partitionBy("item", *keys).orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    return rows.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= TOP)


def _search_pass(docs: DataFrame, items: Items, item_type: str) -> DataFrame:
    held = stored(items.held_in(docs), "item-terms")
    scoring = Scoring(held, len(items.terms))
    last = np.iinfo(np.int64).max

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [Best() for _ in items.ids]

        def take_in(waiting: list[pa.RecordBatch]) -> None:
            block = Block(waiting, scoring)
            ids = block.ids.fill_null(last).to_numpy()
            for own, (terms, times) in zip(best, items.queries, strict=True):
                own.search(block, ids, terms, times)

        waiting, postings = [], 0
        for batch in batches:
            waiting.append(batch)
            postings += len(batch.column(2).flatten())
            if postings >= BLOCK_POSTINGS:
                take_in(waiting)
                waiting, postings = [], 0
        if waiting:
            take_in(waiting)
        sizes = [len(x.ids) for x in best]
        item = np.repeat(np.arange(len(best)), sizes)
        ids, scores = (np.concatenate([np.zeros(0, np.int64), *(getattr(x, c) for x in best)]) for c in ("ids", "scores"))
        yield pa.RecordBatch.from_arrays([pa.array(item), pa.array(ids, mask=ids == last), pa.array(scores)], ["item", "doc_id", "score"])

    found = held.where("size(terms) > 0").mapInArrow(search, "item long, doc_id long, score long")
    ranked = _top(_top(found, F.pmod(F.xxhash64("doc_id"), F.lit(MERGED_APART))))
    names = docs.sparkSession.createDataFrame(list(enumerate(items.ids)), f"item long, item_id {item_type}")
    return ranked.join(names, "item").select("item_id", "rank", "doc_id", "score")


def rank_documents(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """(item_id, rank, doc_id, score) of the TOP documents that share most with each item of ``benchmark``.

    Terms are runs of letters and digits, A-Z counted as small letters. A term's
    score rises with its rarity and with its share of the document, as in BM25, in
    whole numbers; terms that an item repeats count each time. Equal scores rank
    by doc_id. Only scores above 0 are returned.

    Null or empty texts share nothing, and an item without terms has no rows.
    Repeated items are answered each, and repeated documents rank each. A row
    without doc_id ranks after its equals. ``doc_id`` must be an integer; other
    columns are ignored.
    """
    item_type = sql_type(benchmark, "item_id")
    parts = [_search_pass(docs, Items(items), item_type) for items in item_parts(benchmark, ITEMS_PER_PASS, CHARACTERS_PER_PASS)]
    return reduce(DataFrame.union, [stored(part, "ranked") for part in parts] if len(parts) > 1 else parts)


def document_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """The documents that share most with each benchmark item."""
    return rank_documents(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
