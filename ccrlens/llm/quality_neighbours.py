"""Scores the quality of texts by the labels of those most alike in a latent semantic space."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .arrow_text import flat, slices
from .tables import sql_type, table
from .words import VISIBLE, mixed, words

#: Labelled texts that the space and the votes are made from; of more, those with the smallest hashes are taken.
MOST_LABELLED = 4000
#: Columns into which features are hashed, and dimensions of the latent space.
COLUMNS, DIMENSIONS = 1024, 32
#: Neighbours that vote, and the power of their similarity that each vote weighs.
NEIGHBOURS, SHARPNESS = 15, 8
#: Score from which a text counts as good.
GOOD = 0.3


def features(texts: pa.Array) -> np.ndarray:
    """How often each text has each word, each ending, each beginning with its word's length, and a word twice in a row."""
    data, offsets = flat(texts)
    hashes, rows, starts, ends = words(data, offsets, VISIBLE)
    total = np.zeros(len(texts) * COLUMNS, np.float32)
    if len(rows):
        ending = data[ends - 1].astype(np.uint64) << np.uint64(8) | data[np.maximum(ends - 2, starts)]
        beginning = data[starts].astype(np.uint64) << np.uint64(8) | np.minimum(ends - starts, 15).astype(np.uint64)
        twice = np.append(False, (hashes[1:] == hashes[:-1]) & (rows[1:] == rows[:-1])).astype(np.uint64)
        for k, term in enumerate((hashes, ending, beginning, twice)):
            column = mixed(term ^ np.uint64((k + 1) << 56)) % np.uint64(COLUMNS)
            total += np.bincount(rows * COLUMNS + column.astype(np.int64), minlength=len(total))
    return total.reshape(len(texts), COLUMNS)


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-9)


@dataclass
class QualityNeighbours:
    """Labelled texts in their latent space. Its size is bounded by MOST_LABELLED, so every task gets a copy."""

    weights: np.ndarray
    axes: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray

    @classmethod
    def of(cls, counts: np.ndarray, labels: np.ndarray) -> QualityNeighbours:
        weights = np.log((1 + len(counts)) / (1 + (counts > 0).sum(0))) + 1
        model = cls(weights, np.eye(COLUMNS, dtype=np.float32), np.zeros((0, DIMENSIONS)), labels)
        if len(counts):
            model.axes = np.linalg.svd(model.place(counts), full_matrices=False)[2][:DIMENSIONS].T
            model.vectors = model.place(counts)
        return model

    def place(self, counts: np.ndarray) -> np.ndarray:
        """Unit vectors of texts in the latent space."""
        share = np.sqrt(counts / np.maximum(counts.sum(1, keepdims=True), 1))
        return _unit(_unit(share * self.weights) @ self.axes)

    def scores(self, counts: np.ndarray) -> np.ndarray:
        """The share of good labels among each text's nearest neighbours, weighted by similarity.

        All neighbours as near as the last of them vote too.
        """
        usual = float(self.labels.mean()) if len(self.labels) else 0.5
        if not len(self.labels):
            return np.full(len(counts), usual)
        near = self.place(counts) @ self.vectors.T
        most = min(NEIGHBOURS, near.shape[1])
        least = np.partition(near, -most, axis=1)[:, -most, None]
        votes = np.where(near >= least, np.maximum(near, 0), 0) ** SHARPNESS
        total = votes.sum(1)
        return np.where(total > 1e-12, votes @ self.labels / np.maximum(total, 1e-12), usual)


def fit_quality(docs: DataFrame, labels: DataFrame) -> QualityNeighbours:
    """Learn from the texts of ``docs`` that ``labels`` (doc_id, quality 0 or 1) covers, MOST_LABELLED at most.

    Labels that are null or lack a doc_id are left out. Of repeated rows with one
    doc_id, the smallest label and the smallest text count.
    """
    order = F.xxhash64("doc_id")
    known = labels.where("quality IS NOT NULL AND doc_id IS NOT NULL").groupBy("doc_id").agg(F.min("quality").alias("quality"))
    chosen = known.orderBy(order, "doc_id").limit(MOST_LABELLED)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, 2):
                found = pa.array(list(features(part.column(2))), pa.list_(pa.float32()))
                yield pa.RecordBatch.from_arrays([part.column(0), part.column(1), found], ["doc_id", "quality", "counts"])

    texts = docs.select("doc_id", F.col("text").cast("string")).join(F.broadcast(chosen), "doc_id")
    texts = texts.groupBy("doc_id").agg(F.min("quality").alias("quality"), F.min("text").alias("text"))
    schema = f"doc_id {sql_type(docs, 'doc_id')}, quality {sql_type(labels, 'quality')}, counts array<float>"
    rows = sorted(texts.mapInArrow(measure, schema).collect(), key=lambda r: r.doc_id)
    counts = np.array([r.counts for r in rows], np.float32).reshape(-1, COLUMNS)
    return QualityNeighbours.of(counts, np.array([r.quality for r in rows], float))


def score_quality(docs: DataFrame, model: QualityNeighbours) -> DataFrame:
    """(doc_id, score) of each row, from 0 to 1; higher is better.

    A text that resembles no labelled one, such as a null or empty one, gets the
    share of good labels among all. Repeated rows are scored alike; other columns
    are ignored.
    """

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, 1):
                found = np.clip(model.scores(features(part.column(1))), 0, 1)
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(found, pa.float64())], ["doc_id", "score"])

    return docs.select("doc_id", F.col("text").cast("string")).mapInArrow(score, f"doc_id {sql_type(docs, 'doc_id')}, score double")


def held_out(doc_id: str) -> Column:
    """Whether a document is kept from learning, so that it can test what was learnt: about one in five."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0, F.lit(False))


def document_quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The quality score of every document, learnt from labelled ones that are not held out."""
    docs = table(spark, folder, "documents")
    model = fit_quality(docs, table(spark, folder, "labels").where(~held_out("doc_id")))
    scored = score_quality(docs, model).withColumn("held_out", held_out("doc_id"))
    return scored.select("doc_id", "held_out", "score", (F.col("score") >= GOOD).cast("int").alias("predicted"))
