"""Counts the tokens of whole texts without keeping a single id."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .arrow_text import flat, slices
from .encoder import TEXT_BYTES, encoder
from .tables import sql_type, table, vocabulary


def count_tokens(docs: DataFrame, tokenizer: str) -> DataFrame:
    """One row (doc_id, n_bytes, n_tokens) for each row of ``docs``, counted by the vocabulary file ``tokenizer``.

    Arrow batches are dealt into slices of equal bytes, texts are cut where the
    tokenizer always splits, and each distinct piece is encoded once per worker.
    Nothing is shuffled, and a task's memory depends neither on the number of
    rows nor on the length of a text.

    A null text counts as empty and has 0 tokens. Repeated rows and rows without
    doc_id are counted like any other; further columns of ``docs`` are ignored.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = encoder(tokenizer)
        for batch in batches:
            for part in slices(batch, 1, TEXT_BYTES):
                _, offsets = flat(part.column(1))
                found = [part.column(0), pa.array(np.diff(offsets)), pa.array(known.counts(part.column(1)))]
                yield pa.RecordBatch.from_arrays(found, ["doc_id", "n_bytes", "n_tokens"])

    schema = f"doc_id {sql_type(docs, 'doc_id')}, n_bytes long, n_tokens long"
    return docs.select("doc_id", F.col("text").cast("string")).mapInArrow(count, schema)


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every document, and whether it exceeds a context of 1024 tokens."""
    counts = count_tokens(table(spark, folder, "documents"), vocabulary("byte_bpe_50k.json"))
    return counts.withColumn("over_limit", F.col("n_tokens") > 1024)
