"""Turns raw documents into packed training sequences.

Every stage takes (spark, docs, folder), with ``docs`` as its predecessor left
them, and returns documents with the same columns; the last returns the packed
pieces. ``run`` writes each stage's result to the shared folder before the next
one reads it, so that a lost executor repeats work of one stage only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ccrlens.llm.decontaminate import drop_leaking
from ccrlens.llm.line_dedup import drop_repeated_lines
from ccrlens.llm.near_dedup import drop_near_copies
from ccrlens.llm.packing import pack_documents
from ccrlens.llm.quality_rules import drop_low_quality
from ccrlens.llm.tables import stored, table, vocabulary

#: Pieces of text whose ids a packing worker remembers: fewer than by default, as executors still hold memory of earlier stages.
KEPT_PIECES = 500_000


def keep_prose(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality rules keep."""
    return drop_low_quality(docs)


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the lines that an earlier one holds."""
    kept = drop_repeated_lines(docs)
    return kept.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each class of near copies."""
    return drop_near_copies(docs)


def remove_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no passage of the benchmark."""
    return drop_leaking(docs, table(spark, folder, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The remaining documents in sequences of 4096 tokens."""
    return pack_documents(docs, vocabulary("word_bpe_49k.json"), end=2, kept_pieces=KEPT_PIECES)


STAGES = [
    ("quality rules", keep_prose),
    ("line dedup", remove_repeated_lines),
    ("near dedup", keep_one_of_near_copies),
    ("benchmark decontamination", remove_benchmark_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of a folder."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
