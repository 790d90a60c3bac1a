"""An upsert store for streaming results that survives restarts.

A streaming aggregation in update mode emits, per micro-batch, the new value of
every key that changed. ``version_writer`` stores that output in a folder of
its own for the batch id, replacing whatever an interrupted attempt of the same
batch wrote, so a replayed batch after a restart neither loses nor doubles a
row. ``latest`` reads the current value of every key: the row of the highest
batch id, picked with one aggregation shuffled on the key. ``compact`` writes
those values as a base so that later reads skip the batches it covers.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

BATCH = "batch_id"
UPTO = "upto_batch"
# Batches after the newest base from which a new base is written.
COMPACT_AFTER = 3


def batch_path(store: str, batch_id: int) -> str:
    return f"{store.rstrip('/')}/{BATCH}={batch_id}"


def version_writer(store: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function writing each micro-batch to its own folder."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(batch_path(store, batch_id))

    return write


def versions(spark: SparkSession, store: str) -> DataFrame:
    """Every stored row with the id of the batch that wrote it."""
    return spark.read.parquet(store)


def base_path(store: str) -> str:
    return f"{store.rstrip('/')}.base"


def _newest(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    values = [c for c in rows.columns if c not in keys and c != BATCH]
    newest = rows.groupBy(*keys).agg(F.max_by(F.struct(*values), BATCH).alias("v"))
    return newest.select(*keys, *[F.col(f"v.{c}").alias(c) for c in values])


def _base(spark: SparkSession, store: str) -> tuple[DataFrame | None, int]:
    """The newest compacted base and the last batch id it covers, or (None, -1)."""
    try:
        bases = spark.read.parquet(base_path(store))
    except AnalysisException:
        return None, -1
    upto = bases.agg(F.max(UPTO)).first()[0]
    if upto is None:
        return None, -1
    return bases.where(F.col(UPTO) == upto).drop(UPTO), int(upto)


def _current_versions(spark: SparkSession, store: str) -> DataFrame:
    """The compacted base (tagged with the batch it covers) plus every newer batch."""
    base, upto = _base(spark, store)
    rows = versions(spark, store).where(F.col(BATCH) > upto)
    if base is None:
        return rows
    return rows.unionByName(base.withColumn(BATCH, F.lit(upto).cast(rows.schema[BATCH].dataType)))


def latest(spark: SparkSession, store: str, keys: Sequence[str]) -> DataFrame:
    """The newest stored row of every key, without the batch id."""
    return _newest(_current_versions(spark, store), keys)


def compact(spark: SparkSession, store: str, keys: Sequence[str], after: int = COMPACT_AFTER) -> None:
    """Write every key's newest value as a base that later reads start from.

    Nothing happens until ``after`` batches are newer than the last base. The new
    base is written next to the store, under the last batch id it covers, and
    nothing is deleted: readers take the newest base and only the batches after
    it, so reading doesn't grow with the age of the stream. Run it between
    stream runs, over committed batches.
    """
    try:
        newest = versions(spark, store).agg(F.max(BATCH)).first()[0]
    except AnalysisException:  # no batch has been stored yet
        return
    if newest is None or int(newest) - _base(spark, store)[1] < max(1, after):
        return
    _newest(_current_versions(spark, store), keys).write.mode("overwrite").parquet(f"{base_path(store)}/{UPTO}={newest}")


def run_available(query: StreamingQuery) -> None:
    """Wait for a query started with an ``availableNow`` trigger; raise its error if it failed."""
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise error
