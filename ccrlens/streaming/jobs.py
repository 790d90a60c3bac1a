"""Streaming jobs over snapshot files delivered to a landing folder.

Each job reads new files from a landing folder with the declared schema and
keeps its result current. It runs until it has caught up (an ``availableNow``
trigger), so a scheduler can start it after every delivery or keep it running.
Progress lives in a checkpoint folder, so a job stopped at any point and started
again resumes where it stopped, neither losing nor double-counting a row.

The maintained values are stored as described in ``ccrlens.streaming.store``:
every micro-batch writes the keys it changed, and readers take each key's
newest value. No watermark drops state, because a late row of any age must
still count. State is one row per key, and every key includes the snapshot day,
so it grows with days and groups, not with rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ccrlens.config import ReportWindow, Scope
from ccrlens.functions.measures import div_factor
from ccrlens.operators.filters import scoped, since
from ccrlens.operators.rollups import GROUP_KEYS, ROLLUP_MEASURES, counterparty_rollup, factors
from ccrlens.plans import reports
from ccrlens.plans.reports import DETAIL_COLUMNS, ScopeData, dbl
from ccrlens.sources.snapshots import EXPOSURE_SCHEMA, TRADE_SCHEMA, with_business_date
from ccrlens.sources.workspace import run_folder
from ccrlens.streaming.store import batch_path, compact, latest, run_available, version_writer, versions


SOURCE_KEYS = ("business_date", "source_system", "counterparty")


@dataclass(frozen=True)
class StreamFolders:
    """Where one streaming job keeps its progress and its results."""

    checkpoint: str
    store: str

    @classmethod
    def fresh(cls, spark: SparkSession, label: str) -> "StreamFolders":
        """New folders under the shared checkpoint folder, for a job that starts from nothing."""
        root = run_folder(spark, label)
        return cls(f"{root}/checkpoint", f"{root}/store")


def exposure_stream(spark: SparkSession, landing: str) -> DataFrame:
    """Exposure rows from new files in ``landing``, with ``business_date`` first."""
    return with_business_date(spark.readStream.schema(EXPOSURE_SCHEMA).parquet(landing))


def trade_stream(spark: SparkSession, landing: str) -> DataFrame:
    """Transaction rows from new files in ``landing``, with ``business_date`` first."""
    return with_business_date(spark.readStream.schema(TRADE_SCHEMA).parquet(landing))


def _upsert(updates: DataFrame, folders: StreamFolders, keys: Sequence[str]) -> None:
    """Store the changed values of every new delivery, and now and then a base for readers to start from."""
    query = (
        updates.writeStream.outputMode("update")
        .foreachBatch(version_writer(folders.store))
        .option("checkpointLocation", folders.checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    run_available(query)
    compact(updates.sparkSession, folders.store, keys)


# ---------------------------------------------------------------- group totals


def update_rollup(stream: DataFrame, scope: Scope, folders: StreamFolders) -> None:
    """Add newly delivered rows to the scope's totals per day, counterparty, entity and class."""
    _upsert(counterparty_rollup(scoped(stream, scope)), folders, GROUP_KEYS)


def rollup(spark: SparkSession, folders: StreamFolders) -> DataFrame:
    """The maintained group totals as doubles, one row per group."""
    groups = latest(spark, folders.store, GROUP_KEYS)
    return groups.select(*GROUP_KEYS, *[dbl(name) for name, _ in ROLLUP_MEASURES])


# ---------------------------------------------------------------- daily factor


def update_day_sums(stream: DataFrame, scope: Scope, folders: StreamFolders) -> None:
    """Add newly delivered rows to each day's portfolio sums that the factor needs."""
    sums = scoped(stream, scope).groupBy("business_date").agg(
        F.sum("cva_a").alias("sum_cva_a"),
        F.sum("cva_b").alias("sum_cva_b"),
        F.sum("cva_rwa").alias("sum_cva_rwa"),
    )
    _upsert(sums, folders, ["business_date"])


def day_factors(spark: SparkSession, folders: StreamFolders, scope: Scope) -> DataFrame:
    """Each day's diversification factor from the maintained sums."""
    sums = latest(spark, folders.store, ["business_date"])
    return sums.select(
        "business_date",
        div_factor(F.col("sum_cva_a"), F.col("sum_cva_b"), F.col("sum_cva_rwa"), scope).alias("div_factor"),
    )


# ---------------------------------------------------------------- capital history


def update_history(stream: DataFrame, scope: Scope, window: ReportWindow, folders: StreamFolders) -> None:
    """Maintain the group totals that the capital history is computed from, from the history start."""
    _upsert(counterparty_rollup(scoped(since(stream, window.history_start), scope)), folders, GROUP_KEYS)


def capital_history(spark: SparkSession, folders: StreamFolders, scope: Scope, window: ReportWindow) -> DataFrame:
    """The capital history over the maintained totals.

    Each day's factor is taken from that day's current groups, so a late row,
    which changes its own group and its day's sums, moves every group of its day.
    """
    groups = latest(spark, folders.store, GROUP_KEYS)
    data = ScopeData(scope, groups, groups, factors(groups, scope)).checkpointed()
    return reports.capital_history(data, window)


# ---------------------------------------------------------------- capital movement


def update_movement(stream: DataFrame, scope: Scope, window: ReportWindow, folders: StreamFolders) -> None:
    """Maintain the group totals that the movement report is computed from, from the earliest date it reads."""
    _upsert(counterparty_rollup(scoped(since(stream, window.earliest), scope)), folders, GROUP_KEYS)


def capital_movement(spark: SparkSession, folders: StreamFolders, scope: Scope, window: ReportWindow) -> DataFrame:
    """The movement report over the maintained totals.

    A late row changes its own group and its day's factor, so it moves every
    row of its day and, as prior values, every row of the business day after.
    Computing the report from the current totals at read time restates both.
    """
    groups = latest(spark, folders.store, GROUP_KEYS)
    data = ScopeData(scope, groups, groups, factors(groups, scope)).checkpointed()
    return reports.capital_movement(data, window)


# ---------------------------------------------------------------- transaction detail


def append_detail(stream: DataFrame, window: ReportWindow, table: str, checkpoint: str) -> None:
    """Append every newly delivered transaction row that passes the detail filters to ``table``.

    The file sink commits each micro-batch in its own log, and readers of the
    table see only committed files, so a restart never appends a row twice.
    """
    query = (
        reports.transaction_detail(stream, window)
        .writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start(table)
    )
    run_available(query)


def detail_table(spark: SparkSession, table: str) -> DataFrame:
    return spark.read.parquet(table).select(*DETAIL_COLUMNS)


# ---------------------------------------------------------------- source counts


def update_source_counts(stream: DataFrame, window: ReportWindow, folders: StreamFolders) -> None:
    """Count detail rows per day, source system and counterparty.

    Counting per counterparty keeps the number of distinct counterparties
    exact: it is the number of counterparty keys, read off at the end.
    """
    detail = reports.transaction_detail(stream, window)
    _upsert(detail.groupBy(*SOURCE_KEYS).agg(F.count(F.lit(1)).alias("rows")), folders, SOURCE_KEYS)


def source_counts(spark: SparkSession, folders: StreamFolders) -> DataFrame:
    per_party = latest(spark, folders.store, SOURCE_KEYS)
    return per_party.groupBy("business_date", "source_system").agg(
        F.sum("rows").cast("bigint").alias("rows"), F.count("counterparty").alias("counterparties")
    )


# ---------------------------------------------------------------- out-of-order arrivals


def _out_of_order_in_batch(batch: DataFrame, newest_before: object) -> DataFrame:
    """Out-of-order rows of one delivery, per business_date.

    A row is out of order when an earlier-loaded row (from this delivery or an
    earlier one) has a newer business_date. Within the delivery, the newest date
    loaded strictly before each time comes from a prefix maximum over distinct
    load times, split into minute buckets: a small table of bucket maxima gives
    the prefix up to a bucket's start, and a window inside each bucket gives
    the rest. No step puts the whole delivery in one task.
    """
    stamped = batch.where(F.col("loaded_at").isNotNull()).withColumn("bucket", F.date_trunc("minute", "loaded_at"))
    rows = stamped.groupBy("business_date", "loaded_at", "bucket").agg(F.count(F.lit(1)).alias("rows"))
    per_time = rows.groupBy("bucket", "loaded_at").agg(F.max("business_date").alias("newest"))
    per_bucket = per_time.groupBy("bucket").agg(F.max("newest").alias("bucket_newest"))
    before_bucket = per_bucket.select(
        "bucket",
        F.max("bucket_newest").over(Window.orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)).alias("before_bucket"),
    )
    before_time = per_time.select(
        "bucket",
        "loaded_at",
        F.max("newest")
        .over(Window.partitionBy("bucket").orderBy("loaded_at").rowsBetween(Window.unboundedPreceding, -1))
        .alias("before_time"),
    )
    threshold = before_time.join(F.broadcast(before_bucket), "bucket").select(
        "loaded_at",
        F.greatest(F.lit(newest_before).cast("date"), "before_bucket", "before_time").alias("newest_before"),
    )
    late = rows.join(threshold, "loaded_at").where(F.col("business_date") < F.col("newest_before"))
    return late.groupBy("business_date").agg(
        F.sum("rows").alias("rows"),
        F.max(F.datediff("newest_before", "business_date")).cast("int").alias("max_lag_days"),
        F.lit(None).cast("date").alias("newest_date"),
    )


def _newest_before(spark: SparkSession, store: str, batch_id: int) -> object:
    """The newest date of all batches before ``batch_id``.

    Every batch stores the running newest date, so the previous batch's folder
    is enough; if it is missing, every earlier batch is read instead.
    """
    if batch_id == 0:
        return None
    try:
        previous = spark.read.parquet(batch_path(store, batch_id - 1))
        return previous.agg(F.max("newest_date")).first()[0]
    except AnalysisException:
        pass
    try:
        earlier = versions(spark, store).where(F.col("batch_id") < batch_id)
        return earlier.agg(F.max("newest_date")).first()[0]
    except AnalysisException:
        return None


def out_of_order_writer(store: str):
    """A ``foreachBatch`` function counting one delivery's out-of-order rows.

    Deliveries arrive in load order, so the newest date of all earlier batches
    bounds the dates loaded before this one. Each batch stores its counts and
    the newest date seen up to and including it in its own folder; a replayed
    batch replaces its folder.
    """
    writer = version_writer(store)

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        newest_before = _newest_before(spark, store, batch_id)
        kept = batch.persist()
        try:
            own = kept.where(F.col("loaded_at").isNotNull()).agg(F.max("business_date")).first()[0]
            newest = max((d for d in (newest_before, own) if d is not None), default=None)
            marker = spark.createDataFrame(
                [(None, 0, None, newest)], "business_date date, rows bigint, max_lag_days int, newest_date date"
            )
            writer(_out_of_order_in_batch(kept, newest_before).unionByName(marker), batch_id)
        finally:
            kept.unpersist()

    return write


def update_out_of_order(stream: DataFrame, folders: StreamFolders) -> None:
    query = (
        stream.select("business_date", "loaded_at")
        .writeStream.foreachBatch(out_of_order_writer(folders.store))
        .option("checkpointLocation", folders.checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    run_available(query)


def out_of_order_rows(spark: SparkSession, folders: StreamFolders) -> DataFrame:
    counts = versions(spark, folders.store).where(F.col("rows") > 0)
    return counts.groupBy("business_date").agg(
        F.sum("rows").cast("bigint").alias("rows"), F.max("max_lag_days").cast("int").alias("max_lag_days")
    )
