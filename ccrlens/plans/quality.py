"""Data-quality jobs over the raw snapshot tables.

The snapshots arrive dirty: exact repeated rows, late deliveries, weekend
strays, name variants that slip past the exclusion list and nulls in every
column. These jobs count each defect where it changes report results. All are
single aggregates (partial aggregation before the shuffle); counts over both
tables union the two inputs first instead of joining them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ccrlens.config import Scope
from ccrlens.functions.dates import is_midnight_utc, is_weekend, utc_date
from ccrlens.operators import filters as flt
from ccrlens.plans.context import CDS, OTC, ReportContext
from ccrlens.sources.snapshots import EXPOSURE_COLUMNS


def _count_if(cond: Column) -> Column:
    return F.count(F.when(cond, F.lit(1)))


def _fails(pred: Column) -> Column:
    """True when a test does not hold, a null result counting as a failure."""
    return ~F.coalesce(pred, F.lit(False))


def delay_days(df: DataFrame) -> Column:
    return F.datediff(utc_date("loaded_at"), F.col("business_date"))


def batch_delivery_summary(spark: SparkSession, folder: str) -> DataFrame:
    ctx = ReportContext.open(spark, folder)
    cols = ["batch_id", "business_date", "loaded_at", "counterparty"]
    both = ctx.exposures().select(F.lit("ccr_exposures").alias("table_name"), *cols).unionByName(
        ctx.trades().select(F.lit("ccr_trades").alias("table_name"), *cols)
    )
    return both.groupBy("table_name", "batch_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.countDistinct("business_date").alias("business_dates"),
        F.min("business_date").alias("first_business_date"),
        F.max("business_date").alias("last_business_date"),
        F.min("loaded_at").alias("first_loaded_at"),
        F.max("loaded_at").alias("last_loaded_at"),
        _count_if(F.col("counterparty").isNull()).alias("null_counterparty"),
    )


def scope_filter_breakdown(spark: SparkSession, folder: str) -> DataFrame:
    ctx = ReportContext.open(spark, folder)
    otc, cds = ctx.scope(OTC), ctx.scope(CDS)
    return ctx.exposures().groupBy("business_date").agg(
        F.count(F.lit(1)).alias("rows"),
        _count_if(flt.in_scope(otc)).alias("otc_kept"),
        _count_if(flt.in_scope(cds)).alias("cds_kept"),
        _count_if(_fails(flt.entity_is(otc))).alias("fail_entity"),
        _count_if(_fails(flt.risk_type_is(otc))).alias("fail_risk_type"),
        _count_if(_fails(flt.book_group_in(otc))).alias("fail_otc_book_group"),
        _count_if(_fails(flt.book_group_in(cds))).alias("fail_cds_book_group"),
        _count_if(_fails(flt.net_level_is(otc))).alias("fail_net_level"),
        _count_if(_fails(flt.not_excluded(otc))).alias("fail_excluded"),
    )


def repeated_rows(rows: DataFrame) -> DataFrame:
    """Every row that occurs more than once, with its number of ``copies``.

    Hashes of the rows are counted first. Only rows whose hash repeats are then
    grouped as a whole, which makes the result exact.
    """
    columns = rows.columns
    hashed = rows.withColumn("_hash", F.xxhash64(*columns))
    again = hashed.groupBy("_hash").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1).select("_hash")
    copies = hashed.join(again, "_hash", "left_semi").groupBy(*columns).agg(F.count(F.lit(1)).alias("copies"))
    return copies.where(F.col("copies") > 1)


def snapshot_quality_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Per day counts of each defect; repeated rows count each time."""
    rows = ReportContext.open(spark, folder).exposures()
    defects = rows.groupBy("business_date").agg(
        F.count(F.lit(1)).alias("rows"),
        _count_if(F.col("counterparty").isNull()).alias("null_counterparty"),
        _count_if(F.col("asset_class").isNull()).alias("null_asset_class"),
        _count_if(F.col("ead").isNull()).alias("null_ead"),
        _count_if(F.col("rwa").isNull()).alias("null_rwa"),
        _count_if(F.col("ead") == 0).alias("zero_ead"),
        _count_if(~is_midnight_utc("snapshot_date")).alias("timed_rows"),
        _count_if(delay_days(rows) > 1).alias("late_rows"),
    )
    again = repeated_rows(rows).groupBy(F.col("business_date").alias("day")).agg(F.sum(F.col("copies") - 1).alias("repeated"))
    joined = defects.join(again, F.col("business_date").eqNullSafe(F.col("day")), "left")
    return joined.select(*defects.columns, F.coalesce("repeated", F.lit(0)).cast("long").alias("repeated_rows"))


def duplicate_exposure_rows(spark: SparkSession, folder: str) -> DataFrame:
    return repeated_rows(ReportContext.open(spark, folder).exposures_raw())


def late_loaded_rows(spark: SparkSession, folder: str) -> DataFrame:
    rows = ReportContext.open(spark, folder).exposures()
    late = rows.select("business_date", "batch_id", delay_days(rows).alias("delay")).where(F.col("delay") > 1)
    return late.groupBy("business_date", "batch_id").agg(
        F.count(F.lit(1)).alias("rows"), F.max("delay").cast("int").alias("max_delay_days")
    )


def _matched_name(scopes: Sequence[Scope]) -> Column:
    """The excluded name that a counterparty's equals after trimming spaces and ignoring case; null for others."""
    folded = F.lower(F.trim(F.col("counterparty")))
    match = F.lit(None).cast("string")
    for name in sorted({x for scope in scopes for x in scope.excluded_counterparties}, reverse=True):
        match = F.when(folded == F.lit(name.strip().lower()), F.lit(name)).otherwise(match)
    return match


def is_name_variant(scopes: Sequence[Scope]) -> Column:
    """Whether a counterparty is an excluded one in another spelling, which the scopes therefore let through."""
    excluded = sorted({x for scope in scopes for x in scope.excluded_counterparties})
    return F.coalesce(~F.col("counterparty").isin(excluded), F.lit(False)) & _matched_name(scopes).isNotNull()


def excluded_name_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Names equal to an excluded name only after trimming spaces and ignoring case."""
    ctx = ReportContext.open(spark, folder)
    otc, cds = ctx.scope(OTC), ctx.scope(CDS)
    rows = ctx.exposures().where(is_name_variant([otc, cds])).withColumn("matches_name", _matched_name([otc, cds]))
    return (
        rows.groupBy("counterparty", "matches_name")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            _count_if(flt.in_scope(otc)).alias("otc_rows"),
            _count_if(flt.in_scope(cds)).alias("cds_rows"),
        )
    )


def weekend_snapshot_audit(spark: SparkSession, folder: str) -> DataFrame:
    ctx = ReportContext.open(spark, folder)
    both = ctx.exposures().select(F.lit("ccr_exposures").alias("table_name"), "business_date", "counterparty").unionByName(
        ctx.trades().select(F.lit("ccr_trades").alias("table_name"), "business_date", "counterparty")
    )
    return (
        both.where(is_weekend("business_date"))
        .groupBy("table_name", "business_date")
        .agg(F.count(F.lit(1)).alias("rows"), F.countDistinct("counterparty").alias("counterparties"))
    )


def exposure_trade_mtm_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Mark to market of both views per day and counterparty, from one aggregate of their union."""
    ctx = ReportContext.open(spark, folder)
    none = F.lit(None).cast("decimal(20,4)")
    exp = ctx.exposures().select("business_date", "counterparty", F.col("market_value").alias("e"), none.alias("t"))
    trd = ctx.trades().select("business_date", "counterparty", none.alias("e"), F.col("market_value").alias("t"))
    sums = (
        exp.unionByName(trd)
        .where(F.col("counterparty").isNotNull())
        .groupBy("business_date", "counterparty")
        .agg(F.sum("e").alias("e"), F.sum("t").alias("t"))
    )
    diff = F.when(F.col("e").isNull() & F.col("t").isNull(), F.lit(None)).otherwise(
        F.coalesce("e", F.lit(0)) - F.coalesce("t", F.lit(0))
    )
    return sums.select(
        "business_date",
        "counterparty",
        F.col("e").cast("double").alias("exposure_mtm"),
        F.col("t").cast("double").alias("trade_mtm"),
        diff.cast("double").alias("difference"),
    )


def source_system_coverage(spark: SparkSession, folder: str) -> DataFrame:
    trades = ReportContext.open(spark, folder).trades()
    return trades.groupBy("source_system").agg(
        F.count(F.lit(1)).alias("rows"),
        F.countDistinct("counterparty").alias("counterparties"),
        F.countDistinct("facility_id").alias("facilities"),
        F.min("business_date").alias("first_date"),
        F.max("business_date").alias("last_date"),
    )


def trade_collateral_by_type(spark: SparkSession, folder: str) -> DataFrame:
    trades = ReportContext.open(spark, folder).trades()
    return trades.groupBy("business_date", "collateral_type").agg(
        F.sum("collateral").cast("double").alias("collateral"), F.count(F.lit(1)).alias("rows")
    )
