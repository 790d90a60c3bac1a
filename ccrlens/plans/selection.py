"""Loading, scoping and calendar jobs.

Each job takes a SparkSession and the folder holding the snapshot tables and
returns a lazy DataFrame. The single-test filters return the stored columns
unchanged, so they can be chained or audited on their own; the scope jobs add
``business_date`` first, the form every report consumes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ccrlens.config import PLACEHOLDER_COUNTERPARTY
from ccrlens.functions.dates import business_day_before_col, next_business_day as nbd, weekday_name
from ccrlens.operators import filters as flt
from ccrlens.plans.context import CDS, OTC, ReportContext
from ccrlens.sources.snapshots import EXPOSURE_COLUMNS


def load_exposure_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    """Every exposure row with its declared types and its business date."""
    return ReportContext.open(spark, folder).exposures()


def load_trade_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    """Every transaction row with its declared types and its business date."""
    return ReportContext.open(spark, folder).trades()


def otc_scope(spark: SparkSession, folder: str) -> DataFrame:
    """Exposure rows of the OTC derivative capital report, all dates."""
    ctx = ReportContext.open(spark, folder)
    return flt.scoped(ctx.exposures(), ctx.scope(OTC))


def cds_scope(spark: SparkSession, folder: str) -> DataFrame:
    """Exposure rows of the credit default swap capital report, all dates."""
    ctx = ReportContext.open(spark, folder)
    return flt.scoped(ctx.exposures(), ctx.scope(CDS))


def _raw_where(spark: SparkSession, folder: str, predicate) -> DataFrame:
    ctx = ReportContext.open(spark, folder)
    return ctx.exposures_raw().where(predicate(ctx)).select(*EXPOSURE_COLUMNS)


def entity_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of the reporting legal entity."""
    return _raw_where(spark, folder, lambda c: flt.entity_is(c.scope(OTC)))


def risk_type_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of the OTC scope's risk type (pre-settlement)."""
    return _raw_where(spark, folder, lambda c: flt.risk_type_is(c.scope(OTC)))


def book_group_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Rows booked in the OTC book groups."""
    return _raw_where(spark, folder, lambda c: flt.book_group_in(c.scope(OTC)))


def net_level_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Rows at the netting level the reports use."""
    return _raw_where(spark, folder, lambda c: flt.net_level_is(c.scope(OTC)))


def clearing_house_exclusion(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of neither clearing house, with a counterparty."""
    return _raw_where(spark, folder, lambda c: flt.counterparty_not_in(c.scope(OTC).clearing_houses))


def unknown_counterparty_exclusion(spark: SparkSession, folder: str) -> DataFrame:
    """Rows not booked to the placeholder counterparty, with a counterparty."""
    return _raw_where(spark, folder, lambda c: flt.counterparty_not_in([PLACEHOLDER_COUNTERPARTY]))


def since_date(spark: SparkSession, folder: str) -> DataFrame:
    """Rows whose business date is on or after the standard report start."""
    ctx = ReportContext.open(spark, folder)
    return flt.since_utc_date(ctx.exposures_raw(), ctx.window().start).select(*EXPOSURE_COLUMNS)


def next_business_day(spark: SparkSession, folder: str) -> DataFrame:
    """Each snapshot day, its weekday name and the business day it feeds as prior."""
    days = ReportContext.open(spark, folder).exposures().groupBy("business_date").agg(F.count(F.lit(1)).alias("rows"))
    return days.select(
        "business_date",
        weekday_name("business_date").alias("weekday"),
        nbd("business_date").alias("next_business_day"),
        "rows",
    )


def report_window_resolve(spark: SparkSession, folder: str) -> DataFrame:
    """Each configured report run with a missing prior start filled in."""
    windows = ReportContext.open(spark, folder).source.report_windows(spark)
    return windows.select(
        "window_name",
        F.col("start_date").cast("date").alias("start_date"),
        F.coalesce(F.col("prior_start_date"), business_day_before_col(F.col("start_date"))).cast("date").alias(
            "prior_start_date"
        ),
        F.col("history_start_date").cast("date").alias("history_start_date"),
    )
