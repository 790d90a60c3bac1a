"""Declared schemas and readers for the exposure and transaction snapshots.

Both snapshot tables are read with a declared schema (never an inferred one), so
amounts stay exact decimals and a drifting file cannot change a report's types.
Each reader adds ``business_date``, the UTC calendar day of ``snapshot_date``, as
the first column; every report groups and filters on it.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from ccrlens.config import ReportSettings, scopes_from_rules, windows_from_table
from ccrlens.functions.dates import utc_date

AMOUNT = T.DecimalType(20, 4)
PERCENT = T.DecimalType(9, 4)

EXPOSURE_SCHEMA = T.StructType(
    [
        T.StructField("snapshot_date", T.TimestampType()),
        T.StructField("counterparty", T.StringType()),
        T.StructField("entity", T.StringType()),
        T.StructField("asset_class", T.StringType()),
        T.StructField("risk_type", T.StringType()),
        T.StructField("book_group", T.StringType()),
        T.StructField("net_level", T.IntegerType()),
        T.StructField("market_value", AMOUNT),
        T.StructField("ead", AMOUNT),
        T.StructField("rwa", AMOUNT),
        T.StructField("cva_rwa", AMOUNT),
        T.StructField("cva_a", AMOUNT),
        T.StructField("cva_b", T.DecimalType(28, 12)),
        T.StructField("collateral", AMOUNT),
        T.StructField("pd", PERCENT),
        T.StructField("lgd", PERCENT),
        T.StructField("loaded_at", T.TimestampType()),
        T.StructField("batch_id", T.LongType()),
    ]
)

TRADE_SCHEMA = T.StructType(
    [
        T.StructField("snapshot_date", T.TimestampType()),
        T.StructField("risk_type", T.StringType()),
        T.StructField("counterparty", T.StringType()),
        T.StructField("product", T.StringType()),
        T.StructField("instrument", T.StringType()),
        T.StructField("entity", T.StringType()),
        T.StructField("source_system", T.StringType()),
        T.StructField("market_value", AMOUNT),
        T.StructField("exposure", AMOUNT),
        T.StructField("debit_mtm", AMOUNT),
        T.StructField("credit_mtm", AMOUNT),
        T.StructField("collateral", AMOUNT),
        T.StructField("collateral_type", T.StringType()),
        T.StructField("facility_id", T.StringType()),
        T.StructField("loaded_at", T.TimestampType()),
        T.StructField("batch_id", T.LongType()),
    ]
)

EXPOSURE_COLUMNS = tuple(f.name for f in EXPOSURE_SCHEMA.fields)
TRADE_COLUMNS = tuple(f.name for f in TRADE_SCHEMA.fields)


def with_business_date(raw: DataFrame) -> DataFrame:
    """Prepend ``business_date``, the UTC calendar date of ``snapshot_date``."""
    return raw.select(utc_date("snapshot_date").alias("business_date"), *raw.columns)


def read_exposures(spark: SparkSession, path: str) -> DataFrame:
    """Raw exposure snapshots with the declared schema, exactly as stored."""
    return spark.read.schema(EXPOSURE_SCHEMA).parquet(path)


def read_trades(spark: SparkSession, path: str) -> DataFrame:
    """Raw transaction snapshots with the declared schema, exactly as stored."""
    return spark.read.schema(TRADE_SCHEMA).parquet(path)


def load_exposures(spark: SparkSession, path: str) -> DataFrame:
    """Exposure snapshots plus ``business_date``; no row dropped or repaired."""
    return with_business_date(read_exposures(spark, path))


def load_trades(spark: SparkSession, path: str) -> DataFrame:
    """Transaction snapshots plus ``business_date``; text kept as stored."""
    return with_business_date(read_trades(spark, path))


@dataclass(frozen=True)
class SnapshotSource:
    """Where one deployment's tables live: a folder holding one Parquet dataset per table."""

    folder: str

    def path(self, table: str) -> str:
        return f"{self.folder.rstrip('/')}/{table}.parquet"

    def exposures_raw(self, spark: SparkSession) -> DataFrame:
        return read_exposures(spark, self.path("ccr_exposures"))

    def trades_raw(self, spark: SparkSession) -> DataFrame:
        return read_trades(spark, self.path("ccr_trades"))

    def exposures(self, spark: SparkSession) -> DataFrame:
        return load_exposures(spark, self.path("ccr_exposures"))

    def trades(self, spark: SparkSession) -> DataFrame:
        return load_trades(spark, self.path("ccr_trades"))

    def scope_rules(self, spark: SparkSession) -> DataFrame:
        return spark.read.parquet(self.path("scope_rules"))

    def report_windows(self, spark: SparkSession) -> DataFrame:
        return spark.read.parquet(self.path("report_windows"))

    def settings(self, spark: SparkSession) -> ReportSettings:
        return ReportSettings(
            scopes=scopes_from_rules(self.scope_rules(spark)),
            windows=windows_from_table(self.report_windows(spark)),
        )
