"""One deployment's tables and settings, opened once per job.

A job gets a SparkSession and the folder that holds the snapshot tables. The two
parameter tables (scopes and report windows) are tiny and fixed, so they are
read once into Python values; the snapshot tables stay lazy DataFrames.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from ccrlens.config import ReportSettings, ReportWindow, Scope
from ccrlens.operators.filters import since
from ccrlens.plans.reports import ScopeData
from ccrlens.sources.snapshots import SnapshotSource

OTC = "OTC"
CDS = "CDS"
STANDARD = "standard"


@dataclass
class ReportContext:
    spark: SparkSession
    source: SnapshotSource

    @classmethod
    def open(cls, spark: SparkSession, folder: str) -> "ReportContext":
        return cls(spark, SnapshotSource(folder))

    @cached_property
    def settings(self) -> ReportSettings:
        return self.source.settings(self.spark)

    def scope(self, name: str) -> Scope:
        return self.settings.scope(name)

    def window(self, name: str = STANDARD) -> ReportWindow:
        return self.settings.window(name)

    def exposures(self) -> DataFrame:
        """Exposure snapshots with ``business_date`` first."""
        return self.source.exposures(self.spark)

    def exposures_raw(self) -> DataFrame:
        return self.source.exposures_raw(self.spark)

    def trades(self) -> DataFrame:
        return self.source.trades(self.spark)

    def trades_raw(self) -> DataFrame:
        return self.source.trades_raw(self.spark)

    def scope_data(self, scope: str, from_date: dt.date | None = None) -> ScopeData:
        """Scoped rows, group rollup and day factors, optionally from one date on.

        A lower date bound is pushed to the scan; factors of the kept days do
        not change, because each day's factor depends only on that day's rows.
        """
        rows = self.exposures()
        if from_date is not None:
            rows = since(rows, from_date)
        return ScopeData.build(rows, self.scope(scope))

    def movement_data(self, scope: str, window: ReportWindow) -> ScopeData:
        """Scope data covering both sides of a movement report."""
        return self.scope_data(scope, window.earliest)
