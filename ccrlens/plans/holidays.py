"""Movement reports whose days after a holiday are compared with the last snapshot before it.

The reports look for prior values on the weekday before a day. After a holiday
that weekday has no snapshot, so every change shows as 0. Here such a weekday is
filled with the groups of the latest earlier one, and the report runs as usual.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ccrlens.config import business_day_before
from ccrlens.operators.rollups import factors
from ccrlens.plans import reports
from ccrlens.plans.analysis import days_of
from ccrlens.plans.context import OTC, ReportContext
from ccrlens.plans.reports import ScopeData


def missing_prior_weekdays(days: list[dt.date], start: dt.date) -> dict[dt.date, dt.date]:
    """The weekdays without a snapshot that days from ``start`` on are compared with, and the latest earlier weekday that has one."""
    weekdays = sorted(d for d in days if d.weekday() < 5)
    missing = {business_day_before(d) for d in days if d >= start} - set(weekdays)
    earlier = {m: [d for d in weekdays if d < m] for m in missing}
    return {m: found[-1] for m, found in earlier.items() if found}


def carried_over(data: ScopeData, missing: dict[dt.date, dt.date]) -> ScopeData:
    """``data`` with each missing day filled by the groups of the day it maps to."""
    if not missing:
        return data
    spark = data.groups.sparkSession
    sources = F.broadcast(spark.createDataFrame(list(missing.items()), "missing date, business_date date"))  # one row per holiday
    filled = data.groups.join(sources, "business_date").withColumn("business_date", F.col("missing")).drop("missing")
    groups = data.groups.unionByName(filled)
    return ScopeData(data.scope, data.rows, groups, factors(groups, data.scope))


def otc_movement_across_holidays(spark: SparkSession, folder: str) -> DataFrame:
    """The OTC movement report, matched on asset class, with real changes on the days after a holiday."""
    ctx = ReportContext.open(spark, folder)
    window = ctx.window()
    missing = missing_prior_weekdays(days_of(ctx.scope_data(OTC).rows), window.start)
    data = ctx.scope_data(OTC, min([window.earliest, *missing.values()])).checkpointed()
    report = reports.capital_movement(carried_over(data, missing), window, match_asset_class=True)
    return report.where(~F.col("business_date").isin(list(missing)))
