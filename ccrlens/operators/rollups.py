"""Aggregations of scoped exposure rows.

The group rollup (one row per day, counterparty, legal entity and asset class)
is the only aggregate that touches raw rows. Class totals, portfolio totals and
the diversification factor are sums of sums taken from it. That is exact because
the rollup keeps decimal sums, and it means the raw table is aggregated once per
scope, with a partial (map-side) aggregate before the shuffle, so a dealer that
holds a tenth of all rows never lands in one task.

Sums skip nulls and are null when every value is null; repeated rows count each
time. Outputs keep decimals; the query layer casts them to double.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ccrlens.config import Scope
from ccrlens.functions.dates import next_business_day
from ccrlens.functions.measures import div_factor

GROUP_KEYS = ("business_date", "counterparty", "entity", "asset_class")

# Rollup measure name -> exposure column it sums.
ROLLUP_MEASURES = (
    ("mark_to_market", "market_value"),
    ("rwa", "rwa"),
    ("cva_rwa", "cva_rwa"),
    ("ead", "ead"),
    ("collateral", "collateral"),
    ("pd", "pd"),
    ("lgd", "lgd"),
    ("cva_a", "cva_a"),
    ("cva_b", "cva_b"),
)
# What a day's diversification factor and the adjusted RWA of its groups are computed from.
FACTOR_MEASURES = ("rwa", "cva_rwa", "cva_a", "cva_b")
ROLLUP_COLUMNS = GROUP_KEYS + tuple(name for name, _ in ROLLUP_MEASURES)


def counterparty_rollup(scoped_rows: DataFrame) -> DataFrame:
    """Sum every measure per (business_date, counterparty, entity, asset_class)."""
    return scoped_rows.groupBy(*GROUP_KEYS).agg(*[F.sum(src).alias(name) for name, src in ROLLUP_MEASURES])


def from_day(groups: DataFrame, day: dt.date) -> DataFrame:
    """Groups dated on or after ``day``."""
    return groups.where(F.col("business_date") >= F.lit(day))


def prior_rollup(groups: DataFrame, prior_start: dt.date) -> DataFrame:
    """Groups from ``prior_start`` on, dated on the business day they serve as prior values."""
    return from_day(groups, prior_start).select(
        next_business_day("business_date").alias("business_date"),
        F.col("business_date").alias("prior_date"),
        "counterparty",
        "entity",
        F.col("asset_class"),
        F.col("ead").alias("prev_ead"),
        F.col("rwa").alias("prev_rwa"),
        F.col("cva_rwa").alias("prev_cva_rwa"),
    )


def asset_class_ead(groups: DataFrame) -> DataFrame:
    """Total EAD per (business_date, asset_class); a null class is its own group."""
    return groups.groupBy("business_date", "asset_class").agg(F.sum("ead").alias("class_ead"))


def portfolio_totals(groups: DataFrame) -> DataFrame:
    """Per day: sums of RWA, CVA RWA and both CVA terms."""
    return groups.groupBy("business_date").agg(
        F.sum("rwa").alias("sum_rwa"),
        F.sum("cva_rwa").alias("sum_cva_rwa"),
        F.sum("cva_a").alias("sum_cva_a"),
        F.sum("cva_b").alias("sum_cva_b"),
    )


def factors(groups: DataFrame, scope: Scope) -> DataFrame:
    """One row per business_date with the scope's CVA diversification factor."""
    totals = portfolio_totals(groups)
    return totals.select(
        "business_date",
        div_factor(F.col("sum_cva_a"), F.col("sum_cva_b"), F.col("sum_cva_rwa"), scope).alias("div_factor"),
    )
