"""Prior-day joins of the movement reports.

Every join is a left equi-join of current groups with values that a prior
business day contributes; the prior side is shifted forward with the
next-business-day rule, never the current side back, so a Friday and a stray
Sunday both feed Monday and a day after a holiday finds nothing.

Physical plan at scale: the counterparty join shuffles both sides on
(business_date, counterparty), but both sides are already aggregated to at most
one row per entity and asset class, so the dealer that holds a tenth of the raw
rows contributes a handful of rows per day. The day-keyed factor sides (one
row per business day) are bounded by the calendar, not by the data, and are
broadcast. The class totals (one row per business day and asset class code)
are left to adaptive execution, which broadcasts them after measuring them.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ccrlens.config import ReportWindow
from ccrlens.functions.dates import next_business_day
from ccrlens.operators.rollups import asset_class_ead, from_day, prior_rollup


def prior_counterparty_side(groups: DataFrame, prior_start: dt.date) -> DataFrame:
    """Prior groups keyed by the day they serve: business_date, counterparty, prior values."""
    return prior_rollup(groups, prior_start).select(
        "business_date",
        "counterparty",
        "prior_date",
        F.col("asset_class").alias("prior_asset_class"),
        "prev_ead",
        "prev_rwa",
        "prev_cva_rwa",
    )


def prior_class_side(groups: DataFrame, prior_start: dt.date) -> DataFrame:
    """Class EAD totals of prior days, keyed by the day they serve and the class."""
    totals = asset_class_ead(from_day(groups, prior_start))
    return totals.select(
        next_business_day("business_date").alias("business_date"),
        "asset_class",
        F.col("business_date").alias("class_prior_date"),
        F.col("class_ead").alias("prev_class_ead"),
    )


def prior_factor_side(day_factors: DataFrame, prior_start: dt.date) -> DataFrame:
    """Each prior day's factor, keyed by the day it serves."""
    return from_day(day_factors, prior_start).select(
        next_business_day("business_date").alias("business_date"),
        F.col("business_date").alias("factor_prior_date"),
        F.col("div_factor").alias("prev_div_factor"),
    )


def with_prior_counterparty(current: DataFrame, prior: DataFrame, match_asset_class: bool = False) -> DataFrame:
    """Attach every prior group of the same counterparty (any class unless ``match_asset_class``).

    k current and m prior classes give k x m rows; a group without a match keeps
    one row with null prior columns. Equality is plain, so a null class never matches.
    """
    cond = (current["business_date"] == prior["business_date"]) & (current["counterparty"] == prior["counterparty"])
    if match_asset_class:
        cond = cond & (current["asset_class"] == prior["prior_asset_class"])
    joined = current.join(prior, cond, "left")
    return joined.select(current["*"], *[prior[c] for c in prior.columns if c not in ("business_date", "counterparty")])


def with_prior_class_total(df: DataFrame, class_side: DataFrame) -> DataFrame:
    """Attach the class's EAD total of each prior day (a null class never matches).

    The side has one row per day and asset class, but nothing bounds how many
    distinct class codes the data holds, so no broadcast is forced: adaptive
    execution broadcasts it when its measured size is under the threshold and
    keeps a sort-merge join (with skew splitting) otherwise.
    """
    cond = (df["business_date"] == class_side["business_date"]) & (df["asset_class"] == class_side["asset_class"])
    joined = df.join(class_side, cond, "left")
    return joined.select(df["*"], *[class_side[c] for c in class_side.columns if c not in ("business_date", "asset_class")])


def with_factor(df: DataFrame, day_factors: DataFrame) -> DataFrame:
    """Attach the same day's diversification factor (one row per day, broadcast)."""
    return df.join(F.broadcast(day_factors.select("business_date", "div_factor")), "business_date", "left")


def with_prior_factor(df: DataFrame, factor_side: DataFrame) -> DataFrame:
    """Attach the factor of every prior day that serves this day (one row per prior day)."""
    return df.join(F.broadcast(factor_side), "business_date", "left")


def as_lists(side: DataFrame, prior_date: str, *keys: str) -> DataFrame:
    """A prior side with one row per key: the latest ``prior_date`` and the other columns as a list, ``prior_date`` + "_rows".

    Joined in this form, a side adds no rows, so several runs can share the join
    and each take its own priors from the list afterwards.
    """
    values = F.struct(*[c for c in side.columns if c not in keys])
    return side.groupBy(*keys).agg(F.max(prior_date).alias(f"{prior_date}_latest"), F.collect_list(values).alias(f"{prior_date}_rows"))


def per_run(rows: DataFrame, windows: Iterable[ReportWindow], *prior_dates: str) -> DataFrame:
    """Each run's rows, tagged ``window_name``, with the priors that its window admits in place of the lists.

    A row appears in every run that starts on or before its day, once per
    combination of admitted priors; a list without any gives one row of nulls.
    """
    runs = F.array(*[F.struct(F.lit(w.name).alias("window_name"), F.lit(w.start).alias("start"), F.lit(w.prior_start).alias("prior_start")) for w in windows])
    rows = rows.select(F.inline(runs), "*").where("start <= business_date")
    for date in prior_dates:
        latest, priors = f"{date}_latest", f"{date}_rows"
        some = F.when(F.col(latest) >= F.col("prior_start"), F.col(priors))
        rows = rows.select(*[c for c in rows.columns if c not in (latest, priors)], F.inline_outer(some))
        rows = rows.where(F.col(date).isNull() | (F.col(date) >= F.col("prior_start")))
    return rows.drop("start", "prior_start")
