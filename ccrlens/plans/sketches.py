"""Approximate dashboards and the movement outlier score.

Distinct counts and quantiles use Spark's mergeable sketches
(HyperLogLog++ and Greenwald-Khanna), which are built per task and merged
after the shuffle, so no group is ever gathered in one place. Heavy
counterparties are found by an exact count per name, a plain partial
aggregate, compared with the table's total row count.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ccrlens.functions import measures as M
from ccrlens.functions.dates import next_business_day
from ccrlens.operators import joins as J
from ccrlens.operators.rollups import FACTOR_MEASURES
from ccrlens.plans.context import OTC, ReportContext
from ccrlens.plans.reports import ScopeData
from ccrlens.sources.workspace import ensure_checkpoint_dir

# Relative standard deviation of the distinct-count sketch (1%).
DISTINCT_RSD = 0.01
# Accuracy of the quantile sketch: rank error at most rows / accuracy.
QUANTILE_ACCURACY = 10_000
# Shares at or above the first value are reported; the report never lists a
# name below the second.
HEAVY_SHARE = 0.05
HEAVY_FLOOR = 0.04
# A movement counts as an outlier when its score exceeds this many deviations.
OUTLIER_SCORE = 6.0
# Smallest standard deviation of relative changes; steadier counterparties are judged by it.
LEAST_SPREAD = 0.05


def approx_distinct_counterparties(spark: SparkSession, folder: str) -> DataFrame:
    rows = ReportContext.open(spark, folder).scope_data(OTC).rows
    return rows.groupBy("business_date").agg(
        F.approx_count_distinct("counterparty", DISTINCT_RSD).cast("double").alias("approx_counterparties"),
        F.count(F.lit(1)).alias("rows"),
    )


def approx_ead_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    rows = ReportContext.open(spark, folder).scope_data(OTC).rows.where(F.col("ead").isNotNull())
    q = F.percentile_approx(F.col("ead").cast("double"), [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    out = rows.groupBy("business_date", "asset_class").agg(F.count(F.lit(1)).alias("rows"), q.alias("q"))
    return out.select(
        "business_date", "asset_class", "rows",
        F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"),
    )


def approx_heavy_counterparties(spark: SparkSession, folder: str) -> DataFrame:
    """Names holding a large share of all exposure rows.

    The total is a one-row aggregate joined by a constant key, so the
    broadcast side has exactly one row whatever the data size.
    """
    rows = ReportContext.open(spark, folder).exposures_raw()
    total = rows.agg(F.count(F.lit(1)).alias("total")).withColumn("_k", F.lit(0))
    per_name = (
        rows.where(F.col("counterparty").isNotNull())
        .groupBy("counterparty")
        .agg(F.count(F.lit(1)).alias("n"))
        .withColumn("_k", F.lit(0))
    )
    share = F.col("n") / F.col("total")
    cut = (HEAVY_SHARE + HEAVY_FLOOR) / 2
    return (
        per_name.join(F.broadcast(total), "_k")
        .select("counterparty", share.alias("share"))
        .where(F.col("share") >= F.lit(cut))
    )


def _relative_change(new: Column, old: Column) -> Column:
    """Change as a share of the larger of both amounts: from -2 to 2 whatever the size; null without an old amount."""
    return F.when(old.isNotNull() & new.isNotNull(), F.coalesce(F.try_divide(new - old, F.greatest(F.abs(new), F.abs(old))), F.lit(0.0)))


def _usual(moves: DataFrame, key: str, prefix: str) -> DataFrame:
    """The median and the median distance from it of both changes, per ``key``."""
    names = ("capital_move", "ead_move")
    middle = [F.percentile_approx(c, 0.5, QUANTILE_ACCURACY).alias(f"{prefix}_{c}") for c in names]
    with_middle = moves.join(moves.groupBy(key).agg(*middle), key)
    spread = [F.percentile_approx(F.abs(F.col(c) - F.col(f"{prefix}_{c}")), 0.5, QUANTILE_ACCURACY).alias(f"{prefix}_{c}_spread") for c in names]
    return with_middle.groupBy(key, *(f"{prefix}_{c}" for c in names)).agg(*spread)


def score_movements(daily: DataFrame, first_day: dt.date) -> DataFrame:
    """Score how unusual each counterparty's change since the business day before is.

    ``daily`` has one row (business_date, counterparty, capital, ead) per
    counterparty and day. Changes are measured relative to size. Each is compared
    with the counterparty's own usual change and with the other counterparties'
    on that day, in robust standard deviations; the smaller of both counts, so a
    day on which all move, or a counterparty that always does, raises no alarm.
    Of capital and EAD the more unusual one makes the score.
    """
    before = daily.groupBy(next_business_day("business_date").alias("business_date"), "counterparty").agg(
        F.max_by(F.struct(F.col("capital").alias("prev_capital"), F.col("ead").alias("prev_ead")), "business_date").alias("before")
    )
    current = daily.where(F.col("business_date") >= F.lit(first_day)).join(before, ["business_date", "counterparty"], "left")
    moves = current.select(
        "business_date", "counterparty", "capital", "before.prev_capital", "ead", "before.prev_ead",
        _relative_change(F.col("capital"), F.col("before.prev_capital")).alias("capital_move"),
        _relative_change(F.col("ead"), F.col("before.prev_ead")).alias("ead_move"),
    )
    ensure_checkpoint_dir(daily.sparkSession)
    moves = moves.checkpoint()
    scored = moves.join(_usual(moves, "counterparty", "own"), "counterparty", "left").join(_usual(moves, "business_date", "day"), "business_date", "left")

    def unusual(move: str) -> Column:
        scores = [
            F.abs(F.col(move) - F.col(f"{by}_{move}")) / F.greatest(F.lit(1.4826) * F.col(f"{by}_{move}_spread"), F.lit(LEAST_SPREAD))
            for by in ("own", "day")
        ]
        return F.least(*scores)

    score = F.greatest(unusual("capital_move"), unusual("ead_move"))
    return scored.select(
        "business_date", "counterparty", "capital", "prev_capital", "capital_move", "ead", "prev_ead", "ead_move",
        score.alias("score"), F.coalesce(score > OUTLIER_SCORE, F.lit(False)).alias("is_outlier"),
    )


def counterparty_days(data: ScopeData) -> DataFrame:
    """Capital and EAD per business date and counterparty, each group counted once."""
    rows = J.with_factor(data.groups, data.day_factors)
    capital = M.capital(M.adjusted_rwa("rwa", "cva_rwa", "div_factor"), data.scope)
    return rows.groupBy("business_date", "counterparty").agg(F.sum(capital).alias("capital"), F.sum("ead").cast("double").alias("ead"))


def movement_outlier_model(spark: SparkSession, folder: str) -> DataFrame:
    """Score each OTC counterparty's daily capital and EAD movement, to direct the validators' review."""
    ctx = ReportContext.open(spark, folder)
    window = ctx.window()
    data = ctx.movement_data(OTC, window).checkpointed("ead", *FACTOR_MEASURES)
    return score_movements(counterparty_days(data), window.start)
