"""Validation analytics on top of the capital reports.

These jobs answer the questions a validator asks of the daily report: which
counterparties joined or left, which days lack a prior day, how far class
contributions fall short of the class change, and what the trend and pivot
views show. Day-level tables (one row per business date) are bounded by the
calendar, never by the data, so they may be broadcast or ordered in one task;
anything keyed by counterparty stays distributed.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ccrlens.config import ASSET_CLASSES
from ccrlens.functions import measures as M
from ccrlens.functions.dates import next_business_day as nbd
from ccrlens.operators import rollups as R
from ccrlens.operators.filters import in_scope, since
from ccrlens.plans import capital, reports
from ccrlens.plans.context import CDS, OTC, ReportContext
from ccrlens.sources.workspace import ensure_checkpoint_dir

# Number of hash buckets of the first top-k round; each bucket's task ranks
# only its share of a day's counterparties.
TOP_K_BUCKETS = 64


def _days(rows: DataFrame) -> DataFrame:
    return rows.select("business_date").distinct()


def missing_prior_days(spark: SparkSession, folder: str) -> DataFrame:
    """Per scope and report day: how many prior snapshot days feed it.

    One scan tells which days each scope has; that table has one row per day.
    """
    ctx = ReportContext.open(spark, folder)
    window = ctx.window()
    has = [F.max(F.coalesce(in_scope(ctx.scope(name)), F.lit(False))).alias(name) for name in (OTC, CDS)]
    ensure_checkpoint_dir(spark)
    seen = since(ctx.exposures(), window.earliest).groupBy("business_date").agg(*has).checkpoint()
    parts = []
    for name in (OTC, CDS):
        days = seen.where(F.col(name)).select("business_date")
        current = days.where(F.col("business_date") >= F.lit(window.start))
        prior = days.where(F.col("business_date") >= F.lit(window.prior_start)).select(
            nbd("business_date").alias("business_date"), F.col("business_date").alias("prior_day")
        )
        counted = current.join(prior, "business_date", "left").groupBy("business_date").agg(
            F.count("prior_day").alias("prior_days"), F.max("prior_day").alias("latest_prior_day")
        )
        parts.append(counted.select(F.lit(name).alias("scope"), "*"))
    out = parts[0].unionByName(parts[1])
    status = F.when(F.col("prior_days") == 0, "none").when(F.col("prior_days") == 1, "single").otherwise("multiple")
    return out.select("scope", "business_date", "prior_days", "latest_prior_day", status.alias("status"))


def _counterparty_days(ctx: ReportContext):
    window = ctx.window()
    groups = ctx.scope_data(OTC, window.earliest).checkpointed("ead").groups
    current = R.from_day(groups, window.start).groupBy("business_date", "counterparty").agg(F.sum("ead").alias("ead"))
    prior = (
        R.from_day(groups, window.prior_start)
        .select(nbd("business_date").alias("business_date"), "counterparty", "ead")
        .groupBy("business_date", "counterparty")
        .agg(F.sum("ead").alias("prev_ead"))
    )
    return current, prior


def departed_counterparties(spark: SparkSession, folder: str) -> DataFrame:
    """Counterparties of a prior day with no row on the report day they feed."""
    current, prior = _counterparty_days(ReportContext.open(spark, folder))
    report_days = current.select("business_date").distinct()
    gone = prior.join(F.broadcast(report_days), "business_date", "left_semi").join(
        current, ["business_date", "counterparty"], "left_anti"
    )
    return gone.select("business_date", "counterparty", F.col("prev_ead").cast("double").alias("prev_ead"))


def new_counterparties(spark: SparkSession, folder: str) -> DataFrame:
    """Counterparties of a report day that no prior day feeding it has."""
    current, prior = _counterparty_days(ReportContext.open(spark, folder))
    fed_days = prior.select("business_date").distinct()
    new = current.join(F.broadcast(fed_days), "business_date", "left_semi").join(
        prior, ["business_date", "counterparty"], "left_anti"
    )
    return new.select("business_date", "counterparty", F.col("ead").cast("double").alias("ead"))


def class_contribution_gap(spark: SparkSession, folder: str) -> DataFrame:
    """Class EAD change against the sum of its counterparties' contributions."""
    ctx = ReportContext.open(spark, folder)
    window = ctx.window()
    data = ctx.movement_data(OTC, window).checkpointed("ead", *R.FACTOR_MEASURES)
    totals = R.asset_class_ead(data.groups).where(F.col("asset_class").isNotNull())
    current = R.from_day(totals, window.start)
    prior = (
        R.from_day(totals, window.prior_start)
        .select(nbd("business_date").alias("business_date"), "asset_class", "class_ead")
        .groupBy("business_date", "asset_class")
        .agg(F.sum("class_ead").alias("prev_class_ead"))
    )
    contrib = (
        reports.movement_rows(data, window, match_asset_class=True)
        .groupBy("business_date", "asset_class")
        .agg(F.sum("ead_class_contrib_pct").alias("contrib_sum"))
    )
    rows = current.join(prior, ["business_date", "asset_class"], "left").join(
        contrib, ["business_date", "asset_class"], "left"
    )
    change = M.round_half_away(F.col("class_ead") - F.col("prev_class_ead"), F.col("prev_class_ead"))
    return rows.select(
        "business_date",
        "asset_class",
        F.col("class_ead").cast("double").alias("class_ead"),
        F.col("prev_class_ead").cast("double").alias("prev_class_ead"),
        change.alias("class_change_pct"),
        "contrib_sum",
        (change - F.col("contrib_sum")).alias("gap"),
    )


def capital_movement_by_class(spark: SparkSession, folder: str) -> DataFrame:
    """Class totals of the OTC movement matched on class, so no group counts twice."""
    moved = capital.otc_movement_matched_class(spark, folder)
    return moved.groupBy("business_date", "asset_class").agg(
        F.sum("capital").alias("capital"), F.sum("capital_diff").alias("capital_diff"), F.count(F.lit(1)).alias("rows")
    )


def cds_capital_by_class(spark: SparkSession, folder: str) -> DataFrame:
    moved = capital.cds_movement_matched_class(spark, folder)
    return moved.groupBy("business_date", "asset_class").agg(
        F.sum("capital").alias("capital"),
        F.sum("capital_diff").alias("capital_diff"),
        F.countDistinct("counterparty").alias("counterparties"),
    )


def _day_index(days: DataFrame) -> DataFrame:
    """Number the distinct business dates 1, 2, ... (one row per date, so one small task)."""
    return days.select("business_date", F.row_number().over(Window.orderBy("business_date")).alias("day_no"))


def counterparty_presence(spark: SparkSession, folder: str) -> DataFrame:
    """First and last day, days present and days missed of every OTC counterparty."""
    rows = ReportContext.open(spark, folder).scope_data(OTC).rows
    ensure_checkpoint_dir(spark)
    rows = rows.groupBy("counterparty", "business_date").agg(F.count(F.lit(1)).alias("rows")).checkpoint()
    per_cp = rows.groupBy("counterparty").agg(
        F.min("business_date").alias("first_business_date"),
        F.max("business_date").alias("last_business_date"),
        F.count("business_date").alias("days_present"),
        F.sum("rows").alias("rows"),
    )
    idx = F.broadcast(_day_index(_days(rows)))
    first = idx.select(F.col("business_date").alias("first_business_date"), F.col("day_no").alias("first_no"))
    last = idx.select(F.col("business_date").alias("last_business_date"), F.col("day_no").alias("last_no"))
    out = per_cp.join(first, "first_business_date").join(last, "last_business_date")
    span = (F.col("last_no") - F.col("first_no") + 1).cast("long")
    return out.select(
        "counterparty",
        "first_business_date",
        "last_business_date",
        "days_present",
        span.alias("span_days"),
        (span - F.col("days_present")).alias("days_missing"),
        "rows",
    )


def factor_change(spark: SparkSession, folder: str) -> DataFrame:
    """Day-over-day change of the OTC factor between consecutive snapshot days."""
    factors = capital.div_factor(spark, folder)
    order = Window.orderBy("business_date")
    prev_day = F.lag("business_date").over(order)
    prev_factor = F.lag("div_factor").over(order)
    return factors.select(
        "business_date",
        "div_factor",
        prev_day.alias("prev_business_date"),
        prev_factor.alias("prev_div_factor"),
        (F.col("div_factor") - prev_factor).alias("change"),
    )


def top_by_day(pairs: DataFrame, value: str, key: str, k: int) -> DataFrame:
    """The k largest ``value`` per business_date, ties by ``key`` ascending.

    Two rounds keep a day with many counterparties out of one task: each hash
    bucket of a day keeps its own k best, and the day's k best are the k best
    of those survivors.
    """
    order = [F.col(value).desc(), F.col(key).asc()]
    bucketed = pairs.withColumn("_bucket", F.pmod(F.xxhash64(key), F.lit(TOP_K_BUCKETS)))
    first = bucketed.withColumn("_r", F.row_number().over(Window.partitionBy("business_date", "_bucket").orderBy(*order)))
    survivors = first.where(F.col("_r") <= k).drop("_r", "_bucket")
    ranked = survivors.withColumn("rank", F.row_number().over(Window.partitionBy("business_date").orderBy(*order)))
    return ranked.where(F.col("rank") <= k)


def top_counterparties_by_capital(spark: SparkSession, folder: str) -> DataFrame:
    history = capital.otc_capital_history(spark, folder)
    pairs = (
        history.groupBy("business_date", "counterparty")
        .agg(F.sum("capital").alias("capital"))
        .where(F.col("capital").isNotNull())
    )
    top = top_by_day(pairs, "capital", "counterparty", 10)
    return top.select("business_date", F.col("rank").cast("int").alias("rank"), "counterparty", "capital")


def _trend(extract_rows: DataFrame, *by: str) -> DataFrame:
    return extract_rows.groupBy("business_date", *by).agg(
        F.sum("capital").alias("total_capital"), F.count(F.lit(1)).alias("groups")
    )


def capital_trend(spark: SparkSession, folder: str) -> DataFrame:
    return _trend(capital.extract_otc_history(spark, folder))


def capital_trend_by_class(spark: SparkSession, folder: str) -> DataFrame:
    return _trend(capital.extract_otc_history(spark, folder), "asset_class").drop("groups")


def cds_capital_trend(spark: SparkSession, folder: str) -> DataFrame:
    return _trend(capital.extract_cds_history(spark, folder))


def scope_capital_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """OTC and CDS history capital per day side by side (one aggregate, no join)."""
    otc = capital.otc_capital_history(spark, folder).select(
        "business_date", F.col("capital").alias("otc"), F.lit(None).cast("double").alias("cds")
    )
    cds = capital.cds_capital_history(spark, folder).select(
        "business_date", F.lit(None).cast("double").alias("otc"), F.col("capital").alias("cds")
    )
    days = otc.unionByName(cds).groupBy("business_date").agg(
        F.sum("otc").alias("otc_capital"), F.sum("cds").alias("cds_capital")
    )
    total = F.when(
        F.col("otc_capital").isNull() & F.col("cds_capital").isNull(), F.lit(None).cast("double")
    ).otherwise(F.coalesce("otc_capital", F.lit(0.0)) + F.coalesce("cds_capital", F.lit(0.0)))
    return days.select("business_date", "otc_capital", "cds_capital", total.alias("total_capital"))


def pivot_by_class(rows: DataFrame, keys: tuple[str, ...], measure: str, classes=ASSET_CLASSES) -> DataFrame:
    """Spread a summed measure into one column per asset class plus a total.

    The class list is fixed, so the pivot needs no extra job to discover values.
    """
    cells = [F.sum(F.when(F.col("asset_class") == c, F.col(measure))).alias(c.lower()) for c in classes]
    return rows.groupBy(*keys).agg(*cells, F.sum(measure).alias("total"))


def pivot_by_date(
    extract: DataFrame, rows: Sequence[str], dates: Sequence[dt.date], measure: str | None = None
) -> DataFrame:
    """Cross-tab a summed measure against business date, one column per given date.

    With no measure the cells count rows, 0 where there is none. Columns are named yyyy-MM-dd. The
    dates are given, so the pivot needs no extra job to discover them, and rows
    dated outside the list are left out.
    """
    cell = F.count(F.lit(1)) if measure is None else F.sum(measure)
    cells = extract.groupBy(*rows).pivot("business_date", list(dates)).agg(cell)
    return cells.fillna(0, [c for c in cells.columns if c not in rows]) if measure is None else cells


def days_of(df: DataFrame) -> list[dt.date]:
    """The distinct business dates of ``df`` in order: one value per day, so small."""
    days = df.select("business_date").where(F.col("business_date").isNotNull()).distinct()
    return [r[0] for r in days.orderBy("business_date").collect()]


def pivot_capital_by_date(spark: SparkSession, folder: str) -> DataFrame:
    """OTC history capital per counterparty and asset class, one column per business day."""
    history = capital.extract_otc_history(spark, folder)
    return pivot_by_date(history, ("counterparty", "asset_class"), days_of(history), "capital")


def pivot_capital_by_class(spark: SparkSession, folder: str) -> DataFrame:
    return pivot_by_class(capital.extract_otc_history(spark, folder), ("business_date", "counterparty"), "capital")


def pivot_source_counts(spark: SparkSession, folder: str) -> DataFrame:
    detail = capital.extract_source_system(spark, folder)
    return detail.groupBy("business_date", "source_system").agg(
        F.count(F.lit(1)).alias("rows"), F.countDistinct("counterparty").alias("counterparties")
    )
